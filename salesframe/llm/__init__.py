"""Operators that prepare text corpora for training language models.

Each module holds one operator with its own interface; ``queries`` applies them to a
folder of corpus tables. Nothing else in the library imports this subpackage.
"""
