"""Structured Streaming jobs that keep tables current as deliveries arrive.

Every job writes through ``foreachBatch`` into parquet tables under a
target folder and keeps its progress in a checkpoint folder. A micro-batch
is replayed with the same input after a failure and then replaces only its
own partition, so stopping and restarting a job neither loses nor repeats rows.
"""
