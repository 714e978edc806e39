"""Ranked search, held against scoring every document of small made-up rows."""

import math
import random
import re
from collections import Counter

import pytest

from salesframe.llm import lexical
from salesframe.llm.terms import terms_of

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def slow_terms(text):
    return ["".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in t) for t in re.findall(TERM, text or "")]


def slow_search(docs, items, k=10):
    counts = [(i, Counter(slow_terms(t))) for i, t in docs]
    n_docs, n_terms = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    held = Counter(t for _, c in counts for t in c)
    rows = set()
    for item, text in items:
        scores = []
        for doc_id, count in counts:
            m = 100 - 75 + (75 * count.total() * n_docs) // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1))) * ((10**9 * count[t]) // (1000 * count[t] + 8 * m))
                        for t in slow_terms(text))
            scores += [(-score, doc_id)] * (score > 0)
        rows |= {(item, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:k], 1)}
    return rows


@pytest.mark.parametrize("text", [None, "", " .,;", "One two-three 4x", "É[x]Ünï_b`c{d}~\x7fe", "naïve\x00ÀB 東京 Tokyo"])
def test_terms_by_definition(text):
    assert [t.decode() for t in terms_of(text)] == slow_terms(text)


def test_best_documents_equal_scoring_all(spark, monkeypatch):
    monkeypatch.setattr(lexical, "ITEMS", 7)  # several passes
    monkeypatch.setattr(lexical, "BLOCK_DOCS", 50)
    monkeypatch.setattr(lexical, "SPLITS", 3)
    rng = random.Random(2)
    words = [f"W{i}" for i in range(80)] + ["é", "Ç1"]
    weights = [1 / (i + 1) for i in range(len(words))]
    texts = [" ".join(rng.choices(words, weights, k=rng.choice([1, 5, 20, 90]))) for _ in range(300)]
    texts += [None, "", "...", texts[3], texts[3], texts[3], "w1 " * 3000]
    docs = [(i * 7 % 1009, t) for i, t in enumerate(texts)]
    items = [(i, " ".join(rng.choices(words, k=rng.choice([1, 3, 15])))) for i in range(12)]
    items += [(20, texts[3]), (21, None), (22, "unknown"), (23, "w1, W1 w1 unknown")]
    found = lexical.top_documents(
        spark.createDataFrame([(*d, "clash") for d in docs], "doc_id long, text string, item_id string").repartition(3),
        spark.createDataFrame([*items, items[0]], "item_id long, text string"))
    rows = [tuple(r) for r in found.select("item_id", "rank", "doc_id", "score").collect()]
    assert len(rows) == len(set(rows))
    assert set(rows) == slow_search(docs, items)


def test_missing_ids_rank_last_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "a b"), (2, "a b"), (1, "a b"), (3, "c"), (4, "d")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "A")], "item_id long, text string")
    assert [r.doc_id for r in lexical.top_documents(docs, items).orderBy("rank").collect()] == [1, 2, None]
    assert lexical.top_documents(docs.limit(0), items).count() == 0
    assert lexical.top_documents(docs, items.limit(0)).count() == 0
