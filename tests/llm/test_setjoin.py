"""Links between similar shingle sets, held against all pairs of small made-up rows."""

import random

import numpy as np
import pytest

from salesframe.llm import setjoin
from tests.llm.test_dedup import brute_classes


def slow_set(text, shingle):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = [w for w in lower.translate({i: 32 for i in range(9, 14)}).split(" ") if w]
    return {tuple(words[i:i + shingle]) for i in range(max(1, len(words) - shingle + 1))} if words else set()


def slow_components(rows, shingle, percent):
    sets = [(i, slow_set(t, shingle)) for i, t, *_ in rows]
    pairs = [(a, b) for a, x in sets for b, y in sets if a < b and x and y and 100 * len(x & y) >= percent * len(x | y)]
    return brute_classes(pairs, {i for i, _ in sets}), {i: len(s) for i, s in sets}


def similar_texts(seed):
    """Made-up texts of 1 to 400 words, each with copies that differ by some words."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(300)]
    passage = [rng.choice(words) for _ in range(60)]
    texts = [None, "", " \n", "one", "One", "two words", "\x0btwo\fwords ", "a b c", "a b c d"]
    for length in [*range(3, 34), 60, 61, 90, 150, 400]:
        base = [rng.choice(words) for _ in range(length)]
        base = base[: length // 3] + passage + base[length // 3:] if length >= 60 and length % 2 else base
        for changes in (0, 1, 1, 2, 3, length // 40, length // 25):
            copy = list(base)
            for _ in range(changes):
                where = rng.choice([0, len(copy) - 1, rng.randrange(len(copy))])
                copy[where:where + 1] = rng.choice([[], ["new"], [copy[where], "more"]])
            texts.append(" ".join(copy))
    return texts


@pytest.mark.parametrize(("shingle", "percent"), [(3, 90), (5, 80)])
def test_components_equal_all_pairs(spark, shingle, percent):
    rows = [(i, t, "clash", 1) for i, t in enumerate(similar_texts(percent))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, root string, size int")
    found = setjoin.similar_documents(docs, shingle, percent).collect()
    classes, sizes = slow_components(rows, shingle, percent)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (sizes[i], classes[i]) for i in classes}


@pytest.mark.parametrize("small", [0, 19])
def test_any_boundary_gives_the_same_links(spark, small, monkeypatch):
    monkeypatch.setattr(setjoin, "boundary", lambda *_: small)
    monkeypatch.setattr(setjoin, "TILE", 4)  # so that small lists and blocks are cut too
    monkeypatch.setattr(setjoin, "CHECKED", 2)
    rows = list(enumerate(similar_texts(7)))
    found = setjoin.similar_documents(spark.createDataFrame(rows, "doc_id long, text string"), 3, 90).collect()
    assert {r.doc_id: r.component_id for r in found} == slow_components(rows, 3, 90)[0]


def test_repeats_missing_ids_and_empty_tables(spark):
    text = "the same few words over and over again"
    rows = [(5, text), (5, text), (None, text), (3, text), (None, "alone here"), (8, None), (8, None), (None, "")]
    found = setjoin.similar_documents(spark.createDataFrame(rows, "doc_id long, text string"), 3, 90).collect()
    assert sorted(((r.doc_id, r.component_id) for r in found), key=str) == sorted(
        [(5, 3), (5, 3), (None, 3), (3, 3), (None, None), (8, 8), (8, 8), (None, None)], key=str)
    assert setjoin.similar_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_sketches_never_overstate_a_difference():
    rng = np.random.default_rng(1)
    for size in (1, 40, 255, 256, 3000):
        one = np.unique(rng.integers(0, 2**63, size, dtype=np.uint64))
        other = np.unique(np.concatenate([one[size // 10:], rng.integers(0, 2**63, size // 12, dtype=np.uint64)]))
        a, b = (np.frombuffer(setjoin.sketch(x, 80), np.uint8) for x in (one, other))
        length = min(len(a), len(b))
        apart = a.reshape(-1, length).sum(axis=0, dtype=np.uint8) != b.reshape(-1, length).sum(axis=0, dtype=np.uint8)
        assert apart.sum() <= len(np.setxor1d(one, other))
