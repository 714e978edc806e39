"""Shards, batches, archives and neighbours over small rows, by brute force or exact round trip."""

import hashlib
from collections import Counter, defaultdict
from types import SimpleNamespace

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from salesframe.llm import neighbours, packing, sharding, warc
from salesframe.llm.pieces import WordLengths, read_model


@pytest.mark.parametrize("n", [1, 2, 3, 7, 100, 999, 1001])
def test_permutation_reaches_every_place_once(spark, n):
    places = [r[0] for r in spark.range(n).select(sharding.permuted(F.col("id"), n)).collect()]
    assert sorted(places) == list(range(n))
    assert n < 100 or places != sorted(places)


def test_shards_are_even_without_gaps_and_reproducible(spark):
    rows = [(i, f"text {i}", 5) for i in range(500)] + [(None, None, None)] * 3 + [(7, "text 7", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard int")
    found = sharding.shard_documents(docs, 24).collect()
    slots = defaultdict(list)
    for r in found:
        slots[r.shard].append(r.slot)
    assert len(found) == 504 and set(slots) == set(range(24))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert {len(s) for s in slots.values()} == {21}
    again = sharding.shard_documents(docs.repartition(7), 24).collect()
    assert Counter(found) == Counter(again)
    assert sharding.shard_documents(docs.limit(0), 24).count() == 0


def test_boundaries_waste_the_least_padding():
    lengths, counts = [3, 9, 1, 7, 4, 20], [5, 1, 9, 2, 6, 1]
    from itertools import combinations

    def padded(bounds):
        return sum(c * min(b for b in bounds if b >= n) for n, c in zip(lengths, counts))

    for k in range(1, 7):
        best = min(padded([*c, 20]) for c in combinations(sorted(lengths)[:-1], k - 1))
        assert padded(packing.best_boundaries(lengths, counts, k)) == best


def test_lengths_are_those_of_the_encoded_text(spark):
    texts = ["a\tb\t12\n" * 50, "def f():\n\t\treturn 1\n" * 9, "if x:\n        y  =  2\n\n\n" * 9, " ", "  two ", "\n", "a \n b", "plain words", "é 日本\t😀", ""]
    library = sentencepiece.SentencePieceProcessor(model_proto=read_model())
    docs = spark.createDataFrame([*enumerate(texts), (99, None)], "doc_id long, text string")
    assert {r.doc_id: r.n_tokens for r in packing.token_lengths(docs).collect()} == {i: len(library.encode(t)) for i, t in enumerate(texts)} | {99: 0}


def test_a_word_is_encoded_once_however_often_it_occurs(monkeypatch):
    lengths, encoded = WordLengths(read_model()), []
    library = lengths.library
    monkeypatch.setattr(lengths, "library", SimpleNamespace(encode=lambda words, **_: encoded.extend(words) or library.encode(words)))
    texts = ["some words  and some more", " some words\n ", "more\u2581words "]
    counts = [int(lengths.of(packing.words_of(t)).sum()) for t in texts * 2]
    assert counts == [len(library.encode(t)) for t in texts * 2]
    assert len(encoded) == len(set(encoded))


def test_batches_hold_every_token_once_within_budget(spark):
    rows = [(i, (i * 37) % 300) for i in range(400)] + [(900, 2500), (901, 0), (902, None), (5, 185)]
    found = packing.pack(spark.createDataFrame(rows, "doc_id long, n_tokens long"), 1000, 5, 4000).collect()
    tokens = Counter()
    for r in found:
        tokens[r.doc_id] += r.length
    assert tokens == Counter({k: v for k, v in [*rows[:-1]] if v} | {5: 370})
    assert [(r.start, r.length) for r in sorted(found) if r.doc_id == 900] == [(0, 1000), (1000, 1000), (2000, 500)]
    batches = defaultdict(list)
    for r in found:
        if r.length:
            assert r.length <= r.bucket
            batches[r.bucket, r.batch].append(r.place)
    assert len({b for b, _ in batches}) == 5
    assert all(len(p) * b <= 4000 and sorted(p) == list(range(len(p))) for (b, _), p in batches.items())
    assert all(r.batch is None for r in found if not r.length)
    assert packing.pack(spark.createDataFrame([], "doc_id long, n_tokens long")).count() == 0


def test_archives_give_all_pages_back(spark, workdir):
    trap = "x" * 80 + "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 5\r\n\r\nabcde\r\n\r\nWARC/1.1\r\nend"
    pages = {1: "é" * 70, 2: "é" * 70, 3: "short", 4: "short", 5: None, 6: trap, 7: "tail WARC/1.1\r\n", 8: trap, 9: "\r\n\r\n" * 40, 10: ""}
    rows = [(i, None if i == 3 else f"http://a.example/{i}\r\n", h, 1) for i, h in pages.items()]
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string, digest int"), f"{workdir}/w", 4)
    found = {int(r.record_id): r for r in warc.read_archives(spark, f"{workdir}/w").collect()}
    assert found.keys() == pages.keys()
    for i, html in pages.items():
        data = (html or "").encode()
        assert (found[i].payload_bytes, found[i].payload_digest) == (len(data), hashlib.sha256(data).hexdigest())
        assert found[i].payload == (None if i in (2, 8) else html or "")
    assert {i: r.refers_to for i, r in found.items() if r.record_type == "revisit"} == {2: "1", 8: "6"}


def test_small_splits_change_no_record(spark, workdir):
    rows = [(i, "u", f"{i} " * 400 + "WARC/1.1\r\n" * (i % 3)) for i in range(60)]
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1), f"{workdir}/w")
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    try:
        found = {int(r.record_id): r.payload for r in warc.read_archives(spark, f"{workdir}/w").collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert found == {i: h for i, _, h in rows}


def test_neighbours_recall_and_ties(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(30, 16))
    vectors = centres[rng.integers(0, 30, 3000)] + 0.4 * rng.normal(size=(3000, 16))
    vectors[1000:1400] = vectors[1000]
    rows = [(i, v.tolist(), 1) for i, v in enumerate(vectors)]
    odd = [(5000, None, 1), (5020, [0.0] * 16, 1), (5040, [float("nan")] * 16, 1), (5060, [None] * 16, 1), (None, [1.0] * 16, 1)]
    found = neighbours.nearest(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, rank int"),
                               F.col("vec_id") % 20 == 0, sample=1500).collect()
    got = defaultdict(list)
    for r in sorted(found, key=lambda r: (r.query_id, r.rank)):
        got[r.query_id].append((r.vec_id, r.score))
    assert got.keys() == set(range(0, 3000, 20)) and all(len(x) == 20 for x in got.values())
    hits = 0
    for q, near in got.items():
        scores = (vectors * vectors[q]).sum(axis=1)
        scores[q] = -np.inf
        best = np.lexsort((np.arange(3000), -scores))[:20]
        hits += len({int(i) for i in best} & {i for i, _ in near})
        assert near == sorted(near, key=lambda x: (-x[1], x[0]))
        assert all(s == pytest.approx(scores[i], abs=1e-12) for i, s in near)
    assert hits >= 0.9 * 20 * len(got)


def test_no_task_holds_more_than_a_block_of_queries(spark, monkeypatch):
    sizes = spark.sparkContext.accumulator(0)
    monkeypatch.setattr(neighbours, "BLOCK", 50)
    whole = neighbours.top

    def top(queries, query_ids, vectors, ids, k):
        sizes.add(int(len(queries) > 100 or len(vectors) > 100))
        return whole(queries, query_ids, vectors, ids, k)

    monkeypatch.setattr(neighbours, "top", top)
    vectors = np.random.default_rng(2).normal(size=(400, 4))
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = neighbours.nearest(rows, F.lit(True), k=3, parts=1).collect()
    scores = vectors @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    best = np.argsort(-scores, axis=1)[:, :3]
    assert {(r.query_id, r.rank): r.vec_id for r in found} == {(q, k + 1): best[q, k] for q in range(400) for k in range(3)}
    assert sizes.value == 0


def test_few_vectors_all_return(spark):
    few = spark.createDataFrame([(0, [1.0, 0.0]), (1, [1.0, 1.0]), (2, [0.5, 0.0])], "vec_id long, embedding array<float>")
    found = neighbours.nearest(few, F.col("vec_id") == 0).collect()
    assert [(r.rank, r.vec_id, r.score) for r in sorted(found, key=lambda r: r.rank)] == [(1, 1, 1.0), (2, 2, 0.5)]
    assert neighbours.nearest(few.limit(0), F.col("vec_id") == 0).count() == 0
