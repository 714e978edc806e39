"""Ranked search over a corpus, with range-maximum tables that bound what an interval of documents can score."""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesframe.llm.common import numbered, slices_of, stored
from salesframe.llm.terms import terms_of

#: Items searched in one pass over the corpus; more items take more passes.
ITEMS = 1_000
#: Documents and postings of one block, whose tables are in memory at a time. A document's postings are never cut.
BLOCK_DOCS, BLOCK_POSTINGS = 8_192, 500_000
#: Intervals split at once, the most promising first.
SPLITS = 256
#: Stands for a missing doc_id, which ranks last among equal scores.
NO_ID = np.iinfo(np.int64).max


def postings(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """doc_id, n_terms, and the numbers and counts of the ``vocabulary`` terms of every whole text."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = shared.value.get
        for batch in batches:
            texts = batch["text"].to_pylist()
            for start, end in slices_of([t or "" for t in texts]):
                sizes, found, counts = [], [], []
                for text in texts[start:end]:
                    terms = terms_of(text)
                    known = np.fromiter(map(number, terms, repeat(-1)), np.int32, len(terms))
                    known, often = np.unique(known[known >= 0], return_counts=True)
                    sizes.append(len(terms))
                    found.append(known)
                    counts.append(often.astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"][start:end], pa.array(sizes, pa.int64()), pa.array(found, pa.list_(pa.int32())),
                     pa.array(counts, pa.list_(pa.int32()))], ["doc_id", "n_terms", "terms", "counts"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_terms long, terms array<int>, counts array<int>")


def term_weights(found: DataFrame, size: int) -> tuple[np.ndarray, int, int]:
    """The weight of each of ``size`` terms, the number of documents with a term, and that of all terms."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(size, np.int64)
        for batch in batches:
            held += np.bincount(batch["terms"].flatten(), minlength=size)
        terms = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(terms), pa.array(held[terms])], ["term", "docs"])

    corpus = found.agg(F.count_if(F.col("n_terms") > 0), F.sum("n_terms")).first()
    n_docs, n_terms = corpus[0], corpus[1] or 0
    weights = np.zeros(size, np.int64)
    for term, docs in found.select("terms").mapInArrow(run, "term long, docs long").groupBy("term").agg(F.sum("docs")).collect():
        weights[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * docs + 1)))
    return weights, n_docs, n_terms


class Block:
    """Posting lists of some documents, with a sparse table of range maxima over each list."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray, per_doc: np.ndarray, terms: np.ndarray,
                 counts: np.ndarray, weights: np.ndarray) -> None:
        """``lengths`` are the documents' length factors, ``per_doc`` the numbers of their postings."""
        order = np.argsort(ids, kind="stable")  # so that the first document of an interval has its smallest id
        place = np.empty(len(ids), np.int64)
        place[order] = np.arange(len(ids))
        self.ids, self.bits = ids[order], max(1, int(len(ids)).bit_length())
        doc = np.repeat(place, per_doc)
        impact = weights[terms] * ((1_000_000_000 * counts) // (1000 * counts + 8 * np.repeat(lengths, per_doc)))
        keys = (terms << self.bits) + doc
        by_list = np.argsort(keys)
        self.keys = keys[by_list]
        # An entry holds the impact and, in its low bits, the document counted down: the first of equal ones is the maximum.
        level = ((impact << self.bits) + (1 << self.bits) - 1 - doc)[by_list]
        longest = int(np.bincount(terms).max()) if len(terms) else 0
        levels, width = [level], 1
        while 2 * width <= longest:
            level = level.copy()
            np.maximum(level[:-width], level[width:], out=level[:-width])
            levels.append(level)
            width *= 2
        self.maxima = np.stack(levels)
        self.log = np.frexp(np.arange(longest + 1))[1] - 1

    def tops(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """The largest entries of posting ranges, 0 for empty ones."""
        filled = last > first
        level = self.log[np.where(filled, last - first, 1)]
        low = np.where(filled, first, 0)
        high = np.where(filled, last - (1 << level), 0)
        return np.where(filled, np.maximum(self.maxima[level, low], self.maxima[level, high]), 0)

    def search(self, terms: np.ndarray, repeats: np.ndarray, best: list[tuple[int, int]], k: int) -> list[tuple[int, int]]:
        """``best``, the k best of (-score, doc_id) so far, with this block's documents.

        No document of an interval scores more than the sum of its terms' maxima there. The
        intervals of the highest bounds are split at the document of their largest impact, which is
        scored, until no interval can hold a better document.
        """
        base = terms << self.bits
        ends = np.searchsorted(self.keys, np.stack([base, base + (1 << self.bits)]))
        first, last, low = ends[:1], ends[1:], np.zeros(1, np.int64)
        tops = self.tops(first, last)
        while True:
            bound = ((tops >> self.bits) * repeats).sum(axis=1)
            hopeful = bound > 0
            if len(best) == k:
                score, doc_id = -best[-1][0], best[-1][1]
                hopeful &= (bound > score) | (bound == score) & (self.ids[np.minimum(low, len(self.ids) - 1)] < doc_id)
            if not hopeful.any():
                return best
            first, last, low, tops, bound = (x[hopeful] for x in (first, last, low, tops, bound))
            chosen = np.zeros(len(bound), bool)
            chosen[np.argpartition(-bound, SPLITS)[:SPLITS] if len(bound) > SPLITS else slice(None)] = True

            largest = ((tops[chosen] >> self.bits) * repeats).argmax(axis=1)
            doc = (1 << self.bits) - 1 - (tops[chosen][np.arange(len(largest)), largest] & ((1 << self.bits) - 1))
            at = np.searchsorted(self.keys, base + doc[:, None])
            entry = np.minimum(at, len(self.keys) - 1)
            held = self.keys[entry] == base + doc[:, None]
            scores = ((self.maxima[0][entry] >> self.bits) * repeats * held).sum(axis=1)
            best = sorted([*best, *zip((-scores).tolist(), self.ids[doc].tolist())])[:k]

            new_first = np.concatenate([first[chosen], at + held])
            new_last = np.concatenate([at, last[chosen]])
            first, last = np.concatenate([first[~chosen], new_first]), np.concatenate([last[~chosen], new_last])
            low = np.concatenate([low[~chosen], low[chosen], doc + 1])
            tops = np.concatenate([tops[~chosen], self.tops(new_first, new_last)])


def _best_of_items(found: DataFrame, items: list[tuple[np.ndarray, np.ndarray]], weights: np.ndarray,
                   n_docs: int, n_terms: int, k: int) -> DataFrame:
    """item, doc_id and score of each task's k best documents for every item."""
    shared = found.sparkSession.sparkContext.broadcast((items, weights))

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
        for batch in batches:
            per_doc = batch["terms"].value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
            start = 0
            while start < len(per_doc):
                within = np.searchsorted(np.cumsum(per_doc[start : start + BLOCK_DOCS]), BLOCK_POSTINGS, "right")
                part = batch.slice(start, max(1, int(within)))
                start += len(part)
                terms, counts = (part[c].flatten().to_numpy().astype(np.int64) for c in ("terms", "counts"))
                if len(terms):
                    ids = part["doc_id"].fill_null(int(NO_ID)).to_numpy()
                    lengths = 25 + 75 * part["n_terms"].to_numpy() * n_docs // n_terms
                    yield Block(ids, lengths, per_doc[start - len(part) : start], terms, counts, shared.value[1])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list[list[tuple[int, int]]] = [[] for _ in shared.value[0]]
        for block in blocks(batches):
            for i, (terms, repeats) in enumerate(shared.value[0]):
                best[i] = block.search(terms, repeats, best[i], k)
        rows = [(i, None if doc_id == NO_ID else doc_id, -score) for i, b in enumerate(best) for score, doc_id in b]
        yield pa.RecordBatch.from_arrays(
            [pa.array([r[c] for r in rows], kind) for c, kind in enumerate((pa.int32(), pa.int64(), pa.int64()))],
            ["item", "doc_id", "score"])

    return found.mapInArrow(run, "item int, doc_id long, score long")


def top_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """item_id, rank, doc_id and score of the ``k`` best documents of ``docs`` for each row of ``items`` (item_id, text).

    A document's score adds up, over the item's terms, the term's rarity times its saturated
    frequency there, longer documents counting less; integers throughout. Equal scores rank by doc_id,
    missing ids last. Documents without a term of the item are never listed. Null and empty
    texts have no terms. Repeated item rows are answered once; repeated documents are listed each.
    Other columns are ignored.
    """
    spark = docs.sparkSession
    asked = stored(numbered(items.select("item_id", "text").distinct(), ["item_id", "text"],
                            [F.col("item_id"), F.col("text")], "item_no"), "items")
    results = spark.createDataFrame([], f"item_id {items.schema['item_id'].dataType.simpleString()}, rank int, doc_id long, score long")
    for start in range(0, asked.count(), ITEMS):
        block = asked.where(F.col("item_no").between(start, start + ITEMS - 1)).orderBy("item_no").select("item_no", "text").collect()
        texts = [terms_of(row.text) for row in block]
        vocabulary = {term: i for i, term in enumerate(sorted({t for terms in texts for t in terms}))}
        if not vocabulary:
            continue
        found = stored(postings(docs, vocabulary), "postings")
        weights, n_docs, n_terms = term_weights(found, len(vocabulary))
        numbers = [np.unique(np.array([vocabulary[t] for t in terms], np.int64), return_counts=True) for terms in texts]
        best = _best_of_items(found, numbers, weights, n_docs, n_terms, k)
        order = [F.desc("score"), F.asc_nulls_last("doc_id")]
        # Many tasks' results for one item are first reduced in slices, then as a whole.
        sliced = Window.partitionBy("item", F.pmod(F.xxhash64("doc_id"), F.lit(64))).orderBy(*order)
        ranked = best.withColumn("rank", F.row_number().over(sliced)).where(F.col("rank") <= k) \
            .withColumn("rank", F.row_number().over(Window.partitionBy("item").orderBy(*order))).where(F.col("rank") <= k)
        named = ranked.withColumn("item_no", F.col("item") + F.lit(start).cast("long")).join(asked, "item_no")
        results = results.unionAll(named.select("item_id", "rank", "doc_id", "score"))
    return results
