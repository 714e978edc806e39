"""Links between documents whose shingle sets are alike, by a join that treats small and large sets differently.

Small sets are joined on their subsets: two sets that share a subset as large as the overlap
they need are alike, and nothing is left to check. The number of subsets explodes with size, so
larger sets scan inverted lists of their rarest shingles, and candidates are checked exactly.
The size that divides the two is the one that makes the fewest rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesframe.llm.common import possible, slices_of, stored, tiled
from salesframe.llm.components import connected_components

#: Documents on which the order of shingles, rare ones first, is estimated. Any order gives the same links.
SAMPLE = 4_000
#: Common shingles that the order knows; all others count as rare.
COMMON = 500_000
#: No set above this size is joined on its subsets.
SMALL = 29
#: Members of one inverted list compared in one task; longer lists are cut into tiles.
TILE = 2_048
#: Sets compared exactly in one go; larger blocks of possibly alike sets are cut into tiles.
CHECKED = 256
_M = np.uint64(0x9E3779B97F4A7C15)


def shingle_set(text: str | None, shingle: int) -> np.ndarray:
    """Sorted 64-bit hashes of a text's distinct word shingles; a text of fewer words is one shingle."""
    words = (text or "").encode().lower().split()  # bytes: only A-Z change, and only ASCII white space divides
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    width = min(shingle, len(words))
    found = hashes[: len(words) - width + 1]
    for j in range(1, width):
        found = found * _M + hashes[j : len(words) - width + 1 + j]
    found = (found ^ (found >> np.uint64(32))) * _M
    return np.unique(found ^ (found >> np.uint64(29)))


def least_overlap(size: int | np.ndarray, percent: int) -> int | np.ndarray:
    """Shingles that a set of ``size`` shares at least with any set like it."""
    return -(-size * percent // 100)


def sketch(hashes: np.ndarray, percent: int) -> bytes:
    """Sums of the hashes in buckets, a byte each; sets differ in at least as many shingles as buckets.

    There are just more buckets than shingles in which sets that are alike can differ.
    """
    differing = 2 * len(hashes) * (100 - percent) // (100 + percent)
    buckets = 1 << max(5, (differing * 6 // 5).bit_length())
    low = (hashes & np.uint64(buckets - 1)).astype(np.int64)
    sums = np.bincount(low, (hashes >> np.uint64(40) & np.uint64(255)).astype(float), buckets)
    return (sums.astype(np.int64) & 255).astype(np.uint8).tobytes()


def _common_shingles(docs: DataFrame, shingle: int) -> tuple[np.ndarray, np.ndarray]:
    """Shingles that several documents of a sample hold, sorted, and how many hold them."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for text in batch["text"]:
                yield pd.DataFrame({"shingle": shingle_set(text, shingle).view(np.int64)})

    share = SAMPLE / max(SAMPLE, docs.count())
    drawn = docs.where(F.abs(F.xxhash64("text") % 1_000_000) < share * 1_000_000).select("text").distinct()
    counts = drawn.mapInPandas(run, "shingle long").groupBy("shingle").count().where("count > 1")
    rows = counts.orderBy(F.desc("count"), "shingle").limit(COMMON).toPandas()
    known = rows["shingle"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(known)
    return known[order], rows["count"].to_numpy(np.int64)[order]


def shingle_sets(docs: DataFrame, shingle: int, percent: int) -> DataFrame:
    """One row per document: doc_id, text_key, size, set_key, sketch and its rarest shingles.

    ``rare`` starts with the rarest. Sets that are alike share one of their first shingles,
    and only those are kept, except for small sets, whose shingles are all there.
    """
    known, counts = _common_shingles(docs, shingle)
    shared = docs.sparkSession.sparkContext.broadcast((known, counts))

    def row(text: str | None) -> tuple:
        hashes = shingle_set(text, shingle)
        size = len(hashes)
        keep = size if size <= SMALL else size - least_overlap(size, percent) + 1
        known, counts = shared.value
        often = np.zeros(size, np.int64)
        if len(known) and size:
            at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
            often = np.where(known[at] == hashes, counts[at], 0)
        rare = hashes[np.lexsort((hashes, often))[:keep]]
        return size, int(hashes.sum(dtype=np.uint64).view(np.int64)), sketch(hashes, percent), rare.view(np.int64)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].fillna("").tolist()
            for start, end in slices_of(texts):
                found = pd.DataFrame([row(t) for t in texts[start:end]], columns=["size", "set_key", "sketch", "rare"])
                yield pd.concat([batch[["doc_id", "text_key"]].iloc[start:end].reset_index(drop=True), found], axis=1)

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text").mapInPandas(
        run, f"doc_id {id_type}, text_key long, size long, set_key long, sketch binary, rare array<long>")


def boundary(sets: DataFrame, lists: DataFrame, percent: int) -> int:
    """The size up to which sets are joined on subsets: the one for which the fewest rows are made.

    A set costs as many rows as it has subsets, or as it meets in its inverted lists.
    """
    met = lists.where(F.col("size") <= 2 * SMALL).groupBy("size").agg(F.sum("n").alias("met"))
    rows = sets.where(F.col("size") <= 2 * SMALL).groupBy("size").count().join(met, "size", "left").collect()
    subsets = {r["size"]: r["count"] * sum(comb(r["size"], k) for k in range(r["size"] - least_overlap(r["size"], percent) + 1))
               for r in rows}
    scans = {r["size"]: r["met"] or 0 for r in rows}

    def cost(most: int) -> int:
        return sum(n for s, n in subsets.items() if s <= most) + sum(n for s, n in scans.items() if s >= least_overlap(most + 1, percent))

    return min(range(SMALL + 1), key=cost)


def subset_links(sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that connect all sets alike, for small sets with all their shingles.

    Every set lists its subsets of each size that may be an overlap. Of the sets with one
    subset, each is linked to the smallest: if any two of them are alike, both are like it.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), 256):
                rows = []
                for key, size, rare in batch.iloc[start : start + 256].itertuples(index=False):
                    values = [int(x) for x in rare]
                    for left_out in range(size - least_overlap(size, percent) + 1):
                        rows += [(key, size, size - left_out, (key - sum(x) + (1 << 63)) % (1 << 64) - (1 << 63))
                                 for x in combinations(values, left_out)]
                yield pd.DataFrame(rows, columns=["set_key", "size", "overlap", "subset"])

    subsets = stored(sets.select("set_key", "size", "rare").mapInPandas(
        run, "set_key long, size long, overlap long, subset long"), "subsets")
    least = subsets.groupBy("overlap", "subset").agg(F.min(F.struct("size", "set_key")).alias("least"), F.count("*").alias("n")).where("n > 1")
    alike = percent * (F.col("size") + F.col("least.size")) <= (100 + percent) * F.col("overlap")
    return subsets.join(least, ["overlap", "subset"]).where(alike & (F.col("set_key") != F.col("least.set_key"))) \
        .select(F.col("set_key").alias("a"), F.col("least.set_key").alias("b")).distinct()


def joined(labels: np.ndarray, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """``labels`` after each x and y have come to share one; a label is the smallest number of its group."""
    while True:
        one, other = labels[x], labels[y]
        apart = one != other
        if not apart.any():
            return labels
        labels = labels.copy()
        np.minimum.at(labels, np.maximum(one, other)[apart], np.minimum(one, other)[apart])
        while (labels[labels] != labels).any():
            labels = labels[labels]
        x, y = x[apart], y[apart]


def _close_pairs(rows: pd.DataFrame, percent: int, small: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers (x, y) of the pairs of each list that may be alike by size and sketch.

    ``rows`` are whole lists, each sorted by size.
    """
    group = np.cumsum((rows[["shingle", "i", "j"]].diff() != 0).any(axis=1).to_numpy())
    sizes = rows["size"].to_numpy()
    place = group * (1 << 32) + sizes
    ends = np.searchsorted(place, group * (1 << 32) + sizes * 100 // percent, "right")
    many = ends - np.arange(len(rows)) - 1
    sketches = rows["sketch"].tolist()
    lengths = np.array([len(s) for s in sketches])
    for length in np.unique(lengths):
        # A partner is at most 100 / percent times as large, so its sketch has this length or, to be folded, twice this.
        here = np.flatnonzero((lengths == length) | (lengths == 2 * length))
        where = np.zeros(len(rows), np.int64)
        where[here] = np.arange(len(here))
        table = np.stack([np.frombuffer(sketches[r], np.uint8).reshape(-1, length).sum(axis=0, dtype=np.uint8) for r in here])
        first = np.flatnonzero((lengths == length) & (many > 0))
        done = np.cumsum(many[first]) // max(1, 20_000_000 // length)
        for part in np.split(first, np.flatnonzero(np.diff(done)) + 1):
            x = np.repeat(part, many[part])
            y = x + 1 + np.arange(len(x)) - np.repeat(np.cumsum(many[part]) - many[part], many[part])
            x, y = x[sizes[y] > small], y[sizes[y] > small]
            apart = (table[where[x]] != table[where[y]]).sum(axis=1)
            near = apart * (100 + percent) <= (100 - percent) * (sizes[x] + sizes[y])
            yield x[near], y[near]


def _whole_groups(batches: Iterator[pd.DataFrame], group: list[str]) -> Iterator[pd.DataFrame]:
    """The rows of sorted batches, cut only where a new group begins."""
    kept = None
    for batch in batches:
        rows = batch if kept is None else pd.concat([kept, batch], ignore_index=True)
        last = (rows[group] == rows[group].iloc[-1]).all(axis=1).to_numpy()  # its group may go on in the next batch
        kept = rows[last].reset_index(drop=True)
        if not last.all():
            yield rows[~last].reset_index(drop=True)
    if kept is not None:
        yield kept


def scanned(members: DataFrame, percent: int, small: int) -> DataFrame:
    """Links (a, b) that connect the sets which share a list and may be alike by size and sketch.

    A list connects each of its sets to one other at most, so it makes no more links than it has members.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in _whole_groups(batches, ["shingle", "i", "j"]):
            labels = np.arange(len(rows))
            for x, y in _close_pairs(rows, percent, small):
                labels = joined(labels, x, y)
            keys, moved = rows["set_key"].to_numpy(), np.flatnonzero(labels != np.arange(len(rows)))
            yield pd.DataFrame({"a": keys[moved], "b": keys[labels[moved]]}).drop_duplicates()

    return members.repartition("shingle", "i", "j").sortWithinPartitions("shingle", "i", "j", "size").mapInPandas(run, "a long, b long")


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """How many elements every two of some sets share."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, often = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    several = often > 1
    owner, column = owner[several[column]], (np.cumsum(several) - 1)[column[several[column]]]
    order = np.argsort(column)
    owner, column = owner[order], column[order]
    shared = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(several.sum()), 4096):
        low, high = np.searchsorted(column, [start, start + 4096])
        held = np.zeros((len(sets), 4096), np.float32)
        held[owner[low:high], column[low:high] - start] = 1
        shared += held @ held.T
    return shared.astype(np.int64)


def checked(blocks: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that connect the sets of each block that are alike, all of them compared exactly.

    ``blocks`` has block, i, j, set_key and hashes, a block's tiles (i, j) each compared in one go.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in _whole_groups(batches, ["block", "i", "j"]):
            keys, hashes, links = rows["set_key"].to_numpy(), rows["hashes"].tolist(), []
            cuts = np.flatnonzero((rows[["block", "i", "j"]].diff() != 0).any(axis=1).to_numpy())
            for start, end in zip(cuts, [*cuts[1:], len(rows)]):
                sizes, shared = np.array([len(h) for h in hashes[start:end]]), overlaps(hashes[start:end])
                alike = (100 + percent) * shared >= percent * (sizes[:, None] + sizes)
                labels = joined(np.arange(end - start), *np.nonzero(alike))
                links += [(keys[start + x], keys[start + y]) for x, y in enumerate(labels.tolist()) if x != y]
            yield pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    return blocks.repartition("block", "i", "j").sortWithinPartitions("block", "i", "j").mapInPandas(run, "a long, b long")


def _fitting(lists: DataFrame, percent: int) -> DataFrame:
    """List members without those whose list holds no other set of about their size."""
    ratio = float(np.log(100.1 / percent))  # a partner is at most one size class away
    classed = lists.withColumn("class", F.floor(F.log("size") / ratio))
    near = classed.select("shingle", F.explode(F.sequence(F.col("class") - 1, F.col("class") + 1)).alias("class")) \
        .groupBy("shingle", "class").agg(F.count("*").alias("near")).where("near > 1").drop("near")
    return classed.join(near, ["shingle", "class"], "left_semi").drop("class")


def _set_links(docs: DataFrame, sets: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Links (a, b) that connect all distinct sets that are alike."""
    rare = sets.select("set_key", "size", F.posexplode("rare").alias("place", "shingle")) \
        .where(F.col("place") <= F.col("size") - F.ceil(F.col("size") * percent / 100)).drop("place")
    shared = rare.groupBy("shingle").agg(F.count("*").alias("n")).where("n > 1")
    lists = stored(possible(rare, "shingle", shared).join(shared, "shingle"), "inverted_lists")
    small = boundary(sets, lists, percent)
    least = int(least_overlap(small + 1, percent))
    members = tiled(_fitting(lists.where(F.col("size") >= least), percent), "set_key", "n", TILE).drop("own") \
        .join(sets.select("set_key", "sketch"), "set_key")
    blocks = connected_components(scanned(members, percent, small)) \
        .select(F.col("node").alias("set_key"), F.col("root").alias("block"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch.pop("text").tolist()
            for start, end in slices_of(texts):
                yield batch.iloc[start:end].assign(hashes=[shingle_set(t, shingle).view(np.int64) for t in texts[start:end]])

    sizes = blocks.groupBy("block").agg(F.count("*").alias("n"))
    placed = stored(tiled(blocks.join(sizes, "block"), "set_key", "n", CHECKED).drop("own")
                    .join(sets.select("set_key", "text_key"), "set_key"), "blocks")
    texts = possible(docs.select("text", F.xxhash64("text").alias("text_key")), "text_key", placed) \
        .groupBy("text_key").agg(F.first("text").alias("text"))
    hashes = placed.join(texts, "text_key").select("block", "i", "j", "set_key", "text") \
        .mapInPandas(run, "block long, i int, j int, set_key long, hashes array<long>")
    return checked(hashes, percent).unionAll(subset_links(sets.where(F.col("size") <= small), percent))


def similar_documents(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles and component_id of every row of ``docs`` (doc_id, text).

    A document's set holds the distinct shingles of its lower-cased words; one of fewer words is
    a single shingle. Two documents are linked if their sets share at least ``percent`` per cent of
    their union, and component_id is the smallest doc_id that links reach. Null, empty and blank texts have
    an empty set and are linked with nothing, so their component is their own id. Repeated rows all
    return; null ids return too and count for a component's id only if it has no other. Other
    columns are ignored.
    """
    if not 50 <= percent <= 100:
        raise ValueError("percent must lie between 50 and 100")
    docs = docs.select("doc_id", "text")
    rows = stored(shingle_sets(docs, shingle, percent), "shingle_sets")
    sets = stored(
        rows.where("size > 0").groupBy("set_key")
        .agg(*[F.first(c).alias(c) for c in ("size", "text_key", "sketch", "rare")], F.min("doc_id").alias("first_id")),
        "distinct_sets",
    )
    roots = connected_components(_set_links(docs, sets, shingle, percent)).withColumnRenamed("node", "set_key")
    rooted = sets.select("set_key", "first_id").join(roots, "set_key", "left").withColumn("root", F.coalesce("root", "set_key"))
    classes = stored(rooted.join(rooted.groupBy("root").agg(F.min("first_id").alias("component_id")), "root")
                     .select("set_key", "component_id"), "classes")
    own = F.when(F.col("size") == 0, F.col("doc_id")).otherwise(F.col("component_id"))
    return rows.select("doc_id", "size", "set_key").join(classes, "set_key", "left") \
        .select("doc_id", F.col("size").alias("n_shingles"), own.alias("component_id"))
