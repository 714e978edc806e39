"""Near-duplicate documents by SimHash, pairs discarded by their distances to pivots."""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesframe.llm.common import WORD, stored, unused
from salesframe.llm.components import connected_components

#: Upper-case ASCII letters to lower case; all other characters stay.
LOWER = {c: c + 32 for c in range(65, 91)}
#: Reference fingerprints whose distances stand for a fingerprint: the multiples of the 64-bit golden ratio.
PIVOTS = np.arange(1, 17, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
#: Fingerprints of one group compared in one task; larger groups are cut into tiles, compared pair by pair.
TILE = 4096


def fingerprint(text: str | None, shingle: int) -> int:
    """The 64 majority bits of the hashes of all word shingles of a text; 0 without words."""
    words = re.findall(WORD, (text or "").translate(LOWER))
    if not words:
        return 0
    data = " ".join(words).encode()
    gaps = np.flatnonzero(np.frombuffer(data, np.uint8) == 32).tolist() if len(words) > shingle else []
    starts, ends = [0, *(g + 1 for g in gaps)], [*gaps[shingle - 1:], len(data)]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(data[s:e], 42) for s, e in zip(starts, ends)], np.uint64)
    counts = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """doc_id and fingerprint (long: the 64 bits as a signed number) of every document's whole text."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = np.array([fingerprint(t, shingle) for t in batch["text"]], np.uint64)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "fingerprint": found.view(np.int64)})

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(run, f"doc_id {id_type}, fingerprint long")


def spanning_links(values: np.ndarray, table: np.ndarray, bits: int) -> list[tuple[int, int]]:
    """Index pairs that connect all fingerprints at ``bits`` or fewer differing bits, each group by a tree.

    Two fingerprints differ in at least as many bits as their distances to any pivot differ,
    so pairs whose rows of the distance ``table`` are further apart in one coordinate are
    discarded, and only the others have their own distance computed.
    """
    rest, found = np.arange(len(values)), []
    while len(rest) > 1:
        queue, rest = [rest[0]], rest[1:]
        while queue and len(rest):
            x = queue.pop()
            near = np.abs(table[rest] - table[x]).max(axis=1) <= bits
            near[near] = np.bitwise_count(values[rest[near]] ^ values[x]) <= bits
            found += [(x, y) for y in rest[near]]
            queue += rest[near].tolist()
            rest = rest[~near]
    return found


def block_masks(bits: int, extra: int = 3) -> list[int]:
    """Masks of which every pair of fingerprints within ``bits`` agrees on one at least.

    The 64 bits are cut into bits + extra blocks; differing bits touch at most ``bits`` of
    them, so some choice of ``extra`` blocks is untouched.
    """
    edges = np.linspace(0, 64, bits + extra + 1).round().astype(int)
    blocks = [((1 << int(b - a)) - 1) << int(a) for a, b in zip(edges, edges[1:])]
    return [sum(chosen) for chosen in combinations(blocks, extra)]


def near_links(prints: DataFrame, bits: int) -> DataFrame:
    """Links (a, b) that connect the distinct fingerprints within ``bits`` differing bits of each other.

    Groups are the fingerprints that agree on a mask's bits. A group beyond ``TILE`` rows is
    dealt into tiles and each pair of tiles compared in a task of its own, so a group's size
    bounds no task; only the links of a spanning tree leave a task, never all pairs.
    """
    signed = [m - (1 << 64) if m >> 63 else m for m in block_masks(bits)]
    keyed = prints.select("fingerprint", F.posexplode(F.array(*[F.lit(m) for m in signed])).alias("mask_no", "mask")) \
        .select("fingerprint", F.xxhash64("mask_no", F.col("fingerprint").bitwiseAND(F.col("mask"))).alias("block"))
    shared = stored(keyed.groupBy("block").agg(F.count("*").alias("n")).where("n > 1"), "blocks")
    tiles = F.ceil(F.col("n") / TILE).cast("int")
    own = F.pmod(F.xxhash64("fingerprint"), tiles).cast("int")
    members = keyed.join(shared, "block").withColumn("tiles", tiles).withColumn("own", own) \
        .select("block", "fingerprint", "own", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("other")) \
        .select("block", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "fingerprint")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept = None
        for batch in batches:
            rows = batch if kept is None else pd.concat([kept, batch])
            group = rows[["block", "i", "j"]].to_numpy()
            cuts = np.flatnonzero((group[1:] != group[:-1]).any(axis=1)) + 1
            last = cuts[-1] if len(cuts) else 0
            kept = rows.iloc[last:]  # its group may go on in the next batch
            yield links_of(rows["fingerprint"].to_numpy()[:last], cuts[:-1])
        if kept is not None:
            yield links_of(kept["fingerprint"].to_numpy(), np.array([], int))

    def links_of(values: np.ndarray, cuts: np.ndarray) -> pd.DataFrame:
        table = np.bitwise_count(values.view(np.uint64)[:, None] ^ PIVOTS).astype(np.int8)
        pairs = []
        for part, rows in zip(np.split(values, cuts), np.split(table, cuts)):
            pairs += [(part[x], part[y]) for x, y in spanning_links(part.view(np.uint64), rows, bits)]
        return pd.DataFrame(pairs, columns=["a", "b"], dtype="int64")

    return members.repartition("block", "i", "j").sortWithinPartitions("block", "i", "j") \
        .mapInPandas(run, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = 3, bits: int = 3) -> DataFrame:
    """doc_id, fingerprint and component_id of every row of ``docs`` (doc_id, text).

    Documents are linked if their fingerprints differ in at most ``bits`` bits, and share a
    component if a chain of links joins them; component_id is the component's smallest doc_id.
    Null and empty texts have fingerprint 0 and are linked like any other. Repeated rows all
    return; null ids return too and count for a component's id only if it has no other.
    """
    prints = stored(fingerprints(docs, shingle), "fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct")
    roots = connected_components(near_links(distinct, bits)).withColumnRenamed("node", "fingerprint")
    linked = distinct.join(roots, "fingerprint")
    smallest = linked.groupBy("root").agg(F.min("first_id").alias("least_id"))
    labels = stored(
        distinct.join(linked.join(smallest, "root").select("fingerprint", "least_id"), "fingerprint", "left")
        .select("fingerprint", F.coalesce("least_id", "first_id").alias("component_id")),
        "classes",
    )
    return prints.join(labels, "fingerprint").select("doc_id", "fingerprint", "component_id")


def first_of_each(docs: DataFrame, shingle: int = 3, bits: int = 3) -> DataFrame:
    """``docs`` without near duplicates: of each component one row stays, with the smallest id that it has.

    Of rows that share this id, texts and repeated rows alike, one stays too.
    """
    row, component, place = unused(docs, "_row", "_component", "_place")
    keyed = docs.withColumn(row, F.xxhash64(F.col("doc_id").isNull(), "doc_id", F.col("text").isNull(), "text"))
    classes = near_duplicates(keyed.select(F.col(row).alias("doc_id"), "text"), shingle, bits) \
        .select(F.col("doc_id").alias(row), F.col("component_id").alias(component)).distinct()
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", row))[row]
    kept = stored(keyed.select("doc_id", row).distinct().join(classes, row).groupBy(component).agg(first.alias(row)).select(row), "kept")
    one = F.row_number().over(Window.partitionBy(row).orderBy(row))
    return keyed.join(kept, row, "left_semi").withColumn(place, one).where(F.col(place) == 1).select(*docs.columns)
