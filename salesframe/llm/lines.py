"""Repeated lines across a corpus, found by MinHash and checked exactly."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesframe.llm.common import possible, result_of, slices_of, stored, unused
from salesframe.llm.components import connected_components
from salesframe.llm.pieces import forget

#: Characters in a shingle; a shorter line is one shingle. One changed character breaks as many shingles.
SHINGLE = 8
#: Two lines at this Jaccard similarity of their shingle sets are the same line.
ALIKE = 0.8
#: 12 bands of 4 minima: lines at 0.8 share a band with a chance of 99.8 %.
BANDS, ROWS = 12, 4
#: Lines on which the shingles' frequencies are estimated.
SAMPLE = 20_000
#: Lines that a task knows to have signed already.
REMEMBERED = 500_000
#: Lines of a band that are all compared with each other; those of larger bands are first paired by rare shingles.
LARGE = 1_000
#: 64-bit numbers in a sketch, which rules out most pairs of lines.
ODD = [f"odd_{i}" for i in range(16)]
SKETCH = ", ".join(f"{c} long" for c in ODD)
BLANKS = " \t\n\v\f\r"
_M = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.random.default_rng(3).integers(1, 2**63, ROWS, dtype=np.uint64) | np.uint64(1)


def line_key(line: str) -> int:
    """A signed 64-bit hash of a line, the one that Spark's ``xxhash64`` gives."""
    value = xxhash.xxh64_intdigest(line.encode(), 42)
    return value - (value >> 63 << 64)


def shingle_hashes(lines: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all lines' shingles, line after line, and how many each line has."""
    padded = [x if len(x) >= SHINGLE else x.ljust(SHINGLE, "\0") for x in lines]
    codes = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32).astype(np.uint64)
    sizes = np.array([len(x) for x in padded])
    hashes, width, part, size, power = None, 0, codes, 1, _M
    while size <= SHINGLE:  # hashes of 1, 2, 4 and 8 characters, joined to the shingle's length
        if SHINGLE & size:
            hashes = part if hashes is None else part[:len(part) - width] * _M**np.uint64(width) + hashes[size:]
            width += size
        part, size, power = part[:-size] * power + part[size:], 2 * size, np.uint64(int(power) ** 2 % 2**64)
    ends = np.cumsum(sizes)
    valid = np.ones(len(codes), bool)
    for back in range(1, SHINGLE):
        valid[ends - back] = False
    hashes = hashes[valid[:len(hashes)]]
    hashes = (hashes ^ (hashes >> np.uint64(31))) * _M
    return hashes ^ (hashes >> np.uint64(29)), sizes - SHINGLE + 1


def signatures(lines: list[str]) -> np.ndarray:
    """Band keys of each line, a row of ``BANDS`` signed numbers.

    Every shingle is hashed once; the hash picks one of the signature's bins, which keeps its
    smallest value. A bin that stays empty borrows from the next filled one.
    """
    hashes, sizes = shingle_hashes(lines)
    bins = BANDS * ROWS
    place = np.repeat(np.arange(len(lines)) * bins, sizes) + (hashes % np.uint64(bins)).astype(np.int64)
    table = np.full(len(lines) * bins, np.iinfo(np.uint64).max, np.uint64)
    np.minimum.at(table, place, hashes)
    table = table.reshape(len(lines), bins)
    empty = table == np.iinfo(np.uint64).max
    thin = np.flatnonzero(empty.any(axis=1))
    filled, holes = table[thin], empty[thin]
    own = filled.copy()
    for step in range(1, bins):
        if not holes.any():
            break
        borrowed = np.roll(own, -step, axis=1)
        take = holes & ~np.roll(empty[thin], -step, axis=1)
        filled[take] = borrowed[take] + np.uint64(step)
        holes &= ~take
    table[thin] = filled
    keys = (table.reshape(-1, BANDS, ROWS) * _MIX).sum(axis=2, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64) * _M
    return (keys ^ (keys >> np.uint64(32))).view(np.int64)


def signed_lines(docs: DataFrame) -> DataFrame:
    """One row for every line with a character other than white space: its place, key and band keys.

    Of equal lines in a partition mostly the first alone has band keys.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        forget()
        signed: set[int] = set()  # a line repeated in this partition needs no second signature
        for batch in batches:
            signed = signed if len(signed) < REMEMBERED else set()
            ids, texts = batch["doc_id"].to_numpy(), [t or "" for t in batch["text"]]
            for a, b in slices_of(texts, 200_000):  # the arrays of a slice fit the processor's cache
                rows = [(i, line_key(t), n, x) for i, t in zip(range(a, b), texts[a:b])
                        for n, x in enumerate(t.split("\n")) if x.strip(BLANKS)]
                if rows:
                    owners, keys, numbers, lines = zip(*rows)
                    names = [line_key(x) for x in lines]
                    new = {n: x for n, x in zip(names, lines) if n not in signed}
                    signed |= new.keys()
                    bands = dict(zip(new, signatures(list(new.values())))) if new else {}
                    yield pd.DataFrame({"doc_id": ids[list(owners)], "text_key": keys, "line_no": numbers,
                                        "line": names, "bands": [bands.pop(n, ()) for n in names]})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(
        run, f"doc_id {kind}, text_key long, line_no int, line long, bands array<long>")


@lru_cache(64)
def shingles(line: str) -> set[str]:
    return {line[i:i + SHINGLE] for i in range(max(1, len(line) - SHINGLE + 1))}


def alike(a: str, b: str) -> bool:
    """Whether the Jaccard similarity of two lines' shingle sets reaches ``ALIKE``."""
    x, y = shingles(a), shingles(b)
    if min(len(x), len(y)) < ALIKE * max(len(x), len(y)):
        return False
    both = len(x & y)
    return both >= ALIKE * (len(x) + len(y) - both)


def contents(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The text (``content``) of each ``line`` key in ``wanted``, the size of its shingle set and its parities.

    A common line is reduced to one in each task first.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["content"].tolist()
            for a, b in slices_of(texts, 200_000):
                size, odd = sketches(texts[a:b])
                yield batch.iloc[a:b].assign(size=size, **dict(zip(ODD, odd.T)))

    lines = docs.select(F.explode(F.split("text", "\n")).alias("content")).select(F.xxhash64("content").alias("line"), "content")
    found = possible(lines, "line", wanted).groupBy("line").agg(F.first("content").alias("content"))
    return stored(found.join(wanted, "line").select("line", "content")
                  .mapInPandas(run, f"line long, content string, size int, {SKETCH}"), "contents")


def may_be_alike(x: str, y: str) -> str:
    """The condition that neither sizes nor parities rule out that two rows' lines are alike; true for all that are."""
    differ = " + ".join(f"bit_count({x}.{c} ^ {y}.{c})" for c in ODD)
    return f"""least({x}.size, {y}.size) + 1e-6D >= {ALIKE}D * greatest({x}.size, {y}.size)
        and ({differ}) * {1 + ALIKE}D <= {1 - ALIKE}D * ({x}.size + {y}.size) + 1e-6D"""


def checked(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Those pairs (a, b) of line keys whose lines are alike, by their whole ``texts``."""
    x, y = texts.alias("x"), texts.alias("y")
    both = pairs.join(x, F.expr("a = x.line")).join(y, F.expr(f"b = y.line and {may_be_alike('x', 'y')}")) \
        .select("a", "b", F.col("x.content").alias("text_a"), F.col("y.content").alias("text_b"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.loc[[alike(a, b) for a, b in zip(batch["text_a"], batch["text_b"])], ["a", "b"]]

    return stored(both.mapInPandas(run, "a long, b long"), "alike")


def parities(owner: np.ndarray, hashes: np.ndarray, n: int) -> np.ndarray:
    """64-bit numbers for each of ``n`` shingle sets, whose bits tell if an odd number of shingles falls on them.

    Two sets' numbers differ in no more bits than there are shingles that only one of them has.
    """
    bits = 64 * len(ODD)
    bit = (hashes >> np.uint64(40)) % np.uint64(bits)
    odd = np.bincount(owner * bits + bit.astype(np.int64), minlength=n * bits).astype(np.uint8) & 1
    return np.packbits(odd.reshape(n, bits), axis=1).view(np.int64)


def sketches(lines: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The size of each line's shingle set, and the set's parities."""
    hashes, sizes = shingle_hashes(lines)
    owner = np.repeat(np.arange(len(lines)), sizes)
    order = np.lexsort((hashes, owner))
    hashes = hashes[order]  # owners are in order already
    new = np.append(True, (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1]))
    return np.bincount(owner[new], minlength=len(lines)), parities(owner[new], hashes[new], len(lines))


def rare_shingles(lines: list[str], common: np.ndarray) -> tuple[np.ndarray, ...]:
    """(line, shingle, rank, size, parities): the rarest shingles of each line, so many that alike lines share one.

    Lines whose sets share ``ALIKE`` of their shingles can't differ in more than the rest, so one
    of the first (1 - ``ALIKE``) * size + 1 is shared, whatever the order, if it is the same for
    all lines. ``common`` counts shingles by hash and puts the rare ones first.
    """
    hashes, sizes = shingle_hashes(lines)
    owner = np.repeat(np.arange(len(lines)), sizes)
    order = np.lexsort((hashes, common[(hashes % np.uint64(len(common))).astype(np.int64)], owner))
    hashes, owner = hashes[order], owner[order]
    new = np.append(True, (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1]))
    hashes, owner = hashes[new], owner[new]
    size, odd = np.bincount(owner, minlength=len(lines)), parities(owner, hashes, len(lines))
    rank = np.arange(len(owner)) - np.repeat(np.cumsum(size) - size, size)
    size = size[owner]
    first = rank <= size - np.ceil(ALIKE * size - 1e-9)
    owner = owner[first]
    return owner, hashes[first].view(np.int64), rank[first], size[first], odd[owner]


def close_pairs(lines: DataFrame, texts: DataFrame) -> DataFrame:
    """Pairs (line, head) of ``lines`` (line, root) with different roots, among them all that are alike.

    Lines are paired if they share a rare shingle and neither their sizes, its ranks nor the
    parities of their shingles rule out that they are alike.
    """
    share = min(1.0, SAMPLE / max(texts.count(), 1))
    drawn = texts.where(F.pmod(F.xxhash64("line"), F.lit(1_000_000)) < int(share * 1_000_000)).select("content").limit(2 * SAMPLE)
    common = np.zeros(1 << 18, np.int64)  # only puts shingles in order, so a sample is enough
    for a, b in slices_of(sample := [r.content for r in drawn.collect()]):
        common += np.bincount((shingle_hashes(sample[a:b])[0] % np.uint64(len(common))).astype(np.int64), minlength=len(common))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            names, roots, contents = batch["line"].to_numpy(), batch["root"].to_numpy(), batch["content"].tolist()
            for a, b in slices_of(contents, 200_000):
                owner, shingle, rank, size, odd = rare_shingles(contents[a:b], common)
                yield pd.DataFrame({"shingle": shingle, "line": names[a:b][owner], "root": roots[a:b][owner], "rank": rank, "size": size,
                                    **dict(zip(ODD, odd.T))})

    rare = stored(lines.join(texts.withColumnRenamed("line", "_line"), F.col("line") == F.col("_line")).select("line", "root", "content")
                  .mapInPandas(run, f"shingle long, line long, root long, rank int, size int, {SKETCH}"), "rare")
    shared = stored(rare.groupBy("shingle").agg(F.min("root").alias("low"), F.max("root").alias("high"), F.mode("root").alias("main"))
                    .where("low < high").select("shingle", "main"), "shared")
    rare = stored(possible(rare, "shingle", shared).join(shared, "shingle"), "rare")
    x, y = rare.where("root <> main").alias("x"), rare.alias("y")  # lines of the largest component needn't meet each other
    return x.join(y, F.expr(f"""x.shingle = y.shingle and x.root <> y.root and (y.root = y.main or x.line < y.line)
        and least(x.size - x.rank, y.size - y.rank) * {1 + ALIKE}D >= {ALIKE}D * (x.size + y.size) - 1e-6D
        and {may_be_alike("x", "y")}""")) \
        .select("x.line", F.col("y.line").alias("head"))


def remaining_pairs(placed: DataFrame, texts: DataFrame) -> DataFrame:
    """Pairs (line, head) of lines with different roots, among them all alike ones that share a band of ``placed``.

    Up to ``LARGE`` lines of a band are compared with each other, so the work grows with the lines. Lines
    of larger bands are paired by their rare shingles. Two lines that share several bands meet in the first one only.
    """
    mixed = stored(placed.groupBy("band", "root").agg(F.count("*").alias("n")).groupBy("band").agg(
        F.max_by("root", "n").alias("main"), F.sum("n").alias("n"), F.count("*").alias("roots")).where("roots > 1").drop("roots"), "mixed")
    rest = stored(possible(placed, "band", mixed).join(mixed, "band"), "rest")
    small = rest.where(F.col("n") <= LARGE).groupBy("line", "root").agg(F.collect_list(F.struct("band", "main")).alias("places"))
    sketched = stored(small.join(texts.drop("content"), "line").withColumn("place", F.explode("places")).select(
        "line", "root", "size", *ODD, "place.*",
        F.filter("places.band", lambda band: band < F.col("place.band")).alias("earlier")), "sketched")
    x, y = sketched.where("root <> main").alias("x"), sketched.alias("y")  # lines of the largest component needn't meet each other
    near = x.join(y, F.expr(f"""x.band = y.band and x.root <> y.root and (y.root = y.main or x.line < y.line)
        and {may_be_alike('x', 'y')} and not arrays_overlap(x.earlier, y.earlier)""")) \
        .select("x.line", F.col("y.line").alias("head"))
    large = rest.where(F.col("n") > LARGE).select("line", "root").distinct()
    return near if large.isEmpty() else near.unionAll(close_pairs(large, texts))


def same_lines(lines: DataFrame, docs: DataFrame) -> DataFrame:
    """(node, root) for lines that others resemble; lines are the same if their roots are equal.

    Each band compares its lines with one of them, another one in every band, which joins
    large groups of variants in a few comparisons a line. Lines of bands that still hold
    different components are then compared with each other, so every two alike lines that
    share a band are in one component.
    """
    banded = lines.select("line", F.explode("bands").alias("band"))
    heads = stored(banded.groupBy("band").agg(
        F.min(F.col("line").bitwiseXOR(F.col("band"))).alias("low"), F.count("*").alias("n"))
        .where("n > 1").select("band", F.col("low").bitwiseXOR(F.col("band")).alias("head")), "heads")
    members = stored(possible(banded, "band", heads).join(heads, "band").where("line <> head").distinct(), "members")
    texts = contents(docs, stored(members.select(F.explode(F.array("line", "head")).alias("line")).distinct(), "wanted"))
    links = checked(_pairs(members.select("line", "head")), texts)
    roots = connected_components(links)
    placed = stored(members.join(roots.withColumnRenamed("node", "line"), "line", "left")
                    .select("band", "line", F.coalesce("root", "line").alias("root")), "placed")
    more = checked(_pairs(remaining_pairs(placed, texts)), texts)
    if more.isEmpty():
        return roots
    # Only the components found so far are joined further; a line without one stands for itself.
    ends = [roots.select(F.col("node").alias(x), F.col("root").alias(f"{x}_root")) for x in "ab"]
    between = more.join(ends[0], "a", "left").join(ends[1], "b", "left") \
        .select(F.coalesce("a_root", "a").alias("a"), F.coalesce("b_root", "b").alias("b"))
    joined = connected_components(between).select(F.col("node").alias("root"), F.col("root").alias("joined"))
    alone = joined.join(roots, joined["root"] == roots["node"], "left_anti").select(F.col("root").alias("node"), F.col("joined").alias("root"))
    return roots.join(joined, "root", "left").select("node", F.coalesce("joined", "root").alias("root")).unionAll(alone)


def _pairs(compared: DataFrame) -> DataFrame:
    """Each pair of lines to be compared once, as (a, b)."""
    return stored(compared.select(F.least("line", "head").alias("a"), F.greatest("line", "head").alias("b")).distinct(), "pairs")


def repeated_lines(docs: DataFrame) -> DataFrame:
    """(doc_id, text_key, repeats) of the documents that hold repeats of other lines.

    ``repeats`` lists each line number (from 0) to be dropped with the place of the line that
    stays: the first of its kind by document id, null ids first, and line number.
    """
    lines = stored(signed_lines(docs), "lines")
    roots = result_of("roots", same_lines, lines, docs).withColumnRenamed("node", "line")
    place = F.struct("doc_id", "text_key", "line_no")
    classed = stored(lines.drop("bands").join(roots, "line", "left")
                     .select("doc_id", "text_key", "line_no", F.coalesce("root", "line").alias("root")), "classed")
    first = stored(classed.groupBy("root").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1"), "first")
    return classed.join(first, "root").where(~place.eqNullSafe(F.col("first"))) \
        .groupBy("doc_id", "text_key").agg(F.collect_set(F.struct(
            "line_no", F.col("first.doc_id").alias("kept_doc_id"), F.col("first.line_no").alias("kept_line_no"))).alias("repeats"))


def keep_lines(text: str, dropped: set[int]) -> str:
    """The text without the lines of these numbers."""
    return "\n".join(x for n, x in enumerate(text.split("\n")) if n not in dropped)


def deduplicated(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text) with every line kept once in the whole corpus, and its ``repeats``.

    Lines are the same if 0.8 of their 8-character shingles are shared, directly or through a
    chain of such lines; one stays, and the rest go from their texts. Lines of white space
    only stay. Rows of equal id and text count as one document and stay alike. Null texts stay
    null, and a text all of whose lines are repeats becomes empty. A column named ``repeats``
    is replaced.
    """
    own, key = unused(docs, "_id", "_key")
    found = result_of("repeats", repeated_lines, docs).select(F.col("doc_id").alias(own), F.col("text_key").alias(key), "repeats")
    docs = docs.drop("repeats")
    joined = docs.join(found, F.col("doc_id").eqNullSafe(F.col(own)) & (F.xxhash64("text") == F.col(key)), "left")

    @F.pandas_udf("string")
    def without(texts: pd.Series, repeats: pd.Series) -> pd.Series:
        return pd.Series([None if r is None else keep_lines(t, set(r)) for t, r in zip(texts, repeats)], dtype=object)

    shorter = without(F.when(F.col("repeats").isNotNull(), F.col("text")), "repeats.line_no")  # other texts stay in the JVM
    return joined.withColumn("text", F.when(F.col("repeats").isNull(), F.col("text")).otherwise(shorter)) \
        .select(*docs.columns, "repeats")
