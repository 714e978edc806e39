"""Reproducible shuffling into shards by a Feistel permutation of the row numbers."""

from __future__ import annotations

from math import ceil, isqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesframe.llm.common import numbered, stored

ROUNDS = 4
#: Most walks back into range. The permuted square exceeds n rows by less than sqrt(n), so for
#: up to 1000 rows this many always suffice, and beyond that a longer walk has odds under 1e-47.
WALKS = 32


def permuted(number: Column, n: int, seed: int = 0) -> Column:
    """The place of row ``number`` (0 to n - 1) in a pseudo-random permutation of n rows.

    The number is written as (left, right) on a grid of about sqrt(n) by sqrt(n) cells; each
    Feistel round shifts one half by a hash of the other, which can be undone, so the whole
    is a permutation of the grid. Cells beyond n are permuted again until they fall below n.
    """
    n = max(n, 1)
    width = isqrt(n - 1) + 1
    height = ceil(n / width)

    def feistel(x: Column) -> Column:
        pair = F.struct((x % height).alias("l"), F.floor(x / height).cast("long").alias("r"))

        def turn(p: Column, k: Column) -> Column:
            right = F.pmod(p["r"] + F.pmod(F.xxhash64(p["l"], k, F.lit(seed)), F.lit(width)), F.lit(width))
            left = F.pmod(p["l"] + F.pmod(F.xxhash64(right, -k, F.lit(seed)), F.lit(height)), F.lit(height))
            return F.struct(left.cast("long").alias("l"), right.cast("long").alias("r"))

        rounds = F.array(*[F.lit(k + 1) for k in range(ROUNDS)])
        return F.aggregate(rounds, pair, turn, lambda p: p["r"] * height + p["l"])

    first = feistel(number.cast("long"))
    outside = width * height - n
    if not outside:
        return first
    walks = F.sequence(F.lit(1), F.lit(min(outside, WALKS)))
    return F.aggregate(walks, first, lambda x, _: F.when(x < n, x).otherwise(feistel(x)),
                       lambda x: F.when(x < n, x).otherwise(F.raise_error(F.lit("cycle walk too long")).cast("long")))


def shard_rows(df: DataFrame, shards: int, key: list[str], seed: int = 0) -> DataFrame:
    """Add ``shard`` (int) and ``slot`` (long): a shuffled place for every row of ``df``.

    Rows are numbered in an order that depends only on their ``key`` columns; the permuted
    number gives shard (remainder) and slot (quotient), so shard sizes differ by at most one,
    the slots of a shard have no gaps, and anyone who knows a row's number can compute its
    place without the table. Rows with equal keys (nulls included) are told apart by number;
    which of them comes first is open. An empty table gives an empty result; columns named
    ``shard`` or ``slot`` are replaced.
    """
    n = df.count()
    rows = numbered(df.drop("shard", "slot"), key, [F.col(k) for k in key], "_number", rows=n)
    place = permuted(F.col("_number"), n, seed)
    return (
        rows.withColumn("_place", place)
        .withColumn("shard", (F.col("_place") % shards).cast("int"))
        .withColumn("slot", F.floor(F.col("_place") / shards).cast("long"))
        .drop("_number", "_place")
    )


def shard_documents(docs: DataFrame, shards: int = 24, seed: int = 0) -> DataFrame:
    """Deal documents (doc_id, text) into shards of equal row counts.

    Returns doc_id, size (UTF-8 bytes of the text plus 8; a null text has none), text_crc32,
    law (``rows``: shard sizes differ by one row at most), shard, slot and grown_shard (null:
    under this law one more shard moves rows everywhere). Repeated rows are all kept.
    """
    facts = docs.select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
    )
    placed = shard_rows(stored(facts, "sizes"), shards, ["doc_id", "text_crc32", "size"], seed)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def write_shards(df: DataFrame, path: str, shards: int, key: list[str], seed: int = 0) -> None:
    """Write ``df`` as one folder per shard under ``path``, each shard's rows in slot order."""
    placed = shard_rows(df, shards, key, seed)
    placed.repartition(shards, "shard").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
