"""Helpers the corpus operators share: stored intermediate tables, numbering, text slices."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextvars import ContextVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesframe.session import fresh_dir

#: A word is a run of characters other than the six ASCII white-space characters.
WORD = r"[^\x20\x09-\x0D]+"


def corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One parquet table of a corpus folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


#: Spark's setting for removing a query's shuffle files when it ends, not when the driver collects garbage.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: Folders written by ``stored`` inside the current call of ``result_of``.
_steps: ContextVar[list[str] | None] = ContextVar("steps", default=None)


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    Cuts the lineage in a way that survives the loss of executors, and lets later joins
    start from a plain scan, whose skewed partitions adaptive execution can split. The
    shuffle files behind it go at once.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, label)
    if (steps := _steps.get()) is not None:
        steps.append(path)
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def result_of(label: str, work: Callable[..., DataFrame], *args) -> DataFrame:
    """The stored result of ``work(*args)``; the tables that it stored on the way are removed."""
    token = _steps.set([])
    try:
        result, steps = work(*args), _steps.get()
    finally:
        _steps.reset(token)
    kept = stored(result, label)
    context = kept.sparkSession.sparkContext
    for step in steps:
        path = context._jvm.org.apache.hadoop.fs.Path(step)
        path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)
    return kept


#: 64-bit words in the bit table of ``possible``.
WORDS = 1 << 19


def possible(rows: DataFrame, key: str, wanted: DataFrame) -> DataFrame:
    """The ``rows`` whose ``key`` is in ``wanted``, and some others, so that fewer rows reach the exact join.

    Keys (64-bit hashes) set one bit each in a table of at most ``WORDS`` rows of 64 bits, which
    is small enough to broadcast however many keys there are. The more keys, the more other rows stay.
    """
    def word(column: str) -> Column:
        return F.shiftrightunsigned(column, 6).bitwiseAND(WORDS - 1)

    def bit(column: str) -> Column:
        return F.expr(f"shiftleft(1L, cast({column} & 63 as int))")

    bits = wanted.groupBy(word(key).alias("_word")).agg(F.bit_or(bit(key)).alias("_bits"))
    return rows.withColumn("_word", word(key)).join(F.broadcast(bits), "_word") \
        .where(F.col("_bits").bitwiseAND(bit(key)) != 0).drop("_word", "_bits")


def numbered(df: DataFrame, key: list[str], order: list[Column], number: str,
             within: list[str] | None = None, rows: int | None = None) -> DataFrame:
    """Number the rows from 0 without gaps, in each group of ``within`` or over all rows.

    Rows are dealt into slices by a hash of ``key``, numbered by ``order`` inside a slice
    and shifted by the number of rows in the slices before it, so no task ever holds more
    than a slice, and the numbers depend only on the rows, not on how they are stored.
    ``rows`` is the row count if known; slices hold about a million rows beyond 256 slices.
    """
    within = within or []
    slices = max(256, (rows or 0) // 1_000_000)
    sliced = df.withColumn("_slice", F.pmod(F.xxhash64(*key), F.lit(slices)).cast("int"))
    groups = [*within, "_slice"]
    sizes = sliced.groupBy(*groups).agg(F.count("*").alias("_rows"))
    before = Window.partitionBy(*within).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*groups, F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    place = F.row_number().over(Window.partitionBy(*groups).orderBy(*order)) - 1
    return (
        sliced.withColumn("_place", place).join(offsets, groups)
        .withColumn(number, F.col("_offset") + F.col("_place"))
        .drop("_slice", "_place", "_offset")
    )


def tiled(rows: DataFrame, member: str, n: str, size: int) -> DataFrame:
    """``rows`` of groups with ``n`` members, in pairs of tiles (i, j) of about ``size`` members each.

    A member's rows stay together in the tile ``own`` and are repeated for each pair that holds
    it, so any two members of a group meet in one pair of tiles at least, however large the group.
    """
    tiles = F.ceil(F.col(n) / size).cast("int")
    return rows.withColumn("own", F.pmod(F.xxhash64(member), tiles).cast("int")) \
        .withColumn("other", F.explode(F.sequence(F.lit(0), tiles - 1))) \
        .withColumn("i", F.least("own", "other")).withColumn("j", F.greatest("own", "other")).drop("other", n)


def unused(df: DataFrame, *names: str) -> list[str]:
    """``names``, each with as many ``_`` before it as it takes to differ from all columns of ``df``."""
    taken, free = {c.lower() for c in df.columns}, []
    for name in names:
        while name in taken:
            name = f"_{name}"
        free.append(name)
    return free


def text_batches(batches: Iterator[pa.RecordBatch], size: int = 2_000_000) -> Iterator[pa.RecordBatch]:
    """``batches`` cut where their ``text`` columns pass ``size`` bytes, so few texts become Python objects at a time."""
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch["text"]).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < len(ends):
            end = max(start + 1, int(np.searchsorted(ends, size + (ends[start - 1] if start else 0), "right")))
            yield batch.slice(start, end - start)
            start = end


def slices_of(texts: list[str], chars: int = 2_000_000) -> Iterator[tuple[int, int]]:
    """Ranges of ``texts`` of about ``chars`` characters, so working arrays stay small; a text is never cut."""
    start = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > chars:
            yield start, i
            start, size = i, 0
        size += len(text)
    if start < len(texts):
        yield start, len(texts)
