"""Profiling and cleanup checks for loaded tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: So many keys are thinned out before a shuffle; any other key then holds less than a thousandth of the rows.
BUSIEST_KEYS = 1000


def preview(df: DataFrame, n: int = 10, order_by: Sequence[str | Column] | None = None) -> DataFrame:
    """Any ``n`` rows with all columns; the first ``n`` under ``order_by`` when given.

    With an ordering Spark plans a per-task top-n before the single merge
    (``TakeOrderedAndProject``), so no full sort happens.
    """
    if order_by:
        return df.orderBy(*order_by).limit(n)
    return df.limit(n)


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One (table_name, row_count) row per table; every row counts."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name, df in tables.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def null_counts(df: DataFrame, columns: Mapping[str, str] | None = None) -> DataFrame:
    """One row counting NULLs per column. Empty text is not NULL.

    ``columns`` maps output names to input columns; by default the three key ids.
    """
    columns = columns or {
        "null_order_ids": "order_id",
        "null_customer_ids": "customer_id",
        "null_product_ids": "product_id",
    }
    return df.agg(*[F.count_if(F.col(src).isNull()).alias(out) for out, src in columns.items()])


def duplicate_keys(df: DataFrame, keys: Sequence[str] = ("order_id",), count_name: str = "cnt") -> DataFrame:
    """Key values held by more than one row, with their row counts (NULL is one key)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name)).where(F.col(count_name) > 1)


def date_range(df: DataFrame, column: str = "order_date") -> DataFrame:
    """Earliest and latest non-NULL value of a date column."""
    return df.agg(F.min(column).alias("earliest_order"), F.max(column).alias("latest_order"))


def exact_duplicate_rows(lines: DataFrame, identity: Sequence[str] = ("row_id", "loaded_at")) -> DataFrame:
    """Rows delivered more than once with identical content, with their copy counts.

    Rows equal in ``identity`` (row id and load time) are equal in every
    column, so grouping on those two fixed-width keys finds the copies
    without hashing the wide text columns.
    """
    return (
        lines.groupBy(*identity)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def latest_rows(df: DataFrame, key: str = "row_id", version: str = "loaded_at") -> DataFrame:
    """The row with the greatest ``version`` per ``key``, all columns unchanged.

    Whole rows are sorted to find it, so they are dealt into shuffle partitions
    first: a task then holds one of these, however much of the table it read. The
    keys with the most rows lose their old versions before that, so a key with
    many versions never gathers in one task. Rows sharing key and version are
    identical, so the pick is unique.
    """
    cols = df.columns
    others = [c for c in cols if c != key]
    busiest = df.groupBy(F.col(key).alias("_key")).agg(F.count("*").alias("_rows"), F.max(version).alias("_newest")) \
        .orderBy(F.desc("_rows")).limit(BUSIEST_KEYS)
    rows = df.join(F.broadcast(busiest), F.col(key).eqNullSafe(F.col("_key")), "left") \
        .where(F.col("_newest").isNull() | (F.col(version) == F.col("_newest")))
    latest = rows.repartition(key).groupBy(key).agg(F.max_by(F.struct(*others), F.col(version)).alias("_row"))
    return latest.select(*[F.col(key) if c == key else F.col(f"_row.{c}").alias(c) for c in cols])


def missing_key_reason(ids: Sequence[tuple[str, str]] = (
    ("order_id", "null_order_id"),
    ("customer_id", "null_customer_id"),
    ("product_id", "null_product_id"),
)) -> Column:
    """The first failing NULL check as text, or NULL when all ids are present."""
    expr = None
    for column, reason in ids:
        expr = (F.when if expr is None else expr.when)(F.col(column).isNull(), F.lit(reason))
    return expr


def split_missing_keys(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split lines into (clean, quarantined) on NULL order, customer or product id.

    Clean rows are unchanged; quarantined rows keep row_id, loaded_at and the
    first failing check as ``reason``. Together they hold every input row.
    """
    tagged = lines.withColumn("_reason", missing_key_reason())
    clean = tagged.where(F.col("_reason").isNull()).drop("_reason")
    quarantined = tagged.where(F.col("_reason").isNotNull()).select(
        "row_id", "loaded_at", F.col("_reason").alias("reason")
    )
    return clean, quarantined


def late_loads(lines: DataFrame, late_days: int = 20) -> DataFrame:
    """Per load month (UTC): lines delivered, lines delivered more than ``late_days`` after their order.

    Measures how fresh the exports are; lines without an order date are never late.
    """
    utc_loaded = F.to_utc_timestamp(F.col("loaded_at"), F.current_timezone())
    late = F.datediff(F.to_date(utc_loaded), F.col("order_date")) > F.lit(late_days)
    from salesframe.functions.measures import percent_of

    agg = lines.groupBy(F.date_format(utc_loaded, "yyyy-MM").alias("load_month")).agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(late).alias("late_lines")
    )
    return agg.select("load_month", "lines", "late_lines", percent_of("late_lines", "lines").alias("late_pct")).orderBy(
        F.col("load_month").asc_nulls_first()
    )
