"""Return reports: order lines joined to the raw return records.

Return records are joined on ``order_id`` by exact text; NULL matches
nothing. A record's flag is true when its text, trimmed and ignoring case,
is yes, y, true, t or 1.

Two grains are offered:

* ``grain="row"`` pairs each line with every return record of its order,
  so a line whose order has k records counts k times in sums and means
  (what a plain SQL left join of lines to return records computes).
* ``grain="order"`` counts each line once: it is *matched* when its order
  has any record and *returned* when any record's flag is true.

Plan shape. The records are first collapsed to one row per order
(``return_rows`` n, ``true_rows`` t). For grouped reports the lines are
pre-aggregated per (group, order) before any shuffle, then joined to that
per-order table: a line stands for ``w`` joined rows (n, or 1 without a
match) of which ``t`` are true, so

* a sum of x over joined rows is ``sum(x * w)``,
* a sum of x over true rows is ``sum(x * t)``,
* a mean divides such a sum by the matching count of non-NULL values,

which gives the joined-row numbers without materialising a many-to-many
join. Distinct order counts come for free: after the pre-aggregation every
(group, order) pair is one row. The only wide shuffles are the partial
aggregates and the one join on ``order_id``; a hot order or a run of NULL
ids is collapsed map-side before it can skew a task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesframe.functions.flags import flag_is_true, parse_flag
from salesframe.functions.measures import percent_of, year_month

ROW = "row"
ORDER = "order"


def _check_grain(grain: str) -> None:
    if grain not in (ROW, ORDER):
        raise ValueError(f"grain must be 'row' or 'order', not {grain!r}")


def order_return_counts(returns: DataFrame) -> DataFrame:
    """One row per non-NULL order id: ``return_rows`` and ``true_rows``."""
    return (
        returns.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.count(F.lit(1)).alias("return_rows"),
            F.count_if(flag_is_true("returned")).alias("true_rows"),
        )
    )


def return_flags_by_order(returns: DataFrame) -> DataFrame:
    """Return records collapsed per order id as stored (NULL ids form one group).

    Record count, true-flag count, the flag itself and the first and last
    record times.
    """
    return (
        returns.groupBy("order_id")
        .agg(
            F.count(F.lit(1)).alias("return_rows"),
            F.count_if(flag_is_true("returned")).alias("true_rows"),
            F.min("logged_at").alias("first_logged_at"),
            F.max("logged_at").alias("last_logged_at"),
        )
        .select(
            "order_id", "return_rows", "true_rows",
            (F.col("true_rows") > 0).alias("returned"),
            "first_logged_at", "last_logged_at",
        )
    )


def typed_returns(returns: DataFrame) -> DataFrame:
    """Return records with the flag text turned into a boolean (NULL when unrecognised)."""
    return returns.select("order_id", parse_flag("returned").alias("returned"), "logged_at")


def unrecognised_flags(returns: DataFrame) -> DataFrame:
    """Return records whose flag is neither yes nor no (NULL and empty included), with the text as delivered."""
    return returns.where(parse_flag("returned").isNull()).select("order_id", "returned", "logged_at")


def orphan_returns(returns: DataFrame, lines: DataFrame) -> DataFrame:
    """Return order ids that match no order line, with their record counts.

    Both sides are reduced to distinct order ids by partial aggregation
    before the anti join, so neither shuffle carries raw rows.
    """
    per_order = returns.groupBy("order_id").agg(F.count(F.lit(1)).alias("return_rows"))
    line_orders = lines.select("order_id").where(F.col("order_id").isNotNull()).distinct()
    return per_order.join(line_orders, "order_id", "left_anti")


# ---------------------------------------------------------------- row outputs

LINE_STATUS_COLUMNS = ("order_id", "order_date", "ship_mode", "sales", "profit", "category")


# Tasks that share one order's lines in a join with the per-order counts.
SALTS = 16


def with_counts(lines: DataFrame, counts: DataFrame, how: str, key: str = "order_id") -> DataFrame:
    """Lines joined to their order's return counts, the lines of a hot order (or of none) dealt to ``SALTS`` tasks.

    The counts have one row per order and are repeated once per salt. They grow with the orders, so
    both sides are shuffled: a broadcast would hold every repetition in the driver.
    """
    salted = lines.withColumn("_salt", F.pmod(F.xxhash64(*lines.columns), F.lit(SALTS)).cast("int"))
    repeated = counts.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    return salted.join(repeated.hint("merge"), [key, "_salt"], how).drop("_salt")


def return_status(lines: DataFrame, returns: DataFrame, grain: str = ROW) -> DataFrame:
    """Every line labelled ``Returned`` or ``Not Returned``.

    At row grain a line whose order has k return records yields k rows, one
    per record (``Returned`` for true flags); a line without records yields
    one ``Not Returned`` row. At order grain each line yields one row.
    """
    _check_grain(grain)
    counts = order_return_counts(returns)
    joined = with_counts(lines.select(*LINE_STATUS_COLUMNS), counts, "left")
    true_rows = F.coalesce(F.col("true_rows"), F.lit(0))
    if grain == ROW:
        joined = joined.withColumn(
            "_record", F.explode(F.sequence(F.lit(1).cast("long"), F.coalesce(F.col("return_rows"), F.lit(1).cast("long"))))
        )
        returned = F.col("_record") <= true_rows
    else:
        returned = true_rows > 0
    return joined.select(
        *LINE_STATUS_COLUMNS,
        F.when(returned, F.lit("Returned")).otherwise(F.lit("Not Returned")).alias("return_status"),
    )


def high_value_returns(lines: DataFrame, returns: DataFrame, threshold: float = 1000.0,
                       grain: str = ROW) -> DataFrame:
    """Returned lines with sales strictly above ``threshold``, largest first.

    At row grain a line appears once per true return record; at order grain
    once. The sales filter reaches the parquet scan.
    """
    _check_grain(grain)
    counts = order_return_counts(returns).where(F.col("true_rows") > 0)
    joined = with_counts(lines.where(F.col("sales") > F.lit(threshold)).select(
        "order_id", "sales", "profit", "order_date", "ship_mode"
    ), counts, "inner")
    if grain == ROW:
        joined = joined.withColumn("_record", F.explode(F.sequence(F.lit(1).cast("long"), F.col("true_rows"))))
    return joined.select(
        "order_id", "sales", "profit", "order_date", "ship_mode", F.lit(True).alias("returned")
    ).orderBy(F.col("sales").desc())


# -------------------------------------------------------------- grouped reports

def weighted_order_groups(lines: DataFrame, returns: DataFrame, by: Sequence[str],
                          grain: str = ROW) -> DataFrame:
    """Lines pre-aggregated per (``by``, order_id) and weighted by their return records.

    Columns: the ``by`` keys, order_id, ``_sales``/``_profit`` (sums),
    ``_n_sales``/``_n_profit`` (non-NULL counts), ``_w`` (joined rows each
    line stands for), ``_t`` (true rows among them) and ``_matched``.
    """
    _check_grain(grain)
    per_order = lines.groupBy(*by, "order_id").agg(
        F.sum("sales").alias("_sales"),
        F.count("sales").alias("_n_sales"),
        F.sum("profit").alias("_profit"),
        F.count("profit").alias("_n_profit"),
    )
    joined = per_order.join(order_return_counts(returns), "order_id", "left")
    if grain == ROW:
        w = F.coalesce(F.col("return_rows"), F.lit(1).cast("long"))
        t = F.coalesce(F.col("true_rows"), F.lit(0).cast("long"))
    else:
        w = F.lit(1).cast("long")
        t = F.when(F.col("true_rows") > 0, F.lit(1).cast("long")).otherwise(F.lit(0).cast("long"))
    return joined.select(
        *by, "order_id", "_sales", "_n_sales", "_profit", "_n_profit",
        w.alias("_w"), t.alias("_t"), F.col("return_rows").isNotNull().alias("_matched"),
    )


def weighted_total(x: str) -> Column:
    """Sum of x over all joined rows."""
    return F.sum(F.col(x) * F.col("_w"))


def returned_total(x: str) -> Column:
    """Sum of x over joined rows with a true flag; 0 when the group also has other rows.

    Mirrors SUM(CASE WHEN flag THEN x ELSE 0 END).
    """
    return F.coalesce(
        F.sum(F.when(F.col("_t") > 0, F.col(x) * F.col("_t"))),
        F.when(F.bool_or(F.col("_w") > F.col("_t")), F.lit(0.0)),
    )


def rate_columns() -> list[Column]:
    """Distinct orders and matched orders of a group of :func:`weighted_order_groups` rows."""
    return [
        F.count("order_id").alias("total_orders"),
        F.count(F.when(F.col("_matched"), F.col("order_id"))).alias("returned_orders"),
    ]


def with_return_rate(df: DataFrame) -> DataFrame:
    """Add return_rate_pct = round(returned_orders x 100 / total_orders, 2)."""
    return df.withColumn("return_rate_pct", percent_of("returned_orders", "total_orders"))


def return_sales_by(lines: DataFrame, returns: DataFrame, by: str = "ship_mode", grain: str = ROW) -> DataFrame:
    """Return rate and sales before and after returns per ``by``, highest rate first."""
    agg = weighted_order_groups(lines, returns, [by], grain).groupBy(by).agg(
        *rate_columns(),
        weighted_total("_sales").alias("total_sales_before_return"),
        returned_total("_sales").alias("returned_sales"),
    )
    return with_return_rate(agg).select(
        by, "total_orders", "returned_orders", "return_rate_pct", "total_sales_before_return", "returned_sales",
        (F.col("total_sales_before_return") - F.col("returned_sales")).alias("total_sales_after_return"),
    ).orderBy(F.col("return_rate_pct").desc_nulls_last())


def return_values_by(lines: DataFrame, returns: DataFrame, by: str = "segment", grain: str = ROW) -> DataFrame:
    """Return rate, mean line value and mean returned line value per ``by``, highest rate first."""
    agg = weighted_order_groups(lines, returns, [by], grain).groupBy(by).agg(
        *rate_columns(),
        F.try_divide(weighted_total("_sales"), F.sum(F.col("_n_sales") * F.col("_w"))).alias("avg_order_value"),
        F.try_divide(
            F.sum(F.when(F.col("_t") > 0, F.col("_sales") * F.col("_t"))),
            F.sum(F.col("_n_sales") * F.col("_t")),
        ).alias("avg_returned_order_value"),
    )
    return with_return_rate(agg).select(
        by, "total_orders", "returned_orders", "return_rate_pct", "avg_order_value", "avg_returned_order_value",
    ).orderBy(F.col("return_rate_pct").desc_nulls_last())


def return_profit_by(lines: DataFrame, returns: DataFrame, by: str = "category", grain: str = ROW) -> DataFrame:
    """Return rate, sales, profit and (signed) profit on returned lines per ``by``, highest rate first."""
    agg = weighted_order_groups(lines, returns, [by], grain).groupBy(by).agg(
        *rate_columns(),
        weighted_total("_sales").alias("total_sales"),
        weighted_total("_profit").alias("total_profit"),
        returned_total("_profit").alias("lost_profit_from_returns"),
    )
    return with_return_rate(agg).select(
        by, "total_orders", "returned_orders", "return_rate_pct", "total_sales", "total_profit",
        "lost_profit_from_returns",
    ).orderBy(F.col("return_rate_pct").desc_nulls_last())


def return_impact_by(lines: DataFrame, returns: DataFrame, by: str = "category", grain: str = ROW) -> DataFrame:
    """Returned sales, lost profit and its share of total profit per ``by``, largest loss first."""
    agg = weighted_order_groups(lines, returns, [by], grain).groupBy(by).agg(
        weighted_total("_sales").alias("total_sales"),
        weighted_total("_profit").alias("total_profit"),
        returned_total("_sales").alias("returned_sales"),
        returned_total("_profit").alias("lost_profit_due_to_return"),
    )
    return agg.select(
        by, "total_sales", "total_profit", "returned_sales", "lost_profit_due_to_return",
        percent_of("lost_profit_due_to_return", "total_profit").alias("profit_loss_pct"),
    ).orderBy(F.col("lost_profit_due_to_return").desc_nulls_last())


def monthly_return_rate(lines: DataFrame, returns: DataFrame) -> DataFrame:
    """Per order month: orders, returned orders, return rate and returned sales (each line once)."""
    dated = lines.select(year_month("order_date").alias("month"), "order_id", "sales", "profit")
    agg = weighted_order_groups(dated, returns, ["month"], ORDER).groupBy("month").agg(
        *rate_columns(), returned_total("_sales").alias("returned_sales"),
    )
    return with_return_rate(agg).select(
        "month", "total_orders", "returned_orders", "return_rate_pct", "returned_sales"
    ).orderBy(F.col("month").asc_nulls_first())


def order_summary(lines: DataFrame, returns: DataFrame) -> DataFrame:
    """One row per order id: line rows, sales, profit, first date, smallest customer id, returned.

    The line aggregate and the per-order return table are both hash
    partitioned on order_id, so the join adds no shuffle of its own.
    """
    per_order = lines.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("line_rows"),
        F.sum("sales").alias("total_sales"),
        F.sum("profit").alias("total_profit"),
        F.min("order_date").alias("order_date"),
        F.min("customer_id").alias("customer_id"),
    )
    returned = order_return_counts(returns).where(F.col("true_rows") > 0).select(
        "order_id", F.lit(True).alias("_returned")
    )
    return per_order.join(returned, "order_id", "left").select(
        "order_id", "line_rows", "total_sales", "total_profit", "order_date", "customer_id",
        F.coalesce(F.col("_returned"), F.lit(False)).alias("returned"),
    )


def approx_return_sales_by(lines: DataFrame, returns: DataFrame, by: str = "ship_mode",
                           sketch_lg_k: int = 14) -> DataFrame:
    """``return_sales_by`` at row grain with HyperLogLog sketch distinct order counts.

    Sales columns stay exact. The lines are joined once to the per-order
    return table and then aggregated with mergeable sketches (2^k buckets;
    k=14 gives about 0.8% standard error, and small counts are kept exactly),
    so no exact-distinct shuffle on (group, order) is needed.
    """

    def estimate(c: Column) -> Column:
        return F.hll_sketch_estimate(F.hll_sketch_agg(c, sketch_lg_k))

    joined = lines.select(by, "order_id", "sales").join(order_return_counts(returns), "order_id", "left")
    w = F.coalesce(F.col("return_rows"), F.lit(1).cast("long"))
    t = F.coalesce(F.col("true_rows"), F.lit(0).cast("long"))
    agg = joined.groupBy(by).agg(
        estimate(F.col("order_id")).alias("total_orders"),
        estimate(F.when(F.col("return_rows").isNotNull(), F.col("order_id"))).alias("returned_orders"),
        F.sum(F.col("sales") * w).alias("total_sales_before_return"),
        F.coalesce(F.sum(F.when(t > 0, F.col("sales") * t)), F.when(F.bool_or(w > t), F.lit(0.0))).alias("returned_sales"),
    )
    return with_return_rate(agg).select(
        by, "total_orders", "returned_orders", "return_rate_pct", "total_sales_before_return", "returned_sales",
        (F.col("total_sales_before_return") - F.col("returned_sales")).alias("total_sales_after_return"),
    ).orderBy(F.col("return_rate_pct").desc_nulls_last())
