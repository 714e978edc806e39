"""Sales, cost and profit reports over order lines.

Every row of the input counts, repeated and re-sent lines included, and all
averages are per line, not per distinct order. Cost is never stored: it is
sales minus profit. Group keys are taken as stored, so ``West`` and
``west`` are different groups and NULL is a group of its own.

Each report is one partial + final hash aggregation: the partial step runs
before the shuffle, so only one small row per group and task crosses the
network whatever the skew of the keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesframe.functions.measures import percent_of, year_month


def monthly_revenue(lines: DataFrame) -> DataFrame:
    """Line count, revenue and mean line value per order year-month, ascending.

    ``order_count`` counts lines, not distinct orders. Months without lines
    are not filled; lines without a date form the NULL month, sorted first.
    """
    return (
        lines.groupBy(year_month("order_date").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("order_count"),
            F.sum("sales").alias("monthly_revenue"),
            F.avg("sales").alias("avg_order_value"),
        )
        .orderBy(F.col("month").asc_nulls_first())
    )


def sales_by(lines: DataFrame, by: str, ascending: bool = False) -> DataFrame:
    """Total and mean line sales per value of ``by``.

    Sorted by the total, largest first unless ``ascending``.
    """
    total = F.col("total_sales")
    return (
        lines.groupBy(by)
        .agg(F.sum("sales").alias("total_sales"), F.avg("sales").alias("average_order_value"))
        .orderBy(total.asc_nulls_first() if ascending else total.desc_nulls_last())
    )


def cost_totals(lines: DataFrame) -> DataFrame:
    """Grand totals of sales and profit, and cost as the difference of the two sums."""
    return lines.agg(F.sum("sales").alias("total_sales"), F.sum("profit").alias("total_profit")).select(
        "total_sales", "total_profit", (F.col("total_sales") - F.col("total_profit")).alias("total_costs")
    )


def cost_averages(lines: DataFrame) -> DataFrame:
    """Mean sales and profit per line, and cost as the difference of the two means."""
    return lines.agg(F.avg("sales").alias("average_sales"), F.avg("profit").alias("average_profit")).select(
        "average_sales", "average_profit", (F.col("average_sales") - F.col("average_profit")).alias("average_costs")
    )


def average_costs_by(lines: DataFrame, by: str = "ship_mode") -> DataFrame:
    """Mean line sales, cost and profit per value of ``by`` (unsorted)."""
    return (
        lines.groupBy(by)
        .agg(F.avg("sales").alias("average_order_value"), F.avg("profit").alias("average_profit_per_order"))
        .select(
            by,
            "average_order_value",
            (F.col("average_order_value") - F.col("average_profit_per_order")).alias("average_costs_per_order"),
            "average_profit_per_order",
        )
    )


def ship_delay_by(lines: DataFrame, by: str = "ship_mode") -> DataFrame:
    """Days from order to shipment per value of ``by``: mean, largest, and lines shipped early.

    Lines missing either date are counted but have no delay; ``shipped_before_order``
    counts lines whose ship date precedes the order date (a data error upstream).
    """
    days = F.datediff("ship_date", "order_date")
    return lines.groupBy(by).agg(
        F.count(F.lit(1)).alias("lines"),
        F.avg(days).alias("avg_ship_days"),
        F.max(days).alias("max_ship_days"),
        F.count_if(days < 0).alias("shipped_before_order"),
    ).orderBy(F.col(by).asc_nulls_first())


# Discount bands, as (label, upper bound inclusive), in increasing order.
DISCOUNT_BANDS = (("none", 0.0), ("up to 20%", 0.2), ("up to 50%", 0.5), ("above 50%", float("inf")))


def discount_band(discount: str = "discount") -> F.Column:
    expr = None
    for label, upper in DISCOUNT_BANDS:
        cond = F.col(discount) <= F.lit(upper) if upper != float("inf") else F.col(discount).isNotNull()
        expr = (F.when if expr is None else expr.when)(cond, F.lit(label))
    return expr


def discount_profit_bands(lines: DataFrame) -> DataFrame:
    """Sales, profit, margin and loss-making lines per discount band, to show where discounts cost money."""
    agg = lines.groupBy(discount_band().alias("discount_band")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("sales").alias("total_sales"),
        F.sum("profit").alias("total_profit"),
        F.count_if(F.col("profit") < 0).alias("loss_lines"),
    )
    from salesframe.functions.measures import ratio_percent

    order = F.when(F.col("discount_band").isNull(), F.lit(len(DISCOUNT_BANDS)))
    for i, (label, _) in enumerate(DISCOUNT_BANDS):
        order = order.when(F.col("discount_band") == label, F.lit(i))
    return agg.select(
        "discount_band", "lines", "total_sales", "total_profit",
        ratio_percent("total_profit", "total_sales").alias("margin_pct"), "loss_lines",
    ).orderBy(order)


def sub_category_losses(lines: DataFrame) -> DataFrame:
    """Sales, profit, mean discount and share of loss-making lines per sub-category, largest loss first.

    Sub-categories are taken as stored, and NULL is one of them. ``loses_money`` marks a total
    profit below 0; lines without a profit count neither as a loss nor in the share's base.
    """
    agg = lines.groupBy("sub_category").agg(
        F.sum("sales").alias("total_sales"),
        F.sum("profit").alias("total_profit"),
        F.avg("discount").alias("mean_discount"),
        F.count_if(F.col("profit") < 0).alias("loss_lines"),
        F.count("profit").alias("profit_lines"),
    )
    return agg.select(
        "sub_category", "total_sales", "total_profit",
        F.coalesce(F.col("total_profit") < 0, F.lit(False)).alias("loses_money"), "mean_discount",
        percent_of("loss_lines", "profit_lines").alias("loss_line_share_pct"),
    ).orderBy(F.col("total_profit").asc_nulls_last())
