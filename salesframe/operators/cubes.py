"""Sales over every combination of dimensions, the largest lines, and order value quantiles from stored sketches."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesframe.functions.measures import year_month
from salesframe.operators.quality import latest_rows

#: Size parameter of the quantile sketches; ranks are off by about 0.4 % at most.
SKETCH_K = 800


def current_lines(lines: DataFrame, spellings: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """The current version of every line, with month and the canonical spellings of ``dimensions``.

    ``spellings`` is a stored ``dimension_spellings`` table.
    """
    found = latest_rows(lines).withColumn("month", year_month("order_date"))
    for dimension in dimensions:
        names = spellings.where(F.col("dimension") == dimension).select(F.col("spelling").alias(dimension), F.col("canonical").alias("_text"))
        found = found.join(names, dimension, "left").withColumn(dimension, F.col("_text")).drop("_text")
    return found


def sales_cube(current: DataFrame, dimensions: Sequence[str] = ("region", "segment", "category", "month")) -> DataFrame:
    """Lines, orders, sales and profit for every group of every subset of ``dimensions``.

    ``grouped_by`` names the subset, which tells a subtotal from a group of NULLs. Lines are added
    up once per finest group and order. Sums then roll up from a few rows, and each order counts
    itself once in every group it touches, so distinct orders need no shuffle of their own.
    """
    dimensions = list(dimensions)
    subsets = [c for n in range(len(dimensions) + 1) for c in combinations(dimensions, n)]
    fine = current.groupBy("order_id", *dimensions).agg(
        F.count("*").alias("line_count"), F.sum("sales").alias("total_sales"), F.sum("profit").alias("total_profit"))

    def groups(cell) -> list:
        return [F.struct(F.lit(",".join(s)).alias("grouped_by"), *[
            (cell(d) if d in s else F.lit(None).cast("string")).alias(d) for d in dimensions]) for s in subsets]

    sums = fine.groupBy(*dimensions).agg(*[F.sum(c).alias(c) for c in ("line_count", "total_sales", "total_profit")]) \
        .select(F.inline(F.array(*groups(F.col))), "line_count", F.lit(0).cast("long").alias("order_count"), "total_sales", "total_profit")
    cells = fine.where("order_id is not null").groupBy("order_id").agg(F.collect_set(F.struct(*dimensions)).alias("cells"))
    touched = F.array_distinct(F.flatten(F.transform("cells", lambda c: F.array(*groups(lambda d: c[d])))))
    nothing = F.lit(None).cast("double")
    orders = cells.select(F.inline(touched)).select(
        "*", F.lit(0).cast("long").alias("line_count"), F.lit(1).cast("long").alias("order_count"),
        nothing.alias("total_sales"), nothing.alias("total_profit"))
    return sums.unionByName(orders).groupBy("grouped_by", *dimensions).agg(
        *[F.sum(c).alias(c) for c in ("line_count", "order_count", "total_sales", "total_profit")])


def largest_lines(current: DataFrame, places: int = 10) -> DataFrame:
    """The lines with the ``places`` greatest sales of every region and month; equal sales share a place.

    The rank limit applies in each task before the shuffle, so no group is sorted whole.
    """
    rank = F.rank().over(Window.partitionBy("region", "month").orderBy(F.desc("sales")))
    return current.where("sales is not null").withColumn("sales_rank", rank).where(F.col("sales_rank") <= places).select(
        "region", "month", F.col("sales_rank").cast("long").alias("sales_rank"), "row_id", "order_id", "customer_id",
        "product_id", "product_name", "sales", "profit")


def value_summaries(current: DataFrame) -> DataFrame:
    """One quantile sketch of order values per month and segment, with the number of orders."""
    values = current.where("order_id is not null and month is not null and segment is not null and sales is not null") \
        .groupBy("month", "segment", "order_id").agg(F.sum("sales").alias("value"))
    return values.groupBy("month", "segment").agg(
        F.count("*").alias("order_count"), F.kll_sketch_agg_double("value", F.lit(SKETCH_K)).alias("values"))


def value_quantiles(summaries: DataFrame, period) -> DataFrame:
    """Median and 95th percentile order value per ``period`` (a column over ``month``) and segment, from summaries alone."""
    merged = summaries.groupBy(period.alias("period"), "segment").agg(
        F.sum("order_count").alias("order_count"), F.kll_merge_agg_double("values", F.lit(SKETCH_K)).alias("values"))
    return merged.select("period", "segment", "order_count", *[
        F.kll_sketch_get_quantile_double("values", F.lit(p)).alias(name) for p, name in ((0.5, "median_value"), (0.95, "p95_value"))])
