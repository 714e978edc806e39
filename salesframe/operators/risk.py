"""Where sales and returns concentrate: the largest customers and the products returned too often."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def customer_totals(lines: DataFrame) -> DataFrame:
    """Rounded sales and profit per customer, largest sales first, with the sorted slice (``part``) each row is in.

    Write the result before passing it to :func:`customer_concentration`: slices are only fixed once stored.
    """
    def total(column: str) -> Column:
        return F.coalesce(F.sum(column), F.lit(0.0))

    return lines.where("customer_id is not null").groupBy("customer_id").agg(
        F.round(total("sales"), 2).alias("total_sales"), total("profit").alias("total_profit"),
    ).orderBy(F.desc("total_sales"), "customer_id").withColumn("part", F.spark_partition_id())


def customer_concentration(totals: DataFrame, lines: DataFrame) -> DataFrame:
    """Each customer's rank and share of all sales and profit, alone and with all larger customers.

    ``totals`` is a stored :func:`customer_totals` table. Ranks and running sums are taken within
    its slices and shifted by the sums of the slices before, so no task holds all customers.
    Shares are of all lines, those without a customer included, and NULL if the whole is 0.
    """
    whole = lines.agg(F.sum("sales").alias("total_sales"), F.sum("profit").alias("total_profit")).first()
    shares = {"sales": "total_sales", "profit": "total_profit"}
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per slice
    offsets = totals.groupBy("part").agg(F.count("*").alias("n"), *[F.sum(c).alias(f"_{k}") for k, c in shares.items()]) \
        .select("part", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"{c}_before") for c in ("n", "_sales", "_profit")])
    inside = Window.partitionBy("part").orderBy(F.desc("total_sales"), "customer_id")
    running = inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def share(amount: Column, column: str) -> Column:
        return F.try_divide(amount * 100, F.lit(whole[column]).cast("double"))

    ranked = totals.select("*", F.row_number().over(inside).alias("_place"),
                           *[F.sum(c).over(running).alias(f"_{k}_here") for k, c in shares.items()]).join(offsets, "part")
    return ranked.select(
        "customer_id", (F.col("_place") + F.col("n_before")).alias("customer_rank"), "total_sales", "total_profit",
        *[share(F.col(c), c).alias(f"{k}_share_pct") for k, c in shares.items()],
        *[share(F.col(f"_{k}_here") + F.col(f"_{k}_before"), c).alias(f"cumulative_{k}_share_pct") for k, c in shares.items()],
    ).orderBy("customer_rank")


def product_return_risk(lines: DataFrame, returns: DataFrame, z: float = 1.96) -> DataFrame:
    """Return rate per product with its Wilson score interval, and whether it departs from the usual rate.

    An order counts once per product, and is returned if any return record has its id. The
    risk is high or low only if the whole interval lies above or below the rate of all orders.
    """
    marked = returns.select("order_id").where("order_id is not null").distinct().withColumn("_returned", F.lit(True))
    rates = [F.count("order_id").alias("orders"), F.count("_returned").alias("returned_orders")]
    usual = lines.select("order_id").distinct().join(marked, "order_id", "left").agg(*rates).first()
    usual_rate = F.lit(usual["returned_orders"] / usual["orders"] if usual["orders"] else None).cast("double")
    products = lines.where("product_id is not null").select("product_id", "order_id").distinct() \
        .join(marked, "order_id", "left").groupBy("product_id").agg(*rates)
    n = F.nullif(F.col("orders"), F.lit(0)).cast("double")
    rate = F.col("returned_orders") / n
    middle = (rate + z * z / (2 * n)) / (1 + z * z / n)
    margin = z / (1 + z * z / n) * F.sqrt(rate * (1 - rate) / n + z * z / (4 * n * n))
    low, high = (F.when(n.isNotNull(), x) for x in (F.greatest(middle - margin, F.lit(0.0)), F.least(middle + margin, F.lit(1.0))))
    return products.select(
        "product_id", "orders", "returned_orders", F.round(F.col("returned_orders") * 100 / n, 2).alias("return_rate_pct"),
        F.round(low * 100, 2).alias("low_pct"), F.round(high * 100, 2).alias("high_pct"),
        F.when(low > usual_rate, "high").when(high < usual_rate, "low").otherwise("normal").alias("risk"))
