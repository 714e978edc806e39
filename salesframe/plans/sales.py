"""Sales, cost and profit jobs over a folder of store tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesframe.operators import sales as ops
from salesframe.sources.tables import order_lines


def monthly_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly line count, revenue and mean line value by order year-month."""
    return ops.monthly_revenue(order_lines(spark, tables_dir))


def sub_category_losses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which sub-categories lose money, with their discounts and share of loss-making lines."""
    return ops.sub_category_losses(order_lines(spark, tables_dir))


def sales_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total and mean line sales per region as stored, largest total first."""
    return ops.sales_by(order_lines(spark, tables_dir), "region")


def sales_by_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total and mean line sales per customer segment, smallest total first."""
    return ops.sales_by(order_lines(spark, tables_dir), "segment", ascending=True)


def sales_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total and mean line sales per product category, largest total first."""
    return ops.sales_by(order_lines(spark, tables_dir), "category")


def cost_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grand totals of sales, profit and cost."""
    return ops.cost_totals(order_lines(spark, tables_dir))


def cost_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean sales, profit and cost per line."""
    return ops.cost_averages(order_lines(spark, tables_dir))


def ship_mode_costs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean line sales, cost and profit per ship mode."""
    return ops.average_costs_by(order_lines(spark, tables_dir), "ship_mode")


MONTHLY_REVENUE_SQL = """
SELECT strftime(order_date, '%Y-%m') AS month, count(*) AS order_count,
       sum(sales) AS monthly_revenue, avg(sales) AS avg_order_value
FROM order_lines GROUP BY 1 ORDER BY 1 NULLS FIRST"""


def _sales_by_sql(key: str, direction: str) -> str:
    return f"""
SELECT {key}, sum(sales) AS total_sales, avg(sales) AS average_order_value
FROM order_lines GROUP BY {key} ORDER BY total_sales {direction}"""


SALES_BY_REGION_SQL = _sales_by_sql("region", "DESC NULLS LAST")
SALES_BY_SEGMENT_SQL = _sales_by_sql("segment", "ASC NULLS FIRST")
SALES_BY_CATEGORY_SQL = _sales_by_sql("category", "DESC NULLS LAST")

COST_TOTALS_SQL = """
SELECT sum(sales) AS total_sales, sum(profit) AS total_profit, sum(sales) - sum(profit) AS total_costs
FROM order_lines"""

COST_AVERAGES_SQL = """
SELECT avg(sales) AS average_sales, avg(profit) AS average_profit, avg(sales) - avg(profit) AS average_costs
FROM order_lines"""

SHIP_MODE_COSTS_SQL = """
SELECT ship_mode, avg(sales) AS average_order_value, avg(sales) - avg(profit) AS average_costs_per_order,
       avg(profit) AS average_profit_per_order
FROM order_lines GROUP BY ship_mode"""


def ship_delay_by_mode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days from order to shipment per ship mode, with lines shipped before their order."""
    return ops.ship_delay_by(order_lines(spark, tables_dir), "ship_mode")


def discount_profit_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales, profit, margin and loss-making lines per discount band."""
    return ops.discount_profit_bands(order_lines(spark, tables_dir))


SHIP_DELAY_BY_MODE_SQL = """
SELECT ship_mode, count(*) AS lines, avg(ship_date - order_date) AS avg_ship_days,
       max(ship_date - order_date) AS max_ship_days,
       count(*) FILTER (WHERE ship_date < order_date) AS shipped_before_order
FROM order_lines GROUP BY ship_mode ORDER BY ship_mode NULLS FIRST"""

DISCOUNT_PROFIT_BANDS_SQL = """
WITH b AS (
  SELECT *, CASE WHEN discount <= 0 THEN 'none' WHEN discount <= 0.2 THEN 'up to 20%'
                 WHEN discount <= 0.5 THEN 'up to 50%' WHEN discount IS NOT NULL THEN 'above 50%' END AS discount_band
  FROM order_lines)
SELECT discount_band, count(*) AS lines, sum(sales) AS total_sales, sum(profit) AS total_profit,
       CAST(round(CAST(sum(profit) / NULLIF(sum(sales), 0) * 100 AS DECIMAL(38, 10)), 2) AS DOUBLE) AS margin_pct,
       count(*) FILTER (WHERE profit < 0) AS loss_lines
FROM b GROUP BY discount_band"""
