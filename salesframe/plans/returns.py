"""Return jobs over a folder of store tables, at row grain and at order grain."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesframe.operators import returns as ops
from salesframe.plans.sql import FLAG_TRUE, ORDER_JOIN_CTE, ROW_JOIN_CTE, rate
from salesframe.sources.tables import order_lines, return_marks


def _tables(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return order_lines(spark, tables_dir), return_marks(spark, tables_dir)


def return_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line labelled Returned / Not Returned, one row per matching return record."""
    return ops.return_status(*_tables(spark, tables_dir), grain=ops.ROW)


def return_status_order_grain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line labelled once as Returned / Not Returned."""
    return ops.return_status(*_tables(spark, tables_dir), grain=ops.ORDER)


def returns_by_ship_mode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return rate and sales before and after returns per ship mode (row grain)."""
    return ops.return_sales_by(*_tables(spark, tables_dir), by="ship_mode", grain=ops.ROW)


def returns_by_ship_mode_order_grain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return rate and sales before and after returns per ship mode (each line once)."""
    return ops.return_sales_by(*_tables(spark, tables_dir), by="ship_mode", grain=ops.ORDER)


def returns_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return rate and sales before and after returns per region (row grain)."""
    return ops.return_sales_by(*_tables(spark, tables_dir), by="region", grain=ops.ROW)


def returns_by_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return rate, mean line value and mean returned line value per segment (row grain)."""
    return ops.return_values_by(*_tables(spark, tables_dir), by="segment", grain=ops.ROW)


def returns_by_segment_order_grain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return rate, mean line value and mean returned line value per segment (each line once)."""
    return ops.return_values_by(*_tables(spark, tables_dir), by="segment", grain=ops.ORDER)


def returns_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return rate, sales, profit and profit on returned lines per category (row grain)."""
    return ops.return_profit_by(*_tables(spark, tables_dir), by="category", grain=ops.ROW)


def returns_by_category_order_grain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return rate, sales, profit and profit on returned lines per category (each line once)."""
    return ops.return_profit_by(*_tables(spark, tables_dir), by="category", grain=ops.ORDER)


def return_profit_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Returned sales, lost profit and its share of total profit per category (row grain)."""
    return ops.return_impact_by(*_tables(spark, tables_dir), by="category", grain=ops.ROW)


def return_profit_impact_order_grain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Returned sales, lost profit and its share of total profit per category (each line once)."""
    return ops.return_impact_by(*_tables(spark, tables_dir), by="category", grain=ops.ORDER)


def high_value_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Returned lines with sales above 1000, one row per true return record, largest first."""
    return ops.high_value_returns(*_tables(spark, tables_dir), threshold=1000.0, grain=ops.ROW)


def high_value_returns_order_grain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Returned lines with sales above 1000, each line once, largest first."""
    return ops.high_value_returns(*_tables(spark, tables_dir), threshold=1000.0, grain=ops.ORDER)


def return_flags_by_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return records collapsed to one row per order id."""
    return ops.return_flags_by_order(return_marks(spark, tables_dir))


def order_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per order: line rows, sales, profit, date, customer and returned flag."""
    return ops.order_summary(*_tables(spark, tables_dir))


def monthly_return_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly orders, returned orders, return rate and returned sales."""
    return ops.monthly_return_rate(*_tables(spark, tables_dir))


def orphan_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return order ids that match no order line, with their record counts."""
    lines, marks = _tables(spark, tables_dir)
    return ops.orphan_returns(marks, lines)


def approx_return_rate_by_ship_mode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return rates per ship mode from HyperLogLog sketch order counts, exact sales."""
    return ops.approx_return_sales_by(*_tables(spark, tables_dir), by="ship_mode", sketch_lg_k=14)


def _status_sql(cte: str) -> str:
    return f"""
WITH {cte}
SELECT order_id, order_date, ship_mode, sales, profit, category,
       CASE WHEN flag THEN 'Returned' ELSE 'Not Returned' END AS return_status
FROM j"""


def _sales_sql(cte: str, key: str) -> str:
    return f"""
WITH {cte}
SELECT {key}, count(DISTINCT order_id) AS total_orders, count(DISTINCT r_order_id) AS returned_orders,
       {rate('count(DISTINCT r_order_id)', 'count(DISTINCT order_id)')} AS return_rate_pct,
       sum(sales) AS total_sales_before_return,
       sum(CASE WHEN flag THEN sales ELSE 0 END) AS returned_sales,
       sum(sales) - sum(CASE WHEN flag THEN sales ELSE 0 END) AS total_sales_after_return
FROM j GROUP BY {key} ORDER BY return_rate_pct DESC NULLS LAST"""


def _values_sql(cte: str) -> str:
    return f"""
WITH {cte}
SELECT segment, count(DISTINCT order_id) AS total_orders, count(DISTINCT r_order_id) AS returned_orders,
       {rate('count(DISTINCT r_order_id)', 'count(DISTINCT order_id)')} AS return_rate_pct,
       avg(sales) AS avg_order_value,
       avg(CASE WHEN flag THEN sales END) AS avg_returned_order_value
FROM j GROUP BY segment ORDER BY return_rate_pct DESC NULLS LAST"""


def _profit_sql(cte: str) -> str:
    return f"""
WITH {cte}
SELECT category, count(DISTINCT order_id) AS total_orders, count(DISTINCT r_order_id) AS returned_orders,
       {rate('count(DISTINCT r_order_id)', 'count(DISTINCT order_id)')} AS return_rate_pct,
       sum(sales) AS total_sales, sum(profit) AS total_profit,
       sum(CASE WHEN flag THEN profit ELSE 0 END) AS lost_profit_from_returns
FROM j GROUP BY category ORDER BY return_rate_pct DESC NULLS LAST"""


def _impact_sql(cte: str) -> str:
    return f"""
WITH {cte}
SELECT category, sum(sales) AS total_sales, sum(profit) AS total_profit,
       sum(CASE WHEN flag THEN sales ELSE 0 END) AS returned_sales,
       sum(CASE WHEN flag THEN profit ELSE 0 END) AS lost_profit_due_to_return,
       {rate('sum(CASE WHEN flag THEN profit ELSE 0 END)', 'sum(profit)')} AS profit_loss_pct
FROM j GROUP BY category ORDER BY lost_profit_due_to_return DESC NULLS LAST"""


def _high_value_sql(cte: str) -> str:
    return f"""
WITH {cte}
SELECT order_id, sales, profit, order_date, ship_mode, true AS returned
FROM j WHERE flag AND sales > 1000 ORDER BY sales DESC"""


RETURN_STATUS_SQL = _status_sql(ROW_JOIN_CTE)
RETURN_STATUS_ORDER_GRAIN_SQL = _status_sql(ORDER_JOIN_CTE)
RETURNS_BY_SHIP_MODE_SQL = _sales_sql(ROW_JOIN_CTE, "ship_mode")
RETURNS_BY_SHIP_MODE_ORDER_GRAIN_SQL = _sales_sql(ORDER_JOIN_CTE, "ship_mode")
RETURNS_BY_REGION_SQL = _sales_sql(ROW_JOIN_CTE, "region")
RETURNS_BY_SEGMENT_SQL = _values_sql(ROW_JOIN_CTE)
RETURNS_BY_SEGMENT_ORDER_GRAIN_SQL = _values_sql(ORDER_JOIN_CTE)
RETURNS_BY_CATEGORY_SQL = _profit_sql(ROW_JOIN_CTE)
RETURNS_BY_CATEGORY_ORDER_GRAIN_SQL = _profit_sql(ORDER_JOIN_CTE)
RETURN_PROFIT_IMPACT_SQL = _impact_sql(ROW_JOIN_CTE)
RETURN_PROFIT_IMPACT_ORDER_GRAIN_SQL = _impact_sql(ORDER_JOIN_CTE)
HIGH_VALUE_RETURNS_SQL = _high_value_sql(ROW_JOIN_CTE)
HIGH_VALUE_RETURNS_ORDER_GRAIN_SQL = _high_value_sql(ORDER_JOIN_CTE)

RETURN_FLAGS_BY_ORDER_SQL = f"""
SELECT r.order_id, count(*) AS return_rows,
       CAST(count(*) FILTER (WHERE {FLAG_TRUE}) AS BIGINT) AS true_rows,
       count(*) FILTER (WHERE {FLAG_TRUE}) > 0 AS returned,
       min(r.logged_at) AS first_logged_at, max(r.logged_at) AS last_logged_at
FROM return_marks r GROUP BY r.order_id"""

ORDER_SUMMARY_SQL = f"""
WITH rf AS (SELECT r.order_id FROM return_marks r WHERE {FLAG_TRUE} GROUP BY r.order_id)
SELECT o.order_id, count(*) AS line_rows, sum(o.sales) AS total_sales, sum(o.profit) AS total_profit,
       min(o.order_date) AS order_date, min(o.customer_id) AS customer_id,
       bool_or(rf.order_id IS NOT NULL) AS returned
FROM order_lines o LEFT JOIN rf ON o.order_id = rf.order_id
WHERE o.order_id IS NOT NULL
GROUP BY o.order_id"""

MONTHLY_RETURN_RATE_SQL = f"""
WITH {ORDER_JOIN_CTE}
SELECT strftime(order_date, '%Y-%m') AS month, count(DISTINCT order_id) AS total_orders,
       count(DISTINCT r_order_id) AS returned_orders,
       {rate('count(DISTINCT r_order_id)', 'count(DISTINCT order_id)')} AS return_rate_pct,
       sum(CASE WHEN flag THEN sales ELSE 0 END) AS returned_sales
FROM j GROUP BY 1 ORDER BY 1 NULLS FIRST"""

ORPHAN_RETURNS_SQL = """
SELECT r.order_id, count(*) AS return_rows
FROM return_marks r
WHERE r.order_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM order_lines o WHERE o.order_id = r.order_id)
GROUP BY r.order_id"""
