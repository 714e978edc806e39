"""Regional manager jobs over a folder of store tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesframe.operators import managers as ops
from salesframe.plans.sql import FLAG_TRUE, PEOPLE_CTE, rate, round2
from salesframe.sources.tables import order_lines, people_sheet, return_marks


def _people(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.repair_people_header(people_sheet(spark, tables_dir))


def manager_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales, profit, distinct orders and margin per regional manager, highest profit first."""
    return ops.manager_performance(order_lines(spark, tables_dir), _people(spark, tables_dir))


def approx_manager_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Manager performance with a HyperLogLog sketch order count (about 0.8% standard error)."""
    return ops.manager_performance(order_lines(spark, tables_dir), _people(spark, tables_dir), sketch_lg_k=14)


def orphan_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per line region, the lines without a named regional manager."""
    return ops.orphan_orders(order_lines(spark, tables_dir), _people(spark, tables_dir))


def manager_category_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales per regional manager and product category."""
    return ops.manager_category_sales(order_lines(spark, tables_dir), _people(spark, tables_dir))


def manager_category_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each category's share of its regional manager's sales."""
    return ops.manager_category_share(order_lines(spark, tables_dir), _people(spark, tables_dir))


def manager_monthly_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly sales, profit and line count per regional manager."""
    return ops.manager_monthly_sales(order_lines(spark, tables_dir), _people(spark, tables_dir))


def manager_return_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return rate, returned sales and lost profit per regional manager, each line once."""
    return ops.manager_return_rates(
        order_lines(spark, tables_dir), return_marks(spark, tables_dir), _people(spark, tables_dir)
    )


MANAGER_PERFORMANCE_SQL = f"""
WITH {PEOPLE_CTE}
SELECT p.regional_manager, p.region,
       {round2('sum(o.sales)')} AS total_sales,
       {round2('sum(o.profit)')} AS total_profit,
       count(DISTINCT o.order_id) AS total_orders,
       {round2('sum(o.profit) / NULLIF(sum(o.sales), 0) * 100')} AS profit_margin_pct
FROM order_lines o JOIN people p ON o.region = p.region
GROUP BY p.regional_manager, p.region
ORDER BY total_profit DESC NULLS LAST"""

ORPHAN_ORDERS_SQL = f"""
WITH {PEOPLE_CTE},
named AS (SELECT DISTINCT region FROM people WHERE regional_manager IS NOT NULL AND region IS NOT NULL)
SELECT o.region AS order_region, count(o.order_id) AS orphaned_orders
FROM order_lines o
WHERE o.region IS NULL OR o.region NOT IN (SELECT region FROM named)
GROUP BY o.region"""

MANAGER_CATEGORY_SALES_SQL = f"""
WITH {PEOPLE_CTE}
SELECT p.regional_manager, o.category, sum(o.sales) AS category_sales
FROM order_lines o JOIN people p ON o.region = p.region
GROUP BY p.regional_manager, o.category
ORDER BY p.regional_manager NULLS FIRST, category_sales DESC NULLS LAST"""

MANAGER_CATEGORY_SHARE_SQL = f"""
WITH {PEOPLE_CTE},
c AS (SELECT p.regional_manager, o.category, sum(o.sales) AS category_sales
      FROM order_lines o JOIN people p ON o.region = p.region
      GROUP BY p.regional_manager, o.category),
m AS (SELECT *, sum(category_sales) OVER (PARTITION BY regional_manager) AS manager_sales FROM c)
SELECT regional_manager, category, category_sales, manager_sales,
       {round2('category_sales / NULLIF(manager_sales, 0) * 100')} AS share_pct
FROM m"""

MANAGER_MONTHLY_SALES_SQL = f"""
WITH {PEOPLE_CTE}
SELECT p.regional_manager, strftime(o.order_date, '%Y-%m') AS month, count(*) AS line_count,
       sum(o.sales) AS total_sales, sum(o.profit) AS total_profit
FROM order_lines o JOIN people p ON o.region = p.region
GROUP BY 1, 2
ORDER BY 1 NULLS FIRST, 2 NULLS FIRST"""

MANAGER_RETURN_RATES_SQL = f"""
WITH {PEOPLE_CTE},
rf AS (SELECT r.order_id, bool_or({FLAG_TRUE}) AS any_true
       FROM return_marks r WHERE r.order_id IS NOT NULL GROUP BY r.order_id),
j AS (SELECT p.regional_manager, p.region, o.order_id, o.sales, o.profit,
             rf.order_id AS r_order_id, coalesce(rf.any_true, false) AS flag
      FROM order_lines o JOIN people p ON o.region = p.region
      LEFT JOIN rf ON o.order_id = rf.order_id)
SELECT regional_manager, region, count(DISTINCT order_id) AS total_orders,
       count(DISTINCT r_order_id) AS returned_orders,
       {rate('count(DISTINCT r_order_id)', 'count(DISTINCT order_id)')} AS return_rate_pct,
       sum(CASE WHEN flag THEN sales ELSE 0 END) AS returned_sales,
       sum(CASE WHEN flag THEN profit ELSE 0 END) AS lost_profit
FROM j GROUP BY regional_manager, region
ORDER BY return_rate_pct DESC NULLS LAST"""
