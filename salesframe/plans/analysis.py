"""Jobs that look back over a store's order history, and summaries that other questions can be answered from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesframe.operators import cubes, facts, history
from salesframe.operators.quality import latest_rows
from salesframe.plans.quality import ORDER_LINES_LATEST_SQL
from salesframe.plans.reports import stored
from salesframe.plans.sql import FLAG_TRUE, round2
from salesframe.sources.tables import order_lines, return_marks


def return_value_as_logged(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each returned order was worth when its return was logged, beside today's corrected value."""
    return history.return_value_as_logged(order_lines(spark, tables_dir), return_marks(spark, tables_dir))


def open_orders_when_placed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many of a customer's other orders were unshipped when each order was placed."""
    return history.open_orders_when_placed(order_lines(spark, tables_dir))


def reload_changes(spark: SparkSession, tables_dir: str, reloaded_at: str = "2024-07-01 00:00:00 UTC") -> DataFrame:
    """What replacing the order table as of ``reloaded_at`` by today's complete current lines would add, drop or change."""
    lines = order_lines(spark, tables_dir)
    old = lines.where(F.col("loaded_at") < F.lit(reloaded_at).cast("timestamp"))
    new = latest_rows(lines).where("order_id is not null and customer_id is not null and product_id is not null")
    return history.delivery_changes(old, new)


def _current(spark: SparkSession, tables_dir: str, *dimensions: str) -> DataFrame:
    lines = order_lines(spark, tables_dir)
    return cubes.current_lines(lines, stored(facts.dimension_spellings(lines, dimensions), "spellings"), dimensions)


def sales_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals and subtotals over every combination of region, segment, category and month."""
    return cubes.sales_cube(_current(spark, tables_dir, "region", "segment", "category"))


def largest_lines_by_region_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten largest order lines of every region and month, to check big deals and typing errors."""
    return cubes.largest_lines(_current(spark, tables_dir, "region"))


def order_value_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median and 95th percentile order value per segment, for months and years, read from stored month summaries."""
    summaries = stored(cubes.value_summaries(_current(spark, tables_dir, "segment")), "order_values")
    return cubes.value_quantiles(summaries, F.col("month")).unionAll(cubes.value_quantiles(summaries, F.substring("month", 1, 4)))


RETURN_VALUE_AS_LOGGED_SQL = f"""
WITH versions AS (
  SELECT *, lead(loaded_at) OVER (PARTITION BY row_id ORDER BY loaded_at) AS replaced_at
  FROM (SELECT DISTINCT row_id, loaded_at, order_id, sales, profit FROM order_lines)),
marks AS (SELECT row_number() OVER () AS n, r.order_id, r.logged_at FROM return_marks r WHERE {FLAG_TRUE}),
past AS (
  SELECT n, count(*) AS lines, coalesce(sum(sales), 0) AS sales, coalesce(sum(profit), 0) AS profit
  FROM marks m JOIN versions v ON v.order_id = m.order_id AND v.loaded_at <= m.logged_at
    AND (v.replaced_at IS NULL OR v.replaced_at > m.logged_at) GROUP BY n),
present AS (
  SELECT order_id, count(*) AS lines, coalesce(sum(sales), 0) AS sales, coalesce(sum(profit), 0) AS profit
  FROM versions WHERE replaced_at IS NULL GROUP BY order_id)
SELECT m.order_id, m.logged_at, coalesce(t.lines, 0) AS lines_then, coalesce(t.sales, 0) AS sales_then,
       coalesce(t.profit, 0) AS profit_then, coalesce(p.lines, 0) AS lines_now, coalesce(p.sales, 0) AS sales_now,
       coalesce(p.profit, 0) AS profit_now
FROM marks m LEFT JOIN past t USING (n) LEFT JOIN present p ON p.order_id = m.order_id"""

OPEN_ORDERS_WHEN_PLACED_SQL = f"""
WITH placed AS (
  SELECT customer_id, order_id, min(order_date) AS placed_on, max(ship_date) AS shipped_on, coalesce(sum(sales), 0) AS value
  FROM ({ORDER_LINES_LATEST_SQL}) WHERE customer_id IS NOT NULL AND order_id IS NOT NULL
  GROUP BY customer_id, order_id HAVING min(order_date) IS NOT NULL)
SELECT a.customer_id, a.order_id, a.placed_on, count(b.order_id) AS open_orders, {round2('coalesce(sum(b.value), 0)')} AS open_sales
FROM placed a LEFT JOIN placed b ON a.customer_id = b.customer_id AND a.order_id <> b.order_id
  AND b.placed_on <= a.placed_on AND (b.shipped_on IS NULL OR b.shipped_on > a.placed_on)
GROUP BY a.customer_id, a.order_id, a.placed_on"""

RELOAD_CHANGES_SQL = f"""
WITH both_sides AS (
  SELECT * EXCLUDE (loaded_at), 1 AS o, 0 AS n FROM order_lines WHERE loaded_at < TIMESTAMPTZ '2024-07-01 00:00:00+00'
  UNION ALL
  SELECT * EXCLUDE (loaded_at), 0, 1 FROM ({ORDER_LINES_LATEST_SQL})
  WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND product_id IS NOT NULL),
equal_rows AS (SELECT * EXCLUDE (o, n), sum(o) AS o, sum(n) AS n FROM both_sides GROUP BY ALL),
per_line AS (
  SELECT row_id, CAST(sum(o) AS BIGINT) AS old_rows, CAST(sum(n) AS BIGINT) AS new_rows,
         CAST(sum(greatest(o - n, 0)) AS BIGINT) AS old_only, CAST(sum(greatest(n - o, 0)) AS BIGINT) AS new_only
  FROM equal_rows GROUP BY row_id)
SELECT row_id, CASE WHEN old_rows = 0 THEN 'added' WHEN new_rows = 0 THEN 'dropped' ELSE 'changed' END AS change,
       old_rows, new_rows, old_only, new_only
FROM per_line WHERE old_only > 0 OR new_only > 0"""


def _canonical(*dimensions: str) -> str:
    """Current lines with month and canonical spellings, as common table expressions ending in ``facts``."""
    names = "".join(f"""
{d}_counts AS (
  SELECT {d} AS spelling, regexp_replace({d}, '^\\s+|\\s+$', '', 'g') AS text, count(*) AS n FROM order_lines WHERE {d} IS NOT NULL GROUP BY ALL),
{d}_names AS (
  SELECT c.spelling, b.text FROM {d}_counts c JOIN (
    SELECT lower(text) AS same, text, row_number() OVER (PARTITION BY lower(text) ORDER BY sum(n) DESC, text) AS place
    FROM {d}_counts GROUP BY text) b ON lower(c.text) = b.same AND b.place = 1),""" for d in dimensions)
    replaced = ", ".join(f"{d}_names.text AS {d}" for d in dimensions)
    joins = " ".join(f"LEFT JOIN {d}_names ON l.{d} = {d}_names.spelling" for d in dimensions)
    return f"""WITH {names}
facts AS (
  SELECT l.* REPLACE ({replaced}), strftime(l.order_date, '%Y-%m') AS month FROM ({ORDER_LINES_LATEST_SQL}) l {joins})"""


SALES_CUBE_SQL = f"""
{_canonical('region', 'segment', 'category')}
SELECT concat_ws(',', CASE WHEN grouping(region) = 0 THEN 'region' END, CASE WHEN grouping(segment) = 0 THEN 'segment' END,
                 CASE WHEN grouping(category) = 0 THEN 'category' END, CASE WHEN grouping(month) = 0 THEN 'month' END) AS grouped_by,
       region, segment, category, month, count(*) AS line_count, count(DISTINCT order_id) AS order_count,
       sum(sales) AS total_sales, sum(profit) AS total_profit
FROM facts GROUP BY CUBE (region, segment, category, month)"""

LARGEST_LINES_SQL = f"""
{_canonical('region')}
SELECT * FROM (
  SELECT region, month, rank() OVER (PARTITION BY region, month ORDER BY sales DESC) AS sales_rank,
         row_id, order_id, customer_id, product_id, product_name, sales, profit
  FROM facts WHERE sales IS NOT NULL)
WHERE sales_rank <= 10"""
