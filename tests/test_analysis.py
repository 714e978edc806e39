"""Order history and cube jobs over small made-up rows with results worked out by hand."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from salesframe.operators import cubes, history

LINE = "row_id long, loaded_at timestamp, order_id string, sales double, profit double"


def day(n, hour=0):
    return datetime(2024, 1, n, hour)


def test_returns_are_valued_at_the_version_of_their_moment(spark):
    lines = spark.createDataFrame([
        (1, day(1), "A", 10.1, 1.0), (1, day(1), "A", 10.1, 1.0), (1, day(5, 3), "A", 7.0, None),
        (2, day(5, 1), "A", 0.2, 0.1), (3, day(1), "A", 5.0, 5.0), (3, day(5, 2), "B", 5.0, 5.0), (4, day(9), "C", 1.0, 1.0)], LINE)
    marks = [("yes", "A", day(1)), (" Y ", "A", day(5, 1)), ("1", "A", day(5, 2)), ("yes", "A", day(20)), ("yes", "A", day(20)),
             ("no", "A", day(20)), ("yes", "B", day(5, 1)), ("yes", "C", day(8)), ("yes", "c", day(20)), ("yes", None, day(20))]
    found = history.return_value_as_logged(lines, spark.createDataFrame(marks, "returned string, order_id string, logged_at timestamp"))
    now_a = (2, 7.2, 0.1)
    assert sorted(map(tuple, found.collect()), key=str) == sorted([
        ("A", day(1), 2, 15.1, 6.0, *now_a), ("A", day(5, 1), 3, 15.3, 6.1, *now_a), ("A", day(5, 2), 2, 10.3, 1.1, *now_a),
        ("A", day(20), 2, 7.2, 0.1, *now_a), ("A", day(20), 2, 7.2, 0.1, *now_a), ("B", day(5, 1), 0, 0.0, 0.0, 1, 5.0, 5.0),
        ("C", day(8), 0, 0.0, 0.0, 1, 1.0, 1.0), ("c", day(20), 0, 0.0, 0.0, 0, 0.0, 0.0), (None, day(20), 0, 0.0, 0.0, 0, 0.0, 0.0)], key=str)


def test_open_orders_exclude_the_order_itself_and_those_shipped_that_day(spark):
    def line(row, customer, order, placed, shipped, sales):
        return row, day(1), customer, order, placed and date(2024, 1, placed), shipped and date(2024, 1, shipped), sales

    lines = [line(1, "K", "a", 1, 5, 10.0), line(2, "K", "a", 2, 3, 5.0), line(3, "K", "b", 4, None, 1.005), line(4, "K", "c", 5, 5, 9.0),
             line(5, "K", "d", 5, 4, 2.0), line(6, "K", "e", 5, 8, None), line(7, "L", "a", 4, 9, 3.0), line(8, "K", "f", None, 9, 3.0),
             line(9, None, "a", 4, 9, 3.0), line(3, "K", "b", 4, None, 1.005)]
    found = history.open_orders_when_placed(spark.createDataFrame(
        lines, "row_id long, loaded_at timestamp, customer_id string, order_id string, order_date date, ship_date date, sales double"))
    assert {(r.customer_id, r.order_id): (r.open_orders, r.open_sales) for r in found.collect()} == {
        ("K", "a"): (0, 0.0), ("K", "b"): (1, 15.0), ("K", "c"): (2, 1.01), ("K", "d"): (2, 1.01), ("K", "e"): (1, 1.01), ("L", "a"): (0, 0.0)}


def test_delivery_changes_count_copies_and_place_nulls(spark):
    old = [(1, "x", None), (1, "x", None), (2, "a", "b"), (3, "x", None), (4, "s", "s"), (5, "gone", "")]
    new = [(1, "x", None), (2, "a", "b"), (3, None, "x"), (4, "s", "s"), (4, "s", "s"), (6, "come", "")]
    frames = [spark.createDataFrame([(*r, day(i + 1)) for i, r in enumerate(rows)], "row_id long, p string, q string, loaded_at timestamp")
              for rows in (old, new)]
    there, back = (sorted(map(tuple, history.delivery_changes(*f).collect())) for f in (frames, frames[::-1]))
    assert there == [(1, "changed", 2, 1, 1, 0), (3, "changed", 1, 1, 1, 1), (4, "changed", 1, 2, 0, 1),
                     (5, "dropped", 1, 0, 1, 0), (6, "added", 0, 1, 0, 1)]
    swapped = {"added": "dropped", "dropped": "added", "changed": "changed"}
    assert back == [(k, swapped[c], n, o, no, oo) for k, c, o, n, oo, no in there]
    assert history.delivery_changes(frames[0], frames[0]).count() == 0


def test_cube_counts_an_order_once_per_group(spark):
    rows = [("o1", "W", "x", 1.0), ("o1", "W", "y", 2.0), ("o1", None, "x", None), ("o2", "W", "x", 4.0), (None, "W", "x", 8.0)]
    current = spark.createDataFrame([(*r, 0.5) for r in rows], "order_id string, region string, month string, sales double, profit double")
    found = {tuple(r[:3]): tuple(r[3:6]) for r in cubes.sales_cube(current, ["region", "month"]).collect()}
    assert found == {
        ("", None, None): (5, 2, 15.0), ("region", "W", None): (4, 2, 15.0), ("region", None, None): (1, 1, None),
        ("month", None, "x"): (4, 2, 13.0), ("month", None, "y"): (1, 1, 2.0), ("region,month", "W", "x"): (3, 2, 13.0),
        ("region,month", "W", "y"): (1, 1, 2.0), ("region,month", None, "x"): (1, 1, None)}


def test_largest_lines_keep_ties_and_limit_before_the_shuffle(spark):
    current = spark.createDataFrame([(i, "W" if i % 2 else None, s) for i, s in enumerate([9.0, 8.0, 7.0, 8.0, 7.0, 6.0, None, 5.0])], "row_id long, region string, sales double") \
        .select("*", *[F.lit(None).cast("string").alias(c) for c in ("month", "order_id", "customer_id", "product_id", "product_name")], F.lit(0.0).alias("profit"))
    found = cubes.largest_lines(current, 2)
    assert {(r.row_id, r.sales_rank) for r in found.collect()} == {(1, 1), (3, 1), (0, 1), (2, 2), (4, 2)}
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Partial" in plan[plan.index("WindowGroupLimit"):]


@pytest.mark.parametrize("p,name", [(0.5, "median_value"), (0.95, "p95_value")])
def test_quantiles_of_merged_months_stay_within_a_hundredth(spark, p, name):
    orders = spark.range(60_000).select(
        F.col("id").cast("string").alias("order_id"), F.format_string("2024-%02d", F.col("id") % 12 + 1).alias("month"),
        F.lit("s").alias("segment"), (F.xxhash64("id") % 100_000).cast("double").alias("sales"))
    row = cubes.value_quantiles(cubes.value_summaries(orders), F.substring("month", 1, 4)).first()
    values = orders.agg(F.avg((F.col("sales") <= row[name]).cast("int")), F.avg((F.col("sales") >= row[name]).cast("int"))).first()
    assert row.order_count == 60_000 and values[0] >= p - 0.01 and values[1] >= 1 - p - 0.01
