"""Clean facts, restatements and risks, against results worked out by hand. All rows are made up for the test."""

import datetime as dt

import pytest

from salesframe.operators import risk
from salesframe.plans import reports
from tests.conftest import data_dir
from tests.helpers import assert_same_rows

D = dt.date


def at(year, month, day=1, hour=0):
    return dt.datetime(year, month, day, hour, tzinfo=dt.timezone.utc)


@pytest.mark.parametrize("slices", [1, 3])
def test_customers_ranked_across_slices(spark, slices):
    rows = [("b", 30.0, -5.0), ("a", 20.0, 5.0), ("a", 10.0, None), ("c", None, 2.0), (None, 40.0, 8.0)]
    lines = spark.createDataFrame(rows, "customer_id string, sales double, profit double")
    totals = spark.createDataFrame([("a", 30.0, 5.0, 0), ("b", 30.0, -5.0, 1 % slices), ("c", 0.0, 2.0, 2 % slices)],
                                   "customer_id string, total_sales double, total_profit double, part int")
    assert_same_rows(risk.customer_totals(lines).drop("part").collect(), [r[:3] for r in totals.collect()])
    assert_same_rows(risk.customer_concentration(totals, lines).collect(), [
        ("a", 1, 30.0, 5.0, 30.0, 50.0, 30.0, 50.0), ("b", 2, 30.0, -5.0, 30.0, -50.0, 60.0, 0.0),
        ("c", 3, 0.0, 2.0, 0.0, 20.0, 60.0, 20.0)], 1)


def test_return_risk_by_wilson_interval(spark):
    rows = [("p", f"p{i}") for i in range(100)] + [("q", f"q{i}") for i in range(100)] + [("r", "r0"), ("r", "r0"), ("n", None), (None, "x")]
    marks = [(f"p{i}",) for i in range(50)] + [("r0",), ("r0",), ("other",), (None,)]
    found = risk.product_return_risk(spark.createDataFrame(rows, "product_id string, order_id string"),
                                     spark.createDataFrame(marks, "order_id string"))
    assert_same_rows(found.collect(), [
        ("p", 100, 50, 50.0, 40.38, 59.62, "high"), ("q", 100, 0, 0.0, 0.0, 3.7, "low"),
        ("r", 1, 1, 100.0, 20.65, 100.0, "normal"), ("n", 0, 0, None, None, None, "normal")])


def test_refresh_lists_every_figure_and_replaces_tables(spark):
    folder = data_dir("odd")
    first = reports.report_refresh(spark, folder, "refresh_test").collect()
    again = reports.report_refresh(spark, folder, "refresh_test").collect()
    assert_same_rows(again, first)
    expected = 0
    for name in {r.report for r in first}:
        table = spark.table(f"refresh_test.{name}")
        expected += table.count() * len({r.metric for r in first if r.report == name})
    assert len(first) == expected and len({r.report for r in first}) == 13


def test_jobs_on_odd_rows(spark):
    folder = data_dir("odd")
    lines = spark.read.parquet(f"{folder}/order_lines.parquet")
    clean = reports.clean_order_facts(spark, folder, "facts_test")
    assert clean.count() == lines.select("row_id").distinct().count() == clean.select("row_id").distinct().count()
    ranks = [r.customer_rank for r in reports.customer_concentration(spark, folder).collect()]
    assert ranks == list(range(1, lines.where("customer_id is not null").select("customer_id").distinct().count() + 1))
    restated = reports.month_end_restatement(spark, folder)
    assert restated.selectExpr("sum(lines_now)").first()[0] == clean.where("order_date is not null").count()
