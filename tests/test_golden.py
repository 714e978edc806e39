"""A small hand-made store with hand-computed results.

The rows are invented for the test. A1 has two lines and two return
records; A2 makes a loss; A3 matches a false flag; Garden's profit sums to
zero; North has no manager row and South's manager is NULL; Z9 and
Central match nothing.
"""

import datetime as dt

import pytest

from salesframe.operators import quality, returns, sales
from tests.helpers import assert_same_rows

D = dt.date
LINE_COLUMNS = "order_id string, order_date date, ship_mode string, customer_id string, segment string, " \
    "region string, product_id string, category string, sales double, profit double"
LINES = [
    ("A1", D(2023, 1, 5), "Ground", "C1", "Retail", "West", "P1", "Tech", 1200.0, 300.0),
    ("A1", D(2023, 1, 5), "Ground", "C1", "Retail", "West", "P2", "Office", 100.0, 20.0),
    ("A2", D(2023, 1, 31), "Air", "C2", "Trade", "East", "P1", "Tech", 1000.0, -100.0),
    ("A3", D(2023, 2, 1), "Ground", "C2", "Trade", "East", "P2", "Office", 200.0, 60.0),
    ("A4", D(2023, 2, 10), "Air", None, "Retail", "West", "P3", "Garden", 400.0, 50.0),
    ("A5", D(2024, 1, 15), "Ground", "C3", "Public", "North", "P3", "Garden", 300.0, -50.0),
    ("A6", None, "Air", "C4", "Public", None, None, "Office", 50.0, 10.0),
    ("A7", D(2024, 1, 20), "Ground", "C5", "Trade", "South", "P1", "Tech", 500.0, 100.0),
    (None, D(2024, 1, 21), "Ground", "C5", "Trade", "North", "P2", "Office", None, None),
]
PEOPLE = [("Mgr1", "West"), ("Mgr2", "East"), (None, "South"), ("Mgr4", "Central")]
RETURNS = [("true", "A1"), ("true", "A1"), ("true", "A2"), ("false", "A3"), ("true", "A4"), ("true", "Z9")]


@pytest.fixture(scope="module")
def store(spark):
    lines = spark.createDataFrame(LINES, LINE_COLUMNS)
    people = spark.createDataFrame(PEOPLE, "regional_manager string, region string")
    marks = spark.createDataFrame(
        [(f, o, dt.datetime(2024, 6, 1)) for f, o in RETURNS], "returned string, order_id string, logged_at timestamp"
    )
    return lines, people, marks


def test_sales_reports(store):
    lines, _, _ = store
    assert_same_rows(sales.monthly_revenue(lines).collect(), [
        (None, 1, 50.0, 50.0), ("2023-01", 3, 2300.0, 2300 / 3), ("2023-02", 2, 600.0, 300.0),
        ("2024-01", 3, 800.0, 400.0)])
    assert [r.region for r in sales.sales_by(lines, "region").collect()] == ["West", "East", "South", "North", None]
    assert [r.segment for r in sales.sales_by(lines, "segment", ascending=True).collect()][0] == "Public"
    assert_same_rows(sales.cost_totals(lines).collect(), [(3750.0, 390.0, 3360.0)])
    assert_same_rows(sales.cost_averages(lines).collect(), [(468.75, 48.75, 420.0)])
    assert_same_rows(sales.average_costs_by(lines).collect(), [
        ("Air", 1450 / 3, 1490 / 3, -40 / 3), ("Ground", 460.0, 374.0, 86.0)])


def test_quality_checks(store):
    lines, _, _ = store
    assert_same_rows(quality.null_counts(lines).collect(), [(1, 1, 1)])
    assert_same_rows(quality.duplicate_keys(lines).collect(), [("A1", 2)])
    assert_same_rows(quality.date_range(lines).collect(), [(D(2023, 1, 5), D(2024, 1, 21))])


@pytest.mark.parametrize("grain,expected", [
    ("row", [("Air", 3, 2, 66.67, 1450.0, 1400.0, 50.0), ("Ground", 4, 2, 50.0, 3600.0, 2600.0, 1000.0)]),
    ("order", [("Air", 3, 2, 66.67, 1450.0, 1400.0, 50.0), ("Ground", 4, 2, 50.0, 2300.0, 1300.0, 1000.0)]),
])
def test_returns_by_ship_mode(store, grain, expected):
    lines, _, marks = store
    got = returns.return_sales_by(lines, marks, "ship_mode", grain).collect()
    assert [tuple(r) for r in got] == expected


@pytest.mark.parametrize("grain,expected", [
    ("row", [("Retail", 2, 2, 100.0, 600.0, 600.0), ("Trade", 3, 2, 66.67, 1700 / 3, 1000.0),
             ("Public", 2, 0, 0.0, 175.0, None)]),
    ("order", [("Retail", 2, 2, 100.0, 1700 / 3, 1700 / 3), ("Trade", 3, 2, 66.67, 1700 / 3, 1000.0),
               ("Public", 2, 0, 0.0, 175.0, None)]),
])
def test_returns_by_segment(store, grain, expected):
    lines, _, marks = store
    assert_same_rows(returns.return_values_by(lines, marks, "segment", grain).collect(), expected)


@pytest.mark.parametrize("grain,by_category,impact", [
    ("row",
     [("Office", 3, 2, 66.67, 450.0, 110.0, 40.0), ("Tech", 3, 2, 66.67, 3900.0, 600.0, 500.0),
      ("Garden", 2, 1, 50.0, 700.0, 0.0, 50.0)],
     [("Tech", 3900.0, 600.0, 3400.0, 500.0, 83.33), ("Garden", 700.0, 0.0, 400.0, 50.0, None),
      ("Office", 450.0, 110.0, 200.0, 40.0, 36.36)]),
    ("order",
     [("Office", 3, 2, 66.67, 350.0, 90.0, 20.0), ("Tech", 3, 2, 66.67, 2700.0, 300.0, 200.0),
      ("Garden", 2, 1, 50.0, 700.0, 0.0, 50.0)],
     [("Tech", 2700.0, 300.0, 2200.0, 200.0, 66.67), ("Garden", 700.0, 0.0, 400.0, 50.0, None),
      ("Office", 350.0, 90.0, 100.0, 20.0, 22.22)]),
])
def test_returns_by_category_and_impact(store, grain, by_category, impact):
    lines, _, marks = store
    assert_same_rows(returns.return_profit_by(lines, marks, "category", grain).collect(), by_category)
    got = returns.return_impact_by(lines, marks, "category", grain).collect()
    assert [tuple(r) for r in got] == impact


def test_return_rows(store):
    lines, _, marks = store
    status = returns.return_status(lines, marks, "row").collect()
    assert sum(r.return_status == "Returned" for r in status) == 6 and len(status) == 11
    status = returns.return_status(lines, marks, "order").collect()
    assert sum(r.return_status == "Returned" for r in status) == 4 and len(status) == 9
    high = returns.high_value_returns(lines, marks, 1000.0, "row").collect()
    assert [tuple(r) for r in high] == [("A1", 1200.0, 300.0, D(2023, 1, 5), "Ground", True)] * 2
    high = returns.high_value_returns(lines, marks, 1000.0, "order").collect()
    assert [tuple(r) for r in high] == [("A1", 1200.0, 300.0, D(2023, 1, 5), "Ground", True)]


def test_repeating_a_return_record_changes_nothing_at_order_grain(store, spark):
    lines, _, marks = store
    doubled = marks.unionByName(marks.where("order_id = 'A2'"))
    for report in (returns.return_sales_by, returns.return_values_by, returns.return_profit_by,
                   returns.return_impact_by):
        assert_same_rows(report(lines, doubled, grain="order").collect(), report(lines, marks, grain="order").collect())


def test_sub_category_losses_by_hand(spark):
    from salesframe.operators.sales import sub_category_losses

    rows = [("Tables", 10.0, -5.0, 0.5), ("Tables", 20.0, 1.0, None), ("Tables", None, -1.0, 0.1),
            ("Paper", 4.0, 2.0, 0.0), (None, 3.0, None, None)]
    lines = spark.createDataFrame(rows, "sub_category string, sales double, profit double, discount double")
    assert [tuple(r) for r in sub_category_losses(lines).collect()] == [
        ("Tables", 30.0, -5.0, True, 0.3, 66.67), ("Paper", 4.0, 2.0, False, 0.0, 0.0), (None, 3.0, None, False, None, None)]
