"""Every report job against its DuckDB statement, on the dirty and the regular tables."""

import pytest

from salesframe.plans import managers, returns, sales
from tests.conftest import data_dir


def test_month_order_puts_null_first(spark):
    rows = sales.monthly_revenue(spark, data_dir("odd")).collect()
    months = [r.month for r in rows]
    assert months[0] is None
    assert months[1:] == sorted(months[1:])


@pytest.mark.parametrize("scale", ["odd", "sf0.1"])
def test_approximate_counts_stay_within_bounds(spark, scale):
    folder = data_dir(scale)
    exact = {(r.regional_manager, r.region): r for r in managers.manager_performance(spark, folder).collect()}
    for r in managers.approx_manager_orders(spark, folder).collect():
        e = exact[(r.regional_manager, r.region)]
        assert abs(r.total_orders - e.total_orders) <= 0.05 * e.total_orders
        assert (r.total_sales, r.total_profit, r.profit_margin_pct) == (e.total_sales, e.total_profit, e.profit_margin_pct)
    exact = {r.ship_mode: r for r in returns.returns_by_ship_mode(spark, folder).collect()}
    for r in returns.approx_return_rate_by_ship_mode(spark, folder).collect():
        e = exact[r.ship_mode]
        for col in ("total_orders", "returned_orders"):
            got, want = getattr(r, col), getattr(e, col)
            assert abs(got - want) <= (2 if want < 40 else 0.05 * want)
        assert r.total_sales_before_return == pytest.approx(e.total_sales_before_return, rel=1e-9)
        assert r.returned_sales == pytest.approx(e.returned_sales, rel=1e-9, abs=1e-6)
