"""Plan shape: no Python in report plans, no product joins, filters and columns reach the scan."""

import pytest
from salesframe.operators.quality import latest_rows
from salesframe.plans import analysis, managers, returns, sales, staging
from salesframe.streaming.batches import store_batch
from salesframe.streaming.jobs import current_order_lines
from tests.conftest import data_dir

REPORTS = [
    sales.monthly_revenue, sales.sales_by_region, managers.manager_performance, managers.manager_return_rates,
    managers.manager_category_share, returns.returns_by_ship_mode, returns.returns_by_segment_order_grain,
    returns.return_profit_impact, returns.high_value_returns, returns.order_summary, returns.return_status,
    staging.schema_infer, staging.csv_typed_scan,
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", REPORTS, ids=[j.__name__ for j in REPORTS])
def test_reports_stay_in_the_jvm(spark, job):
    text = plan_text(job(spark, data_dir("sf0.001")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in text


def test_high_value_filter_reaches_the_scan(spark):
    df = returns.high_value_returns(spark, data_dir("sf0.001"))
    text = df._jdf.queryExecution().sparkPlan().toString()
    assert "PushedFilters: [IsNotNull(sales), GreaterThan(sales,1000.0)" in text


def test_report_scans_read_only_needed_columns(spark):
    df = sales.sales_by_region(spark, data_dir("sf0.001"))
    text = df._jdf.queryExecution().sparkPlan().toString()
    schema = text[text.index("ReadSchema: struct<") + len("ReadSchema: struct<"):].split(">")[0]
    assert sorted(schema.split(",")) == ["region:string", "sales:double"]


def test_grouped_return_reports_aggregate_lines_before_the_join(spark):
    df = returns.returns_by_ship_mode(spark, data_dir("sf0.001"))
    text = df._jdf.queryExecution().sparkPlan().toString()
    join = text.index("Join")
    assert "partial_sum(sales" in text[join:]


@pytest.mark.parametrize("job", [returns.high_value_returns_order_grain, returns.high_value_returns, returns.return_status])
def test_return_counts_are_not_broadcast(spark, job):
    assert "BroadcastExchange" not in plan_text(job(spark, data_dir("sf0.001")))


def rows_sorted_where_read(df) -> bool:
    """Whether a task sorts whole rows for the latest version before they are dealt into shuffle partitions."""
    text = plan_text(df)
    return "Exchange hashpartitioning(row_id" not in text[text.rindex("partial_max_by"):]


def test_latest_rows_are_dealt_before_they_are_sorted(spark):
    assert not rows_sorted_where_read(latest_rows(spark.read.parquet(f"{data_dir('sf0.001')}/order_lines.parquet")))


def test_latest_rows_shuffle_whole_rows_once_without_the_old_versions_of_busy_keys(spark):
    text = plan_text(latest_rows(spark.read.parquet(f"{data_dir('sf0.001')}/order_lines.parquet")))
    before, after = text.split("Exchange hashpartitioning(row_id", 1)
    assert "partial_max_by" in before and "Exchange" not in before and "isnull(_newest" in after


def test_streamed_lines_are_dealt_before_they_are_sorted(spark, workdir):
    lines = spark.read.parquet(f"{data_dir('sf0.001')}/order_lines.parquet")
    store_batch(lines, workdir, 0)
    assert not rows_sorted_where_read(current_order_lines(spark, workdir, lines.schema))


def test_reloaded_lines_are_dealt_before_they_are_sorted(spark):
    assert not rows_sorted_where_read(analysis.reload_changes(spark, data_dir("sf0.001")))


def test_cube_lines_are_shuffled_whole_once(spark):
    text = plan_text(analysis.sales_cube(spark, data_dir("sf0.001")))
    picked = text.index("functions=[max_by(")
    assert "Exchange" not in text[picked:text.index("partial_max_by", picked)]
