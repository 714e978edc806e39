"""Properties of name cleaning and the weighted return join, with generated inputs."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from salesframe.functions.csvtext import dedupe_names, normalize_name
from salesframe.operators import returns
from tests import staging_rules as ref
from tests.helpers import assert_same_rows

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
header_text = st.text(alphabet=st.sampled_from(list("aB9 _-%/é.ÖQ1z")), max_size=12)


@SETTINGS
@given(st.lists(header_text, min_size=1, max_size=8))
def test_normalize_is_idempotent_and_safe(spark, names):
    df = spark.createDataFrame([(n,) for n in names], "n string")
    once = [r[0] for r in df.select(normalize_name("n")).collect()]
    assert once == [ref.normalize(n) for n in names]
    assert all(re.fullmatch(r"[a-z_][a-z0-9_]*", x) for x in once)
    twice = [r[0] for r in spark.createDataFrame([(x,) for x in once], "n string").select(normalize_name("n")).collect()]
    assert twice == once


@SETTINGS
@given(st.lists(st.sampled_from(["a", "a_1", "a_2", "b", "a_1_1"]), min_size=1, max_size=8))
def test_dedupe_gives_unique_names(spark, names):
    got = spark.createDataFrame([(names,)], "n array<string>").select(dedupe_names("n")).first()[0]
    assert got == ref.dedupe(names)
    assert len(set(got)) == len(got)


line = st.tuples(
    st.sampled_from(["o1", "o2", "o3", "o4", None]),
    st.sampled_from(["Air", "Ground", None]),
    st.one_of(st.none(), st.integers(-50, 500).map(float)),
    st.one_of(st.none(), st.integers(-50, 100).map(float)),
)
mark = st.tuples(st.sampled_from(["Yes", " no", "y", "", None, "TRUE"]), st.sampled_from(["o1", "o2", "o5", None]))


@SETTINGS
@given(st.lists(line, min_size=1, max_size=12), st.lists(mark, max_size=10))
def test_weighted_join_equals_plain_join(spark, lines, marks):
    """The pre-aggregated, weighted plan gives the numbers of pairing every line with every record."""
    ldf = spark.createDataFrame(lines, "order_id string, ship_mode string, sales double, profit double")
    mdf = spark.createDataFrame(marks, "returned string, order_id string").withColumn(
        "logged_at", F.current_timestamp())
    flag = F.coalesce(F.lower(F.trim(F.col("r.returned"))).isin("yes", "y", "true", "t", "1"), F.lit(False))
    j = ldf.alias("o").join(mdf.alias("r"), F.col("o.order_id") == F.col("r.order_id"), "left")
    plain = j.groupBy("o.ship_mode").agg(
        F.countDistinct("o.order_id"), F.countDistinct("r.order_id"),
        F.sum("o.sales"), F.sum(F.when(flag, F.col("o.sales")).otherwise(F.lit(0.0))),
    ).collect()
    got = returns.return_sales_by(ldf, mdf, "ship_mode", "row").select(
        "ship_mode", "total_orders", "returned_orders", "total_sales_before_return", "returned_sales").collect()
    assert_same_rows(got, plain)
    plain_avg = j.groupBy("o.ship_mode").agg(F.avg("o.sales"), F.avg(F.when(flag, F.col("o.sales")))).collect()
    got_avg = returns.return_values_by(ldf, mdf, "ship_mode", "row").select(
        "ship_mode", "avg_order_value", "avg_returned_order_value").collect()
    assert_same_rows(got_avg, plain_avg)


@SETTINGS
@given(st.lists(line, min_size=1, max_size=12), st.lists(mark, min_size=1, max_size=8), st.integers(0, 7))
def test_order_grain_ignores_repeated_records(spark, lines, marks, pick):
    ldf = spark.createDataFrame(lines, "order_id string, ship_mode string, sales double, profit double")
    mdf = spark.createDataFrame(marks, "returned string, order_id string").withColumn("logged_at", F.lit(None).cast("timestamp"))
    repeated = mdf.unionByName(spark.createDataFrame([marks[pick % len(marks)]], "returned string, order_id string")
                               .withColumn("logged_at", F.lit(None).cast("timestamp")))
    for report in (returns.return_sales_by, returns.return_profit_by, returns.return_impact_by):
        assert_same_rows(report(ldf, repeated, "ship_mode", grain="order").collect(),
                         report(ldf, mdf, "ship_mode", grain="order").collect())
