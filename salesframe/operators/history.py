"""What was true at a moment: returned lines as logged, orders open when another is placed, changes between deliveries.

Histories are running sums over events in time order. Events are first added up per key and moment,
and long histories are summed in slices, so no task holds all events of one order or customer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesframe.functions.flags import flag_is_true
from salesframe.operators.quality import latest_rows

#: Amounts are added and taken away as decimals, so a sum returns to exactly 0.
MONEY = "decimal(38,6)"


def _money(column: str) -> Column:
    return F.coalesce(F.col(column).try_cast(MONEY), F.lit(0).cast(MONEY))


def running_totals(events: DataFrame, key: str, at: str, values: Sequence[str]) -> DataFrame:
    """Per key and moment, the sums of all ``values`` up to and including it.

    A key's moments are summed within their day and then shifted by the days before it.
    """
    moments = events.groupBy(key, at).agg(*[F.sum(v).alias(v) for v in values]).withColumn("_day", F.to_date(at))
    days = moments.groupBy(key, "_day").agg(*[F.sum(v).alias(v) for v in values])
    earlier = Window.partitionBy(key).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    before = days.select(key, "_day", *[F.sum(v).over(earlier).alias(f"_{v}") for v in values])
    so_far = Window.partitionBy(key, "_day").orderBy(at).rowsBetween(Window.unboundedPreceding, 0)
    return moments.select(key, at, "_day", *[F.sum(v).over(so_far).alias(v) for v in values]).join(before, [key, "_day"]) \
        .select(key, at, *[(F.col(v) + F.coalesce(f"_{v}", F.lit(0))).alias(v) for v in values])


def return_value_as_logged(lines: DataFrame, returns: DataFrame) -> DataFrame:
    """Every true return record with its order's lines, sales and profit when it was logged, and now.

    A line counts for the order that its version of that moment names. A version adds to its
    order when it is loaded and is taken away when the next one replaces it; a return reads the
    running total. Copies of a version count once. Returns without lines stay, with zeros.
    """
    version = lines.groupBy("row_id", "loaded_at").agg(F.first(F.struct("order_id", "sales", "profit")).alias("_v"))
    replaced = F.lead("loaded_at").over(Window.partitionBy("row_id").orderBy("loaded_at"))
    versions = version.withColumn("_replaced", replaced).select("_v.*", "loaded_at", "_replaced").where("order_id is not null") \
        .select("order_id", "loaded_at", "_replaced", _money("sales").alias("sales"), _money("profit").alias("profit"))

    def events(at: str, sign: int) -> DataFrame:
        return versions.where(F.col(at).isNotNull()).select(
            "order_id", F.col(at).alias("logged_at"), F.lit(sign).cast("long").alias("lines"),
            *[(F.col(c) * sign).cast(MONEY).alias(c) for c in ("sales", "profit")])

    marks = returns.where(flag_is_true("returned")).select("order_id", "logged_at")
    nothing = [F.lit(0).cast("long").alias("lines"), F.lit(0).cast(MONEY).alias("sales"), F.lit(0).cast(MONEY).alias("profit")]
    asked = marks.where("order_id is not null").distinct()
    timeline = events("loaded_at", 1).unionAll(events("_replaced", -1)).unionAll(asked.select("*", *nothing))
    values = ["lines", "sales", "profit"]
    then = running_totals(timeline.join(asked.select("order_id").distinct(), "order_id", "left_semi"), "order_id", "logged_at", values)
    now = versions.where("_replaced is null").groupBy("order_id").agg(*[
        F.count("*").alias("lines_now"), F.sum("sales").alias("sales_now"), F.sum("profit").alias("profit_now")])
    found = asked.join(then, ["order_id", "logged_at"]).join(now, "order_id", "left")
    columns = [(c, f"{c}_then") for c in values] + [(f"{c}_now", f"{c}_now") for c in values]
    return marks.join(found, ["order_id", "logged_at"], "left").select("order_id", "logged_at", *[
        F.coalesce(F.col(c).cast("long" if "lines" in c else "double"), F.lit(0)).alias(name) for c, name in columns])


def open_orders_when_placed(lines: DataFrame) -> DataFrame:
    """Per order, how many other orders of its customer were unshipped on the day it was placed, and their value.

    An order is open from its first order date until its last ship date. Orders open and close
    on days, so a customer's history has a row per day at most, however many orders they place.
    """
    orders = latest_rows(lines.select("row_id", "loaded_at", "customer_id", "order_id", "order_date", "ship_date", "sales")) \
        .where("customer_id is not null and order_id is not null").groupBy("customer_id", "order_id").agg(
            F.min("order_date").alias("placed_on"), F.max("ship_date").alias("shipped_on"), F.sum(_money("sales")).alias("value")) \
        .where("placed_on is not null")
    opens = F.col("shipped_on").isNull() | (F.col("shipped_on") > F.col("placed_on"))
    orders = orders.withColumn("own", F.when(opens, 1).otherwise(0).cast("long")) \
        .withColumn("own_value", F.when(opens, F.col("value")).otherwise(0).cast(MONEY))
    def change(day: Column, sign: int) -> Column:
        return F.struct(day.alias("day"), (F.col("own") * sign).alias("open"), (F.col("own_value") * sign).cast(MONEY).alias("open_value"))

    changes = F.inline(F.array(change(F.col("placed_on"), 1), change(F.when(F.col("own") > 0, F.col("shipped_on")), -1)))
    days = orders.select("customer_id", changes).where("day is not null").groupBy("customer_id", "day") \
        .agg(F.sum("open").alias("open"), F.sum("open_value").alias("open_value"))
    so_far = Window.partitionBy("customer_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    state = days.select("customer_id", F.col("day").alias("placed_on"), F.sum("open").over(so_far).alias("open"),
                        F.sum("open_value").over(so_far).alias("open_value"))
    return orders.join(state, ["customer_id", "placed_on"]).select(
        "customer_id", "order_id", "placed_on", (F.col("open") - F.col("own")).alias("open_orders"),
        F.round(F.col("open_value") - F.col("own_value"), 2).cast("double").alias("open_sales"))


def delivery_changes(old: DataFrame, new: DataFrame, key: str = "row_id", ignored: Sequence[str] = ("loaded_at",)) -> DataFrame:
    """Per key, the rows that one delivery has and the other lacks, copies counted.

    Rows are equal if all columns but the ``ignored`` ones are, NULL equal to NULL. Each task adds up equal
    rows by a 128-bit hash before the shuffle, so copies and wide text don't travel.
    """
    compared = [c for c in old.columns if c not in (key, *ignored)]
    # Hashing skips NULLs, so their places are hashed too.
    content = [x for c in compared for x in (F.col(c).isNull(), F.col(c))]

    def counted(rows: DataFrame, mine: str, other: str) -> DataFrame:
        return rows.select(key, F.xxhash64(*content).alias("_a"), F.xxhash64(F.lit(1), *content).alias("_b"),
                           F.lit(1).cast("long").alias(mine), F.lit(0).cast("long").alias(other))

    both = counted(old, "old_rows", "new_rows").unionByName(counted(new, "new_rows", "old_rows"))
    equal = both.groupBy(key, "_a", "_b").agg(F.sum("old_rows").alias("old_rows"), F.sum("new_rows").alias("new_rows"))
    only = F.col("old_rows") - F.col("new_rows")
    changes = equal.groupBy(key).agg(
        F.sum("old_rows").alias("old_rows"), F.sum("new_rows").alias("new_rows"),
        F.sum(F.greatest(only, F.lit(0))).alias("old_only"), F.sum(F.greatest(-only, F.lit(0))).alias("new_only"))
    change = F.when(F.col("old_rows") == 0, "added").when(F.col("new_rows") == 0, "dropped").otherwise("changed")
    return changes.where("old_only > 0 or new_only > 0").select(key, change.alias("change"), "old_rows", "new_rows", "old_only", "new_only")
