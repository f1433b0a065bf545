"""Recurring revenue of paid plans, and when users take one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def revenue_bridge(plan_changes: DataFrame, fees: DataFrame, first: str = "2024-01-01", months: int = 12) -> DataFrame:
    """What new, returning, upgraded, downgraded and lost subscribers change in monthly plan revenue.

    ``fees`` has plan and fee. A user pays the fee of the plan they changed to last; unknown plans
    cost nothing. Each user is reduced to the last change between two month starts before anything
    is compared, so repeated rows and many changes in a month don't matter. Every month has a row.
    """
    start = lambda k: F.add_months(F.lit(first).cast("date"), k)
    known = plan_changes.join(F.broadcast(fees.select(F.col("plan").alias("to_plan"), "fee")), "to_plan", "left").withColumn("fee", F.coalesce("fee", F.lit(0.0)))
    # Number of the first month start after the change; changes after the last one don't count.
    after = F.greatest(F.lit(0), F.floor(F.months_between(F.trunc("changed_ts", "month"), F.lit(first).cast("date"))).cast("int") + 1)
    last = known.where(F.col("changed_ts") < start(months)).groupBy("user_id", after.alias("at")).agg(
        F.max_by("fee", F.struct("changed_ts", "change_id")).alias("fee"), F.max("fee").alias("highest"))
    grid = last.select("user_id").distinct().select("user_id", F.explode(F.sequence(F.lit(0), F.lit(months))).alias("at"))
    up_to = Window.partitionBy("user_id").orderBy("at")
    states = grid.join(last, ["user_id", "at"], "left").select(
        "user_id", "at", F.coalesce(F.last("fee", ignorenulls=True).over(up_to), F.lit(0.0)).alias("fee"),
        F.coalesce(F.max("highest").over(up_to), F.lit(0.0)).alias("highest"))
    moves = states.select("at", F.col("fee").alias("now"), F.lag("fee").over(up_to).alias("was"), (F.lag("highest").over(up_to) > 0).alias("paid_before")).where("at > 0")
    total = lambda amount, when, name: F.sum(F.when(when, amount).otherwise(0.0)).alias(name)
    was, now = F.col("was"), F.col("now")
    sums = moves.groupBy("at").agg(
        F.sum(was).alias("opening_eur"), total(now, (was == 0) & ~F.col("paid_before"), "new_eur"), total(now, (was == 0) & F.col("paid_before"), "returned_eur"),
        total(now - was, (was > 0) & (now > was), "upgraded_eur"), total(was - now, (now > 0) & (now < was), "downgraded_eur"),
        total(was, now == 0, "lost_eur"), F.sum(now).alias("closing_eur"), F.count_if(now > 0).alias("paying_users"))
    every = plan_changes.sparkSession.range(1, months + 1).select(F.col("id").cast("int").alias("at"))
    amounts = [c for c in sums.columns if c.endswith("_eur")]
    return every.join(sums, "at", "left").select(start(F.col("at") - 1).alias("month"), *(F.coalesce(c, F.lit(0.0)).alias(c) for c in amounts),
                                                 F.coalesce("paying_users", F.lit(0)).alias("paying_users"))


def time_to_event(users: DataFrame, group: str, start: str, event: str, until: Column) -> DataFrame:
    """Share of users with their ``event`` in each week after ``start``, among those still without it.

    A week of a user counts if it ends by ``until``. Returns group, week, at_risk, upgraded, hazard and
    upgraded_share, the share expected to have had the event by the week's end (Kaplan-Meier).
    Users are first counted by their last week, so the weeks are summed over a small table.
    """
    week = lambda end: F.floor(F.timestamp_diff("MICROSECOND", F.col(start), end) / (7 * 86_400 * 1_000_000)).cast("int")
    lives = users.select(group, week(until).alias("weeks"), week(F.col(event)).alias("at")).where("weeks > 0")
    happened = F.col("at").isNotNull() & (F.col("at") < F.col("weeks"))
    ends = lives.groupBy(group, F.when(happened, F.col("at")).otherwise(F.col("weeks") - 1).alias("week")).agg(F.count("*").alias("left"), F.count_if(happened).alias("upgraded"))
    last = ends.groupBy(F.col(group).alias("_g")).agg(F.max("week").alias("_last"))
    grid = last.select("_g", F.explode(F.sequence(F.lit(0), "_last")).alias("_week"))
    order = Window.partitionBy("_g").orderBy("_week")
    risk = F.sum(F.coalesce("left", F.lit(0))).over(order.rowsBetween(0, Window.unboundedFollowing))
    table = grid.join(ends, F.col("_g").eqNullSafe(F.col(group)) & (F.col("_week") == F.col("week")), "left").select(
        F.col("_g").alias(group), F.col("_week").alias("week"), risk.alias("at_risk"), F.coalesce("upgraded", F.lit(0)).alias("upgraded"))
    hazard = F.col("upgraded") / F.col("at_risk")
    stay = F.product(1 - hazard).over(Window.partitionBy(group).orderBy("week"))
    return table.select(group, "week", "at_risk", "upgraded", hazard.alias("hazard"), (1 - stay).alias("upgraded_share"))
