"""Who is active, who went dormant, and who of them comes back."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def dormancy(events: DataFrame, dates: list[str], silent_days: int = 90, return_days: int = 30) -> DataFrame:
    """Per date: users who had been active before it but not in the ``silent_days`` before it, and
    how many of them were active again in the ``return_days`` from it on.

    ``events`` has user_id and event_ts; rows without a user are ignored. However active a user is,
    only the first and last day between two dates matter, so that is all that gets shuffled, and
    repeated or late events change nothing. Every date has a row; without dormant users its rate is
    null.
    """
    ends = F.array(*[F.lit(d).cast("date") for d in sorted(dates)])
    day = F.to_date("event_ts")
    spans = (events.where("user_id is not null").groupBy("user_id", F.size(F.filter(ends, lambda d: d <= day)).alias("span"))
             .agg(F.min(day).alias("first"), F.max(day).alias("last")))
    seen = spans.select("user_id", "first", "last", F.explode(ends).alias("as_of")).groupBy("as_of", "user_id").agg(
        F.max(F.when(F.col("last") < F.col("as_of"), F.col("last"))).alias("last"),
        F.bool_or((F.col("first") >= F.col("as_of")) & (F.col("first") < F.date_add("as_of", return_days))).alias("back"))
    counts = seen.where(F.col("last") < F.date_sub("as_of", silent_days)).groupBy("as_of").agg(
        F.count("*").alias("dormant_users"), F.count_if("back").alias("reactivated"))
    every = events.sparkSession.range(1).select(F.explode(ends).alias("as_of"))
    return every.join(counts, "as_of", "left").select(
        "as_of", F.coalesce("dormant_users", F.lit(0)).alias("dormant_users"), F.coalesce("reactivated", F.lit(0)).alias("reactivated"),
        (F.col("reactivated") / F.col("dormant_users")).alias("rate"))


def active_users(events: DataFrame, first: str, last: str, spans: dict[str, int] | None = None) -> DataFrame:
    """Per day from ``first`` to ``last``: distinct users with activity in the spans that end with it.

    ``spans`` names columns and their days (by default dau, wau and mau). A user's active days cover
    each span once: from each day for as long as it reaches, or until the user's next one. Only
    the ends of these stretches are counted, so no user-day is repeated for the days that it covers.
    """
    spans = spans or {"dau": 1, "wau": 7, "mau": 30}
    days = events.where("user_id is not null").select("user_id", F.to_date("event_ts").alias("day")).distinct()
    following = F.lead("day").over(Window.partitionBy("user_id").orderBy("day"))
    ends = lambda n: F.least(F.date_add("day", n), F.coalesce("following", F.date_add("day", n)))
    change = lambda day, name, n: F.struct(day.alias("day"), *(F.lit(n if s == name else 0).alias(s) for s in spans))
    changes = days.withColumn("following", following).select(F.inline(F.array(
        F.struct(F.col("day").alias("day"), *(F.lit(1).alias(s) for s in spans)), *(change(ends(n), s, -1) for s, n in spans.items()))))
    per_day = changes.groupBy("day").agg(*(F.sum(s).alias(s) for s in spans))
    every = events.sparkSession.range(1).select(F.explode(F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"))).alias("day"))
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)  # a row per day, however many users
    return every.join(per_day, "day", "left").select("day", *(F.coalesce(F.sum(s).over(so_far), F.lit(0)).alias(s) for s in spans))
