"""Cohort retention and lifetime value.

The matrix is kept long, one row per (cohort, group..., period). Activity is first folded
to distinct user-months (at most one row per user and month, however active the user),
so the join with users and the count per cohort cell stay small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.functions import stats as S

PERIODS = 12
COMPARED_PERIODS = 6  # what cohorts on both sides of a mid-year cutoff can have within the year


def observed(events: DataFrame, first: str = "2024-01-01", last: str = "2024-12-31") -> DataFrame:
    """Events of the observed calendar window. Repeated deliveries share their event time, so the
    filter may run in the scan, before they are reduced."""
    return events.where((F.col("event_ts") >= F.lit(first).cast("timestamp_ntz"))
                        & (F.col("event_ts") < F.date_add(F.lit(last).cast("date"), 1).cast("timestamp_ntz")))


def active_months(events: DataFrame, first: str = "2024-01-01", last: str = "2024-12-31") -> DataFrame:
    """Distinct (user_id, month) with at least one event in the observed calendar window."""
    return observed(events, first, last).select("user_id", F.trunc(F.to_date("event_ts"), "month").alias("month")).distinct()


def cohort_matrix(users: DataFrame, months: DataFrame, by: list[str] | None = None,
                  periods: int = PERIODS, last_month: str = "2024-12-01") -> DataFrame:
    """Share of each (cohort, by...) group active in calendar month cohort + period.

    ``users`` has user_id, signup_ts and the ``by`` columns. Months after ``last_month``
    are unobserved (null); observed months with nobody active are 0.
    """
    by = by or []
    u = users.select("user_id", F.trunc(F.to_date("signup_ts"), "month").alias("cohort"), *by)
    keys = ["cohort", *by]
    sizes = u.groupBy(*keys).agg(F.count(F.lit(1)).alias("cohort_size"))
    act = (u.join(months, "user_id")
           .withColumn("period", F.months_between("month", "cohort").cast("int"))
           .where((F.col("period") >= 0) & (F.col("period") < periods))
           .groupBy(*keys, "period").agg(F.count(F.lit(1)).alias("_active")))
    grid = sizes.select("*", F.explode(F.sequence(F.lit(0), F.lit(periods - 1))).alias("period"))
    # Null-safe equality: a null group value (e.g. an unknown channel) is its own cohort.
    cond = [grid[k].eqNullSafe(act[k]) for k in keys] + [grid["period"] == act["period"]]
    out = grid.join(act, cond, "left").select(*[grid[k] for k in keys], grid["period"], "cohort_size", "_active")
    observed = F.add_months("cohort", F.col("period")) <= F.lit(last_month).cast("date")
    active = F.when(observed, F.coalesce(F.col("_active"), F.lit(0))).cast("long")
    return out.select(*keys, F.col("period").cast("int"), F.col("cohort_size").cast("long"),
                      active.alias("active"), S.div(active, F.col("cohort_size")).alias("retention"))


def cohort_values(matrix: DataFrame, cutoff: str = "2024-07-01", by: list[str] | None = None) -> DataFrame:
    """Non-null cells with 'YYYY-MM' cohort labels and side 'pre' (cohort < cutoff) or 'post'."""
    by = by or []
    side = F.when(F.col("cohort") < F.lit(cutoff).cast("date"), "pre").otherwise("post")
    return (matrix.where(F.col("retention").isNotNull())
            .select(F.date_format("cohort", "yyyy-MM").alias("cohort"), *by, "period", "cohort_size",
                    "retention", side.alias("side")))


def cohort_summary(values: DataFrame, milestones: tuple[int, ...] = (1, 3, 6)) -> DataFrame:
    return values.groupBy("cohort").agg(
        F.first("cohort_size").alias("cohort_size"),
        *[F.max(F.when(F.col("period") == m, F.col("retention"))).alias(f"m{m}") for m in milestones],
        F.first(F.col("side") == "post").alias("post"))


def churn_curve(values: DataFrame, periods: int = PERIODS) -> DataFrame:
    grid = values.sparkSession.range(periods).select(F.col("id").cast("int").alias("period"))
    g = values.groupBy("period").agg(
        F.avg(F.when(F.col("side") == "pre", F.col("retention"))).alias("_pre"),
        F.avg(F.when(F.col("side") == "post", F.col("retention"))).alias("_post"))
    out = grid.join(g, "period", "left")
    return out.select("period", (1 - F.col("_pre")).alias("churn_pre"), (1 - F.col("_post")).alias("churn_post"),
                      ((1 - F.col("_post")) - (1 - F.col("_pre"))).alias("delta"))


def side_moments(values: DataFrame, keys: list[str], value: str = "retention") -> DataFrame:
    """n, mean and sample variance of ``value`` per side, as pre/post columns."""
    pre, post = F.col("side") == "pre", F.col("side") == "post"
    return values.groupBy(*keys).agg(
        F.count_if(pre).alias("n_pre"), F.count_if(post).alias("n_post"),
        F.avg(F.when(pre, F.col(value))).alias("mean_pre"), F.avg(F.when(post, F.col(value))).alias("mean_post"),
        F.var_samp(F.when(pre, F.col(value))).alias("_v_pre"), F.var_samp(F.when(post, F.col(value))).alias("_v_post"))


def retention_test(values: DataFrame, periods: tuple[int, ...] = (1, 3, 6)) -> DataFrame:
    """Welch test of post against pre cohorts and Cohen's d, per period (cohorts are units)."""
    m = side_moments(values.where(F.col("period").isin(list(periods))), ["period"])
    t, dof = S.welch("n_pre", "mean_pre", "_v_pre", "n_post", "mean_post", "_v_post")
    enough = (F.col("n_pre") >= 2) & (F.col("n_post") >= 2)
    pooled = S.pooled_variance("n_pre", "_v_pre", "n_post", "_v_post")
    d = F.when(pooled > 0, (F.col("mean_post") - F.col("mean_pre")) / F.sqrt(pooled)).otherwise(F.lit(0.0))
    out = m.withColumns({"welch_t": F.when(enough, t), "_dof": F.when(enough, dof)})
    return out.select("period", "n_pre", "n_post", "mean_pre", "mean_post",
                      (100.0 * (F.col("mean_post") - F.col("mean_pre"))).alias("lift_points"),
                      "welch_t", S.t_two_sided_p("welch_t", "_dof").alias("welch_p"),
                      F.when(enough, d).alias("cohens_d"))


def cohens_d(values: DataFrame, keys: list[str], value: str) -> DataFrame:
    """(mean post - mean pre) / pooled sample SD; 0 unless the pooled variance is positive."""
    m = side_moments(values, keys, value)
    pooled = S.pooled_variance("n_pre", "_v_pre", "n_post", "_v_post")
    return m.select(*keys, F.when(pooled > 0, (F.col("mean_post") - F.col("mean_pre")) / F.sqrt(pooled))
                    .otherwise(F.lit(0.0)).alias("d"))


def group_curves(values: DataFrame, group: list[str]) -> DataFrame:
    """Unweighted mean retention per (group..., period) over cohorts with a cell."""
    return values.groupBy(*group, "period").agg(F.avg("retention").alias("retention"),
                                               F.count(F.lit(1)).alias("cohorts"))


def lifetime_value(curves: DataFrame, arpu: DataFrame, keys: list[str], periods: int = COMPARED_PERIODS) -> DataFrame:
    """curve_sum over periods 0..periods-1 and ltv = curve_sum * arpu, for curves that have all of them.
    ltv_12m is the same over twelve periods, null for shorter curves."""
    def total(n: int):
        inside = F.col("period") < n
        return F.when(F.count_distinct(F.when(inside, F.col("period"))) == n, F.sum(F.when(inside, F.col("retention"))))
    sums = curves.groupBy(*keys).agg(total(periods).alias("curve_sum"), total(PERIODS).alias("_year")).where("curve_sum is not null")
    return sums.join(arpu, [k for k in keys if k in arpu.columns]).withColumns(
        {"ltv": F.col("curve_sum") * F.col("arpu"), "ltv_12m": F.col("_year") * F.col("arpu")}).drop("_year")


def cohort_sums(values: DataFrame, keys: list[str], horizons: list[int]) -> DataFrame:
    """Per horizon, the curve sum of every cohort that is observed in all of its periods."""
    spread = values.select(*keys, "cohort", "period", "retention", F.explode(F.array(*map(F.lit, horizons))).alias("horizon"))
    return (spread.where(F.col("period") < F.col("horizon")).groupBy(*keys, "horizon", "cohort")
            .agg(F.sum("retention").alias("curve_sum"), F.count("*").alias("_np")).where(F.col("_np") == F.col("horizon")).drop("_np"))


def current_plans(plan_changes: DataFrame) -> DataFrame:
    """Per user: latest plan (by changed_ts, then change_id), since when, and real changes."""
    pc = plan_changes.dropDuplicates()
    latest = F.max_by(F.struct("to_plan", "changed_ts"), F.struct("changed_ts", "change_id"))
    real = F.when(F.col("from_plan").isNull() | (F.col("from_plan") != F.col("to_plan")), F.col("change_id"))
    return (pc.groupBy("user_id")
            .agg(latest.alias("_l"), F.count_distinct(real).alias("n_plan_changes"))
            .select("user_id", F.col("_l.to_plan").alias("current_plan"),
                    F.col("_l.changed_ts").alias("plan_since"), "n_plan_changes"))


def upgrade_rate(users: DataFrame, plan_changes: DataFrame, days: int = 90,
                 last_signup: str = "2024-10-02", paid: tuple[str, ...] = ("plus", "premium")) -> DataFrame:
    """Share of users (signed up by ``last_signup``) moving to a paid plan within ``days``."""
    eligible = users.where(F.to_date("signup_ts") <= F.lit(last_signup).cast("date")) \
                    .select("user_id", "signup_ts")
    ups = plan_changes.where(F.col("to_plan").isin(list(paid))).select(
        F.col("user_id").alias("_pu"), "changed_ts").distinct()
    hit = (eligible.join(ups, (eligible["user_id"] == ups["_pu"])
                         & (ups["changed_ts"] >= eligible["signup_ts"])
                         & (ups["changed_ts"] <= eligible["signup_ts"] + F.expr(f"INTERVAL {days} DAYS")))
           .select("user_id").distinct().withColumn("_up", F.lit(1)))
    e = eligible.join(hit, "user_id", "left")
    return (e.groupBy(F.trunc(F.to_date("signup_ts"), "month").alias("signup_month"))
            .agg(F.count(F.lit(1)).alias("eligible"), F.count("_up").alias("upgraded"))
            .withColumn("rate", S.div("upgraded", "eligible")))


def ranked(df: DataFrame, value: str, tie: str, name: str = "rank") -> DataFrame:
    """Rank rows by descending ``value`` (ties by ``tie``); for small result tables."""
    return df.withColumn(name, F.row_number().over(Window.orderBy(F.col(value).desc(), F.col(tie))).cast("int"))
