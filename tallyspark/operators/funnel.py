"""Conversion-funnel operators: per-user step times from an event log and the step,
segment and test tables built on them.

Per-user state is one row per user; every table after ``step_times`` is an aggregate of
those rows, so user rows never reach the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.functions import stats as S
from tallyspark.functions.cleaning import clean_label
from tallyspark.operators.quantiles import wide_percentiles

# The onboarding path of the bank app, in order.
ONBOARDING_STEPS = ["app_install", "registration", "kyc_start", "kyc_complete",
                    "card_ordered", "first_tx"]
DIMENSIONS = ["channel", "device", "age_group"]


def step_times(events: DataFrame, steps: list[str], within_days: int = 7,
               user: str = "user_id", name: str = "event_name", ts: str = "event_ts") -> DataFrame:
    """Per-user time of each funnel step: ``user, t0 .. t{n-1}`` (null when not reached).

    t0 is the user's earliest event named ``steps[0]``. Step k is the earliest event named
    ``steps[k]`` strictly after step k-1 and at most ``within_days`` after t0; a missing
    step ends the path. Each step is a join of that step's events with the users still
    on the path, followed by a grouped ``min``, both keyed by user. Only events named like a step
    take part, so a user who is very active otherwise is no heavier than others; those of one
    user for one step do meet in one task.
    """
    ev = events.select(F.col(user).alias("_u"), F.col(name).alias("_name"), F.col(ts).alias("_ts"))
    start = (ev.where(F.col("_name") == steps[0]).groupBy("_u")
               .agg(F.min("_ts").alias("t0"))
               .withColumn("_deadline", F.col("t0") + F.expr(f"INTERVAL {int(within_days)} DAYS")))
    # Each step reads only the previous step's (user, time, deadline) rows, so the plan
    # grows linearly with the steps; the per-step results are joined once at the end.
    prev = start.select("_u", F.col("t0").alias("_prev"), "_deadline")
    reached = []
    for k in range(1, len(steps)):
        col = f"t{k}"
        step = (ev.where(F.col("_name") == steps[k]).select("_u", "_ts")
                  .join(prev, "_u")
                  .where((F.col("_ts") > F.col("_prev")) & (F.col("_ts") <= F.col("_deadline")))
                  .groupBy("_u").agg(F.min("_ts").alias(col), F.max("_deadline").alias("_deadline")))
        reached.append(step.select("_u", col))
        prev = step.select("_u", F.col(col).alias("_prev"), "_deadline")
    state = start
    for step in reached:
        state = state.join(step, "_u", "left")
    return state.select(F.col("_u").alias(user), *[f"t{k}" for k in range(len(steps))])


def flags_from_times(times: DataFrame, n_steps: int) -> DataFrame:
    """Add 0/1 flags f0..f{n-1} (step reached) to a ``step_times`` table."""
    return times.withColumns({f"f{k}": F.col(f"t{k}").isNotNull().cast("int") for k in range(n_steps)})


def user_dimensions(users: DataFrame, dims: list[str] = DIMENSIONS) -> DataFrame:
    """User id with cleaned dimension labels (trim, lower case, spaces to '_')."""
    return users.select("user_id", *[clean_label(d).alias(d) for d in dims])


def funnel_user_flags(times: DataFrame, users: DataFrame, n_steps: int = 6) -> DataFrame:
    """One row per known user who started the funnel: flags, first and last step time, dimensions."""
    last = n_steps - 1
    flagged = flags_from_times(times, n_steps)
    return (flagged.join(user_dimensions(users), "user_id")
            .select("user_id", *[f"f{k}" for k in range(n_steps)], "t0",
                    F.when(F.col(f"f{last}") == 1, F.col(f"t{last}")).alias(f"t{last}"),
                    *DIMENSIONS))


def funnel_metrics(flags: DataFrame, steps: list[str]) -> DataFrame:
    """Step table: users, % of the first step, % of the previous step, drop-off, Wilson CI.

    One aggregation gives the six counts; the step rows are built from that single row,
    so no window is needed. Fails the job if a later step ever has more users.
    """
    n = len(steps)
    counts = flags.agg(*[F.sum(F.col(f"f{k}")).cast("long").alias(f"c{k}") for k in range(n)])
    counts = counts.select(*[F.coalesce(F.col(f"c{k}"), F.lit(0).cast("long")).alias(f"c{k}")
                             for k in range(n)])
    rows = []
    for k in range(n):
        users = F.col(f"c{k}")
        prev = F.col(f"c{k - 1}") if k else users
        first = F.col("c0")
        if k == 0:
            step_pct = F.when(users > 0, F.lit(100.0))
            low, high = F.lit(1.0), F.lit(1.0)
            drop = F.lit(0).cast("long")
        else:
            step_pct = F.lit(100.0) * S.div(users, prev)
            low, high = S.wilson_interval(users, prev)
            drop = prev - users
            users = F.when(users > prev, F.raise_error(
                F.lit(f"funnel users rise at step {k} ({steps[k]})")).cast("long")).otherwise(users)
        rows.append(F.struct(F.lit(k).alias("step_index"), F.lit(steps[k]).alias("step"),
                             users.alias("users"), (F.lit(100.0) * S.div(users, first)).alias("overall_pct"),
                             step_pct.alias("step_pct"), drop.alias("drop_off"),
                             low.alias("ci_low"), high.alias("ci_high")))
    return counts.select(F.inline(F.array(*rows)))


def funnel_summary(metrics: DataFrame) -> DataFrame:
    """Labelled step table with percentages as one-decimal text ('83.4%')."""
    def pct_text(c: Column) -> Column:
        return F.when(c.isNotNull(), F.format_string("%.1f%%", S.round_half_even(c, 1)))
    return metrics.select("step_index", "step", "users",
                          pct_text(F.col("overall_pct")).alias("overall"),
                          pct_text(F.col("step_pct")).alias("step_conversion"))


def biggest_drops(metrics: DataFrame) -> DataFrame:
    """Step losing most users, and step with the lowest step conversion (earliest on ties)."""
    later = metrics.where(F.col("step_index") >= 1)
    drop = F.min_by(F.struct("step_index", "step", "drop_off"),
                    F.struct(-F.col("drop_off"), F.col("step_index")))
    # A null ordering value is skipped by min_by, so a null step_pct never wins.
    low = F.min_by(F.struct("step_index", "step", "step_pct"),
                   F.when(F.col("step_pct").isNotNull(), F.struct(F.col("step_pct"), F.col("step_index"))))
    picked = later.agg(drop.alias("d"), low.alias("l"))
    return picked.select(F.col("d.step_index").alias("drop_step_index"), F.col("d.step").alias("drop_step"),
                         F.col("d.drop_off").alias("drop_users"),
                         F.col("l.step_index").alias("low_step_index"), F.col("l.step").alias("low_step"),
                         F.col("l.step_pct").alias("low_pct"))


def dropoff_revenue(metrics: DataFrame, ltv_eur: float = 85.0, per: int = 10000) -> DataFrame:
    """Users lost at the biggest drop per ``per`` entering users, valued at ``ltv_eur``."""
    picked = metrics.agg(
        F.min_by(F.struct("step", "drop_off"),
                 F.when(F.col("step_index") >= 1, F.struct(-F.col("drop_off"), F.col("step_index"))))
        .alias("d"),
        F.max(F.when(F.col("step_index") == 0, F.col("users"))).alias("_start"))
    lost = F.lit(float(per)) * S.div("d.drop_off", "_start")
    return picked.select(F.col("d.step").alias("drop_step"), lost.alias("lost_per_10k"),
                         (lost * ltv_eur).alias("revenue_eur"))


def _long_dimensions(flags: DataFrame, dims: list[str]) -> DataFrame:
    """One row per (user, dimension) with the user's value for it."""
    pairs = F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("value")) for d in dims])
    return flags.withColumn("_p", F.explode(pairs)).withColumns(
        {"dimension": F.col("_p.dimension"), "value": F.col("_p.value")}).drop("_p")


def funnel_by_segment(flags: DataFrame, n_steps: int = 6, dims: list[str] = DIMENSIONS) -> DataFrame:
    """Share of each dimension value's users reaching each step (null is a value)."""
    agg = (_long_dimensions(flags, dims).groupBy("dimension", "value")
           .agg(F.count(F.lit(1)).alias("users"),
                *[F.sum(f"f{k}").cast("long").alias(f"r{k}") for k in range(n_steps)]))
    steps = F.array(*[F.struct(F.lit(k).alias("step_index"), F.col(f"r{k}").alias("reached"))
                      for k in range(n_steps)])
    return (agg.select("dimension", "value", "users", F.inline(steps))
            .select("dimension", "value", "step_index", "users", "reached",
                    (F.lit(100.0) * S.div("reached", "users")).alias("pct")))


def funnel_transitions(flags: DataFrame, segment: str = "channel", n_steps: int = 6) -> DataFrame:
    """sum(next flag) / sum(flag) per segment and adjacent step pair; 0 on a zero denominator."""
    agg = flags.groupBy(segment).agg(*[F.sum(f"f{k}").cast("long").alias(f"s{k}") for k in range(n_steps)])
    pairs = F.array(*[F.struct(F.lit(k).alias("from_step_index"), F.col(f"s{k}").alias("from_users"),
                               F.col(f"s{k + 1}").alias("to_users")) for k in range(n_steps - 1)])
    return (agg.select(segment, F.inline(pairs))
            .withColumn("rate", F.coalesce(S.div("to_users", "from_users"), F.lit(0.0))))


def step_completion(flags: DataFrame, start: str = "f2", end: str = "f3",
                    segment: str = "age_group") -> DataFrame:
    """Among users with ``start`` = 1: started, completed and rate per segment value."""
    return (flags.where(F.col(start) == 1).groupBy(segment)
            .agg(F.count(F.lit(1)).alias("started"), F.sum(end).cast("long").alias("completed"))
            .withColumn("rate", S.div("completed", "started")))


def step_conversion_matrix(flags: DataFrame, segment: str = "channel", n_steps: int = 6) -> DataFrame:
    """Per segment and step k >= 1: users with flag k-1, those with flag k too, and the rate."""
    agg = flags.groupBy(segment).agg(
        *[F.sum(F.when(F.col(f"f{k - 1}") == 1, 1).otherwise(0)).cast("long").alias(f"a{k}")
          for k in range(1, n_steps)],
        *[F.sum(F.when((F.col(f"f{k - 1}") == 1) & (F.col(f"f{k}") == 1), 1).otherwise(0))
          .cast("long").alias(f"c{k}") for k in range(1, n_steps)])
    cells = F.array(*[F.struct(F.lit(k).alias("step_index"), F.col(f"a{k}").alias("at_risk"),
                               F.col(f"c{k}").alias("converted")) for k in range(1, n_steps)])
    return (agg.select(segment, F.inline(cells))
            .withColumn("rate", F.coalesce(S.div("converted", "at_risk"), F.lit(0.0))))


def best_worst_segment(flags: DataFrame, outcome: str = "f5", segment: str = "channel") -> DataFrame:
    """Highest and lowest outcome rate over non-null segment values; ties to the first label."""
    rates = (flags.where(F.col(segment).isNotNull()).groupBy(segment)
             .agg(F.avg(outcome).alias("_rate")))
    out = rates.agg(
        F.min_by(F.struct(F.col(segment).alias("s"), F.col("_rate").alias("r")),
                 F.struct(-F.col("_rate"), F.col(segment))).alias("best"),
        F.min_by(F.struct(F.col(segment).alias("s"), F.col("_rate").alias("r")),
                 F.struct(F.col("_rate"), F.col(segment))).alias("worst"))
    return out.select(F.col("best.s").alias(f"best_{segment}"), F.col("best.r").alias("best_rate"),
                      F.col("worst.s").alias(f"worst_{segment}"), F.col("worst.r").alias("worst_rate"),
                      (F.lit(100.0) * (F.col("best.r") - F.col("worst.r"))).alias("gap_points"),
                      S.div("best.r", "worst.r").alias("ratio"))


def segment_gap(by_segment: DataFrame, dimension: str = "device", a: str = "ios", b: str = "android",
                threshold: float = 2.0) -> DataFrame:
    """Per step: rounded reach of values a and b, their point gap and whether it exceeds threshold."""
    rows = by_segment.where(F.col("dimension") == dimension)
    out = rows.groupBy("step_index").agg(
        F.max(F.when(F.col("value") == a, S.round_half_even(F.col("pct"), 1))).alias(f"{a}_pct"),
        F.max(F.when(F.col("value") == b, S.round_half_even(F.col("pct"), 1))).alias(f"{b}_pct"))
    gap = F.col(f"{a}_pct") - F.col(f"{b}_pct")
    return out.select("step_index", f"{a}_pct", f"{b}_pct", gap.alias("gap_points"),
                      (F.abs(gap) > threshold).alias("flagged"))


def two_group_chi2(flags: DataFrame, outcome: str, segment: str, a: str, b: str) -> DataFrame:
    """Outcome counts of two segment values and a Yates-corrected 2x2 chi-square test."""
    cnt = flags.agg(
        F.count_if(F.col(segment) == a).alias("n_a"),
        F.sum(F.when(F.col(segment) == a, F.col(outcome)).otherwise(0)).cast("long").alias("act_a"),
        F.count_if(F.col(segment) == b).alias("n_b"),
        F.sum(F.when(F.col(segment) == b, F.col(outcome)).otherwise(0)).cast("long").alias("act_b"))
    chi2 = S.yates_chi2_2x2("act_a", "n_a", "act_b", "n_b")
    out = cnt.select("n_a", "act_a", S.div("act_a", "n_a").alias("rate_a"),
                     "n_b", "act_b", S.div("act_b", "n_b").alias("rate_b"), chi2.alias("chi2"))
    return out.withColumn("p_value", S.chi2_sf("chi2", F.lit(1))) \
              .withColumn("significant", F.col("p_value") < 0.05)


def contingency_tests(cells: DataFrame, family: list[str], value: str = "value",
                      n: str = "n", s: str = "s") -> DataFrame:
    """Chi-square test of success by value (2 x K) per ``family`` group of cell counts.

    ``cells`` has one row per (family..., value) with n units and s successes. Groups with
    fewer than two values give no row; all or none succeeding gives chi2 0, dof 0, p 1;
    otherwise Pearson's statistic with dof K-1, Yates-corrected when dof is 1.
    """
    w = Window.partitionBy(*family)
    c = (cells.where(F.col(n) > 0)
         .withColumn("_N", F.sum(n).over(w)).withColumn("_S", F.sum(s).over(w))
         .withColumn("_K", F.count(F.lit(1)).over(w)))
    e_s = F.col(n) * F.col("_S") / F.col("_N")
    e_f = F.col(n) * (F.col("_N") - F.col("_S")) / F.col("_N")
    o_s = F.col(s).cast("double")
    o_f = (F.col(n) - F.col(s)).cast("double")
    yates = F.col("_K") == 2

    def term(o: Column, e: Column) -> Column:
        dev = F.when(yates, F.greatest(F.abs(o - e) - 0.5, F.lit(0.0))).otherwise(F.abs(o - e))
        return F.when(e > 0, dev * dev / e).otherwise(F.lit(0.0))
    c = c.withColumn("_term", term(o_s, e_s) + term(o_f, e_f))
    g = (c.groupBy(*family).agg(F.first("_K").cast("int").alias("n_values"),
                                F.first("_N").alias("_N"), F.first("_S").alias("_S"),
                                F.sum("_term").alias("_chi2"))
         .where(F.col("n_values") >= 2))
    degenerate = (F.col("_S") == 0) | (F.col("_S") == F.col("_N"))
    out = g.select(*family, "n_values",
                   F.when(degenerate, F.lit(0.0)).otherwise(F.col("_chi2")).alias("chi2"),
                   F.when(degenerate, F.lit(0)).otherwise(F.col("n_values") - 1).cast("int").alias("dof"))
    return out.withColumn("p_value", F.when(F.col("dof") == 0, F.lit(1.0))
                          .otherwise(S.chi2_sf("chi2", "dof")))


def step_segment_cells(flags: DataFrame, dims: list[str] = DIMENSIONS, n_steps: int = 6) -> DataFrame:
    """(dimension, step_index, value, n at risk, s converted) for every transition."""
    agg = (_long_dimensions(flags, dims).where(F.col("value").isNotNull())
           .groupBy("dimension", "value")
           .agg(*[F.sum(F.col(f"f{k}")).cast("long").alias(f"s{k}") for k in range(n_steps)]))
    cells = F.array(*[F.struct(F.lit(k).alias("step_index"), F.col(f"s{k - 1}").alias("n"),
                               F.col(f"s{k}").alias("s")) for k in range(1, n_steps)])
    return agg.select("dimension", "value", F.inline(cells))


def time_to_convert(flags: DataFrame, segment: str = "channel", start: str = "t0", end: str = "t5",
                    flag: str = "f5") -> DataFrame:
    """Hours from start to end for converters: n, median, mean, p25, p75 per segment,
    rank by median and the slowest-to-fastest median ratio."""
    hours = (flags.where(F.col(flag) == 1)
             .select(segment, (F.timestamp_diff("MICROSECOND", F.col(start), F.col(end)) / 3.6e9)
                     .alias("hours")))
    q = wide_percentiles(hours, [segment], "hours", {"median_h": 0.5, "p25_h": 0.25, "p75_h": 0.75})
    means = hours.groupBy(segment).agg(F.count(F.lit(1)).alias("_n"), F.avg("hours").alias("mean_h"))
    m, p = means.alias("m"), q.alias("q")
    table = (m.join(p, F.col(f"m.{segment}").eqNullSafe(F.col(f"q.{segment}")), "left")
              .select(F.col(f"m.{segment}").alias(segment), F.col("m._n").cast("long").alias("n"),
                      "m.mean_h", "q.median_h", "q.p25_h", "q.p75_h"))
    # One row per segment value: a tiny table, so an unpartitioned ranking window is fine.
    order = Window.orderBy(F.col("median_h").asc_nulls_last(), F.col(segment).asc_nulls_first())
    whole = Window.partitionBy()
    return table.select(segment, "n", "median_h", "mean_h", "p25_h", "p75_h",
                        F.row_number().over(order).alias("median_rank"),
                        S.div(F.max("median_h").over(whole), F.min("median_h").over(whole))
                        .alias("slow_fast_ratio"))


def activation_trend(flags: DataFrame, outcome: str = "f5", ts: str = "t0", weeks: int = 4) -> DataFrame:
    """Weekly (Monday-start) outcome rate and its mean over this and the previous weeks-1
    calendar weeks that have rows."""
    weekly = (flags.groupBy(F.to_date(F.date_trunc("week", F.col(ts))).alias("week_start"))
              .agg(F.count(F.lit(1)).alias("users"), F.sum(outcome).cast("long").alias("activated"))
              .withColumn("rate", S.div("activated", "users"))
              .withColumn("_wk", F.floor(F.unix_date("week_start") / 7)))
    # At most one row per calendar week: small, so the unpartitioned window is cheap.
    frame = Window.orderBy("_wk").rangeBetween(-(weeks - 1), 0)
    return weekly.select("week_start", "users", "activated", "rate",
                         F.avg("rate").over(frame).alias("rolling_rate"))


def weekly_alerts(flags: DataFrame, group: str, steps: list[str] = ONBOARDING_STEPS) -> DataFrame:
    """Groups that convert worse than all users of their week, per step.

    A week begins on the Monday before the user's start. A group is at risk at a step with its users
    who reached the step before. ``alert``: its rate and even the upper end of the rate's Wilson
    interval lie below the rate of all users. A null group counts like any other.
    """
    n = len(steps)
    counts = flags.groupBy(F.to_date(F.date_trunc("week", "t0")).alias("week"), group).agg(*(F.sum(f"f{k}").cast("long").alias(f"c{k}") for k in range(n)))
    rows = F.inline(F.array(*(F.struct(F.lit(k).alias("step_index"), F.lit(steps[k]).alias("step"), F.col(f"c{k - 1}").alias("at_risk"),
                                       F.col(f"c{k}").alias("converted")) for k in range(1, n))))
    whole = Window.partitionBy("week", "step_index")  # a row per group
    table = counts.select("week", group, rows).withColumn("overall_rate", S.div(F.sum("converted").over(whole), F.sum("at_risk").over(whole))).where("at_risk > 0")
    rate, high = S.div("converted", "at_risk"), S.wilson_interval("converted", "at_risk")[1]
    return table.select("week", group, "step_index", "step", "at_risk", "converted", rate.alias("rate"), "overall_rate", high.alias("ci_high"),
                        ((rate < F.col("overall_rate")) & (high < F.col("overall_rate"))).alias("alert"))


def sample_size_plan(flags: DataFrame, segment: str = "channel", outcome: str = "f3", ts: str = "t0",
                     mde: float = 0.05, alpha: float = 0.05, power: float = 0.8) -> DataFrame:
    """Required users per arm and days to run from each segment's baseline and daily traffic,
    plus an 'all' row."""
    g = (flags.rollup(segment)
         .agg(F.avg(outcome).alias("baseline"), F.count(F.lit(1)).alias("_users"),
              F.count_distinct(F.to_date(ts)).alias("_days"), F.grouping(segment).alias("_total")))
    p = F.col("baseline")
    d = F.lit(mde)
    pb = p + d / 2
    za, zb = S.z_quantile(1 - alpha / 2), S.z_quantile(power)
    inner = (F.lit(za) * F.sqrt(2 * pb * (1 - pb)) + F.lit(zb) * F.sqrt(p * (1 - p) + (p + d) * (1 - p - d)))
    n = F.when((p + d > 0) & (p + d < 1), F.ceil(inner * inner / (mde * mde))).cast("long")
    daily = S.div("_users", "_days")
    return g.select(F.when(F.col("_total") == 1, F.lit("all")).otherwise(F.col(segment)).alias(segment),
                    "baseline", daily.alias("daily_users"), n.alias("n_per_arm"),
                    F.ceil(S.div(2 * n, daily)).cast("long").alias("days"))
