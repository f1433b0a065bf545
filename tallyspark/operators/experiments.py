"""A/B-test operators: exposure units, outcomes, and the per-experiment statistics.

Units are one row per (experiment, user). Every test reduces units to a few counts and
moments per experiment and arm in one aggregation, then computes its statistic as a
projection of that small table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.functions import stats as S
from tallyspark.functions.cleaning import clean_arm

CONTROL, TREATMENT = "control", "treatment"
REVENUE_TYPES = ["fx_fee", "atm_fee", "plan_fee"]
# Money is summed as decimals so that totals do not depend on row order.
EXACT_MONEY = "decimal(38,10)"
# Plan order used to decide whether a plan change is an upgrade.
PLAN_LEVEL = {"free": 0, "plus": 1, "premium": 2}
# Pseudo event name for plan upgrades; it holds a space, so no cleaned event name can equal it.
UPGRADE = "plan upgrade"


def exposures(experiments: DataFrame, assignments: DataFrame) -> DataFrame:
    """One unit per (experiment, user): earliest valid exposure and its arm.

    Arms are trimmed and lower-cased; exposures with a null arm or outside the
    experiment's [start_ts, end_ts] are ignored. On equal exposure times control wins.
    """
    a = (assignments.select("experiment_id", "user_id", clean_arm("arm").alias("arm"), "exposed_ts")
         .where(F.col("arm").isNotNull()))
    window = experiments.select("experiment_id", "start_ts", "end_ts")
    a = (a.join(window, "experiment_id")
          .where((F.col("exposed_ts") >= F.col("start_ts")) & (F.col("exposed_ts") <= F.col("end_ts"))))
    first = F.min_by(F.struct("exposed_ts", "arm"),
                     F.struct(F.col("exposed_ts"), F.col("arm") != F.lit(CONTROL)))
    return (a.groupBy("experiment_id", "user_id").agg(first.alias("_f"))
             .select("experiment_id", "user_id", F.col("_f.arm").alias("arm"),
                     F.col("_f.exposed_ts").alias("exposed_ts")))


def daily_activity(events: DataFrame) -> DataFrame:
    """(user_id, event_name, day, first_ts, last_ts): the event log folded to user-days.

    Whether a user has an event inside any time span can be answered exactly from this
    table (inner days: any row; boundary days: first or last time), and it has at most
    one row per user, name and day, however busy the user is. Partial aggregation folds
    a hot user's rows before the shuffle.
    """
    return (events.groupBy("user_id", "event_name", F.to_date("event_ts").alias("day"))
                  .agg(F.min("event_ts").alias("first_ts"), F.max("event_ts").alias("last_ts")))


def _span_hit(start: Column, end: Column, start_open: bool, end_open: bool) -> Column:
    """Condition on a ``daily_activity`` row: the user has an event inside the span.

    Exact for spans whose ends fall on different days (all spans used here are at least
    a day long): inner days count whole, the start day needs its last event after the
    start, the end day its first event before the end.
    """
    day, d_start, d_end = F.col("day"), F.to_date(start), F.to_date(end)
    after_start = F.col("last_ts") > start if start_open else F.col("last_ts") >= start
    before_end = F.col("first_ts") < end if end_open else F.col("first_ts") <= end
    return (((day > d_start) & (day < d_end))
            | ((day == d_start) & after_start & ((day < d_end) | before_end))
            | ((day == d_end) & before_end & ((day > d_start) | after_start)))


def _exists_in_span(units: DataFrame, activity: DataFrame, keys: list[str], name_col: str | None,
                    start: Column, end: Column, start_open: bool, end_open: bool,
                    out: str) -> DataFrame:
    """Left-join ``units`` to a 0/1 column ``out``: any activity inside the span."""
    u = units.select(*keys, *([name_col] if name_col else []), start.alias("_s"), end.alias("_e"))
    a = activity.withColumnRenamed("user_id", "_a_user")
    on = [u["user_id"] == a["_a_user"], a["day"] >= F.to_date(u["_s"]), a["day"] <= F.to_date(u["_e"])]
    if name_col:
        on.append(u[name_col] == a["event_name"])
    hit = _span_hit(F.col("_s"), F.col("_e"), start_open, end_open)
    flags = u.join(a, on).where(hit).select(*keys).distinct().withColumn(out, F.lit(1))
    return units.join(flags, keys, "left").withColumn(out, F.coalesce(F.col(out), F.lit(0)))


def fee_revenue(ledger: DataFrame) -> DataFrame:
    """Settled fee rows (the bank's revenue), one per txn_id: (user_id, txn_ts, amount_eur)."""
    fees = (ledger.where((F.col("status") == "settled") & F.col("txn_type").isin(REVENUE_TYPES))
                  .select("txn_id", "user_id", "txn_ts", F.coalesce("amount_eur", F.lit(0.0)).alias("amount_eur")))
    return fees.dropDuplicates(["txn_id"]).drop("txn_id")


def _revenue_in_span(units: DataFrame, fees: DataFrame, keys: list[str], start: Column, end: Column,
                     start_open: bool, out: str) -> DataFrame:
    u = units.select(*keys, start.alias("_s"), end.alias("_e"))
    f = fees.withColumnRenamed("user_id", "_f_user")
    lower = f["txn_ts"] > u["_s"] if start_open else f["txn_ts"] >= u["_s"]
    upper = f["txn_ts"] <= u["_e"] if start_open else f["txn_ts"] < u["_e"]
    sums = (u.join(f, (u["user_id"] == f["_f_user"]) & lower & upper)
             .groupBy(*keys).agg(F.sum(F.col("amount_eur").cast(EXACT_MONEY)).cast("double").alias(out)))
    return units.join(sums, keys, "left").withColumn(out, F.coalesce(F.col(out), F.lit(0.0)))


def _upgrades(plan_changes: DataFrame) -> DataFrame:
    """Plan changes that move a user to a higher plan (a null origin counts as free)."""
    level = F.create_map(*[x for k, v in PLAN_LEVEL.items() for x in (F.lit(k), F.lit(v))])
    frm = F.coalesce(F.col("from_plan"), F.lit("free"))
    return (plan_changes.where(level[F.col("to_plan")] > level[frm])
            .select("user_id", F.col("changed_ts").alias("event_ts"))
            .withColumn("event_name", F.lit(UPGRADE)))


ALL_PARTS = ("converted", "churn", "revenue")


def experiment_units(experiments: DataFrame, assignments: DataFrame, events: DataFrame | None,
                     ledger: DataFrame | None, plan_changes: DataFrame | None,
                     parts: tuple[str, ...] = ALL_PARTS) -> DataFrame:
    """Units with the primary outcome, 30-day churn, 30-day revenue and pre-period revenue.

    ``events`` must carry canonical names and one row per event. The primary metric
    'E_Nd' is 1 when the user has an event E in (exposed, exposed + N days];
    'upgrade_30d' uses plan upgrades in the same kind of span. churn_30d is 1 without
    any event in [exposed + 30 d, exposed + 60 d). Revenue sums settled fee rows in
    (exposed, exposed + 30 d], and pre-period revenue those in [exposed - 30 d, exposed).
    ``parts`` limits the work to the outcomes a caller needs.
    """
    keys = ["experiment_id", "user_id"]
    units = exposures(experiments, assignments)
    cols = ["experiment_id", "user_id", "arm", "exposed_ts"]
    exposed = F.col("exposed_ts")
    activity = None
    if "converted" in parts or "churn" in parts:
        sources = events.select("user_id", "event_name", "event_ts")
        if "converted" in parts:
            sources = sources.unionByName(_upgrades(plan_changes))
        activity = daily_activity(sources)
    if "converted" in parts:
        metric = experiments.select(
            "experiment_id",
            F.when(F.col("primary_metric").startswith("upgrade_"), F.lit(UPGRADE))
             .otherwise(F.regexp_extract("primary_metric", r"^(.*)_(\d+)d$", 1)).alias("_metric_event"),
            F.regexp_extract("primary_metric", r"_(\d+)d$", 1).cast("int").alias("_metric_days"))
        units = units.join(metric, "experiment_id")
        units = _exists_in_span(units, activity, keys, "_metric_event", exposed,
                                F.timestamp_add("DAY", F.col("_metric_days"), exposed), True, False, "converted")
        cols.append(F.col("converted").cast("int").alias("converted"))
    if "churn" in parts:
        any_activity = (activity.where(F.col("event_name") != UPGRADE)
                        .groupBy("user_id", "day").agg(F.min("first_ts").alias("first_ts"),
                                                      F.max("last_ts").alias("last_ts")))
        units = _exists_in_span(units, any_activity, keys, None,
                                exposed + F.expr("INTERVAL 30 DAYS"), exposed + F.expr("INTERVAL 60 DAYS"),
                                False, True, "_active_30_60")
        cols.append((1 - F.col("_active_30_60")).cast("int").alias("churn_30d"))
    if "revenue" in parts:
        fees = fee_revenue(ledger)
        units = _revenue_in_span(units, fees, keys, exposed, exposed + F.expr("INTERVAL 30 DAYS"),
                                 True, "revenue_30d_eur")
        units = _revenue_in_span(units, fees, keys, exposed - F.expr("INTERVAL 30 DAYS"), exposed,
                                 False, "pre_revenue_eur")
        cols += ["revenue_30d_eur", "pre_revenue_eur"]
    return units.select(*cols)


def _is(arm: str) -> Column:
    return F.col("arm") == arm


def arm_counts(units: DataFrame, keys: list[str], outcome: str = "converted") -> DataFrame:
    """n and successes per arm, one row per ``keys`` group."""
    return units.groupBy(*keys).agg(
        F.count_if(_is(CONTROL)).alias("n_control"),
        F.count_if(_is(TREATMENT)).alias("n_treatment"),
        F.sum(F.when(_is(CONTROL), F.col(outcome)).otherwise(0)).cast("long").alias("conv_control"),
        F.sum(F.when(_is(TREATMENT), F.col(outcome)).otherwise(0)).cast("long").alias("conv_treatment"))


def arm_summary(units: DataFrame) -> DataFrame:
    """Units, conversions, rate and revenue per experiment and arm."""
    return (units.groupBy("experiment_id", "arm")
            .agg(F.count(F.lit(1)).alias("users"), F.sum("converted").cast("long").alias("conversions"),
                 F.sum("revenue_30d_eur").alias("revenue_sum"), F.avg("revenue_30d_eur").alias("revenue_mean"))
            .select("experiment_id", "arm", "users", "conversions",
                    S.div("conversions", "users").alias("rate"), "revenue_sum", "revenue_mean"))


def srm_check(units: DataFrame, threshold: float = 0.01) -> DataFrame:
    """Goodness of fit of arm counts to 50/50 (no continuity correction)."""
    c = units.groupBy("experiment_id").agg(F.count_if(_is(CONTROL)).alias("n_control"),
                                           F.count_if(_is(TREATMENT)).alias("n_treatment"))
    chi2 = S.div(F.pow(F.col("n_control") - F.col("n_treatment"), 2), F.col("n_control") + F.col("n_treatment"))
    out = c.select("experiment_id", "n_control", "n_treatment", chi2.alias("chi2"))
    return out.withColumn("p_value", S.chi2_sf("chi2", F.lit(1))).withColumn("srm", F.col("p_value") < threshold)


def conversion_stats(counts: DataFrame) -> DataFrame:
    """Rates, lifts, unpooled z and the Yates chi-square p-value from ``arm_counts`` rows."""
    both = (F.col("n_control") > 0) & (F.col("n_treatment") > 0)
    p_c = S.div("conv_control", "n_control")
    p_t = S.div("conv_treatment", "n_treatment")
    chi2 = S.yates_chi2_2x2("conv_control", "n_control", "conv_treatment", "n_treatment")
    out = counts.withColumns({
        "rate_control": p_c, "rate_treatment": p_t,
        "abs_lift": F.when(both, p_t - p_c),
        "z": F.when(both, S.unpooled_z("conv_control", "n_control", "conv_treatment", "n_treatment")),
        "_chi2": F.when(both, chi2)})
    out = out.withColumn("rel_lift_pct", F.lit(100.0) * S.div("abs_lift", "rate_control"))
    return out.withColumn("p_value", S.chi2_sf("_chi2", F.lit(1))).drop("_chi2")


def conversion_test(units: DataFrame, experiments: DataFrame) -> DataFrame:
    """Primary-metric test per experiment; significant when p < the experiment's alpha."""
    stats = conversion_stats(arm_counts(units, ["experiment_id"]))
    out = stats.join(experiments.select("experiment_id", "alpha"), "experiment_id")
    return out.select("experiment_id", "rate_control", "rate_treatment", "abs_lift", "rel_lift_pct", "z",
                      "p_value", (F.col("p_value") < F.col("alpha")).alias("significant"))


def readout(units: DataFrame, experiments: DataFrame) -> DataFrame:
    """Arm sizes, SRM p, primary test and the ship decision for every registered experiment."""
    stats = conversion_stats(arm_counts(units, ["experiment_id"]))
    srm = srm_check(units).select("experiment_id", F.col("p_value").alias("srm_p"))
    reg = experiments.select("experiment_id", "alpha", "mde")
    out = reg.join(stats, "experiment_id", "left").join(srm, "experiment_id", "left")
    both = (F.col("n_control") > 0) & (F.col("n_treatment") > 0)
    sig = F.col("p_value") < F.col("alpha")
    decision = (F.when(~F.coalesce(both, F.lit(False)), F.lit("do_not_ship"))
                .when(sig & (F.col("lift") >= F.col("mde")) & (F.col("srm_p") >= 0.01), F.lit("ship"))
                .when(sig & (F.col("lift") < F.col("mde")), F.lit("iterate"))
                .otherwise(F.lit("do_not_ship")))
    out = out.withColumn("lift", F.col("abs_lift"))
    zero = F.lit(0).cast("long")
    return out.select("experiment_id",
                      F.coalesce("n_control", zero).alias("n_control"),
                      F.coalesce("n_treatment", zero).alias("n_treatment"),
                      F.coalesce("conv_control", zero).alias("conv_control"),
                      F.coalesce("conv_treatment", zero).alias("conv_treatment"),
                      F.when(both, F.col("rate_control")).alias("rate_control"),
                      F.when(both, F.col("rate_treatment")).alias("rate_treatment"),
                      "lift", F.when(both, F.col("srm_p")).alias("srm_p"), "p_value",
                      decision.alias("decision"))


def covariate_balance(units: DataFrame, dims_df: DataFrame, dims: list[str]) -> DataFrame:
    """Percentage of each arm's units in every dimension value (null included)."""
    u = units.select("experiment_id", "user_id", "arm").join(dims_df, "user_id", "left")
    pairs = F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("value")) for d in dims])
    long = u.select("experiment_id", "arm", F.inline(pairs))
    cells = long.groupBy("experiment_id", "dimension", "value").agg(
        F.count_if(_is(CONTROL)).alias("_c"), F.count_if(_is(TREATMENT)).alias("_t"))
    sizes = units.groupBy("experiment_id").agg(F.count_if(_is(CONTROL)).alias("_nc"),
                                               F.count_if(_is(TREATMENT)).alias("_nt"))
    out = cells.join(sizes, "experiment_id")
    return out.select("experiment_id", "dimension", "value",
                      (F.lit(100.0) * S.div("_c", "_nc")).alias("pct_control"),
                      (F.lit(100.0) * S.div("_t", "_nt")).alias("pct_treatment"))


def segment_cells(units: DataFrame, dims_df: DataFrame, dims: list[str]) -> DataFrame:
    """Arm counts per experiment and 'dimension=value' segment (non-null values)."""
    u = units.select("experiment_id", "user_id", "arm", "converted").join(dims_df, "user_id")
    segs = F.array(*[F.when(F.col(d).isNotNull(), F.concat(F.lit(f"{d}="), F.col(d))) for d in dims])
    long = u.select("experiment_id", "arm", "converted", F.explode(segs).alias("segment")) \
            .where(F.col("segment").isNotNull())
    return arm_counts(long, ["experiment_id", "segment"])


def segment_lift(cells: DataFrame) -> DataFrame:
    """Per segment with units in both arms: rates, lift in points, Yates p, p < 0.05."""
    c = cells.where((F.col("n_control") > 0) & (F.col("n_treatment") > 0))
    p_c, p_t = S.div("conv_control", "n_control"), S.div("conv_treatment", "n_treatment")
    chi2 = S.yates_chi2_2x2("conv_control", "n_control", "conv_treatment", "n_treatment")
    out = c.select("experiment_id", "segment", "n_control", "n_treatment", p_c.alias("control"),
                   p_t.alias("treatment"), (F.lit(100.0) * (p_t - p_c)).alias("lift_points"),
                   (p_t - p_c).alias("lift"), chi2.alias("_chi2"))
    out = out.withColumn("p_value", S.chi2_sf("_chi2", F.lit(1))).drop("_chi2")
    return out.withColumn("significant", F.col("p_value") < 0.05)


def guardrail_tests(units: DataFrame, experiments: DataFrame, harm_if: dict[str, str] | None = None,
                    threshold: float = 0.05) -> DataFrame:
    """Welch test per experiment and guardrail metric with a one-sided harm verdict."""
    harm_if = harm_if or {"churn_30d": "higher", "revenue_30d_eur": "lower"}
    for direction in harm_if.values():
        if direction not in ("higher", "lower"):
            raise ValueError(f"unknown harm direction {direction!r}")
    metrics = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"))
                        for m in harm_if])
    long = units.select("experiment_id", "arm", F.inline(metrics))
    wanted = experiments.select("experiment_id", F.explode("guardrail_metrics").alias("metric"))
    long = long.join(wanted, ["experiment_id", "metric"], "left_semi")
    m = long.groupBy("experiment_id", "metric").agg(
        F.count(F.when(_is(CONTROL), F.col("value"))).alias("n_c"),
        F.count(F.when(_is(TREATMENT), F.col("value"))).alias("n_t"),
        F.avg(F.when(_is(CONTROL), F.col("value"))).alias("mean_control"),
        F.avg(F.when(_is(TREATMENT), F.col("value"))).alias("mean_treatment"),
        F.var_samp(F.when(_is(CONTROL), F.col("value"))).alias("v_c"),
        F.var_samp(F.when(_is(TREATMENT), F.col("value"))).alias("v_t"))
    t, dof = S.welch("n_c", "mean_control", "v_c", "n_t", "mean_treatment", "v_t")
    out = m.withColumns({"diff": F.col("mean_treatment") - F.col("mean_control"), "welch_t": t, "dof": dof})
    higher = F.col("metric").isin([k for k, v in harm_if.items() if v == "higher"])
    p_upper = S.t_upper_p("welch_t", "dof")
    out = out.withColumns({
        "p_two": S.t_two_sided_p("welch_t", "dof"),
        "p_harm": F.when(F.col("welch_t").isNotNull(),
                         F.when(higher, p_upper).otherwise(F.lit(1.0) - p_upper))})
    out = out.withColumn("violated", F.col("p_harm") < threshold)
    all_clear = ~F.bool_or(F.coalesce(F.col("violated"), F.lit(False))).over(Window.partitionBy("experiment_id"))
    return out.select("experiment_id", "metric", "mean_control", "mean_treatment", "diff", "welch_t", "dof",
                      "p_two", "p_harm", "violated", all_clear.alias("all_clear"))


def cuped_adjust(units: DataFrame, y: str = "revenue_30d_eur", x: str = "pre_revenue_eur") -> DataFrame:
    """y - theta*x with theta = sample cov(y, x) / population var(x) on control units."""
    theta = (units.where(_is(CONTROL)).groupBy("experiment_id")
             .agg(F.covar_samp(y, x).alias("_cov"), F.var_pop(x).alias("_vx"))
             .select("experiment_id",
                     F.when(F.col("_vx") > 0, F.col("_cov") / F.col("_vx"))
                      .otherwise(F.lit(0.0)).alias("theta")))
    out = units.join(theta, "experiment_id", "left").withColumn("theta", F.coalesce("theta", F.lit(0.0)))
    return out.select("experiment_id", "user_id", "arm", F.col(y).alias("y"), F.col(x).alias("x"), "theta",
                      (F.col(y) - F.col("theta") * F.col(x)).alias("y_adj"))


def cuped_variance_reduction(adjusted: DataFrame) -> DataFrame:
    v = (adjusted.where(_is(CONTROL)).groupBy("experiment_id")
         .agg(F.var_pop("y").alias("_vy"), F.var_pop("y_adj").alias("_va")))
    return v.select("experiment_id", F.when(F.col("_vy") > 0, 100.0 * (1 - F.col("_va") / F.col("_vy")))
                    .otherwise(F.lit(0.0)).alias("reduction_pct"))


def cuped_test(adjusted: DataFrame) -> DataFrame:
    """Pooled Student t-test between arms on y ('raw') and y_adj ('adjusted')."""
    versions = F.array(F.struct(F.lit("raw").alias("version"), F.col("y").alias("v")),
                       F.struct(F.lit("adjusted").alias("version"), F.col("y_adj").alias("v")))
    long = adjusted.select("experiment_id", "arm", F.inline(versions))
    m = long.groupBy("experiment_id", "version").agg(
        F.count_if(_is(CONTROL) & F.col("v").isNotNull()).alias("n_c"),
        F.count_if(_is(TREATMENT) & F.col("v").isNotNull()).alias("n_t"),
        F.avg(F.when(_is(CONTROL), F.col("v"))).alias("m_c"),
        F.avg(F.when(_is(TREATMENT), F.col("v"))).alias("m_t"),
        F.var_samp(F.when(_is(CONTROL), F.col("v"))).alias("v_c"),
        F.var_samp(F.when(_is(TREATMENT), F.col("v"))).alias("v_t"))
    s = F.sqrt(S.pooled_variance("n_t", "v_t", "n_c", "v_c"))
    valid = (F.col("n_c") >= 2) & (F.col("n_t") >= 2) & (s > 0)
    diff = F.col("m_t") - F.col("m_c")
    t = F.when(valid, diff / (s * F.sqrt(1.0 / F.col("n_t") + 1.0 / F.col("n_c"))))
    out = m.select("experiment_id", "version", F.when(valid, diff).alias("diff"), t.alias("t"),
                   (F.col("n_t") + F.col("n_c") - 2).alias("_dof"))
    return out.withColumn("p_value", S.t_two_sided_p("t", "_dof")).drop("_dof")


def hash_buckets(units: DataFrame, n: int = 101, agg: str = "sum", value: str = "revenue_30d_eur") -> DataFrame:
    """Value per (experiment, arm, bucket) with bucket = (user_id * 2654435761) mod n, exactly.

    The product is reduced modulo n first, so it never overflows; every bucket 0..n-1
    appears for every experiment and arm.
    """
    if agg not in ("sum", "mean"):
        raise ValueError(f"agg must be 'sum' or 'mean', not {agg!r}")
    mult = 2654435761 % n
    bucket = F.pmod(F.pmod(F.col("user_id"), F.lit(n)) * F.lit(mult), F.lit(n)).cast("int")
    # Summed as decimals, so the result does not depend on the order rows are added in.
    exact = F.col(value).cast(EXACT_MONEY)
    filled = (units.groupBy("experiment_id", "arm", bucket.alias("bucket"))
              .agg(F.count(F.lit(1)).alias("units"), F.sum(exact).cast("double").alias("_sum"),
                   F.avg(exact).cast("double").alias("_mean")))
    grid = (units.select("experiment_id", "arm").distinct()
            .withColumn("bucket", F.explode(F.sequence(F.lit(0), F.lit(n - 1)))))
    out = grid.join(filled, ["experiment_id", "arm", "bucket"], "left")
    val = (F.coalesce("_sum", F.lit(0.0)) if agg == "sum" else F.col("_mean"))
    return out.select("experiment_id", "arm", "bucket", F.coalesce("units", F.lit(0)).cast("long").alias("units"),
                      val.alias("value"))


def power_curve(counts: DataFrame, experiments: DataFrame, alpha: float = 0.05, grid_points: int = 50,
                lo: float = 0.01, hi: float = 0.15) -> DataFrame:
    """Power at a grid of MDEs plus the experiment's own MDE, from control rate and size.

    A grid point that equals the own MDE up to rounding is left out."""
    step = (hi - lo) / (grid_points - 1)
    grid = F.array(*[F.lit(lo + i * step) for i in range(grid_points)])
    base = (counts.where(F.col("n_control") > 0)
            .join(experiments.select("experiment_id", F.col("mde").alias("_own")), "experiment_id")
            .select("experiment_id", S.div("conv_control", "n_control").alias("_p"),
                    F.col("n_control").alias("_n"),
                    F.explode(F.concat(F.filter(grid, lambda g: F.coalesce(F.abs(g - F.col("_own")) > 1e-9, F.lit(True))),
                                       F.array_compact(F.array("_own")))).alias("mde")))
    power = S.power_at("_p", "_n", "mde", alpha)
    return base.select("experiment_id", "mde", power.alias("power")).withColumn("adequate", F.col("power") >= 0.8)


def detectable_effect(counts: DataFrame, alpha: float = 0.05, power: float = 0.8, lo: float = 0.005,
                      hi: float = 0.20, steps: int = 50) -> DataFrame:
    """Smallest detectable effect by bisection on [lo, hi]; the upper end after ``steps`` halvings.

    The power condition is compared on the z scale inside ``aggregate`` so no special
    function is needed per step: Phi(x) >= power  <=>  x >= z_power.
    """
    za, zp = S.z_quantile(1 - alpha / 2), S.z_quantile(power)
    base = counts.where(F.col("n_control") > 0).select(
        "experiment_id", S.div("conv_control", "n_control").alias("p"), F.col("n_control").cast("double").alias("n"))

    def powered(p: Column, n: Column, d: Column) -> Column:
        pb = p + d / 2
        inside = (p + d > 0) & (p + d < 1)
        return inside & (d / F.sqrt(2 * pb * (1 - pb) / n) - F.lit(za) >= F.lit(zp))

    init = F.struct(F.lit(lo).alias("lo"), F.lit(hi).alias("hi"))

    def step_fn(acc, _i):
        mid = (acc["lo"] + acc["hi"]) / 2
        ok = powered(F.col("p"), F.col("n"), mid)
        return F.struct(F.when(ok, acc["lo"]).otherwise(mid).alias("lo"),
                        F.when(ok, mid).otherwise(acc["hi"]).alias("hi"))
    result = F.aggregate(F.sequence(F.lit(1), F.lit(steps)), init, step_fn)
    return base.select("experiment_id", result["hi"].alias("min_detectable"))


def sequential_looks(units: DataFrame, experiments: DataFrame, looks: int = 4, constant: float = 2.024) -> DataFrame:
    """Cumulative unpooled z at equally spaced looks against O'Brien-Fleming bounds."""
    if looks < 2:
        raise ValueError("sequential monitoring needs at least two looks")
    reg = experiments.select("experiment_id", "start_ts", "end_ts")
    span = F.timestamp_diff("MICROSECOND", F.col("start_ts"), F.col("end_ts"))
    # First look whose cut-off covers the exposure: ceil(looks * elapsed / span), at least 1.
    elapsed = F.timestamp_diff("MICROSECOND", F.col("start_ts"), F.col("exposed_ts"))
    first_look = F.greatest(F.lit(1), F.ceil(F.lit(float(looks)) * elapsed / span).cast("int"))
    u = units.join(reg, "experiment_id").withColumn("_look", first_look)
    # Guard the boundary against rounding: a unit belongs to look i iff exposed <= cut-off i.
    per = u.groupBy("experiment_id", "_look").agg(
        F.count_if(_is(CONTROL)).alias("_nc"), F.count_if(_is(TREATMENT)).alias("_nt"),
        F.sum(F.when(_is(CONTROL), F.col("converted")).otherwise(0)).alias("_sc"),
        F.sum(F.when(_is(TREATMENT), F.col("converted")).otherwise(0)).alias("_st"))
    grid = reg.select("experiment_id", F.explode(F.sequence(F.lit(1), F.lit(looks))).alias("look"))
    joined = grid.join(per, (grid["experiment_id"] == per["experiment_id"]) & (per["_look"] <= grid["look"]), "left")
    cum = joined.groupBy(grid["experiment_id"], grid["look"]).agg(
        F.coalesce(F.sum("_nc"), F.lit(0)).alias("nc"), F.coalesce(F.sum("_nt"), F.lit(0)).alias("nt"),
        F.coalesce(F.sum("_sc"), F.lit(0)).alias("sc"), F.coalesce(F.sum("_st"), F.lit(0)).alias("st"))
    bound = F.lit(constant) * F.sqrt(F.lit(float(looks)) / F.col("look"))
    out = cum.select("experiment_id", F.col("look").cast("int").alias("look"),
                     (F.col("nc") + F.col("nt")).cast("long").alias("units"),
                     S.unpooled_z("sc", "nc", "st", "nt").alias("z"), bound.alias("bound"))
    out = out.withColumn("nominal_alpha", F.lit(2.0) * (F.lit(1.0) - S.normal_cdf("bound")))
    return out.select("experiment_id", "look", "units", "z", "bound", "nominal_alpha",
                      (F.lit(1.0) - F.pow(F.lit(1.0) - F.col("nominal_alpha"), F.col("look"))).alias("cumulative_alpha"),
                      (F.abs("z") > F.col("bound")).alias("reject"))


POCOCK_BOUND = 2.361  # for four looks at a two-sided level of 5 %: the same at every look


def bounded_looks(looks: DataFrame) -> DataFrame:
    """Every look of ``sequential_looks`` under either method: with its bound, the bound's nominal
    alpha, and whether the look rejects. A look without a z never does."""
    bounds = F.inline(F.array(F.struct(F.lit("obrien_fleming").alias("method"), F.col("bound").alias("_bound")),
                              F.struct(F.lit("pocock").alias("method"), F.lit(POCOCK_BOUND).alias("_bound"))))
    return looks.select("experiment_id", "look", "units", "z", "bound").select("experiment_id", "look", "units", "z", bounds).select(
        "experiment_id", "method", "look", "units", "z", F.col("_bound").alias("bound"),
        (2 * (1 - S.normal_cdf("_bound"))).alias("nominal_alpha"), F.coalesce(F.abs("z") > F.col("_bound"), F.lit(False)).alias("reject"))


def early_stop(looks: DataFrame) -> DataFrame:
    """The first look of ``bounded_looks`` that rejects, per experiment and method, and the units that
    stopping there would have saved. An experiment may cross its bound early and end below it."""
    first = F.min(F.when(F.col("reject"), F.struct("look", "z", "units")))
    last = F.max(F.struct("look", "units", "reject"))
    found = looks.groupBy("experiment_id", "method").agg(first.alias("first"), last.alias("last"))
    return found.select("experiment_id", "method", F.col("first.look").alias("stop_look"), F.col("first.z").alias("stop_z"),
                        F.col("last.units").alias("total_units"), F.coalesce(F.col("last.units") - F.col("first.units"), F.lit(0)).alias("units_saved"),
                        F.col("last.reject").alias("final_reject"))


def daily_breakdown(units: DataFrame) -> DataFrame:
    return (units.groupBy("experiment_id", F.to_date("exposed_ts").alias("day"), "arm")
            .agg(F.count(F.lit(1)).alias("users"), F.sum("converted").cast("long").alias("conversions"))
            .withColumn("rate", S.div("conversions", "users")))
