"""Retention and lifetime-value jobs: signup-month cohorts measured from the event log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.functions import stats as S
from tallyspark.functions.cleaning import clean_label
from tallyspark.operators import resampling as R
from tallyspark.operators import retention as RT
from tallyspark.operators.events import clean_events
from tallyspark.session import cut_lineage
from tallyspark.sources.sinks import publish
from tallyspark.sources.tables import Tables

CUTOFF = "2024-07-01"
MILESTONES = (1, 3, 6)


def _months(spark: SparkSession, data_dir: str) -> DataFrame:
    ev = clean_events(RT.observed(Tables(spark, data_dir).app_events), columns=("user_id", "event_ts"))
    return RT.active_months(ev)


def cohort_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    users = Tables(spark, data_dir).app_users.select("user_id", "signup_ts")
    return RT.cohort_matrix(users, _months(spark, data_dir))


def cohort_values(spark: SparkSession, data_dir: str, cutoff: str = CUTOFF) -> DataFrame:
    return RT.cohort_values(cohort_matrix(spark, data_dir), cutoff)


def cohort_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return RT.cohort_summary(cohort_values(spark, data_dir), MILESTONES)


def churn_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return RT.churn_curve(cohort_values(spark, data_dir))


def cohort_retention_report(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Raw events to the published cohort matrix and the pre/post test table."""
    matrix = publish(cohort_matrix(spark, data_dir), "cohort_matrix",
                     f"{output_dir}/cohort_matrix" if output_dir else None)
    tests = RT.retention_test(RT.cohort_values(matrix, CUTOFF), MILESTONES)
    return publish(tests, "cohort_retention_tests", f"{output_dir}/retention_tests" if output_dir else None)


def retention_bootstrap_ci(spark: SparkSession, data_dir: str, n_boot: int = 10000, seed: int = 42) -> DataFrame:
    values = cohort_values(spark, data_dir).where(F.col("period").isin(list(MILESTONES)))
    keys = ["period", "side"]
    grid = spark.createDataFrame([(p, s) for p in MILESTONES for s in ("pre", "post")], "period int, side string")
    moments = values.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.avg("retention").alias("mean"))
    ci = R.percentile_interval(R.resampled_means(values, keys, "cohort", "retention", n_boot, seed), keys)
    out = (grid.join(moments, keys, "left").join(ci, keys, "left")
           .withColumn("n", F.coalesce("n", F.lit(0)).cast("long")))
    pre = out.where(F.col("side") == "pre").select("period", F.col("ci_low").alias("_pl"),
                                                   F.col("ci_high").alias("_ph"))
    post = out.where(F.col("side") == "post").select("period", F.col("ci_low").alias("_ql"),
                                                     F.col("ci_high").alias("_qh"))
    ov = pre.join(post, "period").select("period", ((F.col("_pl") <= F.col("_qh")) & (F.col("_ql") <= F.col("_ph")))
                                         .alias("overlap"))
    return out.join(ov, "period", "left").select("period", "side", "n", "mean", "ci_low", "ci_high", "overlap")


def _plans(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    plans = RT.current_plans(t.plan_changes).select("user_id", "current_plan")
    return (t.app_users.select("user_id", "signup_ts").join(plans, "user_id", "left")
            .select("user_id", "signup_ts", F.coalesce("current_plan", F.lit("free")).alias("plan")))


def _plan_values(spark: SparkSession, data_dir: str) -> DataFrame:
    matrix = RT.cohort_matrix(_plans(spark, data_dir), _months(spark, data_dir), ["plan"])
    return RT.cohort_values(matrix, CUTOFF, ["plan"])


def plan_retention_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    curves = RT.group_curves(_plan_values(spark, data_dir), ["plan", "side"])
    return curves.select("plan", "side", "period", "retention", F.col("cohorts").alias("complete_cohorts"))


def _arpu(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir).plan_catalog.select("plan", F.col("assumed_arpu_eur").alias("arpu"))


def _plan_ltv(spark: SparkSession, data_dir: str) -> DataFrame:
    curves = RT.group_curves(_plan_values(spark, data_dir), ["plan", "side"])
    return RT.lifetime_value(curves, _arpu(spark, data_dir), ["plan", "side"])


def lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    from pyspark.sql import Window
    ltv = _plan_ltv(spark, data_dir)
    w = Window.partitionBy("plan")
    pre = F.max(F.when(F.col("side") == "pre", F.col("ltv"))).over(w)
    post = F.max(F.when(F.col("side") == "post", F.col("ltv"))).over(w)
    return ltv.select("plan", "side", "curve_sum", "arpu", "ltv", "ltv_12m", (post - pre).alias("gain"),
                      (100.0 * S.div(post - pre, pre)).alias("gain_pct"))


def ltv_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    ltv = _plan_ltv(spark, data_dir)
    free = ltv.where(F.col("plan") == "free").select(
        "side", F.col("ltv").alias("_lf"), F.col("arpu").alias("_af"), F.col("curve_sum").alias("_cf"))
    j = ltv.join(free, "side")
    return j.select("plan", "side", S.div("ltv", "_lf").alias("ltv_ratio"), S.div("arpu", "_af").alias("arpu_ratio"),
                    S.div("curve_sum", "_cf").alias("retention_ratio"))


def _monthly_signups(users: DataFrame) -> DataFrame:
    """Mean signups per calendar month of 2024, as a one-row table."""
    in_2024 = users.where(F.year("signup_ts") == 2024)
    return in_2024.agg((F.count(F.lit(1)) / 12.0).alias("new_users"))


def fleet_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    from pyspark.sql import Window
    plans = _plans(spark, data_dir)
    total = plans.agg(F.count(F.lit(1))).scalar()
    share = plans.groupBy("plan").agg((F.count(F.lit(1)) / total).alias("share"))
    ltv = _plan_ltv(spark, data_dir).select("plan", "side", "ltv")
    per_side = (share.select("plan", "share", F.explode(F.array(F.lit("pre"), F.lit("post"))).alias("side"))
                .join(ltv, ["plan", "side"], "left")
                .groupBy("side").agg(F.sum(F.col("share") * F.coalesce("ltv", F.lit(0.0))).alias("_v")))
    new_users = _monthly_signups(Tables(spark, data_dir).app_users).scalar()
    out = per_side.select("side", new_users.alias("new_users"), (new_users * F.col("_v")).alias("value"))
    w = Window.partitionBy()
    inc = (F.max(F.when(F.col("side") == "post", F.col("value"))).over(w)
           - F.max(F.when(F.col("side") == "pre", F.col("value"))).over(w))
    return out.select("side", "new_users", "value", inc.alias("increment"), (inc * 12).alias("annual_increment"))


HORIZONS = [3, 6, 12]


def ltv_intervals(values: DataFrame, arpu: DataFrame, n_boot: int = 5000, seed: int = 42) -> DataFrame:
    """Bootstrap interval of lifetime value per plan, side and horizon; each horizon uses the cohorts
    that are complete for it. ``values`` are cohort cells by plan."""
    keys = ["plan", "side", "horizon"]
    sums = cut_lineage(RT.cohort_sums(values, ["plan", "side"], HORIZONS))
    every = values.select("plan", "side").distinct().select("plan", "side", F.explode(F.array(*map(F.lit, HORIZONS))).alias("horizon"))
    counts = sums.groupBy(*keys).agg(F.count("*").alias("n_cohorts"))
    ci = R.percentile_interval(R.resampled_means(sums, keys, "cohort", "curve_sum", n_boot, seed), keys)
    return every.join(arpu, "plan").join(counts, keys, "left").join(ci, keys, "left").select(
        *keys, F.coalesce("n_cohorts", F.lit(0)).alias("n_cohorts"), (F.col("ci_low") * F.col("arpu")).alias("ci_low"),
        (F.col("ci_high") * F.col("arpu")).alias("ci_high"))


def ltv_bootstrap_ci(spark: SparkSession, data_dir: str, n_boot: int = 5000, seed: int = 42) -> DataFrame:
    return ltv_intervals(_plan_values(spark, data_dir), _arpu(spark, data_dir), n_boot, seed)


def upgrade_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return RT.upgrade_rate(t.app_users, t.plan_changes)


def _channel_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    users = Tables(spark, data_dir).app_users.select("user_id", "signup_ts", clean_label("channel").alias("channel"))
    matrix = RT.cohort_matrix(users, _months(spark, data_dir), ["channel"])
    return RT.group_curves(RT.cohort_values(matrix, CUTOFF, ["channel"]), ["channel"])


def channel_retention_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    return _channel_curves(spark, data_dir).select("channel", "period", "retention", "cohorts")


def channel_ltv(spark: SparkSession, data_dir: str) -> DataFrame:
    free = _arpu(spark, data_dir).where(F.col("plan") == "free").select("arpu")
    curves = _channel_curves(spark, data_dir)
    sums = (curves.where(F.col("period") < RT.PERIODS).groupBy("channel")
            .agg(F.sum("retention").alias("curve_sum"), F.count_distinct("period").alias("_np"))
            .where(F.col("_np") == RT.PERIODS))
    out = sums.withColumn("ltv", F.col("curve_sum") * free.agg(F.first("arpu")).scalar())
    return RT.ranked(out, "ltv", "channel", "ltv_rank").select("channel", "curve_sum", "ltv", "ltv_rank")


def experiment_ltv_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value of each experiment's primary lift at the measured free-plan lifetime value."""
    from tallyspark.operators import experiments as E
    from tallyspark.plans.experiment_jobs import units
    t = Tables(spark, data_dir)
    tests = E.conversion_test(units(spark, data_dir, ("converted",)), t.experiments)
    ltv = _plan_ltv(spark, data_dir).where((F.col("plan") == "free") & (F.col("side") == "post")) \
        .agg(F.max("ltv")).scalar()
    monthly_users = _monthly_signups(t.app_users).scalar()
    monthly = monthly_users * F.col("abs_lift") * ltv
    return tests.select("experiment_id", "abs_lift", ltv.alias("ltv"), monthly.alias("monthly_value"),
                        (monthly * 12).alias("annual_value"))


def experiment_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly retention of signup cohorts per arm of each onboarding experiment."""
    from tallyspark.plans.experiment_jobs import units
    t = Tables(spark, data_dir)
    onboarding = t.experiments.where(F.col("kind") == "onboarding").select("experiment_id")
    people = units(spark, data_dir, ()).join(onboarding, "experiment_id", "left_semi").select("experiment_id", "user_id", "arm").join(
        t.app_users.select("user_id", "signup_ts"), "user_id")
    cells = RT.cohort_matrix(people, _months(spark, data_dir), ["experiment_id", "arm"])
    arms = ("control", "treatment")
    of = lambda arm, c: F.max(F.when(F.col("arm") == arm, F.col(c)))
    table = cells.groupBy("experiment_id", "cohort", "period").agg(
        *(F.coalesce(of(a, "cohort_size"), F.lit(0)).alias(f"{a}_users") for a in arms),
        # An arm without users has nobody active in the months that the other one was observed in.
        *(F.coalesce(of(a, "active"), F.max(F.when(F.col("active").isNotNull(), F.lit(0)))).alias(f"{a}_active") for a in arms))
    rates = {f"{a}_retention": S.div(f"{a}_active", f"{a}_users") for a in arms}
    return table.withColumns(rates).withColumn("lift_points", 100 * (F.col("treatment_retention") - F.col("control_retention")))
