"""A/B-test jobs over the experiment registry, exposure log and outcome tables.

All registered experiments are analysed in one job: units are keyed by experiment, and
every statistic is grouped by ``experiment_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.functions import stats as S
from tallyspark.functions.cleaning import clean_arm
from tallyspark.operators import experiments as E
from tallyspark.operators import funnel as FN
from tallyspark.operators import multiple_testing as MT
from tallyspark.operators import resampling as R
from tallyspark.operators.events import clean_events
from tallyspark.plans import funnel_jobs
from tallyspark.session import cut_lineage
from tallyspark.sources.sinks import publish
from tallyspark.sources.tables import Tables

SEGMENT_DIMS = ["age_group", "device", "channel"]


def units(spark: SparkSession, data_dir: str, parts: tuple[str, ...] = E.ALL_PARTS) -> DataFrame:
    """Experiment units with the requested outcome columns."""
    t = Tables(spark, data_dir)
    events = None
    if "converted" in parts or "churn" in parts:
        outcomes = None
        if "churn" not in parts:  # conversions need only the registered outcome events
            outcomes = [r[0].rpartition("_")[0] for r in t.experiments.select("primary_metric").collect() if r[0]]
        events = clean_events(t.app_events, outcomes, columns=("user_id", "event_name", "event_ts"))
    return E.experiment_units(t.experiments, t.assignments, events, t.card_txns, t.plan_changes, parts)


def experiment_units(spark: SparkSession, data_dir: str) -> DataFrame:
    return units(spark, data_dir)


def arm_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.arm_summary(units(spark, data_dir, ("converted", "revenue")))


def srm_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.srm_check(units(spark, data_dir, ()))


def covariate_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return E.covariate_balance(units(spark, data_dir, ()), FN.user_dimensions(t.app_users, FN.DIMENSIONS),
                               ["device", "channel", "age_group"])


def conversion_test(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.conversion_test(units(spark, data_dir, ("converted",)), Tables(spark, data_dir).experiments)


def experiment_readout(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Every registered experiment's sizes, SRM check, primary test and decision, published."""
    table = E.readout(units(spark, data_dir, ("converted",)), Tables(spark, data_dir).experiments)
    return publish(table, "experiment_readout", output_path)


def lift_bootstrap_ci(spark: SparkSession, data_dir: str, n_boot: int = 2000, seed: int = 42) -> DataFrame:
    return R.lift_bootstrap_ci(units(spark, data_dir, ("converted",)), n_boot, seed)


def guardrail_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.guardrail_tests(units(spark, data_dir, ("churn", "revenue")), Tables(spark, data_dir).experiments)


def _segment_results(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    cells = E.segment_cells(units(spark, data_dir, ("converted",)),
                            FN.user_dimensions(t.app_users, FN.DIMENSIONS), SEGMENT_DIMS)
    return E.segment_lift(cells)


def segment_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    return _segment_results(spark, data_dir).select(
        "experiment_id", "segment", "n_control", "n_treatment", "control", "treatment", "lift_points",
        "p_value", "significant")


def _family(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment tests with a p-value: the family corrected per experiment."""
    return _segment_results(spark, data_dir).where(F.col("p_value").isNotNull())


def bonferroni(spark: SparkSession, data_dir: str, alpha: float = 0.05) -> DataFrame:
    return MT.bonferroni(_family(spark, data_dir), ["experiment_id"], "p_value", alpha) \
        .select("experiment_id", "segment", "p_value", "adjusted", "reject")


def holm(spark: SparkSession, data_dir: str, alpha: float = 0.05) -> DataFrame:
    return MT.holm(_family(spark, data_dir), ["experiment_id"], "p_value", ["segment"], alpha) \
        .select("experiment_id", "segment", "p_value", F.col("rank").cast("int"), "reject")


def benjamini_hochberg(spark: SparkSession, data_dir: str, alpha: float = 0.05) -> DataFrame:
    return MT.benjamini_hochberg(_family(spark, data_dir), ["experiment_id"], "p_value", ["segment"], alpha) \
        .select("experiment_id", "segment", "p_value", F.col("rank").cast("int"), "reject")


def bh_qvalues(spark: SparkSession, data_dir: str) -> DataFrame:
    return MT.bh_qvalues(_family(spark, data_dir), ["experiment_id"], "p_value", ["segment"]) \
        .select("experiment_id", "segment", "p_value", "q_value")


def heterogeneous_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    from pyspark.sql import Window
    fam = MT.bh_qvalues(_family(spark, data_dir), ["experiment_id"], "p_value", ["segment"])
    fam = fam.join(Tables(spark, data_dir).experiments.select("experiment_id", "alpha"), "experiment_id")
    rank = F.row_number().over(Window.partitionBy("experiment_id").orderBy(F.col("lift").desc(), "segment"))
    return fam.select("experiment_id", "segment", "lift", "p_value", "q_value",
                      (F.col("p_value") < F.col("alpha")).alias("sig_raw"),
                      (F.col("q_value") < F.col("alpha")).alias("sig_bh"),
                      rank.cast("int").alias("rank_by_lift"))


def correction_summary(spark: SparkSession, data_dir: str, alpha: float = 0.05) -> DataFrame:
    fam = _family(spark, data_dir)
    b = MT.bonferroni(fam, ["experiment_id"], "p_value", alpha).select(
        "experiment_id", "segment", F.col("reject").alias("r_bonf"))
    h = MT.holm(fam, ["experiment_id"], "p_value", ["segment"], alpha).select(
        "experiment_id", "segment", F.col("reject").alias("r_holm"))
    q = MT.benjamini_hochberg(fam, ["experiment_id"], "p_value", ["segment"], alpha).select(
        "experiment_id", "segment", "p_value", F.col("reject").alias("r_bh"))
    allr = q.join(b, ["experiment_id", "segment"]).join(h, ["experiment_id", "segment"])
    out = allr.groupBy("experiment_id").agg(
        F.count(F.lit(1)).alias("m"), F.count_if(F.col("p_value") < alpha).alias("uncorrected"),
        F.count_if("r_bonf").alias("bonferroni"), F.count_if("r_holm").alias("holm"),
        F.count_if("r_bh").alias("bh"))
    return out.withColumn("family_error", F.lit(1.0) - F.pow(F.lit(1.0 - alpha), F.col("m")))


def aa_test(spark: SparkSession, data_dir: str, n_iter: int = 2000, seed: int = 42) -> DataFrame:
    return R.aa_test(units(spark, data_dir, ("converted",)), n_iter, seed)


def _cuped(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.cuped_adjust(units(spark, data_dir, ("revenue",)))


def cuped_adjust(spark: SparkSession, data_dir: str) -> DataFrame:
    return _cuped(spark, data_dir)


def cuped_variance_reduction(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.cuped_variance_reduction(_cuped(spark, data_dir))


def cuped_test(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.cuped_test(_cuped(spark, data_dir))


def hash_buckets(spark: SparkSession, data_dir: str, n: int = 101, agg: str = "sum") -> DataFrame:
    return E.hash_buckets(units(spark, data_dir, ("revenue",)), n, agg)


def _counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.arm_counts(units(spark, data_dir, ("converted",)), ["experiment_id"])


def power_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.power_curve(_counts(spark, data_dir), Tables(spark, data_dir).experiments)


def detectable_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.detectable_effect(_counts(spark, data_dir))


def sequential_looks(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.sequential_looks(units(spark, data_dir, ("converted",)), Tables(spark, data_dir).experiments)


def experiment_early_stop(spark: SparkSession, data_dir: str, looks_path: str | None = None) -> DataFrame:
    """When each experiment could have stopped, under O'Brien-Fleming and Pocock bounds. Every look
    is written to ``looks_path`` with its bounds."""
    looks = publish(E.bounded_looks(sequential_looks(spark, data_dir)), "interim_looks", looks_path)
    return E.early_stop(looks)


def daily_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.daily_breakdown(units(spark, data_dir, ("converted",)))


def lift_revenue_impact(spark: SparkSession, data_dir: str, installs: float = 50000, ltv_eur: float = 85.0,
                        cost_eur: float = 100000.0, tests: DataFrame | None = None) -> DataFrame:
    """Yearly value of each onboarding experiment's lift through the measured funnel. ``tests`` are
    the experiments' conversion tests, if they are at hand."""
    t = Tables(spark, data_dir)
    if tests is None:
        tests = E.conversion_test(units(spark, data_dir, ("converted",)), t.experiments)
    metrics = funnel_jobs.onboarding_funnel_metrics(spark, data_dir)
    # Six step conversions: a one-row scalar subquery.
    rates = metrics.agg(F.map_from_entries(F.collect_list(F.struct(
        F.col("step"), F.col("step_pct") / 100.0))).alias("_rates")).scalar()
    steps = funnel_jobs.STEPS
    onboarding = t.experiments.where(F.col("kind") == "onboarding").select(
        "experiment_id", F.regexp_extract("primary_metric", r"^(.*)_(\d+)d$", 1).alias("_step"))
    j = tests.join(onboarding, "experiment_id").withColumn("_rates", rates)
    pos = F.array_position(F.array(*[F.lit(s) for s in steps]), F.col("_step"))
    # Step conversions 1..5 as an array; reach multiplies those before the primary step,
    # downstream those after it.
    conv = F.array(*[F.col("_rates")[s] for s in steps[1:]])
    idx = F.sequence(F.lit(1), F.lit(len(steps) - 1))
    reach = F.aggregate(F.filter(F.arrays_zip(idx.alias("i"), conv.alias("c")), lambda e: e["i"] < pos - 1),
                        F.lit(1.0), lambda acc, e: acc * e["c"])
    down = F.aggregate(F.filter(F.arrays_zip(idx.alias("i"), conv.alias("c")), lambda e: e["i"] > pos - 1),
                       F.lit(1.0), lambda acc, e: acc * e["c"])
    monthly = F.lit(float(installs)) * reach * F.col("abs_lift") * down * F.lit(float(ltv_eur))
    return j.select("experiment_id", "abs_lift", monthly.alias("monthly_eur"),
                    (monthly * 12).alias("annual_eur"), (monthly * 12 / cost_eur).alias("roi"))


def ship_checklist(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    per_unit = cut_lineage(units(spark, data_dir, ("converted", "churn", "revenue")))
    ro = E.readout(per_unit, t.experiments)
    impact = lift_revenue_impact(spark, data_dir, tests=E.conversion_test(per_unit, t.experiments)).select("experiment_id", "roi")
    guards = (E.guardrail_tests(per_unit, t.experiments).groupBy("experiment_id")
              .agg(F.bool_and("all_clear").alias("guardrails_ok")))
    j = (ro.join(t.experiments.select("experiment_id", "alpha", "mde"), "experiment_id")
           .join(impact, "experiment_id", "left").join(guards, "experiment_id", "left"))
    sig = F.coalesce(F.col("p_value") < F.col("alpha"), F.lit(False))
    meets = F.coalesce(F.col("lift") >= F.col("mde"), F.lit(False))
    srm_ok = F.coalesce(F.col("srm_p") >= 0.01, F.lit(False))
    reason = (F.when(~sig, "significant").when(~srm_ok, "srm_ok").when(~meets, "meets_mde").otherwise("all_pass"))
    return j.select("experiment_id", sig.alias("significant"), meets.alias("meets_mde"), srm_ok.alias("srm_ok"),
                    (F.col("roi") > 1).alias("roi_ok"), "guardrails_ok", "decision", reason.alias("reason"))


def stack_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Control and treatment exposures as two tables, appended with a source label."""
    from tallyspark.operators.profiling import stack_tables as stack
    a = Tables(spark, data_dir).assignments.withColumn("arm", clean_arm("arm"))
    cols = ["exposure_id", "experiment_id", "user_id", "exposed_ts"]
    parts = {arm: a.where(F.col("arm") == arm).select(*cols) for arm in (E.CONTROL, E.TREATMENT)}
    return stack(parts, "label")


def experiment_funnel_by_arm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Onboarding funnel per arm of each onboarding experiment, with lift per step."""
    t = Tables(spark, data_dir)
    onboarding = t.experiments.where(F.col("kind") == "onboarding").select("experiment_id")
    u = units(spark, data_dir, ()).join(onboarding, "experiment_id", "left_semi")
    flags = funnel_jobs.funnel_user_flags(spark, data_dir).select("user_id", *[f"f{k}" for k in range(6)])
    j = u.join(flags, "user_id", "left")
    is_c, is_t = F.col("arm") == E.CONTROL, F.col("arm") == E.TREATMENT
    agg = j.groupBy("experiment_id").agg(
        F.count_if(is_c).alias("_nc"), F.count_if(is_t).alias("_nt"),
        *[F.count_if(is_c & (F.col(f"f{k}") == 1)).alias(f"c{k}") for k in range(6)],
        *[F.count_if(is_t & (F.col(f"f{k}") == 1)).alias(f"t{k}") for k in range(6)])
    rows = F.array(*[F.struct(F.lit(k).alias("step_index"), F.col(f"c{k}").alias("control_users"),
                              F.col(f"t{k}").alias("treatment_users")) for k in range(6)])
    out = agg.select("experiment_id", "_nc", "_nt", F.inline(rows))
    rc, rt = S.div("control_users", "_nc"), S.div("treatment_users", "_nt")
    return out.select("experiment_id", "step_index", "control_users", "treatment_users",
                      rc.alias("control_rate"), rt.alias("treatment_rate"),
                      (F.lit(100.0) * (rt - rc)).alias("lift_points"))
