"""Onboarding-funnel jobs over the app's raw tables.

Each job takes a session and the folder holding the raw Parquet tables and returns a
lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyspark.operators import funnel as FN
from tallyspark.operators.events import clean_events
from tallyspark.sources.sinks import publish
from tallyspark.sources.tables import Tables

STEPS = FN.ONBOARDING_STEPS
N = len(STEPS)


def onboarding_step_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-user onboarding step times from the event log (users with an install)."""
    events = clean_events(Tables(spark, data_dir).app_events, names=STEPS)
    return FN.step_times(events, STEPS, within_days=7)


def funnel_user_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-user step flags, first/last step time and cleaned dimensions."""
    return FN.funnel_user_flags(onboarding_step_times(spark, data_dir),
                                Tables(spark, data_dir).app_users, N)


def onboarding_funnel_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users, conversion, drop-off and Wilson interval per onboarding step (lazy)."""
    flags = FN.flags_from_times(onboarding_step_times(spark, data_dir), N)
    return FN.funnel_metrics(flags, STEPS)


def onboarding_funnel_report(spark: SparkSession, data_dir: str,
                             output_path: str | None = None) -> DataFrame:
    """Raw events to the published step table; fails if users rise along the path."""
    return publish(onboarding_funnel_metrics(spark, data_dir), "onboarding_funnel_report", output_path)


def funnel_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return FN.funnel_summary(onboarding_funnel_metrics(spark, data_dir))


def biggest_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    return FN.biggest_drops(onboarding_funnel_metrics(spark, data_dir))


def dropoff_revenue(spark: SparkSession, data_dir: str, ltv_eur: float = 85.0) -> DataFrame:
    return FN.dropoff_revenue(onboarding_funnel_metrics(spark, data_dir), ltv_eur)


def funnel_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    return FN.funnel_by_segment(funnel_user_flags(spark, data_dir), N)


def funnel_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    return FN.funnel_transitions(funnel_user_flags(spark, data_dir), "channel", N)


def kyc_completion_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    return FN.step_completion(funnel_user_flags(spark, data_dir), "f2", "f3", "age_group")


def step_conversion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return FN.step_conversion_matrix(funnel_user_flags(spark, data_dir), "channel", N)


def best_worst_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    return FN.best_worst_segment(funnel_user_flags(spark, data_dir), "f5", "channel")


def device_step_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    by_segment = FN.funnel_by_segment(funnel_user_flags(spark, data_dir), N, ["device"])
    return FN.segment_gap(by_segment, "device", "ios", "android", 2.0)


def activation_chi2(spark: SparkSession, data_dir: str, a: str = "referral",
                    b: str = "paid_social") -> DataFrame:
    return FN.two_group_chi2(funnel_user_flags(spark, data_dir), "f5", "channel", a, b)


def step_segment_tests(spark: SparkSession, data_dir: str, alpha: float = 0.05) -> DataFrame:
    from tallyspark.operators.multiple_testing import holm
    cells = FN.step_segment_cells(funnel_user_flags(spark, data_dir), FN.DIMENSIONS, N)
    tests = FN.contingency_tests(cells, ["dimension", "step_index"])
    ranked = holm(tests, [], "p_value", ["dimension", "step_index"], alpha)
    return ranked.select("dimension", "step_index", "n_values", "chi2", "dof", "p_value",
                         ranked["reject"].alias("holm_reject"))


def time_to_first_tx(spark: SparkSession, data_dir: str) -> DataFrame:
    return FN.time_to_convert(funnel_user_flags(spark, data_dir), "channel", "t0", "t5", "f5")


def activation_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return FN.activation_trend(funnel_user_flags(spark, data_dir), "f5", "t0", 4)


def channel_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Acquisition channels whose users convert worse than all users of the week at a step."""
    return FN.weekly_alerts(funnel_user_flags(spark, data_dir), "channel")


def sample_size_plan(spark: SparkSession, data_dir: str, mde: float = 0.05, alpha: float = 0.05,
                     power: float = 0.8) -> DataFrame:
    return FN.sample_size_plan(funnel_user_flags(spark, data_dir), "channel", "f3", "t0",
                               mde, alpha, power)
