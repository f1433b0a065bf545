"""Growth jobs: referrals, active and dormant users, and users taking or leaving a paid plan."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.functions import stats as S
from tallyspark.functions.cleaning import clean_label
from tallyspark.operators import activity as AC
from tallyspark.operators import propensity as PR
from tallyspark.operators import retention as RT
from tallyspark.operators import subscriptions as SB
from tallyspark.operators.events import clean_events
from tallyspark.operators.funnel import ONBOARDING_STEPS
from tallyspark.operators.ledger import clean_ledger
from tallyspark.operators.referrals import referral_reach
from tallyspark.plans.funnel_jobs import onboarding_step_times
from tallyspark.session import cut_lineage
from tallyspark.sources.sinks import publish
from tallyspark.sources.tables import Tables

PAID_PLANS = ["plus", "premium"]
EVENT_SIGNALS = [*ONBOARDING_STEPS[1:], "login", "screen_view", "p2p_sent", "savings_deposit", "upgrade_view", "support_chat",
                 "app_error", "push_open", "card_freeze"]
LEDGER_SIGNALS = ["card_purchase", "p2p_out", "p2p_in", "atm_withdrawal", "topup", "refund", "fx_fee", "atm_fee"]


def referral_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many users each referrer brought in, directly and through others, and how many of them
    went through onboarding."""
    activated = onboarding_step_times(spark, data_dir).where(F.col(f"t{len(ONBOARDING_STEPS) - 1}").isNotNull())
    return referral_reach(Tables(spark, data_dir).app_users, activated)


def winback_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users silent for 90 days at the start of each month, and how many return within 30 days unprompted."""
    events = RT.observed(Tables(spark, data_dir).app_events).select("user_id", "event_ts")
    return AC.dormancy(events, [f"2024-{m:02}-01" for m in range(4, 13)], 90, 30)


def active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily, weekly and monthly active users for every day of the year, and the audience's stickiness."""
    events = RT.observed(Tables(spark, data_dir).app_events).select("user_id", "event_ts")
    return AC.active_users(events, "2024-01-01", "2024-12-31").withColumn("stickiness", S.div("dau", "mau"))


def plan_revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly changes in recurring plan revenue by what subscribers did."""
    t = Tables(spark, data_dir)
    return SB.revenue_bridge(t.plan_changes, t.plan_catalog.select("plan", F.col("monthly_fee_eur").alias("fee")))


def upgrade_timing(spark: SparkSession, data_dir: str) -> DataFrame:
    """In which week after signup free users take a paid plan, per acquisition channel."""
    t = Tables(spark, data_dir)
    users = t.app_users.select("user_id", "signup_ts", clean_label("channel").alias("channel"))
    paid = t.plan_changes.where(F.col("to_plan").isin(PAID_PLANS)).select("user_id", "changed_ts").join(users, "user_id").where("changed_ts >= signup_ts")
    first = paid.groupBy("user_id").agg(F.min("changed_ts").alias("paid_ts"))
    return SB.time_to_event(users.join(first, "user_id", "left"), "channel", "signup_ts", "paid_ts", F.lit("2025-01-01").cast("timestamp_ntz"))


def upgrade_signals(spark: SparkSession, data_dir: str, signal_days: int = 30, outcome_days: int = 90,
                    learn_before: str = "2024-07-01", last_signup: str = "2024-10-02") -> DataFrame:
    """What free users did in their first days, and whether they then took a paid plan.

    Users who took one within the first ``signal_days`` are left out. ``learn`` marks those who
    signed up before ``learn_before``.
    """
    t = Tables(spark, data_dir)
    paid = t.plan_changes.where(F.col("to_plan").isin(PAID_PLANS)).groupBy("user_id").agg(F.array_sort(F.collect_set("changed_ts")).alias("paid"))
    after = lambda days: F.exists(F.coalesce("paid", F.array().cast("array<timestamp_ntz>")), lambda at: at <= F.col("signup_ts") + F.expr(f"INTERVAL {int(days)} DAYS"))
    everyone = t.app_users.where(F.to_date("signup_ts") <= F.lit(last_signup).cast("date")).join(paid, "user_id", "left")
    users = cut_lineage(everyone.where(~after(signal_days)).select(
        "user_id", "signup_ts", "channel", "device", "age_group", "marketing_opt_in", "referrer_user_id", after(outcome_days).alias("upgraded"),
        (F.col("signup_ts") < F.lit(learn_before).cast("timestamp_ntz")).alias("learn")))

    events = PR.until_day(users, clean_events(t.app_events, EVENT_SIGNALS), "event_ts", signal_days)
    ledger = PR.until_day(users, clean_ledger(t.card_txns)[0], "txn_ts", signal_days)
    balances = PR.until_day(users, t.balance_snapshots, "snapshot_date", signal_days)
    size = lambda c: F.signum(c) * F.log1p(F.abs(c))
    spent = ledger.groupBy("user_id").agg(size(F.sum("amount_eur_final")).alias("ledger:eur"))
    owned = balances.groupBy("user_id").agg(
        size(F.max_by("main_balance_eur", "snapshot_date")).alias("balance:main"), size(F.max_by("savings_balance_eur", "snapshot_date")).alias("balance:savings"))
    known = {c: clean_label(c) for c in ("channel", "device", "age_group")}
    known |= {"opt_in": F.col("marketing_opt_in").cast("string"), "referred": F.col("referrer_user_id").isNotNull().cast("string")}
    result = users.select("user_id", "upgraded", "learn")
    for part in (PR.count_signals(events, "event_name", EVENT_SIGNALS, "event_ts"), PR.count_signals(ledger, "txn_type", LEDGER_SIGNALS, "txn_ts"),
                 spent, owned, PR.category_signals(users, known, users.where("learn"))):
        result = result.join(part, "user_id", "left")
    return cut_lineage(result)


def upgrade_propensity(spark: SparkSession, data_dir: str, signals_path: str | None = None) -> DataFrame:
    """Chance of each newer free user to take a paid plan within 90 days, 30 days after signup.

    The signals, their direction and strength are written to ``signals_path``.
    """
    scored, signals = PR.predict(upgrade_signals(spark, data_dir), "upgraded", "learn")
    publish(signals, "upgrade_signals", signals_path)
    return scored
