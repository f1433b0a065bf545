"""Behavioural segmentation jobs: user features from the ledger, balances and events,
k-means segments named by revenue, validation and revenue scenarios."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.functions.cleaning import clean_label
from tallyspark.operators import segmentation as SG
from tallyspark.operators.events import clean_events
from tallyspark.operators.ledger import clean_ledger
from tallyspark.operators.retention import current_plans
from tallyspark.session import cut_lineage
from tallyspark.sources.sinks import publish
from tallyspark.sources.tables import Tables

K = 4


def user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    ledger, _ = clean_ledger(t.card_txns)
    logins = clean_events(t.app_events, names=["login"], columns=("user_id",))
    plans = current_plans(t.plan_changes).select("user_id", "current_plan")
    return SG.user_features(t.app_users, ledger, t.balance_snapshots, logins, plans)


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return SG.standardize(user_features(spark, data_dir))


def _z(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardized features, checkpointed: every k-means start re-reads them."""
    return cut_lineage(standardize_features(spark, data_dir))


def _fit(spark: SparkSession, data_dir: str, k: int = K, n_init: int = 10) -> tuple[DataFrame, DataFrame]:
    z = _z(spark, data_dir)
    model = SG.fit_kmeans(z, k, n_init)
    return SG.assign(model, z), z


def kmeans_assign(spark: SparkSession, data_dir: str, k: int = K, n_init: int = 10) -> DataFrame:
    return _fit(spark, data_dir, k, n_init)[0]


def k_sweep(spark: SparkSession, data_dir: str, ks=range(2, 9), n_init: int = 10,
            sample_rows: int = 10000, seed: int = 42, with_silhouette: bool = True) -> DataFrame:
    """Inertia on all users and, unless left out (null), mean silhouette on a uniform sample, per K."""
    z = _z(spark, data_dir)
    if with_silhouette:
        sample_ids = cut_lineage(SG.uniform_sample(z.select("user_id"), sample_rows, seed))

    def one(k: int) -> tuple[int, float, float | None]:
        model = SG.fit_kmeans(z, k, n_init)
        cost = float(model.summary.trainingCost)
        if not with_silhouette:
            return int(k), cost, None
        sample = SG.assign(model, z.join(sample_ids, "user_id", "left_semi")).join(z, "user_id")
        sil = SG.silhouette_values(sample, SG.Z_NAMES, sample_rows).agg(F.avg("s")).first()[0]
        return int(k), cost, None if sil is None else float(sil)
    # A few K values at a time, each with its starts running concurrently.
    with ThreadPoolExecutor(max_workers=3) as pool:
        rows = list(pool.map(one, list(ks)))
    return spark.createDataFrame(rows, "k int, inertia double, silhouette double")


def select_k(spark: SparkSession, data_dir: str) -> DataFrame:
    return SG.select_k(k_sweep(spark, data_dir, with_silhouette=False))


def pca_project(spark: SparkSession, data_dir: str) -> DataFrame:
    return SG.pca_project(standardize_features(spark, data_dir), 2)


def _segments(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(user_id, cluster, segment), features and cluster names for the K-cluster fit."""
    assigned, _ = _fit(spark, data_dir)
    assigned = cut_lineage(assigned)
    feats = user_features(spark, data_dir)
    names = SG.name_clusters(assigned, feats)
    seg = assigned.join(names.select("cluster", "segment"), "cluster")
    return seg, feats, names


def name_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return _segments(spark, data_dir)[2]


def cluster_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    assigned, _ = _fit(spark, data_dir)
    return SG.cluster_sizes(cut_lineage(assigned), user_features(spark, data_dir))


def stratified_sample(spark: SparkSession, data_dir: str, n: int = 5000) -> DataFrame:
    assigned, _ = _fit(spark, data_dir)
    return SG.stratified_sample(assigned, n)


def silhouette(spark: SparkSession, data_dir: str, n: int = 5000) -> DataFrame:
    """Silhouette of every user in the K-cluster fit, measured against a stratified reference
    sample of at most ``n`` users."""
    assigned, z = _fit(spark, data_dir)
    assigned = cut_lineage(assigned)
    users = assigned.select("user_id", "cluster").join(z, "user_id")
    sample = SG.stratified_sample(assigned, n).join(z, "user_id")
    return SG.silhouette_summary(SG.silhouette_values(sample, SG.Z_NAMES, 2 * n, users))


def centroid_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    seg, feats, _ = _segments(spark, data_dir)
    return SG.centroid_zscores(seg, feats).drop("_pos")


def defining_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    seg, feats, _ = _segments(spark, data_dir)
    return SG.defining_feature(SG.centroid_zscores(seg, feats))


def adjusted_rand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Agreement of the users' acquisition channel with their device, as two labellings."""
    u = Tables(spark, data_dir).app_users
    return SG.adjusted_rand(u.select("user_id", clean_label("channel").alias("a"), clean_label("device").alias("b")))


def segment_stability(spark: SparkSession, data_dir: str, n_boot: int = 10, seed: int = 42) -> DataFrame:
    """Refit on Poisson-weighted resamples (one start each) and compare with the full fit."""
    from tallyspark.functions.sampling import poisson1, uniform
    assigned, z = _fit(spark, data_dir)
    full = cut_lineage(assigned.withColumnRenamed("cluster", "a"))

    def one(r: int) -> float:
        wz = z.withColumn("_w", poisson1(uniform(seed, F.lit(r), F.col("user_id"))).cast("double"))
        model = SG.fit_kmeans(wz.where(F.col("_w") > 0), K, 1, seed + 1000 + r, weight_col="_w")
        refit = SG.assign(model, z).withColumnRenamed("cluster", "b")
        return SG.adjusted_rand(full.join(refit, "user_id")).first()["ari"]
    # Refits are independent jobs; running several at once keeps the executors busy.
    with ThreadPoolExecutor(max_workers=5) as pool:
        aris = list(pool.map(one, range(n_boot)))
    mean = sum(aris) / len(aris)
    sd = (sum((a - mean) ** 2 for a in aris) / len(aris)) ** 0.5
    verdict = "stable" if mean >= 0.85 else ("moderate" if mean >= 0.70 else "unstable")
    return spark.createDataFrame([(n_boot, mean, sd, min(aris), verdict)],
                                 "n_boot int, mean_ari double, sd_ari double, min_ari double, verdict string")


def segment_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    seg, feats, _ = _segments(spark, data_dir)
    return SG.segment_profiles(seg, feats)


def revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    return SG.revenue_concentration(segment_profiles(spark, data_dir))


def segment_contrast(spark: SparkSession, data_dir: str) -> DataFrame:
    return SG.segment_contrast(segment_profiles(spark, data_dir))


def pareto_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return SG.pareto_curve(segment_profiles(spark, data_dir))


def churn_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    return SG.churn_sensitivity(segment_profiles(spark, data_dir))


def migration_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    return SG.migration_scenarios(segment_profiles(spark, data_dir))


def behaviour_segmentation(spark: SparkSession, data_dir: str, k: int = K,
                           output_path: str | None = None) -> DataFrame:
    """Features to named K-means segments to published segment profiles."""
    z = _z(spark, data_dir)
    assigned = cut_lineage(SG.assign(SG.fit_kmeans(z, k, 10), z))
    feats = user_features(spark, data_dir)
    names = SG.name_clusters(assigned, feats)
    seg = assigned.join(names.select("cluster", "segment"), "cluster")
    return publish(SG.segment_profiles(seg, feats), "behaviour_segmentation", output_path)


def segment_experiment_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Primary-metric lift of each experiment inside each behavioural segment."""
    from tallyspark.operators import experiments as E
    from tallyspark.operators import multiple_testing as MT
    from tallyspark.plans.experiment_jobs import units
    seg = _segments(spark, data_dir)[0].select("user_id", "segment")
    u = units(spark, data_dir, ("converted",)).join(seg, "user_id")
    tests = E.segment_lift(E.arm_counts(u, ["experiment_id", "segment"]))
    q = MT.bh_qvalues(tests.where(F.col("p_value").isNotNull()), ["experiment_id"], "p_value", ["segment"]) \
          .select("experiment_id", "segment", "q_value")
    return tests.join(q, ["experiment_id", "segment"], "left").select(
        "experiment_id", "segment", F.col("control").alias("rate_control"),
        F.col("treatment").alias("rate_treatment"), "lift", "p_value", "q_value")
