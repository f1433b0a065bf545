"""Behavioural segmentation: features, scaling, k-means, PCA, validation and profiles.

Feature building is grouped aggregation per user. Model fitting uses MLlib (distributed
k-means and PCA); only models (a few centres and loadings) reach the driver. Quadratic
diagnostics (silhouette) run on a size-bounded sample.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import PCA, VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyspark.functions import stats as S
from tallyspark.functions.sampling import uniform

FEATURES = ["monthly_tx_count", "avg_tx_value_eur", "savings_balance_eur", "logins_per_week",
            "p2p_transfers_month", "tenure_days"]
Z_NAMES = ["z_tx", "z_tx_value", "z_savings", "z_logins", "z_p2p", "z_tenure"]
# Segment names by revenue rank; ranks beyond the list are called 'Rank N'.
SEGMENT_NAMES = ["Power Users", "Growth Users", "Casual Users", "Dormant Users"]
REVENUE_TYPES = ["fx_fee", "atm_fee", "plan_fee"]


def user_features(users: DataFrame, ledger: DataFrame, balances: DataFrame, logins: DataFrame,
                  plans: DataFrame, period_end: str = "2025-01-01") -> DataFrame:
    """Six behavioural features and monthly revenue per user (users without activity included).

    ``ledger`` is the cleaned ledger (one row per txn_id, ``amount_eur_final``); ``logins``
    has one row per login event (user_id); ``plans`` has user_id, current_plan.
    """
    end = F.lit(period_end).cast("timestamp_ntz")
    last_month = F.add_months(F.lit(period_end).cast("date"), -1)
    u = users.select("user_id", "signup_ts",
                     (F.months_between(last_month, F.trunc(F.to_date("signup_ts"), "month")) + 1).alias("_months"),
                     (F.timestamp_diff("MICROSECOND", F.col("signup_ts"), end) / 8.64e10).alias("tenure_days"))
    settled = ledger.where(F.col("status") == "settled")
    is_buy = F.col("txn_type") == "card_purchase"
    led = settled.groupBy("user_id").agg(
        F.count_if(is_buy).alias("_buys"),
        F.avg(F.when(is_buy, F.col("amount_eur_final"))).alias("_buy_avg"),
        F.count_if(F.col("txn_type") == "p2p_out").alias("_p2p"),
        F.sum(F.when(F.col("txn_type").isin(REVENUE_TYPES), F.col("amount_eur_final"))).alias("_rev"))
    sav = (balances.select("user_id", "snapshot_date", "savings_balance_eur").dropDuplicates(["user_id", "snapshot_date"])
           .groupBy("user_id").agg(F.avg("savings_balance_eur").alias("_sav")))
    log = logins.groupBy("user_id").agg(F.count(F.lit(1)).alias("_logins"))
    j = (u.join(led, "user_id", "left").join(sav, "user_id", "left").join(log, "user_id", "left")
          .join(plans, "user_id", "left"))
    # Users who signed up after the period have no month in it, and a rate of 0.
    per_month = lambda total: F.coalesce(F.try_divide(total, F.col("_months").cast("double")), F.lit(0.0))
    return j.select(
        "user_id",
        per_month(F.coalesce("_buys", F.lit(0))).alias("monthly_tx_count"),
        F.coalesce("_buy_avg", F.lit(0.0)).alias("avg_tx_value_eur"),
        F.coalesce("_sav", F.lit(0.0)).alias("savings_balance_eur"),
        S.div(F.coalesce("_logins", F.lit(0)), F.col("tenure_days") / 7).alias("logins_per_week"),
        per_month(F.coalesce("_p2p", F.lit(0))).alias("p2p_transfers_month"),
        "tenure_days",
        per_month(F.coalesce("_rev", F.lit(0.0))).alias("monthly_revenue"),
        (F.coalesce("current_plan", F.lit("free")) != "free").alias("is_premium"))


def standardize(df: DataFrame, cols: list[str] = FEATURES, names: list[str] = Z_NAMES,
                key: str = "user_id") -> DataFrame:
    """(x - mean) / population SD per column; a constant column gives 0."""
    moments = df.agg(*[F.avg(c).alias(f"_m{i}") for i, c in enumerate(cols)],
                     *[F.stddev_pop(c).alias(f"_s{i}") for i, c in enumerate(cols)])
    row = moments.first()  # one row of 2 x len(cols) numbers
    zs = []
    for i, (c, n) in enumerate(zip(cols, names)):
        m, s = row[f"_m{i}"], row[f"_s{i}"]
        zs.append((F.lit(0.0) if not s else (F.col(c) - F.lit(m)) / F.lit(s)).alias(n))
    return df.select(key, *zs)


def _vectors(z: DataFrame, cols: list[str]) -> DataFrame:
    return VectorAssembler(inputCols=cols, outputCol="features").transform(z)


def fit_kmeans(z: DataFrame, k: int, n_init: int = 10, seed: int = 42, cols: list[str] = Z_NAMES,
               max_iter: int = 100, weight_col: str | None = None, parallel: int = 10, tol: float = 1e-9):
    """Best-of-``n_init`` MLlib k-means (lowest training cost).

    Starts run as concurrent jobs (up to ``parallel`` at once), so short iterations of
    one start overlap with the others instead of leaving executors idle.
    """
    vec = _vectors(z, cols)

    def one(i: int):
        km = KMeans(k=k, seed=seed + i, maxIter=max_iter, tol=tol, featuresCol="features",
                    predictionCol="cluster", initMode="k-means||")
        if weight_col:
            km = km.setWeightCol(weight_col)
        model = km.fit(vec)
        return model.summary.trainingCost, i, model
    with ThreadPoolExecutor(max_workers=max(1, min(parallel, n_init))) as pool:
        fits = list(pool.map(one, range(n_init)))
    return min(fits, key=lambda f: (f[0], f[1]))[2]


def assign(model, z: DataFrame, cols: list[str] = Z_NAMES, key: str = "user_id") -> DataFrame:
    """Nearest-centre cluster of every row."""
    out = model.transform(_vectors(z, cols))
    return out.select(key, F.col("cluster").cast("int").alias("cluster"))


def inertia(assigned: DataFrame, z: DataFrame, cols: list[str] = Z_NAMES, key: str = "user_id") -> DataFrame:
    """Sum of squared distances of rows to their cluster mean (one row)."""
    j = assigned.join(z, key)
    means = j.groupBy("cluster").agg(*[F.avg(c).alias(f"_c{i}") for i, c in enumerate(cols)])
    d = j.join(means, "cluster")
    sq = sum((F.col(c) - F.col(f"_c{i}")) ** 2 for i, c in enumerate(cols))
    return d.agg(F.sum(sq).alias("inertia"))


def select_k(sweep: DataFrame, ratio: float = 0.5) -> DataFrame:
    """reduction_pct from the previous K; choose the largest K with reduction >= ratio * best.

    The sweep has one row per K (a handful), so unpartitioned windows are fine here.
    """
    order = Window.orderBy("k")
    prev = F.lag("inertia").over(order)
    red = F.coalesce(F.lit(100.0) * (prev - F.col("inertia")) / prev, F.lit(0.0))
    s = sweep.select("k", "inertia").withColumn("reduction_pct", red)
    whole = Window.partitionBy()
    best = F.max("reduction_pct").over(whole)
    qualifying = F.max(F.when(F.col("reduction_pct") >= ratio * best, F.col("k"))).over(whole)
    chosen = F.when(best <= 0, F.col("k") == F.min("k").over(whole)).otherwise(F.col("k") == qualifying)
    return s.withColumn("chosen", chosen)


def pca_project(z: DataFrame, k: int = 2, cols: list[str] = Z_NAMES, key: str = "user_id") -> DataFrame:
    """Top-``k`` principal component scores of centred features, loadings signed so the
    largest-magnitude loading is positive, and explained-variance shares."""
    means = z.agg(*[F.avg(c).alias(c) for c in cols]).first()
    centred = z.select(key, *[(F.col(c) - F.lit(means[c] or 0.0)).alias(c) for c in cols])
    model = PCA(k=k, inputCol="features", outputCol="_pcs").fit(_vectors(centred, cols))
    loadings = model.pc.toArray()          # len(cols) x k
    explained = model.explainedVariance.toArray()
    scores = []
    for j in range(k):
        vec = loadings[:, j]
        if vec[np.argmax(np.abs(vec))] < 0:
            vec = -vec
        scores.append(sum(F.col(c) * F.lit(float(w)) for c, w in zip(cols, vec)).alias(f"pc{j + 1}"))
    return centred.select(key, *scores, *[F.lit(float(explained[j])).alias(f"explained{j + 1}") for j in range(k)])


def name_clusters(assigned: DataFrame, features: DataFrame, names: list[str] = SEGMENT_NAMES,
                  revenue: str = "monthly_revenue") -> DataFrame:
    """Clusters ranked by mean revenue (ties: lower cluster id) and named by rank."""
    g = (assigned.join(features.select("user_id", revenue), "user_id")
         .groupBy("cluster").agg(F.count(F.lit(1)).alias("users"), F.avg(revenue).alias("mean_revenue")))
    # One row per cluster: a tiny table.
    rank = F.row_number().over(Window.orderBy(F.col("mean_revenue").desc(), F.col("cluster"))).cast("int")
    named = F.array(*[F.lit(n) for n in names])
    seg = F.coalesce(F.element_at(named, F.col("revenue_rank")),
                     F.concat(F.lit("Rank "), F.col("revenue_rank").cast("string")))
    return g.withColumn("revenue_rank", rank).withColumn("segment", seg) \
            .select("cluster", "users", "mean_revenue", "revenue_rank", "segment")


def cluster_sizes(assigned: DataFrame, features: DataFrame) -> DataFrame:
    named = name_clusters(assigned, features)
    whole = Window.partitionBy()
    return named.select("cluster", "users", (F.lit(100.0) * F.col("users") / F.sum("users").over(whole)).alias("share_pct"),
                        F.col("mean_revenue").alias("arpu"), "revenue_rank")


def stratified_sample(assigned: DataFrame, n: int = 5000, seed: int = 42, stratum: str = "cluster",
                      key: str = "user_id") -> DataFrame:
    """Exactly max(1, floor(n * share)) users per stratum, uniformly without replacement.

    Each user gets a hash draw u; a stratum keeps its ``quota`` smallest draws. A first
    filter u < p (p sized so the stratum keeps a few more than its quota) bounds the
    ranking window; a stratum that falls short keeps all its rows, so the result is exact.
    """
    sizes = assigned.groupBy(stratum).agg(F.count(F.lit(1)).alias("_size"))
    total = sizes.agg(F.sum("_size")).scalar()
    quota = F.greatest(F.lit(1), F.floor(F.lit(n) * F.col("_size") / total)).cast("long")
    p = F.least(F.lit(1.0), (F.col("_quota") + 10 * F.sqrt(F.col("_quota")) + 20) / F.col("_size"))
    sized = sizes.withColumn("_quota", quota).withColumn("_p", p)
    drawn = assigned.join(sized, stratum).withColumn("_u", uniform(seed, F.col(key)))
    cand = drawn.where(F.col("_u") < F.col("_p"))
    short = cand.groupBy(stratum).agg(F.count(F.lit(1)).alias("_cand")).join(sized, stratum) \
                .where(F.col("_cand") < F.col("_quota")).select(stratum, F.lit(True).alias("_short"))
    kept = drawn.join(short, stratum, "left").where((F.col("_u") < F.col("_p")) | F.col("_short").isNotNull())
    rank = F.row_number().over(Window.partitionBy(stratum).orderBy("_u", key))
    picked = kept.withColumn("_r", rank).where(F.col("_r") <= F.col("_quota")).select(key, stratum)
    small = total <= F.lit(n)
    return assigned.select(key, stratum).where(small).unionByName(picked.where(~small))


def uniform_sample(df: DataFrame, n: int, seed: int = 42, key: str = "user_id") -> DataFrame:
    """A uniform random sample of at most ``n`` rows (all rows when there are fewer)."""
    total = df.count()
    if total <= n:
        return df
    p = min(1.0, (n + 10 * n ** 0.5 + 20) / total)
    cand = df.withColumn("_u", uniform(seed, F.col(key))).where(F.col("_u") < p)
    # At most ~n rows reach this bounded global ranking.
    return cand.withColumn("_r", F.row_number().over(Window.orderBy("_u", key))) \
               .where(F.col("_r") <= n).drop("_u", "_r")


_SIL_SCHEMA = T.StructType([T.StructField("cluster", T.IntegerType()), T.StructField("s", T.DoubleType())])


def silhouette_values(sample: DataFrame, cols: list[str] = Z_NAMES, max_rows: int = 10000,
                      rows: DataFrame | None = None) -> DataFrame:
    """Euclidean silhouette of every row of ``rows`` (default: the sample) against a bounded sample.

    With ``rows``, both tables need user_id: a user's distance to itself does not count. The
    sample's size sets the precision of the means, not which users are scored.

    The sample (at most ``max_rows`` rows of ``cluster`` and ``cols``) is broadcast once;
    its rows are spread over several tasks, each computing its rows' distances to the
    whole sample with NumPy, so the quadratic work runs in parallel.
    """
    scored, ids = (sample, []) if rows is None else (rows, ["user_id"])
    rows = sample.select(F.col("cluster").cast("int"), *cols, *ids).limit(max_rows + 1).toPandas()
    if len(rows) > max_rows:
        raise ValueError(f"silhouette sample exceeds {max_rows} rows")
    spark = sample.sparkSession
    ref = spark.sparkContext.broadcast((rows["cluster"].to_numpy(), rows[cols].to_numpy(dtype=float),
                                        rows["user_id"].to_numpy() if ids else None))

    def distances(x, pts):
        """Euclidean distances of rows ``x`` to every reference point, one feature at a time."""
        d2 = np.zeros((x.shape[0], pts.shape[0]))
        for j in range(x.shape[1]):
            d2 += (x[:, j, None] - pts[None, :, j]) ** 2
        return np.sqrt(d2)

    def score(batches):
        labels, pts, known = ref.value
        uniq = np.unique(labels)
        counts = np.array([(labels == c).sum() for c in uniq], dtype=float)
        members = [labels == c for c in uniq]
        for b in batches:
            # Rows are scored in chunks so the distance block stays near 64 MB.
            step = max(1, 8_000_000 // max(1, len(pts)))
            for lo in range(0, len(b), step):
                part = b.iloc[lo:lo + step]
                x = part[cols].to_numpy(dtype=float)
                lab = part["cluster"].to_numpy()
                d = distances(x, pts)
                sums = np.stack([d[:, m].sum(axis=1) for m in members], axis=1)
                own = np.searchsorted(uniq, lab)
                others = counts[own] - (1 if known is None else np.isin(part["user_id"].to_numpy(), known))
                a = np.where(others > 0, sums[np.arange(len(lab)), own] / np.maximum(others, 1), 0.0)
                means = sums / counts[None, :]
                means[np.arange(len(lab)), own] = np.inf
                b_ = means.min(axis=1) if len(uniq) > 1 else np.zeros(len(lab))
                denom = np.maximum(a, b_)
                s = np.where((others > 0) & (denom > 0), (b_ - a) / np.where(denom > 0, denom, 1), 0.0)
                yield pd.DataFrame({"cluster": lab.astype("int32"), "s": s})
    if ids:
        return scored.select("cluster", *cols, *ids).mapInPandas(score, _SIL_SCHEMA)
    tasks = max(1, min(spark.sparkContext.defaultParallelism, len(rows) // 500))
    return scored.select("cluster", *cols).repartition(tasks).mapInPandas(score, _SIL_SCHEMA)


def silhouette_summary(values: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Per cluster and overall (cluster null): users, mean silhouette, well separated."""
    g = values.rollup("cluster").agg(F.count(F.lit(1)).alias("users"), F.avg("s").alias("mean_s"),
                                     F.grouping("cluster").alias("_g"))
    return g.select(F.when(F.col("_g") == 0, F.col("cluster")).alias("cluster"), "users", "mean_s",
                    (F.col("mean_s") >= threshold).alias("well_separated"))


def centroid_zscores(segments: DataFrame, features: DataFrame, cols: list[str] = FEATURES) -> DataFrame:
    """(segment mean - overall mean) / overall population SD, rounded half to even to 2 places."""
    j = segments.join(features, "user_id")
    overall = j.agg(*[F.avg(c).alias(f"_m{i}") for i, c in enumerate(cols)],
                    *[F.stddev_pop(c).alias(f"_s{i}") for i, c in enumerate(cols)]).first()
    seg = j.groupBy("segment").agg(*[F.avg(c).alias(f"_a{i}") for i, c in enumerate(cols)])

    def z(i: int):
        m, sd = overall[f"_m{i}"], overall[f"_s{i}"]
        if not sd:
            return F.lit(0.0)
        return S.round_half_even((F.col(f"_a{i}") - F.lit(m)) / F.lit(sd), 2)
    entries = F.array(*[F.struct(F.lit(c).alias("feature"), F.lit(i).alias("_pos"), z(i).alias("z"))
                        for i, c in enumerate(cols)])
    return seg.select("segment", F.inline(entries))


def defining_feature(zscores: DataFrame) -> DataFrame:
    best = F.min_by(F.struct("feature", "z"), F.struct(-F.abs(F.col("z")), F.col("_pos")))
    g = zscores.groupBy("segment").agg(best.alias("_b"))
    z = F.col("_b.z")
    return g.select("segment", F.col("_b.feature").alias("feature"), z.alias("z"),
                    F.when(z > 0, "high").when(z < 0, "low").otherwise("flat").alias("direction"))


def adjusted_rand(labels: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Adjusted Rand index of two labellings, from cell and margin pair counts (one row).

    It is 1 when chance alone explains any agreement, as with fewer than two users."""
    cells = labels.where(F.col(a).isNotNull() & F.col(b).isNotNull()).groupBy(F.col(a).alias("_a"), F.col(b).alias("_b")).agg(
        F.count(F.lit(1)).alias("_n"))
    pairs = lambda n: n * (n - 1) / 2.0
    # Both margins and the total come from the small table of cells.
    margins = cells.cube("_a", "_b").agg(F.sum("_n").alias("_n"), F.grouping("_a").alias("_no_a"), F.grouping("_b").alias("_no_b"))
    total = lambda no_a, no_b: F.coalesce(F.sum(F.when((F.col("_no_a") == no_a) & (F.col("_no_b") == no_b), pairs(F.col("_n")))), F.lit(0.0))
    sums = margins.agg(F.coalesce(F.max("_n"), F.lit(0)).cast("long").alias("users"), total(0, 0).alias("_x"), total(0, 1).alias("_in_a"),
                       total(1, 0).alias("_in_b"))
    expected = F.coalesce(F.try_divide(F.col("_in_a") * F.col("_in_b"), pairs(F.col("users"))), F.lit(0.0))
    denom = (F.col("_in_a") + F.col("_in_b")) / 2 - expected
    return sums.select("users", F.coalesce(F.try_divide(F.col("_x") - expected, denom), F.lit(1.0)).alias("ari"))


def segment_profiles(segments: DataFrame, features: DataFrame) -> DataFrame:
    j = segments.join(features, "user_id")
    g = j.groupBy("segment").agg(
        F.count(F.lit(1)).alias("n_users"), F.avg("monthly_revenue").alias("avg_rev"),
        F.sum("monthly_revenue").alias("total_monthly_rev"),
        F.avg(F.col("is_premium").cast("double")).alias("pct_premium"),
        F.avg("monthly_tx_count").alias("avg_tx"), F.avg("savings_balance_eur").alias("avg_savings"),
        F.avg("logins_per_week").alias("avg_logins"), F.avg("tenure_days").alias("avg_tenure"))
    whole = Window.partitionBy()
    share = F.lit(100.0) * S.div(F.col("total_monthly_rev"), F.sum("total_monthly_rev").over(whole))
    return g.select("segment", "n_users", "avg_rev", share.alias("revenue_share"), "pct_premium", "avg_tx",
                    "avg_savings", "avg_logins", "avg_tenure", "total_monthly_rev")


def revenue_concentration(profiles: DataFrame) -> DataFrame:
    whole = Window.partitionBy()
    users = F.sum("n_users").over(whole)
    user_share = F.lit(100.0) * F.col("n_users") / users
    return profiles.select("segment", user_share.alias("user_share"), "revenue_share",
                           S.div("revenue_share", user_share).alias("concentration"),
                           (F.sum("total_monthly_rev").over(whole) / users).alias("overall_arpu"))


def segment_contrast(profiles: DataFrame, a: str = "Casual Users", b: str = "Dormant Users") -> DataFrame:
    def pick(seg: str, col: str):
        return F.max(F.when(F.col("segment") == seg, F.col(col)))
    g = profiles.agg(pick(a, "avg_rev").alias("_ra"), pick(b, "avg_rev").alias("_rb"),
                     pick(a, "avg_tenure").alias("tenure_a"), pick(b, "avg_tenure").alias("tenure_b"),
                     pick(a, "pct_premium").alias("_pa"), pick(b, "pct_premium").alias("_pb"),
                     F.count_if(F.col("segment") == a).alias("_ha"), F.count_if(F.col("segment") == b).alias("_hb"))
    gap = F.col("_ra") - F.col("_rb")
    return (g.where((F.col("_ha") > 0) & (F.col("_hb") > 0))
            .select(F.lit(a).alias("a"), F.lit(b).alias("b"), gap.alias("arpu_gap"),
                    (F.lit(100.0) * S.div(gap, "_ra")).alias("rel_gap_pct"), "tenure_a", "tenure_b",
                    (F.lit(100.0) * (F.col("_pa") - F.col("_pb"))).alias("premium_gap_points")))


def pareto_curve(profiles: DataFrame, threshold: float = 80.0) -> DataFrame:
    order = Window.orderBy(F.col("total_monthly_rev").desc(), F.col("segment"))
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy()
    out = profiles.select(
        "segment", F.row_number().over(order).cast("int").alias("position"),
        (F.lit(100.0) * F.sum("n_users").over(running) / F.sum("n_users").over(whole)).alias("cum_users_pct"),
        (F.lit(100.0) * S.div(F.sum("total_monthly_rev").over(running), F.sum("total_monthly_rev").over(whole)))
        .alias("cum_revenue_pct"))
    first = F.min(F.when(F.col("cum_revenue_pct") >= threshold, F.col("position"))).over(whole)
    return out.withColumn("reaches_threshold", F.coalesce(F.col("position") == first, F.lit(False)))


def churn_sensitivity(profiles: DataFrame, rate: float = 0.05) -> DataFrame:
    whole = Window.partitionBy()
    lost = F.col("n_users") * rate
    lost_rev = lost * F.col("avg_rev")
    base = F.min_by(lost_rev, F.struct(F.col("avg_rev"), F.col("segment"))).over(whole)
    return profiles.select("segment", lost.alias("lost_users"), lost_rev.alias("lost_revenue"),
                           S.div(lost_rev, base).alias("segment_loss_ratio"))


DEFAULT_SCENARIOS = [(3, 2, 0.10), (2, 1, 0.05), (4, 3, 0.05)]


def migration_scenarios(profiles: DataFrame, scenarios=DEFAULT_SCENARIOS) -> DataFrame:
    ranked = profiles.withColumn("_rank", F.row_number().over(
        Window.orderBy(F.col("avg_rev").desc(), F.col("segment"))))
    total = profiles.agg(F.sum("total_monthly_rev")).scalar()
    spec = profiles.sparkSession.createDataFrame(
        [(f"{f}->{t}", f, t, float(s)) for f, t, s in scenarios], "scenario string, _from int, _to int, share double")
    src = ranked.select(F.col("_rank").alias("_from"), F.col("n_users").alias("_nf"), F.col("avg_rev").alias("_rf"))
    dst = ranked.select(F.col("_rank").alias("_to"), F.col("avg_rev").alias("_rt"))
    j = spec.join(src, "_from").join(dst, "_to")
    migrants = F.col("_nf") * F.col("share")
    monthly = migrants * (F.col("_rt") - F.col("_rf"))
    rows = j.select("scenario", migrants.alias("migrants"), monthly.alias("monthly_gain"),
                    (monthly * 12).alias("annual_gain"), (F.lit(100.0) * S.div(monthly, total)).alias("pct_of_revenue"))
    tot = rows.agg(F.lit("total").alias("scenario"), F.sum("migrants").alias("migrants"),
                   F.sum("monthly_gain").alias("monthly_gain"), F.sum("annual_gain").alias("annual_gain"),
                   F.sum("pct_of_revenue").alias("pct_of_revenue"))
    return rows.unionByName(tot)
