"""Resampling operators: bootstrap intervals and A/A relabelling.

Units are first reduced to a few counts per group; replicates of a 0/1 outcome are
then counted draws from those totals, so their cost does not grow with the units.
Replicates over real-valued units (cohort resampling) are generated next to the data.
Every draw is a hash of (seed, replicate, key), so results do not depend on row order,
partitioning or task retries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.functions import stats as S
from tallyspark.functions.sampling import binomial_draws, uniform


def _replicates(n: int):
    return F.explode(F.sequence(F.lit(1), F.lit(n))).alias("rep")


def _arm_counts(units: DataFrame, group: str, outcome: str) -> DataFrame:
    """Units and converters per group and arm: (group, nc, sc, nt, st)."""
    y = F.col(outcome).cast("long")
    c, t = F.col("arm") == "control", F.col("arm") == "treatment"
    return units.groupBy(group).agg(
        F.count_if(c).alias("nc"), F.coalesce(F.sum(F.when(c, y)), F.lit(0)).alias("sc"),
        F.count_if(t).alias("nt"), F.coalesce(F.sum(F.when(t, y)), F.lit(0)).alias("st"))


def lift_bootstrap_ci(units: DataFrame, n_boot: int = 2000, seed: int = 42, outcome: str = "converted",
                      group: str = "experiment_id") -> DataFrame:
    """95% percentile interval of mean(treatment) - mean(control) of a 0/1 outcome per group.

    A replicate draws as many units as each arm has, with replacement. How many of them converted
    is a binomial number, so units are first reduced to four counts per group (partial
    aggregation), and each arm's replicates are drawn at once from these.
    """
    counts = _arm_counts(units, group, outcome)
    lift = S.div("st", "nt") - S.div("sc", "nc")
    drawn = lambda arm, s, n: binomial_draws(n, S.div(s, n), n_boot, seed, group, F.lit(arm)).alias(arm)
    reps = (counts.select(group, "nc", "nt", drawn("control", "sc", "nc"), drawn("treatment", "st", "nt"))
            .select(group, "nc", "nt", F.inline(F.arrays_zip("control", "treatment")))
            .select(group, (S.div("treatment", "nt") - S.div("control", "nc")).alias("_d")))
    ci = reps.groupBy(group).agg(F.percentile("_d", [0.025, 0.975]).alias("_q"))
    ok = (F.col("nc") > 0) & (F.col("nt") > 0)
    return counts.join(ci, group, "left").select(
        group, F.when(ok, lift).alias("lift"),
        F.when(ok, F.col("_q")[0]).alias("ci_low"), F.when(ok, F.col("_q")[1]).alias("ci_high"))


def aa_test(units: DataFrame, n_iter: int = 2000, seed: int = 42, outcome: str = "converted",
            group: str = "experiment_id") -> DataFrame:
    """Relabel units with fair coins ``n_iter`` times; false-positive rate and KS distance
    of the z-test p-values from uniform.

    With independent fair labels, the number of converters labelled treatment is
    Binomial(converters, 1/2) and of non-converters Binomial(non-converters, 1/2), so an
    iteration is two numbers per group instead of one coin per unit.
    """
    y = F.col(outcome).cast("long")
    totals = units.groupBy(group).agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum(y), F.lit(0)).alias("s"))
    half = lambda n, side: binomial_draws(n, F.lit(0.5), n_iter, seed, group, F.lit(side))
    per = (totals.select("*", F.arrays_zip(half("s", "y1").alias("st"), half(F.col("n") - F.col("s"), "y0").alias("rest")).alias("_r"))
           .select(group, "n", "s", F.posexplode("_r").alias("rep", "_r")).select(group, "n", "s", "rep", "_r.st", "_r.rest")
           .withColumn("nt", F.col("st") + F.col("rest"))
           .withColumn("nc", F.col("n") - F.col("nt")).withColumn("sc", F.col("s") - F.col("st")))
    z = F.coalesce(S.unpooled_z("sc", "nc", "st", "nt"), F.lit(0.0))
    pv = per.select(group, "rep", S.normal_two_sided_p(z).alias("p"))
    m = F.count(F.lit(1)).over(Window.partitionBy(group))
    i = F.row_number().over(Window.partitionBy(group).orderBy("p", "rep"))
    ks_terms = pv.select(group, "p", m.alias("m"), i.alias("i")).select(
        group, "p", F.greatest(F.col("i") / F.col("m") - F.col("p"),
                               F.col("p") - (F.col("i") - 1) / F.col("m")).alias("_d"))
    out = ks_terms.groupBy(group).agg(F.count(F.lit(1)).alias("n_iter"),
                                      F.avg((F.col("p") < 0.05).cast("double")).alias("fpr"),
                                      F.max("_d").alias("ks"))
    err = F.abs(F.col("fpr") - 0.05)
    verdict = (F.when(err <= 0.01, "calibrated").when(err <= 0.02, "marginal").otherwise("miscalibrated"))
    return out.select(group, F.col("n_iter").cast("long"), "fpr", "ks", verdict.alias("verdict"))


def resampled_means(values: DataFrame, keys: list[str], unit: str, value: str, n_boot: int,
                    seed: int = 42) -> DataFrame:
    """Classic bootstrap of the mean of ``value`` per ``keys`` group: each replicate draws
    n units with replacement (n = group size). Returns ``keys + [rep, mean]``.

    Meant for groups of modest size (cohorts as units); work is n * n_boot per group.
    """
    w = Window.partitionBy(*keys)
    indexed = (values.select(*keys, unit, value)
               .withColumn("_idx", F.row_number().over(w.orderBy(unit)) - 1)
               .withColumn("_n", F.count(F.lit(1)).over(w)))
    sizes = indexed.select(*keys, "_n").distinct()
    draws = (sizes.select("*", _replicates(n_boot))
             .select("*", F.explode(F.sequence(F.lit(1), F.col("_n"))).alias("_draw"))
             .withColumn("_idx", F.floor(uniform(seed, F.col("rep"), F.col("_draw"), *[F.col(k) for k in keys])
                                         * F.col("_n")).cast("int")))
    picked = draws.join(indexed.select(*keys, "_idx", value), [*keys, "_idx"])
    return picked.groupBy(*keys, "rep").agg(F.avg(value).alias("mean"))


def percentile_interval(reps: DataFrame, keys: list[str], value: str = "mean") -> DataFrame:
    """2.5th and 97.5th percentiles (linear interpolation) of replicate values per group."""
    q = reps.groupBy(*keys).agg(F.percentile(value, [0.025, 0.975]).alias("_q"))
    return q.select(*keys, F.col("_q")[0].alias("ci_low"), F.col("_q")[1].alias("ci_high"))
