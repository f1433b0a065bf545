"""Prediction of a later step of each user from what they did in their first days.

A user's signals are taken from the same number of days after signup for everyone, whenever that was,
so a model learned from earlier users applies to later ones. The model is a logistic regression on
standardized signals; its weights therefore say how telling each signal is, and which way it points.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.session import cut_lineage


def until_day(users: DataFrame, rows: DataFrame, time: str, days: int) -> DataFrame:
    """The ``rows`` of ``users`` (user_id, signup_ts) dated up to ``days`` after each user's signup."""
    return rows.join(users.select("user_id", "signup_ts"), "user_id").where(F.col(time) <= F.col("signup_ts") + F.expr(f"INTERVAL {int(days)} DAYS"))


def count_signals(rows: DataFrame, kind: str, kinds: list[str], time: str) -> DataFrame:
    """Per user: rows of each kind, and days with any, both as logarithms."""
    log = lambda n: F.log1p(n.cast("double"))
    return rows.groupBy("user_id").agg(*(log(F.count_if(F.col(kind) == k)).alias(f"{kind}:{k}") for k in kinds),
                                       log(F.count_distinct(F.to_date(time))).alias(f"{kind}:days"))


def category_signals(users: DataFrame, columns: dict[str, Column], known: DataFrame) -> DataFrame:
    """One 0/1 signal for each value that a column has among the ``known`` users."""
    table = users.select("user_id", *(c.alias(n) for n, c in columns.items()))
    seen = table.join(known.select("user_id"), "user_id", "left_semi").agg(*(F.array_sort(F.collect_set(n)).alias(n) for n in columns)).first()
    return table.select("user_id", *(F.coalesce(F.col(n) == v, F.lit(False)).cast("double").alias(f"{n}:{v}") for n in columns for v in seen[n]))


def predict(signals: DataFrame, label: str, learn: str, penalty: float = 0.01) -> tuple[DataFrame, DataFrame]:
    """Probability of ``label`` for users that ``learn`` excludes, and the signals by their weight.

    ``signals`` has user_id, the two booleans, and any number of double columns (null counts as 0). Means,
    deviations and weights come from the users to learn from alone. Without both outcomes among
    them there is nothing to tell apart: everyone gets the share seen so far (0 without any user),
    and all weights are 0.
    """
    names = [c for c in signals.columns if c not in ("user_id", label, learn)]
    column = {n: F.coalesce(F.col(f"`{n}`"), F.lit(0.0)) for n in names}
    known = F.col(learn)
    moments = signals.where(known).agg(F.avg(F.col(label).cast("double")).alias("_share"), *(F.avg(column[n]).alias(f"m{i}") for i, n in enumerate(names)),
                                       *(F.stddev_pop(column[n]).alias(f"s{i}") for i, n in enumerate(names))).first()
    share = moments["_share"] or 0.0
    useful = [(i, n) for i, n in enumerate(names) if moments[f"s{i}"]]
    standard = [((column[n] - moments[f"m{i}"]) / moments[f"s{i}"]).alias(f"z{i}") for i, n in useful]
    weights = dict.fromkeys(names, 0.0)
    scored = signals.where(~known).select("user_id", label, *standard)
    if useful and 0 < share < 1:
        together = VectorAssembler(inputCols=[f"z{i}" for i, _ in useful], outputCol="features")
        examples = cut_lineage(together.transform(signals.where(known).select(F.col(label).cast("double").alias("label"), *standard)).select("label", "features"))
        model = LogisticRegression(regParam=penalty, standardization=False, maxIter=100).fit(examples)
        weights |= {n: float(w) for (_, n), w in zip(useful, model.coefficients)}
        result = model.transform(together.transform(scored)).select("user_id", vector_to_array("probability")[1].alias("probability"), label)
    else:
        result = scored.select("user_id", F.lit(float(share)).alias("probability"), label)
    told = signals.sparkSession.createDataFrame([(n, w, "raises" if w > 0 else "lowers" if w < 0 else "none", abs(w)) for n, w in weights.items()],
                                                "signal string, weight double, direction string, strength double")
    return result, told
