"""Connected components of a graph given as a table of links."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.common import store

_LINKS_PER_TASK = 200_000
_LEAST_TASKS = 8


def connected_components(links: DataFrame, max_steps: int = 60) -> DataFrame:
    """node and component (its smallest node) for every node of the links a, b (long).

    Two steps alternate: every node passes the smallest node around it first to its larger and
    then to its smaller neighbours, which shortens paths until every group is a star. Minima are
    aggregated before they are shuffled; no node's neighbours are gathered. Self-links and
    repeated links do no harm; no links give an empty result.
    """
    edges = store(links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("to")).distinct(), "links")
    loops = edges.where("node = `to`")
    edges = edges.where("node > `to`")
    # Links never become more, so this many tasks are enough for every later step.
    tasks = max(_LEAST_TASKS, math.ceil(edges.count() / _LINKS_PER_TASK))
    seen = None
    for _ in range(max_steps):
        both = edges.unionByName(edges.select(F.col("to").alias("node"), F.col("node").alias("to")))
        least = both.groupBy("node").agg(F.least(F.min("to"), F.col("node")).alias("least"))
        # Links to larger neighbours run from them to this node, so they are those of ``edges``.
        edges = (edges.select(F.col("to").alias("node"), F.col("node").alias("larger")).join(least, "node")
                 .select(F.col("larger").alias("node"), F.col("least").alias("to")).distinct())
        edges = store(edges.coalesce(tasks), "links")
        least = edges.groupBy("node").agg(F.min("to").alias("least"))
        smaller = edges.join(least, "node").where("`to` > least").select(F.col("to").alias("node"), F.col("least").alias("to"))
        edges = store(smaller.unionByName(least.withColumnRenamed("least", "to")).distinct().coalesce(tasks), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)"))).first()
        if now == seen:
            break
        seen = now
    else:
        raise RuntimeError("links did not settle")
    roots = edges.select(F.col("to").alias("node")).unionByName(loops.select("node").join(edges, "node", "left_anti")).distinct()
    return edges.select("node", F.col("to").alias("component")).unionByName(roots.withColumn("component", F.col("node")))
