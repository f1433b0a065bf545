"""Reach of referrers in the network that referrals form.

Everyone is referred by one user at most, so the network consists of trees, apart from circles that
broken data may hold. Totals below each user are found by doubling: from the users up to d links
below, and the totals of those exactly d links below, follow the users up to 2d links below. A
chain of a million referrals takes 20 steps, each a join and an aggregation of one row per
user, and a user with very many referrals is aggregated before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.session import cut_lineage


def referral_links(users: DataFrame) -> DataFrame:
    """user_id and referrer of the valid referrals in ``users`` (user_id, referrer_user_id).

    A link needs a referrer who is a user, too, and someone else. If a user is listed with several
    referrers, the smallest counts.
    """
    known = users.select(F.col("user_id").alias("referrer")).distinct()
    links = users.where(F.col("referrer_user_id") != F.col("user_id")).select("user_id", F.col("referrer_user_id").alias("referrer"))
    return links.join(known, "referrer", "left_semi").groupBy("user_id").agg(F.min("referrer").alias("referrer"))


def _totals_below(people: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """``people`` (user_id, referrer, active) with ``size`` and ``active`` summed over each user and
    all below, and ``depth``, the links down to the farthest. If users stand on circles or below one,
    the totals mean nothing, and those on the circles are returned as second table."""
    state = cut_lineage(people.select("user_id", F.col("referrer").alias("up"), F.lit(1).cast("long").alias("size"), "active",
                                      F.lit(0).cast("long").alias("depth")))
    distance, before = 1, None
    while True:
        # ``up`` stands ``distance`` links above. Users with someone that far below them become fewer in
        # each step, since below them stand users with less below; only circles stay as they are.
        below = cut_lineage(state.where("up is not null").groupBy("up").agg(
            F.sum("size").alias("more"), F.sum("active").alias("more_active"), (F.max("depth") + distance).alias("deeper")))
        found = below.count()
        if not found:
            return state, None
        if found == before:
            return state, below.select(F.col("up").alias("user_id"))
        before = found
        higher = state.where("up is not null").select(F.col("user_id").alias("up"), F.col("up").alias("higher"))
        state = cut_lineage(state.join(higher, "up", "left").join(below.withColumnRenamed("up", "user_id"), "user_id", "left").select(
            "user_id", F.col("higher").alias("up"), (F.col("size") + F.coalesce("more", F.lit(0))).alias("size"),
            (F.col("active") + F.coalesce("more_active", F.lit(0))).alias("active"), F.greatest("depth", "deeper").alias("depth")))
        distance *= 2


def _around_circles(circle: DataFrame) -> DataFrame:
    """Totals of users on circles: everyone on or below the circle counts for each of them.

    ``circle`` has user_id, referrer (on the circle, too) and the totals of each user's own tree.
    Users get a position, the links up to the circle's smallest id, again by doubling.
    """
    steps = cut_lineage(circle.select("user_id", F.col("referrer").alias("up"), F.struct(F.col("user_id").alias("first"), F.lit(0).cast("long").alias("at")).alias("place")))
    distance = 1
    for _ in range(steps.count().bit_length()):
        higher = steps.select(F.col("user_id").alias("up"), F.col("up").alias("higher"),
                              F.struct(F.col("place.first").alias("first"), (F.col("place.at") + distance).alias("at")).alias("farther"))
        steps = cut_lineage(steps.join(higher, "up").select("user_id", F.col("higher").alias("up"), F.least("place", "farther").alias("place")))
        distance *= 2
    placed = circle.join(steps.select("user_id", "place.first", "place.at"), "user_id")
    whole = Window.partitionBy("first")
    after, ahead = whole.orderBy("at").rowsBetween(0, Window.unboundedFollowing), whole.orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    reach = F.col("at") + F.col("depth")
    return placed.select(
        "user_id", F.sum("size").over(whole).alias("size"), F.sum("active").over(whole).alias("active"),
        (F.greatest(F.max(reach).over(after), F.max(reach).over(ahead) + F.count("*").over(whole)) - F.col("at")).alias("depth"))


def referral_reach(users: DataFrame, activated: DataFrame) -> DataFrame:
    """One row per user who referred someone: direct, reached, generations and activated.

    ``users`` has user_id and referrer_user_id, ``activated`` the user_id of users who count as
    activated. reached are all users found by following links any number of times, generations the
    links to the farthest of them. Users on a circle reach everyone around it, but not themselves.
    """
    links = cut_lineage(referral_links(users))
    direct = links.groupBy(F.col("referrer").alias("user_id")).agg(F.count("*").alias("direct"))
    own = activated.select("user_id").distinct().withColumn("own", F.lit(1).cast("long"))
    people = (links.join(direct.select("user_id"), "user_id", "full").join(own, "user_id", "left")
              .select("user_id", "referrer", F.coalesce("own", F.lit(0)).alias("active")))
    totals, on_circle = _totals_below(people)
    if on_circle is not None:  # cut the circles open, then add up what hangs on each
        cut = people.join(on_circle.withColumn("cut", F.lit(True)), "user_id", "left")
        totals, _ = _totals_below(cut.withColumn("referrer", F.when(F.col("cut").isNull(), F.col("referrer"))))
        around = _around_circles(totals.drop("up").join(on_circle, "user_id", "left_semi").join(links, "user_id"))
        totals = totals.select("user_id", "size", "active", "depth").join(on_circle, "user_id", "left_anti").unionByName(around)
    return direct.join(totals, "user_id").join(own, "user_id", "left").select(
        "user_id", "direct", (F.col("size") - 1).alias("reached"), F.col("depth").cast("int").alias("generations"),
        (F.col("active") - F.coalesce("own", F.lit(0))).alias("activated"))
