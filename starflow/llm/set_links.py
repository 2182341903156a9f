"""Links between similar bags that share buckets, without comparing all pairs of a bucket.

A bucket may hold thousands of near copies of one text. Each member is compared with the
bucket's hub only, the text that shares buckets with the most others, and is then described
by how it differs from that hub. Two members that the hub did not join can be similar only
if they share a good part of these differences, so only those that share one of their rarer
differences are compared. No link is lost: every bound below follows from the sizes alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starflow.llm.common import materialized
from starflow.llm.graph import connected_components
from starflow.session import broadcast_if_bounded

# Guards the bounds against rounding.
SLACK = 1e-9
# Up to so many members of one hub are compared with each other directly, which is cheaper than
# listing their differences.
FEW = 8


def shared_buckets(buckets: DataFrame) -> DataFrame:
    """The rows of ``buckets`` (bucket, node) whose bucket has several nodes, with their number ``n``."""
    sizes = materialized(buckets.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1"))
    return materialized(buckets.join(broadcast_if_bounded(sizes), "bucket"))


def differences(pairs: DataFrame, bags: DataFrame) -> DataFrame:
    """``pairs`` (a, b) with the sizes of both bags and the units that only one of them has, ``apart``."""
    b = bags.select(F.col("node").alias("b"), F.col("units").alias("ub"))
    a = bags.select(F.col("node").alias("a"), F.col("units").alias("ua"))
    apart = F.concat(F.array_except("ua", "ub"), F.array_except("ub", "ua"))
    return pairs.join(b, "b").join(a, "a").select(
        "a", "b", F.size("ua").alias("size_a"), F.size("ub").alias("size_b"), apart.alias("apart")
    )


def similar_links(members: DataFrame, bags: DataFrame, similarity: float) -> DataFrame:
    """Links (a, b) whose components are those of all similar pairs that share a bucket.

    ``members`` comes from ``shared_buckets``; ``bags`` (node, units) holds each member's distinct
    units. Two bags are similar if what they share is at least ``similarity`` of their union.
    """
    # Bags of m and n units are similar when at most allowed * (m + n) units are in one of them only.
    allowed = (1 - similarity + SLACK) / (1 + similarity - SLACK)
    central = members.groupBy("node").agg(F.sum("n").alias("met"))
    hubs = members.join(central, "node").groupBy("bucket").agg(F.max(F.struct("met", "node")).alias("hub"))
    met_in = materialized(members.join(hubs, "bucket").select(F.col("node").alias("a"), "hub").distinct())
    near = F.size("apart") <= allowed * (F.col("size_a") + F.col("size_b"))
    # A hub that is similar to a greater one gives way to it, so that a large group has few hubs. Members
    # of a bucket still have one in common, which is all that matters below.
    own = met_in.join(met_in.select(F.col("hub.node").alias("a")).distinct(), "a", "left_semi")
    greater = own.groupBy("a").agg(F.max("hub")["node"].alias("b")).where("a != b")
    given_way = differences(greater, bags).where(near).select(F.col("a").alias("lesser"), F.col("b").alias("greater"))
    meetings = met_in.join(given_way, F.col("hub.node") == F.col("lesser"), "left").select(
        "a", F.coalesce("greater", "hub.node").alias("b")
    ).where("a != b").distinct()
    met = materialized(differences(meetings, bags).withColumn("near", near))
    links = met.where("near").select("a", "b")
    pairs = materialized(_open_pairs(met, connected_components(links), allowed))
    # Few bags are left to compare, so only these are sent.
    compared = materialized(pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct())
    bags = bags.join(broadcast_if_bounded(compared), "node", "left_semi")
    return materialized(links.union(differences(pairs, bags).where(near).select("a", "b")))


def _open_pairs(met: DataFrame, joined: DataFrame, allowed: float) -> DataFrame:
    """Pairs of one hub's members that are in different classes and may still be similar."""
    def with_class(members: DataFrame) -> DataFrame:
        return members.join(joined, F.col("a") == F.col("node"), "left").withColumn("class", F.coalesce("component", "a"))

    # Lists of differences are long, so they are sent only for the hubs whose members need them.
    placed = with_class(met.select("a", "b", "size_a", F.size("apart").alias("d")))
    hubs = materialized(
        placed.groupBy("b").agg(F.count("*").alias("n"), F.min("class").alias("low"), F.max("class").alias("high"))
        .where("low != high").select("b", (F.col("n") <= FEW).alias("few"))
    )
    hubs = broadcast_if_bounded(hubs)
    few = placed.join(hubs, "b").where("few").select("a", "b", "class", "size_a", "d")
    x, y = few.alias("x"), few.alias("y")
    # Two sets are at least as far from each other as their distances from the hub differ.
    reach = F.abs(F.col("x.d") - F.col("y.d")) <= allowed * (F.col("x.size_a") + F.col("y.size_a"))
    direct = x.join(y, _same("b") & ~_same("class") & (F.col("x.a") < F.col("y.a")) & reach)
    listed = _pairs_by_differences(with_class(met.join(hubs, "b").where("not few")), allowed)
    return direct.select(F.col("x.a").alias("a"), F.col("y.a").alias("b")).union(listed).distinct()


def _pairs_by_differences(placed: DataFrame, allowed: float) -> DataFrame:
    """Pairs of members of one hub that share so rare a difference from it that they may be similar."""
    # Two members share at least half the sum of their ``excess`` in differences if they are similar.
    excess = F.size("apart") - allowed * F.col("size_a")
    # One of two members in different classes is far from the hub. The other then shares over half of its
    # own differences with it, so the first unit they share is in its rarer half.
    half = (F.size("apart") - allowed * (F.col("size_a") - F.col("size_b"))) / 2
    # The far one shares at least this many, even with a member that hardly differs from the hub.
    least = (excess - allowed * F.col("size_a") * (1 + allowed) / (1 - allowed)) / 2
    units = placed.select(
        "a", "b", "class", "near", excess.alias("excess"), half.alias("half"), least.alias("least"), F.explode("apart").alias("unit")
    )
    common = units.groupBy("b", "unit").agg(F.count("*").alias("n")).where("n > 1")
    # In one order for all members of a hub, from rare to frequent: how many units follow, this one included.
    order = Window.partitionBy("a", "b").orderBy(F.desc("n"), F.desc("unit"))
    ranked = units.join(common, ["b", "unit"]).withColumn("after", F.row_number().over(order))
    rare = F.col("after") > F.col("half") - SLACK
    far = ~F.col("near") & (F.col("after") >= F.col("least") - SLACK)
    ranked = materialized(ranked.where(rare | far).select("a", "b", "unit", "class", "near", "excess", "after", rare.alias("rare")))
    x, y = ranked.where("rare").alias("x"), ranked.where("not near").alias("y")
    needed = (F.col("x.excess") + F.col("y.excess")) / 2
    enough = F.least("x.after", "y.after") >= needed - SLACK
    # Pairs of two far members are taken once.
    once = F.col("x.near") | (F.col("x.a") < F.col("y.a"))
    pairs = x.join(y, _same("b") & _same("unit") & ~_same("class") & once & enough)
    return pairs.select(F.col("x.a").alias("a"), F.col("y.a").alias("b"))


def _same(column: str) -> Column:
    return F.col(f"x.{column}") == F.col(f"y.{column}")
