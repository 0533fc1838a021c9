"""Communities of stations that exchange many trips among themselves."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockflow.operators.graph import edges_without_loops, station_vertices, stored

# A move or a pass must raise modularity by more than rounding could.
LEAST_GAIN = 1e-9


def modularity(links: DataFrame, members: DataFrame) -> float:
    """How much more of the trips stay within communities than chance would have it.

    ``links`` (src, dst, weight) hold each trip in both directions, ``members`` each id with its community.
    """
    ends = (links.join(members.select(F.col("id").alias("src"), F.col("community").alias("a")), "src")
            .join(members.select(F.col("id").alias("dst"), F.col("community").alias("b")), "dst")
            .groupBy("a").agg(F.sum("weight").alias("ends"), F.sum(F.when(F.col("a") == F.col("b"), F.col("weight"))).alias("inside")))
    total = F.sum("ends")
    value = ends.agg(F.try_divide(F.sum("inside"), total) - F.try_divide(F.sum(F.col("ends") * F.col("ends").cast("double")), total * total.cast("double")))
    return value.first()[0] or 0.0


def _settled(links: DataFrame, members: DataFrame, max_rounds: int) -> DataFrame:
    """Move ids between communities while that raises modularity.

    ``members`` has id, community and ends (its trip ends). In each round about half of the ids that gain by moving do,
    chosen by a hash: if all moved at once, neighbours would keep swapping places.
    """
    both = members.agg(F.sum("ends")).first()[0]
    for turn in range(max_rounds):
        totals = members.groupBy("community").agg(F.sum("ends").alias("total"))
        own = members.select(F.col("id").alias("src"), "community", F.lit(0).cast("long").alias("weight"))
        near = (links.join(members.select(F.col("id").alias("dst"), "community"), "dst").select("src", "community", "weight")
                .unionByName(own).groupBy("src", "community").agg(F.sum("weight").alias("weight")))
        stays = F.col("community") == F.col("current")
        others = F.col("total") - F.when(stays, F.col("ends")).otherwise(0)
        choices = (near.join(totals, "community")
                   .join(members.select(F.col("id").alias("src"), F.col("community").alias("current"), "ends"), "src")
                   .withColumn("gain", F.col("weight") - F.col("ends") * others / F.lit(float(both))))
        best = (choices.groupBy(F.col("src").alias("id"), "current", "ends")
                .agg(F.max(F.struct("gain", (-F.col("community")).alias("community"))).alias("best"),
                     F.max(F.when(stays, F.col("gain"))).alias("gain"))
                .withColumn("gains", F.col("best.gain") > F.col("gain") + LEAST_GAIN * both))
        moves = F.col("gains") & (F.pmod(F.xxhash64("id", F.lit(turn)), F.lit(2)) == 0)
        found = stored(best.select("id", F.when(moves, -F.col("best.community")).otherwise(F.col("current")).alias("community"),
                                   "ends", "gains"))
        members = found.drop("gains")
        if not found.agg(F.max("gains")).first()[0]:
            break
    return members


def _merged_links(links: DataFrame, members: DataFrame) -> DataFrame:
    """The links between communities."""
    return stored(links.join(members.select(F.col("id").alias("src"), F.col("community").alias("a")), "src")
                  .join(members.select(F.col("id").alias("dst"), F.col("community").alias("b")), "dst").filter("a <> b")
                  .groupBy(F.col("a").alias("src"), F.col("b").alias("dst")).agg(F.sum("weight").alias("weight")))


def station_communities(edges: DataFrame, max_rounds: int = 60) -> DataFrame:
    """Divide the stations so that modularity is high; a community is named by its smallest id.

    Stations move to the neighbouring community that gains most, then whole communities do, until none merge any more.
    Such passes are repeated from the division found while modularity rises. Round trips don't count, and a station
    without other trips stays alone. All tables hold links between stations, not trips.
    """
    one_way = edges_without_loops(edges)
    links = stored(one_way.select("src", "dst", "weight").unionByName(one_way.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "weight"))
                   .groupBy("src", "dst").agg(F.sum("weight").alias("weight")))
    members = stored(links.groupBy(F.col("src").alias("id")).agg(F.sum("weight").alias("ends"))
                     .select("id", F.col("id").alias("community"), "ends"))
    best, best_value = members, float("-inf")
    while not members.isEmpty():
        members = _settled(links, members, max_rounds)
        between = links
        level = members
        while True:
            between = _merged_links(between, level)
            groups = level.groupBy(F.col("community").alias("id")).agg(F.sum("ends").alias("ends"))
            level = _settled(between, stored(groups.select("id", F.col("id").alias("community"), "ends")), max_rounds)
            if level.filter("id <> community").isEmpty():
                break
            members = stored(members.join(level.select(F.col("id").alias("community"), F.col("community").alias("merged")), "community")
                             .select("id", F.col("merged").alias("community"), "ends"))
        value = modularity(links, members)
        if value <= best_value + LEAST_GAIN:
            break
        best, best_value = members, value
    names = best.groupBy("community").agg(F.min("id").alias("name"))
    named = best.join(names, "community").select("id", F.col("name").alias("community"))
    return station_vertices(edges).join(named, "id", "left").select("id", F.coalesce("community", "id").alias("community"))
