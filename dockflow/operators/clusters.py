"""Dense quarters of points of interest, and sites for new docking stations among them.

Distances run along the sphere. Points are put into cubes of a grid in space, so
those within reach of each other lie in neighbouring cubes and meet in an
equi-join, anywhere on Earth. POIs that share a point are counted there, and
compared once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockflow.functions.geo import great_circle, on_sphere
from dockflow.operators.graph import propagate_min, stored


def distinct_points(pois: DataFrame) -> DataFrame:
    """The points that hold POIs: id, at, n POIs and the smallest osm_id; POIs without coordinates are left out."""
    points = (pois.filter("longitude IS NOT NULL AND latitude IS NOT NULL").groupBy("longitude", "latitude")
              .agg(F.count(F.lit(1)).alias("n"), F.min("osm_id").alias("osm_id")))
    return stored(points.withColumns({"id": F.monotonically_increasing_id(),
                                      "at": on_sphere(F.col("longitude"), F.col("latitude"))}))


def pairs_within(points: DataFrame, others: DataFrame, radius: float) -> DataFrame:
    """Pairs (id, other, metres) of points and others at most ``radius`` metres apart; both sides have id and at."""
    cube = lambda axis: F.floor(F.col("at")[axis] / radius)
    around = lambda axis: F.explode(F.sequence(cube(axis) - 1, cube(axis) + 1))
    left = points.select("id", "at", *[cube(axis).alias(f"c{axis}") for axis in "xyz"])
    right = others.select(F.col("id").alias("other"), "at").withColumns({"cx": around("x")})
    right = right.withColumn("cy", around("y")).withColumn("cz", around("z")).withColumnRenamed("at", "other_at")
    metres = great_circle(F.col("at"), F.col("other_at"))
    return (left.join(right, ["cx", "cy", "cz"]).select("id", "other", metres.alias("metres"))
            .filter(F.col("metres") <= radius))


def poi_clusters(pois: DataFrame, radius: float = 50.0, least: int = 5) -> DataFrame:
    """The dense cluster of each POI, named by the smallest osm_id among the cluster's cores.

    A core has at least ``least`` POIs within ``radius``, itself included. Cores within reach of each other share a
    cluster, however long the chain. Another POI joins the cluster of its nearest core within reach (ties: the smallest
    osm_id), or none: NULL, as for POIs without coordinates.
    """
    points = distinct_points(pois)
    pairs = stored(pairs_within(points, points, radius))
    sizes = pairs.join(points.select(F.col("id").alias("other"), "n"), "other").groupBy("id").agg(F.sum("n").alias("near"))
    cores = stored(points.join(sizes.filter(F.col("near") >= least), "id").select("id", "osm_id"))
    core_ends = cores.select(F.col("id").alias("other"))
    chained = stored(pairs.join(cores.select("id"), "id", "left_semi").join(core_ends, "other", "left_semi")
                     .filter("id <> other").select(F.col("id").alias("src"), F.col("other").alias("dst")))
    labels = propagate_min(cores.select("id", F.col("id").alias("label")), chained)
    members = labels.join(cores, "id")
    names = members.groupBy("label").agg(F.min("osm_id").alias("cluster"))
    named = stored(members.join(names, "label").select(F.col("id").alias("other"), "osm_id", "cluster"))
    # To the micrometre, so that equal distances tie despite rounding; a core is its own nearest core.
    nearest = F.struct((F.col("id") != F.col("other")).alias("elsewhere"), F.round("metres", 6), "osm_id", "cluster")
    joined = pairs.join(named, "other").groupBy("id").agg(F.min(nearest).alias("core"))
    result = (points.join(joined, "id").select("longitude", "latitude", F.col("core.cluster").alias("cluster"),
                                               (~F.col("core.elsewhere")).alias("is_core")))
    return (pois.join(result, ["longitude", "latitude"], "left")
            .select("osm_id", "cluster", F.coalesce("is_core", F.lit(False)).alias("is_core")))


def new_station_sites(pois: DataFrame, dimension: DataFrame, radius: float = 200.0) -> DataFrame:
    """Sites for new stations in the order of how many POIs each newly brings within ``radius`` of a station.

    The rule is to take the POI with the most unserved POIs around it as the next site (ties: the smallest osm_id) until
    all are served. A site that comes first among all those that reach any of its unserved POIs keeps its gain whatever
    is chosen elsewhere. All such sites are chosen at once, and sorting by gain gives the order of the rule.
    """
    points = distinct_points(pois)
    stations = (dimension.filter("longitude IS NOT NULL AND latitude IS NOT NULL")
                .select(F.col("station_id").alias("id"), on_sphere(F.col("longitude"), F.col("latitude")).alias("at")))
    unserved = points.join(pairs_within(points, stations, radius).select("id"), "id", "left_anti")
    # site reaches poi, which stands for n POIs
    reach = stored(pairs_within(points.select("id", "at"), unserved.select("id", "at"), radius)
                   .join(points.select("id", F.struct("osm_id", "id").alias("site")), "id")
                   .join(points.select(F.col("id").alias("other"), "n"), "other").select("site", F.col("other").alias("poi"), "n"))
    chosen = reach.select("site", F.col("n").alias("n_pois")).limit(0)
    while not reach.isEmpty():
        gains = reach.groupBy("site").agg(F.sum("n").alias("gain"))
        first = reach.join(gains, "site").groupBy("poi").agg(F.min(F.struct((-F.col("gain")).alias("loss"), "site")).alias("first"))
        firsts = first.groupBy(F.col("first.site").alias("site")).agg(F.count(F.lit(1)).alias("leads"), F.min("first.loss").alias("loss"))
        wins = stored(firsts.join(reach.groupBy("site").agg(F.count(F.lit(1)).alias("reached")), "site")
                      .filter("leads = reached").select("site", (-F.col("loss")).alias("n_pois")))
        chosen = chosen.unionByName(wins)
        served = reach.join(wins, "site", "left_semi").select("poi").distinct()
        reach = stored(reach.join(served, "poi", "left_anti"))
    # One row per new station, so ranking them in one task stays small.
    order = Window.orderBy(F.desc("n_pois"), "osm_id")
    return (chosen.select("site.*", "n_pois").join(points.select("id", "longitude", "latitude"), "id")
            .select(F.row_number().over(order).cast("long").alias("site_rank"), "osm_id", "longitude", "latitude", "n_pois"))
