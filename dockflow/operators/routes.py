"""Shortest riding times between all stations over the links that people ride.

The times between all pairs of stations form a table of squares (tiles), each for
one block of start and one block of end stations. Joining the table with itself
on the blocks in between doubles the number of links a route may have, so a few
rounds find every shortest route, and no task holds more than one row and one
column of tiles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockflow.operators.graph import station_vertices, stored

TILES_SCHEMA = "rows long, cols long, times binary, shorter boolean"


def link_times(trips: DataFrame) -> DataFrame:
    """The exact median duration in seconds of each link (src, dst) between different stations.

    Only durations above 0 and below infinity count. Trips are first counted by link and duration.
    """
    usable = trips.filter((F.col("start_station_id") != F.col("end_station_id")) & (F.col("duration") > 0)
                          & (F.col("duration") < float("inf")))
    counted = (usable.groupBy(F.col("start_station_id").alias("src"), F.col("end_station_id").alias("dst"), "duration")
               .agg(F.count(F.lit(1)).alias("n")))
    return counted.groupBy("src", "dst").agg(F.percentile("duration", F.lit(0.5), F.col("n")).alias("direct_s"))


def _first_tile(links: pd.DataFrame, block: int) -> pd.DataFrame:
    times = np.full((block, block), np.inf)
    times[links["src"] % block, links["dst"] % block] = links["seconds"]
    return pd.DataFrame({"rows": [links["src"].iloc[0] // block], "cols": [links["dst"].iloc[0] // block],
                         "times": [times.tobytes()], "shorter": [True]})


def _shorter_tile(steps: pd.DataFrame, block: int) -> pd.DataFrame:
    """The best times of one tile over all stops in between; each row has the tiles to and from a block of stops."""
    best = before = np.full((block, block), np.inf)
    for middle, to, onward in zip(steps["middle"], steps["to"], steps["onward"]):
        to, onward = [np.frombuffer(tile).reshape(block, block) for tile in (to, onward)]
        if middle == steps["rows"].iloc[0]:
            before = onward
        for stop in np.flatnonzero(np.isfinite(to).any(axis=0)):
            best = np.minimum(best, to[:, stop, None] + onward[stop])
    # Adding up in another order may differ by rounding, which is no shorter route.
    shorter = bool((best < np.where(np.isfinite(before), before * (1 - 1e-12), before)).any())
    return pd.DataFrame({"rows": steps["rows"].iloc[:1], "cols": steps["cols"].iloc[:1], "times": [best.tobytes()],
                         "shorter": [shorter]})


def _tile_rows(batches: Iterator[pd.DataFrame], block: int) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for rows, cols, data in zip(batch["rows"], batch["cols"], batch["times"]):
            times = np.frombuffer(data).reshape(block, block)
            src, dst = np.nonzero(np.isfinite(times))
            yield pd.DataFrame({"from": src + rows * block, "to": dst + cols * block, "travel_s": times[src, dst]})


def link_travel_times(trips: DataFrame, block: int = 256) -> DataFrame:
    """The shortest time from each station to every other one it leads to, changing bikes on the way if that helps.

    ``direct_s`` is the median time of the direct link, NULL if nobody rode it; ``travel_s`` the least sum of such times
    over any number of links. ``block`` is the number of stations along the side of a tile, which takes 8 bytes per pair.
    """
    links = stored(link_times(trips))
    # One row per station: numbering them in one task stays small.
    numbers = stored(station_vertices(links).withColumn("number", F.row_number().over(Window.orderBy("id")).cast("long") - 1))
    src, dst = [numbers.select(F.col("id").alias(side), F.col("number").alias(f"{side}_number")) for side in ("src", "dst")]
    steps = (links.join(src, "src").join(dst, "dst")
             .select(F.col("src_number").alias("src"), F.col("dst_number").alias("dst"), F.col("direct_s").alias("seconds"))
             .unionByName(numbers.select(F.col("number").alias("src"), F.col("number").alias("dst"), F.lit(0.0).alias("seconds"))))
    tiles = stored(steps.groupBy(F.floor(F.col("src") / block), F.floor(F.col("dst") / block))
                   .applyInPandas(lambda links: _first_tile(links, block), TILES_SCHEMA))
    while tiles.agg(F.max("shorter")).first()[0]:
        to = tiles.select("rows", F.col("cols").alias("middle"), F.col("times").alias("to"))
        onward = tiles.select(F.col("rows").alias("middle"), "cols", F.col("times").alias("onward"))
        tiles = stored(to.join(onward, "middle").groupBy("rows", "cols")
                       .applyInPandas(lambda steps: _shorter_tile(steps, block), TILES_SCHEMA))
    times = (tiles.select("rows", "cols", "times")
             .mapInPandas(lambda batches: _tile_rows(batches, block), "from long, to long, travel_s double").filter("from <> to"))
    return (times.join(src, F.col("from") == F.col("src_number")).join(dst, F.col("to") == F.col("dst_number"))
            .join(links, ["src", "dst"], "left")
            .select(F.col("src").alias("start_station_id"), F.col("dst").alias("end_station_id"), "travel_s", "direct_s"))
