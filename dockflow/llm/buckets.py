"""Compare the members of hash buckets in blocks of bounded size.

Items that share a bucket are candidates for a link. A bucket may hold any number
of them, so it is split into parts, and each pair of parts is one block, compared
in one task. A block reports counts and group labels, never pairs, so a group of
many similar items gives no more rows than it has members.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockflow.llm.components import connected_groups
from dockflow.llm.storage import merged

BLOCK = ["bucket", "low", "high"]
LINKS = "id long, links long, root long"


def blocks(members: DataFrame, rows: int) -> DataFrame:
    """Deal the members (bucket, id, ...) of buckets with company to blocks of about ``rows`` rows a side.

    Adds low and high, the parts a block compares, and side, which of them the row is in.
    """
    sizes = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).filter("size > 1")
    parts = F.ceil(F.col("size") / rows).cast("int")
    dealt = (members.join(merged(sizes), "bucket")
             .withColumn("part", F.pmod(F.xxhash64("id"), parts).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1))))
    return dealt.select(*members.columns, F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"),
                        (F.col("part") > F.col("other")).cast("int").alias("side"))


def runs(batches: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """Split sorted batches into one frame for each run of equal keys."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        if not len(batch):
            continue
        values = [batch[key].to_numpy() for key in keys]
        new = np.zeros(len(batch), bool)
        new[0] = not held or any(held[-1][key].iat[-1] != value[0] for key, value in zip(keys, values))
        for value in values:
            new[1:] |= value[1:] != value[:-1]
        edges = [*np.flatnonzero(new), len(batch)]
        if held and edges[0] > 0:
            held.append(batch.iloc[:edges[0]])
        for start, end in zip(edges, edges[1:]):
            if held:
                yield pd.concat(held, ignore_index=True) if len(held) > 1 else held[0]
            held = [batch.iloc[start:end]]
    if held:
        yield pd.concat(held, ignore_index=True) if len(held) > 1 else held[0]


def candidate_pairs(block: pd.DataFrame) -> np.ndarray:
    """Matrix of the pairs that the block compares, each once."""
    side = block["side"].to_numpy()
    if block["low"].iat[0] == block["high"].iat[0]:
        return np.triu(np.ones((len(block), len(block)), bool), 1)
    return (side[:, None] == 0) & (side[None, :] == 1)


def summarise(block: pd.DataFrame, first: np.ndarray, second: np.ndarray) -> pd.DataFrame | None:
    """For each linked row of a block: how many items it links to, and the least id it is connected with."""
    if not len(first):
        return None
    ids, weights = block["id"].to_numpy(), block["weight"].to_numpy()
    links = (np.bincount(first, weights[second], len(ids)) + np.bincount(second, weights[first], len(ids))).astype("int64")
    root = ids.copy()
    while True:
        least = np.minimum(root[first], root[second])
        if (root[first] == least).all() and (root[second] == least).all():
            break
        np.minimum.at(root, first, least)
        np.minimum.at(root, second, least)
    linked = links > 0
    return pd.DataFrame({"id": ids[linked], "links": links[linked], "root": root[linked]})


def compare_blocks(dealt: DataFrame, compare: Callable[[pd.DataFrame], pd.DataFrame | None]) -> DataFrame:
    """Apply ``compare`` to every block and return (id, links, root) rows."""
    def work(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found, size = [], 0
        for block in runs(batches, BLOCK):
            if len(block) > 1 and (links := compare(block)) is not None:
                found.append(links)
                size += len(links)
            if size >= 10_000:
                yield pd.concat(found)
                found, size = [], 0
        if found:
            yield pd.concat(found)

    return dealt.repartition(*BLOCK).sortWithinPartitions(*BLOCK).mapInPandas(work, LINKS)


def link_summary(found: DataFrame) -> DataFrame:
    """One row per linked item: id, its links in all blocks, and the least id of its group."""
    groups = connected_groups(found, "id", "root")
    return (found.groupBy("id").agg(F.sum("links").alias("links")).join(merged(groups), "id", "left")
            .select("id", "links", F.coalesce("group", "id").alias("group")))
