"""Near-duplicate embeddings by p-stable hashing.

Vectors are scaled to length 1, so a cosine bound is a bound on the Euclidean
distance. Each table projects them on a few random Gaussian directions and rounds
the results down to a grid; vectors in the same cell of all directions share a
bucket. Close vectors meet in at least one table with a probability that follows
from the distance, and the number of tables is chosen so that it reaches the
wanted recall at the bound itself. The cosine of all vectors that met is then
computed in double precision.

Vectors that are null, zero, or hold null, infinite or NaN components link with
nothing, nor do rows without an id, nor vectors of different length. Equal vectors
are compared once and counted as often as they occur. An empty table gives an
empty result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockflow.llm.buckets import blocks, candidate_pairs, compare_blocks, link_summary, summarise
from dockflow.llm.storage import merged, stored

#: Width of the grid's cells; at this width close and far vectors are told apart about best.
CELL = 2.0
#: Unrelated vectors that a bucket holds on average once there are many vectors.
CROWD = 4096
BLOCK_ROWS = 2048


def meeting_chance(distance: float, cell: float = CELL) -> float:
    """Probability that two vectors at this distance fall into the same cell of one projection."""
    ratio = cell / distance
    below = 0.5 * math.erfc(ratio / math.sqrt(2))
    return 1 - 2 * below - 2 / (math.sqrt(2 * math.pi) * ratio) * (1 - math.exp(-ratio * ratio / 2))


def hash_layout(vectors: int, cosine: float, recall: float) -> tuple[int, int]:
    """Directions in each table, and tables, for so many vectors.

    More vectors take more directions, which keeps buckets from growing, and more tables make up for them.
    """
    near, far = meeting_chance(math.sqrt(2 - 2 * cosine)), meeting_chance(math.sqrt(2))
    directions = max(6, math.ceil(math.log(max(vectors, 1) / CROWD) / -math.log(far)))
    return directions, math.ceil(math.log(1 - recall) / math.log(1 - near ** directions))


def unit_vectors(raw: pd.Series) -> np.ndarray:
    """Stack equally long vectors and scale them to length 1; safe for very large and very small components."""
    rows = np.stack([np.frombuffer(row, "<f8") for row in raw])
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def _hash(batches: Iterator[pd.DataFrame], directions: int, tables: int, seed: int) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for width, rows in batch.groupby(batch["vector"].str.len(), sort=False):
            rng = np.random.default_rng([seed, width])
            lines = rng.standard_normal((width // 8, tables * directions))
            shifts, mixer = rng.random(tables * directions) * CELL, rng.integers(1, 1 << 62, directions) | 1
            cells = np.floor((unit_vectors(rows["vector"]) @ lines + shifts) / CELL).astype("int64")
            codes = (cells.reshape(len(rows), tables, directions) * mixer).sum(axis=2) >> 24
            yield rows.assign(codes=list((codes + width).astype("int32")))


def _compare(block: pd.DataFrame, cosine: float) -> pd.DataFrame | None:
    widths = block["vector"].str.len()
    if widths.nunique() > 1:
        parts = [_compare(rows.reset_index(drop=True), cosine) for _, rows in block.groupby(widths)]
        parts = [part for part in parts if part is not None]
        return pd.concat(parts) if parts else None
    units = unit_vectors(block["vector"])
    first, second = np.nonzero((units @ units.T >= cosine) & candidate_pairs(block))
    codes = np.stack(block["codes"])
    table = block["table"].iat[0]
    met = codes[first] == codes[second]
    here = met[:, table] & ~met[:, :table].any(axis=1)  # a pair counts in the first table in which it meets
    return summarise(block, first[here], second[here])


def embedding_links(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", cosine: float = 0.9,
                    recall: float = 0.9999, seed: int = 17) -> DataFrame:
    """One row per vector: vec_id, n_links, component_id (least id reachable by links) and kept."""
    values = F.col(vector_col).cast("array<double>")
    usable = (F.size(values) > 0) & F.col(id_col).isNotNull() & F.exists(values, lambda x: x != 0) & ~F.exists(
        values, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(vector=[None if v is None else np.asarray(v, "<f8").tobytes() for v in batch["vector"]])

    packed = stored(vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.when(usable, values).alias("vector"))
                    .mapInPandas(pack, "vec_id long, vector binary").withColumnRenamed("vec_id", "id"), "packed-vectors")
    distinct = (packed.filter("vector IS NOT NULL").groupBy("vector")
                .agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("weight")))
    distinct = stored(distinct, "distinct-vectors")
    directions, tables = hash_layout(distinct.count(), cosine, recall)
    hashed = stored(distinct.mapInPandas(lambda b: _hash(b, directions, tables, seed),
                                         "vector binary, id long, weight long, codes array<int>"), "hashed-vectors")
    members = hashed.select("id", F.posexplode("codes").alias("table", "code"))
    members = members.select("id", "table", F.xxhash64("table", "code").alias("bucket"))
    dealt = blocks(members, BLOCK_ROWS).join(merged(hashed), "id")
    found = stored(compare_blocks(dealt, lambda block: _compare(block, cosine)), "vector-links")
    groups = distinct.join(merged(link_summary(found)), "id", "left").select(
        F.col("vector").alias("of"), (F.col("weight") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        F.coalesce("group", "id").alias("component_id"))
    return packed.join(merged(groups), F.col("vector") == F.col("of"), "left").select(
        F.col("id").alias("vec_id"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"),
        F.coalesce(F.col("id") == F.coalesce("component_id", "id"), F.lit(True)).alias("kept"))
