"""The trie of conversation prefixes, and what sharing them saves.

Conversations that begin with the same turns share work when their prefixes are kept,
for instance as a language model's cache. Every distinct sequence of first turns is a
node of the trie. For each node this module counts the conversations that start with
it, its children, the leaves below it, and the characters that needn't be read again.

Spark sorts the conversations by their turns into ranges, and numpy finds the nodes of
one block of a range at a time: a padded matrix of turn ids is sorted, the columns that
change from row to row are marked, and a turn starts a new node if it or any turn
before it changed. Sums between the starts then give every depth at once. A node at a
block's edge may go on in the next block. These few are brought together in the end.

A turn is its role and text, null counting as empty, and is compared by a 128-bit
digest. Turns are ordered by turn number, null first, and equal numbers by digest, so
repeated rows are turns of their own. Rows with a null conversation id are ignored. A
conversation travels as 24 bytes per turn. An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockflow.llm.storage import stored

#: Cells of one padded matrix.
CELLS = 1 << 19
#: Bytes of a turn: its digest and, as a big-endian integer, the characters of its text.
TURN_BYTES = 24
PARTS = ("depth long, conv_id long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_chars long, "
         "ended array<long>, node binary, parent_node binary, block long, is_first boolean, is_last_turn boolean, chars long")


@dataclass
class ConversationTrie:
    """``nodes`` has one row per node; ``ends`` lists the conversations that end at a node.

    A node is named by its depth and its smallest member. ``ends`` has rows (conv_id, depth, part, ended): the ids in
    ``ended`` are in ascending order, and go on in the row with the next higher part.
    """

    nodes: DataFrame
    ends: DataFrame


def turn_code(role: Column, text: Column) -> Column:
    """A turn as hexadecimal text: the digest of role and text, and the length of the text."""
    role, text = F.coalesce(role, F.lit("")), F.coalesce(text, F.lit(""))
    return F.concat(F.md5(F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text)),
                    F.lpad(F.hex(F.char_length(text)), 16, "0"))


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation: conv_id and path, its turns' codes in order."""
    coded = turns.select("conv_id", "turn", turn_code(F.col("role"), F.col("text")).alias("code"))
    if conversations is not None:
        empty = conversations.select("conv_id", F.lit(None).cast(coded.schema["turn"].dataType).alias("turn"),
                                     F.lit("").alias("code"))
        coded = coded.unionByName(empty)
    codes = F.transform(F.sort_array(F.collect_list(F.struct("turn", "code"))), lambda t: t["code"])
    return (coded.filter("conv_id IS NOT NULL").groupBy(F.col("conv_id").cast("long").alias("conv_id"))
            .agg(F.unhex(F.array_join(codes, "")).alias("path")))


def _blocks(batches: Iterator[pd.DataFrame], cells: int) -> Iterator[tuple[list[bytes], np.ndarray]]:
    """Cut sorted rows into blocks whose padded matrices stay small."""
    paths, convs, longest = [], [], 0
    for batch in batches:
        for conv, path in zip(batch["conv_id"], batch["path"]):
            length = len(path) // TURN_BYTES + 1
            if paths and (len(paths) + 1) * max(longest, length) > cells:
                yield paths, np.array(convs)
                paths, convs, longest = [], [], 0
            paths.append(bytes(path))
            convs.append(conv)
            longest = max(longest, length)
    if paths:
        yield paths, np.array(convs)


def _prefix_names(path: bytes) -> list[bytes]:
    """A digest of each prefix of a path, the empty one first."""
    running, names = hashlib.sha256(), []
    for at in range(0, len(path) + 1, TURN_BYTES):
        names.append(running.digest()[:16])
        running.update(path[at:at + TURN_BYTES])
    return names


def block_nodes(paths: list[bytes], convs: np.ndarray, block: int = 0) -> pd.DataFrame:
    """The nodes of some conversations, in the columns of ``PARTS``.

    Nodes on the path of the first or the last row have a name (``node``), as they may go on in other blocks.
    """
    lengths = np.array([len(path) // TURN_BYTES for path in paths])
    rows, depths = len(paths), int(lengths.max()) + 1
    turns = np.zeros((rows, depths, 3), "uint64")  # column 0 is the root, and unused places stay 0
    cells = np.arange(1, depths) <= lengths[:, None]
    turns[:, 1:][cells] = np.frombuffer(b"".join(paths), ">u8").reshape(-1, 3)
    # Longer conversations come before those they continue, so that a node without children starts with its own end.
    keys = ~turns[:, :, :2].reshape(rows, -1)
    order = np.lexsort((convs, *keys.T[::-1]))
    turns, lengths, convs = turns[order], lengths[order], convs[order]

    changed = np.ones((rows, depths), bool)
    changed[1:] = (turns[1:, :, :2] != turns[:-1, :, :2]).any(axis=2)
    changed[0, 0], changed[1:, 0] = True, False
    starts = np.logical_or.accumulate(changed, axis=1)
    real = np.arange(depths) <= lengths[:, None]
    begins, chars = starts & real, turns[:, :, 2].astype("int64")

    # One long vector, depth after depth: each depth starts anew in row 0, so no run spans two depths.
    edges = np.flatnonzero(starts.T)
    run = (np.cumsum(starts.T) - 1).reshape(depths, rows)
    depth, first = np.divmod(edges, rows)
    size = np.diff(edges, append=depths * rows)

    def total(values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(np.ascontiguousarray(values.T).ravel(), edges, dtype="int64")

    def onward(values: np.ndarray) -> np.ndarray:
        """Sum over a row's turns from each depth on."""
        return np.cumsum(values[:, ::-1], axis=1)[:, ::-1]

    least = np.minimum.reduceat(np.tile(convs, depths), edges)
    parent = run[np.maximum(depth - 1, 0), first]
    leaf = begins[np.arange(rows), lengths]
    ending = total(np.arange(depths) == lengths[:, None])
    names = np.full(len(edges), None, object)
    for row in {0, rows - 1}:
        names[run[:lengths[row] + 1, row]] = _prefix_names(paths[order[row]])
    top = depth == 0
    nodes = pd.DataFrame({
        "depth": depth, "conv_id": least, "parent_conv_id": pd.array(np.where(top, None, least[parent]), "Int64"),
        "n_convs": size, "n_children": total(np.pad(begins[:, 1:], ((0, 0), (0, 1)))),
        "n_leaves": total(np.broadcast_to(leaf[:, None], begins.shape)),
        "saved_chars": total(onward(chars)) - total(onward(chars * begins)),
        "ended": [convs[end - count:end] if count else None for end, count in zip(first + size, ending)],
        "node": names, "parent_node": np.where(top, None, names[parent]), "block": block,
        "is_first": first == 0, "is_last_turn": lengths[first] == depth, "chars": chars[first, depth],
    })
    return nodes[begins.T.ravel()[edges]]


def _partition_nodes(batches: Iterator[pd.DataFrame], cells: int) -> Iterator[pd.DataFrame]:
    columns = [field.split()[0] for field in PARTS.split(", ")]
    base = TaskContext.get().partitionId() << 32
    for number, (paths, convs) in enumerate(_blocks(batches, cells)):
        yield block_nodes(paths, convs, base + number)[columns]


def _joined_edges(parts: DataFrame) -> DataFrame:
    """One row per node at the edge of a block, with its sums over all blocks.

    A block counts the nodes of its first row as new. Where one has begun in an earlier block, it is taken off again
    from the counts of the nodes above it. The windows see one path of a block, or a node's parts in different blocks.
    """
    parts = parts.withColumn("again", F.col("is_first") & (F.col("block") > F.min("block").over(Window.partitionBy("node"))))
    path = Window.partitionBy("block", "is_first").orderBy(F.desc("depth"))
    below = path.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    repeated = F.col("again").cast("long")
    fixed = parts.select(
        "node", "parent_node", "depth", "conv_id", "n_convs",
        (F.col("n_children") - F.when(F.col("is_first"), F.coalesce(F.lag(repeated).over(path), F.lit(0))).otherwise(0)).alias("n_children"),
        (F.col("n_leaves") - F.sum(repeated * F.col("is_last_turn").cast("long")).over(below)).alias("n_leaves"),
        (F.col("saved_chars") + F.sum(repeated * F.col("chars")).over(below)).alias("saved_chars"))
    return fixed.groupBy("node", "parent_node", "depth").agg(
        F.min("conv_id").alias("conv_id"), *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_chars")])


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None, cells: int = CELLS) -> ConversationTrie:
    """The trie of the conversations in ``turns`` (conv_id, turn, role, text).

    ``conversations`` (conv_id) may name more, which have no turns. Columns of the nodes: conv_id (the smallest
    member), depth, parent_conv_id (the parent's smallest member), n_convs, n_children, n_leaves and saved_chars, which
    are the characters of each node's last turn for every member but one, summed over the node and all below it.
    ``cells`` bounds the padded matrix of a block.
    """
    paths = stored(conversation_paths(turns, conversations), "conversation-paths")
    order = [F.desc("path"), F.asc("conv_id")]
    ranges = paths.repartitionByRange(*order).sortWithinPartitions(*order)
    parts = stored(ranges.mapInPandas(lambda batches: _partition_nodes(batches, cells), PARTS), "trie-parts")
    edges = stored(_joined_edges(parts.filter("node IS NOT NULL")), "trie-edges")
    names = edges.select(F.col("node").alias("named"), F.col("conv_id").alias("named_conv_id"))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_chars"]
    inner = parts.filter("node IS NULL")
    under_edges = inner.filter("parent_node IS NOT NULL").unionByName(edges.filter("depth > 0"), allowMissingColumns=True)
    nodes = (inner.filter("parent_node IS NULL").select(columns)
             .unionByName(edges.filter("depth = 0").withColumn("parent_conv_id", F.lit(None).cast("long")).select(columns))
             .unionByName(under_edges.drop("parent_conv_id").join(names, F.col("parent_node") == F.col("named"))
                          .withColumnRenamed("named_conv_id", "parent_conv_id").select(columns)))
    ends = parts.filter("ended IS NOT NULL").withColumnRenamed("block", "part")
    columns = ["conv_id", "depth", "part", "ended"]
    ends = ends.filter("node IS NULL").select(columns).unionByName(
        ends.filter("node IS NOT NULL").drop("conv_id").join(names, F.col("node") == F.col("named"))
        .withColumnRenamed("named_conv_id", "conv_id").select(columns))
    return ConversationTrie(nodes, ends)
