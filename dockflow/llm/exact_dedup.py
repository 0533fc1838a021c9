"""Exact deduplication by naming blocks of text.

Each text is cut into blocks of a fixed size, and the blocks are numbered. Sorting
them brings equal blocks together, which all take the least of their numbers as
their name. Then adjacent names are paired and the pairs are named in the same
way, until each document has one name. Two documents with equally many blocks have
the same name exactly when their texts are equal: names are compared by
content, never by a digest, so there are no collisions.

Texts are equal when they are after each run of ASCII blanks has become one
space; null counts as empty. Of equal texts the row with the smallest id stays.
Rows with a null id rank last, and of rows that repeat the smallest id only one
stays. An empty table gives an empty result.

The input should be a stored table: rows are told apart by their position in it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockflow.llm.storage import stored

#: Bytes of a block. Most documents have a few blocks, so little is left to pair.
BLOCK_BYTES = 2048


def normal_text(text: Column) -> Column:
    """The text with each run of ASCII blanks as one space; empty for null."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def _named(values: DataFrame, columns: list[str]) -> DataFrame:
    """The rows with an integer name that those with equal ``columns`` share, in place of these columns.

    Counting the least number of each value before the join leaves one row for it,
    so many copies of a text make no task larger.
    """
    names = values.groupBy(*columns).agg(F.min("number").alias("name"))
    return values.join(names.hint("merge"), columns).drop(*columns)


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, keep_id (the row that stays), group_size, kept and text_sha256."""
    data = F.col("content").cast("binary")
    starts = F.sequence(F.lit(0), F.greatest(F.ceil(F.octet_length("content") / BLOCK_BYTES) - 1, F.lit(0)).cast("int"))
    texts = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("doc_id"),
                        normal_text(F.col(text_col)).alias("content"))
    blocks = texts.select(
        "row", "doc_id", F.sha2("content", 256).alias("text_sha256"), F.size(starts).alias("blocks"),
        F.posexplode(F.transform(starts, lambda i: F.substring(data, i * BLOCK_BYTES + 1, F.lit(BLOCK_BYTES)))
                     ).alias("at", "block"))
    first = F.col("at") == 0
    blocks = blocks.select("row", "at", "blocks", "block", F.monotonically_increasing_id().alias("number"), F.when(first, F.col("doc_id")).alias("doc_id"),
                           F.when(first, F.col("text_sha256")).alias("text_sha256"))
    named = stored(_named(blocks, ["block"]), "block-names")
    identity = named.filter("at = 0").select("row", "doc_id", "text_sha256", "blocks", "name")
    parts = named.filter("blocks > 1").select("row", "at", "number", "name", "blocks", F.col("blocks").alias("width"))
    done = []
    longest = named.agg(F.max("blocks")).first()[0] or 1
    while longest > 1:
        pair = (F.col("row"), F.floor(F.col("at") / 2).cast("int").alias("at"), F.col("blocks"))
        pairs = parts.groupBy(*pair).agg(
            F.max(F.when(F.col("at") % 2 == 0, F.col("name"))).alias("left"),
            F.coalesce(F.max(F.when(F.col("at") % 2 == 1, F.col("name"))), F.lit(-1)).alias("right"),
            F.min("number").alias("number"), F.ceil(F.max("width") / 2).cast("int").alias("width"))
        parts = stored(_named(pairs, ["left", "right"]), "pair-names")
        done.append(parts.filter("width = 1").select("row", F.col("name").alias("joined")))
        parts, longest = parts.filter("width > 1"), -(-longest // 2)
    joined = None
    for part in done:
        joined = part if joined is None else joined.unionByName(part)
    if joined is not None:
        identity = identity.join(joined, "row", "left").withColumn("name", F.coalesce("joined", "name")).drop("joined")
    groups = identity.groupBy("blocks", "name").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "row")).alias("keep"),
        F.count(F.lit(1)).alias("group_size"))
    return identity.join(groups, ["blocks", "name"]).select(
        "doc_id", F.col("keep.doc_id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("keep.row")).alias("kept"), "text_sha256")


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without the later copies of a text. Ids must be unique."""
    gone = stored(exact_duplicates(docs, id_col, text_col).filter("NOT kept").select(F.col("doc_id").alias("__gone")),
                  "exact-copies")
    return docs.join(gone, docs[id_col] == F.col("__gone"), "left_anti")
