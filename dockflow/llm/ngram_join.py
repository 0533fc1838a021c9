"""Join near-duplicate texts by the Jaccard similarity of their word n-grams.

A text's MinHash signature is a row of one-byte labels, dealt over several
trees. In each tree the labels, read in order, are a path in a prefix trie, and
texts that share a prefix are candidates. The prefix is the longest that finds a pair
just similar enough with the wanted recall; pairs more alike are found more surely. So
whether a pair is found doesn't depend on the other texts. Candidates are checked on
their n-grams.

Texts with fewer words than an n-gram have one n-gram, all their words. Null, empty
and blank texts link with nothing, nor do rows without an id. Texts with the same
words are compared once and counted as often as they occur; rows that share an id
count as one document with the links of all of them. An empty table gives an empty
result.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockflow.llm.buckets import BLOCK, blocks, candidate_pairs, compare_blocks, link_summary, runs, summarise
from dockflow.llm.storage import merged, stored
from dockflow.llm.words import chunks, hash_shingles, hash_words, mix

TREES, LABELS = 20, 7
BLOCK_ROWS = 1024
#: Pairs and n-gram columns handled at once within a block.
PAIRS, COLUMNS = 1 << 17, 1 << 12
_SEEDS = np.random.default_rng(7).integers(1, 1 << 62, TREES * LABELS, dtype="uint64") | np.uint64(1)
SIGNATURES = "id long, words binary, labels binary"


def _signatures(batches: Iterator[pd.DataFrame], length: int) -> Iterator[pd.DataFrame]:
    for batch in batches:
        done = 0
        for texts in chunks(batch["text"]):
            words, counts = hash_words(texts)
            shingles, number = hash_shingles(words, counts, length)
            full = np.flatnonzero(counts)
            starts, ends = (np.cumsum(number) - number)[full], np.cumsum(counts)[full]
            labels = np.empty((len(full), len(_SEEDS)), "uint8")
            for at, seed in enumerate(_SEEDS if len(full) else ()):
                labels[:, at] = mix(np.minimum.reduceat(shingles * seed, starts)) >> np.uint64(56)
            digests = [hashlib.blake2b(words[end - count:end].tobytes(), digest_size=16).digest()
                       for end, count in zip(ends, counts[full])]
            yield pd.DataFrame({"id": batch["id"].to_numpy()[done + full], "words": digests,
                                "labels": [row.tobytes() for row in labels]})
            done += len(texts)


def prefix_recall(similarity: np.ndarray | float, depth: int) -> np.ndarray | float:
    """Chance that texts of this similarity share the first ``depth`` labels of at least one tree."""
    return 1 - (1 - similarity ** depth) ** TREES


def prefix_depth(similarity: float, recall: float) -> int:
    """The most labels by which pairs of this similarity are found with this recall; with none, all texts meet."""
    return next(depth for depth in range(LABELS, -1, -1) if prefix_recall(similarity, depth) >= recall)


def _likely(block: pd.DataFrame, depth: int, similarity: float) -> pd.DataFrame | None:
    """The rows of a block that by their signatures may have a partner."""
    labels = np.frombuffer(b"".join(block["labels"]), "uint8").reshape(len(block), -1)
    agree = np.zeros((len(block), len(block)), "uint8")
    for column in labels.T:
        agree += column[:, None] == column[None, :]
    margin = 4 * math.sqrt(similarity * (1 - similarity) / labels.shape[1])
    first, second = np.nonzero((agree >= (similarity - margin) * labels.shape[1]) & candidate_pairs(block))
    prefixes = labels.reshape(len(block), TREES, LABELS)[:, :, :depth]
    tree, wanted = block["tree"].iat[0], np.zeros(len(block), bool)
    for at in range(0, len(first), PAIRS):
        one, two = first[at:at + PAIRS], second[at:at + PAIRS]
        met = (prefixes[one] == prefixes[two]).all(axis=2)
        here = met[:, tree] & ~met[:, :tree].any(axis=1)  # a pair counts in the first tree in which it meets
        wanted[one[here]] = wanted[two[here]] = True
    return block[wanted].drop(columns="labels") if wanted.any() else None


def _candidates(signatures: DataFrame, depth: int, similarity: float) -> DataFrame:
    """Blocks of texts that share a prefix of ``depth`` labels and look similar."""
    paths = signatures.select("id", "labels", F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))).alias("tree"))
    prefix = F.substring("labels", F.col("tree") * LABELS + 1, F.lit(depth))
    dealt = blocks(paths.select("id", "tree", F.xxhash64("tree", prefix).alias("bucket")), BLOCK_ROWS)
    dealt = dealt.join(merged(signatures.select("id", "labels")), "id")

    def work(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0
        for block in runs(batches, BLOCK):
            if len(block) > 1 and (rows := _likely(block, depth, similarity)) is not None:
                held.append(rows)
                size += len(rows)
            if size >= 10_000:
                yield pd.concat(held)
                held, size = [], 0
        if held:
            yield pd.concat(held)

    schema = "id long, tree int, bucket long, low int, high int, side int"
    return stored(dealt.repartition(*BLOCK).sortWithinPartitions(*BLOCK).mapInPandas(work, schema), "similar-signatures")


def jaccard(texts: list[str], length: int) -> np.ndarray:
    """Jaccard similarity of the n-gram sets of all pairs of texts."""
    shingles, number = [], []
    for part in chunks(texts):
        values, counts = hash_shingles(*hash_words(part), length)
        shingles.append(values)
        number.append(counts)
    _, column = np.unique(np.concatenate(shingles), return_inverse=True)
    width = int(column.max(initial=0)) + 1
    cells = np.unique(np.repeat(np.arange(len(texts)), np.concatenate(number)) * width + column)
    row, column = cells // width, cells % width
    sizes = np.bincount(row, minlength=len(texts))
    shared = np.bincount(column, minlength=width) > 1
    renamed = np.cumsum(shared) - 1
    row, column = row[shared[column]], renamed[column[shared[column]]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((len(texts), len(texts)), "float32")
    for start in range(0, int(shared.sum()), COLUMNS):
        part = slice(*np.searchsorted(column, [start, start + COLUMNS]))
        has = np.zeros((len(texts), min(COLUMNS, int(shared.sum()) - start)), "float32")
        has[row[part], column[part] - start] = 1
        common += has @ has.T
    return common / np.maximum(sizes[:, None] + sizes[None, :] - common, 1).astype("float64")


def _verify(block: pd.DataFrame, depth: int, length: int, similarity: float) -> pd.DataFrame | None:
    alike = (jaccard(list(block["text"]), length) >= similarity) & candidate_pairs(block)
    first, second = np.nonzero(alike)
    labels = np.frombuffer(b"".join(block["labels"]), "uint8").reshape(len(block), TREES, LABELS)[:, :, :depth]
    tree, here = block["tree"].iat[0], np.zeros(len(first), bool)
    for at in range(0, len(first), PAIRS):
        met = (labels[first[at:at + PAIRS]] == labels[second[at:at + PAIRS]]).all(axis=2)
        here[at:at + PAIRS] = met[:, tree] & ~met[:, :tree].any(axis=1)
    return summarise(block, first[here], second[here])


def similar_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 5,
                  similarity: float = 0.8, recall: float = 0.999) -> DataFrame:
    """One row per document: doc_id, class_id, n_links, component_id and kept.

    class_id is the least id with the same words, n_links counts the other documents of
    at least this similarity, component_id is the least id reachable by links, and one
    document of each component is kept.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    signed = stored(texts.filter("id IS NOT NULL AND text IS NOT NULL").mapInPandas(
        lambda b: _signatures(b, length), SIGNATURES), "text-signatures")
    classes = stored(signed.groupBy("words").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("weight"),
                                                 F.first("labels").alias("labels")), "text-classes")
    depth = prefix_depth(similarity, recall)
    wanted = (_candidates(classes, depth, similarity).join(merged(classes.select("id", "weight", "labels")), "id")
              .join(merged(texts), "id"))
    links = stored(compare_blocks(wanted, lambda block: _verify(block, depth, length, similarity)), "text-links")
    groups = classes.join(merged(link_summary(links)), "id", "left").select(
        "words", F.col("id").alias("class_id"), (F.col("weight") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        F.coalesce("group", "id").alias("component_id"))
    known = signed.select("id", "words").join(merged(groups), "words").groupBy("id").agg(
        F.min("class_id").alias("class_id"), F.sum("n_links").alias("n_links"), F.min("component_id").alias("component_id"))
    return (docs.select(F.col(id_col).cast("long").alias("doc_id")).join(merged(known), F.col("doc_id") == F.col("id"), "left")
            .select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"),
                    F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "doc_id").alias("component_id"),
                    F.coalesce(F.col("doc_id") == F.coalesce("component_id", "doc_id"), F.lit(True)).alias("kept")))


def drop_similar_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents with one, the least id, of each group of near copies."""
    gone = stored(similar_texts(docs, id_col, text_col).filter("NOT kept").select(F.col("doc_id").alias("__gone")),
                  "near-copies")
    return docs.join(gone, docs[id_col] == F.col("__gone"), "left_anti")
