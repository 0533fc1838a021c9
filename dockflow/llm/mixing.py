"""Mix text sources to target weights by nested hash thresholds.

Every document has a fixed hash. A source that must give only a part of its
words gives the documents whose hash lies below a threshold; a source that must
give more than it has repeats all its documents and adds that part once more.
The document at the threshold gives only the first words that are still needed.
The threshold comes from histograms of words by hash bucket: the first covers
the whole source, each further one only the bucket in which the budget runs
out. No document is sorted, and a larger budget always keeps what a smaller one
took.

Null sources form one source of their own. Empty and null texts have size 0 and
are never needed to fill a budget. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockflow.llm.storage import stored

WORD = r"[^\x20\x09-\x0D]+"
#: Between a word and the blank after it.
WORD_END = r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])"
#: Each histogram splits a hash range into 2**BITS buckets; LEVELS of them locate a threshold.
BITS, LEVELS = 10, 3


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def hash_prefix(doc_id: Column, levels: int = LEVELS) -> Column:
    """The leading ``levels * BITS`` bits of a document's hash."""
    return F.shiftrightunsigned(F.xxhash64(doc_id), 64 - levels * BITS)


def source_targets(totals: DataFrame, weights: Sequence[float] = (1, 2, 3), max_repeats: int = 3) -> DataFrame:
    """Words each source should give, from one row per source (source, source_size).

    Sources in code-point order, null last, take the weights in turn and share
    the words of all sources. No target exceeds ``max_repeats`` times its
    source; what is cut off goes to the others by weight. The water level at
    which that settles is the largest of the levels met when sources are filled
    up in the order in which they reach their limit. The windows see one row
    per source.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (F.pmod(F.row_number().over(order) - 1, F.lit(len(weights))) + 1).cast("int"))
    limits = (totals.withColumn("weight", weight)
              .withColumn("limit", F.col("source_size") * F.lit(float(max_repeats))))
    filled = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = filled.rowsBetween(Window.unboundedPreceding, -1)
    everyone = Window.partitionBy()
    level = ((F.sum("source_size").over(everyone) - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
             / (F.sum("weight").over(everyone) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
    return (limits.withColumn("level", level)
            .withColumn("target", F.least("limit", F.max("level").over(everyone) * F.col("weight")))
            .select("source", "source_size", "target"))


def source_shares(sizes: DataFrame, weights: Sequence[float] = (1, 2, 3), max_repeats: int = 3) -> DataFrame:
    """How to take each source: ``repeats`` of every document, and one more of those below ``threshold``.

    Documents at the threshold have ``words`` words, of which ``left`` are still needed.
    ``sizes`` has source, size and prefix (from :func:`hash_prefix`), one row per document.
    """
    totals = stored(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), "source-totals")
    repeats = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0))
    shares = (source_targets(totals, weights, max_repeats).withColumn("repeats", repeats.cast("long"))
              .withColumn("left", F.col("target") - F.col("repeats") * F.col("source_size"))
              .withColumn("range", F.lit(0).cast("long")))
    shares = stored(shares, "source-shares")
    for level in range(1, LEVELS + 1):
        inside = sizes.select(
            F.col("source").alias("of"), "size",
            F.shiftrightunsigned("prefix", (LEVELS - level) * BITS).alias("bucket"))
        inside = inside.join(shares.select("source", "range"), F.col("of").eqNullSafe(F.col("source"))
                             & (F.shiftrightunsigned("bucket", BITS) == F.col("range")))
        histogram = inside.groupBy("of", "bucket").agg(F.sum("size").alias("words"))
        upto = Window.partitionBy("of").orderBy("bucket")
        running = histogram.withColumn("upto", F.sum("words").over(upto))
        edges = (running.join(shares.select("source", "left"), F.col("of").eqNullSafe(F.col("source")))
                 .filter(F.col("upto") > F.col("left"))
                 .groupBy("of").agg(F.min_by(F.struct("bucket", "words", "upto"), "bucket").alias("edge")))
        shares = shares.join(edges, F.col("source").eqNullSafe(F.col("of")), "left").select(
            "source", "source_size", "target", "repeats",
            F.greatest(F.col("left") - F.coalesce(F.col("edge.upto") - F.col("edge.words"), F.lit(0)),
                       F.lit(0.0)).alias("left"),
            F.coalesce("edge.bucket", F.shiftleft("range", BITS)).alias("range"),
            F.coalesce("edge.words", F.lit(0)).alias("words"))
        shares = stored(shares, f"source-shares-{level}")
    return shares.withColumnRenamed("range", "threshold")


def taken_copies(share: Column, prefix: Column, size: Column) -> tuple[Column, Column]:
    """How often the mix takes a document whole, and how many of its first words it adds.

    ``share`` is the source's row of :func:`source_shares`. Should documents share a threshold, each gives its part.
    """
    whole = share["repeats"] + (prefix < share["threshold"]).cast("long")
    part = F.when((prefix == share["threshold"]) & (share["words"] > 0), F.floor(size * share["left"] / share["words"]))
    return whole, F.coalesce(part, F.lit(0))


def first_words(text: Column, count: Column) -> Column:
    """A text up to the end of its word number ``count``."""
    return F.array_join(F.slice(F.split(text, WORD_END), F.lit(1), count.cast("int")), "")


def mix_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
               weights: Sequence[float] = (1, 2, 3), max_repeats: int = 3) -> DataFrame:
    """One row per document: its size, its source's size and target, and the words the mix takes from it."""
    sizes = stored(docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("doc_source"),
                               word_count(F.col(text_col)).alias("size"),
                               hash_prefix(F.col(id_col)).alias("prefix")), "document-sizes")
    shares = source_shares(sizes.withColumnRenamed("doc_source", "source"), weights, max_repeats)
    whole, part = taken_copies(F.struct(*shares.columns), F.col("prefix"), F.col("size"))
    return sizes.join(shares, F.col("doc_source").eqNullSafe(F.col("source"))).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * whole + part).alias("taken"), "source")


def mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
        weights: Sequence[float] = (1, 2, 3), max_repeats: int = 3) -> DataFrame:
    """The mixed documents: rows the mix leaves out are gone, repeated ones occur as often as it takes them.

    The text of the document at a source's threshold ends after the words that were still needed.
    """
    sizes = stored(docs.select(F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size"),
                               hash_prefix(F.col(id_col)).alias("prefix")), "document-sizes")
    shares = source_shares(sizes, weights, max_repeats)
    plan = shares.select(F.struct(*shares.columns).alias("__mix"))
    # Only texts at a threshold are counted again.
    size = F.when(hash_prefix(F.col(id_col)) == F.col("__mix.threshold"), word_count(F.col(text_col)))
    whole, part = taken_copies(F.col("__mix"), hash_prefix(F.col(id_col)), size)
    planned = (docs.join(plan, docs[source_col].eqNullSafe(F.col("__mix.source")))
               .select(*[docs[c] for c in docs.columns], whole.alias("__whole"), part.alias("__part")))
    times = F.col("__whole") + (F.col("__part") > 0).cast("long")
    text = F.when(F.col("__copy") <= F.col("__whole"), F.col(text_col)).otherwise(first_words(F.col(text_col), F.col("__part")))
    return (planned.filter(times > 0).withColumn("__copy", F.explode(F.sequence(F.lit(1).cast("long"), times)))
            .withColumn(text_col, text).select(*docs.columns))
