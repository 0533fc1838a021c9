"""Score texts with a hierarchical Pitman-Yor language model.

Each word is predicted from a context, a class of the word before it. A context is a
restaurant of the Chinese-restaurant process: the words seen in it are customers, and
every table they sit at is a customer of the restaurant of a coarser class, which many
contexts share; its tables in turn are customers of the one restaurant of all words.
Gibbs sampling reseats the customers, and a text's score averages the predictive
probabilities of several seatings.

The number of contexts is fixed, the vocabulary isn't. So the model is dealt by word:
a worker holds all restaurants' tables of its own words, and workers share only the
number of customers and tables of each restaurant. Texts are sent to the words in packed
arrays, and sums by text come back. Frequent words' texts are spread over several workers.

Words are runs of anything but ASCII blanks, with A-Z in lower case; each text ends with
one more token. Null counts as empty. Rows are scored each on its own, whatever their ids.
An empty table gives an empty result; without training texts all words are unknown.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockflow.llm.buckets import runs
from dockflow.llm.language_id import held_out
from dockflow.llm.storage import stored
from dockflow.llm.words import chunks, hash_spans, split_words

#: Bits of a context: its class and, within the class, the word before.
CLASS_BITS, WORD_BITS = 6, 6
BITS = CLASS_BITS + WORD_BITS
#: Discount and strength of a context's, a class's and the common restaurant.
DISCOUNTS, STRENGTHS = (0.9, 0.8, 0.6), (20.0, 20.0, 1.0)
#: Seatings that scores average, and reseatings before each.
SAMPLES, SWEEPS = 2, 3
#: Texts packed together, the characters they have at most, and texts for each group of words.
PACK_TEXTS, PACK_CHARS, TEXTS_PER_BUCKET = 1 << 12, 1 << 22, 3000
#: Tokens of a group of words that one worker scores.
BUCKET_TOKENS = 1 << 24
END = np.uint64(0x5851F42D4C957F2D)
COUNTS = "bucket int, words binary, sizes binary, contexts binary, counts binary"
SHARD = COUNTS + ", tokens long, samples array<binary>"
TEXTS = "bucket int, salt int, pack long, words binary, sizes binary, codes binary, doc_ids array<long>, held array<boolean>"


def read_tokens(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Token hashes and contexts of all texts in a row, and the number of tokens in each text."""
    data, starts, ends, edges = split_words([text.encode().lower().decode() for text in texts])
    counts = np.diff(np.searchsorted(starts, edges), prepend=0)
    words = hash_spans(data, starts, ends)
    classes = hash_spans(data, np.maximum(starts, ends - 2), ends) >> np.uint64(64 - CLASS_BITS)
    contexts = (classes << np.uint64(WORD_BITS) | words >> np.uint64(64 - WORD_BITS)).astype("int64")
    last = np.cumsum(counts)
    tokens = np.insert(words, last, END)
    # what precedes each token: nothing at a text's start, else the word before
    before = np.insert(contexts, last - counts, 0)
    return tokens, before, counts + 1


def pack_tokens(pack: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """:func:`read_tokens` for a whole pack, a few texts at a time to save memory."""
    return tuple(np.concatenate(parts) for parts in zip(*map(read_tokens, chunks(pack["text"]))))


def packs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        sizes = np.cumsum(batch["text"].str.len().to_numpy())
        start = 0
        while start < len(batch):
            used = sizes[start - 1] if start else 0
            end = min(start + PACK_TEXTS, max(start + 1, int(np.searchsorted(sizes, used + PACK_CHARS))))
            yield batch.iloc[start:end]
            start = end


def _by_bucket(words: np.ndarray, buckets: int) -> Iterator[tuple[int, np.ndarray]]:
    """The places of each bucket's words in a sorted array."""
    bucket = (words % np.uint64(buckets)).astype("int64")
    order = np.argsort(bucket, kind="stable")
    edges = np.flatnonzero(np.diff(bucket[order], prepend=-1, append=buckets))
    for start, end in zip(edges, edges[1:]):
        yield int(bucket[order[start]]), order[start:end]


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The places of all ranges in a row."""
    first = np.cumsum(sizes) - sizes
    return np.arange(sizes.sum()) - np.repeat(first - starts, sizes)


def _count_words(batches: Iterator[pd.DataFrame], buckets: int) -> Iterator[pd.DataFrame]:
    """How often each word follows each context, for a pack of texts and a group of words at a time."""
    for pack in packs(batches):
        tokens, contexts, _ = pack_tokens(pack)
        words, index = np.unique(tokens, return_inverse=True)
        cells, counts = np.unique(index << BITS | contexts, return_counts=True)
        sizes = np.bincount(cells >> BITS, minlength=len(words))
        starts, rows = np.cumsum(sizes) - sizes, []
        for bucket, own in _by_bucket(words, buckets):
            take = _ranges(starts[own], sizes[own])
            rows.append((bucket, words[own].tobytes(), sizes[own].astype("<u4").tobytes(),
                         (cells[take] & ((1 << BITS) - 1)).astype("<u2").tobytes(), counts[take].astype("<u4").tobytes()))
        yield pd.DataFrame(rows, columns=["bucket", "words", "sizes", "contexts", "counts"])


def _join(column: pd.Series, kind: str) -> np.ndarray:
    return np.frombuffer(b"".join(column), kind)


@dataclass
class Shard:
    """The words of one bucket: for each the contexts it follows and how often."""

    words: np.ndarray
    cells: np.ndarray
    counts: np.ndarray

    @classmethod
    def gather(cls, rows: pd.DataFrame) -> Shard:
        words, index = np.unique(_join(rows["words"], "<u8"), return_inverse=True)
        cells = np.repeat(index, _join(rows["sizes"], "<u4")) << BITS | _join(rows["contexts"], "<u2")
        cells, at = np.unique(cells, return_inverse=True)
        return cls(words, cells, np.bincount(at, _join(rows["counts"], "<u4"), len(cells)).astype("int64"))

    def row(self, bucket: int, samples: list[bytes]) -> tuple:
        sizes = np.bincount(self.cells >> BITS, minlength=len(self.words))
        return (bucket, self.words.tobytes(), sizes.astype("<u4").tobytes(),
                (self.cells & ((1 << BITS) - 1)).astype("<u2").tobytes(), self.counts.astype("<u4").tobytes(),
                int(self.counts.sum()), samples)

    def levels(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Each cell's context, its place among the (word, class) pairs, and those pairs with class and word."""
        pairs, parent = np.unique(self.cells >> WORD_BITS, return_inverse=True)
        return self.cells & ((1 << BITS) - 1), parent, pairs, pairs & ((1 << CLASS_BITS) - 1), pairs >> CLASS_BITS


@dataclass
class Totals:
    """Customers and tables of every restaurant: contexts, classes, and the common one."""

    customers: tuple[np.ndarray, np.ndarray, np.ndarray]
    tables: tuple[np.ndarray, np.ndarray, np.ndarray]
    vocabulary: int

    def blend(self, level: int, own: np.ndarray | int, at: np.ndarray | int, tables: np.ndarray | int,
              parent: np.ndarray | float) -> np.ndarray:
        """Predictive probability of words with so many customers and tables in restaurants ``at``."""
        discount, strength = DISCOUNTS[level], STRENGTHS[level]
        spare = strength + discount * self.tables[level][at]
        return (own - discount * tables + spare * parent) / (strength + self.customers[level][at])


def seat(customers: np.ndarray, opening: np.ndarray, discount: float, rng: np.random.Generator) -> np.ndarray:
    """Tables that customers of one word take in a restaurant, seated one after the other.

    ``opening`` weighs a new table. Once many sit, the next few are seated together, a sixteenth of them at a time.
    """
    order = np.argsort(-customers, kind="stable")
    left, weight = customers[order], opening[order]
    tables, seated = np.ones(len(left), "int64"), 1
    while active := int(np.searchsorted(-left, -seated)):
        more = np.minimum(left[:active] - seated, max(1, seated // 16))
        chance = weight[:active] / (seated - discount * tables[:active] + weight[:active])
        tables[:active] += rng.binomial(more, chance)
        seated += max(1, seated // 16)
    out = np.empty_like(tables)
    out[order] = np.minimum(tables, left)
    return out


def reseat(shard: Shard, sample: np.ndarray, totals: Totals, rng: np.random.Generator) -> np.ndarray:
    """One Gibbs sweep over a bucket's words; a sample holds the tables of cells, of classes and of words."""
    context, parent, _, group, word = shard.levels()
    cells, pairs = len(context), len(group)
    tables = np.split(sample, [cells, cells + pairs])
    in_class = np.bincount(parent, tables[0], pairs)
    in_all = np.bincount(word, tables[1], len(shard.words))
    base = 1 / (totals.vocabulary + 1)
    common = totals.blend(2, in_all, 0, tables[2], base)
    classes = totals.blend(1, in_class, group, tables[1], common[word])
    open_at = lambda level, at, chance: (STRENGTHS[level] + DISCOUNTS[level] * totals.tables[level][at]) * chance
    first = seat(shard.counts, open_at(0, context, classes[parent]), DISCOUNTS[0], rng)
    second = seat(np.bincount(parent, first, pairs).astype("int64"), open_at(1, group, common[word]), DISCOUNTS[1], rng)
    customers = np.bincount(word, second, len(shard.words)).astype("int64")
    return np.concatenate([first, second, seat(customers, open_at(2, np.zeros(len(customers), int), base),
                                               DISCOUNTS[2], rng)])


def _sample(batches: Iterator[pd.DataFrame], totals: Totals | None, kept: int = 0) -> Iterator[pd.DataFrame]:
    """Merge each bucket's counts and seat one table for each cell, or go on from the last seating.

    ``kept`` earlier seatings stay beside the new one.
    """
    for rows in runs(batches, ["bucket"]):
        bucket, shard = int(rows["bucket"].iat[0]), Shard.gather(rows)
        if totals is None:
            samples = [np.ones(len(shard.cells) + len(shard.levels()[2]) + len(shard.words), "<u4").tobytes()]
        else:
            samples = list(rows["samples"].iat[0])
            sample = np.frombuffer(samples[-1], "<u4").astype("int64")
            rng = np.random.default_rng([bucket, kept])
            for _ in range(SWEEPS):
                sample = reseat(shard, sample, totals, rng)
            samples = [*samples[len(samples) - kept:], sample.astype("<u4").tobytes()]
        yield pd.DataFrame([shard.row(bucket, samples)], columns=[part.split()[0] for part in SHARD.split(", ")])


def _sizes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Customers and tables by restaurant (its level and number), and tokens and words as level 3."""
    for rows in runs(batches, ["bucket"]):
        shard = Shard.gather(rows)
        context, parent, _, group, word = shard.levels()
        tables = np.split(np.frombuffer(rows["samples"].iat[0][-1], "<u4"), [len(context), len(context) + len(group)])
        count = lambda at, values, size: np.bincount(at, values, size).astype("int64")
        levels = [(count(context, shard.counts, 1 << BITS), count(context, tables[0], 1 << BITS)),
                  (count(group, count(parent, tables[0], len(group)), 1 << CLASS_BITS),
                   count(group, tables[1], 1 << CLASS_BITS)),
                  (tables[1].sum(keepdims=True), tables[2].sum(keepdims=True)),
                  (shard.counts.sum(keepdims=True), np.array([len(shard.words)]))]
        yield pd.concat([pd.DataFrame({"level": level, "at": np.arange(len(customers)), "customers": customers,
                                       "tables": seats}) for level, (customers, seats) in enumerate(levels)])


def _totals(shards: DataFrame) -> tuple[Totals, int]:
    """The restaurants' sizes in the last seating, and the number of training tokens."""
    rows = (shards.mapInPandas(_sizes, "level int, at int, customers long, tables long")
            .groupBy("level", "at").agg(F.sum("customers"), F.sum("tables")).collect())
    sizes = [np.zeros((2, size)) for size in (1 << BITS, 1 << CLASS_BITS, 1, 1)]
    for level, at, customers, tables in rows:
        sizes[level][:, at] = customers, tables
    return Totals(tuple(s[0] for s in sizes[:3]), tuple(s[1] for s in sizes[:3]), int(sizes[3][1, 0])), int(sizes[3][0, 0])


@dataclass
class LanguageModel:
    """Shards of the model, the restaurants' sizes in each seating, and the number of training tokens."""

    shards: DataFrame
    totals: list[Totals]
    tokens: int
    buckets: int


def train(docs: DataFrame, text_col: str = "text") -> LanguageModel:
    """Learn from all texts of ``docs``."""
    texts = docs.select(F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    buckets = max(8, -(-texts.count() // TEXTS_PER_BUCKET))
    counts = texts.mapInPandas(lambda b: _count_words(b, buckets), COUNTS)
    shards = stored(counts.repartition("bucket").sortWithinPartitions("bucket")
                    .mapInPandas(lambda b: _sample(b, None), SHARD), "word-shards")
    totals, tokens = _totals(shards)
    seatings = []
    for kept in range(SAMPLES if tokens else 0):
        shards = stored(shards.mapInPandas(lambda b, now=totals, kept=kept: _sample(b, now, kept), SHARD), "word-shards")
        totals, _ = _totals(shards)
        seatings.append(totals)
    return LanguageModel(shards, seatings or [totals], tokens, buckets)


def _pack_texts(batches: Iterator[pd.DataFrame], buckets: int, salts: dict[int, int]) -> Iterator[pd.DataFrame]:
    """Send a pack's tokens to their words: for each word the contexts and texts it is found in."""
    worker = TaskContext.get().partitionId() << 32
    for number, pack in enumerate(packs(batches)):
        tokens, contexts, counts = pack_tokens(pack)
        words, index, sizes = np.unique(tokens, return_inverse=True, return_counts=True)
        order = np.argsort(index, kind="stable")
        codes = (contexts << 12 | np.repeat(np.arange(len(pack)), counts))[order].astype("<u4")
        starts = np.cumsum(sizes) - sizes
        rows = [(-1, 0, worker + number, None, counts.astype("<u4").tobytes(), None, pack["doc_id"].tolist(),
                 pack["held_out"].tolist())]
        for bucket, own in _by_bucket(words, buckets):
            codes_of = codes[_ranges(starts[own], sizes[own])].view("uint8").reshape(-1, 4)[:, :3]
            rows.append((bucket, number % salts.get(bucket, 1), worker + number, words[own].tobytes(),
                         sizes[own].astype("<u4").tobytes(), codes_of.tobytes(), None, None))
        yield pd.DataFrame(rows, columns=["bucket", "salt", "pack", "words", "sizes", "codes", "doc_ids", "held"])


class Scorer:
    """Probabilities of one bucket's words, averaged over the seatings."""

    def __init__(self, rows: pd.DataFrame | None, model: tuple[list[Totals], int]):
        self.totals, self.tokens = model
        self.shard = Shard.gather(rows) if rows is not None else Shard(np.empty(0, "uint64"), *np.empty((2, 0), "int64"))
        self.counts = np.bincount(self.shard.cells >> BITS, self.shard.counts, len(self.shard.words) + 1)
        _, self.parent, self.pairs, self.group, self.word = self.shard.levels()
        samples = rows["samples"].iat[0][-len(self.totals):] if rows is not None else [b""] * len(self.totals)
        self.samples = [np.split(np.frombuffer(sample, "<u4").astype("int64"),
                                 [len(self.parent), len(self.parent) + len(self.group)]) for sample in samples]

    @staticmethod
    def _find(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
        """Places of the wanted keys, or one past the last for those not there."""
        at = np.searchsorted(keys, wanted)
        found = np.append(keys, keys[-1:] if len(keys) else wanted[:1] * 0)[at] == wanted
        return np.where(found & (at < len(keys)), at, len(keys))

    def score(self, words: np.ndarray, sizes: np.ndarray, contexts: np.ndarray) -> tuple[np.ndarray, ...]:
        """log10 probability of each token under the model and by its count alone, and whether it is known."""
        known = self._find(self.shard.words, words)
        word = np.repeat(known, sizes)
        pair = self._find(self.pairs, word << CLASS_BITS | contexts >> WORD_BITS)
        cell = self._find(self.shard.cells, word << BITS | contexts)
        chance, add = np.zeros(len(word)), lambda values: np.append(values, 0)
        for totals, (first, second, third) in zip(self.totals, self.samples):
            in_class = np.bincount(self.parent, first, len(self.group))
            in_all = np.bincount(self.word, second, len(self.shard.words))
            common = totals.blend(2, add(in_all), 0, add(third), 1 / (totals.vocabulary + 1))[word]
            classes = totals.blend(1, add(in_class)[pair], contexts >> WORD_BITS, add(second)[pair], common)
            chance += totals.blend(0, add(self.shard.counts)[cell], contexts, add(first)[cell], classes)
        base = (self.counts[word] + 0.5) / (self.tokens + 0.5 * (self.totals[0].vocabulary + 1))
        return np.log10(chance / len(self.totals)), np.log10(base), word < len(self.shard.words)


def _score_packs(batches: Iterator[pd.DataFrame], model: tuple[list[Totals], int]) -> Iterator[pd.DataFrame]:
    """Sums by text of the tokens that each row brings; a bucket's shard comes before its texts."""
    scorer, of = None, None
    for batch in batches:
        rows = []
        for at, row in enumerate(batch.itertuples(index=False)):
            if row.bucket < 0:
                rows.append((row.pack, row.sizes, None, None, None, row.doc_ids, row.held))
                continue
            if row.samples is not None:
                scorer, of = Scorer(batch.iloc[at:at + 1], model), row.bucket
                continue
            if of != row.bucket:  # none of its words is in the training texts
                scorer, of = Scorer(None, model), row.bucket
            codes = np.zeros((len(row.codes) // 3, 4), "uint8")
            codes[:, :3] = np.frombuffer(row.codes, "uint8").reshape(-1, 3)
            codes = codes.view("<u4").ravel().astype("int64")
            values = scorer.score(np.frombuffer(row.words, "<u8"), np.frombuffer(row.sizes, "<u4"), codes >> 12)
            texts = codes & 4095
            used = np.flatnonzero(np.bincount(texts))
            score, base, known = (np.bincount(texts, value)[used] for value in values)
            rows.append((row.pack, used.astype("<u2").tobytes(), score.astype("<f4").tobytes(), base.astype("<f8").tobytes(),
                         known.astype("<u4").tobytes(), None, None))
        yield pd.DataFrame(rows, columns=["pack", "texts", "score", "base", "known", "doc_ids", "held"])


def _sum_packs(batches: Iterator[pd.DataFrame], tokens: int) -> Iterator[pd.DataFrame]:
    for rows in runs(batches, ["pack"]):
        head = rows["doc_ids"].notna()
        first, parts = rows[head].iloc[0], rows[~head]
        count, texts = len(first["doc_ids"]), _join(parts["texts"], "<u2")
        total = lambda name, kind: np.bincount(texts, _join(parts[name], kind), count)
        yield pd.DataFrame({
            "doc_id": pd.array(first["doc_ids"], "Int64"), "held_out": first["held"],
            "n_tokens": np.frombuffer(first["texts"], "<u4").astype("int64"), "n_known": total("known", "<u4").astype("int64"),
            "train_tokens": tokens, "base_score": total("base", "<f8"), "score": total("score", "<f4")})


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """One row per row of (doc_id, text, held_out): token counts, base_score and score, both log10 probabilities."""
    buckets = model.buckets
    spread = F.floor(F.col("tokens") / BUCKET_TOKENS).cast("int")
    salts = {bucket: more + 1 for bucket, more in model.shards.select("bucket", spread.alias("more"))
             .filter("more > 0").collect()}
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"), "held_out")
    packed = texts.mapInPandas(lambda b: _pack_texts(b, buckets, salts), TEXTS)
    known = (model.totals, model.tokens)
    rows = packed.unionByName(model.shards.withColumn("salt", F.explode(F.sequence(F.lit(0), spread))),
                              allowMissingColumns=True)
    scored = (rows.repartition("bucket", "salt").sortWithinPartitions("bucket", "salt", F.col("samples").isNull())
              .mapInPandas(lambda b: _score_packs(b, known), "pack long, texts binary, score binary, base binary, "
                           "known binary, doc_ids array<long>, held array<boolean>"))
    tokens = model.tokens
    return scored.repartition("pack").sortWithinPartitions("pack").mapInPandas(
        lambda b: _sum_packs(b, tokens), "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
        "base_score double, score double")


def score_corpus(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score all documents with a model of those that are not held out."""
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"),
                       held_out(F.col(id_col), 5, 1).alias("held_out"))
    return score_texts(rows, train(rows.filter("NOT held_out")))
