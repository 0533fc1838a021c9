"""Score texts for toxicity and find the sentences to blame, from labels of whole texts.

Multiple-instance learning: a text is toxic if at least one of its sentences is. Each
sentence gets a probability from its words and their beginnings, the text's is the
noisy-or of them, and the labels of texts train both at once. So a long clean text
with one insult scores high, and the model names the sentence.

Sentences end with ``.``, ``!``, ``?`` or a line break; words are runs of letters and
digits, ASCII letters in any case being equal. Null and empty texts have no sentence and
get the model's score for a text that shows nothing. Without labels to learn, all texts
score 0. Texts are read whole. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockflow.llm.language_id import held_out
from dockflow.llm.storage import stored
from dockflow.llm.words import chunks, hash_spans, mix, split_words

FEATURE_BITS = 22
#: Texts of each label that the model is fitted on.
SAMPLE = 2000
#: Bytes of the beginnings that count as features beside whole words.
PREFIXES = (4, 5)
STEPS, RATE, PENALTY, MIN_TEXTS = 80, 0.3, 1e-4, 5
#: Log-odds of a sentence before anything is learned.
FIRST_BIAS = -10.0
_CODES = np.arange(256)
_GAP = (_CODES < 128) & ~np.isin(_CODES, np.frombuffer(b"0123456789abcdefghijklmnopqrstuvwxyz", "uint8"))
_STOP = np.isin(_CODES, np.frombuffer(b".!?\n", "uint8"))


@dataclass
class Sentences:
    """Sentences of a batch of texts: their features, each once, the text they are in, and their place in it."""

    features: np.ndarray
    sentence_of: np.ndarray
    text_of: np.ndarray
    spans: np.ndarray


def find_sentences(texts: list[str]) -> Sentences:
    """Split texts into sentences with at least one word; spans are byte positions in the text."""
    data, starts, ends, edges = split_words([text.encode().lower().decode() for text in texts], _GAP)
    text = np.searchsorted(edges, starts, side="right")
    stops = np.concatenate([[0], np.cumsum(_STOP[data])])[starts]
    new = np.ones(len(starts), bool)
    new[1:] = (text[1:] != text[:-1]) | (stops[1:] != stops[:-1])
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(starts))[:len(first)] - 1
    sentence = np.cumsum(new) - 1
    hashes = [hash_spans(data, starts, ends)]
    hashes += [mix(hash_spans(data, starts, np.minimum(ends, starts + length)) + np.uint64(length)) for length in PREFIXES]
    features = np.concatenate([hashed >> np.uint64(64 - FEATURE_BITS) for hashed in hashes]).astype("int64")
    cells = np.unique(np.tile(sentence, len(hashes)) << FEATURE_BITS | features)
    offsets = np.concatenate([[0], edges])[text[first]]
    return Sentences(cells & ((1 << FEATURE_BITS) - 1), cells >> FEATURE_BITS, text[first],
                     np.stack([starts[first] - offsets, ends[last] - offsets], axis=1))


def sentence_chances(weights: np.ndarray, bias: float, sentences: Sentences) -> np.ndarray:
    sums = np.bincount(sentences.sentence_of, weights[sentences.features], minlength=len(sentences.text_of))
    return 1 / (1 + np.exp(-np.clip(sums + bias, -30, 20)))


def noisy_or(chances: np.ndarray, text_of: np.ndarray, texts: int) -> np.ndarray:
    """Probability that any sentence of a text is toxic."""
    return -np.expm1(np.bincount(text_of, np.log1p(-chances), minlength=texts))


@dataclass
class ToxicityModel:
    """Weight of each hashed feature, a sentence's bias, and the chance that a text is toxic unseen."""

    weights: np.ndarray
    bias: float
    rest: float

    def score(self, texts: list[str], threshold: float) -> tuple[np.ndarray, list[list[tuple[int, int, float]]]]:
        """Each text's score, and (start, end, score) of the sentences at or above the threshold, in characters."""
        sentences = find_sentences(texts)
        chances = sentence_chances(self.weights, self.bias, sentences)
        scores = 1 - (1 - noisy_or(chances, sentences.text_of, len(texts))) * (1 - self.rest)
        places: list[list[tuple[int, int, float]]] = [[] for _ in texts]
        for at in np.flatnonzero(chances >= threshold):
            text = sentences.text_of[at]
            data, (start, end) = texts[text].encode(), sentences.spans[at]
            before = len(data[:start].decode())
            places[text].append((before, before + len(data[start:end].decode()), float(chances[at])))
        return scores, places


def fit(texts: list[str], labels: np.ndarray, importance: np.ndarray) -> ToxicityModel:
    """Fit the sentence model to labels of texts by adaptive gradient steps with an L1 penalty."""
    parts, texts_with = [], np.zeros(1 << FEATURE_BITS, "int32")
    for part in chunks(texts):
        found = find_sentences(part)
        texts_with += np.bincount(np.unique(found.features * len(part) + found.text_of[found.sentence_of]) // len(part),
                                  minlength=len(texts_with)).astype("int32")
        parts.append((found.features.astype("int32"), found.sentence_of.astype("int32"), found.text_of, len(part)))
    common, small, sentences, before = np.flatnonzero(texts_with >= MIN_TEXTS), [], 0, 0
    for features, sentence_of, text_of, count in parts:
        used = texts_with[features] >= MIN_TEXTS
        small.append((np.searchsorted(common, features[used]), sentence_of[used] + sentences, text_of + before))
        sentences, before = sentences + len(text_of), before + count
    del parts
    small = Sentences(*map(np.concatenate, zip(*small)), np.empty((0, 2), int))
    weights, bias, rest = np.zeros(len(common)), FIRST_BIAS, 1e-3
    squares, bias_squares = np.full(len(common), 1e-8), 1e-8
    importance = importance / importance.sum()
    for _ in range(STEPS):
        chances = sentence_chances(weights, bias, small)
        whole = np.clip(1 - (1 - noisy_or(chances, small.text_of, len(texts))) * (1 - rest), 1e-9, 1)
        slope = chances * ((1 - labels / whole) * importance)[small.text_of]
        step = np.bincount(small.features, slope[small.sentence_of], len(common))
        squares += step ** 2
        rate = RATE / np.sqrt(squares)
        weights -= rate * step
        weights = np.sign(weights) * np.maximum(np.abs(weights) - rate * PENALTY, 0)
        bias_squares += slope.sum() ** 2
        bias -= RATE * slope.sum() / np.sqrt(bias_squares)
    full = np.zeros(1 << FEATURE_BITS, "float32")
    full[common] = weights
    return ToxicityModel(full, float(bias), rest)


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "toxic", sample: int = SAMPLE) -> ToxicityModel:
    """Learn from labelled texts; ``sample`` bounds how many of each label are fitted, the rest count by weight."""
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).filter(
        "id IS NOT NULL AND label IN (0, 1)")
    sizes = dict(known.groupBy("label").count().collect())
    place = F.pmod(F.xxhash64("id"), F.lit(1 << 30))
    share = F.when(F.col("label") == 1, min(1.0, sample / sizes.get(1, 1))).otherwise(min(1.0, sample / sizes.get(0, 1)))
    chosen = stored(known.filter(place < share * (1 << 30)), "labelled-sample")
    rows = (docs.select(F.col(id_col).alias("of"), F.col(text_col).alias("text")).filter("text IS NOT NULL")
            .join(F.broadcast(chosen), F.col("of") == F.col("id")).select("id", "text", "label").toPandas())
    rows = rows.sort_values(["id", "text"]).reset_index(drop=True)
    if rows["label"].nunique() < 2:
        return ToxicityModel(np.zeros(1 << FEATURE_BITS, "float32"), -30.0, float(rows["label"].mean() if len(rows) else 0))
    target = rows["label"].to_numpy("float64")
    drawn = np.bincount(rows["label"], minlength=2)
    return fit(list(rows["text"]), target, np.array([sizes[0] / drawn[0], sizes[1] / drawn[1]])[rows["label"]])


def score_texts(docs: DataFrame, model: ToxicityModel, text_col: str = "text", threshold: float = 0.3) -> DataFrame:
    """The documents with toxicity and toxic_sentences, the (start, end, score) of each sentence to blame."""
    weights = docs.sparkSession.sparkContext.broadcast(model)

    def score(texts: pd.Series) -> pd.DataFrame:
        scores, places = [], []
        for part in chunks(texts.fillna("")):
            more, found = weights.value.score(part, threshold)
            scores += more.tolist()
            places += found
        return pd.DataFrame({"score": scores, "sentences": places})

    kind = "score double, sentences array<struct<start: int, end: int, score: double>>"
    return docs.withColumn("__toxic", F.pandas_udf(score, kind)(F.col(text_col))).withColumns(
        {"toxicity": F.col("__toxic.score"), "toxic_sentences": F.col("__toxic.sentences")}).drop("__toxic")


def score_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   label_col: str = "toxic", threshold: float = 0.3) -> DataFrame:
    """One row per document: doc_id, held_out, score, predicted and toxic_sentences, learned from labels not held out."""
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    fold = held_out(F.col("doc_id"), 4, 2)
    known = labels.select(F.col(id_col).alias("doc_id"), F.col(label_col).alias("label"))
    model = train(rows, known.filter(~fold), "doc_id", "text", "label")
    return score_texts(rows, model, threshold=threshold).select(
        "doc_id", fold.alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= threshold).cast("int").alias("predicted"), "toxic_sentences")
