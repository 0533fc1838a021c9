"""Identify the language of texts from their character n-grams.

A sparse multinomial logistic regression on TF-IDF weights of hashed n-grams of one
to three letters. Document frequencies come from all training texts. The weights are
fitted on a bounded sample with the follow-the-regularised-leader rule, whose L1 part
keeps useless n-grams at zero and whose L2 part keeps the others small. The scores are
then calibrated on texts held back from the fit: one temperature divides the logits.

Null texts and texts without a letter are ``und`` with score 0, and so is every text
when no row has a language to learn. Texts are read whole. An empty table gives an empty
result.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockflow.llm.storage import stored
from dockflow.llm.words import chunks

UNKNOWN = "und"
#: Hashed n-grams, and texts of a language that the weights are fitted on.
FEATURES, SAMPLE = 1 << 15, 1500
#: Learning rate, its offset, and the L1 and L2 penalties.
ALPHA, BETA, L1, L2 = 2.0, 1.0, 0.02, 0.01
EPOCHS, HELD_BACK = 4, 5
_LETTER = np.array([chr(code).isalpha() for code in range(sys.maxunicode + 1)])


def letter_ngrams(texts: list[str]) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Hashed n-grams of one, two and three characters at each place, the texts' starts, and whether each has a letter.

    All but letters counts as a gap, and each text is followed by two gaps, so no n-gram spans two texts.
    """
    codes = np.frombuffer("".join(text.lower() + "  " for text in texts).encode("utf-32-le"), "<u4")
    letter = _LETTER[codes]
    codes = np.where(letter, codes, 32).astype("uint32")
    starts = np.cumsum([0, *[len(text.lower()) + 2 for text in texts[:-1]]])
    after = np.concatenate([codes[1:], [32, 32]]).astype("uint32")
    hashes, grams = np.zeros(len(codes), "uint32"), []
    for part in (codes, after[:-1], after[1:]):
        hashes = (hashes ^ part) * np.uint32(0x9E3779B1)
        hashes ^= hashes >> np.uint32(15)
        grams.append((hashes * np.uint32(0x85EBCA77) >> np.uint32(17)).astype("int32"))
    return grams, starts, np.add.reduceat(letter, starts, dtype="int64") > 0


def _text_features(text: str) -> np.ndarray:
    """How often each hashed n-gram occurs in a text."""
    return np.bincount(np.concatenate(letter_ngrams([text])[0]), minlength=FEATURES)


def _document_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    counts, texts = np.zeros(FEATURES, "int64"), 0
    seen = np.zeros(FEATURES, bool)
    for batch in batches:
        for part in chunks(batch["text"]):
            grams, starts, _ = letter_ngrams(part)
            for start, end in zip(starts, [*starts[1:], len(grams[0])]):
                for gram in grams:
                    seen[gram[start:end]] = True
                counts += seen
                seen[:] = False
        texts += len(batch)
    used = np.flatnonzero(counts)
    yield pd.DataFrame({"feature": [-1, *used], "texts": [texts, *counts[used]]})


def _sparse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for text in batch["text"]:
            counts = _text_features(text)
            used = np.flatnonzero(counts)
            rows.append((used.astype("<i4").tobytes(), (counts[used] / counts.sum()).astype("<f4").tobytes()))
        yield batch[["part", "lang"]].assign(features=[f for f, _ in rows], shares=[s for _, s in rows])


def fit_weights(features: list[np.ndarray], values: list[np.ndarray], labels: np.ndarray, classes: int) -> np.ndarray:
    """Follow-the-regularised-leader with elastic-net penalties; the last row of the weights is the bias."""
    total, squares = np.zeros((FEATURES + 1, classes)), np.zeros((FEATURES + 1, classes))
    rng = np.random.default_rng(3)

    def weights(rows):
        rate = (BETA + np.sqrt(squares[rows])) / ALPHA + L2
        return np.where(np.abs(total[rows]) > L1, (np.sign(total[rows]) * L1 - total[rows]) / rate, 0.0)

    for _ in range(EPOCHS):
        for at in rng.permutation(len(features)):
            rows, x = np.append(features[at], FEATURES), np.append(values[at], 1.0)
            now = weights(rows)
            chance = softmax(x @ now)
            chance[labels[at]] -= 1
            slope = x[:, None] * chance
            grown = squares[rows] + slope ** 2
            total[rows] += slope - (np.sqrt(grown) - np.sqrt(squares[rows])) / ALPHA * now
            squares[rows] = grown
    return weights(slice(None))


def softmax(logits: np.ndarray) -> np.ndarray:
    powers = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return powers / powers.sum(axis=-1, keepdims=True)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """The divisor of the logits under which the true classes are likeliest."""
    if not len(labels):
        return 1.0
    loss = lambda t: -np.log(softmax(logits / t)[np.arange(len(labels)), labels] + 1e-12).mean()
    return float(min(np.geomspace(0.05, 20, 121), key=loss))


@dataclass
class LanguageModel:
    """Languages, and the weight of each n-gram (IDF included) for each of them."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray
    temperature: float

    def predict(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The likeliest language of each text and its probability."""
        names, scores = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
        if not self.languages or not texts:
            return names, scores
        grams, starts, lettered = letter_ngrams(texts)
        length = np.diff([*starts, len(grams[0])]) * len(grams)
        logits = np.stack([sum(np.add.reduceat(column[gram], starts) for gram in grams) / length
                           for column in self.weights.T], axis=1)
        chances = softmax((logits + self.bias) / self.temperature)
        best = chances.argmax(axis=1)
        names[lettered] = np.array(self.languages, object)[best[lettered]]
        scores[lettered] = chances[lettered, best[lettered]]
        return names, scores


def train(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", sample: int = SAMPLE,
          scale: float = 50.0) -> LanguageModel:
    """Learn from the rows that have a text and a language; ``sample`` bounds the texts fitted for each language."""
    rows = docs.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).filter(
        "text IS NOT NULL AND lang IS NOT NULL")
    frequencies = dict(rows.select("text").mapInPandas(_document_counts, "feature int, texts long")
                       .groupBy("feature").agg(F.sum("texts")).toLocalIterator())
    counts = np.array([frequencies.get(feature, 0) for feature in range(FEATURES)])
    idf = np.log((1 + frequencies.get(-1, 0)) / (1 + counts)) * scale
    sizes = stored(rows.groupBy("lang").agg(F.count(F.lit(1)).alias("texts")).withColumnRenamed("lang", "of"), "languages")
    place = F.pmod(F.xxhash64("text"), F.lit(1 << 30))
    # A text comes once, however many copies it has.
    chosen = (rows.join(sizes, F.col("lang") == F.col("of")).filter(place < F.lit(float(sample << 30)) / F.col("texts"))
              .dropDuplicates(["text", "lang"]))
    fitted = chosen.select("text", "lang", F.pmod(F.xxhash64("text", F.lit(1)), F.lit(HELD_BACK)).alias("part")).mapInPandas(
        _sparse, "part long, lang string, features binary, shares binary").toPandas()
    fitted = fitted.sort_values(["lang", "features"], kind="stable").reset_index(drop=True)
    languages = sorted(fitted["lang"].unique())
    if not languages:
        return LanguageModel([], np.zeros((FEATURES, 0)), np.zeros(0), 1.0)
    features = [np.frombuffer(row, "<i4") for row in fitted["features"]]
    values = [np.frombuffer(row, "<f4") * idf[used] for row, used in zip(fitted["shares"], features)]
    labels = np.searchsorted(languages, fitted["lang"])
    back = (fitted["part"] == 0).to_numpy() & (len(fitted) > HELD_BACK)
    pick = lambda rows, where: [row for row, use in zip(rows, where) if use]
    weights = fit_weights(pick(features, ~back), pick(values, ~back), labels[~back], len(languages))
    logits = np.array([x @ weights[used] + weights[-1] for x, used in zip(pick(values, back), pick(features, back))])
    temperature = fit_temperature(logits, labels[back])
    return LanguageModel(languages, (weights[:-1] * idf[:, None]).astype("float32"), weights[-1], temperature)


def identify(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """The documents with lang_pred and lang_score."""
    def guess(texts: pd.Series) -> pd.DataFrame:
        parts = [model.predict(part) for part in chunks(texts.fillna(""))]
        names = np.concatenate([n for n, _ in parts]) if parts else []
        return pd.DataFrame({"lang": names, "score": np.concatenate([s for _, s in parts]) if parts else []})

    guessed = F.pandas_udf(guess, "lang string, score double")(F.col(text_col))
    return docs.withColumn("__lang", guessed).withColumns(
        {"lang_pred": F.col("__lang.lang"), "lang_score": F.col("__lang.score")}).drop("__lang")


def held_out(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether a document is in the fold that training leaves out; rows without an id never are."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == fold, F.lit(False))


def predict_languages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      lang_col: str = "lang") -> DataFrame:
    """One row per document: doc_id, held_out, lang_pred and score, learned from the rows not held out."""
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"),
                       held_out(F.col(id_col), 3, 1).alias("held_out"))
    model = train(rows.filter("NOT held_out"))
    return identify(rows.select("doc_id", "text", "held_out"), model).select(
        "doc_id", "held_out", "lang_pred", F.col("lang_score").alias("score"))
