"""Builders of small corpora."""

from __future__ import annotations

import random

import pytest

WORDS = [a + b for a in "bdfgklmnprst" for b in ("a", "eno", "ilu", "or", "ust", "amp", "ery")]


@pytest.fixture
def prose():
    """A function (seed, words) -> text of made-up words in short lines."""
    def write(seed: int, words: int) -> str:
        rng = random.Random(seed)
        out = [rng.choice(WORDS) + rng.choice(WORDS) for _ in range(words)]
        return "\n".join(" ".join(out[at:at + 12]) for at in range(0, words, 12))
    return write


@pytest.fixture
def corpus(spark):
    """A function (rows of (doc_id, text, lang, source)) -> documents with columns that clash with results."""
    def build(rows):
        full = [(*row, 1, "x", True) for row in rows]
        return spark.createDataFrame(full, "doc_id long, text string, lang string, source string, size int, name string, "
                                           "kept boolean")
    return build
