"""Hashes of words and word sequences for whole batches of texts.

Words are runs of anything but ASCII blanks. Their hashes are computed on the
texts' bytes in one go, which is many times faster than hashing word by word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

_RNG = np.random.default_rng(20240229)
_BYTES = _RNG.integers(1, 1 << 63, 256, dtype="uint64") * np.uint64(2) + np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_STEP_BACK = np.uint64(pow(int(_STEP), -1, 1 << 64))
_BLANK = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
#: Texts are hashed together up to this many characters.
CHUNK = 1 << 19


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that all their bits depend on all input bits."""
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    return (values ^ (values >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)


def _powers(count: int, step: np.uint64 = _STEP) -> np.ndarray:
    return np.cumprod(np.full(count, step, "uint64"))


#: Powers for data of up to so many bytes are kept; small enough to stay in a processor's cache.
_KEPT = 1 << 16
_AHEAD, _BACK = _powers(_KEPT), _powers(_KEPT, _STEP_BACK)


def split_words(texts: list[str], blank: np.ndarray = _BLANK) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The texts' bytes in a row, each followed by a space, the words' starts and ends there, and the texts' ends."""
    encoded = [text.encode() for text in texts]
    joined = b" ".join([*encoded, b""])
    data, gap = np.frombuffer(joined, "uint8"), np.append(True, np.frombuffer(joined.translate(blank.tobytes()), bool))
    turns = np.flatnonzero(gap[1:] != gap[:-1])  # words start and end in turn, as the last byte is a space
    return data, turns[::2], turns[1::2], np.cumsum([len(text) + 1 for text in encoded])


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of the bytes of each span; no span is empty.

    A byte weighs a power of the step by its place in the span. Differences of running sums over all
    the data give these sums once they are divided by the power at the span's start.
    """
    if not len(starts):
        return np.empty(0, "uint64")
    size = len(data)
    ahead, back = (_AHEAD[:size], _BACK) if size <= _KEPT else (_powers(size), _powers(size, _STEP_BACK))
    sums = np.zeros(size + 1, "uint64")
    np.cumsum(_BYTES.take(data) * ahead, out=sums[1:])
    return mix((sums[ends] - sums[starts]) * back[starts] * _STEP)


def hash_words(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts in a row, and the number of words in each text."""
    data, starts, ends, edges = split_words(texts)
    return hash_spans(data, starts, ends), np.diff(np.searchsorted(starts, edges), prepend=0)


def chunks(texts: Iterable[str], most: int = CHUNK) -> Iterator[list[str]]:
    """Group texts so that each group has about ``most`` characters."""
    held, size = [], 0
    for text in texts:
        held.append(text)
        size += len(text)
        if size >= most:
            yield held
            held, size = [], 0
    if held:
        yield held


def hash_shingles(words: np.ndarray, counts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``length`` words in each text, and their number in each text.

    A shorter text has one run, all its words; a text without words has none.
    """
    padded = np.concatenate([words, np.zeros(length, "uint64")])
    weights = _powers(length)
    runs = np.zeros(len(words), "uint64")
    for place in range(length):
        runs += padded[place:place + len(words)] * weights[place]
    starts = np.cumsum(counts) - counts
    for at in np.flatnonzero((counts > 0) & (counts < length)):
        own = words[starts[at]:starts[at] + counts[at]]
        runs[starts[at]] = (own * weights[:len(own)]).sum(dtype="uint64")
    number = np.where(counts >= length, counts - length + 1, np.minimum(counts, 1))
    place = np.arange(len(words)) - np.repeat(starts, counts)
    return mix(runs[place < np.repeat(number, counts)]), number
