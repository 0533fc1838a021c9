"""Pack tokenised documents into training sequences by harmonic classes.

A sequence of ``capacity`` tokens is filled with equal pieces, k pieces of
``capacity // k`` tokens. Documents are cut into such lengths, the largest first,
so every piece belongs to a class whose sequences take a fixed number of pieces.
Then a piece's place follows from its rank in its class alone: workers number
their own pieces, and only the counts by worker and class are brought together.
What is left when a class can't fill another sequence is less than one sequence
for each class however large the input, and is packed first-fit.

Every document ends with ``end_id``; null text counts as empty, so it becomes
that one token. Rows with equal ids are packed each on its own. An empty table
gives an empty result.
"""

from __future__ import annotations

import base64
import re
from array import array
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockflow.llm.storage import stored

#: How the vocabulary's tokenizer splits text before it merges bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECES = "doc_id {id}, start long, length long, doc_tokens long, ids binary, worker int, rank long"
#: Characters encoded at once, and words whose ids are kept.
PART_CHARS, CACHED_WORDS = 1 << 20, 1 << 17
#: Token ids that a worker holds before it passes their pieces on.
HELD_TOKENS = 1 << 19
#: Tokens that the tokenizer finds in a text before it splits it into words.
SPECIAL_TOKENS = {"<|endoftext|>": 50256}
BETWEEN_WORDS = re.compile(r"(?<=\S) (?=\S)")


class WordEncoder(dict):
    """Token ids, as little-endian 32-bit integers, of words that follow a space.

    The tokenizer never merges across a space that a word follows, so a text's
    ids are those of its words, and frequent words are encoded once.
    """

    def __init__(self, ranks_file: str):
        import tiktoken

        with open(ranks_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encode = tiktoken.Encoding("words", pat_str=PATTERN, mergeable_ranks=ranks,
                                        special_tokens={}).encode_ordinary

    def __missing__(self, word: str) -> bytes:
        if not word or word[0].isspace():
            raise KeyError(word)
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = ids = array("I", self.encode(" " + word)).tobytes()
        return ids

    def ids(self, text: str) -> bytes:
        """All ids of a text; special tokens in it have their own."""
        for token, number in SPECIAL_TOKENS.items():
            if token in text:
                return array("I", [number]).tobytes().join(map(self.ids, text.split(token)))
        out, at = [], 0
        while at < len(text):
            cut = BETWEEN_WORDS.search(text, at + PART_CHARS)
            part = text[at:cut.start() if cut else len(text)]
            at += len(part)
            first, *words = part.split(" ")
            try:  # a part other than the first starts with the space before its first word
                out += [array("I", self.encode(first)).tobytes(), *map(self.__getitem__, words)]
            except KeyError:  # runs of blanks are tokens of their own
                del out[len(out):]
                out.append(array("I", self.encode(part)).tobytes())
        return b"".join(out)


def piece_length(left: int, capacity: int) -> int:
    """The longest piece of a harmonic class that ``left`` tokens fill."""
    if left >= capacity:
        return capacity
    fits = capacity // left
    return left if capacity // fits == left else capacity // (fits + 1)


def _pieces(batches: Iterator[pd.DataFrame], ranks_file: str, end_id: int, capacity: int) -> Iterator[pd.DataFrame]:
    encoder, ranks, worker = WordEncoder(ranks_file), Counter(), TaskContext.get().partitionId()
    end = array("I", [end_id]).tobytes()
    columns = ["doc_id", "start", "length", "doc_tokens", "ids", "worker", "rank"]
    for batch in batches:
        rows, held = [], 0
        for doc_id, text in zip(batch["doc_id"], batch["text"]):
            ids = encoder.ids(text or "") + end
            total, start = len(ids) // 4, 0
            while start < total:
                length = piece_length(total - start, capacity)
                rows.append((doc_id, start, length, total, ids[4 * start:4 * (start + length)], worker, ranks[length]))
                ranks[length] += 1
                start += length
            held += total
            if held >= HELD_TOKENS:
                yield pd.DataFrame(rows, columns=columns)
                rows, held = [], 0
        if rows:
            yield pd.DataFrame(rows, columns=columns)


def _first_fit(pieces: pd.DataFrame, capacity: int) -> pd.DataFrame:
    """Sequence and offset of the few pieces that fill no sequence of their class, longest first."""
    used: list[int] = []
    places = []
    for length in sorted(pieces["length"], reverse=True):
        at = next((i for i, n in enumerate(used) if n + length <= capacity), len(used))
        if at == len(used):
            used.append(0)
        places.append((at, used[at]))
        used[at] += length
    out = pieces.sort_values(["length", "place"], ascending=[False, True], kind="stable")
    return out.assign(sequence=[s for s, _ in places], offset=[o for _, o in places])


def pack_documents(docs: DataFrame, ranks_file: str, id_col: str = "doc_id", text_col: str = "text",
                   end_id: int = 1, capacity: int = 2048) -> DataFrame:
    """One row per piece of a document: its ids (little-endian 32-bit) and its place in a sequence.

    Columns: doc_id, start, length, doc_tokens, ids, sequence_id, offset.
    ``ranks_file`` must be readable on every worker.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kind = texts.schema["doc_id"].dataType.simpleString()
    pieces = stored(texts.mapInPandas(lambda b: _pieces(b, ranks_file, end_id, capacity), PIECES.format(id=kind)),
                    "token-pieces")
    per_sequence = F.floor(F.lit(capacity) / F.col("length"))
    by_class = Window.partitionBy("length")
    counts = (pieces.groupBy("length", "worker").agg(F.count(F.lit(1)).alias("pieces"))
              .withColumn("before", F.sum("pieces").over(by_class.orderBy("worker")) - F.col("pieces"))
              .withColumn("full", F.floor(F.sum("pieces").over(by_class) / per_sequence)))
    counts = stored(counts, "piece-counts")
    classes = counts.groupBy("length").agg(F.max("full").alias("full"))
    firsts = classes.select(F.col("length").alias("class"),
                            (F.sum("full").over(Window.orderBy("length")) - F.col("full")).alias("first"))
    filled = classes.agg(F.sum("full")).first()[0] or 0
    places = counts.join(firsts, F.col("length") == F.col("class")).select(
        F.col("length").alias("of_length"), F.col("worker").alias("of_worker"), "before", "full", "first")
    placed = (pieces.join(places, (F.col("length") == F.col("of_length")) & (F.col("worker") == F.col("of_worker")))
              .withColumn("place", F.col("rank") + F.col("before"))
              .withColumn("in_class", F.floor(F.col("place") / per_sequence)))
    columns = ["doc_id", "start", "length", "doc_tokens", "ids", "sequence_id", "offset"]
    full = placed.filter("in_class < full").select(
        "*", (F.col("first") + F.col("in_class")).alias("sequence_id"),
        (F.col("place") % per_sequence * F.col("length")).alias("offset")).select(columns)
    rest = placed.filter("in_class >= full")
    fitted = rest.select("length", "place").groupBy().applyInPandas(
        lambda pieces: _first_fit(pieces, capacity), "length long, place long, sequence long, offset long")
    rest = rest.join(fitted, ["length", "place"]).withColumn("sequence_id", F.col("sequence") + filled).select(columns)
    return full.unionByName(rest)
