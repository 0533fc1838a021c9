"""Turn documents into fill-in-the-middle training texts, and back.

A document is cut at two places into prefix, middle and suffix, and the middle is
moved to the end behind marks, so that a model learns to fill gaps. The places are
counted in units (characters by default; any pattern, such as ``\\X`` for what a
reader sees as one letter). One match of the repeated unit captures every
repetition, so the ends it holds give the number of units and both cuts.

The cuts depend on a document's id and the seed alone, so reruns agree. Null texts
count as empty. Empty texts, texts that hold a mark, texts that the unit doesn't
cover and a fixed share of all texts stay plain. Rows with equal ids are cut by the
same hashes; a null id counts as an empty one. An empty table gives an empty result.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What precedes the prefix, the suffix and the middle.
MARKS = ("<P>", "<S>", "<M>")
#: Units that one match captures. Longer texts take several matches, so memory doesn't grow with a text's captures.
STRETCH = 1 << 17
COLUMNS = "doc_id {id}, n long, form string, prefix_chars long, middle_chars long, output string"


class Cutter:
    """Finds the places between the units of a text."""

    def __init__(self, unit: str = "."):
        self.whole = regex.compile(f"({unit})*", regex.DOTALL)
        self.stretch = regex.compile(f"({unit}){{0,{STRETCH}}}+", regex.DOTALL)

    def cut(self, text: str, first: int, second: int) -> tuple[int, int, int] | None:
        """The number n of units, and where the ``first % (n + 1)``-th and the ``second % (n + 1)``-th end, in order.

        None if the units don't cover the text.
        """
        if len(text) > STRETCH:
            return self._cut_long(text, first, second)
        match = self.whole.fullmatch(text)
        if match is None:
            return None
        ends = [0, *match.ends(1)]
        low, high = sorted((first % len(ends), second % len(ends)))
        return len(ends) - 1, ends[low], ends[high]

    def _cut_long(self, text: str, first: int, second: int) -> tuple[int, int, int] | None:
        starts, n = [0], 0
        while True:
            match = self.stretch.match(text, starts[-1])
            n += len(match.ends(1))
            if n < STRETCH * len(starts):
                break
            starts.append(match.end())
        if match.end() < len(text):
            return None

        def place(units: int) -> int:
            """Match the stretch that holds the place once more."""
            at, rest = divmod(units, STRETCH)
            return self.stretch.match(text, starts[at]).ends(1)[rest - 1] if rest else starts[at]

        low, high = sorted((first % (n + 1), second % (n + 1)))
        return n, place(low), place(high)


def _rearranged(batches: Iterator[pd.DataFrame], unit: str, marks: Sequence[str], rate: int, suffix_first: int
                ) -> Iterator[pd.DataFrame]:
    cutter, marked = Cutter(unit), re.compile("|".join(map(re.escape, marks)))
    before_prefix, before_suffix, before_middle = marks
    for batch in batches:
        rows = []
        for text, (first, second, third, fourth) in zip(batch["text"], batch["hashes"]):
            cuts = cutter.cut(text, int(first), int(second))
            if not text or cuts is None or third % 100 >= rate or marked.search(text):
                rows.append((cuts and cuts[0], "plain", None, None, text))
                continue
            n, low, high = cuts
            prefix, middle, suffix = text[:low], text[low:high], text[high:]
            if fourth % 100 < suffix_first:
                form, output = "spm", (before_suffix, suffix, before_prefix, prefix, before_middle, middle)
            else:
                form, output = "psm", (before_prefix, prefix, before_suffix, suffix, before_middle, middle)
            rows.append((n, form, len(prefix), len(middle), "".join(output)))
        out = pd.DataFrame(rows, columns=["n", "form", "prefix_chars", "middle_chars", "output"])
        yield out.astype({c: "Int64" for c in ("n", "prefix_chars", "middle_chars")}).assign(doc_id=batch["doc_id"])


def id_hashes(doc_id: Column, seed: int = 1) -> Column:
    """Four numbers below 2**32 that are fixed by an id and the seed."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    return F.array(*[F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)])


def fill_in_middle(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = 1, unit: str = ".",
                   marks: Sequence[str] = MARKS, rate: int = 90, suffix_first: int = 20) -> DataFrame:
    """One row per document: doc_id, n (its units), form, prefix_chars, middle_chars and output, the training text.

    ``rate`` percent of the texts are rearranged. Of these, ``suffix_first`` percent have the form ``spm`` (suffix,
    prefix, middle) and the others ``psm`` (prefix, suffix, middle). The rest are ``plain``, with null lengths.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"),
                        id_hashes(F.col(id_col), seed).alias("hashes"))
    schema = COLUMNS.format(id=texts.schema["doc_id"].dataType.simpleString())
    return texts.mapInPandas(lambda batches: _rearranged(batches, unit, marks, rate, suffix_first), schema)


def restored_text(form: Column, output: Column, marks: Sequence[str] = MARKS) -> Column:
    """The document that an output of :func:`fill_in_middle` was made from."""
    parts = F.split(output, "|".join(rf"\Q{mark}\E" for mark in marks), -1)
    return (F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
            .when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(output))
