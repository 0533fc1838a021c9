"""Filter documents by rules whose outcomes are kept in a ledger.

Every rule is evaluated once for every document. The ledger stores the measurements
and one number per document whose bits say which rules it fails. A policy is a named
set of rules: applying one, or asking what each of its rules costs, takes bit
operations on the ledger and never reads a text again. New rules go to the end of
:data:`RULES`, and a changed policy gets a new name, so old ledgers and verdicts stay
valid.

Null texts count as empty and fail for their length. Rows with equal ids each get a
row of their own. An empty table gives an empty ledger.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockflow.llm.storage import stored

#: A word, and a word without any letter.
WORD = r"[^\x20\x09-\x0D]+"
LETTERLESS_WORD = r"(?<![^\x20\x09-\x0D])[^\x20\x09-\x0D\p{L}]++(?![^\x20\x09-\x0D])"
SYMBOLS = "[#*$%&|<>]"


@dataclass(frozen=True)
class Rule:
    """A rule's name and the condition, over the measurements, under which a document fails it."""

    name: str
    fails: str


#: A rule's place is its bit in the ledger.
RULES = (
    Rule("few_words", "n_words < 50"),
    Rule("repeated_phrases", "100 * n_repeat_words > 50 * n_words"),
    Rule("word_length", "word_chars NOT BETWEEN 3 * n_words AND 10 * n_words"),
    Rule("symbols", "10 * n_symbols > n_words"),
    Rule("words_without_letters", "5 * n_letterless_words > n_words"),
    Rule("capitals", "2 * n_capitals > n_letters"),
    Rule("repeated_lines", "2 * n_dup_lines > n_lines"),
)
#: Rules that any policy should hold, and the policies by name.
BASE = ("few_words", "repeated_phrases")
POLICIES = {
    "base": BASE,
    "2024-1": (*BASE, "word_length", "symbols", "words_without_letters", "capitals", "repeated_lines"),
}
CURRENT = "2024-1"


def rule_bits(names: tuple[str, ...]) -> int:
    """The number whose set bits are the places of the named rules."""
    places = {rule.name: place for place, rule in enumerate(RULES)}
    return sum(1 << places[name] for name in set(names))


def _bound(value: Column, use) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def repeated_words(words: Column, length: int = 3) -> Column:
    """Number of ``words`` (a bound array) in runs of ``length`` words that occur at least twice, the first occurrence included.

    Runs are compared by a 64-bit hash within their own text. Only texts with equal runs sort them to find their places.
    """
    def covered(run: Column) -> Column:
        ordered = F.sort_array(F.transform(run, lambda hash_, at: F.struct(hash_.alias("hash"), at.alias("at"))))
        return _bound(ordered, lambda o: F.size(F.array_distinct(F.flatten(F.transform(
            F.filter(o, lambda r, i: F.coalesce(r["hash"] == F.get(o, i - 1)["hash"], F.lit(False))
                     | F.coalesce(r["hash"] == F.get(o, i + 1)["hash"], F.lit(False))),
            lambda r: F.array(*[r["at"] + i for i in range(length)]))))))

    places = F.when(F.size(words) >= length, F.sequence(F.lit(0), F.size(words) - length)).otherwise(F.array().cast("array<int>"))
    runs = F.transform(places, lambda at: F.xxhash64(*[F.get(words, at + i) for i in range(length)]))
    return _bound(runs, lambda run: F.when(F.size(F.array_distinct(run)) < F.size(run), covered(run)).otherwise(F.lit(0)))


def measurements(text: Column) -> dict[str, Column]:
    """What the rules look at, as counts over the whole text; ``words`` and ``lines`` hold several."""
    text = F.coalesce(text, F.lit(""))

    def kept(drop: str) -> Column:
        return F.length(F.regexp_replace(text, drop, ""))

    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(WORD))
    line_counts = _bound(lines, lambda l: F.struct(F.size(l).alias("n_lines"),
                                                   (F.size(l) - F.size(F.array_distinct(l))).alias("n_dup_lines")))
    words = F.regexp_extract_all(text, F.lit(WORD), F.lit(0))
    word_counts = _bound(words, lambda w: F.struct(F.size(w).alias("n_words"), repeated_words(w).alias("n_repeat_words")))
    return {
        "words": word_counts,
        "lines": line_counts,
        "word_chars": F.length(F.translate(text, " \t\n\x0b\x0c\r", "")),
        "n_symbols": kept(SYMBOLS.replace("[", "[^") + "+"),
        "n_letterless_words": F.regexp_count(text, F.lit(LETTERLESS_WORD)),
        "n_letters": kept(r"\P{L}+"),
        "n_capitals": kept(r"\P{Lu}+"),
    }


MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_letterless_words",
            "n_letters", "n_capitals")


def rule_ledger(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One stored row per document: doc_id, the measurements, and ``failed``, with a bit for each rule it fails."""
    measured = docs.select(F.col(id_col).alias("doc_id"), *[c.alias(n) for n, c in measurements(F.col(text_col)).items()])
    counts = measured.select("*", "words.*", "lines.*")
    # The measurements are stored before the rules read them, so that none is computed once per rule.
    counts = stored(counts.select("doc_id", *[F.col(name).cast("long") for name in MEASURES]), "quality-measurements")
    failed = F.lit(0).cast("long")
    for place, rule in enumerate(RULES):
        failed = failed.bitwiseOR(F.when(F.expr(rule.fails), F.lit(1 << place)).otherwise(F.lit(0)).cast("long"))
    return counts.withColumn("failed", failed)


def passes(policy: str, failed: Column | None = None) -> Column:
    """Whether a ledger row fails none of a policy's rules."""
    bits = F.col("failed") if failed is None else failed
    return bits.bitwiseAND(F.lit(rule_bits(POLICIES[policy])).cast("long")) == 0


def judge_documents(docs: DataFrame, policy: str = CURRENT, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The ledger with base_failed and kept, a policy's verdict."""
    return rule_ledger(docs, id_col, text_col).withColumns({"base_failed": ~passes("base"),
                                                            "kept": passes("base") & passes(policy)})


def rule_costs(ledger: DataFrame) -> DataFrame:
    """What each rule does in each policy: (policy, rule, n_docs, n_kept, n_failed, n_only).

    ``n_only`` documents fail no other rule of the policy, so they would be kept without this one. Documents are first
    counted by the rules they fail, so all policies are settled on a few rows.
    """
    uses = F.array(*[F.struct(F.lit(policy).alias("policy"), F.lit(rule_bits(names)).cast("long").alias("bits"),
                              F.lit(name).alias("rule"), F.lit(rule_bits((name,))).cast("long").alias("bit"))
                     for policy, names in POLICIES.items() for name in names])
    patterns = ledger.groupBy("failed").agg(F.count(F.lit(1)).alias("docs"))
    against = F.col("failed").bitwiseAND(F.col("bits"))

    def docs_where(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("docs"))), F.lit(0))

    return patterns.select("failed", "docs", F.inline(uses)).groupBy("policy", "rule").agg(
        F.sum("docs").alias("n_docs"), docs_where(against == 0).alias("n_kept"),
        docs_where(against.bitwiseAND(F.col("bit")) != 0).alias("n_failed"),
        docs_where(against == F.col("bit")).alias("n_only"))
