"""Fill-in-the-middle texts, quality rules and the trie of conversation prefixes."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from dockflow.llm import conversation_trie, fill_middle, quality_rules

ODD_TEXTS = [None, "", " \n\t", "a", "é🙂x", "with <S> inside", "<", "<P", "ends with <", "line\n\nline\nline ", "word " * 70]


def test_fill_in_middle_moves_the_middle_and_restores_the_text(corpus, prose):
    texts = ODD_TEXTS + [prose(i, 5 + i) for i in range(200)]
    docs = corpus([(i, text, None, None) for i, text in enumerate(texts)] + [(None, "no id", None, None), (5, "same id", None, None)])
    out = fill_middle.fill_in_middle(docs)
    rows = out.withColumn("restored", fill_middle.restored_text(F.col("form"), F.col("output"))).collect()
    assert len(rows) == len(texts) + 2
    assert Counter(row.restored for row in rows) == Counter([*(text or "" for text in texts), "no id", "same id"])
    assert {row.form for row in rows} == {"plain", "psm", "spm"}
    for row in rows:
        assert row.n == len(row.restored)
        if row.form == "plain":
            assert row.output == row.restored and row.prefix_chars is None and row.middle_chars is None
        else:
            assert row.output.endswith("<M>" + row.restored[row.prefix_chars:row.prefix_chars + row.middle_chars])
    assert fill_middle.fill_in_middle(corpus([])).count() == 0


def test_cuts_lie_between_units_of_any_kind_and_in_long_texts():
    assert fill_middle.Cutter().cut("abcd", 5 + 3, 10 + 1) == (4, 1, 3)
    assert fill_middle.Cutter(r"\X").cut("éa", 1, 2) == (2, 2, 3)
    assert fill_middle.Cutter(r"\w").cut("a b", 1, 2) is None
    words, long = fill_middle.Cutter(r"\w+\s*"), "ab c " * fill_middle.STRETCH
    n = 2 * fill_middle.STRETCH
    assert words.cut(long, n, fill_middle.STRETCH + 1) == (n, 5 * (fill_middle.STRETCH // 2) + 3, len(long))
    assert words.cut(long + "!", 1, 2) is None


def counted(text: str | None) -> dict[str, int]:
    """The measurements, counted word by word."""
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(zip(words, words[1:], words[2:]))
    repeated = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return {"n_words": len(words), "word_chars": sum(map(len, words)), "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
            "n_lines": len(lines), "n_dup_lines": len(lines) - len(set(lines)), "n_repeat_words": len(repeated),
            "n_letterless_words": sum(not any(map(str.isalpha, w)) for w in words),
            "n_letters": sum(map(str.isalpha, text)), "n_capitals": sum(map(str.isupper, text))}


def test_ledger_holds_measurements_and_failed_rules(corpus, prose):
    rng = random.Random(5)
    texts = ODD_TEXTS + [prose(i, 80) for i in range(20)] + ["12 -- " * 5 + prose(1, 60), prose(2, 60).upper(), "| " + prose(3, 70).replace(" ", " | ")]
    texts += [" ".join(rng.choice("ab # É 7 \n".split(" ")) for _ in range(rng.randrange(120))) for _ in range(60)]
    docs = corpus([(i, text, None, None) for i, text in enumerate(texts)])
    rows = quality_rules.judge_documents(docs).collect()
    assert len(rows) == len(texts)
    for row in rows:
        want = counted(texts[row.doc_id])
        assert {name: row[name] for name in want} == want
        fails = [want["n_words"] < 50, 100 * want["n_repeat_words"] > 50 * want["n_words"],
                 not 3 * want["n_words"] <= want["word_chars"] <= 10 * want["n_words"], 10 * want["n_symbols"] > want["n_words"],
                 5 * want["n_letterless_words"] > want["n_words"], 2 * want["n_capitals"] > want["n_letters"],
                 2 * want["n_dup_lines"] > want["n_lines"]]
        assert row.failed == sum(1 << place for place, bad in enumerate(fails) if bad)
        assert (row.base_failed, row.kept) == (any(fails[:2]), not any(fails))
    assert sum(row.kept for row in rows) >= 20
    assert quality_rules.rule_ledger(corpus([])).count() == 0


def test_rule_costs_count_what_only_one_rule_drops(spark):
    failed = [0, 0, 1, 3, 8, 9, 8]
    ledger = spark.createDataFrame([(value,) for value in failed], "failed long")
    costs = {(row.policy, row.rule): row for row in quality_rules.rule_costs(ledger).collect()}
    assert len(costs) == sum(map(len, quality_rules.POLICIES.values()))
    few, symbols = costs["2024-1", "few_words"], costs["2024-1", "symbols"]
    assert (few.n_docs, few.n_kept, few.n_failed, few.n_only) == (7, 2, 3, 1)
    assert (symbols.n_failed, symbols.n_only) == (3, 2)
    assert costs["base", "few_words"].n_kept == 4 and costs["base", "few_words"].n_only == 2


def counted_trie(conversations: dict[int, tuple]) -> tuple[list, dict]:
    """The nodes, by walking every prefix of every conversation, and who ends where."""
    members, children = defaultdict(list), defaultdict(set)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
            if depth:
                children[turns[:depth - 1]].add(turns[:depth])
    leaves, saved = {}, {}
    for path in sorted(members, key=len, reverse=True):
        leaves[path] = sum(leaves[child] for child in children[path]) or 1
        saved[path] = sum(saved[child] for child in children[path])
        saved[path] += (len(members[path]) - 1) * len(path[-1][1]) if path else 0
    nodes = [(members[p][0], len(p), members[p[:-1]][0] if p else None, len(members[p]), len(children[p]), leaves[p], saved[p])
             for p in members]
    ends = {(members[p][0], len(p)): [c for c in members[p] if conversations[c] == p] for p in members}
    return sorted(nodes, key=lambda n: n[:2]), {node: ids for node, ids in ends.items() if ids}


@pytest.mark.parametrize("cells", [9, 60, conversation_trie.CELLS])
def test_trie_equals_a_walk_over_all_prefixes(spark, cells):
    # made-up turns: few different ones, so that prefixes and whole conversations repeat, and one conversation is long
    rng = random.Random(cells)
    turns = [(role, text) for role in ("user", "bot") for text in ("", "hé", "yes 🙂")]
    conversations = {i: tuple(rng.choice(turns[:4]) for _ in range(rng.randrange(6))) for i in range(300)}
    conversations |= {i: (("user", "hé"), ("bot", "")) for i in range(300, 500)} | {500: tuple(rng.choice(turns) for _ in range(90))}
    rows = [(c, place, role or None, text or None, "x") for c, own in conversations.items() for place, (role, text) in enumerate(own)]
    rng.shuffle(rows)
    rows.append((None, 1, "user", "no conversation", "x"))
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, path string")
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    trie = conversation_trie.conversation_trie(table, ids, cells=cells)
    nodes, ends = counted_trie(conversations)
    assert sorted(map(tuple, trie.nodes.collect()), key=lambda n: n[:2]) == nodes
    got = defaultdict(list)
    for row in trie.ends.orderBy("part").collect():
        got[row.conv_id, row.depth] += row.ended
    assert got == ends
    assert conversation_trie.conversation_trie(table.limit(0)).nodes.count() == 0
