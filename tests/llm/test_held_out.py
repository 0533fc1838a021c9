"""What the learned scorers may see, and empty tables."""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter

import pytest

import corpus_pipeline
from dockflow.llm import language_id, pitman_yor, toxicity, warc


def fold(doc_id: int, folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % folds


def test_a_language_of_held_out_documents_alone_is_never_learned(corpus, prose):
    rows = [(i, prose(i, 30), "only held out" if fold(i, 3) == 1 else "ab"[i % 2], None) for i in range(90)]
    got = language_id.predict_languages(corpus(rows)).collect()
    assert {row.lang_pred for row in got} == {"a", "b"}
    assert all(row.held_out == (fold(row.doc_id, 3) == 1) for row in got)


def test_labels_of_held_out_documents_change_no_toxicity_score(spark, corpus, prose):
    rows = [(i, prose(i, 30) + (" zonkbrain" if i % 3 == 0 else ""), None, None) for i in range(120)]  # made-up insult
    results = []
    for label in (0, 1):
        labels = spark.createDataFrame([(i, label if fold(i, 4) == 2 else int(i % 3 == 0)) for i in range(120)], "doc_id long, toxic int")
        results.append({row.doc_id: row.score for row in toxicity.score_toxicity(corpus(rows), labels).collect()})
    assert results[0] == pytest.approx(results[1])


def test_base_scores_of_the_language_model_by_hand(corpus, prose):
    texts = [prose(i, 5 + i) for i in range(40)] + [None, "", " \t ", "ONE one É é x one\x0btwo", "one two"]
    tokens = {i: [re.sub("[A-Z]", lambda c: c[0].lower(), word) for word in re.findall(r"[^\x20\x09-\x0D]+", text or "")] + [None]
              for i, text in enumerate(texts)}
    counts = Counter(token for i in tokens if fold(i, 5) != 1 for token in tokens[i])
    total, spread = counts.total(), counts.total() + 0.5 * (len(counts) + 1)
    got = pitman_yor.score_corpus(corpus([(i, text, None, None) for i, text in enumerate(texts)])).collect()
    assert len(got) == len(texts)
    for row in got:
        own = tokens[row.doc_id]
        assert (row.held_out, row.n_tokens, row.train_tokens) == (fold(row.doc_id, 5) == 1, len(own), total)
        assert row.n_known == sum(counts[token] > 0 for token in own)
        assert row.base_score == pytest.approx(sum(math.log10((counts[token] + 0.5) / spread) for token in own))


def test_empty_tables_give_empty_results(spark, corpus):
    none = corpus([])
    assert language_id.predict_languages(none).count() == 0
    assert pitman_yor.score_corpus(none).count() == 0
    assert toxicity.score_toxicity(none, spark.createDataFrame([], "doc_id long, toxic int")).count() == 0
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert warc.read_archives(warc.write_archives(pages)).count() == 0
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, none, "")
        assert kept.count() == 0 and kept.columns == none.columns, name
    assert corpus_pipeline.pack_sequences(spark, none, "").count() == 0
