"""Mixing, packing, archives and the learned scorers."""

from __future__ import annotations

import hashlib
import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from dockflow.llm import jobs, language_id, mixing, packing, pitman_yor, toxicity, warc


def test_source_targets_share_by_weight_up_to_three_times(spark):
    totals = spark.createDataFrame([("a", 100), ("b", 10), ("c", 500), (None, 0)], "source string, source_size long")
    targets = {row.source: row.target for row in mixing.source_targets(totals).collect()}
    # b may give 30; the other 580 words go to a and c by 1 and 3
    assert targets == pytest.approx({"a": 145, "b": 30, "c": 435, None: 0})


def test_mix_meets_its_targets_to_the_word(corpus, prose):
    docs = corpus([(i, prose(i, 20 + i % 30), None, "abc"[i % 3] if i % 10 else None) for i in range(900)]
                  + [(None, None, None, None), (901, "", None, "a")])
    rows = mixing.mix_report(docs).collect()
    assert len(rows) == 902 and all(0 <= row.taken <= 3 * row.size for row in rows)
    for source in ("a", "b", "c", None):
        own = [row for row in rows if row.source == source]
        assert abs(sum(row.taken for row in own) - own[0].target) <= 1
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns
    taken = {row.doc_id: row.taken for row in rows if row.taken}
    counted = mixed.groupBy("doc_id").agg(F.sum(mixing.word_count(mixed.text)))
    assert {doc_id: words for doc_id, words in counted.collect() if words} == taken
    texts = {row.doc_id: row.text for row in docs.collect()}
    assert all((texts[row.doc_id] or "").startswith(row.text or "") for row in mixed.collect())
    assert mixing.mix_report(corpus([])).count() == 0


def test_packing_keeps_every_token_once_in_full_sequences(corpus, prose):
    tokenizers = pytest.importorskip("tokenizers")
    tokenizer = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = [None, "", " a  b\n\n c ", "<|endoftext|><|endoftext|> a ", "a <|endoftext|> b <|endoftext", "it's <|endoftext|>  x", "é" * 50] + [prose(i, 10 + 37 * i) for i in range(60)]
    docs = corpus([(i, t, None, None) for i, t in enumerate(texts)])
    pieces = packing.pack_documents(docs, jobs.vocabulary()).toPandas()
    for doc_id, own in pieces.sort_values("start").groupby("doc_id"):
        ids = np.frombuffer(b"".join(own["ids"]), "<u4").tolist()
        assert ids == tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids + [1]
        assert (own["doc_tokens"] == len(ids)).all()
    placed = pieces.sort_values(["sequence_id", "offset"]).groupby("sequence_id")["length"]
    assert (placed.cumsum() - pieces["length"] == pieces["offset"]).all()
    used = placed.sum()
    assert used.max() <= 2048 and (2048 - used).sum() < 0.05 * used.sum() + 2048
    assert packing.pack_documents(corpus([]), jobs.vocabulary()).count() == 0


def test_archives_give_back_what_they_hold(spark):
    big = "<p>same page</p>" * 100
    rows = [(1, "http://a/%41 b", big), (2, None, big), (3, "http://c", "short"), (4, "http://d", "short"), (5, "http://e", None),
            (None, "http://f", big), (7, "http://g", "ü" * 70_000)] + [(i, "u", f"<html>{i}</html>" * 90) for i in range(10, 60)]
    archives = warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"))
    got = {row.page_id: row for row in warc.read_archives(archives).collect()}
    assert len(got) == len(rows)
    for page_id, _, html in rows:
        data = (html or "").encode()
        row = got[page_id]
        assert (row.payload_bytes, row.payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
        assert (row.record_type, row.refers_to) == (("revisit", 2) if page_id == 1 else ("response", None))
        assert row.payload == (None if page_id == 1 else data)
    assert got[1].url == "http://a/%41%20b" and got[2].url is None


def test_languages_of_held_out_texts(corpus):
    # made-up texts: each language has its own letters in common words
    words = {"aa": "tha ther wen ond", "bb": "schu eine ück wort", "cc": "éla queu oire ños"}
    rng = np.random.default_rng(2)
    rows = [(i, " ".join(rng.choice(words[lang].split(), 30)), lang if i % 7 else None, None)
            for i, lang in enumerate(rng.choice(list(words), 240))]
    rows += [(1000, None, "aa", None), (1001, "123 !!", "aa", None), (None, "tha ther", None, None)]
    got = language_id.predict_languages(corpus(rows)).collect()
    truth = {row[0]: next((k for k, v in words.items() if row[1] and row[1].split()[0] in v.split()), "und") for row in rows}
    assert all(row.lang_pred == truth[row.doc_id] and 0 <= row.score <= 1 for row in got)
    assert all(row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in got if row.doc_id is not None)
    emoji = corpus([*rows[:60], (None, "\U0001f600 \U0001f4a9", None, None), (None, "\U00010400", None, None)])
    assert [row.lang_pred == "und" for row in language_id.predict_languages(emoji).filter("doc_id IS NULL").collect()] == [True, False]
    assert {row.lang_pred for row in language_id.predict_languages(corpus([(1, "abc", None, None)])).collect()} == {"und"}


def test_toxic_sentences_are_found_from_labels_of_texts(spark, corpus, prose):
    rng = np.random.default_rng(4)
    rows, labels = [], []
    for i in range(600):  # made-up insult
        lines = prose(i, 60).split("\n")
        toxic = int(i % 4 == 0)
        if toxic:
            at = rng.integers(len(lines))
            lines[at] = lines[at] + " you zonkbrain"
        rows.append((i, "\n".join(lines), None, None))
        labels.append((i, toxic if i % 50 else None))
    rows += [(1000, None, None, None), (1001, "", None, None)]
    got = toxicity.score_toxicity(corpus(rows), spark.createDataFrame(labels, "doc_id long, toxic int")).collect()
    for row in got:
        toxic = row.doc_id < 1000 and row.doc_id % 4 == 0
        assert row.predicted == toxic, row
        if toxic:
            text = rows[row.doc_id][1]
            assert any("zonkbrain" in text[s.start:s.end] for s in row.toxic_sentences)


def test_language_model_beats_word_counts_and_sums_to_one(corpus, prose):
    rows = [(i, prose(i % 40, 80), None, None) for i in range(200)] + [(900, None, None, None), (901, "Unseen WORDS", None, None)]
    got = pitman_yor.score_corpus(corpus(rows)).toPandas()
    assert len(got) == len(rows)
    assert got["score"].sum() > got["base_score"].sum()
    docs = corpus(rows).selectExpr("doc_id", "text")
    model = pitman_yor.train(docs)
    shards, total = model.shards.toPandas(), 0.0
    for at in range(len(shards)):
        scorer = pitman_yor.Scorer(shards.iloc[at:at + 1], (model.totals, model.tokens))
        words = scorer.shard.words
        total += (10 ** scorer.score(words, np.ones(len(words), int), np.full(len(words), 70))[0]).sum()
    unseen = pitman_yor.Scorer(None, (model.totals, model.tokens)).score(np.array([1], "uint64"), np.array([1]), np.array([70]))
    assert total + 10 ** unseen[0][0] == pytest.approx(1)


def test_pipeline_stages_keep_the_columns(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = jobs.table(spark, folder, "documents")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, docs, folder)
        assert left.columns == docs.columns and 0 < left.count()
    assert corpus_pipeline.run(spark, folder).count() > 0
