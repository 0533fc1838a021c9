"""Jobs over a folder of corpus tables: documents, labels, embeddings and pages as Parquet.

Each takes a session and the folder and returns one result for the whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.llm import (embedding_dedup, exact_dedup, fill_middle, language_id, line_dedup, mixing, ngram_join, packing,
                          pitman_yor, quality_rules, toxicity, warc)

VOCABULARY = "byte_bpe_50k.tiktoken"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def vocabulary(tokenizer_dir: str | None = None) -> str:
    """Path of the vocabulary in a folder of tokenizers, by default the one that TOKENIZER_DIR names."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY)


def near_duplicate_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that share at least 0.8 of their five-word n-grams with others, and their groups."""
    return ngram_join.similar_texts(table(spark, folder, "documents"))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Embeddings with a cosine of at least 0.9 to others, and their groups."""
    return embedding_dedup.embedding_links(table(spark, folder, "embeddings"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """What a mix of sources by weights 1, 2, 3 takes from every document."""
    return mixing.mix_report(table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document."""
    return language_id.predict_languages(table(spark, folder, "documents"))


def exact_duplicate_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents have equal texts, and which of them stays."""
    return exact_dedup.exact_duplicates(table(spark, folder, "documents"))


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages and list the records that the archives hold."""
    archives = warc.write_archives(table(spark, folder, "pages"))
    return warc.read_archives(archives, payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url", "archive")


def repeated_document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that repeat earlier ones."""
    return line_dedup.drop_repeated_lines(table(spark, folder, "documents"))


def training_sequences(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of each document goes when all are packed into sequences of 2048 tokens."""
    pieces = packing.pack_documents(table(spark, folder, "documents"), vocabulary(tokenizer_dir))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document and the sentences to blame."""
    return toxicity.score_toxicity(table(spark, folder, "documents"), table(spark, folder, "labels"))


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """The log-probability of every document under a language model of the corpus."""
    return pitman_yor.score_corpus(table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """What the quality rules measure in every document, which of them it fails, and whether it stays."""
    return quality_rules.judge_documents(table(spark, folder, "documents"))


def fill_in_middle_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document as a fill-in-the-middle text, and of the document restored from it."""
    texts = fill_middle.fill_in_middle(table(spark, folder, "documents"))
    restored = fill_middle.restored_text(F.col("form"), F.col("output"))
    return texts.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                        F.sha2(restored, 256).alias("restored_sha256"))
