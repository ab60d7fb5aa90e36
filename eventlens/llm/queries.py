"""The text operators as jobs over a folder of stored tables.

Each job takes a session and the folder with the Parquet tables it names,
applies one operator to whole tables, and returns the full result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from eventlens.llm import (adaptive_rules, bin_packing, language_codes, merge_counts, near_copies, pair_index,
                           pii_votes, repeated_text, suffix_match, warc_chunks, whitening)

TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents repeat benchmark items, and in how many of their words."""
    return suffix_match.contamination_report(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def token_counts(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of every document; vocabulary files lie in ``tokenizer_dir`` (default: TOKENIZER_DIR)."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER)
    return merge_counts.count_tokens(table(spark, folder, "documents"), path)


def web_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages as WARC records and describe them as read back."""
    return warc_chunks.archived_pages(table(spark, folder, "pages"))


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without text that stands earlier in the corpus."""
    return repeated_text.repeats_report(table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """A place in a training sequence for every piece of every document."""
    return bin_packing.pack(table(spark, folder, "documents"))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from two thirds of them."""
    return language_codes.held_out_predictions(table(spark, folder, "documents"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text measures of every document and whether it is fit for training."""
    return adaptive_rules.judge(table(spark, folder, "documents"))


def private_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data and secrets in every document."""
    return pii_votes.find_private(table(spark, folder, "documents"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their word pairs."""
    return near_copies.near_duplicates(table(spark, folder, "documents"), words=2)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The main components of every embedding, uncorrelated and of unit variance."""
    return whitening.whiten(table(spark, folder, "embeddings").select("vec_id", "embedding"))


def encoded_documents(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Hashes of every document's token ids and of their text; ``tokenizer_dir`` as for :func:`token_counts`."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], WORD_TOKENIZER)
    return pair_index.round_trips(table(spark, folder, "documents"), path)
