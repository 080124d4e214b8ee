"""Corpus jobs: each runs one operator over its whole table in a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm import (contamination, language_id, licenses, main_text, mixing, near_duplicates, near_vectors,
                          phrases, repeated_text, sharding, token_counts as counting, token_files)
from panelkit.session import fresh_path
from panelkit.sources.tables import read_table


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return main_text.extract_main_text(read_table(spark, data_dir, "pages"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents a mix with tempered source weights uses, how often and in which order."""
    return mixing.mix_sources(read_table(spark, data_dir, "documents")).drop("text")


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every license text or notice in the documents, with its place and coverage."""
    return licenses.license_matches(read_table(spark, data_dir, "documents"))


def _vocabulary(path: str | None) -> str:
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def token_shards(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Encode the documents into searchable token shards and describe them as read back.

    ``tokenizer`` is a byte-level vocabulary file, by default the one in ``$TOKENIZER_DIR``.
    """
    tokenizer = _vocabulary(tokenizer)
    path = fresh_path(spark, "corpus", "token_shards")
    token_files.write_token_shards(read_table(spark, data_dir, "documents"), path, tokenizer)
    return token_files.read_token_counts(spark, path)


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays of each document without the long strings that occur more than once."""
    return repeated_text.remove_repeated_text(read_table(spark, data_dir, "documents"))


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight contiguous shards of the documents with nearly equal bytes."""
    placed = sharding.balanced_shards(read_table(spark, data_dir, "documents"), shards=8)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose word shingles are at least three quarters alike."""
    return near_duplicates.near_duplicate_groups(read_table(spark, data_dir, "documents"))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.95 or more."""
    return near_vectors.near_vector_groups(read_table(spark, data_dir, "embeddings"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    return language_id.identify_languages(read_table(spark, data_dir, "documents"))


def leaked_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold benchmark items, with the share of each item they contain."""
    return contamination.benchmark_leaks(read_table(spark, data_dir, "documents"),
                                         read_table(spark, data_dir, "benchmark"))


def token_counts(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Exact token counts of the documents, and how much of each fits 1,024 tokens.

    ``tokenizer`` is a byte-level vocabulary file, by default the one in ``$TOKENIZER_DIR``.
    """
    return counting.count_tokens(read_table(spark, data_dir, "documents"), _vocabulary(tokenizer), limit=1024)


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words occur together most beyond chance."""
    return phrases.collocations(read_table(spark, data_dir, "documents"))
