"""Prepare a document table for language-model training, stage by stage.

Each stage takes ``(spark, docs, data_dir)`` and works on all that the stage before
kept. :func:`run` writes every stage's result to shared storage and reads it back, so
a lost executor never repeats an earlier stage. ``doc_id`` identifies a document: rows
that repeat it stay or go together, rows without one always stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelkit.llm.contamination import benchmark_leaks
from panelkit.llm.language_id import UNKNOWN, has_letters, predict, train
from panelkit.llm.mixing import mix_sources
from panelkit.llm.near_duplicates import near_duplicate_groups
from panelkit.llm.sharding import with_shard
from panelkit.llm.storage import stored
from panelkit.sources.tables import read_table


def _without(docs: DataFrame, ids: DataFrame, name: str) -> DataFrame:
    """``docs`` without the given documents, which are stored first so that Spark knows how many there are."""
    return docs.join(stored(ids.select("doc_id").distinct(), name), "doc_id", "left_anti").select(*docs.columns)


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without letters, and those more like random letters than like the labelled documents.

    Where no document with letters has a label, all with letters stay.
    """
    languages, weights = train(docs.where(has_letters()))
    if not languages:
        return _without(docs, docs.where(~has_letters()), "unknown_language")
    found = predict(docs, languages, weights)
    return _without(docs, found.where((found.lang_pred == UNKNOWN) | (found.fit < 0.5)), "unknown_language")


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates."""
    return _without(docs, near_duplicate_groups(docs).where("not kept"), "near_duplicates")


def without_benchmark_items(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain benchmark items."""
    return _without(docs, benchmark_leaks(docs, read_table(spark, data_dir, "benchmark")), "leaks")


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat documents of small sources, at most once, to move the sources' weights closer together."""
    return mix_sources(docs, max_repeats=2.0).select(*docs.columns)


def in_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add the number of the shard, of eight with nearly equal bytes, that each document belongs to."""
    return with_shard(docs, shards=8)


STAGES = [
    ("language ID", known_language),
    ("MinHash near-dedup", one_of_each_group),
    ("benchmark decontamination", without_benchmark_items),
    ("mixing sources to target weights", mixed_sources),
    ("sharding", in_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a data folder."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "_"))
    return docs
