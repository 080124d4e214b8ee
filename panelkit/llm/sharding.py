"""Contiguous shards of nearly equal bytes, cut by a global prefix sum of document sizes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelkit.llm.storage import stored


def byte_size(text: Column) -> Column:
    """UTF-8 bytes of a text (none for null) plus one for its separator."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def balanced_shards(docs: DataFrame, shards: int = 8) -> DataFrame:
    """Assign each document to one of ``shards`` contiguous ranges of ``doc_id``.

    Returns ``doc_id, size, text_crc32, shard, slot``: shards are numbered from 0 and
    slots within a shard from 0 without gaps, both in ``doc_id`` order (nulls first,
    repeated ids in the order of their checksums). Every shard's bytes differ from an
    equal part by less than one document. Other columns are ignored; null and empty
    texts count one byte; an empty table gives no rows.

    Rows are range-partitioned once with only their sizes. Each partition adds up its own
    rows and the partitions' totals, a small table, give every partition its offset.
    """
    light = docs.select("doc_id", byte_size(F.col("text")).alias("size"),
                        F.crc32(F.coalesce(F.encode("text", "UTF-8"), F.lit(b""))).alias("text_crc32"))
    dealt = stored(light.repartitionByRange("doc_id").withColumn("part", F.spark_partition_id()), "sizes")
    totals = dealt.groupBy("part").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("rows"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("part", F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("bytes_before"),
                            F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("rows_before"))
    whole = dealt.agg(F.sum("size")).first()[0] or 1
    own = Window.partitionBy("part").orderBy("doc_id", "text_crc32", "size")
    start = F.col("bytes_before") + F.sum("size").over(own.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    # A document belongs where its middle byte falls.
    middle = (start * 2 + F.col("size")).cast("double")
    shard = F.floor(middle * shards / (2.0 * whole)).cast("int")
    placed = dealt.join(offsets, "part").select(
        "doc_id", "size", "text_crc32", shard.alias("shard"),
        (F.col("rows_before") + F.row_number().over(own) - 1).alias("row"))
    placed = stored(placed, "shards")
    first = placed.groupBy("shard").agg(F.min("row").alias("first"))
    return placed.join(first, "shard").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("row") - F.col("first")).alias("slot"))


def with_shard(docs: DataFrame, shards: int = 8) -> DataFrame:
    """``docs`` with a column ``shard``, cut as in :func:`balanced_shards` but never inside one ``doc_id``.

    Only the first ``doc_id`` of each shard comes to the driver; texts are not shuffled.
    """
    placed = balanced_shards(docs, shards)
    starts = sorted((row["start"], row["shard"]) for row in placed.where("doc_id is not null").groupBy("shard").agg(
        F.min("doc_id").alias("start")).collect())
    return docs.withColumn("shard", reduce(
        lambda column, at: F.when(F.col("doc_id") >= at[0], F.lit(at[1])).otherwise(column), starts, F.lit(0)))
