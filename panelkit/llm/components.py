"""Connected components of a link table, without gathering links or components anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Rows ``(node, component)`` for every node named in ``links(a, b)``.

    ``component`` is the smallest node reachable. Alternates two star steps until
    nothing changes: each node passes its smallest neighbour on to its larger
    neighbours, then to its smaller ones. The table never grows, the number of
    steps grows with the logarithm of the longest path, and only counts and
    checksums come back to the driver. Self-links and nulls are ignored.

    A node may have very many neighbours. Their minimum is combined before the shuffle
    and stored, so that Spark can split such a node's rows over several tasks in the joins.
    """
    edges = materialize(links.where("a != b").select(
        F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())
    state = _state(edges)
    while state[0]:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = _least(both).withColumn("m", F.least("u", "m"))
        larger = materialize(
            both.where("v > u").join(materialize(least), "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        smaller = larger.join(materialize(_least(larger)), "u").select(
            F.when(F.col("v") == F.col("m"), F.col("u")).otherwise(F.col("v")).alias("u"), F.col("m").alias("v"))
        edges = materialize(smaller.where("u != v").distinct())
        before, state = state, _state(edges)
        if state == before:
            break
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())


def _least(edges: DataFrame) -> DataFrame:
    return edges.groupBy("u").agg(F.min("v").alias("m"))


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first())
