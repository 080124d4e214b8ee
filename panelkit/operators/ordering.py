"""Sorting, numbering and top-k.

Numbering rows over a large ordered set (a global position, or a position
within a large group) is done without a single-task window: the rows are
range-partitioned and sorted by Spark, the sorted result is checkpointed so the
partition layout is fixed, each partition numbers its own rows, and a small
table of per-partition counts (one row per partition and group) supplies the
offsets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelkit.session import materialize


def sort_by(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Multi-key sort; ascending keys put nulls first, descending keys nulls last."""
    return df.orderBy(*keys)


def _sort_column(c: Column | str) -> Column:
    return F.col(c).asc_nulls_first() if isinstance(c, str) else c


def _join_offsets(rows: DataFrame, offsets: DataFrame, key: Sequence[str]) -> DataFrame:
    """Attach each partition's and group's offset; null groups match, and Spark sizes the join."""
    renamed = offsets.select(*[F.col(k).alias(f"_key_{k}") for k in key], *[c for c in offsets.columns if c not in key])
    on = [F.col(k).eqNullSafe(F.col(f"_key_{k}")) for k in key]
    return rows.join(renamed, on).drop(*[f"_key_{k}" for k in key])


def row_positions(df: DataFrame, order_by: Sequence[Column | str],
                  partition_by: Sequence[str] = (), name: str = "position") -> DataFrame:
    """Add 1-based positions in ``order_by`` order, restarting per ``partition_by`` group.

    ``order_by`` must be a total order within each group. Work is spread over
    all partitions however large one group is. Without ``partition_by`` the result is sorted by position.
    """
    parts = list(partition_by)
    order = [F.col(p).asc_nulls_first() for p in parts] + [_sort_column(c) for c in order_by]
    # Fix the layout once so every later use sees the same partitions and order.
    ordered = materialize(df.orderBy(*order).withColumn("_pid", F.spark_partition_id()))
    ordered = ordered.withColumn("_local", F.monotonically_increasing_id()
                                 - F.shiftleft(F.col("_pid").cast("long"), 33))
    key = ["_pid"] + parts
    counts = ordered.groupBy(*key).agg(F.count(F.lit(1)).alias("_n"), F.min("_local").alias("_first"))
    w = Window.partitionBy(*parts).orderBy("_pid") if parts else Window.orderBy("_pid")
    offsets = counts.withColumn(
        "_offset", F.coalesce(F.sum("_n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    offsets = offsets.select(*key, "_offset", "_first")
    # Without groups there is one offset for each partition, so a broadcast stays small and the rows keep their order.
    out = _join_offsets(ordered, offsets if parts else F.broadcast(offsets), key)
    out = out.withColumn(name, F.col("_offset") + F.col("_local") - F.col("_first") + 1)
    return out.drop("_pid", "_local", "_offset", "_first")


def running_totals(df: DataFrame, value: str, order_by: Sequence[str],
                   partition_by: Sequence[str] = (), name: str = "running") -> DataFrame:
    """Add the cumulative sum of ``value`` in ``order_by`` order within each group.

    ``order_by`` must be a total order within each group. Each partition sums
    its own rows; per-partition totals (a small table) provide the offsets.
    """
    parts = list(partition_by)
    order = [F.col(p).asc_nulls_first() for p in parts] + [F.col(c).asc_nulls_first() for c in order_by]
    ordered = materialize(df.orderBy(*order).withColumn("_pid", F.spark_partition_id()))
    key = ["_pid"] + parts
    local_w = (Window.partitionBy(*key).orderBy(*[F.col(c).asc_nulls_first() for c in order_by])
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = ordered.withColumn("_local_sum", F.sum(value).over(local_w))
    totals = ordered.groupBy(*key).agg(F.sum(value).alias("_t"))
    w = Window.partitionBy(*parts).orderBy("_pid") if parts else Window.orderBy("_pid")
    offsets = totals.withColumn(
        "_offset", F.coalesce(F.sum("_t").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    out = _join_offsets(local, offsets.select(*key, "_offset"), key)
    return out.withColumn(name, F.col("_offset") + F.col("_local_sum")).drop("_pid", "_local_sum", "_offset")


def sequence_key(df: DataFrame, partition_by: Sequence[str], order_by: Sequence[Column | str],
                 start: int = 1, step: int = 2, name: str = "seq") -> DataFrame:
    """Number each group's rows ``start, start + step, ...`` in ``order_by`` order."""
    numbered = row_positions(df, order_by, partition_by, name="_pos")
    return numbered.withColumn(name, F.lit(start) + (F.col("_pos") - 1) * F.lit(step)).drop("_pos")


def top_k(df: DataFrame, partition_by: Sequence[str], order_by: Sequence[Column], k: int,
          name: str = "position") -> DataFrame:
    """The first ``k`` rows of each small group (groups must be bounded in size)."""
    w = Window.partitionBy(*partition_by).orderBy(*order_by)
    return df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= k)
