"""Aggregation, distinct values, de-duplication and long/wide reshaping."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelkit.functions.numeric import exact_mean, money_mean, money_sum
from panelkit.functions.text import nth_token
from panelkit.operators.ordering import running_totals


def group_mean(df: DataFrame, keys: Sequence[str], value: str, name: str = "mean") -> DataFrame:
    """Mean and count of the non-null ``value`` per key (a partial, map-side aggregate).

    The mean comes from an exact decimal sum, so it is the same however the
    rows are partitioned.
    """
    return df.groupBy(*keys).agg(F.count(value).alias("n"), exact_mean(value).alias(name))


def pivot_mean(df: DataFrame, index: Sequence[str], column: str, values: Sequence[str],
               value: str) -> DataFrame:
    """Long to wide: one row per ``index``, one mean column per listed ``column`` value.

    The values are given, so Spark needs no extra job to discover them, and the
    aggregation is a single hash aggregate with conditional means.
    """
    aggs = [exact_mean(F.when(F.col(column) == F.lit(v), F.col(value))).alias(v) for v in values]
    return df.where(F.col(column).isin(list(values))).groupBy(*index).agg(*aggs)


def unpivot_periods(df: DataFrame, ids: Sequence[str], cols: Sequence[str],
                    value_name: str = "value", period_name: str = "year",
                    token: int = 3, delimiter: str = "_") -> DataFrame:
    """Wide to long; the period is the ``token``-th ``delimiter`` token of the column name.

    ``DataFrame.unpivot`` keeps null cells as rows (SQL ``UNPIVOT`` would drop them).
    """
    cols = list(cols)
    long = df.unpivot(list(ids), cols, "_column", value_name)
    period = nth_token(F.col("_column"), token, delimiter).try_cast("int")
    return long.withColumn(period_name, period).drop("_column")


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Stack tables by column name, keeping duplicates and null-filling absent columns."""
    frames = list(dfs)
    out = frames[0]
    for other in frames[1:]:
        out = out.unionByName(other, allowMissingColumns=True)
    return out


def pad_missing_keys(df: DataFrame, universe: DataFrame, key: str, period: str,
                     periods: Sequence[int], flag: str = "padded") -> DataFrame:
    """Add an all-null row for every (key, period) of ``universe`` × ``periods`` that ``df`` lacks.

    Existing rows come back unchanged with ``flag`` false. Rows of ``df`` outside
    the universe or the periods are dropped, so the result has exactly one row
    per universe key and period when ``df`` is unique on (key, period).
    """
    grid = (universe.select(key).distinct()
            .withColumn(period, F.explode(F.array(*[F.lit(int(p)) for p in periods]))))
    present = df.join(grid, [key, period], "inner")
    missing = grid.join(df.select(key, period), [key, period], "left_anti")
    return union_by_name([present.withColumn(flag, F.lit(False)),
                          missing.withColumn(flag, F.lit(True))]).select(*df.columns, flag)


def frequencies(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """One-way frequency table of every column: count, percent and cumulative values.

    Values are compared as text; nulls are left out. Counting is a partial
    aggregate per (column, value). A column can hold about as many distinct
    values as rows, so the cumulative counts are not computed in one window per
    column: the distinct values are range-partitioned in order and each
    partition adds the totals of the partitions before it.
    """
    cols = list(cols) if cols is not None else df.columns
    long = (df.select(*[F.col(c).cast("string").alias(c) for c in cols])
            .unpivot([], cols, "column", "value")
            .where(F.col("value").isNotNull()))
    counts = long.groupBy("column", "value").agg(F.count(F.lit(1)).alias("count"))
    cumulative = running_totals(counts, "count", ["value"], ["column"], name="cum_count")
    # One row per column of the input: its non-null total.
    totals = counts.groupBy("column").agg(F.sum("count").alias("_total"))
    out = cumulative.join(F.broadcast(totals), "column")
    return out.select(
        "column", "value", "count",
        (F.col("count") * 100.0 / F.col("_total")).alias("percent"),
        "cum_count",
        (F.col("cum_count") * 100.0 / F.col("_total")).alias("cum_percent"))


def class_summary(df: DataFrame, by: Sequence[str], cls: str, value: str) -> DataFrame:
    """Rows, count, mean and sum of ``value`` per (``by``, ``cls``), plus a total per ``by``.

    Null classes are dropped first. The total row has a null class and
    ``is_total`` true, told apart by ``grouping_id`` rather than by the null.
    """
    clean = df.where(F.col(cls).isNotNull())
    grouped = clean.rollup(*by, cls).agg(
        F.grouping_id().alias("_gid"),
        F.count(F.lit(1)).alias("rows"),
        F.count(value).alias("n"),
        money_mean(value).alias("mean"),
        money_sum(value).alias("total"))
    # Keep the per-class rows (gid 0) and the per-``by`` totals (only ``cls`` rolled up, gid 1).
    kept = grouped.where(F.col("_gid") <= 1)
    if by:
        kept = kept.where(F.col(by[-1]).isNotNull() | (F.col("_gid") == 0))
    return kept.select(*by, cls, (F.col("_gid") == 1).alias("is_total"),
                       "rows", "n", "mean", "total")


def bar_series(df: DataFrame, by: Sequence[str], category: str, value: str,
               name: str = "position") -> DataFrame:
    """Totals per category within each ``by`` group, numbered largest first.

    The numbering window runs over the aggregated rows (one per category), never
    over the input rows.
    """
    totals = df.groupBy(*by, category).agg(money_sum(value).alias("total"))
    w = Window.partitionBy(*by).orderBy(F.col("total").desc_nulls_last(), F.col(category).asc())
    return totals.withColumn(name, F.row_number().over(w))


def distinct_values(df: DataFrame, kinds: dict[str, Column]) -> DataFrame:
    """Distinct non-null values of several expressions with their row counts.

    ``kinds`` maps a label to a column expression. One partial aggregate over
    (kind, value) serves all of them, so the input is scanned once.
    """
    stacked = df.select(F.explode(F.array(*[
        F.struct(F.lit(k).alias("kind"), c.cast("string").alias("value")) for k, c in kinds.items()
    ])).alias("_kv")).select("_kv.kind", "_kv.value")
    return (stacked.where(F.col("value").isNotNull())
            .groupBy("kind", "value").agg(F.count(F.lit(1)).alias("rows"))
            .orderBy("kind", "value"))


def dedupe_first(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column],
                 cols: Sequence[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Keep the first row of each key in ``order_by`` order; also return the removed rows.

    Returns ``(kept, removed)``. The first row is the minimum of a struct of the
    ordering columns followed by every output column (missing values last), so
    ties are broken by the row's own values and the choice never depends on
    partitioning. Both halves
    are built from partial aggregates, so a key holding a large share of the rows
    never has to be sorted or gathered in one task:

    * ``kept``: one grouped ``min`` per key (map-side combine);
    * ``removed``: identical rows are counted together, and each distinct row
      contributes its copies minus the one kept copy.
    """
    cols = list(cols) if cols is not None else df.columns
    sort_fields = [c.alias(f"_o{i}") for i, c in enumerate(order_by)]
    # Remaining ties go to the row's own values, present values before missing ones.
    tie_break = [f for i, c in enumerate(cols) for f in (F.col(c).isNull().alias(f"_null{i}"), F.col(c))]
    row = F.struct(*sort_fields, *tie_break)
    ranked = df.select(*keys, row.alias("_row"))
    kept_rows = ranked.groupBy(*keys).agg(F.min("_row").alias("_first"))
    kept = kept_rows.select("_first.*").select(*cols)

    copies = ranked.groupBy(*keys, "_row").agg(F.count(F.lit(1)).alias("_copies"))
    first = kept_rows.select(*[F.col(k).alias(f"_key{i}") for i, k in enumerate(keys)], "_first")
    paired = copies.join(first, [F.col(k).eqNullSafe(F.col(f"_key{i}")) for i, k in enumerate(keys)], "inner")
    left_over = F.col("_copies") - F.when(F.col("_row") == F.col("_first"), 1).otherwise(0)
    removed = (paired.where(left_over > 0)
               .select(F.explode(F.array_repeat(F.col("_row"), left_over.cast("int"))).alias("_r"))
               .select("_r.*").select(*cols))
    return kept, removed


def approx_distinct(df: DataFrame, by: Sequence[str], cols: dict[str, Column],
                    rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimates of distinct non-null values per group (relative error ``rsd``)."""
    return df.groupBy(*by).agg(*[
        F.approx_count_distinct(c, rsd).alias(name) for name, c in cols.items()])
