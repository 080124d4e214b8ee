"""Pooled medians of several columns, exact or approximate, and filling with them.

The exact median is found without gathering a column into one task:

1. One aggregate gives each column's count and two approximate quantiles just
   below and just above one half. Their rank error is at most n/accuracy, so
   the middle ranks lie between them.
2. A second aggregate counts the values below the lower bound and the values
   equal to either bound, and collects only the values strictly between the
   bounds. Ties at the bounds are counted, never collected, so a value that
   fills a large share of the column costs nothing extra; what is collected is
   bounded by the rank gap between the two quantiles.
3. The values at the two middle ranks are read off that short sorted list;
   their mean is the median (mean of the middle two for an even count).

Both aggregates produce one row for all columns, so the whole computation is
two global aggregations and a one-row broadcast.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_ACCURACY = 100_000
_MARGIN = 4.0 / _ACCURACY


def _value(c: str) -> Column:
    x = F.col(c).cast("double")
    return F.when(~F.isnan(x), x)


def _value_at_rank(k: Column, c: str) -> Column:
    below, at_lo, between = F.col(f"_below_{c}"), F.col(f"_atlo_{c}"), F.col(f"_w_{c}")
    lo, hi = F.col(f"_b_{c}")[0], F.col(f"_b_{c}")[1]
    return (F.when(k <= below + at_lo, lo)
            .when(k <= below + at_lo + F.size(between), F.try_element_at(between, (k - below - at_lo).cast("int")))
            .otherwise(hi))


def median_row(df: DataFrame, cols: Iterable[str], exact: bool = True, accuracy: int = 10_000) -> DataFrame:
    """One row holding the median of each column (null for a column without values)."""
    cols = list(cols)
    if not exact:
        return df.agg(*[F.percentile_approx(_value(c), 0.5, accuracy).alias(c) for c in cols])
    quantiles = [max(0.0, 0.5 - _MARGIN), min(1.0, 0.5 + _MARGIN)]
    bounds = df.agg(*[e for c in cols for e in (
        F.count(_value(c)).alias(f"_n_{c}"),
        F.percentile_approx(_value(c), quantiles, _ACCURACY).alias(f"_b_{c}"))])
    # ``bounds`` is one row whose width is fixed by the number of columns.
    tagged = df.select(*[_value(c).alias(c) for c in cols]).crossJoin(F.broadcast(bounds))
    aggs = []
    for c in cols:
        x, lo, hi = F.col(c), F.col(f"_b_{c}")[0], F.col(f"_b_{c}")[1]
        aggs += [F.first(f"_n_{c}").alias(f"_n_{c}"), F.first(f"_b_{c}").alias(f"_b_{c}"),
                 F.count_if(x < lo).alias(f"_below_{c}"),
                 F.count_if(x == lo).alias(f"_atlo_{c}"),
                 F.sort_array(F.collect_list(F.when((x > lo) & (x < hi), x))).alias(f"_w_{c}")]
    counts = tagged.agg(*aggs)
    medians = []
    for c in cols:
        n = F.col(f"_n_{c}")
        k1 = F.floor((n - 1) / 2) + 1
        k2 = F.floor(n / 2) + 1
        medians.append(F.when(n > 0, (_value_at_rank(k1, c) + _value_at_rank(k2, c)) / 2.0).alias(c))
    return counts.select(*medians)


def exact_medians(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """One row per column name (``measure``) with its exact ``median`` (null if no values)."""
    cols = list(cols)
    return median_row(df, cols).unpivot([], cols, "measure", "median")


def approx_medians(df: DataFrame, cols: Iterable[str], accuracy: int = 10_000) -> DataFrame:
    """One row per column with an approximate median (rank error <= n / accuracy)."""
    cols = list(cols)
    return median_row(df, cols, exact=False, accuracy=accuracy).unpivot([], cols, "measure", "median")


def fill_with_medians(df: DataFrame, cols: Iterable[str], exact: bool = True,
                      accuracy: int = 10_000) -> DataFrame:
    """Replace nulls in each column by that column's median over all rows.

    The medians form a single row (one column each) that is broadcast to the
    table: its size is fixed by the number of columns.
    """
    cols = list(cols)
    row = median_row(df, cols, exact, accuracy).select(*[F.col(c).alias(f"_median_{c}") for c in cols])
    joined = df.crossJoin(F.broadcast(row))
    out = joined.withColumns({
        c: F.coalesce(F.col(c).cast("double"), F.col(f"_median_{c}")) for c in cols})
    return out.drop(*[f"_median_{c}" for c in cols])
