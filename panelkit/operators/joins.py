"""Equi-joins of the panel study: name matching, indicators, period pairs, maps.

All joins are declared with the DataFrame API and left to Catalyst and adaptive
execution: a side is broadcast only when Spark measures it small enough at run
time (``spark.sql.autoBroadcastJoinThreshold``); otherwise both sides shuffle
on the join keys. None of these helpers forces a broadcast of a caller's table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelkit.functions.numeric import pct_change, round_to_multiple


def name_key(c: Column | str) -> Column:
    """Matching form of a name: surrounding blanks removed, lower-cased (Unicode rules)."""
    return F.lower(F.trim(F.col(c) if isinstance(c, str) else c))


def join_ignore_case(left: DataFrame, right: DataFrame, on: Sequence[tuple[str, str]]) -> DataFrame:
    """Inner join where each (left, right) name pair matches ignoring case and blanks.

    The matching keys are computed once per side as plain columns, so the join
    is an ordinary hash-partitioned equi-join; null names never match.
    """
    lk = [f"_lk{i}" for i in range(len(on))]
    rk = [f"_rk{i}" for i in range(len(on))]
    l2 = left.withColumns({k: name_key(a) for k, (a, _) in zip(lk, on)})
    r2 = right.withColumns({k: name_key(b) for k, (_, b) in zip(rk, on)})
    cond = [F.col(a) == F.col(b) for a, b in zip(lk, rk)]
    return l2.join(r2, cond, "inner").drop(*lk, *rk)


def join_on_keys(left: DataFrame, right: DataFrame, keys: Sequence[str] | Sequence[tuple[str, str]],
                 how: str = "inner") -> DataFrame:
    """Equi-join on same-named keys or (left, right) pairs; repeated right keys multiply rows.

    With pairs, the right key columns are dropped so each key appears once.
    """
    keys = list(keys)
    if all(isinstance(k, str) for k in keys):
        return left.join(right, keys, how)
    cond = [left[a] == right[b] for a, b in keys]
    out = left.join(right, cond, how)
    for a, b in keys:
        if a != b:
            out = out.drop(right[b])
    return out


def keys_with_period(df: DataFrame, key: str, period: str, value) -> DataFrame:
    """Every row of the keys that have at least one row with ``period == value``."""
    having = df.where(F.col(period) == F.lit(value)).select(key).distinct()
    return df.join(having, key, "left_semi")


def missing_keys(universe: DataFrame, df: DataFrame, key: str, period: str | None = None,
                 value=None) -> DataFrame:
    """Keys of ``universe`` with no row in ``df`` (optionally only rows of one period)."""
    present = df if period is None else df.where(F.col(period) == F.lit(value))
    return universe.select(key).distinct().join(present.select(key), key, "left_anti")


def compare_totals(base: DataFrame, current: DataFrame, key: Sequence[str], value: str = "total",
                   base_name: str = "base_total", current_name: str = "current_total") -> DataFrame:
    """Pair two periods' totals per key with the unrounded percent change; one-period keys drop."""
    b = base.withColumnRenamed(value, base_name)
    c = current.withColumnRenamed(value, current_name)
    return (b.join(c, list(key), "inner")
            .withColumn("pct_change", pct_change(base_name, current_name)))


def period_change(df: DataFrame, keys: Sequence[str], period: str, base, current,
                  measures: Sequence[str], descriptors: Sequence[str] = (),
                  unit: float | None = 0.2, suffix: str = "_Change",
                  names: dict[str, str] | None = None) -> DataFrame:
    """Percent change of each measure between two periods per key, optionally rounded.

    The table is split by period and self-joined on ``keys`` (one shuffle of
    each side on the keys). Keys present in only one period drop out.
    Descriptors are taken from the base period. A change column is named
    ``names[m]`` when given, else the measure name plus ``suffix``.
    """
    names = names or {}
    keys = list(keys)
    b = df.where(F.col(period) == F.lit(base)).select(
        *keys, *descriptors, *[F.col(m).alias(f"_b_{m}") for m in measures])
    c = df.where(F.col(period) == F.lit(current)).select(
        *keys, *[F.col(m).alias(f"_c_{m}") for m in measures])
    paired = b.join(c, keys, "inner")
    changes = []
    for m in measures:
        pct = pct_change(f"_b_{m}", f"_c_{m}")
        changes.append((round_to_multiple(pct, unit) if unit else pct).alias(names.get(m, f"{m}{suffix}")))
    return paired.select(*keys, *descriptors, *changes)


def match_merge(left: DataFrame, right: DataFrame, by: str) -> DataFrame:
    """Full outer merge on one key, keeping unmatched rows of both sides; the key is filled."""
    return left.join(right, by, "full_outer")
