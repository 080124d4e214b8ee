"""Projections, filters and cleaning steps."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelkit.functions.text import is_suppressed, normalize_name


def normalize_names(df: DataFrame) -> DataFrame:
    """Rename every column to a legal identifier (illegal characters become ``_``)."""
    return df.toDF(*[normalize_name(c) for c in df.columns])


def project(df: DataFrame, keep: Iterable[str] | None = None, drop: Iterable[str] = (),
            rename: Mapping[str, str] | None = None) -> DataFrame:
    """Keep, drop and rename columns; dropping an absent column is not an error."""
    out = df.select(*keep) if keep is not None else df
    present = {c.lower() for c in out.columns}
    out = out.drop(*[c for c in drop if c.lower() in present])
    if rename:
        out = out.withColumnsRenamed(dict(rename))
    return out


def suffix_columns(df: DataFrame, cols: Iterable[str], suffix: str,
                   drop: Iterable[str] = ()) -> DataFrame:
    """Append ``suffix`` to the named columns, optionally dropping others."""
    return project(df, drop=drop, rename={c: f"{c}{suffix}" for c in cols})


def select_by_position(df: DataFrame, first: int, last: int) -> DataFrame:
    """Columns at 1-based positions ``first`` to ``last``, names kept."""
    if first < 1 or last < first or last > len(df.columns):
        raise ValueError(f"positions {first}..{last} outside 1..{len(df.columns)}")
    return df.select(*df.columns[first - 1:last])


def filter_equals(df: DataFrame, **values) -> DataFrame:
    """Rows whose columns equal the given literals exactly."""
    cond = F.lit(True)
    for name, value in values.items():
        cond = cond & (F.col(name) == F.lit(value))
    return df.where(cond)


def filter_in(df: DataFrame, **value_lists) -> DataFrame:
    """Rows whose columns each lie in the given list; nulls are excluded."""
    cond = F.lit(True)
    for name, values in value_lists.items():
        cond = cond & F.col(name).isin(list(values))
    return df.where(cond)


def filter_with_fallback(df: DataFrame, key: str, column: str, primary: Iterable,
                         fallback: Iterable) -> DataFrame:
    """Per key, rows with ``column`` in ``primary``; keys with none use ``fallback``.

    The per-key decision is a grouped flag joined back, so no key's rows are
    gathered into one window; a ``fallback`` column tells which set was used.
    """
    primary, fallback = list(primary), list(fallback)
    flags = df.groupBy(key).agg(F.bool_or(F.col(column).isin(primary)).alias("_has_primary"))
    tagged = df.join(flags, key, "inner")
    keep = (F.col("_has_primary") & F.col(column).isin(primary)) | (
        ~F.col("_has_primary") & F.col(column).isin(fallback))
    return (tagged.where(keep)
            .withColumn("fallback", ~F.col("_has_primary"))
            .drop("_has_primary"))


def split_suppressed(df: DataFrame, col: str = "Value", codes=("(D)", "(Z)")) -> tuple[DataFrame, DataFrame]:
    """(kept, suppressed): rows whose trimmed value is a suppression code go to the second."""
    flag = is_suppressed(col, codes)
    return df.where(~flag), df.where(flag)


def drop_total_rows(df: DataFrame, key: str = "FIPS", modulus: int = 1000) -> DataFrame:
    """Drop area totals, whose code is a multiple of ``modulus`` (state × 1000)."""
    return df.where((F.col(key) % modulus) != 0)


def drop_leading_rows(df: DataFrame, n: int, order_by: list[Column | str]) -> DataFrame:
    """Remove the first ``n`` rows of a total order (positional clean-up)."""
    return df.orderBy(*order_by).offset(n)


def recode(col: Column | str, mapping: Mapping, default: Column | None = None) -> Column:
    """Map listed values to replacements; others pass through (or take ``default``)."""
    c = F.col(col) if isinstance(col, str) else col
    expr = None
    for src, dst in mapping.items():
        cond = c.isNull() if src is None else (c == F.lit(src))
        expr = F.when(cond, F.lit(dst)) if expr is None else expr.when(cond, F.lit(dst))
    fallback = c if default is None else default
    return fallback if expr is None else expr.otherwise(fallback)


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast columns, null where a value does not convert."""
    return df.withColumns({name: F.col(name).try_cast(t) for name, t in types.items()})


def fill_numeric(df: DataFrame, value: float, cols: Iterable[str] | None = None) -> DataFrame:
    """Replace missing numbers with a constant, as doubles (integers are widened, not truncated)."""
    numeric = {"double", "float", "int", "bigint", "smallint", "tinyint"}
    targets = list(cols) if cols is not None else [
        name for name, t in df.dtypes if t in numeric or t.startswith("decimal")]
    return df.withColumns({
        c: F.coalesce(F.col(c).cast("double"), F.lit(float(value))) for c in targets})
