"""Numeric columns: ratios, percent changes, rounding, compact money labels."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(num: ColumnOrName, den: ColumnOrName) -> Column:
    """num / den, null when den is zero or null."""
    d = _col(den)
    return F.when(d != 0, _col(num) / d)


def pct_change(old: ColumnOrName, new: ColumnOrName) -> Column:
    """(new - old) / old * 100; null when old is zero or null, or new is null."""
    o, n = _col(old), _col(new)
    return F.when(o != 0, (n - o) / o * 100.0)


def round_to_multiple(c: ColumnOrName, unit: float = 0.2) -> Column:
    """Nearest multiple of ``unit``, exact halves away from zero.

    Ties are judged on the decimal value of the double (``0.3`` is a tie between
    0.2 and 0.4), so the arithmetic runs in decimals. Values too large for the
    decimal type use double arithmetic. Zero comes out as 0.0, never -0.0.
    """
    x = _col(c)
    u = Decimal(str(unit))
    dec = F.lit(u).cast("decimal(10,6)")
    exact = F.round(x.try_cast("decimal(30,10)") / dec, 0) * dec
    approx = F.round(F.round(x / float(unit), 9), 0) * float(unit)
    return F.coalesce(exact.cast("double"), approx) + F.lit(0.0)


def round_half_even(c: ColumnOrName, digits: int = 2) -> Column:
    """Round the double ``x * 10^digits`` to an integer, halves to even, and scale back."""
    scale = float(10 ** digits)
    return F.rint(_col(c) * scale) / scale


def compact_currency(c: ColumnOrName) -> Column:
    """Compact dollar label: ``$950``, ``$1.2K``, ``$3.4M``, ``$5.6B``.

    The range is chosen before rounding ([0, 1e3), [1e3, 1e6), [1e6, 1e9),
    [1e9, 1e12)); halves round away from zero, so 999,950 gives ``$1000.0K``.
    Negative amounts and amounts from 1e12 print as ``$`` and a whole number.
    """
    a = _col(c)

    def scaled(div: float, suffix: str) -> Column:
        return F.format_string("$%.1f" + suffix, F.round(a / div, 1))

    whole = F.format_string("$%.0f", F.round(a, 0))
    return (
        F.when(a.isNull(), F.lit(None).cast("string"))
        .when((a >= 0) & (a < 1e3), whole)
        .when((a >= 1e3) & (a < 1e6), scaled(1e3, "K"))
        .when((a >= 1e6) & (a < 1e9), scaled(1e6, "M"))
        .when((a >= 1e9) & (a < 1e12), scaled(1e9, "B"))
        .otherwise(whole)
    )


#: Values are added up as multiples of this plus a rest, each in decimals that hold it exactly.
_PART = 2.0 ** 40


def _exact_sums(x: Column) -> tuple[Column, Column, Column]:
    """Decimal sums of the multiples of ``_PART`` in ``x`` and of the rests, and the sum of values beyond decimals."""
    whole = F.rint(x / _PART)
    part = whole.try_cast("decimal(28,0)")  # ten digits are left for the sum
    rest = F.when(part.isNotNull(), x - whole * _PART)
    return (F.sum(part), F.sum(rest.try_cast("decimal(38,18)")),
            F.coalesce(F.sum(F.when(part.isNull(), x)), F.lit(0.0)))


def money_sum(c: ColumnOrName) -> Column:
    """Sum of money values in exact decimals, so totals do not depend on row order.

    Every value is split into a multiple of 2**40 and a rest with up to 18 decimals, so
    amounts up to about 1e40 keep all digits of a double. Larger ones are added as doubles.
    """
    x = _col(c)
    large, rest, huge = _exact_sums(x)
    zero = F.lit(0.0)
    return F.when(F.count(x) > 0, F.coalesce(large.cast("double"), zero) * _PART + F.coalesce(rest.cast("double"), zero) + huge)


def exact_mean(c: ColumnOrName) -> Column:
    """Mean of finite doubles from the exact sums of :func:`money_sum`, so it never depends on row order."""
    x = _col(c)
    n = F.count(x)
    large, rest, huge = _exact_sums(x)
    zero = F.lit(0.0)
    return F.when(n > 0, F.coalesce((rest / n).cast("double"), zero) + F.coalesce(large.cast("double"), zero) / n * _PART
                  + huge / n)


def money_mean(c: ColumnOrName) -> Column:
    """Mean of money values computed from an exact decimal sum."""
    x = _col(c)
    n = F.count(x)
    return F.when(n > 0, money_sum(x) / n)
