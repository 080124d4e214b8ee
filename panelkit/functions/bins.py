"""Range codes, their labels and map colours for the nine change variables.

A :class:`BinSpec` holds five ascending edges. With right-closed intervals the
code is 1 for ``x <= e1``, k for ``e(k-1) < x <= ek`` and 6 for ``x > e5``.
``reverse`` flips the codes (7 - code), and values below ``null_below`` get no
code. The presets below are the study's ranges and display labels.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class BinSpec:
    edges: tuple[float, float, float, float, float]
    labels: tuple[str, str, str, str, str, str]
    reverse: bool = False
    null_below: float | None = None


# Display labels of the codes 1-6 for each change variable, as the study prints them.
PRESETS: dict[str, BinSpec] = {
    "Value_Change": BinSpec(
        (-50, 0, 50, 300, 3000),
        ("50 to 100% Decrease", "0 to 50% Decrease", "0 to 50% Increase",
         "50 to 300% Increase", "300 to 3000% Increase", "> 3000% Increase"),
        null_below=-100),
    "Unemployment_Change": BinSpec(
        (-60, -50, -45, -40, -35),
        ("< 35% Decrease", "35 to 40% Decrease", "40 to 45% Decrease",
         "45 to 50% Decrease", "50 to 59% Decrease", "> 60% Decrease"),
        reverse=True),
    "Pop_Density_Change": BinSpec(
        (-5, 0, 5, 10, 15),
        ("5 to 10% Decrease", "0 to 5% Decrease", "0 to 5% Increase",
         "5 to 10% Increase", "10 to 15% Increase", "> 15% Increase"),
        null_below=-10),
    "CLDD_Change": BinSpec(
        (-15, 0, 15, 30, 60),
        ("> 15% Decrease", "0 to 15% Decrease", "0 to 15% Increase",
         "15 to 30% Increase", "30 to 60% Increase", "> 60% Increase")),
    "HTDD_Change": BinSpec(
        (-15, 0, 15, 30, 45),
        ("> 15% Decrease", "0 to 15% Decrease", "0 to 15% Increase",
         "15 to 30% Increase", "30 to 45% Increase", "> 45% Increase")),
    "PRCP_Change": BinSpec(
        (-15, 0, 10, 20, 30),
        ("> 15% Decrease", "0 to 15% Decrease", "0 to 10% Increase",
         "10 to 20% Increase", "20 to 30% Increase", "> 30% Increase")),
    "TAVG_Change": BinSpec(
        (-4, 0, 4, 8, 12),
        ("> 4% Decrease", "0 to 4% Decrease", "0 to 4% Increase",
         "4 to 8% Increase", "8 to 12% Increase", "> 12% Increase")),
    "TMIN_Change": BinSpec(
        (-8, 0, 8, 16, 24),
        ("> 8% Decrease", "0 to 8% Decrease", "0 to 8% Increase",
         "8 to 16% Increase", "16 to 24% Increase", "> 24% Increase")),
    "TMAX_Change": BinSpec(
        (-4, 0, 3, 6, 9),
        ("> 4% Decrease", "0 to 4% Decrease", "0 to 3% Increase",
         "3 to 6% Increase", "6 to 9% Increase", "> 9% Increase")),
}

# Map colours of codes 1 to 6.
COLOURS = ("red", "darkorange", "yellow", "palegreen", "mediumgreen", "darkgreen")


def bin_code(x: Column | str, spec: BinSpec) -> Column:
    """Range code 1-6 of ``x`` under ``spec``; null for null or out-of-range values."""
    v = F.col(x) if isinstance(x, str) else x
    e1, e2, e3, e4, e5 = (float(e) for e in spec.edges)
    codes = (1, 2, 3, 4, 5, 6) if not spec.reverse else (6, 5, 4, 3, 2, 1)
    expr = (F.when(v <= e1, codes[0]).when(v <= e2, codes[1]).when(v <= e3, codes[2])
            .when(v <= e4, codes[3]).when(v <= e5, codes[4]).when(v > e5, codes[5]))
    if spec.null_below is not None:
        expr = F.when(v >= float(spec.null_below), expr)
    return expr.cast("int")


def _code_map(values) -> Column:
    pairs = []
    for code, value in enumerate(values, start=1):
        pairs += [F.lit(code), F.lit(value)]
    return F.create_map(*pairs)


def label_code(code: Column | str, labels) -> Column:
    """Display label of a code 1-6; null for null or unknown codes."""
    c = F.col(code) if isinstance(code, str) else code
    return F.try_element_at(_code_map(labels), c)


def colour_code(code: Column | str, colours=COLOURS) -> Column:
    """Map colour of a code 1-6; null for null or unknown codes."""
    return label_code(code, colours)
