"""Filling in missing table cells so that rows and columns add up to known totals."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Share of a total that the estimates may miss it by.
TOLERANCE = 1e-9


def fit_factors(row: np.ndarray, column: np.ndarray, row_totals: np.ndarray, column_totals: np.ndarray) -> np.ndarray:
    """Estimates for cells ``(row, column)``, each a row factor times a column factor, that meet all totals.

    Proportional fitting in turns brings the factors near; Newton steps on their logarithms finish, as
    turns alone can take very long where few cells tie the table together.
    """
    def sums(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return np.bincount(row, x, len(row_totals)), np.bincount(column, x, len(column_totals))

    def miss(x: np.ndarray) -> float:
        by_row, by_column = sums(x)
        return max(np.abs(by_row / row_totals - 1).max(), np.abs(by_column / column_totals - 1).max())

    def loss(u: np.ndarray, v: np.ndarray) -> float:
        with np.errstate(over="ignore"):
            return float(np.exp(u[row] + v[column]).sum() - row_totals @ u - column_totals @ v)

    u, v = np.zeros(len(row_totals)), np.zeros(len(column_totals))
    for _ in range(50):
        u += np.log(row_totals / np.bincount(row, np.exp(u[row] + v[column]), len(u)))
        v += np.log(column_totals / np.bincount(column, np.exp(u[row] + v[column]), len(v)))
    for _ in range(200):
        x = np.exp(u[row] + v[column])
        if miss(x) <= TOLERANCE:
            break
        by_row, by_column = sums(x)
        curve = np.zeros((len(u) + len(v),) * 2)
        curve[row, len(u) + column] = curve[len(u) + column, row] = x
        curve[np.diag_indices(len(curve))] = np.concatenate((by_row, by_column))
        size = np.sqrt(np.diag(curve))
        slope = np.concatenate((row_totals - by_row, column_totals - by_column))
        move = np.linalg.lstsq(curve / np.outer(size, size), slope / size, rcond=1e-14)[0] / size
        step, now = 1.0, loss(u, v)
        while step > 1e-6 and loss(u + step * move[:len(u)], v + step * move[len(u):]) > now + abs(now) * 1e-14:
            step /= 2
        u, v = u + step * move[:len(u)], v + step * move[len(u):]
        # A turn keeps every total's share exact where rounding would blur small ones.
        u += np.log(row_totals / np.bincount(row, np.exp(u[row] + v[column]), len(u)))
        v += np.log(column_totals / np.bincount(column, np.exp(u[row] + v[column]), len(v)))
    return np.exp(u[row] + v[column])


def balanced_estimates(cells: DataFrame, table: Sequence[str], row: str, column: str, value: str,
                       row_totals: DataFrame, column_totals: DataFrame, total: str = "total") -> DataFrame:
    """Estimates for the cells whose ``value`` is null, so that every row and column meets its total.

    ``cells`` has one row per ``table``, ``row`` and ``column``; the totals have one per ``table`` and
    ``row`` or ``column``, and count published and missing cells together. Estimates are above 0. Each missing cell is the
    only one of its row or column exactly when nothing is left to share. Where what published cells leave
    of a total is not above 0, the missing cells of that table get null. A table (a state in one year,
    say) is fitted in one task; its size does not grow with the number of tables.
    """
    table = list(table)
    missing = cells.where(F.col(value).isNull()).select(*table, row, column)

    def rest(totals: DataFrame, key: str, name: str) -> DataFrame:
        published = cells.groupBy(*table, key).agg(F.coalesce(F.sum(value), F.lit(0.0)).alias("_known"))
        return totals.join(published, [*table, key]).select(*table, key, (F.col(total) - F.col("_known")).alias(name))

    wanted = missing.join(rest(row_totals, row, "_row_rest"), [*table, row]).join(
        rest(column_totals, column, "_column_rest"), [*table, column])

    def fitted(block: pd.DataFrame) -> pd.DataFrame:
        rows, first_row = np.unique(block[row].to_numpy(), return_index=True)
        columns, first_column = np.unique(block[column].to_numpy(), return_index=True)
        by_row, by_column = block["_row_rest"].to_numpy()[first_row], block["_column_rest"].to_numpy()[first_column]
        if min(by_row.min(), by_column.min()) > 0:
            block["estimate"] = fit_factors(np.searchsorted(rows, block[row]), np.searchsorted(columns, block[column]), by_row, by_column)
        else:
            block["estimate"] = None
        return block[[*table, row, column, "estimate"]]

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in missing.schema) + ", estimate double"
    return wanted.groupBy(*table).applyInPandas(fitted, schema)
