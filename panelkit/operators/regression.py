"""Least squares with any number of predictors, from sums of squares and products.

One aggregate gives each group's centred sums; models follow from sweeping that small matrix, so
the rows are read once however many models are compared.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelkit.functions.distributions import t_two_sided_p

#: Correlation determinant at or below which predictors count as collinear.
COLLINEAR = 1e-12


def _complete(df: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    rows = df.select(*keys, *[F.col(c).cast("double").alias(c) for c in columns])
    return rows.na.drop(subset=list(columns))


def _swept(state: Column, k: Column) -> Column:
    """Bring one predictor into the model. Pivots multiply to the correlation determinant."""
    m, k = state["m"], k.cast("int")
    pivot = m[k][k]
    determinant = state["determinant"] * pivot

    def entry(v: Column, i: Column, j: Column) -> Column:
        return (F.when((i == k) & (j == k), 1.0 / pivot).when(i == k, v / pivot).when(j == k, -v / pivot)
                .otherwise(v - m[i][k] * m[k][j] / pivot))

    swept = F.transform(m, lambda row, i: F.transform(row, lambda v, j: entry(v, i, j)))
    return F.struct(F.when(determinant > COLLINEAR, swept).otherwise(m).alias("m"),
                    F.when(determinant > COLLINEAR, determinant).otherwise(0.0).alias("determinant"))


def best_subsets(df: DataFrame, by: Sequence[str], target: str, predictors: Sequence[str]) -> DataFrame:
    """For each group and number of predictors, the set that explains ``target`` best, and its model.

    Only rows complete in all columns count. Sets need two rows more than predictors, and none
    may be constant or collinear. Returns one row per group, ``size`` and ``term`` (``Intercept`` or a predictor) with
    ``n, estimate, mse, r_square`` and ``best``, true for the size with the smallest mean squared
    error. Equal fits go to the set whose sorted names come first, then to the smaller size.
    """
    by, names = list(by), sorted(predictors)
    p, n = len(names), F.count(F.lit(1))
    columns = [*names, target]
    sums = _complete(df, by, columns).groupBy(*by).agg(
        n.alias("n"), F.array(*[F.avg(c) for c in columns]).alias("means"),
        F.array(*[F.array(*[F.covar_pop(*sorted((a, b))) * n for b in columns]) for a in columns]).alias("s"))
    scale = F.array(*[F.sqrt(F.col("s")[i][i]) for i in range(p)], F.lit(1.0))
    sums = sums.withColumn("scale", scale)

    def standard(v: Column, i: Column, j: Column) -> Column:
        both = F.col("scale")[i] * F.col("scale")[j]
        return F.when((i == j) & (i < p), F.when(both > 0, 1.0).otherwise(0.0)).when(both > 0, v / both).otherwise(0.0)

    start = F.transform("s", lambda row, i: F.transform(row, lambda v, j: standard(v, i, j)))
    bits = F.sequence(F.lit(0), F.lit(p - 1))
    sets = F.transform(F.sequence(F.lit(1), F.lit(2 ** p - 1)), lambda mask: F.filter(
        bits, lambda i: F.call_function("getbit", mask, i) == 1))
    fitted = (sums.withColumn("start", start).withColumn("set", F.explode(sets))
              .withColumn("size", F.size("set")).where(F.col("n") >= F.col("size") + 2)
              .withColumn("fit", F.aggregate("set", F.struct(F.col("start").alias("m"), F.lit(1.0).alias("determinant")), _swept))
              .where(F.col("fit.determinant") > 0))
    sst = F.col("s")[p][p]
    sse = F.greatest(F.col("fit.m")[p][p], F.lit(0.0))
    of_size = Window.partitionBy(*by, "size")
    chosen = (fitted.select(*by, "size", "set", "n", "means", "scale", sst.alias("sst"), sse.alias("sse"),
                            F.transform("set", lambda i: F.col("fit.m")[i][p] / F.col("scale")[i]).alias("slopes"))
              .withColumn("least", F.min("sse").over(of_size)).where(F.col("sse") <= F.col("least") + 1e-9 * F.col("sst"))
              # Predictors are numbered in the order of their names.
              .withColumn("first", F.min("set").over(of_size)).where(F.col("set") == F.col("first"))
              .withColumn("mse", F.col("sse") / (F.col("n") - F.col("size") - 1)))
    group = Window.partitionBy(*by)
    near = F.col("mse") <= F.min("mse").over(group) + 1e-9 * F.col("sst") / F.col("n")
    chosen = chosen.withColumn("near", near).withColumn("best", F.col("size") == F.min(F.when(F.col("near"), F.col("size"))).over(group))
    shares = F.zip_with("set", "slopes", lambda i, b: F.col("means")[i] * b)
    intercept = F.col("means")[p] - F.aggregate(shares, F.lit(0.0), lambda total, v: total + v)
    labels = F.array(*[F.lit(c) for c in names])
    terms = F.concat(F.array(F.struct(F.lit("Intercept").alias("term"), intercept.alias("estimate"))),
                     F.zip_with("set", "slopes", lambda i, b: F.struct(labels[i].alias("term"), b.alias("estimate"))))
    r_square = F.when(F.col("sst") > 0, 1 - F.col("sse") / F.col("sst"))
    return (chosen.withColumn("r_square", r_square).select(*by, "size", F.explode(terms).alias("t"), "n", "mse", "r_square", "best")
            .select(*by, "size", "t.term", "n", "t.estimate", "mse", "r_square", "best"))


def pooled_effects(df: DataFrame, group: str, cluster: str, target: str, predictors: Sequence[str]) -> DataFrame:
    """Effects of the predictors on ``target`` over all groups, each group with its own intercept.

    Standard errors are clustered: rows that share a ``cluster`` count as one piece of evidence.
    Only complete rows count. Returns ``predictor, n, clusters, estimate, std_error, t_value, p_value``; the last four are
    null with one cluster, too few rows, or constant or collinear predictors. Intercepts are taken out
    by subtracting group means. What comes to the driver is one row of sums, as wide as the list of predictors.
    """
    p, columns = len(predictors), [*predictors, target]
    rows = _complete(df, [group, cluster], columns)
    means = rows.groupBy(group).agg(*[F.avg(c).alias(f"_{c}") for c in columns])
    off = rows.join(means, group).select(group, cluster, *[(F.col(c) - F.col(f"_{c}")).alias(c) for c in columns])

    def products(frame: DataFrame, names: Sequence[str], *more: Column) -> tuple[np.ndarray, list]:
        found = list(frame.agg(*[F.sum(F.col(a) * F.col(b)) for a in names for b in names], *more).first())
        return np.array([v or 0.0 for v in found[:len(names) ** 2]]).reshape(len(names), -1), found[len(names) ** 2:]

    sums, (n, groups, clusters) = products(
        off, columns, F.count(F.lit(1)), F.count_distinct(group), F.count_distinct(cluster))
    spread = np.sqrt(np.diag(sums)[:p])
    empty = [(name, n, clusters, None, None) for name in predictors]
    result = empty
    if clusters >= 2 and n > groups + p and (spread > 0).all():
        correlation = sums[:p, :p] / np.outer(spread, spread)
        if np.linalg.det(correlation) > COLLINEAR:
            inverse = np.linalg.inv(correlation) / np.outer(spread, spread)
            slopes = inverse @ sums[:p, p]
            fitted = sum((F.col(c) * float(b) for c, b in zip(predictors, slopes)), F.lit(0.0))
            scores = off.withColumn("_rest", F.col(target) - fitted).groupBy(cluster).agg(
                *[F.sum(F.col(c) * F.col("_rest")).alias(c) for c in predictors])
            middle, _ = products(scores, predictors)
            factor = clusters / (clusters - 1) * (n - 1) / (n - groups - p)
            errors = np.sqrt(np.diag(inverse @ middle @ inverse) * factor)
            result = [(name, n, clusters, float(b), float(e)) for name, b, e in zip(predictors, slopes, errors)]
    out = df.sparkSession.createDataFrame(result, "predictor string, n long, clusters long, estimate double, std_error double")
    t = F.when(F.col("std_error") > 0, F.col("estimate") / F.col("std_error"))
    return out.withColumn("t_value", t).withColumn("p_value", t_two_sided_p(F.col("t_value"), F.col("clusters") - 1))
