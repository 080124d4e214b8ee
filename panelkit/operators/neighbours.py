"""Nearest neighbours on a sphere within groups, found through cells of fitting size.

Points become places on the unit sphere and are filed in cubes of many sizes. The smallest cube
around a point that also holds enough others bounds the distance to its neighbours, and only cubes
within that distance are searched. All joins are on cubes, so a large group spreads over all tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelkit.session import materialize

#: Side of the largest cube, which holds the whole sphere; each level halves it, down to about half a kilometre.
SIDE, LEVELS = 2.5, 15
EARTH_KM = 6371.0


def _cube(axis: str, level: Column, off: Column | float = 0.0) -> Column:
    return F.floor((F.col(axis) + 1.0 + off) * F.pow(F.lit(2.0), level) / SIDE)


def _nearest(pairs: DataFrame, point: Sequence[str], k: int) -> DataFrame:
    """Each point's first ``k`` partners; distances equal up to rounding go to the lower key."""
    squares = [(F.col(f"_p{a}") - F.col(a)) * (F.col(f"_p{a}") - F.col(a)) for a in ("_x", "_y", "_z")]
    pairs = pairs.withColumn("_chord", F.round(F.sqrt(squares[0] + squares[1] + squares[2]), 13))
    w = Window.partitionBy(*point).orderBy("_chord", "_other")
    return pairs.withColumn("position", F.row_number().over(w)).where(F.col("position") <= k)


def nearest_neighbours(df: DataFrame, by: Sequence[str], key: str, k: int = 5, lon: str = "lon",
                       lat: str = "lat") -> DataFrame:
    """The ``k`` other rows of the same group nearest to each row by great-circle distance.

    ``key`` is unique within a group. Returns ``by``, ``key``, ``position`` from 1, ``neighbour`` and ``km``.
    Rows without coordinates have no neighbours, nor have groups of ``k`` rows or fewer.
    """
    by, cube = list(by), ["_level", "_cx", "_cy", "_cz"]
    phi, lam = F.radians(lat), F.radians(lon)
    points = materialize(df.where(F.col(lat).isNotNull() & F.col(lon).isNotNull()).select(
        *by, key, (F.cos(phi) * F.cos(lam)).alias("_x"), (F.cos(phi) * F.sin(lam)).alias("_y"), F.sin(phi).alias("_z")))
    level = F.col("_level")
    filed = points.withColumn("_level", F.explode(F.sequence(F.lit(0), F.lit(LEVELS)))).withColumns(
        {"_cx": _cube("_x", level), "_cy": _cube("_y", level), "_cz": _cube("_z", level)})
    full = filed.groupBy(*by, *cube).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > k)
    own = filed.join(full, [*by, *cube]).groupBy(*by, key).agg(F.max("_level").alias("_level"))
    others = filed.withColumnRenamed(key, "_other")
    asked = points.join(own, [*by, key]).select(
        *by, key, "_level", *[F.col(a).alias(f"_p{a}") for a in ("_x", "_y", "_z")])

    def with_cubes(rows: DataFrame, reach: Column | float) -> DataFrame:
        for axis, name in (("_p_x", "_cx"), ("_p_y", "_cy"), ("_p_z", "_cz")):
            low, high = _cube(axis, level, -reach), _cube(axis, level, reach)
            rows = rows.withColumn(name, F.explode(F.sequence(low, high)))
        return rows

    near = with_cubes(asked, F.lit(0.0)).join(others, [*by, *cube]).where(F.col("_other") != F.col(key))
    bound = _nearest(near, [*by, key], k).where(F.col("position") == k).select(
        *by, key, (F.col("_chord") + 1e-9).alias("_reach"))
    searched = with_cubes(asked.join(bound, [*by, key]), F.col("_reach"))
    found = _nearest(searched.join(others, [*by, *cube]).where(F.col("_other") != F.col(key)), [*by, key], k)
    km = 2 * EARTH_KM * F.asin(F.least(F.col("_chord") / 2, F.lit(1.0)))
    return found.select(*by, key, "position", F.col("_other").alias("neighbour"), km.alias("km"))


def hotspots(df: DataFrame, by: str, key: str, value: str, k: int = 5, lon: str = "lon", lat: str = "lat",
             limit: float = 1.96) -> DataFrame:
    """Clusters of high or low values among neighbours: the Getis-Ord Gi* statistic of the values' ranks.

    Each row is judged together with its ``k`` nearest neighbours in the group ``by``. Equal values
    share their mean rank. ``score`` and ``spot`` are null in groups of ``k + 1`` rows or fewer, or without different values.
    """
    rows = df.where(F.col(value).isNotNull() & F.col(lon).isNotNull() & F.col(lat).isNotNull()).select(
        by, key, value, lon, lat)
    counts = rows.groupBy(by, value).agg(F.count(F.lit(1)).alias("_c"))
    below = Window.partitionBy(by).orderBy(value)
    ranks = counts.select(by, value, "_c", (F.sum("_c").over(below) - (F.col("_c") - 1) / 2).alias("rank"))
    ranked = materialize(rows.join(ranks.drop("_c"), [by, value]))
    totals = ranks.groupBy(by).agg(F.sum("_c").alias("_n"), F.sum(F.col("_c") * F.pow("rank", F.lit(2))).alias("_squares"))
    mean = (F.col("_n") + 1) / 2
    spread = F.sqrt(F.greatest(F.col("_squares") / F.col("_n") - mean * mean, F.lit(0.0)))
    near = nearest_neighbours(ranked, [by], key, k, lon, lat)
    around = (near.join(ranked.select(by, F.col(key).alias("neighbour"), F.col("rank").alias("_rank")), [by, "neighbour"])
              .groupBy(by, key).agg(F.sum("_rank").alias("_around")))
    m = k + 1
    scale = spread * F.sqrt(m * (F.col("_n") - m) / (F.col("_n") - 1))
    score = F.when((F.col("_n") > m) & (spread > 0), (F.col("rank") + F.col("_around") - m * mean) / scale)
    spot = (F.when(F.col("score") >= limit, "hot").when(F.col("score") <= -limit, "cold")
            .when(F.col("score").isNotNull(), "none"))
    return (ranked.join(totals, by).join(around, [by, key], "left").withColumn("score", score)
            .select(by, key, value, "rank", "score", spot.alias("spot")))
