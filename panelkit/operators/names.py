"""The closest known name for names that match none exactly."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelkit.session import materialize


def _pairs_of_letters(name: str) -> Column:
    """The distinct pairs of neighbouring characters, with marks at both ends."""
    marked = F.concat(F.lit("\x02"), F.col(name), F.lit("\x03"))
    return F.array_distinct(F.transform(F.sequence(F.lit(1), F.length(marked) - 1), lambda i: F.substring(marked, i, 2)))


def closest_names(lost: DataFrame, known: DataFrame, scope: str, name: str, key: str) -> DataFrame:
    """For each ``(scope, name)`` of ``lost``, the known names of that scope with the fewest edits between.

    An edit inserts, deletes or replaces one character. Returns ``scope, name, distance``, the number of known
    rows at that distance as ``candidates``, and the lowest ``key`` of these. Names are compared as written. In a scope without
    known names, distance and key are null.

    Names that share a pair of letters are compared first. One edit changes two pairs at most, so a
    name without a common pair is more than half a name's length away: only where
    nothing closer was found are all names of the scope compared.
    """
    lost = lost.select(scope, name).distinct()
    known = known.select(scope, F.col(name).alias("_known"), key)
    blocked = lost.withColumn("_pair", F.explode(_pairs_of_letters(name)))
    filed = known.withColumn("_pair", F.explode(_pairs_of_letters("_known")))

    def best(pairs: DataFrame) -> DataFrame:
        by_distance = pairs.groupBy(scope, name, F.levenshtein(name, "_known").alias("distance")).agg(
            F.count_distinct(key, "_known").alias("candidates"), F.min(key).alias(key))
        return by_distance.groupBy(scope, name).agg(F.min(F.struct("distance", "candidates", key)).alias("_best")).select(
            scope, name, "_best.*")

    near = materialize(best(blocked.join(filed, [scope, "_pair"]).select(scope, name, "_known", key).distinct()))
    settled = near.where(F.col("distance") < (F.length(name) + 1) / 2)
    open_names = lost.join(settled, [scope, name], "left_anti")
    found = settled.unionByName(best(open_names.join(known, scope)))
    return lost.join(found, [scope, name], "left").withColumn("candidates", F.coalesce("candidates", F.lit(0)).cast("long"))
