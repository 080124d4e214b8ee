"""The county-by-year weather panel built from raw API responses.

Plan: scan the responses, keep each region's latest usable fetch, explode its
records, aggregate station values to means per region, year and measure (one
shuffle on the region key with map-side partial aggregation), pivot with the
measure list given, pad absent (region, year) pairs, fill the remaining nulls
with pooled medians (a one-row broadcast) and round.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.functions.numeric import round_half_even
from panelkit.operators.median import fill_with_medians
from panelkit.operators.reshape import pad_missing_keys, pivot_mean
from panelkit.session import materialize
from panelkit.sources import weather as ws

STUDY_YEARS = (2012, 2017)
# The six annual-climate measures of the panel.
WEATHER_MEASURES = ("CLDD", "HTDD", "PRCP", "TAVG", "TMAX", "TMIN")


def study_observations(observations: DataFrame, periods: Sequence[int] = STUDY_YEARS,
                       measures: Sequence[str] = WEATHER_MEASURES) -> DataFrame:
    """Records of the listed years and measures (exact, case-sensitive)."""
    return observations.where(F.col("year").isin(list(periods))
                              & F.col("datatype").isin(list(measures)))


def build_weather_panel(responses: DataFrame, regions: DataFrame, key: str = "FIPS",
                        periods: Sequence[int] = STUDY_YEARS,
                        measures: Sequence[str] = WEATHER_MEASURES,
                        exact_median: bool = True, digits: int = 2) -> DataFrame:
    """One row per region of ``regions`` and period, each measure imputed and rounded.

    A region's measure is the mean over all stations' records of its latest
    usable fetch. Missing measures take the median of the measure over the
    whole padded table (exact by default, approximate for very large tables).
    """
    measures = list(measures)
    observations = ws.latest_observations(responses, key)
    kept = study_observations(observations, periods, measures).where(F.col("value").isNotNull())
    wide = pivot_mean(kept, [key, "year"], "datatype", measures, "value")
    universe = regions.select(key)
    # The padded table has one row per region and period; it is checkpointed so the
    # median passes below read it instead of parsing the responses again.
    padded = materialize(pad_missing_keys(wide, universe, key, "year", periods).drop("padded"))
    filled = fill_with_medians(padded, measures, exact=exact_median)
    return filled.select(key, F.col("year").cast("int").alias("year"),
                         *[round_half_even(F.col(m), digits).alias(m) for m in measures])
