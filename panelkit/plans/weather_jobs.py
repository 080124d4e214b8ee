"""Weather jobs: each takes a session and the folder of input tables.

The observation-level jobs read each region's latest usable fetch (the batch
form of :mod:`panelkit.streaming.weather_ingest`) or every usable fetch, and
the panel jobs build the imputed county-by-year table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelkit.functions.numeric import round_half_even as round_even
from panelkit.operators import clean, joins, reshape
from panelkit.plans.weather import STUDY_YEARS, WEATHER_MEASURES, build_weather_panel, study_observations
from panelkit.session import fresh_path, output_path, source_tag
from panelkit.sources import io
from panelkit.sources import weather as ws
from panelkit.sources.tables import Tables, table_path
from panelkit.streaming.weather_ingest import WeatherIngest

PANEL_SCHEMA = T.StructType(
    [T.StructField("FIPS", T.LongType()), T.StructField("year", T.IntegerType())]
    + [T.StructField(m, T.DoubleType()) for m in WEATHER_MEASURES])


def responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw responses, spread over all cores when the scan yields too few partitions."""
    return ws.spread(Tables(spark, data_dir).weather_responses)


def latest_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of each county's latest usable fetch."""
    return ws.latest_observations(responses(spark, data_dir))


def flatten_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per record of every usable fetch, repeats kept."""
    obs = ws.flatten_observations(responses(spark, data_dir))
    return obs.select("FIPS", "fetched_at", "date", "year", "datatype", "station", "value")


def failed_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unusable fetches with the reason: null, unparsable or no results."""
    return ws.failed_payloads(Tables(spark, data_dir).weather_responses)


def weather_fetch_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per county of the geography: fetch counts, outcome, last usable request, truncation."""
    t = Tables(spark, data_dir)
    return ws.fetch_status(t.weather_responses, t.county_geo)


def extract_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year of the date text of every record of every usable fetch."""
    return flatten_observations(spark, data_dir).select("FIPS", "fetched_at", "date", "year")


def filter_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of the two study years and six measures."""
    obs = study_observations(flatten_observations(spark, data_dir))
    return obs.select("FIPS", "fetched_at", "year", "datatype", "station", "value")


def keys_with_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """All latest-fetch records of counties that have at least one 2012 record."""
    obs = latest_observations(spark, data_dir)
    return joins.keys_with_period(obs, "FIPS", "year", 2012).select(
        "FIPS", "year", "datatype", "station", "value")


def missing_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counties of the geography without any 2017 record."""
    t = Tables(spark, data_dir)
    return joins.missing_keys(t.county_geo, latest_observations(spark, data_dir), "FIPS", "year", 2017)


def filter_with_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per county, study-year records, or 2013 and 2016 when it has neither study year."""
    obs = latest_observations(spark, data_dir).where(F.col("datatype").isin(list(WEATHER_MEASURES)))
    out = clean.filter_with_fallback(obs, "FIPS", "year", STUDY_YEARS, (2013, 2016))
    return out.select("FIPS", "year", "datatype", "station", "value", "fallback")


def station_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and count of station values per county, year and measure."""
    obs = latest_observations(spark, data_dir)
    return reshape.group_mean(obs, ["FIPS", "year", "datatype"], "value").select(
        "FIPS", "year", "datatype", "n", "mean")


def round_half_even(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station means rounded to two decimals, ties to even."""
    return station_mean(spark, data_dir).select(
        "FIPS", "year", "datatype", "mean", round_even("mean", 2).alias("rounded"))


def pivot_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per county and year with a mean column per measure."""
    obs = latest_observations(spark, data_dir)
    wide = reshape.pivot_mean(obs, ["FIPS", "year"], "datatype", WEATHER_MEASURES, "value")
    return wide.select("FIPS", "year", *WEATHER_MEASURES)


def pad_missing_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Study-year measure means plus an all-null row for each absent county and year."""
    t = Tables(spark, data_dir)
    wide = pivot_mean(spark, data_dir)
    return reshape.pad_missing_keys(wide, t.county_geo, "FIPS", "year", STUDY_YEARS)


def weather_panel_frame(spark: SparkSession, data_dir: str, exact: bool = True,
                        periods: Sequence[int] = STUDY_YEARS) -> DataFrame:
    """The imputed weather panel as a lazy plan."""
    t = Tables(spark, data_dir)
    return build_weather_panel(responses(spark, data_dir), t.county_geo, periods=periods, exact_median=exact)


def weather_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The imputed county-by-year weather panel; failed fetches are listed and the panel
    is also written as a headered CSV folder."""
    tag = source_tag(data_dir)
    failed_payloads(spark, data_dir).write.mode("errorifexists").parquet(
        fresh_path(spark, "weather", tag, "failed_fetches"))
    csv_path = fresh_path(spark, "weather", tag, "panel_csv")
    io.write_csv(weather_panel_frame(spark, data_dir), csv_path)
    return io.read_csv(spark, csv_path, PANEL_SCHEMA)


def approx_weather_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weather panel imputed with approximate medians (for very large county sets)."""
    return weather_panel_frame(spark, data_dir, exact=False)


def write_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the panel as a headered CSV folder and read it back by name.

    The table ``weather_panel_csv`` then names the new folder instead of the one of the run before.
    """
    return io.save_table(weather_panel_frame(spark, data_dir), "weather_panel_csv",
                         fresh_path(spark, "weather", source_tag(data_dir), "panel_csv"), source="csv")


def weather_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the responses through the latest-fetch ingest and return its records.

    Every run over the same folder resumes the same stream and reads only files that are new.
    """
    ingest = WeatherIngest(spark, output_path(spark, "weather", source_tag(data_dir), "ingest"))
    return ingest.run_available(table_path(data_dir, "weather_responses"))


def weather_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per county of the geography and study year: stations and records behind the panel.

    ``stations`` counts distinct stations and ``records`` the non-null study-measure
    records of the county's latest usable fetch; ``imputed`` counts the measures
    with no record, which the panel fills with pooled medians.
    """
    t = Tables(spark, data_dir)
    kept = study_observations(latest_observations(spark, data_dir)).where(F.col("value").isNotNull())
    per_key = kept.groupBy("FIPS", "year").agg(
        F.count_distinct("station").alias("stations"),
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("datatype").alias("_measures"))
    grid = reshape.pad_missing_keys(per_key, t.county_geo, "FIPS", "year", STUDY_YEARS)
    return grid.select(
        "FIPS", F.col("year").cast("int").alias("year"),
        F.coalesce("stations", F.lit(0)).cast("long").alias("stations"),
        F.coalesce("records", F.lit(0)).cast("long").alias("records"),
        (F.lit(len(WEATHER_MEASURES)) - F.coalesce("_measures", F.lit(0))).cast("int").alias("imputed"))


def weather_refetch_plan(spark: SparkSession, data_dir: str, limit: int = 1000) -> DataFrame:
    """The requests still to be sent for each county of the geography, as page offsets with a reason."""
    t = Tables(spark, data_dir)
    return ws.refetch_plan(responses(spark, data_dir), t.county_geo, limit=limit)


def station_years(observations: DataFrame) -> DataFrame:
    """One mean value per county, station, study measure and year."""
    return (observations.where(F.col("datatype").isin(*WEATHER_MEASURES) & F.col("year").isNotNull()
                               & F.col("station").isNotNull() & F.col("value").isNotNull())
            .groupBy("FIPS", "station", "datatype", "year").agg(F.avg("value").alias("value")))


def station_breaks(spark: SparkSession, data_dir: str, min_years: int = 5) -> DataFrame:
    """The year in which each station's readings shifted most against the other stations of its county."""
    return series_breaks(station_years(latest_observations(spark, data_dir)), min_years)


def series_breaks(yearly: DataFrame, min_years: int = 5) -> DataFrame:
    """Search each station's series for the split that separates it best, relative to its neighbours.

    ``yearly`` has ``FIPS, station, datatype, year, value``. A station's departures from its own mean are
    compared with the mean departure of the county's other stations in the year, so weather that all
    of them saw cancels out. ``score`` is the normal homogeneity statistic. ``break_year`` is the first year after the
    split and ``shift`` the jump in the measure's unit. Windows hold one station's years.
    """
    station = Window.partitionBy("FIPS", "datatype", "station")
    around = Window.partitionBy("FIPS", "datatype", "year")
    count = F.count(F.lit(1)).over(around)
    off = yearly.withColumn("_off", F.col("value") - F.avg("value").over(station))
    against = (off.withColumn("_n", count).where("_n > 1")
               .withColumn("d", F.col("_off") - (F.sum("_off").over(around) - F.col("_off")) / (F.col("_n") - 1))
               .withColumn("years", F.count(F.lit(1)).over(station)).where(F.col("years") >= min_years)
               .withColumns({"_mean": F.avg("d").over(station), "_spread": F.stddev_samp("d").over(station)}))
    so_far = station.orderBy("year").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    k, n = F.count(F.lit(1)).over(so_far), F.col("years")
    split = against.withColumns({"_k": k, "_sum": F.sum("d").over(so_far), "_all": F.sum("d").over(station),
                                 "_next": F.lead("year").over(station.orderBy("year"))})
    before, after = F.col("_sum") / F.col("_k"), (F.col("_all") - F.col("_sum")) / (n - F.col("_k"))

    def squared(mean: Column) -> Column:
        z = (mean - F.col("_mean")) / F.col("_spread")
        return z * z

    scored = split.withColumn("_t", F.when((F.col("_k") < n) & (F.col("_spread") >= 1e-9),
                                           F.col("_k") * squared(before) + (n - F.col("_k")) * squared(after)))
    scored = scored.withColumn("_top", F.max("_t").over(station))
    best = F.when(F.col("_t") >= F.col("_top") - 1e-9, F.struct(F.col("_next").alias("year"), (after - before).alias("shift")))
    return scored.groupBy("FIPS", "datatype", "station").agg(
        F.max("years").alias("years"), F.max("_top").alias("score"), F.min(best).alias("_best")).select(
        "FIPS", "datatype", "station", "years", F.col("_best.year").cast("int").alias("break_year"), "score",
        F.col("_best.shift").alias("shift"))


def weather_anomalies(spark: SparkSession, data_dir: str, min_years: int = 5) -> DataFrame:
    """How far each county's year departs from the normals of its own stations, and how unusual that is.

    Every station is compared with its own mean, so one that opens or closes does not shift
    the county. Stations with fewer than ``min_years`` years of a measure are left out. The
    observations arrive grouped by county, so none of these steps shuffles them again.
    """
    yearly = station_years(latest_observations(spark, data_dir))
    station = Window.partitionBy("FIPS", "station", "datatype")
    county = Window.partitionBy("FIPS", "datatype")
    departures = (yearly.select("FIPS", "datatype", "year", (F.col("value") - F.avg("value").over(station)).alias("_off"),
                                F.count(F.lit(1)).over(station).alias("_years"))
                  .where(F.col("_years") >= min_years)
                  .groupBy("FIPS", "datatype", "year")
                  .agg(F.count(F.lit(1)).alias("stations"), F.avg("_off").alias("departure")))
    return (departures.withColumn("_spread", F.stddev_samp("departure").over(county))
            .select("FIPS", "datatype", "year", "stations", "departure",
                    F.when(F.col("_spread") >= 1e-9, F.col("departure") / F.col("_spread")).alias("score")))
