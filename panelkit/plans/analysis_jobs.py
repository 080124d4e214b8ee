"""Analysis jobs over the dollar facts: totals, county changes, statistics, models, maps.

Every commodity is handled in the same job (grouped by ``Commodity``), so the
work grows with the data, not with a driver-side loop over groups. Jobs that take
``changes`` start from that change table, such as the stored one that
:func:`county_changes` returns, instead of building it from the raw tables.
"""

from __future__ import annotations

import posixpath
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelkit.functions import numeric
from panelkit.functions.bins import PRESETS, label_code
from panelkit.operators import clean, geo, joins, ordering, regression, reshape, stats
from panelkit.plans.census import FACT_MEASURES, build_dollar_facts, county_indicators
from panelkit.plans.census_jobs import dollar_fact_frames
from panelkit.plans.weather_jobs import PANEL_SCHEMA
from panelkit.session import fresh_path, materialize, source_tag
from panelkit.sources import io
from panelkit.sources.schemas import TABLES
from panelkit.sources.tables import Tables

BASE_YEAR, CURRENT_YEAR = 2012, 2017

CHANGE_DESCRIPTORS = ("Ag_District", "County", "Data_Item1", "Latitude", "Longitude")
# Name of each measure's change column; the value change and its eight candidate
# predictors, in table order.
CHANGE_NAMES = {m: f"{m}_Change" for m in FACT_MEASURES} | {"Unemployment_Est": "Unemployment_Change"}
CHANGE_VARIABLES = tuple(CHANGE_NAMES[m] for m in FACT_MEASURES)
TARGET = "Value_Change"
PREDICTORS = CHANGE_VARIABLES[1:]

# Output name of each change variable's range code, in the order they are reported.
RANGE_COLUMNS = {
    "value_rng": "Value_Change", "unemployment_rng": "Unemployment_Change",
    "pop_density_rng": "Pop_Density_Change", "tavg_rng": "TAVG_Change", "tmin_rng": "TMIN_Change",
    "tmax_rng": "TMAX_Change", "prcp_rng": "PRCP_Change", "cldd_rng": "CLDD_Change",
    "htdd_rng": "HTDD_Change",
}


def _facts(spark: SparkSession, data_dir: str) -> DataFrame:
    facts, _ = dollar_fact_frames(spark, data_dir)
    return facts


def _named(facts: DataFrame) -> DataFrame:
    """Fact rows with a non-blank commodity."""
    return facts.where(F.col("Commodity").isNotNull() & (F.trim("Commodity") != ""))


# Totals ------------------------------------------------------------------------

def two_year_totals(facts: DataFrame, by: list[str], base: int, current: int) -> DataFrame:
    """Fact counts and value totals of both years per group, kept when the group has both."""
    in_base, in_current = F.col("Year") == base, F.col("Year") == current
    totals = _named(facts).groupBy(*by).agg(
        F.count_if(in_base).alias("base_count"), F.count_if(in_current).alias("current_count"),
        numeric.money_sum(F.when(in_base, F.col("Value"))).alias("base_total"),
        numeric.money_sum(F.when(in_current, F.col("Value"))).alias("current_total"))
    return (totals.where((F.col("base_count") > 0) & (F.col("current_count") > 0))
            .withColumn("pct_change", numeric.pct_change("base_total", "current_total")))


def commodity_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commodities ranked by current-year dollar total, with both years' totals, labels and change.

    Each year's totals are also registered as a view, and the comparison is written
    as a table. The ranking window runs over one row per commodity.
    """
    facts = _facts(spark, data_dir)
    for year in (BASE_YEAR, CURRENT_YEAR):
        io.create_view(_named(facts).where(F.col("Year") == year).groupBy("Commodity").agg(
            F.count(F.lit(1)).alias("rows"), numeric.money_sum("Value").alias("total")),
            f"commodity_totals_{year}")
    totals = two_year_totals(facts, ["Commodity"], BASE_YEAR, CURRENT_YEAR)
    w = Window.orderBy(F.col("current_total").desc_nulls_last(), F.col("Commodity").asc())
    ranked = totals.select(
        "Commodity", "base_count", "base_total",
        numeric.compact_currency("base_total").alias("base_label"),
        "current_count", "current_total",
        numeric.compact_currency("current_total").alias("current_label"),
        "pct_change", F.row_number().over(w).alias("rank"))
    return io.write_parquet(ranked, fresh_path(spark, "tables", source_tag(data_dir), "commodity_totals"))


def state_commodity_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per state, commodity totals of both years and their change, ranked within the state."""
    totals = two_year_totals(_facts(spark, data_dir), ["State", "Commodity"], BASE_YEAR, CURRENT_YEAR)
    w = Window.partitionBy("State").orderBy(F.col("current_total").desc_nulls_last(), F.col("Commodity").asc())
    return totals.select("State", "Commodity", "base_total", "current_total", "pct_change",
                         F.row_number().over(w).alias("rank"))


def class_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, count, mean and total of dollar value per year and commodity, with yearly totals."""
    return reshape.class_summary(_named(_facts(spark, data_dir)), ["Year"], "Commodity", "Value")


def bar_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year, commodity totals numbered largest first."""
    out = reshape.bar_series(_named(_facts(spark, data_dir)), ["Year"], "Commodity", "Value")
    return out.select("Year", "Commodity", "total", "position")


# County changes -------------------------------------------------------------------

def changes_from_facts(facts: DataFrame, base: int = BASE_YEAR, current: int = CURRENT_YEAR) -> DataFrame:
    """Per county and commodity, rounded percent changes of the nine measures."""
    return joins.period_change(facts, ["FIPS", "Commodity"], "Year", base, current,
                               FACT_MEASURES, CHANGE_DESCRIPTORS, unit=0.2, names=CHANGE_NAMES)


def changes_frame(spark: SparkSession, data_dir: str, changes: DataFrame | None = None) -> DataFrame:
    """``changes`` if given, else the county change table as a plan over the raw tables (nothing written)."""
    return changes_from_facts(_facts(spark, data_dir)) if changes is None else changes


def county_changes(spark: SparkSession, data_dir: str, base: int = BASE_YEAR, current: int = CURRENT_YEAR) -> DataFrame:
    """Percent changes between two years of value and eight indicators per county and commodity.

    The result is stored as the named table ``county_changes``; map and statistics jobs
    take it as ``changes``, so that they need not build it again.
    """
    facts, _ = dollar_fact_frames(spark, data_dir, periods=(base, current))
    return io.save_table(changes_from_facts(facts, base, current), "county_changes",
                         fresh_path(spark, "tables", source_tag(data_dir), "county_changes"))


def select_by_position(spark: SparkSession, data_dir: str, changes: DataFrame | None = None) -> DataFrame:
    """Columns 9 and 10 of the change table (the study's fixed predictor choice)."""
    return clean.select_by_position(changes_frame(spark, data_dir, changes), 9, 10)


def fill_numeric(spark: SparkSession, data_dir: str, changes: DataFrame | None = None) -> DataFrame:
    """The change table with every missing change replaced by 0.1."""
    changes = changes_frame(spark, data_dir, changes).select("FIPS", "Commodity", *CHANGE_VARIABLES)
    return clean.fill_numeric(changes, 0.1, CHANGE_VARIABLES)


def sequence_key(spark: SparkSession, data_dir: str, changes: DataFrame | None = None) -> DataFrame:
    """Each commodity's change rows numbered 1, 3, 5, ... in county order."""
    changes = changes_frame(spark, data_dir, changes).select("Commodity", "FIPS")
    return ordering.sequence_key(changes, ["Commodity"], ["FIPS"], start=1, step=2, name="seq") \
        .select("Commodity", "FIPS", F.col("seq").cast("long"))


# Statistics -----------------------------------------------------------------------

def statistics_of(changes: DataFrame) -> DataFrame:
    return stats.simple_statistics(changes, ["Commodity"], CHANGE_VARIABLES)


def correlations_of(changes: DataFrame) -> DataFrame:
    return stats.corr_matrix(changes, ["Commodity"], CHANGE_VARIABLES)


def moments_of(changes: DataFrame, corr: DataFrame | None = None, predictors: Sequence[str] | None = None) -> DataFrame:
    """Regression moments per commodity for two ``predictors``, by default its most correlated ones."""
    if predictors is None:
        corr = correlations_of(changes) if corr is None else corr
        chosen = stats.select_predictors(corr, ["Commodity"], TARGET, PREDICTORS, k=2)
    else:
        first, second = predictors
        pair = F.array(*[F.struct(F.lit(i).alias("position"), F.lit(name).alias("predictor"))
                         for i, name in enumerate((first, second), start=1)])
        chosen = changes.select("Commodity").distinct().select("Commodity", F.inline(pair))
    rows = stats.model_rows(changes, chosen, ["Commodity"], TARGET, PREDICTORS)
    return stats.fit_moments(rows, ["Commodity"])


def commodity_statistics(spark: SparkSession, data_dir: str, changes: DataFrame | None = None) -> DataFrame:
    """N, mean, standard deviation, sum, min and max of the nine changes per commodity."""
    return statistics_of(changes_frame(spark, data_dir, changes))


def scatter_pairs(spark: SparkSession, data_dir: str, changes: DataFrame | None = None) -> DataFrame:
    """Complete (predictor, x, y) points of value change against each predictor."""
    return stats.scatter_pairs(changes_frame(spark, data_dir, changes), ["Commodity"], ["FIPS"], TARGET, PREDICTORS)


def commodity_correlations(spark: SparkSession, data_dir: str, changes: DataFrame | None = None) -> DataFrame:
    """The 9 × 9 Pearson matrix with pairwise N and p per commodity."""
    return correlations_of(changes_frame(spark, data_dir, changes))


def top_correlations(spark: SparkSession, data_dir: str, changes: DataFrame | None = None) -> DataFrame:
    """The three strongest correlations of each variable per commodity."""
    return stats.top_correlations(commodity_correlations(spark, data_dir, changes), ["Commodity"], k=3)


def select_predictors(spark: SparkSession, data_dir: str, changes: DataFrame | None = None) -> DataFrame:
    """The two predictors most correlated with value change per commodity."""
    return stats.select_predictors(commodity_correlations(spark, data_dir, changes), ["Commodity"], TARGET,
                                   PREDICTORS, k=2)


def _moments(spark: SparkSession, data_dir: str, changes: DataFrame | None,
             predictors: Sequence[str] | None) -> DataFrame:
    changes = materialize(changes_frame(spark, data_dir)) if changes is None else changes
    return moments_of(changes, predictors=predictors)


def ols_coefficients(spark: SparkSession, data_dir: str, changes: DataFrame | None = None,
                     predictors: Sequence[str] | None = None) -> DataFrame:
    """Least-squares estimates with standard errors, t and p, per commodity."""
    out = stats.ols_coefficients(_moments(spark, data_dir, changes, predictors), ["Commodity"])
    return out.select("Commodity", "term", "n", "estimate", "std_error", "t_value", "p_value")


def ols_anova(spark: SparkSession, data_dir: str, changes: DataFrame | None = None,
              predictors: Sequence[str] | None = None) -> DataFrame:
    """Analysis of variance of each commodity's model."""
    return stats.ols_anova(_moments(spark, data_dir, changes, predictors), ["Commodity"])


def ols_effects(spark: SparkSession, data_dir: str, changes: DataFrame | None = None,
                predictors: Sequence[str] | None = None) -> DataFrame:
    """Type I and Type III sums of squares of both predictors per commodity."""
    return stats.ols_effects(_moments(spark, data_dir, changes, predictors), ["Commodity"])


def prediction_grid(spark: SparkSession, data_dir: str, changes: DataFrame | None = None,
                    predictors: Sequence[str] | None = None) -> DataFrame:
    """Fitted value change on an 11 × 11 grid over both predictors' ranges."""
    return stats.prediction_grid(_moments(spark, data_dir, changes, predictors), ["Commodity"], steps=11)


def model_residuals(spark: SparkSession, data_dir: str, changes: DataFrame | None = None,
                    predictors: Sequence[str] = ("Unemployment_Change", "Pop_Density_Change")) -> DataFrame:
    """How far each county departs from its commodity's model of value change, and how much it shapes that model."""
    changes = materialize(changes_frame(spark, data_dir)) if changes is None else changes
    return stats.model_residuals(changes, ["Commodity"], ["FIPS"], TARGET, predictors)


def best_predictor_sets(spark: SparkSession, data_dir: str, changes: DataFrame | None = None) -> DataFrame:
    """For each commodity and number of predictors, the set that explains value change best, with its model."""
    return regression.best_subsets(changes_frame(spark, data_dir, changes), ["Commodity"], TARGET, PREDICTORS)


def pooled_effects(spark: SparkSession, data_dir: str, changes: DataFrame | None = None) -> DataFrame:
    """Which indicators go along with value changes over all commodities, counties counting once as evidence."""
    changes = materialize(changes_frame(spark, data_dir)) if changes is None else changes
    return regression.pooled_effects(changes, "Commodity", "FIPS", TARGET, PREDICTORS).withColumnRenamed("clusters", "counties")


def save_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every commodity's coefficients saved as the model table ``value_change_model``.

    Each run writes a new version and re-points the table name at it, so a
    second run gives the same table, not a doubled one.
    """
    coefficients = ols_coefficients(spark, data_dir).select("Commodity", "term", "n", "estimate")
    return io.save_table(coefficients, "value_change_model",
                         fresh_path(spark, "models", source_tag(data_dir), "value_change"))


# Bins and maps -----------------------------------------------------------------------

def bins_of(changes: DataFrame) -> DataFrame:
    coded = geo.bin_columns(changes, {name: (var, PRESETS[var]) for name, var in RANGE_COLUMNS.items()})
    return coded.select("FIPS", "Commodity", *RANGE_COLUMNS)


def bin_values(spark: SparkSession, data_dir: str, changes: DataFrame | None = None) -> DataFrame:
    """Range codes 1 to 6 of all nine changes per county and commodity."""
    return bins_of(changes_frame(spark, data_dir, changes))


def label_codes(spark: SparkSession, data_dir: str, changes: DataFrame | None = None) -> DataFrame:
    """Display labels of the value and unemployment range codes."""
    coded = bin_values(spark, data_dir, changes)
    return coded.select(
        "FIPS", "Commodity", "value_rng",
        label_code("value_rng", PRESETS["Value_Change"].labels).alias("value_label"),
        "unemployment_rng",
        label_code("unemployment_rng", PRESETS["Unemployment_Change"].labels).alias("unemployment_label"))


def choropleth_table(spark: SparkSession, data_dir: str, changes: DataFrame | None = None) -> DataFrame:
    """Value-change bins, labels and colours for every county on every commodity's map."""
    t = Tables(spark, data_dir)
    return geo.choropleth_table(changes_frame(spark, data_dir, changes), t.county_boundaries)


def change_maps(spark: SparkSession, data_dir: str, changes: DataFrame | None = None) -> DataFrame:
    """Codes and colours of all nine changes, every commodity, one long table."""
    t = Tables(spark, data_dir)
    return geo.change_maps(changes_frame(spark, data_dir, changes), t.county_boundaries, CHANGE_VARIABLES)


def project_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boundary vertices projected per state with the spherical Albers equal-area projection."""
    out = geo.project_vertices(Tables(spark, data_dir).county_boundaries)
    return out.select("state", "county", "segment", "vertex_seq", "x", "y")


def label_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """One label anchor per county at the centroid of its largest ring."""
    return geo.label_points(Tables(spark, data_dir).county_boundaries)


def match_merge(spark: SparkSession, data_dir: str, changes: DataFrame | None = None, commodity: str = "CATTLE") -> DataFrame:
    """Cattle value changes attached to every boundary vertex (full outer on the county code)."""
    t = Tables(spark, data_dir)
    vertices = t.county_boundaries.withColumn("FIPS", geo.region_code())
    changes = changes_frame(spark, data_dir, changes).where(F.col("Commodity") == commodity).select(
        "FIPS", "Value_Change")
    merged = joins.match_merge(vertices, changes, "FIPS")
    return merged.select("FIPS", "state", "county", "segment", "vertex_seq", "lon", "lat", "Value_Change")


# The full report ------------------------------------------------------------------------

def commodity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changes, maps, statistics, correlations and a model for every commodity in one run.

    The change table is checkpointed once and shared by every output; each
    output is written below the report folder. Returns one summary row per
    commodity: counties with changes, fitted rows, chosen predictors and R².
    """
    t = Tables(spark, data_dir)
    root = fresh_path(spark, "report", source_tag(data_dir), "run")
    changes = materialize(changes_frame(spark, data_dir))
    corr = materialize(correlations_of(changes))
    moments = materialize(moments_of(changes, corr))
    outputs = {
        "county_changes": changes,
        "change_maps": geo.change_maps(changes, t.county_boundaries, CHANGE_VARIABLES),
        "statistics": statistics_of(changes),
        "correlations": corr,
        "top_correlations": stats.top_correlations(corr, ["Commodity"], k=3),
        "coefficients": stats.ols_coefficients(moments, ["Commodity"]),
        "anova": stats.ols_anova(moments, ["Commodity"]),
        "effects": stats.ols_effects(moments, ["Commodity"]),
        "prediction_grid": stats.prediction_grid(moments, ["Commodity"], steps=11),
    }
    # Each output is small work for a cluster, so several are written at a time.
    with ThreadPoolExecutor(4) as pool:
        list(pool.map(lambda item: item[1].write.mode("errorifexists").parquet(f"{root}/{item[0]}"), outputs.items()))
    counties = changes.groupBy("Commodity").agg(F.count(F.lit(1)).alias("counties"))
    anova = spark.read.parquet(f"{root}/anova").select("Commodity", "n", "r_square")
    chosen = moments.select("Commodity", "predictor1", "predictor2")
    return (counties.join(chosen, "Commodity", "left").join(anova, "Commodity", "left")
            .select("Commodity", "counties", F.col("n").alias("model_rows"), "predictor1", "predictor2",
                    "r_square"))


def county_change_summary(spark: SparkSession, data_dir: str, changes: DataFrame | None = None) -> DataFrame:
    """Per commodity and value-change range: counties in the range and their share.

    ``share`` is the range's fraction of the commodity's counties with a change
    row (a null change has no range and is counted under a null code).
    """
    coded = bins_of(changes_frame(spark, data_dir, changes)).select("Commodity", "value_rng")
    counts = coded.groupBy("Commodity", "value_rng").agg(F.count(F.lit(1)).alias("counties"))
    totals = coded.groupBy("Commodity").agg(F.count(F.lit(1)).alias("_all"))
    out = counts.join(totals, "Commodity")
    return out.select("Commodity", F.col("value_rng").alias("code"),
                      label_code("value_rng", PRESETS["Value_Change"].labels).alias("label"),
                      "counties", (F.col("counties") / F.col("_all")).alias("share"))


# The whole study from exported files -------------------------------------------------

def study_from_exports(spark: SparkSession, exports: str, boundaries: DataFrame, base: int = BASE_YEAR,
                       current: int = CURRENT_YEAR, states: Sequence[str] | None = None,
                       commodities: Sequence[str] | None = None, map_fill: float = 0.1) -> DataFrame:
    """The value map of the study, from headered CSV exports and a stored weather panel.

    ``exports`` is a folder with ``ag_census``, ``county_geo``, ``county_population``,
    ``county_unemployment`` and ``weather_panel``, each a CSV file or folder; the panel must
    cover both years. ``states`` and ``commodities`` narrow the study, by census spelling.
    Facts and changes are saved as the tables ``study_facts`` and ``study_changes``.
    """
    def export(name: str, schema: T.StructType | None = None) -> DataFrame:
        return io.read_export(spark, posixpath.join(exports, name), schema)

    # CSV has no empty text: a blank commodity is one all the same.
    census = export("ag_census").withColumnRenamed("CV____", "CV_pct").withColumns(
        {"Year": F.col("Year").try_cast("int"), "Commodity": F.coalesce("Commodity", F.lit(""))})
    census = census.where(F.col("Year").isin(base, current))
    if states is not None:
        census = census.where(F.upper(F.trim("State")).isin([s.strip().upper() for s in states]))
    if commodities is not None:
        census = census.where(F.trim("Commodity").isin([c.strip() for c in commodities]))
    indicators = county_indicators(export("county_population", TABLES["county_population"]),
                                   export("county_unemployment", TABLES["county_unemployment"]), (base, current))
    facts, _ = build_dollar_facts(census, export("county_geo", TABLES["county_geo"]), indicators,
                                  export("weather_panel", PANEL_SCHEMA))
    tag = source_tag(exports)
    facts = io.save_table(facts, "study_facts", fresh_path(spark, "tables", tag, "study_facts"))
    changes = io.save_table(changes_from_facts(facts, base, current), "study_changes",
                            fresh_path(spark, "tables", tag, "study_changes"))
    return geo.choropleth_table(changes, boundaries, fill=map_fill).drop("has_polygon")
