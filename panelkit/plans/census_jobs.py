"""Census jobs: ingest, cleaning steps, indicator tables and the dollar fact table.

Each job takes a session and the folder of input tables and returns a
DataFrame. Jobs that must keep side tables (quarantined cells, removed
duplicates, stored facts) write them below the session's shared work folder.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.functions import numeric, text
from panelkit.operators import clean, joins, reshape
from panelkit.operators.median import fill_with_medians
from panelkit.operators.ordering import row_positions
from panelkit.plans import census
from panelkit.plans.weather_jobs import weather_panel_frame
from panelkit.session import fresh_path, materialize, source_tag
from panelkit.sources import io
from panelkit.sources.schemas import CENSUS_COLUMNS
from panelkit.sources.tables import Tables, table_path

# Census columns the study does not use.
UNUSED_CENSUS_COLUMNS = ("Program", "Period", "Week_Ending", "Geo_Level", "State_ANSI",
                         "Ag_District_Code", "County_ANSI", "Zip_Code", "Region",
                         "watershed_code", "Watershed")


def _store(spark: SparkSession, data_dir: str, *parts: str) -> str:
    return fresh_path(spark, "tables", source_tag(data_dir), *parts)


# Column-level jobs -------------------------------------------------------------

def parse_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Census value text to a number (separators, signs, suppression codes)."""
    return Tables(spark, data_dir).ag_census.select("Value", text.parse_number("Value").alias("amount"))


def compact_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every parsed census value with a compact dollar label."""
    amount = text.parse_number("Value")
    return Tables(spark, data_dir).ag_census.select(
        "Value", amount.alias("amount"), numeric.compact_currency(amount).alias("label"))


def nth_token(spark: SparkSession, data_dir: str) -> DataFrame:
    """First, last and third non-empty '-' token of each data item."""
    return Tables(spark, data_dir).ag_census.select(
        "Data_Item",
        text.nth_token("Data_Item", 1, "-").alias("first"),
        text.nth_token("Data_Item", -1, "-").alias("last"),
        text.nth_token("Data_Item", 3, "-").alias("third"))


def parse_data_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subject, measure, qualifier and unit of each data item."""
    item = text.parse_data_item("Data_Item")
    return Tables(spark, data_dir).ag_census.select(
        "Data_Item", *[c.alias(name) for name, c in item.items()])


def recode_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unit labels: blank is Missing, $ is Dollar, others unchanged."""
    unit = text.parse_data_item("Data_Item")["DataUnit"]
    return Tables(spark, data_dir).ag_census.select(
        "Data_Item", unit.alias("DataUnit"), text.recode_units(unit).alias("Unit_Label"))


def cast_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """State and county codes held as text, read as integers."""
    return Tables(spark, data_dir).ag_census.select(
        "Year", text.digits_to_int("State_ANSI").alias("state_code"),
        text.digits_to_int("County_ANSI").alias("county_code"))


def normalize_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each census column name and its legal-identifier form, by position."""
    census_df = spark.read.parquet(table_path(data_dir, "ag_census"))  # the file's own names, not the library's
    names = spark.createDataFrame(list(enumerate(census_df.columns, start=1)), "position int, name string")
    return names.select("position", "name", text.normalize_name_col("name").alias("normalized"))


# Row-level cleaning jobs -----------------------------------------------------

def filter_equals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Census rows of 2017 cattle (exact text)."""
    rows = clean.filter_equals(Tables(spark, data_dir).ag_census, Year=2017, Commodity="CATTLE")
    return rows.select("Year", "State", "County", "Commodity", "Data_Item", "Value")


def split_suppressed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every census row flagged as withheld or not; both sides are written as tables."""
    rows = Tables(spark, data_dir).ag_census.select("Year", "County", "Commodity", "Data_Item", "Value")
    kept, withheld = clean.split_suppressed(rows, "Value")
    kept_path = _store(spark, data_dir, "census_values")
    withheld_path = _store(spark, data_dir, "census_suppressed")
    kept.write.mode("errorifexists").parquet(kept_path)
    withheld.write.mode("errorifexists").parquet(withheld_path)
    return (spark.read.parquet(kept_path).withColumn("suppressed", F.lit(False))
            .unionByName(spark.read.parquet(withheld_path).withColumn("suppressed", F.lit(True))))


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Census rows without the unused columns (absent ones tolerated), CV_pct renamed CV."""
    return clean.project(Tables(spark, data_dir).ag_census,
                         drop=list(UNUSED_CENSUS_COLUMNS) + ["Not_There"], rename={"CV_pct": "CV"})


def frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-way frequency tables of all census columns."""
    return reshape.frequencies(Tables(spark, data_dir).ag_census, CENSUS_COLUMNS)


def approx_distinct_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct commodities and data items per state and census year."""
    rows = Tables(spark, data_dir).ag_census.withColumn("State", F.trim("State"))
    return reshape.approx_distinct(rows, ["State", "Year"], {
        "commodities": F.trim("Commodity"), "items": F.col("Data_Item")})


def compare_totals(spark: SparkSession, data_dir: str, base: int = 2012, current: int = 2017) -> DataFrame:
    """Raw county-level dollar totals per commodity in two years and the percent change.

    One grouped aggregate with conditional sums: no join and one shuffle.
    """
    rows = Tables(spark, data_dir).ag_census
    unit = text.parse_data_item("Data_Item")["DataUnit"]
    rows = (rows.where((F.col("Geo_Level") == "COUNTY") & F.col("Year").isin(base, current))
            .where(unit == "$")
            .select("Year", F.trim("Commodity").alias("Commodity"), text.parse_number("Value").alias("Value"))
            .where(F.col("Commodity") != ""))
    in_base, in_current = F.col("Year") == base, F.col("Year") == current
    totals = rows.groupBy("Commodity").agg(
        F.count_if(in_base).alias("_nb"), F.count_if(in_current).alias("_nc"),
        numeric.money_sum(F.when(in_base, F.col("Value"))).alias("base_total"),
        numeric.money_sum(F.when(in_current, F.col("Value"))).alias("current_total"))
    return (totals.where((F.col("_nb") > 0) & (F.col("_nc") > 0))
            .select("Commodity", "base_total", "current_total",
                    numeric.pct_change("base_total", "current_total").alias("pct_change")))


# Census ingest -----------------------------------------------------------------

def census_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed census rows; withheld cells go to a quarantine table, the rest is stored."""
    clean_rows, withheld = census.ingest_census(Tables(spark, data_dir).ag_census)
    withheld.write.mode("errorifexists").parquet(_store(spark, data_dir, "census_quarantine"))
    return io.save_table(clean_rows, "census_clean", _store(spark, data_dir, "census_clean"))


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct units, commodities and subjects of the clean census rows."""
    clean_rows, _ = census.ingest_census(Tables(spark, data_dir).ag_census)
    return reshape.distinct_values(clean_rows, {
        "unit": F.col("DataUnit"), "commodity": F.trim("Commodity"), "subject": F.col("Data_Item1")})


def split_by_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean census rows written one folder per unit label; row counts read back.

    The largest unit is also read on its own, which scans its folder only, and must have as many rows.
    """
    clean_rows, _ = census.ingest_census(Tables(spark, data_dir).ag_census)
    path = _store(spark, data_dir, "census_by_unit")
    io.split_by_value(clean_rows, "Unit_Label", path)
    back = io.read_split(spark, path, clean_rows.schema, "Unit_Label")
    counts = materialize(back.groupBy("Unit_Label").agg(F.count(F.lit(1)).alias("rows")))
    largest = counts.orderBy(F.desc("rows"), "Unit_Label").first()
    if largest and io.read_split(spark, path, clean_rows.schema, "Unit_Label", largest.Unit_Label).count() != largest.rows:
        raise RuntimeError(f"the folder of {largest.Unit_Label!r} does not hold its {largest.rows} rows")
    return counts


# Indicators ------------------------------------------------------------------

def drop_total_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """County rows of the population file (state totals removed)."""
    return clean.drop_total_rows(Tables(spark, data_dir).county_population).select(
        "FIPS", "State", "Area_Name")


def unpivot_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population estimates, one row per area and year."""
    pop = Tables(spark, data_dir).county_population
    cols = [c for c in pop.columns if c.startswith("POP_ESTIMATE_")]
    # Text and number of each cell travel together, so numbers are parsed before the reshape.
    cells = [F.struct(F.col(c).alias("estimate"), text.parse_number(c).alias("Population_Est")).alias(c) for c in cols]
    long = reshape.unpivot_periods(pop.select("FIPS", "Area_Name", *cells), ["FIPS", "Area_Name"], cols, "cell")
    return long.select("FIPS", "Area_Name", "year", "cell.estimate", "cell.Population_Est")


def union_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population and unemployment rows stacked by column name."""
    t = Tables(spark, data_dir)
    pop = t.county_population.select("FIPS", "State", "Area_Name", "POP_ESTIMATE_2017") \
        .withColumn("source", F.lit("population"))
    unemp = t.county_unemployment.select("FIPS", "State", "Area_name", "UNEMPLOYMENT_RATE_2017") \
        .withColumn("source", F.lit("unemployment"))
    return reshape.union_by_name([pop, unemp]).select(
        "source", "FIPS", "State", "Area_Name", "POP_ESTIMATE_2017", "UNEMPLOYMENT_RATE_2017")


def pct_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percent change of each area's population estimate, 2012 to 2017."""
    pop = Tables(spark, data_dir).county_population
    old, new = text.parse_number("POP_ESTIMATE_2012"), text.parse_number("POP_ESTIMATE_2017")
    return pop.select("FIPS", old.alias("old"), new.alias("new")).withColumn(
        "pct", numeric.pct_change("old", "new"))


def round_to_multiple(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percent change of each area's unemployment rate, rounded to a multiple of 0.2."""
    u = Tables(spark, data_dir).county_unemployment
    pct = numeric.pct_change("UNEMPLOYMENT_RATE_2012", "UNEMPLOYMENT_RATE_2017")
    return u.select("FIPS", pct.alias("pct")).withColumn("rounded", numeric.round_to_multiple("pct", 0.2))


def county_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long county-by-year population and unemployment table without state totals."""
    t = Tables(spark, data_dir)
    return census.county_indicators(t.county_population, t.county_unemployment)


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """County indicators with nulls filled by each column's exact pooled median."""
    ind = county_indicators(spark, data_dir)
    filled = fill_with_medians(ind, ["Population_Est", "Unemployment_Est"])
    return filled.select("FIPS", "year", "Population_Est", "Unemployment_Est")


def population_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population per square mile per county in the study years."""
    t = Tables(spark, data_dir)
    pop = reshape.unpivot_periods(
        t.county_population.select("FIPS", *[text.parse_number(f"POP_ESTIMATE_{y}").alias(f"POP_ESTIMATE_{y}")
                                             for y in census.STUDY_YEARS]),
        ["FIPS"], [f"POP_ESTIMATE_{y}" for y in census.STUDY_YEARS], "population")
    joined = pop.join(t.county_geo.select("FIPS", "SQMI"), "FIPS", "inner")
    return joined.select("FIPS", "year", "population", "SQMI").withColumn(
        "density", numeric.ratio("population", "SQMI"))


# Joins -------------------------------------------------------------------------

def _geo_matched(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    g = t.county_geo.select("FIPS", "STATE_NAME", "COUNTY_NAME", "SQMI", "Centroid_X", "Centroid_Y")
    return joins.join_ignore_case(t.ag_census, g, [("State", "STATE_NAME"), ("County", "COUNTY_NAME")])


def join_ignore_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Census rows with the geography of the county of the same name (case and blanks ignored)."""
    return _geo_matched(spark, data_dir).select(
        "Year", "State", "County", "Commodity", "Data_Item", "Value", "FIPS", "SQMI",
        "Centroid_X", "Centroid_Y")


def _with_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    ind = county_indicators(spark, data_dir).withColumnRenamed("year", "Year").drop("County")
    return _geo_matched(spark, data_dir).join(ind, ["FIPS", "Year"], "inner")


def join_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geography-matched census rows with the county's population and unemployment."""
    return _with_indicators(spark, data_dir).select(
        "Year", "FIPS", "Commodity", "Data_Item", "Value", "Population_Est", "Unemployment_Est")


def join_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indicator rows with the county's weather of the same year."""
    panel = weather_panel_frame(spark, data_dir).withColumnRenamed("year", "Year")
    return _with_indicators(spark, data_dir).join(panel, ["FIPS", "Year"], "inner").select(
        "Year", "FIPS", "Commodity", "Data_Item", "Value", "CLDD", "HTDD", "PRCP", "TAVG", "TMAX", "TMIN")


# Dollar facts --------------------------------------------------------------------

def dollar_candidate_rows(spark: SparkSession, data_dir: str, periods: Sequence[int] = census.STUDY_YEARS,
                          panel: DataFrame | None = None) -> DataFrame:
    """All dollar rows before de-duplication, as a plan over the raw tables.

    The weather panel's expensive part (parsing every payload) is checkpointed
    inside the panel build, so the joins here never repeat it. A ``panel`` that
    exists already, such as a stored one, is used as it is.
    """
    t = Tables(spark, data_dir)
    indicators = census.county_indicators(t.county_population, t.county_unemployment, periods)
    panel = weather_panel_frame(spark, data_dir, periods=periods) if panel is None else panel
    return census.dollar_candidates(t.ag_census, t.county_geo, indicators, panel)


def dollar_fact_frames(spark: SparkSession, data_dir: str, reuse: bool = False,
                       periods: Sequence[int] = census.STUDY_YEARS, panel: DataFrame | None = None):
    """(facts, removed). With ``reuse`` the candidate rows are checkpointed first, for
    jobs that read both halves (each half would otherwise rescan the census)."""
    rows = dollar_candidate_rows(spark, data_dir, periods, panel)
    if reuse:
        rows = materialize(rows)
    return census.dedupe_dollar_rows(rows)


def dollar_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One dollar row per year, county and commodity, stored as the named table ``dollar_facts``.

    Withheld cells are written to a quarantine table and the rows dropped by
    de-duplication to a side table.
    """
    t = Tables(spark, data_dir)
    _, withheld = census.ingest_census(t.ag_census)
    withheld.write.mode("errorifexists").parquet(_store(spark, data_dir, "census_quarantine"))
    facts, removed = dollar_fact_frames(spark, data_dir, reuse=True)
    removed.write.mode("errorifexists").parquet(_store(spark, data_dir, "dollar_facts_removed"))
    return io.save_table(facts, "dollar_facts", _store(spark, data_dir, "dollar_facts"))


def stored_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dollar facts computed once and checkpointed, for jobs that read them several times."""
    facts, _ = dollar_fact_frames(spark, data_dir)
    return materialize(facts)


def dedupe_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every dollar row before de-duplication, flagged kept or removed; removed rows are stored."""
    rows = materialize(dollar_candidate_rows(spark, data_dir))
    cols = ["Year", "FIPS", "Commodity", "Data_Item", "Domain", "Value"]
    kept_rows, removed = reshape.dedupe_first(rows, ["Year", "FIPS", "Commodity"], census.fact_order(),
                                              list(census.FACT_COLUMNS) + ["Data_Item", "Domain"])
    removed_path = _store(spark, data_dir, "dollar_facts_removed")
    removed.write.mode("errorifexists").parquet(removed_path)
    return (kept_rows.select(*cols).withColumn("kept", F.lit(True))
            .unionByName(spark.read.parquet(removed_path).select(*cols).withColumn("kept", F.lit(False))))


def save_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the dollar facts as a named table, replacing it, and read it back by name."""
    facts, _ = dollar_fact_frames(spark, data_dir)
    stored = io.save_table(facts, "dollar_facts", _store(spark, data_dir, "dollar_facts"))
    return stored.select("Year", "FIPS", "Commodity", "Value")


def create_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """The view ``commodity_2012`` over the 2012 dollar facts."""
    facts, _ = dollar_fact_frames(spark, data_dir)
    return io.create_view(facts.where(F.col("Year") == 2012), "commodity_2012",
                          ["Commodity", "FIPS", "Value"])


def suffix_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2012 dollar facts with the year appended to the nine measure names."""
    facts, _ = dollar_fact_frames(spark, data_dir)
    year = clean.filter_equals(facts, Year=2012).select("FIPS", "Commodity", *census.FACT_MEASURES)
    return clean.suffix_columns(year, census.FACT_MEASURES, "_2012")


def sort_by(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dollar facts by descending year, then county and commodity, with positions."""
    facts, _ = dollar_fact_frames(spark, data_dir)
    keys = facts.select("Year", "FIPS", "Commodity")
    order = [F.col("Year").desc_nulls_last(), F.col("FIPS").asc_nulls_first(),
             F.col("Commodity").asc_nulls_first()]
    numbered = row_positions(keys, order, name="position")
    return numbered.select("position", "Year", "FIPS", "Commodity")


def stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts after each stage of the dollar-fact build; fails if a count law breaks.

    The join stages are counted in one pass over left joins, each stage's rows
    being those whose joins so far all matched.
    """
    t = Tables(spark, data_dir)
    raw = t.ag_census
    first = raw.agg(F.count(F.lit(1)).alias("raw"), F.count_if(text.is_suppressed("Value")).alias("suppressed"),
                    F.count_if(~text.is_suppressed("Value")).alias("numeric")).first()
    numeric_rows, _ = census.ingest_census(raw)
    g = t.county_geo.select(F.col("FIPS").alias("_g"), "STATE_NAME", "COUNTY_NAME")
    matched = joins.join_ignore_case(numeric_rows.drop("FIPS"), g,
                                     [("State", "STATE_NAME"), ("County", "COUNTY_NAME")])
    ind = census.county_indicators(t.county_population, t.county_unemployment).select(
        F.col("FIPS").alias("_g"), F.col("year").alias("Year"), F.lit(True).alias("_ind"))
    weather = materialize(weather_panel_frame(spark, data_dir))
    panel = weather.select(
        F.col("FIPS").alias("_g"), F.col("year").alias("Year"), F.lit(True).alias("_wx"))
    chained = (matched.join(ind, ["_g", "Year"], "left").join(panel, ["_g", "Year"], "left"))
    with_ind = F.col("_ind").isNotNull()
    with_wx = with_ind & F.col("_wx").isNotNull()
    second = chained.agg(
        F.count(F.lit(1)).alias("geography"),
        F.count_if(with_ind).alias("indicators"),
        F.count_if(with_wx).alias("weather"),
        F.count_if(with_wx & (F.col("DataUnit") == "$")).alias("dollar")).first()
    facts, removed = dollar_fact_frames(spark, data_dir, reuse=True, panel=weather)
    deduplicated, n_removed = facts.count(), removed.count()
    counts = [("raw", first["raw"]), ("suppressed", first["suppressed"]),
              ("numeric", first["numeric"]),
              ("geography", second["geography"]), ("indicators", second["indicators"]),
              ("weather", second["weather"]), ("dollar", second["dollar"]),
              ("deduplicated", deduplicated), ("removed", n_removed)]
    if first["raw"] != first["suppressed"] + first["numeric"]:
        raise AssertionError("raw rows != suppressed + numeric rows")
    if second["dollar"] != deduplicated + n_removed:
        raise AssertionError("dollar rows != deduplicated + removed rows")
    return spark.createDataFrame([(i, name, int(n)) for i, (name, n) in enumerate(counts, start=1)],
                                 "stage_no int, stage string, rows bigint")
