"""Census extract to the dollar fact table.

Stages, each a DataFrame step that Catalyst fuses into one plan:

1. ingest: explicit schema, parsed values and descriptors, suppressed cells split off;
2. geography: inner join on state and county name, ignoring case and blanks;
3. indicators: population and unemployment for the same county and year;
4. weather: the imputed weather panel for the same county and year;
5. dollar rows: unit ``$`` only (Catalyst pushes this filter below the joins);
6. de-duplication: one row per year, county and commodity by a fixed order.

The dimension tables (geography, indicators, weather) have one row per county
or county-year; Spark broadcasts them when it measures them small and falls
back to shuffled joins otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.functions.numeric import ratio
from panelkit.functions.text import (digits_to_int, is_suppressed, parse_data_item, parse_number,
                                     recode_units)
from panelkit.operators.clean import drop_total_rows, normalize_names
from panelkit.operators.joins import join_ignore_case
from panelkit.operators.reshape import dedupe_first, unpivot_periods

STUDY_YEARS = (2012, 2017)

# Measures of a dollar fact row that the change analysis compares between years.
FACT_MEASURES = ("Value", "Unemployment_Est", "Pop_Density",
                 "CLDD", "HTDD", "PRCP", "TAVG", "TMAX", "TMIN")

FACT_COLUMNS = ("Year", "FIPS", "State", "County", "Ag_District", "Commodity", "Data_Item1",
                "Latitude", "Longitude") + FACT_MEASURES


def fips_code(state: str, county: str) -> F.Column:
    """Region code state × 1000 + county from two digit texts; null if either is not digits."""
    return (digits_to_int(state).cast("long") * 1000 + digits_to_int(county).cast("long"))


def ingest_census(census: DataFrame, extra: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """(clean, suppressed): parsed census rows and the withheld cells.

    Names are normalised, ``Value`` is parsed to a number, the descriptor is
    split into subject, measure, qualifier and unit, and the unit gets a label.
    ``extra`` lists further raw columns to carry along.
    """
    df = normalize_names(census)
    flag = is_suppressed("Value")
    suppressed = df.where(flag)
    item = parse_data_item("Data_Item")
    clean = df.where(~flag).select(
        "Year", "State", "County",
        fips_code("State_ANSI", "County_ANSI").alias("FIPS"),
        "Commodity", "Data_Item", "Domain", "Domain_Category",
        parse_number("Value").alias("Value"), "CV_pct", *extra,
        *[c.alias(name) for name, c in item.items()])
    clean = clean.withColumn("Unit_Label", recode_units("DataUnit"))
    return clean, suppressed


def county_indicators(population: DataFrame, unemployment: DataFrame,
                      periods: Sequence[int] = STUDY_YEARS) -> DataFrame:
    """One row per county in both files and period: population estimate and unemployment rate.

    State totals (codes divisible by 1000) are dropped from both wide files,
    which are then unpivoted to (FIPS, year) and joined.
    """
    pop = unpivot_periods(
        drop_total_rows(population).select(
            "FIPS", "Area_Name", *[parse_number(f"POP_ESTIMATE_{y}").alias(f"POP_ESTIMATE_{y}") for y in periods]),
        ["FIPS", "Area_Name"], [f"POP_ESTIMATE_{y}" for y in periods], "Population_Est")
    pop = pop.select("FIPS", "year",
                     F.trim(F.regexp_replace("Area_Name", " County$", "")).alias("County"),
                     "Population_Est")
    unemp = unpivot_periods(
        drop_total_rows(unemployment).select(
            "FIPS", *[F.col(f"UNEMPLOYMENT_RATE_{y}").cast("double").alias(f"UNEMPLOYMENT_RATE_{y}")
                      for y in periods]),
        ["FIPS"], [f"UNEMPLOYMENT_RATE_{y}" for y in periods], "Unemployment_Est")
    return (pop.join(unemp, ["FIPS", "year"], "inner")
            .select("FIPS", "year", "County", "Population_Est", "Unemployment_Est"))


def geo_rows(numeric: DataFrame, geo: DataFrame) -> DataFrame:
    """Census rows matched to county geography by state and county name."""
    g = geo.select(F.col("FIPS").alias("_geo_FIPS"), "STATE_NAME", "COUNTY_NAME", "SQMI",
                   "Centroid_X", "Centroid_Y")
    return join_ignore_case(numeric, g, [("State", "STATE_NAME"), ("County", "COUNTY_NAME")])


def indicator_rows(geo_matched: DataFrame, indicators: DataFrame) -> DataFrame:
    """Geography-matched rows joined to the county indicators of the same year."""
    ind = indicators.select(F.col("FIPS").alias("_geo_FIPS"), F.col("year").alias("Year"),
                            "Population_Est", "Unemployment_Est")
    return geo_matched.join(ind, ["_geo_FIPS", "Year"], "inner")


def weather_rows(with_indicators: DataFrame, panel: DataFrame) -> DataFrame:
    """Indicator rows joined to the weather panel of the same county and year."""
    w = panel.withColumnRenamed("FIPS", "_geo_FIPS").withColumnRenamed("year", "Year")
    return with_indicators.join(w, ["_geo_FIPS", "Year"], "inner")


def dollar_candidates(census: DataFrame, geo: DataFrame, indicators: DataFrame,
                      weather_panel: DataFrame) -> DataFrame:
    """All dollar rows before de-duplication, in fact-table shape plus ordering columns."""
    clean, _ = ingest_census(census, extra=["Ag_District"])
    numeric = clean.drop("FIPS")
    rows = weather_rows(indicator_rows(geo_rows(numeric, geo), indicators), weather_panel)
    rows = rows.where(F.col("DataUnit") == "$")
    return rows.select(
        F.col("Year").cast("int").alias("Year"),
        F.col("_geo_FIPS").cast("long").alias("FIPS"),
        F.trim("STATE_NAME").alias("State"),
        F.trim("COUNTY_NAME").alias("County"),
        F.trim("Ag_District").alias("Ag_District"),
        F.trim("Commodity").alias("Commodity"),
        "Data_Item1",
        F.col("Centroid_Y").alias("Latitude"),
        F.col("Centroid_X").alias("Longitude"),
        "Value", "Unemployment_Est",
        ratio(F.col("Population_Est"), F.col("SQMI")).alias("Pop_Density"),
        "CLDD", "HTDD", "PRCP", "TAVG", "TMAX", "TMIN",
        "Data_Item", "Domain")


def fact_order() -> list[F.Column]:
    """Which dollar row of a (year, county, commodity) is kept: the ``TOTAL`` domain first,
    then the smallest trimmed item (byte order), then the largest value, nulls last."""
    return [F.when(F.col("Domain") == "TOTAL", 0).otherwise(1),
            F.trim("Data_Item"),
            F.col("Value").isNull(),
            -F.col("Value")]


def dedupe_dollar_rows(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(facts, removed) from dollar candidates: one row per (Year, FIPS, Commodity)."""
    kept, removed = dedupe_first(rows, ["Year", "FIPS", "Commodity"], fact_order(),
                                 list(FACT_COLUMNS) + ["Data_Item", "Domain"])
    return kept.select(*FACT_COLUMNS), removed


def build_dollar_facts(census: DataFrame, geo: DataFrame, indicators: DataFrame,
                       weather_panel: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(facts, removed): one dollar row per (Year, FIPS, Commodity) and the rows dropped."""
    return dedupe_dollar_rows(dollar_candidates(census, geo, indicators, weather_panel))
