"""Explicit schemas of the study's raw inputs.

Reading with a fixed schema keeps text exactly as received (``'01'`` stays
``'01'``, ``'1,234'`` stays text) and avoids an inference pass over the data.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()

# Census export header, blanks replaced by underscores; "CV (%)" arrives as CV_pct.
CENSUS_COLUMNS = [
    "Program", "Year", "Period", "Week_Ending", "Geo_Level", "State", "State_ANSI",
    "Ag_District", "Ag_District_Code", "County", "County_ANSI", "Zip_Code", "Region",
    "watershed_code", "Watershed", "Commodity", "Data_Item", "Domain", "Domain_Category",
    "Value", "CV_pct",
]

AG_CENSUS = T.StructType(
    [T.StructField(name, T.IntegerType() if name == "Year" else _S) for name in CENSUS_COLUMNS]
)

COUNTY_GEO = T.StructType([
    T.StructField("FIPS", T.LongType()),
    T.StructField("COUNTY_NAME", _S),
    T.StructField("STATE_NAME", _S),
    T.StructField("STATE_FIPS", _S),
    T.StructField("CNTY_FIPS", _S),
    T.StructField("SQMI", T.DoubleType()),
    T.StructField("Centroid_X", T.DoubleType()),
    T.StructField("Centroid_Y", T.DoubleType()),
])

INDICATOR_YEARS = list(range(2010, 2020))

COUNTY_POPULATION = T.StructType(
    [T.StructField("FIPS", T.LongType()), T.StructField("State", _S),
     T.StructField("Area_Name", _S), T.StructField("Rural_urban_Continuum_Code_2013", _S),
     T.StructField("CENSUS_2010_POP", _S)]
    + [T.StructField(f"POP_ESTIMATE_{y}", _S) for y in INDICATOR_YEARS]
    + [T.StructField(f"N_POP_CHG_{y}", _S) for y in INDICATOR_YEARS[1:]]
)

COUNTY_UNEMPLOYMENT = T.StructType(
    [T.StructField("FIPS", T.LongType()), T.StructField("State", _S), T.StructField("Area_name", _S)]
    + [field
       for y in INDICATOR_YEARS
       for field in (T.StructField(f"CIVILIAN_LABOR_FORCE_{y}", T.LongType()),
                     T.StructField(f"UNEMPLOYED_{y}", T.LongType()),
                     T.StructField(f"UNEMPLOYMENT_RATE_{y}", T.DoubleType()))]
)

WEATHER_RESPONSES = T.StructType([
    T.StructField("FIPS", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("payload", _S),
])

COUNTY_BOUNDARIES = T.StructType([
    T.StructField("state", T.IntegerType()),
    T.StructField("county", T.IntegerType()),
    T.StructField("segment", T.IntegerType()),
    T.StructField("vertex_seq", T.IntegerType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("lat", T.DoubleType()),
])

# One annual-climate API response. ``value`` is read as text so that a
# non-numeric value nulls only itself, never the whole record.
WEATHER_PAYLOAD = T.StructType([
    T.StructField("metadata", T.StructType([
        T.StructField("resultset", T.StructType([
            T.StructField("offset", T.LongType()),
            T.StructField("count", T.LongType()),
            T.StructField("limit", T.LongType()),
        ])),
    ])),
    T.StructField("results", T.ArrayType(T.StructType([
        T.StructField("date", _S),
        T.StructField("datatype", _S),
        T.StructField("station", _S),
        T.StructField("attributes", _S),
        T.StructField("value", _S),
    ]))),
])

TABLES = {
    "ag_census": AG_CENSUS,
    "county_geo": COUNTY_GEO,
    "county_population": COUNTY_POPULATION,
    "county_unemployment": COUNTY_UNEMPLOYMENT,
    "weather_responses": WEATHER_RESPONSES,
    "county_boundaries": COUNTY_BOUNDARIES,
}
