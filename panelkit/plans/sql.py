"""Reference SQL (DuckDB dialect) stating what the jobs return, for testing them.

Each entry is a query over the raw tables registered as views under their own
names (``ag_census``, ``county_geo``, ``county_population``,
``county_unemployment``, ``weather_responses``, ``county_boundaries``). The
tests run it in DuckDB and compare the rows with the Spark job's result.
Repeated expressions are written once below and substituted into the queries.
"""

from __future__ import annotations

# The six weather measures and two study years used throughout.
_MEASURES = ("CLDD", "HTDD", "PRCP", "TAVG", "TMAX", "TMIN")
_YEARS = (2012, 2017)
_NUMBER = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)"


def _parse_number(c: str) -> str:
    stripped = f"regexp_replace(trim({c}, ' '), '[,$% ]', '', 'g')"
    return (f"(CASE WHEN regexp_full_match({stripped}, '{_NUMBER}') THEN TRY_CAST({stripped} AS DOUBLE) "
            f"WHEN regexp_full_match({stripped}, '\\({_NUMBER}\\)') "
            f"THEN -abs(TRY_CAST(regexp_replace({stripped}, '[()]', '', 'g') AS DOUBLE)) END)")


def _digits(c: str, t: str = "BIGINT") -> str:
    return f"(CASE WHEN regexp_full_match(trim({c}, ' '), '[0-9]+') THEN TRY_CAST(trim({c}, ' ') AS {t}) END)"


def _tokens(c: str, pattern: str) -> str:
    return f"list_filter(string_split_regex({c}, '{pattern}'), lambda t: length(t) > 0)"


def _pct(old: str, new: str) -> str:
    return f"(CASE WHEN {old} <> 0 THEN ({new} - {old}) / {old} * 100 END)"


def _round02(x: str) -> str:
    return f"(CAST(round(CAST({x} AS DECIMAL(30,10)) / 0.2, 0) * 0.2 AS DOUBLE) + 0.0)"


def _suppressed(c: str) -> str:
    return f"coalesce(trim({c}, ' ') IN ('(D)', '(Z)'), false)"


# Census rows with the descriptor split into subject, measure, qualifier and unit.
_ITEMS = f"""
census_parts AS (
  SELECT *, trim({_tokens('Data_Item', '-')}[1], ' ') AS Data_Item1,
            trim({_tokens('Data_Item', '-')}[-1], ' ') AS Data_Item2
  FROM ag_census),
census_q AS (
  SELECT *, trim({_tokens('Data_Item2', ',')}[-1], ' ') AS Data_Item3 FROM census_parts),
census_items AS (
  SELECT *, CASE WHEN contains(Data_Item3, 'MEASURED IN') THEN coalesce(
              CASE WHEN {_tokens('Data_Item3', '[ !$%&()*+,\\-./;<^|]')}[-1] = 'IN' THEN '$'
                   ELSE {_tokens('Data_Item3', '[ !$%&()*+,\\-./;<^|]')}[-1] END, '')
            ELSE '' END AS DataUnit
  FROM census_q)"""

_CLEAN = f"""{_ITEMS},
census_clean AS (
  SELECT Year, State, County,
         {_digits('State_ANSI')} * 1000 + {_digits('County_ANSI')} AS FIPS,
         Commodity, Data_Item, Domain, Domain_Category, {_parse_number('Value')} AS Value, CV_pct,
         Data_Item1, Data_Item2, Data_Item3, DataUnit,
         CASE WHEN DataUnit IS NULL OR DataUnit = '' THEN 'Missing' WHEN DataUnit = '$' THEN 'Dollar'
              ELSE DataUnit END AS Unit_Label,
         Ag_District
  FROM census_items WHERE NOT {_suppressed('Value')})"""

_INDICATORS = """
pop_long AS (
  SELECT FIPS, 2012 AS year, Area_Name, POP_ESTIMATE_2012 AS estimate FROM county_population
  UNION ALL
  SELECT FIPS, 2017 AS year, Area_Name, POP_ESTIMATE_2017 AS estimate FROM county_population),
unemp_long AS (
  SELECT FIPS, 2012 AS year, CAST(UNEMPLOYMENT_RATE_2012 AS DOUBLE) AS rate FROM county_unemployment
  UNION ALL
  SELECT FIPS, 2017 AS year, CAST(UNEMPLOYMENT_RATE_2017 AS DOUBLE) AS rate FROM county_unemployment),
indicators AS (
  SELECT p.FIPS, p.year, trim(regexp_replace(p.Area_Name, ' County$', ''), ' ') AS County,
         """ + _parse_number("p.estimate") + """ AS Population_Est, u.rate AS Unemployment_Est
  FROM pop_long p JOIN unemp_long u ON p.FIPS = u.FIPS AND p.year = u.year
  WHERE p.FIPS % 1000 <> 0 AND u.FIPS % 1000 <> 0)"""

_RECORD_TYPE = '[{"date":"VARCHAR","datatype":"VARCHAR","station":"VARCHAR","value":"VARCHAR"}]'

_FETCHES = f"""
fetches AS (
  SELECT FIPS, requested_at, fetched_at, http_status, payload,
         CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT'
              THEN json_extract(payload, '$.results') END AS res
  FROM weather_responses),
usable_fetches AS (
  SELECT * FROM fetches
  WHERE coalesce(json_type(res) = 'ARRAY' AND json_array_length(res) > 0, false)),
all_records AS (
  SELECT FIPS, requested_at, fetched_at, unnest(from_json(res, '{_RECORD_TYPE}')) AS r FROM usable_fetches),
records AS (
  SELECT FIPS, requested_at, fetched_at, r.date AS date,
         CASE WHEN regexp_full_match(split_part(r.date, '-', 1), '[0-9]+')
              THEN TRY_CAST(split_part(r.date, '-', 1) AS INTEGER) END AS year,
         r.datatype AS datatype, r.station AS station,
         CASE WHEN regexp_full_match(trim(r.value, ' '), '{_NUMBER}([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(trim(r.value, ' ') AS DOUBLE) END AS value
  FROM all_records),
latest_at AS (SELECT FIPS, max(requested_at) AS requested_at FROM usable_fetches GROUP BY FIPS),
latest AS (
  SELECT r.* FROM records r JOIN latest_at l ON r.FIPS = l.FIPS AND r.requested_at = l.requested_at)"""

_MEAN_COLS = ", ".join(
    f"avg(CAST(value AS DECIMAL(38,12))) FILTER (WHERE datatype = '{m}') AS {m}" for m in _MEASURES)


def _median(x: str) -> str:
    """Exact median: the middle value, or the mean of the middle two."""
    ordered = f"list_sort(list({x}) FILTER (WHERE {x} IS NOT NULL))"
    return f"(({ordered}[(count({x}) + 1) // 2] + {ordered}[count({x}) // 2 + 1]) / 2)"

_PANEL = f"""{_FETCHES},
study AS (
  SELECT * FROM latest WHERE year IN {_YEARS} AND datatype IN {_MEASURES} AND value IS NOT NULL),
means AS (SELECT FIPS, year, {_MEAN_COLS} FROM study GROUP BY FIPS, year),
grid AS (
  SELECT g.FIPS, y.year FROM (SELECT DISTINCT FIPS FROM county_geo) g
  CROSS JOIN (VALUES (2012), (2017)) y(year)),
padded AS (
  SELECT grid.FIPS, grid.year, {", ".join(f"means.{m}" for m in _MEASURES)}
  FROM grid LEFT JOIN means ON grid.FIPS = means.FIPS AND grid.year = means.year),
medians AS (SELECT {", ".join(f"{_median(m)} AS m_{m}" for m in _MEASURES)} FROM padded),
panel AS (
  SELECT FIPS, CAST(year AS INTEGER) AS year,
         {", ".join(f"round_even(coalesce({m}, m_{m}) * 100, 0) / 100 AS {m}" for m in _MEASURES)}
  FROM padded CROSS JOIN medians)"""

# Columns of a dollar row in the order that breaks remaining ties.
_DOLLAR_COLUMNS = ("Year", "FIPS", "State", "County", "Ag_District", "Commodity", "Data_Item1", "Latitude",
                   "Longitude", "Value", "Unemployment_Est", "Pop_Density") + _MEASURES + ("Data_Item", "Domain")

_DOLLAR = f"""{_CLEAN},{_INDICATORS},{_PANEL},
geo_rows AS (
  SELECT c.*, g.FIPS AS geo_fips, g.STATE_NAME, g.COUNTY_NAME, g.SQMI, g.Centroid_X, g.Centroid_Y
  FROM census_clean c JOIN county_geo g
    ON lower(trim(c.State, ' ')) = lower(trim(g.STATE_NAME, ' '))
   AND lower(trim(c.County, ' ')) = lower(trim(g.COUNTY_NAME, ' '))),
dollar_rows AS (
  SELECT CAST(r.Year AS INTEGER) AS Year, r.geo_fips AS FIPS, trim(r.STATE_NAME, ' ') AS State,
         trim(r.COUNTY_NAME, ' ') AS County, trim(r.Ag_District, ' ') AS Ag_District,
         trim(r.Commodity, ' ') AS Commodity, r.Data_Item1, r.Centroid_Y AS Latitude,
         r.Centroid_X AS Longitude, r.Value, i.Unemployment_Est,
         CASE WHEN r.SQMI <> 0 THEN i.Population_Est / r.SQMI END AS Pop_Density,
         {", ".join(f"p.{m}" for m in _MEASURES)}, r.Data_Item, r.Domain
  FROM geo_rows r
  JOIN indicators i ON r.geo_fips = i.FIPS AND r.Year = i.year
  JOIN panel p ON r.geo_fips = p.FIPS AND r.Year = p.year
  WHERE r.DataUnit = '$'),
ranked_rows AS (
  SELECT *, row_number() OVER (
    PARTITION BY Year, FIPS, Commodity
    ORDER BY CASE WHEN Domain = 'TOTAL' THEN 0 ELSE 1 END, trim(Data_Item, ' '), Value DESC NULLS LAST,
             {", ".join(f"{c} NULLS LAST" for c in _DOLLAR_COLUMNS)}) AS rn
  FROM dollar_rows),
facts AS (
  SELECT Year, FIPS, State, County, Ag_District, Commodity, Data_Item1, Latitude, Longitude, Value,
         Unemployment_Est, Pop_Density, {", ".join(_MEASURES)}
  FROM ranked_rows WHERE rn = 1)"""

_FACT_MEASURES = ("Value", "Unemployment_Est", "Pop_Density") + _MEASURES
_CHANGE_NAMES = {m: f"{m}_Change" for m in _FACT_MEASURES} | {"Unemployment_Est": "Unemployment_Change"}

_CHANGES = f"""{_DOLLAR},
changes AS (
  SELECT b.FIPS, b.Commodity, b.Ag_District, b.County, b.Data_Item1, b.Latitude, b.Longitude,
         {", ".join(f"{_round02(_pct(f'b.{m}', f'c.{m}'))} AS {_CHANGE_NAMES[m]}" for m in _FACT_MEASURES)}
  FROM facts b JOIN facts c ON b.FIPS = c.FIPS AND b.Commodity = c.Commodity
  WHERE b.Year = 2012 AND c.Year = 2017)"""


def _bin(x: str, edges, reverse: bool = False, null_below=None) -> str:
    codes = [6, 5, 4, 3, 2, 1] if reverse else [1, 2, 3, 4, 5, 6]
    parts = " ".join(f"WHEN {x} <= {e} THEN {c}" for e, c in zip(edges, codes))
    expr = f"(CASE {parts} WHEN {x} > {edges[-1]} THEN {codes[-1]} END)"
    if null_below is not None:
        expr = f"(CASE WHEN {x} >= {null_below} THEN {expr} END)"
    return expr


# Range edges of the nine change variables.
_BINS = {
    "Value_Change": ((-50, 0, 50, 300, 3000), False, -100),
    "Unemployment_Change": ((-60, -50, -45, -40, -35), True, None),
    "Pop_Density_Change": ((-5, 0, 5, 10, 15), False, -10),
    "TAVG_Change": ((-4, 0, 4, 8, 12), False, None),
    "TMIN_Change": ((-8, 0, 8, 16, 24), False, None),
    "TMAX_Change": ((-4, 0, 3, 6, 9), False, None),
    "PRCP_Change": ((-15, 0, 10, 20, 30), False, None),
    "CLDD_Change": ((-15, 0, 15, 30, 60), False, None),
    "HTDD_Change": ((-15, 0, 15, 30, 45), False, None),
}

_COLOUR = ("CASE {c} WHEN 1 THEN 'red' WHEN 2 THEN 'darkorange' WHEN 3 THEN 'yellow' "
           "WHEN 4 THEN 'palegreen' WHEN 5 THEN 'mediumgreen' WHEN 6 THEN 'darkgreen' END")

_VALUE_LABEL = ("CASE {c} WHEN 1 THEN '50 to 100% Decrease' WHEN 2 THEN '0 to 50% Decrease' "
                "WHEN 3 THEN '0 to 50% Increase' WHEN 4 THEN '50 to 300% Increase' "
                "WHEN 5 THEN '300 to 3000% Increase' WHEN 6 THEN '> 3000% Increase' END")

_UNEMPLOYMENT_LABEL = ("CASE {c} WHEN 1 THEN '< 35% Decrease' WHEN 2 THEN '35 to 40% Decrease' "
                       "WHEN 3 THEN '40 to 45% Decrease' WHEN 4 THEN '45 to 50% Decrease' "
                       "WHEN 5 THEN '50 to 59% Decrease' WHEN 6 THEN '> 60% Decrease' END")

_MAP_REGIONS = """
polygons AS (SELECT DISTINCT CAST(state AS BIGINT) * 1000 + county AS FIPS FROM county_boundaries),
map_regions AS (
  SELECT coalesce(a.Commodity, b.Commodity) AS Commodity, coalesce(a.FIPS, b.FIPS) AS FIPS,
         a.FIPS IS NOT NULL AS has_polygon
  FROM (SELECT c.Commodity, p.FIPS FROM (SELECT DISTINCT Commodity FROM changes) c CROSS JOIN polygons p) a
  FULL OUTER JOIN (SELECT DISTINCT Commodity, FIPS FROM changes) b
    ON a.Commodity = b.Commodity AND a.FIPS = b.FIPS)"""

_CENSUS_COLUMNS = ("Program", "Year", "Period", "Week_Ending", "Geo_Level", "State", "State_ANSI",
                   "Ag_District", "Ag_District_Code", "County", "County_ANSI", "Zip_Code", "Region",
                   "watershed_code", "Watershed", "Commodity", "Data_Item", "Domain", "Domain_Category",
                   "Value", "CV_pct")

_FREQ_UNION = "\n  UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST({c} AS VARCHAR) AS value FROM ag_census" for c in _CENSUS_COLUMNS)

_POP_YEARS = range(2010, 2020)


def _compact(x: str) -> str:
    """Compact dollar label; the range is chosen before rounding, halves away from zero."""
    def scaled(factor: str, suffix: str) -> str:
        return f"'$' || printf('%.1f', CAST(round(CAST({x} AS DECIMAL(38,6)) * {factor}, 1) AS DOUBLE)) || '{suffix}'"
    whole = f"'$' || printf('%.0f', CAST(round(CAST({x} AS DECIMAL(38,6)), 0) AS DOUBLE) + 0.0)"
    return (f"(CASE WHEN {x} IS NULL THEN NULL WHEN {x} >= 0 AND {x} < 1e3 THEN {whole} "
            f"WHEN {x} >= 1e3 AND {x} < 1e6 THEN {scaled('0.001', 'K')} "
            f"WHEN {x} >= 1e6 AND {x} < 1e9 THEN {scaled('0.000001', 'M')} "
            f"WHEN {x} >= 1e9 AND {x} < 1e12 THEN {scaled('0.000000001', 'B')} "
            f"ELSE {whole} END)")


_CORR = f"""
long_pairs AS (
  {" UNION ALL ".join(f"SELECT Commodity, '{a}' AS var_a, '{b}' AS var_b, {a} AS xa, {b} AS xb FROM changes"
                      for a in _CHANGE_NAMES.values() for b in _CHANGE_NAMES.values())}),
corr AS (
  SELECT Commodity, var_a, var_b, regr_count(xb, xa) AS n,
         CASE WHEN regr_count(xb, xa) >= 2 AND regr_sxx(xb, xa) > 0 AND regr_syy(xb, xa) > 0
              THEN greatest(-1.0, least(1.0, regr_sxy(xb, xa) / sqrt(regr_sxx(xb, xa) * regr_syy(xb, xa)))) END AS r
  FROM long_pairs GROUP BY Commodity, var_a, var_b)"""

_COUNTY_NUMBERS = f"""
county_numbers AS (
  SELECT * FROM (
    SELECT Year, {_digits('State_ANSI')} * 1000 + {_digits('County_ANSI')} AS FIPS, trim(Data_Item, ' ') AS Data_Item,
           Domain, Domain_Category, {_parse_number('Value')} AS value
    FROM ag_census WHERE Geo_Level = 'COUNTY')
  WHERE FIPS IS NOT NULL AND value IS NOT NULL)"""

REFERENCE_SQL: dict[str, str] = {
    "model_residuals": f"""WITH {_CHANGES},
model AS (
  SELECT Commodity, FIPS, Value_Change AS y, Unemployment_Change AS x1, Pop_Density_Change AS x2 FROM changes
  WHERE Value_Change IS NOT NULL AND Unemployment_Change IS NOT NULL AND Pop_Density_Change IS NOT NULL),
centred AS (
  SELECT Commodity, FIPS, y, avg(y) OVER w AS my, y - avg(y) OVER w AS dy, x1 - avg(x1) OVER w AS d1,
         x2 - avg(x2) OVER w AS d2, count(*) OVER w AS n
  FROM model WINDOW w AS (PARTITION BY Commodity)),
moments AS (
  SELECT *, sum(d1 * d1) OVER w AS s11, sum(d2 * d2) OVER w AS s22, sum(d1 * d2) OVER w AS s12,
         sum(d1 * dy) OVER w AS s1y, sum(d2 * dy) OVER w AS s2y, sum(dy * dy) OVER w AS syy
  FROM centred WINDOW w AS (PARTITION BY Commodity)),
fits AS (
  SELECT *, my + (d1 * (s22 * s1y - s12 * s2y) + d2 * (s11 * s2y - s12 * s1y)) / (s11 * s22 - s12 * s12) AS fitted,
         1 / n + (d1 * d1 * s22 - 2 * d1 * d2 * s12 + d2 * d2 * s11) / (s11 * s22 - s12 * s12) AS leverage
  FROM moments WHERE n > 3 AND s11 * s22 - s12 * s12 > 1e-12 * s11 * s22),
errors AS (
  SELECT *, sum((y - fitted) * (y - fitted)) OVER (PARTITION BY Commodity) AS sse FROM fits),
scored AS (
  SELECT *, CASE WHEN sse > 1e-12 * syy AND 1 - leverage > 1e-9
                 THEN (y - fitted) / sqrt(sse / (n - 3) * (1 - leverage)) END AS studentized
  FROM errors)
SELECT m.Commodity, m.FIPS, m.y AS Value_Change, s.fitted, m.y - s.fitted AS residual, s.leverage, s.studentized,
       s.studentized * s.studentized * s.leverage / (3 * (1 - s.leverage)) AS cooks_distance
FROM model m LEFT JOIN scored s USING (Commodity, FIPS)""",

    "census_history": f"""WITH {_COUNTY_NUMBERS},
yearly AS (
  SELECT FIPS, Data_Item, Domain, Domain_Category, Year, max(value) AS value FROM county_numbers GROUP BY ALL),
ordered AS (
  SELECT *, lag(Year) OVER w AS previous_year, lag(value) OVER w AS previous_value, first_value(value) OVER w AS initial
  FROM yearly WINDOW w AS (PARTITION BY FIPS, Data_Item, Domain, Domain_Category ORDER BY Year))
SELECT FIPS, Data_Item, Domain, Domain_Category, Year, value, previous_year, previous_value,
       {_pct('previous_value', 'value')} AS change_pct,
       CASE WHEN value > 0 AND previous_value > 0
            THEN (exp(ln(value / previous_value) / (Year - previous_year)) - 1) * 100 END AS annual_pct,
       CASE WHEN initial <> 0 THEN value / initial * 100 END AS first_pct
FROM ordered""",

    "price_quantity_split": f"""WITH {_COUNTY_NUMBERS},
split AS (
  SELECT FIPS, Year, value, string_split(Data_Item, ' - ') AS parts FROM county_numbers
  WHERE Domain = 'TOTAL' AND contains(Data_Item, ' - ')),
figures AS (
  SELECT FIPS, Year, array_to_string(parts[:-2], ' - ') AS item, parts[-1] AS measure, max(value) AS value
  FROM split GROUP BY ALL),
pairs AS (
  SELECT b.FIPS, b.item, b.measure, b.value AS v0, c.value AS v1
  FROM figures b JOIN figures c USING (FIPS, item, measure) WHERE b.Year = 2012 AND c.Year = 2017)
SELECT v.FIPS, v.item, split_part(q.measure, ', MEASURED IN ', 1) AS basis,
       substr(q.measure, strpos(q.measure, ', MEASURED IN ') + 14) AS unit,
       v.v0 AS base_value, v.v1 AS current_value, q.v0 AS base_quantity, q.v1 AS current_quantity,
       (v.v1 / q.v1 - v.v0 / q.v0) * (q.v0 + q.v1) / 2 AS price_effect,
       (q.v1 - q.v0) * (v.v0 / q.v0 + v.v1 / q.v1) / 2 AS quantity_effect
FROM pairs v JOIN pairs q USING (FIPS, item)
WHERE v.measure = 'SALES, MEASURED IN $' AND q.v0 > 0 AND q.v1 > 0
  AND (starts_with(q.measure, 'SALES, MEASURED IN ') OR starts_with(q.measure, 'PRODUCTION, MEASURED IN '))
  AND NOT contains(q.measure, '$') AND NOT contains(q.measure, '/')""",

    "withheld_estimates": f"""WITH {_ITEMS},
cells AS (
  SELECT Year, {_digits('State_ANSI')} AS state, trim(Data_Item, ' ') AS item, Domain, Domain_Category, Geo_Level,
         {_digits('State_ANSI')} * 1000 + {_digits('County_ANSI')} AS FIPS, Ag_District_Code, trim(Value, ' ') AS text,
         {_parse_number('Value')} AS number
  FROM census_items WHERE DataUnit = '$' AND {_digits('State_ANSI')} IS NOT NULL),
areas AS (
  SELECT Year, state, item, Domain, Domain_Category, FIPS, CASE WHEN FIPS IS NULL THEN Ag_District_Code END AS district,
         max(CASE WHEN text = '(Z)' THEN 0 ELSE number END) AS amount, bool_or(text = '(D)') AS hidden
  FROM cells WHERE Geo_Level = 'COUNTY' GROUP BY ALL),
sums AS (
  SELECT Year, state, item, Domain, Domain_Category, coalesce(sum(amount), 0) AS published,
         count(*) FILTER (WHERE amount IS NULL AND hidden) AS withheld
  FROM areas GROUP BY ALL),
states AS (
  SELECT Year, state, item, Domain, Domain_Category, max(number) AS state_total
  FROM cells WHERE Geo_Level = 'STATE' GROUP BY ALL)
SELECT a.Year, a.FIPS, a.item AS Data_Item, a.Domain, a.Domain_Category, t.state_total, s.published, s.withheld,
       CASE WHEN t.state_total >= s.published THEN (t.state_total - s.published) / s.withheld END AS estimate
FROM areas a JOIN sums s USING (Year, state, item, Domain, Domain_Category)
LEFT JOIN states t USING (Year, state, item, Domain, Domain_Category)
WHERE a.amount IS NULL AND a.hidden AND a.FIPS IS NOT NULL""",

    "weather_refetch_plan": f"""WITH {_FETCHES},
spans AS (
  SELECT FIPS, requested_at, coalesce(TRY_CAST(json_extract_string(payload, '$.metadata.resultset.offset') AS BIGINT), 1) AS first,
         CAST(json_array_length(res) AS BIGINT) AS n, TRY_CAST(json_extract_string(payload, '$.metadata.resultset.count') AS BIGINT) AS total
  FROM usable_fetches),
totals AS (SELECT FIPS, arg_max(coalesce(total, 0), requested_at) AS total FROM spans GROUP BY FIPS),
wanted AS (SELECT FIPS, unnest(range(1, total + 1)) AS position FROM totals WHERE FIPS IN (SELECT FIPS FROM county_geo)),
held AS (SELECT DISTINCT FIPS, unnest(range(first, first + n)) AS position FROM spans)
SELECT FIPS, (position - 1) // 1000 * 1000 + 1 AS "offset", 1000 AS "limit", 'cut off' AS reason, count(*) AS missing_records
FROM wanted ANTI JOIN held USING (FIPS, position) GROUP BY ALL
UNION ALL
SELECT FIPS, 1, 1000, CASE WHEN FIPS IN (SELECT FIPS FROM weather_responses) THEN 'failed' ELSE 'never fetched' END, NULL
FROM county_geo WHERE FIPS NOT IN (SELECT FIPS FROM totals)""",

    "weather_anomalies": f"""WITH {_FETCHES},
yearly AS (
  SELECT FIPS, station, datatype, year, avg(value) AS v FROM latest
  WHERE datatype IN {_MEASURES} AND year IS NOT NULL AND station IS NOT NULL AND value IS NOT NULL GROUP BY ALL),
normals AS (
  SELECT FIPS, station, datatype, avg(v) AS normal FROM yearly GROUP BY ALL HAVING count(*) >= 5),
departures AS (
  SELECT FIPS, datatype, year, count(*) AS stations, avg(v - normal) AS departure
  FROM yearly JOIN normals USING (FIPS, station, datatype) GROUP BY ALL),
spread AS (SELECT FIPS, datatype, stddev_samp(departure) AS sd FROM departures GROUP BY ALL)
SELECT FIPS, datatype, year, stations, departure, CASE WHEN sd >= 1e-9 THEN departure / sd END AS score
FROM departures JOIN spread USING (FIPS, datatype)""",

    "weather_coverage": f"""WITH {_FETCHES},
kept AS (SELECT * FROM latest WHERE year IN {_YEARS} AND datatype IN {_MEASURES} AND value IS NOT NULL),
per_key AS (
  SELECT FIPS, year, count(DISTINCT station) AS stations, count(*) AS records,
         count(DISTINCT datatype) AS measures
  FROM kept GROUP BY FIPS, year),
grid AS (
  SELECT g.FIPS, y.year FROM (SELECT DISTINCT FIPS FROM county_geo) g
  CROSS JOIN (VALUES (2012), (2017)) y(year))
SELECT grid.FIPS, CAST(grid.year AS INTEGER) AS year, coalesce(p.stations, 0) AS stations,
       coalesce(p.records, 0) AS records, CAST(6 - coalesce(p.measures, 0) AS INTEGER) AS imputed
FROM grid LEFT JOIN per_key p ON grid.FIPS = p.FIPS AND grid.year = p.year""",

    "compact_currency": f"""
SELECT Value, amount, {_compact('amount')} AS label
FROM (SELECT Value, {_parse_number('Value')} AS amount FROM ag_census)""",

    "normalize_names": """
SELECT CAST(column_index AS INTEGER) AS position, column_name AS name,
       regexp_replace(column_name, '[^A-Za-z0-9_]', '_', 'g') AS normalized
FROM duckdb_columns() WHERE table_name = 'ag_census'""",

    "commodity_totals": f"""WITH {_DOLLAR},
t AS (
  SELECT Commodity, count(*) FILTER (WHERE Year = 2012) AS base_count,
         sum(Value) FILTER (WHERE Year = 2012) AS base_total,
         count(*) FILTER (WHERE Year = 2017) AS current_count,
         sum(Value) FILTER (WHERE Year = 2017) AS current_total
  FROM facts WHERE Commodity IS NOT NULL AND trim(Commodity, ' ') <> '' GROUP BY Commodity)
SELECT Commodity, base_count, base_total, {_compact('base_total')} AS base_label,
       current_count, current_total, {_compact('current_total')} AS current_label,
       {_pct('base_total', 'current_total')} AS pct_change,
       CAST(row_number() OVER (ORDER BY current_total DESC NULLS LAST, Commodity) AS INTEGER) AS rank
FROM t WHERE base_count > 0 AND current_count > 0""",

    "top_correlations": f"""WITH {_CHANGES},{_CORR},
ranked AS (
  SELECT Commodity, var_a, var_b, r,
         row_number() OVER (PARTITION BY Commodity, var_a ORDER BY round(abs(r), 11) DESC, var_b) AS position
  FROM corr WHERE r IS NOT NULL)
SELECT Commodity, var_a, CAST(position AS INTEGER) AS position, var_b, r FROM ranked WHERE position <= 3""",

    "select_predictors": f"""WITH {_CHANGES},{_CORR},
ranked AS (
  SELECT Commodity, var_b AS predictor, r,
         row_number() OVER (PARTITION BY Commodity ORDER BY round(abs(r), 11) DESC, var_b) AS position
  FROM corr WHERE var_a = 'Value_Change' AND var_b <> 'Value_Change' AND r IS NOT NULL)
SELECT Commodity, CAST(position AS INTEGER) AS position, predictor, r FROM ranked WHERE position <= 2""",

    "stage_counts": f"""WITH {_DOLLAR},
ind_rows AS (SELECT r.* FROM geo_rows r JOIN indicators i ON r.geo_fips = i.FIPS AND r.Year = i.year),
wx_rows AS (SELECT r.* FROM ind_rows r JOIN panel p ON r.geo_fips = p.FIPS AND r.Year = p.year)
SELECT 1 AS stage_no, 'raw' AS stage, (SELECT count(*) FROM ag_census) AS "rows"
UNION ALL SELECT 2, 'suppressed', (SELECT count(*) FROM ag_census WHERE {_suppressed('Value')})
UNION ALL SELECT 3, 'numeric', (SELECT count(*) FROM census_clean)
UNION ALL SELECT 4, 'geography', (SELECT count(*) FROM geo_rows)
UNION ALL SELECT 5, 'indicators', (SELECT count(*) FROM ind_rows)
UNION ALL SELECT 6, 'weather', (SELECT count(*) FROM wx_rows)
UNION ALL SELECT 7, 'dollar', (SELECT count(*) FROM dollar_rows)
UNION ALL SELECT 8, 'deduplicated', (SELECT count(*) FROM facts)
UNION ALL SELECT 9, 'removed', (SELECT count(*) FROM ranked_rows WHERE rn > 1)""",

    "parse_number": f"SELECT Value, {_parse_number('Value')} AS amount FROM ag_census",

    "nth_token": f"""
SELECT Data_Item, trim(d[1], ' ') AS "first", trim(d[-1], ' ') AS "last", trim(d[3], ' ') AS third
FROM (SELECT Data_Item, {_tokens('Data_Item', '-')} AS d FROM ag_census)""",

    "parse_data_item": f"""WITH {_ITEMS}
SELECT Data_Item, Data_Item1, Data_Item2, Data_Item3, DataUnit FROM census_items""",

    "recode_units": f"""WITH {_ITEMS}
SELECT Data_Item, DataUnit,
       CASE WHEN DataUnit IS NULL OR DataUnit = '' THEN 'Missing' WHEN DataUnit = '$' THEN 'Dollar'
            ELSE DataUnit END AS Unit_Label
FROM census_items""",

    "cast_columns": f"""
SELECT Year, {_digits('State_ANSI', 'INTEGER')} AS state_code, {_digits('County_ANSI', 'INTEGER')} AS county_code
FROM ag_census""",

    "filter_equals": """
SELECT Year, State, County, Commodity, Data_Item, Value FROM ag_census
WHERE Year = 2017 AND Commodity = 'CATTLE'""",

    "split_suppressed": f"""
SELECT Year, County, Commodity, Data_Item, Value, {_suppressed('Value')} AS suppressed FROM ag_census""",

    "project_columns": """
SELECT Year, State, Ag_District, County, Commodity, Data_Item, Domain, Domain_Category, Value, CV_pct AS CV
FROM ag_census""",

    "frequencies": f"""
WITH long AS (
  {_FREQ_UNION}),
counts AS (
  SELECT column_name, value, count(*) AS count FROM long WHERE value IS NOT NULL
  GROUP BY column_name, value)
SELECT column_name AS "column", value, count,
       count * 100.0 / sum(count) OVER (PARTITION BY column_name) AS percent,
       sum(count) OVER (PARTITION BY column_name ORDER BY value
                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_count,
       sum(count) OVER (PARTITION BY column_name ORDER BY value
                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) * 100.0
         / sum(count) OVER (PARTITION BY column_name) AS cum_percent
FROM counts""",

    "compare_totals": f"""WITH {_ITEMS},
rows AS (
  SELECT Year, trim(Commodity, ' ') AS Commodity, {_parse_number('Value')} AS Value
  FROM census_items
  WHERE Geo_Level = 'COUNTY' AND DataUnit = '$' AND Year IN (2012, 2017)),
totals AS (
  SELECT Commodity, count(*) FILTER (WHERE Year = 2012) AS nb, count(*) FILTER (WHERE Year = 2017) AS nc,
         sum(Value) FILTER (WHERE Year = 2012) AS base_total, sum(Value) FILTER (WHERE Year = 2017) AS current_total
  FROM rows WHERE Commodity <> '' GROUP BY Commodity)
SELECT Commodity, base_total, current_total, {_pct('base_total', 'current_total')} AS pct_change
FROM totals WHERE nb > 0 AND nc > 0""",

    "census_ingest": f"""WITH {_CLEAN}
SELECT Year, State, County, FIPS, Commodity, Data_Item, Domain, Domain_Category, Value, CV_pct,
       Data_Item1, Data_Item2, Data_Item3, DataUnit, Unit_Label
FROM census_clean""",

    "distinct_values": f"""WITH {_CLEAN},
kv AS (
  SELECT 'unit' AS kind, DataUnit AS value FROM census_clean
  UNION ALL SELECT 'commodity', trim(Commodity, ' ') FROM census_clean
  UNION ALL SELECT 'subject', Data_Item1 FROM census_clean)
SELECT kind, value, count(*) AS "rows" FROM kv WHERE value IS NOT NULL GROUP BY kind, value""",

    "split_by_value": f"""WITH {_CLEAN}
SELECT Unit_Label, count(*) AS "rows" FROM census_clean GROUP BY Unit_Label""",

    "drop_total_rows": "SELECT FIPS, State, Area_Name FROM county_population WHERE FIPS % 1000 <> 0",

    "pct_change": f"""
SELECT FIPS, old, new, {_pct('old', 'new')} AS pct
FROM (SELECT FIPS, {_parse_number('POP_ESTIMATE_2012')} AS old, {_parse_number('POP_ESTIMATE_2017')} AS new
      FROM county_population)""",

    "round_to_multiple": f"""
SELECT FIPS, pct, {_round02('pct')} AS rounded
FROM (SELECT FIPS, {_pct('UNEMPLOYMENT_RATE_2012', 'UNEMPLOYMENT_RATE_2017')} AS pct FROM county_unemployment)""",

    "unpivot_periods": "\nUNION ALL ".join(
        f"SELECT FIPS, Area_Name, {y} AS year, POP_ESTIMATE_{y} AS estimate, "
        f"{_parse_number(f'POP_ESTIMATE_{y}')} AS Population_Est FROM county_population"
        for y in _POP_YEARS),

    "union_by_name": """
SELECT 'population' AS source, FIPS, State, Area_Name, POP_ESTIMATE_2017,
       CAST(NULL AS DOUBLE) AS UNEMPLOYMENT_RATE_2017 FROM county_population
UNION ALL
SELECT 'unemployment', FIPS, State, Area_name, CAST(NULL AS VARCHAR), UNEMPLOYMENT_RATE_2017
FROM county_unemployment""",

    "county_indicators": f"""WITH {_INDICATORS}
SELECT FIPS, year, County, Population_Est, Unemployment_Est FROM indicators""",

    "impute_median": f"""WITH {_INDICATORS},
m AS (SELECT median(Population_Est) AS mp, median(Unemployment_Est) AS mu FROM indicators)
SELECT FIPS, year, coalesce(Population_Est, mp) AS Population_Est, coalesce(Unemployment_Est, mu) AS Unemployment_Est
FROM indicators CROSS JOIN m""",

    "population_density": f"""
WITH p AS (
  SELECT FIPS, 2012 AS year, {_parse_number('POP_ESTIMATE_2012')} AS population FROM county_population
  UNION ALL
  SELECT FIPS, 2017, {_parse_number('POP_ESTIMATE_2017')} FROM county_population)
SELECT p.FIPS, p.year, p.population, g.SQMI,
       CASE WHEN g.SQMI <> 0 THEN p.population / g.SQMI END AS density
FROM p JOIN county_geo g ON p.FIPS = g.FIPS""",

    "join_ignore_case": """
SELECT c.Year, c.State, c.County, c.Commodity, c.Data_Item, c.Value, g.FIPS, g.SQMI, g.Centroid_X, g.Centroid_Y
FROM ag_census c JOIN county_geo g
  ON lower(trim(c.State, ' ')) = lower(trim(g.STATE_NAME, ' '))
 AND lower(trim(c.County, ' ')) = lower(trim(g.COUNTY_NAME, ' '))""",

    "join_indicators": f"""WITH {_INDICATORS}
SELECT c.Year, g.FIPS, c.Commodity, c.Data_Item, c.Value, i.Population_Est, i.Unemployment_Est
FROM ag_census c JOIN county_geo g
  ON lower(trim(c.State, ' ')) = lower(trim(g.STATE_NAME, ' '))
 AND lower(trim(c.County, ' ')) = lower(trim(g.COUNTY_NAME, ' '))
JOIN indicators i ON g.FIPS = i.FIPS AND c.Year = i.year""",

    "join_weather": f"""WITH {_INDICATORS},{_PANEL}
SELECT c.Year, g.FIPS, c.Commodity, c.Data_Item, c.Value, {", ".join(f"p.{m}" for m in _MEASURES)}
FROM ag_census c JOIN county_geo g
  ON lower(trim(c.State, ' ')) = lower(trim(g.STATE_NAME, ' '))
 AND lower(trim(c.County, ' ')) = lower(trim(g.COUNTY_NAME, ' '))
JOIN indicators i ON g.FIPS = i.FIPS AND c.Year = i.year
JOIN panel p ON g.FIPS = p.FIPS AND c.Year = p.year""",

    "flatten_observations": f"""WITH {_FETCHES}
SELECT FIPS, fetched_at, date, year, datatype, station, value FROM records""",

    "extract_year": f"""WITH {_FETCHES}
SELECT FIPS, fetched_at, date, year FROM records""",

    "filter_in": f"""WITH {_FETCHES}
SELECT FIPS, fetched_at, year, datatype, station, value FROM records
WHERE year IN {_YEARS} AND datatype IN {_MEASURES}""",

    "failed_payloads": """
WITH f AS (
  SELECT FIPS, requested_at, fetched_at, http_status, payload,
         CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END AS is_object
  FROM weather_responses),
g AS (
  SELECT *, CASE WHEN is_object THEN json_extract(payload, '$.results') END AS res FROM f)
SELECT FIPS, requested_at, fetched_at, http_status,
       CASE WHEN payload IS NULL THEN 'null' WHEN NOT is_object THEN 'unparsable' ELSE 'no results' END AS reason
FROM g
WHERE NOT coalesce(json_type(res) = 'ARRAY' AND json_array_length(res) > 0, false)""",

    "weather_fetch_status": f"""WITH {_FETCHES},
per_fetch AS (
  SELECT f.FIPS, f.requested_at,
         coalesce(json_type(f.res) = 'ARRAY' AND json_array_length(f.res) > 0, false) AS usable,
         coalesce(CASE WHEN f.res IS NOT NULL
                       THEN TRY_CAST(json_extract(f.payload, '$.metadata.resultset.count') AS BIGINT) END, 0)
           > coalesce(CASE WHEN json_type(f.res) = 'ARRAY' THEN json_array_length(f.res) END, 0) AS cut
  FROM fetches f),
per_region AS (
  SELECT FIPS, count(*) AS fetches, count(*) FILTER (WHERE usable) AS usable,
         max(requested_at) FILTER (WHERE usable) AS last_usable_at,
         arg_max(cut, requested_at) FILTER (WHERE usable) AS truncated
  FROM per_fetch GROUP BY FIPS)
SELECT g.FIPS, coalesce(r.fetches, 0) AS fetches, coalesce(r.usable, 0) AS usable,
       CASE WHEN coalesce(r.usable, 0) > 0 THEN 'usable' WHEN coalesce(r.fetches, 0) > 0 THEN 'failed'
            ELSE 'missing' END AS status,
       r.last_usable_at, CASE WHEN coalesce(r.usable, 0) > 0 THEN r.truncated END AS truncated
FROM (SELECT DISTINCT FIPS FROM county_geo) g LEFT JOIN per_region r ON g.FIPS = r.FIPS""",

    "weather_ingest_stream": f"""WITH {_FETCHES}
SELECT FIPS, fetched_at, year, datatype, station, value FROM latest""",

    "keys_with_period": f"""WITH {_FETCHES}
SELECT FIPS, year, datatype, station, value FROM latest
WHERE FIPS IN (SELECT FIPS FROM latest WHERE year = 2012)""",

    "missing_keys": f"""WITH {_FETCHES}
SELECT DISTINCT FIPS FROM county_geo WHERE FIPS NOT IN (SELECT FIPS FROM latest WHERE year = 2017)""",

    "station_mean": f"""WITH {_FETCHES}
SELECT FIPS, year, datatype, count(value) AS n, avg(CAST(value AS DECIMAL(38,12))) AS mean
FROM latest GROUP BY FIPS, year, datatype""",

    "round_half_even": f"""WITH {_FETCHES}
SELECT FIPS, year, datatype, avg(CAST(value AS DECIMAL(38,12))) AS mean,
       round_even(avg(CAST(value AS DECIMAL(38,12))) * 100, 0) / 100 AS rounded
FROM latest GROUP BY FIPS, year, datatype""",

    "pivot_mean": f"""WITH {_FETCHES}
SELECT FIPS, year, {_MEAN_COLS} FROM latest WHERE datatype IN {_MEASURES} GROUP BY FIPS, year""",

    "filter_with_fallback": f"""WITH {_FETCHES},
m AS (SELECT * FROM latest WHERE datatype IN {_MEASURES}),
flags AS (SELECT FIPS, bool_or(coalesce(year IN {_YEARS}, false)) AS has_primary FROM m GROUP BY FIPS)
SELECT m.FIPS, m.year, m.datatype, m.station, m.value, NOT f.has_primary AS fallback
FROM m JOIN flags f ON m.FIPS = f.FIPS
WHERE (f.has_primary AND m.year IN {_YEARS}) OR (NOT f.has_primary AND m.year IN (2013, 2016))""",

    "pad_missing_keys": f"""WITH {_FETCHES},
means AS (
  SELECT FIPS, year, {_MEAN_COLS} FROM latest WHERE datatype IN {_MEASURES} GROUP BY FIPS, year),
grid AS (
  SELECT g.FIPS, y.year FROM (SELECT DISTINCT FIPS FROM county_geo) g
  CROSS JOIN (VALUES (2012), (2017)) y(year))
SELECT grid.FIPS, grid.year, {", ".join(f"means.{m}" for m in _MEASURES)}, means.FIPS IS NULL AS padded
FROM grid LEFT JOIN means ON grid.FIPS = means.FIPS AND grid.year = means.year""",

    "weather_panel": f"""WITH {_PANEL}
SELECT FIPS, year, {", ".join(_MEASURES)} FROM panel""",

    "write_csv": f"""WITH {_PANEL}
SELECT FIPS, year, {", ".join(_MEASURES)} FROM panel""",

    "dollar_facts": f"""WITH {_DOLLAR}
SELECT * FROM facts""",

    "save_table": f"""WITH {_DOLLAR}
SELECT Year, FIPS, Commodity, Value FROM facts""",

    "create_view": f"""WITH {_DOLLAR}
SELECT Commodity, FIPS, Value FROM facts WHERE Year = 2012""",

    "suffix_columns": f"""WITH {_DOLLAR}
SELECT FIPS, Commodity, {", ".join(f"{m} AS {m}_2012" for m in _FACT_MEASURES)} FROM facts WHERE Year = 2012""",

    "dedupe_first": f"""WITH {_DOLLAR}
SELECT Year, FIPS, Commodity, Data_Item, Domain, Value, rn = 1 AS kept FROM ranked_rows""",

    "sort_by": f"""WITH {_DOLLAR}
SELECT row_number() OVER (ORDER BY Year DESC NULLS LAST, FIPS ASC NULLS FIRST, Commodity ASC NULLS FIRST)
         AS position, Year, FIPS, Commodity
FROM facts""",

    "class_summary": f"""WITH {_DOLLAR},
named AS (SELECT * FROM facts WHERE Commodity IS NOT NULL AND trim(Commodity, ' ') <> '')
SELECT Year, Commodity, false AS is_total, count(*) AS "rows", count(Value) AS n, avg(Value) AS mean,
       sum(Value) AS total
FROM named GROUP BY Year, Commodity
UNION ALL
SELECT Year, NULL, true, count(*), count(Value), avg(Value), sum(Value) FROM named GROUP BY Year""",

    "bar_series": f"""WITH {_DOLLAR},
t AS (
  SELECT Year, Commodity, sum(Value) AS total FROM facts
  WHERE Commodity IS NOT NULL AND trim(Commodity, ' ') <> '' GROUP BY Year, Commodity)
SELECT Year, Commodity, total,
       row_number() OVER (PARTITION BY Year ORDER BY total DESC NULLS LAST, Commodity) AS position
FROM t""",

    "state_commodity_totals": f"""WITH {_DOLLAR},
t AS (
  SELECT State, Commodity, sum(Value) FILTER (WHERE Year = 2012) AS base_total,
         sum(Value) FILTER (WHERE Year = 2017) AS current_total,
         count(*) FILTER (WHERE Year = 2012) AS nb, count(*) FILTER (WHERE Year = 2017) AS nc
  FROM facts WHERE Commodity IS NOT NULL AND trim(Commodity, ' ') <> '' GROUP BY State, Commodity)
SELECT State, Commodity, base_total, current_total, {_pct('base_total', 'current_total')} AS pct_change,
       row_number() OVER (PARTITION BY State ORDER BY current_total DESC NULLS LAST, Commodity) AS rank
FROM t WHERE nb > 0 AND nc > 0""",

    "county_changes": f"""WITH {_CHANGES}
SELECT * FROM changes""",

    "select_by_position": f"""WITH {_CHANGES}
SELECT Unemployment_Change, Pop_Density_Change FROM changes""",

    "fill_numeric": f"""WITH {_CHANGES}
SELECT FIPS, Commodity, {", ".join(f"coalesce({v}, 0.1) AS {v}" for v in _CHANGE_NAMES.values())}
FROM changes""",

    "sequence_key": f"""WITH {_CHANGES}
SELECT Commodity, FIPS, 1 + (row_number() OVER (PARTITION BY Commodity ORDER BY FIPS) - 1) * 2 AS seq
FROM changes""",

    "bin_values": f"""WITH {_CHANGES}
SELECT FIPS, Commodity,
       {_bin('Value_Change', *_BINS['Value_Change'])} AS value_rng,
       {_bin('Unemployment_Change', *_BINS['Unemployment_Change'])} AS unemployment_rng,
       {_bin('Pop_Density_Change', *_BINS['Pop_Density_Change'])} AS pop_density_rng,
       {_bin('TAVG_Change', *_BINS['TAVG_Change'])} AS tavg_rng,
       {_bin('TMIN_Change', *_BINS['TMIN_Change'])} AS tmin_rng,
       {_bin('TMAX_Change', *_BINS['TMAX_Change'])} AS tmax_rng,
       {_bin('PRCP_Change', *_BINS['PRCP_Change'])} AS prcp_rng,
       {_bin('CLDD_Change', *_BINS['CLDD_Change'])} AS cldd_rng,
       {_bin('HTDD_Change', *_BINS['HTDD_Change'])} AS htdd_rng
FROM changes""",

    "label_codes": f"""WITH {_CHANGES},
b AS (
  SELECT FIPS, Commodity, {_bin('Value_Change', *_BINS['Value_Change'])} AS value_rng,
         {_bin('Unemployment_Change', *_BINS['Unemployment_Change'])} AS unemployment_rng
  FROM changes)
SELECT FIPS, Commodity, value_rng, {_VALUE_LABEL.format(c='value_rng')} AS value_label,
       unemployment_rng, {_UNEMPLOYMENT_LABEL.format(c='unemployment_rng')} AS unemployment_label
FROM b""",

    "county_change_summary": f"""WITH {_CHANGES},
coded AS (SELECT Commodity, {_bin('Value_Change', *_BINS['Value_Change'])} AS code FROM changes)
SELECT Commodity, code, {_VALUE_LABEL.format(c='code')} AS label, count(*) AS counties,
       count(*) / sum(count(*)) OVER (PARTITION BY Commodity) AS share
FROM coded GROUP BY Commodity, code""",

    "choropleth_table": f"""WITH {_CHANGES},{_MAP_REGIONS},
v AS (
  SELECT m.Commodity, m.FIPS, c.Value_Change, m.has_polygon,
         {_bin('c.Value_Change', *_BINS['Value_Change'])} AS code
  FROM map_regions m LEFT JOIN changes c ON m.Commodity = c.Commodity AND m.FIPS = c.FIPS)
SELECT Commodity, FIPS, Value_Change, code, {_VALUE_LABEL.format(c='code')} AS label,
       {_COLOUR.format(c='code')} AS colour, has_polygon
FROM v""",

    "change_maps": f"""WITH {_CHANGES},{_MAP_REGIONS},
w AS (
  SELECT m.Commodity, m.FIPS, {", ".join(f"c.{v}" for v in _BINS)}
  FROM map_regions m LEFT JOIN changes c ON m.Commodity = c.Commodity AND m.FIPS = c.FIPS),
long AS (
  {" UNION ALL ".join(f"SELECT Commodity, '{v}' AS variable, FIPS, {v} AS value, {_bin(v, *_BINS[v])} AS code FROM w" for v in _BINS)})
SELECT Commodity, variable, FIPS, value, code, {_COLOUR.format(c='code')} AS colour FROM long""",

    "match_merge": f"""WITH {_CHANGES},
v AS (SELECT CAST(state AS BIGINT) * 1000 + county AS FIPS, * FROM county_boundaries),
c AS (SELECT FIPS, Value_Change FROM changes WHERE Commodity = 'CATTLE')
SELECT coalesce(v.FIPS, c.FIPS) AS FIPS, v.state, v.county, v.segment, v.vertex_seq, v.lon, v.lat,
       c.Value_Change
FROM v FULL OUTER JOIN c ON v.FIPS = c.FIPS""",

    "commodity_statistics": f"""WITH {_CHANGES},
long AS (
  {" UNION ALL ".join(f"SELECT Commodity, '{v}' AS variable, {v} AS value FROM changes" for v in _BINS)})
SELECT Commodity, variable, count(value) AS n, avg(value) AS mean, stddev_samp(value) AS std,
       sum(value) AS total, min(value) AS min, max(value) AS max
FROM long GROUP BY Commodity, variable""",

    "scatter_pairs": f"""WITH {_CHANGES},
long AS (
  {" UNION ALL ".join(f"SELECT Commodity, FIPS, '{v}' AS predictor, {v} AS x, Value_Change AS y FROM changes" for v in list(_BINS)[1:])})
SELECT Commodity, FIPS, predictor, x, y FROM long WHERE x IS NOT NULL AND y IS NOT NULL""",

    "project_vertices": """
WITH box AS (
  SELECT state, (min(lon) + max(lon)) / 2 * pi() / 180 AS lam0, (min(lat) + max(lat)) / 2 * pi() / 180 AS phi0,
         (min(lat) + (max(lat) - min(lat)) / 4) * pi() / 180 AS phi1,
         (min(lat) + (max(lat) - min(lat)) * 3 / 4) * pi() / 180 AS phi2
  FROM county_boundaries GROUP BY state),
p AS (
  SELECT state, lam0, phi0, (sin(phi1) + sin(phi2)) / 2 AS n,
         cos(phi1) * cos(phi1) + 2 * ((sin(phi1) + sin(phi2)) / 2) * sin(phi1) AS c FROM box)
SELECT v.state, v.county, v.segment, v.vertex_seq,
       CASE WHEN p.n <> 0 THEN sqrt(p.c - 2 * p.n * sin(v.lat * pi() / 180)) / p.n
                              * sin(p.n * (v.lon * pi() / 180 - p.lam0)) END AS x,
       CASE WHEN p.n <> 0 THEN sqrt(p.c - 2 * p.n * sin(p.phi0)) / p.n
                              - sqrt(p.c - 2 * p.n * sin(v.lat * pi() / 180)) / p.n
                                * cos(p.n * (v.lon * pi() / 180 - p.lam0)) END AS y
FROM county_boundaries v JOIN p ON v.state = p.state""",

    "label_points": """
WITH pts AS (SELECT DISTINCT state, county, segment, vertex_seq, lon, lat FROM county_boundaries),
f AS (
  SELECT *, first_value(lon) OVER w AS x0, first_value(lat) OVER w AS y0
  FROM pts WINDOW w AS (PARTITION BY state, county, segment ORDER BY vertex_seq)),
e AS (
  SELECT state, county, segment, x0, y0, lon - x0 AS px, lat - y0 AS py,
         coalesce(lead(lon - x0) OVER w, 0) AS qx, coalesce(lead(lat - y0) OVER w, 0) AS qy
  FROM f WINDOW w AS (PARTITION BY state, county, segment ORDER BY vertex_seq)),
rings AS (
  SELECT state, county, segment, any_value(x0) AS x0, any_value(y0) AS y0,
         sum(px * qy - qx * py) / 2 AS area,
         sum((px + qx) * (px * qy - qx * py)) AS sx, sum((py + qy) * (px * qy - qx * py)) AS sy
  FROM e GROUP BY state, county, segment),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY state, county ORDER BY abs(area) DESC, segment) AS rn,
         count(*) OVER (PARTITION BY state, county) AS n_rings
  FROM rings)
SELECT state, county, segment, CAST(n_rings AS INTEGER) AS rings,
       CASE WHEN area <> 0 THEN sx / (6 * area) + x0 END AS lon,
       CASE WHEN area <> 0 THEN sy / (6 * area) + y0 END AS lat
FROM ranked WHERE rn = 1""",
}
