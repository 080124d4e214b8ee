"""Every job with reference SQL returns the same rows as DuckDB on the same tables."""

from __future__ import annotations

import os

import duckdb
import pytest

from panelkit.plans import analysis_jobs, census_jobs, county_jobs, weather_jobs
from panelkit.plans.sql import REFERENCE_SQL
from tests.compare import same_rows

TABLES = ("ag_census", "county_geo", "county_population", "county_unemployment",
          "weather_responses", "county_boundaries")


def job(name):
    for module in (census_jobs, county_jobs, weather_jobs, analysis_jobs):
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


@pytest.fixture(scope="module")
def duck(sf001):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(sf001, t + '.parquet')}')")
    return con


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_matches_reference_sql(name, spark, sf001, duck):
    result = job(name)(spark, sf001)
    expected = duck.execute(REFERENCE_SQL[name])
    expected_cols = [d[0] for d in expected.description]
    expected_rows = expected.fetchall()
    assert [c.lower() for c in result.columns] == [c.lower() for c in expected_cols]
    ok, why = same_rows([tuple(r) for r in result.collect()], expected_rows)
    assert ok, why
