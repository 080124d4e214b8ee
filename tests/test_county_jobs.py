"""County jobs without reference SQL, on small tables built here."""

from __future__ import annotations

import numpy as np
import pytest
from panelkit.plans import county_jobs
from panelkit.sources.schemas import AG_CENSUS
from panelkit.sources.tables import Tables


def census_row(**values):
    row = {"Program": "CENSUS", "Year": 2017, "Period": "YEAR", "Geo_Level": "COUNTY", "State": "ALABAMA",
           "State_ANSI": "01", "County": "AUTAUGA", "County_ANSI": "001", "Commodity": "CORN",
           "Data_Item": "CORN - SALES, MEASURED IN $", "Domain": "TOTAL", "Domain_Category": "NOT SPECIFIED",
           "watershed_code": "00000000"} | values
    return tuple(row.get(f.name) for f in AG_CENSUS.fields)


def test_every_county_gets_the_nearest_farm_type(spark, sf001):
    rows = county_jobs.farm_types(spark, sf001).collect()
    assert len({r.FIPS for r in rows}) == len(rows) > 5
    assert {r.type for r in rows} == {1, 2, 3, 4, 5}
    assert all(0 < r.main_share <= 1 and r.distance >= 0 for r in rows)
    sales = county_jobs.product_sales(Tables(spark, sf001).ag_census).where("Year = 2017").toPandas()
    mixes = sales.pivot(index="FIPS", columns="Commodity", values="value").fillna(0.0)
    mixes = mixes.div(mixes.sum(axis=1), axis=0)
    types = np.array([{r.FIPS: r.type for r in rows}[fips] for fips in mixes.index])
    means = np.array([mixes.to_numpy()[types == t].mean(axis=0) for t in range(1, 6)])
    away = np.linalg.norm(mixes.to_numpy()[:, None] - means, axis=2)
    own = away[np.arange(len(types)), types - 1]
    assert own == pytest.approx([{r.FIPS: r.distance for r in rows}[fips] for fips in mixes.index])
    assert (own <= away.min(axis=1) + 1e-9).mean() >= 0.99


def test_farm_types_of_few_or_no_mixes(spark, tmp_path):
    rows = [census_row(County_ANSI=c, Value=v) for c, v in (("001", "10"), ("003", "1,000"), ("005", "(D)"))]
    spark.createDataFrame(rows, AG_CENSUS).write.parquet(str(tmp_path / "one" / "ag_census.parquet"))
    found = county_jobs.farm_types(spark, str(tmp_path / "one")).collect()
    assert sorted(map(tuple, found)) == [(1001, 1, "CORN", 1.0, 0.0), (1003, 1, "CORN", 1.0, 0.0)]
    spark.createDataFrame([], AG_CENSUS).write.parquet(str(tmp_path / "none" / "ag_census.parquet"))
    assert county_jobs.farm_types(spark, str(tmp_path / "none")).collect() == []


def test_history_takes_the_largest_figure_of_a_year_in_one_shuffle(spark, tmp_path):
    figures = [(2002, "5"), (2002, "10"), (2002, "(D)"), (2012, "20"), (2012, "20"), (2012, "7"), (2017, "0")]
    rows = [census_row(Year=year, Value=value) for year, value in figures]
    spark.createDataFrame(rows, AG_CENSUS).repartition(3).write.parquet(str(tmp_path / "ag_census.parquet"))
    history = county_jobs.census_history(spark, str(tmp_path))
    found = sorted((r.Year, r.value, r.previous_year, r.previous_value, r.change_pct, r.first_pct) for r in history.collect())
    assert found == [(2002, 10.0, None, None, None, 100.0), (2012, 20.0, 2002, 10.0, 100.0, 200.0), (2017, 0.0, 2012, 20.0, -100.0, 0.0)]
    plan = county_jobs.census_history(spark, str(tmp_path))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 1 and "HashAggregate" not in plan
