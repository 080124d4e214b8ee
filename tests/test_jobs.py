"""Jobs without reference SQL, checked against exact computations, plus plan checks."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelkit.plans import analysis_jobs, census_jobs, weather_jobs
from panelkit.sources.tables import Tables


def test_approx_distinct_within_tolerance(spark, sf001):
    approx = {(r.State, r.Year): (r.commodities, r.items)
              for r in census_jobs.approx_distinct_items(spark, sf001).collect()}
    census = Tables(spark, sf001).ag_census.withColumn("State", F.trim("State"))
    exact = census.groupBy("State", "Year").agg(
        F.count_distinct(F.trim("Commodity")).alias("c"), F.count_distinct("Data_Item").alias("i")).collect()
    assert len(approx) == len(exact)
    for r in exact:
        c, i = approx[(r.State, r.Year)]
        for got, want in ((c, r.c), (i, r.i)):
            assert abs(got - want) <= max(0.05 * want, 5 if want < 100 else 0)


def test_approx_panel_imputes_the_same_cells(spark, sf001):
    exact = {(r.FIPS, r.year): r for r in weather_jobs.weather_panel_frame(spark, sf001).collect()}
    approx = {(r.FIPS, r.year): r for r in weather_jobs.approx_weather_panel(spark, sf001).collect()}
    padded = {(r.FIPS, r.year): r for r in weather_jobs.pad_missing_keys(spark, sf001).collect()}
    assert exact.keys() == approx.keys()
    for m in ("CLDD", "HTDD", "PRCP", "TAVG", "TMAX", "TMIN"):
        pool = sorted(r[m] for r in padded.values() if r[m] is not None)
        fills = {approx[k][m] for k, r in padded.items() if r[m] is None}
        assert len(fills) <= 1
        for k, r in padded.items():
            if r[m] is not None:
                assert approx[k][m] == exact[k][m]
        if fills and pool:
            fill = fills.pop()
            values = np.round(pool, 2)
            low, high = np.searchsorted(values, fill, "left"), np.searchsorted(values, fill, "right")
            tolerance = 0.01 * len(pool) + 1
            assert low - tolerance <= len(pool) / 2 <= high + tolerance


def test_models_fit_every_commodity_with_two_predictors(spark, sf001):
    chosen = analysis_jobs.select_predictors(spark, sf001).groupBy("Commodity").count().collect()
    coef = analysis_jobs.ols_coefficients(spark, sf001)
    fitted = {r.Commodity for r in coef.select("Commodity").distinct().collect()}
    assert {r.Commodity for r in chosen if r["count"] == 2} == fitted
    assert coef.groupBy("Commodity").count().where("count != 3").count() == 0


@pytest.mark.parametrize("job", [census_jobs.compare_totals, census_jobs.filter_equals,
                                 weather_jobs.weather_fetch_status, analysis_jobs.county_changes,
                                 analysis_jobs.commodity_correlations, analysis_jobs.change_maps])
def test_plans_stay_on_the_jvm(spark, sf001, job):
    plan = job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_filters_reach_the_scan(spark, sf001):
    plan = census_jobs.filter_equals(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(Year), IsNotNull(Commodity), EqualTo(Year,2017), EqualTo(Commodity,CATTLE)]" in plan
    assert "ReadSchema: struct<Year:int,State:string,County:string,Commodity:string,Data_Item:string,Value:string>" in plan


def test_reshaped_numbers_compile(spark, sf0001):
    from panelkit.plans import census_jobs
    spark.conf.set("spark.sql.codegen.fallback", "false")
    try:
        for job in (census_jobs.county_indicators, census_jobs.unpivot_periods, census_jobs.population_density):
            assert job(spark, sf0001).count() > 0
            job(spark, sf0001).write.format("noop").mode("overwrite").save()
    finally:
        spark.conf.unset("spark.sql.codegen.fallback")


def test_jobs_reuse_the_stored_change_table(spark, sf0001):
    changes = analysis_jobs.county_changes(spark, sf0001)
    assert changes.count() == spark.table("county_changes").count() > 0
    for job in (analysis_jobs.bin_values, analysis_jobs.select_predictors):
        assert sorted(map(str, job(spark, sf0001, changes).collect())) == sorted(map(str, job(spark, sf0001).collect()))
    pair = ("TMIN_Change", "PRCP_Change")
    terms = analysis_jobs.ols_coefficients(spark, sf0001, changes, pair).select("term").distinct().collect()
    assert {r.term for r in terms} == {"Intercept", *pair}


def test_saving_the_model_again_replaces_it(spark, sf0001):
    first = analysis_jobs.save_model(spark, sf0001).count()
    assert analysis_jobs.save_model(spark, sf0001).count() == first == spark.table("value_change_model").count() > 0


def test_report_summarises_every_commodity_with_changes(spark, sf0001):
    changes = analysis_jobs.county_changes(spark, sf0001)
    counties = {r.Commodity: r["count"] for r in changes.groupBy("Commodity").count().collect()}
    report = analysis_jobs.commodity_report(spark, sf0001).collect()
    assert {r.Commodity: r.counties for r in report} == counties
    chosen = {(r.Commodity, r.position): r.predictor for r in analysis_jobs.select_predictors(spark, sf0001, changes).collect()}
    assert all(r.predictor1 == chosen[r.Commodity, 1] and r.predictor2 == chosen[r.Commodity, 2]
               for r in report if r.predictor1)
