"""Predictor sets, pooled effects, balanced tables, name matches and station breaks against plain computations."""

from __future__ import annotations

import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelkit.operators import balancing, names, regression
from panelkit.plans import county_jobs, weather_jobs


def least_squares(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, float]:
    design = np.column_stack([np.ones(len(y)), x])
    b = np.linalg.lstsq(design, y, rcond=None)[0]
    return b, float(((y - design @ b) ** 2).sum())


@pytest.mark.parametrize("p", [1, 3, 8])
def test_best_subsets_match_all_fits(spark, p):
    rng = np.random.default_rng(p)
    columns = [f"x{i}" for i in range(p)][::-1]
    groups = {"many": 30, "few": 5}
    rows, data = [], {}
    for g, n in groups.items():
        x = rng.normal(size=(n, p)) * 10.0 ** rng.integers(-3, 4, p) + 5
        y = x @ rng.normal(size=p) / x.std(axis=0).max() + rng.normal(size=n) + 100
        data[g] = x, y
        rows += [(g, float(b), *map(float, a)) for a, b in zip(x, y)] + [(g, None, *[1.0] * p), (g, 1.0, None, *[1.0] * (p - 1))]
    df = spark.createDataFrame(rows, ["g", "y", *columns])
    got: dict = {}
    for r in regression.best_subsets(df, ["g"], "y", columns).collect():
        got.setdefault((r.g, r["size"]), {})[r.term] = r
    for g, (x, y) in data.items():
        fits = {k: min((least_squares(x[:, s], y)[1], s) for s in itertools.combinations(range(p), k))
                for k in range(1, p + 1) if len(y) >= k + 2}
        assert {k for name, k in got if name == g} == set(fits)
        errors = {k: sse / (len(y) - k - 1) for k, (sse, _) in fits.items()}
        for k, (sse, chosen) in fits.items():
            terms, slopes = got[g, k], least_squares(x[:, chosen], y)[0]
            assert set(terms) == {"Intercept", *(columns[i] for i in chosen)}
            assert [terms[t].estimate for t in ("Intercept", *(columns[i] for i in chosen))] == pytest.approx(list(slopes), rel=1e-5)
            row = terms["Intercept"]
            assert (row.n, row.best) == (len(y), k == min(errors, key=errors.get))
            assert row.mse == pytest.approx(errors[k], rel=1e-6)
            assert row.r_square == pytest.approx(1 - sse / ((y - y.mean()) ** 2).sum(), rel=1e-6)


def test_sets_with_constant_or_collinear_members_do_not_count(spark):
    rows = [("a", float(i % 3), float(i), 2.0 * i + 1, 7.0) for i in range(9)] + [("flat", 4.0, float(i), float(i * i), 1.0) for i in range(5)]
    df = spark.createDataFrame(rows, ["g", "y", "one", "two", "same"])
    out = regression.best_subsets(df, ["g"], "y", ["same", "two", "one"]).collect()
    assert {(r.g, r["size"], r.term) for r in out if r.term != "Intercept"} == {
        ("a", 1, "one"), ("flat", 1, "one"), ("flat", 2, "one"), ("flat", 2, "two")}
    assert all(r.r_square is None and r.best == (r["size"] == 1) for r in out if r.g == "flat")


def test_pooled_effects_match_the_full_design(spark):
    rng = np.random.default_rng(2)
    n, groups = 60, rng.integers(0, 4, 60)
    cluster, x = rng.integers(0, 12, n), rng.normal(size=(n, 2))
    y = x @ [2.0, -1.0] + groups * 10 + rng.normal(size=n)
    df = spark.createDataFrame([(f"g{g}", int(c), float(v), float(a), float(b)) for g, c, v, (a, b) in zip(groups, cluster, y, x)],
                               ["g", "c", "y", "a", "b"])
    design = np.column_stack([x, *[groups == g for g in range(4)]]).astype(float)
    inverse = np.linalg.inv(design.T @ design)
    slopes = inverse @ design.T @ y
    scores = np.array([(design[cluster == c] * (y - design @ slopes)[cluster == c, None]).sum(axis=0) for c in set(cluster)])
    size = len(set(cluster))
    errors = np.sqrt(np.diag(inverse @ scores.T @ scores @ inverse) * size / (size - 1) * (n - 1) / (n - 6))
    for frame in (df, df.withColumn("y", F.col("y") + F.when(F.col("g") == "g1", 50.0).otherwise(0.0))):
        out = {r.predictor: r for r in regression.pooled_effects(frame, "g", "c", "y", ["a", "b"]).collect()}
        assert [out[k].estimate for k in "ab"] == pytest.approx(list(slopes[:2]))
        assert [out[k].std_error for k in "ab"] == pytest.approx(list(errors[:2]))
        assert (out["a"].n, out["a"].clusters) == (n, size) and 0 <= out["b"].p_value < 0.05
    empty = regression.pooled_effects(df.limit(0), "g", "c", "y", ["a", "b"]).collect()
    assert [tuple(r) for r in empty] == [("a", 0, 0, None, None, None, None), ("b", 0, 0, None, None, None, None)]


def test_balanced_tables_meet_all_totals():
    rng = np.random.default_rng(7)
    for density in (0.08, 0.3, 1.0):
        row, column = np.nonzero(rng.random((40, 25)) < density)
        row, column = (np.unique(a, return_inverse=True)[1] for a in (row, column))
        actual = np.round(10 ** rng.uniform(0.5, 9, len(row)))
        totals = np.bincount(row, actual), np.bincount(column, actual)
        x = balancing.fit_factors(row, column, *totals)
        assert (x > 0).all()
        assert np.bincount(row, x) == pytest.approx(totals[0], rel=1e-8)
        assert np.bincount(column, x) == pytest.approx(totals[1], rel=1e-8)
        alone = (np.bincount(row)[row] == 1) | (np.bincount(column)[column] == 1)
        assert x[alone] == pytest.approx(actual[alone], rel=1e-7)


def test_withheld_sales_of_a_state(spark):
    sales = spark.createDataFrame([(2017, 1001, "CORN", None), (2017, 1001, "HAY", None), (2017, 1003, "CORN", None),
                                   (2017, 1003, "HAY", None), (2017, 1003, "EGGS", 5.0), (2012, 2001, "CORN", None)],
                                  "Year int, FIPS long, Commodity string, value double")
    counties = spark.createDataFrame([(2017, 1001, 30.0), (2017, 1003, 65.0), (2012, 2001, 7.0)], "Year int, FIPS long, total double")
    products = spark.createDataFrame([(2017, 1, "CORN", 60.0), (2017, 1, "HAY", 30.0), (2017, 1, "EGGS", 5.0), (2012, 2, "CORN", 7.0)],
                                     "Year int, state long, Commodity string, total double")
    got = {tuple(r)[:3]: r.estimate for r in county_jobs.withheld_sales(sales, counties, products).collect()}
    assert got == pytest.approx({(2017, 1001, "CORN"): 20.0, (2017, 1001, "HAY"): 10.0, (2017, 1003, "CORN"): 40.0,
                                 (2017, 1003, "HAY"): 20.0, (2012, 2001, "CORN"): 7.0})


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_closest_names_match_all_pairs(spark):
    """The names are made up."""
    known = [("a", n, i) for i, n in enumerate(["dunford", "danford", "peña alta", "st. mary", "x", "", "ost", "oak", "oak"])] + [("b", "zz", 99)]
    lost = [("a", n) for n in ["dnford", "pena alta", "pñea alta", "q", "", "st mary's", "wwwwwwww", "ko", "dunfordshire", "oa"]] + [("b", "a"), ("c", "oak")]
    got = {(r.s, r.n): (r.distance, r.candidates, r.id) for r in names.closest_names(
        spark.createDataFrame(lost + lost[:2], "s string, n string"), spark.createDataFrame(known, "s string, n string, id long"), "s", "n", "id").collect()}
    want = {}
    for s, n in lost:
        near = sorted((edits(n, k), i) for scope, k, i in known if scope == s)
        want[s, n] = (near[0][0], sum(d == near[0][0] for d, _ in near), near[0][1]) if near else (None, 0, None)
    assert got == want


def test_a_station_that_moved_is_found(spark):
    weather = [10.0, 14.0, 9.0, 12.0, 13.0, 8.0, 11.0]
    rows = [(1, s, "TAVG", 2010 + i, v + base + (3.0 if s == "moved" and i >= 4 else 0.0))
            for s, base in (("moved", 0.0), ("high", -5.0), ("low", 2.0)) for i, v in enumerate(weather)]
    rows += [(2, "alone", "TAVG", 2010 + i, v) for i, v in enumerate(weather)] + [(3, s, "TAVG", 2010 + i, v) for s in "ab" for i, v in enumerate(weather)]
    out = {(r.FIPS, r.station): r for r in weather_jobs.series_breaks(spark.createDataFrame(
        rows, "FIPS long, station string, datatype string, year int, value double")).collect()}
    assert set(out) == {(1, "moved"), (1, "high"), (1, "low"), (3, "a"), (3, "b")}
    moved = out[1, "moved"]
    assert (moved.years, moved.break_year, moved.score) == (7, 2014, pytest.approx(6.0)) and moved.shift == pytest.approx(3.0)
    assert all(r.score is None and r.break_year is None and r["shift"] is None for (fips, _), r in out.items() if fips == 3)


def test_effects_add_up_to_each_change(spark, sf001):
    rows = county_jobs.shift_share(spark, sf001)
    total = F.col("state_effect") + F.col("commodity_effect") + F.col("local_effect")
    assert rows.count() > 0 and rows.where(F.abs(total - F.col("current_sales") + F.col("base_sales")) > 1e-3).count() == 0
    state = F.floor(F.col("FIPS") / 1000)
    sums = rows.groupBy(state.alias("state")).agg(F.sum("commodity_effect").alias("s"), F.sum("base_sales").alias("b"))
    assert sums.where(F.abs("s") > 1e-9 * F.col("b")).count() == 0
