"""Table operators on small hand-built tables, with repeated rows, nulls and ties."""

from __future__ import annotations

from pyspark.sql import functions as F

from panelkit.operators import clean, joins, reshape
from panelkit.operators.median import exact_medians, fill_with_medians
from panelkit.operators.ordering import row_positions


def test_dedupe_first_keeps_one_and_returns_the_rest(spark):
    rows = [  # (key, domain, item, value, note)
        (1, "AREA", "A", 5.0, "x"), (1, "TOTAL", "B", 1.0, "x"), (1, "TOTAL", "A", 2.0, "x"),
        (1, "TOTAL", "A", 3.0, "x"), (1, "TOTAL", "A", 3.0, "x"), (2, "TOTAL", "A", None, "y"),
        (2, "TOTAL", "A", 4.0, None), (2, "TOTAL", "A", 4.0, "z"), (3, "AREA", "C", None, None),
    ]
    df = spark.createDataFrame(rows, "k int, domain string, item string, value double, note string")
    order = [F.when(F.col("domain") == "TOTAL", 0).otherwise(1), F.col("item"),
             F.col("value").isNull(), -F.col("value")]
    for parts in (1, 4):
        kept, removed = reshape.dedupe_first(df.repartition(parts), ["k"], order)
        kept_rows = sorted(tuple(r) for r in kept.collect())
        assert kept_rows == [(1, "TOTAL", "A", 3.0, "x"), (2, "TOTAL", "A", 4.0, "z"),
                             (3, "AREA", "C", None, None)]
        assert removed.count() == len(rows) - 3
        together = sorted(map(repr, [tuple(r) for r in kept.unionByName(removed).collect()]))
        assert together == sorted(map(repr, rows))


def test_exact_median_matches_definition(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, None), (3.0, None), (10.0, None), (None, None)],
                               "a double, b double")
    med = {r.measure: r.median for r in exact_medians(df, ["a", "b"]).collect()}
    assert med == {"a": 2.5, "b": 5.0}
    filled = fill_with_medians(df, ["a", "b"]).collect()
    assert sorted(r.a for r in filled) == [1.0, 2.0, 2.5, 3.0, 10.0]
    empty = spark.createDataFrame([(None,)], "c double")
    assert exact_medians(empty, ["c"]).first().median is None


def test_exact_median_large_pool(spark):
    import numpy as np
    values = np.random.default_rng(7).normal(size=20001).round(3)
    df = spark.createDataFrame([(float(v),) for v in values], "x double").repartition(8)
    got = exact_medians(df, ["x"]).first().median
    assert got == float(np.median(values))
    df2 = df.where(F.col("x") != float(values[0]))
    assert exact_medians(df2, ["x"]).first().median == float(np.median(values[values != values[0]]))


def test_pad_missing_keys_adds_only_absent_pairs(spark):
    wide = spark.createDataFrame([(1, 2012, 1.0), (2, 2017, 2.0), (9, 2012, 3.0), (1, 2013, 4.0)],
                                 "FIPS int, year int, m double")
    universe = spark.createDataFrame([(1,), (2,), (3,), (3,)], "FIPS int")
    out = reshape.pad_missing_keys(wide, universe, "FIPS", "year", [2012, 2017])
    got = sorted(tuple(r) for r in out.collect())
    assert got == [(1, 2012, 1.0, False), (1, 2017, None, True), (2, 2012, None, True),
                   (2, 2017, 2.0, False), (3, 2012, None, True), (3, 2017, None, True)]


def test_filter_with_fallback(spark):
    df = spark.createDataFrame([(1, 2012), (1, 2013), (2, 2013), (2, 2016), (2, 2015), (3, 2011)],
                               "k int, year int")
    out = clean.filter_with_fallback(df, "k", "year", [2012, 2017], [2013, 2016])
    assert sorted(tuple(r) for r in out.collect()) == [(1, 2012, False), (2, 2013, True), (2, 2016, True)]


def test_frequencies_cumulative(spark):
    df = spark.createDataFrame([("b",), ("a",), ("b",), (None,), ("c",)], "v string")
    rows = {r.value: r for r in reshape.frequencies(df).collect()}
    assert rows["a"]["count"] == 1 and rows["b"]["cum_count"] == 3
    assert rows["c"]["cum_percent"] == 100.0 and rows["b"]["percent"] == 50.0


def test_class_summary_total_is_not_a_null_class(spark):
    df = spark.createDataFrame([(2012, "A", 1.0), (2012, "A", None), (2012, "B", 3.0), (2017, "A", 5.0),
                                (2012, None, 7.0)], "Year int, c string, v double")
    out = {(r.Year, r.c, r.is_total): (r.rows, r.n, r.mean, r.total)
           for r in reshape.class_summary(df, ["Year"], "c", "v").collect()}
    assert out == {(2012, "A", False): (2, 1, 1.0, 1.0), (2012, "B", False): (1, 1, 3.0, 3.0),
                   (2012, None, True): (3, 2, 2.0, 4.0), (2017, "A", False): (1, 1, 5.0, 5.0),
                   (2017, None, True): (1, 1, 5.0, 5.0)}


def test_unpivot_and_pivot_round_trip(spark):
    wide = spark.createDataFrame([(1, "1,000", None), (2, "5", "7")], "id int, POP_ESTIMATE_2012 string, "
                                 "POP_ESTIMATE_2017 string")
    long = reshape.unpivot_periods(wide, ["id"], ["POP_ESTIMATE_2012", "POP_ESTIMATE_2017"], "est")
    assert long.count() == 4
    assert sorted(r.year for r in long.collect()) == [2012, 2012, 2017, 2017]
    back = reshape.pivot_mean(long.withColumn("x", F.col("est").try_cast("double"))
                              .withColumn("y", F.col("year").cast("string")),
                              ["id"], "y", ["2012", "2017"], "x")
    assert {r.id: (r["2012"], r["2017"]) for r in back.collect()} == {1: (None, None), 2: (5.0, 7.0)}


def test_union_by_name_keeps_duplicates(spark):
    a = spark.createDataFrame([(1, "x"), (1, "x")], "id int, Area_Name string")
    b = spark.createDataFrame([(1, 2.0)], "id int, rate double")
    out = reshape.union_by_name([a, b])
    assert out.count() == 3 and set(out.columns) == {"id", "Area_Name", "rate"}


def test_join_ignore_case_unicode_and_blanks(spark):
    left = spark.createDataFrame([("PEÑA ALTA ", "STATE"), ("other", "STATE"), (None, "STATE")],
                                 "county string, state string")
    right = spark.createDataFrame([(" Peña Alta", "state", 7)], "name string, st string, code int")
    out = joins.join_ignore_case(left, right, [("county", "name"), ("state", "st")])
    assert [r.code for r in out.collect()] == [7]


def test_period_change_rounds_and_drops_one_period_keys(spark):
    df = spark.createDataFrame([(1, 2012, 10.0), (1, 2017, 13.03), (2, 2012, 0.0), (2, 2017, 5.0),
                                (3, 2017, 1.0)], "k int, year int, m double")
    out = {r.k: r.m_Change for r in joins.period_change(df, ["k"], "year", 2012, 2017, ["m"]).collect()}
    assert out == {1: 30.4, 2: None}


def test_row_positions_is_total_and_stable(spark):
    df = spark.range(0, 1000).select((F.col("id") % 7).alias("g"), (-F.col("id")).alias("v")).repartition(5)
    out = row_positions(df, ["v"], ["g"], name="pos")
    got = out.collect()
    by_group = {}
    for r in got:
        by_group.setdefault(r.g, []).append((r.v, r.pos))
    for rows in by_group.values():
        rows.sort()
        assert [p for _, p in rows] == list(range(1, len(rows) + 1))


def test_keys_with_period_and_missing_keys(spark):
    df = spark.createDataFrame([(1, 2012), (1, 2013), (2, 2017), (2, 2017)], "k int, year int")
    assert joins.keys_with_period(df, "k", "year", 2012).count() == 2
    universe = spark.createDataFrame([(1,), (2,), (3,)], "k int")
    assert sorted(r.k for r in joins.missing_keys(universe, df, "k", "year", 2017).collect()) == [1, 3]


def test_dedupe_returns_removed_rows_of_null_keys(spark):
    df = spark.createDataFrame([(None, 2), (None, 1), (1, 5)], "k int, v int")
    kept, removed = reshape.dedupe_first(df, ["k"], [F.col("v")])
    assert sorted(map(str, kept.collect())) == ["Row(k=1, v=5)", "Row(k=None, v=1)"]
    assert [tuple(r) for r in removed.collect()] == [(None, 2)]
