"""Column functions on small hand-built rows, including odd values."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from panelkit.functions import numeric, text
from panelkit.functions.bins import PRESETS, bin_code, label_code


def one_column(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"x {dtype}")


def test_parse_number(spark):
    cases = {"1,234": 1234.0, "$5": 5.0, "(7)": -7.0, "(D)": None, "12D": None, "": None,
             None: None, "NaN": None, " 1,234,567 ": 1234567.0, "12.5%": 12.5, "-3": -3.0,
             "(Z)": None, "1.2.3": None, ".5": 0.5}
    df = one_column(spark, list(cases)).select("x", text.parse_number("x").alias("y"))
    got = {r.x: r.y for r in df.collect()}
    assert got == cases


def test_nth_token_skips_empty_tokens(spark):
    df = one_column(spark, ["--a--b-", "HAY - SALES", None]).select(
        "x", text.nth_token("x", 1).alias("first"), text.nth_token("x", -1).alias("last"),
        text.nth_token("x", 3).alias("third"))
    got = {r.x: (r.first, r.last, r.third) for r in df.collect()}
    assert got["--a--b-"] == ("a", "b", None)
    assert got["HAY - SALES"] == ("HAY", "SALES", None)
    assert got[None] == (None, None, None)


def test_parse_data_item_units(spark):
    items = {
        "HAY - SALES, MEASURED IN $": ("HAY", "SALES, MEASURED IN $", "MEASURED IN $", "$"),
        "AG LAND - ASSET VALUE, MEASURED IN $ / ACRE": (
            "AG LAND", "ASSET VALUE, MEASURED IN $ / ACRE", "MEASURED IN $ / ACRE", "ACRE"),
        "HAY - ACRES HARVESTED": ("HAY", "ACRES HARVESTED", "ACRES HARVESTED", ""),
        "CATTLE, COWS - INVENTORY, MEASURED IN HEAD": (
            "CATTLE, COWS", "INVENTORY, MEASURED IN HEAD", "MEASURED IN HEAD", "HEAD"),
    }
    parsed = text.parse_data_item("x")
    df = one_column(spark, list(items)).select("x", *[c.alias(n) for n, c in parsed.items()])
    got = {r.x: (r.Data_Item1, r.Data_Item2, r.Data_Item3, r.DataUnit) for r in df.collect()}
    assert got == items


def test_recode_units(spark):
    df = one_column(spark, ["", None, "$", "ACRE", "head"]).select("x", text.recode_units("x").alias("y"))
    assert {r.x: r.y for r in df.collect()} == {"": "Missing", None: "Missing", "$": "Dollar",
                                               "ACRE": "ACRE", "head": "head"}


def test_round_to_multiple_ties_away_from_zero(spark):
    cases = {0.3: 0.4, -0.3: -0.4, 0.7: 0.8, 12.34: 12.4, -59.95: -60.0, 0.0: 0.0, -0.05: 0.0,
             0.1: 0.2, 1e30: 1e30}
    df = one_column(spark, list(cases), "double").select("x", numeric.round_to_multiple("x", 0.2).alias("y"))
    for r in df.collect():
        assert math.isclose(r.y, cases[r.x], rel_tol=1e-12, abs_tol=1e-12), (r.x, r.y)
        if cases[r.x] == 0.0:
            assert math.copysign(1.0, r.y) == 1.0, "zero must not be negative"


def test_round_half_even(spark):
    cases = {0.125: 0.12, 1.015: 1.01, 8.345: 8.35, 2.5: 2.5, None: None}
    df = one_column(spark, list(cases), "double").select("x", numeric.round_half_even("x", 2).alias("y"))
    assert {r.x: r.y for r in df.collect()} == cases


def test_compact_currency(spark):
    cases = {950.0: "$950", 1234.0: "$1.2K", 999950.0: "$1000.0K", 3.4e6: "$3.4M", 5.6e9: "$5.6B",
             0.0: "$0", -5.0: "$-5", 2e12: "$2000000000000", 1250.0: "$1.3K", None: None}
    df = one_column(spark, list(cases), "double").select("x", numeric.compact_currency("x").alias("y"))
    assert {r.x: r.y for r in df.collect()} == cases


def test_pct_change_and_ratio(spark):
    df = spark.createDataFrame([(200.0, 250.0), (0.0, 5.0), (None, 1.0), (10.0, None)], "a double, b double")
    got = [r.p for r in df.select(numeric.pct_change("a", "b").alias("p")).collect()]
    assert got == [25.0, None, None, None]
    got = [r.q for r in df.select(numeric.ratio("b", "a").alias("q")).collect()]
    assert got == [1.25, None, None, None]


def test_extract_year_and_digits(spark):
    df = one_column(spark, ["2012-01-01T00:00:00", "x-1", None, "2017"]).select(
        "x", text.extract_year("x").alias("y"))
    assert {r.x: r.y for r in df.collect()} == {"2012-01-01T00:00:00": 2012, "x-1": None, None: None,
                                               "2017": 2017}
    df = one_column(spark, ["01", " 107 ", "1a", None]).select("x", text.digits_to_int("x").alias("y"))
    assert {r.x: r.y for r in df.collect()} == {"01": 1, " 107 ": 107, "1a": None, None: None}


def test_bins_edges_and_exceptions(spark):
    values = [-150.0, -100.0, -50.0, 0.0, 0.2, 50.0, 300.0, 3000.0, 3000.2, None]
    df = one_column(spark, values, "double").select(
        "x", bin_code("x", PRESETS["Value_Change"]).alias("code"))
    got = {r.x: r.code for r in df.collect()}
    assert got == {-150.0: None, -100.0: 1, -50.0: 1, 0.0: 2, 0.2: 3, 50.0: 3, 300.0: 4, 3000.0: 5,
                   3000.2: 6, None: None}
    df = one_column(spark, [0.0, -35.0, -40.0, -59.8, -60.0, -80.0], "double").select(
        "x", bin_code("x", PRESETS["Unemployment_Change"]).alias("code"))
    assert {r.x: r.code for r in df.collect()} == {0.0: 1, -35.0: 2, -40.0: 3, -59.8: 5, -60.0: 6, -80.0: 6}
    labels = one_column(spark, [1, 6, 7, None], "int").select(
        "x", label_code("x", PRESETS["Value_Change"].labels).alias("y"))
    assert {r.x: r.y for r in labels.collect()} == {1: "50 to 100% Decrease", 6: "> 3000% Increase",
                                                   7: None, None: None}


def test_normalize_name():
    assert text.normalize_name("CV (%)") == "CV____"
    assert text.normalize_name("Data Item") == "Data_Item"
    assert text.normalize_name("State_ANSI") == "State_ANSI"


def test_exact_mean_does_not_depend_on_order(spark):
    rows = [(v,) for v in [0.1] * 7 + [0.2] * 3]
    a = spark.createDataFrame(rows, "x double").repartition(5).agg(numeric.exact_mean("x").alias("m")).first().m
    b = spark.createDataFrame(rows[::-1], "x double").coalesce(1).agg(numeric.exact_mean("x").alias("m")).first().m
    assert a == b == 0.13
    assert spark.range(0).select(F.lit(None).cast("double").alias("x")).agg(
        numeric.exact_mean("x").alias("m")).first().m is None


def test_very_large_values_stay_in_sums_and_means(spark):
    df = spark.createDataFrame([(5.0,), (1e60,), (None,)], "x double")
    assert tuple(df.agg(numeric.money_sum("x"), numeric.exact_mean("x")).first()) == (1e60, 5e59)
    many = spark.createDataFrame([(9e39,)] * 50 + [(1.0,)], "x double")
    assert abs(many.agg(numeric.money_sum("x").alias("s")).first().s / 4.5e41 - 1) < 1e-12
    assert df.where("x is null").agg(numeric.money_sum("x").alias("s")).first().s is None


def test_a_line_end_is_no_digit(spark):
    df = one_column(spark, ["12\n", "12"]).select(text.digits_to_int("x").alias("a"), text.extract_year("x").alias("b"))
    assert {tuple(r) for r in df.collect()} == {(None, None), (12, 12)}


def test_money_sum_keeps_all_digits_and_survives_long_numbers(spark):
    rows = [(0.1234567890123,), (1e-9,), (None,), (-0.1234567890123,)]
    assert spark.createDataFrame(rows, "x double").agg(numeric.money_sum("x").alias("s")).first().s == 1e-9
    rows = [(1.25e33,), (7.0,), (-1.25e33,)]
    assert spark.createDataFrame(rows, "x double").agg(numeric.money_sum("x").alias("s")).first().s == 7.0


def test_numbers_followed_by_a_line_end_are_not_numbers(spark):
    df = spark.createDataFrame([("12\n",), ("(0)",), ("12",)], "t string")
    assert [str(r.n) for r in df.select(text.parse_number("t").alias("n")).collect()] == ["None", "0.0", "12.0"]
