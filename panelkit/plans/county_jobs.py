"""County figures straight from the census extract: history, prices, withheld cells, farm types.

All numbers are read from county rows by region code, without geography or indicators.
Where the extract repeats a figure with different values, the largest one counts, so
repeated rows change nothing.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelkit.functions.numeric import pct_change, ratio
from panelkit.functions.text import digits_to_int, parse_data_item, parse_number
from panelkit.operators.balancing import balanced_estimates
from panelkit.operators.joins import name_key
from panelkit.operators.names import closest_names
from panelkit.plans.census import fips_code
from panelkit.session import materialize
from panelkit.sources.tables import Tables

SALES = "SALES, MEASURED IN $"
#: Commodities that add up others.
GRAND_TOTALS = ("COMMODITY TOTALS", "CROP TOTALS", "ANIMAL TOTALS")


def county_numbers(census: DataFrame) -> DataFrame:
    """County rows with a region code and a number, as ``FIPS``, ``value`` and the descriptors."""
    return (census.where(F.col("Geo_Level") == "COUNTY")
            .select("Year", fips_code("State_ANSI", "County_ANSI").alias("FIPS"), F.trim("Commodity").alias("Commodity"),
                    F.trim("Data_Item").alias("Data_Item"), "Domain", "Domain_Category",
                    parse_number("Value").alias("value"))
            .where(F.col("FIPS").isNotNull() & F.col("value").isNotNull()))


def census_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every county figure through all censuses, with its change since the last one that reported it.

    Nearly every figure is a group of its own, so grouping them before the shuffle would only fill
    memory. They are dealt and sorted once instead, the largest of a year first, and both windows use that order.
    """
    series = ["FIPS", "Data_Item", "Domain", "Domain_Category"]
    w = Window.partitionBy(*series).orderBy("Year")
    largest_first = Window.partitionBy(*series).orderBy("Year", F.desc("value"))
    yearly = (county_numbers(Tables(spark, data_dir).ag_census).select(*series, "Year", "value")
              .withColumn("above", F.lag("Year").over(largest_first))
              .where(~F.col("above").eqNullSafe(F.col("Year"))).drop("above"))
    rows = yearly.select("*", F.lag("Year").over(w).alias("previous_year"), F.lag("value").over(w).alias("previous_value"),
                         F.first("value").over(w).alias("first_value"))
    growth = F.pow(F.col("value") / F.col("previous_value"), 1.0 / (F.col("Year") - F.col("previous_year")))
    return rows.select(
        *series, "Year", "value", "previous_year", "previous_value",
        pct_change("previous_value", "value").alias("change_pct"),
        F.when((F.col("value") > 0) & (F.col("previous_value") > 0), (growth - 1) * 100).alias("annual_pct"),
        (ratio("value", "first_value") * 100).alias("first_pct"))


def price_quantity_split(spark: SparkSession, data_dir: str, base: int = 2012, current: int = 2017) -> DataFrame:
    """Each county's change in sales dollars between two censuses, split into prices and quantities.

    A price is dollars per unit sold or produced. Each effect weighs one factor's change
    with the mean of the other, so the two add up to the whole change.
    """
    def latest(year: int) -> Column:
        return F.max(F.when(F.col("Year") == year, F.col("value")))

    # The greedy first part ends at the last " - ".
    parts = r"(?s)^(.*) - (.*)\z"
    quantity = r"(?s)^(SALES|PRODUCTION), MEASURED IN ([^$/]+)\z"
    figures = (county_numbers(Tables(spark, data_dir).ag_census)
               .where((F.col("Domain") == "TOTAL") & F.col("Year").isin(base, current) & F.col("Data_Item").rlike(parts))
               .select("FIPS", "Year", "value", F.regexp_extract("Data_Item", parts, 1).alias("item"),
                       F.regexp_extract("Data_Item", parts, 2).alias("measure"))
               .where((F.col("measure") == SALES) | F.col("measure").rlike(quantity))
               .groupBy("FIPS", "item", "measure").agg(latest(base).alias("base"), latest(current).alias("current"))
               .where(F.col("base").isNotNull() & F.col("current").isNotNull()))
    values = figures.where(F.col("measure") == SALES).select(
        "FIPS", "item", F.col("base").alias("base_value"), F.col("current").alias("current_value"))
    quantities = figures.where((F.col("measure") != SALES) & (F.col("base") > 0) & (F.col("current") > 0)).select(
        "FIPS", "item", F.regexp_extract("measure", quantity, 1).alias("basis"),
        F.regexp_extract("measure", quantity, 2).alias("unit"),
        F.col("base").alias("base_quantity"), F.col("current").alias("current_quantity"))
    v0, v1, q0, q1 = (F.col(c) for c in ("base_value", "current_value", "base_quantity", "current_quantity"))
    return values.join(quantities, ["FIPS", "item"]).select(
        "FIPS", "item", "basis", "unit", v0, v1, q0, q1,
        ((v1 / q1 - v0 / q0) * (q0 + q1) / 2).alias("price_effect"),
        ((q1 - q0) * (v0 / q0 + v1 / q1) / 2).alias("quantity_effect"))


def withheld_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """An estimate of every withheld county dollar value: an even share of what the state total leaves.

    Repeated rows are reduced to one row per area first, so the window over a state's
    cell holds no more rows than the state has counties and districts.
    """
    cell = ["Year", "state", "Data_Item", "Domain", "Domain_Category"]
    text = F.trim("Value")
    county = F.col("Geo_Level") == "COUNTY"
    fips = fips_code("State_ANSI", "County_ANSI")
    rows = (Tables(spark, data_dir).ag_census
            .where(F.col("Geo_Level").isin("COUNTY", "STATE") & (parse_data_item("Data_Item")["DataUnit"] == "$"))
            .select("Year", digits_to_int("State_ANSI").alias("state"), F.trim("Data_Item").alias("Data_Item"), "Domain",
                    "Domain_Category", county.alias("county"), F.when(county, fips).alias("FIPS"),
                    F.when(county & fips.isNull(), F.col("Ag_District_Code")).alias("district"),
                    F.when(county & (text == "(Z)"), 0.0).otherwise(parse_number("Value")).alias("value"),
                    (text == "(D)").alias("hidden"))
            .where(F.col("state").isNotNull()))
    areas = rows.groupBy(*cell, "county", "FIPS", "district").agg(
        F.max("value").alias("value"), F.max("hidden").alias("hidden"))
    withheld = F.col("county") & F.col("value").isNull() & F.col("hidden")
    w = Window.partitionBy(*cell)
    totals = areas.select(
        "*", withheld.alias("is_withheld"),
        F.max(F.when(~F.col("county"), F.col("value"))).over(w).alias("state_total"),
        F.coalesce(F.sum(F.when(F.col("county"), F.col("value"))).over(w), F.lit(0.0)).alias("published"),
        F.count_if(withheld).over(w).alias("withheld"))
    left = F.col("state_total") - F.col("published")
    return totals.where(F.col("is_withheld") & F.col("FIPS").isNotNull()).select(
        "Year", "FIPS", "Data_Item", "Domain", "Domain_Category", "state_total", "published", "withheld",
        F.when(left >= 0, left / F.col("withheld")).alias("estimate"))


def product_sales(census: DataFrame) -> DataFrame:
    """Dollar sales per census year, county and product; totals over products are left out.

    A product's items overlap, so its largest one counts.
    """
    return (county_numbers(census)
            .where((F.col("Domain") == "TOTAL") & F.col("Data_Item").endswith(" - " + SALES)
                   & (F.col("value") > 0) & (F.col("Commodity") != "") & ~F.col("Commodity").isin(*GRAND_TOTALS))
            .groupBy("Year", "FIPS", "Commodity").agg(F.max("value").alias("value")))


def shift_share(spark: SparkSession, data_dir: str, base: int = 2012, current: int = 2017) -> DataFrame:
    """Each county's change in sales of a product, split into three parts.

    They are what the state's growth over all products would give, what the product's growth in
    the state adds to that, and the rest, which is the county's own.
    """
    def in_year(year: int) -> Column:
        return F.max(F.when(F.col("Year") == year, F.col("value")))

    sales = (product_sales(Tables(spark, data_dir).ag_census).groupBy("FIPS", "Commodity")
             .agg(in_year(base).alias("base_sales"), in_year(current).alias("current_sales"))
             .where(F.col("base_sales").isNotNull() & F.col("current_sales").isNotNull())
             .withColumn("state", F.floor(F.col("FIPS") / 1000)))

    def growth(name: str) -> Column:
        return (F.sum("current_sales") / F.sum("base_sales")).alias(name)

    product = sales.groupBy("state", "Commodity").agg(growth("product"), F.sum("base_sales").alias("b"), F.sum("current_sales").alias("c"))
    state = product.groupBy("state").agg((F.sum("c") / F.sum("b")).alias("whole"))
    old = F.col("base_sales")
    return sales.join(product.drop("b", "c"), ["state", "Commodity"]).join(state, "state").select(
        "FIPS", "Commodity", old, "current_sales", (old * (F.col("whole") - 1)).alias("state_effect"),
        (old * (F.col("product") - F.col("whole"))).alias("commodity_effect"),
        (F.col("current_sales") - old * F.col("product")).alias("local_effect"))


def withheld_sales(sales: DataFrame, county_totals: DataFrame, product_totals: DataFrame) -> DataFrame:
    """Estimates of all withheld sales of a state together, so that county and product totals are met.

    ``sales`` has ``Year, FIPS, Commodity, value``, null where withheld. The totals have ``total`` per ``Year, FIPS``
    and per ``Year, state, Commodity``, withheld sales included. Returns ``Year, FIPS, Commodity, estimate``.
    """
    state = F.floor(F.col("FIPS") / 1000).alias("state")
    found = balanced_estimates(sales.select("*", state), ["Year", "state"], "FIPS", "Commodity", "value",
                               county_totals.select("*", state), product_totals)
    return found.select("Year", "FIPS", "Commodity", "estimate")


def lost_county_names(census: DataFrame, geography: DataFrame) -> DataFrame:
    """For every census county name that the geography lacks, the county it most likely means.

    Names are compared without surrounding blanks or case. Combined counties, which have
    no code, are left out. ``census_rows`` counts the rows that a name would lose.
    """
    named = census.where((F.col("Geo_Level") == "COUNTY") & F.col("County").isNotNull() & F.col("County_ANSI").isNotNull())
    names = named.groupBy(name_key("State").alias("State"), name_key("County").alias("County")).agg(
        F.count(F.lit(1)).alias("census_rows"))
    known = geography.select(name_key("STATE_NAME").alias("State"), name_key("COUNTY_NAME").alias("County"), "FIPS")
    lost = materialize(names.join(known, ["State", "County"], "left_anti"))
    return lost.join(closest_names(lost, known, "State", "County", "FIPS"), ["State", "County"]).select(
        "State", "County", "census_rows", "FIPS", "distance", "candidates")


def farm_types(spark: SparkSession, data_dir: str, year: int = 2017, types: int = 5, seed: int = 1) -> DataFrame:
    """Counties grouped by the mix of products they sell, with their main product.

    A mix is a vector of shares, one place per commodity of the census; k-means groups the
    mixes. ``distance`` is measured to the mean mix of the county's own group.
    """
    sales = materialize(product_sales(Tables(spark, data_dir).ag_census).where(F.col("Year") == year).drop("Year"))
    # One name per product of the census, a list that more counties do not lengthen.
    names = [r.Commodity for r in sales.select("Commodity").distinct().orderBy("Commodity").collect()]
    whole = F.aggregate(F.map_values("sold"), F.lit(0.0), lambda total, v: total + v)
    mixes = sales.groupBy("FIPS").agg(
        F.map_from_entries(F.collect_list(F.struct("Commodity", "value"))).alias("sold")).select(
        "FIPS", F.transform(F.array(*[F.lit(n) for n in names]).cast("array<string>"),
                            lambda name: F.coalesce(F.try_element_at("sold", name), F.lit(0.0)) / whole).alias("mix"))
    distinct = mixes.select("mix").distinct().limit(types).count()
    if distinct < 2:
        found = mixes.withColumn("type", F.lit(1))
    else:
        vectors = materialize(mixes.withColumn("features", array_to_vector("mix")))
        model = KMeans(k=min(types, distinct), maxIter=200, tol=0.0, seed=seed, predictionCol="group").fit(vectors)
        found = model.transform(vectors).select("FIPS", "mix", (F.col("group") + 1).cast("int").alias("type"))
    means = found.groupBy("type").agg(F.array(*[F.avg(F.col("mix")[i]) for i in range(len(names))]).alias("centre"))
    squares = F.zip_with("mix", "centre", lambda a, b: (a - b) * (a - b))
    share = F.array_max("mix")
    return found.join(means, "type").select(
        "FIPS", "type",
        F.element_at(F.array(*[F.lit(n) for n in names]).cast("array<string>"),
                     F.array_position("mix", share).cast("int")).alias("main_commodity"),
        share.alias("main_share"), F.sqrt(F.aggregate(squares, F.lit(0.0), lambda total, v: total + v)).alias("distance"))
