"""Raw annual-climate API responses: parsing, usability and flattening.

Each ``weather_responses`` row is one fetch of one region. Its payload is parsed
once with an explicit schema (:data:`~panelkit.sources.schemas.WEATHER_PAYLOAD`)
so a malformed body yields nulls instead of failing the job. A fetch is
*usable* when the payload is a JSON object whose ``results`` array is non-empty.
Failed fetches are listed with a reason and never stop the others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelkit.functions.text import extract_year
from panelkit.sources.schemas import WEATHER_PAYLOAD


def spread(responses: DataFrame) -> DataFrame:
    """Spread responses over all cores before the CPU-heavy payload parse.

    A few large row groups can arrive as fewer scan partitions than the cluster
    has cores; then a round-robin repartition of the raw rows is cheaper than
    parsing on a few cores. With enough scan partitions the input is left as is.
    Apply it to a table scan: counting its partitions only plans the scan.
    """
    cores = responses.sparkSession.sparkContext.defaultParallelism
    if responses.rdd.getNumPartitions() < cores:
        return responses.repartition(cores)
    return responses


def parse_payload(payload: Column | str) -> Column:
    """The payload as a struct of ``metadata`` and ``results``; null fields when malformed."""
    p = F.col(payload) if isinstance(payload, str) else payload
    return F.from_json(p, WEATHER_PAYLOAD, {"mode": "PERMISSIVE"})


def usable(parsed: Column) -> Column:
    """True when the parsed payload carries at least one result record."""
    return F.coalesce(F.size(parsed["results"]) > 0, F.lit(False))


def failure_reason(payload: Column | str, parsed: Column) -> Column:
    """Why a fetch is unusable: ``null``, ``unparsable`` or ``no results``; null when usable."""
    p = F.col(payload) if isinstance(payload, str) else payload
    # json_object_keys is null unless the text is a well-formed JSON object.
    is_object = F.json_object_keys(p).isNotNull()
    return (F.when(p.isNull(), F.lit("null"))
            .when(~is_object, F.lit("unparsable"))
            .when(~usable(parsed), F.lit("no results")))


def with_parsed(responses: DataFrame, payload: str = "payload") -> DataFrame:
    """Add the parsed payload (``_parsed``) and the ``usable`` flag."""
    return (responses.withColumn("_parsed", parse_payload(payload))
            .withColumn("usable", usable(F.col("_parsed"))))


def failed_payloads(responses: DataFrame, key: str = "FIPS", payload: str = "payload") -> DataFrame:
    """One row per unusable fetch with its reason; usable fetches are not touched."""
    parsed = parse_payload(payload)
    reason = failure_reason(payload, parsed)
    return (responses.select(key, "requested_at", "fetched_at", "http_status",
                             reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def flatten_observations(responses: DataFrame, key: str = "FIPS", payload: str = "payload",
                         keep: tuple[str, ...] = ("fetched_at",)) -> DataFrame:
    """One row per result record of every usable fetch, repeats kept.

    Columns: ``key``, the ``keep`` columns of the fetch, ``date``, ``year``,
    ``datatype``, ``station`` and ``value`` (double, null when absent or not a number).
    """
    fetches = (responses
               .select(key, *keep, parse_payload(payload)["results"].alias("results"))
               .where(F.size("results") > 0))
    return records_of(fetches, key, keep)


def latest_usable_fetches(responses: DataFrame, key: str = "FIPS", payload: str = "payload") -> DataFrame:
    """Each region's usable fetch with the greatest ``requested_at`` (arrival order ignored).

    Returns ``key``, ``requested_at``, ``fetched_at`` and the parsed ``results``.
    Every payload is parsed once; a grouped ``max_by`` keeps one candidate per
    region in each partition before the shuffle (map-side), so the shuffle moves
    at most one parsed response per region and partition.
    """
    parsed = (responses
              .select(key, "requested_at", "fetched_at", parse_payload(payload)["results"].alias("results"))
              .where(F.size("results") > 0))
    best = F.max_by(F.struct("requested_at", "fetched_at", "results"), F.col("requested_at"))
    return parsed.groupBy(key).agg(best.alias("_latest")).select(key, "_latest.*")


def records_of(fetches: DataFrame, key: str = "FIPS", keep: tuple[str, ...] = ("fetched_at",)) -> DataFrame:
    """One row per parsed result record of each fetch (``results`` column), typed."""
    records = fetches.select(key, *keep, F.inline("results"))
    value = F.when(F.trim("value").rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"),
                   F.trim("value").try_cast("double"))
    return records.select(key, *keep, "date", extract_year("date").alias("year"),
                          "datatype", "station", value.alias("value"))


def latest_observations(responses: DataFrame, key: str = "FIPS", payload: str = "payload") -> DataFrame:
    """Flattened records of each region's latest usable fetch."""
    return records_of(latest_usable_fetches(responses, key, payload), key)


def fetch_status(responses: DataFrame, regions: DataFrame, key: str = "FIPS",
                 payload: str = "payload") -> DataFrame:
    """Per region of ``regions``: fetch counts, status, last usable request and truncation.

    ``truncated`` compares the response's reported record ``count`` with the
    records it actually holds, for the latest usable fetch.
    """
    parsed = parse_payload(payload)
    per_fetch = responses.select(
        key, "requested_at", usable(parsed).alias("usable"),
        (F.coalesce(parsed["metadata"]["resultset"]["count"], F.lit(0))
         > F.coalesce(F.size(parsed["results"]), F.lit(0))).alias("_cut"))
    per_region = per_fetch.groupBy(key).agg(
        F.count(F.lit(1)).alias("fetches"),
        F.count_if("usable").alias("usable"),
        F.max(F.when(F.col("usable"), F.col("requested_at"))).alias("last_usable_at"),
        F.max_by(F.col("_cut"), F.when(F.col("usable"), F.col("requested_at"))).alias("truncated"))
    out = regions.select(key).distinct().join(per_region, key, "left")
    fetches = F.coalesce(F.col("fetches"), F.lit(0)).cast("long")
    n_usable = F.coalesce(F.col("usable"), F.lit(0)).cast("long")
    status = (F.when(n_usable > 0, F.lit("usable"))
              .when(fetches > 0, F.lit("failed"))
              .otherwise(F.lit("missing")))
    return out.select(key, fetches.alias("fetches"), n_usable.alias("usable"), status.alias("status"),
                      "last_usable_at",
                      F.when(n_usable > 0, F.col("truncated")).alias("truncated"))


def refetch_plan(responses: DataFrame, regions: DataFrame, key: str = "FIPS", payload: str = "payload",
                 limit: int = 1000) -> DataFrame:
    """Requests that would complete each region: ``key``, ``offset``, ``limit``, ``reason``, ``missing_records``.

    A usable fetch holds one run of record positions. Each run is reduced to what no earlier
    one covers, so the runs do not overlap, and is then counted page by page. What a page
    lacks of the total that the latest usable fetch reports is still missing.
    """
    parsed = parse_payload(payload)
    about = parsed["metadata"]["resultset"]
    fetches = responses.select(
        key, "requested_at", F.coalesce(about["offset"], F.lit(1)).alias("_first"),
        F.coalesce(F.size(parsed["results"]), F.lit(0)).alias("_n"), about["count"].alias("_count"))
    ok = F.col("_n") > 0
    totals = fetches.groupBy(key).agg(
        F.count_if(ok).alias("_usable"),
        F.max_by(F.coalesce("_count", F.lit(0)), F.when(ok, F.col("requested_at"))).alias("_total"))
    runs = fetches.where(ok).select(key, F.greatest("_first", F.lit(1)).alias("_first"),
                                    (F.col("_first") + F.col("_n") - 1).alias("_last")).distinct()
    before = Window.partitionBy(key).orderBy("_first", "_last").rowsBetween(Window.unboundedPreceding, -1)
    fresh = (runs.withColumn("_first", F.greatest("_first", F.max("_last").over(before) + 1))
             .where(F.col("_first") <= F.col("_last")))

    def page(position: str) -> Column:
        return F.floor((F.col(position) - 1) / limit)

    start = F.col("_page") * limit + 1
    end = F.least(start + limit - 1, "_total")
    pieces = fresh.select("*", F.explode(F.sequence(page("_first"), page("_last"))).alias("_page"))
    # The last page is cut at the total, so covered positions are counted beside it.
    wanted = totals.where("_total > 0").select(
        key, "_total", F.explode(F.sequence(F.lit(0).cast("long"), page("_total"))).alias("_page"))
    inside = F.when(F.col("_last").isNotNull(),
                    F.greatest(F.least("_last", end) - F.greatest("_first", start) + 1, F.lit(0)))
    cut = (wanted.join(pieces, [key, "_page"], "left").groupBy(key, "_page", "_total")
           .agg(F.coalesce(F.sum(inside), F.lit(0)).alias("_held"))
           .select(key, start.alias("offset"), (end - start + 1 - F.col("_held")).alias("missing_records"))
           .where("missing_records > 0"))
    known = regions.select(key).distinct()
    never = known.join(totals, key, "left").where(F.coalesce("_usable", F.lit(0)) == 0).select(
        key, F.lit(1).cast("long").alias("offset"),
        F.when(F.col("_usable").isNull(), "never fetched").otherwise("failed").alias("reason"),
        F.lit(None).cast("long").alias("missing_records"))
    return (cut.join(known, key, "left_semi").withColumn("reason", F.lit("cut off")).unionByName(never)
            .select(key, "offset", F.lit(limit).alias("limit"), "reason", "missing_records"))
