"""Weather responses: failure reasons, latest usable fetch, panel imputation and the
restartable stream. All payloads here are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

from panelkit.plans.weather import build_weather_panel
from panelkit.sources import weather as ws
from panelkit.sources.schemas import WEATHER_RESPONSES
from panelkit.streaming.weather_ingest import WeatherIngest

T0 = dt.datetime(2020, 2, 3, 12, 0, 0)


def payload(records, count=None):
    return json.dumps({"metadata": {"resultset": {"offset": 1, "count": count or len(records), "limit": 1000}},
                       "results": [{"date": f"{y}-01-01T00:00:00", "datatype": d, "station": s,
                                    "attributes": ",,", "value": v} for y, d, s, v in records]})


def responses(spark, rows):
    return spark.createDataFrame(rows, WEATHER_RESPONSES)


def at(hours):
    return T0 + dt.timedelta(hours=hours)


def sample_rows():
    return [
        # region 1: a good fetch, then a newer good fetch that arrived earlier (late delivery).
        (1, at(0), at(500), 200, payload([(2012, "TAVG", "S1", 10.0), (2017, "TAVG", "S1", 12.0)])),
        (1, at(2), at(3), 200, payload([(2012, "TAVG", "S1", 11.0), (2012, "TAVG", "S2", 13.0),
                                        (2017, "PRCP", "S1", "n/a")], count=1200)),
        # region 2: only failures.
        (2, at(1), at(1), 429, "rate limit exceeded"),
        (2, at(2), at(2), 200, "{}"),
        (2, at(3), at(3), 200, '{"results":[]}'),
        (2, at(4), at(4), 503, None),
        (2, at(5), at(5), 200, "<html><body>error</body></html>"),
        # region 3: a failure after a good fetch does not hide it.
        (3, at(0), at(0), 200, payload([(2013, "TMAX", "S9", 30.5)])),
        (3, at(9), at(9), 503, ""),
    ]


def test_failure_reasons(spark):
    out = {(r.FIPS, r.requested_at): r.reason for r in ws.failed_payloads(responses(spark, sample_rows())).collect()}
    assert out == {(2, at(1)): "unparsable", (2, at(2)): "no results", (2, at(3)): "no results",
                   (2, at(4)): "null", (2, at(5)): "unparsable", (3, at(9)): "unparsable"}


def test_latest_usable_fetch_by_request_time(spark):
    obs = ws.latest_observations(responses(spark, sample_rows())).collect()
    got = sorted((r.FIPS, r.year, r.datatype, r.station, r.value) for r in obs)
    assert got == [(1, 2012, "TAVG", "S1", 11.0), (1, 2012, "TAVG", "S2", 13.0), (1, 2017, "PRCP", "S1", None),
                   (3, 2013, "TMAX", "S9", 30.5)]


def test_fetch_status(spark):
    regions = spark.createDataFrame([(1,), (2,), (3,), (4,)], "FIPS bigint")
    out = {r.FIPS: (r.fetches, r.usable, r.status, r.last_usable_at, r.truncated)
           for r in ws.fetch_status(responses(spark, sample_rows()), regions).collect()}
    assert out == {1: (2, 2, "usable", at(2), True), 2: (5, 0, "failed", None, None),
                   3: (2, 1, "usable", at(0), False), 4: (0, 0, "missing", None, None)}


def test_panel_pads_and_imputes(spark):
    regions = spark.createDataFrame([(1,), (2,), (3,)], "FIPS bigint")
    panel = build_weather_panel(responses(spark, sample_rows()), regions,
                                measures=["TAVG", "PRCP"]).collect()
    got = {(r.FIPS, r.year): (r.TAVG, r.PRCP) for r in panel}
    # Region 1 2012 TAVG is the mean of 11 and 13; the only other value pools to a median of 12.
    assert got == {(1, 2012): (12.0, None), (1, 2017): (12.0, None), (2, 2012): (12.0, None),
                   (2, 2017): (12.0, None), (3, 2012): (12.0, None), (3, 2017): (12.0, None)}


def _write(spark, folder, name, rows):
    responses(spark, rows).coalesce(1).write.parquet(os.path.join(folder, name))


def test_stream_survives_restart_and_late_rows(spark):
    rows = sample_rows()
    src = tempfile.mkdtemp(prefix="weather-src-")
    root = tempfile.mkdtemp(prefix="weather-ingest-")
    inbox = os.path.join(src, "inbox")
    os.makedirs(inbox)
    # First delivery: region 1's newer fetch and some failures.
    for i, part in enumerate([[rows[1], rows[2]], [rows[3], rows[7]]]):
        responses(spark, part).coalesce(1).write.mode("append").parquet(inbox)
    first = WeatherIngest(spark, root).run_available(inbox, max_files_per_trigger=1)
    assert sorted(r.value for r in first.where("FIPS = 1").collect() if r.value is not None) == [11.0, 13.0]
    # Restart with new files: region 1's older fetch arrives late and must not win.
    responses(spark, [rows[0], rows[4], rows[5]]).coalesce(1).write.mode("append").parquet(inbox)
    responses(spark, [rows[6], rows[8]]).coalesce(1).write.mode("append").parquet(inbox)
    ingest = WeatherIngest(spark, root)
    final = ingest.run_available(inbox, max_files_per_trigger=1)
    expected = ws.latest_observations(responses(spark, rows)).select(*final.columns)
    assert sorted(map(repr, final.collect())) == sorted(map(repr, expected.collect()))
    assert ingest.quarantine().count() == 6
    # A further fetch of region 1 rewrites its bucket only.
    before = ingest.bucket_folders()
    late = (rows[1][0], rows[1][1] + dt.timedelta(days=9), *rows[1][2:])
    responses(spark, [late]).coalesce(1).write.mode("append").parquet(inbox)
    again = ingest.run_available(inbox)
    after = ingest.bucket_folders()
    assert len(before) > 1 and sum(before[b] != after[b] for b in after) == 1
    assert again.count() == final.count()


def test_refetch_plan_counts_what_overlapping_pages_leave(spark):
    def fetch(fips, minute, offset, n, count):
        results = [{"date": "2012-01-01", "datatype": "TAVG", "station": "A", "value": 1}] * n
        body = {"metadata": {"resultset": {"offset": offset, "count": count, "limit": 10}}, "results": results}
        at = dt.datetime(2020, 2, 1, 0, minute)
        return fips, at, at, 200, json.dumps(body)

    at = dt.datetime(2020, 2, 1)
    rows = [fetch(1, 0, 1, 10, 35), fetch(1, 1, 6, 8, 35), fetch(1, 1, 6, 8, 35),  # holds 1 to 13 of 35
            fetch(2, 0, 1, 5, 5), (3, at, at, 503, "oops")]
    responses = spark.createDataFrame(
        rows, "FIPS long, requested_at timestamp, fetched_at timestamp, http_status int, payload string")
    regions = spark.createDataFrame([(i,) for i in range(1, 5)], "FIPS long")
    plan = ws.refetch_plan(responses, regions, limit=10)
    assert sorted(map(tuple, plan.collect())) == [
        (1, 11, 10, "cut off", 7), (1, 21, 10, "cut off", 10), (1, 31, 10, "cut off", 5),
        (3, 1, 10, "failed", None), (4, 1, 10, "never fetched", None)]
