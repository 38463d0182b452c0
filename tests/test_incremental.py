"""Request windows from high-water marks and the run log steps."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from aerolake.plans import incremental

AS_OF = dt.datetime(2024, 1, 31)
STATION_SCHEMA = ("station_code string, latitude decimal(9,6), longitude decimal(9,6), "
                  "datetime_first_utc timestamp_ntz, datetime_last_utc timestamp_ntz")


def _stations(spark, rows):
    return spark.createDataFrame([(c, Decimal("1.5"), Decimal("-2.25"), f, l) for c, f, l in rows], STATION_SCHEMA)


def test_measurement_windows_follow_the_mark(spark):
    st = _stations(spark, [("A_1", dt.datetime(2016, 1, 1), dt.datetime(2024, 1, 30, 23)),
                           ("B_2", dt.datetime(2016, 1, 1), dt.datetime(2024, 1, 30, 23)),
                           ("C_3", dt.datetime(2016, 1, 1), dt.datetime(2024, 1, 20))])
    sensors = spark.createDataFrame([("A_1", 1, 11, "pm25"), ("A_1", 1, 12, "pm25"), ("B_2", 2, 21, "no2"),
                                     ("C_3", 3, 31, "o3")],
                                    "station_code string, openaq_location_id long, sensor_id long, parameter_code string")
    fact = spark.createDataFrame([("A_1", dt.datetime(2024, 1, 10, 5), "pm25")],
                                 "station_code string, date_heure_utc timestamp_ntz, parameter_code string")
    got = {r.sensor_id: (r.datetime_from, r.datetime_to)
           for r in incremental.measurement_windows(sensors, st, fact, AS_OF).collect()}
    assert got == {11: ("2024-01-10T06:00:00Z", "2024-01-17T06:00:00Z"),
                   12: ("2024-01-10T06:00:00Z", "2024-01-17T06:00:00Z"),
                   21: ("2024-01-24T00:00:00Z", "2024-01-30T23:00:00Z")}


def test_weather_windows_continue_after_stored_ranges(spark):
    st = _stations(spark, [("A_1", dt.datetime(2016, 1, 1), dt.datetime(2024, 1, 30, 12)),
                           ("B_2", dt.datetime(2016, 1, 1), dt.datetime(2024, 1, 30, 12)),
                           ("C_3", dt.datetime(2014, 1, 1), dt.datetime(2024, 1, 30, 12))])
    raw = spark.createDataFrame([("A_1", "2024-01-01", "2024-01-15"), ("A_1", "2024-01-16", "2024/01/20"),
                                 ("B_2", "2024-01-01", "2024-01-29")],
                                "station_code string, start_date string, end_date string")
    got = {r.station_code: (r.start_date, r.end_date)
           for r in incremental.weather_windows(st, raw, AS_OF).collect()}
    assert got == {"A_1": ("2024-01-16", "2024-01-29"), "C_3": ("2016-01-01", "2024-01-29")}
    urls = {r.station_code: r.full_url for r in incremental.weather_request_urls(
        incremental.weather_windows(st, raw, AS_OF), "https://w.example/archive").collect()}
    assert urls["A_1"] == ("https://w.example/archive?latitude=1.500000&longitude=-2.250000&start_date=2024-01-16"
                           "&end_date=2024-01-29&hourly=temperature_2m%2Crelative_humidity_2m%2Cwind_speed_10m"
                           "%2Cprecipitation&timezone=GMT")


LOG_SCHEMA = ("id_refresh long, refresh_type string, status string, started_at_utc timestamp_ntz, "
              "finished_at_utc timestamp_ntz, pollution_rows_before long, pollution_rows_after long, "
              "annual_indicator_rows_before long, annual_indicator_rows_after long, message string")


def _log(spark):
    return spark.createDataFrame([
        (1, "incremental", "success", dt.datetime(2024, 1, 1, 2), dt.datetime(2024, 1, 1, 3), 0, 10, 0, 5, "ok"),
        (2, "incremental", "running", dt.datetime(2024, 1, 2, 2), None, 10, None, 5, None, "started"),
        (3, "incremental", "running", dt.datetime(2024, 1, 3, 2), None, 10, None, 5, None, "started"),
    ], LOG_SCHEMA)


def test_finish_marks_only_the_latest_running_run(spark):
    fact = spark.range(12)
    ind = spark.range(6)
    got = {r.id_refresh: r for r in incremental.finish_refresh(_log(spark), fact, ind, AS_OF).collect()}
    assert (got[3].status, got[3].finished_at_utc, got[3].pollution_rows_after, got[3].annual_indicator_rows_after) \
        == ("success", AS_OF, 12, 6)
    assert got[2].status == "running" and got[2].finished_at_utc is None
    assert got[1].message == "ok"


def test_start_appends_a_running_row(spark):
    got = incremental.start_refresh(_log(spark), spark.range(12), spark.range(6), AS_OF).collect()
    new = max(got, key=lambda r: r.id_refresh)
    assert (new.id_refresh, new.status, new.pollution_rows_before, new.annual_indicator_rows_before,
            new.message) == (4, "running", 12, 6, "Incremental refresh started")
    assert len(got) == 4


def test_status_and_latest_running(spark):
    status = {r.id_refresh: (r.pollution_rows_added, r.annual_indicator_rows_added)
              for r in incremental.refresh_status(_log(spark)).collect()}
    assert status == {1: (10, 5), 2: (None, None), 3: (None, None)}
    assert [r.id_refresh for r in incremental.latest_running(_log(spark)).collect()] == [3]


def test_fail_marks_only_the_latest_running_run(spark):
    got = {r.id_refresh: r for r in incremental.fail_refresh(_log(spark), AS_OF, "SparkException").collect()}
    assert (got[3].status, got[3].finished_at_utc, got[3].pollution_rows_after) == ("failed", AS_OF, None)
    assert got[3].message.endswith("SparkException")
    assert got[2].status == "running"


def test_refresh_that_fails_is_logged_failed(spark, data_root):
    import tempfile

    import pytest

    from aerolake.plans import warehouse
    from aerolake.plans.landing import Landing

    root = tempfile.mkdtemp(prefix="aerolake-wh-")
    wh = warehouse.Warehouse(spark, root)
    warehouse.seed_run_log(wh, _log(spark))
    # The dirty copy repeats an indicator key of an active country, so its indicator step fails.
    with pytest.raises(Exception, match="repeated"):
        warehouse.refresh(spark, root, Landing(spark, f"{data_root}/odd"))
    newest = max(wh.read("etl_refresh_log").collect(), key=lambda r: r.id_refresh)
    assert newest.status == "failed" and newest.id_refresh == 4
