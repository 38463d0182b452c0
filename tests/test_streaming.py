"""Streaming jobs over files landing in a folder: a stop and a restart give the batch result."""

from __future__ import annotations

import datetime as dt
import json
import tempfile
from decimal import Decimal

from aerolake.operators import facts, merge, weather
from aerolake.streaming import refresh, weather_landing
from tests import builders as b

HOURS = ["2024-01-10T05:00", "2024-01-10T06:00", "2024-01-10T07:00"]


def _body(temps):
    # Weather bodies made up for the test.
    return json.dumps({"hourly": {"time": HOURS, "temperature_2m": temps, "relative_humidity_2m": [50, 60, 70],
                                  "wind_speed_10m": [5.0, 12.0, 31.0], "precipitation": [0, 1.5, None]}})


def test_weather_ties_are_ranked_over_all_batches(spark, tmp_path):
    same = dt.datetime(2024, 1, 11)
    tied = [b.weather_rows(spark, [("A_1", "2024-01-10", "2024-01-10", _body([t, t, t]), same)]) for t in (9.0, 1.0)]
    broken = b.weather_rows(spark, [("A_1", "2024-01-10", "2024-01-10", "<html>busy</html>", same)])
    results = []
    for order in (tied, tied[::-1]):
        root = str(tmp_path / str(len(results)))
        for batch in [broken, *order]:  # the first batch holds nothing usable
            batch.coalesce(1).write.parquet(f"{root}/source", mode="append")
            weather_landing.run_weather_stream(spark, f"{root}/source", f"{root}/store", f"{root}/checkpoint")
        results.append({float(r.temperature_c) for r in weather_landing.clean_weather(spark, f"{root}/store").collect()})
    assert results == [{9.0}, {9.0}]


def test_reading_stream_survives_a_first_batch_without_readings(spark, tmp_path):
    def body(value, hour):
        return {"results": [{"value": value, "unit": "ug/m3", "datetimeFrom": {"utc": f"2024-01-10T{hour}:10:00Z"}}]}

    batches = [b.measurements(spark, rows) for rows in (
        [("A_1", 11, "pm25", "<html>busy</html>", None)], [("A_1", 11, "pm25", body(10, "05"), None)],
        [("A_1", 12, "pm25", body(20, "05"), None), ("Z_9", 13, "pm25", body(20, "05"), None)])]

    class Land:
        stations = spark.createDataFrame([("A_1",)], "station_code string")
        weather = weather.weather_clean(b.weather_rows(spark, [("A_1", "2024-01-10", "2024-01-10", _body([1.0, 2.0, 3.0]), None)]))

    root = str(tmp_path)
    for batch in batches:
        batch.coalesce(1).write.parquet(f"{root}/source", mode="append")
        refresh.run_refresh_stream(spark, f"{root}/source", f"{root}/store", f"{root}/checkpoint", Land)
    rows = refresh.stream_fact(spark, f"{root}/store").collect()
    assert [(r.station_code, float(r.valeur)) for r in rows] == [("A_1", 15.0)]
    assert set(rows[0].asDict()) == set(facts.FACT_COLUMNS)


def test_stored_keys_and_weather_are_never_broadcast(spark, tmp_path):
    stations = spark.createDataFrame([("A_1",)], "station_code string")
    keys = "station_code string, bucket_utc timestamp_ntz, parameter_code string, mois_utc string"
    hour = dt.datetime(2024, 1, 10, 5)
    touched = merge.stored(spark.createDataFrame([("A_1", hour, "pm25", "2024-01")], keys), f"{tmp_path}/touched")
    reading = ("A_1", 1, 11, "pm25", hour, Decimal(10), "ug/m3", hour, "2024-01", 0)
    staged = merge.stored(spark.createDataFrame([reading], refresh.STAGED_SCHEMA), f"{tmp_path}/staged")
    clean = merge.stored(weather.weather_clean(b.weather_rows(
        spark, [("A_1", "2024-01-10", "2024-01-10", _body([1.0, 2.0, 3.0]), None)])), f"{tmp_path}/weather")
    fact = merge.stored(refresh.recomputed_facts(staged, touched, clean, stations.limit(0), hour), f"{tmp_path}/fact")
    hours = touched.withColumnRenamed("bucket_utc", "date_heure_utc")
    for df, columns in ((refresh.recomputed_facts(staged, touched, clean, stations, hour), ["bucket_utc"]),
                        (merge.with_keys_replaced(fact, fact, hours, facts.FACT_KEY, ["inserted_at_utc"]), ["date_heure_utc"])):
        plan = df._jdf.queryExecution().executedPlan().toString()
        joins = [line for line in plan.splitlines() if "Join [" in line and any(c in line for c in columns)]
        assert len(joins) == 2 and all("SortMergeJoin" in line for line in joins), plan
