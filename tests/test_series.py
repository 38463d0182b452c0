"""Station versions, episodes, gaps, page follow-ups, reading outcomes and the forecast on hand-written rows."""

from __future__ import annotations

import datetime as dt
import json
import random
import re
from decimal import Decimal

from pyspark.sql import functions as F

from aerolake.operators import readings, stations
from aerolake.plans import analytics, forecast, incremental
from tests import builders as b

AS_OF = dt.datetime(2024, 1, 31)
FACT = "station_code string, parameter_code string, date_heure_utc timestamp_ntz, valeur decimal(12,4), seuil_oms_depasse boolean"


def day(n: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2024, 1, n, hour)


def test_a_value_that_returns_opens_a_version(spark):
    # Made-up lookups of one station: renamed, renamed back, then moved; one body is broken, one row repeated.
    names = [("Centre", 1), ("Centre", 2), ("North", 3), ("Centre", 4), ("centre", 5)]
    rows = [("FRA", "A_1", "Paris", 1, {"results": [b.item(1, name=n)]}, day(d)) for n, d in names]
    rows += [rows[2], ("FRA", "A_1", "Paris", 1, "<html>", day(6)), ("FRA", "A_1", "Paris", 1, {"results": [b.item(1, name="centre", coords=(1, 2))]}, day(7))]
    got = stations.attribute_history(b.locations(spark, rows).repartition(3)).orderBy("vu_depuis_utc").collect()
    assert [(r.station_nom, r.vu_depuis_utc, r.vu_jusqua_utc) for r in got] == [
        ("Centre", day(1), day(3)), ("North", day(3), day(4)), ("Centre", day(4), day(5)), ("centre", day(5), day(7)), ("centre", day(7), None)]
    assert got[-1].latitude == Decimal("1.000000")


def test_episodes_run_over_months_and_end_at_gaps(spark):
    start = dt.datetime(2023, 12, 31, 22)
    hours = [(0, 20), (1, 30), (2, 16), (3, 18), (5, 40), (6, 2), (7, 21)]  # hour 4 has no row, hour 6 isn't above the limit
    rows = [("A_1", "pm25", start + dt.timedelta(hours=h), Decimal(v), v > 15) for h, v in hours]
    rows += [("A_1", "no2", start, Decimal(30), True), ("B_2", "pm25", start + dt.timedelta(hours=4), Decimal(16), True)]
    got = analytics.pollution_episodes(spark.createDataFrame(rows, FACT)).collect()
    found = {(r.station_code, r.parameter_code, r.debut_utc): (r.fin_utc, r.nb_heures, int(r.valeur_max), r.valeur_moyenne) for r in got}
    assert found == {("A_1", "pm25", start): (start + dt.timedelta(hours=3), 4, 30, 21.0),
                     ("A_1", "pm25", start + dt.timedelta(hours=5)): (start + dt.timedelta(hours=5), 1, 40, 40.0),
                     ("A_1", "pm25", start + dt.timedelta(hours=7)): (start + dt.timedelta(hours=7), 1, 21, 21.0),
                     ("A_1", "no2", start): (start, 1, 30, 30.0),
                     ("B_2", "pm25", start + dt.timedelta(hours=4)): (start + dt.timedelta(hours=4), 1, 16, 16.0)}


def test_gaps_are_requested_whole(spark):
    dim = spark.createDataFrame([(s, Decimal("1.5"), Decimal("2.5")) for s in ("A_1", "B_2", "C_3", "D_4")],
                                "station_code string, latitude decimal(9,6), longitude decimal(9,6)")
    stored = spark.createDataFrame([("A_1", "2024-01-02", "2024-01-05"), ("A_1", "2024-01-06", "2024/01/20"), ("A_1", "2024-01-08", "2024-01-10"),
                                    ("B_2", "2024-01-28", "2024-02-09"), ("C_3", "", "2024-01-09")],
                                   "station_code string, start_date string, end_date string")
    clean = spark.createDataFrame([("A_1", day(3, 5)), ("A_1", day(3, 6)), ("A_1", day(6, 0)), ("A_1", day(20, 0))],
                                  "station_code string, bucket_utc timestamp_ntz")
    got = incremental.weather_gap_requests(dim, stored, clean, AS_OF, "https://w.example/archive").collect()
    assert sorted((r.station_code, r.start_date, r.end_date) for r in got) == [
        ("A_1", "2024-01-02", "2024-01-02"), ("A_1", "2024-01-04", "2024-01-05"), ("A_1", "2024-01-07", "2024-01-10"),
        ("B_2", "2024-01-28", "2024-01-29")]
    assert "start_date=2024-01-28&end_date=2024-01-29" in {r.station_code: r.full_url for r in got}["B_2"]


def reading(value, time, **more) -> dict:
    return {"value": value, "datetimeFrom": {"utc": time}, "unit": "ug/m3", **more}


def test_next_page_starts_where_the_page_ends(spark):
    # A page that says there is more, an old page whose window is over, and a complete page.
    times = ["2024-01-20T06:00:00Z", "2024-01-20T04:00:00+02:00", "soon"]
    more = {"meta": {"found": 9}, "results": [reading("n/a", t) for t in times]}
    wide = {"meta": {"found": 9}, "results": [reading(1, "2024-01-01T00:00:00Z"), reading(1, "2024-01-09T00:00:00Z")]}
    full = {"meta": {"found": 1}, "results": [reading(1, times[0])]}
    raw = b.measurements(spark, [("A_1", 11, "pm25", more, None), ("A_1", 11, "pm25", more, day(9)), ("A_1", 12, "pm25", wide, None), ("A_1", 13, "pm25", full, None)])
    got = incremental.full_page_followups(raw, AS_OF, "https://aq.example/v3/sensors").collect()
    assert [(r.sensor_id, r.datetime_from, r.datetime_to) for r in got] == [(11, "2024-01-20T06:00:00Z", "2024-01-27T02:00:00Z")]
    assert got[0].full_url.endswith("/11/measurements?limit=1000&datetime_from=2024-01-20T06:00:00Z&datetime_to=2024-01-27T02:00:00Z")


def test_every_element_has_one_outcome(spark):
    hour, other = "2024-01-10T05:30:00Z", "2024-01-10T07:00:00Z"
    elements = [reading(1, hour), reading(1, hour), reading("1.00", hour), reading(2, hour), reading(3, other), reading("n/a", hour), reading(1e12, hour),
                reading(4, "12:30"), reading(None, hour), reading(5, None), reading(6, hour, parameter="bc")]
    raw = b.measurements(spark, [("A_1", 11, "pm25", {"results": elements}, None), ("Z_9", 12, "pm25", {"results": elements[:2]}, None),
                                 ("A_1", 11, "pm25", json.dumps({"results": elements}) + "<html>", None), ("A_1", 11, "pm25", "[]", None)])
    active = spark.createDataFrame([("A_1",)], "station_code string")
    weather = spark.createDataFrame([("A_1", day(10, 5))], "station_code string, bucket_utc timestamp_ntz")
    got = {(r.station_code, r.issue): r.nb_elements for r in readings.reading_outcomes(raw, active, weather).collect()}
    assert got == {("A_1", "charge"): 2, ("A_1", "repete"): 2, ("A_1", "sans_meteo"): 1, ("A_1", "rejete"): 3, ("A_1", "incomplet"): 2,
                   ("A_1", "hors_catalogue"): 1, ("Z_9", "station_inactive"): 2}
    rejects = {(r.reason, r.element) for r in readings.measurement_rejects(raw).collect()}
    assert {reason for reason, _ in rejects} == {"bad_value", "bad_time", "broken_json"}
    # Text that is no number, and a number too large for the fact.
    assert {json.loads(e)["value"] for r, e in rejects if r == "bad_value"} == {"n/a", 1e12}


def test_readings_that_only_look_usual_are_quarantined(spark):
    # Values and times made up for the test: days that don't exist, an hour 25, a value that rounds up beyond the fact's column.
    good = [(v, "2024-02-29T23:59:59Z") for v in ("-1.5", 9999999.9, "12e1")] + [(1, t) for t in ("2024-12-31T00:00:00Z", "2023-04-30T01:00:00Z")]
    bad_times = ["2023-02-29T00:00:00Z", "2024-02-30T00:00:00Z", "2024-04-31T00:00:00Z", "2024-13-01T00:00:00Z", "2024-01-01T25:00:00Z"]
    bad = [("99999999.99999", good[0][1]), ("1.", good[0][1]), *[(1, t) for t in bad_times]]
    raw = b.measurements(spark, [("A_1", n, "pm25", {"results": [{"value": v, "period": {"datetimeFrom": {"utc": t}}}]}, None)
                                 for n, (v, t) in enumerate(good + bad)])
    parsed = readings.parsed_readings(raw).collect()
    assert {r.sensor_id for r in parsed if r.reason is None} == set(range(len(good)))
    assert [r.reason for r in sorted(parsed, key=lambda r: r.sensor_id) if r.reason] == ["bad_value"] * 2 + ["bad_time"] * len(bad_times)


def test_forecast_beats_the_last_value_and_sees_no_test_value(spark):
    chosen = random.Random(2)
    rows = []
    for s in range(4):
        for h in range(24 * 12 if s else 20):  # station 0 has no earlier hours
            value = 20 + 5 * s + (15 if h % 24 in (7, 8, 18, 19) else 0) + chosen.uniform(-3, 3)
            rows.append((f"S_{s}", "pm25", day(1) + dt.timedelta(hours=h), Decimal(f"{value:.4f}"), 5.0, 50.0, 2.0, 0.0))
    schema = ("station_code string, parameter_code string, date_heure_utc timestamp_ntz, valeur decimal(12,4), temperature_c double, "
              "humidite_relative_pct double, vitesse_vent_10m_ms double, precipitation_mm double")
    fact = spark.createDataFrame(rows, schema)
    got = {(r.station_code, r.date_heure_utc): r for r in forecast.pm25_forecast(fact).collect()}
    assert len(got) == 3 * 24 and {s for s, _ in got} == {"S_1", "S_2", "S_3"}
    last = {s: max(r for r in rows if r[0] == s and (s, r[2]) not in got)[3] for s in ("S_1", "S_2", "S_3")}
    error = sum(abs(r.prevision - float(r.valeur)) for r in got.values())
    assert error < 0.7 * sum(abs(float(last[s]) - float(r.valeur)) for (s, _), r in got.items())
    tested = F.struct("station_code", "date_heure_utc").isin([F.struct(F.lit(s), F.lit(t).cast("timestamp_ntz")) for s, t in got])
    changed = fact.withColumn("valeur", F.when(tested, F.lit(999)).otherwise(F.col("valeur")).cast("decimal(12,4)"))
    again = {(r.station_code, r.date_heure_utc): r.prevision for r in forecast.pm25_forecast(changed).collect()}
    assert all(abs(again[k] - r.prevision) < 1e-9 for k, r in got.items())


def test_reading_tasks_stay_small_on_compressible_data(spark):
    # Adaptive execution merges partitions by compressed size unless their number is stated.
    raw = b.measurements(spark, [("A_1", 1, "pm25", {"results": []}, None)])
    active = spark.createDataFrame([("A_1",)], "station_code string")
    hours = spark.createDataFrame([], "station_code string, bucket_utc timestamp_ntz")
    for df in (readings.measurement_flatten(raw, active), readings.reading_outcomes(raw, active, hours)):
        dealt = [line for line in df._jdf.queryExecution().executedPlan().toString().splitlines() if "REPARTITION_BY_NUM" in line]
        assert len(dealt) == 1 and "hashpartitioning(station_code" in dealt[0]


def test_more_data_makes_more_tasks_not_larger_ones(spark, tmp_path):
    # 24 MB of random text stand for bodies; they are only planned with, not parsed.
    bodies = spark.range(3000).select(
        F.lit("A_1").alias("station_code"), F.lit(1).cast("long").alias("openaq_location_id"), F.col("id").alias("sensor_id"),
        F.lit("pm25").alias("parameter_code"), F.expr("randstr(8000, 5)").alias("api_result"), F.lit("2024-01-01").cast("timestamp_ntz").alias("fetched_at"))
    bodies.write.parquet(str(tmp_path / "large"))
    bodies.limit(10).write.parquet(str(tmp_path / "small"))
    active = spark.createDataFrame([("A_1",)], "station_code string")
    least = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def tasks(name):
        plan = readings.measurement_flatten(spark.read.parquet(str(tmp_path / name)), active)._jdf.queryExecution().executedPlan().toString()
        return int(re.search(r"hashpartitioning\(station_code#\d+, bucket_utc#\d+, (\d+)\), REPARTITION_BY_NUM", plan)[1])

    assert tasks("small") == least and tasks("large") > least
