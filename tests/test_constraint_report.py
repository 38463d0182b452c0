"""The constraint report over a small landing folder (all rows are made up for the test)."""

from __future__ import annotations

from aerolake import jobs
from aerolake.sources.raw import SCHEMAS
from tests import builders as b


def test_constraint_report_scans_stored_tables(spark, tmp_path):
    hour = "2024-01-10T05:00"
    reading = {"value": 10, "unit": "ug/m3", "datetimeFrom": {"utc": f"{hour}:00Z"}}
    weather = {"hourly": {"time": [hour], "temperature_2m": [1.0], "relative_humidity_2m": [50], "wind_speed_10m": [5.0], "precipitation": [0]}}
    landed = {
        "location_responses": b.locations(spark, [("FRA", "A_1", "Paris", 1, {"results": [b.item(1)]}, None),
                                                  ("FRA", "B_2", "Paris", 2, {"results": [b.item(2, name="N" * 151)]}, None)]),
        "measurement_responses": b.measurements(spark, [("A_1", 10, "pm25", {"results": [reading]}, None)]),
        "weather_responses": b.weather_rows(spark, [("A_1", "2024-01-10", "2024-01-10", weather, None)])}
    for name, schema in SCHEMAS.items():
        landed.get(name, spark.createDataFrame([], schema)).write.parquet(f"{tmp_path}/{name}.parquet")
    report = jobs.constraint_violations(spark, str(tmp_path))
    assert "from_json" not in report._jdf.queryExecution().optimizedPlan().toString()
    found = {(r.table_name, r.rule): r.violations for r in report.collect()}
    assert {name for name, _ in found} >= {"dim_station", "dim_temps", "fait_pollution_heure", "stg_pollution_mesure"}
    assert [key for key, n in found.items() if n] == [("dim_station", "length:station_nom<=150")]
