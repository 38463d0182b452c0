"""The fetcher lands replayed bodies from an injected transport (no network)."""

from __future__ import annotations

import datetime as dt
import json
import urllib.error

from pyspark.sql import functions as F
from aerolake.plans import incremental, warehouse
from aerolake.settings import RunSettings
from tests import builders as b


def _page(values, hour=5):
    # Made-up readings of one hour.
    results = [{"value": v, "unit": "ug/m3", "datetimeFrom": {"utc": f"2024-01-10T{hour:02}:00:00Z"}} for v in values]
    return json.dumps({"results": results})


def test_one_run_requests_lands_and_loads(spark, tmp_path):
    """Two seed stations: a lookup each, weather and readings for the active one; one sensor times out."""
    def transport(url, headers, timeout):
        if "latitude" in url:
            hours = [f"2024-01-10T{h:02}:00" for h in range(24)]
            return 200, json.dumps({"hourly": {"time": hours, **{name: [1.5] * 24 for name in incremental.WEATHER_VARIABLES}}})
        assert headers == {"X-API-Key": "test-key"}
        if url.endswith("/locations/1"):
            sensors = [{"id": i, "parameter": {"name": "pm25"}} for i in (11, 12)]
            return 200, json.dumps({"results": [b.item(1, locality=None, first="2024-01-10T00:00:00Z", last="2024-01-12T00:00:00Z", sensors=sensors)]})
        if "/sensors/12/" in url:
            raise TimeoutError
        return (200, _page([10, 20])) if "/sensors/11/" in url else (404, "")

    settings = RunSettings(as_of=dt.datetime(2024, 1, 14))
    seed = spark.createDataFrame([("FRA", "France", "A_1", "Lyon", 1), ("FRA", "France", "B_2", "Nice", 2)],
                                 "pays_code string, pays_nom string, station_code string, city string, openaq_location_id long")
    root = str(tmp_path / "warehouse")
    fact = warehouse.fetch_and_refresh(spark, root, seed, settings, transport=transport, api_key="test-key", partitions=2)
    assert [(r.station_code, r.date_heure_utc, float(r.valeur), r.inserted_at_utc) for r in fact.collect()] == [
        ("A_1", dt.datetime(2024, 1, 10, 5), 15.0, dt.datetime(2024, 1, 14))]
    wh = warehouse.Warehouse(spark, root)
    assert wh.read("dim_station").first().ville == "Lyon"
    failures = {(r.source, r.station_code, r.reason) for r in wh.read("rejects_request").collect()}
    assert failures == {("locations", "B_2", "HTTP 404"), ("measurements", "A_1", "TimeoutError")}
    log = wh.read("etl_refresh_log").collect()
    assert [(r.status, r.pollution_rows_before, r.pollution_rows_after) for r in log] == [("success", 0, 1)]
    # The next run asks for later readings and finds the hour loaded already; nothing is lost or doubled.
    again = warehouse.fetch_and_refresh(spark, root, seed, settings, transport=transport, api_key="test-key", partitions=2)
    assert again.count() == 1 and wh.read("etl_refresh_log").count() == 2
    # A batch that breaks a constraint is refused whole.
    bad = wh.read("fait_pollution_heure").withColumn("valeur", F.lit(None).cast("decimal(12,4)"))
    breach = wh.offer("fait_pollution_heure", bad)
    assert (breach.rule, breach.violations) == ("not_null", 1) and float(warehouse.stored_fact(wh).first().valeur) == 15.0
