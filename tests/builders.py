"""Small landed tables built in the tests (all bodies and names are made up for the tests)."""

from __future__ import annotations

import datetime as dt
import json

from aerolake.sources.raw import LOCATION_RESPONSES, MEASUREMENT_RESPONSES, WEATHER_RESPONSES

FETCHED = dt.datetime(2024, 1, 30, 12, 0)


def item(item_id=1, name="Centre", last="2024-01-30T23:00:00Z", first="2016-03-01T00:00:00Z",
         coords=(48.85, 2.35), **extra) -> dict:
    body = {"id": item_id, "name": name, "locality": "Paris", "locationType": "monitor",
            "timezone": "Europe/Paris", "datetimeFirst": {"utc": first}, "datetimeLast": {"utc": last},
            "sensors": [{"id": 10, "parameter": {"name": "pm25"}}]}
    if coords is not None:
        body["coordinates"] = {"latitude": coords[0], "longitude": coords[1]}
    body.update(extra)
    return body


def locations(spark, rows):
    """rows: (pays_code, station_code, city, location_id, body, fetched_at)."""
    data = [(p, "Name " + p, s, c, lid, b if isinstance(b, str) or b is None else json.dumps(b), f or FETCHED)
            for p, s, c, lid, b, f in rows]
    return spark.createDataFrame(data, LOCATION_RESPONSES)


def measurements(spark, rows):
    """rows: (station_code, sensor_id, parameter_code, body, fetched_at)."""
    data = [(s, 1, sid, code, b if isinstance(b, str) else json.dumps(b), f or FETCHED)
            for s, sid, code, b, f in rows]
    return spark.createDataFrame(data, MEASUREMENT_RESPONSES)


def weather_rows(spark, rows):
    """rows: (station_code, start_date, end_date, body, fetched_at)."""
    from decimal import Decimal
    data = [(s, Decimal("48.850000"), Decimal("2.350000"), sd, ed,
             b if isinstance(b, str) or b is None else json.dumps(b), f or FETCHED)
            for s, sd, ed, b, f in rows]
    return spark.createDataFrame(data, WEATHER_RESPONSES)
