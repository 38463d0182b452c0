"""Edge cases of the station, reading, weather, calendar and indicator rules on built rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from aerolake.functions import rules
from aerolake.operators import calendar as cal
from aerolake.operators import facts, indicators, readings, stations, weather
from tests import builders as b

AS_OF = dt.datetime(2024, 1, 31)


def _codes(df, col="station_code"):
    return sorted(r[col] for r in df.collect())


def test_activity_horizon_is_inclusive(spark):
    raw = b.locations(spark, [
        ("FRA", "A_1", "Paris", 1, {"results": [b.item(1, last="2023-08-04T00:00:00Z")]}, None),
        ("FRA", "B_2", "Paris", 2, {"results": [b.item(2, last="2023-08-03T23:59:59Z")]}, None),
    ])
    assert _codes(stations.station_load(raw, AS_OF)) == ["A_1"]
    stale = stations.stale_stations(raw, AS_OF).collect()
    assert [(r.station_code, r.jours_depuis) for r in stale] == [("B_2", 180)]


def test_candidates_need_upper_case_country_and_nested_coordinates(spark):
    flat = b.item(3, coords=None, latitude=1.5, longitude=2.5)
    raw = b.locations(spark, [
        ("fra", "A_1", "Paris", 1, {"results": [b.item(1)]}, None),
        ("FRA", "C_3", "Paris", 3, {"results": [flat]}, None),
    ])
    assert stations.station_load(raw, AS_OF).count() == 0


def test_item_matching_request_id_wins_and_fallbacks_apply(spark):
    unnamed = b.item(1, name="")
    del unnamed["locality"]
    raw = b.locations(spark, [
        ("FRA", "A_1", "Lyon", 1, {"results": [b.item(9, name="Other"), unnamed]}, None),
        ("FRA", "B_2", None, 2, b.item("2", name="Bare body"), None),
    ])
    rows = {r.station_code: r for r in stations.station_load(raw, AS_OF).collect()}
    assert rows["A_1"].station_nom == "A_1"
    assert rows["A_1"].ville == "Lyon"
    assert rows["B_2"].station_nom == "Bare body"
    assert rows["A_1"].latitude == Decimal("48.850000")


def test_location_bodies_that_are_not_json_are_quarantined(spark):
    raw = b.locations(spark, [
        ("FRA", "A_1", "Paris", 1, "<html>busy</html>", None),
        ("FRA", "B_2", "Paris", 2, '{"results": [{"id": 2', None),
        ("FRA", "C_3", "Paris", 3, None, None),
        ("FRA", "D_4", "Paris", 4, {"results": [b.item(4)]}, None),
    ])
    assert _codes(stations.location_rejects(raw)) == ["A_1", "B_2"]
    assert _codes(stations.station_load(raw, AS_OF)) == ["D_4"]


def test_country_with_two_names_fails(spark):
    raw = b.locations(spark, [
        ("FRA", "A_1", "Paris", 1, {"results": [b.item(1)]}, None),
        ("FRA", "B_2", "Paris", 2, {"results": [b.item(2)]}, None),
    ]).withColumn("pays_nom", F.when(F.col("station_code") == "A_1", "France").otherwise("Francia"))
    with pytest.raises(Exception, match="two names"):
        stations.country_load(raw, AS_OF).collect()


def _active(spark, *codes):
    return spark.createDataFrame([(c,) for c in codes], "station_code string")


def _flat(spark, rows):
    raw = b.measurements(spark, rows)
    return readings.measurement_flatten(raw, _active(spark, "A_1"))


READINGS_BODY = {"results": [
    {"value": 10, "parameter": {"name": "PM25", "units": "ug/m3"}, "period": {"datetimeFrom": {"utc": "2024-01-10T05:00:00Z"}}},
    {"value": "20", "parameter": "pm25", "unit": "ug/m3", "datetimeFrom": {"utc": "2024-01-10T07:30:00+02:00"}},
    {"value": 30, "period": {"datetimeTo": {"utc": "2024-01-10T06:00:00Z"}}},
    {"value": 40, "datetimeTo": {"utc": "2024-01-10T07:00:00Z"}}]}


def test_four_reading_shapes_resolve(spark):
    rows = _flat(spark, [("A_1", 5, "pm25", READINGS_BODY, None)]).orderBy("date_heure_utc", "valeur").collect()
    assert [(r.date_heure_utc.hour, r.date_heure_utc.minute, float(r.valeur), r.parameter_code) for r in rows] == [
        (5, 0, 10.0, "pm25"), (5, 30, 20.0, "pm25"), (6, 0, 30.0, "pm25"), (7, 0, 40.0, "pm25")]
    assert {r.unite for r in rows} == {"ug/m3", "unknown"}


def test_unusable_bodies_and_values_give_no_rows(spark):
    good_time = {"period": {"datetimeFrom": {"utc": "2024-01-10T05:00:00Z"}}}
    rows = [
        ("A_1", 1, "pm25", "<html>", None), ("A_1", 1, "pm25", "{}", None), ("A_1", 1, "pm25", "[]", None),
        ("A_1", 1, "pm25", "", None),
        ("A_1", 1, "pm25", {"results": [dict(good_time, value=None), dict(good_time, value="")]}, None),
        ("A_1", 1, "bc", {"results": [dict(good_time, value=3)]}, None),
        ("A_1", 1, "pm25", {"results": [dict(good_time, value=3, parameter={"units": "ug/m3"})]}, None),
        ("B_2", 1, "pm25", {"results": [dict(good_time, value=3)]}, None),
    ]
    assert _flat(spark, rows).count() == 0


def test_repeated_readings_collapse_but_two_sensors_stay(spark):
    body = {"results": [{"value": 3, "period": {"datetimeFrom": {"utc": "2024-01-10T05:00:00Z"}}}]}
    rows = [("A_1", 1, "pm25", body, None), ("A_1", 1, "pm25", body, dt.datetime(2024, 1, 30, 13)),
            ("A_1", 2, "pm25", body, None)]
    assert _flat(spark, rows).count() == 2


def test_rejects_name_the_first_problem(spark):
    # Bodies made up for the test: truncated JSON, a null results key, a text value, a bad time.
    t = {"period": {"datetimeFrom": {"utc": "2024-01-10T05:00:00Z"}}}
    rows = [
        ("A_1", 1, "pm25", '  {"results": [{"value": 1', None),
        ("A_1", 2, "pm25", '{"results": null}', None),
        ("A_1", 3, "pm25", {"results": [dict(t, value="abc"), dict(t, value="1.5e2"), dict(t, value=" 7")]}, None),
        ("A_1", 4, "pm25", {"results": [{"value": 1, "datetimeFrom": {"utc": "yesterday"}}]}, None),
        ("A_1", 5, "pm25", "<html>", None),
    ]
    raw = b.measurements(spark, rows)
    got = sorted((r.sensor_id, r.reason) for r in readings.measurement_rejects(raw).collect())
    assert got == [(1, "broken_json"), (2, "results_not_array"), (3, "bad_value"), (3, "bad_value"),
                   (4, "bad_time")]


def _hourly(spark, values):
    """values: (code, value, unit) readings in the same hour."""
    body = lambda v, u: {"results": [{"value": v, "parameter": {"name": "x", "units": u},
                                      "period": {"datetimeFrom": {"utc": "2024-01-10T05:00:00Z"}}}]}
    rows = []
    for i, (code, v, u) in enumerate(values):
        b_ = body(v, u)
        b_["results"][0]["parameter"]["name"] = code
        rows.append(("A_1", i, code, b_, None))
    return {r.parameter_code: r for r in readings.hourly_mean(_flat(spark, rows)).collect()}


def test_co_in_micrograms_converts_before_the_mean(spark):
    got = _hourly(spark, [("co", 500, "ug/m3"), ("co", 1.5, "mg/m3")])
    assert (got["co"].valeur, got["co"].unite) == (Decimal("1.0000"), "mg/m3")


def test_other_unit_labels_are_relabelled_only(spark):
    got = _hourly(spark, [("co", 500, "µg/m³"), ("no2", 20, "ppb"), ("nox", 7, "ppb")])
    assert (got["co"].valeur, got["co"].unite) == (Decimal("500.0000"), "mg/m3")
    assert (got["no2"].valeur, got["no2"].unite) == (Decimal("20.0000"), "ug/m3")
    assert got["nox"].unite == "ppb"


def test_mean_rounds_half_away_from_zero(spark):
    got = _hourly(spark, [("pm25", 0.00005, "ug/m3"), ("pm25", 0.0001, "ug/m3")])
    assert got["pm25"].valeur == Decimal("0.0001")


WEATHER_BODY = {"hourly": {"time": ["2024-01-10T05:00", "2024-01-10T06:00", "2024-01-10T07:00"],
                           "temperature_2m": [4.5, None, 10.0], "relative_humidity_2m": [70, 71, 39],
                           "wind_speed_10m": [10.0, 12.0, 30.0], "precipitation": [None, 0.4, 2.0]}}


def test_weather_rows_bands_and_fact(spark):
    wx = weather.weather_clean(b.weather_rows(spark, [("A_1", "2024-01-10", "2024-01-10", WEATHER_BODY, None)]))
    rows = {r.bucket_utc.hour: r for r in wx.collect()}
    assert sorted(rows) == [5, 7]
    assert (rows[5].vitesse_vent_10m_ms, rows[5].rain_flag, rows[5].temp_bande, rows[5].humidite_bande,
            rows[5].vent_bande, rows[5].pluie_classe) == (Decimal("2.78"), False, "froid", "normal", "modere", "aucune")
    assert (rows[7].vitesse_vent_10m_ms, rows[7].rain_flag, rows[7].temp_bande, rows[7].humidite_bande,
            rows[7].vent_bande, rows[7].pluie_classe) == (Decimal("8.33"), True, "modere", "sec", "modere", "moderee")
    hourly = readings.hourly_mean(_flat(spark, [("A_1", 5, "pm25", READINGS_BODY, None)]))
    fact = {r.date_heure_utc.hour: r for r in
            facts.pollution_fact(hourly, wx, _active(spark, "A_1"), AS_OF).collect()}
    assert sorted(fact) == [5, 7]
    assert (fact[5].valeur, fact[5].indice_aqi, fact[5].seuil_oms_depasse) == (Decimal("15.0000"), 60, False)
    assert (fact[7].valeur, fact[7].indice_aqi, fact[7].seuil_oms_depasse) == (Decimal("40.0000"), 160, True)


def test_short_or_missing_arrays(spark):
    short = {"hourly": dict(WEATHER_BODY["hourly"], precipitation=[0, 0])}
    missing = {"hourly": {k: v for k, v in WEATHER_BODY["hourly"].items() if k != "precipitation"}}
    raw = b.weather_rows(spark, [("A_1", "2024-01-10", "2024-01-10", short, None),
                                 ("B_2", "2024-01-10", "2024-01-10", missing, None),
                                 ("C_3", "2024-01-10", "2024-01-10", '{"error":true}', None),
                                 ("D_4", "2024-01-10", "2024-01-10", '{"hourly": {"time": [', None)])
    positions = weather.hourly_positions(weather.parse_bodies(weather.ranked_responses(raw)))
    assert _codes(positions) == ["A_1", "A_1"]
    got = sorted((r.station_code, r.reason) for r in weather.weather_rejects(raw).collect())
    assert got == [("B_2", "missing_array"), ("C_3", "no_hourly"), ("D_4", "broken_json")]


def test_latest_response_wins_even_with_nulls(spark):
    later = {"hourly": dict(WEATHER_BODY["hourly"], temperature_2m=[None, None, 11.0])}
    raw = b.weather_rows(spark, [("A_1", "2024-01-10", "2024-01-10", WEATHER_BODY, None),
                                 ("A_1", "2024-01-10", "2024-01-10", later, dt.datetime(2024, 2, 1))])
    rows = {r.bucket_utc.hour: r.temperature_c for r in weather.weather_clean(raw).collect()}
    assert rows == {7: Decimal("11.00")}


@pytest.mark.parametrize("column,values,expected", [
    ("temperature_band", ["-0.01", "0", "10", "20"], ["tres froid", "froid", "modere", "chaud"]),
    ("humidity_band", ["39.99", "40", "70", "70.01"], ["sec", "normal", "normal", "humide"]),
    ("wind_band", ["9.99", "10", "30", "30.01", "0.09"], ["calme", "modere", "modere", "fort", "calme"]),
    ("rain_class", [None, "0", "1.99", "2", "10"], ["aucune", "aucune", "legere", "moderee", "forte"]),
    ("rain_class_raw", [None, "0", "1.99", "2", "10"], ["forte", "aucune", "legere", "moderee", "forte"]),
])
def test_band_edges(spark, column, values, expected):
    df = spark.createDataFrame([(v,) for v in values], "v string").select(
        F.col("v").cast("decimal(6,2)").alias("v"))
    got = [r[0] for r in df.select(getattr(rules, column)(F.col("v"))).collect()]
    assert got == expected


@pytest.mark.parametrize("code,value,aqi,exceeded", [
    ("pm25", "15", 60, False), ("pm25", "15.0001", 60, True), ("pm25", "0.125", 1, False),
    ("pm25", "130", 500, True), ("pm25", "-3", 0, False), ("pm10", "45", 90, False),
    ("no2", "25", 38, False), ("o3", "100.0001", 120, True), ("so2", "600", 500, False),
])
def test_aqi_and_threshold(spark, code, value, aqi, exceeded):
    df = spark.createDataFrame([(code, value)], "c string, v string").select(
        F.col("c"), F.col("v").cast("decimal(12,4)").alias("v"))
    row = df.select(rules.aqi_index(F.col("c"), F.col("v")).alias("a"),
                    rules.who_exceeded(F.col("c"), F.col("v")).alias("e")).first()
    assert (row.a, row.e) == (aqi, exceeded)


def test_calendar_uses_iso_week_and_calendar_year(spark):
    hours = spark.createDataFrame([("2021-01-03 00:00:00",), ("2024-12-30 13:00:00",)], "t string").select(
        F.col("t").cast("timestamp_ntz").alias("date_heure_utc"))
    rows = {r.date_locale.isoformat(): r for r in cal.calendar_attributes(hours).collect()}
    a, c = rows["2021-01-03"], rows["2024-12-30"]
    assert (a.semaine, a.annee, a.jour_semaine, a.is_weekend, a.saison) == (53, 2021, "Sunday", True, "Hiver")
    assert (c.semaine, c.annee, c.jour_semaine, c.is_weekend, c.heure) == (1, 2024, "Monday", False, 13)


def test_indicator_rules(spark):
    pm = spark.createDataFrame([
        ("France", "FRA", "2019", "-1.5"), ("World", "OWID_WRL", "2019", "3"), ("France", None, "2019", "3"),
        ("France", "FRA", "19", "3"), ("France", "FRA", "2018", "1e3"), ("France", "FRA", "2017", ".5"),
        ("France", "FRA", "2016", None), ("Spain", "ESP", "2019", "4"), ("France", " FRA ", " 2015 ", " 2.25 "),
    ], "entity string, code string, year_value string, pm25_exposure_ug_m3 string")
    death = spark.createDataFrame([], "entity string, code string, year_value string, death_rate_per_100k string")
    countries = spark.createDataFrame([("FRA", True)], "pays_code string, source_active_station boolean")
    csvs = {"pm25_exposure_csv": pm, "air_death_rate_csv": death}
    kept = sorted((r.annee, r.indicator_valeur) for r in indicators.indicator_load(csvs, countries, AS_OF).collect())
    assert kept == [(2015, Decimal("2.250000")), (2019, Decimal("-1.500000"))]
    reasons = sorted(r.reason for r in indicators.indicator_rejects(csvs, countries).collect())
    assert reasons == ["bad_code", "bad_code", "bad_value", "bad_value", "bad_value", "bad_year",
                       "inactive_country"]


def test_repeated_indicator_key_fails(spark):
    pm = spark.createDataFrame([("France", "FRA", "2019", "1"), ("France", "FRA", "2019", "2")],
                               "entity string, code string, year_value string, pm25_exposure_ug_m3 string")
    death = spark.createDataFrame([], "entity string, code string, year_value string, death_rate_per_100k string")
    countries = spark.createDataFrame([("FRA", True)], "pays_code string, source_active_station boolean")
    with pytest.raises(Exception, match="repeated"):
        indicators.indicator_load({"pm25_exposure_csv": pm, "air_death_rate_csv": death}, countries, AS_OF).collect()


def test_tied_responses_keep_the_greatest_body(spark):
    # Two made-up bodies fetched at the same instant for the same range: the greater text wins.
    low = {"hourly": dict(WEATHER_BODY["hourly"], temperature_2m=[1.0, 1.0, 1.0])}
    high = {"hourly": dict(WEATHER_BODY["hourly"], temperature_2m=[9.0, 9.0, 9.0])}
    same = dt.datetime(2024, 2, 1)
    raw = b.weather_rows(spark, [("A_1", "2024-01-10", "2024-01-10", low, same),
                                 ("A_1", "2024-01-10", "2024-01-10", high, same),
                                 ("A_1", "2024-01-10", "2024-01-10", high, same)])
    import json
    winner = max(json.dumps(low), json.dumps(high))
    expected = Decimal("9.00") if winner == json.dumps(high) else Decimal("1.00")
    temps = {r.temperature_c for r in weather.weather_clean(raw).collect()}
    assert temps == {expected}
