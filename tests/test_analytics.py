"""Analyses checked against brute-force computations on the collected inputs."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from aerolake import jobs
from aerolake.plans import analytics, incremental, views
from aerolake.plans.landing import Landing


@pytest.fixture(scope="module")
def land(spark, sf_small):
    return Landing(spark, sf_small)


@pytest.fixture(scope="module")
def fact_pdf(land):
    st = land.stations.select("station_code", "pays_code")
    return land.fact.join(st, "station_code").toPandas()


def test_regression_matches_least_squares(land, fact_pdf):
    got = {r.pays_code: r for r in analytics.pm25_weather_regression(land.fact, land.stations).collect()}
    pm = fact_pdf[fact_pdf.parameter_code == "pm25"]
    expected = {}
    for code, g in pm.groupby("pays_code"):
        if len(g) < 20:
            continue
        x = np.column_stack([np.ones(len(g))] + [g[c].astype(float) for c in
                            ["temperature_c", "humidite_relative_pct", "vitesse_vent_10m_ms", "precipitation_mm"]])
        y = g.valeur.astype(float).to_numpy()
        if np.linalg.matrix_rank(x) < 5:
            continue
        beta, *_ = np.linalg.lstsq(x, y, rcond=None)
        resid = y - x @ beta
        expected[code] = (len(g), beta, 1 - resid @ resid / ((y - y.mean()) @ (y - y.mean())))
    assert set(got) == set(expected)
    for code, (n, beta, r2) in expected.items():
        row = got[code]
        assert row.nb_lignes == n
        np.testing.assert_allclose([row.b0, row.b1_temperature, row.b2_humidite, row.b3_vent, row.b4_pluie],
                                   beta, rtol=1e-6, atol=1e-6)
        assert math.isclose(row.r2, r2, rel_tol=1e-6, abs_tol=1e-9)


def test_percentiles_are_within_rank_tolerance(land, fact_pdf):
    got = analytics.approx_aqi_percentiles(land.fact).toPandas()
    fact_pdf = fact_pdf.assign(annee=pd.to_datetime(fact_pdf.date_heure_utc).dt.year,
                               mois=pd.to_datetime(fact_pdf.date_heure_utc).dt.month)
    for _, row in got.iterrows():
        g = fact_pdf[(fact_pdf.parameter_code == row.parameter_code) & (fact_pdf.annee == row.annee)
                     & (fact_pdf.mois == row.mois)].indice_aqi.astype(int).sort_values().to_numpy()
        n = len(g)
        assert row.nb_mesures == n
        for p, col in [(0.5, "aqi_p50"), (0.9, "aqi_p90"), (0.99, "aqi_p99")]:
            target = math.ceil(p * n)
            lo = np.searchsorted(g, row[col], "left") + 1
            hi = np.searchsorted(g, row[col], "right")
            assert lo <= hi and lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1, (col, row[col])


def test_distinct_sensors_are_exact(land):
    got = {r.pays_code: r.nb_capteurs_approx for r in
           analytics.approx_distinct_sensors(land.measurements, land.stations).collect()}
    m = land.measurements.select("station_code", "sensor_id").toPandas()
    st = land.stations.select("station_code", "pays_code").toPandas()
    exp = m.merge(st, on="station_code").groupby("pays_code").sensor_id.nunique().to_dict()
    assert got == exp


def test_correlation_matches_numpy(land):
    vs = views.station_vs_country_pm25(land.fact, land.stations, land.countries, land.indicators)
    got = {r.annee: r for r in analytics.pm25_death_rate_correlation(vs, land.indicators).collect()}
    pairs = vs.toPandas().merge(
        land.indicators.filter("indicator_code = 'AIR_POLLUTION_DEATH_RATE'").toPandas(), on=["pays_code", "annee"])
    for annee, g in pairs.groupby("annee"):
        if len(g) < 3:
            assert annee not in got
            continue
        x, y = g.station_pm25_moyen.astype(float), g.indicator_valeur.astype(float)
        assert got[annee].nb_pays == len(g)
        assert math.isclose(got[annee].correlation, float(np.corrcoef(x, y)[0, 1]), rel_tol=1e-9)


def test_late_readings_match_a_direct_count(spark, land):
    got = {(r.station_code, r.parameter_code): (r.nb_tardives, r.retard_max_heures)
           for r in analytics.late_readings(land.measurements, land.stations).collect()}
    from aerolake.operators import readings
    rows = readings.flatten_readings(
        land.measurements.join(land.stations.select("station_code"), "station_code", "left_semi")).toPandas()
    keys = ["station_code", "openaq_location_id", "sensor_id", "parameter_code", "date_heure_utc", "valeur", "unite"]
    first = rows.groupby(keys, dropna=False).fetched_at.min().reset_index()
    delay = (pd.to_datetime(first.fetched_at) - pd.to_datetime(first.date_heure_utc)).dt.total_seconds()
    late = first[delay > 48 * 3600].assign(h=(delay[delay > 48 * 3600] // 3600).astype(int))
    exp = {k: (len(g), int(g.h.max())) for k, g in late.groupby(["station_code", "parameter_code"])}
    assert got == exp


def test_window_catchup_matches_a_plain_replay(spark, land):
    got = {(r.station_code, r.parameter_code): r for r in
           incremental.window_catchup(land.fact, land.sensors, land.stations, land.as_of).collect()}
    fact = land.fact.select("station_code", "parameter_code", "date_heure_utc").toPandas()
    st = land.stations.select("station_code", "datetime_first_utc", "datetime_last_utc").toPandas().set_index(
        "station_code")
    week, hour = pd.Timedelta(days=7), pd.Timedelta(hours=1)
    for (code, param), row in got.items():
        hours = sorted(pd.to_datetime(fact[(fact.station_code == code) & (fact.parameter_code == param)]
                                      .date_heure_utc))
        stop = min(pd.Timestamp(st.loc[code].datetime_last_utc), pd.Timestamp(land.as_of))
        frm = max(pd.Timestamp(st.loc[code].datetime_first_utc), hours[0]) if hours else \
            pd.Timestamp(st.loc[code].datetime_first_utc)
        windows, loaded, status = 0, 0, "caught_up"
        while frm <= stop:
            to = min(frm + week, stop)
            windows += 1
            inside = [h for h in hours if frm <= h <= to]
            if not inside:
                status = "stalled"
                break
            loaded += len(inside)
            frm = inside[-1] + hour
        assert (row.windows, row.loaded_hours, row.status) == (windows, loaded, status), (code, param)


def test_every_registered_job_runs_on_dirty_data(spark, odd_dir):
    for name in ["measurement_rejects", "weather_rejects", "location_rejects", "duplicate_batch_keys",
                 "full_page_responses", "sensor_catalog", "measurement_windows", "weather_windows",
                 "measurement_request_urls", "constraint_violations"]:
        getattr(jobs, name)(spark, odd_dir).collect()


def test_regression_leaves_out_a_country_without_rain(spark):
    rng = np.random.default_rng(3)
    rows = []
    for station in ("DRY", "WET"):
        for _ in range(40):
            t, h, w, r = (float(x) for x in rng.uniform(1, 9, 4))
            rows.append((station, "pm25", 5 + 2 * t - h + 3 * w, t, h, w, r if station == "WET" else 0.0))
    fact = spark.createDataFrame(rows, "station_code string, parameter_code string, valeur double, temperature_c double, "
                                       "humidite_relative_pct double, vitesse_vent_10m_ms double, precipitation_mm double")
    stations = spark.createDataFrame([("DRY", "DD"), ("WET", "WW")], "station_code string, pays_code string")
    got = analytics.pm25_weather_regression(fact, stations).collect()
    assert [r.pays_code for r in got] == ["WW"]
    assert math.isclose(got[0].b1_temperature, 2, rel_tol=1e-6) and math.isclose(got[0].b3_vent, 3, rel_tol=1e-6)
