"""Indicator CSV files read as text: header, quotes, escaped quotes, embedded newlines."""

from __future__ import annotations

import datetime as dt
import tempfile

from aerolake.operators import indicators


def test_quoted_fields_and_embedded_newlines(spark):
    folder = tempfile.mkdtemp(prefix="aerolake-csv-")
    # A small file made up for the test.
    text = ('Entity,Code,Year,Concentrations of fine particulate matter (PM2.5)\n'
            '"Côte ""Nord""",FRA,2019, 12.5 \n'
            '"Two\nlines",ESP,2019,3\n'
            'World,OWID_WRL,2019,9\n')
    with open(f"{folder}/pm25.csv", "w", encoding="utf-8") as fh:
        fh.write(text)
    pm = indicators.read_indicator_csv(spark, f"{folder}/pm25.csv", "pm25_exposure_ug_m3")
    rows = pm.collect()
    assert [r.entity for r in rows] == ['Côte "Nord"', "Two\nlines", "World"]
    death = spark.createDataFrame([], "entity string, code string, year_value string, death_rate_per_100k string")
    countries = spark.createDataFrame([("FRA", True)], "pays_code string, source_active_station boolean")
    loaded = indicators.indicator_load({"pm25_exposure_csv": pm, "air_death_rate_csv": death}, countries,
                                       dt.datetime(2024, 4, 2)).collect()
    assert [(r.pays_code, r.annee, str(r.indicator_valeur)) for r in loaded] == [("FRA", 2019, "12.500000")]
