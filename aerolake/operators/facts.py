"""The hourly pollution fact: hourly means of active stations joined to same-hour weather."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.functions import rules
from aerolake.functions.columns import ntz_lit

FACT_COLUMNS = ["station_code", "date_heure_utc", "parameter_code", "valeur", "unite", "indice_aqi",
                "seuil_oms_depasse", "temperature_c", "humidite_relative_pct", "vitesse_vent_10m_ms",
                "precipitation_mm", "rain_flag", "temp_bande", "humidite_bande", "vent_bande",
                "pluie_classe", "inserted_at_utc"]
FACT_KEY = ["station_code", "date_heure_utc", "parameter_code"]
MEASURE_COLUMNS = [c for c in FACT_COLUMNS if c not in FACT_KEY and c != "inserted_at_utc"]


def pollution_fact(hourly: DataFrame, weather: DataFrame, stations: DataFrame,
                   inserted_at: dt.datetime) -> DataFrame:
    """Hourly means of active stations with clean weather for the same hour, AQI and WHO flag.

    Both inputs are large and hash-partitioned on (station_code, bucket_utc), so the
    inner join reuses those partitionings instead of shuffling either side again.
    Weather compresses so well that Spark, judging by file size, would broadcast it.
    Hours without clean weather yield no row.
    """
    active = hourly.join(stations.select("station_code"), "station_code", "left_semi")
    joined = active.join(weather.hint("merge"), ["station_code", "bucket_utc"], "inner")
    code, valeur = F.col("parameter_code"), F.col("valeur")
    return joined.select(
        "station_code", F.col("bucket_utc").alias("date_heure_utc"), "parameter_code", "valeur", "unite",
        rules.aqi_index(code, valeur).alias("indice_aqi"),
        rules.who_exceeded(code, valeur).alias("seuil_oms_depasse"),
        "temperature_c", "humidite_relative_pct", "vitesse_vent_10m_ms", "precipitation_mm", "rain_flag",
        "temp_bande", "humidite_bande", "vent_bande", "pluie_classe",
        ntz_lit(inserted_at).alias("inserted_at_utc"))


def pollutant_dimension(spark) -> DataFrame:
    """The eight-row pollutant catalog."""
    return spark.createDataFrame(rules.POLLUTANT_CATALOG,
                                 "parameter_code string, parameter_nom string, unite_standard string")
