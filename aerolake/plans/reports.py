"""Data-quality reports over the warehouse and its staging tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolake.functions.columns import ntz_lit
from aerolake.operators import facts


def _one_row_counts(pairs: list[tuple[str, DataFrame]]) -> DataFrame:
    """Labelled row counts stacked into (check_name, rows); each count is a partial aggregate."""
    out = None
    for label, df in pairs:
        part = df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(label).alias("check_name"), "rows")
        out = part if out is None else out.unionByName(part)
    return out


def table_row_counts(countries: DataFrame, station_dim: DataFrame, fact: DataFrame,
                     indicator_fact: DataFrame) -> DataFrame:
    return _one_row_counts([("dim_pays", countries), ("dim_station", station_dim),
                            ("fait_pollution_heure", fact), ("fait_indicateur_air_annuel", indicator_fact)])


def country_listing(countries: DataFrame) -> DataFrame:
    """Country dimension ordered by code (binary text order)."""
    return (countries.select("pays_code", "pays_nom", "continent", "source_active_station")
            .orderBy(F.col("pays_code").asc_nulls_last()))


def _null_cells(df: DataFrame, columns: list[Column], label: str) -> DataFrame:
    total = None
    for c in columns:
        n = F.count_if(c.isNull())
        total = n if total is None else total + n
    return df.agg(total.alias("null_cells")).select(F.lit(label).alias("check_name"), "null_cells")


def fact_null_cells(fact: DataFrame) -> DataFrame:
    """Null cells over the four dimension references and nine measures of the hourly fact.

    The references are the natural keys (station, hour, pollutant) and the weather
    class, which is the four bands together.
    """
    weather_class = F.when(F.col("temp_bande").isNotNull() & F.col("humidite_bande").isNotNull()
                           & F.col("vent_bande").isNotNull() & F.col("pluie_classe").isNotNull(), F.lit(1))
    cols = [F.col("station_code"), F.col("date_heure_utc"), F.col("parameter_code"), weather_class] + [
        F.col(c) for c in ["valeur", "unite", "indice_aqi", "seuil_oms_depasse", "temperature_c",
                           "humidite_relative_pct", "vitesse_vent_10m_ms", "precipitation_mm", "rain_flag"]]
    return _null_cells(fact, cols, "fait_pollution_heure_null_cells")


def indicator_null_cells(indicator_fact: DataFrame) -> DataFrame:
    cols = [F.col(c) for c in ["pays_code", "annee", "indicator_code", "indicator_nom", "indicator_valeur",
                               "unite", "source_fichier"]]
    return _null_cells(indicator_fact, cols, "fait_indicateur_air_annuel_null_cells")


def station_coverage(station_dim: DataFrame, staged: DataFrame, weather_times: DataFrame) -> DataFrame:
    """Reading-time and weather-time spans per active station.

    Each side is aggregated per station before the two left joins, so no reading
    is ever paired with a weather hour.
    """
    readings = (staged.groupBy("station_code")
                .agg(F.count_distinct("date_heure_utc").alias("pollution_rows"),
                     F.min("date_heure_utc").alias("pollution_min_utc"),
                     F.max("date_heure_utc").alias("pollution_max_utc")))
    weather = (weather_times.groupBy("station_code")
               .agg(F.min("bucket_utc").alias("weather_min_utc"), F.max("bucket_utc").alias("weather_max_utc")))
    return (station_dim.select("station_code")
            .join(readings, "station_code", "left").join(weather, "station_code", "left")
            .select("station_code", F.coalesce("pollution_rows", F.lit(0)).cast("long").alias("pollution_rows"),
                    "pollution_min_utc", "pollution_max_utc", "weather_min_utc", "weather_max_utc"))


def refresh_snapshot(fact: DataFrame, indicator_fact: DataFrame, staged: DataFrame,
                     weather_raw: DataFrame) -> DataFrame:
    """One row of fact and staging sizes with the latest insert times."""
    f = fact.agg(F.count(F.lit(1)).alias("pollution_fact_rows"),
                 F.max("inserted_at_utc").alias("latest_pollution_inserted_at_utc"))
    i = indicator_fact.agg(F.count(F.lit(1)).alias("annual_indicator_rows"),
                           F.max("inserted_at_utc").alias("latest_indicator_inserted_at_utc"))
    s = staged.agg(F.count(F.lit(1)).alias("staging_pollution_rows"))
    w = weather_raw.agg(F.count(F.lit(1)).alias("staging_weather_rows"))
    return (f.crossJoin(i).crossJoin(s).crossJoin(w)
            .select(F.lit("before_or_after_refresh_counts").alias("check_name"), "pollution_fact_rows",
                    "annual_indicator_rows", "staging_pollution_rows", "staging_weather_rows",
                    "latest_pollution_inserted_at_utc", "latest_indicator_inserted_at_utc"))


def recent_inserts(fact: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Fact rows first inserted within 15 minutes before the run clock, bound included."""
    since = as_of - dt.timedelta(minutes=15)
    return (fact.agg(F.count_if(F.col("inserted_at_utc") >= ntz_lit(since)).alias("rows_inserted_last_15_minutes"))
            .select(F.lit("recently_inserted_pollution_rows").alias("check_name"),
                    "rows_inserted_last_15_minutes"))


def staged_readings_by_station(staged: DataFrame) -> DataFrame:
    return (staged.groupBy("station_code")
            .agg(F.count(F.lit(1)).alias("measurement_rows"),
                 F.min("date_heure_utc").alias("first_measurement_utc"),
                 F.max("date_heure_utc").alias("latest_measurement_utc"))
            .orderBy("station_code"))


def insert_history(fact: DataFrame) -> DataFrame:
    return fact.groupBy("inserted_at_utc").agg(F.count(F.lit(1)).alias("nb_lignes"))


def daily_completeness(fact: DataFrame) -> DataFrame:
    """Per station, pollutant and UTC day: fact hours present and their share of 24."""
    return (fact.groupBy("station_code", "parameter_code", F.to_date("date_heure_utc").alias("jour_utc"))
            .agg(F.count(F.lit(1)).alias("heures_presentes"))
            .withColumn("taux_completude", F.col("heures_presentes") / F.lit(24.0)))


def sensor_activity(staged: DataFrame) -> DataFrame:
    """Per sensor of an active station: staged readings, distinct hours covered, first and latest reading."""
    return (staged.groupBy("station_code", "sensor_id", "parameter_code")
            .agg(F.count(F.lit(1)).alias("nb_lectures"),
                 F.count_distinct("bucket_utc").alias("nb_heures"),
                 F.min("date_heure_utc").alias("premiere_lecture_utc"),
                 F.max("date_heure_utc").alias("derniere_lecture_utc")))


def refresh_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Per station and pollutant: hourly fact rows that a refresh added, changed and left alone, and the largest change of a value.

    Both states are matched on the fact's key; first-insert times don't count as a change.
    """
    measures = [c for c in facts.FACT_COLUMNS if c not in (*facts.FACT_KEY, "inserted_at_utc")]
    old = before.select(*facts.FACT_KEY, F.struct(*measures).alias("_old"))
    new = after.select(*facts.FACT_KEY, F.struct(*measures).alias("_new"))
    added, same = F.col("_old").isNull(), F.col("_old").eqNullSafe(F.col("_new"))
    gap = F.abs(F.col("_new.valeur") - F.col("_old.valeur"))
    return (new.join(old, facts.FACT_KEY, "left").groupBy("station_code", "parameter_code")
            .agg(F.count_if(added).alias("nb_ajoutees"), F.count_if(~added & ~same).alias("nb_modifiees"),
                 F.count_if(~added & same).alias("nb_inchangees"), F.max(gap).cast("decimal(13,4)").alias("ecart_max")))
