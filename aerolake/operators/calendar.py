"""Hour dimension: one row per observed UTC hour with calendar attributes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.functions import rules

CALENDAR_COLUMNS = ["date_heure_utc", "date_locale", "annee", "trimestre", "mois", "semaine",
                    "jour", "heure", "jour_semaine", "is_weekend", "saison"]


def observed_hours(staged_readings: DataFrame, weather_times: DataFrame) -> DataFrame:
    """Distinct hours of staged readings (truncated) and of every weather time entry."""
    return (staged_readings.select(F.col("bucket_utc").alias("date_heure_utc"))
            .unionByName(weather_times.select(F.col("bucket_utc").alias("date_heure_utc")))
            .filter(F.col("date_heure_utc").isNotNull())
            .distinct())


def calendar_attributes(hours: DataFrame) -> DataFrame:
    """Calendar attributes of UTC hours: ISO week, calendar year, English day name, season."""
    t = F.col("date_heure_utc")
    iso_dow = F.weekday(t) + 1
    return hours.select(
        t,
        F.to_date(t).alias("date_locale"),
        F.year(t).cast("short").alias("annee"),
        F.quarter(t).cast("short").alias("trimestre"),
        F.month(t).cast("short").alias("mois"),
        F.weekofyear(t).cast("short").alias("semaine"),
        F.dayofmonth(t).cast("short").alias("jour"),
        F.hour(t).cast("short").alias("heure"),
        F.date_format(t, "EEEE").alias("jour_semaine"),
        iso_dow.isin(6, 7).alias("is_weekend"),
        rules.season(F.month(t)).alias("saison"),
    )


def calendar_load(staged_readings: DataFrame, weather_times: DataFrame) -> DataFrame:
    return calendar_attributes(observed_hours(staged_readings, weather_times))
