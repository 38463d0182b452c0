"""The four published analytical views over the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.functions import rules


def _mean(c: str) -> F.Column:
    return F.avg(F.col(c).cast("double"))


def active_station_countries(station_dim: DataFrame, country_dim: DataFrame) -> DataFrame:
    """Count of active stations and their latest measurement time per country."""
    per_country = (station_dim.filter(F.col("is_active"))
                   .groupBy("pays_code")
                   .agg(F.count(F.lit(1)).alias("active_station_count"),
                        F.max("datetime_last_utc").alias("latest_station_measurement_utc")))
    return (country_dim.select("pays_code", "pays_nom").join(per_country, "pays_code")
            .select("pays_code", "pays_nom", "active_station_count", "latest_station_measurement_utc"))


def station_yearly_pollution(fact: DataFrame, station_dim: DataFrame, country_dim: DataFrame,
                             pollutant_dim: DataFrame) -> DataFrame:
    """Yearly mean value, mean AQI, exceedance count, mean weather and last insert
    per station and pollutant.

    The fact is aggregated first (partial aggregation before the one shuffle) and
    the small dimensions are joined to the per-station-year result.
    """
    yearly = (fact.withColumn("annee", F.year("date_heure_utc").cast("short"))
              .groupBy("station_code", "annee", "parameter_code")
              .agg(_mean("valeur").alias("valeur_moyenne"),
                   _mean("indice_aqi").alias("aqi_moyen"),
                   F.count_if(F.col("seuil_oms_depasse")).alias("nb_depassements"),
                   _mean("temperature_c").alias("temperature_moyenne_c"),
                   _mean("humidite_relative_pct").alias("humidite_moyenne_pct"),
                   F.max("inserted_at_utc").alias("latest_inserted_at_utc")))
    st = station_dim.select("station_code", "station_nom", "pays_code")
    co = country_dim.select("pays_code", "pays_nom")
    pol = F.broadcast(pollutant_dim.select("parameter_code", "parameter_nom"))
    return (yearly.join(st, "station_code").join(co, "pays_code").join(pol, "parameter_code")
            .select("pays_nom", "station_code", "station_nom", "annee", "parameter_code", "parameter_nom",
                    "valeur_moyenne", "aqi_moyen", "nb_depassements", "temperature_moyenne_c",
                    "humidite_moyenne_pct", "latest_inserted_at_utc"))


def active_country_indicators(indicator_fact: DataFrame, country_dim: DataFrame) -> DataFrame:
    """Annual indicators of countries flagged as having active stations."""
    co = country_dim.filter(F.col("source_active_station")).select("pays_code", "pays_nom")
    return (indicator_fact.join(co, "pays_code")
            .select("pays_code", "pays_nom", "annee", "indicator_code", "indicator_nom",
                    "indicator_valeur", "unite", "source_fichier", "inserted_at_utc"))


def station_vs_country_pm25(fact: DataFrame, station_dim: DataFrame, country_dim: DataFrame,
                            indicator_fact: DataFrame) -> DataFrame:
    """Mean station PM2.5 per country and year against the national exposure, with the gap.

    Only PM2.5 rows are read (the filter is applied before any join) and they are
    aggregated per country-year before meeting the indicator rows.
    """
    st = station_dim.select("station_code", "pays_code")
    yearly = (fact.filter(F.col("parameter_code") == "pm25")
              .join(st, "station_code")
              .withColumn("annee", F.year("date_heure_utc").cast("short"))
              .groupBy("pays_code", "annee")
              .agg(_mean("valeur").alias("station_pm25_moyen"),
                   _mean("indice_aqi").alias("station_pm25_aqi_moyen"),
                   F.count(F.lit(1)).alias("station_pm25_nb_mesures"),
                   F.max("inserted_at_utc").alias("latest_inserted_at_utc")))
    exposure = (indicator_fact.filter(F.col("indicator_code") == rules.INDICATORS[0]["indicator_code"])
                .select("pays_code", "annee", F.col("indicator_valeur").alias("country_pm25_exposure")))
    co = country_dim.select("pays_code", "pays_nom")
    return (yearly.join(exposure, ["pays_code", "annee"]).join(co, "pays_code")
            .select("pays_code", "pays_nom", "annee", "station_pm25_moyen", "station_pm25_aqi_moyen",
                    "station_pm25_nb_mesures", "country_pm25_exposure",
                    (F.col("station_pm25_moyen") - F.col("country_pm25_exposure").cast("double"))
                    .alias("ecart_station_vs_pays_pm25"),
                    "latest_inserted_at_utc"))
