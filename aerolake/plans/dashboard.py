"""Dashboard cards over the wide hourly fact (fact + station, country and calendar attributes).

Every card is a grouped aggregate: partial aggregation runs before the single
shuffle on the card's keys, and ranked cards sort only the small aggregated result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _mean(c: str) -> F.Column:
    return F.avg(F.col(c).cast("double"))


def _rate(flag: str) -> F.Column:
    return F.count_if(F.col(flag)) / F.count(F.lit(1))


def _ranked_top(df: DataFrame, descending: str, ascending: list[str], k: int, out: list[str]) -> DataFrame:
    """The first k rows by ``descending`` then ``ascending`` columns, numbered 1..k as ``rang``.

    ``limit`` after ``orderBy`` is a distributed top-k (each task keeps k rows); the
    k survivors are numbered by sorting them in one small array, so no window ever
    holds more than k rows.
    """
    order = [F.col(descending).desc(), *[F.col(c).asc() for c in ascending]]
    top = df.orderBy(*order).limit(k)
    key = F.struct((-F.col(descending)).alias("_k0"), *[F.col(c).alias(f"_k{i + 1}") for i, c in enumerate(ascending)],
                   *[F.col(c) for c in out])
    return (top.agg(F.sort_array(F.collect_list(key)).alias("_top"))
            .select(F.posexplode("_top").alias("_pos", "_row"))
            .select((F.col("_pos") + 1).cast("int").alias("rang"), *[F.col("_row")[c].alias(c) for c in out]))


def kpi_summary(wide: DataFrame, station_dim: DataFrame, countries: DataFrame) -> DataFrame:
    figures = wide.agg(F.count(F.lit(1)).alias("measurements"),
                       _mean("indice_aqi").alias("mean_aqi"),
                       (F.count_if(F.col("seuil_oms_depasse")) / F.nullif(F.count(F.lit(1)), F.lit(0)))
                       .alias("exceedance_rate"),
                       F.max("inserted_at_utc").alias("last_inserted_at_utc"))
    nc = countries.agg(F.count(F.lit(1)).alias("active_countries"))
    ns = station_dim.agg(F.count(F.lit(1)).alias("active_stations"))
    return (nc.crossJoin(ns).crossJoin(figures)
            .select("active_countries", "active_stations", "measurements", "mean_aqi",
                    "exceedance_rate", "last_inserted_at_utc"))


FILTERABLE = ["pays_code", "station_code", "annee", "parameter_code", "continent", "ville"]


def filtered_facts(wide: DataFrame, **values) -> DataFrame:
    """Wide fact rows narrowed by the given exact-match filters; unset filters keep all rows."""
    out = wide
    for name, value in values.items():
        if name not in FILTERABLE:
            raise ValueError(f"unknown filter {name}")
        if value is not None:
            out = out.filter(F.col(name) == F.lit(value))
    return out.select("station_code", "date_heure_utc", "parameter_code", "valeur", "indice_aqi",
                      "seuil_oms_depasse", "pays_code", "continent", "ville", "annee")


def station_map(station_dim: DataFrame, countries: DataFrame) -> DataFrame:
    return (station_dim.join(countries.select("pays_code", "pays_nom"), "pays_code")
            .select("station_code", "station_nom", "ville", "pays_nom", "latitude", "longitude"))


def pollutant_trend(wide: DataFrame) -> DataFrame:
    return (wide.groupBy("parameter_code", "annee", "mois")
            .agg(_mean("valeur").alias("valeur_moyenne"), _mean("indice_aqi").alias("aqi_moyen"),
                 F.count(F.lit(1)).alias("nb_mesures")))


def critical_places(wide: DataFrame, k: int = 10) -> DataFrame:
    """Top-k stations by mean AQI; ties by station name then code."""
    per_station = (wide.groupBy("station_code")
                   .agg(_mean("indice_aqi").alias("aqi_moyen"), F.count(F.lit(1)).alias("nb_mesures"),
                        F.first("station_nom").alias("station_nom"), F.first("pays_nom").alias("pays_nom")))
    return _ranked_top(per_station, "aqi_moyen", ["station_nom", "station_code"], k,
                       ["station_code", "station_nom", "pays_nom", "aqi_moyen", "nb_mesures"])


def critical_cities(wide: DataFrame, k: int = 10) -> DataFrame:
    """Top-k (city, country) pairs by mean AQI over all their stations; ties by city then country."""
    per_city = (wide.groupBy("ville", "pays_code")
                .agg(_mean("indice_aqi").alias("aqi_moyen"), F.count_distinct("station_code").alias("nb_stations"),
                     F.count(F.lit(1)).alias("nb_mesures")))
    return _ranked_top(per_city, "aqi_moyen", ["ville", "pays_code"], k,
                       ["ville", "pays_code", "aqi_moyen", "nb_stations", "nb_mesures"])


def continent_comparison(wide: DataFrame) -> DataFrame:
    return (wide.groupBy("continent", "parameter_code")
            .agg(_mean("valeur").alias("valeur_moyenne"), _mean("indice_aqi").alias("aqi_moyen"),
                 _rate("seuil_oms_depasse").alias("taux_depassement"),
                 F.count_distinct("station_code").alias("nb_stations"),
                 F.count(F.lit(1)).alias("nb_mesures")))


def exceedances_by_season(wide: DataFrame) -> DataFrame:
    return (wide.groupBy("saison", "parameter_code")
            .agg(F.count(F.lit(1)).alias("nb_mesures"),
                 F.count_if(F.col("seuil_oms_depasse")).alias("nb_depassements"))
            .withColumn("taux_depassement", F.col("nb_depassements") / F.col("nb_mesures")))


def weather_impact(fact: DataFrame) -> DataFrame:
    return (fact.groupBy("temp_bande", "humidite_bande", "vent_bande", "pluie_classe", "parameter_code")
            .agg(F.count(F.lit(1)).alias("nb_mesures"), _mean("valeur").alias("valeur_moyenne"),
                 _mean("indice_aqi").alias("aqi_moyen"), _mean("temperature_c").alias("temperature_moyenne_c"),
                 _mean("humidite_relative_pct").alias("humidite_moyenne_pct"),
                 _rate("seuil_oms_depasse").alias("taux_depassement")))


def drilldown(wide: DataFrame) -> DataFrame:
    """Totals at every level of country > station > pollutant > year, plus the grand total.

    ``rollup`` computes all five grouping levels from one partial aggregate;
    ``niveau`` is the number of grouped columns.
    """
    keys = ["pays_code", "station_code", "parameter_code", "annee"]
    gid = F.grouping_id(*keys)
    agg = (wide.rollup(*keys)
           .agg(_mean("indice_aqi").alias("aqi_moyen"), F.count(F.lit(1)).alias("nb_mesures"),
                F.count_if(F.col("seuil_oms_depasse")).alias("nb_depassements"), gid.alias("_gid")))
    # grouping_id bit i (from the right) is set when keys[-1-i] is aggregated away.
    niveau = (F.when(F.col("_gid") == 0, 4).when(F.col("_gid") == 1, 3).when(F.col("_gid") == 3, 2)
              .when(F.col("_gid") == 7, 1).otherwise(0))
    return agg.select(niveau.cast("int").alias("niveau"), *keys, "aqi_moyen", "nb_mesures", "nb_depassements")
