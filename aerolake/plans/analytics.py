"""Analyses of the loaded data: lateness, gaps, coverage holes, percentiles, models.

Everything is built-in Spark expressions.  The least-squares fit reduces each
country to a handful of numerically stable moments (means, covariances) in one
grouped aggregate and solves the small normal equations with column expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerolake.operators import readings

_HOUR_MICROS = 3_600_000_000


def late_readings(raw_measurements: DataFrame, stations: DataFrame, late_hours: int = 48) -> DataFrame:
    """Per station and pollutant: readings whose first landing came over ``late_hours`` after their time."""
    active = raw_measurements.join(stations.select("station_code"), "station_code", "left_semi")
    rows = readings.flatten_readings(active)
    first_landing = (rows.groupBy(*readings.STAGING_COLUMNS)
                     .agg(F.min("fetched_at").alias("first_fetched_at")))
    delay = F.timestamp_diff("MICROSECOND", F.col("date_heure_utc"), F.col("first_fetched_at"))
    late = first_landing.withColumn("_delay", delay).filter(F.col("_delay") > F.lit(late_hours * _HOUR_MICROS))
    return (late.groupBy("station_code", "parameter_code")
            .agg(F.count(F.lit(1)).alias("nb_tardives"),
                 F.floor(F.max("_delay") / F.lit(_HOUR_MICROS)).cast("long").alias("retard_max_heures")))


def readings_without_weather(hourly: DataFrame, weather: DataFrame, stations: DataFrame) -> DataFrame:
    """Per active station, pollutant hours that the fact drops for lack of clean weather."""
    active = hourly.join(stations.select("station_code"), "station_code", "left_semi")
    dropped = active.join(weather.select("station_code", "bucket_utc"), ["station_code", "bucket_utc"], "left_anti")
    return (dropped.groupBy("station_code")
            .agg(F.count(F.lit(1)).alias("nb_heures"), F.min("bucket_utc").alias("premiere_heure"),
                 F.max("bucket_utc").alias("derniere_heure")))


def stalled_series(hourly: DataFrame, stations: DataFrame, max_gap_hours: int = 168) -> DataFrame:
    """Gaps over ``max_gap_hours`` between consecutive hours of a station's pollutant series.

    The window is partitioned by (station, pollutant) over hourly means, so a
    partition holds at most one row per hour of the covered span, however many
    readings or re-fetches a station has.
    """
    active = hourly.join(stations.select("station_code"), "station_code", "left_semi")
    w = Window.partitionBy("station_code", "parameter_code").orderBy("bucket_utc")
    nxt = active.select("station_code", "parameter_code", F.col("bucket_utc").alias("gap_start"),
                        F.lead("bucket_utc").over(w).alias("gap_end"))
    hours = F.timestamp_diff("HOUR", F.col("gap_start"), F.col("gap_end"))
    return (nxt.filter(F.col("gap_end").isNotNull())
            .withColumn("gap_hours", hours.cast("long"))
            .filter(F.timestamp_diff("MICROSECOND", F.col("gap_start"), F.col("gap_end"))
                    > F.lit(max_gap_hours * _HOUR_MICROS)))


def approx_aqi_percentiles(fact: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of hourly AQI per pollutant and month.

    ``percentile_approx`` keeps a mergeable quantile sketch per group (relative rank
    error 1/accuracy), so groups of any size aggregate map-side before the shuffle.
    """
    t = F.col("date_heure_utc")
    pct = F.percentile_approx(F.col("indice_aqi").cast("int"), [0.5, 0.9, 0.99], accuracy)
    return (fact.groupBy("parameter_code", F.year(t).cast("short").alias("annee"),
                         F.month(t).cast("short").alias("mois"))
            .agg(F.count(F.lit(1)).alias("nb_mesures"), pct.alias("_p"))
            .select("parameter_code", "annee", "mois", "nb_mesures",
                    F.col("_p")[0].cast("int").alias("aqi_p50"), F.col("_p")[1].cast("int").alias("aqi_p90"),
                    F.col("_p")[2].cast("int").alias("aqi_p99")))


def approx_distinct_sensors(raw_measurements: DataFrame, stations: DataFrame) -> DataFrame:
    """Distinct reporting sensors per country over all landed reading responses.

    Distinct (country, sensor) pairs are found by a two-phase aggregate (map-side
    de-duplication, then one shuffle of the few pairs), which is exact and costs
    the same as a sketch here, because sensors are few compared with responses.
    """
    st = stations.select("station_code", "pays_code")
    pairs = (raw_measurements.select("station_code", "sensor_id").join(st, "station_code")
             .select("pays_code", "sensor_id").distinct())
    return pairs.groupBy("pays_code").agg(F.count(F.lit(1)).alias("nb_capteurs_approx"))


_REGRESSORS = ["temperature_c", "humidite_relative_pct", "vitesse_vent_10m_ms", "precipitation_mm"]
_RANK_TOLERANCE = 1e-10


def _solve_normal_equations(df: DataFrame, k: int) -> DataFrame:
    """Adds ``b1..bk`` solving cxx @ b = cxy per row (Cholesky of the correlation-scaled
    matrix, then forward and back substitution) and ``_full`` (all pivots positive; null
    where a regressor is constant).

    Every intermediate is its own column, so each is computed once per row and the
    generated code stays small.
    """
    def cov(i, j):
        return F.col(f"cxx_{min(i, j)}_{max(i, j)}")

    df = df.select("*", *[F.sqrt(cov(i, i)).alias(f"_s{i}") for i in range(k)])
    df = df.select("*", *[F.try_divide(cov(i, j), F.col(f"_s{i}") * F.col(f"_s{j}")).alias(f"_r{i}_{j}")
                          for i in range(k) for j in range(i + 1)])
    for i in range(k):
        for j in range(i + 1):
            acc = F.col(f"_r{i}_{j}")
            for m in range(j):
                acc = acc - F.col(f"_l{i}_{m}") * F.col(f"_l{j}_{m}")
            if i == j:
                df = df.withColumn(f"_p{i}", acc)
                df = df.withColumn(f"_l{i}_{i}", F.sqrt(F.greatest(F.col(f"_p{i}"), F.lit(_RANK_TOLERANCE))))
            else:
                df = df.withColumn(f"_l{i}_{j}", acc / F.col(f"_l{j}_{j}"))
    for i in range(k):
        acc = F.try_divide(F.col(f"cxy_{i}"), F.col(f"_s{i}"))
        for m in range(i):
            acc = acc - F.col(f"_l{i}_{m}") * F.col(f"_y{m}")
        df = df.withColumn(f"_y{i}", acc / F.col(f"_l{i}_{i}"))
    for i in reversed(range(k)):
        acc = F.col(f"_y{i}")
        for m in range(i + 1, k):
            acc = acc - F.col(f"_l{m}_{i}") * F.col(f"_z{m}")
        df = df.withColumn(f"_z{i}", acc / F.col(f"_l{i}_{i}"))
    full = F.lit(True)
    for i in range(k):
        full = full & (F.col(f"_p{i}") > F.lit(_RANK_TOLERANCE))
    return df.select("*", *[F.try_divide(F.col(f"_z{i}"), F.col(f"_s{i}")).alias(f"b{i + 1}") for i in range(k)],
                     full.alias("_full"))


def pm25_weather_regression(fact: DataFrame, stations: DataFrame, min_rows: int = 20) -> DataFrame:
    """Per-country OLS of hourly PM2.5 on temperature, humidity, wind and rain.

    One grouped aggregate reduces each country to means and population covariances
    (numerically stable, combined map-side); the centred normal equations are then
    solved row by row with built-in expressions, so nothing leaves the JVM.
    """
    st = stations.select("station_code", "pays_code")
    rows = (fact.filter(F.col("parameter_code") == "pm25").join(st, "station_code")
            .select("pays_code", F.col("valeur").cast("double").alias("y"),
                    *[F.col(c).cast("double").alias(f"x{i}") for i, c in enumerate(_REGRESSORS)]))
    k = len(_REGRESSORS)
    aggs = [F.count(F.lit(1)).alias("n"), F.avg("y").alias("my"), F.var_pop("y").alias("vy")]
    aggs += [F.avg(f"x{i}").alias(f"mx_{i}") for i in range(k)]
    aggs += [F.covar_pop(f"x{i}", "y").alias(f"cxy_{i}") for i in range(k)]
    aggs += [F.covar_pop(f"x{i}", f"x{j}").alias(f"cxx_{i}_{j}") for i in range(k) for j in range(i, k)]
    moments = rows.groupBy("pays_code").agg(*aggs).filter(F.col("n") >= min_rows)
    solved = _solve_normal_equations(moments, k)
    b0 = F.col("my")
    explained = F.lit(0.0)
    for i in range(k):
        b0 = b0 - F.col(f"b{i + 1}") * F.col(f"mx_{i}")
        explained = explained + F.col(f"b{i + 1}") * F.col(f"cxy_{i}")
    return (solved.filter(F.coalesce(F.col("_full"), F.lit(False)))
            .select("pays_code", F.col("n").alias("nb_lignes"), b0.alias("b0"),
                    F.col("b1").alias("b1_temperature"), F.col("b2").alias("b2_humidite"),
                    F.col("b3").alias("b3_vent"), F.col("b4").alias("b4_pluie"),
                    F.when(F.col("vy") > 0, explained / F.col("vy")).alias("r2")))


def pm25_death_rate_correlation(pm25_vs_country: DataFrame, indicator_fact: DataFrame,
                                min_pairs: int = 3) -> DataFrame:
    """Per year, Pearson correlation across countries of station PM2.5 and the death rate."""
    death = (indicator_fact.filter(F.col("indicator_code") == "AIR_POLLUTION_DEATH_RATE")
             .select("pays_code", "annee", F.col("indicator_valeur").cast("double").alias("y")))
    pairs = pm25_vs_country.select("pays_code", "annee", F.col("station_pm25_moyen").alias("x")) \
        .join(death, ["pays_code", "annee"])
    return (pairs.groupBy("annee")
            .agg(F.count(F.lit(1)).alias("nb_pays"), F.corr("x", "y").alias("_c"),
                 F.var_pop("x").alias("_vx"), F.var_pop("y").alias("_vy"))
            .filter(F.col("nb_pays") >= min_pairs)
            .select("annee", "nb_pays",
                    F.when((F.col("_vx") > 0) & (F.col("_vy") > 0), F.col("_c")).alias("correlation")))


def pollution_episodes(fact: DataFrame) -> DataFrame:
    """Unbroken runs of hours above the WHO threshold per station and pollutant, with their length, peak and mean.

    Runs are first found within each month of a series and then joined where one ends an hour before
    the next begins, so no task sorts a whole series; what is joined are a few runs a month.
    """
    series, hour = ["station_code", "parameter_code"], F.expr("INTERVAL 1 HOUR")

    def run_number(window, start: str, end: str):
        starts = F.coalesce(F.lag(end).over(window) + hour != F.col(start), F.lit(True))
        return starts.cast("long")

    above = fact.filter("seuil_oms_depasse").select(*series, "date_heure_utc", "valeur", F.trunc("date_heure_utc", "month").alias("month"))
    monthly = Window.partitionBy(*series, "month").orderBy("date_heure_utc")
    runs = (above.withColumn("_new", run_number(monthly, "date_heure_utc", "date_heure_utc"))
            .withColumn("run", F.sum("_new").over(monthly))
            .groupBy(*series, "month", "run")
            .agg(F.min("date_heure_utc").alias("first"), F.max("date_heure_utc").alias("last"), F.count(F.lit(1)).alias("n"),
                 F.max("valeur").alias("most"), F.sum("valeur").alias("total")))
    whole = Window.partitionBy(*series).orderBy("first")
    return (runs.withColumn("_new", run_number(whole, "first", "last")).withColumn("episode", F.sum("_new").over(whole))
            .groupBy(*series, "episode")
            .agg(F.min("first").alias("debut_utc"), F.max("last").alias("fin_utc"), F.sum("n").alias("nb_heures"),
                 F.max("most").alias("valeur_max"), (F.sum("total").cast("double") / F.sum("n")).alias("valeur_moyenne"))
            .drop("episode"))
