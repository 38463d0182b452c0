"""Forecast of hourly PM2.5 for each station's last day, learned from everything measured before it.

Each station's hours are dealt into days counted back from its latest hour; day 0 is forecast.
A row is described only by what was known a day's start before it (the station's last value and
its recent means) and by the weather of its own hour.  One linear model over all stations is
fitted to the days before day 0, each described in the same way, and then applied to day 0.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerolake.operators.merge import lineage_cut

HISTORY_DAYS = 7
DAY_HOURS = 24
FEATURES = ["one", "last_value", "last_day", "week", "same_hour", "temperature_c", "humidite_relative_pct",
            "vitesse_vent_10m_ms", "precipitation_mm"]
# Where there is little to learn from, the forecast stays near the mean of the same hour of the last days.
PRIOR = np.array([0, 0, 0, 0.3, 0.7, 0, 0, 0, 0])
PRIOR_WEIGHT = 10.0


def described_hours(fact: DataFrame) -> DataFrame:
    """PM2.5 hours with their day (0 is the last), and the features known before that day began."""
    hours = lineage_cut(fact.filter("parameter_code = 'pm25'").select(
        "station_code", "date_heure_utc", "valeur", F.col("valeur").cast("double").alias("y"),
        *[F.col(c).cast("double").alias(c) for c in FEATURES[5:]]))
    latest = hours.groupBy("station_code").agg(F.max("date_heure_utc").alias("latest"))
    back = F.timestamp_diff("HOUR", F.col("date_heure_utc"), F.col("latest"))
    dealt = hours.join(latest, "station_code").withColumns(
        {"day": F.floor(back / DAY_HOURS).cast("int"), "slot": (back % DAY_HOURS).cast("int")})
    days = dealt.groupBy("station_code", "day").agg(
        F.sum("y").alias("total"), F.count("y").alias("n"), F.max_by("y", "date_heure_utc").alias("closing"))
    earlier = Window.partitionBy("station_code").orderBy("day")
    recent = earlier.rangeBetween(1, HISTORY_DAYS)
    known = days.select(
        "station_code", "day", F.lead("closing").over(earlier).alias("last_value"),
        F.lead(F.col("total") / F.col("n")).over(earlier).alias("last_day"),
        (F.sum("total").over(recent) / F.sum("n").over(recent)).alias("week")).filter(F.col("last_value").isNotNull())
    same_hour = F.avg("y").over(Window.partitionBy("station_code", "slot").orderBy("day").rangeBetween(1, HISTORY_DAYS))
    week = F.coalesce("week", "last_day")
    return (dealt.withColumn("same_hour", same_hour).join(known, ["station_code", "day"])
            .withColumns({"one": F.lit(1.0), "week": week, "same_hour": F.coalesce("same_hour", week)}))


def fitted_weights(rows: DataFrame) -> np.ndarray:
    """Least-squares weights of the features, from their sums of products: one aggregate, whatever the number of rows."""
    names = [*FEATURES, "y"]
    sums = rows.agg(*[F.coalesce(F.sum(F.col(a) * F.col(b)), F.lit(0.0)) for i, a in enumerate(names) for b in names[i:]]).first()
    products = np.zeros((len(names), len(names)))
    products[np.triu_indices(len(names))] = sums
    products = products + np.triu(products, 1).T
    among, with_y = products[:-1, :-1], products[:-1, -1]
    return PRIOR + np.linalg.solve(among + PRIOR_WEIGHT * np.eye(len(FEATURES)), with_y - among @ PRIOR)


def pm25_forecast(fact: DataFrame) -> DataFrame:
    """Measured and forecast PM2.5 of every station's last 24 hours; stations without earlier hours are left out."""
    rows = lineage_cut(described_hours(fact))
    weights = fitted_weights(rows.filter("day > 0"))
    forecast = sum((F.col(name) * float(w) for name, w in zip(FEATURES, weights)), F.lit(0.0))
    return rows.filter("day = 0").select("station_code", "date_heure_utc", "valeur", F.greatest(forecast, F.lit(0.0)).alias("prevision"))
