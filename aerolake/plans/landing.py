"""The warehouse as lazy DataFrames over one landing folder.

``Landing`` names every intermediate of the load once (stations, countries,
staged readings, hourly means, clean weather, calendar, facts) and memoises the
DataFrame, so a query that combines several of them gets one logical plan in
which Spark can reuse identical exchanges instead of recomputing branches.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.functions import rules
from aerolake.operators import calendar as cal
from aerolake.operators import facts, indicators, readings, stations, weather
from aerolake.operators.merge import lineage_cut
from aerolake.operators.partitioning import partitions_for
from aerolake.settings import RunSettings
from aerolake.sources.raw import read_landed, spread_scan


class Landing:
    """Lazy warehouse tables derived from the raw tables of ``landing_dir``.

    ``measurements`` and ``weather_raw`` may be replaced by any DataFrame of the
    landed shape (for example a refresh batch or a micro-batch).
    """

    def __init__(self, spark: SparkSession, landing_dir: str, settings: RunSettings | None = None,
                 measurements: DataFrame | None = None, weather_raw: DataFrame | None = None,
                 inserted_at: dt.datetime | None = None):
        self.spark = spark
        self.landing_dir = landing_dir
        self.settings = settings or RunSettings.from_session(spark)
        self._measurements = measurements
        self._weather_raw = weather_raw
        self.inserted_at = inserted_at or self.settings.as_of

    @property
    def as_of(self) -> dt.datetime:
        return self.settings.as_of

    def raw(self, name: str) -> DataFrame:
        return read_landed(self.spark, self.landing_dir, name)

    @cached_property
    def locations(self) -> DataFrame:
        return self.raw("location_responses")

    @cached_property
    def measurements(self) -> DataFrame:
        if self._measurements is not None:
            return self._measurements
        return spread_scan(self.raw("measurement_responses"))

    @cached_property
    def weather_raw(self) -> DataFrame:
        if self._weather_raw is not None:
            return self._weather_raw
        return spread_scan(self.raw("weather_responses"))

    @cached_property
    def partitions(self) -> int:
        """One number for readings and weather, so that they join without another shuffle."""
        return partitions_for(self.measurements, self.weather_raw)

    @cached_property
    def csvs(self) -> dict[str, DataFrame]:
        return indicators.landed_csvs(self.spark, self.landing_dir)

    @cached_property
    def refresh_log(self) -> DataFrame:
        return self.raw("refresh_log")

    # dimensions: one row per station or country, read by almost every query, so they are
    # computed once and kept in the shared checkpoint folder instead of being re-derived
    # from the lookup bodies in every branch of a plan.
    @cached_property
    def chosen(self) -> DataFrame:
        return lineage_cut(stations.chosen_candidates(self.locations))

    @cached_property
    def stations(self) -> DataFrame:
        return stations.active_stations(self.chosen, self.as_of)

    @cached_property
    def countries(self) -> DataFrame:
        return lineage_cut(stations.countries_of(self.chosen, self.as_of))

    @cached_property
    def sensors(self) -> DataFrame:
        return stations.sensor_catalog(self.locations, self.stations)

    # readings
    @cached_property
    def staged(self) -> DataFrame:
        """Distinct readings of active stations, with their hour bucket."""
        return readings.measurement_flatten(self.measurements, self.stations, self.partitions)

    @cached_property
    def hourly(self) -> DataFrame:
        return readings.hourly_mean(self.staged)

    # weather
    @cached_property
    def weather(self) -> DataFrame:
        return weather.weather_clean(self.weather_raw, self.partitions)

    @cached_property
    def weather_times(self) -> DataFrame:
        return weather.weather_times(self.weather_raw)

    @cached_property
    def calendar(self) -> DataFrame:
        return cal.calendar_load(self.staged, self.weather_times)

    # facts
    @cached_property
    def fact(self) -> DataFrame:
        return facts.pollution_fact(self.hourly, self.weather, self.stations, self.inserted_at)

    @cached_property
    def indicators(self) -> DataFrame:
        return indicators.indicator_load(self.csvs, self.countries, self.as_of)

    @cached_property
    def wide(self) -> DataFrame:
        """The hourly fact with station, country and calendar attributes (the dashboard source)."""
        return wide_fact(self.fact, self.stations, self.countries)


def wide_fact(fact: DataFrame, station_dim: DataFrame, country_dim: DataFrame) -> DataFrame:
    """Fact joined to station, country and calendar attributes.

    The calendar attributes the dashboards use (year, month, season) are functions
    of the hour, so they are computed on the fact row instead of joining the hour
    dimension; the result equals the join because every fact hour is in it.
    Station and country dimensions hold one row per station and country.
    """
    st = station_dim.select("station_code", "pays_code", "station_nom", "ville", "latitude", "longitude")
    co = country_dim.select("pays_code", "pays_nom", "continent")
    t = F.col("date_heure_utc")
    return (fact.join(st, "station_code").join(co, "pays_code")
            .withColumn("annee", F.year(t).cast("short"))
            .withColumn("mois", F.month(t).cast("short"))
            .withColumn("saison", rules.season(F.month(t))))
