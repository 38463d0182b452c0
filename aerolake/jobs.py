"""Job entry points: each takes a Spark session and a landing folder and returns a DataFrame.

A landing folder holds the raw tables described in ``aerolake.sources.raw``.
The run clock and request bases come from ``RunSettings.from_session``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.operators import calendar, facts, readings, stations, weather
from aerolake.operators import indicators as ind
from aerolake.operators.merge import lineage_cut, stored
from aerolake.operators.partitioning import by_station_hour
from aerolake.plans import analytics, constraints, dashboard, forecast, incremental, published, reports, views, warehouse
from aerolake.plans.landing import Landing
from aerolake.settings import new_run_dir


def _land(spark: SparkSession, landing_dir: str) -> Landing:
    return Landing(spark, landing_dir)


# core loads ---------------------------------------------------------------

def station_load(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Active stations picked from the station lookups."""
    return _land(spark, landing_dir).stations


def country_load(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Country dimension of active stations."""
    return _land(spark, landing_dir).countries


def measurement_flatten(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Distinct typed readings of active stations."""
    return _land(spark, landing_dir).staged.select(*readings.STAGING_COLUMNS)


def hourly_mean(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Hourly mean of unit-normalised readings per station and pollutant."""
    return _land(spark, landing_dir).hourly


def weather_clean(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Clean hourly weather per station with bands."""
    return _land(spark, landing_dir).weather.select(*weather.CLEAN_COLUMNS)


def calendar_load(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Hour dimension of every observed hour."""
    return _land(spark, landing_dir).calendar


def pollution_fact_load(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Hourly pollution fact with weather, AQI and WHO flag."""
    return _land(spark, landing_dir).fact.select(*facts.FACT_COLUMNS)


def indicator_load(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Annual indicator fact of countries with active stations."""
    return _land(spark, landing_dir).indicators.select(*ind.INDICATOR_COLUMNS)


# views ----------------------------------------------------------------------

def station_yearly_pollution(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Flagship view: yearly pollution per station and pollutant."""
    land = _land(spark, landing_dir)
    return views.station_yearly_pollution(land.fact, land.stations, land.countries,
                                          facts.pollutant_dimension(spark))


def active_station_countries(spark: SparkSession, landing_dir: str) -> DataFrame:
    land = _land(spark, landing_dir)
    return views.active_station_countries(land.stations, land.countries)


def active_country_indicators(spark: SparkSession, landing_dir: str) -> DataFrame:
    land = _land(spark, landing_dir)
    return views.active_country_indicators(land.indicators, land.countries)


def station_vs_country_pm25(spark: SparkSession, landing_dir: str) -> DataFrame:
    land = _land(spark, landing_dir)
    return views.station_vs_country_pm25(land.fact, land.stations, land.countries, land.indicators)


# quarantine and staging audits ------------------------------------------------

def location_rejects(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Station lookup bodies that are not JSON."""
    return stations.location_rejects(_land(spark, landing_dir).locations)


def measurement_rejects(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Reading bodies and elements that would abort a load."""
    return readings.measurement_rejects(_land(spark, landing_dir).measurements)


def weather_rejects(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Weather bodies that are not JSON or lack hourly arrays."""
    return weather.weather_rejects(_land(spark, landing_dir).weather_raw)


def indicator_rejects(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Indicator CSV rows the annual load drops, with the first failing rule."""
    land = _land(spark, landing_dir)
    return ind.indicator_rejects(land.csvs, land.countries)


def duplicate_batch_keys(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Keys repeated within one load batch (weather hours, indicator country-years)."""
    land = _land(spark, landing_dir)
    return weather.duplicate_weather_keys(land.weather_raw).unionByName(
        ind.duplicate_indicator_keys(land.csvs))


def unit_audit(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Unit labels per pollutant among staged readings, and whether they convert."""
    return readings.unit_audit(_land(spark, landing_dir).staged)


def full_page_responses(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Reading responses that hit the page limit."""
    return readings.full_page_responses(_land(spark, landing_dir).measurements)


def stale_stations(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Stations whose chosen lookup is older than the activity horizon."""
    land = _land(spark, landing_dir)
    return stations.stale_stations(land.locations, land.as_of)


def station_attribute_history(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Versions of each station's name, city, coordinates and zone type over all its lookups."""
    land = _land(spark, landing_dir)
    return stations.attribute_history(land.raw("station_lookup_history").unionByName(land.locations))


def reading_reconciliation(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Landed readings per station that reached the hourly fact, or the reason why they didn't."""
    land = _land(spark, landing_dir)
    return readings.reading_outcomes(land.measurements, land.stations, land.weather, land.partitions)


def sensor_catalog(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Catalog-pollutant sensors of active stations."""
    return _land(spark, landing_dir).sensors


def weather_classes(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Weather-class dimension as the hourly fact load fills it."""
    return weather.weather_classes(_land(spark, landing_dir).weather)


def weather_load(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Weather-class rows added by the weather workflow's own rule."""
    return weather.weather_load_classes(_land(spark, landing_dir).weather_raw)


# reports ------------------------------------------------------------------------

def table_row_counts(spark: SparkSession, landing_dir: str) -> DataFrame:
    land = _land(spark, landing_dir)
    return reports.table_row_counts(land.countries, land.stations, land.fact, land.indicators)


def country_listing(spark: SparkSession, landing_dir: str) -> DataFrame:
    return reports.country_listing(_land(spark, landing_dir).countries)


def fact_null_cells(spark: SparkSession, landing_dir: str) -> DataFrame:
    return reports.fact_null_cells(_land(spark, landing_dir).fact)


def indicator_null_cells(spark: SparkSession, landing_dir: str) -> DataFrame:
    return reports.indicator_null_cells(_land(spark, landing_dir).indicators)


def station_coverage(spark: SparkSession, landing_dir: str) -> DataFrame:
    land = _land(spark, landing_dir)
    return reports.station_coverage(land.stations, land.staged, land.weather_times)


def refresh_snapshot(spark: SparkSession, landing_dir: str) -> DataFrame:
    land = _land(spark, landing_dir)
    return reports.refresh_snapshot(land.fact, land.indicators, land.staged, land.weather_raw)


def staged_readings_by_station(spark: SparkSession, landing_dir: str) -> DataFrame:
    return reports.staged_readings_by_station(_land(spark, landing_dir).staged)


# dashboard ----------------------------------------------------------------------

def kpi_summary(spark: SparkSession, landing_dir: str) -> DataFrame:
    land = _land(spark, landing_dir)
    return dashboard.kpi_summary(land.wide, land.stations, land.countries)


def filtered_facts(spark: SparkSession, landing_dir: str, pays_code: str | None = "FRA",
                   annee: int | None = 2024, parameter_code: str | None = "pm25",
                   station_code: str | None = None, continent: str | None = None,
                   ville: str | None = None) -> DataFrame:
    """Wide fact rows narrowed by optional filters (by default France, 2024, PM2.5)."""
    return dashboard.filtered_facts(_land(spark, landing_dir).wide, pays_code=pays_code, annee=annee,
                                    parameter_code=parameter_code, station_code=station_code,
                                    continent=continent, ville=ville)


def station_map(spark: SparkSession, landing_dir: str) -> DataFrame:
    land = _land(spark, landing_dir)
    return dashboard.station_map(land.stations, land.countries)


def pollutant_trend(spark: SparkSession, landing_dir: str) -> DataFrame:
    return dashboard.pollutant_trend(_land(spark, landing_dir).wide)


def critical_places(spark: SparkSession, landing_dir: str) -> DataFrame:
    return dashboard.critical_places(_land(spark, landing_dir).wide)


def critical_cities(spark: SparkSession, landing_dir: str) -> DataFrame:
    return dashboard.critical_cities(_land(spark, landing_dir).wide)


def continent_comparison(spark: SparkSession, landing_dir: str) -> DataFrame:
    return dashboard.continent_comparison(_land(spark, landing_dir).wide)


def exceedances_by_season(spark: SparkSession, landing_dir: str) -> DataFrame:
    return dashboard.exceedances_by_season(_land(spark, landing_dir).wide)


def weather_impact(spark: SparkSession, landing_dir: str) -> DataFrame:
    return dashboard.weather_impact(_land(spark, landing_dir).fact)


def drilldown(spark: SparkSession, landing_dir: str) -> DataFrame:
    return dashboard.drilldown(_land(spark, landing_dir).wide)


# analyses -----------------------------------------------------------------------

def late_readings(spark: SparkSession, landing_dir: str) -> DataFrame:
    land = _land(spark, landing_dir)
    return analytics.late_readings(land.measurements, land.stations)


def readings_without_weather(spark: SparkSession, landing_dir: str) -> DataFrame:
    land = _land(spark, landing_dir)
    return analytics.readings_without_weather(land.hourly, land.weather, land.stations)


def stalled_series(spark: SparkSession, landing_dir: str) -> DataFrame:
    land = _land(spark, landing_dir)
    return analytics.stalled_series(land.hourly, land.stations)


def pollution_episodes(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Unbroken runs of hours above the WHO threshold per station and pollutant."""
    return analytics.pollution_episodes(_land(spark, landing_dir).fact)


def approx_aqi_percentiles(spark: SparkSession, landing_dir: str) -> DataFrame:
    return analytics.approx_aqi_percentiles(_land(spark, landing_dir).fact)


def approx_distinct_sensors(spark: SparkSession, landing_dir: str) -> DataFrame:
    land = _land(spark, landing_dir)
    return analytics.approx_distinct_sensors(land.measurements, land.stations)


def pm25_weather_regression(spark: SparkSession, landing_dir: str) -> DataFrame:
    land = _land(spark, landing_dir)
    return analytics.pm25_weather_regression(land.fact, land.stations)


def pm25_forecast(spark: SparkSession, landing_dir: str) -> DataFrame:
    """PM2.5 forecast for each station's last 24 hours, learned from all hours before them."""
    return forecast.pm25_forecast(_land(spark, landing_dir).fact)


def pm25_death_rate_correlation(spark: SparkSession, landing_dir: str) -> DataFrame:
    land = _land(spark, landing_dir)
    vs = views.station_vs_country_pm25(land.fact, land.stations, land.countries, land.indicators)
    return analytics.pm25_death_rate_correlation(vs, land.indicators)


# incremental requests and run log ------------------------------------------------

def measurement_windows(spark: SparkSession, landing_dir: str) -> DataFrame:
    land = _land(spark, landing_dir)
    return incremental.measurement_windows(land.sensors, land.stations, land.fact, land.as_of)


def weather_windows(spark: SparkSession, landing_dir: str) -> DataFrame:
    land = _land(spark, landing_dir)
    return incremental.weather_windows(land.stations, land.weather_raw, land.as_of)


def location_request_urls(spark: SparkSession, landing_dir: str) -> DataFrame:
    land = _land(spark, landing_dir)
    return incremental.location_request_urls(land.locations, land.settings.locations_base)


def measurement_request_urls(spark: SparkSession, landing_dir: str) -> DataFrame:
    land = _land(spark, landing_dir)
    windows = incremental.measurement_windows(land.sensors, land.stations, land.fact, land.as_of)
    return incremental.measurement_request_urls(windows, land.settings.sensors_base)


def weather_request_urls(spark: SparkSession, landing_dir: str) -> DataFrame:
    land = _land(spark, landing_dir)
    windows = incremental.weather_windows(land.stations, land.weather_raw, land.as_of)
    return incremental.weather_request_urls(windows, land.settings.weather_base)


def full_page_followups(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Requests for the readings beyond every full page."""
    land = _land(spark, landing_dir)
    return incremental.full_page_followups(land.measurements, land.as_of, land.settings.sensors_base)


def weather_gap_requests(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Requests for the days inside the stored weather span that no clean hour covers."""
    land = _land(spark, landing_dir)
    return incremental.weather_gap_requests(land.stations, land.weather_raw, land.weather, land.as_of, land.settings.weather_base)


def refresh_status(spark: SparkSession, landing_dir: str) -> DataFrame:
    return incremental.refresh_status(_land(spark, landing_dir).refresh_log)


def recent_refreshes(spark: SparkSession, landing_dir: str) -> DataFrame:
    return incremental.recent_refreshes(_land(spark, landing_dir).refresh_log)


def latest_running_refresh(spark: SparkSession, landing_dir: str) -> DataFrame:
    return incremental.latest_running(_land(spark, landing_dir).refresh_log)


def refresh_start(spark: SparkSession, landing_dir: str) -> DataFrame:
    land = _land(spark, landing_dir)
    return incremental.start_refresh(land.refresh_log, land.fact, land.indicators, land.as_of)


def refresh_finish(spark: SparkSession, landing_dir: str) -> DataFrame:
    land = _land(spark, landing_dir)
    return incremental.finish_refresh(land.refresh_log, land.fact, land.indicators, land.as_of)


# stored warehouse workflows --------------------------------------------------------

def _fresh_root(spark: SparkSession, label: str) -> str:
    return new_run_dir(spark, label)


def full_rebuild(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Rebuild a fresh warehouse from the landing folder (run log kept) and return its hourly fact."""
    land = _land(spark, landing_dir)
    root = _fresh_root(spark, "warehouse")
    wh = warehouse.Warehouse(spark, root)
    warehouse.seed_run_log(wh, land.refresh_log)
    return warehouse.full_rebuild(spark, root, land)


def pollution_only_refresh(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Pollution-only run against the landed weather; returns the stored hourly fact."""
    land = _land(spark, landing_dir)
    root = _fresh_root(spark, "warehouse")
    warehouse.init_tables(spark, root)
    warehouse.load_weather(warehouse.Warehouse(spark, root), land.weather_raw)
    return warehouse.pollution_only_refresh(spark, root, land)


def schema_init(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Create every table of a fresh warehouse, land the raw responses into staging,
    and report each table's creation, column count and rows."""
    land = _land(spark, landing_dir)
    root = _fresh_root(spark, "warehouse")
    created = warehouse.init_tables(spark, root)
    wh = warehouse.Warehouse(spark, root)
    wh.replace("stg_pollution_json_raw", land.locations)
    wh.replace("stg_sensor_measurements_raw", land.measurements)
    warehouse.load_weather(wh, land.weather_raw)
    counts = None
    for name in warehouse.TABLES:
        part = wh.read(name).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
        counts = part if counts is None else counts.unionByName(part)
    return created.join(counts, "table_name")


def published_views(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Rebuild a fresh warehouse with its views; the rows of each, counted by a session that starts afterwards."""
    full_rebuild(spark, landing_dir)
    return published.view_sizes(spark.newSession())


def column_cleanup(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Rebuild a fresh warehouse, then drop the columns declared unused (twice: the second run
    changes nothing); returns what each run dropped."""
    land = _land(spark, landing_dir)
    root = _fresh_root(spark, "warehouse")
    warehouse.full_rebuild(spark, root, land)
    first = warehouse.column_cleanup(spark, root).withColumn("run", F.lit(1))
    first = lineage_cut(first)
    second = warehouse.column_cleanup(spark, root).withColumn("run", F.lit(2))
    return first.unionByName(second)


def constraint_violations(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Key, reference, not-null and length violations of every table a full load would write.

    Each rule scans its table, so the tables are stored first: otherwise every rule would hold the whole
    load in its plan and parse all response bodies again.
    """
    land, root = _land(spark, landing_dir), new_run_dir(spark, "constraints")
    staged = stored(land.staged, f"{root}/stg_pollution_mesure")
    hours = stored(land.weather, f"{root}/stg_meteo_heure")
    hourly = readings.hourly_mean(by_station_hour(staged, land.partitions))
    tables = {
        "dim_pays": land.countries,
        "dim_station": land.stations,
        "dim_temps": calendar.calendar_load(staged, land.weather_times),
        "dim_polluant": facts.pollutant_dimension(spark),
        "dim_meteo_classe": weather.weather_classes(hours).unionByName(
            weather.weather_load_classes(land.weather_raw)).distinct(),
        "fait_pollution_heure": facts.pollution_fact(hourly, hours, land.stations, land.inserted_at),
        "fait_indicateur_air_annuel": ind.indicator_rows(land.csvs, land.countries, land.as_of),
    }
    written = {name: stored(df, f"{root}/{name}") for name, df in tables.items()}
    return constraints.constraint_violations(written | {"stg_pollution_mesure": staged})


def window_catchup(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Seven-day backfill replay per station and pollutant: windows needed, hours loaded, stall point."""
    land = _land(spark, landing_dir)
    return incremental.window_catchup(land.fact, land.sensors, land.stations, land.as_of)


# added quality reports -----------------------------------------------------------

def daily_completeness(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Share of the 24 hours of each UTC day that the hourly fact covers, per station and pollutant."""
    return reports.daily_completeness(_land(spark, landing_dir).fact)


def sensor_activity(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Readings, covered hours and reading span per sensor of an active station."""
    return reports.sensor_activity(_land(spark, landing_dir).staged)
