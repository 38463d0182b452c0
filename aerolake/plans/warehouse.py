"""The stored warehouse: table layout, schema creation and the load workflows.

Tables are Parquet folders under one root.  Each workflow step reads the tables
the previous step wrote, so lineage is cut at every table and a failed step can
be rerun on its own; a step runs only if the previous one succeeded (an error
stops the workflow).  Surrogate ids are hashes of natural keys, so a rebuild on
the same input produces the same tables, ids included.

Facts are partitioned by UTC month of the hour (``mois_utc``), so an upsert
rewrites only the months a batch touches.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerolake.functions import rules
from aerolake.functions.columns import hour_bucket, ntz_lit
from aerolake.operators import calendar as cal
from aerolake.operators import facts, indicators, readings, stations, weather
from aerolake.operators.merge import (
    add_column_with_default, drop_columns, empty_table, insert_if_absent, lineage_cut, read_table, replace_table,
    surrogate_key, table_exists, upsert, write_table,
)
from aerolake.plans import constraints, incremental, published, weather_store
from aerolake.plans.landing import Landing
from aerolake.settings import RunSettings
from aerolake.sources import fetch
from aerolake.sources import raw as raw_sources

# table name -> (schema, natural key, partition columns)
_S, _L, _D, _TS, _B, _SH, _DA = (T.StringType(), T.LongType(), T.DecimalType, T.TimestampNTZType(),
                                 T.BooleanType(), T.ShortType(), T.DateType())


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, nullable) for n, t, nullable in fields])


TABLES: dict[str, tuple[T.StructType, list[str], list[str]]] = {
    "dim_pays": (_schema(("id_pays", _L, False), ("pays_code", _S, False), ("pays_nom", _S, False),
                         ("continent", _S, False), ("source_active_station", _B, False)), ["pays_code"], []),
    "dim_station": (_schema(("id_station", _L, False), ("station_code", _S, False), ("openaq_location_id", _L, False),
                            ("station_nom", _S, False), ("ville", _S, False), ("latitude", _D(9, 6), False),
                            ("longitude", _D(9, 6), False), ("type_zone", _S, False), ("timezone_name", _S, False),
                            ("datetime_first_utc", _TS, False), ("datetime_last_utc", _TS, False),
                            ("is_active", _B, False), ("id_pays", _L, False), ("pays_code", _S, False)),
                    ["station_code"], []),
    "dim_temps": (_schema(("id_temps", _L, False), ("date_heure_utc", _TS, False), ("date_locale", _DA, False),
                          ("annee", _SH, False), ("trimestre", _SH, False), ("mois", _SH, False),
                          ("semaine", _SH, False), ("jour", _SH, False), ("heure", _SH, False),
                          ("jour_semaine", _S, False), ("is_weekend", _B, False), ("saison", _S, False)),
                  ["date_heure_utc"], []),
    "dim_polluant": (_schema(("id_polluant", _L, False), ("parameter_code", _S, False), ("parameter_nom", _S, False),
                             ("unite_standard", _S, False)), ["parameter_code"], []),
    "dim_meteo_classe": (_schema(("id_meteo_classe", _L, False), ("temp_bande", _S, False),
                                 ("humidite_bande", _S, False), ("vent_bande", _S, False),
                                 ("pluie_classe", _S, False), ("source_classe", _S, False)),
                         ["temp_bande", "humidite_bande", "vent_bande", "pluie_classe", "source_classe"], []),
    "fait_pollution_heure": (_schema(
        ("id_fait", _L, False), ("id_temps", _L, False), ("id_station", _L, False), ("id_polluant", _L, False),
        ("id_meteo_classe", _L, False), ("station_code", _S, False), ("date_heure_utc", _TS, False),
        ("parameter_code", _S, False), ("valeur", _D(12, 4), False), ("unite", _S, False),
        ("indice_aqi", _SH, False), ("seuil_oms_depasse", _B, False), ("temperature_c", _D(6, 2), False),
        ("humidite_relative_pct", _D(6, 2), False), ("vitesse_vent_10m_ms", _D(6, 2), False),
        ("precipitation_mm", _D(6, 2), False), ("rain_flag", _B, False), ("temp_bande", _S, False),
        ("humidite_bande", _S, False), ("vent_bande", _S, False), ("pluie_classe", _S, False),
        ("inserted_at_utc", _TS, False), ("mois_utc", _S, False)),
        facts.FACT_KEY, ["mois_utc"]),
    "fait_indicateur_air_annuel": (_schema(
        ("id_fait", _L, False), ("id_pays", _L, False), ("pays_code", _S, False), ("annee", _SH, False),
        ("indicator_code", _S, False), ("indicator_nom", _S, False), ("indicator_valeur", _D(14, 6), False),
        ("unite", _S, False), ("source_fichier", _S, False), ("inserted_at_utc", _TS, False)),
        ["pays_code", "annee", "indicator_code"], []),
    "stg_pollution_json_raw": (raw_sources.LOCATION_RESPONSES, [], []),
    "stg_sensor_measurements_raw": (raw_sources.MEASUREMENT_RESPONSES, [], []),
    "stg_meteo_json_raw": (weather_store.RAW_SCHEMA, [], []),
    "stg_meteo_heure": (weather_store.HOURS_SCHEMA, [], ["mois_utc"]),
    "stg_pollution_mesure": (_schema(*[(n, t, True) for n, t in [
        ("station_code", _S), ("openaq_location_id", _L), ("sensor_id", _L), ("parameter_code", _S),
        ("date_heure_utc", _TS), ("valeur", _D(12, 4)), ("unite", _S)]]), [], []),
    "stg_pm25_csv_raw": (raw_sources.PM25_EXPOSURE_CSV, [], []),
    "stg_air_death_csv_raw": (raw_sources.AIR_DEATH_RATE_CSV, [], []),
    "stg_measurement_requests": (_schema(*[(n, _S if n not in ("openaq_location_id", "sensor_id") else _L, True)
                                           for n in ["station_code", "openaq_location_id", "sensor_id",
                                                     "parameter_code", "datetime_from", "datetime_to"]]), [], []),
    "rejects_location": (_schema(("station_code", _S, True), ("openaq_location_id", _L, True),
                                 ("fetched_at", _TS, True), ("reason", _S, True)), [], []),
    "rejects_measurement": (_schema(("station_code", _S, True), ("sensor_id", _L, True), ("fetched_at", _TS, True),
                                    ("reason", _S, True), ("element", _S, True)), [], []),
    "rejects_weather": (weather_store.REJECTS_SCHEMA, [], []),
    "rejects_request": (_schema(("source", _S, True), ("station_code", _S, True), ("full_url", _S, True),
                                ("reason", _S, True), ("requested_at", _TS, True)), [], []),
    "etl_refresh_log": (raw_sources.REFRESH_LOG, ["id_refresh"], []),
}
RUN_LOG = "etl_refresh_log"
INSERTED_AT_COMMENTS = {
    "fait_pollution_heure": "First load of this hourly row (UTC); later updates keep it.",
    "fait_indicateur_air_annuel": "First load of this yearly indicator (UTC); later updates keep it.",
}


class Warehouse:
    """Paths and typed reads of the tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def table_schema(self, table: str) -> T.StructType:
        return TABLES[table][0]

    def partition_columns(self, table: str) -> list[str]:
        return TABLES[table][2]

    def exists(self, table: str) -> bool:
        return table_exists(self.spark, self.path(table))

    def read(self, table: str) -> DataFrame:
        schema = TABLES[table][0]
        return read_table(self.spark, self.path(table), schema)

    # Every write below checks the table's constraints first and refuses a bad batch whole.

    def check(self, table: str, rows: DataFrame) -> None:
        constraints.enforce(table, rows, self.read)

    def replace(self, table: str, df: DataFrame) -> None:
        rows = df.select(*TABLES[table][0].fieldNames())
        self.check(table, rows)
        replace_table(rows, self.path(table), TABLES[table][2] or None)

    def upsert(self, table: str, batch: DataFrame, preserve: list[str] | None = None, touched: DataFrame | None = None) -> None:
        schema, keys, parts = TABLES[table]
        upsert(self.spark, self.path(table), batch.select(*schema.fieldNames()), keys, preserve, parts or None, touched,
               lambda rows: self.check(table, rows))

    def offer(self, table: str, batch: DataFrame) -> constraints.ConstraintBreach | None:
        """Upserts the batch, or returns the breach for which it was refused."""
        try:
            self.upsert(table, batch)
        except constraints.ConstraintBreach as breach:
            return breach
        return None

    def insert_missing(self, table: str, batch: DataFrame) -> None:
        schema, keys, _ = TABLES[table]
        rows = lineage_cut(batch.select(*schema.fieldNames()).dropDuplicates(keys))
        self.check(table, rows)
        insert_if_absent(self.spark, self.path(table), rows, keys)

    def append(self, table: str, df: DataFrame) -> None:
        rows = df.select(*TABLES[table][0].fieldNames())
        self.check(table, rows)
        write_table(rows, self.path(table), "append")


def init_tables(spark: SparkSession, root: str, reset: bool = False) -> DataFrame:
    """Creates missing tables empty with their declared types; ``reset`` empties every
    table and drops the published views but keeps the run log.

    Returns one row per table: name, whether it was (re)created, column count.
    """
    wh = Warehouse(spark, root)
    if reset:
        published.withdraw(spark)
    rows, writes = [], []
    for name, (schema, _, parts) in TABLES.items():
        create = not wh.exists(name) or (reset and name != RUN_LOG)
        if create:
            writes.append(lambda n=name, sc=schema, p=parts: write_table(empty_table(spark, sc), wh.path(n),
                                                                         "overwrite", p or None))
        rows.append((name, create, len(schema.fields)))
    run_together(writes)
    return spark.createDataFrame(rows, "table_name string, created boolean, column_count int")


def run_together(actions: list) -> None:
    """Runs independent small Spark writes as concurrent jobs (the scheduler interleaves
    their tasks).  Used only for writes of bounded size, such as creating empty tables."""
    if len(actions) <= 1:
        for action in actions:
            action()
        return
    with ThreadPoolExecutor(max_workers=min(8, len(actions))) as pool:
        for future in [pool.submit(a) for a in actions]:
            future.result()


# workflow steps ----------------------------------------------------------------

def load_stations(wh: Warehouse, locations: DataFrame, as_of: dt.datetime) -> None:
    """Parse lookups, pick one item per station, keep active ones, upsert countries then stations."""
    wh.replace("stg_pollution_json_raw", locations)
    wh.replace("rejects_location", stations.location_rejects(wh.read("stg_pollution_json_raw")))
    located = wh.read("stg_pollution_json_raw")
    countries = stations.country_load(located, as_of).withColumn("id_pays", surrogate_key("pays_code"))
    wh.upsert("dim_pays", countries)
    st = (stations.station_load(located, as_of)
          .join(wh.read("dim_pays").select("pays_code", "id_pays"), "pays_code")
          .withColumn("id_station", surrogate_key("station_code")))
    wh.upsert("dim_station", st)


def _calendar_rows(hours: DataFrame) -> DataFrame:
    return cal.calendar_attributes(hours).withColumn("id_temps", surrogate_key("date_heure_utc"))


def _class_rows(classes: DataFrame) -> DataFrame:
    return classes.withColumn("id_meteo_classe", surrogate_key(*weather.BANDS, "source_classe"))


def load_weather(wh: Warehouse, landed: DataFrame) -> None:
    """Store the weather responses not stored yet, then add their hours to the calendar and the
    workflow's own weather classes."""
    parsed = weather_store.add_responses(wh.spark, wh.root, landed)
    hours = weather.times_of(parsed).select(F.col("bucket_utc").alias("date_heure_utc")).distinct()
    wh.insert_missing("dim_temps", _calendar_rows(hours))
    wh.insert_missing("dim_meteo_classe", _class_rows(weather.load_classes_of(parsed)))


def flatten_measurements(wh: Warehouse, landed: DataFrame) -> None:
    """Replace the reading staging table and the quarantine with the readings of landed responses.

    Bodies are parsed once, into rows that hold readings and quarantine records side by side.
    """
    path = wh.path("stg_parsed_readings")
    write_table(readings.parsed_readings(landed), path, "overwrite")
    parsed = read_table(wh.spark, path)
    wh.replace("rejects_measurement", parsed.filter(F.col("reason").isNotNull()).select(
        "station_code", "sensor_id", "fetched_at", "reason", "element").distinct())
    active = wh.read("dim_station").filter(F.col("is_active")).select("station_code")
    staged = parsed.filter(F.col("reason").isNull()).join(active, "station_code", "left_semi").select(*readings.STAGING_COLUMNS)
    wh.check("stg_pollution_mesure", staged)
    write_table(staged.distinct(), wh.path("stg_pollution_mesure"), "overwrite")


def _staged_with_buckets(wh: Warehouse) -> DataFrame:
    return wh.read("stg_pollution_mesure").withColumn("bucket_utc", hour_bucket(F.col("date_heure_utc")))


def load_calendar(wh: Warehouse) -> None:
    """Insert every unseen hour of staged readings; those of the weather came with its load."""
    hours = _staged_with_buckets(wh).select(F.col("bucket_utc").alias("date_heure_utc")).distinct()
    wh.insert_missing("dim_temps", _calendar_rows(hours))


def keyed_fact(fact: DataFrame) -> DataFrame:
    """Fact rows with their surrogate ids and month."""
    return (fact.withColumn("id_fait", surrogate_key(*facts.FACT_KEY))
            .withColumn("id_temps", surrogate_key("date_heure_utc"))
            .withColumn("id_station", surrogate_key("station_code"))
            .withColumn("id_polluant", surrogate_key("parameter_code"))
            .withColumn("id_meteo_classe", F.xxhash64(*[F.col(b) for b in weather.BANDS], F.lit(rules.WEATHER_SOURCE)))
            .withColumn("mois_utc", F.date_format("date_heure_utc", "yyyy-MM")))


def load_fact_dimensions(wh: Warehouse) -> None:
    """The pollutant catalog and the weather classes of all clean hours."""
    wh.upsert("dim_polluant", facts.pollutant_dimension(wh.spark).withColumn("id_polluant", surrogate_key("parameter_code")))
    wh.insert_missing("dim_meteo_classe", _class_rows(weather.weather_classes(weather_store.clean_weather(wh.spark, wh.root))))


def load_pollution_fact(wh: Warehouse, inserted_at: dt.datetime) -> None:
    """Upsert the pollutant catalog, insert the fact's weather classes, upsert the hourly fact
    keeping each key's first insert time.  Only the months of the staged readings are read."""
    load_fact_dimensions(wh)
    months = wh.read("stg_pollution_mesure").select(F.date_format("date_heure_utc", "yyyy-MM").alias("mois_utc"))
    # Weather hours grow with the data, but their files are small enough for Spark to broadcast them.
    clean = weather_store.clean_weather(wh.spark, wh.root, months).hint("merge")
    active = wh.read("dim_station").filter(F.col("is_active"))
    fact = facts.pollution_fact(readings.hourly_mean(_staged_with_buckets(wh)), clean, active, inserted_at)
    wh.upsert("fait_pollution_heure", keyed_fact(fact), preserve=["inserted_at_utc"], touched=months)


def load_indicators(wh: Warehouse, land: Landing) -> None:
    """Land both CSVs, cleanse them and upsert the annual fact for active countries."""
    for spec in rules.INDICATORS:
        stg = "stg_pm25_csv_raw" if spec["table"] == "pm25_exposure_csv" else "stg_air_death_csv_raw"
        wh.replace(stg, land.csvs[spec["table"]])
    csvs = {"pm25_exposure_csv": wh.read("stg_pm25_csv_raw"), "air_death_rate_csv": wh.read("stg_air_death_csv_raw")}
    countries = wh.read("dim_pays")
    rows = (indicators.indicator_load(csvs, countries, land.as_of)
            .join(countries.select("pays_code", "id_pays"), "pays_code")
            .withColumn("id_fait", surrogate_key("pays_code", "annee", "indicator_code")))
    wh.upsert("fait_indicateur_air_annuel", rows, preserve=["inserted_at_utc"])


def stored_fact(wh: Warehouse) -> DataFrame:
    return wh.read("fait_pollution_heure").select(*facts.FACT_COLUMNS)


def stored_indicators(wh: Warehouse) -> DataFrame:
    return wh.read("fait_indicateur_air_annuel").select(*indicators.INDICATOR_COLUMNS)


def full_rebuild(spark: SparkSession, root: str, land: Landing) -> DataFrame:
    """Reset the warehouse (keeping the run log) and load everything in order; returns the stored fact."""
    init_tables(spark, root, reset=True)
    wh = Warehouse(spark, root)
    load_stations(wh, land.locations, land.as_of)
    load_weather(wh, land.weather_raw)
    flatten_measurements(wh, land.measurements)
    load_calendar(wh)
    load_pollution_fact(wh, land.inserted_at)
    load_indicators(wh, land)
    published.publish(wh)
    return stored_fact(wh)


def pollution_only_refresh(spark: SparkSession, root: str, land: Landing) -> DataFrame:
    """Stations, sensor windows, readings, calendar and fact against the stored weather."""
    init_tables(spark, root)
    wh = Warehouse(spark, root)
    load_stations(wh, land.locations, land.as_of)
    record_measurement_requests(wh, land.as_of)
    flatten_measurements(wh, land.measurements)
    load_calendar(wh)
    load_pollution_fact(wh, land.inserted_at)
    return stored_fact(wh)


def record_measurement_requests(wh: Warehouse, as_of: dt.datetime) -> None:
    """Stores the next reading window per catalog sensor, from the stored fact's high-water marks."""
    located = wh.read("stg_pollution_json_raw")
    active = wh.read("dim_station").filter(F.col("is_active"))
    sensors = stations.sensor_catalog(located, active)
    windows = incremental.measurement_windows(sensors, active, stored_fact(wh), as_of)
    wh.replace("stg_measurement_requests", windows)


@contextmanager
def logged_run(wh: Warehouse, as_of: dt.datetime) -> Iterator[None]:
    """A run-log row around the steps of a refresh, with both fact sizes before and after.

    A failing step stops the run and marks the row failed, so no run stays "running" forever.
    """
    _rewrite_log(wh, incremental.start_refresh(wh.read(RUN_LOG), stored_fact(wh), stored_indicators(wh), as_of))
    try:
        yield
    except Exception as err:
        _rewrite_log(wh, incremental.fail_refresh(wh.read(RUN_LOG), as_of, type(err).__name__))
        raise
    _rewrite_log(wh, incremental.finish_refresh(wh.read(RUN_LOG), stored_fact(wh), stored_indicators(wh), as_of))


def refresh(spark: SparkSession, root: str, land: Landing) -> DataFrame:
    """Incremental refresh of an existing warehouse with the batch that ``land`` holds.

    Reloads stations, adds the batch's weather responses, records the next request windows,
    replaces the reading staging with the batch, extends the calendar, upserts the fact (keeping
    first insert times), reloads the indicators and republishes the views.  Replaying the same
    batch leaves every table as it was, but for the run log.
    """
    init_tables(spark, root)
    wh = Warehouse(spark, root)
    with logged_run(wh, land.as_of):
        load_stations(wh, land.locations, land.as_of)
        load_weather(wh, land.weather_raw)
        record_measurement_requests(wh, land.as_of)
        flatten_measurements(wh, land.measurements)
        load_calendar(wh)
        load_pollution_fact(wh, land.inserted_at)
        load_indicators(wh, land)
        published.publish(wh)
    return stored_fact(wh)


def request(wh: Warehouse, source: str, requests: DataFrame, **options) -> DataFrame:
    """Sends the requests once, stores the answers, records failures, and returns the usable answers in the landed shape."""
    path = wh.path(f"responses/{source}")
    write_table(fetch.fetch(requests, **options), path, "overwrite")
    responses = read_table(wh.spark, path)
    wh.append("rejects_request", fetch.failed(responses, source))
    return fetch.successful(responses)


def fetch_and_refresh(spark: SparkSession, root: str, seed: DataFrame, settings: RunSettings,
                      transport: fetch.Transport = fetch.urllib_transport, api_key: str | None = None, partitions: int = 8) -> DataFrame:
    """Requests everything new from the three sources, lands and loads it; returns the hourly fact.

    seed: one row per station to look up (``pays_code``, ``pays_nom``, ``station_code``, ``city``,
    ``openaq_location_id``).  Weather and readings are requested from where the stored state ends, page by
    page; a request that fails is kept in ``rejects_request`` with its reason, and everything else loads.
    The key is sent as a header only.  ``partitions`` bounds the requests under way at a time.
    """
    init_tables(spark, root)
    wh, as_of = Warehouse(spark, root), settings.as_of
    options = {"transport": transport, "partitions": partitions}
    with logged_run(wh, as_of):
        load_stations(wh, request(wh, "locations", fetch.location_requests(seed, settings.locations_base), api_key=api_key, **options), as_of)
        active = wh.read("dim_station").filter(F.col("is_active"))
        ranges = incremental.weather_windows(active, wh.read("stg_meteo_json_raw"), as_of)
        load_weather(wh, request(wh, "weather", fetch.weather_requests(ranges, settings.weather_base), **options))
        record_measurement_requests(wh, as_of)
        windows = fetch.measurement_requests(wh.read("stg_measurement_requests"), settings.sensors_base)
        wh.replace("stg_sensor_measurements_raw", request(wh, "measurements", windows, api_key=api_key, page_size=rules.PAGE_LIMIT, **options))
        flatten_measurements(wh, wh.read("stg_sensor_measurements_raw"))
        load_calendar(wh)
        load_pollution_fact(wh, as_of)
        published.publish(wh)
    return stored_fact(wh)


def _rewrite_log(wh: Warehouse, log: DataFrame) -> None:
    write_table(lineage_cut(log.select(*TABLES[RUN_LOG][0].fieldNames())), wh.path(RUN_LOG), "overwrite")


def seed_run_log(wh: Warehouse, log: DataFrame) -> None:
    """Writes an existing run log into the warehouse."""
    write_table(log.select(*TABLES[RUN_LOG][0].fieldNames()), wh.path(RUN_LOG), "overwrite")


def backfill_inserted_at(spark: SparkSession, root: str, run_time: dt.datetime) -> list[str]:
    """Adds ``inserted_at_utc`` (= ``run_time``) to facts that lack it, with its column comment."""
    changed = []
    for table, comment in INSERTED_AT_COMMENTS.items():
        path = Warehouse(spark, root).path(table)
        if table_exists(spark, path) and add_column_with_default(spark, path, "inserted_at_utc",
                                                                 ntz_lit(run_time), comment, TABLES[table][2]):
            changed.append(table)
    return changed


# Columns the cleanup declares unused, per table.
UNUSED_COLUMNS = {
    "stg_pollution_json_raw": ["datetime_from", "datetime_to"],
    "stg_pollution_mesure": ["openaq_location_id", "sensor_id"],
    "fait_pollution_heure": ["charge_le_utc"],
    "fait_indicateur_air_annuel": ["charge_le_utc"],
}


def column_cleanup(spark: SparkSession, root: str, unused: dict[str, list[str]] | None = None) -> DataFrame:
    """Idempotently drops the declared unused columns; returns (table_name, column_name, dropped)."""
    unused = UNUSED_COLUMNS if unused is None else unused
    wh = Warehouse(spark, root)
    rows = []
    for table, names in unused.items():
        dropped = drop_columns(spark, wh.path(table), names, TABLES[table][2]) if wh.exists(table) else []
        rows.extend((table, n, n in dropped) for n in names)
    return spark.createDataFrame(rows, "table_name string, column_name string, dropped boolean")
