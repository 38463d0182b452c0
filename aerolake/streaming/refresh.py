"""Streaming refresh of the hourly fact from reading responses landing as files.

Each micro-batch (``foreachBatch``) lands its parsed readings and quarantine records in
tables partitioned by batch id, so a replayed batch overwrites its own partitions
instead of duplicating rows.  It then recomputes every (station, hour, pollutant)
the batch touches from all readings landed so far and replaces those fact rows,
keeping the first-insert time of keys that already existed.  Late, repeated and
re-fetched responses therefore leave the same fact as one batch load.  Progress
lives in the query's checkpoint folder, so a stopped stream resumes where it left.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerolake.functions.columns import hour_bucket
from aerolake.operators import facts, readings, weather
from aerolake.operators.merge import (
    ensure_table, in_partitions, lineage_cut, overwrite_partitions, read_table, replace_keys, surrogate_key, table_exists, write_table,
)
from aerolake.plans.landing import Landing
from aerolake.sources.raw import MEASUREMENT_RESPONSES

STAGED_TABLE = "stream_readings"
REJECTS_TABLE = "stream_measurement_rejects"
WEATHER_TABLE = "weather_clean"
FACT_TABLE = "fait_pollution_heure"
STAGED_SCHEMA = ("station_code string, openaq_location_id long, sensor_id long, parameter_code string, date_heure_utc timestamp_ntz, "
                 "valeur decimal(12,4), unite string, bucket_utc timestamp_ntz, mois_utc string, batch_id long")
REJECTS_SCHEMA = "station_code string, sensor_id long, fetched_at timestamp_ntz, reason string, element string, batch_id long"


def _month(c: str) -> F.Column:
    return F.date_format(c, "yyyy-MM")


def prepare_weather(spark: SparkSession, root: str, land: Landing) -> None:
    """Stores the clean weather the stream joins to, once, before the stream starts."""
    write_table(land.weather.select(*weather.CLEAN_COLUMNS), f"{root}/{WEATHER_TABLE}", "overwrite")


def recomputed_facts(staged: DataFrame, touched: DataFrame, clean: DataFrame, active_stations: DataFrame, now: dt.datetime) -> DataFrame:
    """The fact rows of the touched keys, from all staged readings.

    Touched keys and weather hours grow with the data, so they are merge-joined; by their small
    files alone Spark would broadcast them.
    """
    relevant = (staged.join(touched.hint("merge"), ["station_code", "bucket_utc", "parameter_code", "mois_utc"], "left_semi")
                .dropDuplicates(readings.STAGING_COLUMNS + ["bucket_utc"]))
    return (facts.pollution_fact(readings.hourly_mean(relevant), clean.hint("merge"), active_stations, now)
            .withColumn("id_fait", surrogate_key(*facts.FACT_KEY))
            .withColumn("mois_utc", _month("date_heure_utc")))


def _handler(root: str, active_stations: DataFrame, clock):
    staged_schema, rejects_schema = T.StructType.fromDDL(STAGED_SCHEMA), T.StructType.fromDDL(REJECTS_SCHEMA)

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark, numbered = batch.sparkSession, F.lit(batch_id).cast("long").alias("batch_id")
        ensure_table(spark, f"{root}/{STAGED_TABLE}", staged_schema, ["mois_utc", "batch_id"])
        ensure_table(spark, f"{root}/{REJECTS_TABLE}", rejects_schema, ["batch_id"])
        parsed = lineage_cut(readings.parsed_readings(batch))
        rejects = parsed.filter(F.col("reason").isNotNull()).select("station_code", "sensor_id", "fetched_at", "reason", "element", numbered)
        overwrite_partitions(spark, rejects.distinct(), f"{root}/{REJECTS_TABLE}", ["batch_id"])
        hour = hour_bucket(F.col("date_heure_utc"))
        mine = (parsed.filter(F.col("reason").isNull()).join(active_stations, "station_code", "left_semi")
                .select(*readings.STAGING_COLUMNS, hour.alias("bucket_utc"), _month("date_heure_utc").alias("mois_utc"), numbered))
        overwrite_partitions(spark, mine, f"{root}/{STAGED_TABLE}", ["mois_utc", "batch_id"])

        touched = mine.select("station_code", "bucket_utc", "parameter_code", "mois_utc").distinct()
        everything = read_table(spark, f"{root}/{STAGED_TABLE}", staged_schema).filter(in_partitions(touched, ["mois_utc"]))
        clean = read_table(spark, f"{root}/{WEATHER_TABLE}")
        fact = recomputed_facts(everything, touched, clean, active_stations, clock())
        touched_keys = touched.withColumnRenamed("bucket_utc", "date_heure_utc")
        replace_keys(spark, f"{root}/{FACT_TABLE}", fact.select("id_fait", *facts.FACT_COLUMNS, "mois_utc"),
                     touched_keys, facts.FACT_KEY, ["mois_utc"], preserve=["inserted_at_utc"])
    return handle


def run_refresh_stream(spark: SparkSession, source_dir: str, root: str, checkpoint_dir: str, land: Landing,
                       max_files_per_trigger: int = 1, clock=None) -> None:
    """Processes every reading-response file available in ``source_dir`` and stops.

    ``land`` provides the stations and weather; ``clock`` returns the processing time
    recorded as first-insert time (UTC now by default).
    """
    clock = clock or (lambda: dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0))
    if not table_exists(spark, f"{root}/{WEATHER_TABLE}"):
        prepare_weather(spark, root, land)
    active = land.stations.select("station_code")
    stream = (spark.readStream.schema(MEASUREMENT_RESPONSES)
              .option("maxFilesPerTrigger", max_files_per_trigger).parquet(source_dir))
    query = (stream.writeStream.foreachBatch(_handler(root, active, clock))
             .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())
    query.awaitTermination()


def stream_fact(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, f"{root}/{FACT_TABLE}").select(*facts.FACT_COLUMNS)
