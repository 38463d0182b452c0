"""Readers of the landed raw tables, with explicit schemas.

A landing folder holds one Parquet table per source: station lookups, reading
requests and weather requests as fetched HTTP bodies, the two indicator CSVs as
text rows, and the refresh run log.  Reading with a declared schema keeps scans
pruned to the columns a plan uses and fails loudly on drift.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LOCATION_RESPONSES = T.StructType([
    T.StructField("pays_code", T.StringType()),
    T.StructField("pays_nom", T.StringType()),
    T.StructField("station_code", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("openaq_location_id", T.LongType()),
    T.StructField("api_result", T.StringType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
])

MEASUREMENT_RESPONSES = T.StructType([
    T.StructField("station_code", T.StringType()),
    T.StructField("openaq_location_id", T.LongType()),
    T.StructField("sensor_id", T.LongType()),
    T.StructField("parameter_code", T.StringType()),
    T.StructField("api_result", T.StringType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
])

WEATHER_RESPONSES = T.StructType([
    T.StructField("station_code", T.StringType()),
    T.StructField("latitude", T.DecimalType(9, 6)),
    T.StructField("longitude", T.DecimalType(9, 6)),
    T.StructField("start_date", T.StringType()),
    T.StructField("end_date", T.StringType()),
    T.StructField("api_result", T.StringType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
])


def _csv_schema(value_column: str) -> T.StructType:
    return T.StructType([
        T.StructField("entity", T.StringType()),
        T.StructField("code", T.StringType()),
        T.StructField("year_value", T.StringType()),
        T.StructField(value_column, T.StringType()),
    ])


PM25_EXPOSURE_CSV = _csv_schema("pm25_exposure_ug_m3")
AIR_DEATH_RATE_CSV = _csv_schema("death_rate_per_100k")

REFRESH_LOG = T.StructType([
    T.StructField("id_refresh", T.LongType()),
    T.StructField("refresh_type", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("started_at_utc", T.TimestampNTZType()),
    T.StructField("finished_at_utc", T.TimestampNTZType()),
    T.StructField("pollution_rows_before", T.LongType()),
    T.StructField("pollution_rows_after", T.LongType()),
    T.StructField("annual_indicator_rows_before", T.LongType()),
    T.StructField("annual_indicator_rows_after", T.LongType()),
    T.StructField("message", T.StringType()),
])

SCHEMAS = {
    "location_responses": LOCATION_RESPONSES,
    "station_lookup_history": LOCATION_RESPONSES,
    "measurement_responses": MEASUREMENT_RESPONSES,
    "weather_responses": WEATHER_RESPONSES,
    "pm25_exposure_csv": PM25_EXPOSURE_CSV,
    "air_death_rate_csv": AIR_DEATH_RATE_CSV,
    "refresh_log": REFRESH_LOG,
}


def table_path(landing_dir: str, name: str) -> str:
    return f"{landing_dir.rstrip('/')}/{name}.parquet"


def read_landed(spark: SparkSession, landing_dir: str, name: str) -> DataFrame:
    """One landed table of ``landing_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(landing_dir, name))


def spread_scan(df: DataFrame) -> DataFrame:
    """Spreads a scan that yields fewer partitions than the cluster has cores.

    A large table written as one Parquet row group is read by a single task, which
    would then parse every body alone.  Such a scan is redistributed round-robin
    (no key, so no skew); a scan that already has enough partitions, as any large
    multi-file table does, is returned untouched and costs no shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
