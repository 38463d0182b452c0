"""Run settings: the clock, request bases and scratch storage.

Every job takes an explicit ``as_of`` clock instead of reading the wall clock, so
reruns are reproducible.  When a job entry point is called without one, the
clock comes from the Spark setting ``aerolake.asOf`` (``yyyy-MM-dd HH:mm:ss``),
falling back to the clock of the landed sample data set.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession

# Clock of the landed sample data: every response was fetched before it.
SAMPLE_AS_OF = dt.datetime(2024, 4, 2, 0, 0, 0)
# Cutoff that splits the sample's reading responses into a loaded past and a refresh batch.
SAMPLE_REFRESH_CUTOFF = dt.datetime(2024, 2, 15, 0, 0, 0)

# Request bases of the three HTTP sources; credentials are never part of a URL or column.
LOCATIONS_BASE = "https://aq.example/v3/locations"
SENSORS_BASE = "https://aq.example/v3/sensors"
WEATHER_BASE = "https://weather.example/v1/archive"


def _conf_time(spark: SparkSession, key: str, default: dt.datetime) -> dt.datetime:
    text = spark.conf.get(key, None)
    if not text:
        return default
    return dt.datetime.fromisoformat(text)


@dataclass(frozen=True)
class RunSettings:
    as_of: dt.datetime = SAMPLE_AS_OF
    refresh_cutoff: dt.datetime = SAMPLE_REFRESH_CUTOFF
    locations_base: str = LOCATIONS_BASE
    sensors_base: str = SENSORS_BASE
    weather_base: str = WEATHER_BASE

    @classmethod
    def from_session(cls, spark: SparkSession) -> "RunSettings":
        return cls(
            as_of=_conf_time(spark, "aerolake.asOf", SAMPLE_AS_OF),
            refresh_cutoff=_conf_time(spark, "aerolake.refreshCutoff", SAMPLE_REFRESH_CUTOFF),
            locations_base=spark.conf.get("aerolake.locationsBase", LOCATIONS_BASE),
            sensors_base=spark.conf.get("aerolake.sensorsBase", SENSORS_BASE),
            weather_base=spark.conf.get("aerolake.weatherBase", WEATHER_BASE),
        )


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    On a local master with no folder configured, a fresh local folder is made and
    registered so that single-machine runs work; on a cluster the setting is required.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="aerolake-")
    sc.setCheckpointDir(folder)
    return (sc.getCheckpointDir() or folder).rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared folder for one run's tables."""
    root = shared_dir(spark)
    path = f"{root}/{label}-{uuid.uuid4().hex[:12]}"
    if path.startswith("/") or path.startswith("file:"):
        os.makedirs(path.replace("file:", "", 1), exist_ok=True)
    return path
