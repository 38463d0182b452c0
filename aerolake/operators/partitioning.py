"""How rows of stations and hours are dealt over tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame

# Landed bodies compress ten to thirty times, so these are about half a million readings.
BYTES_PER_TASK = 4 << 20
# Spark gives a plan that doesn't start from files the greatest long as its size.
UNKNOWN_BYTES = 1 << 60


def stored_bytes(source: DataFrame) -> int:
    """Bytes of the files that ``source`` reads, by Spark's estimate; 0 if it doesn't start from files."""
    size = source._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return size if size < UNKNOWN_BYTES else 0


def partitions_for(*sources: DataFrame) -> int:
    """Number of partitions for the rows of these stored tables: at least ``spark.sql.shuffle.partitions``, more for large tables.

    A fixed number would make tasks that grow with the data.
    """
    least = int(sources[0].sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(least, -(-sum(stored_bytes(s) for s in sources) // BYTES_PER_TASK))


def by_station_hour(rows: DataFrame, partitions: int) -> DataFrame:
    """Rows hash-partitioned on (station_code, bucket_utc).

    The number is stated because adaptive execution would merge partitions by their compressed size, and
    grouped rows take about forty times that in memory.  Tables dealt into equal numbers join without a shuffle.
    """
    return rows.repartition(partitions, "station_code", "bucket_utc")
