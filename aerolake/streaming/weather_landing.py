"""Streaming landing of weather responses into the clean hourly weather table.

Each micro-batch adds its responses to the stored weather as the batch refresh does, so the
latest response of a station-hour wins over everything landed, whatever the order of arrival,
and a replayed batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aerolake.operators import weather
from aerolake.plans import weather_store
from aerolake.sources.raw import WEATHER_RESPONSES


def run_weather_stream(spark: SparkSession, source_dir: str, root: str, checkpoint_dir: str,
                       max_files_per_trigger: int = 1) -> None:
    """Processes every weather-response file available in ``source_dir`` and stops."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        weather_store.add_responses(batch.sparkSession, root, batch)

    stream = (spark.readStream.schema(WEATHER_RESPONSES)
              .option("maxFilesPerTrigger", max_files_per_trigger).parquet(source_dir))
    query = (stream.writeStream.foreachBatch(handle)
             .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())
    query.awaitTermination()


def clean_weather(spark: SparkSession, root: str) -> DataFrame:
    return weather_store.clean_weather(spark, root).select(*weather.CLEAN_COLUMNS)
