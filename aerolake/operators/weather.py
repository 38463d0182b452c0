"""Hourly weather: parallel arrays to rows, latest range wins, cleaning and bands.

A weather body holds five parallel arrays (time and four measures).  They are
zipped by position with ``arrays_zip`` and cut to the shortest array, so no join
on array position is needed.  Measures are read as text and cast, which keeps
the decimal digits of the body exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerolake.functions import rules
from aerolake.functions.columns import evaluated_once, is_one_json_value, present, try_cast
from aerolake.operators.partitioning import by_station_hour, partitions_for

_MEASURES = {
    "temperature_2m": "temperature_c",
    "relative_humidity_2m": "humidite_relative_pct",
    "wind_speed_10m": "wind_speed_10m_kmh",
    "precipitation": "precipitation_mm",
}
_ARRAYS = ["time", *_MEASURES]
WEATHER_BODY = T.StructType([
    T.StructField("hourly", T.StructType(
        [T.StructField(name, T.ArrayType(T.StringType())) for name in _ARRAYS])),
    T.StructField("_corrupt", T.StringType()),
])

CLEAN_COLUMNS = ["station_code", "bucket_utc", "temperature_c", "humidite_relative_pct",
                 "wind_speed_10m_kmh", "vitesse_vent_10m_ms", "precipitation_mm", "rain_flag",
                 "temp_bande", "humidite_bande", "vent_bande", "pluie_classe"]
BANDS = ["temp_bande", "humidite_bande", "vent_bande", "pluie_classe"]


def parse_bodies(raw: DataFrame) -> DataFrame:
    """Adds ``parses`` and one array column per hourly series (null when absent).

    The body is parsed once with ``from_json``; a body that does not fit the schema
    (or is not JSON) is parsed again as a VARIANT to tell broken JSON from odd shapes.
    """
    body = F.col("api_result")
    parsed = F.from_json(body, WEATHER_BODY, {"columnNameOfCorruptRecord": "_corrupt", "allowSingleQuotes": "false"})
    df = evaluated_once(raw.filter(body.isNotNull()), _whole=is_one_json_value(body))
    df = evaluated_once(df, _p=F.when(F.col("_whole"), parsed))
    clean = F.col("_p").isNotNull() & F.col("_p")["_corrupt"].isNull()
    df = evaluated_once(df, _v=F.when(F.col("_whole") & ~clean, F.try_parse_json(body)))
    v = F.col("_v")
    cols = {name: F.when(clean, F.col("_p")["hourly"][name]).otherwise(
        F.try_variant_get(v, f"$.hourly.{name}", "array<string>")) for name in _ARRAYS}
    return (df.withColumn("parses", clean | v.isNotNull())
            .select(*raw.columns, "parses", *[c.alias(n) for n, c in cols.items()]))


def weather_rejects(raw: DataFrame) -> DataFrame:
    """Weather bodies that are not JSON, hold no hourly time array, or miss a measure array."""
    return rejects_of(parse_bodies(raw))


def rejects_of(parsed: DataFrame) -> DataFrame:
    missing = None
    for name in _MEASURES:
        cond = F.col(name).isNull()
        missing = cond if missing is None else (missing | cond)
    reason = (F.when(~F.col("parses"), "broken_json")
              .when(F.col("time").isNull(), "no_hourly")
              .when(missing, "missing_array"))
    return (parsed.select("station_code", "start_date", "end_date", "fetched_at", reason.alias("reason"))
            .filter(F.col("reason").isNotNull())
            .distinct())


def hourly_positions(parsed: DataFrame, cast: str = "decimal(6,2)") -> DataFrame:
    """One row per position of each body that has all five arrays, up to the shortest.

    ``cast`` is the type measures are read as; the text is parsed exactly.
    """
    all_present = None
    for name in _ARRAYS:
        cond = F.col(name).isNotNull()
        all_present = cond if all_present is None else (all_present & cond)
    shortest = F.least(*[F.size(name) for name in _ARRAYS])
    zipped = F.slice(F.arrays_zip(*[F.col(n).alias(n) for n in _ARRAYS]), 1, shortest)
    rows = (parsed.filter(all_present)
            .select("station_code", "start_date", "end_date", "fetched_at", "response_rank",
                    F.explode(zipped).alias("z")))
    z = F.col("z")
    return rows.select(
        "station_code", "start_date", "end_date", "fetched_at", "response_rank",
        z["time"].alias("time_text"),
        try_cast(present(z["time"]), "timestamp_ntz").alias("bucket_utc"),
        *[try_cast(present(z[src]), cast).alias(dst) for src, dst in _MEASURES.items()])


RESPONSE_KEY = ["station_code", "fetched_at", "end_date"]


def ranked_responses(raw: DataFrame) -> DataFrame:
    """Adds ``response_rank``: 1 for the greatest body among a station's responses with the same
    ``fetched_at`` and ``end_date``, so 1 for every response without such a tie.

    The key names one request, so no task holds more than a few bodies at a time; the shuffle also
    spreads the parsing that follows.
    """
    w = Window.partitionBy(*RESPONSE_KEY).orderBy(F.col("api_result").desc())
    return raw.withColumn("response_rank", F.dense_rank().over(w))


RESPONSE_ORDER = ["fetched_at", "end_date", "response_rank"]


def latest_positions(positions: DataFrame, partitions: int) -> DataFrame:
    """Per station-hour, the measures of the latest response (fetched_at, then end_date, then body) and its place in that order."""
    order = F.struct(F.col("fetched_at"), F.col("end_date"), (-F.col("response_rank")).alias("r"))
    kept = F.struct(*[F.col(c) for c in [*_MEASURES.values(), *RESPONSE_ORDER]])
    return (by_station_hour(positions.filter(F.col("bucket_utc").isNotNull()), partitions)
            .groupBy("station_code", "bucket_utc")
            .agg(F.max_by(kept, order).alias("m"))
            .select("station_code", "bucket_utc", "m.*"))


def classify(hours: DataFrame) -> DataFrame:
    """Cleaned hours: complete measures only, wind in m/s, rain flag and four bands."""
    rain = F.coalesce(F.col("precipitation_mm"), F.lit(0)).cast("decimal(6,2)")
    kmh = F.col("wind_speed_10m_kmh")
    return (hours.filter(F.col("temperature_c").isNotNull() & F.col("humidite_relative_pct").isNotNull()
                         & kmh.isNotNull())
            .select(
                "station_code", "bucket_utc", "temperature_c", "humidite_relative_pct",
                "wind_speed_10m_kmh",
                F.round(kmh / F.lit(3.6).cast("decimal(2,1)"), 2).cast("decimal(6,2)").alias("vitesse_vent_10m_ms"),
                rain.alias("precipitation_mm"),
                (rain > 0).alias("rain_flag"),
                rules.temperature_band(F.col("temperature_c")).alias("temp_bande"),
                rules.humidity_band(F.col("humidite_relative_pct")).alias("humidite_bande"),
                rules.wind_band(kmh).alias("vent_bande"),
                rules.rain_class(F.col("precipitation_mm")).alias("pluie_classe")))


def weather_clean(raw: DataFrame, partitions: int | None = None) -> DataFrame:
    """Clean hourly weather per station, hash-partitioned on (station_code, bucket_utc)."""
    return classify(latest_positions(hourly_positions(parse_bodies(ranked_responses(raw))), partitions or partitions_for(raw)))


def weather_classes(clean: DataFrame) -> DataFrame:
    """Distinct band combinations of cleaned weather hours (at most 4 x 3 x 3 x 4 rows)."""
    return (clean.select(*BANDS).distinct()
            .withColumn("source_classe", F.lit(rules.WEATHER_SOURCE)))


def weather_load_classes(raw: DataFrame) -> DataFrame:
    """Band combinations of the weather workflow: every parsed position, unrounded, nulls to the last band."""
    return load_classes_of(parse_bodies(raw.withColumn("response_rank", F.lit(1))))


def load_classes_of(parsed: DataFrame) -> DataFrame:
    positions = hourly_positions(parsed, cast="decimal(38,18)")
    return (positions.select(
        rules.temperature_band(F.col("temperature_c")).alias("temp_bande"),
        rules.humidity_band(F.col("humidite_relative_pct")).alias("humidite_bande"),
        rules.wind_band(F.col("wind_speed_10m_kmh")).alias("vent_bande"),
        rules.rain_class_raw(F.col("precipitation_mm")).alias("pluie_classe"))
        .distinct()
        .withColumn("source_classe", F.lit(rules.WEATHER_SOURCE)))


def weather_times(raw: DataFrame) -> DataFrame:
    """Every hourly time entry of every parseable body, nulls removed (for the calendar)."""
    return times_of(parse_bodies(raw))


def times_of(parsed: DataFrame) -> DataFrame:
    return (parsed.select("station_code", F.explode("time").alias("t"))
            .select("station_code", try_cast(present(F.col("t")), "timestamp_ntz").alias("bucket_utc"))
            .filter(F.col("bucket_utc").isNotNull()))


def duplicate_weather_keys(raw: DataFrame) -> DataFrame:
    """Station-hours carrying more than one distinct measure tuple before de-duplication."""
    positions = hourly_positions(parse_bodies(raw.withColumn("response_rank", F.lit(1))))
    tuples = (positions.filter(F.col("time_text").isNotNull())
              .select("station_code", "time_text", *_MEASURES.values()).distinct())
    return (tuples.groupBy("station_code", "time_text").agg(F.count(F.lit(1)).alias("occurrences"))
            .filter(F.col("occurrences") > 1)
            .select(F.lit("weather_responses").alias("source"),
                    F.concat_ws("|", "station_code", "time_text").alias("key_text"),
                    "occurrences"))
