"""Station lookups: parsing, candidate selection, activity filter and country dimension.

Location bodies are small (one per seed station) and vary in shape (a results
array or the bare item, ids as numbers or text), so they are parsed once into a
VARIANT and read with typed paths.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerolake.functions import rules
from aerolake.functions.columns import first_present, is_one_json_value, ntz_lit, present, try_cast, utc_ntz


def _vget(v: Column, path: str, typ: str = "string") -> Column:
    return F.try_variant_get(v, path, typ)


def activity_floor(as_of: dt.datetime) -> dt.datetime:
    """Midnight of the day ``ACTIVE_DAYS`` before the run date."""
    day = dt.datetime(as_of.year, as_of.month, as_of.day)
    return day - dt.timedelta(days=rules.ACTIVE_DAYS)


def parsed_locations(raw: DataFrame) -> DataFrame:
    """Non-null location bodies with their parsed VARIANT (null when the body is not JSON)."""
    return (raw.filter(F.col("api_result").isNotNull())
            .withColumn("doc", F.when(is_one_json_value(F.col("api_result")), F.try_parse_json("api_result"))))


def location_rejects(raw: DataFrame) -> DataFrame:
    """Location bodies that are not JSON, quarantined instead of aborting the station load."""
    return (parsed_locations(raw).filter(F.col("doc").isNull())
            .select("station_code", "openaq_location_id", "fetched_at",
                    F.lit("broken_json").alias("reason"))
            .distinct())


def location_items(raw: DataFrame) -> DataFrame:
    """One row per item of each parseable body: the results array, else the body itself."""
    results = _vget(F.col("doc"), "$.results", "array<variant>")
    items = F.coalesce(results, F.array(F.col("doc")))
    return (parsed_locations(raw).filter(F.col("doc").isNotNull())
            .select("pays_code", "pays_nom", "station_code", "city", "openaq_location_id",
                    "fetched_at", F.posexplode(items).alias("item_pos", "item")))


def station_candidates(raw: DataFrame) -> DataFrame:
    """Items that can describe a station, with every station attribute resolved."""
    it = F.col("item")
    nested_lat = _vget(it, "$.coordinates.latitude")
    nested_lon = _vget(it, "$.coordinates.longitude")
    first_txt = _vget(it, "$.datetimeFirst.utc")
    last_txt = _vget(it, "$.datetimeLast.utc")
    item_id = _vget(it, "$.id")
    id_matches = (F.coalesce(item_id.rlike(r"^[0-9]+\z"), F.lit(False))
                  & (try_cast(item_id, "decimal(38,0)") == F.col("openaq_location_id")))
    return (location_items(raw)
            .filter(F.col("pays_code").rlike(rules.COUNTRY_CODE_PATTERN)
                    & nested_lat.isNotNull() & nested_lon.isNotNull()
                    & first_txt.isNotNull() & last_txt.isNotNull())
            .select(
                "station_code", "openaq_location_id", "pays_code", "pays_nom", "fetched_at", "item_pos",
                F.coalesce(present(_vget(it, "$.name")), F.col("station_code")).alias("station_nom"),
                F.coalesce(first_present(_vget(it, "$.locality"), _vget(it, "$.city"), F.col("city")),
                           F.lit("Unknown")).alias("ville"),
                try_cast(first_present(nested_lat, _vget(it, "$.latitude")), "decimal(9,6)").alias("latitude"),
                try_cast(first_present(nested_lon, _vget(it, "$.longitude")), "decimal(9,6)").alias("longitude"),
                F.left(F.coalesce(present(_vget(it, "$.locationType")), F.lit("monitor")), F.lit(30)).alias("type_zone"),
                F.left(F.coalesce(present(_vget(it, "$.timezone")), F.lit("UTC")), F.lit(50)).alias("timezone_name"),
                utc_ntz(first_txt).alias("datetime_first_utc"),
                utc_ntz(last_txt).alias("datetime_last_utc"),
                id_matches.alias("id_matches"),
                F.to_json(it).alias("item_text"),
            ))


STATION_COLUMNS = ["station_code", "openaq_location_id", "pays_code", "station_nom", "ville",
                   "latitude", "longitude", "type_zone", "timezone_name",
                   "datetime_first_utc", "datetime_last_utc"]


def chosen_candidates(raw: DataFrame) -> DataFrame:
    """One candidate per station code: matching id first, then latest fetch, array position, item text.

    The window is partitioned by station code; a station has a handful of lookups,
    so no partition grows with the reading volume.
    """
    return best_candidates(station_candidates(raw), "station_code").select(*STATION_COLUMNS, "pays_nom")


def best_candidates(candidates: DataFrame, *key: str) -> DataFrame:
    """The preferred candidate for each value of ``key``."""
    w = Window.partitionBy(*key).orderBy(
        F.col("id_matches").desc(), F.col("fetched_at").desc_nulls_last(),
        F.col("item_pos").asc(), F.col("item_text").asc())
    return candidates.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") == 1).drop("_rank")


VERSIONED_COLUMNS = ["station_nom", "ville", "latitude", "longitude", "type_zone"]


def attribute_history(lookups: DataFrame) -> DataFrame:
    """Versions of each station's name, city, coordinates and zone type, with the lookups that bound them.

    Every lookup is read as the station load reads it.  A version begins where a value differs
    from the lookup before, so a value that returns opens a new one; ``vu_jusqua_utc`` is null
    for the latest.  A station has a few lookups a month, so its window stays small.
    """
    seen = best_candidates(station_candidates(lookups), "station_code", "fetched_at")
    in_order = Window.partitionBy("station_code").orderBy("fetched_at")
    state = F.struct(*VERSIONED_COLUMNS)
    first = F.row_number().over(in_order) == 1
    starts = (seen.withColumn("_new", first | ~state.eqNullSafe(F.lag(state).over(in_order)))
              .filter("_new"))
    return starts.select("station_code", F.col("fetched_at").alias("vu_depuis_utc"),
                         F.lead("fetched_at").over(in_order).alias("vu_jusqua_utc"), *VERSIONED_COLUMNS)


def active_stations(chosen: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Chosen candidates last seen within the activity horizon."""
    return (chosen.filter(F.col("datetime_last_utc") >= ntz_lit(activity_floor(as_of)))
            .select(*STATION_COLUMNS, F.lit(True).alias("is_active")))


def station_load(raw: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Active stations: the chosen candidate last seen within the activity horizon."""
    return active_stations(chosen_candidates(raw), as_of)


def stale_stations(raw: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Chosen candidates skipped by the load because they were last seen before the horizon."""
    return (chosen_candidates(raw)
            .filter(F.col("datetime_last_utc") < ntz_lit(activity_floor(as_of)))
            .select("station_code", "pays_code", "datetime_last_utc",
                    F.floor(F.timestamp_diff("SECOND", F.col("datetime_last_utc"), ntz_lit(as_of)) / 86400)
                    .cast("int").alias("jours_depuis")))


def country_load(raw: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Country dimension of active stations; a code with two seed names fails the load."""
    return countries_of(chosen_candidates(raw), as_of)


def countries_of(chosen: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Country dimension from the chosen candidates of active stations."""
    names = (chosen.filter(F.col("datetime_last_utc") >= ntz_lit(activity_floor(as_of)))
             .select("pays_code", "pays_nom").distinct())
    per_code = names.groupBy("pays_code").agg(
        F.count(F.lit(1)).alias("_names"), F.min("pays_nom").alias("pays_nom"))
    checked = per_code.withColumn(
        "pays_nom",
        F.when(F.col("_names") == 1, F.col("pays_nom")).otherwise(
            F.raise_error(F.concat(F.lit("country code with two names: "), F.col("pays_code")))))
    return checked.select("pays_code", "pays_nom",
                          rules.continent(F.col("pays_code")).alias("continent"),
                          F.lit(True).alias("source_active_station"))


def sensor_catalog(raw: DataFrame, stations: DataFrame) -> DataFrame:
    """Catalog-pollutant sensors of active stations, from every item of their lookups."""
    sensors = _vget(F.col("item"), "$.sensors", "array<variant>")
    items = location_items(raw).join(stations.select("station_code"), "station_code", "left_semi")
    s = F.col("sensor")
    has_id = F.array_contains(F.coalesce(F.json_object_keys(F.to_json(s)), F.array()), "id")
    code = F.lower(_vget(s, "$.parameter.name"))
    return (items.select("station_code", "openaq_location_id", F.explode(sensors).alias("sensor"))
            .filter(has_id & code.isin(rules.POLLUTANT_CODES))
            .select("station_code", "openaq_location_id",
                    _vget(s, "$.id", "bigint").alias("sensor_id"),
                    code.alias("parameter_code"))
            .distinct())
