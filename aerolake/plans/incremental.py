"""Incremental loading: next request windows, request URLs and the refresh run log.

High-water marks are aggregates over the warehouse's own tables (latest fact hour
per station and pollutant, latest stored weather range per station), joined back
to the sensors and stations that need a next request.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerolake.functions import rules
from aerolake.functions.columns import iso_utc_text, ntz_from_micros, ntz_lit, ntz_micros
from aerolake.operators import readings

_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
WEATHER_VARIABLES = ["temperature_2m", "relative_humidity_2m", "wind_speed_10m", "precipitation"]

LOG_COLUMNS = ["id_refresh", "refresh_type", "status", "started_at_utc", "finished_at_utc",
               "pollution_rows_before", "pollution_rows_after", "annual_indicator_rows_before",
               "annual_indicator_rows_after", "message"]
STARTED_MESSAGE = "Incremental refresh started"
FINISHED_MESSAGE = "Incremental refresh finished successfully"
FAILED_MESSAGE = "Incremental refresh failed: "


def measurement_windows(sensors: DataFrame, station_dim: DataFrame, fact: DataFrame,
                        as_of: dt.datetime, lookback_days: int = rules.WINDOW_DAYS) -> DataFrame:
    """Next reading window per catalog sensor, at most ``WINDOW_DAYS`` long.

    The mark is the latest fact hour of the sensor's station and pollutant, shared
    by all its sensors; without one, the window starts ``lookback_days`` before the
    clock or at the station's first reading, whichever is later.
    """
    marks = (fact.groupBy("station_code", "parameter_code")
             .agg(F.max("date_heure_utc").alias("max_fact_utc")))
    st = station_dim.select("station_code", "datetime_first_utc", "datetime_last_utc")
    now = ntz_lit(as_of)
    start = F.coalesce(F.col("max_fact_utc") + F.expr("INTERVAL 1 HOUR"),
                       F.greatest(F.col("datetime_first_utc"), ntz_lit(as_of - dt.timedelta(days=lookback_days))))
    end = F.least(F.col("_from") + F.expr(f"INTERVAL {rules.WINDOW_DAYS} DAYS"), now, F.col("datetime_last_utc"))
    return (sensors.join(st, "station_code").join(marks, ["station_code", "parameter_code"], "left")
            .withColumn("_from", start).withColumn("_to", end)
            .filter(F.col("_from") <= F.col("_to"))
            .select("station_code", "openaq_location_id", "sensor_id", "parameter_code",
                    iso_utc_text(F.col("_from")).alias("datetime_from"),
                    iso_utc_text(F.col("_to")).alias("datetime_to")))


def weather_windows(station_dim: DataFrame, weather_raw: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Next weather date range per active station, continuing after its latest stored range."""
    today = dt.date(as_of.year, as_of.month, as_of.day)
    horizon = F.lit(today - dt.timedelta(days=rules.ACTIVE_DAYS))
    lag_day = F.lit(today - dt.timedelta(days=rules.WEATHER_LAG_DAYS))
    stored = (weather_raw.filter(F.col("end_date").rlike(_DATE_PATTERN))
              .groupBy("station_code").agg(F.max(F.col("end_date").try_cast("date")).alias("_last_end")))
    first_day, last_day = F.to_date("datetime_first_utc"), F.to_date("datetime_last_utc")
    start = F.coalesce(F.date_add(F.col("_last_end"), 1),
                       F.greatest(first_day, F.lit(dt.date.fromisoformat(rules.WEATHER_EARLIEST))))
    end = F.least(lag_day, last_day)
    return (station_dim.filter((last_day >= horizon) & (first_day <= lag_day))
            .join(stored, "station_code", "left")
            .withColumn("_start", start).withColumn("_end", end)
            .filter(F.col("_start") <= F.col("_end"))
            .select("station_code", "latitude", "longitude",
                    F.date_format("_start", "yyyy-MM-dd").alias("start_date"),
                    F.date_format("_end", "yyyy-MM-dd").alias("end_date")))


def _digits(c: str) -> F.Column:
    return F.col(c).cast("decimal(20,0)").cast("string")


def location_request_urls(locations: DataFrame, base: str) -> DataFrame:
    return (locations.select("station_code", "openaq_location_id", "pays_code", "pays_nom").distinct()
            .withColumn("full_url", location_url(base)))


def location_url(base: str) -> F.Column:
    return F.concat(F.lit(base.rstrip("/") + "/"), _digits("openaq_location_id"))


def measurement_url(base: str) -> F.Column:
    return F.concat(F.lit(base.rstrip("/") + "/"), _digits("sensor_id"),
                    F.lit(f"/measurements?limit={rules.PAGE_LIMIT}&datetime_from="), F.col("datetime_from"),
                    F.lit("&datetime_to="), F.col("datetime_to"))


def weather_url(base: str) -> F.Column:
    variables = "%2C".join(WEATHER_VARIABLES)
    return F.concat(F.lit(base + "?latitude="), F.col("latitude").cast("decimal(9,6)").cast("string"),
                    F.lit("&longitude="), F.col("longitude").cast("decimal(9,6)").cast("string"),
                    F.lit("&start_date="), F.col("start_date"), F.lit("&end_date="), F.col("end_date"),
                    F.lit(f"&hourly={variables}&timezone=GMT"))


def measurement_request_urls(windows: DataFrame, base: str) -> DataFrame:
    return windows.select("station_code", "sensor_id", "parameter_code", measurement_url(base).alias("full_url"))


def weather_request_urls(windows: DataFrame, base: str) -> DataFrame:
    return windows.select("station_code", "start_date", "end_date", weather_url(base).alias("full_url"))


def full_page_followups(raw: DataFrame, as_of: dt.datetime, base: str) -> DataFrame:
    """Next request after every full page: from its latest reading on, so that no reading between two pages is missed.

    A request ends seven days after the page's earliest reading, and never after the run clock.
    """
    end = F.least(F.col("first_utc") + F.expr(f"INTERVAL {rules.WINDOW_DAYS} DAYS"), ntz_lit(as_of))
    return (readings.page_spans(raw).withColumn("_end", end).filter(F.col("last_utc") <= F.col("_end"))
            .select("station_code", "sensor_id", iso_utc_text(F.col("last_utc")).alias("datetime_from"),
                    iso_utc_text(F.col("_end")).alias("datetime_to"))
            .distinct().withColumn("full_url", measurement_url(base)))


def weather_gap_requests(station_dim: DataFrame, weather_raw: DataFrame, clean: DataFrame, as_of: dt.datetime,
                         base: str) -> DataFrame:
    """One request per longest run of days without a clean hour, inside each station's stored weather span.

    The days just outside the span count as covered; a gap then lies between two covered days that
    don't follow each other, so no list of all days is needed.
    """
    def stored_day(c: str) -> F.Column:
        return F.when(F.col(c).rlike(_DATE_PATTERN), F.col(c).try_cast("date"))

    last_day = dt.date(as_of.year, as_of.month, as_of.day) - dt.timedelta(days=rules.WEATHER_LAG_DAYS)
    low = F.greatest(F.min(stored_day("start_date")), F.lit(dt.date.fromisoformat(rules.WEATHER_EARLIEST)))
    high = F.least(F.max(stored_day("end_date")), F.lit(last_day))
    stored = weather_raw.groupBy("station_code").agg(
        F.min(stored_day("start_date")).alias("_first"), F.max(stored_day("end_date")).alias("_last"), low.alias("low"), high.alias("high"))
    spans = (station_dim.select("station_code").join(stored, "station_code")
             .filter(F.col("_first").isNotNull() & F.col("_last").isNotNull() & (F.col("low") <= F.col("high")))
             .select("station_code", "low", "high"))
    covered = (clean.select("station_code", F.to_date("bucket_utc").alias("day")).distinct().join(spans, "station_code")
               .filter(F.col("day").between(F.col("low"), F.col("high"))).select("station_code", "day"))
    edges = spans.select("station_code", F.explode(F.array(F.date_sub("low", 1), F.date_add("high", 1))).alias("day"))
    following = F.lead("day").over(Window.partitionBy("station_code").orderBy("day"))
    gaps = (covered.unionByName(edges).withColumn("_next", following)
            .filter(F.datediff("_next", "day") > 1)
            .select("station_code", F.date_add("day", 1).cast("string").alias("start_date"),
                    F.date_sub("_next", 1).cast("string").alias("end_date")))
    located = gaps.join(station_dim.select("station_code", "latitude", "longitude"), "station_code")
    return located.select("station_code", "latitude", "longitude", "start_date", "end_date", weather_url(base).alias("full_url"))


# run log ----------------------------------------------------------------------

def _added(after: str, before: str) -> F.Column:
    return F.col(after) - F.col(before)


def refresh_status(log: DataFrame) -> DataFrame:
    """The run log with rows added to each fact (null while a run has no after-count)."""
    return log.select(*LOG_COLUMNS,
                      _added("pollution_rows_after", "pollution_rows_before").alias("pollution_rows_added"),
                      _added("annual_indicator_rows_after", "annual_indicator_rows_before")
                      .alias("annual_indicator_rows_added"))


def recent_refreshes(log: DataFrame, n: int = 5) -> DataFrame:
    return (refresh_status(log).orderBy(F.col("started_at_utc").desc_nulls_last(), F.col("id_refresh").desc())
            .limit(n))


def latest_running(log: DataFrame) -> DataFrame:
    """The newest incremental run still marked running, if any."""
    return (log.filter((F.col("status") == "running") & (F.col("refresh_type") == "incremental"))
            .orderBy(F.col("started_at_utc").desc_nulls_last(), F.col("id_refresh").desc())
            .limit(1).select(*LOG_COLUMNS))


def _count(df: DataFrame, name: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias(name))


def start_refresh(log: DataFrame, fact: DataFrame, indicator_fact: DataFrame, as_of: dt.datetime) -> DataFrame:
    """The run log plus a new running row holding both fact sizes before the run."""
    new_row = (log.agg(F.coalesce(F.max("id_refresh"), F.lit(0)).alias("_max"))
               .crossJoin(_count(fact, "pollution_rows_before"))
               .crossJoin(_count(indicator_fact, "annual_indicator_rows_before"))
               .select((F.col("_max") + 1).cast("long").alias("id_refresh"),
                       F.lit("incremental").alias("refresh_type"), F.lit("running").alias("status"),
                       ntz_lit(as_of).alias("started_at_utc"), F.lit(None).cast("timestamp_ntz").alias("finished_at_utc"),
                       "pollution_rows_before", F.lit(None).cast("long").alias("pollution_rows_after"),
                       "annual_indicator_rows_before", F.lit(None).cast("long").alias("annual_indicator_rows_after"),
                       F.lit(STARTED_MESSAGE).alias("message")))
    return log.select(*LOG_COLUMNS).unionByName(new_row)


def fail_refresh(log: DataFrame, as_of: dt.datetime, reason: str) -> DataFrame:
    """Marks the newest running run failed, with end time and the reason; counts stay null."""
    target = (log.filter(F.col("status") == "running")
              .agg(F.max(F.struct("started_at_utc", "id_refresh"))["id_refresh"].alias("_target")))
    hit = F.col("_target").isNotNull()
    joined = log.join(target, log["id_refresh"] == target["_target"], "left")
    return joined.select(
        "id_refresh", "refresh_type", F.when(hit, F.lit("failed")).otherwise(F.col("status")).alias("status"),
        "started_at_utc", F.when(hit, ntz_lit(as_of)).otherwise(F.col("finished_at_utc")).alias("finished_at_utc"),
        "pollution_rows_before", "pollution_rows_after", "annual_indicator_rows_before",
        "annual_indicator_rows_after",
        F.when(hit, F.lit(FAILED_MESSAGE + reason)).otherwise(F.col("message")).alias("message"))


def finish_refresh(log: DataFrame, fact: DataFrame, indicator_fact: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Marks the newest running run successful with end time and both fact sizes after the run."""
    target = (log.filter(F.col("status") == "running")
              .agg(F.max(F.struct("started_at_utc", "id_refresh"))["id_refresh"].alias("_target"))
              .crossJoin(_count(fact, "_pollution_after"))
              .crossJoin(_count(indicator_fact, "_indicator_after")))
    joined = log.join(target, log["id_refresh"] == target["_target"], "left")
    hit = F.col("_target").isNotNull()

    def pick(new, old: str):
        return F.when(hit, new).otherwise(F.col(old)).alias(old)

    return joined.select(
        "id_refresh", "refresh_type", pick(F.lit("success"), "status"), "started_at_utc",
        pick(ntz_lit(as_of), "finished_at_utc"), "pollution_rows_before",
        pick(F.col("_pollution_after"), "pollution_rows_after"), "annual_indicator_rows_before",
        pick(F.col("_indicator_after"), "annual_indicator_rows_after"),
        pick(F.lit(FINISHED_MESSAGE), "message"))


# backfill -----------------------------------------------------------------------

def _state(frm, to, cnt, windows, loaded, last, stalled, stall_at):
    return F.struct(frm.cast("long").alias("frm"), to.cast("long").alias("to"), cnt.cast("long").alias("cnt"),
                    windows.cast("long").alias("windows"), loaded.cast("long").alias("loaded"),
                    last.cast("long").alias("last"), stalled.alias("stalled"), stall_at.cast("long").alias("stall_at"))


def _step(stop, width, hour):
    """Fold step over one series' sorted fact hours (epoch microseconds)."""
    def merge(s, h):
        skip = s["stalled"] | (s["frm"] > stop) | (h < s["frm"]) | (h > stop)
        inside = h <= s["to"]
        nxt = s["last"] + hour
        nxt_to = F.least(nxt + width, stop)
        closes_empty = s["cnt"] == 0
        in_next = h <= nxt_to
        return (F.when(skip, s)
                .when(inside, _state(s["frm"], s["to"], s["cnt"] + 1, s["windows"], s["loaded"] + 1, h,
                                     s["stalled"], s["stall_at"]))
                .when(closes_empty, _state(s["frm"], s["to"], s["cnt"], s["windows"], s["loaded"], s["last"],
                                           F.lit(True), s["frm"]))
                .when(in_next, _state(nxt, nxt_to, F.lit(1), s["windows"] + 1, s["loaded"] + 1, h,
                                      F.lit(False), F.lit(None)))
                .otherwise(_state(nxt, nxt_to, F.lit(0), s["windows"] + 1, s["loaded"], s["last"],
                                  F.lit(True), nxt)))
    return merge


def window_catchup(fact: DataFrame, sensors: DataFrame, station_dim: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Backfill plan per station and pollutant: repeat seven-day windows from the series'
    earliest available reading (not before the station's first one), each upsert moving
    the mark to the window's latest fact hour, until the series reaches its last reading
    (or the clock) or a window loads nothing (a stall).

    Each series' fact hours are folded in order with ``aggregate``; a series holds at
    most one value per hour of its span, so the array is bounded by time, not by data
    volume, and the replay stays in built-in expressions.
    """
    hour = F.lit(3_600_000_000)
    width = F.lit(rules.WINDOW_DAYS * 86_400_000_000)
    series = sensors.select("station_code", "parameter_code").distinct()
    st = station_dim.select("station_code", ntz_micros(F.col("datetime_first_utc")).alias("start"),
                            F.least(ntz_micros(F.col("datetime_last_utc")), ntz_micros(ntz_lit(as_of))).alias("stop"))
    hours = (fact.select("station_code", "parameter_code", ntz_micros(F.col("date_heure_utc")).alias("h"))
             .groupBy("station_code", "parameter_code").agg(F.array_sort(F.collect_list("h")).alias("hs")))
    rows = (series.join(st, "station_code").join(hours, ["station_code", "parameter_code"], "left")
            .withColumn("hs", F.coalesce("hs", F.array().cast("array<bigint>"))))
    stop = F.col("stop")
    frm0 = F.when(F.size("hs") > 0, F.greatest(F.col("start"), F.col("hs")[0])).otherwise(F.col("start"))
    first = F.when(frm0 <= stop, _state(frm0, F.least(frm0 + width, stop), F.lit(0), F.lit(1), F.lit(0),
                                        F.lit(None), F.lit(False), F.lit(None)))
    first = first.otherwise(_state(frm0, frm0, F.lit(0), F.lit(0), F.lit(0), F.lit(None), F.lit(False),
                                   F.lit(None)))
    folded = rows.withColumn("s", F.aggregate("hs", first, _step(stop, width, hour)))
    s = F.col("s")
    active = ~s["stalled"] & (s["frm"] <= stop) & (s["windows"] > 0)
    nxt = s["last"] + hour
    final_stall = (F.when(s["stalled"], s["stall_at"])
                   .when(active & (s["cnt"] == 0), s["frm"])
                   .when(active & (nxt <= stop), nxt))
    extra_window = F.when(active & (s["cnt"] > 0) & (nxt <= stop), 1).otherwise(0)
    return folded.select(
        "station_code", "parameter_code",
        (s["windows"] + extra_window).alias("windows"), s["loaded"].alias("loaded_hours"),
        ntz_from_micros(s["last"]).alias("last_loaded_utc"),
        F.when(final_stall.isNull(), "caught_up").otherwise("stalled").alias("status"),
        ntz_from_micros(final_stall).alias("stalled_from_utc"))
