"""Column helpers for text, JSON and time handling, all built from Spark built-ins."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_HOUR = 3_600_000_000


def ntz_lit(value: dt.datetime | dt.date | str) -> Column:
    """A timestamp_ntz literal, read from text so no session time zone applies."""
    if isinstance(value, (dt.datetime, dt.date)):
        value = value.isoformat(sep=" ") if isinstance(value, dt.datetime) else value.isoformat()
    return F.lit(value).cast("timestamp_ntz")


EPOCH_NTZ = "1970-01-01 00:00:00"


def present(c: Column) -> Column:
    """The value, with an empty string counting as missing."""
    return F.nullif(c, F.lit(""))


def first_present(*cols: Column) -> Column:
    return F.coalesce(*[present(c) for c in cols])


def first_char(body: Column) -> Column:
    """First character after leading spaces, tabs and line breaks."""
    return F.substring(F.ltrim(body, F.lit(" \t\r\n")), 1, 1)


def is_one_json_value(body: Column) -> Column:
    """Whether the text is a single JSON value and nothing else.

    Spark's JSON functions stop after the first value, so text behind it goes unnoticed; as the only
    element of an array it doesn't.
    """
    return F.coalesce(F.json_array_length(F.concat(F.lit("["), body, F.lit("]"))) == 1, F.lit(False))


def ntz_from_micros(micros: Column) -> Column:
    """UTC wall-clock timestamp_ntz from epoch microseconds, independent of the session time zone."""
    return F.timestamp_add("MICROSECOND", micros, ntz_lit(EPOCH_NTZ))


def utc_instant(text: Column) -> Column:
    """Epoch microseconds of an ISO-8601 timestamp text, honouring its offset; null if unreadable.

    A bare time of day, which the cast would complete with today's date, is unreadable.
    """
    dated = F.substring(F.ltrim(text), 5, 1) == "-"
    return F.unix_micros(F.when(dated, text.try_cast("timestamp")))


def utc_ntz(text: Column) -> Column:
    """An ISO-8601 timestamp text with offset, as UTC timestamp_ntz; null if unreadable."""
    return ntz_from_micros(utc_instant(text))


def hour_floor_micros(micros: Column) -> Column:
    return micros - F.pmod(micros, F.lit(_MICROS_PER_HOUR))


def ntz_micros(ts_ntz: Column) -> Column:
    """Epoch microseconds of a UTC timestamp_ntz, independent of the session time zone."""
    return F.timestamp_diff("MICROSECOND", ntz_lit(EPOCH_NTZ), ts_ntz)


def hour_bucket(ts_ntz: Column) -> Column:
    """timestamp_ntz truncated to the hour without any time-zone shift."""
    return ntz_from_micros(hour_floor_micros(ntz_micros(ts_ntz)))


def iso_utc_text(ts_ntz: Column) -> Column:
    return F.date_format(ts_ntz, "yyyy-MM-dd'T'HH:mm:ss'Z'")


def whole_match(c: Column, pattern: str) -> Column:
    """Regex test that treats null as failing."""
    return F.coalesce(c.rlike(pattern), F.lit(False))


def try_cast(c: Column, type_name: str) -> Column:
    """Cast that yields null instead of failing on unreadable input."""
    return c.try_cast(type_name)


def evaluated_once(df, **named: Column):
    """Adds ``named`` columns computed exactly once per row.

    The columns are produced by a one-row generator (``inline``).  Predicates on
    generator output are never pushed beneath the generator, so later filters
    cannot copy an expensive expression (such as a JSON parse) into a pushed-down
    predicate and evaluate it again.
    """
    packed = F.array(F.struct(*[c.alias(n) for n, c in named.items()]))
    return df.select("*", F.inline(packed))
