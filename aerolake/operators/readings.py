"""Sensor readings: flattening landed bodies, quarantining bad ones, and the hourly mean.

Reading bodies are the bulk of the data, so the main path parses each body once
with ``from_json`` against a narrow schema (only the fields the rules read).
Bodies whose shape does not fit that schema are rare; only for them is a second,
shape-agnostic VARIANT parse evaluated, inside a ``CASE`` so the common path
never pays for it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerolake.functions import rules
from aerolake.functions.columns import (
    evaluated_once, first_char, first_present, hour_floor_micros, is_one_json_value, ntz_from_micros, present, try_cast,
    utc_instant, whole_match,
)
from aerolake.operators.partitioning import by_station_hour, partitions_for

_UTC = T.StructType([T.StructField("utc", T.StringType())])
READING_ELEMENT = T.StructType([
    T.StructField("value", T.StringType()),
    T.StructField("parameter", T.StringType()),
    T.StructField("unit", T.StringType()),
    T.StructField("period", T.StructType([
        T.StructField("datetimeFrom", _UTC), T.StructField("datetimeTo", _UTC)])),
    T.StructField("datetimeFrom", _UTC),
    T.StructField("datetimeTo", _UTC),
])
READING_BODY = T.StructType([
    T.StructField("meta", T.StructType([T.StructField("found", T.StringType())])),
    T.StructField("results", T.ArrayType(READING_ELEMENT)),
    T.StructField("_corrupt", T.StringType()),
])
PARSE_OPTIONS = {"columnNameOfCorruptRecord": "_corrupt", "allowSingleQuotes": "false"}

STAGING_COLUMNS = ["station_code", "openaq_location_id", "sensor_id", "parameter_code",
                   "date_heure_utc", "valeur", "unite"]
TYPED_FIELDS = ["parameter_code", "time_micros", "valeur", "unite"]


def _element_from_variant(v: Column) -> Column:
    return F.from_json(F.to_json(v), READING_ELEMENT)


def parse_bodies(raw: DataFrame) -> DataFrame:
    """Adds ``kind`` (object, array, other), ``parses``, ``results_state`` and ``elements``.

    ``results_state`` is ``array``, ``absent`` or ``not_array`` (JSON null included).
    ``elements`` holds the results array as typed structs, null when there is none.
    """
    body = F.col("api_result")
    lead = first_char(body)
    kind = (F.when(lead == "{", "object").when(lead == "[", "array").otherwise("other"))
    df = evaluated_once(raw, kind=kind)
    df = evaluated_once(df, _whole=F.when(F.col("kind") != "other", is_one_json_value(body)))
    whole = F.coalesce("_whole", F.lit(False))
    df = evaluated_once(df, _p=F.when(whole & (F.col("kind") == "object"), F.from_json(body, READING_BODY, PARSE_OPTIONS)))
    p = F.col("_p")
    clean = p.isNotNull() & p["_corrupt"].isNull()
    # Second parse only for the rare bodies that are arrays or did not fit the schema.
    variant = F.when(whole & ~clean, F.try_parse_json(body))
    df = evaluated_once(df, _v=variant)
    v = F.col("_v")
    parses = clean | v.isNotNull()
    v_results = F.try_variant_get(v, "$.results", "variant")
    v_array = F.try_variant_get(v, "$.results", "array<variant>")
    has_results_key = F.array_contains(F.coalesce(F.json_object_keys(body), F.array()), "results")
    results_state = (
        F.when(F.col("kind") != "object", F.lit(None))
        .when(clean & p["results"].isNotNull(), F.lit("array"))
        .when(clean & ~has_results_key, F.lit("absent"))
        .when(clean, F.lit("not_array"))
        .when(v.isNull(), F.lit(None))
        .when(v_results.isNull(), F.lit("absent"))
        .when(v_array.isNull(), F.lit("not_array"))
        .otherwise(F.lit("array")))
    elements = (F.when(clean, p["results"])
                .otherwise(F.transform(v_array, _element_from_variant)))
    found_txt = F.coalesce(p["meta"]["found"], F.try_variant_get(v, "$.meta.found", "string"))
    return (df.withColumn("parses", parses)
            .withColumn("results_state", results_state)
            .withColumn("elements", F.when(F.col("results_state") == "array", elements))
            .withColumn("found", try_cast(try_cast(found_txt, "decimal(38,0)"), "bigint"))
            .drop("_p", "_v", "_whole"))


_PARAMETER_OBJECT = T.StructType([T.StructField("name", T.StringType()), T.StructField("units", T.StringType())])


def _time_text(e: Column) -> Column:
    return first_present(e["period"]["datetimeFrom"]["utc"], e["datetimeFrom"]["utc"],
                         e["period"]["datetimeTo"]["utc"], e["datetimeTo"]["utc"])


def _element_fields(e: Column, request_code: Column) -> dict[str, Column]:
    # ``parameter`` is an object or a plain code; only object text is parsed, once.
    param = F.when(F.ltrim(e["parameter"]).startswith("{"), F.from_json(e["parameter"], _PARAMETER_OBJECT))
    param_name, param_units = param["name"], param["units"]
    time_text = _time_text(e)
    value_text = present(e["value"])
    valeur = F.when(whole_match(value_text, rules.READING_VALUE_PATTERN), try_cast(value_text, "decimal(12,4)"))
    return {
        "parameter_code": F.lower(F.coalesce(present(param_name), present(e["parameter"]), request_code)),
        "time_text": time_text,
        "time_micros": utc_instant(time_text),
        "value_text": value_text,
        "valeur": valeur,
        "value_ok": value_text.isNull() | valeur.isNotNull(),
        "unite": F.left(F.coalesce(present(param_units), present(e["unit"]), F.lit("unknown")), F.lit(30)),
    }


def reading_elements(raw: DataFrame) -> DataFrame:
    """One row per element of a results array, with every reading field resolved."""
    parsed = parse_bodies(raw).filter(F.col("elements").isNotNull())
    exploded = parsed.select("station_code", "openaq_location_id", "sensor_id", "fetched_at",
                             F.col("parameter_code").alias("request_code"),
                             F.explode("elements").alias("e"))
    fields = _element_fields(F.col("e"), F.col("request_code"))
    return exploded.select("station_code", "openaq_location_id", "sensor_id", "fetched_at", "e",
                           *[c.alias(n) for n, c in fields.items()])


def _usable() -> Column:
    """Whether a row of resolved fields is a reading: a time, a value and a pollutant of the catalog."""
    return (F.col("time_micros").isNotNull() & F.col("valeur").isNotNull()
            & F.col("parameter_code").isin(rules.POLLUTANT_CODES))


def flatten_readings(raw: DataFrame) -> DataFrame:
    """Typed readings of parseable bodies, before de-duplication.

    Each row keeps ``fetched_at`` and the hour bucket (``bucket_utc``) so later
    steps can aggregate without re-deriving them.  An element's fields are resolved
    once, not again for the filter.
    """
    keys = ["station_code", "openaq_location_id", "sensor_id", "fetched_at"]
    parsed = parse_bodies(raw).filter(F.col("elements").isNotNull())
    elements = parsed.select(*keys, F.col("parameter_code").alias("request_code"), F.explode("elements").alias("e"))
    fields = _element_fields(F.col("e"), F.col("request_code"))
    rows = evaluated_once(elements, **{n: fields[n] for n in TYPED_FIELDS}).filter(_usable())
    return rows.select(
        "station_code", "openaq_location_id", "sensor_id", "parameter_code",
        ntz_from_micros(F.col("time_micros")).alias("date_heure_utc"),
        "valeur", "unite", "fetched_at",
        ntz_from_micros(hour_floor_micros(F.col("time_micros"))).alias("bucket_utc"))


def measurement_flatten(raw: DataFrame, stations: DataFrame, partitions: int | None = None) -> DataFrame:
    """Distinct typed readings of active stations (the reading staging table).

    Rows are hash-partitioned on (station_code, bucket_utc): the de-duplication,
    the hourly mean and the weather join all reuse that one partitioning, and the
    hour in the key spreads a hot station over many partitions.  Their number follows
    from the size of ``raw`` unless ``partitions`` states it.
    """
    active = raw.join(stations.select("station_code"), "station_code", "left_semi")
    rows = flatten_readings(active).drop("fetched_at")
    return by_station_hour(rows, partitions or partitions_for(raw)).dropDuplicates(STAGING_COLUMNS + ["bucket_utc"])


def hourly_mean(staged: DataFrame) -> DataFrame:
    """Mean of unit-normalised readings per station, UTC hour and pollutant.

    Only CO in microgram units is divided by 1000; the mean is computed as an exact
    decimal sum over a count and rounded half away from zero to 4 places.
    """
    value = F.col("valeur").cast("decimal(20,7)")
    micro = rules.co_in_micrograms(F.col("parameter_code"), F.col("unite"))
    converted = F.when(micro, value / F.lit(1000)).otherwise(value).cast("decimal(20,7)")
    grouped = (staged.filter(F.col("valeur").isNotNull())
               .groupBy("station_code", "bucket_utc", "parameter_code")
               .agg(F.sum(converted).alias("_sum"), F.count(converted).alias("_n")))
    return grouped.select(
        "station_code", "bucket_utc", "parameter_code",
        (F.col("_sum") / F.col("_n")).cast("decimal(12,4)").alias("valeur"),
        rules.standard_unit(F.col("parameter_code")).alias("unite"))


def _reject_reason(e: Column, request_code: Column) -> Column:
    fields = _element_fields(e, request_code)
    return (F.when(~fields["value_ok"], F.lit("bad_value"))
            .when(fields["time_text"].isNotNull() & fields["time_micros"].isNull(), F.lit("bad_time")))


# A number that fits the reading column and a full UTC time of a date that exists.
_PLAIN_READING = (r"^-?[0-9]{1,7}(\.[0-9]{1,20})?\|[12][0-9]{3}-"
                  r"((0[1-9]|1[0-2])-(0[1-9]|1[0-9]|2[0-8])|(0[13-9]|1[0-2])-(29|30)|(0[13578]|1[02])-31)"
                  r"T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]Z\z")


def _is_bad(e: Column, request_code: Column) -> Column:
    """Whether an element has a reason to be quarantined.

    One pattern tells that an element in the usual form has none; only others have their fields resolved for it.
    """
    plain = whole_match(F.concat(e["value"], F.lit("|"), e["period"]["datetimeFrom"]["utc"]), _PLAIN_READING)
    return F.when(plain, False).otherwise(_reject_reason(e, request_code).isNotNull())


_REJECT = "struct<reason:string,element:string>"


def _with_rejects(raw: DataFrame) -> DataFrame:
    """Parsed bodies with ``rejects``: one record per reason to quarantine the body or one of its elements.

    Element texts (a second parse) are recovered only for bodies holding a bad element.
    """
    request = F.col("parameter_code")
    body_reason = (F.when((F.col("kind") != "other") & ~F.col("parses"), F.lit("broken_json"))
                   .when(F.col("results_state") == "not_array", F.lit("results_not_array")))
    has_bad = F.coalesce(F.exists("elements", lambda e: _is_bad(e, request)), F.lit(False))
    flagged = evaluated_once(parse_bodies(raw), _body=body_reason, _bad=has_bad)
    texts = F.from_json(F.col("api_result"), "results array<string>")["results"]
    pairs = F.arrays_zip(texts.alias("t"), F.col("elements").alias("e"))
    bad_elements = F.transform(F.filter(pairs, lambda p: _reject_reason(p["e"], request).isNotNull()),
                               lambda p: F.struct(_reject_reason(p["e"], request).alias("reason"),
                                                  p["t"].alias("element")))
    records = (F.when(F.col("_body").isNotNull(),
                      F.array(F.struct(F.col("_body").alias("reason"), F.lit(None).cast("string").alias("element"))))
               .when(F.col("_bad"), bad_elements).otherwise(F.array().cast(f"array<{_REJECT}>")))
    return flagged.withColumn("rejects", records).drop("_body", "_bad")


def measurement_rejects(raw: DataFrame) -> DataFrame:
    """Reading bodies and elements that would abort a load, with the reason.

    ``broken_json``: an object or array body that does not parse.  ``results_not_array``:
    an object body whose results key holds something else.  ``bad_value`` and
    ``bad_time`` are elements with a value that is no number or too large for the fact,
    or with an unreadable first time.
    """
    return (_with_rejects(raw).select("station_code", "sensor_id", "fetched_at", F.inline("rejects"))
            .distinct())


def parsed_readings(raw: DataFrame) -> DataFrame:
    """Usable readings and quarantine records of landed bodies in one pass: records have a ``reason``, readings don't.

    A body's elements are exploded as they are, followed by an empty place for each of its records,
    so only bodies with records build a new array.  An element's fields are resolved once.
    """
    keys = ["station_code", "openaq_location_id", "sensor_id", "fetched_at"]
    elements = F.coalesce("elements", F.array().cast(f"array<{READING_ELEMENT.simpleString()}>"))
    empty = F.transform("rejects", lambda r: F.lit(None).cast(READING_ELEMENT))
    places = F.when(F.size("rejects") == 0, elements).otherwise(F.concat(elements, empty))
    rows = _with_rejects(raw).select(*keys, F.col("parameter_code").alias("request_code"), "rejects",
                                     F.size(elements).alias("n"), F.posexplode(places).alias("i", "e"))
    fields = _element_fields(F.col("e"), F.col("request_code"))
    record = F.when(F.col("i") >= F.col("n"), F.get("rejects", F.col("i") - F.col("n")))
    typed = evaluated_once(rows, record=record, **{n: fields[n] for n in TYPED_FIELDS})
    return typed.filter(F.col("record").isNotNull() | _usable()).select(
        *keys, "record.reason", "record.element", "parameter_code", ntz_from_micros(F.col("time_micros")).alias("date_heure_utc"),
        "valeur", "unite")


def full_pages(raw: DataFrame) -> DataFrame:
    """Parsed responses that hit the page limit or report more readings than they hold."""
    parsed = parse_bodies(raw).filter(F.col("parses") & (F.col("results_state") == "array"))
    n = F.size("elements").cast("bigint")
    return parsed.withColumn("nb_results", n).filter((n == rules.PAGE_LIMIT) | (F.col("found") > n))


def full_page_responses(raw: DataFrame) -> DataFrame:
    """Reading responses that hit the page limit or report more readings than they hold."""
    return (full_pages(raw).select("station_code", "sensor_id", "fetched_at", "nb_results", "found")
            .dropDuplicates(["station_code", "sensor_id", "fetched_at"]))


def page_spans(raw: DataFrame) -> DataFrame:
    """Every full page with its earliest and latest reading time (``first_utc``, ``last_utc``).

    Times count whatever the reading's value or pollutant; a page without a readable one is left out.
    """
    times = F.transform("elements", lambda e: utc_instant(_time_text(e)))
    spans = evaluated_once(full_pages(raw), _t=times).withColumns(
        {"first_utc": ntz_from_micros(F.array_min("_t")), "last_utc": ntz_from_micros(F.array_max("_t"))})
    return spans.filter(F.col("last_utc").isNotNull()).drop("_t", "elements")


def unit_audit(staged: DataFrame) -> DataFrame:
    """Raw unit labels per pollutant, how many staged readings carry each and whether CO converts."""
    return (staged.groupBy("parameter_code", "unite")
            .agg(F.count(F.lit(1)).alias("nb_lectures"))
            .select("parameter_code", "unite", "nb_lectures",
                    rules.co_in_micrograms(F.col("parameter_code"), F.col("unite")).alias("converti"),
                    rules.standard_unit(F.col("parameter_code")).alias("unite_standard")))


def reading_outcomes(raw: DataFrame, stations: DataFrame, weather: DataFrame, partitions: int | None = None) -> DataFrame:
    """How many elements of landed ``results`` arrays each station lost, and why, or had loaded.

    Every element has one ``issue``, the first that applies: ``station_inactive``; ``rejete``
    (quarantined value or time); ``hors_catalogue`` (pollutant); ``incomplet`` (no value or time);
    ``repete`` (all but one of equal readings); ``sans_meteo`` (no clean weather for its hour, so no
    fact row); ``charge`` (part of a fact row).  The counts add up to all elements.

    All elements are shuffled once, by station and hour; counting, de-duplication and the weather
    join share that partitioning.
    """
    active = stations.select("station_code", F.lit(True).alias("_active"))
    rows = reading_elements(raw).join(active, "station_code", "left")
    bad_time = F.col("time_text").isNotNull() & F.col("time_micros").isNull()
    issue = (F.when(F.col("_active").isNull(), "station_inactive")
             .when(~F.col("value_ok") | bad_time, "rejete")
             .when(~F.col("parameter_code").isin(rules.POLLUTANT_CODES), "hors_catalogue")
             .when(F.col("time_micros").isNull() | F.col("valeur").isNull(), "incomplet"))
    reading = ["openaq_location_id", "sensor_id", "parameter_code", "time_micros", "valeur", "unite"]
    hour = ntz_from_micros(hour_floor_micros(F.col("time_micros")))
    dealt = by_station_hour(rows.withColumn("issue", issue).select(
        "station_code", hour.alias("bucket_utc"), "issue", *[F.when(F.col("issue").isNull(), F.col(c)).alias(c) for c in reading]),
        partitions or partitions_for(raw))
    grouped = dealt.groupBy("station_code", "bucket_utc", "issue", *reading).agg(F.count(F.lit(1)).alias("n"))
    clean = weather.select("station_code", "bucket_utc", F.lit(True).alias("_weather"))
    loaded = F.when(F.col("_weather"), "charge").otherwise("sans_meteo")

    def part(name: Column, n: Column) -> Column:
        return F.struct(name.alias("issue"), n.cast("long").alias("n"))

    n = F.col("n")
    parts = F.when(F.col("issue").isNotNull(), F.array(part(F.col("issue"), n))).otherwise(
        F.array(part(loaded, F.lit(1)), part(F.lit("repete"), n - 1)))
    return (grouped.join(clean.hint("merge"), ["station_code", "bucket_utc"], "left")
            .select("station_code", F.inline(parts)).filter("n > 0")
            .groupBy("station_code", "issue").agg(F.sum("n").alias("nb_elements")))
