"""Annual country indicators from the PM2.5 exposure and death-rate CSVs.

Both CSVs arrive as text rows.  They are trimmed, checked against whole-field
patterns, typed, tagged with their indicator and stacked into one long fact
limited to countries that have active stations.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.functions import rules
from aerolake.functions.columns import ntz_lit, whole_match
from aerolake.operators.merge import fail_on_repeated_keys
from aerolake.sources.raw import read_landed

INDICATOR_COLUMNS = ["pays_code", "annee", "indicator_code", "indicator_nom", "indicator_valeur",
                     "unite", "source_fichier", "inserted_at_utc"]


def trimmed_rows(csv: DataFrame, spec: dict) -> DataFrame:
    """One indicator file's rows with trimmed text fields and its indicator labels."""
    return csv.select(
        F.lit(spec["source_fichier"]).alias("source_fichier"),
        F.lit(spec["indicator_code"]).alias("indicator_code"),
        F.lit(spec["indicator_nom"]).alias("indicator_nom"),
        F.lit(spec["unite"]).alias("unite"),
        F.trim("entity").alias("entity"),
        F.trim("code").alias("code"),
        F.trim("year_value").alias("year_value"),
        F.trim(spec["value_column"]).alias("value_text"),
    )


def stacked_rows(csvs: dict[str, DataFrame]) -> DataFrame:
    """Trimmed rows of both indicator files, stacked."""
    out = None
    for spec in rules.INDICATORS:
        part = trimmed_rows(csvs[spec["table"]], spec)
        out = part if out is None else out.unionByName(part)
    return out


def with_checks(rows: DataFrame) -> DataFrame:
    return rows.select(
        "*",
        whole_match(F.col("code"), rules.COUNTRY_CODE_PATTERN).alias("code_ok"),
        whole_match(F.col("year_value"), rules.YEAR_PATTERN).alias("year_ok"),
        whole_match(F.col("value_text"), rules.INDICATOR_VALUE_PATTERN).alias("value_ok"),
    )


def valid_rows(csvs: dict[str, DataFrame]) -> DataFrame:
    """Rows passing the code, year and value patterns, any country."""
    return with_checks(stacked_rows(csvs)).filter("code_ok AND year_ok AND value_ok")


def indicator_rows(csvs: dict[str, DataFrame], countries: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Typed annual indicator rows of countries with active stations, before the key check."""
    active = countries.filter(F.col("source_active_station")).select(F.col("pays_code").alias("code"))
    kept = valid_rows(csvs).join(active, "code", "left_semi")
    rows = kept.select(
        F.col("code").alias("pays_code"),
        F.col("year_value").cast("short").alias("annee"),
        "indicator_code", "indicator_nom",
        F.col("value_text").cast("decimal(14,6)").alias("indicator_valeur"),
        "unite", "source_fichier",
        ntz_lit(as_of).alias("inserted_at_utc"))
    return rows


def indicator_load(csvs: dict[str, DataFrame], countries: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Annual indicator fact for countries with active stations; a repeated key fails the load."""
    return fail_on_repeated_keys(indicator_rows(csvs, countries, as_of), ["pays_code", "annee", "indicator_code"])


def indicator_rejects(csvs: dict[str, DataFrame], countries: DataFrame) -> DataFrame:
    """Raw rows the annual load drops, with the first failing rule; repeated rows kept."""
    active = countries.filter(F.col("source_active_station")).select(
        F.col("pays_code").alias("code"), F.lit(True).alias("_active"))
    checked = with_checks(stacked_rows(csvs)).join(active, "code", "left")
    reason = (F.when(~F.col("code_ok"), "bad_code").when(~F.col("year_ok"), "bad_year")
              .when(~F.col("value_ok"), "bad_value")
              .when(F.col("_active").isNull(), "inactive_country"))
    return (checked.select("source_fichier", "entity", "code", "year_value", "value_text",
                           reason.alias("reason"))
            .filter(F.col("reason").isNotNull()))


def duplicate_indicator_keys(csvs: dict[str, DataFrame]) -> DataFrame:
    """Country-year keys repeated in one indicator file among rows passing the patterns."""
    rows = valid_rows(csvs)
    source = F.when(F.col("indicator_code") == rules.INDICATORS[0]["indicator_code"],
                    rules.INDICATORS[0]["table"]).otherwise(rules.INDICATORS[1]["table"])
    return (rows.groupBy(source.alias("source"), F.concat_ws("|", "code", "year_value").alias("key_text"))
            .agg(F.count(F.lit(1)).alias("occurrences"))
            .filter(F.col("occurrences") > 1))


def read_indicator_csv(spark: SparkSession, path: str, value_column: str) -> DataFrame:
    """Reads one indicator CSV file as text: header, comma, double quotes as quote and
    escape, embedded newlines, UTF-8.  Fields are trimmed later by the load."""
    return (spark.read.option("header", True).option("multiLine", True)
            .option("quote", '"').option("escape", '"').option("encoding", "UTF-8")
            .schema(f"entity string, code string, year_value string, {value_column} string")
            .csv(path))


def landed_csvs(spark: SparkSession, landing_dir: str) -> dict[str, DataFrame]:
    return {spec["table"]: read_landed(spark, landing_dir, spec["table"]) for spec in rules.INDICATORS}
