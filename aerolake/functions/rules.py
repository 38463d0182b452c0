"""Business rules of the warehouse, as data and as Spark column expressions.

Every rule here is a pure column expression built from ``pyspark.sql.functions``
so it stays inside whole-stage code generation; nothing runs in Python per row.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Pollutant catalog: code, display name, standard unit of the hourly fact.
POLLUTANT_CATALOG = [
    ("co", "Carbon monoxide", "mg/m3"),
    ("no", "Nitric oxide", "ug/m3"),
    ("no2", "Nitrogen dioxide", "ug/m3"),
    ("nox", "Nitrogen oxides", "ppb"),
    ("o3", "Ozone", "ug/m3"),
    ("pm10", "Particulate matter 10", "ug/m3"),
    ("pm25", "Particulate matter 2.5", "ug/m3"),
    ("so2", "Sulfur dioxide", "ug/m3"),
]
POLLUTANT_CODES = [code for code, _, _ in POLLUTANT_CATALOG]

# Continent of the countries the station seed covers; any other code is 'Other'.
CONTINENTS = {
    "Europe": ["FRA", "GBR", "DEU", "ESP"],
    "Africa": ["SEN", "EGY"],
    "Asia": ["IND", "CHN"],
}

# Linear AQI factor per pollutant (others use 1) and WHO hourly thresholds
# (pollutants without an entry never exceed).
AQI_FACTORS = {"pm25": "4", "pm10": "2", "no2": "1.5", "o3": "1.2"}
WHO_THRESHOLDS = {"pm25": "15", "pm10": "45", "no2": "25", "o3": "100"}
AQI_MAX = 500

# Lower-cased unit prefixes that mark a CO reading in micrograms (U+00B5 micro sign).
CO_MICROGRAM_PREFIXES = ["ug/m3", "ug m-3", "µg/m3", "µg m-3"]

# Weather class source label.
WEATHER_SOURCE = "Open-Meteo"

# Indicator files: staging column, code, name, unit and source file label.
INDICATORS = [
    {
        "table": "pm25_exposure_csv",
        "value_column": "pm25_exposure_ug_m3",
        "indicator_code": "PM25_EXPOSURE",
        "indicator_nom": "Population-weighted PM2.5 exposure",
        "unite": "ug/m3",
        "source_fichier": "pm25-air-pollution.csv",
    },
    {
        "table": "air_death_rate_csv",
        "value_column": "death_rate_per_100k",
        "indicator_code": "AIR_POLLUTION_DEATH_RATE",
        "indicator_nom": "Age-standardized mortality rate attributed to household and ambient air pollution",
        "unite": "deaths per 100,000 population",
        "source_fichier": "death-rate-household-and-ambient-air-pollution.csv",
    },
]

# Whole-field patterns of the indicator cleansing (\z: no trailing newline allowed).
COUNTRY_CODE_PATTERN = r"^[A-Z]{3}\z"
YEAR_PATTERN = r"^[0-9]{4}\z"
INDICATOR_VALUE_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"
# A reading value given as text: optional sign, digits, optional fraction and exponent.
READING_VALUE_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"

# Station activity horizon in days, weather lag in days, earliest weather date.
ACTIVE_DAYS = 180
WEATHER_LAG_DAYS = 2
WEATHER_EARLIEST = "2016-01-01"
# Longest reading window requested per sensor, in days; readings per page.
WINDOW_DAYS = 7
PAGE_LIMIT = 1000


def continent(pays_code: Column) -> Column:
    expr = None
    for name, codes in CONTINENTS.items():
        expr = (F.when(pays_code.isin(codes), F.lit(name)) if expr is None
                else expr.when(pays_code.isin(codes), F.lit(name)))
    return expr.otherwise(F.lit("Other"))


def standard_unit(parameter_code: Column) -> Column:
    return (F.when(parameter_code == "co", F.lit("mg/m3"))
            .when(parameter_code == "nox", F.lit("ppb"))
            .otherwise(F.lit("ug/m3")))


def co_in_micrograms(parameter_code: Column, unite: Column) -> Column:
    """True when a CO reading's unit label is a microgram unit that the hourly rule divides by 1000."""
    low = F.lower(unite)
    starts = None
    for prefix in CO_MICROGRAM_PREFIXES:
        cond = low.startswith(prefix)
        starts = cond if starts is None else (starts | cond)
    return (parameter_code == "co") & F.coalesce(starts, F.lit(False))


def aqi_index(parameter_code: Column, valeur: Column) -> Column:
    """Linear AQI proxy: round(valeur * k) half away from zero, clamped to 0..500, as short."""
    factor = F.lit(Decimal("1"))
    expr = None
    for code, k in AQI_FACTORS.items():
        lit = F.lit(Decimal(k))
        expr = (F.when(parameter_code == code, lit) if expr is None
                else expr.when(parameter_code == code, lit))
    factor = expr.otherwise(factor)
    scaled = F.round(valeur * factor, 0)
    return F.least(F.lit(AQI_MAX), F.greatest(F.lit(0), scaled)).cast("short")


def who_exceeded(parameter_code: Column, valeur: Column) -> Column:
    expr = None
    for code, limit in WHO_THRESHOLDS.items():
        cond = valeur > F.lit(Decimal(limit))
        expr = (F.when(parameter_code == code, cond) if expr is None
                else expr.when(parameter_code == code, cond))
    return F.coalesce(expr.otherwise(F.lit(False)), F.lit(False))


def temperature_band(t: Column) -> Column:
    return (F.when(t < 0, "tres froid").when(t < 10, "froid")
            .when(t < 20, "modere").otherwise("chaud"))


def humidity_band(h: Column) -> Column:
    return F.when(h < 40, "sec").when(h <= 70, "normal").otherwise("humide")


def wind_band(kmh: Column) -> Column:
    return F.when(kmh < 10, "calme").when(kmh <= 30, "modere").otherwise("fort")


def rain_class(mm: Column) -> Column:
    """Rain class of the hourly fact: a missing amount counts as no rain."""
    rain = F.coalesce(mm, F.lit(0))
    return (F.when(rain == 0, "aucune").when(rain < 2, "legere")
            .when(rain < 10, "moderee").otherwise("forte"))


def rain_class_raw(mm: Column) -> Column:
    """Rain class of the weather workflow: a missing amount falls to the last band."""
    return (F.when(mm == 0, "aucune").when(mm < 2, "legere")
            .when(mm < 10, "moderee").otherwise("forte"))


def season(month: Column) -> Column:
    return (F.when(month.isin(12, 1, 2), "Hiver").when(month.isin(3, 4, 5), "Printemps")
            .when(month.isin(6, 7, 8), "Ete").otherwise("Automne"))
