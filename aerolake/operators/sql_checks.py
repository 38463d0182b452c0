"""Independent SQL (DuckDB dialect) for the load queries, used to cross-check the Spark jobs.

Each constant states one query's result directly from the rules, over the landed
tables registered as views under their names, with the sample run clock
2024-04-02 00:00:00 (activity horizon 2023-10-05).  Shared steps are CTE
fragments composed into each statement.
"""

# Active stations: candidates per item, one pick per station code, seen within 180 days.
STATIONS_CTE = r"""
loc_src AS (
    SELECT * FROM location_responses
    WHERE api_result IS NOT NULL AND json_valid(api_result)
),
loc_items AS (
    SELECT s.*, CASE WHEN json_type(api_result, '$.results') = 'ARRAY'
                     THEN json_extract(api_result, '$.results[*]')
                     ELSE [api_result::JSON] END AS arr
    FROM loc_src s
),
loc_cand AS (
    SELECT station_code, openaq_location_id, pays_code, pays_nom, city, fetched_at,
           unnest(arr) AS item, unnest(range(len(arr))) AS pos
    FROM loc_items
),
loc_fields AS (
    SELECT station_code, openaq_location_id, pays_code, pays_nom, fetched_at, pos, item::VARCHAR AS item_text,
        coalesce(nullif(json_extract_string(item, '$.name'), ''), station_code) AS station_nom,
        coalesce(nullif(json_extract_string(item, '$.locality'), ''), nullif(json_extract_string(item, '$.city'), ''),
                 nullif(city, ''), 'Unknown') AS ville,
        try_cast(coalesce(nullif(json_extract_string(item, '$.coordinates.latitude'), ''),
                          nullif(json_extract_string(item, '$.latitude'), '')) AS DECIMAL(9,6)) AS latitude,
        try_cast(coalesce(nullif(json_extract_string(item, '$.coordinates.longitude'), ''),
                          nullif(json_extract_string(item, '$.longitude'), '')) AS DECIMAL(9,6)) AS longitude,
        left(coalesce(nullif(json_extract_string(item, '$.locationType'), ''), 'monitor'), 30) AS type_zone,
        left(coalesce(nullif(json_extract_string(item, '$.timezone'), ''), 'UTC'), 50) AS timezone_name,
        (try_cast(json_extract_string(item, '$.datetimeFirst.utc') AS TIMESTAMPTZ) AT TIME ZONE 'UTC') AS datetime_first_utc,
        (try_cast(json_extract_string(item, '$.datetimeLast.utc') AS TIMESTAMPTZ) AT TIME ZONE 'UTC') AS datetime_last_utc,
        CASE WHEN coalesce(regexp_full_match(json_extract_string(item, '$.id'), '[0-9]+'), false)
              AND try_cast(json_extract_string(item, '$.id') AS DECIMAL(38,0)) = openaq_location_id
             THEN 0 ELSE 1 END AS mismatch
    FROM loc_cand
    WHERE regexp_full_match(pays_code, '[A-Z]{3}')
      AND json_extract_string(item, '$.coordinates.latitude') IS NOT NULL
      AND json_extract_string(item, '$.coordinates.longitude') IS NOT NULL
      AND json_extract_string(item, '$.datetimeFirst.utc') IS NOT NULL
      AND json_extract_string(item, '$.datetimeLast.utc') IS NOT NULL
),
chosen AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY station_code
                                     ORDER BY mismatch, fetched_at DESC, pos, item_text) AS rn
        FROM loc_fields) WHERE rn = 1
),
stations AS (
    SELECT station_code, openaq_location_id, pays_code, pays_nom, station_nom, ville, latitude, longitude,
           type_zone, timezone_name, datetime_first_utc, datetime_last_utc, true AS is_active
    FROM chosen WHERE datetime_last_utc >= TIMESTAMP '2023-10-05 00:00:00'
)"""

# Distinct typed readings of active stations.
READINGS_CTE = r"""
rd_bodies AS (
    SELECT r.station_code, r.openaq_location_id, r.sensor_id, r.parameter_code AS request_code, r.api_result
    FROM measurement_responses r
    WHERE r.api_result IS NOT NULL
      AND r.station_code IN (SELECT station_code FROM stations)
      AND left(ltrim(r.api_result, E' \t\r\n'), 1) = '{'
      AND json_valid(r.api_result)
      AND json_type(r.api_result, '$.results') = 'ARRAY'
),
rd_elems AS (
    SELECT station_code, openaq_location_id, sensor_id, request_code,
           unnest(json_extract(api_result, '$.results[*]')) AS e
    FROM rd_bodies
),
rd_fields AS (
    SELECT station_code, openaq_location_id, sensor_id,
        lower(coalesce(nullif(json_extract_string(e, '$.parameter.name'), ''),
                       nullif(json_extract_string(e, '$.parameter'), ''), request_code)) AS parameter_code,
        coalesce(nullif(json_extract_string(e, '$.period.datetimeFrom.utc'), ''),
                 nullif(json_extract_string(e, '$.datetimeFrom.utc'), ''),
                 nullif(json_extract_string(e, '$.period.datetimeTo.utc'), ''),
                 nullif(json_extract_string(e, '$.datetimeTo.utc'), '')) AS time_text,
        nullif(json_extract_string(e, '$.value'), '') AS value_text,
        left(coalesce(nullif(json_extract_string(e, '$.parameter.units'), ''),
                      nullif(json_extract_string(e, '$.unit'), ''), 'unknown'), 30) AS unite
    FROM rd_elems
),
readings AS (
    SELECT DISTINCT station_code, openaq_location_id, sensor_id, parameter_code,
        (try_cast(time_text AS TIMESTAMPTZ) AT TIME ZONE 'UTC') AS date_heure_utc,
        coalesce(try_cast(value_text AS DECIMAL(12,4)),
                 try_cast(try_cast(value_text AS DOUBLE) AS DECIMAL(12,4))) AS valeur,
        unite
    FROM rd_fields
    WHERE coalesce(regexp_full_match(value_text, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?'), false)
      AND try_cast(time_text AS TIMESTAMPTZ) IS NOT NULL
      AND parameter_code IN ('co', 'no', 'no2', 'nox', 'o3', 'pm10', 'pm25', 'so2')
)"""

# Mean of normalised readings per station, hour and pollutant, rounded half away from zero
# in exact integer arithmetic (units of 1e-7, then 1e-4).
HOURLY_CTE = r"""
hr_conv AS (
    SELECT station_code, date_trunc('hour', date_heure_utc) AS bucket_utc, parameter_code,
        CAST(valeur * 10000000 AS HUGEINT) AS v7,
        (parameter_code = 'co' AND (lower(unite) LIKE 'ug/m3%' OR lower(unite) LIKE 'ug m-3%'
                                    OR lower(unite) LIKE 'µg/m3%' OR lower(unite) LIKE 'µg m-3%')) AS micro
    FROM readings WHERE valeur IS NOT NULL
),
hr_sum AS (
    SELECT station_code, bucket_utc, parameter_code,
           sum(CASE WHEN micro THEN v7 ELSE v7 * 1000 END) AS s, count(*) AS n
    FROM hr_conv GROUP BY ALL
),
hourly AS (
    SELECT station_code, bucket_utc, parameter_code,
        CAST(CASE WHEN s >= 0 THEN (2 * s + n * 1000000) // (2 * n * 1000000)
                  ELSE -((2 * (-s) + n * 1000000) // (2 * n * 1000000)) END AS DECIMAL(18,0))
            * 0.0001::DECIMAL(5,4) AS valeur4,
        CASE WHEN parameter_code = 'co' THEN 'mg/m3' WHEN parameter_code = 'nox' THEN 'ppb' ELSE 'ug/m3' END AS unite
    FROM hr_sum
)"""

# Clean hourly weather: positions up to the shortest array, latest response per hour, complete hours only.
WEATHER_CTE = r"""
wx_arr AS (
    SELECT station_code, end_date, fetched_at, api_result,
        json_extract_string(api_result, '$.hourly.time[*]') AS t,
        json_extract_string(api_result, '$.hourly.temperature_2m[*]') AS te,
        json_extract_string(api_result, '$.hourly.relative_humidity_2m[*]') AS hu,
        json_extract_string(api_result, '$.hourly.wind_speed_10m[*]') AS wi,
        json_extract_string(api_result, '$.hourly.precipitation[*]') AS pr
    FROM weather_responses
    WHERE api_result IS NOT NULL AND json_valid(api_result)
      AND json_type(api_result, '$.hourly.time') = 'ARRAY'
      AND json_type(api_result, '$.hourly.temperature_2m') = 'ARRAY'
      AND json_type(api_result, '$.hourly.relative_humidity_2m') = 'ARRAY'
      AND json_type(api_result, '$.hourly.wind_speed_10m') = 'ARRAY'
      AND json_type(api_result, '$.hourly.precipitation') = 'ARRAY'
),
wx_pos AS (
    SELECT station_code, end_date, fetched_at, api_result, t, te, hu, wi, pr,
           unnest(range(1, least(len(t), len(te), len(hu), len(wi), len(pr)) + 1)) AS i
    FROM wx_arr
),
wx_rows AS (
    SELECT station_code, end_date, fetched_at, api_result,
        try_cast(nullif(t[i], '') AS TIMESTAMP) AS bucket_utc,
        try_cast(nullif(te[i], '') AS DECIMAL(6,2)) AS temperature_c,
        try_cast(nullif(hu[i], '') AS DECIMAL(6,2)) AS humidite_relative_pct,
        try_cast(nullif(wi[i], '') AS DECIMAL(6,2)) AS wind_speed_10m_kmh,
        try_cast(nullif(pr[i], '') AS DECIMAL(6,2)) AS precipitation_raw
    FROM wx_pos
),
wx_latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY station_code, bucket_utc
                                     ORDER BY fetched_at DESC, end_date DESC, api_result DESC) AS rn
        FROM wx_rows WHERE bucket_utc IS NOT NULL) WHERE rn = 1
),
weather AS (
    SELECT station_code, bucket_utc, temperature_c, humidite_relative_pct, wind_speed_10m_kmh,
        CAST(CAST(CASE WHEN wind_speed_10m_kmh >= 0
                       THEN (CAST(wind_speed_10m_kmh * 100 AS BIGINT) * 20 + 36) // 72
                       ELSE -((CAST(-wind_speed_10m_kmh * 100 AS BIGINT) * 20 + 36) // 72) END AS DECIMAL(18,0))
             * 0.01::DECIMAL(3,2) AS DECIMAL(6,2)) AS vitesse_vent_10m_ms,
        CAST(coalesce(precipitation_raw, 0) AS DECIMAL(6,2)) AS precipitation_mm,
        coalesce(precipitation_raw, 0) > 0 AS rain_flag,
        CASE WHEN temperature_c < 0 THEN 'tres froid' WHEN temperature_c < 10 THEN 'froid'
             WHEN temperature_c < 20 THEN 'modere' ELSE 'chaud' END AS temp_bande,
        CASE WHEN humidite_relative_pct < 40 THEN 'sec' WHEN humidite_relative_pct <= 70 THEN 'normal'
             ELSE 'humide' END AS humidite_bande,
        CASE WHEN wind_speed_10m_kmh < 10 THEN 'calme' WHEN wind_speed_10m_kmh <= 30 THEN 'modere'
             ELSE 'fort' END AS vent_bande,
        CASE WHEN coalesce(precipitation_raw, 0) = 0 THEN 'aucune' WHEN precipitation_raw < 2 THEN 'legere'
             WHEN precipitation_raw < 10 THEN 'moderee' ELSE 'forte' END AS pluie_classe
    FROM wx_latest
    WHERE temperature_c IS NOT NULL AND humidite_relative_pct IS NOT NULL AND wind_speed_10m_kmh IS NOT NULL
)"""

FACT_CTE = r"""
fact AS (
    SELECT h.station_code, h.bucket_utc AS date_heure_utc, h.parameter_code, CAST(h.valeur4 AS DECIMAL(12,4)) AS valeur,
        h.unite,
        CAST(least(500, greatest(0, round(h.valeur4 * CASE h.parameter_code WHEN 'pm25' THEN 4.0 WHEN 'pm10' THEN 2.0
                                           WHEN 'no2' THEN 1.5 WHEN 'o3' THEN 1.2 ELSE 1.0 END, 0))) AS SMALLINT) AS indice_aqi,
        CASE h.parameter_code WHEN 'pm25' THEN h.valeur4 > 15 WHEN 'pm10' THEN h.valeur4 > 45
             WHEN 'no2' THEN h.valeur4 > 25 WHEN 'o3' THEN h.valeur4 > 100 ELSE false END AS seuil_oms_depasse,
        w.temperature_c, w.humidite_relative_pct, w.vitesse_vent_10m_ms, w.precipitation_mm, w.rain_flag,
        w.temp_bande, w.humidite_bande, w.vent_bande, w.pluie_classe,
        TIMESTAMP '2024-04-02 00:00:00' AS inserted_at_utc
    FROM hourly h
    JOIN weather w ON w.station_code = h.station_code AND w.bucket_utc = h.bucket_utc
    WHERE h.station_code IN (SELECT station_code FROM stations)
)"""

COUNTRIES_CTE = r"""
countries AS (
    SELECT DISTINCT pays_code, pays_nom,
        CASE WHEN pays_code IN ('FRA', 'GBR', 'DEU', 'ESP') THEN 'Europe'
             WHEN pays_code IN ('SEN', 'EGY') THEN 'Africa'
             WHEN pays_code IN ('IND', 'CHN') THEN 'Asia' ELSE 'Other' END AS continent,
        true AS source_active_station
    FROM chosen WHERE datetime_last_utc >= TIMESTAMP '2023-10-05 00:00:00'
)"""

INDICATORS_CTE = r"""
ind_raw AS (
    SELECT 'PM25_EXPOSURE' AS indicator_code, 'Population-weighted PM2.5 exposure' AS indicator_nom,
           'ug/m3' AS unite, 'pm25-air-pollution.csv' AS source_fichier,
           trim(entity, ' ') AS entity, trim(code, ' ') AS code, trim(year_value, ' ') AS year_value,
           trim(pm25_exposure_ug_m3, ' ') AS value_text
    FROM pm25_exposure_csv
    UNION ALL
    SELECT 'AIR_POLLUTION_DEATH_RATE',
           'Age-standardized mortality rate attributed to household and ambient air pollution',
           'deaths per 100,000 population', 'death-rate-household-and-ambient-air-pollution.csv',
           trim(entity, ' '), trim(code, ' '), trim(year_value, ' '), trim(death_rate_per_100k, ' ')
    FROM air_death_rate_csv
),
ind_checked AS (
    SELECT *, coalesce(regexp_full_match(code, '[A-Z]{3}'), false) AS code_ok,
              coalesce(regexp_full_match(year_value, '[0-9]{4}'), false) AS year_ok,
              coalesce(regexp_full_match(value_text, '-?[0-9]+(\.[0-9]+)?'), false) AS value_ok
    FROM ind_raw
),
indicators AS (
    SELECT code AS pays_code, CAST(year_value AS SMALLINT) AS annee, indicator_code, indicator_nom,
           CAST(value_text AS DECIMAL(14,6)) AS indicator_valeur, unite, source_fichier,
           TIMESTAMP '2024-04-02 00:00:00' AS inserted_at_utc
    FROM ind_checked
    WHERE code_ok AND year_ok AND value_ok AND code IN (SELECT pays_code FROM countries)
)"""

STATION_LOAD_SQL = f"WITH {STATIONS_CTE}\nSELECT * EXCLUDE (pays_nom) FROM stations"

COUNTRY_LOAD_SQL = f"WITH {STATIONS_CTE},\n{COUNTRIES_CTE}\nSELECT * FROM countries"

MEASUREMENT_FLATTEN_SQL = f"WITH {STATIONS_CTE},\n{READINGS_CTE}\nSELECT * FROM readings"

HOURLY_MEAN_SQL = (f"WITH {STATIONS_CTE},\n{READINGS_CTE},\n{HOURLY_CTE}\n"
                   "SELECT station_code, bucket_utc, parameter_code, CAST(valeur4 AS DECIMAL(12,4)) AS valeur, unite "
                   "FROM hourly")

WEATHER_CLEAN_SQL = f"WITH {WEATHER_CTE}\nSELECT * FROM weather"

POLLUTION_FACT_LOAD_SQL = (f"WITH {STATIONS_CTE},\n{READINGS_CTE},\n{HOURLY_CTE},\n{WEATHER_CTE},\n{FACT_CTE}\n"
                           "SELECT * FROM fact")

INDICATOR_LOAD_SQL = (f"WITH {STATIONS_CTE},\n{COUNTRIES_CTE},\n{INDICATORS_CTE}\n"
                      "SELECT * FROM indicators")

INDICATOR_REJECTS_SQL = (f"WITH {STATIONS_CTE},\n{COUNTRIES_CTE},\n{INDICATORS_CTE}\n"
                         "SELECT source_fichier, entity, code, year_value, value_text, "
                         "CASE WHEN NOT code_ok THEN 'bad_code' WHEN NOT year_ok THEN 'bad_year' "
                         "WHEN NOT value_ok THEN 'bad_value' ELSE 'inactive_country' END AS reason "
                         "FROM ind_checked WHERE NOT (code_ok AND year_ok AND value_ok) "
                         "OR code NOT IN (SELECT pays_code FROM countries)")

CALENDAR_LOAD_SQL = (f"WITH {STATIONS_CTE},\n{READINGS_CTE},\n"
                     "wx_times AS (SELECT try_cast(unnest(json_extract_string(api_result, '$.hourly.time[*]')) AS TIMESTAMP) AS t "
                     "FROM weather_responses WHERE api_result IS NOT NULL AND json_valid(api_result)),\n"
                     "hours AS (SELECT date_trunc('hour', date_heure_utc) AS h FROM readings "
                     "UNION SELECT t FROM wx_times WHERE t IS NOT NULL)\n"
                     "SELECT h AS date_heure_utc, CAST(h AS DATE) AS date_locale, CAST(year(h) AS SMALLINT) AS annee, "
                     "CAST(quarter(h) AS SMALLINT) AS trimestre, CAST(month(h) AS SMALLINT) AS mois, "
                     "CAST(weekofyear(h) AS SMALLINT) AS semaine, CAST(day(h) AS SMALLINT) AS jour, "
                     "CAST(hour(h) AS SMALLINT) AS heure, strftime(h, '%A') AS jour_semaine, "
                     "isodow(h) IN (6, 7) AS is_weekend, "
                     "CASE WHEN month(h) IN (12, 1, 2) THEN 'Hiver' WHEN month(h) IN (3, 4, 5) THEN 'Printemps' "
                     "WHEN month(h) IN (6, 7, 8) THEN 'Ete' ELSE 'Automne' END AS saison FROM hours")

UNIT_AUDIT_SQL = (f"WITH {STATIONS_CTE},\n{READINGS_CTE}\n"
                  "SELECT parameter_code, unite, count(*) AS nb_lectures, "
                  "(parameter_code = 'co' AND (lower(unite) LIKE 'ug/m3%' OR lower(unite) LIKE 'ug m-3%' "
                  "OR lower(unite) LIKE 'µg/m3%' OR lower(unite) LIKE 'µg m-3%')) AS converti, "
                  "CASE WHEN parameter_code = 'co' THEN 'mg/m3' WHEN parameter_code = 'nox' THEN 'ppb' "
                  "ELSE 'ug/m3' END AS unite_standard FROM readings GROUP BY parameter_code, unite")

STAGED_READINGS_BY_STATION_SQL = (f"WITH {STATIONS_CTE},\n{READINGS_CTE}\n"
                                  "SELECT station_code, count(*) AS measurement_rows, min(date_heure_utc) AS "
                                  "first_measurement_utc, max(date_heure_utc) AS latest_measurement_utc "
                                  "FROM readings GROUP BY station_code ORDER BY station_code")

SQL_BY_QUERY = {
    "station_load": STATION_LOAD_SQL,
    "country_load": COUNTRY_LOAD_SQL,
    "measurement_flatten": MEASUREMENT_FLATTEN_SQL,
    "hourly_mean": HOURLY_MEAN_SQL,
    "weather_clean": WEATHER_CLEAN_SQL,
    "pollution_fact_load": POLLUTION_FACT_LOAD_SQL,
    "indicator_load": INDICATOR_LOAD_SQL,
    "indicator_rejects": INDICATOR_REJECTS_SQL,
    "calendar_load": CALENDAR_LOAD_SQL,
    "unit_audit": UNIT_AUDIT_SQL,
    "staged_readings_by_station": STAGED_READINGS_BY_STATION_SQL,
}
