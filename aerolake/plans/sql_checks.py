"""Independent SQL (DuckDB dialect) for views, reports, dashboard cards and the run log,
composed from the load fragments in ``aerolake.operators.sql_checks``."""

from aerolake.operators.sql_checks import (
    COUNTRIES_CTE, FACT_CTE, HOURLY_CTE, INDICATORS_CTE, READINGS_CTE, STATIONS_CTE, WEATHER_CTE,
)

_FACT_WITH = f"WITH {STATIONS_CTE},\n{COUNTRIES_CTE},\n{READINGS_CTE},\n{HOURLY_CTE},\n{WEATHER_CTE},\n{FACT_CTE}"
_WIDE = (f"{_FACT_WITH},\nwide AS (SELECT f.*, s.pays_code, s.station_nom, s.ville, c.pays_nom, c.continent, "
         "CAST(year(f.date_heure_utc) AS SMALLINT) AS annee, CAST(month(f.date_heure_utc) AS SMALLINT) AS mois, "
         "CASE WHEN month(f.date_heure_utc) IN (12, 1, 2) THEN 'Hiver' WHEN month(f.date_heure_utc) IN (3, 4, 5) "
         "THEN 'Printemps' WHEN month(f.date_heure_utc) IN (6, 7, 8) THEN 'Ete' ELSE 'Automne' END AS saison "
         "FROM fact f JOIN stations s USING (station_code) JOIN countries c ON c.pays_code = s.pays_code)")

_LOG_STATUS = """SELECT *, pollution_rows_after - pollution_rows_before AS pollution_rows_added,
       annual_indicator_rows_after - annual_indicator_rows_before AS annual_indicator_rows_added
FROM refresh_log"""

REFRESH_STATUS_SQL = _LOG_STATUS

RECENT_REFRESHES_SQL = f"SELECT * FROM ({_LOG_STATUS}) ORDER BY started_at_utc DESC, id_refresh DESC LIMIT 5"

LATEST_RUNNING_REFRESH_SQL = """SELECT * FROM refresh_log WHERE status = 'running' AND refresh_type = 'incremental'
ORDER BY started_at_utc DESC, id_refresh DESC LIMIT 1"""

STATION_YEARLY_POLLUTION_SQL = f"""{_FACT_WITH},
cat AS (SELECT * FROM (VALUES ('co', 'Carbon monoxide'), ('no', 'Nitric oxide'), ('no2', 'Nitrogen dioxide'),
    ('nox', 'Nitrogen oxides'), ('o3', 'Ozone'), ('pm10', 'Particulate matter 10'),
    ('pm25', 'Particulate matter 2.5'), ('so2', 'Sulfur dioxide')) v(parameter_code, parameter_nom))
SELECT c.pays_nom, f.station_code, s.station_nom, CAST(year(f.date_heure_utc) AS SMALLINT) AS annee,
    f.parameter_code, cat.parameter_nom, avg(CAST(f.valeur AS DOUBLE)) AS valeur_moyenne,
    avg(CAST(f.indice_aqi AS DOUBLE)) AS aqi_moyen, count(*) FILTER (WHERE f.seuil_oms_depasse) AS nb_depassements,
    avg(CAST(f.temperature_c AS DOUBLE)) AS temperature_moyenne_c,
    avg(CAST(f.humidite_relative_pct AS DOUBLE)) AS humidite_moyenne_pct,
    max(f.inserted_at_utc) AS latest_inserted_at_utc
FROM fact f JOIN stations s USING (station_code) JOIN countries c ON c.pays_code = s.pays_code
JOIN cat USING (parameter_code)
GROUP BY c.pays_nom, f.station_code, s.station_nom, year(f.date_heure_utc), f.parameter_code, cat.parameter_nom"""

ACTIVE_STATION_COUNTRIES_SQL = f"""WITH {STATIONS_CTE},\n{COUNTRIES_CTE}
SELECT c.pays_code, c.pays_nom, count(*) AS active_station_count,
       max(s.datetime_last_utc) AS latest_station_measurement_utc
FROM countries c JOIN stations s ON s.pays_code = c.pays_code GROUP BY c.pays_code, c.pays_nom"""

ACTIVE_COUNTRY_INDICATORS_SQL = f"""WITH {STATIONS_CTE},\n{COUNTRIES_CTE},\n{INDICATORS_CTE}
SELECT i.pays_code, c.pays_nom, i.annee, i.indicator_code, i.indicator_nom, i.indicator_valeur, i.unite,
       i.source_fichier, i.inserted_at_utc
FROM indicators i JOIN countries c ON c.pays_code = i.pays_code WHERE c.source_active_station"""

STATION_VS_COUNTRY_PM25_SQL = f"""{_FACT_WITH},\n{INDICATORS_CTE},
yearly AS (SELECT s.pays_code, CAST(year(f.date_heure_utc) AS SMALLINT) AS annee,
    avg(CAST(f.valeur AS DOUBLE)) AS station_pm25_moyen, avg(CAST(f.indice_aqi AS DOUBLE)) AS station_pm25_aqi_moyen,
    count(*) AS station_pm25_nb_mesures, max(f.inserted_at_utc) AS latest_inserted_at_utc
    FROM fact f JOIN stations s USING (station_code) WHERE f.parameter_code = 'pm25' GROUP BY ALL)
SELECT y.pays_code, c.pays_nom, y.annee, y.station_pm25_moyen, y.station_pm25_aqi_moyen, y.station_pm25_nb_mesures,
    i.indicator_valeur AS country_pm25_exposure,
    y.station_pm25_moyen - CAST(i.indicator_valeur AS DOUBLE) AS ecart_station_vs_pays_pm25, y.latest_inserted_at_utc
FROM yearly y JOIN indicators i ON i.pays_code = y.pays_code AND i.annee = y.annee
    AND i.indicator_code = 'PM25_EXPOSURE'
JOIN countries c ON c.pays_code = y.pays_code"""

TABLE_ROW_COUNTS_SQL = f"""{_FACT_WITH},\n{INDICATORS_CTE}
SELECT 'dim_pays' AS check_name, (SELECT count(*) FROM countries) AS rows
UNION ALL SELECT 'dim_station', (SELECT count(*) FROM stations)
UNION ALL SELECT 'fait_pollution_heure', (SELECT count(*) FROM fact)
UNION ALL SELECT 'fait_indicateur_air_annuel', (SELECT count(*) FROM indicators)"""

COUNTRY_LISTING_SQL = f"""WITH {STATIONS_CTE},\n{COUNTRIES_CTE}
SELECT pays_code, pays_nom, continent, source_active_station FROM countries ORDER BY pays_code"""

STATION_MAP_SQL = f"""WITH {STATIONS_CTE},\n{COUNTRIES_CTE}
SELECT s.station_code, s.station_nom, s.ville, c.pays_nom, s.latitude, s.longitude
FROM stations s JOIN countries c ON c.pays_code = s.pays_code"""

KPI_SUMMARY_SQL = f"""{_WIDE}
SELECT (SELECT count(*) FROM countries) AS active_countries, (SELECT count(*) FROM stations) AS active_stations,
    count(*) AS measurements, avg(CAST(indice_aqi AS DOUBLE)) AS mean_aqi,
    CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE seuil_oms_depasse)) / count(*) END AS exceedance_rate,
    max(inserted_at_utc) AS last_inserted_at_utc
FROM wide"""

POLLUTANT_TREND_SQL = f"""{_WIDE}
SELECT parameter_code, annee, mois, avg(CAST(valeur AS DOUBLE)) AS valeur_moyenne,
    avg(CAST(indice_aqi AS DOUBLE)) AS aqi_moyen, count(*) AS nb_mesures
FROM wide GROUP BY parameter_code, annee, mois"""

CRITICAL_PLACES_SQL = f"""{_WIDE},
per AS (SELECT station_code, any_value(station_nom) AS station_nom, any_value(pays_nom) AS pays_nom,
    avg(CAST(indice_aqi AS DOUBLE)) AS aqi_moyen, count(*) AS nb_mesures FROM wide GROUP BY station_code)
SELECT CAST(row_number() OVER (ORDER BY aqi_moyen DESC, station_nom, station_code) AS INTEGER) AS rang,
    station_code, station_nom, pays_nom, aqi_moyen, nb_mesures
FROM per ORDER BY rang LIMIT 10"""

CRITICAL_CITIES_SQL = f"""{_WIDE},
per AS (SELECT ville, pays_code, avg(CAST(indice_aqi AS DOUBLE)) AS aqi_moyen,
    count(DISTINCT station_code) AS nb_stations, count(*) AS nb_mesures FROM wide GROUP BY ville, pays_code)
SELECT CAST(row_number() OVER (ORDER BY aqi_moyen DESC, ville, pays_code) AS INTEGER) AS rang,
    ville, pays_code, aqi_moyen, nb_stations, nb_mesures
FROM per ORDER BY rang LIMIT 10"""

CONTINENT_COMPARISON_SQL = f"""{_WIDE}
SELECT continent, parameter_code, avg(CAST(valeur AS DOUBLE)) AS valeur_moyenne,
    avg(CAST(indice_aqi AS DOUBLE)) AS aqi_moyen,
    (count(*) FILTER (WHERE seuil_oms_depasse)) / count(*) AS taux_depassement,
    count(DISTINCT station_code) AS nb_stations, count(*) AS nb_mesures
FROM wide GROUP BY continent, parameter_code"""

EXCEEDANCES_BY_SEASON_SQL = f"""{_WIDE}
SELECT saison, parameter_code, count(*) AS nb_mesures, count(*) FILTER (WHERE seuil_oms_depasse) AS nb_depassements,
    (count(*) FILTER (WHERE seuil_oms_depasse)) / count(*) AS taux_depassement
FROM wide GROUP BY saison, parameter_code"""

WEATHER_IMPACT_SQL = f"""{_FACT_WITH}
SELECT temp_bande, humidite_bande, vent_bande, pluie_classe, parameter_code, count(*) AS nb_mesures,
    avg(CAST(valeur AS DOUBLE)) AS valeur_moyenne, avg(CAST(indice_aqi AS DOUBLE)) AS aqi_moyen,
    avg(CAST(temperature_c AS DOUBLE)) AS temperature_moyenne_c,
    avg(CAST(humidite_relative_pct AS DOUBLE)) AS humidite_moyenne_pct,
    (count(*) FILTER (WHERE seuil_oms_depasse)) / count(*) AS taux_depassement
FROM fact GROUP BY ALL"""

DRILLDOWN_SQL = f"""{_WIDE}
SELECT CAST(4 - grouping(pays_code) - grouping(station_code) - grouping(parameter_code) - grouping(annee) AS INTEGER)
        AS niveau,
    pays_code, station_code, parameter_code, annee, avg(CAST(indice_aqi AS DOUBLE)) AS aqi_moyen,
    count(*) AS nb_mesures, count(*) FILTER (WHERE seuil_oms_depasse) AS nb_depassements
FROM wide GROUP BY ROLLUP (pays_code, station_code, parameter_code, annee)"""

FILTERED_FACTS_SQL = f"""{_WIDE}
SELECT station_code, date_heure_utc, parameter_code, valeur, indice_aqi, seuil_oms_depasse, pays_code, continent,
    ville, annee
FROM wide WHERE pays_code = 'FRA' AND annee = 2024 AND parameter_code = 'pm25'"""

FACT_NULL_CELLS_SQL = f"""{_FACT_WITH}
SELECT 'fait_pollution_heure_null_cells' AS check_name,
    CAST(sum((station_code IS NULL)::INT + (date_heure_utc IS NULL)::INT + (parameter_code IS NULL)::INT
        + (temp_bande IS NULL OR humidite_bande IS NULL OR vent_bande IS NULL OR pluie_classe IS NULL)::INT
        + (valeur IS NULL)::INT + (unite IS NULL)::INT + (indice_aqi IS NULL)::INT
        + (seuil_oms_depasse IS NULL)::INT + (temperature_c IS NULL)::INT + (humidite_relative_pct IS NULL)::INT
        + (vitesse_vent_10m_ms IS NULL)::INT + (precipitation_mm IS NULL)::INT + (rain_flag IS NULL)::INT)
        AS BIGINT) AS null_cells
FROM fact"""

READINGS_WITHOUT_WEATHER_SQL = f"""WITH {STATIONS_CTE},\n{READINGS_CTE},\n{HOURLY_CTE},\n{WEATHER_CTE}
SELECT h.station_code, count(*) AS nb_heures, min(h.bucket_utc) AS premiere_heure, max(h.bucket_utc) AS derniere_heure
FROM hourly h WHERE h.station_code IN (SELECT station_code FROM stations)
  AND NOT EXISTS (SELECT 1 FROM weather w WHERE w.station_code = h.station_code AND w.bucket_utc = h.bucket_utc)
GROUP BY h.station_code"""

STALLED_SERIES_SQL = f"""WITH {STATIONS_CTE},\n{READINGS_CTE},\n{HOURLY_CTE},
seq AS (SELECT station_code, parameter_code, bucket_utc AS gap_start,
    lead(bucket_utc) OVER (PARTITION BY station_code, parameter_code ORDER BY bucket_utc) AS gap_end
    FROM hourly WHERE station_code IN (SELECT station_code FROM stations))
SELECT station_code, parameter_code, gap_start, gap_end, CAST(date_diff('hour', gap_start, gap_end) AS BIGINT) AS gap_hours
FROM seq WHERE gap_end IS NOT NULL AND gap_end - gap_start > INTERVAL 168 HOURS"""

STATION_COVERAGE_SQL = f"""WITH {STATIONS_CTE},\n{READINGS_CTE},
r AS (SELECT station_code, count(DISTINCT date_heure_utc) AS n, min(date_heure_utc) AS mn, max(date_heure_utc) AS mx
      FROM readings GROUP BY station_code),
wt AS (SELECT station_code, try_cast(unnest(json_extract_string(api_result, '$.hourly.time[*]')) AS TIMESTAMP) AS t
       FROM weather_responses WHERE api_result IS NOT NULL AND json_valid(api_result)),
w AS (SELECT station_code, min(t) AS wmn, max(t) AS wmx FROM wt WHERE t IS NOT NULL GROUP BY station_code)
SELECT s.station_code, coalesce(r.n, 0) AS pollution_rows, r.mn AS pollution_min_utc, r.mx AS pollution_max_utc,
    w.wmn AS weather_min_utc, w.wmx AS weather_max_utc
FROM stations s LEFT JOIN r USING (station_code) LEFT JOIN w USING (station_code)"""

WEATHER_CLASSES_SQL = f"""WITH {WEATHER_CTE}
SELECT DISTINCT temp_bande, humidite_bande, vent_bande, pluie_classe, 'Open-Meteo' AS source_classe FROM weather"""

LOCATION_REQUEST_URLS_SQL = """SELECT DISTINCT station_code, openaq_location_id, pays_code, pays_nom,
    'https://aq.example/v3/locations/' || CAST(openaq_location_id AS VARCHAR) AS full_url
FROM location_responses"""

SQL_BY_QUERY: dict[str, str] = {
    "refresh_status": REFRESH_STATUS_SQL,
    "recent_refreshes": RECENT_REFRESHES_SQL,
    "latest_running_refresh": LATEST_RUNNING_REFRESH_SQL,
    "station_yearly_pollution": STATION_YEARLY_POLLUTION_SQL,
    "active_station_countries": ACTIVE_STATION_COUNTRIES_SQL,
    "active_country_indicators": ACTIVE_COUNTRY_INDICATORS_SQL,
    "station_vs_country_pm25": STATION_VS_COUNTRY_PM25_SQL,
    "table_row_counts": TABLE_ROW_COUNTS_SQL,
    "country_listing": COUNTRY_LISTING_SQL,
    "station_map": STATION_MAP_SQL,
    "kpi_summary": KPI_SUMMARY_SQL,
    "pollutant_trend": POLLUTANT_TREND_SQL,
    "critical_places": CRITICAL_PLACES_SQL,
    "critical_cities": CRITICAL_CITIES_SQL,
    "continent_comparison": CONTINENT_COMPARISON_SQL,
    "exceedances_by_season": EXCEEDANCES_BY_SEASON_SQL,
    "weather_impact": WEATHER_IMPACT_SQL,
    "drilldown": DRILLDOWN_SQL,
    "filtered_facts": FILTERED_FACTS_SQL,
    "fact_null_cells": FACT_NULL_CELLS_SQL,
    "readings_without_weather": READINGS_WITHOUT_WEATHER_SQL,
    "stalled_series": STALLED_SERIES_SQL,
    "station_coverage": STATION_COVERAGE_SQL,
    "weather_classes": WEATHER_CLASSES_SQL,
    "location_request_urls": LOCATION_REQUEST_URLS_SQL,
}

SENSOR_CATALOG_SQL = f"""WITH {STATIONS_CTE},
sc_sensors AS (SELECT station_code, openaq_location_id, unnest(json_extract(item, '$.sensors[*]')) AS s
               FROM loc_cand WHERE station_code IN (SELECT station_code FROM stations))
SELECT DISTINCT station_code, openaq_location_id, CAST(json_extract_string(s, '$.id') AS BIGINT) AS sensor_id,
    lower(json_extract_string(s, '$.parameter.name')) AS parameter_code
FROM sc_sensors
WHERE json_exists(s, '$.id')
  AND lower(json_extract_string(s, '$.parameter.name')) IN ('co', 'no', 'no2', 'nox', 'o3', 'pm10', 'pm25', 'so2')"""

STALE_STATIONS_SQL = f"""WITH {STATIONS_CTE}
SELECT station_code, pays_code, datetime_last_utc,
    CAST(floor(date_diff('second', datetime_last_utc, TIMESTAMP '2024-04-02 00:00:00') / 86400) AS INTEGER)
        AS jours_depuis
FROM chosen WHERE datetime_last_utc < TIMESTAMP '2023-10-05 00:00:00'"""

FULL_PAGE_RESPONSES_SQL = """WITH b AS (
    SELECT station_code, sensor_id, fetched_at,
        json_array_length(api_result, '$.results') AS n,
        try_cast(try_cast(json_extract_string(api_result, '$.meta.found') AS DECIMAL(38,0)) AS BIGINT) AS found
    FROM measurement_responses
    WHERE api_result IS NOT NULL AND left(ltrim(api_result, E' \\t\\r\\n'), 1) = '{'
      AND json_valid(api_result) AND json_type(api_result, '$.results') = 'ARRAY')
SELECT station_code, sensor_id, fetched_at, any_value(n) AS nb_results, any_value(found) AS found
FROM b WHERE n = 1000 OR found > n GROUP BY station_code, sensor_id, fetched_at"""

_WEATHER_WINDOWS = f"""{STATIONS_CTE},
ww_stored AS (SELECT station_code, max(CAST(end_date AS DATE)) AS last_end FROM weather_responses
              WHERE regexp_full_match(end_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') GROUP BY station_code),
ww AS (SELECT s.station_code, s.latitude, s.longitude,
        coalesce(w.last_end + 1, greatest(CAST(s.datetime_first_utc AS DATE), DATE '2016-01-01')) AS sd,
        least(DATE '2024-03-31', CAST(s.datetime_last_utc AS DATE)) AS ed
    FROM stations s LEFT JOIN ww_stored w USING (station_code)
    WHERE CAST(s.datetime_last_utc AS DATE) >= DATE '2023-10-05' AND CAST(s.datetime_first_utc AS DATE) <= DATE '2024-03-31')"""

WEATHER_WINDOWS_SQL = f"""WITH {_WEATHER_WINDOWS}
SELECT station_code, latitude, longitude, strftime(sd, '%Y-%m-%d') AS start_date, strftime(ed, '%Y-%m-%d') AS end_date
FROM ww WHERE sd <= ed"""

WEATHER_REQUEST_URLS_SQL = f"""WITH {_WEATHER_WINDOWS}
SELECT station_code, strftime(sd, '%Y-%m-%d') AS start_date, strftime(ed, '%Y-%m-%d') AS end_date,
    'https://weather.example/v1/archive?latitude=' || CAST(latitude AS VARCHAR) || '&longitude='
    || CAST(longitude AS VARCHAR) || '&start_date=' || strftime(sd, '%Y-%m-%d') || '&end_date='
    || strftime(ed, '%Y-%m-%d')
    || '&hourly=temperature_2m%2Crelative_humidity_2m%2Cwind_speed_10m%2Cprecipitation&timezone=GMT' AS full_url
FROM ww WHERE sd <= ed"""

_MEASUREMENT_WINDOWS = f"""{_FACT_WITH},
mw_sensors AS (SELECT DISTINCT station_code, openaq_location_id,
        CAST(json_extract_string(s, '$.id') AS BIGINT) AS sensor_id,
        lower(json_extract_string(s, '$.parameter.name')) AS parameter_code
    FROM (SELECT station_code, openaq_location_id, unnest(json_extract(item, '$.sensors[*]')) AS s
          FROM loc_cand WHERE station_code IN (SELECT station_code FROM stations))
    WHERE json_exists(s, '$.id')
      AND lower(json_extract_string(s, '$.parameter.name')) IN ('co', 'no', 'no2', 'nox', 'o3', 'pm10', 'pm25', 'so2')),
mw_marks AS (SELECT station_code, parameter_code, max(date_heure_utc) AS m FROM fact GROUP BY ALL),
mw AS (SELECT c.*, st.datetime_first_utc, st.datetime_last_utc,
        coalesce(k.m + INTERVAL 1 HOUR, greatest(st.datetime_first_utc, TIMESTAMP '2024-03-26 00:00:00')) AS f
    FROM mw_sensors c JOIN stations st USING (station_code)
    LEFT JOIN mw_marks k USING (station_code, parameter_code)),
mw2 AS (SELECT *, least(f + INTERVAL 7 DAY, TIMESTAMP '2024-04-02 00:00:00', datetime_last_utc) AS t FROM mw)"""

MEASUREMENT_WINDOWS_SQL = f"""{_MEASUREMENT_WINDOWS}
SELECT station_code, openaq_location_id, sensor_id, parameter_code,
    strftime(f, '%Y-%m-%dT%H:%M:%SZ') AS datetime_from, strftime(t, '%Y-%m-%dT%H:%M:%SZ') AS datetime_to
FROM mw2 WHERE f <= t"""

MEASUREMENT_REQUEST_URLS_SQL = f"""{_MEASUREMENT_WINDOWS}
SELECT station_code, sensor_id, parameter_code,
    'https://aq.example/v3/sensors/' || CAST(sensor_id AS VARCHAR) || '/measurements?limit=1000&datetime_from='
    || strftime(f, '%Y-%m-%dT%H:%M:%SZ') || '&datetime_to=' || strftime(t, '%Y-%m-%dT%H:%M:%SZ') AS full_url
FROM mw2 WHERE f <= t"""

DUPLICATE_BATCH_KEYS_SQL = f"""WITH {WEATHER_CTE.split('wx_latest AS')[0].rstrip().rstrip(',')},
positions AS (
    SELECT station_code, t[i] AS time_text,
        try_cast(nullif(te[i], '') AS DECIMAL(6,2)) AS a, try_cast(nullif(hu[i], '') AS DECIMAL(6,2)) AS b,
        try_cast(nullif(wi[i], '') AS DECIMAL(6,2)) AS c, try_cast(nullif(pr[i], '') AS DECIMAL(6,2)) AS d
    FROM wx_pos WHERE t[i] IS NOT NULL),
csv AS (
    SELECT 'pm25_exposure_csv' AS source, trim(code, ' ') || '|' || trim(year_value, ' ') AS key_text
    FROM pm25_exposure_csv
    WHERE regexp_full_match(trim(code, ' '), '[A-Z]{{3}}') AND regexp_full_match(trim(year_value, ' '), '[0-9]{{4}}')
      AND regexp_full_match(trim(pm25_exposure_ug_m3, ' '), '-?[0-9]+(\\.[0-9]+)?')
    UNION ALL
    SELECT 'air_death_rate_csv', trim(code, ' ') || '|' || trim(year_value, ' ') FROM air_death_rate_csv
    WHERE regexp_full_match(trim(code, ' '), '[A-Z]{{3}}') AND regexp_full_match(trim(year_value, ' '), '[0-9]{{4}}')
      AND regexp_full_match(trim(death_rate_per_100k, ' '), '-?[0-9]+(\\.[0-9]+)?'))
SELECT 'weather_responses' AS source, station_code || '|' || time_text AS key_text, count(*) AS occurrences
FROM (SELECT DISTINCT station_code, time_text, a, b, c, d FROM positions) GROUP BY station_code, time_text
HAVING count(*) > 1
UNION ALL
SELECT source, key_text, count(*) FROM csv GROUP BY source, key_text HAVING count(*) > 1"""

WEATHER_LOAD_SQL = f"""WITH {WEATHER_CTE.split('wx_latest AS')[0].rstrip().rstrip(',')},
raw_values AS (
    SELECT try_cast(nullif(te[i], '') AS DECIMAL(38,18)) AS te, try_cast(nullif(hu[i], '') AS DECIMAL(38,18)) AS hu,
        try_cast(nullif(wi[i], '') AS DECIMAL(38,18)) AS wi, try_cast(nullif(pr[i], '') AS DECIMAL(38,18)) AS pr
    FROM wx_pos)
SELECT DISTINCT
    CASE WHEN te < 0 THEN 'tres froid' WHEN te < 10 THEN 'froid' WHEN te < 20 THEN 'modere' ELSE 'chaud' END AS temp_bande,
    CASE WHEN hu < 40 THEN 'sec' WHEN hu <= 70 THEN 'normal' ELSE 'humide' END AS humidite_bande,
    CASE WHEN wi < 10 THEN 'calme' WHEN wi <= 30 THEN 'modere' ELSE 'fort' END AS vent_bande,
    CASE WHEN pr = 0 THEN 'aucune' WHEN pr < 2 THEN 'legere' WHEN pr < 10 THEN 'moderee' ELSE 'forte' END AS pluie_classe,
    'Open-Meteo' AS source_classe
FROM raw_values"""

SQL_BY_QUERY.update({
    "sensor_catalog": SENSOR_CATALOG_SQL,
    "stale_stations": STALE_STATIONS_SQL,
    "full_page_responses": FULL_PAGE_RESPONSES_SQL,
    "weather_windows": WEATHER_WINDOWS_SQL,
    "weather_request_urls": WEATHER_REQUEST_URLS_SQL,
    "measurement_windows": MEASUREMENT_WINDOWS_SQL,
    "measurement_request_urls": MEASUREMENT_REQUEST_URLS_SQL,
    "duplicate_batch_keys": DUPLICATE_BATCH_KEYS_SQL,
    "weather_load": WEATHER_LOAD_SQL,
})

MEASUREMENT_REJECTS_SQL = r"""WITH b AS (
    SELECT station_code, sensor_id, fetched_at, api_result, left(ltrim(api_result, E' \t\r\n'), 1) AS lead
    FROM measurement_responses WHERE api_result IS NOT NULL),
body_level AS (
    SELECT station_code, sensor_id, fetched_at,
        CASE WHEN lead IN ('{', '[') AND NOT json_valid(api_result) THEN 'broken_json'
             WHEN lead = '{' AND json_exists(api_result, '$.results') AND json_type(api_result, '$.results') <> 'ARRAY'
             THEN 'results_not_array' END AS reason,
        CAST(NULL AS VARCHAR) AS element
    FROM b),
elems AS (
    SELECT station_code, sensor_id, fetched_at, unnest(json_extract(api_result, '$.results[*]')) AS e
    FROM b WHERE lead = '{' AND json_valid(api_result) AND json_type(api_result, '$.results') = 'ARRAY'),
fields AS (
    SELECT station_code, sensor_id, fetched_at, e,
        nullif(json_extract_string(e, '$.value'), '') AS value_text,
        coalesce(nullif(json_extract_string(e, '$.period.datetimeFrom.utc'), ''),
                 nullif(json_extract_string(e, '$.datetimeFrom.utc'), ''),
                 nullif(json_extract_string(e, '$.period.datetimeTo.utc'), ''),
                 nullif(json_extract_string(e, '$.datetimeTo.utc'), '')) AS time_text
    FROM elems),
element_level AS (
    SELECT station_code, sensor_id, fetched_at,
        CASE WHEN value_text IS NOT NULL
                  AND NOT regexp_full_match(value_text, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN 'bad_value'
             WHEN time_text IS NOT NULL AND try_cast(time_text AS TIMESTAMPTZ) IS NULL THEN 'bad_time' END AS reason,
        CAST(e AS VARCHAR) AS element
    FROM fields)
SELECT DISTINCT * FROM body_level WHERE reason IS NOT NULL
UNION
SELECT DISTINCT * FROM element_level WHERE reason IS NOT NULL"""

SQL_BY_QUERY["measurement_rejects"] = MEASUREMENT_REJECTS_SQL

DAILY_COMPLETENESS_SQL = f"""{_FACT_WITH}
SELECT station_code, parameter_code, CAST(date_heure_utc AS DATE) AS jour_utc, count(*) AS heures_presentes,
    count(*) / 24.0 AS taux_completude
FROM fact GROUP BY ALL"""

SENSOR_ACTIVITY_SQL = f"""WITH {STATIONS_CTE},\n{READINGS_CTE}
SELECT station_code, sensor_id, parameter_code, count(*) AS nb_lectures,
    count(DISTINCT date_trunc('hour', date_heure_utc)) AS nb_heures,
    min(date_heure_utc) AS premiere_lecture_utc, max(date_heure_utc) AS derniere_lecture_utc
FROM readings GROUP BY ALL"""

SQL_BY_QUERY["daily_completeness"] = DAILY_COMPLETENESS_SQL
SQL_BY_QUERY["sensor_activity"] = SENSOR_ACTIVITY_SQL

_LOOKUP_FIELDS = STATIONS_CTE[:STATIONS_CTE.index("chosen AS (")].replace("FROM location_responses", "FROM lookups")

STATION_ATTRIBUTE_HISTORY_SQL = f"""WITH lookups AS (
    SELECT * FROM station_lookup_history UNION ALL SELECT * FROM location_responses),
{_LOOKUP_FIELDS}
picked AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY station_code, fetched_at ORDER BY mismatch, pos, item_text) AS rn
                   FROM loc_fields) WHERE rn = 1),
marked AS (
    SELECT *, row(station_nom, ville, latitude, longitude, type_zone) IS DISTINCT FROM
              lag(row(station_nom, ville, latitude, longitude, type_zone)) OVER (PARTITION BY station_code ORDER BY fetched_at) AS changed
    FROM picked)
SELECT station_code, fetched_at AS vu_depuis_utc,
    lead(fetched_at) OVER (PARTITION BY station_code ORDER BY fetched_at) AS vu_jusqua_utc,
    station_nom, ville, latitude, longitude, type_zone
FROM marked WHERE changed"""

POLLUTION_EPISODES_SQL = f"""{_FACT_WITH},
numbered AS (
    SELECT *, date_heure_utc - to_hours(row_number() OVER (PARTITION BY station_code, parameter_code ORDER BY date_heure_utc)) AS island
    FROM fact WHERE seuil_oms_depasse)
SELECT station_code, parameter_code, min(date_heure_utc) AS debut_utc, max(date_heure_utc) AS fin_utc, count(*) AS nb_heures,
    max(valeur) AS valeur_max, avg(CAST(valeur AS DOUBLE)) AS valeur_moyenne
FROM numbered GROUP BY station_code, parameter_code, island"""

WEATHER_GAP_REQUESTS_SQL = f"""WITH {STATIONS_CTE},\n{WEATHER_CTE},
spans AS (
    SELECT station_code,
        greatest(min(try_cast(start_date AS DATE)) FILTER (WHERE regexp_full_match(start_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')), DATE '2016-01-01') AS low,
        least(max(try_cast(end_date AS DATE)) FILTER (WHERE regexp_full_match(end_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')), DATE '2024-03-31') AS high
    FROM weather_responses WHERE station_code IN (SELECT station_code FROM stations) GROUP BY station_code),
days AS (SELECT station_code, CAST(unnest(generate_series(low, high, INTERVAL 1 DAY)) AS DATE) AS day FROM spans),
missing AS (
    SELECT station_code, day, day - CAST(row_number() OVER (PARTITION BY station_code ORDER BY day) AS INTEGER) AS island
    FROM days WHERE (station_code, day) NOT IN (SELECT station_code, CAST(bucket_utc AS DATE) FROM weather)),
gaps AS (SELECT station_code, CAST(min(day) AS VARCHAR) AS start_date, CAST(max(day) AS VARCHAR) AS end_date
         FROM missing GROUP BY station_code, island)
SELECT g.station_code, s.latitude, s.longitude, start_date, end_date,
    'https://weather.example/v1/archive?latitude=' || s.latitude || '&longitude=' || s.longitude || '&start_date=' || start_date
    || '&end_date=' || end_date
    || '&hourly=temperature_2m%2Crelative_humidity_2m%2Cwind_speed_10m%2Cprecipitation&timezone=GMT' AS full_url
FROM gaps g JOIN stations s USING (station_code)"""

FULL_PAGE_FOLLOWUPS_SQL = """WITH bodies AS (
    SELECT station_code, sensor_id, json_extract(api_result, '$.results[*]') AS es,
        try_cast(json_extract_string(api_result, '$.meta.found') AS BIGINT) AS found
    FROM measurement_responses
    WHERE left(ltrim(api_result, E' \\t\\r\\n'), 1) = '{' AND json_valid(api_result) AND json_type(api_result, '$.results') = 'ARRAY'),
elements AS (SELECT row_number() OVER () AS page, * FROM bodies WHERE len(es) = 1000 OR found > len(es)),
times AS (
    SELECT page, station_code, sensor_id, try_cast(coalesce(
        nullif(json_extract_string(e, '$.period.datetimeFrom.utc'), ''), nullif(json_extract_string(e, '$.datetimeFrom.utc'), ''),
        nullif(json_extract_string(e, '$.period.datetimeTo.utc'), ''), nullif(json_extract_string(e, '$.datetimeTo.utc'), '')
        ) AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS t
    FROM (SELECT page, station_code, sensor_id, unnest(es) AS e FROM elements)),
spans AS (SELECT station_code, sensor_id, max(t) AS a, least(min(t) + INTERVAL 7 DAY, TIMESTAMP '2024-04-02') AS b
          FROM times WHERE t IS NOT NULL GROUP BY page, station_code, sensor_id)
SELECT DISTINCT station_code, sensor_id, strftime(a, '%Y-%m-%dT%H:%M:%SZ') AS datetime_from,
    strftime(b, '%Y-%m-%dT%H:%M:%SZ') AS datetime_to,
    'https://aq.example/v3/sensors/' || sensor_id || '/measurements?limit=1000&datetime_from=' || datetime_from
    || '&datetime_to=' || datetime_to AS full_url
FROM spans WHERE a <= b"""

_ALL_ELEMENTS = READINGS_CTE[:READINGS_CTE.index("readings AS (")].replace(
    "      AND r.station_code IN (SELECT station_code FROM stations)\n", "")

READING_RECONCILIATION_SQL = f"""{_FACT_WITH.replace(READINGS_CTE, READINGS_CTE + ", " + _ALL_ELEMENTS.replace("rd_", "all_").rstrip().rstrip(","))},
typed AS (
    SELECT *, try_cast(time_text AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS t,
        coalesce(try_cast(value_text AS DECIMAL(12,4)), try_cast(try_cast(value_text AS DOUBLE) AS DECIMAL(12,4))) AS valeur,
        CASE WHEN station_code NOT IN (SELECT station_code FROM stations) THEN 'station_inactive'
             WHEN NOT regexp_full_match(value_text, '[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN 'rejete'
             WHEN time_text IS NOT NULL AND try_cast(time_text AS TIMESTAMPTZ) IS NULL THEN 'rejete'
             WHEN parameter_code NOT IN ('co', 'no', 'no2', 'nox', 'o3', 'pm10', 'pm25', 'so2') THEN 'hors_catalogue'
             WHEN value_text IS NULL OR time_text IS NULL THEN 'incomplet' END AS early
    FROM all_fields),
placed AS (
    SELECT *, row_number() OVER (PARTITION BY early, station_code, openaq_location_id, sensor_id, parameter_code, t, valeur, unite) AS copy
    FROM typed),
issues AS (
    SELECT station_code, coalesce(early, CASE WHEN copy > 1 THEN 'repete'
        WHEN (station_code, date_trunc('hour', t), parameter_code) IN (SELECT station_code, date_heure_utc, parameter_code FROM fact)
        THEN 'charge' ELSE 'sans_meteo' END) AS issue
    FROM placed)
SELECT station_code, issue, count(*) AS nb_elements FROM issues GROUP BY ALL"""

SQL_BY_QUERY.update({
    "station_attribute_history": STATION_ATTRIBUTE_HISTORY_SQL,
    "pollution_episodes": POLLUTION_EPISODES_SQL,
    "weather_gap_requests": WEATHER_GAP_REQUESTS_SQL,
    "full_page_followups": FULL_PAGE_FOLLOWUPS_SQL,
    "reading_reconciliation": READING_RECONCILIATION_SQL,
})
