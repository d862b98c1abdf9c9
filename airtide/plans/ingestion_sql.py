"""DuckDB SQL for the ingestion queries, except those that unpack archives, which SQL cannot do."""

from airtide.plans.fragments_sql import (
    RUN_TIME,
    parse_number_sql,
    trim_sql,
    parse_local_time_sql,
    parse_int_sql,
)
from airtide.schemas import FLAG_FIELDS, VALUE_FIELDS, WEATHER_VARIABLES

WIDE_LINES = f"""
SELECT source_file, line_no, punto_muestreo, split_part(punto_muestreo, '_', 1) AS station_id,
       {parse_int_sql("magnitud")} AS pollutant_code,
       CASE WHEN y BETWEEN 1996 AND 2100 THEN TRY(make_date(y, m, d)) END AS local_date,
       [{", ".join(VALUE_FIELDS)}] AS raw_values, [{", ".join(FLAG_FIELDS)}] AS raw_flags
FROM (SELECT *, {parse_int_sql("ano")} AS y, {parse_int_sql("mes")} AS m, {parse_int_sql("dia")} AS d
      FROM wide_records)
"""

# DST rules are hardcoded so the UTC conversion is checked independently of any time zone database.
WIDE_SLOTS = f"""
SELECT *, {parse_number_sql("raw_value")} AS reading, local_date + to_hours(slot - 1) AS local_time,
       spring - dayofweek(spring)::INT + INTERVAL 2 HOUR AS summer_start,
       autumn - dayofweek(autumn)::INT + INTERVAL 2 HOUR AS summer_end,
       timezone('UTC', CASE
           WHEN local_time > summer_start AND local_time < summer_end THEN local_time - to_hours(2)
           WHEN local_time <> summer_start THEN local_time - to_hours(1) END) AS observed_at
FROM (SELECT * EXCLUDE (raw_values, raw_flags), unnest(range(1, 25))::INT AS slot,
             unnest(raw_values) AS raw_value, unnest(raw_flags) AS raw_flag,
             make_date(year(local_date), 3, 31) AS spring,
             make_date(year(local_date), 10, 31) AS autumn
      FROM ({WIDE_LINES}))
"""

HOURLY_UNPIVOT = f"""
SELECT DISTINCT source_file, line_no, slot, station_id, pollutant_code, observed_at, reading,
       upper({trim_sql("raw_flag")}) AS flag
FROM ({WIDE_SLOTS})
"""

_SLOT_OUTCOMES = f"""
SELECT *, coalesce(defect, CASE WHEN row_number() OVER later_first = 1
                                THEN 'kept' ELSE 'superseded' END) AS outcome
FROM (SELECT DISTINCT *, CASE
          WHEN punto_muestreo IS NULL THEN 'no_station'
          WHEN local_date IS NULL THEN 'bad_date'
          WHEN observed_at IS NULL THEN 'skipped_hour'
          WHEN coalesce({trim_sql("raw_flag")}, '') NOT IN ('V', 'v') THEN 'bad_flag'
          WHEN reading IS NULL THEN 'no_number'
          WHEN reading < 0 THEN 'negative' END AS defect
      FROM ({WIDE_SLOTS}) WHERE pollutant_code = 8)
WINDOW later_first AS (
    PARTITION BY station_id, observed_at, defect ORDER BY source_file DESC, line_no DESC)
"""

NORMALIZED_READINGS = f"""
SELECT station_id, observed_at, reading AS no2_ug_m3, 'V' AS validity, source_file,
       year(local_date)::INT AS source_year
FROM ({_SLOT_OUTCOMES}) WHERE outcome = 'kept'
"""

SLOT_RECONCILIATION = f"""
SELECT source_file, outcome, count(*) AS slot_count FROM ({_SLOT_OUTCOMES}) GROUP BY ALL
"""

INGESTED_STATIONS = f"""
WITH catalogue AS (
    SELECT {trim_sql("codigo")} AS station_id, {parse_int_sql("codigo_corto")} AS station_code,
           {trim_sql("estacion")} AS station_name, {trim_sql("direccion")} AS address,
           {trim_sql("cod_tipo")} AS station_type_code, {trim_sql("nom_tipo")} AS station_type,
           {parse_number_sql("altitud")} AS altitude_m,
           {parse_number_sql("replace(longitud, ',', '.')")} AS longitude,
           {parse_number_sql("replace(latitud, ',', '.')")} AS latitude,
           try_strptime({trim_sql("fecha_alta")}, '%d/%m/%Y')::DATE AS opened_on,
           coalesce({trim_sql("no2")} IN ('X', 'x'), false) AS measures_no2,
           {RUN_TIME} AS ingested_at
    FROM catalogue_lines WHERE codigo IS NOT NULL AND estacion IS NOT NULL
    QUALIFY line_id = max(line_id) OVER (PARTITION BY station_id))
SELECT * FROM catalogue UNION ALL SELECT * FROM stations ANTI JOIN catalogue USING (station_id)
"""


def validated_responses_sql(table: str, variables: list[str]) -> str:
    """Build SQL that adds the JSON ``body`` and its validation status to each response."""
    return f"""
    SELECT *, CASE WHEN json_valid(body_json) THEN body_json END AS body, CASE
        WHEN body IS NULL THEN 'bad_json'
        WHEN NOT json_exists(body, '$.hourly.time') THEN 'no_hourly'
        WHEN NOT list_has_all(json_keys(body, '$.hourly'), {variables}) THEN 'missing_variable'
        WHEN list_distinct(json_type(body, '$.hourly.*')) <> ['ARRAY']
          OR list_unique(json_array_length(body, '$.hourly.*')) > 1 THEN 'unequal_arrays'
        ELSE 'accepted' END AS body_verdict
    FROM {table}
    """


def response_hours_sql(responses_sql: str, variables: list[str]) -> str:
    """Build SQL that unnests accepted responses into hourly rows, dropping invalid timestamps."""
    unnest_exprs = (
        f"unnest(body ->> '$.hourly.{name}[*]') AS {name}" for name in variables
    )
    return f"""
    SELECT * REPLACE ({", ".join(f"{parse_number_sql(name)} AS {name}" for name in variables)}),
           {parse_local_time_sql("time_text")} AS shown_time
    FROM (SELECT * EXCLUDE (body, body_json), unnest(body ->> '$.hourly.time[*]') AS time_text,
                 generate_subscripts(body ->> '$.hourly.time[*]', 1) AS place, {", ".join(unnest_exprs)}
          FROM ({responses_sql}) WHERE body_verdict = 'accepted')
    WHERE shown_time IS NOT NULL
    """


_ARCHIVE_RESPONSES = validated_responses_sql("weather_responses", WEATHER_VARIABLES)
_ARCHIVE_HOURS = response_hours_sql(
    f"""
    SELECT * REPLACE (coalesce({parse_number_sql("(body ->> '$.latitude')")}, latitude) AS latitude,
                      coalesce({parse_number_sql("(body ->> '$.longitude')")}, longitude) AS longitude)
    FROM ({_ARCHIVE_RESPONSES}) WHERE start_date <= end_date
    """,
    WEATHER_VARIABLES,
)

WEATHER_RESPONSE_VERDICTS = f"""
SELECT response_id,
       CASE WHEN r.end_date < r.start_date THEN 'reversed_range' ELSE r.body_verdict END AS verdict,
       count(DISTINCT shown_time) AS hour_count, timezone('UTC', min(shown_time)) AS first_hour,
       timezone('UTC', max(shown_time)) AS last_hour
FROM ({_ARCHIVE_RESPONSES}) r LEFT JOIN ({_ARCHIVE_HOURS}) USING (response_id) GROUP BY ALL
"""

INGESTED_WEATHER = f"""
WITH landed AS (
    SELECT timezone('UTC', shown_time) AS observed_at, {", ".join(WEATHER_VARIABLES)},
           latitude, longitude, 'archive-historical' AS source_name, fetched_at AS ingested_at
    FROM ({_ARCHIVE_HOURS})
    QUALIFY row_number() OVER (
        PARTITION BY shown_time ORDER BY fetched_at DESC, response_id DESC, place) = 1)
SELECT * FROM landed UNION ALL SELECT * FROM weather_hours ANTI JOIN landed USING (observed_at)
"""
