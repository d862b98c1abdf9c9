"""DuckDB SQL for the data quality checks and profiling queries."""

from airtide import schemas
from airtide.plans.features_sql import HOURLY_MEANS
from airtide.plans.fragments_sql import RUN_TIME, trim_sql
from airtide.plans.ingestion_sql import WIDE_LINES, WIDE_SLOTS
from airtide.plans.warehouse_sql import STAGED_READINGS

SOURCE_FRESHNESS = f"""
SELECT *, (epoch_us({RUN_TIME}) - epoch_us(newest_ingested_at)) / 3.6e9 AS age_hours,
       CASE WHEN age_hours IS NULL OR age_hours > 45 * 24 THEN 'error'
            WHEN age_hours > 14 * 24 THEN 'warn' ELSE 'pass' END AS status
FROM (SELECT 'no2_readings' AS table_name, max(ingested_at) AS newest_ingested_at FROM no2_readings
      UNION ALL SELECT 'weather_hours', max(ingested_at) FROM weather_hours)
"""

DUPLICATE_STATION_HOURS = """
SELECT station_id, observed_at, count(*) AS row_count, count(DISTINCT ingested_at) AS load_count,
       count(DISTINCT no2_ug_m3) AS value_count
FROM no2_readings GROUP BY ALL HAVING count(*) > 1
"""

ORPHANED_STATIONS = f"""
SELECT station_id, CASE WHEN measures_no2 IS NULL THEN 'unlisted' ELSE 'not_no2' END AS reason,
       count(*) AS reading_count, min(observed_at) AS first_observed_at,
       max(observed_at) AS last_observed_at
FROM ({STAGED_READINGS}) LEFT JOIN stations USING (station_id)
WHERE measures_no2 IS NOT TRUE GROUP BY ALL
"""

INVALID_READINGS = f"""
SELECT station_id, observed_at,
       CASE WHEN no2_ug_m3 < 0 THEN 'non_negative' ELSE 'not_null' END AS test_name,
       no2_ug_m3, source_file, ingested_at
FROM ({STAGED_READINGS}) WHERE no2_ug_m3 IS NULL OR no2_ug_m3 < 0
"""

_SQL_TYPES = {
    "string": "VARCHAR",
    "int": "INTEGER",
    "timestamp": "TIMESTAMP WITH TIME ZONE",
}
_RAW_TABLES = {
    "no2_readings": schemas.READINGS,
    "stations": schemas.STATIONS,
    "weather_hours": schemas.WEATHER,
}

COLUMN_RULE_VIOLATIONS = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{column.name}' AS column_name,
           typeof(any_value({column.name})) = '{_SQL_TYPES.get(dtype, dtype.upper())}' AS type_ok,
           count(*) FILTER ({column.name} IS NULL AND NOT {column.nullable}) AS null_violations,
           count(*) FILTER (
               length({column.name}::VARCHAR) > {column.metadata.get("max_length", "NULL")}
           ) AS length_violations,
           type_ok AND null_violations + length_violations = 0 AS passed
    FROM {table}
    """
    for table, schema in _RAW_TABLES.items()
    for column in schema
    for dtype in [column.dataType.simpleString()]
)

INVALID_RATES = f"""
SELECT station_id, slot, invalid_count, total_count,
       (whole + CASE WHEN 2 * rest = total_count THEN whole % 2
                     WHEN 2 * rest > total_count THEN 1 ELSE 0 END) / 100 AS invalid_pct
FROM (SELECT station_id, slot, count(*) FILTER (raw_flag = 'N') AS invalid_count,
             count(*) FILTER (raw_flag IN ('N', 'V')) AS total_count,
             10000 * invalid_count // nullif(total_count, 0) AS whole,
             10000 * invalid_count % nullif(total_count, 0) AS rest
      FROM ({WIDE_SLOTS}) WHERE pollutant_code = 8 AND punto_muestreo IS NOT NULL
      GROUP BY GROUPING SETS ((station_id, slot), (slot)))
"""

UNRELIABLE_STATIONS = f"""
SELECT threshold_pct, station_id, count(*) AS slots_over,
       first(slot ORDER BY invalid_pct DESC, slot) AS worst_slot, max(invalid_pct) AS worst_pct
FROM (SELECT *, unnest([10, 6]) AS threshold_pct FROM ({INVALID_RATES}))
WHERE station_id IS NOT NULL AND invalid_pct > threshold_pct GROUP BY ALL
"""

BAD_STATION_DAYS = f"""
SELECT source_file, line_no, station_id, local_date, count(DISTINCT slot)::INT AS invalid_hours
FROM ({WIDE_SLOTS}) WHERE pollutant_code = 8 AND raw_flag = 'N'
GROUP BY ALL HAVING invalid_hours > 3
"""

WORST_MISSING_DAY = f"""
SELECT local_date, count(*) FILTER (reading IS NULL OR reading = 0) AS missing_count,
       count(*) AS slot_count
FROM ({WIDE_SLOTS})
WHERE pollutant_code = 8 AND local_date IS NOT NULL AND punto_muestreo IS NOT NULL
GROUP BY ALL ORDER BY missing_count DESC, local_date LIMIT 1
"""

CATALOGUE_DEPENDENCIES = " UNION ALL ".join(f"""
    SELECT '{key}' AS key_column, {trim_sql(key)} AS key_value, count(*) AS line_count,
           count(DISTINCT {trim_sql("estacion")}) AS name_count,
           count(DISTINCT {trim_sql("direccion")}) AS address_count,
           name_count <= 1 AND address_count <= 1 AS determines
    FROM catalogue_lines WHERE {key} IS NOT NULL GROUP BY key_value
    """ for key in ("codigo", "codigo_corto"))

OUTAGE_RUNS = f"""
SELECT station_id, t + to_hours(1) AS first_missing_at, resumed - to_hours(1) AS last_missing_at,
       date_diff('hour', t, resumed) - 1 AS missing_hours
FROM (SELECT *, lead(t) OVER (PARTITION BY station_id ORDER BY t) AS resumed FROM ({HOURLY_MEANS}))
WHERE missing_hours > 0
"""

COLUMN_PROFILE = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, count(*) AS row_count, count(*) - count({name}) AS null_count,
           count(DISTINCT {name}) AS distinct_count
    FROM wide_records
    """ for name in schemas.WIDE_RECORDS.names)

COLUMN_VALUES = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, {name}::VARCHAR AS raw_value, count(*) AS row_count
    FROM wide_records GROUP BY {name}
    """ for name in schemas.WIDE_RECORDS.names)

POLLUTANT_SHARES = f"""
SELECT pollutant_code, count(*) AS line_count, count(DISTINCT station_id) AS station_count,
       100 * count(*) / sum(count(*)) OVER () AS share_pct
FROM ({WIDE_LINES}) GROUP BY pollutant_code
"""

STATION_HEALTH = """
WITH hours AS (
    SELECT station_id, epoch(observed_at)::BIGINT // 3600 AS hour,
           arg_max_null(usable, ingested_at) AS value, count(usable) > 0 AS was_usable,
           count(DISTINCT ingested_at) AS loads,
           (epoch_us(min(ingested_at)) - epoch_us(observed_at)) / 3.6e9 AS delay
    FROM (SELECT *, if(validity = 'V' AND no2_ug_m3 >= 0, no2_ug_m3, NULL) AS usable
          FROM no2_readings) GROUP BY station_id, observed_at),
changes AS (
    SELECT *, coalesce(value = lag(value) OVER w AND hour = lag(hour) OVER w + 1, false) AS stays
    FROM hours WINDOW w AS (PARTITION BY station_id ORDER BY hour)),
runs AS (
    SELECT *, hour + 1 - max(hour) FILTER (NOT stays) OVER (PARTITION BY station_id ORDER BY hour)
              AS flat FROM changes)
SELECT station_id, count(hour) AS loaded_hours, count(value) AS usable_hours,
       count(*) FILTER (loads > 1) AS reloaded_hours,
       count(*) FILTER (was_usable AND value IS NULL) AS withdrawn_hours,
       coalesce(max(flat) FILTER (value IS NOT NULL), 0) AS longest_flat_hours,
       any_value(newest) - max(hour) FILTER (value IS NOT NULL) AS hours_behind,
       coalesce(hours_behind > 336, true) AS is_stale,
       median(delay) AS median_delay_hours, max(delay) AS max_delay_hours
FROM runs FULL JOIN (SELECT station_id FROM stations WHERE measures_no2) USING (station_id),
     (SELECT max(hour) AS newest FROM hours WHERE value IS NOT NULL)
GROUP BY ALL
"""
