"""DuckDB SQL for the expected results of the storage queries."""

from airtide.plans.fragments_sql import RUN_TIME
from airtide.plans.ingestion_sql import NORMALIZED_READINGS
from airtide.plans.monitoring_sql import LATEST_ISSUES
from airtide.plans.warehouse_sql import CURRENT_READINGS

YEAR_INVENTORY = """
SELECT source_year, station_id, count(*) AS row_count, count(no2_ug_m3) AS value_count,
       min(observed_at) AS first_observed_at, max(observed_at) AS last_observed_at,
       station_id IN (SELECT station_id FROM stations) AS listed
FROM no2_readings GROUP BY source_year, station_id
"""

STORE_AFTER_RELOAD = f"""
SELECT * FROM ({CURRENT_READINGS}) WHERE source_year <> 2025
UNION ALL SELECT *, {RUN_TIME} FROM ({NORMALIZED_READINGS}) WHERE source_year = 2025
"""

READING_CHANGES = f"""
SELECT station_id, observed_at, CASE
           WHEN stored.ingested_at IS NULL THEN 'inserted'
           WHEN stored.no2_ug_m3 = revised.no2_ug_m3 AND stored.validity = 'V' THEN 'confirmed'
           ELSE 'corrected' END AS outcome,
       stored.no2_ug_m3 AS old_no2_ug_m3, stored.validity AS old_validity,
       revised.no2_ug_m3 AS new_no2_ug_m3
FROM ({NORMALIZED_READINGS}) revised
LEFT JOIN ({CURRENT_READINGS}) stored USING (station_id, observed_at)
"""

DATABASE_COUNTS = f"""
SELECT table_name, count(*) AS offered_rows, count(*) FILTER (sound IS NOT TRUE) AS rejected_rows,
       count(*) FILTER (sound) AS stored_rows
FROM (
    SELECT 'air_quality' AS table_name, no2_ug_m3 IS NOT NULL AND length(station_id) <= 16
           AND length(validity) <= 1 AND length(source_file) <= 255 AS sound
    FROM ({CURRENT_READINGS})
    UNION ALL
    SELECT 'stations', length(station_id) <= 16 AND length(station_name) <= 255
           AND length(coalesce(address, '')) <= 500 AND length(coalesce(station_type, '')) <= 100
           AND length(coalesce(station_type_code, '')) <= 16
    FROM stations
    UNION ALL SELECT 'weather', length(source_name) <= 100 FROM weather_hours)
GROUP BY ALL
"""

EXPORTED_FORECASTS = f"""
SELECT unnest(['parquet', 'csv', 'json']) AS file_format, * FROM ({LATEST_ISSUES})
"""
