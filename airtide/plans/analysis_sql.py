"""DuckDB reference SQL for the analysis table and its queries."""

from itertools import product

from airtide.plans.fragments_sql import pair_statistics_sql
from airtide.plans.ingestion_sql import WIDE_SLOTS

ANALYSIS_TABLE_SQL = f"""
SELECT station_id, measured_at,
       coalesce(level, avg(level) OVER (PARTITION BY measured_at::DATE)) AS no2_level,
       level IS NULL AS was_missing, temp_c,
       station_name, station_type, altitude_m, longitude, latitude
FROM (SELECT left(punto_muestreo, -4) AS station_id, nullif(reading, 0) AS level,
             local_time + INTERVAL 30 MINUTE AS measured_at,
             local_date::VARCHAR AS local_date, slot - 1 AS local_hour
      FROM ({WIDE_SLOTS})
      WHERE pollutant_code = 8 AND punto_muestreo IS NOT NULL AND observed_at IS NOT NULL)
LEFT JOIN (SELECT local_date, local_hour, avg(temp_c) AS temp_c
           FROM hourly_temperatures GROUP BY ALL)
    USING (local_date, local_hour)
LEFT JOIN stations USING (station_id)
"""

MISSING_LEVELS = f"""
SELECT DISTINCT station_id, measured_at FROM ({ANALYSIS_TABLE_SQL}) WHERE was_missing
"""

_LEVELS = f"SELECT * FROM ({ANALYSIS_TABLE_SQL}) WHERE no2_level IS NOT NULL"

TEMPORAL_PROFILES = f"""
SELECT profile, period_label, count(*) AS row_count, avg(no2_level) AS mean_no2
FROM (SELECT no2_level, unnest(['hour', 'date', 'weekday', 'month']) AS profile,
             unnest(string_split(strftime(measured_at, '%H %Y-%m-%d %A %m'), ' ')) AS period_label
      FROM ({_LEVELS}))
GROUP BY ALL
"""

TOP_PERIODS = f"""
SELECT profile, row_number() OVER highest_first::INT AS top_rank, period_label, mean_no2
FROM ({TEMPORAL_PROFILES})
WINDOW highest_first AS (PARTITION BY profile ORDER BY round(mean_no2, 9) DESC, period_label)
QUALIFY top_rank <= CASE profile WHEN 'hour' THEN 4 WHEN 'date' THEN 2 END
"""

PERIOD_CONTRAST = f"""
SELECT station_type,
       CASE WHEN isodow(measured_at) > 5 THEN 'Weekend' ELSE 'Weekday' END AS day_type,
       CASE WHEN hour(measured_at) IN (7, 8, 9, 17, 18, 19) THEN 'Peak' ELSE 'Non-Peak' END
           AS traffic_time,
       count(*) AS row_count, avg(no2_level) AS mean_no2, max(no2_level) AS max_no2
FROM ({_LEVELS}) GROUP BY ALL
"""

STATION_MEANS = f"""
SELECT station_id, station_name, latitude, longitude, altitude_m, avg(no2_level) AS mean_no2
FROM ({_LEVELS}) WHERE station_name IS NOT NULL GROUP BY ALL
"""

EXTREME_STATIONS = f"""
SELECT * FROM (
    SELECT unnest(['lowest', 'highest']) AS extreme,
           unnest([place, total + 1 - place])::INT AS extreme_rank,
           station_id, station_name, mean_no2
    FROM (SELECT *, row_number() OVER (ORDER BY round(mean_no2, 9), station_id) AS place,
                 count(*) OVER () AS total
          FROM ({STATION_MEANS})))
WHERE extreme_rank <= 2
"""

STATION_MONTHLY = f"""
SELECT station_id, station_name, month(measured_at)::INT AS month_of_year, count(*) AS row_count,
       avg(no2_level) AS mean_no2
FROM ({_LEVELS}) SEMI JOIN ({EXTREME_STATIONS}) USING (station_id) GROUP BY ALL
"""

_CORRELATION_COLUMNS = ["no2_level", "temp_c", "altitude_m", "longitude", "latitude"]

CORRELATION_MATRIX = f"""
WITH hours AS MATERIALIZED ({ANALYSIS_TABLE_SQL})
SELECT x_name AS column_a, y_name AS column_b, pair_count, correlation
FROM ({pair_statistics_sql("hours", list(product(_CORRELATION_COLUMNS, repeat=2)))})
"""

LINEAR_TRENDS = f"""
WITH hours AS MATERIALIZED ({ANALYSIS_TABLE_SQL})
SELECT x_name AS predictor, pair_count, slope, intercept
FROM ({pair_statistics_sql("hours", [("temp_c", "no2_level"), ("latitude", "no2_level")])})
"""
