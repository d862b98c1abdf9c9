"""DuckDB SQL for the network-wide mean queries. Trained models have no SQL equivalent."""

from airtide.plans.analysis_sql import ANALYSIS_TABLE_SQL

NETWORK_MEAN = f"""
SELECT measured_at,
       CASE WHEN abs(cents - floor(cents) - 0.5) <= 1e-7 THEN 2 * round(cents / 2)
            ELSE round(cents) END / 100 AS no2_level,
       temp_c, hour(measured_at)::INT AS hour_of_day, dayname(measured_at) AS day_name,
       monthname(measured_at) AS month_name
FROM (SELECT measured_at, temp_c, 100 * avg(no2_level) AS cents
      FROM ({ANALYSIS_TABLE_SQL}) GROUP BY ALL)
"""

_SPLIT_SERIES = f"""
SELECT *, CASE WHEN time_rank <= floor(0.7 * n) THEN 'train'
               WHEN time_rank <= floor(0.9 * n) THEN 'validation' ELSE 'test' END AS split_name,
          CASE WHEN time_rank <= floor(0.7 * n) THEN 'train'
               WHEN time_rank <= floor(0.7 * n) + floor(0.2 * n) THEN 'validation'
               ELSE 'test' END AS variant_split_name
FROM (SELECT *, row_number() OVER (ORDER BY measured_at) AS time_rank, count(*) OVER ()::DOUBLE AS n
      FROM ({NETWORK_MEAN}))
"""

CHRONOLOGICAL_SPLIT = f"""
SELECT measured_at, time_rank, split_name, variant_split_name FROM ({_SPLIT_SERIES})
"""

WEEKDAY_BASELINE = f"""
SELECT measured_at, day_name, no2_level AS actual_no2,
       avg(no2_level) FILTER (split_name = 'train') OVER (PARTITION BY day_name) AS predicted_no2
FROM ({_SPLIT_SERIES}) QUALIFY split_name = 'validation'
"""

WEEKDAY_INDICATORS = f"""
SELECT * EXCLUDE (month_name, names), coalesce(array_to_string(names, ','), '') AS indicator_names,
       coalesce(array_to_string([(name = day_name)::INT FOR name IN names], ','), '') AS indicators
FROM ({NETWORK_MEAN}),
     (SELECT list_sort(list(DISTINCT day_name))[2:] AS names FROM ({NETWORK_MEAN}))
"""
