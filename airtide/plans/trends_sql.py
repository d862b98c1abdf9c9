"""DuckDB SQL for the trend queries, excluding the iterative and approximate queries."""

from airtide.plans.features_sql import HOURLY_MEANS
from airtide.plans.fragments_sql import pair_statistics_sql
from airtide.plans.warehouse_sql import STATION_HOURLY

_PREDICTORS = (
    "temperature_2m relative_humidity_2m precipitation pressure_msl wind_speed_10m"
)
_PAIRS = [(name, "no2_ug_m3") for name in _PREDICTORS.split()]

WEATHER_SENSITIVITY = f"""
WITH hours AS MATERIALIZED ({STATION_HOURLY})
SELECT station_id, x_name AS variable_name, pair_count, slope, correlation
FROM ({pair_statistics_sql("hours", _PAIRS, "station_id")})
"""

SEASONAL_DECOMPOSITION = f"""
WITH hours AS MATERIALIZED (
    SELECT *, hour(timezone('Europe/Brussels', t)) AS local_hour,
           CASE WHEN count(*) OVER wide = 25 THEN (sum(y) OVER wide + sum(y) OVER narrow) / 48 END
               AS trend
    FROM ({HOURLY_MEANS})
    WINDOW station AS (PARTITION BY station_id ORDER BY epoch(t) / 3600),
           wide AS (station RANGE BETWEEN 12 PRECEDING AND 12 FOLLOWING),
           narrow AS (station RANGE BETWEEN 11 PRECEDING AND 11 FOLLOWING)),
cycles AS (
    SELECT station_id, local_hour,
           avg(y - trend) - avg(avg(y - trend)) OVER (PARTITION BY station_id) AS seasonal
    FROM hours GROUP BY station_id, local_hour)
SELECT station_id, t AS observed_at, y AS no2_ug_m3, trend, seasonal,
       y - trend - seasonal AS remainder
FROM hours JOIN cycles USING (station_id, local_hour)
"""

SPECIAL_DAY_CONTRAST = f"""
WITH days AS (
    SELECT station_id, (observed_at AT TIME ZONE 'CET')::DATE AS local_date,
           strftime(local_date, '%m-%d')
               IN ('01-01', '05-01', '08-15', '11-01', '12-25') AS special,
           count(*) AS value_count, avg(no2_ug_m3) AS mean_no2
    FROM ({STATION_HOURLY}) WHERE no2_ug_m3 IS NOT NULL GROUP BY station_id, local_date)
SELECT *, 100 * (mean_no2 - normal_mean_no2) / nullif(normal_mean_no2, 0) AS change_pct
FROM (SELECT s.* EXCLUDE (special), count(n.mean_no2) AS normal_days,
             avg(n.mean_no2) AS normal_mean_no2
      FROM days s LEFT JOIN days n ON n.station_id = s.station_id AND NOT n.special
           AND abs(n.local_date - s.local_date) IN (7, 14, 21, 28)
      WHERE s.special GROUP BY ALL)
"""
