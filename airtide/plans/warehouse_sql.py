"""DuckDB SQL for the warehouse queries."""

from airtide.plans.fragments_sql import LOAD_CUTOFF
from airtide.schemas import WEATHER_VARIABLES


def _latest_readings_sql(source_sql: str) -> str:
    return f"""
    SELECT DISTINCT * FROM {source_sql}
    QUALIFY ingested_at = max(ingested_at) OVER (PARTITION BY station_id, observed_at)
    """


def _station_daily_sql(source_sql: str) -> str:
    return f"""
    SELECT station_id, station_name, date_trunc('day', observed_at) AS observed_date,
           count(*) AS observed_hours, avg(no2_ug_m3) AS avg_no2_ug_m3,
           min(no2_ug_m3) AS min_no2_ug_m3, max(no2_ug_m3) AS max_no2_ug_m3
    FROM ({_latest_readings_sql(source_sql)}) JOIN stations USING (station_id)
    WHERE validity = 'V' AND measures_no2 GROUP BY ALL
    """


CURRENT_READINGS = _latest_readings_sql("no2_readings")

STAGED_READINGS = (
    f"SELECT * EXCLUDE (validity) FROM ({CURRENT_READINGS}) WHERE validity = 'V'"
)

STAGED_STATIONS = "SELECT * FROM stations WHERE measures_no2"

STAGED_WEATHER = "SELECT * FROM weather_hours"

STATION_HOURLY = f"""
SELECT station_id, observed_at, no2_ug_m3, station_name, station_type, altitude_m,
       s.longitude AS station_longitude, s.latitude AS station_latitude,
       {", ".join(WEATHER_VARIABLES)}, source_year, r.ingested_at
FROM ({STAGED_READINGS}) r
JOIN ({STAGED_STATIONS}) s USING (station_id)
LEFT JOIN weather_hours USING (observed_at)
"""

OBSERVATION_FACTS = f"""
SELECT * EXCLUDE (ingested_at, {", ".join(WEATHER_VARIABLES)}) FROM ({STATION_HOURLY})
"""

STATION_DAILY = _station_daily_sql("no2_readings")

REFRESHED_STATION_DAYS = f"""
SELECT station_id, observed_date,
       coalesce(earlier.observed_hours, 0) AS old_hours,
       coalesce(later.observed_hours, 0) AS new_hours,
       earlier.avg_no2_ug_m3 AS old_avg_no2_ug_m3, later.avg_no2_ug_m3 AS new_avg_no2_ug_m3
FROM (SELECT DISTINCT station_id, date_trunc('day', observed_at) AS observed_date
      FROM no2_readings WHERE ingested_at >= {LOAD_CUTOFF})
SEMI JOIN ({STAGED_STATIONS}) USING (station_id)
LEFT JOIN ({_station_daily_sql(f"no2_readings WHERE ingested_at < {LOAD_CUTOFF}")}) earlier
    USING (station_id, observed_date)
LEFT JOIN ({STATION_DAILY}) later USING (station_id, observed_date)
"""

_VIOLATION_TEMPLATES = {
    "not_null": "{table} WHERE {column} IS NULL",
    "non_negative": "{table} WHERE {column} < 0",
    "unique": "(SELECT 1 FROM {table} GROUP BY {column} HAVING count(*) > 1)",
    "relationship": "{table} ANTI JOIN stg_stations USING ({column})",
}
_READING_COLUMNS = "station_id observed_at no2_ug_m3"
_STATISTIC_COLUMNS = "avg_no2_ug_m3 min_no2_ug_m3 max_no2_ug_m3"
_TESTED_COLUMNS = {
    "not_null": {
        "raw_air_quality": _READING_COLUMNS,
        "raw_stations": "station_id",
        "raw_weather": "observed_at",
        "stg_air_quality": f"{_READING_COLUMNS} source_year source_file ingested_at",
        "stg_stations": "station_id station_name measures_no2 ingested_at",
        "stg_weather": "observed_at source_name ingested_at",
        "int_station_hourly": f"{_READING_COLUMNS} station_name",
        "fct_no2_observations": f"{_READING_COLUMNS} station_name source_year",
        "mart_station_daily": f"station_id station_name observed_date observed_hours {_STATISTIC_COLUMNS}",
    },
    "unique": {
        "raw_stations": "station_id",
        "stg_stations": "station_id",
        "raw_weather": "observed_at",
        "stg_weather": "observed_at",
        "int_station_hourly": "station_id,observed_at",
        "fct_no2_observations": "station_id,observed_at",
    },
    "non_negative": {
        "stg_air_quality": "no2_ug_m3",
        "int_station_hourly": "no2_ug_m3",
        "fct_no2_observations": "no2_ug_m3",
        "mart_station_daily": _STATISTIC_COLUMNS,
    },
    "relationship": {"stg_air_quality": "station_id"},
}

WAREHOUSE_TEST_RESULTS = f"""
WITH raw_air_quality AS MATERIALIZED ({CURRENT_READINGS}),
     raw_stations AS (FROM stations),
     raw_weather AS (FROM weather_hours),
     stg_air_quality AS MATERIALIZED ({STAGED_READINGS}),
     stg_stations AS ({STAGED_STATIONS}),
     stg_weather AS (FROM weather_hours),
     int_station_hourly AS MATERIALIZED ({STATION_HOURLY}),
     fct_no2_observations AS MATERIALIZED ({OBSERVATION_FACTS}),
     mart_station_daily AS MATERIALIZED ({STATION_DAILY})
""" + " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{test}' AS test_name, '{column}' AS column_name,
           count(*) AS violations, count(*) = 0 AS passed
    FROM {_VIOLATION_TEMPLATES[test].format(table=table, column=column)}
    """
    for test, tables in _TESTED_COLUMNS.items()
    for table, columns in tables.items()
    for column in columns.split()
)
