"""DuckDB SQL for the queries on modelled pollutants and weather."""

from itertools import combinations

from airtide.operators.weather import ENDPOINT_VARIABLES, GRID_VARIABLES
from airtide.plans.fragments_sql import pair_statistics_sql
from airtide.plans.ingestion_sql import validated_responses_sql, response_hours_sql


def _latest_hours_sql(endpoint: str) -> str:
    variables = ENDPOINT_VARIABLES[endpoint]
    responses_sql = validated_responses_sql(
        f"grid_responses WHERE endpoint = '{endpoint}'", variables
    )
    return f"""
    SELECT location_id, shown_time AS local_time, {", ".join(variables)}
    FROM ({response_hours_sql(responses_sql, variables)})
    QUALIFY row_number() OVER (
        PARTITION BY location_id, shown_time ORDER BY fetched_at DESC, response_id DESC, place) = 1
    """


POLLUTANT_WEATHER = f"""
SELECT * FROM ({_latest_hours_sql("pollutants")}) JOIN ({_latest_hours_sql("weather")}) USING (location_id, local_time)
"""

POLLUTANT_STATISTICS = f"""
SELECT variable_name, count(v) AS value_count, count(*) - count(v) AS null_count,
       avg(v) AS mean_value, stddev_samp(v) AS std_value, min(v) AS min_value,
       quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS q2, quantile_cont(v, 0.75) AS q3,
       max(v) AS max_value
FROM (SELECT unnest({GRID_VARIABLES}) AS variable_name, unnest([{", ".join(GRID_VARIABLES)}]) AS v
      FROM ({POLLUTANT_WEATHER}))
GROUP BY ALL
"""

POLLUTANT_CORRELATIONS = f"""
WITH hours AS MATERIALIZED ({POLLUTANT_WEATHER})
SELECT location_id, x_name AS variable_a, y_name AS variable_b, pair_count, correlation
FROM ({pair_statistics_sql("hours", list(combinations(sorted(GRID_VARIABLES), 2)), "location_id")})
"""
