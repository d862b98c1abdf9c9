"""DuckDB SQL for the forecast monitoring queries."""

from airtide.plans.features_sql import HOURLY_MEANS, TARGETS_AND_BASELINES
from airtide.plans.fragments_sql import smape_sql

LATEST_ISSUES = """
SELECT DISTINCT * FROM issued_forecasts
QUALIFY generated_at = max(generated_at) OVER (
    PARTITION BY station_id, prediction_created_at, horizon_hours, model_version)
"""

SCORED_FORECASTS = f"""
SELECT f.*, y AS actual, y - predicted_no2_ug_m3 AS error
FROM ({LATEST_ISSUES}) f
LEFT JOIN ({HOURLY_MEANS}) m ON m.station_id = f.station_id AND t = target_at
"""

MATURED_FORECAST_METRICS = f"""
SELECT model_version, horizon_hours,
       CASE WHEN station_id IS NULL THEN 'overall' ELSE 'station' END AS scope, station_id,
       count(*) AS forecast_count, count(actual) AS matured_count, avg(abs(error)) AS mae,
       avg(error ** 2) AS mse, sqrt(mse) AS rmse, {smape_sql("actual", "predicted_no2_ug_m3")} AS smape
FROM ({SCORED_FORECASTS}) GROUP BY model_version, horizon_hours, ROLLUP (station_id)
"""

MAE_BY_HORIZON = f"""
SELECT horizon_hours, avg(own) AS mae_model, avg(daily) AS mae_naive_24h,
       avg(weekly) AS mae_naive_168h, least(mae_naive_24h, mae_naive_168h) AS best_naive_mae,
       100 * (best_naive_mae - mae_model) / nullif(best_naive_mae, 0) AS improvement_pct
FROM (SELECT horizon_hours, model_version, avg(abs(error)) AS own,
             avg(abs(actual - baseline_24h)) AS daily, avg(abs(actual - baseline_168h)) AS weekly
      FROM ({SCORED_FORECASTS})
      JOIN ({TARGETS_AND_BASELINES}) USING (horizon_hours, station_id, prediction_created_at)
      WHERE actual + baseline_24h + baseline_168h IS NOT NULL GROUP BY ALL)
GROUP BY horizon_hours
"""

STATION_ERRORS = f"""
SELECT station_id, count(*) AS version_count, avg(version_mae) AS mae,
       row_number() OVER (ORDER BY round(mae, 9), station_id) AS error_rank
FROM (SELECT station_id, model_version, avg(abs(error)) AS version_mae
      FROM ({SCORED_FORECASTS}) WHERE horizon_hours = 24 AND actual IS NOT NULL GROUP BY ALL)
GROUP BY station_id
"""

MEDIAN_STATION_FORECASTS = f"""
SELECT f.station_id, prediction_created_at, target_at, model_version, predicted_no2_ug_m3,
       actual AS actual_no2_ug_m3, y AS baseline_24h
FROM ({SCORED_FORECASTS}) f
LEFT JOIN ({HOURLY_MEANS}) m ON m.station_id = f.station_id AND t = prediction_created_at
WHERE horizon_hours = 24 AND actual IS NOT NULL AND f.station_id = (
    SELECT station_id FROM ({STATION_ERRORS}) QUALIFY error_rank = (count(*) OVER () + 1) // 2)
"""

DATA_SUMMARY = """
SELECT count(*) AS observation_rows, count(DISTINCT (station_id, observed_at)) AS station_hours,
       count(DISTINCT station_id) AS observation_stations, min(observed_at) AS observation_start,
       max(observed_at) AS observation_end,
       (SELECT count(*) FROM stations) AS station_catalogue_rows,
       (SELECT count(DISTINCT station_id) FROM issued_forecasts) AS forecast_stations
FROM no2_readings
"""

_POINT_IN_TIME_EXPRS = {
    **{
        f"no2_lag_{hours}h": f"max(known) FILTER (age = {hours})"
        for hours in (1, 2, 3, 24, 48, 72, 168)
    },
    **{
        f"no2_roll_{name}_{hours}h": f"""if(count(known) FILTER (age <= {hours}) = {hours},
                                        {agg_func}(known) FILTER (age <= {hours}), NULL)"""
        for name, agg_func in (("mean", "avg"), ("std", "stddev_samp"))
        for hours in (3, 24, 168)
    },
}

POINT_IN_TIME_FEATURES = f"""
SELECT station_id, prediction_created_at, generated_at,
       {", ".join(f"{expr} AS {name}" for name, expr in _POINT_IN_TIME_EXPRS.items())},
       count(known) = 168 AS is_complete, count(known) AS known_hours,
       count(final) FILTER (known IS NULL) AS late_hours,
       count(*) FILTER (abs(known - final) > 1e-6) AS revised_hours
FROM (SELECT f.*, date_diff('hour', observed_at, prediction_created_at) AS age,
             avg(no2_ug_m3) FILTER (ingested_at <= generated_at) AS known, avg(no2_ug_m3) AS final
      FROM (SELECT DISTINCT station_id, prediction_created_at, generated_at FROM issued_forecasts) f
      LEFT JOIN no2_readings r ON r.station_id = f.station_id
           AND observed_at < prediction_created_at
           AND observed_at >= prediction_created_at - INTERVAL 168 HOURS
      GROUP BY ALL)
GROUP BY station_id, prediction_created_at, generated_at
"""

FORECAST_INTERVALS = f"""
SELECT * EXCLUDE (errors, error, margin), predicted_no2_ug_m3 - margin AS lower_95,
       predicted_no2_ug_m3 + margin AS upper_95, abs(error) - margin < 1e-9 AS covered
FROM (SELECT *, errors[(19 * (error_count + 1) + 19) // 20] AS margin
      FROM (SELECT f.station_id, f.prediction_created_at, f.horizon_hours, f.model_version,
                   f.target_at, f.predicted_no2_ug_m3, f.actual AS actual_no2_ug_m3, f.error,
                   count(p.error) AS error_count, list_sort(list(abs(p.error))) AS errors
            FROM ({SCORED_FORECASTS}) f LEFT JOIN ({SCORED_FORECASTS}) p
              ON p.station_id = f.station_id AND p.horizon_hours = f.horizon_hours
                 AND p.target_at < f.prediction_created_at
                 AND p.target_at >= f.prediction_created_at - INTERVAL 1008 HOURS
            GROUP BY ALL))
"""
