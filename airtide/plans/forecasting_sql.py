"""DuckDB SQL for the backtest queries. Trained models have no SQL equivalent."""

from airtide.plans.features_sql import FEATURE_FRAME
from airtide.plans.fragments_sql import smape_sql


def build_folds_cte(
    fold_count: int = 3, origins_per_fold: int = 336, history_hours: int = 17_520
) -> str:
    """Build a WITH clause for the folds, their training and validation rows, and MASE scales."""
    return f"""
    WITH frame AS MATERIALIZED ({FEATURE_FRAME}),
    folds AS (
        SELECT horizon_hours, ({fold_count} - (place - 1) // {origins_per_fold})::INT AS fold,
               min(origin) AS fold_start, max(origin) + to_hours(1) AS fold_end
        FROM (SELECT horizon_hours, prediction_created_at AS origin,
                     dense_rank() OVER (PARTITION BY horizon_hours ORDER BY origin DESC) AS place
              FROM frame)
        WHERE place <= {fold_count * origins_per_fold} GROUP BY ALL),
    training AS (
        FROM frame JOIN folds USING (horizon_hours)
        WHERE target_at < fold_start
          AND prediction_created_at >= fold_start - to_hours({history_hours})),
    validating AS (
        FROM frame JOIN folds USING (horizon_hours)
        WHERE prediction_created_at >= fold_start AND prediction_created_at < fold_end),
    scales AS (
        SELECT horizon_hours, fold, station_id, count(*) AS train_rows,
               avg(abs(target_no2_ug_m3 - baseline_168h)) AS mase_scale,
               avg(mase_scale) OVER (PARTITION BY horizon_hours, fold) AS overall_scale
        FROM training GROUP BY horizon_hours, fold, station_id)
    """


def baseline_metrics_sql(folds_cte: str) -> str:
    """Build SQL that evaluates both seasonal-naive models on the folds from ``build_folds_cte``."""
    return f"""
    {folds_cte},
    scored AS (
        SELECT horizon_hours, fold, model, station_id,
               min(prediction_created_at) AS validation_start,
               max(prediction_created_at) AS validation_end, count(*) AS row_count,
               avg(abs(actual - predicted)) AS mae, sqrt(avg((actual - predicted) ** 2)) AS rmse,
               {smape_sql("actual", "predicted")} AS smape
        FROM (SELECT *, target_no2_ug_m3 AS actual,
                     unnest(['seasonal_naive_24h', 'seasonal_naive_168h']) AS model,
                     unnest([baseline_24h, baseline_168h]) AS predicted FROM validating)
        GROUP BY horizon_hours, fold, model, ROLLUP (station_id))
    SELECT horizon_hours, fold, model,
           CASE WHEN station_id IS NULL THEN 'overall' ELSE 'station' END AS scope, station_id,
           validation_start, validation_end, row_count, mae, rmse,
           mae / nullif(coalesce(mase_scale, overall.overall_scale), 0) AS mase, smape
    FROM scored
    LEFT JOIN scales USING (horizon_hours, fold, station_id)
    JOIN (SELECT horizon_hours, fold, min(overall_scale) AS overall_scale FROM scales GROUP BY ALL)
        overall USING (horizon_hours, fold)
    """


ROLLING_ORIGIN_FOLDS = f"""
{build_folds_cte()}
SELECT horizon_hours, fold, fold_start AS validation_start, fold_end AS validation_end,
       train_rows, validation_rows, first_train_origin, last_train_target
FROM folds
NATURAL JOIN (SELECT horizon_hours, fold, count(*) AS validation_rows FROM validating GROUP BY ALL)
NATURAL JOIN (SELECT horizon_hours, fold, count(*) AS train_rows,
                     min(prediction_created_at) AS first_train_origin,
                     max(target_at) AS last_train_target
              FROM training GROUP BY ALL)
"""

MASE_SCALES = f"{build_folds_cte()} SELECT * FROM scales"

BASELINE_METRICS = baseline_metrics_sql(build_folds_cte())
