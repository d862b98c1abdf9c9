"""Backtest error metrics and their summaries for the report."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtide.functions.numbers import error_metric_columns, round_float_noise
from airtide.operators.features import TARGET, FeatureSpec
from airtide.operators.ranking import get_median_row, with_global_rank
from airtide.operators.reshape import aggregate_by_station_and_overall
from airtide.schemas import BACKTEST_METRICS, ORIGIN_COLUMN
from airtide.sources.scratch import materialize

PREDICTION_COLUMN = "predicted_no2_ug_m3"
FOLD_KEY = ["horizon_hours", "fold"]
METRICS = ["mae", "rmse", "mase", "smape"]


def get_naive_model_columns(spec: FeatureSpec = FeatureSpec()) -> dict[str, str]:
    """Map each seasonal-naive model name to its prediction column."""
    return {
        f"seasonal_naive_{hours}h": name
        for hours, name in spec.baseline_columns.items()
    }


def compute_mase_scales(
    train_df: DataFrame, spec: FeatureSpec = FeatureSpec()
) -> DataFrame:
    """Compute the training MAE of the longest-period baseline per fold and station.

    The result is materialized because it is used both per station and averaged across stations.
    """
    baseline = F.col(spec.baseline_columns[max(spec.periods)])
    scales = train_df.groupBy(*FOLD_KEY, "station_id").agg(
        F.count("*").alias("train_rows"),
        F.avg(F.abs(F.col(TARGET) - baseline)).alias("mase_scale"),
    )
    return materialize(scales)


def with_overall_scale(df: DataFrame, scales: DataFrame) -> DataFrame:
    """Add ``overall_scale``, the unweighted mean of ``compute_mase_scales`` for each fold.

    The aggregate has one row per fold, so it is small enough to broadcast.
    """
    overall_scales = scales.groupBy(*FOLD_KEY).agg(
        F.avg("mase_scale").alias("overall_scale")
    )
    return df.join(F.broadcast(overall_scales), FOLD_KEY)


def compute_backtest_metrics(
    validation_df: DataFrame, scales: DataFrame, prediction_cols: Mapping[str, str]
) -> DataFrame:
    """Compute MAE, RMSE, MASE and sMAPE per fold and model, both overall and per station.

    ``prediction_cols`` maps model names to prediction columns. MASE uses the station's scale,
    falling back to the overall scale if the station had no training rows. A scale of 0 gives null.
    """
    metric_structs = [
        F.struct(
            F.lit(model).alias("model"),
            *error_metric_columns(
                F.col(TARGET), F.col(prediction_col), "mae", "rmse", "smape"
            ),
        )
        for model, prediction_col in prediction_cols.items()
    ]
    metrics = aggregate_by_station_and_overall(
        validation_df,
        FOLD_KEY,
        F.min(ORIGIN_COLUMN).alias("validation_start"),
        F.max(ORIGIN_COLUMN).alias("validation_end"),
        F.count("*").alias("row_count"),
        F.array(*metric_structs).alias("errors"),
    )
    joined_df = with_overall_scale(
        metrics.join(scales, [*FOLD_KEY, "station_id"], "left"), scales
    )
    return (
        joined_df.select("*", F.inline("errors"))
        .withColumn(
            "mase", F.try_divide("mae", F.coalesce("mase_scale", "overall_scale"))
        )
        .select(*BACKTEST_METRICS.names)
    )


def summarize_model_metrics(metrics: DataFrame) -> DataFrame:
    """Average the overall metrics per horizon and model, weighting folds equally."""
    overall_df = metrics.filter(F.col("scope") == "overall")
    return overall_df.groupBy("horizon_hours", "model").agg(
        *(F.avg(m).alias(m) for m in METRICS)
    )


def with_improvement(
    wide_df: DataFrame, model_col: str, naive_cols: Sequence[str]
) -> DataFrame:
    """Add the lowest error in ``naive_cols`` and the percent improvement of ``model_col`` on it."""
    best_naive_mae = F.array_min(F.array(*naive_cols))
    improvement = F.try_divide(
        100 * (best_naive_mae - F.col(model_col)), best_naive_mae
    )
    return wide_df.withColumns(
        {"best_naive_mae": best_naive_mae, "improvement_pct": improvement}
    )


def pivot_mae_by_horizon(
    summary: DataFrame, model: str, naive_models: Sequence[str]
) -> DataFrame:
    """Pivot the MAE from ``summarize_model_metrics`` to one column per model."""
    wide_df = (
        summary.groupBy("horizon_hours")
        .pivot("model", [model, *naive_models])
        .max("mae")
    )
    return with_improvement(wide_df, model, naive_models)


def compute_station_mae(metrics: DataFrame, model: str, horizon: int) -> DataFrame:
    """Compute the MAE per station for one model and horizon, weighting folds equally."""
    is_selected = (F.col("model") == model) & (F.col("horizon_hours") == horizon)
    fold_metrics = metrics.filter(is_selected & (F.col("scope") == "station"))
    return fold_metrics.groupBy("station_id").agg(F.avg("mae").alias("mae"))


def rank_stations(station_mae: DataFrame) -> DataFrame:
    """Add a 1-based ``error_rank`` by ascending ``mae``, breaking ties by lowest station ID."""
    return with_global_rank(
        station_mae, [round_float_noise("mae"), "station_id"], "error_rank"
    )


def get_median_station(ranked_df: DataFrame) -> str | None:
    """Return the ID of the median station from ``rank_stations``, or None for empty input.

    With an even number of stations, the better-ranked of the middle two is returned.
    """
    median_row = get_median_row(ranked_df, "error_rank").first()
    return median_row["station_id"] if median_row else None
