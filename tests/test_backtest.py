import pytest
from airtide.operators import monitoring, scoring
from airtide.operators.features import TARGET
from airtide.schemas import ORIGIN_COLUMN
from airtide.sources.tables import create_literal_table
from tests.builders import (
    at_hour,
    forecast,
    make_forecasts_df,
    make_hourly_readings_df,
    load,
    make_readings_df,
    collect_sorted_tuples,
)


def make_origins_df(spark, hours, horizon=72):
    rows = [(horizon, at_hour(hour)) for hour in hours]
    return create_literal_table(
        spark, rows, f"horizon_hours int, {ORIGIN_COLUMN} timestamp"
    )


def test_mase_falls_back_to_overall_scale_for_new_station_but_not_for_zero_scale(spark):
    def make_fold_df(*rows):
        schema = f"horizon_hours int, fold int, {ORIGIN_COLUMN} timestamp, station_id string, "
        schema += f"{TARGET} double, baseline_168h double"
        return create_literal_table(
            spark, [(1, 1, at_hour(0), *row) for row in rows], schema
        )

    training_df = make_fold_df(
        ("a", 5, 3), ("a", 5, 9), ("stuck", 7, 7), ("closed", 0, 9)
    )
    validation_df = make_fold_df(
        ("a", 10, 4), ("stuck", 7, 8), ("new", 1, 3), ("new", 1, 3)
    )
    scales_df = scoring.compute_mase_scales(training_df)
    metrics_df = scoring.compute_backtest_metrics(
        validation_df, scales_df, {"weekly": "baseline_168h"}
    )
    assert collect_sorted_tuples(
        metrics_df, "scope", "station_id", "row_count", "mae", "mase"
    ) == [
        ("overall", None, 4, 2.75, 2.75 / 4),
        ("station", "a", 1, 6, 2),
        ("station", "new", 2, 2, 0.5),
        ("station", "stuck", 1, 1, None),
    ]


def test_only_the_latest_run_of_a_matured_forecast_is_scored(spark):
    forecasts_df = make_forecasts_df(
        spark,
        forecast("a", 0, 1, 99.0),
        *[forecast("a", 0, 1, 12.0, generated=1)] * 2,
        forecast("a", 1, 1, 5.0),
        forecast("b", 0, 1, 5.0),
    )
    readings_df = make_readings_df(
        spark, load("a", 1, 5.0), load("a", 1, 15.0, validity="N"), load("a", 2, None)
    )
    metrics_df = monitoring.compute_matured_metrics(forecasts_df, readings_df)
    assert collect_sorted_tuples(
        metrics_df, "station_id", "forecast_count", "matured_count", "mae"
    ) == [
        (None, 3, 1, 2),
        ("a", 2, 1, 2),
        ("b", 1, 0, None),
    ]


def test_model_versions_are_weighted_equally_and_improvement_is_null_for_perfect_baseline(
    spark,
):
    readings_df = make_hourly_readings_df(spark, a=dict.fromkeys(range(200), 10.0))
    default_version_rows = [
        forecast("a", origin, 24, 11.0) for origin in range(150, 160)
    ]
    forecasts_df = make_forecasts_df(
        spark, *default_version_rows, forecast("a", 150, 24, 15.0, version="v2")
    )
    station_mae_df = monitoring.compute_station_mae(
        monitoring.get_matured_forecasts(forecasts_df, readings_df, 24)
    )
    assert collect_sorted_tuples(station_mae_df) == [("a", 2, 3)]
    assert collect_sorted_tuples(
        monitoring.compare_with_baselines(forecasts_df, readings_df)
    ) == [(24, 3, 0, 0, 0, None)]
