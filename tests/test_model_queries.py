"""Tests for the model queries on the sample tables. Tree counts are reduced to keep the tests fast."""

import math
from dataclasses import replace
from statistics import fmean, stdev
from airtide.models.comparison import CANDIDATE_MODELS
from airtide.plans import network, network_sql
from tests.builders import collect_dicts
from tests.compare import run_sql


def keyed(df, *key_columns) -> dict:
    rows = collect_dicts(df)
    rows_by_key = {tuple(row[name] for name in key_columns): row for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def test_candidate_models_have_lower_training_mse_than_weekday_mean(
    spark, small_tables
):
    assert {spec.tree_count for spec in CANDIDATE_MODELS.values()} == {100}
    candidates = {
        name: replace(spec, tree_count=3) for name, spec in CANDIDATE_MODELS.items()
    }
    metrics = keyed(network.model_comparison(spark, small_tables, candidates), "model")
    for name in candidates:
        assert metrics[(name,)]["mae"] <= metrics[(name,)]["rmse"] < math.inf
        assert metrics[(name,)]["train_mse"] < metrics[("weekday_mean",)]["train_mse"]


def test_arima_prediction_intervals_widen_and_cover_at_least_half_of_actuals(
    spark, medium_tables
):
    rows = keyed(network.network_arima(spark, medium_tables), "hours_ahead")
    assert sorted(rows) == [(hours,) for hours in range(1, 73)]
    assert all(
        row["lower_95"] < row["predicted_no2"] < row["upper_95"]
        for row in rows.values()
    )
    observed_rows = [row for row in rows.values() if row["actual_no2"] is not None]
    assert (
        fmean(
            row["lower_95"] <= row["actual_no2"] <= row["upper_95"]
            for row in observed_rows
        )
        >= 0.5
    )
    series = run_sql(
        medium_tables, f"FROM ({network_sql.NETWORK_MEAN}) ORDER BY measured_at"
    )
    training_values = (
        series["no2_level"][: int(0.7 * series.num_rows)].drop_null().to_pylist()
    )
    first_width, last_width = (
        rows[(hours,)]["upper_95"] - rows[(hours,)]["lower_95"] for hours in (1, 72)
    )
    assert first_width < min(last_width, 3 * stdev(training_values))
