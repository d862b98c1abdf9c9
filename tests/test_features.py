import random

import numpy as np
import pandas as pd
import pytest

from airtide.errors import MissingDataError, SchemaError
from airtide.operators import feature_audits, features, series
from airtide.operators.features import TARGET, FeatureSpec
from airtide.operators.panel import build_panel, get_first_origins
from airtide.schemas import ORIGIN_COLUMN
from airtide.sources.tables import create_literal_table
from tests.builders import (
    START,
    at_hour,
    make_hourly_readings_df,
    load,
    make_readings_df,
    collect_dicts,
    make_station,
    stations,
    collect_sorted_tuples,
)
from tests.traffic import traffic

DAY_AHEAD_SPEC = FeatureSpec(horizons=(24,))


def make_linear_series(end_hour: int, without=(), start_hour: int = 0) -> dict:
    return {
        hour: float(hour) for hour in range(start_hour, end_hour) if hour not in without
    }


def build_training_rows(readings_df, stations_df, spec=DAY_AHEAD_SPEC):
    return features.build_feature_rows(
        features.build_complete_origins(readings_df, stations_df, spec), spec
    )


def test_panel_averages_duplicates_and_preserves_gaps_and_unmatched_stations(spark):
    readings_df = make_readings_df(
        spark,
        load("a", -1, None),
        load("a", 0, 10.0),
        load("a", 0, 20.0, validity="N"),
        load("a", 1, float("nan")),
        load("a", 2, -1.0),
        load("unlisted", 5, 1.0),
        load("silent", 5, None),
    )
    panel_df = build_panel(readings_df, stations(spark, "a", "silent").drop("latitude"))
    assert collect_sorted_tuples(panel_df) == [
        ("a", at_hour(0), 15, "roadside", 500, -4, None),
        ("a", at_hour(1), None, "roadside", 500, -4, None),
        ("a", at_hour(2), -1, "roadside", 500, -4, None),
        ("unlisted", at_hour(5), 1, "unknown", None, None, None),
    ]


def test_panel_raises_on_missing_readings_or_columns(spark):
    with pytest.raises(MissingDataError):
        build_panel(make_readings_df(spark, load("a", 0, None)), stations(spark))
    with pytest.raises(SchemaError, match="observed_at"):
        build_panel(make_readings_df(spark).drop("observed_at"), stations(spark))


@pytest.mark.parametrize("horizons", [(0,), (24, -1), ()])
def test_horizons_must_be_positive(horizons):
    with pytest.raises(ValueError, match="horizons"):
        FeatureSpec(horizons=horizons)


def test_features_precede_forecast_origin_and_target_follows_it(spark):
    rows = collect_dicts(
        build_training_rows(
            make_hourly_readings_df(spark, a=make_linear_series(500)),
            stations(spark, "a"),
        ).orderBy(ORIGIN_COLUMN)
    )
    assert len(rows) == 500 - 168 - 24
    expected = {
        ORIGIN_COLUMN: at_hour(168),
        "no2_lag_1h": 167,
        "no2_lag_168h": 0,
        "no2_roll_mean_3h": 166,
        "no2_roll_std_3h": 1,
        "no2_roll_mean_168h": 83.5,
        "target_at": at_hour(192),
        TARGET: 192,
        "baseline_24h": 168,
        "baseline_168h": 24,
    }
    assert {name: rows[0][name] for name in expected} == expected
    assert len(DAY_AHEAD_SPEC.inputs) == 25


def test_missing_hour_drops_following_week_and_missing_attribute_drops_station(spark):
    readings_df = make_hourly_readings_df(
        spark,
        a=make_linear_series(500, without=[250]),
        flat=make_linear_series(500),
        unlisted=make_linear_series(500),
    )
    stations_df = stations(
        spark,
        make_station("a", station_type=None),
        make_station("flat", altitude_m=None),
    )
    rows = collect_sorted_tuples(
        build_training_rows(readings_df, stations_df, FeatureSpec((1, 24))),
        *features.ROW_KEY,
    )
    week_after_gap = range(251, 419)
    assert rows == [
        *(
            (1, "a", at_hour(t))
            for t in range(168, 499)
            if t not in (249, *week_after_gap)
        ),
        *(
            (24, "a", at_hour(t))
            for t in range(168, 476)
            if t not in (226, 250, *week_after_gap)
        ),
    ]


@pytest.mark.parametrize("block_hours", [7, 100])
def test_blockwise_features_match_full_series_reference(
    spark, monkeypatch, block_hours
):
    monkeypatch.setattr(series, "BLOCK_HOURS", block_hours)
    spec = FeatureSpec(
        horizons=(2, 9), lags=(1, 30), windows=(2, 5, 13), periods=(4, 6)
    )
    rng = random.Random(block_hours)
    hours = [h for h in range(-5, 900) if rng.random() > 0.03 and not 300 < h < 620]
    values = {hour: 1e6 + rng.random() for hour in hours}

    origins_df = features.explode_horizons(
        features.build_window_features(make_hourly_readings_df(spark, a=values), spec),
        spec,
    )
    actual_pdf = (
        origins_df.where("horizon_hours = 9")
        .orderBy(ORIGIN_COLUMN)
        .toArrow()
        .to_pandas()
    )
    y = pd.Series(values).reindex(range(hours[0], hours[-1] + 1))
    expected = {name: y.shift(lag) for lag, name in spec.lag_columns.items()}
    for window_size in spec.windows:
        lagged_pdf = pd.concat([y.shift(lag + 1) for lag in range(window_size)], axis=1)
        expected[spec.mean_columns[window_size]] = lagged_pdf.mean(axis=1, skipna=False)
        expected[spec.deviation_columns[window_size]] = lagged_pdf.std(
            axis=1, skipna=False
        )
    assert list(actual_pdf["has_history"]) == list(
        pd.DataFrame(expected).notna().all(axis=1)
    )
    expected |= {
        TARGET: y.shift(-9),
        "baseline_4h": y.shift(3),
        "baseline_6h": y.shift(3),
    }
    assert list(actual_pdf[ORIGIN_COLUMN]) == [at_hour(hour) for hour in y.index]
    for name, column in expected.items():
        np.testing.assert_allclose(
            actual_pdf[name], column, rtol=0, atol=1e-8, err_msg=name
        )

    gaps = [(a, b) for a, b in zip(hours, hours[1:]) if b - a > 1]
    outages = collect_sorted_tuples(
        series.find_outages(make_hourly_readings_df(spark, a=values))
    )
    assert outages == [
        ("a", at_hour(a + 1), at_hour(b - 1), b - a - 1) for a, b in gaps
    ]


def test_rolling_stddev_is_exactly_zero_for_constant_readings(spark):
    flatlined_values = {hour: 0.1 if hour > 5 else 1e9 for hour in range(200)}
    last_row = (
        features.build_window_features(
            make_hourly_readings_df(spark, a=flatlined_values)
        )
        .orderBy(ORIGIN_COLUMN)
        .tail(1)[0]
    )
    assert [last_row[name] for name in FeatureSpec().deviation_columns.values()] == [
        0,
        0,
        0,
    ]


def test_returns_latest_complete_row_within_staleness_limit(spark):
    readings_df = make_hourly_readings_df(
        spark,
        newest=make_linear_series(301),
        limit=make_linear_series(291),
        stale=make_linear_series(290),
        broken=make_linear_series(400, without=[296]),
    )
    stations_df = stations(spark, "newest", "limit", "stale", "broken")
    fresh_df = features.get_latest_fresh_features(
        readings_df, stations_df, FeatureSpec((1, 24)), max_staleness_hours=10
    )
    assert collect_sorted_tuples(
        fresh_df, *features.ROW_KEY, "hours_behind", "no2_lag_1h", "no2_roll_mean_168h"
    ) == [
        (1, "broken", at_hour(296), 4, 295, 211.5),
        (1, "limit", at_hour(290), 10, 289, 205.5),
        (1, "newest", at_hour(300), 0, 299, 215.5),
        (24, "broken", at_hour(295), 5, 294, 210.5),
        (24, "limit", at_hour(290), 10, 289, 205.5),
        (24, "newest", at_hour(300), 0, 299, 215.5),
    ]
    assert TARGET not in fresh_df.columns


@pytest.mark.parametrize("last_reading", [485, 9000])
def test_finds_fresh_features_regardless_of_gap_since_last_complete_week(
    spark, last_reading
):
    readings_df = make_hourly_readings_df(
        spark,
        newest=make_linear_series(301) | {last_reading: 1.0},
        limit=make_linear_series(291),
    )
    stations_df = stations(spark, "newest", "limit")
    fresh_df = features.get_latest_fresh_features(
        readings_df, stations_df, DAY_AHEAD_SPEC, max_staleness_hours=10
    )
    assert collect_sorted_tuples(fresh_df, "station_id", "hours_behind") == [
        ("limit", 10),
        ("newest", 0),
    ]


def test_leakage_audit_passes_and_detects_injected_leak(spark, monkeypatch):
    def run_audit():
        readings_df = make_hourly_readings_df(spark, a=make_linear_series(260))
        stations_df = stations(spark, "a")
        audit_df = feature_audits.audit_leakage(
            readings_df, stations_df, at_hour(200), DAY_AHEAD_SPEC
        )
        return {
            side: tuple(counts) for _, side, *counts in collect_sorted_tuples(audit_df)
        }

    assert run_audit() == {
        "before": (32, 0, 0, 24),
        "at": (1, 0, 1, 1),
        "after": (35, 35, 35, 35),
    }
    monkeypatch.setattr(FeatureSpec, "lag_columns", {0: "no2_lag_1h"})
    assert run_audit()["at"] == (1, 1, 1, 1)


def test_leakage_audit_adds_no_shuffle_beyond_two_feature_builds(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    readings_df = make_hourly_readings_df(
        spark, a=make_linear_series(5_000), b=make_linear_series(5_000)
    )
    stations_df = stations(spark, "a", "b")
    with traffic(spark) as build_metrics:
        row_count = len(collect_dicts(build_training_rows(readings_df, stations_df)))
    with traffic(spark) as audit_metrics:
        audit_rows = collect_dicts(
            feature_audits.audit_leakage(
                readings_df, stations_df, at_hour(200), DAY_AHEAD_SPEC
            )
        )
    assert sum(row["row_count"] for row in audit_rows) == row_count
    assert audit_metrics["shuffleWriteBytes"] < 2.2 * build_metrics["shuffleWriteBytes"]
    assert spark.conf.get("spark.sql.requireAllClusterKeysForCoPartition") == "true"


def test_merges_adjacent_and_overlapping_runs(spark):
    boundary = series.BLOCK_HOURS
    runs = [(0, 9), (2, 3), (5, 5), (10, 10)]
    runs += [(12, boundary - 1), (boundary, boundary + 2), (boundary + 1, boundary + 1)]
    rows = [("a", *run) for run in runs] + [("b", 11, 11)]
    runs_df = create_literal_table(
        spark, rows, "station_id string, first_hour long, last_hour long"
    )
    assert collect_sorted_tuples(series.merge_runs(runs_df)) == [
        ("a", 0, 10),
        ("a", 12, boundary + 2),
        ("b", 11, 11),
    ]


def test_first_origins_match_panel_start_per_station(spark):
    readings_df = make_hourly_readings_df(
        spark, a={0: None, 3: 1.0, 9: 1.0}, unlisted={0: 2.0}
    )
    first_origins_df = get_first_origins(readings_df, stations(spark, "a"))
    assert collect_sorted_tuples(
        first_origins_df, "station_id", ORIGIN_COLUMN, "station_type"
    ) == [
        ("a", at_hour(3), "roadside"),
        ("unlisted", START, "unknown"),
    ]
