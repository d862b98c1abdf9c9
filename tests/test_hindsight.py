"""Tests for point-in-time features, reconstructed as of each published forecast run."""

import statistics

import pytest

from airtide.operators.hindsight import build_point_in_time_features
from airtide.sources.tables import create_literal_table
from tests.builders import at_hour, load, make_readings_df, collect_sorted_tuples
from tests.traffic import traffic

RUNS_SCHEMA = (
    "station_id string, prediction_created_at timestamp, generated_at timestamp"
)


def test_runs_are_not_shuffled_once_per_lookback_hour(spark):
    readings = [load("a", hour, float(hour), loaded=hour + 1) for hour in range(900)]
    origins = range(168, 900)
    runs_df = create_literal_table(
        spark, [("a", at_hour(hour), at_hour(hour)) for hour in origins], RUNS_SCHEMA
    )
    with traffic(spark) as metrics:
        features_df = build_point_in_time_features(
            runs_df, make_readings_df(spark, *readings)
        )
        actual = collect_sorted_tuples(
            features_df, "no2_lag_168h", "no2_roll_mean_168h", "known_hours"
        )
    assert actual == [(hour - 168, hour - 84.5, 168) for hour in origins]
    assert 0 < metrics["shuffleWriteRecords"] < 3 * (len(readings) + len(origins))


def test_each_rerun_uses_readings_loaded_as_of_its_generation_time(spark):
    readings = [
        load("a", 7, 1.0, loaded=8),
        load("a", 8, 2.0, loaded=10),
        load("a", 6, None, loaded=7),
    ]
    readings += [load("a", 9, 4.0, loaded=11), *[load("a", 8, 8.0, loaded=12)] * 2]
    runs = [("a", at_hour(10), at_hour(hour)) for hour in (10, 11, 12)] + [
        ("silent", at_hour(10), at_hour(10))
    ]
    features_df = build_point_in_time_features(
        create_literal_table(spark, runs, RUNS_SCHEMA),
        make_readings_df(spark, *readings),
    )
    columns = [
        "known_hours",
        "late_hours",
        "revised_hours",
        "no2_lag_2h",
        "no2_roll_std_3h",
    ]
    assert [
        row[2:]
        for row in collect_sorted_tuples(
            features_df, "station_id", "generated_at", *columns
        )
    ] == [
        (2, 1, 1, 2.0, None),
        (3, 0, 1, 2.0, pytest.approx(statistics.stdev([1, 2, 4]))),
        (3, 0, 0, 6.0, pytest.approx(statistics.stdev([1, 6, 4]))),
        (0, 0, 0, None, None),
    ]
