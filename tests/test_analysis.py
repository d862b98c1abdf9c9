from datetime import datetime, timedelta

import pytest

from airtide.operators import analysis, exploration, network
from airtide.schemas import VALUE_FIELDS
from airtide.sources.tables import create_literal_table
from tests.builders import (
    make_station,
    stations,
    collect_sorted_tuples,
    make_wide_line,
    make_wide_records,
)

MONDAY = datetime(2024, 2, 5, 0, 30)


def make_levels_df(spark, *rows):
    timestamped_rows = [
        (station_id, MONDAY + timedelta(hours=hour), value)
        for station_id, hour, value in rows
    ]
    schema = "station_id string, measured_at timestamp_ntz, no2_level double"
    return create_literal_table(spark, timestamped_rows, schema)


def test_imputes_gaps_with_cross_station_mean_excluding_skipped_dst_hour(spark):
    tens = dict.fromkeys(VALUE_FIELDS, "10")
    zeros = dict.fromkeys(VALUE_FIELDS, "0")
    records_df = make_wide_records(
        spark,
        make_wide_line("a", "2024-03-31", **tens | {"h03": "9000", "v01": "N"}),
        make_wide_line("b", "2024-03-31", **zeros | {"h02": "-14"}),
        make_wide_line("b", "2024-04-01", **zeros),
    )
    temperature_rows = [
        ("2024-03-31", 0, 4.0),
        ("2024-03-31", 0, 6.0),
        ("2024-3-31", 1, 7.0),
    ]
    temperature_rows += [("2024-03-30", 25, 8.0), (None, 0, 9.0)]
    temperatures_df = create_literal_table(
        spark, temperature_rows, "local_date string, local_hour int, temp_c double"
    )
    clean_df = analysis.build_clean_table(
        records_df, temperatures_df, stations(spark, "a")
    )
    assert clean_df.count() == 23 + 23 + 24
    assert collect_sorted_tuples(
        clean_df.filter("hour(measured_at) < 2"), *clean_df.columns[:6]
    ) == [
        ("a", datetime(2024, 3, 31, 0, 30), 10, False, 5, "Site a"),
        ("a", datetime(2024, 3, 31, 1, 30), 10, False, None, "Site a"),
        ("b", datetime(2024, 3, 31, 0, 30), 9, True, 5, None),
        ("b", datetime(2024, 3, 31, 1, 30), -14, False, None, None),
        ("b", datetime(2024, 4, 1, 0, 30), None, True, None, None),
        ("b", datetime(2024, 4, 1, 1, 30), None, True, None, None),
    ]


def test_top_periods_breaks_ties_by_ascending_label(spark):
    null_rows = [("a", 4, None), ("a", 24 + 1, None)]
    levels_df = make_levels_df(
        spark, ("a", 5, 0.1), ("b", 5, 0.2), ("a", 3, 0.15), *null_rows
    )
    top_df = exploration.top_periods(levels_df, {"hour": 4, "date": 2})
    assert collect_sorted_tuples(top_df, "profile", "top_rank", "period_label") == [
        ("date", 1, "2024-02-05"),
        ("hour", 1, "03"),
        ("hour", 2, "04"),
        ("hour", 3, "05"),
    ]


def test_station_ranked_both_highest_and_lowest_appears_once_in_monthly_means(spark):
    levels_df = make_levels_df(
        spark, ("a", 0, 1.0), ("b", 0, 5.0), ("c", 0, 5.0), ("unlisted", 0, 99.0)
    )
    stations_df = stations(
        spark,
        *(make_station(station_id, station_name="Shared") for station_id in "abc")
    )
    daily_totals_df = exploration.station_daily_totals(levels_df)
    extremes_df = exploration.rank_extreme_stations(
        exploration.station_means(daily_totals_df, stations_df)
    )
    assert collect_sorted_tuples(
        extremes_df, "extreme", "extreme_rank", "station_id"
    ) == [
        ("highest", 1, "c"),
        ("highest", 2, "b"),
        ("lowest", 1, "a"),
        ("lowest", 2, "b"),
    ]
    monthly_means_df = exploration.monthly_means(daily_totals_df, extremes_df)
    assert collect_sorted_tuples(
        monthly_means_df, "station_id", "month_of_year", "row_count"
    ) == [(station_id, 2, 1) for station_id in "abc"]


def test_peak_hours_apply_on_weekends_and_unmatched_stations_have_null_type(spark):
    saturday_offset = 5 * 24
    levels_df = make_levels_df(
        spark,
        ("a", 9, 1.0),
        ("a", 10, 2.0),
        ("a", saturday_offset + 17, 3.0),
        ("x", 6, 4.0),
    )
    assert collect_sorted_tuples(
        exploration.compare_traffic_periods(levels_df, stations(spark, "a")).drop(
            "row_count"
        )
    ) == [
        (None, "Weekday", "Non-Peak", 4, 4),
        ("roadside", "Weekday", "Non-Peak", 2, 2),
        ("roadside", "Weekday", "Peak", 1, 1),
        ("roadside", "Weekend", "Peak", 3, 3),
    ]


def test_split_boundaries_use_double_arithmetic_and_unseen_weekday_predicts_null(spark):
    levels_df = make_levels_df(spark, *(("a", hour, float(hour)) for hour in range(90)))
    split_df = network.with_chronological_split(network.build_network_series(levels_df))
    assert collect_sorted_tuples(
        split_df.groupBy("split_name", "variant_split_name").count()
    ) == [
        ("test", "test", 9),
        ("train", "train", 62),
        ("validation", "test", 1),
        ("validation", "validation", 18),
    ]
    training_df = network.select_split(split_df, "train")
    validation_df = network.select_split(split_df, "validation")
    predictions_df = network.with_weekday_mean(validation_df, training_df, "p").select(
        "day_name", "p"
    )
    assert collect_sorted_tuples(predictions_df.distinct()) == [
        ("Thursday", None),
        ("Wednesday", pytest.approx(54.5)),
    ]
