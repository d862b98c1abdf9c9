import random
from collections import defaultdict
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql import functions as F

from airtide.operators import statistics, trends
from airtide.operators.ranking import get_median_row, with_global_rank
from airtide.plans import trends as queries
from airtide.plans.warehouse_sql import OBSERVATION_FACTS, STATION_DAILY
from airtide.sources.tables import create_literal_table
from tests.builders import at_hour, collect_dicts, collect_sorted_tuples
from tests.compare import run_sql

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def test_global_ranks_are_consecutive_across_partitions(spark, configure):
    configure(NO_COALESCE_CONF)
    values = random.Random(1).sample(range(10_000), 500)
    ranked_df = with_global_rank(
        create_literal_table(spark, zip(values), "v int"), [F.desc("v")], "rank"
    )
    expected = [
        (v, rank, 500) for rank, v in enumerate(sorted(values, reverse=True), start=1)
    ]
    assert collect_sorted_tuples(ranked_df) == expected[::-1]
    assert collect_sorted_tuples(get_median_row(ranked_df, "rank")) == [expected[249]]
    assert with_global_rank(
        ranked_df.select("v").filter("v < 0"), ["v"], "rank"
    ).isEmpty()


def test_regression_drops_nulls_pairwise_and_returns_null_correlation_for_constants(
    spark,
):
    rows = [
        (1, 3, 0.1, None),
        (2, 5, 0.1, None),
        (4, 9, 0.1, 1),
        (None, 0, 9.0, None),
    ] * 7
    schema = "x double, y double, flat double, rare double"
    df = create_literal_table(spark, rows, schema).repartition(5)
    pairs = [("x", "y"), ("x", "flat"), ("flat", "x"), ("rare", "y")]
    assert collect_sorted_tuples(statistics.compute_pairwise_regression(df, pairs)) == [
        ("flat", "x", 21, None, None, None),
        ("rare", "y", 7, None, None, None),
        pytest.approx(("x", "flat", 21, 0, 0.1, None)),
        pytest.approx(("x", "y", 21, 2, 1, 1)),
    ]


def test_describe_columns_returns_nulls_for_too_few_values(spark):
    df = create_literal_table(
        spark, [(4, None), (None, None)], "one double, none double"
    )
    assert collect_sorted_tuples(statistics.describe_columns(df, df.columns)) == [
        ("none", 0, 2, *[None] * 7),
        ("one", 1, 1, 4, None, 4, 4, 4, 4, 4),
    ]


def test_boxplot_quartiles_are_within_rank_error_tolerance(spark, medium_tables):
    groups = run_sql(
        medium_tables,
        f"""
        SELECT station_type, hour(timezone('Europe/Brussels', observed_at)) AS local_hour,
               list(no2_ug_m3 ORDER BY no2_ug_m3) AS levels
        FROM ({OBSERVATION_FACTS}) WHERE no2_ug_m3 IS NOT NULL GROUP BY ALL
        """,
    )
    levels_by_group = {
        (row["station_type"], row["local_hour"]): row["levels"]
        for row in groups.to_pylist()
    }
    boxplots = collect_dicts(queries.approx_hourly_boxplots(spark, medium_tables))
    assert len(boxplots) == len(levels_by_group)
    for boxplot in boxplots:
        levels = levels_by_group[boxplot["station_type"], boxplot["local_hour"]]
        count = len(levels)
        assert boxplot["value_count"] == count
        assert (boxplot["min_no2"], boxplot["max_no2"]) == (levels[0], levels[-1])
        for name, probability in statistics.QUARTILES.items():
            ranks = np.flatnonzero(np.array(levels) == boxplot[name]) + 1
            assert np.abs(ranks - probability * count).min() <= 0.002 * count + 1


def make_alternating_means(daily_rows: list[tuple]) -> tuple[dict, int]:
    offsets = defaultdict(float)
    for iteration in range(1, 21):
        by_day, by_station = defaultdict(list), defaultdict(list)
        for station_id, day, value in daily_rows:
            by_day[day].append(value - offsets[station_id])
        levels = {day: fmean(values) for day, values in by_day.items()}
        for station_id, day, value in daily_rows:
            by_station[station_id].append(value - levels[day])
        previous_offsets, offsets = offsets, {
            station_id: fmean(values) for station_id, values in by_station.items()
        }
        if all(
            abs(offsets[station_id] - previous_offsets[station_id]) <= 0.01
            for station_id in offsets
        ):
            break
    return levels, iteration


def test_adjusted_levels_match_reference_implementation(spark, small_tables):
    sql = f"""
    SELECT station_id, observed_date, avg_no2_ug_m3 FROM ({STATION_DAILY})
    WHERE avg_no2_ug_m3 IS NOT NULL
    """
    daily_rows = [tuple(row.values()) for row in run_sql(small_tables, sql).to_pylist()]
    expected_levels, expected_iterations = make_alternating_means(daily_rows)
    actual_rows = collect_dicts(queries.adjusted_daily_trend(spark, small_tables))
    assert {
        row["observed_date"]: row["adjusted_mean"] for row in actual_rows
    } == pytest.approx(expected_levels)
    assert {row["rounds"] for row in actual_rows} == {expected_iterations}


def test_new_high_pollution_station_does_not_bias_adjusted_level(spark):
    daily_rows = [
        (station_id, at_hour(24 * day), 10.0)
        for station_id in "abc"
        for day in range(4)
    ]
    daily_rows += [("dirty", at_hour(24 * day), 50.0) for day in (1, 2, 3)]
    schema = "station_id string, observed_date timestamp, avg_no2_ug_m3 double"
    daily_df = create_literal_table(
        spark, [*daily_rows, ("silent", at_hour(0), None)], schema
    )
    _, counts, raw_means, adjusted_means, iterations = zip(
        *collect_sorted_tuples(trends.estimate_adjusted_levels(daily_df))
    )
    assert (counts, raw_means) == ((3, 4, 4, 4), (10, 20, 20, 20))
    assert max(adjusted_means) - min(adjusted_means) < 0.01
    assert iterations[0] == make_alternating_means(daily_rows)[1] < 20
