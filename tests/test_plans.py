"""Physical plan checks that ensure the jobs scale to very large, skewed tables."""

import re

import pytest
from pyspark.sql import functions as F
from airtide.operators import joins, layers, series
from airtide.plans import (
    analysis,
    features,
    ingestion,
    monitoring,
    quality,
    trends,
    warehouse,
)
from tests.builders import make_hourly_readings_df, stations, collect_sorted_tuples

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def plan_of(capsys, configure):
    configure(NO_BROADCAST_CONF | {"spark.sql.maxMetadataStringLength": "1000"})

    def get_physical_plan(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return get_physical_plan


def extract_shuffle_keys(plan: str) -> list[tuple[str, ...]]:
    exchanges = re.findall(r"Exchange hashpartitioning\((.*), \d+\),", plan)
    return [tuple(re.findall(r"(\w+)#\d+", keys)) for keys in exchanges]


@pytest.mark.parametrize(
    "query",
    [
        warehouse.station_hourly,
        warehouse.station_daily,
        quality.check_relationship,
        quality.outage_runs,
        features.feature_frame,
        features.leakage_audit,
        monitoring.matured_forecast_metrics,
        trends.seasonal_decomposition,
        ingestion.normalize_readings,
    ],
    ids=lambda query: query.__name__,
)
def test_plan_avoids_broadcasts_single_partition_shuffles_and_python_udfs(
    spark, small_tables, plan_of, query
):
    plan = plan_of(query(spark, small_tables))
    assert not re.search("Broadcast|Cartesian|Python|MapInArrow", plan)
    # A single-partition exchange is only allowed for the partial results of a global aggregate.
    assert not re.search(
        r"Exchange SinglePartition.*\n(?!.*Aggregate\(keys=\[\])", plan
    )


def test_feature_windows_share_one_shuffle_of_hourly_rows(spark, small_tables, plan_of):
    plan = plan_of(features.history_features(spark, small_tables))
    assert sorted(key[1:] for key in extract_shuffle_keys(plan)) == [
        (),
        ("block",),
        ("hour",),
    ]
    assert "source_file" not in plan


@pytest.mark.parametrize("query", [features.hourly_panel, features.feature_frame])
def test_station_spans_are_reused_without_rescanning_readings(
    spark, small_tables, plan_of, query
):
    assert plan_of(query(spark, small_tables)).count("no2_readings.parquet") == 1


def test_readings_are_deduplicated_by_station_and_date(spark, small_tables, plan_of):
    plan = plan_of(ingestion.normalize_readings(spark, small_tables))
    assert extract_shuffle_keys(plan) == [("station_id", "local_date")]


def test_unused_window_columns_are_pruned(spark, small_tables, plan_of):
    assert "no2_roll" not in plan_of(features.feature_coverage(spark, small_tables))


def test_daily_mart_prunes_columns_and_avoids_sort_aggregate(
    spark, small_tables, plan_of
):
    plan = plan_of(warehouse.station_daily(spark, small_tables))
    assert not re.search("source_file|SortAggregate", plan)
    assert "partial_max_by" in plan


def test_stage_loads_shuffles_by_week_before_sorting(spark, plan_of):
    plan = plan_of(
        layers.stage_loads(make_hourly_readings_df(spark, a={0: 1.0, 1: 2.0}))
    )
    assert extract_shuffle_keys(plan) == [("station_id", "_week")]
    assert "Sort" not in plan.partition("Exchange")[2]


def test_missing_levels_prunes_validity_flag_columns(spark, small_tables, plan_of):
    plan = plan_of(analysis.missing_levels(spark, small_tables))
    assert "h24:string" in plan
    assert "v01" not in plan


def test_forecast_scoring_pushes_down_time_filter(spark, small_tables, plan_of):
    plan = plan_of(monitoring.matured_forecast_metrics(spark, small_tables))
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(observed_at,", plan)


def test_window_partition_size_is_bounded_for_long_histories(spark):
    long_history_df = make_hourly_readings_df(spark, a={0: 1.0, 200_000: 2.0})
    block_sizes_df = (
        series.build_dense_blocks(long_history_df, before=168, after=72)
        .groupBy(*series.BLOCK_KEY)
        .count()
    )
    assert (
        block_sizes_df.agg(F.max("count")).first()[0] == series.BLOCK_HOURS + 168 + 72
    )


@pytest.mark.parametrize("how", ["left", "left_anti"])
def test_skewed_join_is_salted_when_dimension_is_too_large_to_broadcast(
    spark, configure, plan_of, monkeypatch, how
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    station_id = F.when(F.col("id") % 5 > 0, "hot").otherwise(
        F.col("id").cast("string")
    )
    skewed_df = spark.range(0, 10_000, numPartitions=40).select(
        station_id.alias("station_id")
    )
    stations_df = stations(spark, "hot" if how == "left" else "0", "5")
    broadcast_df = joins.join_dimension(skewed_df, stations_df, "station_id", how)
    assert "Broadcast" in plan_of(broadcast_df)

    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 10)
    salted_df = joins.join_dimension(skewed_df, stations_df, "station_id", how)
    assert "Broadcast" not in plan_of(salted_df)
    assert collect_sorted_tuples(salted_df) == collect_sorted_tuples(broadcast_df)
    partition_sizes = collect_sorted_tuples(
        salted_df.groupBy(F.spark_partition_id()).count(), "count"
    )
    assert max(partition_sizes) < (3_500,)
