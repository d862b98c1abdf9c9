"""Check how many times each row is shuffled by the jobs that update stored tables."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from airtide import schemas
from airtide.functions.clock import utc_date
from airtide.jobs import ingestion
from airtide.operators import layers
from airtide.sources import stored
from airtide.streaming import forecast_errors, marts
from airtide.streaming.runner import read_stream
from tests.builders import (
    at_hour,
    load,
    make_readings_df,
    stations,
    table,
    collect_sorted_tuples,
    make_weather_df,
)
from tests.traffic import traffic

HOURS = 1_200


@pytest.fixture(autouse=True)
def nothing_is_small(configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})


def make_readings_version(spark, value: float):
    """Build hourly readings for one station, using ``value`` as both measurement and load time."""
    return make_readings_df(
        spark, *(load("a", hour, value, loaded=value) for hour in range(HOURS))
    )


def read_batches_as_stream(spark, folder, *batches):
    for batch_df in batches:
        batch_df.coalesce(1).write.mode("append").parquet(str(folder))
    return read_stream(spark, folder, batches[0].schema, files_per_batch=1)


def test_hourly_stream_shuffles_affected_rows_once_per_batch(spark, store, tmp_path):
    stream = read_batches_as_stream(
        spark,
        tmp_path / "loads",
        make_readings_version(spark, 2.0),
        make_readings_version(spark, 1.0),
    )
    static_dfs = stations(spark, "a"), make_weather_df(spark, {0: 5.0})
    with traffic(spark) as metrics:
        marts.start_station_hours_stream(store, stream, *static_dfs).awaitTermination()
    assert (
        collect_sorted_tuples(marts.station_hours_table(store).read(), "no2_ug_m3")
        == [(2.0,)] * HOURS
    )
    assert metrics["shuffleWriteRecords"] < 3.2 * HOURS


def test_large_partition_is_merged_by_multiple_tasks(
    spark, store, configure, monkeypatch
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    monkeypatch.setattr(stored, "ROWS_PER_PIECE", 100)
    for value in (2.0, 1.0):
        store.readings.merge(
            make_readings_version(spark, value), layers.current_readings
        )
    assert collect_sorted_tuples(store.readings.read()) == collect_sorted_tuples(
        make_readings_version(spark, 2.0), *schemas.READINGS.names
    )
    assert len(list(Path(store.readings.folders()["2024-01-01"]).glob("*.parquet"))) > 3


def test_seed_and_upsert_each_shuffle_stored_rows_once(spark, store):
    with traffic(spark) as metrics:
        ingestion.seed_store(store, make_readings_version(spark, 1.0))
        store.readings.upsert(
            make_readings_df(spark, load("a", 0, None), load("a", HOURS - 1, None))
        )
    assert collect_sorted_tuples(store.readings.read(), "no2_ug_m3") == [
        (None,)
    ] * 2 + [(1.0,)] * (HOURS - 2)
    assert metrics["shuffleWriteRecords"] < 2.2 * HOURS


def test_daily_stream_shuffles_hourly_rows_only_on_write(spark, store, tmp_path):
    stream = read_batches_as_stream(
        spark,
        tmp_path / "loads",
        make_readings_version(spark, 1.0),
        make_readings_version(spark, 2.0),
    )
    with traffic(spark) as metrics:
        marts.start_station_days_stream(
            store, stream, stations(spark, "a")
        ).awaitTermination()
    daily_rows = collect_sorted_tuples(
        marts.station_days_table(store).read(), "observed_hours", "min_no2_ug_m3"
    )
    assert daily_rows == [(24, 2.0)] * (HOURS // 24)
    assert metrics["shuffleWriteRecords"] < 4 * HOURS


def test_readings_in_months_without_forecasts_are_shuffled_once(spark, store, tmp_path):
    forecast_row = {
        "station_id": "a",
        "horizon_hours": 1,
        "model_version": "v",
        "generated_at": at_hour(0),
    }
    forecast_row |= {
        "prediction_created_at": at_hour(HOURS - 2),
        "target_at": at_hour(HOURS - 1),
    }
    forecasts_df = table(
        spark, schemas.FORECASTS, [forecast_row | {"predicted_no2_ug_m3": 4.0}]
    )
    forecasts_stream = read_batches_as_stream(
        spark, tmp_path / "forecasts", forecasts_df
    )
    readings_stream = read_batches_as_stream(
        spark, tmp_path / "loads", make_readings_version(spark, 1.0)
    )
    with traffic(spark) as metrics:
        forecast_errors.start_forecast_errors_stream(
            store, forecasts_stream, readings_stream
        ).awaitTermination()
    assert collect_sorted_tuples(
        forecast_errors.forecast_errors_table(store).read(), "abs_error"
    ) == [(3.0,)]
    assert metrics["shuffleWriteRecords"] < 1.5 * HOURS


def test_batch_upsert_overwrites_newer_loads_in_one_shuffle(spark, store):
    batches = [
        make_readings_version(spark, 3.0),
        make_readings_version(spark, 2.0).union(make_readings_version(spark, 1.0)),
    ]
    with traffic(spark) as metrics:
        assert ingestion.upsert_batches(store, batches) == [HOURS, 2 * HOURS]
    assert collect_sorted_tuples(store.readings.read(), "no2_ug_m3") == [(2.0,)] * HOURS
    assert metrics["shuffleWriteRecords"] < 4.2 * HOURS


def test_large_partition_does_not_split_days_across_files(
    spark, store, configure, monkeypatch
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    monkeypatch.setattr(stored, "ROWS_PER_PIECE", 100)
    ingestion.seed_store(store, make_readings_version(spark, 1.0))
    day_files_df = store.readings.read().select(
        utc_date("observed_at"), F.input_file_name()
    )
    assert day_files_df.distinct().count() == HOURS // 24
