"""Check that the number of rows sorted per task is bounded. All test data is synthetic."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from airtide import sizing
from airtide.jobs import ingestion
from airtide.operators import layers
from tests import builders
from tests.builders import RUN_TIME, load, make_readings_df, collect_sorted_tuples

ROWS_PER_TASK = 200
# Hash partitioning is uneven, so some tasks exceed the target row count.
MAX_ROWS = 3 * ROWS_PER_TASK
STATIONS = [f"{station_number:04d}" for station_number in range(300)]
READING_COUNT = 24 * len(STATIONS)
LINES = [builders.make_wide_line(station_id) for station_id in STATIONS]


@pytest.fixture(autouse=True)
def small_tasks(configure, monkeypatch):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", ROWS_PER_TASK)


def make_one_day_readings_df(spark):
    return make_readings_df(
        spark,
        *(
            load(station_id, hour, 1.0)
            for station_id in STATIONS
            for hour in range(-24, 0)
        ),
    )


def assert_small_files(folder, expected_row_count: int):
    row_counts = [
        pq.read_metadata(file).num_rows for file in Path(folder).rglob("part-*.parquet")
    ]
    assert sum(row_counts) == expected_row_count
    assert max(row_counts) < MAX_ROWS


def test_yearly_ingestion_limits_rows_sorted_per_task(spark, store):
    files_df = builders.landed_files(
        spark, builders.make_landed_file(1, "a.csv", builders.build_csv_text(*LINES))
    )
    ingestion.ingest_readings(store, files_df, RUN_TIME, [2024], upsert=False)
    assert_small_files(store.readings_by_year.path, READING_COUNT)


def test_sized_for_restores_session_config_on_error(spark):
    original_conf = spark.conf.getAll
    with pytest.raises(KeyError), sizing.sized_for(spark, READING_COUNT):
        assert spark.conf.getAll != original_conf
        raise KeyError
    assert spark.conf.getAll == original_conf


def test_stage_loads_limits_rows_per_task(spark):
    staged_df = layers.stage_loads(make_one_day_readings_df(spark))
    partition_sizes = [
        size
        for (size,) in collect_sorted_tuples(
            staged_df.groupBy(F.spark_partition_id()).count(), "count"
        )
    ]
    assert sum(partition_sizes) == READING_COUNT
    assert max(partition_sizes) < MAX_ROWS
