from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from airtide.errors import (
    ConcurrentWriteError,
    MissingDataError,
    DuplicateKeyError,
    SchemaError,
)
from airtide.jobs import ingestion
from airtide.sources.filesystem import Folder, CommitLog
from airtide.sources.scratch import get_checkpoint_root, create_scratch_folder
from airtide.sources.store import TableStore
from tests import builders
from tests.builders import (
    RUN_TIME,
    at_hour,
    load,
    make_readings_df,
    collect_sorted_tuples,
    make_wide_line,
    make_wide_records,
)

FEBRUARY_START_HOUR = 31 * 24


def values(table) -> list[tuple]:
    return collect_sorted_tuples(table.read(), "station_id", "no2_ug_m3")


def test_commit_log_returns_latest_entry_and_rejects_concurrent_write(spark, tmp_path):
    commit_log = CommitLog(spark, str(tmp_path))
    assert commit_log.newest() == (0, {})
    for version in range(10):
        commit_log.append({"entry": version + 1}, after=version)
        assert commit_log.newest() == (version + 1, {"entry": version + 1})
    with pytest.raises(ConcurrentWriteError):
        commit_log.append({"entry": "late"}, after=9)


def test_scratch_folders_are_unique_and_under_checkpoint_root(spark):
    first = create_scratch_folder(spark)
    second = create_scratch_folder(spark)
    assert first != second
    assert get_checkpoint_root(spark).removeprefix("file:").rstrip("/") in second


def test_upsert_overwrites_with_null_and_rewrites_only_affected_partitions(
    spark, store
):
    table = store.readings
    table.upsert(
        make_readings_df(
            spark,
            load("a", 0, 1.0),
            load("b", 1, 2.0),
            load("c", FEBRUARY_START_HOUR, 3.0),
        )
    )
    folders_before = table.folders()
    snapshot_df = table.read()
    for _ in range(2):
        table.upsert(make_readings_df(spark, load("a", 0, None), load("d", 2, 4.0)))
        assert values(table) == [("a", None), ("b", 2), ("c", 3), ("d", 4)]

    assert table.folders()["2024-02-01"] == folders_before["2024-02-01"]
    assert folders_before["2024-01-01"] in table.superseded_folders()
    assert folders_before["2024-02-01"] not in table.superseded_folders()
    assert collect_sorted_tuples(snapshot_df, "no2_ug_m3") == [(1,), (2,), (3,)]


def test_empty_invalid_and_failed_batches_leave_table_unchanged(spark, store):
    table = store.readings
    with pytest.raises(MissingDataError):
        table.read()
    table.upsert(make_readings_df(spark))
    assert values(table) == []
    table.upsert(make_readings_df(spark, load("a", 0, 1.0)))
    folders_before = table.folders()

    table.upsert(make_readings_df(spark))
    batch_df = make_readings_df(
        spark, load("a", 0, 2.0), load("b", FEBRUARY_START_HOUR, 3.0)
    )
    with pytest.raises(SchemaError, match="validity"):
        table.upsert(batch_df.drop("validity"))
    failing_expr = F.when(
        F.col("station_id") == "b", F.raise_error("disk full")
    ).otherwise("V")
    with pytest.raises(Exception, match="disk full"):
        table.replace(batch_df.repartition(2).withColumn("validity", failing_expr))
    assert table.folders() == folders_before
    assert values(table) == [("a", 1)]


def test_partition_is_dropped_when_all_its_rows_are_deleted(spark, store):
    table = store.readings
    readings_df = make_readings_df(
        spark, load("a", 0, 1.0), load("b", FEBRUARY_START_HOUR, 2.0)
    )
    table.replace(readings_df)
    table.replace_matching(
        readings_df.filter("station_id = 'b'").select(*table.keys),
        make_readings_df(spark),
    )
    assert values(table) == [("a", 1)]
    assert list(table.folders()) == ["2024-01-01"]


@pytest.mark.parametrize("layout", [{"period": "day"}, {"buckets": 3}])
def test_layout_mismatch_is_rejected_and_store_remains_usable(spark, store, layout):
    stale_store = TableStore(spark, store.root, **layout)
    store.readings.upsert(make_readings_df(spark, load("a", 50, 1.0)))
    with pytest.raises(ValueError, match="period month, not day|buckets 1, not 3"):
        TableStore(spark, store.root, **layout)
    with pytest.raises(ValueError, match="partitioned by utc_month"):
        stale_store.readings.upsert(make_readings_df(spark, load("a", 50, 2.0)))
    TableStore(spark, store.root).readings.upsert(
        make_readings_df(spark, load("a", 50, 3.0))
    )
    assert values(store.readings) == [("a", 3)]


def test_duplicate_key_is_rejected_and_table_remains_usable(spark, store):
    duplicates_df = make_readings_df(spark, load("a", 0, 2.0), load("a", 0, 3.0))
    for value in (1.0, 4.0):
        with pytest.raises(DuplicateKeyError):
            store.readings.upsert(duplicates_df)
        assert (
            store.readings.upsert(
                make_readings_df(spark, load("a", 0, value), load("b", 0, 0.0))
            )
            == 2
        )
    assert values(store.readings) == [("a", 4), ("b", 0)]


def test_single_row_upsert_rewrites_one_bucket_of_one_period(spark, tmp_path):
    rows = [
        load(str(station_number), hour, 1.0)
        for station_number in range(40)
        for hour in (0, FEBRUARY_START_HOUR)
    ]
    TableStore(spark, tmp_path, expected_readings=35_000_000).readings.replace(
        make_readings_df(spark, *rows)
    )
    store = TableStore(spark, tmp_path)
    store.stations.replace(builders.stations(spark, *map(str, range(40))))
    cases = [
        (store.readings, make_readings_df(spark, load("7", 1, 2.0)), 2 * 4),
        (store.stations, builders.stations(spark, "new"), 4),
    ]
    for table, new_row_df, partition_count in cases:
        folders_before = table.folders()
        row_count = table.read().count()
        table.upsert(new_row_df)
        assert len(folders_before) == partition_count
        assert len(table.folders().items() - folders_before.items()) == 1
        assert table.read().count() == row_count + 1


def test_retention_only_deletes_old_folders_written_by_current_run(spark, store):
    table = store.readings
    other_run_folder = Path(table.path, "write=000000-earlier", "utc_month=2024-01-01")
    other_run_folder.mkdir(parents=True)
    table.replace(
        make_readings_df(spark, load("a", 0, 0.0), load("b", FEBRUARY_START_HOUR, 1.0))
    )
    for value in range(8):
        table.upsert(make_readings_df(spark, load("a", 0, float(value))))
    assert len(table.superseded_folders()) == table.kept_versions + 1
    assert len(list(Path(table.path).glob("write=*"))) == table.kept_versions + 3
    assert other_run_folder.exists()
    assert values(table) == [("a", 7), ("b", 1)]


def test_store_persists_partition_period(spark, tmp_path):
    TableStore(spark, tmp_path, period="day").readings.upsert(
        make_readings_df(spark, load("a", 0, 1.0))
    )
    reopened_table = TableStore(spark, tmp_path).readings
    reopened_table.upsert(
        make_readings_df(spark, load("a", 0, 2.0), load("b", 50, 3.0))
    )
    assert values(reopened_table) == [("a", 2), ("b", 3)]
    assert sorted(reopened_table.folders()) == ["2024-01-01", "2024-01-03"]


def test_year_partition_files_are_sorted_by_time_and_station(spark, store):
    rows = [
        load(station_id, hour, 1.0, source_year=2024)
        for station_id in "ba"
        for hour in (5, -1, 3)
    ]
    store.readings_by_year.replace(
        make_readings_df(spark, *rows, load("a", -2, 1.0)).coalesce(1)
    )
    folders = store.readings_by_year.folders()
    assert sorted(folders) == ["2023", "2024"]
    (file,) = Path(folders["2024"]).glob("*.parquet")
    written_rows = pq.ParquetFile(file).read(["observed_at", "station_id"]).to_pylist()
    expected = [
        (at_hour(hour), station_id) for hour in (-1, 3, 5) for station_id in "ab"
    ]
    assert [tuple(row.values()) for row in written_rows] == expected


@pytest.mark.parametrize("batch_count", [1, 4])
def test_upsert_result_is_independent_of_batch_count(spark, store, batch_count):
    loads = [
        load("a", 0, float(load_time), loaded=load_time) for load_time in (1, 2, 3, 3)
    ]
    loads += [
        load("b", 0, 5.0, loaded=1),
        load("b", 0, None, loaded=2.0001, validity="N"),
    ]
    batches = ingestion.split_into_batches(make_readings_df(spark, *loads), batch_count)
    assert sum(ingestion.upsert_batches(store, batches)) == len(loads)
    assert values(store.readings) == [("a", 3), ("b", None)]


def test_reload_without_matching_rows_preserves_existing_year(spark, store):
    store.readings_by_year.replace(make_readings_df(spark, load("old", 0, 1.0)))
    next_year_records = make_wide_records(spark, make_wide_line(day="2025-01-01"))
    with pytest.raises(MissingDataError, match="2024"):
        ingestion.reload_year(store, next_year_records, 2024, RUN_TIME)
    assert values(store.readings_by_year) == [("old", 1)]


def test_interrupted_reload_preserves_existing_year_and_succeeds_on_retry(
    spark, store, monkeypatch
):
    store.readings_by_year.replace(
        make_readings_df(spark, load("old", 0, 1.0), load("kept", -9, 2.0))
    )
    revised_records = make_wide_records(spark, make_wide_line(day="2024-01-01"))
    original_move_to = Folder.move_to

    def interrupt_draft_move(folder, path):
        if "_drafts" in folder.uri:
            raise KeyboardInterrupt
        original_move_to(folder, path)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Folder, "move_to", interrupt_draft_move)
        ingestion.reload_year(store, revised_records, 2024, RUN_TIME)
    assert values(store.readings_by_year) == [("kept", 2), ("old", 1)]
    ingestion.reload_year(store, revised_records, 2024, RUN_TIME)
    parquet_df = spark.read.parquet(f"{store.root}/air_quality")
    assert collect_sorted_tuples(parquet_df.groupBy("year").count()) == [
        (2023, 1),
        (2024, 24),
    ]


def test_upsert_revisions_is_idempotent(spark, store):
    existing_rows = [
        load("0042", 0, 2.0),
        load("0042", 1, 3.0, validity="v"),
        load("0042", 2, None),
    ]
    ingestion.seed_store(
        store, make_readings_df(spark, *existing_rows, load("other", 0, 9.0))
    )
    revised_records = make_wide_records(spark, make_wide_line(day="2024-01-01"))

    def upsert_and_count_outcomes():
        changes_df = ingestion.upsert_revisions(store, revised_records, RUN_TIME)
        return dict(collect_sorted_tuples(changes_df.groupBy("outcome").count()))

    assert upsert_and_count_outcomes() == {
        "confirmed": 1,
        "corrected": 2,
        "inserted": 21,
    }
    assert upsert_and_count_outcomes() == {"confirmed": 24}
    assert store.readings.read().count() == 25
