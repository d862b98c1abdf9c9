"""Test each stream with out-of-order batches and a failure injected between table commits."""

import pytest
from pyspark.errors import StreamingQueryException

from airtide import schemas
from airtide.operators.features import FeatureSpec
from airtide.sources.filesystem import CommitLog
from airtide.streaming import deliveries, forecast_errors, marts, stations
from airtide.streaming.runner import read_stream
from tests import builders
from tests.builders import (
    at_hour,
    build_csv_text,
    make_landed_file,
    forecast,
    load,
    collect_sorted_tuples,
    make_wide_line,
)


class FileStreamSource:
    """A streaming source that reads one file per micro-batch from a folder."""

    def __init__(self, spark, folder, schema):
        folder.mkdir()
        self._spark = spark
        self._folder = str(folder)
        self._schema = schema
        self.stream = read_stream(spark, self._folder, schema, files_per_batch=1)

    def land(self, *rows):
        df = builders.table(self._spark, self._schema, rows)
        df.coalesce(1).write.mode("append").parquet(self._folder)


@pytest.fixture
def inbox(spark, tmp_path) -> FileStreamSource:
    return FileStreamSource(spark, tmp_path / "loads", schemas.READINGS)


def crash_and_restart(start_query, table):
    """Fail the streaming query just before it commits to ``table``, then restart it."""
    original_append = CommitLog.append

    def append_or_fail(commit_log, entry, after):
        if commit_log.path.startswith(table.path):
            raise OSError("connection lost")
        original_append(commit_log, entry, after)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(CommitLog, "append", append_or_fail)
        with pytest.raises(StreamingQueryException, match="connection lost"):
            start_query().awaitTermination()
    start_query().awaitTermination()


def test_late_delivery_does_not_overwrite_newer_delivery(spark, store, tmp_path):
    file_source = FileStreamSource(spark, tmp_path / "files", schemas.LANDED_FILES)
    file_source.land(
        make_landed_file(
            1, "new.csv", build_csv_text(make_wide_line(h01="70", v02="N")), landed=9
        )
    )
    file_source.land(
        make_landed_file(2, "old.csv", build_csv_text(make_wide_line(h02="20"))),
        make_landed_file(3, "note.txt", "x"),
    )
    table = deliveries.delivered_readings_table(store)
    crash_and_restart(
        lambda: deliveries.start_deliveries_stream(store, file_source.stream), table
    )

    rows = collect_sorted_tuples(table.read(), "observed_at", "no2_ug_m3", "file_id")
    assert [row[1:] for row in rows] == [
        (70, 1),
        (20, 2),
        *((hour, 1) for hour in range(3, 25)),
    ]
    assert collect_sorted_tuples(deliveries.rejected_files_table(store).read()) == [
        (3, "note.txt", "bad_suffix", 0)
    ]


def test_stale_load_does_not_restore_or_overwrite_station_hour(spark, store, inbox):
    static_dfs = builders.stations(spark, "a"), builders.make_weather_df(
        spark, {1: 7.0}
    )

    def start_query():
        return marts.start_station_hours_stream(store, inbox.stream, *static_dfs)

    inbox.land(load("a", 0, 1.0, 5, "N"), load("a", 1, 2.0, 5), load("a", 2, 3.0, 5))
    start_query().awaitTermination()
    stale_loads = [load("a", 0, 9.0, 4), load("a", 1, 9.0, 4)]
    inbox.land(*stale_loads, load("a", 2, 3.0, 6, "N"), load("a", 3, None))
    crash_and_restart(start_query, marts.station_hours_table(store))

    hourly_rows = collect_sorted_tuples(
        marts.station_hours_table(store).read(),
        "observed_at",
        "no2_ug_m3",
        "temperature_2m",
    )
    assert hourly_rows == [(at_hour(1), 2, 7), (at_hour(3), None, None)]


def test_daily_min_and_max_exclude_superseded_and_invalidated_values(
    spark, store, inbox
):
    def start_query():
        return marts.start_station_days_stream(
            store, inbox.stream, builders.stations(spark, "a")
        )

    unknown_station_load = load("x", 0, 1.0)
    inbox.land(
        load("a", 0, 900.0, 5),
        load("a", 1, 10.0, 5),
        load("a", 999, 1.0, 5),
        unknown_station_load,
    )
    start_query().awaitTermination()
    inbox.land(
        load("a", 0, 20.0, 6), load("a", 1, -5.0, 4), load("a", 999, 1.0, 6, "N")
    )
    crash_and_restart(start_query, marts.station_days_table(store))

    assert collect_sorted_tuples(marts.station_days_table(store).read()) == [
        ("a", "Site a", at_hour(0), 2, 15, 10, 20)
    ]


def test_late_rows_fill_gaps_and_batch_replay_is_idempotent(store, inbox):
    spec = FeatureSpec(lags=(1, 3), windows=(3,), periods=(2,))

    def start_query():
        return stations.start_latest_features_stream(store, inbox.stream, spec)

    inbox.land(
        load("a", 1, 99.0), load("a", 7, 2.0), load("a", 9, 3.0), load("b", 5, 1.0)
    )
    start_query().awaitTermination()
    inbox.land(
        load("a", 8, 4.0), load("a", 9, 9.0), load("a", 10, 5.0), load("a", 11, None)
    )
    crash_and_restart(start_query, stations.latest_features_table(store))

    assert collect_sorted_tuples(stations.latest_features_table(store).read()) == [
        ("a", at_hour(10), 5, 6, 2, 4, 2, True),
        ("b", at_hour(5), 1, None, None, None, None, False),
    ]


def test_late_reading_merges_two_sessions_and_removes_originals(store, inbox):
    def start_query():
        return stations.start_uptime_stream(store, inbox.stream)

    inbox.land(*(load("a", hour, 1.0) for hour in (0, 1, 3, 4, 7)), load("b", 2, 1.0))
    start_query().awaitTermination()
    inbox.land(load("a", 2, 1.0, validity="N"), load("a", 4, 2.0), load("a", 6, None))
    crash_and_restart(start_query, stations.uptime_sessions_table(store))

    assert collect_sorted_tuples(stations.uptime_sessions_table(store).read()) == [
        ("a", at_hour(0), at_hour(4), 5),
        ("a", at_hour(7), at_hour(7), 1),
        ("b", at_hour(2), at_hour(2), 1),
    ]


def test_forecast_errors_update_when_either_input_arrives_or_changes(
    spark, store, inbox, tmp_path
):
    forecast_source = FileStreamSource(spark, tmp_path / "forecasts", schemas.FORECASTS)
    errors_table = forecast_errors.forecast_errors_table(store)

    def start_query():
        return forecast_errors.start_forecast_errors_stream(
            store, forecast_source.stream, inbox.stream
        )

    forecast_source.land(
        *(forecast("a", origin, 1, 10.0, generated=5) for origin in (0, 1, 2, 8))
    )
    inbox.land(load("a", 1, 12.0), load("a", 2, 12.0), load("a", 4, 7.0))
    start_query().awaitTermination()
    forecast_source.land(
        forecast("a", 0, 1, 99.0, generated=4),
        forecast("a", 1, 1, 11.0, generated=6),
        forecast("a", 3, 1, 10.0),
    )
    inbox.land(load("a", 1, 18.0), load("a", 3, 10.5))
    crash_and_restart(start_query, errors_table)

    assert collect_sorted_tuples(errors_table.read(), "target_at", "abs_error") == [
        (at_hour(1), 5),
        (at_hour(2), 1),
        (at_hour(3), 0.5),
        (at_hour(4), 3),
    ]
