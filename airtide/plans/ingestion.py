"""Ingestion queries that validate raw files, records and API responses and load clean tables."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from airtide.jobs import ingestion
from airtide.operators import deliveries, weather, wide
from airtide.plans.defaults import RUN_TIME
from airtide.sources import archives
from airtide.sources.scratch import materialize
from airtide.sources.store import TableStore
from airtide.sources.tables import read_table


def _blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    return archives.member_blocks(read_table(spark, data_dir, "landed_files"))


def archive_members(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """List the CSV members of all landed files, and quarantine files with no members."""
    block_metadata = materialize(_blocks(spark, data_dir).drop("content", "header"))
    TableStore(spark, store_dir).quarantine(
        "empty_files", archives.files_without_members(block_metadata)
    )
    return archives.list_members(block_metadata)


def csv_member_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each CSV member's encoding, line counts and missing header columns."""
    return deliveries.audit_members(_blocks(spark, data_dir))


def landed_file_verdicts(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Validate each landed file without ingesting it, and quarantine the rejected files."""
    lines = deliveries.delivery_lines(_blocks(spark, data_dir))
    validation_results = materialize(deliveries.judge_files(lines))
    ingestion.quarantine_rejected(
        TableStore(spark, store_dir), "landed_files", validation_results
    )
    return validation_results


def weather_response_verdicts(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Validate each weather response, and quarantine the rejected responses."""
    parsed = weather.parse_archive(read_table(spark, data_dir, "weather_responses"))
    validation_results = materialize(weather.archive_verdicts(parsed))
    ingestion.quarantine_rejected(
        TableStore(spark, store_dir), "weather_responses", validation_results
    )
    return validation_results


def normalize_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the wide records to one valid NO2 reading per station and UTC hour."""
    return wide.normalize(read_table(spark, data_dir, "wide_records"))


def hourly_unpivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the wide records to typed hourly rows for all pollutants, including invalid slots."""
    return wide.unpivot_hours(read_table(spark, data_dir, "wide_records"))


def slot_reconciliation(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Count each file's hourly NO2 slots by outcome, and quarantine the dropped slots."""
    records = read_table(spark, data_dir, "wide_records")
    dropped_slots = TableStore(spark, store_dir).quarantine(
        "slots", wide.find_dropped_slots(records)
    )
    return wide.reconcile_slots(records, wide.normalize(records), dropped_slots)


def ingest_readings(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    years: Sequence[int] = (),
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Ingest the landed files and return the stored readings table."""
    store = TableStore(spark, store_dir)
    ingestion.ingest_readings(
        store, read_table(spark, data_dir, "landed_files"), run_time, years
    )
    return store.readings.read()


def ingest_stations(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Upsert the new catalogue into a stored copy of the stations, and return that table."""
    store = TableStore(spark, store_dir)
    ingestion.seed_store(store, stations=read_table(spark, data_dir, "stations"))
    ingestion.ingest_stations(
        store, read_table(spark, data_dir, "catalogue_lines"), run_time
    )
    return store.stations.read()


def ingest_weather(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Upsert the landed responses into a stored copy of the weather series, and return it."""
    store = TableStore(spark, store_dir)
    ingestion.seed_store(
        store, weather_hours=read_table(spark, data_dir, "weather_hours")
    )
    ingestion.ingest_weather(
        store, read_table(spark, data_dir, "weather_responses"), start, end
    )
    return store.weather.read()
