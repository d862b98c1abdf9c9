"""Ingest landed inputs into the store. Jobs are idempotent and safe to rerun after a failure."""

import logging
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date, datetime
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtide import schemas
from airtide.jobs.publishing import Sent, send_rows
from airtide.operators import deliveries, layers, weather, wide
from airtide.operators.catalogue import normalize_catalogue
from airtide.sizing import sized_for
from airtide.sources.archives import member_blocks
from airtide.sources.database import Database
from airtide.sources.scratch import cached, materialize
from airtide.sources.store import TableStore

LOG = logging.getLogger(__name__)


@dataclass(frozen=True)
class IngestionResult:
    """Summary of a run: stored row count, quarantined input count and database write result."""

    dataset: str
    rows: int
    rejected: int
    sent: Sent | None = None


def _finalize_ingestion(
    store: TableStore,
    dataset: str,
    df: DataFrame,
    rejected_count: int,
    database: Database | None,
) -> IngestionResult:
    """Write only the ingested rows to the database, if given, and return the run summary."""
    sent = send_rows(store, database, dataset, df) if database else None
    return IngestionResult(
        dataset, sent.offered_rows if sent else df.count(), rejected_count, sent
    )


def quarantine_rejected(store: TableStore, name: str, validated_df: DataFrame) -> int:
    """Quarantine rows whose ``verdict`` is not 'accepted', log the reasons and return the count."""
    rejected_df = store.quarantine(
        name, validated_df.filter(F.col("verdict") != schemas.ACCEPTED)
    )
    counts_by_reason = dict(rejected_df.groupBy("verdict").count().collect())
    if counts_by_reason:
        LOG.warning("quarantined from %s: %s", name, counts_by_reason)
    return sum(counts_by_reason.values())


def seed_store(
    store: TableStore,
    loads: DataFrame | None = None,
    stations: DataFrame | None = None,
    weather_hours: DataFrame | None = None,
) -> None:
    """Initialize raw tables with the given seed data, skipping tables that already exist."""
    if loads is not None and not store.readings.exists():
        store.readings.merge(loads, layers.current_readings)
    for table, seed_df in ((store.stations, stations), (store.weather, weather_hours)):
        if seed_df is not None and not table.exists():
            table.replace(seed_df)


def ingest_readings(
    store: TableStore,
    files_df: DataFrame,
    run_time: datetime,
    years: Sequence[int] = (),
    upsert: bool = True,
    database: Database | None = None,
) -> IngestionResult:
    """Store the valid NO2 readings from landed files, overwriting each ingested year's partition.

    All years are ingested if ``years`` is empty. If any requested year has no readings, no year
    is written.
    """
    if years:
        files_df = files_df.filter(F.col("resource_year").isin(*years))
    lines_df = materialize(deliveries.delivery_lines(member_blocks(files_df)))
    rejected_count = quarantine_rejected(
        store, "landed_files", deliveries.judge_files(lines_df)
    )
    readings_df = deliveries.accepted_readings(
        lines_df, store.quarantined("landed_files")
    )
    readings_df = readings_df.withColumn("ingested_at", F.lit(run_time))
    with sized_for(store.spark, lines_df.count() * len(schemas.VALUE_FIELDS)):
        stored_df = store.readings_by_year.replace_partitions(
            readings_df, required=years
        )
    if upsert:
        store.readings.upsert(stored_df)
    return _finalize_ingestion(
        store, "air_quality", stored_df, rejected_count, database
    )


def ingest_stations(
    store: TableStore,
    lines_df: DataFrame,
    run_time: datetime,
    upsert: bool = True,
    database: Database | None = None,
) -> IngestionResult:
    """Overwrite the station catalogue. Stations it no longer lists remain in the station table."""
    stations_df = normalize_catalogue(lines_df, run_time)
    invalid_df = lines_df.filter(F.col("codigo").isNull() | F.col("estacion").isNull())
    rejected_count = quarantine_rejected(
        store, "catalogue_lines", invalid_df.withColumn("verdict", F.lit("unnamed"))
    )
    store.catalogue.replace(stations_df)
    stored_df = store.catalogue.read()
    if upsert:
        store.stations.upsert(stored_df)
    return _finalize_ingestion(store, "stations", stored_df, rejected_count, database)


def ingest_weather(
    store: TableStore,
    responses_df: DataFrame,
    start: date | None = None,
    end: date | None = None,
    upsert: bool = True,
    database: Database | None = None,
) -> IngestionResult:
    """Store hourly weather from archive responses whose date range overlaps ``start`` to ``end``.

    The latest record for each affected hour is selected across all stored ranges, not just those
    ingested in this run, so a partial run never overwrites a newer fetch with an older one.
    """
    if start and end and end < start:
        raise ValueError(f"the range ends on {end}, before it starts on {start}")
    if start:
        responses_df = responses_df.filter(
            F.greatest("start_date", "end_date") >= start
        )
    if end:
        responses_df = responses_df.filter(F.least("start_date", "end_date") <= end)
    with cached(weather.parse_archive(responses_df)) as parsed_df:
        rejected_count = quarantine_rejected(
            store, "weather_responses", parsed_df.select("response_id", "verdict")
        )
        stored_df = store.weather_by_range.replace_partitions(
            weather.hours_per_range(parsed_df)
        )
    affected_hours_df = stored_df.select("observed_at")
    hourly_df = weather.weather_series(
        store.weather_by_range.read().join(
            affected_hours_df, "observed_at", "left_semi"
        )
    )
    if upsert:
        store.weather.upsert(hourly_df)
    return _finalize_ingestion(store, "weather", hourly_df, rejected_count, database)


def ingest_grid(store: TableStore, responses_df: DataFrame) -> IngestionResult:
    """Rebuild the hourly table of modelled pollutants and weather from the valid responses."""
    with cached(weather.parse_grid(responses_df)) as parsed_df:
        rejected_count = quarantine_rejected(
            store, "grid_responses", parsed_df.select("response_id", "verdict")
        )
        store.pollutant_weather.replace(weather.merge_grid(parsed_df))
    return IngestionResult(
        "pollutant_weather", store.pollutant_weather.read().count(), rejected_count
    )


def reload_year(
    store: TableStore, records_df: DataFrame, year: int, run_time: datetime
) -> None:
    """Overwrite one source year's partition from revised monthly files, preserving other years."""
    readings_df = wide.normalize(records_df, year=year).withColumn(
        "ingested_at", F.lit(run_time)
    )
    line_count = records_df.filter(wide.has_pollutant()).count()
    with sized_for(store.spark, line_count * len(schemas.VALUE_FIELDS)):
        store.readings_by_year.replace_partitions(readings_df, required=[year])


def upsert_revisions(
    store: TableStore, records_df: DataFrame, run_time: datetime
) -> DataFrame:
    """Upsert readings from revised monthly files and return the change type of each reading."""
    updates_df = materialize(
        wide.normalize(records_df).withColumn("ingested_at", F.lit(run_time))
    )
    existing_df = store.readings.partitions_of(updates_df)
    store.readings.upsert(updates_df)
    return layers.classify_reading_changes(existing_df, updates_df)


def split_into_batches(
    loads: DataFrame, batch_count: int, time_col: str = "ingested_at"
) -> list[DataFrame]:
    """Split a load history into batches of roughly equal size, in ascending ``time_col`` order.

    A single load never spans multiple batches.
    """
    if batch_count < 1:
        raise ValueError("batch_count must be positive")
    if batch_count == 1:
        return [loads]
    times_df = loads.select(F.unix_seconds(time_col).alias("second"))
    probabilities = [i / batch_count for i in range(1, batch_count)]
    cutoffs = sorted(
        set(times_df.approxQuantile("second", probabilities, relativeError=0.01))
    )
    before_cutoffs = [
        F.col(time_col) < F.timestamp_seconds(F.lit(int(cutoff))) for cutoff in cutoffs
    ]
    bounds = pairwise([F.lit(False), *before_cutoffs, F.lit(True)])
    return [
        loads.filter(~before_start & before_end) for before_start, before_end in bounds
    ]


def upsert_batches(store: TableStore, batches: Iterable[DataFrame]) -> list[int]:
    """Upsert batches of loads in the given order and return the input row count of each.

    Each batch is applied atomically. After a failure, resume from the interrupted batch.
    """
    row_counts = []
    for batch_df in batches:
        batch_df = schemas.enforce_schema(
            batch_df, schemas.READINGS, "a batch of loads"
        )
        counts_by_partition = store.readings.merge(
            batch_df, layers.current_readings, overwrite=True
        )
        row_counts.append(sum(counts_by_partition.values()))
        LOG.info("applied batch %d with %d rows", len(row_counts), row_counts[-1])
    return row_counts
