"""Data quality checks and profiling queries for the raw tables."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtide.operators import checks, flags, health, profiling, series
from airtide.operators.reshape import union_all
from airtide.plans.defaults import RUN_TIME
from airtide.plans.warehouse import staged_readings
from airtide.sources.tables import INPUT_SCHEMAS, read_table, scan_table


def check_freshness(
    spark: SparkSession, data_dir: str, as_of: datetime = RUN_TIME
) -> DataFrame:
    """Report a warning or error status if readings or weather have not been loaded recently."""
    table_names = ("no2_readings", "weather_hours")
    return checks.freshness(
        {name: read_table(spark, data_dir, name) for name in table_names}, as_of
    )


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate station-hours in the load log, whether identical or conflicting."""
    return checks.repeated_station_hours(read_table(spark, data_dir, "no2_readings"))


def check_relationship(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stations whose valid readings the warehouse drops because no catalogue entry matches."""
    stations = read_table(spark, data_dir, "stations")
    return checks.orphaned_stations(staged_readings(spark, data_dir), stations)


def check_reading_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List current readings that are flagged valid but are null or negative."""
    return checks.faulty_readings(read_table(spark, data_dir, "no2_readings"))


def check_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the raw tables against their declared types, nullability and maximum lengths."""
    return union_all(
        checks.check_columns(
            scan_table(spark, data_dir, name), INPUT_SCHEMAS[name]
        ).select(F.lit(name).alias("table_name"), "*")
        for name in ("no2_readings", "stations", "weather_hours")
    )


def invalid_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the invalid rate of each hourly slot, per station and network-wide."""
    return flags.compute_invalid_rates(read_table(spark, data_dir, "wide_records"))


def unreliable_stations(
    spark: SparkSession, data_dir: str, thresholds: Sequence[int] = (10, 6)
) -> DataFrame:
    """For each percentage threshold, list the stations whose invalid rate exceeds it in any slot."""
    return flags.find_stations_over_thresholds(
        invalid_rate(spark, data_dir), thresholds
    )


def bad_station_days(
    spark: SparkSession, data_dir: str, tolerated_hours: int = 3
) -> DataFrame:
    """List the daily NO2 records with more than ``tolerated_hours`` invalid hours."""
    return flags.find_invalid_days(
        read_table(spark, data_dir, "wide_records"), tolerated_hours
    )


def worst_missing_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the date with the most missing NO2 values, breaking ties by earliest date."""
    daily_counts = flags.count_missing_per_day(
        read_table(spark, data_dir, "wide_records")
    )
    return daily_counts.orderBy(F.desc("missing_count"), "local_date").limit(1)


def functional_dependency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether a station's ID or short code functionally determines its name and address."""
    return profiling.dependencies(
        read_table(spark, data_dir, "catalogue_lines"),
        keys=["codigo", "codigo_corto"],
        counted={"estacion": "name_count", "direccion": "address_count"},
    )


def outage_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List gaps in each station's series; one missing hour rules out a week of forecast origins."""
    return series.find_outages(read_table(spark, data_dir, "no2_readings"))


def column_profile(
    spark: SparkSession, data_dir: str, table: str = "wide_records"
) -> DataFrame:
    """Compute null and distinct counts for each column of a raw table."""
    return profiling.profile_columns(scan_table(spark, data_dir, table))


def column_values(
    spark: SparkSession, data_dir: str, table: str = "wide_records"
) -> DataFrame:
    """Compute value counts for each column to help detect unexpected codes and flags."""
    return profiling.value_counts(scan_table(spark, data_dir, table))


def pollutant_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pollutant's share of the records in the monthly files."""
    return profiling.pollutant_shares(read_table(spark, data_dir, "wide_records"))


def approx_station_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct stations, hours and station-hours per year, without shuffling the rows."""
    return profiling.estimate_coverage(read_table(spark, data_dir, "no2_readings"))


def station_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing, stale, flatlined, late-arriving and revised readings per station."""
    tables = (
        read_table(spark, data_dir, name) for name in ("no2_readings", "stations")
    )
    return health.compute_station_health(*tables)
