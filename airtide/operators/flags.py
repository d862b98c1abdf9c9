"""Analyser reliability metrics based on validity flags and missing values in the wide records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtide.functions.numbers import rounded_percentage
from airtide.operators import wide
from airtide.operators.reshape import aggregate_by_station_and_overall
from airtide.operators.wide import INVALID_FLAG, LINE_KEY, VALID_FLAG


def compute_invalid_rates(records: DataFrame) -> DataFrame:
    """Compute the invalid percentage of each NO2 slot, per station and overall (null station).

    Only exact valid and invalid flags are counted; other values do not indicate analyser status.
    """
    lines = wide.parse_pollutant_lines(records).filter(F.col("station_id").isNotNull())
    flag = F.col("raw_flag")
    counts = (
        wide.explode_slots(lines)
        .groupBy("station_id", "slot")
        .agg(
            F.count_if(flag == INVALID_FLAG).alias("invalid_count"),
            F.count_if(flag.isin(VALID_FLAG, INVALID_FLAG)).alias("total_count"),
        )
    )
    sums = [F.sum(name).alias(name) for name in ("invalid_count", "total_count")]
    invalid_pct = rounded_percentage(F.col("invalid_count"), F.col("total_count"))
    return aggregate_by_station_and_overall(counts, ["slot"], *sums).select(
        *counts.columns, invalid_pct.alias("invalid_pct")
    )


def find_stations_over_thresholds(
    rates: DataFrame, thresholds: Sequence[int] = (10, 6)
) -> DataFrame:
    """Find the stations in ``compute_invalid_rates`` output exceeding each threshold in any slot."""
    exceedances = (
        rates.filter(F.col("station_id").isNotNull())
        .withColumn("threshold_pct", F.explode(F.lit(list(thresholds))))
        .filter(F.col("invalid_pct") > F.col("threshold_pct"))
    )
    return exceedances.groupBy("threshold_pct", "station_id").agg(
        F.count("*").alias("slots_over"),
        F.max_by("slot", F.struct("invalid_pct", -F.col("slot"))).alias("worst_slot"),
        F.max("invalid_pct").alias("worst_pct"),
    )


def find_invalid_days(records: DataFrame, max_invalid_hours: int = 3) -> DataFrame:
    """Return the NO2 lines with more than ``max_invalid_hours`` invalid flags."""
    invalid_count = F.size("flags") - F.size(F.array_remove("flags", INVALID_FLAG))
    lines = wide.parse_pollutant_lines(records).select(
        *LINE_KEY, "station_id", "local_date", invalid_count.alias("invalid_hours")
    )
    return lines.filter(F.col("invalid_hours") > max_invalid_hours).distinct()


def count_missing_per_day(records: DataFrame) -> DataFrame:
    """Count the NO2 slots with a zero or null reading per date, across all stations."""
    slots = wide.explode_slots(
        wide.parse_pollutant_lines(records).filter(wide.has_station_and_date())
    )
    return slots.groupBy("local_date").agg(
        F.count_if(F.coalesce("reading", F.lit(0.0)) == 0).alias("missing_count"),
        F.count("*").alias("slot_count"),
    )
