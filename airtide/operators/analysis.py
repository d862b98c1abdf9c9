"""The hourly analysis table, which uses different cleaning rules from the warehouse.

It keeps wall-clock time, ignores flags, treats zero as missing and imputes missing values with the
daily mean. That mean leaks later hours, so the table must not feed the station forecasts.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtide.functions.clock import LOCAL_ZONE
from airtide.functions.text import to_iso_date
from airtide.operators import wide
from airtide.operators.joins import join_dimension
from airtide.schemas import STATION_ATTRIBUTES
from airtide.sources.scratch import materialize

# A sampling point id ends with its pollutant and technique codes, such as "_8_5".
_SAMPLING_POINT_SUFFIX_LENGTH = 4


def _hour_midpoint(date: Column, hour: Column) -> Column:
    return date.cast("timestamp_ntz") + F.make_dt_interval(hours=hour, mins=F.lit(30))


def hourly_levels(records: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Unpivot NO2 lines to one row per valid local hour; zero or non-numeric levels become null."""
    sampling_point = F.col("sampling_point")
    station_id = F.left(
        sampling_point, F.length(sampling_point) - _SAMPLING_POINT_SUFFIX_LENGTH
    )
    lines = wide.parse_pollutant_lines(records).filter(wide.has_station_and_date())
    slots = wide.explode_slots(lines.withColumn("station_id", station_id), zone)
    return slots.filter(F.col("observed_at").isNotNull()).select(
        "station_id",
        "local_date",
        _hour_midpoint(F.col("local_date"), F.col("local_hour")).alias("measured_at"),
        F.nullif("reading", F.lit(0.0)).alias("no2_level"),
    )


def _with_daily_mean(df: DataFrame, mean_expr: Column) -> DataFrame:
    daily_means = df.groupBy("local_date").agg(mean_expr.alias("daily_mean"))
    # Safe to broadcast: valid dates span 105 years, so there are fewer than 40,000 rows.
    return df.join(F.broadcast(daily_means), "local_date", "left")


def impute_daily_mean(levels: DataFrame) -> DataFrame:
    """Impute missing values in ``hourly_levels`` with the daily mean over all stations."""
    return _with_daily_mean(levels, F.avg("no2_level")).select(
        "station_id",
        "measured_at",
        F.coalesce("no2_level", "daily_mean").alias("no2_level"),
        F.col("no2_level").isNull().alias("was_missing"),
    )


def aggregate_imputed_levels(levels: DataFrame, *keys: Column | str) -> DataFrame:
    """Compute ``row_count``, ``sum_no2`` and ``max_no2`` of imputed levels per date and ``keys``.

    Imputing first would take one scan for the daily means and another for the totals. Instead, a
    single scan also counts the missing values, and the daily means are applied to its totals.
    """
    grouped = levels.groupBy(
        F.col("measured_at").cast("date").alias("local_date"), *keys
    ).agg(
        F.count("no2_level").alias("known"),
        F.count_if(F.col("no2_level").isNull()).alias("gaps"),
        F.coalesce(F.sum("no2_level"), F.lit(0.0)).alias("sum"),
        F.max("no2_level").alias("max"),
    )
    totals = _with_daily_mean(
        materialize(grouped), F.try_divide(F.sum("sum"), F.sum("known"))
    )
    null_count = F.col("gaps")
    mean = F.col("daily_mean")
    return totals.select(
        *grouped.columns[: 1 + len(keys)],
        F.when(mean.isNull(), 0)
        .otherwise(F.col("known") + null_count)
        .alias("row_count"),
        (F.col("sum") + null_count * mean).alias("sum_no2"),
        F.greatest("max", F.when(null_count > 0, mean)).alias("max_no2"),
    )


def with_temperature(df: DataFrame, temperatures: DataFrame) -> DataFrame:
    """Add the mean temperature for the hour of ``measured_at``, or null if there is none."""
    date = to_iso_date(F.col("local_date"))
    hour = F.col("local_hour")
    is_valid = F.year(date).between(wide.FIRST_YEAR, wide.LAST_YEAR) & hour.between(
        0, 23
    )
    hourly = temperatures.filter(is_valid).groupBy(
        _hour_midpoint(date, hour).alias("measured_at")
    )
    # Safe to broadcast: the valid date range has fewer than a million hours.
    means = F.broadcast(hourly.agg(F.avg("temp_c").alias("temp_c")))
    return df.join(means, "measured_at", "left").select(*df.columns, "temp_c")


def with_station_attributes(df: DataFrame, stations: DataFrame) -> DataFrame:
    """Add station name, type, altitude and coordinates, which are null for unmatched stations."""
    joined = join_dimension(
        df, stations.select("station_id", *STATION_ATTRIBUTES), "station_id"
    )
    return joined.select(*df.columns, *STATION_ATTRIBUTES)


def build_clean_table(
    records: DataFrame, temperatures: DataFrame, stations: DataFrame
) -> DataFrame:
    """Build the complete analysis table. Enrichment neither adds nor removes rows."""
    imputed = impute_daily_mean(hourly_levels(records))
    return with_station_attributes(with_temperature(imputed, temperatures), stations)
