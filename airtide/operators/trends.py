"""Station-level and network-wide trends."""

from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airtide.functions import clock
from airtide.operators import series
from airtide.sources.scratch import cached, checkpoint

_HALF_DAY_HOURS = 12


def decompose(readings: DataFrame, zone: str = clock.LOCAL_ZONE) -> DataFrame:
    """Decompose each station's readings into additive trend, seasonal and remainder components.

    The trend is a centred daily moving average and requires all 25 hours of its window. The
    seasonal component is the station's mean detrended value per local hour, centred on zero.
    """
    value = F.col("no2_ug_m3")
    hour = F.col("hour")
    window = series.block_window()
    earliest, latest = (
        shift(value, _HALF_DAY_HOURS).over(window) for shift in (F.lag, F.lead)
    )
    span = F.lead(hour, _HALF_DAY_HOURS).over(window) - F.lag(
        hour, _HALF_DAY_HOURS
    ).over(window)
    total = F.sum(value).over(window.rowsBetween(-_HALF_DAY_HOURS, _HALF_DAY_HOURS))
    trend = F.when(
        span == 2 * _HALF_DAY_HOURS,
        (total - (earliest + latest) / 2) / (2 * _HALF_DAY_HOURS),
    )
    hourly_df = (
        series.assign_to_blocks(
            series.compute_hourly_means(readings), _HALF_DAY_HOURS, _HALF_DAY_HOURS
        )
        .withColumns(
            {"trend": trend, "observed_at": clock.epoch_hour_to_timestamp(hour)}
        )
        .filter(series.is_core_hour())
        .withColumn("local_hour", clock.local_hour("observed_at", zone))
    )

    detrended = value - F.col("trend")
    seasonal = F.col("cycle")[F.col("local_hour")]
    cycles = _compute_daily_cycles(hourly_df, detrended)
    return series.join_stations(
        hourly_df, series.compute_station_spans(readings), cycles
    ).select(
        "station_id",
        "observed_at",
        value,
        "trend",
        seasonal.alias("seasonal"),
        (detrended - seasonal).alias("remainder"),
    )


def _compute_daily_cycles(hourly_df: DataFrame, detrended: Column) -> DataFrame:
    """Build a map from local hour to zero-centred mean detrended value for each station."""
    means = hourly_df.groupBy("station_id", "local_hour").agg(
        F.avg(detrended).alias("mean")
    )
    cycles = means.groupBy("station_id").agg(
        F.map_from_entries(F.collect_list(F.struct("local_hour", "mean"))).alias(
            "means"
        ),
        F.avg("mean").alias("centre"),
    )
    centred = F.transform_values("means", lambda _, mean: mean - F.col("centre"))
    return cycles.select("station_id", centred.alias("cycle"))


def estimate_adjusted_levels(
    daily_df: DataFrame, tolerance: float = 0.01, max_iterations: int = 20
) -> DataFrame:
    """Estimate the network's daily NO2 level, adjusted for stations opening and closing.

    Fits a two-way fixed effects model: each station-day mean is a daily level plus a station
    offset. Each iteration updates the levels and then the offsets, until no offset changes by more
    than ``tolerance`` or ``max_iterations`` is reached.

    The input is partitioned by station once. Each iteration broadcasts only the levels (one row
    per day), computes the offsets within partitions, and shuffles only per-day partial aggregates.
    """
    y = F.col("avg_no2_ug_m3")
    station_window = Window.partitionBy("station_id")
    non_null_df = daily_df.filter(y.isNotNull()).select(
        "station_id", "observed_date", y
    )
    with cached(
        non_null_df.repartition("station_id").sortWithinPartitions("station_id")
    ) as station_days:
        levels = station_days.groupBy("observed_date").agg(
            F.avg(y).alias("level"), F.lit(None).cast("double").alias("previous")
        )
        for iteration in count(1):
            offset = F.avg(y - F.col("level")).over(station_window)
            previous_offset = F.coalesce(
                F.avg(y - F.col("previous")).over(station_window), F.lit(0.0)
            )
            estimates = checkpoint(
                station_days.join(F.broadcast(levels), "observed_date")
                .withColumns(
                    {"offset": offset, "moved": F.abs(offset - previous_offset)}
                )
                .groupBy("observed_date", "level")
                .agg(
                    F.count("*").alias("station_count"),
                    F.avg(y).alias("raw_mean"),
                    F.avg(y - F.col("offset")).alias("next"),
                    F.max("moved").alias("moved"),
                )
            )
            if (
                iteration >= max_iterations
                or estimates.filter(F.col("moved") > tolerance).isEmpty()
            ):
                break
            levels = estimates.select(
                "observed_date",
                F.col("next").alias("level"),
                F.col("level").alias("previous"),
            )
    return estimates.select(
        "observed_date",
        "station_count",
        "raw_mean",
        F.col("level").alias("adjusted_mean"),
        F.lit(iteration).alias("rounds"),
    )
