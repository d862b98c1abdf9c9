"""Per-station health metrics for analysers and data ingestion."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airtide.functions.clock import hour_number, hours_between
from airtide.operators.features import MAX_STALENESS_HOURS
from airtide.operators.layers import stage_stations
from airtide.operators.wide import VALID_FLAG
from airtide.schemas import STATION_HOUR_KEY
from airtide.sources.scratch import materialize


def compute_station_health(
    loads: DataFrame,
    stations: DataFrame,
    max_staleness_hours: int = MAX_STALENESS_HOURS,
) -> DataFrame:
    """Compute health metrics for each station that reports data or is listed as measuring NO2.

    An hour is usable if its latest load is valid and non-negative, and withdrawn if only an earlier
    load was. A long run of identical values suggests a stuck analyser. ``hours_behind`` is relative
    to the latest usable hour across all stations. Delay is the time from observation to first load.
    Loads are aggregated to station-hours first, so the time span bounds all later group sizes.
    """
    value = F.col("no2_ug_m3")
    usable_value = F.when((F.col("validity") == VALID_FLAG) & (value >= 0), value)
    hourly = loads.groupBy(*STATION_HOUR_KEY).agg(
        F.max_by(usable_value, "ingested_at").alias("value"),
        F.max(usable_value).isNotNull().alias("was_usable"),
        F.min("ingested_at").alias("first_load"),
        F.max("ingested_at").alias("last_load"),
    )
    hour = hour_number("observed_at")
    is_usable = F.col("value").isNotNull()
    # Gaps and islands: hour - rank is constant across consecutive hours with the same value.
    rank = F.row_number().over(
        Window.partitionBy("station_id", "value").orderBy("observed_at")
    )
    run_length = F.count("value").over(Window.partitionBy("station_id", "value", "run"))
    hourly = hourly.withColumn("run", hour - rank).withColumn("run_length", run_length)

    delay = hours_between("observed_at", "first_load")
    counts = {
        "loaded_hours": F.count("*"),
        "usable_hours": F.count("value"),
        "reloaded_hours": F.count_if(F.col("first_load") < F.col("last_load")),
        "withdrawn_hours": F.count_if(F.col("was_usable") & ~is_usable),
        "longest_flat_hours": F.max("run_length"),
    }
    station_metrics = materialize(
        hourly.groupBy("station_id").agg(
            *(count.alias(name) for name, count in counts.items()),
            F.max(F.when(is_usable, hour)).alias("last_hour"),
            F.median(delay).alias("median_delay_hours"),
            F.max(delay).alias("max_delay_hours"),
        )
    )
    hours_behind = station_metrics.agg(F.max("last_hour")).scalar() - F.col("last_hour")
    no2_stations = stage_stations(stations).select("station_id")
    return (
        station_metrics.join(no2_stations, "station_id", "full")
        .fillna(0, list(counts))
        .select(
            "station_id",
            *counts,
            hours_behind.alias("hours_behind"),
            F.coalesce(hours_behind > max_staleness_hours, F.lit(True)).alias(
                "is_stale"
            ),
            "median_delay_hours",
            "max_delay_hours",
        )
    )
