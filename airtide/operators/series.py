"""Hourly time series per station, split into blocks to bound the size of window partitions.

A block is a fixed range of hours for one station. It includes overlap rows copied from adjacent
blocks to cover its lags and leads, so each block is windowed independently, however long the
history is. Hours are epoch hours, as returned by ``clock.hour_number``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from airtide.functions.clock import hour_number, epoch_hour_to_timestamp
from airtide.schemas import require_columns

# With a 7-day lookback and a 3-day lookahead, a block stays within the 4,096 rows that Spark's
# window operator buffers in a plain array.
BLOCK_HOURS = 160 * 24

BLOCK_KEY = ["station_id", "block"]

_HOURS_PER_BITMASK = 64


def block_index(hour: Column, block_hours: int | None = None) -> Column:
    """Return the index of the block containing an epoch hour."""
    return F.floor(hour / (block_hours or BLOCK_HOURS))


def block_window() -> WindowSpec:
    """Return a window partitioned by station and block, ordered by hour."""
    return Window.partitionBy(*BLOCK_KEY).orderBy("hour")


def lag_hours(column: str, hours: int) -> Column:
    """Lag a column by ``hours`` rows within a dense block. A negative offset gives a lead."""
    return F.lag(column, hours).over(block_window()) if hours else F.col(column)


def is_core_hour() -> Column:
    """Return whether a row is in its block's own range rather than in the overlap."""
    return block_index(F.col("hour")) == F.col("block")


def select_non_null_readings(readings: DataFrame) -> DataFrame:
    """Select ``station_id``, ``hour`` and ``no2_ug_m3``, dropping rows with a null or NaN in them.

    The validity flag is not checked.
    """
    require_columns(readings, ["station_id", "observed_at", "no2_ug_m3"], "readings")
    station = F.col("station_id")
    timestamp = F.col("observed_at")
    value = F.col("no2_ug_m3")
    is_complete = (
        station.isNotNull()
        & timestamp.isNotNull()
        & value.isNotNull()
        & ~F.isnan(value)
    )
    return readings.filter(is_complete).select(
        station, hour_number(timestamp).alias("hour"), value
    )


def compute_hourly_means(readings: DataFrame) -> DataFrame:
    """Average duplicates and revisions into one value per reported station-hour."""
    by_hour = select_non_null_readings(readings).groupBy("station_id", "hour")
    return by_hour.agg(F.avg("no2_ug_m3").alias("no2_ug_m3"))


def to_partial_totals(readings: DataFrame) -> DataFrame:
    """Convert each non-null reading to a ``total`` with a ``count`` of 1, for ``merge_totals``."""
    totals = select_non_null_readings(readings).withColumnRenamed("no2_ug_m3", "total")
    return totals.withColumn("count", F.lit(1).cast("long"))


def compute_hourly_totals(readings: DataFrame) -> DataFrame:
    """Compute ``total`` and ``count`` per station-hour, so means can be updated incrementally."""
    return merge_totals(to_partial_totals(readings))


def merge_totals(
    totals: DataFrame, keys: Sequence[str] = ("station_id", "hour")
) -> DataFrame:
    """Sum partial ``total`` and ``count`` aggregates by ``keys`` (station-hour by default)."""
    return totals.groupBy(*keys).agg(
        F.sum("total").alias("total"), F.sum("count").alias("count")
    )


def compute_station_spans(readings: DataFrame) -> DataFrame:
    """Return each station's ``first_hour`` and ``last_hour`` with a non-null reading."""
    return (
        select_non_null_readings(readings)
        .groupBy("station_id")
        .agg(F.min("hour").alias("first_hour"), F.max("hour").alias("last_hour"))
    )


def split_spans_into_blocks(
    spans: DataFrame, before: int = 0, after: int = 0
) -> DataFrame:
    """Split station spans into blocks, each with its first and last hour including overlap."""
    first = F.col("first_hour")
    last = F.col("last_hour")
    block_start = F.col("block") * BLOCK_HOURS
    block_indices = F.explode(F.sequence(block_index(first), block_index(last)))
    return spans.withColumn("block", block_indices).select(
        *BLOCK_KEY,
        F.greatest(first, block_start - before).alias("first_hour"),
        F.least(last, block_start + (BLOCK_HOURS - 1 + after)).alias("last_hour"),
    )


def join_stations(
    blocks: DataFrame, spans: DataFrame, station_df: DataFrame
) -> DataFrame:
    """Left join a table with one row per station to the blocks covering ``spans``.

    The table is expanded to one row per block and then joined on the block key, so the hourly rows
    keep their window partitioning regardless of the number of stations. Without the hint, Spark
    might broadcast the hourly rows, because it underestimates row counts after a generator.
    """
    block_lookup = (
        split_spans_into_blocks(spans).select(*BLOCK_KEY).join(station_df, "station_id")
    )
    return blocks.join(block_lookup.hint("shuffle_hash"), BLOCK_KEY, "left")


def build_hour_grid(readings: DataFrame) -> DataFrame:
    """Generate one row for every ``hour`` in each station's span."""
    # Repartition explicitly: AQE cannot anticipate that each block explodes into thousands of rows.
    num_partitions = int(readings.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = split_spans_into_blocks(compute_station_spans(readings)).repartition(
        num_partitions, *BLOCK_KEY
    )
    hours = F.sequence("first_hour", "last_hour")
    return blocks.select("station_id", F.explode(hours).alias("hour"))


def assign_to_blocks(
    hours: DataFrame, before: int, after: int, block_hours: int | None = None
) -> DataFrame:
    """Assign each row to its own block and replicate it to blocks whose overlap includes it.

    ``before`` and ``after`` are each block's lookback and lookahead in hours.
    """
    hour = F.col("hour")
    block_indices = F.sequence(
        block_index(hour - after, block_hours), block_index(hour + before, block_hours)
    )
    return hours.withColumn("block", F.explode(block_indices))


def build_dense_blocks(
    readings: DataFrame, before: int = 0, after: int = 0, spans: DataFrame | None = None
) -> DataFrame:
    """Build blocks with one row per hour of a station's span, so row offsets equal hour offsets.

    Missing values stay null and are never imputed. Each reading is exploded into the hours up to
    the next reading, which avoids shuffling and joining a full hourly grid. Sentinel rows just
    outside each end of a block handle gaps at its boundaries. Pass ``spans`` if already computed.
    """
    spans = compute_station_spans(readings) if spans is None else spans
    sentinel_hours = F.explode(F.array(F.col("first_hour") - 1, F.col("last_hour") + 1))
    sentinels = split_spans_into_blocks(spans, before, after).select(
        *BLOCK_KEY, sentinel_hours.alias("hour")
    )
    sparse_df = assign_to_blocks(compute_hourly_means(readings), before, after)
    hour, value = F.col("hour"), F.col("no2_ug_m3")
    intervals = sparse_df.unionByName(sentinels, allowMissingColumns=True).select(
        *BLOCK_KEY,
        value,
        F.when(value.isNull(), hour + 1).otherwise(hour).alias("_from"),
        (F.lead(hour).over(block_window()) - 1).alias("_to"),
    )
    dense_df = intervals.filter(F.col("_from") <= F.col("_to")).withColumn(
        "hour", F.explode(F.sequence("_from", "_to"))
    )
    return dense_df.select(
        *BLOCK_KEY, hour, F.when(hour == F.col("_from"), value).alias("no2_ug_m3")
    )


def build_hour_bitmasks(hours: DataFrame) -> DataFrame:
    """Encode each station's hours as one ``mask`` per 64 hours, starting at ``first_hour``.

    Masks are partially aggregated map-side, so this shuffles 64 times fewer rows than
    ``distinct``. ``row_count`` is the number of input rows aggregated into each mask.
    """
    first_hour = (F.col("hour") - F.pmod("hour", F.lit(_HOURS_PER_BITMASK))).alias(
        "first_hour"
    )
    bit = F.expr(f"shiftleft(1L, int(pmod(hour, {_HOURS_PER_BITMASK})))")
    return hours.groupBy("station_id", first_hour).agg(
        F.bit_or(bit).alias("mask"), F.count("*").alias("row_count")
    )


def find_reported_runs(readings: DataFrame) -> DataFrame:
    """Find each station's runs of consecutive reported hours, split at bitmask boundaries."""
    mask = F.col("mask")

    def decode_hours(mask_col: str) -> Column:
        positions = F.filter(
            F.lit(list(range(_HOURS_PER_BITMASK))),
            lambda pos: F.getbit(mask_col, pos) == 1,
        )
        return F.transform(positions, lambda pos: F.col("first_hour") + pos)

    edge_masks = {
        "starts": mask.bitwiseAND(F.bitwise_not(F.shiftleft(mask, 1))),
        "ends": mask.bitwiseAND(F.bitwise_not(F.shiftrightunsigned(mask, 1))),
    }
    runs = F.inline(F.arrays_zip(*map(decode_hours, edge_masks))).alias(
        "first_hour", "last_hour"
    )
    return (
        build_hour_bitmasks(select_non_null_readings(readings))
        .withColumns(edge_masks)
        .select("station_id", runs)
    )


def find_outages(readings: DataFrame) -> DataFrame:
    """Find every maximal run of missing hours between a station's first and last reported hour."""
    next_run_start = F.lead("first_hour").over(
        Window.partitionBy("station_id").orderBy("first_hour")
    )
    runs = merge_runs(find_reported_runs(readings)).withColumn(
        "resumed", next_run_start
    )
    return runs.filter(F.col("resumed").isNotNull()).select(
        "station_id",
        epoch_hour_to_timestamp(F.col("last_hour") + 1).alias("first_missing_at"),
        epoch_hour_to_timestamp(F.col("resumed") - 1).alias("last_missing_at"),
        (F.col("resumed") - F.col("last_hour") - 1).alias("missing_hours"),
    )


def merge_runs(runs: DataFrame) -> DataFrame:
    """Merge each station's overlapping or adjacent ``[first_hour, last_hour]`` intervals.

    Runs are first merged within their starting block, so the station-level window processes one
    row per remaining gap and block rather than one per hour.
    """
    block_runs = runs.withColumn("block", block_index(F.col("first_hour")))
    return _merge_runs_by_key(_merge_runs_by_key(block_runs, BLOCK_KEY), ["station_id"])


def _merge_runs_by_key(runs: DataFrame, keys: list[str]) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy("first_hour")
    max_previous_end = F.max("last_hour").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        runs.withColumn("_after_gap", F.col("first_hour") > max_previous_end + 1)
        .withColumn("_run", F.count_if("_after_gap").over(window))
        .groupBy(*keys, "_run")
        .agg(
            F.min("first_hour").alias("first_hour"),
            F.max("last_hour").alias("last_hour"),
        )
        .select("station_id", "first_hour", "last_hour")
    )
