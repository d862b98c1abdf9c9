"""Parse and unpivot wide records: one line per station, day and pollutant, with 24 hourly slots."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtide.functions import clock
from airtide.functions.text import matches_flag, to_number, to_integer, trim_whitespace
from airtide.operators.reshape import with_column_evaluated_once
from airtide.schemas import (
    BASE_FIELDS,
    FLAG_FIELDS,
    SLOT_FIELDS,
    STATION_HOUR_KEY,
    VALUE_FIELDS,
    WIDE_FIELDS,
    require_columns,
)

NO2_CODE = 8
VALID_FLAG, INVALID_FLAG = "V", "N"
LINE_KEY = ["source_file", "line_no"]
SLOT_ARRAYS = {"values": VALUE_FIELDS, "flags": FLAG_FIELDS}

# Dates outside these years are treated as typos; the current DST rule took effect in 1996.
FIRST_YEAR, LAST_YEAR = 1996, 2100


def has_pollutant(code: int = NO2_CODE) -> Column:
    """Return whether a raw line has the given pollutant code, regardless of formatting."""
    return to_integer(F.col("magnitud")).eqNullSafe(code)


def parse_key_fields(lines: DataFrame) -> DataFrame:
    """Replace the raw key fields with parsed columns, preserving all other columns.

    ``pollutant_code``, ``station_id`` and ``local_date`` are null where they cannot be parsed.
    """
    year, month, day = (to_integer(F.col(name)) for name in ("ano", "mes", "dia"))
    zero = F.lit(0)
    date = F.try_make_timestamp_ntz(F.col("_year"), month, day, zero, zero, zero).cast(
        "date"
    )
    valid_date = F.when(F.col("_year").between(FIRST_YEAR, LAST_YEAR), date)
    dated_df = with_column_evaluated_once(
        lines.withColumn("_year", year), "local_date", valid_date
    )
    return dated_df.select(
        *(name for name in lines.columns if name not in BASE_FIELDS),
        to_integer(F.col("magnitud")).alias("pollutant_code"),
        F.col("punto_muestreo").alias("sampling_point"),
        F.substring_index("punto_muestreo", "_", 1).alias("station_id"),
        "local_date",
    )


def parse_lines(wide_df: DataFrame) -> DataFrame:
    """Parse wide records, packing the raw slot strings into ``values`` and ``flags`` arrays."""
    require_columns(wide_df, WIDE_FIELDS, "wide records")
    slot_arrays = {name: F.array(*fields) for name, fields in SLOT_ARRAYS.items()}
    return parse_key_fields(wide_df.withColumns(slot_arrays).drop(*SLOT_FIELDS))


def parse_pollutant_lines(wide_df: DataFrame, code: int = NO2_CODE) -> DataFrame:
    """Filter wide records to one pollutant and parse them."""
    require_columns(wide_df, WIDE_FIELDS, "wide records")
    return parse_lines(wide_df.filter(has_pollutant(code))).drop("pollutant_code")


def has_station_and_date() -> Column:
    """Return whether a parsed line has a station ID and a valid date."""
    return F.col("station_id").isNotNull() & F.col("local_date").isNotNull()


def _explode_hours(
    daily_df: DataFrame, array_col: str, output_col: str, zone: str
) -> DataFrame:
    """Explode each local day's array into hourly rows with ``local_hour`` and ``observed_at``."""
    date = F.col("local_date")
    hour = F.col("local_hour")
    # Every day has 24 slots. The outer variant avoids the empty-array filter Spark would add.
    elements = F.posexplode_outer(array_col).alias("local_hour", output_col)
    hourly_df = daily_df.withColumn(
        "_day_start", clock.day_start_unless_dst_change(date, zone)
    ).select("*", elements)
    observed_at = F.coalesce(
        clock.add_hours("_day_start", hour), clock.local_hour_start(date, hour, zone)
    )
    return hourly_df.withColumn("observed_at", observed_at)


def explode_slots(lines: DataFrame, zone: str = clock.LOCAL_ZONE) -> DataFrame:
    """Explode each parsed line into 24 rows, with slot 1 starting at local midnight.

    ``observed_at`` is null for invalid dates and for the hour skipped by the DST transition.
    """
    passthrough_cols = [
        name for name in lines.columns if name not in ("values", "flags")
    ]
    hour = F.col("local_hour")
    return _explode_hours(lines, "values", "raw_value", zone).select(
        *passthrough_cols,
        (hour + 1).alias("slot"),
        "local_hour",
        "observed_at",
        "raw_value",
        F.get("flags", hour).alias("raw_flag"),
        to_number(F.col("raw_value")).alias("reading"),
    )


def slot_rejection_reason() -> Column:
    """Return the first validation failure for an exploded slot, or null if it is valid."""
    return (
        F.when(F.col("station_id").isNull(), "no_station")
        .when(F.col("local_date").isNull(), "bad_date")
        .when(F.col("observed_at").isNull(), "skipped_hour")
        .when(~matches_flag(F.col("raw_flag"), VALID_FLAG), "bad_flag")
        .when(F.col("reading") >= 0, None)
        .when(F.col("reading").isNull(), "no_number")
        .otherwise("negative")
    )


def unpivot_hours(wide_df: DataFrame, zone: str = clock.LOCAL_ZONE) -> DataFrame:
    """Deduplicate lines and unpivot them to one typed row per slot, including invalid slots."""
    columns = [
        *LINE_KEY,
        "station_id",
        "pollutant_code",
        "local_date",
        "values",
        "flags",
    ]
    return explode_slots(parse_lines(wide_df).select(columns).distinct(), zone).select(
        *LINE_KEY,
        "slot",
        "station_id",
        "pollutant_code",
        "observed_at",
        "reading",
        F.upper(trim_whitespace(F.col("raw_flag"))).alias("flag"),
    )


def get_latest_valid_readings(
    lines: DataFrame, order_cols: Sequence[str], zone: str = clock.LOCAL_ZONE
) -> DataFrame:
    """Return the latest valid reading per station-hour, as determined by ``order_cols``.

    An invalid slot never overrides an earlier valid one. Slots are deduplicated before each day is
    exploded, so 24 times fewer rows are sorted and shuffled.
    """

    def parse_if_valid(value: Column, flag: Column) -> Column:
        return F.when(matches_flag(flag, VALID_FLAG), to_number(value))

    def get_latest_reading(hour: int) -> Column:
        reading = F.col("readings")[hour]
        return F.max(
            F.when(reading >= 0, F.struct(*order_cols, reading.alias("no2_ug_m3")))
        )

    valid_lines = lines.filter(has_station_and_date())
    valid_lines = with_column_evaluated_once(
        valid_lines, "readings", F.zip_with("values", "flags", parse_if_valid)
    )
    latest_readings = F.array(*map(get_latest_reading, range(len(VALUE_FIELDS)))).alias(
        "winners"
    )
    daily_df = valid_lines.groupBy("station_id", "local_date").agg(latest_readings)
    slots = _explode_hours(daily_df, "winners", "winner", zone)
    return slots.filter("winner IS NOT NULL AND observed_at IS NOT NULL").select(
        *STATION_HOUR_KEY,
        "winner.no2_ug_m3",
        F.year("local_date").alias("source_year"),
        *(f"winner.{name}" for name in order_cols),
        F.lit(VALID_FLAG).alias("validity"),
    )


def normalize(
    wide_df: DataFrame, zone: str = clock.LOCAL_ZONE, year: int | None = None
) -> DataFrame:
    """Return valid, deduplicated NO2 readings with their lineage.

    Later file names take precedence, then later lines. ``year`` filters to one source year, based
    on the local date rather than UTC.
    """
    lines = parse_pollutant_lines(wide_df)
    if year is not None:
        lines = lines.filter(F.year("local_date") == year)
    return get_latest_valid_readings(lines, LINE_KEY, zone).select(
        *STATION_HOUR_KEY, "no2_ug_m3", "validity", "source_file", "source_year"
    )


def find_dropped_slots(wide_df: DataFrame, zone: str = clock.LOCAL_ZONE) -> DataFrame:
    """Return the NO2 slots that fail validation, with their raw text and rejection reason."""
    slots = explode_slots(parse_pollutant_lines(wide_df), zone).withColumn(
        "outcome", slot_rejection_reason()
    )
    dropped_df = slots.filter(F.col("outcome").isNotNull())
    return dropped_df.select(
        *LINE_KEY, "slot", "raw_value", "raw_flag", "outcome"
    ).distinct()


def reconcile_slots(
    wide_df: DataFrame, valid_df: DataFrame, dropped_df: DataFrame
) -> DataFrame:
    """Count each file's NO2 slots by outcome.

    ``valid_df`` and ``dropped_df`` are the results of ``normalize`` and ``find_dropped_slots`` on
    ``wide_df``. A slot in neither was valid but replaced by a later line, so it is 'superseded'.
    """
    lines = parse_pollutant_lines(wide_df).select(*LINE_KEY).distinct()
    input_counts = lines.groupBy("source_file").agg(
        (F.count("*") * len(VALUE_FIELDS)).alias("count")
    )
    outcome_counts = (
        valid_df.select("source_file", F.lit("kept").alias("outcome"))
        .unionByName(dropped_df.select("source_file", "outcome"))
        .groupBy("source_file", "outcome")
        .count()
    )
    superseded = F.lit("superseded").alias("outcome")
    count_deltas = F.array(
        F.struct("outcome", "count"),
        F.struct(superseded, (-F.col("count")).alias("count")),
    )
    return (
        input_counts.select("source_file", superseded, "count")
        .unionByName(outcome_counts.select("source_file", F.inline(count_deltas)))
        .groupBy("source_file", "outcome")
        .agg(F.sum("count").alias("slot_count"))
        .filter(F.col("slot_count") > 0)
    )
