"""Hourly panel data: one row for every hour of each station's span, with site attributes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtide.errors import MissingDataError
from airtide.functions import clock
from airtide.operators import series
from airtide.operators.layers import COORDINATE_RENAMES
from airtide.schemas import ORIGIN_COLUMN
from airtide.sources.scratch import materialize

SITE_INPUTS = ["altitude_m", "station_longitude", "station_latitude"]
UNKNOWN_TYPE = "unknown"


def require_readings(readings: DataFrame) -> None:
    """Raise unless the table has the required columns and at least one non-null reading."""
    if series.select_non_null_readings(readings).isEmpty():
        raise MissingDataError("there is no reading with a value")


def _select_site_attributes(stations: DataFrame) -> DataFrame:
    """Select the station attributes used as features, filling missing columns with nulls."""
    renamed = stations.withColumnsRenamed(COORDINATE_RENAMES)
    dtypes = {"station_type": "string", **dict.fromkeys(SITE_INPUTS, "double")}
    attributes = [
        (F.col(name) if name in renamed.columns else F.lit(None))
        .cast(dtype)
        .alias(name)
        for name, dtype in dtypes.items()
    ]
    return renamed.select("station_id", *attributes)


def with_site_attributes(
    blocks: DataFrame, spans: DataFrame, stations: DataFrame
) -> DataFrame:
    """Add station attributes to blocks; they are null or 'unknown' for unlisted stations."""
    enriched = series.join_stations(blocks, spans, _select_site_attributes(stations))
    return enriched.fillna({"station_type": UNKNOWN_TYPE})


def get_first_origins(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Return each station's first origin and site attributes without building the panel."""
    first_origin = clock.epoch_hour_to_timestamp(F.col("first_hour")).alias(
        ORIGIN_COLUMN
    )
    origins = series.compute_station_spans(readings).select("station_id", first_origin)
    enriched = origins.join(_select_site_attributes(stations), "station_id", "left")
    return enriched.fillna({"station_type": UNKNOWN_TYPE})


def to_forecast_origins(blocks: DataFrame) -> DataFrame:
    """Drop the overlap between blocks and add each hour's forecast origin timestamp."""
    return blocks.filter(series.is_core_hour()).withColumn(
        ORIGIN_COLUMN, clock.epoch_hour_to_timestamp(F.col("hour"))
    )


def build_panel(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Build a dense hourly panel from each station's first to last reading; gaps are null."""
    require_readings(readings)
    spans = materialize(series.compute_station_spans(readings))
    enriched = with_site_attributes(
        to_forecast_origins(series.build_dense_blocks(readings, spans=spans)),
        spans,
        stations,
    )
    return enriched.select(
        "station_id", ORIGIN_COLUMN, "no2_ug_m3", "station_type", *SITE_INPUTS
    )
