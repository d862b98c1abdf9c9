"""Schemas and column constraints for the input and warehouse tables."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from airtide.errors import SchemaError

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
INSTANT = TimestampType()
BYTES = BinaryType()

STATION_HOUR_KEY = ["station_id", "observed_at"]

# Column holding the forecast origin, the hour from which a forecast is made.
ORIGIN_COLUMN = "prediction_created_at"

# Validation status of a landed input that may be written to the store. Any other status is a
# rejection reason.
ACCEPTED = "accepted"

# Field names of the networks' wide text format: eight identifying fields, then a value and a
# flag for each of the day's 24 hourly slots.
BASE_FIELDS = [
    "provincia",
    "municipio",
    "estacion",
    "magnitud",
    "punto_muestreo",
    "ano",
    "mes",
    "dia",
]
SLOTS = range(1, 25)
VALUE_FIELDS = [f"h{slot:02d}" for slot in SLOTS]
FLAG_FIELDS = [f"v{slot:02d}" for slot in SLOTS]
SLOT_FIELDS = [name for pair in zip(VALUE_FIELDS, FLAG_FIELDS) for name in pair]
WIDE_FIELDS = BASE_FIELDS + SLOT_FIELDS

# Station catalogue fields required for ingestion.
CATALOGUE_FIELDS = [
    "codigo",
    "codigo_corto",
    "estacion",
    "direccion",
    "cod_tipo",
    "nom_tipo",
    "altitud",
    "longitud",
    "latitud",
    "fecha_alta",
    "no2",
]

# Station attributes used for analysis.
STATION_ATTRIBUTES = [
    "station_name",
    "station_type",
    "altitude_m",
    "longitude",
    "latitude",
]

# Hourly variables of the weather archive.
WEATHER_VARIABLES = [
    "temperature_2m",
    "relative_humidity_2m",
    "precipitation",
    "pressure_msl",
    "wind_speed_10m",
    "wind_direction_10m",
]


def optional_field(
    name: str, dtype: DataType, max_length: int | None = None
) -> StructField:
    """Create a nullable field; ``max_length`` is the string length limit in code points."""
    return StructField(
        name, dtype, True, {"max_length": max_length} if max_length else None
    )


def required_field(
    name: str, dtype: DataType, max_length: int | None = None
) -> StructField:
    """Create a non-nullable field; ``max_length`` is the string length limit in code points."""
    return StructField(
        name, dtype, False, {"max_length": max_length} if max_length else None
    )


READINGS = StructType(
    [
        required_field("station_id", TEXT, 16),
        required_field("observed_at", INSTANT),
        required_field("no2_ug_m3", DOUBLE),
        required_field("validity", TEXT, 1),
        required_field("source_file", TEXT, 255),
        required_field("source_year", INT),
        required_field("ingested_at", INSTANT),
    ]
)

STATIONS = StructType(
    [
        required_field("station_id", TEXT, 16),
        optional_field("station_code", INT),
        required_field("station_name", TEXT, 255),
        optional_field("address", TEXT, 500),
        optional_field("station_type_code", TEXT, 16),
        optional_field("station_type", TEXT, 100),
        optional_field("altitude_m", DOUBLE),
        optional_field("longitude", DOUBLE),
        optional_field("latitude", DOUBLE),
        optional_field("opened_on", DATE),
        required_field("measures_no2", BOOLEAN),
        required_field("ingested_at", INSTANT),
    ]
)

WEATHER = StructType(
    [
        required_field("observed_at", INSTANT),
        *(optional_field(name, DOUBLE) for name in WEATHER_VARIABLES),
        required_field("latitude", DOUBLE),
        required_field("longitude", DOUBLE),
        required_field("source_name", TEXT, 100),
        required_field("ingested_at", INSTANT),
    ]
)

WIDE_RECORDS = StructType(
    [
        required_field("source_file", TEXT),
        required_field("line_no", LONG),
        *(optional_field(name, TEXT) for name in WIDE_FIELDS),
    ]
)

LANDED_FILES = StructType(
    [
        required_field("file_id", LONG),
        required_field("file_name", TEXT),
        required_field("resource_year", INT),
        required_field("landed_at", INSTANT),
        required_field("payload", BYTES),
    ]
)

CATALOGUE_LINES = StructType(
    [
        required_field("line_id", LONG),
        *(optional_field(name, TEXT) for name in CATALOGUE_FIELDS),
    ]
)

WEATHER_RESPONSES = StructType(
    [
        required_field("response_id", LONG),
        required_field("start_date", DATE),
        required_field("end_date", DATE),
        required_field("latitude", DOUBLE),
        required_field("longitude", DOUBLE),
        required_field("fetched_at", INSTANT),
        optional_field("body_json", TEXT),
    ]
)

GRID_RESPONSES = StructType(
    [
        required_field("response_id", LONG),
        required_field("location_id", LONG),
        required_field("endpoint", TEXT),
        required_field("fetched_at", INSTANT),
        optional_field("body_json", TEXT),
    ]
)

HOURLY_TEMPERATURES = StructType(
    [
        optional_field("local_date", TEXT),
        optional_field("local_hour", INT),
        optional_field("temp_c", DOUBLE),
    ]
)

FORECASTS = StructType(
    [
        required_field("station_id", TEXT),
        required_field(ORIGIN_COLUMN, INSTANT),
        required_field("target_at", INSTANT),
        required_field("horizon_hours", INT),
        required_field("predicted_no2_ug_m3", DOUBLE),
        required_field("model_version", TEXT),
        required_field("generated_at", INSTANT),
    ]
)

BACKTEST_METRICS = StructType(
    [
        required_field("horizon_hours", INT),
        required_field("fold", INT),
        required_field("model", TEXT),
        required_field("scope", TEXT),
        optional_field("station_id", TEXT),
        required_field("validation_start", INSTANT),
        required_field("validation_end", INSTANT),
        required_field("row_count", LONG),
        *(optional_field(name, DOUBLE) for name in ("mae", "rmse", "mase", "smape")),
    ]
)

STATION_DAILY = StructType(
    [
        required_field("station_id", TEXT),
        required_field("station_name", TEXT),
        required_field("observed_date", INSTANT),
        required_field("observed_hours", LONG),
        *(
            optional_field(f"{statistic}_no2_ug_m3", DOUBLE)
            for statistic in ("avg", "min", "max")
        ),
    ]
)


def require_columns(df: DataFrame, columns: Iterable[str], dataset_name: str) -> None:
    """Raise ``SchemaError`` if ``df`` is missing any of ``columns``; extra columns are allowed."""
    actual_columns = set(df.columns)
    missing = [name for name in columns if name not in actual_columns]
    if missing:
        raise SchemaError(f"missing columns in {dataset_name}: {', '.join(missing)}")


def enforce_schema(df: DataFrame, schema: StructType, dataset_name: str) -> DataFrame:
    """Select the schema's columns, raising ``SchemaError`` on a missing column or type mismatch."""
    require_columns(df, schema.names, dataset_name)
    type_mismatches = [
        f"{field.name} is {actual_type.simpleString()}, not {field.dataType.simpleString()}"
        for field in schema
        if (actual_type := df.schema[field.name].dataType) != field.dataType
    ]
    if type_mismatches:
        raise SchemaError(
            f"wrong types in {dataset_name}: {'; '.join(type_mismatches)}"
        )
    return df.select(*schema.names)
