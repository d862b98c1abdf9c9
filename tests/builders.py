"""Builders for small test input tables. All stations, files and values are synthetic."""

import io
import json
import zipfile
from datetime import UTC, datetime, timedelta

from airtide import schemas
from airtide.sources.tables import create_literal_table

START = datetime(2024, 1, 1, tzinfo=UTC)
RUN_TIME = datetime(2026, 3, 4, 5, 6, 7, tzinfo=UTC)


def at_hour(hours: float) -> datetime:
    return START + timedelta(hours=hours)


def parse_utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def table(spark, schema, records):
    """Build a DataFrame with the given schema from dicts; missing fields are null."""
    ddl = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in schema)
    return create_literal_table(
        spark, ([row.get(n) for n in schema.names] for row in records), ddl
    )


def collect_dicts(df) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df, *columns) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, nulls first."""
    rows = [tuple(row.values()) for row in collect_dicts(df.select(*columns or "*"))]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def make_wide_line(station="0042", day="2024-02-05", pollutant="8", **fields) -> dict:
    """Build a valid wide-format record with value n in slot n; ``fields`` overrides defaults."""
    year, month, day_of_month = day.split("-")
    return {
        "source_file": "month.csv",
        "provincia": "00",
        "municipio": "4",
        "estacion": "2",
        "magnitud": pollutant,
        "punto_muestreo": station and f"{station}_8_5",
        "ano": year,
        "mes": month,
        "dia": day_of_month,
        **{name: str(slot) for slot, name in enumerate(schemas.VALUE_FIELDS, start=1)},
        **dict.fromkeys(schemas.FLAG_FIELDS, "V"),
        **fields,
    }


def make_wide_records(spark, *lines):
    records = [
        {"line_no": line_no, **line} for line_no, line in enumerate(lines, start=1)
    ]
    return table(spark, schemas.WIDE_RECORDS, records)


def build_csv_text(*lines, fields=tuple(schemas.WIDE_FIELDS), ending="\n") -> str:
    rows = [
        [name.upper() for name in fields],
        *([ln.get(n) or "" for n in fields] for ln in lines),
    ]
    return "".join(";".join(row) + ending for row in rows)


def build_zip_archive(members: dict, compression=zipfile.ZIP_DEFLATED) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def make_landed_file(file_id, file_name, payload, year=2024, landed=0) -> dict:
    return {
        "file_id": file_id,
        "file_name": file_name,
        "resource_year": year,
        "landed_at": at_hour(landed),
        "payload": payload.encode() if isinstance(payload, str) else payload,
    }


def landed_files(spark, *files):
    return table(spark, schemas.LANDED_FILES, files)


def load(station, hour, value, loaded=10_000, validity="V", **overrides) -> dict:
    return {
        "station_id": station,
        "observed_at": at_hour(hour),
        "no2_ug_m3": value,
        "validity": validity,
        "source_file": "month.csv",
        "source_year": at_hour(hour).year,
        "ingested_at": at_hour(loaded),
        **overrides,
    }


def make_readings_df(spark, *rows):
    return table(spark, schemas.READINGS, rows)


def make_hourly_readings_df(spark, **series):
    """Build a readings DataFrame from one ``{hour: value}`` mapping per station."""
    rows = (
        load(station, *reading)
        for station, readings in series.items()
        for reading in readings.items()
    )
    return make_readings_df(spark, *rows)


def make_station(station_id, **overrides) -> dict:
    return {
        "station_id": station_id,
        "station_name": f"Site {station_id}",
        "station_type": "roadside",
        "altitude_m": 500.0,
        "longitude": -4.0,
        "latitude": 41.0,
        "measures_no2": True,
        "ingested_at": START,
        **overrides,
    }


def stations(spark, *rows):
    records = [make_station(row) if isinstance(row, str) else row for row in rows]
    return table(spark, schemas.STATIONS, records)


def make_weather_df(spark, temperatures: dict):
    defaults = {
        "latitude": 41.0,
        "longitude": -4.0,
        "source_name": "earlier",
        "ingested_at": START,
    }
    rows = [
        {"observed_at": at_hour(h), "temperature_2m": t, **defaults}
        for h, t in temperatures.items()
    ]
    return table(spark, schemas.WEATHER, rows)


def build_weather_json(
    times, values, variables=tuple(schemas.WEATHER_VARIABLES), **top_level
) -> str:
    return json.dumps(
        {**top_level, "hourly": {"time": times, **dict.fromkeys(variables, values)}}
    )


def forecast(station_id, origin, horizon, value, version="v1", generated=0) -> dict:
    return {
        "station_id": station_id,
        "prediction_created_at": at_hour(origin),
        "target_at": at_hour(origin + horizon),
        "horizon_hours": horizon,
        "predicted_no2_ug_m3": value,
        "model_version": version,
        "generated_at": at_hour(generated),
    }


def make_forecasts_df(spark, *rows):
    return table(spark, schemas.FORECASTS, rows)
