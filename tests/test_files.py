from datetime import date

import pytest

from airtide.errors import MissingDataError, SchemaError
from airtide.schemas import CATALOGUE_FIELDS, WIDE_FIELDS
from airtide.sources import files
from airtide.sources.tables import read_table
from tests.builders import (
    build_csv_text,
    load,
    make_readings_df,
    collect_sorted_tuples,
    make_wide_line,
)


def test_read_deliveries_parses_year_from_file_name(spark, tmp_path):
    (tmp_path / "1999").mkdir()
    (tmp_path / "1999" / "net_2024_0001.csv").write_text("a")
    (tmp_path / "2023.zip").write_text("b")
    landed_files_df = files.read_deliveries(spark, str(tmp_path))
    assert collect_sorted_tuples(landed_files_df, "resource_year", "payload") == [
        (2023, b"b"),
        (2024, b"a"),
    ]


def test_read_catalogue_resolves_columns_by_header_name(spark, tmp_path):
    rows = [
        {"codigo": "01", "fecha_alta": "1/2/2003"},
        {"codigo": "02", "estacion": '"Río; sur"'},
    ]
    csv_text = build_csv_text(*rows, fields=["via", *reversed(CATALOGUE_FIELDS)])
    path = tmp_path / "stations.csv"
    path.write_text(csv_text.replace("FECHA_ALTA", "Fecha alta"), encoding="utf-8-sig")
    catalogue_df = files.read_catalogue(spark, str(path))
    assert collect_sorted_tuples(
        catalogue_df, "line_id", "codigo", "estacion", "fecha_alta"
    ) == [
        (2, "01", None, "1/2/2003"),
        (3, "02", "Río; sur", None),
    ]
    path.write_text(csv_text.replace("LATITUD", "LAT"), encoding="utf-8")
    with pytest.raises(SchemaError, match="LATITUD"):
        files.read_catalogue(spark, str(path))


def test_read_weather_responses_parses_date_range_from_file_name(spark, tmp_path):
    (tmp_path / "weather_2024-01-01_2024-01-31.json").write_text("{}")
    responses_df = files.read_weather_responses(spark, str(tmp_path), 41, -4)
    assert collect_sorted_tuples(
        responses_df, "start_date", "end_date", "latitude", "body_json"
    ) == [(date(2024, 1, 1), date(2024, 1, 31), 41, "{}")]


def test_read_monthly_files_rejects_reordered_columns(spark, tmp_path):
    (tmp_path / "jan.csv").write_text(
        build_csv_text(make_wide_line(), fields=WIDE_FIELDS[::-1])
    )
    with pytest.raises(Exception, match="header does not conform"):
        files.read_monthly_files(spark, str(tmp_path)).collect()


def test_read_temperatures_casts_columns_to_schema_types(spark, tmp_path):
    csv_text = "local_date,temp_c,note,local_hour\n2024-01-01,4.5,x,3\n2024-01-01,,,4\n"
    (tmp_path / "list.csv").write_text(csv_text)
    temperatures_df = files.read_temperatures(spark, str(tmp_path))
    assert collect_sorted_tuples(temperatures_df) == [
        ("2024-01-01", 3, 4.5),
        ("2024-01-01", 4, None),
    ]


def test_station_strings_are_preserved_and_missing_columns_or_paths_raise(
    spark, tmp_path
):
    header = "station_id,station_name,station_type,altitude_m,longitude,latitude"
    (tmp_path / "a.csv").write_text(
        f'{header}\n007," Peña, ""a""","",,1,2\n08,b,,3.5,,\n'
    )
    assert collect_sorted_tuples(files.read_stations(spark, str(tmp_path))) == [
        ("007", ' Peña, "a"', "", None, 1, 2),
        ("08", "b", None, 3.5, None, None),
    ]
    with pytest.raises(SchemaError, match="local_date"):
        files.read_temperatures(spark, str(tmp_path))
    with pytest.raises(MissingDataError, match="absent"):
        files.read_stations(spark, str(tmp_path / "absent"))


def test_read_table_raises_on_missing_table_or_type_mismatch(spark, tmp_path):
    with pytest.raises(MissingDataError, match="no2_readings"):
        read_table(spark, str(tmp_path), "no2_readings")
    readings_df = make_readings_df(spark, load("7", 0, 1.0))
    int_id_df = readings_df.withColumn("station_id", readings_df.station_id.cast("int"))
    int_id_df.write.parquet(f"{tmp_path}/no2_readings.parquet")
    with pytest.raises(SchemaError, match="station_id is int, not string"):
        read_table(spark, str(tmp_path), "no2_readings")
