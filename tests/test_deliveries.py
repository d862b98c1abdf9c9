import zipfile

import pyarrow.parquet as pq
import pytest

from airtide.errors import MissingDataError
from airtide.jobs import ingestion
from airtide.plans import ingestion as queries
from airtide.schemas import BASE_FIELDS, SLOT_FIELDS, WIDE_FIELDS
from airtide.sources.store import TableStore
from tests import brute_force
from tests.builders import (
    RUN_TIME,
    build_csv_text,
    make_landed_file,
    landed_files,
    collect_sorted_tuples,
    make_wide_line,
    build_zip_archive,
)

READING_COLUMNS = [
    "station_id",
    "observed_at",
    "no2_ug_m3",
    "source_file",
    "source_year",
]


def make_edge_case_files() -> list[dict]:
    """Build synthetic landed files, several of them deliberately malformed or corrupt."""
    valid_csv = build_csv_text(make_wide_line(), make_wide_line(pollutant="14"))
    quoted_csv = build_csv_text(
        make_wide_line(
            punto_muestreo='"q;""1""_8_5"', note='"a;b"', h01='"77"', h02='""'
        ),
        make_wide_line(station='in"side', note="x"),
        fields=["note", *reversed(WIDE_FIELDS)],
        ending="\r\n",
    )
    ragged_csv = "\n\n" + build_csv_text(make_wide_line(station="r")).lower().replace(
        "ano", " ano\t"
    )
    ragged_csv += (
        "\n0;4;2;8;short_8_5;2024;2;6;5;V;6\n \n"
        + "0;4;2;8;long_8_5;2024;2;7"
        + ";9;V" * 30
    )
    checksum_members = {
        "a.csv": valid_csv,
        "b.csv": build_csv_text(make_wide_line(station="crc")),
    }
    uncompressed_zip = build_zip_archive(checksum_members, zipfile.ZIP_STORED)
    monthly_members = {
        "y/z.csv": build_csv_text(
            make_wide_line(h01="60"), make_wide_line(h01="61", v02="N")
        ),
        "y/Z.CSV": build_csv_text(make_wide_line(h01="62")),
        "y/empty.csv/": "",
        "notes.xml": "<notes/>",
        "inner.zip": build_zip_archive(
            {"hidden.csv": build_csv_text(make_wide_line(station="hidden"))}
        ),
    }
    missing_slot_members = {
        "a.csv": valid_csv,
        "b.csv": build_csv_text(make_wide_line(pollutant="6"), fields=BASE_FIELDS),
    }
    return [
        make_landed_file(1, "in/plain.csv", valid_csv),
        make_landed_file(2, "months.ZIP", build_zip_archive(monthly_members), landed=5),
        make_landed_file(
            3, "earlier.csv", build_csv_text(make_wide_line(h01="70")), landed=4
        ),
        make_landed_file(
            4, "bom.csv", "\ufeff" + build_csv_text(make_wide_line(station="ñu"))
        ),
        make_landed_file(
            5,
            "latin.csv",
            build_csv_text(make_wide_line(station="añil")).encode("latin-1"),
        ),
        make_landed_file(6, "quoted.csv", quoted_csv),
        make_landed_file(7, "ragged.csv", ragged_csv),
        make_landed_file(8, "notes.txt", valid_csv),
        make_landed_file(9, "empty.csv", b""),
        make_landed_file(10, "cut.zip", build_zip_archive({"a.csv": valid_csv})[:-30]),
        make_landed_file(
            11, "checksum.zip", uncompressed_zip.replace(b"crc_8_5", b"bad_8_5")
        ),
        make_landed_file(12, "nothing.zip", build_zip_archive({"a.txt": valid_csv})),
        make_landed_file(
            13,
            "blank_member.zip",
            build_zip_archive({"a.csv": valid_csv, "b.csv": ""}),
            landed=9,
        ),
        make_landed_file(
            14,
            "no_flag.csv",
            build_csv_text(make_wide_line(), fields=WIDE_FIELDS[:-1]),
            landed=9,
        ),
        make_landed_file(15, "other_gas.zip", build_zip_archive(missing_slot_members)),
        make_landed_file(16, "other_year.csv", valid_csv, year=2023, landed=9),
        make_landed_file(17, "header.csv", build_csv_text().strip()),
    ]


@pytest.fixture(scope="module")
def files(medium_tables) -> list[dict]:
    sample_files = pq.read_table(f"{medium_tables}/landed_files.parquet").to_pylist()
    return sample_files + [
        {**file, "file_id": -file["file_id"]} for file in make_edge_case_files()
    ]


@pytest.fixture(scope="module")
def folder(spark, files, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("tables")
    landed_files(spark, *files).write.parquet(f"{path}/landed_files.parquet")
    return str(path)


@pytest.fixture(scope="module")
def expected(files) -> list[brute_force.Delivery]:
    return [brute_force.Delivery(file) for file in files]


def test_archive_members_report_size_and_checksum_of_raw_bytes(spark, folder, expected):
    assert collect_sorted_tuples(queries.archive_members(spark, folder)) == sorted(
        (delivery.file["file_id"], position, member.name, member.size, member.sha256)
        for delivery in expected
        for position, member in enumerate(delivery.members, start=1)
    )


def test_csv_audit_detects_header_and_encoding_per_member(spark, folder, expected):
    assert collect_sorted_tuples(queries.csv_member_audit(spark, folder)) == sorted(
        (
            delivery.file["file_id"],
            m.name,
            m.encoding,
            len(m.header),
            len(m.rows),
            len(m.no2_rows),
        )
        + (m.missing(BASE_FIELDS), m.missing(SLOT_FIELDS))
        for delivery in expected
        for m in delivery.members
    )


def test_validates_landed_files_and_quarantines_rejects(spark, folder, expected, store):
    verdicts = collect_sorted_tuples(
        queries.landed_file_verdicts(spark, folder, store.root)
    )
    assert verdicts == sorted(
        (
            delivery.file["file_id"],
            delivery.file["file_name"],
            delivery.verdict,
            len(delivery.readings),
        )
        for delivery in expected
    )
    rejected = [row for row in verdicts if row[2] != "accepted"]
    assert collect_sorted_tuples(store.quarantined("landed_files")) == rejected
    assert {name: verdict for file_id, name, verdict, _ in rejected if file_id < 0} == {
        "notes.txt": "bad_suffix",
        "empty.csv": "unreadable",
        "cut.zip": "unreadable",
        "checksum.zip": "unreadable",
        "nothing.zip": "no_csv",
        "blank_member.zip": "missing_columns",
        "no_flag.csv": "missing_columns",
        "other_year.csv": "no_rows",
        "header.csv": "no_rows",
    }


def test_ingestion_keeps_latest_valid_reading_and_is_idempotent(
    spark, folder, expected, store
):
    latest_readings = [row[:5] for row in brute_force.get_latest_readings(expected)]
    for _ in range(2):
        assert (
            collect_sorted_tuples(
                queries.ingest_readings(spark, folder, store.root), *READING_COLUMNS
            )
            == latest_readings
        )
    assert set(store.readings_by_year.folders()) == {
        str(row[4]) for row in latest_readings
    }


def test_year_partition_is_overwritten_but_upserts_never_delete(
    spark, store: TableStore
):
    def ingest(*files, **options):
        return ingestion.ingest_readings(
            store, landed_files(spark, *files), RUN_TIME, **options
        )

    def get_year_station_pairs(table):
        return collect_sorted_tuples(
            table.read().select("source_year", "station_id").distinct()
        )

    prior_year_file = make_landed_file(
        1, "a.csv", build_csv_text(make_wide_line("old", "2023-05-05")), year=2023
    )
    first_file, second_file = (
        make_landed_file(2, "b.csv", build_csv_text(make_wide_line(n)))
        for n in ("first", "second")
    )
    assert ingest(prior_year_file, first_file) == ingestion.IngestionResult(
        "air_quality", rows=48, rejected=0
    )
    assert ingest(prior_year_file, second_file, years=[2024]).rows == 24
    with pytest.raises(MissingDataError, match="2022"):
        ingest(first_file, years=[2022, 2024])

    assert get_year_station_pairs(store.readings_by_year) == [
        (2023, "old"),
        (2024, "second"),
    ]
    assert get_year_station_pairs(store.readings) == [
        (2023, "old"),
        (2024, "first"),
        (2024, "second"),
    ]
