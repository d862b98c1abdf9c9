"""Line-by-line, standard-library reference parser for deliveries, used to verify the Spark jobs."""

import csv
import hashlib
import io
import math
import re
import zipfile
from datetime import UTC, datetime
from zoneinfo import ZoneInfo

from airtide.schemas import BASE_FIELDS, SLOT_FIELDS

ZONE = ZoneInfo("Europe/Brussels")


def parse_number(text):
    text = (text or "").strip()
    if not re.fullmatch(r"[0-9eE.+-]+", text):
        return None
    try:
        return float(text) if math.isfinite(float(text)) else None
    except ValueError:
        return None


def to_utc_timestamp(row, hour):
    parts = [parse_number(row.get(name)) for name in ("ANO", "MES", "DIA")]
    if None in parts or any(part % 1 for part in parts) or not 1996 <= parts[0] <= 2100:
        return None
    try:
        local = datetime(*map(int, parts), hour, fold=1, tzinfo=ZONE)
    except ValueError:
        return None
    return (
        local.astimezone(UTC)
        if local.astimezone(UTC).astimezone(ZONE).hour == hour
        else None
    )


class CsvMember:
    def __init__(self, name: str, content: bytes):
        self.name = name
        self.size = len(content)
        self.sha256 = hashlib.sha256(content).hexdigest()
        try:
            text, self.encoding = content.decode("utf-8-sig"), "utf-8"
        except UnicodeDecodeError:
            text, self.encoding = content.decode("latin-1"), "latin-1"
        parsed = [
            next(csv.reader([ln], delimiter=";"))
            for ln in re.split("\r?\n", text)
            if ln
        ]
        self.header = [name.strip().upper() for name in parsed[0]] if parsed else []
        self.rows = [dict(zip(self.header, fields)) for fields in parsed[1:]]
        self.no2_rows = [
            row for row in self.rows if parse_number(row.get("MAGNITUD")) == 8
        ]

    def missing(self, required_columns) -> str:
        return ",".join(
            sorted({name.upper() for name in required_columns} - set(self.header))
        )

    def readings(self, year):
        for row in self.no2_rows:
            for slot in range(1, 25):
                value = parse_number(row.get(f"H{slot:02}"))
                timestamp = to_utc_timestamp(row, slot - 1)
                has_valid_flag = row.get(f"V{slot:02}", "").strip() in ("V", "v")
                has_valid_key = (
                    row.get("PUNTO_MUESTREO")
                    and timestamp
                    and parse_number(row["ANO"]) == year
                )
                if (
                    has_valid_flag
                    and has_valid_key
                    and value is not None
                    and value >= 0
                ):
                    yield (row["PUNTO_MUESTREO"].split("_")[0], timestamp), (
                        value,
                        self.name,
                        year,
                    )


class Delivery:
    def __init__(self, file: dict):
        self.file = file
        self.members = []
        self.readings = {}
        self.verdict = self._judge(file["file_name"], file["payload"])

    def _judge(self, file_name, payload) -> str:
        suffix = file_name[-4:].lower()
        if suffix not in (".csv", ".zip"):
            return "bad_suffix"
        contents = {file_name.split("/")[-1]: payload}
        try:
            if suffix == ".zip" or not payload:
                archive = zipfile.ZipFile(io.BytesIO(payload))
                paths = [
                    path for path in archive.namelist() if path[-4:].lower() == ".csv"
                ]
                contents = {path: archive.read(path) for path in paths}
        except zipfile.BadZipFile:
            return "unreadable"
        self.members = [CsvMember(*item) for item in sorted(contents.items())]
        if not self.members:
            return "no_csv"
        for member in self.members:
            if member.missing(BASE_FIELDS) or (
                member.no2_rows and member.missing(SLOT_FIELDS)
            ):
                return "missing_columns"
        for member in self.members:
            self.readings.update(member.readings(self.file["resource_year"]))
        return "accepted" if self.readings else "no_rows"


def get_latest_readings(deliveries) -> list[tuple]:
    """Return the latest (station, time, value, member, year, file, landed_at) per station-hour."""
    latest = {}
    for delivery in sorted(
        deliveries, key=lambda d: (d.file["landed_at"], d.file["file_id"])
    ):
        lineage = (delivery.file["file_id"], delivery.file["landed_at"])
        latest |= {
            key: (*key, *reading, *lineage)
            for key, reading in delivery.readings.items()
        }
    return sorted(latest.values())
