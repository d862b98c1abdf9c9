"""Write pages to WARC files, and read WARC files into one nested row per capture.

A crawler stores one fetch as several records: the response (or a revisit, if it has seen the
payload before), the request, and metadata. They reference each other via ``WARC-Concurrent-To``
and need not be adjacent or even in the same file, so captures are assembled with joins.
"""

import gzip
import io
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain, groupby

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from airtide.llm.frames import (
    salted_left_join,
    checkpoint_and_cleanup,
    with_group_aggregates,
)
from airtide.llm.streams import create_file, open_file
from airtide.llm.texts import SLICE_BYTES, slice_by_size, to_utf8_bytes
from airtide.llm.warc_format import (
    CorruptArchiveError,
    format_capture,
    format_warcinfo,
    parse_records,
)
from airtide.sources.filesystem import Folder

ARCHIVE_BYTES = 1 << 30

RECORD_SCHEMA = """
    file string, record_no long, record_id string, record_type string, target_uri string,
    date string, concurrent_to array<string>, refers_to string, declared_digest string,
    start_line string, fields map<string, string>, payload_bytes long, payload_digest string,
    payload binary, problem string
"""

_BATCH_BYTES = 4 << 20


def write_warc(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Write each page (``page_id``, ``url``, ``html``) as a capture into a new ``folder``.

    A capture consists of a response with the UTF-8 html as payload, its request, and a metadata
    record with the ``page-id``. Identical payloads of at least ``min_revisit_bytes`` are
    deduplicated: the page with the largest id is written as the response, and the others as
    revisits that refer to it. Returns the ``file``, ``n_captures`` and ``n_bytes`` of each archive.

    Null html becomes an empty payload, a null URL becomes ``about:blank``, and characters that are
    invalid in a URI are percent-encoded. Null ids sort lowest, and the record id breaks ties. Rows
    that match in all three columns are written once. Other columns are ignored, and empty input
    produces no archives.
    """
    output_dir = Folder(pages.sparkSession, folder)
    if output_dir.names():
        raise FileExistsError(f"{folder} is not empty")
    uri = output_dir.uri
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        captures = (format_capture(page, date) for page in _deduplicate_pages(batches))
        for archive_no, first_capture in enumerate(captures):
            name = f"archive-{TaskContext.get().partitionId():07d}-{archive_no:05d}.warc.gz"
            with create_file(f"{uri}/{name}") as stream:
                count, size = 0, stream.write(format_warcinfo(name, date))
                for capture in chain([first_capture], captures):
                    count, size = count + 1, size + stream.write(capture)
                    if size >= archive_bytes:
                        break
            yield pa.record_batch(
                {"file": [name], "n_captures": [count], "n_bytes": [size]}
            )

    df = pages.select(
        "page_id",
        to_utf8_bytes("url").alias("url"),
        to_utf8_bytes("html").alias("payload"),
    )
    # WARC payload digests use SHA-1, but deduplication uses SHA-256 for collision resistance.
    df = df.withColumn("content", F.unhex(F.sha2("payload", 256)))
    capture_key = F.concat_ws(
        " ", F.lit(date), "page_id", F.hex("url"), F.hex("content")
    )
    df = df.withColumn("capture", F.md5(capture_key))
    revisits = _find_revisits(df.where(F.length("payload") >= min_revisit_bytes))
    joined = df.drop("content").repartition("capture").join(revisits, "capture", "left")
    ordered = joined.sortWithinPartitions("capture")
    archives = checkpoint_and_cleanup(
        ordered.mapInArrow(
            write_partition, "file string, n_captures long, n_bytes long"
        )
    )
    output_dir.create_text("_SUCCESS", "")
    return archives


def read_records(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Read a folder's ``.warc`` and ``.warc.gz`` files into one ``RECORD_SCHEMA`` row per record.

    Each file is streamed by a single task. ``fields`` holds the headers of an HTTP message or the
    content of a metadata record. If ``payloads`` is false, only payload size and digest are kept.
    A corrupt file yields its records up to the error, then one row with the error in ``problem``.
    """
    spark_schema = StructType.fromDDL(RECORD_SCHEMA)
    arrow_schema = to_arrow_schema(spark_schema)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        paths = chain.from_iterable(batch["path"].to_pylist() for batch in batches)
        rows, size = [], 0
        for record in chain.from_iterable(
            _read_file_records(path, payloads) for path in paths
        ):
            rows.append(record)
            size += 1_000 + len(record.get("payload") or b"")
            if size >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                rows, size = [], 0
        yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    options = {"pathGlobFilter": "*.{warc,warc.gz}", "recursiveFileLookup": True}
    files = spark.read.format("binaryFile").options(**options).load(folder)
    return files.select("path").mapInArrow(read_partition, spark_schema)


def assemble_captures(records: DataFrame) -> DataFrame:
    """Group ``read_records`` output into one row per response or revisit, with related records.

    The columns are ``capture_id``, ``target_uri``, ``captured_at``, the ``response`` record, the
    arrays ``requests`` and ``metadata``, and for a revisit the ``original`` that it refers to, with
    that capture's id, payload size, digest and metadata.

    A request or metadata record belongs to a capture if either references the other as concurrent,
    or if it references one of the capture's requests. Missing parts become empty arrays or a null
    original. Orphaned records and records without an id are dropped. Records are deduplicated by
    id, keeping the first by file and position.
    """
    row_number = F.row_number().over(
        Window.partitionBy("record_id").orderBy("file", "record_no")
    )
    keyed = records.drop("problem").where("record_id IS NOT NULL")
    keyed = keyed.select(
        "record_id", F.struct("*").alias("record"), row_number.alias("copy")
    )
    records = checkpoint_and_cleanup(keyed.where("copy = 1").drop("copy"))
    record_type = F.col("record.record_type")
    responses = records.where(record_type.isin("response", "revisit")).toDF(
        "capture_id", "response"
    )
    related_records = records.where(record_type.isin("request", "metadata"))

    def collect_by_type(type_name: str) -> Column:
        matches = F.collect_list(F.when(record_type == type_name, F.col("record")))
        return F.array_sort(
            matches, lambda a, b: F.when(a.record_id < b.record_id, -1).otherwise(1)
        )

    joined = related_records.join(
        _map_records_to_captures(responses, related_records), "record_id"
    )
    grouped = joined.groupBy("capture_id").agg(
        collect_by_type("request").alias("requests"),
        collect_by_type("metadata").alias("metadata"),
    )
    captures = responses.join(grouped, "capture_id", "left").select(
        "capture_id",
        "response.target_uri",
        F.try_to_timestamp("response.date").alias("captured_at"),
        "response",
        *(F.coalesce(name, F.array()).alias(name) for name in ("requests", "metadata")),
    )
    return _resolve_revisits(checkpoint_and_cleanup(captures))


def _find_revisits(df: DataFrame) -> DataFrame:
    """Map each ``capture`` with a duplicate payload to the ``original`` that stores it."""
    content_hashes = checkpoint_and_cleanup(
        df.select("content", "page_id", "capture", "url")
    )
    original = F.max(F.struct("page_id", "capture", "url")).alias("original")
    aggregates = [original, F.count("*").alias("copies")]
    duplicates = with_group_aggregates(
        content_hashes, ["content"], aggregates, ["capture"], F.col("copies") > 1
    )
    return (
        duplicates.where("capture != original.capture")
        .select("capture", "original")
        .distinct()
    )


def _map_records_to_captures(
    responses: DataFrame, related_records: DataFrame
) -> DataFrame:
    """Map ``record_id`` to ``capture_id``; unmatched ids are dropped by a downstream join."""
    record_refs = related_records.select(
        "record_id",
        F.explode("record.concurrent_to").alias("capture_id"),
        "record.record_type",
    )
    response_refs = responses.select(
        F.explode("response.concurrent_to").alias("record_id"), "capture_id"
    )
    request_links = (
        record_refs.where("record_type = 'request'")
        .drop("record_type")
        .union(response_refs)
    )
    indirect_links = record_refs.select(
        "record_id", F.col("capture_id").alias("request_id")
    ).join(request_links.toDF("request_id", "capture_id"), "request_id")
    direct_links = record_refs.drop("record_type").union(response_refs)
    return direct_links.union(indirect_links.drop("request_id")).distinct()


def _resolve_revisits(captures: DataFrame) -> DataFrame:
    original = F.struct(
        "capture_id", "response.payload_bytes", "response.payload_digest", "metadata"
    )
    is_revisit = F.col("response.record_type") == "revisit"
    responses = captures.where(~is_revisit)
    originals = responses.select(
        F.col("capture_id").alias("refers_to"), original.alias("original")
    )
    # Arrow cannot represent a null struct with non-nullable fields.
    originals = originals.withColumn(
        "original",
        F.col("original").cast(originals.schema["original"].dataType.toNullable()),
    )
    revisits = captures.where(is_revisit).withColumn(
        "refers_to", F.col("response.refers_to")
    )
    resolved = salted_left_join(
        revisits, originals, ["refers_to"], ["capture_id"]
    ).drop("refers_to")
    return responses.unionByName(resolved, allowMissingColumns=True)


def _read_file_records(path: str, payloads: bool) -> Iterator[dict]:
    record_no = 0
    with io.BufferedReader(open_file(path), 1 << 20) as raw:
        stream = gzip.GzipFile(fileobj=raw, mode="rb") if path.endswith(".gz") else raw
        try:
            for record in parse_records(stream, payloads):
                yield {"file": path, "record_no": record_no, **record}
                record_no += 1
        except (CorruptArchiveError, EOFError, gzip.BadGzipFile, zlib.error) as error:
            yield {"file": path, "record_no": record_no, "problem": str(error)}


def _deduplicate_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    pages = (
        page
        for batch in batches
        for start, end in slice_by_size(
            pc.binary_length(batch["payload"]).to_numpy(), SLICE_BYTES
        )
        for page in batch[start:end].to_pylist()
    )
    return (
        next(duplicates)
        for _, duplicates in groupby(pages, key=lambda page: page["capture"])
    )
