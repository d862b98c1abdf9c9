"""Queries that run each corpus operator on a full table in a data directory and summarize it."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airtide.llm import bpe, warc
from airtide.llm.contamination import mark_contamination
from airtide.llm.embeddings import find_near_duplicate_vectors
from airtide.llm.licenses import scan_licenses
from airtide.llm.minhash import MinHashSpec, find_near_duplicate_groups
from airtide.llm.substrings import remove_duplicate_spans
from airtide.llm.token_files import read_token_files, write_token_files
from airtide.llm.toxicity import ToxicityModel, fit_toxicity
from airtide.llm.urls import apply_url_rules
from airtide.llm.vocabulary import read_tokenizer
from airtide.sources.scratch import create_scratch_folder
from airtide.sources.tables import create_literal_table, scan_table

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
END_OF_DOCUMENT_ID = 2

# URL filter rules as (verdict, host, path).
URL_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's match count at cosine similarity >= 0.9, component and ``kept`` flag."""
    return find_near_duplicate_vectors(scan_table(spark, data_dir, "embeddings"))


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    return token_digests(_read_documents(spark, data_dir), tokenizer_dir).drop(
        "token_ids"
    )


def token_digests(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``ids_sha256``, ``decoded_sha256`` and ``token_ids``."""
    joined_ids = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return bpe.encode_and_decode(
        docs, read_tokenizer(WORD_TOKENIZER, tokenizer_dir)
    ).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(joined_ids, 256).alias("ids_sha256"),
        F.sha2("decoded_text", 256).alias("decoded_sha256"),
        "token_ids",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate spans of 50+ words and return word counts and a digest of what remains."""
    deduplicated = remove_duplicate_spans(
        _read_documents(spark, data_dir), keep_spacing=False
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page's URL is allowed or blocked, and the ``URL_RULES`` entry applied."""
    rules = create_literal_table(
        spark, URL_RULES, "verdict string, host string, path string"
    )
    return apply_url_rules(scan_table(spark, data_dir, "pages"), rules)


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses mentioned in each document and their locations."""
    return scan_licenses(_read_documents(spark, data_dir)).drop("spans")


def packed_tokens(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Write all documents as packed token ids, then read back their offsets and checksums."""
    folder = folder or create_scratch_folder(spark)
    tokenizer = read_tokenizer(BYTE_TOKENIZER, tokenizer_dir)
    write_token_files(
        _read_documents(spark, data_dir), folder, tokenizer, END_OF_DOCUMENT_ID
    )
    stored = read_token_files(spark, folder, as_bytes=True)
    return stored.select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )


def archived_pages(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write all pages as WARC files, then read back payload metadata and revisit references."""

    def extract_page_id(metadata_col: str) -> Column:
        return F.get(metadata_col, 0)["fields"]["page-id"].cast("long")

    def get_payload_field(name: str) -> Column:
        return F.coalesce(f"original.{name}", f"response.{name}").alias(name)

    folder = folder or create_scratch_folder(spark)
    warc.write_warc(scan_table(spark, data_dir, "pages"), folder)
    return warc.assemble_captures(
        warc.read_records(spark, folder, payloads=False)
    ).select(
        extract_page_id("metadata").alias("page_id"),
        get_payload_field("payload_bytes"),
        get_payload_field("payload_digest"),
        "response.record_type",
        extract_page_id("original.metadata").alias("refers_to"),
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's component and ``kept`` flag at 5-gram Jaccard similarity >= 0.85."""
    return find_near_duplicate_groups(
        _read_documents(spark, data_dir), MinHashSpec(threshold=0.85)
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the 20% holdout labels."""
    _, scored = train_toxicity_model(spark, data_dir)
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def train_toxicity_model(
    spark: SparkSession, data_dir: str
) -> tuple[ToxicityModel, DataFrame]:
    """Run ``fit_toxicity`` on the documents in ``data_dir``, excluding the holdout labels."""
    labels = scan_table(spark, data_dir, "labels").filter(~_is_held_out())
    return fit_toxicity(_read_documents(spark, data_dir), labels)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matched items and minimum edit distance."""
    marked = mark_contamination(
        _read_documents(spark, data_dir), scan_table(spark, data_dir, "benchmark")
    )
    return marked.select(
        "doc_id",
        (F.size("matches") > 0).alias("contaminated"),
        F.size("matches").cast("long").alias("n_items"),
        F.array_join(F.col("matches.item_id").cast("array<string>"), ",").alias(
            "items"
        ),
        F.array_min("matches.edits").alias("fewest_edits"),
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_table(spark, data_dir, "documents").select("doc_id", "text")


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
