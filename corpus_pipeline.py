"""Pipeline that cleans raw documents and tokenizes them into a training corpus.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` holds the tables ``documents``,
``labels`` and ``benchmark``. Its output is written as Parquet and read back as the next stage's
``docs``. All stages except the last preserve their input columns, regardless of column names.

Null, empty and wordless texts pass the filters and produce no tokens. Rows with a null id are
checked for toxicity and benchmark contamination, but are ignored by deduplication. Rows with the
same id and text are deduplicated to one row. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtide.llm.contamination import drop_contaminated
from airtide.llm.minhash import drop_near_duplicates
from airtide.llm.queries import train_toxicity_model, token_digests
from airtide.llm.substrings import remove_duplicate_spans
from airtide.llm.toxicity import drop_toxic
from airtide.sources.scratch import create_scratch_folder
from airtide.sources.tables import scan_table


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on the labelled documents in ``sf_dir`` and drop toxic documents."""
    model, _ = train_toxicity_model(spark, sf_dir)
    return drop_toxic(docs, model)


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster (5-word shingle similarity >= 0.8)."""
    return drop_near_duplicates(docs)


def without_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove spans of 50+ words found in an earlier document, and drop documents this empties.

    If an ``n_chars`` column is present, it is recomputed for the modified texts.
    """
    passthrough = F.struct("*").dropFields("text").alias("rest")
    deduped_df = remove_duplicate_spans(docs.select("doc_id", "text", passthrough))
    is_modified = F.col("n_removed") > 0
    columns = {name: F.col("rest")[name] for name in docs.columns} | {
        "text": F.col("text")
    }
    if "n_chars" in columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        columns["n_chars"] = F.when(is_modified, length).otherwise(columns["n_chars"])
    filtered_df = deduped_df.filter(
        ~is_modified | (F.col("n_removed") < F.col("n_words"))
    )
    return filtered_df.select(*(column.alias(name) for name, column in columns.items()))


def without_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing an exact or fuzzy match of a benchmark passage in ``sf_dir``."""
    return drop_contaminated(docs, scan_table(spark, sf_dir, "benchmark"))


def as_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids, with digests of the ids and of the decoded text."""
    return token_digests(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("near_dedup", without_near_duplicates),
    ("substring_dedup", without_repeated_passages),
    ("decontamination", without_benchmark_passages),
    ("bpe", as_tokens),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents`` and return the final stage's output.

    Each stage writes to a new subdirectory of ``output_dir`` named after the stage. The default is
    a scratch directory under ``spark.checkpoint.dir`` that lasts as long as the application.
    """
    output_dir = output_dir or create_scratch_folder(spark)
    docs = scan_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs
