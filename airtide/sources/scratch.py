"""Helpers for checkpointing, materializing and caching intermediate results."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from airtide.sources.filesystem import Folder


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the checkpoint folder (``spark.checkpoint.dir``); only local mode has a default."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root is None:
        if sc.master != "local" and not sc.master.startswith("local["):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = Folder(spark, f"file:{tempfile.gettempdir()}").create_temporary_folder(
            "airtide"
        )
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a shared temporary folder that lasts for the lifetime of the application."""
    return Folder(spark, get_checkpoint_root(spark)).create_temporary_folder("airtide")


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage, truncating its lineage."""
    get_checkpoint_root(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to a scratch folder and read it back, so it is computed only once.

    Unlike a cache, the copy survives executor loss. Unlike ``checkpoint``, it is Parquet, so
    downstream queries still benefit from column pruning and predicate pushdown.
    """
    spark = df.sparkSession
    path = f"{create_scratch_folder(spark)}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for the duration of a ``with`` block. Lost partitions are recomputed."""
    if df.is_cached:
        yield df
        return
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()
