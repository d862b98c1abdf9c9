"""Registry of published model versions, one of which is active."""

import uuid
from collections.abc import Mapping
from dataclasses import asdict, dataclass
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from airtide.errors import MissingDataError
from airtide.operators.features import FeatureSpec
from airtide.sources.filesystem import CommitLog
from airtide.sources.layout import FORMAT_OPTIONS
from airtide.sources.store import TableStore

_METADATA_SCHEMA = """
    horizon_hours int, model_version string, trained_at timestamp, training_start timestamp,
    training_end timestamp, training_rows bigint, features array<string>
"""


def format_model_version(run_time: datetime) -> str:
    """Format a training run's UTC time as a model version, e.g. 20260201T000000Z."""
    return f"{run_time.astimezone(UTC):%Y%m%dT%H%M%SZ}"
