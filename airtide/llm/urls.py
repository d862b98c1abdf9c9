"""URL allowlists and blocklists, applied with a sort-merge range join.

Reversing the labels of ``blog.example.org`` gives the key ``org.example.blog.``. A host and its
subdomains then form one key interval, and any two rule intervals are either nested or disjoint.
URLs and rules are sorted together and matched in a sweep that keeps a stack of open intervals.

The key space is partitioned into ranges with roughly equal URL counts, splitting large hosts to
avoid skew. Each rule is replicated to every range it overlaps, so the rules are never broadcast.
"""

import string
from bisect import bisect_right
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from airtide.llm.frames import bounded_sample

VERDICTS = ("allow", "block")

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_SAMPLES_PER_RANGE = 10
_MAX_BOUNDARY_CHARS = 300


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` for each page's ``url``.

    The host runs from the first ``://`` to ``/``, ``?`` or ``#`` and is ASCII-lowercased. The path
    continues up to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule matches URLs on its host or any
    subdomain whose path starts with the rule's path. Its name is its host followed by its path.
    The longest name takes precedence, then the longer host, then ``block``. If no rule matches,
    ``rule`` is null and ``default`` applies. A null rule path matches all paths; rules with a
    missing host or unknown verdict are ignored. A task holds only the rules for one host and its
    parent domains at a time.

    Each page row produces one output row, including duplicates and rows with a null id. Other
    columns are ignored, and empty input produces empty output.
    """
    if default not in VERDICTS:
        raise ValueError(
            f"the default must be one of {', '.join(VERDICTS)}, not {default!r}"
        )
    url = F.coalesce("url", F.lit(""))
    host, path = (
        F.regexp_extract(url, _HOST_AND_PATH_PATTERN, group) for group in (1, 2)
    )
    urls = pages.select("page_id", _ascii_lower(host).alias("host"), path.alias("path"))
    urls = urls.withColumn("key", _reverse_host("host"))
    rules = rules.filter(
        (F.col("host") != "") & F.col("verdict").isin(*VERDICTS)
    ).select(
        _ascii_lower(F.col("host")).alias("host"),
        F.coalesce("path", F.lit("")).alias("path"),
        "verdict",
    )
    rules = rules.withColumn("key", _reverse_host("host"))

    # Partition URLs by salted key. Every key with the prefix "a." sorts before "a/".
    salted_key = F.concat("key", F.hex(F.xxhash64("page_id", "path")))
    interval_end = F.concat(F.left("key", F.length("key") - 1), F.lit("/"))
    get_range_id = _make_range_partitioner(
        urls.select(F.left(salted_key, F.lit(_MAX_BOUNDARY_CHARS)).alias("place"))
    )
    rules = rules.withColumn(
        "range", F.sequence(get_range_id("key"), get_range_id(interval_end))
    )
    events = urls.withColumn("range", get_range_id(salted_key)).unionByName(
        rules.withColumn("range", F.explode_outer("range")), allowMissingColumns=True
    )
    sorted_events = events.repartition("range").sortWithinPartitions(
        "range", "key", F.col("verdict").asc_nulls_last()
    )
    schema = urls.select("page_id", "host", "path").schema.toNullable()
    schema = StructType([*schema, *StructType.fromDDL("rule string, verdict string")])
    return sorted_events.mapInArrow(_sweep_sorted_rules, schema).fillna(
        default, subset="verdict"
    )


def _ascii_lower(host: Column) -> Column:
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def _reverse_host(host: str) -> Column:
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def _make_range_partitioner(salted_keys: DataFrame) -> Callable[[Column | str], Column]:
    """Build a UDF that maps a key to its range id, using boundaries from a small sample."""
    # Ranges are hash-partitioned across tasks, so use several per task to balance the load.
    n_ranges = 8 * int(
        salted_keys.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    sample = (
        bounded_sample(salted_keys, n_ranges * _SAMPLES_PER_RANGE)
        .toArrow()["place"]
        .to_pylist()
    )
    bounds = sorted(sample)[_SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE]

    def get_range_id(keys: pa.Array) -> pa.Array:
        return pa.array(
            [bisect_right(bounds, key) for key in keys.to_pylist()], pa.int32()
        )

    return F.arrow_udf(get_range_id, "int")


class _HostRules:
    """Rules for a single host, which apply to every key prefixed by that host's key."""

    def __init__(self, key: str, host: str):
        self.key, self._host = key, host
        self._verdicts: dict[str, str] = {}
        self._lengths: list[int] = []

    def add(self, path: str, verdict: str) -> None:
        """Add a rule. If two rules have the same path, ``block`` takes precedence."""
        self._verdicts[path] = max(verdict, self._verdicts.get(path, verdict))
        if len(path) not in self._lengths:
            self._lengths = sorted([*self._lengths, len(path)], reverse=True)

    def best(self, path: str) -> tuple[str, str | None]:
        """Return the rule name and verdict for the longest prefix match, or ``("", None)``."""
        for length in self._lengths:
            if verdict := self._verdicts.get(path[:length]):
                return self._host + path[:length], verdict
        return "", None


def _sweep_sorted_rules(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Match URLs to rules in one pass. Each rule must sort before the URLs in its interval."""
    rule_stack: list[_HostRules] = []
    current_range_id = None
    for batch in batches:
        rule_names, verdicts = [], []
        columns = (
            batch[name].to_pylist()
            for name in ("range", "key", "host", "path", "verdict")
        )
        for range_id, key, host, path, verdict in zip(*columns):
            while rule_stack and (
                range_id != current_range_id or not key.startswith(rule_stack[-1].key)
            ):
                rule_stack.pop()
            current_range_id = range_id
            if verdict:
                if not rule_stack or rule_stack[-1].key != key:
                    rule_stack.append(_HostRules(key, host))
                rule_stack[-1].add(path, verdict)
                continue
            matches = (host_rules.best(path) for host_rules in reversed(rule_stack))
            rule_name, verdict = max(
                matches, key=lambda rule: len(rule[0]), default=("", None)
            )
            rule_names.append(rule_name or None)
            verdicts.append(verdict)
        urls = batch.filter(batch["verdict"].is_null()).select(
            ["page_id", "host", "path"]
        )
        urls = urls.append_column("rule", pa.array(rule_names, pa.string()))
        yield urls.append_column("verdict", pa.array(verdicts, pa.string()))
