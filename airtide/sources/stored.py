"""Keyed tables with atomic writes of small batches.

Spark's overwrite modes delete the old files before the new ones are in place, and cannot swap
several partitions atomically. Here every write goes to a new folder, and a commit log entry then
lists the folders that make up the table. Readers see the previous version until that entry exists.

A run deletes the folders it wrote once neither the current version nor the previous
``kept_versions`` reference them, which bounds a stream's storage use. Superseded folders from
earlier runs are only listed, never deleted.
"""

import math
import uuid
from collections import Counter, defaultdict, deque
from collections.abc import Callable, Collection, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from airtide.errors import MissingDataError, DuplicateKeyError
from airtide.functions.clock import utc_date
from airtide.sources.filesystem import Folder, CommitLog
from airtide.sources.layout import FileTable
from airtide.sources.scratch import cached

ROWS_PER_PIECE = 1_000_000

_FILE_SPLIT_KEY = ["_folder", "_piece"]
_SUBMITTED = "_submitted"


class _WrittenPartitions:
    """Tracks the partition folders that this run wrote for one table and has not yet deleted."""

    def __init__(self):
        self._writes: dict[str, str] = {}
        self._versions: deque[set[str]] = deque()

    def add(self, write_path: str, folders: Iterable[str]) -> None:
        """Register the partition folders of a completed write."""
        self._writes |= dict.fromkeys(folders, write_path)

    def expire(
        self, spark: SparkSession, current_folders: set[str], kept_versions: int
    ) -> None:
        """Record a new version and delete folders that neither it nor a retained version uses."""
        self._versions.append(current_folders)
        while len(self._versions) > kept_versions + 1:
            self._versions.popleft()
        unused = set(self._writes).difference(*self._versions)
        expired_writes = {self._writes.pop(folder) for folder in unused} - set(
            self._writes.values()
        )
        for folder in unused | expired_writes:
            Folder(spark, folder).remove()


_WRITTEN_PARTITIONS: dict[str, _WrittenPartitions] = defaultdict(_WrittenPartitions)


@dataclass(frozen=True, kw_only=True)
class KeyedTable(FileTable):
    """A table with one row per key. Updates rewrite only the affected partitions.

    Keys must be non-null and must determine the partition value. The ``before_commit`` hook is
    called just before each write is committed.
    """

    keys: Sequence[str]
    kept_versions: int = 2
    before_commit: Callable[[], None] | None = None

    @property
    def _journal(self) -> CommitLog:
        return CommitLog(self.spark, f"{self.path}/_journal")

    def exists(self) -> bool:
        """Return whether the table has a committed version, even if it is empty."""
        return self._journal.newest()[0] > 0

    def folders(self) -> dict[str, str]:
        """Map partition values to their current folders; the key is ``all`` if unpartitioned."""
        rel_paths = self._journal.newest()[1].get("folders", {})
        return {
            value: f"{self.path}/{rel_path}" for value, rel_path in rel_paths.items()
        }

    def superseded_folders(self) -> list[str]:
        """List the folders that the table no longer uses, for a retention policy to expire."""
        writes = [name for name in Folder(self.spark, self.path).names() if "=" in name]
        written = {
            path
            for w in writes
            for path in self._partitions(f"{self.path}/{w}").values()
        }
        return sorted(written - set(self.folders().values()))

    def read(self) -> DataFrame:
        """Read the current snapshot, which stays valid for the next ``kept_versions`` writes."""
        state = self._published()
        return self._scan(state, state["folders"])

    def partitions(self, values: Iterable[str]) -> DataFrame:
        """Read the partitions with the given values."""
        return self._scan(self._published(), values)

    def partitions_of(self, scope: DataFrame) -> DataFrame:
        """Read the full partitions that the rows of ``scope`` map to."""
        return self._scan(self._published(), self._touched(scope))

    def matching(self, scope: DataFrame) -> DataFrame:
        """Read the rows that match ``scope``, using a semi join on all of its columns."""
        return self.partitions_of(scope).join(scope, scope.columns, "left_semi")

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the whole table with ``rows``, which must have unique keys."""
        version, state = self._journal.newest()
        self._publish(rows, version, {**state, "folders": {}})

    def upsert(
        self,
        batch_df: DataFrame,
        combine: Callable[[DataFrame], DataFrame] | None = None,
        batch_id: int | None = None,
    ) -> int:
        """Insert new keys, update existing ones, and return the batch's row count.

        Duplicate keys raise ``DuplicateKeyError`` unless ``combine`` is given, which reduces each
        key's existing and incoming rows to one. If ``combine`` is not idempotent, pass an
        increasing ``batch_id`` so that replayed batches are skipped.
        """
        version, state = self._current()
        if batch_id is not None:
            if batch_id <= state.get("batch_id", -1):
                return 0
            state = {**state, "batch_id": batch_id}
        with cached(self._conformed(batch_df)) as rows:
            keys = rows.select(*self.keys)
            partition_counts = (
                self._touched(keys) if combine else self._touched_once(keys)
            )
            if not version:
                self._publish(combine(rows) if combine else rows, version, state)
            elif partition_counts and combine:
                existing_df = self._scan(state, partition_counts)
                rows = combine(
                    existing_df.join(keys, keys.columns, "left_semi").unionByName(rows)
                )
                self._rewrite(
                    partition_counts,
                    _replace_rows_in_scope(existing_df, keys, rows),
                    version,
                    state,
                )
            elif partition_counts:
                merged_df = self._overwritten(
                    self._beside_stored(rows, partition_counts, state)
                )
                self._rewrite(
                    partition_counts, merged_df, version, state, gathered=True
                )
        return sum(partition_counts.values())

    def merge(
        self,
        batch_df: DataFrame,
        reduce_fn: Callable[..., DataFrame],
        batch_id: int | None = None,
        overwrite: bool = False,
    ) -> dict[str, int]:
        """Reduce existing and incoming rows to one per key; return batch row counts by partition.

        The batch may contain duplicate keys. It is read twice and shuffled once, together with the
        affected partitions, directly to the write tasks. To avoid a second shuffle,
        ``reduce_fn(df, within=columns)`` must group by those columns as well as by the key.
        ``batch_id`` works as in ``upsert``. With ``overwrite``, a key's incoming rows are reduced
        separately and replace the existing row.
        """
        version, state = self._current()
        rows = self._conformed(batch_df)
        partition_counts = self._touched(rows)
        if batch_id is not None:
            if batch_id <= state.get("batch_id", -1):
                return partition_counts
            state = {**state, "batch_id": batch_id}
        if partition_counts or not version:
            combined_df = self._beside_stored(rows, partition_counts, state)
            if overwrite:
                merged_df = self._overwritten(
                    reduce_fn(combined_df, within=[*_FILE_SPLIT_KEY, _SUBMITTED])
                )
            else:
                merged_df = reduce_fn(
                    combined_df.drop(_SUBMITTED), within=_FILE_SPLIT_KEY
                )
            self._rewrite(
                partition_counts,
                merged_df.select(*rows.columns),
                version,
                state,
                gathered=True,
            )
        return partition_counts

    def replace_partitions(
        self, values: Collection[str], rows: DataFrame, gathered: bool = False
    ) -> None:
        """Overwrite the given partitions with ``rows``, which must all belong to them.

        Set ``gathered`` to skip rebalancing if the rows were read from an identically partitioned
        table and have not been shuffled since.
        """
        version, state = self._current()
        if values or not version:
            self._rewrite(values, rows, version, state, gathered)

    def replace_matching(self, scope: DataFrame, rows: DataFrame) -> None:
        """Replace the existing rows that match ``scope`` with ``rows``.

        Inserts, updates and deletes are applied in one commit. Every new row must match ``scope``.
        """
        version, state = self._current()
        if not version:
            self._publish(rows, version, state)
        elif partition_counts := self._touched(scope):
            existing_df = self._scan(state, partition_counts)
            self._rewrite(
                partition_counts,
                _replace_rows_in_scope(existing_df, scope, rows),
                version,
                state,
            )

    @property
    def _layout(self) -> str | None:
        return self.partitioning.name if self.partitioning else None

    @property
    def _partition_value(self) -> Column:
        return (self.partitioning.value if self.partitioning else F.lit("all")).alias(
            "_value"
        )

    def _current(self) -> tuple[int, dict]:
        version, state = self._journal.newest()
        if version and (saved_layout := state["partitioning"]) != self._layout:
            raise ValueError(
                f"{self.path} is partitioned by {saved_layout}, not {self._layout}"
            )
        return version, state

    def _published(self) -> dict:
        _, state = self._journal.newest()
        if not state:
            raise MissingDataError(f"nothing has been written to {self.path}")
        return state

    def _scan(self, state: dict, values: Iterable[str]) -> DataFrame:
        rel_paths = state["folders"]
        folders = [
            f"{self.path}/{rel_paths[value]}" for value in values if value in rel_paths
        ]
        return self._read_files(
            folders, self.schema or StructType.fromJson(state["schema"])
        )

    def _touched(self, scope: DataFrame) -> dict[str, int]:
        """Count the rows of ``scope`` per partition value."""
        counts = scope.groupBy(self._partition_value).count()
        return dict(counts.select(F.col("_value").cast("string"), "count").collect())

    def _touched_once(self, keys: DataFrame) -> dict[str, int]:
        key_counts = keys.groupBy(*self.keys).count()
        counts = key_counts.groupBy(self._partition_value).agg(
            F.sum("count"), F.max("count")
        )
        partition_stats = counts.withColumn(
            "_value", F.col("_value").cast("string")
        ).collect()
        if any(max_key_count > 1 for *_, max_key_count in partition_stats):
            raise DuplicateKeyError(
                f"a batch for {self.path} repeats a key {list(self.keys)}"
            )
        return {value: count for value, count, _ in partition_stats}

    def _beside_stored(
        self, rows: DataFrame, partition_counts: dict[str, int], state: dict
    ) -> DataFrame:
        """Union incoming rows with the affected partitions and repartition by file split."""
        sizes = Counter(partition_counts)
        rows = rows.withColumn(_SUBMITTED, F.lit(True))
        if partition_counts.keys() & state.get("folders", {}).keys():
            existing_df = self._scan(state, partition_counts)
            sizes.update(self._touched(existing_df))
            rows = existing_df.withColumn(_SUBMITTED, F.lit(False)).unionByName(rows)
        oversized = {
            value: size
            for value, size in sizes.items()
            if value and size > ROWS_PER_PIECE
        }
        partition_col = self._partition_value
        num_splits = F.lit(1)
        if oversized:
            split_counts = [
                math.ceil(size / ROWS_PER_PIECE) for size in oversized.values()
            ]
            split_map = F.map_from_arrays(F.lit(list(oversized)), F.lit(split_counts))
            num_splits = F.coalesce(
                F.try_element_at(split_map, partition_col.cast("string")), num_splits
            )
        # Keep whole days in one split, because consecutive hours compress well in the shuffle.
        dtypes = dict(rows.dtypes)
        hash_cols = (
            utc_date(key) if dtypes[key] == "timestamp" else key for key in self.keys
        )
        split_exprs = F.xxhash64(partition_col), F.pmod(
            F.xxhash64(*hash_cols), num_splits
        )
        return rows.withColumns(dict(zip(_FILE_SPLIT_KEY, split_exprs))).repartition(
            *_FILE_SPLIT_KEY
        )

    def _overwritten(self, combined_df: DataFrame) -> DataFrame:
        """Drop existing rows from ``_beside_stored`` output if an incoming row has the same key."""
        has_key = F.least(F.lit(True), *map(F.isnotnull, self.keys))
        key_in_batch = (
            F.max(_SUBMITTED).over(Window.partitionBy(*self.keys, *_FILE_SPLIT_KEY))
            & has_key
        )
        flagged_df = combined_df.withColumn("_stays", F.col(_SUBMITTED) | ~key_in_batch)
        return flagged_df.filter("_stays").drop("_stays", _SUBMITTED, *_FILE_SPLIT_KEY)

    def _rewrite(
        self,
        partitions: Collection[str],
        rows: DataFrame,
        version: int,
        state: dict,
        gathered: bool = False,
    ) -> None:
        unchanged = {
            v: path
            for v, path in state.get("folders", {}).items()
            if v not in partitions
        }
        self._publish(rows, version, {**state, "folders": unchanged}, gathered)

    def _publish(
        self, rows: DataFrame, version: int, state: dict, gathered: bool = False
    ) -> None:
        rows = self._conformed(rows)
        write_path = f"{self.path}/write={version + 1:06d}-{uuid.uuid4().hex[:12]}"
        self._write_files(rows, write_path, gathered=gathered)
        written = self._partitions(write_path)
        rel_paths = state.get("folders", {}) | {
            value: folder.removeprefix(f"{self.path}/")
            for value, folder in written.items()
        }
        if self.before_commit:
            self.before_commit()
        metadata = {"partitioning": self._layout, "schema": rows.schema.jsonValue()}
        self._journal.append({**state, **metadata, "folders": rel_paths}, after=version)
        tracker = _WRITTEN_PARTITIONS[self.path]
        tracker.add(write_path, written.values() or [write_path])
        tracker.expire(
            self.spark,
            {f"{self.path}/{p}" for p in rel_paths.values()},
            self.kept_versions,
        )


def _replace_rows_in_scope(
    existing_df: DataFrame, scope: DataFrame, rows: DataFrame
) -> DataFrame:
    unmatched_df = existing_df.join(scope, scope.columns, "left_anti")
    return unmatched_df.unionByName(rows).select(*existing_df.columns)
