"""Tables at fixed paths, which any tool can read given only the path and format.

New files are written to a staging folder and renamed into place one folder at a time, so readers
never see a partial folder or a mix of two versions in one. Replaced data is kept next to the table
in ``_superseded``. If a job is killed between the two renames, rerunning it completes the write.
"""

import json
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from airtide.errors import MissingDataError
from airtide.sources.filesystem import Folder
from airtide.sources.layout import FileTable

_SCHEMA_FILE = "_schema"


class PlainTable(FileTable):
    """A table overwritten in full or by partition. External tables need an explicit ``schema``."""

    def exists(self) -> bool:
        """Return whether the table has been written, even if it is empty."""
        return bool(Folder(self.spark, self.path).names())

    def folders(self) -> dict[str, str]:
        """Map partition values to folders; the key is ``all`` if unpartitioned."""
        return self._partitions(self.path) if self.exists() else {}

    def superseded_folders(self) -> list[str]:
        """List the folders that the table no longer uses, for a retention policy to expire."""
        superseded_root = self._beside("_superseded")
        return [
            f"{superseded_root}/{name}"
            for name in Folder(self.spark, superseded_root).names()
        ]

    def read(self) -> DataFrame:
        """Read the current table. An overwrite invalidates the result, so read again after one."""
        if not self.exists():
            raise MissingDataError(f"nothing has been written to {self.path}")
        schema = self.schema or StructType.fromJson(
            json.loads(Folder(self.spark, self.path).read_text(_SCHEMA_FILE))
        )
        return self._read_files(list(self._partitions(self.path).values()), schema)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the whole table with ``df``."""
        staging_path = self._draft(df)
        self._describe(staging_path, df)
        self._swap(staging_path, self.path)

    def replace_partitions(
        self, df: DataFrame, required: Iterable[object] = ()
    ) -> DataFrame:
        """Overwrite the partitions present in ``df`` and return them read back from storage.

        If a partition value in ``required`` has no rows, raise and leave the table unchanged.
        """
        staging_path = self._draft(df, required)
        staged_partitions = self._partitions(staging_path)
        self._describe(self.path, df)
        targets = [
            f"{self.path}/{self.partitioning.name}={value}"
            for value in staged_partitions
        ]
        for folder, target in zip(staged_partitions.values(), targets):
            self._swap(folder, target)
        Folder(self.spark, staging_path).remove()
        return self._read_files(targets, self.schema or df.schema)

    def _beside(self, folder_name: str) -> str:
        parent, _, table_name = self.path.rpartition("/")
        return f"{parent}/{folder_name}/{table_name}"

    def _draft(self, df: DataFrame, required: Iterable[object] = ()) -> str:
        staging_path = f"{self._beside('_drafts')}/{uuid.uuid4().hex[:12]}"
        self._write_files(self._conformed(df), staging_path, required)
        return staging_path

    def _describe(self, folder: str, df: DataFrame) -> None:
        target = Folder(self.spark, folder)
        if not target.has(_SCHEMA_FILE):
            target.create_text(_SCHEMA_FILE, (self.schema or df.schema).json())

    def _swap(self, staging_path: str, target: str) -> None:
        backup_path = f"{self._beside('_superseded')}/{uuid.uuid4().hex[:12]}-{target.rpartition('/')[2]}"
        if target_exists := Folder(self.spark, target).has(""):
            Folder(self.spark, target).move_to(backup_path)
        try:
            Folder(self.spark, staging_path).move_to(target)
        except BaseException:
            if target_exists:
                Folder(self.spark, backup_path).move_to(target)
            raise
