"""Small-file I/O and directory listings on Hadoop-compatible file systems."""

import bisect
import json
import uuid

from pyspark.sql import SparkSession

from airtide.errors import ConcurrentWriteError


class Folder:
    """A directory on HDFS, an object store or the local file system."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        root = self._jvm.org.apache.hadoop.fs.Path(str(path))
        self._files = root.getFileSystem(spark._jsc.hadoopConfiguration())
        self._root = self._files.makeQualified(root)
        self.uri = self._root.toString()

    def _child(self, name: str):
        return self._root.suffix(f"/{name}")

    def has(self, name: str) -> bool:
        """Return whether a file or subdirectory with this name exists."""
        return self._files.exists(self._child(name))

    def names(self) -> list[str]:
        """Return the sorted names of direct children, or ``[]`` if the directory does not exist."""
        if not self._files.exists(self._root):
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._root)
        )

    def read_text(self, name: str) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> bool:
        """Create a text file atomically. Returns ``False`` if the path already exists."""
        temp_path = self._child(f".{name}.{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        return not self.has(name) and self._files.rename(temp_path, self._child(name))

    def move_to(self, path: str) -> None:
        """Move the directory within the same file system; ``path`` must not already exist."""
        target = self._files.makeQualified(self._jvm.org.apache.hadoop.fs.Path(path))
        self._files.mkdirs(target.getParent())
        if self._files.exists(target) or not self._files.rename(self._root, target):
            raise ConcurrentWriteError(
                f"could not move {self.uri} to {path}; run the job again"
            )

    def remove(self) -> None:
        """Delete the directory recursively. Intended only for directories created by this run."""
        self._files.delete(self._root, True)

    def create_temporary_folder(self, prefix: str) -> str:
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        temp_dir = self._child(f"{prefix}-{uuid.uuid4().hex}")
        self._files.mkdirs(temp_dir)
        self._files.deleteOnExit(temp_dir)
        return temp_dir.toString()


class CommitLog:
    """A log of JSON entries versioned from 1, where the latest entry defines the current state.

    Appending an entry is the only commit point, so a job that stops before then leaves no changes
    visible to readers.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._folder = Folder(spark, path)

    @staticmethod
    def _name(version: int) -> str:
        return f"{version:010d}.json"

    def _is_free(self, version: int) -> bool:
        return not self._folder.has(self._name(version))

    def newest(self) -> tuple[int, dict]:
        """Return the latest ``(version, entry)``, or ``(0, {})`` if the log is empty.

        Versions are contiguous, so an exponential search needs only a few existence checks, even
        for the log of a long-running stream.
        """
        upper_bound = 1
        while not self._is_free(upper_bound):
            upper_bound *= 2
        if upper_bound == 1:
            return 0, {}
        version = (
            bisect.bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=self._is_free
            )
            - 1
        )
        return version, json.loads(self._folder.read_text(self._name(version)))

    def append(self, entry: dict, after: int) -> None:
        """Commit ``entry`` as version ``after + 1``.

        Raises ``ConcurrentWriteError`` if another writer has already committed that version.
        """
        if not self._folder.create_text(
            self._name(after + 1), json.dumps(entry, indent=1)
        ):
            raise ConcurrentWriteError(
                f"another writer changed {self.path}; run the job again"
            )
