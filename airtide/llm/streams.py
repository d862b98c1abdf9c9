"""Streaming file I/O on shared storage from tasks, for formats without a Spark data source."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs


def open_file(uri: str) -> pa.NativeFile:
    """Open the file at a Hadoop-style URI for random-access reads."""
    filesystem, path = _resolve_filesystem(uri)
    return filesystem.open_input_file(path)


@contextmanager
def create_file(uri: str) -> Iterator[pa.NativeFile]:
    """Write a file atomically.

    Each attempt writes its own hidden temporary file and then renames it, so a retried or
    speculative task cannot corrupt or duplicate the output.
    """
    filesystem, path = _resolve_filesystem(uri)
    parent_dir, _, filename = path.rpartition("/")
    filesystem.create_dir(parent_dir)
    temp_path = f"{parent_dir}/.{filename}.{uuid.uuid4().hex}"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    filesystem.move(temp_path, path)


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    scheme, _, rest = uri.partition(":")
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, '/:@')}"
    )
