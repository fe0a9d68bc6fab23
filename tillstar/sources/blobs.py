"""Streaming binary file I/O from within tasks, on any file system that PyArrow supports."""

import posixpath
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs


def _resolve_path(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified Hadoop path to a PyArrow file system and path."""
    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))


def open_blob(path: str) -> pa.NativeFile:
    filesystem, fs_path = _resolve_path(path)
    return filesystem.open_input_file(fs_path)


@contextmanager
def create_blob(path: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temp file and rename it on success, so a failed task leaves no partial file at ``path``."""
    filesystem, fs_path = _resolve_path(path)
    temp_path = posixpath.join(posixpath.dirname(fs_path), f".draft-{uuid4().hex}")
    filesystem.create_dir(posixpath.dirname(fs_path))
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    filesystem.move(temp_path, fs_path)
