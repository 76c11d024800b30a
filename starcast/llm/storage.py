"""File I/O on shared storage from within a Spark task.

A task resolves a path without a scheme against its local disk, so callers should pass paths
through ``qualify_path`` first.
"""

from __future__ import annotations

import posixpath
import re
import uuid

import pyarrow as pa
from pyarrow import fs


def open_random_access(path: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    filesystem, fs_path = _resolve_path(path)
    return filesystem.open_input_file(fs_path)


def create(path: str) -> pa.NativeFile:
    """Open a new file for sequential writes, creating its parent directory if needed."""
    filesystem, fs_path = _resolve_path(path)
    filesystem.create_dir(posixpath.dirname(fs_path))
    return filesystem.open_output_stream(fs_path, compression=None, buffer_size=1 << 20)


class SpillFiles:
    """Uniquely named temporary files owned by one task attempt and deleted on ``close``."""

    def __init__(self, folder: str):
        self._folder = folder
        self._made: list[str] = []

    def create(self) -> tuple[str, pa.NativeFile]:
        path = f"{self._folder}/{uuid.uuid4().hex}"
        file = create(path)
        self._made.append(path)
        return path, file

    def close(self) -> None:
        while self._made:
            filesystem, fs_path = _resolve_path(self._made.pop())
            filesystem.delete_file(fs_path)


def _resolve_path(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style path to a PyArrow filesystem and a path within it."""
    if path.startswith(("/", "file:")):
        return fs.LocalFileSystem(), re.sub("^file:/*", "/", path)
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", path))
