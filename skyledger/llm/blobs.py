"""Binary files that tasks write and read by byte range, on any filesystem that Arrow supports.

Each task attempt writes uniquely named files and emits their names as rows. Spark commits the output of only one
attempt, so the resulting table, not the directory listing, is the source of truth for which files are valid.
"""

from __future__ import annotations

import uuid
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext


def _resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    scheme = urlsplit(location).scheme
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + location.removeprefix("file:").lstrip("/")
    return (
        fs.FileSystem.from_uri(location) if scheme else (fs.LocalFileSystem(), location)
    )


def new_file_name(file_index: int, extension: str) -> str:
    """Generate a unique file name for the current task. Names sort by partition id, then by file index."""
    return f"shard-{TaskContext.get().partitionId():07d}-{file_index:05d}-{uuid.uuid4().hex[:12]}.{extension}"


def create_file(directory: str, name: str) -> pa.NativeFile:
    filesystem, path = _resolve_filesystem(directory)
    filesystem.create_dir(path)
    return filesystem.open_output_stream(
        f"{path}/{name}", compression=None, buffer_size=1 << 20
    )


def open_file(directory: str, name: str) -> pa.NativeFile:
    filesystem, path = _resolve_filesystem(directory)
    return filesystem.open_input_file(f"{path}/{name}")
