"""Files that tasks write and read themselves, in storage that all executors reach."""

from __future__ import annotations

from pyarrow import fs


def store_at(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or address, such as ``/data/x`` or ``s3://bucket/x``, and the path in it."""
    if path.startswith("file:"):
        path = "/" + path[5:].lstrip("/")
    return fs.FileSystem.from_uri(path)
