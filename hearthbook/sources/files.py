"""Executor-side file access for operations that Spark's readers and writers do not support.

Uses PyArrow file systems to access mounted folders, HDFS and object stores.
"""

from __future__ import annotations

import re
from functools import cache

from pyarrow import fs


def resolve(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style location to a PyArrow file system and a path within it."""
    # Hadoop does not percent-encode paths, so only the root is parsed as a URI.
    scheme, authority, path = re.fullmatch(
        r"(?s)(?:(\w+):)?(?://([^/]*))?(.*)", location
    ).groups()
    if scheme in (None, "file"):
        return fs.LocalFileSystem(), path
    filesystem, root = _get_filesystem(
        re.sub("^s3[an]$", "s3", scheme), authority or ""
    )
    return filesystem, root.rstrip("/") + path


@cache
def _get_filesystem(scheme: str, authority: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(f"{scheme}://{authority}/")
