"""Folders of versions, of which readers see only the complete ones.

Every write goes to a new folder under the store, named by a prefix, a number and a random
part.  A version is complete once its marker file exists, which is written last, so a write
that stops halfway is never read and never in the way of the next one.
"""

from __future__ import annotations

import uuid
from typing import NamedTuple

from pyspark.sql import SparkSession

_DIGITS = 15


class Version(NamedTuple):
    number: int
    path: str


def new_version(store: str, prefix: str, number: int) -> Version:
    """A folder that does not exist yet for version `number`."""
    return Version(number, f"{store.rstrip('/')}/{prefix}={number:0{_DIGITS}d}-{uuid.uuid4().hex[:8]}")


def complete_versions(spark: SparkSession, store: str, prefix: str, marker: str = "_SUCCESS") -> list[Version]:
    """The store's complete versions by number.  Of two writers that finished the same
    number, all readers take the same one."""
    path_class = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    root = path_class(store)
    files = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.exists(root):
        return []
    found = {}
    for folder in sorted(status.getPath().toString() for status in files.listStatus(root)):
        kind, _, rest = folder.rsplit("/", 1)[-1].partition("=")
        if kind == prefix and files.exists(path_class(f"{folder}/{marker}")):
            found.setdefault(int(rest[:_DIGITS]), folder)
    return [Version(number, path) for number, path in sorted(found.items())]
