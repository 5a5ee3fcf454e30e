"""File system operations for tables, using the Hadoop FileSystem API to support any cluster storage."""

import copy
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime

from pyspark.sql import SparkSession

_PARALLEL_CALLS = 16


class Folder:
    """A path on a Hadoop-compatible file system accessible to the session."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_type = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._path_type(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def child(self, name: str) -> "Folder":
        """Return the child path ``name``."""
        child = copy.copy(self)
        child._path = self._path_type(self._path, name)
        return child

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._files.exists(self._path)

    def modified(self) -> datetime:
        """Return this path's last modification time in UTC."""
        return datetime.fromtimestamp(
            self._files.getFileStatus(self._path).getModificationTime() / 1000, UTC
        )

    def children(self) -> list[str]:
        """Return the names of the direct children, or an empty list if the directory does not exist."""
        return (
            [
                status.getPath().getName()
                for status in self._files.listStatus(self._path)
            ]
            if self.exists()
            else []
        )

    def move_to(self, target: "Folder") -> None:
        """Move this path to ``target`` with a single rename. ``target`` must not already exist."""
        self._files.mkdirs(target._path.getParent())
        if not self._files.rename(self._path, target._path):
            raise OSError(f"could not rename {self._path} to {target._path}")

    def date_children_by_name(self) -> None:
        """Set the children's modification times 1 ms apart in name order, ending at the current time."""
        now_ms = time.time_ns() // 1_000_000
        names = sorted(self.children(), reverse=True)

        def set_mtime(age_ms: int, name: str) -> None:
            self._files.setTimes(self.child(name)._path, now_ms - age_ms, -1)

        with ThreadPoolExecutor(_PARALLEL_CALLS) as pool:
            list(pool.map(set_mtime, range(len(names)), names))
