"""Folder operations for any Hadoop-compatible file system."""

from __future__ import annotations

import time
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass
from datetime import timedelta
from functools import cached_property
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class Folder:
    """A path with the file system operations needed for publishing. `folder / name` returns a child path."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    @cached_property
    def _hadoop_path(self) -> JavaObject:
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self) -> JavaObject:
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def absolute(self) -> Folder:
        """Return this folder with a fully qualified path, since the catalog resolves relative paths differently."""
        return Folder(
            self.spark, self._file_system.makeQualified(self._hadoop_path).toString()
        )

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def create(self) -> Folder:
        """Create the folder and its parents if they don't exist."""
        if not self._file_system.mkdirs(self._hadoop_path):
            raise OSError(f"Could not create {self.path}")
        return self

    def names(self) -> list[str]:
        """List the folder's entry names in sorted order, excluding those that Spark treats as hidden."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName()
            for status in self._file_system.listStatus(self._hadoop_path)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def file_sizes(self) -> list[int]:
        """Return the size in bytes of each data file in the folder."""
        statuses = self._file_system.listStatus(self._hadoop_path)
        return [
            status.getLen()
            for status in statuses
            if not status.getPath().getName().startswith(("_", "."))
        ]

    def age(self) -> timedelta:
        """Return the time elapsed since the folder was last modified."""
        modified_at = (
            self._file_system.getFileStatus(self._hadoop_path).getModificationTime()
            / 1000
        )
        return timedelta(seconds=max(time.time() - modified_at, 0))

    def read_lines(self, name: str) -> list[str]:
        """Read the lines of a small text file in the folder."""
        with closing(self._file_system.open((self / name)._hadoop_path)) as stream:
            return bytes(stream.readAllBytes()).decode().splitlines()

    def write_lines(self, name: str, lines: Sequence[str]) -> None:
        """Write a new small text file in the folder."""
        with closing(
            self._file_system.create((self / name)._hadoop_path, False)
        ) as stream:
            stream.write("".join(f"{line}\n" for line in lines).encode())

    def move_to(self, target: Folder) -> None:
        """Rename the folder. If the target exists, the folder is moved into it or, on some file systems, not moved."""
        if (
            not self._file_system.rename(self._hadoop_path, target._hadoop_path)
            and not target.exists()
        ):
            raise OSError(f"Could not move {self.path} to {target.path}")

    def child_until_exit(self, prefix: str) -> Folder:
        """Create a uniquely named subfolder that is deleted when the application exits."""
        child = self._new_child(prefix)
        child._file_system.deleteOnExit(child._hadoop_path)
        return child

    @contextmanager
    def temporary_child(self, prefix: str) -> Iterator[Folder]:
        """Create a uniquely named subfolder that is deleted when the `with` block exits."""
        child = self._new_child(prefix)
        try:
            yield child
        finally:
            child._file_system.delete(child._hadoop_path, True)

    def read(self, schema: StructType) -> DataFrame:
        """Read the folder as a Parquet table, with columns in `schema` order."""
        return self.spark.read.schema(schema).parquet(self.path).to(schema)

    def write(self, rows: DataFrame, partition_by: Sequence[str] = ()) -> None:
        """Write a new Parquet table to this path. Fails if the folder exists."""
        # Folders are only read after the write returns, so no _SUCCESS marker is needed.
        writer = rows.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
        )
        writer.parquet(self.path, partitionBy=list(partition_by) or None)

    def _new_child(self, prefix: str) -> Folder:
        return (self / f"{prefix}-{uuid4().hex}").create()


class FolderTracker:
    """Tracks the folders that its owner wrote during this run and restricts deletion to them."""

    def __init__(self) -> None:
        self._paths: set[str] = set()

    def add(self, folder: Folder) -> Folder:
        """Track a folder with a newly generated name. Call this before writing to it."""
        self._paths.add(folder.path)
        return folder

    def remove(self, folders: Sequence[Folder]) -> list[Folder]:
        """Delete each given folder if it or its direct parent is tracked. Return the folders that were skipped."""
        untracked = []
        for folder in folders:
            if self._paths.isdisjoint({folder.path, folder.path.rpartition("/")[0]}):
                untracked.append(folder)
            else:
                folder._file_system.delete(folder._hadoop_path, True)
        return untracked
