"""Lightweight metadata operations on any file system accessible to the Spark session."""

from __future__ import annotations

import time
from contextlib import closing
from dataclasses import dataclass
from datetime import timedelta

from py4j.java_gateway import JavaClass, JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Location:
    """A file or folder named by a Hadoop URI, such as `s3a://bucket/tables` or `/data/tables`."""

    spark: SparkSession
    uri: str

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.uri.rstrip('/')}/{name}")

    def qualified(self) -> Location:
        """Return the fully qualified location, which writers and the catalog resolve the same."""
        file_system, path = self._resolve()
        return Location(self.spark, file_system.makeQualified(path).toString())

    def exists(self) -> bool:
        file_system, path = self._resolve()
        return file_system.exists(path)

    def children(self) -> list[str]:
        """Return the sorted names of the folder's entries, or an empty list if it doesn't exist."""
        file_system, path = self._resolve()
        if not file_system.exists(path):
            return []
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(
            file_system.listStatus(path)
        )
        # Join the paths in the JVM, since each Py4J call costs more than the listing itself.
        path_seq = self._java("scala.collection.immutable.ArraySeq").unsafeWrapArray(
            paths
        )
        joined_paths = path_seq.mkString("\n")
        return sorted(
            child.rpartition("/")[2] for child in joined_paths.split("\n") if child
        )

    def shares_store_with(self, other: Location) -> bool:
        """Return whether both are on the same file system, so files can be moved between them."""
        return self._resolve()[0].getUri().equals(other._resolve()[0].getUri())

    def age(self) -> timedelta:
        """Return the time since the file or folder was last modified."""
        file_system, path = self._resolve()
        modified_at = file_system.getFileStatus(path).getModificationTime() / 1000
        return timedelta(seconds=time.time() - modified_at)

    def size_bytes(self) -> int:
        """Return the total size of the files at or under this path."""
        file_system, path = self._resolve()
        return file_system.getContentSummary(path).getLength()

    def make_folder(self) -> None:
        file_system, path = self._resolve()
        file_system.mkdirs(path)

    def make_temporary_folder(self) -> None:
        """Create a new folder at this path that is deleted when the Spark application exits."""
        file_system, path = self._resolve()
        if file_system.exists(path):
            raise FileExistsError(self.uri)
        file_system.mkdirs(path)
        file_system.deleteOnExit(path)

    def read_text(self) -> str:
        file_system, path = self._resolve()
        try:
            with closing(file_system.open(path)) as stream:
                return bytes(stream.readAllBytes()).decode()
        except Py4JJavaError as error:
            if self.exists():
                raise
            raise FileNotFoundError(self.uri) from error

    def move_to(self, target: Location) -> None:
        """Move a file, tolerating a concurrent move to the same target by another process."""
        (file_system, path), (_, target_path) = self._resolve(), target._resolve()
        file_system.mkdirs(target_path.getParent())
        try:
            file_system.rename(path, target_path)
        except Py4JJavaError:
            if not target.exists():
                raise

    def write_text(self, text: str) -> None:
        """Write a new file via a temporary path, so readers never see partial content."""
        file_system, path = self._resolve()
        temp_path = path.suffix(".unfinished")
        with closing(file_system.create(temp_path, False)) as stream:
            stream.write(text.encode())
        if not file_system.rename(temp_path, path):
            raise OSError(f"could not finish writing {self.uri}")

    def _resolve(self) -> tuple[JavaObject, JavaObject]:
        path = self._java("org.apache.hadoop.fs.Path")(self.uri)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def _java(self, class_name: str) -> JavaClass:
        return getattr(self.spark._jvm, class_name)
