"""Small-file I/O and directory listings on any file system that Spark can write to."""

from __future__ import annotations

import time
import uuid
from functools import cached_property

from py4j.java_gateway import JavaClass, JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class HadoopPath:
    """A file or directory accessed through the session's Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path

    @cached_property
    def _path(self) -> JavaObject:
        return self._java_class("org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _fs(self) -> JavaObject:
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> HadoopPath:
        return HadoopPath(self.spark, f"{self.path}/{name}")

    def _java_class(self, name: str) -> JavaClass:
        return getattr(self.spark._jvm, name)

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def names(self) -> list[str]:
        """Return the sorted names of this directory's direct children, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )

    def size_bytes(self) -> int:
        return self._fs.getContentSummary(self._path).getLength()

    def age_seconds(self) -> float:
        """Return the number of seconds since the file was last modified."""
        return (
            time.time()
            - self._fs.getFileStatus(self._path).getModificationTime() / 1000
        )

    def move_to(self, target: HadoopPath) -> None:
        """Rename this path to ``target``, which must not exist, creating parent directories as needed."""
        self._fs.mkdirs(target._path.getParent())
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise OSError(f"could not move {self.path} to {target.path}")

    def touch(self) -> None:
        """Write an empty marker file."""
        self._fs.create(self._path, True).close()

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return self._java_class("org.apache.commons.io.IOUtils").toString(
                stream, "UTF-8"
            )
        finally:
            stream.close()

    def new_text_file(self, name: str, text: str) -> OwnedHadoopPath:
        """Atomically create a small text file in this directory."""
        file = OwnedHadoopPath(self.spark, f"{self.path}/{name}")
        temp_file = self / f"draft-{uuid.uuid4().hex}"
        stream = self._fs.create(temp_file._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._fs.rename(temp_file._path, file._path):
            raise OSError(f"could not create {file.path}")
        return file

    def new_folder(self, prefix: str) -> OwnedHadoopPath:
        """Create a uniquely named subdirectory."""
        directory = OwnedHadoopPath(
            self.spark, f"{self.path}/{prefix}-{uuid.uuid4().hex}"
        )
        self._fs.mkdirs(directory._path)
        return directory

    def new_file(self, name: str) -> OwnedHadoopPath:
        """Create an empty file in this directory; raise ``FileExistsError`` if it already exists."""
        file = OwnedHadoopPath(self.spark, f"{self.path}/{name}")
        try:
            self._fs.create(file._path, False).close()
        except Py4JJavaError as error:
            if file.exists():
                raise FileExistsError(file.path) from error
            raise
        return file


class OwnedHadoopPath(HadoopPath):
    """A path created by this process. Only these paths support deletion."""

    def remove(self) -> None:
        self._fs.delete(self._path, True)

    def remove_at_exit(self) -> None:
        self._fs.deleteOnExit(self._path)
