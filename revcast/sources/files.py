"""Small files and folder listings through Spark's own file systems.

A path without a scheme means what it means to Spark: the cluster's default file
system, not the disk of the machine that happens to run the code."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class SharedFiles:
    """The files of one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.jvm = spark.sparkContext._jvm
        self.folder = self.jvm.org.apache.hadoop.fs.Path(folder)
        self.system = self.folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _path(self, name: str):
        return self.jvm.org.apache.hadoop.fs.Path(self.folder, name)

    def uri(self) -> str:
        """The folder's full address, scheme included."""
        return self.system.makeQualified(self.folder).toString()

    def is_folder(self) -> bool:
        return self.system.exists(self.folder) and self.system.getFileStatus(self.folder).isDirectory()

    def names(self, folders_only: bool = False) -> list[str]:
        if not self.system.exists(self.folder):
            return []
        return [status.getPath().getName() for status in self.system.listStatus(self.folder) if status.isDirectory() or not folders_only]

    def read(self, name: str) -> str:
        stream = self.system.open(self._path(name))
        try:
            return self.jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def add(self, name: str, text: str) -> None:
        """The file appears under its name only when it is complete."""
        unfinished = self._path(f".{name}.{uuid.uuid4().hex}")
        stream = self.system.create(unfinished, False)
        stream.write(bytearray(text.encode("utf-8")))
        stream.close()
        if self.system.exists(self._path(name)) or not self.system.rename(unfinished, self._path(name)):
            raise RuntimeError(f"another job has written {name} of {self.folder}")


def open_address(uri: str):
    """The Arrow file system and the path within it of a full address, for use in tasks."""
    import pyarrow.fs as pafs

    if uri.startswith("file:"):
        return pafs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    return pafs.FileSystem.from_uri(uri)
