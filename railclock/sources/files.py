"""Metadata operations on any Hadoop-compatible file system.

These helpers list files, get their sizes, read headers and manage small marker files. They do
not read or write table data.
"""

import math
import uuid
from contextlib import closing
from functools import cached_property

from pyspark.sql import SparkSession


def join_path(base_path: str, *segments: str) -> str:
    """Append path segments to a local path or URI."""
    return "/".join([str(base_path).rstrip("/"), *segments])


class HadoopFileSystem:
    """Wrapper around the Hadoop file system for ``location``, using the session's credentials."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._configuration = spark._jsc.hadoopConfiguration()
        self._system = self._path(str(location)).getFileSystem(self._configuration)

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def is_folder(self, path: str) -> bool:
        return self._system.isDirectory(self._path(path))

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._system.getContentSummary(self._path(path)).getLength()

    def most_rows(self, path: str) -> float:
        """Return an upper bound on a data file's row count.

        Uses the footer's row count for Parquet and the file size for uncompressed CSV, where each
        row takes at least one byte. Returns infinity for other formats.
        """
        if not path.endswith(".parquet"):
            return self.size(path) if path.endswith(".csv") else math.inf
        input_file_cls = getattr(
            self._jvm, "org.apache.parquet.hadoop.util.HadoopInputFile"
        )
        options_cls = getattr(self._jvm, "org.apache.parquet.HadoopReadOptions")
        reader_cls = getattr(self._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
        file = input_file_cls.fromPath(self._path(path), self._configuration)
        with closing(
            reader_cls.open(file, options_cls.builder(self._configuration).build())
        ) as reader:
            return reader.getRecordCount()

    def names(self, directory: str) -> list[str]:
        """List a directory's non-hidden entries in sorted order, or ``[]`` if it is missing."""
        if not self.exists(directory):
            return []
        entries = self._system.listStatus(self._path(directory))
        names = (entry.getPath().getName() for entry in entries)
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def first_line(self, path: str) -> str:
        """Read the first line of an optionally compressed UTF-8 file, stripping any BOM."""
        if not self.exists(path):
            raise FileNotFoundError(f"File not found: {path}")
        hadoop_path = self._path(path)
        codec = self._codecs.getCodec(hadoop_path)
        stream = self._system.open(hadoop_path)
        stream = codec.createInputStream(stream) if codec else stream
        stream_reader = getattr(self._jvm, "java.io.InputStreamReader")(stream, "UTF-8")
        with closing(
            getattr(self._jvm, "java.io.BufferedReader")(stream_reader)
        ) as reader:
            return (reader.readLine() or "").removeprefix("\ufeff")

    def write_line(self, path: str, text: str) -> None:
        """Write a single-line file, overwriting any existing content."""
        with closing(self._system.create(self._path(path))) as stream:
            stream.write(f"{text}\n".encode())

    def publish_line(self, path: str, text: str) -> None:
        """Atomically create a new single-line file by writing and renaming a temporary file."""
        temp_path = join_path(path.rpartition("/")[0], f"_draft-{uuid.uuid4().hex}")
        self.write_line(temp_path, text)
        self.rename(temp_path, path)

    def make_folder(self, path: str) -> None:
        self._system.mkdirs(self._path(path))

    def rename(self, source: str, target: str) -> None:
        """Move ``source`` to ``target``, which must not already exist."""
        if self.exists(target):
            raise FileExistsError(target)
        if not self._system.rename(self._path(source), self._path(target)):
            raise OSError(f"Could not rename {source} to {target}")

    def remove(self, path: str) -> None:
        """Recursively delete a directory. Use only on paths the caller wrote in this run."""
        self._system.delete(self._path(path), True)

    def make_temporary_folder(self, parent: str, prefix: str) -> str:
        """Create a uniquely named directory that is deleted when the application exits."""
        path = join_path(parent, f"{prefix}-{uuid.uuid4().hex}")
        self.make_folder(path)
        self._system.deleteOnExit(self._path(path))
        return path

    @cached_property
    def _codecs(self):
        factory = getattr(
            self._jvm, "org.apache.hadoop.io.compress.CompressionCodecFactory"
        )
        return factory(self._configuration)
