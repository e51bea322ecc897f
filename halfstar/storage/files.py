"""Utilities for small files on any Hadoop-compatible file system."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession
from pyspark.sql.functions import bit_xor, count, xxhash64


def join_path(base_dir: str, *parts: str) -> str:
    """Join path components onto a base directory, skipping empty ones."""
    return "/".join([str(base_dir).rstrip("/"), *filter(None, parts)])


def unique_name(prefix: str) -> str:
    """Generate a file name that is unique across runs."""
    return f"{prefix}-{uuid.uuid4().hex}"


def fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """Hash the path, size and modification time of the files under `paths` without reading them."""
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    )
    digest_expr = bit_xor(xxhash64("path", "length", "modificationTime"))
    n_files, digest = files_df.agg(count("*"), digest_expr).collect()[0]
    return f"{n_files}:{digest}"


class FileSystem:
    """Wrapper around the Hadoop file system for `path`."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._system = self._path(str(path)).getFileSystem(hadoop_conf)

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def any_match(self, pattern: str) -> bool:
        return bool(self._system.globStatus(self._path(pattern)))

    def size(self, path: str) -> int:
        """Return the total size in bytes of all files under a path."""
        return self._system.getContentSummary(self._path(path)).getLength()

    def create_folder(self, path: str) -> str:
        """Create a directory that must not exist yet, and return its fully qualified path."""
        if self.exists(path):
            raise FileExistsError(f"{path} already exists")
        self._system.mkdirs(self._path(path))
        return self._system.makeQualified(self._path(path)).toString()

    def remove(self, path: str) -> None:
        self._system.delete(self._path(path), True)

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Create a text file atomically. An existing file is never overwritten."""
        temp_path = self._path(f"{path}.{unique_name('draft')}")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists(path) or not self._system.rename(temp_path, self._path(path)):
            raise FileExistsError(f"{path} was created by another writer")
