"""Minimal file operations for stored tables, on any file system that Spark supports."""

from __future__ import annotations

import uuid

from py4j.java_collections import JavaArray
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop API for the file system containing ``root``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._gateway = spark.sparkContext._gateway
        self._api = spark._jvm.org.apache.hadoop.fs
        self._path = self._api.Path
        hadoop_conf = spark._jsc.hadoopConfiguration()
        self._files = self._path(root).getFileSystem(hadoop_conf)
        uri = self._files.getUri()
        has_context = hadoop_conf.get(f"fs.AbstractFileSystem.{uri.getScheme()}.impl")
        self._context = (
            self._api.FileContext.getFileContext(uri, hadoop_conf)
            if has_context
            else None
        )

    def names(self, directory: str) -> list[str]:
        """List the entry names in a directory, or return an empty list if it does not exist."""
        entries = (
            self._listed(self._files.listStatus(self._path(directory)))
            if self.exists(directory)
            else []
        )
        return [path.rsplit("/", 1)[-1] for path in entries]

    def matching(self, pattern: str) -> list[str]:
        """Return the paths that match a glob pattern."""
        return self._listed(self._files.globStatus(self._path(pattern)))

    def _listed(self, statuses: JavaArray) -> list[str]:
        # Join the paths in the JVM, as one Py4J call per entry would be slow for a store with many commits.
        paths = self._api.FileUtil.stat2Paths(statuses)
        jvm = self._gateway.jvm
        object_array = self._gateway.new_array(jvm.java.lang.Object, len(paths))
        jvm.java.lang.System.arraycopy(paths, 0, object_array, 0, len(paths))
        return jvm.org.apache.commons.lang3.StringUtils.joinWith(
            "\n", object_array
        ).splitlines()

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        return self._files.exists(self._path(path))

    def read_text(self, path: str) -> str:
        """Read a small text file."""
        stream = self._files.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Write a small text file."""
        stream = self._files.create(self._path(path))
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    def keep_text(self, path: str, text: str) -> str:
        """Write ``text`` to a small file unless it already exists, and return the file's contents."""
        if not self.exists(path):
            temp_path = f"{path}-{uuid.uuid4().hex}"
            self.write_text(temp_path, text)
            self.rename_if_free(temp_path, path)
        return self.read_text(path)

    def remove(self, directory: str) -> None:
        """Recursively delete a scratch directory created by the caller."""
        self._files.delete(self._path(directory), True)

    def rename_if_free(self, source: str, target: str) -> bool:
        """Atomically rename ``source`` to ``target``. Return ``False`` without renaming if ``target`` exists.

        Without Hadoop's ``FileContext``, the existence check and rename are not atomic, so only one writer is safe.
        """
        self._files.mkdirs(self._path(target).getParent())
        if self._context is None:
            target_exists = self.exists(target)
            if not target_exists and not self._files.rename(
                self._path(source), self._path(target)
            ):
                raise OSError(f"could not move {source} to {target}")
            return not target_exists
        no_options = self._gateway.new_array(self._api.Options.Rename, 0)
        try:
            self._context.rename(self._path(source), self._path(target), no_options)
        except Py4JJavaError:
            if self.exists(target) and self.exists(source):
                return False
            raise
        return True
