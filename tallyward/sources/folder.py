"""Manage small metadata files on any file system accessible to Spark."""

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession


class Folder:
    """A folder on a Hadoop-compatible file system, such as HDFS, an object store or local disk."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._context = spark.sparkContext
        self._to_path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._fs = self._to_path(self.path).getFileSystem(hadoop_conf)
        self._made: set[str] = set()

    def _child(self, name: str):
        return self._to_path(f"{self.path}/{name}")

    def has(self, name: str) -> bool:
        return self._fs.exists(self._child(name))

    def names(self, subfolder: str = "") -> list[str]:
        """Return sorted entry names in this folder or a subfolder, or ``[]`` if it is missing."""
        if not self.has(subfolder):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._fs.listStatus(self._child(subfolder))
        )

    def new_subfolder(self, prefix: str) -> str:
        """Generate and register a unique subfolder name for the caller to write to."""
        name = f"{prefix}-{uuid.uuid4().hex[:12]}"
        self._made.add(name)
        return name

    def discard_if_own(self, name: str) -> None:
        """Recursively delete a path only if it is in a :meth:`new_subfolder` of this instance."""
        if name.partition("/")[0] in self._made and ".." not in name:
            self._fs.delete(self._child(name), True)

    def publish_file(self, staged_name: str, name: str) -> None:
        """Atomically rename a staged file to its final name, overwriting any existing file."""
        source = self._child(staged_name)
        target = self._child(name)
        if self._fs.isDirectory(target):
            raise IsADirectoryError(f"{self.path}/{name} is a folder")
        # Use the raw file system on local disk so other tools do not see an extra checksum file.
        raw_fs = (
            self._fs.getRawFileSystem() if self._fs.getScheme() == "file" else self._fs
        )
        if not raw_fs.rename(source, target):
            hadoop = self._context._jvm.org.apache.hadoop.fs
            options = self._context._gateway.new_array(hadoop.Options.Rename, 1)
            options[0] = hadoop.Options.Rename.OVERWRITE
            hadoop.FileContext.getFileContext(raw_fs.getUri(), raw_fs.getConf()).rename(
                source, target, options
            )

    def read_json(self, name: str) -> Any:
        stream = self._fs.open(self._child(name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def create_json(self, name: str, content: Any) -> None:
        self.create_file(name, json.dumps(content, indent=1).encode())

    def create_file(self, name: str, content: bytes) -> None:
        """Create a file atomically, raising ``FileExistsError`` if it already exists."""
        temp_path = self._child(f"{name}.{uuid.uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.has(name) or not self._fs.rename(temp_path, self._child(name)):
            raise FileExistsError(f"another job has just written {self.path}/{name}")


class Journal:
    """An append-only log of versioned JSON files. The latest entry holds the current state."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)
        self._seen = 0
        self._latest: Any = None

    def latest(self) -> tuple[int, Any]:
        """Return the latest entry's version and content, or ``(0, None)`` if the log is empty."""
        version, step = self._seen, 1
        # Versions are contiguous, so exponential search finds the latest without a large listing.
        while step:
            if self._folder.has(_entry_name(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        if version != self._seen:
            self._seen, self._latest = version, self._folder.read_json(
                _entry_name(version)
            )
        return version, self._latest

    def add(self, version: int, content: Any) -> None:
        """Write the entry for ``version``. Fails if a concurrent writer has already written it."""
        self._folder.create_json(_entry_name(version), content)


def _entry_name(version: int) -> str:
    return f"{version:08d}.json"
