"""Hadoop file system operations that DataFrame readers and writers do not provide."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from contextlib import closing, contextmanager
from posixpath import basename, dirname

from pyspark.sql import SparkSession

_COPY_BUFFER_BYTES = 1 << 20


class Folder:
    """A folder on local disk, HDFS or an object store. Entry names are paths relative to the folder."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        root = self._hadoop_path(str(location))
        self._fs = root.getFileSystem(spark._jsc.hadoopConfiguration())
        self.location: str = self._fs.makeQualified(root).toString().rstrip("/")

    def path(self, name: str) -> str:
        """Return the fully qualified path of an entry, for Spark's readers and writers."""
        return f"{self.location}/{name}"

    def exists(self, name: str = "") -> bool:
        """Return whether an entry exists. Checks the folder itself if no name is given."""
        return self._fs.exists(self._resolve(name))

    def count_files(self) -> int:
        """Count the files in the folder recursively."""
        return self._fs.getContentSummary(self._resolve("")).getFileCount()

    def size(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files under a subfolder."""
        return self._fs.getContentSummary(self._resolve(name)).getLength()

    def hidden_folders(self) -> list[str]:
        """Recursively list the subfolders that Spark's file listing skips because of a ``_`` or ``.`` prefix."""
        candidates, glob_prefix = [], ""
        while len(self._fs.globStatus(self._resolve(f"{glob_prefix}*"))):
            candidates += [
                name
                for name in self.find(f"{glob_prefix}[_.]*")
                if self._fs.isDirectory(self._resolve(name))
            ]
            glob_prefix += "*/"
        return [
            name
            for name in candidates
            if basename(name)[0] == "." or "=" not in basename(name)
        ]

    def find(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob pattern."""
        statuses = self._fs.globStatus(self._resolve(pattern)) or []
        return sorted(
            status.getPath().toString().removeprefix(f"{self.location}/")
            for status in statuses
        )

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file into a string."""
        with closing(self._fs.open(self._resolve(name))) as stream:
            return bytes(stream.readAllBytes()).decode("utf-8")

    def read_start(self, name: str, num_bytes: int) -> bytes:
        """Read up to ``num_bytes`` bytes from the start of a file."""
        with closing(self._fs.open(self._resolve(name))) as stream:
            return bytes(stream.readNBytes(num_bytes))

    def publish_text(self, name: str, text: str) -> None:
        """Atomically create a small text file. The target must not already exist."""
        temp_name = f"{name}.{uuid.uuid4().hex}.draft"
        self.write(temp_name, text.encode())
        self.rename(temp_name, name)

    def write(
        self,
        name: str,
        data: bytes,
        followed_by: Iterable[str] = (),
        overwrite: bool = False,
    ) -> None:
        """Write ``data`` to a file, then append the ``followed_by`` files (full paths) by streaming their contents."""
        copy_bytes = getattr(self._spark._jvm, "org.apache.hadoop.io.IOUtils").copyBytes
        with closing(self._fs.create(self._resolve(name), overwrite)) as target:
            target.write(data)
            for path in map(self._hadoop_path, followed_by):
                with closing(
                    path.getFileSystem(self._fs.getConf()).open(path)
                ) as source:
                    copy_bytes(source, target, _COPY_BUFFER_BYTES)

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file. The target must not already exist."""
        target = self._resolve(new_name)
        if self._fs.exists(target):
            raise FileExistsError(self.path(new_name))
        if dirname(new_name):
            self._fs.mkdirs(target.getParent())
        if not self._fs.rename(self._resolve(name), target):
            raise OSError(f"could not rename {self.path(name)} to {new_name}")

    @contextmanager
    def staging(self) -> Iterator[str]:
        """Create a unique staging subfolder and yield its name. It is deleted when the ``with`` block exits."""
        name = self._make_private("staging")
        try:
            yield name
        finally:
            self._fs.delete(self._resolve(name), True)

    def scratch(self) -> str:
        """Create a unique scratch subfolder and return its path. It is deleted when the Spark application exits."""
        name = self._make_private("scratch")
        self._fs.deleteOnExit(self._resolve(name))
        return self.path(name)

    def _make_private(self, prefix: str) -> str:
        name = f"{prefix}-{uuid.uuid4().hex}"
        self._fs.mkdirs(self._resolve(name))
        return name

    def _resolve(self, name: str):
        return self._hadoop_path(self.path(name))
