"""Directory operations and small JSON file I/O on any Hadoop-compatible file system."""

import json
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import Any

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Location:
    """A path such as ``/data/out`` or ``s3a://bucket/out``. Append path components with ``/``."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        """The final path component."""
        return self._hadoop_path.getName()

    @property
    def absolute(self) -> str:
        """The fully qualified path, including the file system scheme."""
        return self._file_system.makeQualified(self._hadoop_path).toString()

    @property
    def parent(self) -> "Location":
        """The parent directory."""
        return Location(
            self.spark, self._hadoop("Path")(self.absolute).getParent().toString()
        )

    @property
    def uri(self) -> str:
        """The fully qualified path as a percent-encoded URI."""
        return self._file_system.makeQualified(self._hadoop_path).toUri().toString()

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._file_system.exists(self._hadoop_path)

    def is_file(self) -> bool:
        """Return whether this path is a file."""
        return self._file_system.isFile(self._hadoop_path)

    def names(self) -> Iterator[str]:
        """Yield non-hidden entry names, unordered, or nothing if the directory is missing."""
        if not self.exists():
            return
        entries = self._file_system.listStatus(self._hadoop_path)
        names = (entry.getPath().getName() for entry in entries)
        yield from (name for name in names if not name.startswith((".", "_")))

    def move_to(self, target: "Location") -> None:
        """Rename this file or directory; raise if ``target`` exists or the rename fails."""
        self._file_system.mkdirs(target.parent._hadoop_path)
        if target.exists() or not self._file_system.rename(
            self._hadoop_path, target._hadoop_path
        ):
            raise OSError(f"could not move {self.path} to {target.path}")

    def read_json(self, default: Any = None) -> Any:
        """Read this file as JSON, or return ``default`` if it does not exist."""
        if not self.exists():
            return default
        stream = self._file_system.open(self._hadoop_path)
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def write_json(self, document: Any, replace: bool = True) -> None:
        """Write a JSON document with the same guarantees as ``write_bytes``."""
        self.write_bytes(json.dumps(document, indent=2).encode(), replace)

    def write_bytes(self, content: bytes, replace: bool = True) -> None:
        """Write a small file atomically, so that readers never see a partial write.

        If ``replace`` is false, raise ``FileExistsError`` if another writer already created it.
        """
        target_path = self._hadoop_path
        temp_path = self._hadoop("Path")(
            target_path.getParent(), f".draft-{uuid.uuid4().hex}"
        )
        stream = self._file_system.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

        if not self.exists() and self._file_system.rename(temp_path, target_path):
            return
        if not replace:
            raise FileExistsError(f"{self.path} was written by another job")
        rename_option = self._hadoop("Options$Rename")
        options = self.spark.sparkContext._gateway.new_array(rename_option, 1)
        options[0] = rename_option.OVERWRITE
        file_context = self._hadoop("FileContext").getFileContext(
            self._file_system.getUri(), self._file_system.getConf()
        )
        file_context.rename(temp_path, target_path, options)

    def _hadoop(self, class_name: str) -> Any:
        return getattr(self.spark._jvm, f"org.apache.hadoop.fs.{class_name}")

    @cached_property
    def _hadoop_path(self) -> Any:
        return self._hadoop("Path")(self.path)

    @cached_property
    def _file_system(self) -> Any:
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())


class UniqueFolder(Location):
    """A new, uniquely named directory. Unlike a plain ``Location``, it can be deleted."""

    def __init__(self, parent: Location):
        super().__init__(parent.spark, (parent / f"scratch-{uuid.uuid4().hex}").path)
        self._file_system.mkdirs(self._hadoop_path)

    def discard(self) -> None:
        """Delete the directory and its contents immediately."""
        self._file_system.delete(self._hadoop_path, True)
        self._file_system.cancelDeleteOnExit(self._hadoop_path)


class ScratchFolder(UniqueFolder):
    """A temporary directory that is deleted on application exit unless discarded earlier."""

    def __init__(self, parent: Location):
        super().__init__(parent)
        self._file_system.deleteOnExit(self._hadoop_path)
