"""Small-file I/O and directory listings on any Hadoop-compatible file system."""

import json
import uuid
from functools import cached_property
from typing import Any

from pyspark.sql import SparkSession


class Location:
    """A file or directory accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    @cached_property
    def _path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _fs(self):
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        child = Location(self.spark, f"{self.path}/{name}")
        child._fs = self._fs
        return child

    @property
    def uri(self) -> str:
        """The fully qualified URI, which resolves to the same location without the session's configuration."""
        return self._fs.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self._fs.isFile(self._path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._fs.getContentSummary(self._path).getLength()

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths that match ``pattern``, relative to this directory."""
        depth = pattern.count("/") + 1
        matches = self._fs.globStatus((self / pattern)._path) or []
        return sorted(
            "/".join(match.getPath().toString().split("/")[-depth:])
            for match in matches
        )

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def move_to(self, target: "Location") -> None:
        """Rename to ``target``, which must not exist yet."""
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise FileExistsError(
                f"Could not create {target.path}; another writer may have got there first."
            )

    def read_bytes(self) -> bytes:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write_bytes(self, content: bytes) -> None:
        """Create this file atomically by writing a temporary file and renaming it."""
        parent_dir = self.path.rpartition("/")[0]
        temp_file = Location(self.spark, f"{parent_dir}/.draft-{uuid.uuid4().hex}")
        stream = self._fs.create(temp_file._path, False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()
        temp_file.move_to(self)

    def read_json(self) -> Any:
        return json.loads(self.read_bytes())

    def write_json(self, content: Any) -> None:
        self.write_bytes(json.dumps(content, indent=1).encode())

    def remove(self) -> None:
        """Recursively delete this path. Use only on paths created by the current run."""
        self._fs.delete(self._path, True)

    def remove_at_exit(self) -> None:
        """Create this directory and mark it for deletion when the application exits."""
        self.make_folder()
        self._fs.deleteOnExit(self._path)


class VersionedValue:
    """A small JSON value with atomic updates. Each write creates a new version file, and reads return the latest."""

    def __init__(self, directory: Location):
        self._folder = directory
        self._number = max(
            (int(name.removesuffix(".json")) - 1 for name in directory.glob("*.json")),
            default=0,
        )
        self._value = None

    def get(self) -> Any | None:
        while (next_file := self._next_file()).exists():
            self._number, self._value = self._number + 1, next_file.read_json()
        return self._value

    def set(self, value: Any) -> None:
        self.get()
        self._next_file().write_json(value)
        self._number, self._value = self._number + 1, value

    def _next_file(self) -> Location:
        return self._folder / f"{self._number + 1:010d}.json"
