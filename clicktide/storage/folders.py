"""Directory operations on any file system Spark can read: HDFS, an object store or local disk."""

import re
import time
import uuid
from collections.abc import Iterable, Iterator
from functools import cached_property

from pyspark.sql import SparkSession

COMPLETE_MARKER = "_COMPLETE"


def unique_name() -> str:
    """Generate a unique name that sorts by creation time."""
    return f"{time.time_ns():020d}{uuid.uuid4().hex[:8]}"


def glob_integers_from(min_value: int) -> str:
    """Build a glob that matches every integer >= `min_value` and no smaller positive integer."""
    if min_value <= 0:
        return "*"
    digits = str(min_value)
    same_length_patterns = (
        f"{digits[:index]}[{int(digit) + 1}-9]{'?' * (len(digits) - index - 1)}"
        for index, digit in enumerate(digits)
        if digit != "9"
    )
    longer_pattern = f"[1-9]{'?' * len(digits)}*"
    return glob_any_of([digits, *same_length_patterns, longer_pattern])


def glob_any_of(patterns: Iterable[object]) -> str:
    """Build a glob that matches any of the given patterns."""
    return f"{{{','.join(map(str, patterns))}}}"


class Folder:
    """A Hadoop path that supports listing, writes and completion markers, but not deletion."""

    def __init__(self, spark: SparkSession, path: str, parent: "Folder | None" = None):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._parent = parent

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}", self)

    def __repr__(self) -> str:
        return f"Folder({self.path!r})"

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @property
    def literal_path(self) -> str:
        """The path with glob characters escaped for Spark's readers."""
        return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", self.path)

    @cached_property
    def _hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _fs(self):
        if self._parent is not None:
            return self._parent._fs
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def is_on_local_disk(self) -> bool:
        return self._fs.getUri().getScheme() == "file"

    def exists(self) -> bool:
        return self._fs.exists(self._hadoop_path)

    def is_file(self) -> bool:
        return self._fs.isFile(self._hadoop_path)

    def entries(self) -> Iterator["Folder"]:
        """Yield direct children, skipping the hidden names that Spark's readers ignore."""
        if self._fs.isDirectory(self._hadoop_path):
            names = (
                entry.getPath().getName()
                for entry in self._fs.listStatus(self._hadoop_path)
            )
            yield from (
                self / name for name in names if not name.startswith(("_", "."))
            )

    def has_match(self, pattern: str) -> bool:
        """Return whether any path under this folder matches the glob `pattern`."""
        glob_path = Folder(self.spark, f"{self.literal_path}/{pattern}")
        return bool(self._fs.globStatus(glob_path._hadoop_path))

    def children(self) -> list["Folder"]:
        """Return the entries sorted by name."""
        return sorted(self.entries(), key=lambda entry: entry.name)

    def size(self) -> int:
        """Return the total size in bytes, including subfolders."""
        return self._fs.getContentSummary(self._hadoop_path).getLength()

    def make(self) -> "Folder":
        self._fs.mkdirs(self._hadoop_path)
        return self

    def touch(self) -> None:
        """Create an empty file at this path. Unlike a rename, this is atomic on object stores."""
        self._fs.createNewFile(self._hadoop_path)

    def write_bytes(self, content: bytes) -> None:
        """Write a small file at this path, failing if it already exists."""
        stream = self._fs.create(self._hadoop_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def read_bytes(self) -> bytes:
        """Read the small file at this path into memory."""
        stream = self._fs.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def mark_complete(self) -> None:
        """Create the marker indicating that all writes to this folder have finished."""
        (self / COMPLETE_MARKER).touch()

    def is_complete(self) -> bool:
        return (self / COMPLETE_MARKER).exists()

    def move_to(self, target: "Folder") -> None:
        """Rename to `target`, whose parent must exist."""
        if not self._fs.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"cannot move {self.path} to {target.path}")

    def fresh(self, label: str) -> "OwnFolder":
        """Return a new, uniquely named subfolder."""
        return OwnFolder(self, label)


class OwnFolder(Folder):
    """A uniquely named folder owned by this run. Only owned folders can be deleted."""

    def __init__(self, parent: Folder, label: str):
        super().__init__(parent.spark, f"{parent.path}/{label}_{unique_name()}", parent)

    def discard(self) -> None:
        self._fs.delete(self._hadoop_path, True)

    def discard_entry(self, name: str) -> None:
        self._fs.delete((self / name)._hadoop_path, True)
