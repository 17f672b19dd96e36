"""Read and write small control files on any Hadoop-compatible file system. Not used for table data."""

import copy
import json
from collections.abc import Set

from pyspark.sql import SparkSession


class StoragePath:
    """A file or directory path with a `pathlib.Path`-like interface."""

    def __init__(self, spark: SparkSession, uri: str):
        self._spark = spark
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        path = self._new_path(uri)
        self._system = path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._path = self._system.makeQualified(path)

    def __str__(self) -> str:
        return self._path.toString()

    def __truediv__(self, child: str) -> "StoragePath":
        child_path = copy.copy(self)
        child_path._path = self._new_path(f"{self}/{child}")
        return child_path

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def children(self) -> list[str]:
        """Return the sorted child names, or an empty list if the directory does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._system.listStatus(self._path)
        )

    def is_folder(self) -> bool:
        return self._system.isDirectory(self._path)

    def count_children(self) -> int:
        return len(self._system.listStatus(self._path)) if self.exists() else 0

    def any_child(self, prefix: str) -> str:
        """Return the first child name with the prefix, or "" if none. Remaining names are not fetched from the JVM."""
        statuses = self._system.listStatus(self._path) if self.exists() else []
        return next(
            (
                name
                for status in statuses
                if (name := status.getPath().getName()).startswith(prefix)
            ),
            "",
        )

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(
                self._spark._jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
            ).decode("utf-8")
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        stream = self._system.create(self._path, True)
        try:
            stream.write(bytearray(text, "utf-8"))
        finally:
            stream.close()

    def write_names(self, names: Set[str]) -> None:
        self.write_text(json.dumps(sorted(names)))

    def read_names(self) -> set[str] | None:
        """Return the names saved by `write_names`, or None if the file is missing or truncated."""
        text = self.read_text() if self.exists() else ""
        return set(json.loads(text)) if text.endswith("]") else None

    def rename(self, target: "StoragePath") -> None:
        self._system.mkdirs(target._path.getParent())
        if not self._system.rename(self._path, target._path):
            raise OSError(f"Could not rename {self} to {target}")
