"""File operations for publishing tables on any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from urllib.parse import unquote, urlsplit

from pyspark.sql import SparkSession


def plain_path(uri: str) -> str:
    """Decode a percent-encoded file URI from Spark into the format used by ``Folder.uri``."""
    scheme, host, path, *_ = urlsplit(uri)
    return f"{scheme}:{host and '//'}{host}{unquote(path)}"


class Folder:
    """A directory on a Hadoop-compatible file system. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(path).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.uri: str = self._system.makeQualified(self._path(path)).toString()

    def __contains__(self, name: str) -> bool:
        return self._system.exists(self._path(self.uri, name))

    def exists(self) -> bool:
        return self._system.exists(self._path(self.uri))

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last entry name matching a glob pattern, or ``None`` if nothing matches."""
        matches = self._system.globStatus(self._path(self.uri, pattern))
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def names(self, pattern: str) -> list[str]:
        """Return the names of all entries matching a glob pattern."""
        return [
            match.getPath().getName()
            for match in self._system.globStatus(self._path(self.uri, pattern)) or ()
        ]

    def stamp(self) -> str:
        """Return a fingerprint that changes when this directory or file is written to."""
        path = self._path(self.uri)
        modified_at = self._system.getFileStatus(path).getModificationTime()
        summary = self._system.getContentSummary(path)
        return (
            f"{self.uri} {modified_at} {summary.getFileCount()} {summary.getLength()}"
        )

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._system.getContentSummary(self._path(self.uri)).getLength()

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._path(self.uri, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a text file, raising ``FileExistsError`` rather than overwriting an existing one."""
        temp_path = self._path(self.uri, f"_draft-{uuid.uuid4().hex}")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if name in self or not self._system.rename(
            temp_path, self._path(self.uri, name)
        ):
            raise FileExistsError(
                f"{self.uri}/{name} was written by another job in the meantime."
            )
