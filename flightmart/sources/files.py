"""File utilities for any Hadoop-compatible file system configured in Spark."""

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession

# Spark treats paths as literals on write but as globs on read, so these would break reading back.
_GLOB_CHARACTERS = frozenset("*?[]{}\\")


class Folder:
    """A directory on HDFS, an object store or the local disk. Names are relative to it."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        root = self._new_path(location)
        self._file_system = root.getFileSystem(spark._jsc.hadoopConfiguration())
        self.location = self._file_system.makeQualified(root).toString()
        if not _GLOB_CHARACTERS.isdisjoint(self.location):
            raise ValueError(
                f"Choose a folder without wildcard characters: {self.location}"
            )

    def path(self, name: str) -> str:
        """Return the fully qualified path of ``name``."""
        return f"{self.location}/{name}"

    def exists(self, name: str) -> bool:
        """Return whether the file or directory ``name`` exists."""
        return self._file_system.exists(self._hadoop_path(name))

    def make_folder(self, name: str) -> None:
        """Create the directory ``name`` if it does not exist."""
        self._file_system.mkdirs(self._hadoop_path(name))

    def names(self, pattern: str) -> list[str]:
        """Return the sorted base names of the entries that match a glob pattern."""
        return [entry.getPath().getName() for entry in self._matches(pattern)]

    def last_name(self, pattern: str) -> str | None:
        """Return the last of :meth:`names`, or None, without fetching the others from the JVM."""
        entries = self._matches(pattern)
        return entries[len(entries) - 1].getPath().getName() if entries else None

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._file_system.open(self._hadoop_path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Atomically create a small text file, failing if it already exists."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        stream = self._file_system.create(self._hadoop_path(temp_name), False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        self.rename(temp_name, name)

    def fill_new(self, prefix: str, write: Callable[[str], int]) -> dict[str, int]:
        """Call ``write`` with a new subdirectory path and return ``{name: row_count}``.

        If no rows are written, delete the new subdirectory and return an empty dict.
        """
        name = f"{prefix}-{uuid.uuid4().hex}"
        if row_count := write(self.path(name)):
            return {name: row_count}
        self._file_system.delete(self._hadoop_path(name), True)
        return {}

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or directory, failing if the destination already exists."""
        if self.exists(new_name):
            raise FileExistsError(self.path(new_name))
        if not self._file_system.rename(
            self._hadoop_path(name), self._hadoop_path(new_name)
        ):
            raise OSError(
                f"Could not rename {self.path(name)} to {self.path(new_name)}"
            )

    def _matches(self, pattern: str):
        return self._file_system.globStatus(self._hadoop_path(pattern)) or []

    def _hadoop_path(self, name: str):
        return self._new_path(self.path(name))


class VersionedFolder:
    """A directory whose contents are replaced by writing a new numbered subdirectory.

    A run supersedes earlier runs once it is complete, so an interrupted write leaves the previous
    version readable. Nothing is deleted from the caller-supplied directory.
    """

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._folder = Folder(spark, location)

    def replace(self, write: Callable[[str], None]) -> None:
        """Call ``write`` with the next run's path, then commit the run with a completion marker."""
        previous_run = self._folder.last_name("run-*") or "run-0"
        next_run = f"run-{int(previous_run.removeprefix('run-')) + 1:09d}"
        write(self._folder.path(next_run))
        self._folder.publish_text(f"_complete-{next_run}", "")

    def current_folder(self) -> str:
        """Return the directory of the latest completed run."""
        marker = self._folder.last_name("_complete-run-*")
        if marker is None:
            raise FileNotFoundError(
                f"Nothing has been staged in {self._folder.location}"
            )
        return self._folder.path(marker.removeprefix("_complete-"))

    def unused_folders(self) -> list[str]:
        """List the run directories older than the current one, which can be expired."""
        current = self.current_folder()
        return [
            run
            for run in map(self._folder.path, self._folder.names("run-*"))
            if run < current
        ]
