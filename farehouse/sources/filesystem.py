"""File operations that Spark's readers and writers lack, for any Hadoop-compatible storage."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import closing, contextmanager
from dataclasses import dataclass
from datetime import datetime, timedelta

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from farehouse.errors import StorageError, UnreadableFileError

SUCCESS_MARKER = "_SUCCESS"


@dataclass(frozen=True)
class FileEntry:
    """A file or subdirectory in a directory listing."""

    name: str
    path: str


@dataclass(frozen=True)
class DiskUsage:
    """A directory's file count and total size in bytes."""

    files: int
    size: int


class FileSystem:
    """Wrapper around a location's Hadoop file system, using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._jvm = spark._jvm
        self._conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._path = self._java_class("org.apache.hadoop.fs.Path")
        self._fs = self._path(location).getFileSystem(self._conf)

    def _java_class(self, name: str):
        return getattr(self._jvm, name)

    def qualify(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._fs.makeQualified(self._path(path)).toString()

    def uri(self, path: str) -> str:
        """Return an absolute path as a percent-encoded URI, as Spark reports it."""
        return self._path(path).toUri().toString()

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._fs.isFile(self._path(path))

    def is_finished(self, directory: str) -> bool:
        """Return whether the directory has a success marker, meaning its write committed."""
        return self.exists(f"{directory}/{SUCCESS_MARKER}")

    def modified_at(self, path: str) -> datetime:
        """Return the file's modification time as a naive UTC datetime."""
        millis = self._fs.getFileStatus(self._path(path)).getModificationTime()
        return datetime(1970, 1, 1) + timedelta(milliseconds=millis)

    def completed_at(self, path: str) -> datetime | None:
        """Return a file's modification time or a directory's commit time, or None if incomplete.

        Object stores have no directory timestamps, so the success marker's timestamp is used.
        """
        file_path = path if self.is_file(path) else f"{path}/{SUCCESS_MARKER}"
        return self.modified_at(file_path) if self.exists(file_path) else None

    def complete_entries(self, directory: str) -> dict[str, datetime]:
        """Map the name of each file and committed subdirectory to its `completed_at` time."""
        timestamps = {
            entry.name: self.completed_at(entry.path)
            for entry in self.entries(directory)
        }
        return {
            name: timestamp
            for name, timestamp in sorted(timestamps.items())
            if timestamp
        }

    def entries(self, directory: str) -> Iterator[FileEntry]:
        """Lazily list a directory if it exists, skipping entries that Spark treats as hidden."""
        if not self.exists(directory):
            return
        statuses = self._fs.listStatusIterator(self._path(directory))
        while statuses.hasNext():
            name = statuses.next().getPath().getName()
            if not name.startswith(("_", ".")):
                yield FileEntry(name, f"{directory}/{name}")

    def any_file(self, path: str) -> str | None:
        """Return `path` if it is a file, otherwise its first entry, or None if it has none."""
        if self.is_file(path):
            return path
        return next((entry.path for entry in self.entries(path)), None)

    def left_unwritten(
        self, directories: Iterable[str], overwrite: Callable[[], None]
    ) -> set[str]:
        """Run a dynamic partition overwrite and return the directories it did not write to.

        Spark never reuses file names, so checking one existing file per directory is enough to
        detect an overwrite.
        """
        sample_files = {
            directory: self.any_file(directory) for directory in directories
        }
        overwrite()
        return {
            directory
            for directory, old_file in sample_files.items()
            if (
                self.is_file(old_file) if old_file else self.any_file(directory) is None
            )
        }

    def usage(self, directory: str) -> DiskUsage:
        """Return the directory's disk usage, or zero usage if it does not exist."""
        if not self.exists(directory):
            return DiskUsage(0, 0)
        summary = self._fs.getContentSummary(self._path(directory))
        return DiskUsage(summary.getFileCount(), summary.getLength())

    def make_folder(self, path: str) -> None:
        if not self._fs.mkdirs(self._path(path)):
            raise StorageError(f"cannot create {path}")

    def touch(self, path: str) -> None:
        """Create an empty marker file if it does not exist."""
        self._fs.createNewFile(self._path(path))

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory, failing if the target exists."""
        if self.exists(target) or not self._fs.rename(
            self._path(source), self._path(target)
        ):
            raise StorageError(f"cannot move {source} to {target}")

    def put_in_place(self, source: str, target: str) -> None:
        """Move a fully written file to its final path, overwriting any existing file."""
        if not self.is_file(target):
            self.move(source, target)
            return
        rename = self._java_class("org.apache.hadoop.fs.Options$Rename")
        options = self._java_class("java.lang.reflect.Array").newInstance(
            rename.OVERWRITE.getDeclaringClass(), 1
        )
        options[0] = rename.OVERWRITE
        context = self._java_class("org.apache.hadoop.fs.FileContext")
        try:
            context.getFileContext(self._fs.getUri(), self._conf).rename(
                self._path(source), self._path(target), options
            )
        except Py4JJavaError as error:
            raise StorageError(f"cannot replace {target}") from error

    def parquet_codecs(self, path: str) -> set[str]:
        """Return the lowercase compression codec names from a Parquet file's footer."""
        with self._open_parquet(path) as reader:
            column_chunks = (
                row_group.getColumns().get(0) for row_group in reader.getRowGroups()
            )
            return {chunk.getCodec().name().lower() for chunk in column_chunks}

    def parquet_layout(self, path: str) -> str:
        """Return the schema from a Parquet file's footer as a string, for comparing files."""
        with self._open_parquet(path) as reader:
            return reader.getFileMetaData().getSchema().toString()

    def _open_parquet(self, path: str) -> closing:
        input_file_cls = self._java_class(
            "org.apache.parquet.hadoop.util.HadoopInputFile"
        )
        reader_cls = self._java_class("org.apache.parquet.hadoop.ParquetFileReader")
        try:
            return closing(
                reader_cls.open(input_file_cls.fromPath(self._path(path), self._conf))
            )
        except Py4JJavaError as error:
            raise UnreadableFileError(f"{path} cannot be read as Parquet") from error

    @contextmanager
    def temporary_folder(self, parent: str) -> Iterator[str]:
        """Yield a temporary directory hidden from readers of `parent`, and delete it on exit."""
        temp_dir = f"{parent}/_work-{uuid.uuid4().hex}"
        self.make_folder(temp_dir)
        try:
            yield temp_dir
        finally:
            self._fs.delete(self._path(temp_dir), True)

    def folder_until_exit(self, parent: str, prefix: str) -> str:
        """Create a directory under `parent` that is deleted when the application exits."""
        temp_dir = f"{parent}/{prefix}-{uuid.uuid4().hex}"
        self.make_folder(temp_dir)
        self._fs.deleteOnExit(self._path(temp_dir))
        return temp_dir
