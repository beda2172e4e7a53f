"""File operations that Spark's readers and writers do not provide.

They use the Hadoop FileSystem API, so any path that Spark can read is supported.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, closing

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession

_COPY_BUFFER_BYTES = 1 << 20


def join_path(folder: str, *names: str) -> str:
    """Join path segments onto ``folder``, which may be a URI."""
    return "/".join([folder.rstrip("/"), *names])


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    target = _hadoop_class(spark, "fs.Path")(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), target


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    file_system, target = resolve_hadoop_path(spark, path)
    return file_system.exists(target)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` exists and is a file."""
    file_system, target = resolve_hadoop_path(spark, path)
    return file_system.exists(target) and file_system.getFileStatus(target).isFile()


def list_data(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names directly under ``path``, excluding those Spark's readers ignore."""
    return sorted(_data_names(spark, path))


def has_data(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` has any entries visible to Spark's readers."""
    return any(_data_names(spark, path))


def footprint(spark: SparkSession, path: str) -> str:
    """Return the file count and total size at ``path`` as a fingerprint to detect added files."""
    file_system, target = resolve_hadoop_path(spark, path)
    if not file_system.exists(target):
        return ""
    summary = file_system.getContentSummary(target)
    return f"{summary.getFileCount()} files, {summary.getLength()} bytes"


def find_latest_folder(spark: SparkSession, path: str, prefix: str) -> str | None:
    """Return the last modified entry under ``path`` whose name starts with ``prefix``, if any."""
    file_system, target = resolve_hadoop_path(spark, path)
    mtimes = {
        entry.getPath().getName(): entry.getModificationTime()
        for entry in file_system.listStatus(target)
    }
    latest = max(
        (name for name in mtimes if name.startswith(prefix)),
        key=mtimes.get,
        default=None,
    )
    return latest and join_path(path, latest)


def commit_path(spark: SparkSession, staging_path: str, path: str) -> None:
    """Rename a staged file or folder to ``path``, overwriting any existing file."""
    (file_system, source), (_, target) = resolve_hadoop_path(
        spark, staging_path
    ), resolve_hadoop_path(spark, path)
    rename_enum = _hadoop_class(spark, "fs.Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename_enum, 1)
    options[0] = rename_enum.OVERWRITE
    context_class = _hadoop_class(spark, "fs.FileContext")
    context = context_class.getFileContext(file_system.getUri(), file_system.getConf())
    context.rename(
        file_system.makeQualified(source), file_system.makeQualified(target), options
    )


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file, returning an empty string if it does not exist."""
    file_system, target = resolve_hadoop_path(spark, path)
    if not file_system.exists(target):
        return ""
    with closing(file_system.open(target)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write ``text`` to a small file, replacing any existing content."""
    with AtomicOutputFile(spark, path) as output:
        output.write(text)


class AtomicOutputFile(AbstractContextManager):
    """Write to a temporary file and rename it on success, keeping any existing file until then."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        folder, separator, name = path.rpartition("/")
        self._spark, self._path = spark, path
        self._draft = f"{folder}{separator}.{name}.{uuid.uuid4().hex}"
        self._file_system, self._made_here = resolve_hadoop_path(spark, self._draft)
        self._stream = self._file_system.create(self._made_here, False)

    def __exit__(
        self, exc_type: type[BaseException] | None, *exc_details: object
    ) -> None:
        try:
            self._stream.close()
            if exc_type is None:
                commit_path(self._spark, self._draft, self._path)
        finally:
            self._file_system.delete(self._made_here, False)

    def write(self, text: str) -> None:
        """Append text."""
        self._stream.write(text.encode())

    def copy_parts(self, folder: str) -> None:
        """Recursively append the part files under ``folder`` in order, using a buffered copy."""
        copy_bytes = _hadoop_class(self._spark, "io.IOUtils").copyBytes
        for name in sorted(
            list_data(self._spark, folder), key=lambda name: (len(name), name)
        ):
            path = join_path(folder, name)
            if is_file(self._spark, path):
                file_system, part_path = resolve_hadoop_path(self._spark, path)
                with closing(file_system.open(part_path)) as stream:
                    copy_bytes(stream, self._stream, _COPY_BUFFER_BYTES, False)
            else:
                self.copy_parts(path)


def _data_names(spark: SparkSession, path: str) -> Iterator[str]:
    file_system, target = resolve_hadoop_path(spark, path)
    entries = file_system.listStatus(target) if file_system.exists(target) else ()
    names = (entry.getPath().getName() for entry in entries)
    return (name for name in names if not name.startswith(("_", ".")))


def _hadoop_class(spark: SparkSession, name: str) -> JavaClass:
    return getattr(spark.sparkContext._jvm, f"org.apache.hadoop.{name}")
