"""Versioned outputs on any Hadoop file system, published atomically so a crash never exposes partial results.

Nothing is overwritten in place. Each write goes to a new numbered directory under the output path and
is committed by creating a marker file. Readers use the latest committed version, so a new write
atomically supersedes the previous one, which remains readable.
"""

import json
import re
import tempfile
import uuid
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from typing import Any, NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_MARKER = "_PUBLISHED"
# Version numbers that overflow the short format use the long one, which sorts later because "_" follows the digits.
_SHORT_DIGITS, _LONG_DIGITS = 6, 18
_VERSION_NAMES = f"v{{{'[0-9]' * _SHORT_DIGITS},_{'[0-9]' * _LONG_DIGITS}}}"


class Version(NamedTuple):
    """The number and directory of one version of an output."""

    number: int
    folder: str


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all nodes, as configured by ``spark.checkpoint.dir``.

    The setting is optional only in local mode, where it falls back to a temporary directory.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="impactband-"))
    return configured_dir or sc.getCheckpointDir()


def resolve_output_dir(spark: SparkSession, out_dir: str | None = None) -> str:
    """Return ``out_dir`` if given, otherwise a unique path under the shared directory."""
    return (
        out_dir or f"{get_shared_dir(spark).rstrip('/')}/impactband-{uuid.uuid4().hex}"
    )


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


class ScratchDir:
    """A temporary directory for intermediate files, created under the shared directory.

    It is deleted by :meth:`release` or when the application exits.
    """

    def __init__(self, spark: SparkSession):
        self._file_system, self._location = _get_fs_and_path(
            spark, resolve_output_dir(spark)
        )
        self._file_system.mkdirs(self._location)
        self._file_system.deleteOnExit(self._location)
        self.path = self._location.toString()

    def release(self) -> None:
        """Delete the directory. It must not be read afterwards."""
        self._file_system.delete(self._location, True)
        self._file_system.cancelDeleteOnExit(self._location)


def full_uri(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI so that it resolves identically on every node."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a file rather than a directory. The path must exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).isFile()


def list_subdirs(spark: SparkSession, path: str) -> list[str]:
    """The sorted names of the folders in ``path``; none if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    statuses = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    return sorted(
        status.getPath().getName() for status in statuses if status.isDirectory()
    )


def count_input_files(rows: DataFrame) -> int:
    """Count the input files of ``rows``. The file names stay in the JVM because there may be millions."""
    return len(rows._jdf.inputFiles())


def input_file_sizes(rows: DataFrame) -> Iterator[int]:
    """Lazily yield the size in bytes of each input file of ``rows``."""
    for uri in rows._jdf.inputFiles():
        fs, hadoop_path = _get_fs_and_path(rows.sparkSession, unquote(uri))
        yield fs.getFileStatus(hadoop_path).getLen()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    """Write a small JSON file, such as fitted bin edges or a bundle manifest."""
    write_bytes(spark, path, json.dumps(document, indent=2).encode())


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file into memory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a file written by :func:`write_json`."""
    return json.loads(read_bytes(spark, path))


def _iter_all_versions(spark: SparkSession, path: str) -> Iterator[Version]:
    """Yield all versions, including unpublished ones, newest first. Relies on Hadoop sorting them by name."""
    fs, pattern = _get_fs_and_path(spark, f"{path}/{_VERSION_NAMES}")
    for status in reversed(fs.globStatus(pattern) or []):
        name = status.getPath().getName()
        yield Version(int(name.lstrip("v_")), f"{path}/{name}")


def iter_published_versions(spark: SparkSession, path: str) -> Iterator[Version]:
    """Yield the published versions of an output, newest first."""
    for version in _iter_all_versions(spark, path):
        if exists(spark, f"{version.folder}/{_MARKER}"):
            yield version


def get_current_version(spark: SparkSession, path: str) -> Version | None:
    """Return the latest published version of an output, or ``None`` if there is none."""
    return next(iter_published_versions(spark, path), None)


def get_current_version_dir(spark: SparkSession, path: str, what: str) -> str:
    """Return the current version's directory. If there is none, ``what`` describes the output in the error."""
    version = get_current_version(spark, path)
    if version is None:
        raise FileNotFoundError(f"no {what} has been written to {path}")
    return version.folder


@contextmanager
def new_version(spark: SparkSession, path: str) -> Iterator[Version]:
    """Yield the next version and publish it if the block exits without an exception."""
    number = (
        next((version.number for version in _iter_all_versions(spark, path)), 0) + 1
    )
    name = (
        f"v{number:0{_SHORT_DIGITS}d}"
        if number < 10**_SHORT_DIGITS
        else f"v_{number:0{_LONG_DIGITS}d}"
    )
    version = Version(number, f"{path}/{name}")
    yield version
    write_bytes(spark, f"{version.folder}/{_MARKER}", b"")


class VersionPublisher:
    """Publishes versions of an output and tracks them for later cleanup."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._path = spark, path
        self._written: list[Version] = []

    @contextmanager
    def new(self) -> Iterator[Version]:
        """Create a version with :func:`new_version` and track it once published."""
        with new_version(self._spark, self._path) as version:
            yield version
        self._written.append(version)

    def release_except(self, retained_numbers: Collection[int]) -> None:
        """Delete the versions published by this instance, except those in ``retained_numbers``."""
        for version in [
            version
            for version in self._written
            if version.number not in retained_numbers
        ]:
            fs, hadoop_path = _get_fs_and_path(self._spark, version.folder)
            fs.delete(hadoop_path, True)
            self._written.remove(version)


def write_parquet(rows: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write Parquet to a new directory. Rebalancing splits large partitions across tasks and coalesces small ones."""
    if partition_by:
        rows = rows.hint("rebalance", *partition_by)
    rows.write.partitionBy(*partition_by).parquet(path)


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def publish(rows: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Publish ``rows`` as the current version of the Parquet table at ``path`` and read it back."""
    spark = rows.sparkSession
    with new_version(spark, path) as version:
        write_parquet(rows, version.folder, partition_by)
    return (
        spark.read.schema(rows.schema)
        .parquet(version.folder)
        .select(*map(_quote_identifier, rows.columns))
    )


def publish_csv(rows: DataFrame, path: str) -> None:
    """Publish ``rows`` as the current version of the CSV report at ``path``, with a header."""
    with new_version(rows.sparkSession, path) as version:
        rows.write.options(**CSV_OPTIONS).csv(version.folder)
