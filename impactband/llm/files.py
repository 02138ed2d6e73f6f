"""Task-side file I/O on shared storage, using fully qualified URIs."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from impactband.sources import storage

MANIFEST = "manifest.parquet"


@contextmanager
def committed_file(uri: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temporary file unique to this task attempt, then rename it to ``uri`` on success.

    A failed task never leaves a partial file at the final path. All attempts of a task must write identical bytes:
    if a file of the same size already exists, the temporary file is deleted, as some stores cannot overwrite on rename.
    """
    file_system, path = fs.FileSystem.from_uri(uri)
    directory, _, name = path.rpartition("/")
    temp_path = f"{directory}/.{name}.{uuid.uuid4().hex}.open"
    file_system.create_dir(directory)
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=2**20
    ) as stream:
        yield stream
    temp_info, target_info = file_system.get_file_info([temp_path, path])
    if temp_info.size == target_info.size:
        file_system.delete_file(temp_path)
    else:
        file_system.move(temp_path, path)


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for sequential reading."""
    file_system, path = fs.FileSystem.from_uri(uri)
    return file_system.open_input_stream(path, compression=None, buffer_size=2**20)


def is_mounted(uri: str) -> bool:
    """Return whether the URI is on a locally mounted file system, where files can be memory-mapped directly."""
    return uri.startswith("file:")


def write_manifest(entries: DataFrame, directory: str) -> None:
    """Run the file-writing tasks and save one manifest row per file. Only successful task attempts are recorded."""
    entries.write.parquet(f"{directory}/{MANIFEST}")


def read_manifest(spark: SparkSession, path: str, what: str) -> tuple[DataFrame, str]:
    """Return the manifest and the current version directory of the output at ``path``."""
    directory = storage.get_current_version_dir(spark, path, what)
    return spark.read.parquet(f"{directory}/{MANIFEST}"), directory


def repartition_by_file(manifest: DataFrame) -> DataFrame:
    """Repartition the manifest so that each file is read by a separate task."""
    return manifest.repartitionByRange(max(1, manifest.count()), col("file"))
