"""A persistent table that merges streaming micro-batches using tiered compaction."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from impactband.runtime import create_local_df
from impactband.sources import storage

_STATE_FILE = "_parts.json"


class _Part(NamedTuple):
    """The version number, directory name and batch count of one table part."""

    number: int
    name: str
    n_batches: int


class MergedTable:
    """The result of applying ``combine`` to all batches. ``combine`` must not depend on batch boundaries.

    Rewriting the whole table for every batch would get more expensive as it grows. Instead, each batch is
    combined separately and published as a new part, and parts are merged on read. Whenever there would
    be ``fan_in`` parts with the same batch count, they are compacted into one. Both write amplification
    and the number of parts per read are therefore logarithmic in the number of batches.

    Parts written by this instance are deleted one merge after they are superseded.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        combine: Callable[[DataFrame], DataFrame],
        fan_in: int = 8,
    ):
        self._spark = spark
        self._path = path
        self._schema = schema
        self._combine = combine
        self._fan_in = fan_in
        self._versions = storage.VersionPublisher(spark, path)

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge a micro-batch idempotently, skipping it if it was already merged before a restart."""
        parts, last_batch_id = self._state()
        if batch_id <= last_batch_id:
            # Consume the batch anyway: upstream stateful operators only commit their state when rows are processed.
            batch_df.write.format("noop").mode("append").save()
            return
        n_batches = 1
        while (
            n_tier_parts := sum(part.n_batches == n_batches for part in parts)
        ) >= max(1, self._fan_in - 1):
            n_batches *= n_tier_parts + 1
        to_compact = [part for part in parts if part.n_batches < n_batches]
        input_df = (
            batch_df.unionByName(self._rows(to_compact)) if to_compact else batch_df
        )
        with self._versions.new() as version:
            storage.write_parquet(self._combine(input_df), version.folder)
            new_part = _Part(
                version.number, version.folder.rpartition("/")[2], n_batches
            )
            state = {
                "batch_no": batch_id,
                "parts": [
                    *(part for part in parts if part not in to_compact),
                    new_part,
                ],
            }
            storage.write_json(self._spark, f"{version.folder}/{_STATE_FILE}", state)
        self._versions.release_except({part.number for part in (*parts, new_part)})

    def read(self) -> DataFrame:
        """Read the table as of the last merged batch."""
        return self._combine(self._rows(self._state()[0]))

    def _state(self) -> tuple[list[_Part], int]:
        """Return the table's active parts and the id of the last merged batch."""
        version = storage.get_current_version(self._spark, self._path)
        if version is None:
            return [], -1
        state = storage.read_json(self._spark, f"{version.folder}/{_STATE_FILE}")
        return [_Part(*part) for part in state["parts"]], state["batch_no"]

    def _rows(self, parts: Sequence[_Part]) -> DataFrame:
        if not parts:
            return create_local_df(self._spark, [], self._schema)
        return self._spark.read.schema(self._schema).parquet(
            *(f"{self._path}/{part.name}" for part in parts)
        )
