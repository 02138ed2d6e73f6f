"""Repeated Spark aggregations over cached training batches, used by every iterative fit.

Tasks receive the current model and return aggregates whose size depends on the model, not on the row count.
"""

import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial, reduce
from itertools import chain
from types import SimpleNamespace
from typing import Any

from pyspark import RDD, Broadcast, StorageLevel

# Limits on what one pass may collect to the driver: the number of partial results and the total values in them.
_FETCHED_RESULTS = 32
_FETCHED_NUMBERS = 1_000_000

_INLINE_BYTES = 500_000

# An aggregate with more values than this is split into parts that are merged and finalized separately.
_PART_NUMBERS = 1_000_000

# Finalizing on the driver avoids a shuffle, but may collect at most this many values across all passes.
_DRIVER_NUMBERS = 16_000_000

# Checkpoint batches to the shared directory at this interval to limit recomputation when a partition is lost.
_STEPS_PER_CHECKPOINT = 12

Merge = Callable[[Any, Any], Any]

# Maps a task's batches and the model to (part ID, partial aggregate) pairs. Part IDs may repeat.
MeasureParts = Callable[[Iterator, Any], Iterable[tuple[int, Any]]]


def add_each(left: Sequence, right: Sequence) -> list:
    """Add two equal-length sequences of arrays or numbers element-wise."""
    return [a + b for a, b in zip(left, right, strict=True)]


class Passes:
    """Context manager that persists ``batches`` on the executors. Lost partitions are recomputed from lineage."""

    def __init__(self, batches: RDD):
        self.batches = batches.persist(StorageLevel.MEMORY_AND_DISK_DESER)
        self._superseded: list[RDD] = []
        self._n_steps = self._n_fetched = 0

    def __enter__(self) -> "Passes":
        return self

    def __exit__(self, *_) -> None:
        for batches in (*self._superseded, self.batches):
            batches.unpersist()

    def total(
        self,
        aggregate: Callable[[Any, Any], Any],
        merge: Merge,
        model: Any = None,
        n_numbers: int = 1,
    ) -> Any:
        """Merge ``aggregate(batch, model)`` over all batches. Each result holds about ``n_numbers`` values.

        Executors merge until the remaining results are few and small enough to collect, or only one remains.
        """
        n_tasks = self.batches.getNumPartitions()

        def aggregate_partition(
            batches: Iterator, task_model: Any
        ) -> Iterator[tuple[int, Any]]:
            return ((0, aggregate(batch, task_model)) for batch in batches)

        if (
            n_tasks == 1
            or n_tasks <= _FETCHED_RESULTS
            and n_tasks * n_numbers <= _FETCHED_NUMBERS
        ):
            return self.fetch_each(aggregate_partition, merge, model)[0]
        return self.decide_each(
            aggregate_partition, merge, lambda _, merged: merged, model, 1
        )[0]

    def fetch_each(
        self, aggregate: MeasureParts, merge: Merge, model: Any
    ) -> dict[int, Any]:
        """Collect every task's partial aggregates and merge them by part ID on the driver. For small results only."""
        with self._one_pass(model) as model_ref:
            partials = self.batches.mapPartitions(
                lambda batches: _merge_by_key(
                    aggregate(batches, model_ref.value), merge
                ).items()
            )
            return _merge_by_key(partials.collect(), merge)

    def decide_each(
        self,
        aggregate: MeasureParts,
        merge: Merge,
        finalize: Callable[[int, Any], Any],
        model: Any,
        n_parts: int,
        at_once: bool = False,
    ) -> list:
        """Merge each of ``n_parts`` parts in its own task, and collect only ``finalize(part_id, part)``.

        With many batches, merging takes two stages to limit fan-in. Parts are merged in source partition order so that
        fits are exactly reproducible. Shuffle files are cleaned up immediately because fits run hundreds of passes.
        With ``at_once``, ``merge`` receives all of a task's inputs in one call instead of pairwise.
        """
        with self._one_pass(model) as model_ref:
            parts = self.batches.mapPartitions(
                lambda batches: aggregate(batches, model_ref.value)
            )
            merged = _merge_by_key_distributed(parts, merge, n_parts, at_once)
            finalized = merged.map(lambda kv: finalize(*kv))
            results = finalized.collect()
            finalized.cleanShuffleDependencies()
            return results

    def merge_each(
        self, aggregate: MeasureParts, merge: Merge, model: RDD, n_parts: int
    ) -> RDD:
        """Return (part ID, part) pairs merged as in :meth:`decide_each`. ``model`` is a single-element RDD."""

        def aggregate_pairs(pairs: Iterator[tuple]) -> Iterator[tuple[int, Any]]:
            for task_model, first_batch in pairs:
                yield from aggregate(
                    chain([first_batch], (batch for _, batch in pairs)), task_model
                )

        return _merge_by_key_distributed(
            model.cartesian(self.batches).mapPartitions(aggregate_pairs), merge, n_parts
        )

    def decide_in_parts(
        self,
        aggregate: Callable[[Any, Any], Any],
        split: Callable[[Any, int], Iterable],
        merge: Merge,
        finalize: Callable[[Any], Any],
        model: Any,
        n_numbers: int,
        at_once: bool = False,
    ) -> list:
        """Apply ``finalize`` to each part of the merged aggregate, which holds about ``n_numbers`` values.

        A small aggregate is a single part. A larger one is ``split`` into parts that separate tasks merge and finalize,
        and only the results are collected. Once a fit exhausts the driver budget, small ones also go to an executor.
        """
        n_tasks = self.batches.getNumPartitions()
        if (
            n_numbers <= _PART_NUMBERS
            and self._n_fetched + n_tasks * n_numbers <= _DRIVER_NUMBERS
        ):
            self._n_fetched += n_tasks * n_numbers
            return [finalize(self.total(aggregate, merge, model, max(1, n_numbers)))]
        n_parts = min(n_tasks, math.ceil(n_numbers / _PART_NUMBERS))

        def aggregate_and_split(
            batches: Iterator, task_model: Any
        ) -> Iterator[tuple[int, Any]]:
            for batch in batches:
                yield from enumerate(split(aggregate(batch, task_model), n_parts))

        return self.decide_each(
            aggregate_and_split,
            merge,
            lambda _, part: finalize(part),
            model,
            n_parts,
            at_once,
        )

    def advance(self, transform: Callable[[Any], Any]) -> None:
        """Replace every batch with ``transform(batch)`` for later passes, so the transform is computed only once."""
        self.replace(self.batches.map(transform))

    def replace(self, batches: RDD) -> None:
        """Use ``batches`` for later passes. The old RDD, which they may depend on, stays cached for one more pass."""
        self._superseded.append(self.batches)
        self.batches = batches.persist(StorageLevel.MEMORY_AND_DISK_DESER)
        self._n_steps += 1
        if self._n_steps % _STEPS_PER_CHECKPOINT == 0:
            self.batches.checkpoint()

    @contextmanager
    def _one_pass(self, model: Any) -> Iterator[Broadcast | SimpleNamespace]:
        """Expose ``model`` to tasks as ``.value``. Small models go in the closure, which is faster than a broadcast."""
        if _pickled_size(model) <= _INLINE_BYTES:
            yield SimpleNamespace(value=model)
        else:
            model_bc = self.batches.context.broadcast(model)
            try:
                yield model_bc
            finally:
                model_bc.destroy()
        while self._superseded:
            self._superseded.pop().unpersist()


def _merge_by_key(parts: Iterable[tuple[int, Any]], merge: Merge) -> dict[int, Any]:
    merged = {}
    for key, part in parts:
        merged[key] = merge(merged[key], part) if key in merged else part
    return merged


def _merge_by_key_distributed(
    parts: RDD, merge: Merge, n_parts: int, at_once: bool = False
) -> RDD:
    """Shuffle ``parts`` to the partition matching their part ID and merge them there."""
    n_tasks = parts.getNumPartitions()
    n_groups = math.isqrt(n_tasks) if n_tasks > _FETCHED_RESULTS else 1

    def merge_all(partials: Iterator) -> Any:
        return merge(*partials) if at_once else reduce(merge, partials)

    def combine_partition(
        partition_id: int, records: Iterator
    ) -> Iterator[tuple[int, tuple]]:
        for part_id, part in _merge_by_key(records, merge).items():
            yield partition_id % n_groups * n_parts + part_id, (partition_id, part)

    keyed = parts.mapPartitionsWithIndex(combine_partition)
    merged = keyed.partitionBy(n_groups * n_parts).mapPartitions(
        partial(_merge_shuffled_parts, merge_all)
    )
    if n_groups > 1:
        keyed = merged.map(lambda kv: (kv[0] % n_parts, kv))
        merged = keyed.partitionBy(n_parts).mapPartitions(
            partial(_merge_shuffled_parts, merge_all)
        )
    return merged


def _merge_shuffled_parts(
    merge_all: Callable, deliveries: Iterable[tuple[int, tuple]]
) -> Iterator[tuple[int, Any]]:
    """Merge each key's ``(source_id, part)`` values in source order, regardless of shuffle arrival order."""
    parts_by_key: dict[int, dict] = {}
    for key, (source_id, part) in deliveries:
        parts_by_key.setdefault(key, {})[source_id] = part
    for key, parts in parts_by_key.items():
        yield key, merge_all(map(parts.pop, sorted(parts)))


def _pickled_size(model: Any) -> int:
    """Return the pickled size of ``model`` in bytes, without copying its arrays."""
    buffers = []
    return len(pickle.dumps(model, 5, buffer_callback=buffers.append)) + sum(
        buffer.raw().nbytes for buffer in buffers
    )
