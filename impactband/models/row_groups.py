"""Deduplicate training rows with identical binned features across the whole dataset.

Narrow feature sets have few distinct rows, so the cost of a pass over the groups is independent of the paper count.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from pyspark import RDD

from impactband.models.base import TrainingData
from impactband.models.levels import LevelRows
from impactband.models.trees import iter_indices_by_value


class RowGroups(NamedTuple):
    """Rows grouped by binned features and label. ``sums`` has one row per group, aggregated over its papers."""

    data: LevelRows
    labels: np.ndarray
    sums: np.ndarray

    def merge(self, *others: "RowGroups") -> "RowGroups":
        """Merge with ``others`` into one group per distinct (row, label) pair, adding up the ``sums``."""
        data, labels, sums = zip(self, *others)
        (unique_rows, group_ids), labels = LevelRows.stacked(
            data
        ).distinct(), np.concatenate(labels)
        order = np.lexsort((labels, group_ids))
        group_starts = np.flatnonzero(
            np.diff(group_ids[order], prepend=-1) | np.diff(labels[order], prepend=-1)
        )
        totals = np.add.reduceat(np.concatenate(sums)[order], group_starts)
        downcast = (
            totals
            if totals.dtype.kind == "f"
            else totals.astype(np.min_scalar_type(totals.max()))
        )
        return RowGroups(
            unique_rows.take(group_ids[order[group_starts]]),
            labels[order[group_starts]],
            downcast,
        )

    def parts(self, n_partitions: int) -> Iterator[tuple[int, "RowGroups"]]:
        """Hash-partition the rows by their binned features."""
        codes, starts = self.data.codes()
        hashes = codes.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(
            40
        )
        partition_ids = (
            np.diff(np.append(0, np.cumsum(hashes.astype(np.int64)))[starts])
            % n_partitions
        )
        for partition_id, rows in iter_indices_by_value(partition_ids):
            yield partition_id, RowGroups(
                self.data.take(rows), self.labels[rows], self.sums[rows]
            )


def merge_across_partitions(batches: RDD, data: TrainingData) -> RDD:
    """Merge :class:`RowGroups` within each batch, then across partitions, and coalesce to suit the distinct row count."""
    n_partitions = data.tasks_for(data.n_rows)
    shuffled = (
        batches.flatMap(lambda groups: groups.merge().parts(n_partitions))
        .groupByKey(n_partitions)
        .values()
    )
    merged = shuffled.map(lambda parts: RowGroups.merge(*parts))
    if n_partitions == data.tasks_for(0):
        return merged
    n_tasks = data.tasks_for(merged.map(lambda groups: groups.data.n_rows).sum())
    return (
        merged.coalesce(n_tasks)
        .glom()
        .filter(len)
        .map(lambda parts: RowGroups.merge(*parts))
    )
