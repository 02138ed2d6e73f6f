"""Bootstrap sampling for many trees at once.

Samples are batches of :class:`RowGroups` whose sums hold each tree's in-bag flag, followed by each tree's draw count.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
from pyspark import RDD

from impactband.models.base import Batch, TrainingData
from impactband.models.levels import LevelRows, Levels
from impactband.models.passes import Passes
from impactband.models.row_groups import RowGroups
from impactband.models.trees import iter_indices_by_value

_PAPERS_PER_BUCKET = 2_000

# Ten random bits select a paper's draw count from a lookup table of 1024 Poisson(1) quantiles.
_DRAW_BITS = 10
_POISSON_LOOKUP = np.searchsorted(
    np.cumsum([1 / (math.e * math.factorial(k)) for k in range(8)]),
    (np.arange(2**_DRAW_BITS) + 0.5) / 2**_DRAW_BITS,
).astype(np.uint8)


def poisson_sampled(levels: Levels, tree_seeds: np.ndarray, batch: Batch) -> RowGroups:
    """Draw Poisson bootstrap samples of about the input size. Counts derive from paper ids, so no shuffle is needed."""
    leading_bits = np.outer(batch.draws, tree_seeds | 1) >> (64 - _DRAW_BITS)
    counts = _POISSON_LOOKUP[leading_bits.view(np.int64)]
    return RowGroups(
        levels.apply(batch.features), batch.classes, np.hstack([counts > 0, counts])
    )


def draw_bootstrap_samples(
    batches: Passes, data: TrainingData, levels: Levels, tree_seeds: np.ndarray
) -> RDD:
    """Draw bootstrap samples of exactly the input size.

    Papers are bucketed by a hash of their id. Each tree's draws are allocated across buckets, then sampled within each
    bucket on the executors. This is equivalent to a single multinomial draw and is independent of partitioning.
    """
    n_buckets = math.ceil(data.n_rows / _PAPERS_PER_BUCKET)
    seeds = tree_seeds.tolist()

    def assign_buckets(batch: Batch) -> np.ndarray:
        return (batch.draws % np.uint64(n_buckets)).astype(np.intp)

    def split_by_bucket(batch: Batch) -> Iterator[tuple[int, tuple]]:
        rows = levels.apply(batch.features)
        for bucket, indices in iter_indices_by_value(assign_buckets(batch)):
            yield bucket, (
                rows.take(indices),
                batch.classes[indices],
                batch.draws[indices],
            )

    def sample_bucket(bucket_group: tuple[int, Iterable[tuple]]) -> RowGroups:
        bucket, parts = bucket_group
        rows, classes, hashes = zip(*parts)
        row_order = np.argsort(np.concatenate(hashes))
        counts = np.zeros((len(row_order), len(seeds)), np.uint8)
        for tree, (seed, quota) in enumerate(zip(seeds, quotas[:, bucket])):
            sampled_indices = np.random.default_rng([seed, bucket + 1]).choice(
                row_order, quota
            )
            counts[:, tree] = np.bincount(sampled_indices, minlength=len(row_order))
        return RowGroups(
            LevelRows.stacked(rows),
            np.concatenate(classes),
            np.hstack([counts > 0, counts]),
        )

    sizes = batches.total(
        lambda batch, _: np.bincount(assign_buckets(batch), minlength=n_buckets),
        np.add,
        None,
        n_buckets,
    )
    quotas = np.int32(
        [
            np.random.default_rng(seed).multinomial(sizes.sum(), sizes / sizes.sum())
            for seed in seeds
        ]
    )
    return (
        batches.batches.flatMap(split_by_bucket)
        .groupByKey(min(n_buckets, data.tasks_for(data.n_rows)))
        .map(sample_bucket)
    )
