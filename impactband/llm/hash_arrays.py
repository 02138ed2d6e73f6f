"""A read-only map from 64-bit hashes to rows of counts, stored as sorted arrays in files that workers memory-map.

The leading bits of a hash select its shard, the next bits select a bucket of about 16 entries in the shard's directory,
and only the following 32 bits are stored, as a fingerprint. The false positive rate is therefore about 1 in 250 million
lookups, regardless of table size. Count rows are often duplicated, so they are dictionary-encoded.
"""

from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from impactband.llm import files
from impactband.llm.arrays import chain_hash, lengths_to_offsets, run_starts

_BUCKET_ENTRIES = 16


class _Shard(NamedTuple):
    directory: np.ndarray
    tails: np.ndarray
    row_numbers: np.ndarray
    rows: np.ndarray


def leading_bits(hashes: np.ndarray, n_bits: int, skip: int = 0) -> np.ndarray:
    """Extract ``n_bits`` bits from each hash after skipping its ``skip`` most significant bits."""
    return hashes << np.uint64(skip) >> np.uint64(1) >> np.uint64(63 - n_bits)


def iter_shard_slices(
    sorted_hashes: np.ndarray, shard_bits: int
) -> Iterator[tuple[int, slice]]:
    """Yield ``(shard id, slice)`` for each shard present in ``sorted_hashes``."""
    shard_ids = leading_bits(sorted_hashes, shard_bits)
    for start, stop in pairwise([*run_starts(shard_ids).tolist(), len(shard_ids)]):
        yield int(shard_ids[start]), slice(start, stop)


def downcast_unsigned(values: np.ndarray) -> np.ndarray:
    """Downcast non-negative integers to the smallest dtype that fits them."""
    return values.astype(np.min_scalar_type(values.max(initial=0)), copy=False)


def write_shard(
    prefix: str,
    shard_id: int,
    shard_bits: int,
    hashes: np.ndarray,
    counts: Sequence[np.ndarray],
) -> None:
    """Write one shard file. ``hashes`` must be sorted, and ``counts`` holds one array per count column."""
    bucket_bits = (len(hashes) // _BUCKET_ENTRIES).bit_length()
    buckets = leading_bits(hashes, bucket_bits, shard_bits).astype(np.int64)
    _, unique_indices, row_numbers = np.unique(
        reduce(chain_hash, counts, 0), return_index=True, return_inverse=True
    )
    arrays = _Shard(
        directory=downcast_unsigned(
            lengths_to_offsets(np.bincount(buckets, minlength=2**bucket_bits))
        ),
        tails=leading_bits(hashes, 32, shard_bits + bucket_bits).astype(np.uint32),
        row_numbers=downcast_unsigned(row_numbers),
        rows=downcast_unsigned(
            np.concatenate(
                [column[unique_indices].astype(np.int64) for column in counts]
            )
        ),
    )
    lists = [pa.LargeListArray.from_arrays([0, len(array)], array) for array in arrays]
    batch = pa.record_batch(lists, names=_Shard._fields)
    with files.committed_file(_shard_file(prefix, shard_id)) as stream, pa.ipc.new_file(
        stream, batch.schema
    ) as writer:
        writer.write_batch(batch)


def _shard_file(prefix: str, shard_id: int) -> str:
    return f"{prefix}-{shard_id:06d}.arrow"


class ShardedHashTable:
    """Worker-side table reader that memory-maps shards lazily. ``sizes`` holds the entry count of each shard."""

    def __init__(self, prefix: str, sizes: Sequence[int], n_columns: int):
        self._prefix = prefix
        self._sizes = sizes
        self._n_columns = n_columns
        self._shard_bits = len(sizes).bit_length() - 1
        self._mapped: dict[int, _Shard] = {}

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Return the counts as an ``(n_columns, len(hashes))`` array, with 0 for missing hashes.

        Hashes are looked up in sorted order so that file pages are accessed sequentially.
        """
        unique_hashes, inverse = np.unique(hashes, return_inverse=True)
        counts = np.zeros((self._n_columns, len(unique_hashes)), np.int64)
        for shard_id, span in iter_shard_slices(unique_hashes, self._shard_bits):
            if self._sizes[shard_id]:
                shard = self._shard(shard_id)
                indices, found = self._search(shard, unique_hashes[span])
                counts[:, span] = (
                    shard.rows.reshape(self._n_columns, -1).take(
                        shard.row_numbers[indices], 1
                    )
                    * found
                )
        return counts.take(inverse, 1)

    def _search(
        self, shard: _Shard, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a vectorized binary search within each hash's bucket, returning entry indices and a found mask."""
        bucket_bits = (len(shard.directory) - 1).bit_length() - 1
        buckets = leading_bits(hashes, bucket_bits, self._shard_bits).astype(np.int64)
        fingerprints = leading_bits(hashes, 32, self._shard_bits + bucket_bits).astype(
            np.uint32
        )
        indices = shard.directory[buckets].astype(np.int64)
        ends = shard.directory[buckets + 1].astype(np.int64)
        for power in reversed(range(int((ends - indices).max()).bit_length())):
            probe = indices + 2**power
            indices = np.where(
                (probe <= ends)
                & (shard.tails.take(probe - 1, mode="clip") < fingerprints),
                probe,
                indices,
            )
        found = (indices < ends) & (
            shard.tails.take(indices, mode="clip") == fingerprints
        )
        return indices * found, found

    def _shard(self, shard_id: int) -> _Shard:
        if shard_id not in self._mapped:
            with pa.memory_map(_shard_file(self._prefix, shard_id)) as mapped_file:
                batch = pa.ipc.open_file(mapped_file).get_batch(0)
            self._mapped[shard_id] = _Shard(
                *(column.values.to_numpy() for column in batch.columns)
            )
        return self._mapped[shard_id]
