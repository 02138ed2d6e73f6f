"""Partial n-gram counts and their serialization into compact shuffle payloads.

N-grams are sharded by the hash of all their words, so frequent words and contexts do not cause skew. Tasks
pre-aggregate counts before the shuffle. A payload is about a quarter of the size of shuffling one row per n-gram.
"""

import struct
from collections.abc import Iterator, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import zstandard

from impactband.llm.arrays import chain_hash, run_starts
from impactband.llm.hash_arrays import downcast_unsigned, iter_shard_slices

_PAYLOAD_HEADER = struct.Struct("<IBB")


class Tally(NamedTuple):
    """Columnar n-gram counts: one array of word ids per n-gram position and one array per count type."""

    words: list[np.ndarray]
    counts: list[np.ndarray]

    @classmethod
    def concatenate(cls, tallies: Sequence["Tally"]) -> "Tally":
        return cls(
            *(
                [np.concatenate(parts) for parts in zip(*field_values)]
                for field_values in zip(*tallies)
            )
        )

    @classmethod
    def unpack(cls, payload: bytes) -> "Tally":
        """Deserialize a payload produced by :meth:`parcels`."""
        n_rows, n_words, n_columns = _PAYLOAD_HEADER.unpack_from(payload)
        widths = payload[_PAYLOAD_HEADER.size :][:n_columns]
        planes = zstandard.decompress(
            payload[_PAYLOAD_HEADER.size + n_columns :], n_rows * sum(widths)
        )
        planes = np.split(
            np.frombuffer(planes, np.uint8).reshape(-1, n_rows),
            np.cumsum(list(widths[:-1])),
        )
        columns = [
            np.ascontiguousarray(part.T).view(f"<u{len(part)}").ravel()
            for part in planes
        ]
        columns[0] = downcast_unsigned(np.cumsum(columns[0], dtype=np.uint64))
        return cls(columns[:n_words], columns[n_words:])

    @property
    def size(self) -> int:
        return len(self.words[0])

    def hashes(self) -> np.ndarray:
        return reduce(chain_hash, self.words, 0)

    def summed(self) -> "Tally":
        """Sum the counts for each distinct n-gram and return them sorted by hash."""
        hashes = self.hashes()
        order = np.argsort(hashes)
        starts = run_starts(hashes[order])
        unique_indices = order[starts]
        sums = [
            downcast_unsigned(np.add.reduceat(column[order], starts, dtype=np.uint64))
            for column in self.counts
        ]
        return Tally([column[unique_indices] for column in self.words], sums)

    def parcels(self, shard_bits: int) -> Iterator[tuple[int, bytes]]:
        """Aggregate and serialize the counts, yielding ``(shard, payload)`` for each non-empty shard."""
        aggregated = self.summed()
        compressor = zstandard.ZstdCompressor(level=1)
        for shard, shard_slice in iter_shard_slices(aggregated.hashes(), shard_bits):
            order = shard_slice.start + np.argsort(aggregated.words[0][shard_slice])
            first, *rest = (
                column[order] for column in (*aggregated.words, *aggregated.counts)
            )
            columns = [
                downcast_unsigned(column)
                for column in (np.diff(first, prepend=first.dtype.type(0)), *rest)
            ]
            parts = [_PAYLOAD_HEADER.pack(len(first), len(self.words), len(columns))]
            parts.append(bytes(column.itemsize for column in columns))
            # Compress each byte plane of a column as a separate block so it gets its own entropy coding.
            stream = compressor.compressobj()
            for column in columns:
                for plane in column.view(np.uint8).reshape(len(column), -1).T:
                    parts += [
                        stream.compress(plane.tobytes()),
                        stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK),
                    ]
            yield shard, b"".join([*parts, stream.flush()])
