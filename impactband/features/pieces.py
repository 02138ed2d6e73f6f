"""Helpers for tokens, such as words, that map to the same features wherever they occur."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

# Small enough for a chunk's features to fit in the CPU cache.
_ROWS_PER_CHUNK = 500


class TokenWeighting(NamedTuple):
    """Weighting scheme for token features. ``positions`` maps each token to its feature indices in the block.

    Each value is the feature's scale factor times ``strength(count)``, with ``strength(1) == 1``. Rows have unit norm.
    """

    positions: Callable[[pa.Array], pa.ListArray]
    strength: Callable[[np.ndarray], np.ndarray]


class Pieces(NamedTuple):
    """An array column of each row's tokens, and the weighting that turns them into a block's features."""

    of_row: Column
    weighing: TokenWeighting


class CommonWords(NamedTuple):
    """Occurrence counts and feature indices of frequent words in the training titles."""

    counts: np.ndarray
    features: pa.ListArray


class Tally(NamedTuple):
    """Sparse feature counts in coordinate (COO) format. ``rows`` holds sorted row indices below ``n_rows``."""

    n_rows: int
    rows: np.ndarray
    positions: np.ndarray
    counts: np.ndarray


def dictionary_encode_tokens(
    token_lists: pa.ListArray,
) -> tuple[pa.ListArray, pa.Array]:
    """Return each row's tokens as dictionary indices, along with the dictionary of distinct tokens."""
    encoded = token_lists.flatten().dictionary_encode()
    offsets = np.append(0, np.cumsum(token_lists.value_lengths().fill_null(0)))
    return pa.ListArray.from_arrays(offsets, encoded.indices), encoded.dictionary


def count_features(
    token_ids: pa.ListArray, token_features: pa.ListArray, width: int
) -> Iterator[Tally]:
    """Yield per-row feature counts in chunks. Each row of ``token_ids`` holds indices into ``token_features``."""
    n_bits = width.bit_length()
    key_dtype = np.int32 if _ROWS_PER_CHUNK << n_bits < 2**31 else np.int64
    for start in range(0, max(1, len(token_ids)), _ROWS_PER_CHUNK):
        chunk = token_ids.slice(start, _ROWS_PER_CHUNK)
        feature_indices = token_features.take(chunk.flatten())
        row_offsets = np.repeat(
            np.arange(len(chunk), dtype=key_dtype) << n_bits, chunk.value_lengths()
        )
        packed_keys = (
            row_offsets.repeat(feature_indices.value_lengths())
            + feature_indices.flatten().to_numpy()
        )
        unique_keys, counts = np.unique(packed_keys, return_counts=True)
        yield Tally(
            len(chunk), unique_keys >> n_bits, unique_keys & (2**n_bits - 1), counts
        )
