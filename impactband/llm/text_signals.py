"""Per-document quality signals for detecting short, noisy or repetitive text."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit

from impactband.llm.arrays import (
    BATCH_BYTES,
    Lists,
    slice_by_bytes,
    chain_hash,
    is_whitespace,
    split_words,
)
from impactband.llm.columns import nondeterministic_arrow_udf

SIGNALS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
SYMBOLS = b"#*$%&|<>"
WINDOW_WORDS = 8


def text_signals(text: Column) -> Column:
    """Return a struct of quality signal counts over the full text. All counts are 0 for null.

    ``word_chars`` counts code points in words and ``n_symbols`` counts characters in ``SYMBOLS``. ``n_dup_lines``
    counts non-blank lines that duplicate an earlier line. ``n_repeat_words`` counts words covered by a window of
    ``WINDOW_WORDS`` words that occurs more than once in the text, including its first occurrence.
    """

    @nondeterministic_arrow_udf(", ".join(f"{name} long" for name in SIGNALS))
    def compute_text_signals(texts: pa.Array) -> pa.Array:
        counts = np.zeros((len(SIGNALS), len(texts)), np.int64)
        for batch_slice in slice_by_bytes(Lists.from_bytes(texts).lengths, BATCH_BYTES):
            counts[:, batch_slice] = _compute_signals(texts[batch_slice])
        return pa.StructArray.from_arrays(list(counts), SIGNALS)

    return compute_text_signals(coalesce(text, lit("")))


def _compute_signals(texts: pa.Array) -> list[np.ndarray]:
    words, vocabulary = split_words(texts)
    content, offsets = Lists.from_bytes(texts)
    word_chars = Lists(
        pc.utf8_length(vocabulary).to_numpy()[words.values], words.offsets
    ).sums()
    n_symbols = Lists(np.isin(np.arange(256), list(SYMBOLS))[content], offsets).sums()
    return [
        words.lengths,
        word_chars,
        n_symbols,
        _count_duplicate_lines(texts),
        _count_repeated_words(words),
    ]


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines_per_text = pc.split_pattern(texts, "\n")
    lines = lines_per_text.flatten().dictionary_encode()
    content, offsets = Lists.from_bytes(lines.dictionary)
    line_ids = lines.indices.to_numpy()
    text_indices = pc.list_parent_indices(lines_per_text).to_numpy()
    is_nonblank = (Lists(~is_whitespace(content), offsets).sums() > 0)[line_ids]
    keys = np.sort((text_indices.astype(np.int64) << 32 | line_ids)[is_nonblank])
    return np.bincount(keys[1:][keys[1:] == keys[:-1]] >> 32, minlength=len(texts))


def _count_repeated_words(words: Lists) -> np.ndarray:
    """Count each text's words in repeated windows, comparing windows by a 64-bit hash of text index and words."""
    text_indices = words.owners()
    n_windows = max(0, len(text_indices) - WINDOW_WORDS + 1)
    hashes = chain_hash(0, text_indices[:n_windows])
    for offset in range(WINDOW_WORDS):
        hashes = chain_hash(hashes, words.values[offset : offset + n_windows])
    starts = np.flatnonzero(
        text_indices[:n_windows] == text_indices[WINDOW_WORDS - 1 :]
    )
    starts = starts[np.argsort(hashes[starts])]
    match_indices = np.flatnonzero(np.diff(hashes[starts]) == 0)
    repeated_starts = starts[np.concatenate([match_indices, match_indices + 1])]
    is_repeated = np.zeros(len(text_indices), bool)
    for offset in range(WINDOW_WORDS):
        is_repeated[repeated_starts + offset] = True
    return Lists(is_repeated, words.offsets).sums()
