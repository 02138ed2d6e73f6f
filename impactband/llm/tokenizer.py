"""Tokenize Arrow batches with a public tokenizer, exactly matching its library's output for each full text.

Texts are split at safe boundaries that no token can span. This bounds the input size of each library call
regardless of text length. It also enables caching: most segments are single words, and each worker calls the
library only on cache misses.
"""

import os
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import lru_cache, partial
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from impactband.llm.arrays import Lists, slice_by_bytes, lengths_to_offsets
from impactband.runtime import ship_package
from impactband.sources import storage

EncodeBatch = Callable[[list[str]], Sequence[list[int]]]

CALL_BYTES = 32 * 2**10
MEMO_BYTES = 48 * 2**20

# Split boundaries are considered safe for a tokenizer only if every pair of these edge strings, joined by each of
# these separators, encodes identically with and without splitting.
_PROBE_EDGES = (
    "of",
    "The",
    "it's",
    "'s",
    "7",
    "2024",
    ".",
    "?!",
    "é",
    "\u0301",
    "Σ",
    "中",
    "😀",
    "▁",
    "<|endoftext|>",
)
_PROBE_GAPS = (
    " ",
    "  ",
    "\n",
    "\n\n",
    " \n",
    "\n ",
    "\t ",
    "\r\n",
    "\u00a0 ",
    " \u3000",
)


class SplitBoundaries(NamedTuple):
    """Rule for splitting text before any byte in ``before`` that follows a visible character.

    If ``implied`` is set, the tokenizer adds a prefix space to its input, so each segment's leading space is
    stripped before encoding.
    """

    before: bytes
    implied: bool = False

    def cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts, returning a flat array of segments and each text's offset into it."""
        if self.implied:
            texts = pc.replace_substring_regex(
                texts, r"(?s)\A(.)", r" \1", max_replacements=1
            )
        content, text_offsets = Lists.from_bytes(texts)
        is_boundary = np.zeros(len(content) + 1, bool)
        for byte in self.before:
            is_boundary[:-1] |= content == byte
        # In UTF-8, all non-ASCII whitespace is either two bytes starting with C2 or three bytes starting with E1-E3.
        is_boundary[1:] &= content > 0x20
        is_boundary[2:] &= content[:-1] != 0xC2
        is_boundary[3:] &= (content[:-2] < 0xE1) | (content[:-2] > 0xE3)
        if self.implied:
            # Do not split off a trailing space: as its own segment, it would be stripped to an empty string.
            is_boundary[text_offsets[1:] - 1] = False
        is_boundary[text_offsets] = True
        segment_offsets = np.flatnonzero(is_boundary)
        return Lists(content, segment_offsets).to_bytes(pa.string()), np.searchsorted(
            segment_offsets, text_offsets
        )


WHOLE_TEXTS = SplitBoundaries(b"")
_CANDIDATES = (
    SplitBoundaries(b" \n"),
    SplitBoundaries(b" "),
    SplitBoundaries(b" ", implied=True),
)


class Encoder:
    """Per-worker encoder that caches up to ``MEMO_BYTES`` of segments and their token ids."""

    def __init__(self, encode_batch: EncodeBatch, boundaries: SplitBoundaries):
        self.boundaries = boundaries
        self._encode_batch = encode_batch
        self._segments = pa.array([], pa.string())
        self._ids = Lists(np.zeros(0, "<u4"), np.zeros(1, np.int64))

    def lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text without materializing its token ids."""
        cache_indices = self._memo_entries(texts)
        return Lists(
            self._ids.lengths[cache_indices.values], cache_indices.offsets
        ).sums()

    def ids(self, texts: pa.Array) -> Lists:
        """Return the token ids of each text as little-endian unsigned 32-bit integers."""
        cache_indices = self._memo_entries(texts)
        ids = self._ids.take(cache_indices.values)
        return Lists(ids.values, ids.offsets[cache_indices.offsets])

    def _memo_entries(self, texts: pa.Array) -> Lists:
        """Return the cache indices of each text's segments, encoding and caching any that are missing."""
        self._trim_memo()
        segments, offsets = self.boundaries.cut(texts)
        dict_encoded = segments.dictionary_encode()
        batch_indices = (
            pc.index_in(self._segments, dict_encoded.dictionary)
            .fill_null(-1)
            .to_numpy()
        )
        cache_indices = np.full(len(dict_encoded.dictionary), -1)
        cache_indices[batch_indices[batch_indices >= 0]] = np.flatnonzero(
            batch_indices >= 0
        )
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._segments) + np.arange(len(cache_misses))
        self._learn(dict_encoded.dictionary.take(cache_misses))
        return Lists(cache_indices[dict_encoded.indices.to_numpy()], offsets)

    def _learn(self, segments: pa.Array) -> None:
        inputs = (
            pc.utf8_slice_codeunits(segments, 1)
            if self.boundaries.implied
            else segments
        )
        values = [self._ids.values]
        lengths = [self._ids.lengths]
        for batch_slice in slice_by_bytes(Lists.from_bytes(inputs).lengths, CALL_BYTES):
            encoded = self._encode_batch(inputs[batch_slice].to_pylist())
            values.append(np.fromiter(chain.from_iterable(encoded), "<u4"))
            lengths.append(np.fromiter(map(len, encoded), np.int64))
        self._segments = pa.concat_arrays([self._segments, segments])
        self._ids = Lists(
            np.concatenate(values), lengths_to_offsets(np.concatenate(lengths))
        )

    def _trim_memo(self) -> None:
        """Evict the newer half of a full cache, since frequent segments tend to be cached first."""
        while (
            len(self._segments)
            and self._segments.nbytes + sum(part.nbytes for part in self._ids)
            > MEMO_BYTES
        ):
            n_retained = len(self._segments) // 2
            self._segments = self._segments[:n_retained]
            self._ids = Lists(
                self._ids.values[: self._ids.offsets[n_retained]],
                self._ids.offsets[: n_retained + 1],
            )


@dataclass(frozen=True)
class Tokenizer:
    """Vocabulary file contents, serialized to executors with the tasks that use them."""

    name: str
    content: bytes = field(repr=False)

    @classmethod
    def load(
        cls, spark: SparkSession, name: str, folder: str | None = None
    ) -> "Tokenizer":
        """Load a Hugging Face tokenizers ``.json`` file or a SentencePiece ``.model`` file.

        ``folder`` defaults to ``TOKENIZER_DIR``. A path without a URI scheme is local to the submitting machine.
        """
        if not name.endswith((".json", ".model")):
            raise ValueError(
                f"{name} is neither a tokenizers .json file nor a sentencepiece .model file"
            )
        if not (folder := folder or os.environ.get("TOKENIZER_DIR")):
            raise ValueError(f"name the folder that holds {name}, or set TOKENIZER_DIR")
        ship_package(spark)
        folder_uri = (
            folder
            if re.match(r"\w+:/", folder)
            else f"file://{os.path.abspath(folder)}"
        )
        if not storage.exists(spark, f"{folder_uri}/{name}"):
            raise FileNotFoundError(f"tokenizer {folder}/{name} does not exist")
        return cls(name, storage.read_bytes(spark, f"{folder_uri}/{name}"))

    @property
    def n_ids(self) -> int:
        """The maximum token id plus one."""
        return _load_backend(self)[1]

    def encoder(self) -> Encoder:
        """Return this process's cached encoder, which does not add special tokens, truncate or pad."""
        return _get_encoder(self)


def _load_backend(tokenizer: Tokenizer) -> tuple[EncodeBatch, int]:
    """Return the backend's batch encoding function and the size of its token id space.

    Encoding is single-threaded because each task has one core. Only the required library is imported.
    """
    if tokenizer.name.endswith(".model"):
        import sentencepiece

        processor = sentencepiece.SentencePieceProcessor(model_proto=tokenizer.content)
        return partial(processor.encode, num_threads=1), processor.get_piece_size()

    import tokenizers

    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    model = tokenizers.Tokenizer.from_buffer(tokenizer.content)
    model.no_truncation()
    model.no_padding()

    def encode_batch(texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in model.encode_batch_fast(texts, add_special_tokens=False)
        ]

    return encode_batch, max(model.get_vocab().values()) + 1


@lru_cache(maxsize=2)
def _get_encoder(tokenizer: Tokenizer) -> Encoder:
    encode_batch, _ = _load_backend(tokenizer)
    probes = [
        left + sep + right
        for left in _PROBE_EDGES
        for sep in _PROBE_GAPS
        for right in (*_PROBE_EDGES, "")
    ]
    expected_ids = list(chain.from_iterable(encode_batch(probes)))
    for boundaries in _CANDIDATES:
        encoder = Encoder(encode_batch, boundaries)
        if encoder.ids(pa.array(probes)).values.tolist() == expected_ids:
            return encoder
    return Encoder(encode_batch, WHOLE_TEXTS)
