"""Detect benchmark contamination in documents using approximate word-level matching.

If an item is split into ``k + 1`` segments, any occurrence with at most ``k`` word edits leaves one segment intact.
Segments are therefore matched exactly using word n-gram hashes, and only the window around each hit is verified with
the bit-parallel edit distance of Myers (1999). Items are broadcast in blocks of bounded size, so documents are
never shuffled.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_min,
    col,
    concat,
    lit,
    sort_array,
)

from impactband.llm.arrays import (
    BATCH_BYTES,
    Lists,
    slice_by_bytes,
    chain_hash,
    concat_ranges,
    split_words,
)
from impactband.llm.columns import nondeterministic_arrow_udf, text_or_empty
from impactband.runtime import checkpoint_to_table, ship_package
from impactband.sources.storage import ScratchDir

BLOCK_BYTES = 32 * 2**20

# Maximum number of leading words hashed per segment. The rest are checked during verification.
_KEY_WORDS = 8
_MATCHES = "array<struct<item_id long, distance int, end_word long>>"


@dataclass(frozen=True)
class MatchRule:
    """An item matches if its word-level edit distance is at most ``error_percent`` percent of its length.

    Items shorter than ``min_words`` words never match, since they could occur by chance.
    """

    error_percent: int = 20
    min_words: int = 5


def substring_edit_distance(pattern: Sequence, text: Sequence) -> tuple[int, int]:
    """Return the minimum edit distance from ``pattern`` to a substring of ``text``, and the earliest such end offset.

    Each DP column is stored as two bit vectors of its positive (``vp``) and negative (``vn``) vertical deltas.
    """
    symbol_masks = defaultdict(int)
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] |= 1 << position
    full_mask = (1 << len(pattern)) - 1
    last_bit = 1 << len(pattern) - 1
    vp, vn, distance = full_mask, 0, len(pattern)
    best = (distance, 0)
    for end, symbol in enumerate(text, 1):
        eq = symbol_masks.get(symbol, 0)
        diagonal_zero = ((eq & vp) + vp ^ vp) | eq | vn
        hp = vn | ~(diagonal_zero | vp)
        hn = vp & diagonal_zero
        distance += bool(hp & last_bit) - bool(hn & last_bit)
        vp = (hn << 1 | ~(diagonal_zero | hp << 1)) & full_mask
        vn = hp << 1 & diagonal_zero & full_mask
        best = min(best, (distance, end))
    return best


class ItemIndex:
    """Search index over a block of benchmark items, holding their word ids and sorted segment hashes."""

    def __init__(self, texts: pa.Array, rule: MatchRule):
        words, dictionary = _tokenize_normalized(texts)
        self._vocabulary = dictionary.unique()
        self._items = self._numbered(words, dictionary)
        lengths = self._lengths = self._items.lengths
        self._budgets = lengths * rule.error_percent // 100

        n_segments = (self._budgets + 1) * (lengths >= max(rule.min_words, 1))
        item = np.repeat(np.arange(len(lengths)), n_segments)
        segment = concat_ranges(np.zeros_like(n_segments), n_segments)
        start, end = (
            lengths[item] * boundary // n_segments[item]
            for boundary in (segment, segment + 1)
        )
        key_lengths = np.minimum(end - start, _KEY_WORDS)
        keys = np.zeros(len(item), np.uint64)
        for position in range(_KEY_WORDS):
            word_ids = self._items.values.take(
                self._items.offsets[item] + start + position, mode="clip"
            )
            keys = np.where(position < key_lengths, chain_hash(keys, word_ids), keys)
        order = np.argsort(keys)
        self._keys = keys[order]
        self._piece_items = item[order]
        self._piece_starts = start[order]
        self._key_lengths = set(key_lengths.tolist())
        # Prefilter on the leading hash bits to reject most n-grams before the binary search over the keys.
        self._shift = np.uint64(64 - (16 * len(keys) + 1).bit_length())
        self._may_be_key = np.zeros(2 ** (64 - int(self._shift)), bool)
        self._may_be_key[keys >> self._shift] = True

    def matches(self, texts: pa.Array) -> dict[tuple[int, int], tuple[int, int]]:
        """Map each matching (text index, item index) pair to the (edit distance, end offset) of its best match."""
        words = self._numbered(*_tokenize_normalized(texts))
        best_matches = {}
        for row, item, start, end in self._surroundings(words):
            pattern = self._items.values[
                self._items.offsets[item] : self._items.offsets[item + 1]
            ]
            distance, end_offset = substring_edit_distance(
                pattern.tolist(), words.values[start:end].tolist()
            )
            if distance <= self._budgets[item]:
                match = (distance, start + end_offset - int(words.offsets[row]))
                best_matches[row, item] = min(
                    match, best_matches.get((row, item), match)
                )
        return best_matches

    def _hits(self, words: np.ndarray) -> np.ndarray:
        """Return segment hash hits as a 2 x N array: word positions in row 0, segment indices in row 1."""
        hits, hashes = [np.zeros((2, 0), np.int64)], np.zeros(len(words) + 1, np.uint64)
        for length in range(1, max(self._key_lengths, default=0) + 1):
            hashes = chain_hash(hashes[:-1], words[length - 1 :])
            if length in self._key_lengths:
                positions = np.flatnonzero(self._may_be_key[hashes >> self._shift])
                start, end = (
                    np.searchsorted(self._keys, hashes[positions], side)
                    for side in ("left", "right")
                )
                hits.append(
                    [positions.repeat(end - start), concat_ranges(start, end - start)]
                )
        return np.hstack(hits)

    def _surroundings(self, words: Lists) -> list[list[int]]:
        """Return candidate windows as ``[row, item, start, end]``, merging overlaps to avoid verifying them twice."""
        positions, segments = self._hits(words.values)
        rows = np.searchsorted(words.offsets, positions, "right") - 1
        items = self._piece_items[segments]
        item_starts = positions - self._piece_starts[segments]
        starts = np.maximum(item_starts - self._budgets[items], words.offsets[rows])
        ends = np.minimum(
            item_starts + self._lengths[items] + self._budgets[items],
            words.offsets[rows + 1],
        )
        rows, items, starts, ends = np.array([rows, items, starts, ends])[
            :, np.lexsort((item_starts, items, rows))
        ]
        is_boundary = np.ones(len(rows) + 1, bool)
        is_boundary[1:-1] = (
            (rows[1:] != rows[:-1])
            | (items[1:] != items[:-1])
            | (starts[1:] > ends[:-1])
        )
        is_first = is_boundary[:-1]
        is_last = is_boundary[1:]
        return np.column_stack(
            [rows[is_first], items[is_first], starts[is_first], ends[is_last]]
        ).tolist()

    def _numbered(self, words: Lists, dictionary: pa.Array) -> Lists:
        word_ids = (
            pc.index_in(dictionary, self._vocabulary)
            .fill_null(len(self._vocabulary))
            .to_numpy()
        )
        return Lists(word_ids[words.values], words.offsets)


def flag_contamination(
    docs: DataFrame, items: DataFrame, rule: MatchRule = MatchRule()
) -> DataFrame:
    """Add each document's ``matches`` against the deduplicated ``items`` (``item_id``, ``text``), and summary columns.

    Each match has the ``item_id`` and the word-level edit ``distance`` and ``end_word`` of the best occurrence. The
    summary columns are ``contaminated``, ``item_ids`` (sorted, without nulls) and ``min_distance`` (null if no match).
    Words are compared case-insensitively on letters and digits only. Null or empty texts and items never match.

    Each block of items takes one pass over the documents, which are checkpointed between passes.
    """
    if not 0 <= rule.error_percent < 100:
        raise ValueError(
            f"the share of edited words must be from 0 to 99 percent, not {rule.error_percent}"
        )
    spark = docs.sparkSession
    ship_package(spark)
    match_cols = (
        _match_item_block(spark.sparkContext.broadcast(block), rule)
        for block in _iter_item_blocks(items)
    )
    df = docs.withColumn("matches", next(match_cols))
    scratch = None
    for match_col in match_cols:
        previous_scratch = scratch
        scratch = ScratchDir(spark)
        df = checkpoint_to_table(df, scratch).withColumn(
            "matches", concat("matches", match_col)
        )
        if previous_scratch:
            previous_scratch.release()
    summary = {
        "matches": sort_array("matches"),
        "contaminated": F.size("matches") > 0,
        "item_ids": sort_array(
            array_except("matches.item_id", array(lit(None).cast("long")))
        ),
        "min_distance": array_min("matches.distance"),
    }
    return df.withColumns(summary)


def _tokenize_normalized(texts: pa.Array) -> tuple[Lists, pa.Array]:
    """Split texts into lowercase, NFKD-normalized words without punctuation, dropping words that become empty."""
    words, dictionary = split_words(texts)
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(pc.utf8_normalize(dictionary, "NFKD")), r"[^\pL\pM\pN]+", ""
    )
    return (
        words.where(pc.binary_length(normalized).to_numpy()[words.values] > 0),
        normalized,
    )


def _iter_item_blocks(items: DataFrame) -> Iterator[pa.RecordBatch]:
    """Yield distinct items in one or more blocks of about ``BLOCK_BYTES``, collecting one partition at a time."""
    schema = pa.schema({"item_id": pa.int64(), "text": pa.string()})
    block, n_bytes = [], 0
    for item in (
        items.select(col("item_id").cast("long"), "text")
        .filter("text <> ''")
        .distinct()
        .toLocalIterator()
    ):
        size = len(item.text.encode())
        if block and n_bytes + size > BLOCK_BYTES:
            yield pa.RecordBatch.from_pylist(block, schema)
            block, n_bytes = [], 0
        block.append(item.asDict())
        n_bytes += size
    yield pa.RecordBatch.from_pylist(block, schema)


def _match_item_block(block: Broadcast, rule: MatchRule) -> Column:
    """Match each row's text against one broadcast block of items. The index is built once per task."""
    match_type = pa.struct(
        {"item_id": pa.int64(), "distance": pa.int32(), "end_word": pa.int64()}
    )

    @nondeterministic_arrow_udf(_MATCHES)
    def find_matches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        index = ItemIndex(block.value["text"], rule)
        item_ids = block.value["item_id"]
        for texts in batches:
            matches_by_row = [[] for _ in range(len(texts))]
            for chunk in slice_by_bytes(Lists.from_bytes(texts).lengths, BATCH_BYTES):
                for (row, item), match in index.matches(texts[chunk]).items():
                    matches_by_row[chunk.start + row].append(
                        (item_ids[item].as_py(), *match)
                    )
            yield pa.array(matches_by_row, pa.list_(match_type))

    return find_matches(text_or_empty())
