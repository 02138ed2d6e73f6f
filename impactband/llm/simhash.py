"""Detect near duplicates with SimHash fingerprints (Charikar, 2002; Manku, Jain and Das Sarma, 2007).

The 64 bits are split into ``n`` blocks. Fingerprints within Hamming distance ``k`` match in at least ``n - k`` blocks,
so joining on every combination of that many blocks finds all such pairs. Fingerprints are deduplicated first. Buckets
that are still large are split into tiles, and each tile pair is verified in its own task. Candidate pairs are never
materialised as rows: each task emits only enough edges to preserve connectivity.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    explode,
    get,
    greatest,
    lit,
    pmod,
    regexp_extract_all,
    sequence,
    size,
    spark_partition_id,
    struct,
    transform,
    when,
    xxhash64,
)

from impactband.functions.binding import bind
from impactband.llm.arrays import Lists, slice_by_bytes
from impactband.llm.columns import (
    WORD_PATTERN,
    ascii_lower,
    content_key,
    unique_column_name,
    text_or_empty,
)
from impactband.llm.components import (
    EDGE_SCHEMA,
    find_connected_components,
    build_star_edges,
)
from impactband.llm.joins import join_lookup
from impactband.runtime import checkpoint_to_table, scratch_folder, ship_package
from impactband.sources.storage import ScratchDir

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
TILE_SIZE = 2048

_COMPARISONS_PER_CHUNK = 2**20
_COMPARISONS_PER_SHUFFLED_ROW = 200


def compute_fingerprints(
    docs: DataFrame, shingle_words: int, *passthrough_cols: Column | str
) -> DataFrame:
    """Return ``passthrough_cols`` and ``fingerprint``: the bits set in over half of the text's XXH64 shingle hashes.

    Shingles are ASCII-lower-cased word n-grams, duplicates included. A text with too few words forms a single shingle,
    and a blank or null text has fingerprint 0. Hashing runs in Spark and bit counting in NumPy.
    """

    def hash_shingles(words: Column) -> Column:
        def hash_shingle(start: Column) -> Column:
            return xxhash64(
                concat_ws(
                    " ",
                    *(get(words, start + offset) for offset in range(shingle_words)),
                )
            )

        starts = sequence(lit(0), greatest(size(words) - shingle_words, lit(0)))
        return when(size(words) > 0, transform(starts, hash_shingle)).otherwise(
            array().cast("array<long>")
        )

    ship_package(docs.sparkSession)
    words = regexp_extract_all(ascii_lower(text_or_empty()), lit(WORD_PATTERN), 0)
    hashed = docs.select(*passthrough_cols, bind(words, hash_shingles).alias("hashes"))
    return hashed.mapInArrow(
        _compute_simhash,
        docs.select(*passthrough_cols, lit(0).cast("long").alias("fingerprint")).schema,
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint``, ``component_id`` and ``group_size`` for each row of ``docs``.

    Fingerprints within Hamming distance ``max_distance`` are connected. ``component_id`` is the smallest id in the
    connected component, or null if all its ids are null. Blank texts have fingerprint 0 and are matched as usual.
    """
    grouped = _assign_duplicate_groups(docs, shingle_words, max_distance)
    return grouped.selectExpr(
        "doc_id",
        "fingerprint",
        "group.first.doc_id AS component_id",
        "group.size AS group_size",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per group, with all columns: the row with the smallest id, or one of its duplicates."""
    members = _assign_duplicate_groups(docs, shingle_words, max_distance).filter(
        "group.size > 1"
    )
    n_canonical = count_if(col("row") == col("group.first.row"))
    canonical_counts = checkpoint_to_table(
        members.groupBy(col("row").alias("key")).agg(n_canonical.alias("value"))
    )

    n_canonical_col = unique_column_name(docs, "firsts")
    row_key_col = unique_column_name(docs, "row")
    keyed = docs.withColumn(row_key_col, content_key("doc_id"))
    joined = join_lookup(
        keyed, n_canonical_col, col(row_key_col), canonical_counts, spark_partition_id()
    )
    deduplicated = joined.filter(coalesce(n_canonical_col, lit(1)) == 1)
    if not canonical_counts.filter("value > 1").isEmpty():
        deduplicated = deduplicated.union(
            joined.filter(col(n_canonical_col) > 1).dropDuplicates([row_key_col])
        )
    return deduplicated.drop(n_canonical_col, row_key_col)


def find_near_duplicate_edges(
    fingerprints: DataFrame,
    max_distance: int,
    scratch: ScratchDir,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return edges that connect all distinct ``fingerprint`` values within Hamming distance ``max_distance``."""
    if not 0 <= max_distance < 32:
        raise ValueError(f"the distance must be from 0 to 31 bits, not {max_distance}")
    masks = array(
        *(
            lit(mask).cast("long")
            for mask in block_masks(fingerprints.count(), max_distance)
        )
    )
    masked = fingerprints.select("fingerprint", explode(masks).alias("mask"))
    entries = masked.selectExpr(
        "fingerprint", "xxhash64(mask, fingerprint & mask) AS key"
    )

    large_buckets = (
        entries.groupBy("key")
        .agg(ceil(count("*") / tile_size).alias("value"))
        .filter("value > 1")
    )
    entries = join_lookup(
        entries,
        "n_tiles",
        col("key"),
        checkpoint_to_table(large_buckets, scratch),
        col("fingerprint"),
    )
    tile = pmod(xxhash64("fingerprint"), "n_tiles").alias("tile")

    small_buckets = (
        entries.filter("n_tiles IS NULL")
        .groupBy("key")
        .agg(collect_list("fingerprint").alias("left"))
    )
    small_buckets = small_buckets.filter(size("left") > 1).select(
        "left", col("left").alias("right")
    )
    tiles = entries.filter("n_tiles > 1").groupBy("key", "n_tiles", tile)
    tiles = tiles.agg(collect_list("fingerprint").alias("members"))
    left = tiles.selectExpr(
        "key",
        "tile AS low",
        "explode(sequence(tile, n_tiles - 1)) AS high",
        "members AS left",
    )
    right = tiles.selectExpr(
        "key", "explode(sequence(0L, tile)) AS low", "tile AS high", "members AS right"
    )
    tile_pairs = left.join(right.hint("merge"), ["key", "low", "high"]).select(
        "left", "right"
    )
    return small_buckets.union(tile_pairs).mapInArrow(
        partial(_verify_candidates, max_distance), EDGE_SCHEMA
    )


def block_masks(n_fingerprints: int, max_distance: int) -> list[int]:
    """Return one signed 64-bit mask per combination of blocks that must match.

    More blocks give longer keys and smaller buckets, but more combinations. The block count minimises the estimated
    cost for ``n_fingerprints`` and does not affect which pairs are found. At least two blocks must match, because
    fingerprint bits are strongly correlated within a language.
    """

    def estimate_cost(n_blocks: int) -> float:
        bucket_size = n_fingerprints / 2 ** (64 * (n_blocks - max_distance) / n_blocks)
        return comb(n_blocks, max_distance) * (
            _COMPARISONS_PER_SHUFFLED_ROW + bucket_size
        )

    n_blocks = min(range(max_distance + 2, 65), key=estimate_cost)
    blocks = [
        sum(1 << bit for bit in range(64) if bit * n_blocks // 64 == block)
        for block in range(n_blocks)
    ]
    masks = [
        sum(combination)
        for combination in combinations(blocks, n_blocks - max_distance)
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _compute_simhash(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hashes = Lists.from_arrow(batch["hashes"])
        fingerprints = np.zeros(batch.num_rows, np.uint64)
        byte_planes = (
            hashes.values.astype("<i8", copy=False).view(np.uint8).reshape(-1, 8).T
        )
        for byte, plane in enumerate(map(np.ascontiguousarray, byte_planes)):
            for bit in range(8):
                bit_counts = Lists(plane >> bit & 1, hashes.offsets).sums()
                fingerprints |= (2 * bit_counts > hashes.lengths).astype(
                    np.uint64
                ) << np.uint64(8 * byte + bit)
        yield batch.drop_columns("hashes").append_column(
            "fingerprint", pa.array(fingerprints.view(np.int64))
        )


def _verify_candidates(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compare each row's left and right fingerprints in bounded chunks, and yield edges connecting the matches."""
    for batch in batches:
        left = Lists.from_arrow(batch["left"])
        right = Lists.from_arrow(batch["right"])
        row_indices = left.owners()
        edges = build_star_edges(left.values[:0], left.values[:0])
        for chunk in slice_by_bytes(right.lengths[row_indices], _COMPARISONS_PER_CHUNK):
            candidates = right.take(row_indices[chunk])
            left_values = np.repeat(left.values[chunk], candidates.lengths)
            is_match = (
                np.bitwise_count((left_values ^ candidates.values).view(np.uint64))
                <= max_distance
            )
            nodes = np.append(edges["node"], left_values[is_match])
            parents = np.append(edges["parent"], candidates.values[is_match])
            edges = build_star_edges(nodes, parents)
        yield edges


def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return narrow rows with a ``group`` struct of ``size`` and ``first``, the canonical row with the smallest id."""
    doc_fingerprints = checkpoint_to_table(
        compute_fingerprints(
            docs, shingle_words, "doc_id", content_key("doc_id").alias("row")
        )
    )
    sort_key = struct(col("doc_id").isNull().alias("no_id"), "doc_id", "row")

    with scratch_folder(docs.sparkSession) as scratch:
        distinct_fingerprints = doc_fingerprints.groupBy("fingerprint").agg(
            F.min(sort_key).alias("first"), count("*").alias("n")
        )
        distinct_fingerprints = checkpoint_to_table(distinct_fingerprints, scratch)
        roots = find_connected_components(
            find_near_duplicate_edges(distinct_fingerprints, max_distance, scratch),
            scratch,
        )
        with_roots = distinct_fingerprints.join(
            roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
        )
        with_roots = checkpoint_to_table(
            with_roots.withColumn("root", coalesce("parent", "fingerprint")), scratch
        )

        component_stats = struct(
            F.min("first").alias("first"), F.sum("n").alias("size")
        )
        components = with_roots.groupBy(col("root").alias("key")).agg(
            component_stats.alias("value"), count("*").alias("n")
        )
        components = checkpoint_to_table(components.filter("n > 1"), scratch)
        group = coalesce("group", struct("first", col("n").alias("size")))
        groups = join_lookup(
            with_roots, "group", col("root"), components, col("fingerprint")
        )
        groups = groups.select(
            col("fingerprint").alias("key"), group.alias("value"), "n"
        )
        groups = checkpoint_to_table(groups.filter("value.size > 1"))

    singleton_group = struct(sort_key.alias("first"), lit(1).cast("long").alias("size"))
    grouped = join_lookup(
        doc_fingerprints, "group", col("fingerprint"), groups, col("doc_id")
    )
    return grouped.withColumn("group", coalesce("group", singleton_group))
