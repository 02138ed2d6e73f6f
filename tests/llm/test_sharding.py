"""Test that k-d tree shards are complete, balanced, compact and independent of row order."""

import json
import random
import zlib
from collections import Counter, defaultdict

import pytest

from impactband.llm import queries
from impactband.llm.sharding import read_shards, write_shards
from impactband.runtime import create_local_df
from tests.helpers import latest_version_dir
from tests.llm.corpora import (
    make_document_rows,
    documents,
    in_order,
    make_edge_case_rows,
)

GRID_SCHEMA = "doc_id long, text string, x double, y int"


def shard_bytes(rows) -> Counter:
    sizes = Counter()
    for row in rows:
        sizes[row.shard] += len(row.text.encode()) + 1
    return sizes


def test_assigns_each_row_a_unique_slot_and_preserves_text(spark, corpus_dir):
    actual = queries.balanced_shards(spark, corpus_dir).collect()
    contents = [
        (doc_id, (text or "").encode()) for doc_id, text, *_ in make_edge_case_rows()
    ]
    expected = [
        (doc_id, len(content) + 1, zlib.crc32(content), "bytes")
        for doc_id, content in contents
    ]
    assert in_order(row[:4] for row in actual) == in_order(expected)
    slots_by_shard = defaultdict(list)
    for row in actual:
        slots_by_shard[row.shard].append(row.slot)
    assert set(slots_by_shard) <= set(range(16))
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_splits_at_weighted_median_of_widest_dimension(spark, out_dir):
    # Rows with x = 0 hold as many bytes as those with the other three x values combined.
    rows = [
        (4 * x + y, f"{x}{y}".ljust(29 if x == 0 else 9), float(x), y)
        for x in range(4)
        for y in range(4)
    ]
    write_shards(
        create_local_df(spark, rows, GRID_SCHEMA), out_dir, ["x", "y"], target_bytes=60
    )
    actual = {
        (row.x, row.y): row.shard for row in read_shards(spark, out_dir).collect()
    }
    assert actual == {(x, y): 2 * (x > 0) + (y > 1) for _, _, x, y in rows}
    splits = json.loads((latest_version_dir(out_dir) / "_tree.json").read_text())[
        "cuts"
    ]
    assert [(split["dimension"], split["at"]) for split in splits] == [
        ("x", 0),
        ("y", 1),
        ("y", 1),
    ]


def test_shards_are_balanced_and_deterministic_with_many_duplicates(spark, out_dir):
    session = spark.newSession()
    rng = random.Random(5)
    texts = ["hot copy" * 5] * 1000 + [
        f"{i // 2} ".ljust(10 + i // 2 % 60) for i in range(2000)
    ]
    rows = [
        (doc_id, text, "en", rng.choice("aaab"), size)
        for doc_id, text, _, _, size in make_document_rows(texts)
    ]
    results = []
    for n_partitions in (2, 5):
        rng.shuffle(rows)
        session.conf.set("spark.sql.shuffle.partitions", 3 * n_partitions)
        write_shards(
            documents(session, rows, n_partitions),
            out_dir,
            ["source", "n_chars"],
            n_shards=5,
        )
        results.append(sorted(read_shards(session, out_dir).collect()))
    assert results[0] == results[1]

    sizes = shard_bytes(results[0])
    assert (
        sorted(sizes) == list(range(5))
        and max(sizes.values()) - min(sizes.values()) <= 2 * 140
    )
    assert len({(row.text, row.shard) for row in results[0][1000:]}) == 1000
    for shard in sizes:
        slots = sorted(row.slot for row in results[0] if row.shard == shard)
        assert slots == list(range(len(slots)))


def test_few_documents_with_null_and_non_finite_coordinates_leave_empty_shards(
    spark, out_dir
):
    rows = [
        (1, "a", float("nan"), None),
        (2, "b", float("inf"), 1),
        (3, "c", float("-inf"), 1),
    ]
    write_shards(
        create_local_df(spark, rows, GRID_SCHEMA), out_dir, ["x", "y"], n_shards=4
    )
    assert sorted(shard_bytes(read_shards(spark, out_dir).collect()).values()) == [
        2,
        2,
        2,
    ]


def test_sharding_requires_at_least_one_dimension(spark, out_dir):
    with pytest.raises(ValueError, match="dimension"):
        write_shards(documents(spark, []), out_dir, [])
