"""Test SimHash groups and connected components against brute-force reference implementations."""

import random
import re
from itertools import combinations

import pytest
import xxhash
from pyspark.sql.functions import greatest, least

from impactband.llm import queries
from impactband.llm.components import EDGE_SCHEMA, find_connected_components
from impactband.llm.simhash import (
    block_masks,
    find_near_duplicate_edges,
    drop_near_duplicates,
)
from impactband.runtime import create_local_df, scratch_folder
from tests.llm.corpora import documents, in_order, make_edge_case_rows, generate_text

ALL_BITS = 2**64 - 1


def brute_force_fingerprint(text: str | None) -> int:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = [
        b" ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def min_node_per_component(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components.update(
                dict.fromkeys(merged := components[src] | components[dst], merged)
            )
    return {node: min(component) for node, component in components.items()}


def near_duplicate_roots(fingerprints, max_distance: int) -> dict:
    edges = (
        (a, b)
        for a, b in combinations(set(fingerprints), 2)
        if ((a ^ b) & ALL_BITS).bit_count() <= max_distance
    )
    return min_node_per_component(fingerprints, edges)


def corpus_with_near_duplicate_chain() -> list[tuple]:
    """Return the edge-case rows plus a chain of single-word edits that gradually diverges from the original text."""
    rng = random.Random(9)
    words = generate_text(rng, 1500).split()
    rows = make_edge_case_rows()
    for step in range(40):
        words[rng.randrange(1500)] = f"edit{step}"
        rows.append((900 - step, " ".join(words), "en", "a", 0))
    return rows


@pytest.fixture(scope="module")
def expected_groups():
    rows = corpus_with_near_duplicate_chain()
    fingerprints = [brute_force_fingerprint(text) for _, text, *_ in rows]
    roots = near_duplicate_roots(fingerprints, 4)
    assert any(
        (fingerprint ^ root).bit_count() > 4 for fingerprint, root in roots.items()
    )
    return [
        (row, fingerprint, roots[fingerprint])
        for row, fingerprint in zip(rows, fingerprints)
    ]


def min_id_per_group(expected_groups) -> dict:
    ids_by_root = {root: [] for _, _, root in expected_groups}
    for (doc_id, *_), _, root in expected_groups:
        ids_by_root[root] += [] if doc_id is None else [doc_id]
    return {root: min(doc_ids, default=None) for root, doc_ids in ids_by_root.items()}


def test_groups_match_brute_force(spark, write_corpus, expected_groups):
    min_ids = min_id_per_group(expected_groups)
    expected = [
        (row[0], f"{fingerprint:016x}", min_ids[root])
        for row, fingerprint, root in expected_groups
    ]
    actual = queries.simhash_groups(
        spark, write_corpus(corpus_with_near_duplicate_chain())
    ).collect()
    assert in_order(row[:3] for row in actual) == in_order(expected)


def test_drop_near_duplicates_keeps_one_row_per_group(spark, expected_groups):
    root_by_row = {row: root for row, _, root in expected_groups}
    deduplicated = drop_near_duplicates(
        documents(spark, corpus_with_near_duplicate_chain())
    ).collect()
    assert in_order(
        (root_by_row[tuple(row)], row.doc_id) for row in deduplicated
    ) == in_order(min_id_per_group(expected_groups).items())


@pytest.mark.parametrize("n_fingerprints", [10, 10**9, 10**11])
def test_near_duplicates_share_a_blocking_key_at_every_corpus_size(n_fingerprints):
    masks = block_masks(n_fingerprints, 4)
    rng = random.Random(10)
    assert (
        n_fingerprints / 2 ** min((mask & ALL_BITS).bit_count() for mask in masks)
        < 1000
    )
    for _ in range(2000):
        flipped_bits = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(not mask & flipped_bits for mask in masks)


@pytest.mark.parametrize(("distance", "tile_size"), [(4, 16), (2, 2048)])
def test_skewed_buckets_preserve_components_without_emitting_all_pairs(
    spark, distance, tile_size
):
    rng = random.Random(11)
    centres = [rng.getrandbits(64) for _ in range(3)]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(20, 64), rng.randint(0, 6)))
        for _ in range(900)
    )
    fingerprints = {(rng.choice(centres) ^ mask) - 2**63 for mask in flip_masks}
    fingerprints_df = create_local_df(
        spark, [(value,) for value in fingerprints], "fingerprint long"
    )
    with scratch_folder(spark) as scratch:
        edges_df = find_near_duplicate_edges(
            fingerprints_df, distance, scratch, tile_size
        )
        actual = dict(find_connected_components(edges_df, scratch).collect())
        assert edges_df.count() < 8 * len(fingerprints)
    assert actual == {
        value: root
        for value, root in near_duplicate_roots(fingerprints, distance).items()
        if value != root
    }


def test_connected_components_of_chain_and_star_graphs_across_batches(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    chain = random.Random(12).sample(range(-150, 150), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((1500, leaf) for leaf in range(1000, 2000) if leaf != 1500),
    ]
    edges_df = create_local_df(session, edges, EDGE_SCHEMA).select(
        greatest("node", "parent"), least("node", "parent")
    )
    with scratch_folder(session) as scratch:
        actual = dict(
            find_connected_components(
                edges_df.toDF("node", "parent"), scratch
            ).collect()
        )
    assert actual == dict.fromkeys(range(-149, 150), -150) | dict.fromkeys(
        range(1001, 2000), 1000
    )
