"""Test packing plans against their bounds, and packed sequences against the documents' token ids."""

import random
import zlib
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from impactband import cli
from impactband.llm import queries
from impactband.llm.packing import (
    assemble_sequences,
    chunk_documents,
    assign_chunks_to_sequences,
)
from impactband.llm.packing_plan import PackingPattern, SubsetSumIndex, plan_sequences
from impactband.llm.tokenizer import Tokenizer
from impactband.runtime import create_local_df
from tests.helpers import read_published_parquet
from tests.llm.corpora import (
    make_document_rows,
    documents,
    in_order,
    make_edge_case_rows,
    generate_text,
)

PIECES_SCHEMA = "doc_id long, piece int, length long"


def length_histogram(lengths, capacity: int) -> np.ndarray:
    return np.bincount(np.array(lengths, np.int64), minlength=capacity + 1)


def check_and_count_sequences(rows, capacity: int) -> int:
    """Assert that every sequence is contiguous and within capacity, and return the number of sequences."""
    end_offsets = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == end_offsets[row.sequence_id]
        end_offsets[row.sequence_id] += row.length
    assert max(end_offsets.values()) <= capacity and sorted(end_offsets) == list(
        range(len(end_offsets))
    )
    return len(end_offsets)


@settings(database=None, deadline=None)
@given(st.lists(st.integers(1, 40), max_size=80))
def test_plan_includes_every_chunk_exactly_once(lengths):
    plan = plan_sequences(length_histogram(lengths, 40))
    assert sorted(
        length for pattern in plan for length in pattern.lengths * pattern.repeats
    ) == sorted(lengths)
    assert all(sum(pattern.lengths) <= 40 for pattern in plan)
    assert sum(pattern.repeats for pattern in plan if sum(pattern.lengths) <= 20) <= 1


@settings(database=None, deadline=None)
@given(st.lists(st.integers(1, 30), min_size=4, max_size=14))
def test_subset_sum_index_finds_complement_when_one_exists(lengths):
    index = SubsetSumIndex(length_histogram(lengths, 30))
    for consumed in set(lengths[1:3]) - {lengths[0]}:
        index.consume((consumed,))
        lengths = [length for length in lengths if length != consumed]
    first, *others = lengths
    complements = [
        subset
        for size in range(4)
        for subset in combinations(others, size)
        if first + sum(subset) == 30
    ]
    actual = index.complement((first,), 30 - first)
    assert (actual is None) == (not complements)
    assert (
        not complements
        or len(actual) == len(complements[0])
        and sorted(actual) in map(sorted, complements)
    )


def test_exact_complements_outperform_best_fit():
    # Best-fit packing would pair the long chunks and need a third sequence.
    assert plan_sequences(length_histogram([4, 4, 3, 3, 3, 3], 10)) == [
        PackingPattern((4, 3, 3), 2)
    ]


def test_plan_for_billions_of_chunks_is_compact_and_near_optimal():
    lengths = (
        np.random.default_rng(1).lognormal(6.5, 1.1, 200_000).astype(int) % 2048 + 1
    )
    counts = length_histogram(lengths, 2048) * 50_000
    plan = plan_sequences(counts)
    assert len(plan) < 3 * 2048
    assert (
        sum(pattern.repeats for pattern in plan)
        < 1.0001 * (counts @ np.arange(2049)) / 2048
    )


def test_chunks_match_document_token_ids_with_partial_chunk_first(
    spark, corpus_dir, library_ids
):
    expected = []
    for doc_id, text, *_ in make_edge_case_rows():
        token_ids = np.array(library_ids["byte_bpe_50k.json"](text) + [0], "<u4")
        for chunk_index, end in enumerate(reversed(range(len(token_ids), 0, -2048))):
            start = max(0, end - 2048)
            expected.append(
                (
                    doc_id,
                    chunk_index,
                    start,
                    end - start,
                    zlib.crc32(token_ids[start:end]),
                )
            )
    actual = queries.packed_pieces(spark, corpus_dir).collect()
    assert in_order(row[:5] for row in actual) == in_order(expected)
    assert check_and_count_sequences(actual, 2048) == -(
        -sum(row.length for row in actual) // 2048
    )


def test_assembled_sequences_preserve_chunk_token_ids(spark, library_ids):
    rng = random.Random(4)
    rows = make_document_rows(generate_text(rng, rng.randint(0, 60)) for _ in range(50))
    chunks_df = chunk_documents(
        documents(spark, rows), Tokenizer.load(spark, "byte_bpe_50k.json"), 64, end_id=0
    )
    assigned_df = assign_chunks_to_sequences(chunks_df, 64)
    sequences = {
        row.sequence_id: row for row in assemble_sequences(assigned_df).collect()
    }
    tokens_by_doc = defaultdict(list)
    for row in assigned_df.orderBy("piece").collect():
        sequence = sequences[row.sequence_id]
        assert sequence.doc_ids[sequence.offsets.index(row.offset)] == row.doc_id
        tokens_by_doc[row.doc_id] += np.frombuffer(sequence.ids, "<u4")[row.offset :][
            : row.length
        ].tolist()
    assert tokens_by_doc == {
        doc_id: library_ids["byte_bpe_50k.json"](text) + [0]
        for doc_id, text, *_ in rows
    }


def test_cli_writes_sequences(spark, corpus_dir, out_dir):
    assert (
        cli.main(
            ["packed_pieces", corpus_dir, "--out-dir", out_dir, "--capacity", "512"],
            [queries],
        )
        == 0
    )
    n_bytes = Counter()
    for chunk in read_published_parquet(f"{out_dir}/results/packed_pieces"):
        n_bytes[chunk["sequence_id"]] += 4 * chunk["length"]
    assert {
        row["sequence_id"]: len(row["ids"])
        for row in read_published_parquet(f"{out_dir}/sequences")
    } == n_bytes


def test_handles_skewed_chunk_lengths(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = [(doc_id, 0, 3 if doc_id % 10 else 7) for doc_id in range(3000)]
    actual = assign_chunks_to_sequences(
        create_local_df(session, rows, PIECES_SCHEMA), 16
    ).collect()
    assert Counter(row[:3] for row in actual) == Counter(rows)
    assert check_and_count_sequences(actual, 16) == 300 + (2700 - 900) // 5


@pytest.mark.parametrize("length", [0, 17, None])
def test_rejects_invalid_chunk_lengths(spark, length):
    with pytest.raises(ValueError, match="no length from 1 to 16"):
        assign_chunks_to_sequences(
            create_local_df(spark, [(1, 0, length)], PIECES_SCHEMA), 16
        )
