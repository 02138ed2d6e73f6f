"""Test benchmark contamination matching against a dynamic-programming edit distance reference."""

import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from impactband.llm import decontamination, queries
from impactband.llm.decontamination import (
    ItemIndex,
    MatchRule,
    substring_edit_distance,
    flag_contamination,
)
from impactband.runtime import create_local_df
from tests.helpers import read_table_rows
from tests.llm.corpora import make_document_rows, documents, in_order, generate_text

ITEMS_SCHEMA = "item_id long, text string"
WORDS = st.lists(st.sampled_from("abc"), max_size=40)


def reference_edit_distance(pattern, text) -> tuple[int, int]:
    row = [0] * (len(text) + 1)
    for i, pattern_symbol in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_symbol in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_symbol != text_symbol),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row), row.index(min(row))


@settings(database=None, deadline=None)
@given(st.text("abc", min_size=1, max_size=90), st.text("abcd", max_size=120))
def test_bit_parallel_edit_distance_matches_reference(pattern, text):
    assert substring_edit_distance(pattern, text) == reference_edit_distance(
        pattern, text
    )


@settings(database=None, deadline=None, max_examples=200)
@given(
    st.lists(WORDS, max_size=4),
    st.lists(WORDS, max_size=4),
    st.sampled_from([0, 20, 45]),
)
def test_index_finds_all_matches_within_edit_threshold(items, texts, max_edit_percent):
    def to_text_array(word_lists):
        return pa.array([" ".join(words) for words in word_lists], pa.string())

    expected = {
        (text_index, item_index): reference_edit_distance(item, text)
        for text_index, text in enumerate(texts)
        for item_index, item in enumerate(items)
        if len(item) >= 5
        and reference_edit_distance(item, text)[0]
        <= len(item) * max_edit_percent // 100
    }
    assert (
        ItemIndex(to_text_array(items), MatchRule(max_edit_percent)).matches(
            to_text_array(texts)
        )
        == expected
    )


@pytest.mark.parametrize("block_bytes", [decontamination.BLOCK_BYTES, 200])
def test_flags_edited_and_reformatted_items_but_not_clean_texts(
    spark, monkeypatch, block_bytes
):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", block_bytes)
    rng = random.Random(13)
    first, second, third = (generate_text(rng, 30) for _ in range(3))
    words = first.split()

    def with_edits(n_edits: int) -> str:
        return " ".join(
            "other" if i % 4 == 2 and i < 4 * n_edits else word
            for i, word in enumerate(words)
        )

    cases = [
        (f"{generate_text(rng, 50_000)} {first}", [1], 0),
        (first.upper().replace(" ", " ,\n ").replace("É", "É"), [1], 0),
        (" ".join(words[:5] + words[6:20] + ["new", "words"] + words[20:]), [1], 3),
        (f"{with_edits(6)} {second}", [1, 2], 0),
        (with_edits(6), [1], 6),
        (third, [], 0),
        *(
            (clean_text, [], None)
            for clean_text in (
                with_edits(7),
                " ".join(words[:15]),
                "too short",
                "",
                None,
            )
        ),
    ]
    rows = make_document_rows(text for text, _, _ in cases)
    items = [
        (1, first),
        (1, first),
        (2, second),
        (None, third),
        (3, None),
        (4, ""),
        (5, "too short"),
        (6, "... !"),
    ]
    docs_df = documents(spark, [*rows, rows[1], (None, *rows[2][1:])])
    flagged_df = flag_contamination(
        docs_df, create_local_df(spark, items, ITEMS_SCHEMA)
    )
    expected = [
        (doc_id, distance is not None, ids, distance)
        for doc_id, (_, ids, distance) in enumerate(cases)
    ]
    actual = flagged_df.select(
        "doc_id", "contaminated", "item_ids", "min_distance"
    ).collect()
    assert in_order(actual) == in_order(
        [*expected, expected[1], (None, *expected[2][1:])]
    )


def test_flags_sample_documents_containing_benchmark_items(spark, sample_dir):
    items = [item["text"].split() for item in read_table_rows(sample_dir, "benchmark")]
    texts = {
        row["doc_id"]: " ".join(row["text"].split())
        for row in read_table_rows(sample_dir, "documents")
    }
    flagged = {
        row.doc_id
        for row in queries.benchmark_contamination(spark, sample_dir).collect()
        if row.contaminated
    }

    def find_docs_containing(passages) -> set:
        return {
            doc_id
            for passage in map(" ".join, passages)
            for doc_id, text in texts.items()
            if passage in text
        }

    assert find_docs_containing(items) and find_docs_containing(items) <= flagged
    assert flagged <= find_docs_containing(
        part for item in items for part in (item[:7], item[-7:])
    )
