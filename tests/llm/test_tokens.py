"""Test tokenization, token counts and token files against the tokenizer libraries' output on unsplit texts."""

import json
import random
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from impactband.llm import queries, tokenizer, varbyte
from impactband.llm.arrays import slice_by_bytes
from impactband.llm.token_files import read_token_files, write_token_files
from impactband.llm.tokenizer import WHOLE_TEXTS, Tokenizer
from tests.helpers import latest_version_dir
from tests.llm.corpora import (
    make_document_rows,
    documents,
    in_order,
    make_edge_case_rows,
    generate_text,
)

TOKENIZER_FILES = ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"]
FRAGMENTS = [
    *"aB7.'s  \n\n\t\r\x85\xa0 \u3000\u0301▁Σ中😀",
    "the",
    "<|endoftext|>",
    "<s>",
]


def as_lists(ids) -> list[list[int]]:
    return [part.tolist() for part in np.split(ids.values, ids.offsets[1:])[:-1]]


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_splitting_at_safe_boundaries_preserves_token_ids(spark, library_ids, name):
    encoder = Tokenizer.load(spark, name).encoder()
    assert encoder.boundaries != WHOLE_TEXTS

    @settings(max_examples=300, deadline=None, database=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), max_size=6
        )
    )
    def assert_matches_library(texts):
        expected = [library_ids[name](text) for text in texts]
        assert as_lists(encoder.ids(pa.array(texts, pa.string()))) == expected
        assert encoder.lengths(pa.array(texts, pa.string())).tolist() == list(
            map(len, expected)
        )

    assert_matches_library()


def test_tokenizer_without_safe_boundaries_does_not_split_texts(spark):
    config = json.loads(Tokenizer.load(spark, "byte_bpe_50k.json").content)
    config["normalizer"] = {"type": "Prepend", "prepend": "#"}
    assert (
        Tokenizer("marked.json", json.dumps(config).encode()).encoder().boundaries
        == WHOLE_TEXTS
    )


def test_cache_eviction_preserves_token_ids(spark, library_ids, monkeypatch):
    monkeypatch.setattr(tokenizer, "MEMO_BYTES", 2000)
    encoder = Tokenizer.load(spark, TOKENIZER_FILES[1]).encoder()
    rng = random.Random(2)
    for text in (generate_text(rng, 300) for _ in range(5)):
        assert as_lists(encoder.ids(pa.array([text]))) == [
            library_ids[TOKENIZER_FILES[1]](text)
        ]


def test_batches_are_balanced_by_bytes():
    sizes = np.array([1] * 300 + [100] * 3 + [0] * 5 + [10] * 30)
    assert [sizes[batch].sum() for batch in slice_by_bytes(sizes, 310)] == [
        300,
        300,
        300,
    ]
    assert list(slice_by_bytes(np.array([10**6]), 10)) == [slice(0, 1)]


def test_rejects_unsupported_and_missing_vocabulary_files(spark):
    with pytest.raises(ValueError, match="neither"):
        Tokenizer.load(spark, "vocabulary.txt")
    with pytest.raises(FileNotFoundError):
        Tokenizer.load(spark, "absent.json")


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_token_counts_match_library(spark, corpus_dir, library_ids, name):
    doc_counts = (
        (doc_id, text or "", len(library_ids[name](text)))
        for doc_id, text, *_ in make_edge_case_rows()
    )
    expected = [
        (doc_id, len(text.encode()), n_tokens, n_tokens > 2048)
        for doc_id, text, n_tokens in doc_counts
    ]
    assert in_order(
        queries.token_counts(spark, corpus_dir, name).collect()
    ) == in_order(expected)


@settings(database=None, deadline=None)
@given(
    st.lists(
        st.integers(0, 2**32 - 1)
        | st.sampled_from([0, 255, 256, 2**16 - 1, 2**16, 2**24 - 1, 2**24])
    )
)
def test_varbyte_encoding_round_trips(numbers):
    control, data = varbyte.encode(np.array(numbers, np.uint32))
    assert len(data) == sum(max(1, -(-number.bit_length() // 8)) for number in numbers)
    assert varbyte.decode(control, data, len(numbers)).tolist() == numbers


def test_varbyte_separates_control_and_data_bytes():
    control, data = varbyte.encode(
        np.array([5, 0x0102, 0x010203, 0x01020304, 7], np.uint32)
    )
    assert control.tolist() == [0b11_10_01_00, 0]
    assert data.tolist() == [5, 2, 1, 3, 2, 1, 4, 3, 2, 1, 7]


def test_token_files_round_trip_all_documents_in_order(
    spark, corpus_dir, library_ids, out_dir
):
    actual = sorted(
        queries.token_ids(spark, corpus_dir, out_dir).collect(),
        key=lambda row: row.start,
    )
    encoded = [
        (doc_id, library_ids[TOKENIZER_FILES[0]](text) + [2])
        for doc_id, text, *_ in make_edge_case_rows()
    ]
    expected = in_order(
        (doc_id, len(ids), zlib.crc32(np.array(ids, "<u4"))) for doc_id, ids in encoded
    )
    assert (
        in_order((row.doc_id, row.n_tokens, row.ids_crc32) for row in actual)
        == expected
    )
    assert [row.doc_id for row in actual] == [doc_id for doc_id, *_ in expected]
    assert [row.start for row in actual] == np.cumsum(
        [0, *(row.n_tokens for row in actual[:-1])]
    ).tolist()

    version_dir = latest_version_dir(f"{out_dir}/tokens")
    counts = Counter(token for _, ids in encoded for token in ids)
    ids_by_rank = json.loads((version_dir / "format.json").read_text())["ids_by_rank"]
    assert ids_by_rank == sorted(counts, key=lambda token: (-counts[token], token))
    assert (
        sum(file.stat().st_size for file in version_dir.glob("*.bin"))
        < 1.5 * counts.total()
    )


def test_multiple_files_and_large_token_ids_round_trip(spark, library_ids, out_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = random.Random(3)
    rows = make_document_rows(generate_text(rng, 30) for _ in range(40))
    write_token_files(
        documents(session, rows),
        f"{out_dir}/with space",
        Tokenizer.load(spark, TOKENIZER_FILES[2]),
        70_000,
    )
    assert len(list(latest_version_dir(f"{out_dir}/with space").glob("*.bin"))) == 4
    actual = read_token_files(spark, f"{out_dir}/with space").orderBy("start").collect()
    assert [np.frombuffer(row.ids, "<u4").tolist() for row in actual] == [
        library_ids[TOKENIZER_FILES[2]](text) + [70_000] for _, text, *_ in rows
    ]


@pytest.mark.parametrize(
    "damage", [lambda content: content[:-1] + b"\xff", lambda content: content[:8]]
)
def test_reading_corrupt_token_file_raises(spark, out_dir, damage):
    write_token_files(
        documents(spark, make_document_rows(["some words"])),
        out_dir,
        Tokenizer.load(spark, TOKENIZER_FILES[0]),
        2,
    )
    file = next(Path(out_dir).rglob("*.bin"))
    # Deliberately corrupted for the test.
    file.write_bytes(damage(file.read_bytes()))
    with pytest.raises(PythonException, match="damaged|shorter"):
        read_token_files(spark, out_dir).collect()
