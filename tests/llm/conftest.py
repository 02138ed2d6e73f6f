"""Fixtures for an edge-case corpus and reference tokenizers."""

import os

import pytest
import sentencepiece
import tokenizers

from impactband.runtime import create_local_df
from tests.llm.corpora import DOCUMENTS_SCHEMA, make_edge_case_rows


@pytest.fixture(scope="session")
def write_corpus(spark, tmp_path_factory):
    """Return a function that writes documents, one page per document and benchmark excerpts to a new directory."""

    def write(rows, transform=lambda df: df):
        data_dir = str(tmp_path_factory.mktemp("corpus"))
        pages = [
            (doc_id, source and f"https://{source}.example/{doc_id}", text)
            for doc_id, text, _, source, _ in rows
        ]
        benchmark_items = [
            (doc_id, text and text[100:300]) for doc_id, text, *_ in rows[:8]
        ]
        tables = {
            "documents": create_local_df(spark, rows, DOCUMENTS_SCHEMA),
            "pages": create_local_df(
                spark, pages, "page_id long, url string, html string"
            ),
            "benchmark": create_local_df(
                spark, benchmark_items, "item_id long, text string"
            ),
        }
        for name, df in tables.items():
            transform(df).repartition(3).write.parquet(f"{data_dir}/{name}.parquet")
        return data_dir

    return write


@pytest.fixture(scope="session")
def corpus_dir(write_corpus):
    return write_corpus(make_edge_case_rows())


@pytest.fixture(scope="session")
def library_ids():
    """Map each vocabulary file to a function that encodes a whole text to token ids using its library directly."""
    tokenizer_dir = os.environ["TOKENIZER_DIR"]

    def load_json_encoder(filename):
        tokenizer = tokenizers.Tokenizer.from_file(f"{tokenizer_dir}/{filename}")
        return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids

    sp_processor = sentencepiece.SentencePieceProcessor(
        model_file=f"{tokenizer_dir}/piece_bpe_32k.model"
    )
    return {
        "word_bpe_49k.json": load_json_encoder("word_bpe_49k.json"),
        "byte_bpe_50k.json": load_json_encoder("byte_bpe_50k.json"),
        "piece_bpe_32k.model": lambda text: sp_processor.encode(text or ""),
    }
