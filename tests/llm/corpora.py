"""Small test corpora. All texts, ids and hosts are synthetic."""

import random
from pathlib import Path

import duckdb

from impactband.runtime import create_local_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

_SYLLABLES = ("ka", "lo", "mi", "ne", "ré", "su", "tü", "va", "xo", "zi", "bra", "ell")

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two words",
    "\n\n  spaced   out\ttext \n\n",
    "ÀÉÎ İstanbul ΟΔΟΣ Straße é \u0301x",
    "no break and\u3000wide  spaces \x85 here \x1c",
    "日本語のテキスト 中文文本 😀 👩\u200d👩\u200d👧",
    "before <|endoftext|> after<|startoftext|> <s> </s>",
    "it's we'll 3.14 #tag *bold* $5 100% a&b a|b <i>",
    "nul\x00byte",
    "same line\nsame line\nother line\nsame line\n \n \n",
    "round and round " * 30,
    "x" * 30_000,
]


def generate_text(rng: random.Random, n_words: int, words_per_line: int = 12) -> str:
    """Generate lines of random synthetic words."""
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    ]
    lines = (
        " ".join(words[start : start + words_per_line])
        for start in range(0, n_words, words_per_line)
    )
    return "\n".join(line.capitalize() + "." for line in lines)


def make_document_rows(texts, source: str | None = "host") -> list[tuple]:
    return [
        (doc_id, text, "en", source, len(text or ""))
        for doc_id, text in enumerate(texts)
    ]


def make_edge_case_rows() -> list[tuple]:
    """Build rows mixing normal, edge-case and very long texts, with duplicate texts, rows and ids, and nulls."""
    rng = random.Random(1)
    texts = (
        [generate_text(rng, rng.randint(5, 400)) for _ in range(60)]
        + EDGE_CASE_TEXTS
        + [generate_text(rng, 40_000)]
    )
    languages = ["en", "de", None]
    hosts = ["a", "a", "b", None]
    rows = [
        (3 * i - 20, text, rng.choice(languages), rng.choice(hosts), len(text or ""))
        for i, text in enumerate(texts)
    ]
    rows += [rows[0], rows[0], (rows[1][0], *rows[2][1:]), (2**62, *rows[3][1:])]
    rows += [
        (None, generate_text(rng, 50), "en", "a", None),
        (None, None, None, None, None),
    ]
    rng.shuffle(rows)
    return rows


def documents(spark, rows, n_partitions: int = 3):
    return create_local_df(spark, rows, DOCUMENTS_SCHEMA).repartition(n_partitions)


def sql_rows(query: str, data_dir: str) -> list[tuple]:
    connection = duckdb.connect()
    for path in (Path(data_dir, f"{name}.parquet") for name in ("documents", "pages")):
        connection.execute(
            f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection.sql(query).fetchall()


def in_order(rows) -> list[tuple]:
    """Return the rows as tuples, sorted with nulls first."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )
