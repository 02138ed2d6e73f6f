"""Test quality metrics against a brute-force reference, and boilerplate removal against hand-computed cases."""

import random
import re
from collections import Counter

from impactband.llm import queries
from impactband.llm.quality import QualityRules, apply_quality_rules
from impactband.llm.queries_sql import QUALITY_VERDICTS
from tests.helpers import collect_by_key
from tests.llm.corpora import (
    make_document_rows,
    documents,
    in_order,
    make_edge_case_rows,
    generate_text,
    sql_rows,
)

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force_counts(text: str) -> tuple:
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text))
    failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
        failed,
    )


def test_counts_match_brute_force(spark, corpus_dir):
    actual = queries.quality_verdicts(spark, corpus_dir).collect()
    expected = [
        (doc_id, *brute_force_counts(text or ""))
        for doc_id, text, *_ in make_edge_case_rows()
    ]
    assert in_order(row[:7] for row in actual) == in_order(expected)
    assert all(row.kept != row.base_failed for row in actual)


def test_quality_verdicts_match_reference_sql(spark, sample_dir):
    actual = queries.quality_verdicts(spark, sample_dir).collect()
    assert in_order(actual) == in_order(sql_rows(QUALITY_VERDICTS, sample_dir))


def test_removes_boilerplate_per_host_and_rejects_depleted_documents(spark):
    rng = random.Random(7)
    bodies = [generate_text(rng, 40) for _ in range(13)]
    footers = [
        f"  COPYRIGHT {1990 + n}\tby  us\r" if n % 2 else f"Copyright {n} by us"
        for n in range(11)
    ]
    texts = [
        f"{footer}\n{body}\n\n{footer}" for body, footer in zip(bodies, footers[:9])
    ]
    texts.append(f"{generate_text(rng, 18)}\n{footers[9]}")
    texts.append(
        "\n".join(
            [generate_text(rng, 21), *(f"copyright {100 + n} by us" for n in range(13))]
        )
    )
    rows = make_document_rows(texts) + [
        (20, f"{bodies[11]}\n{footers[0]}", "en", "elsewhere", 0)
    ]
    rows.append((21, bodies[12], "en", "host", 0))
    actual = collect_by_key(apply_quality_rules(documents(spark, rows)), "doc_id")

    for doc_id in range(9):
        assert actual[doc_id]["clean_text"] == f"{bodies[doc_id]}\n"
        assert [
            actual[doc_id][name]
            for name in ("n_lines_removed", "n_words_removed", "kept")
        ] == [2, 8, True]
    for doc_id in (9, 10):
        assert [
            actual[doc_id][name] for name in ("base_failed", "depleted", "kept")
        ] == [False, True, False]
    for doc_id in (20, 21):
        assert (
            actual[doc_id]["kept"]
            and actual[doc_id]["clean_text"] == actual[doc_id]["text"]
        )


def test_line_frequency_threshold_counts_distinct_texts_and_scales_with_host_size(
    spark,
):
    rng = random.Random(8)
    line_counts = {
        "on three": 3,
        "on four": 4,
        "on ten": 10,
        "on eleven": 11,
        "on fourteen": 14,
    }
    host_sizes = {"small": 20, None: 100, "large": 300}
    rows = [
        (
            doc_id,
            "\n".join(
                [
                    generate_text(rng, 25),
                    *(line for line, n in line_counts.items() if doc_id < n),
                ]
            ),
            "en",
            host,
            0,
        )
        for host, size in host_sizes.items()
        for doc_id in range(size)
    ]
    duplicates = [(1000 + i, *rows[0][1:]) for i in range(200)]
    rules = QualityRules(line_share=0.1, min_line_limit=3, max_line_limit=13)
    actual = collect_by_key(
        apply_quality_rules(documents(spark, rows + duplicates), rules=rules),
        "source",
        "doc_id",
    )
    assert all(row["kept"] for row in actual.values())
    assert {host: actual[host, 0]["n_lines_removed"] for host in host_sizes} == {
        "small": 4,
        None: 2,
        "large": 1,
    }
    assert actual["small", 1199]["clean_text"].endswith(".\non three")
