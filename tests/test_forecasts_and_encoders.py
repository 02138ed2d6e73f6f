"""Tests for catalogue scoring and title encoder evaluation against exact reference fits."""

import zlib
from functools import partial

import numpy as np
import pytest
from pyspark.errors import PythonException

from impactband.errors import InvalidRequest
from impactband.plans.experiments import evaluate_title_encoders
from impactband.plans.scoring import score_catalogue
from impactband.settings import BAND_LABELS
from tests import brute_force, made_up
from tests.helpers import (
    band_scores,
    collect_by_key,
    read_published_csv,
    read_published_parquet,
    read_table_rows,
)


def test_score_catalogue_uses_latest_record_per_article(
    spark, odd_dir, tables, out_dir
):
    dev = brute_force.read_labelled_papers(odd_dir, "train", "val")
    test = brute_force.read_labelled_papers(odd_dir, "test")
    make_work = partial(made_up.work, title="graph learning")
    null_fields = dict.fromkeys(
        ["title", "publication_year", "primary_location", "referenced_works_count"]
    )
    records = [
        *[make_work(dev[0]["id"])] * 2,
        make_work(test[0]["id"], counts=((2021, 900),), cited_by_count=900),
        make_work("bare", **null_fields),
        make_work("recent", 5, publication_year=2025, referenced_works_count=0),
        make_work("recent", 1, type="review"),
        make_work("retyped", 1),
        make_work("retyped", 2, type="Article"),
        make_work("other language", language="EN"),
        make_work("other field", subfield="s/11701"),
        make_work("no topic", primary_topic=None),
    ]
    expected_papers = [
        made_up.paper(dev[0]["id"]),
        made_up.paper(test[0]["id"]),
        made_up.paper("bare", title=None, year=None, venue=None, n_references=None),
        made_up.paper("recent", year=2025, n_references=0),
    ]
    study_tables = {
        name: read_table_rows(odd_dir, name)
        for name in ("papers", "frozen_split", "subfields")
    }
    actual = collect_by_key(
        score_catalogue(spark, tables(raw_works=records, **study_tables), out_dir), "id"
    )

    assert actual.keys() == {row["id"] for row in expected_papers}
    for paper, expected_probs in zip(
        expected_papers,
        brute_force.fit_logistic("A1_all", dev).probabilities(expected_papers),
    ):
        row = actual[paper["id"]]
        assert band_scores(row, "p") == pytest.approx(expected_probs, abs=0.005)
        assert row["label"] == BAND_LABELS[np.argmax(band_scores(row, "p"))]
        assert (row["year"], row["in_fit"]) == (
            paper["year"],
            paper["id"] == dev[0]["id"],
        )
    assert len(read_published_parquet(f"{out_dir}/catalogue_scores")) == len(
        expected_papers
    )


def token_counts(dim: int, titles: list[str | None]) -> np.ndarray:
    counts = np.zeros((len(titles), dim))
    for row, title in zip(counts, titles):
        for token in (
            term for term in brute_force.word_terms(title) if " " not in term
        ):
            row[zlib.crc32(token.encode()) % dim] += 1
    return counts


def unit_vector(dim: int, paper: dict) -> np.ndarray:
    (counts,) = token_counts(dim, [paper["title"]])
    return counts / (np.linalg.norm(counts) or 1)


def test_default_and_custom_encoder_embeddings_are_cached_and_evaluated(
    spark, odd_dir, out_dir
):
    papers = read_table_rows(odd_dir, "papers")
    vector_by_title = {
        paper["title"] or "": token_counts(40, [paper["title"]])[0] for paper in papers
    }
    encoders = [None, lambda titles: [vector_by_title[title] for title in titles]]
    actual = collect_by_key(
        evaluate_title_encoders(spark, odd_dir, out_dir, [24, 40], encoders), "dim"
    )

    train, val = (
        brute_force.read_labelled_papers(odd_dir, split) for split in ("train", "val")
    )
    for index, dim in enumerate([24, 40]):
        cache = {
            row["id"]: row["vec"]
            for row in read_published_parquet(
                f"{out_dir}/encoders/{index}/title_vectors.parquet"
            )
        }
        assert all(
            cache[paper["id"]] == pytest.approx(unit_vector(dim, paper), abs=1e-6)
            for paper in papers
        )
        block = range(dim), lambda paper: dict(enumerate(unit_vector(dim, paper)))
        expected_confusion, row = (
            brute_force.fit_logistic([lambda _: block], train, balanced=True).confusion(
                val
            ),
            actual[dim],
        )
        assert (row["n_vectors"], row["n_train"], row["n_val"]) == (
            len(papers),
            len(train),
            len(val),
        )
        assert row["confusion"] == expected_confusion.ravel().tolist()
        assert row["macro_f1"] == pytest.approx(
            brute_force.macro_f1(expected_confusion)
        )
    assert [
        bool(row["baseline_macro_f1"])
        for row in read_published_csv(f"{out_dir}/reports/title_encoders")
    ] == [True] * 2


def test_rejects_mismatched_encoder_dimensions(spark, odd_dir):
    with pytest.raises(InvalidRequest, match="a positive width for each"):
        evaluate_title_encoders(spark, odd_dir, dims=[8, 16], encoders=[None])
    with pytest.raises(PythonException, match="one row of 8 finite numbers"):
        evaluate_title_encoders(
            spark,
            odd_dir,
            dims=[8],
            encoders=[lambda titles: np.ones((len(titles), 9))],
        )
