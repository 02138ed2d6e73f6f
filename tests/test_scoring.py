"""Tests for training and loading saved models, and for batch and streaming scoring."""

import re
from collections import defaultdict

import numpy as np
import pytest

from impactband.plans import scoring, streams
from impactband.settings import BAND_LABELS
from impactband.sources.run_log import RunLog
from tests import brute_force, made_up
from tests.helpers import (
    band_scores,
    collect_by_key,
    collect_rows,
    read_published_parquet,
    read_table_rows,
    write_rows,
)

TOLERANCE = 1e-3
BAND_RANGES = dict(zip(BAND_LABELS, ["0", "1-2", "3-7", "8+"]))


@pytest.fixture(scope="module")
def trained(spark, odd_dir, tmp_path_factory):
    """Run both training jobs and return their output directory and test predictions."""
    out_dir = str(tmp_path_factory.mktemp("trained"))
    jobs = {
        "title": scoring.train_title_model,
        "venue": scoring.train_title_venue_model,
    }
    return out_dir, {
        name: collect_by_key(job(spark, odd_dir, out_dir), "id")
        for name, job in jobs.items()
    }


@pytest.fixture(scope="module")
def models_dir(trained):
    return f"{trained[0]}/models"


@pytest.fixture(scope="module")
def exact(odd_dir):
    dev = brute_force.read_labelled_papers(odd_dir, "train", "val")
    return {
        "title": brute_force.fit_logistic("B1_title_only", dev),
        "venue": brute_force.fit_logistic("B4_title_venue", dev),
    }


@pytest.fixture(scope="module")
def requests(odd_dir):
    """Return deduplicated requests keyed by ID, with "Unknown venue" mapped to None."""
    rows = read_table_rows(odd_dir, "title_requests")
    return {
        row["request_id"]: row
        | ({"venue": None} if row["venue"] == "Unknown venue" else {})
        for row in rows
    }


def has_blank_title(request: dict) -> bool:
    return not (request["title"] or "").strip()


def assert_prediction_matches(
    row: dict, name: str, reference_model: brute_force.LinearFit, request: dict
) -> None:
    (expected_probs,) = reference_model.probabilities([request])
    expected = (
        BAND_LABELS[expected_probs.argmax()],
        pytest.approx(expected_probs.max(), abs=TOLERANCE),
    )
    assert (row[f"{name}_label"], row[f"{name}_confidence"]) == (
        (None, None) if has_blank_title(request) else expected
    )


@pytest.mark.parametrize(
    "name, log_name", [("title", "main"), ("venue", "title_venue")]
)
def test_reloaded_models_match_reference_and_are_logged(
    spark, odd_dir, trained, exact, name, log_name
):
    out_dir, predictions = trained
    test_rows = brute_force.read_labelled_papers(odd_dir, "test")
    actual_probs = np.array(
        [band_scores(predictions[name][row["id"]], "p") for row in test_rows]
    )
    assert actual_probs == pytest.approx(
        exact[name].probabilities(test_rows), abs=TOLERANCE
    )
    (log_entry,) = collect_rows(RunLog(spark, out_dir, log_name).read())
    assert log_entry["accuracy"] == round(
        brute_force.accuracy(exact[name].confusion(test_rows)), 4
    )


def test_venue_bundle_lists_most_frequent_training_venues(
    spark, odd_dir, trained, models_dir
):
    top_venues = tuple(
        row["venue"]
        for _, row in sorted(
            collect_by_key(scoring.top_venues(spark, odd_dir), "place").items()
        )
    )
    bundle = scoring.VENUE_MODEL.load(spark, models_dir)
    assert (bundle.venues, bundle.feature_set, bundle.banding.edges) == (
        top_venues,
        "B4_title_venue",
        (0, 2, 7),
    )
    for row in brute_force.read_labelled_papers(odd_dir, "test"):
        assert trained[1]["venue"][row["id"]]["venue_listed"] is (
            row["venue"] in top_venues
        )


@pytest.mark.parametrize(
    "name, job",
    [("title", scoring.score_titles), ("venue", scoring.score_titles_with_venue)],
)
def test_scoring_returns_probabilities_by_band_name(
    spark, odd_dir, models_dir, exact, requests, name, job
):
    result = collect_by_key(job(spark, odd_dir, models_dir=models_dir), "request_id")
    assert result.keys() == requests.keys()
    for request_id, row in result.items():
        request = requests[request_id]
        assert row.get("venue_used", request["venue"]) == request["venue"]
        if has_blank_title(request):
            assert row["status"] == "blank_title"
            assert {row["label"], row.get("description"), *band_scores(row, "p")} == {
                None
            }
            continue
        (expected_probs,) = exact[name].probabilities([request])
        assert band_scores(row, "p") == pytest.approx(expected_probs, abs=TOLERANCE)
        assert (row["status"], row["label"]) == (
            "ok",
            BAND_LABELS[expected_probs.argmax()],
        )
        assert (
            name == "venue"
            or row["description"]
            == f"{BAND_RANGES[row['label']]} citations in the first two years"
        )


def test_missing_venue_model_does_not_block_title_scoring(
    spark, odd_dir, models_dir, exact, requests
):
    result = collect_by_key(
        scoring.score_both_models(spark, odd_dir, models_dir=models_dir),
        "available",
        "request_id",
    )
    assert len(result) == 2 * len(requests)
    for request_id, request in requests.items():
        both_models = result["both", request_id]
        title_only = result["title_only", request_id]
        for name in exact:
            assert_prediction_matches(both_models, name, exact[name], request)
        missing_venue_fields = {
            "venue_status": "model_missing",
            "venue_label": None,
            "venue_confidence": None,
        }
        assert title_only == both_models | missing_venue_fields | {
            "available": "title_only"
        }


def test_missing_bundles(spark, odd_dir, out_dir):
    with pytest.raises(FileNotFoundError, match="no model bundle"):
        scoring.score_titles(spark, odd_dir, models_dir=out_dir)
    rows = collect_rows(scoring.score_both_models(spark, odd_dir, models_dir=out_dir))
    assert {(row["title_status"], row["venue_status"]) for row in rows} == {
        ("model_missing", "model_missing")
    }


def test_explanations_list_top_contributing_terms(
    spark, odd_dir, models_dir, exact, requests
):
    rows_by_request = defaultdict(list)
    model = exact["title"]
    explanations = collect_by_key(
        scoring.explain_title_scores(spark, odd_dir, models_dir=models_dir),
        "request_id",
        "place",
    )
    for (request_id, _), row in sorted(explanations.items()):
        rows_by_request[request_id].append(row)
    assert rows_by_request.keys() == {
        request_id
        for request_id, request in requests.items()
        if not has_blank_title(request)
    }
    for request_id, rows in rows_by_request.items():
        weights, band = (
            model.features.of(requests[request_id]),
            model.margins([requests[request_id]]).argmax(),
        )
        expected = {
            name: weight * model.coefficients[model.features.index[name], band]
            for name, weight in weights.items()
        }
        assert {(row["label"], row["n_known"]) for row in rows} == {
            (BAND_LABELS[band], len(weights))
        }
        if not weights:
            assert [
                (row["place"], row["term"], row["contribution"]) for row in rows
            ] == [(0, None, None)]
            continue
        contributions = pytest.approx(
            [row["contribution"] for row in rows], abs=TOLERANCE
        )
        assert [row["place"] for row in rows] == list(range(1, len(rows) + 1))
        assert sorted(expected.values(), reverse=True)[:8] == contributions
        assert [
            expected[f"{row['block']}__{row['term']}"] for row in rows
        ] == contributions


def test_explanations_are_formatted_as_text(spark, tables, models_dir):
    data_dir = tables(
        title_requests=[
            made_up.make_request(1, "Benchmark"),
            made_up.make_request(2, "qqq"),
        ]
    )
    result = collect_by_key(
        scoring.describe_title_scores(
            spark, data_dir, models_dir=models_dir, n_terms=2
        ),
        "request_id",
    )
    assert result[1]["label"] == "High"
    assert re.fullmatch(
        r"'benchmark' \+\d\.\d{3}, '.+' \+\d\.\d{3}", result[1]["explanation"]
    )
    assert result[2]["explanation"].startswith("no known terms")


def test_rejected_requests_are_quarantined(spark, odd_dir, out_dir, requests):
    scoring.screen_title_requests(spark, odd_dir, out_dir)
    rejected = sorted(
        (row["request_id"], row["reason"])
        for row in read_published_parquet(f"{out_dir}/rejected_requests")
    )
    assert rejected == [
        (request_id, "blank_title")
        for request_id in sorted(requests)
        if has_blank_title(requests[request_id])
    ]


def test_restarted_stream_scores_each_request_once(
    spark, tmp_path, out_dir, models_dir, exact
):
    first_batch = [
        made_up.make_request(1, "Deep benchmark", "Tier 3"),
        made_up.make_request(2, " "),
    ]
    second_batch = [made_up.make_request(0, "minor erratum", "Nowhere"), first_batch[0]]
    for i, batch in enumerate([first_batch + first_batch, second_batch]):
        write_rows(
            f"{tmp_path}/title_requests.parquet/{i}.parquet", "title_requests", batch
        )
        result = collect_by_key(
            streams.stream_score_requests(spark, str(tmp_path), out_dir, models_dir),
            "request_id",
        )
        assert len(result) == 2 + i
    for request in first_batch + second_batch:
        row = result[request["request_id"]]
        assert (row["requested_at"], row["status"] == "ok") == (
            request["requested_at"],
            not has_blank_title(request),
        )
        for name in exact:
            assert_prediction_matches(row, name, exact[name], request)
