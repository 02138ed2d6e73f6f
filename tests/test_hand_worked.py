"""Tests for reports on small synthetic datasets with hand-computed expected results."""

import json
import math

import pytest

from impactband.plans import evaluation, ingest, profile, splits
from tests import made_up
from tests.helpers import read_published_csv
from tests.made_up import SUBFIELDS, paper, work


def result(job, spark, data_dir, *args) -> list[tuple]:
    return sorted(map(tuple, job(spark, data_dir, *args).collect()))


def make_reply(reply_id: int, body: str | list | None, **overrides) -> dict:
    defaults = {
        "year": 2020,
        "subfield_id": "s/1701",
        "page": 1,
        "attempt": 1,
        "status": 200,
        "fetched_at": made_up.START,
    }
    body_text = (
        json.dumps({"results": body}, default=str) if isinstance(body, list) else body
    )
    return {"reply_id": reply_id, "body": body_text, **defaults, **overrides}


def make_prediction_rows(run_id: int, *rows: tuple) -> list[dict]:
    return [
        {"run_id": run_id, **dict(zip(("id", "y_true", "y_pred", "fold"), row))}
        for row in rows
    ]


def test_work_counts_use_latest_record_per_work(spark, tables):
    works = [
        work("moved", publication_year=2019),
        work("moved", minute=1, subfield="s/1702", publication_year=2021),
        work("untitled", title=None),
        work("german", language="de"),
        work("outside", subfield="s/11701"),
    ]
    data_dir = tables(raw_works=works + works[2:3], subfields=SUBFIELDS)
    assert result(ingest.works_per_year, spark, data_dir) == [
        (2019, 0),
        (2020, 1),
        (2021, 1),
        (2022, 0),
        (2023, 0),
    ]
    assert result(ingest.list_subfields, spark, data_dir) == [
        ("1703", "1703", "Unused", 70, 1, 0),
        ("s/1701", "1701", "Alpha", 50, 2, 2),
        ("s/1702", "1702", "Beta", 50, 3, 1),
    ]


def test_reports_pull_progress_and_stratum_purity(spark, tables):
    responses = [
        make_reply(1, None, status=429),
        make_reply(
            2,
            [
                work("a"),
                work("a"),
                work("b", subfield="s/1702"),
                work("c", primary_topic=None),
            ],
            attempt=2,
        ),
        make_reply(3, [], page=5),
        make_reply(4, '{"results": [', year=2021),
    ]
    data_dir = tables(api_replies=responses + responses[1:2], subfields=SUBFIELDS)
    progress = result(ingest.pull_progress, spark, data_dir)
    assert len(progress) == 15
    assert [row for row in progress if row[2:] != (0, 0, 0, 0, "not_started")] == [
        (2020, "s/1701", 3, 1, 2, 0, "done"),
        (2021, "s/1701", 1, 0, 1, 1, "failed"),
    ]
    assert result(ingest.check_stratum_purity, spark, data_dir) == [
        ("s/1701", "(none)", "(none)", 1, False),
        ("s/1701", "Alpha", "Study", 2, True),
        ("s/1701", "Beta", "Study", 1, False),
    ]


def test_response_parsing_rejects_trailing_text_but_tolerates_non_object_elements(
    spark, tables
):
    # The response bodies are intentionally malformed.
    bodies = [
        '{"results":[{"id":"closed early","title":"t"}]},1] junk',
        '{"results":[{"id":"before a number","title":"t"},7]}',
        '{"results":["text",[1],null,true,{"id":"after others","title":"t"}]}',
    ]
    data_dir = tables(
        api_replies=[
            make_reply(reply_id, body) for reply_id, body in enumerate(bodies)
        ],
        subfields=SUBFIELDS,
    )
    papers = ingest.ingest_api_replies(spark, data_dir).collect()
    assert {row.id for row in papers} == {"after others", "before a number"}
    assert result(ingest.check_stratum_purity, spark, data_dir) == [
        ("s/1701", "(none)", "(none)", 7, False)
    ]


def test_predictions_are_aligned_with_split_and_scored_per_class(
    spark, tables, out_dir
):
    split_rows = [
        {"id": paper_id, "band": 1, "split": name}
        for paper_id, name in zip("abcd", ("val", "val", "val", "train"))
    ]
    runs = [
        {"run_id": run_id, "eval_split": name}
        for run_id, name in enumerate(("val", "cv", "other"), 1)
    ]
    rows = make_prediction_rows(
        1,
        ("a", "Low", "Low"),
        ("a", "Low", "Low"),
        ("b", "High", "Low"),
        ("x", "Low", "unknown"),
    )
    data_dir = tables(predictions=rows, model_runs=runs, frozen_split=split_rows)
    alignment = result(evaluation.align_predictions, spark, data_dir)
    assert alignment == [(1, 3, 3, 1, 1, 1, False), (2, 4, 0, 4, 0, 0, False)]
    assert result(evaluation.per_class_report, spark, data_dir) == [
        (1, "High", 1, 0, 0, 0, 0, 0),
        (1, "Low", 2, 2, 1, 0.5, 0.5, 0.5),
        (1, "Medium", 0, 0, 0, 0, 0, 0),
        (1, "Uncited", 0, 0, 0, 0, 0, 0),
    ]
    evaluation.confusion_matrices(spark, data_dir, out_dir)
    pred_low_counts = {
        row["y_true"]: row["pred_low"]
        for row in read_published_csv(f"{out_dir}/reports/confusion_matrices")
    }
    assert pred_low_counts == {"Uncited": "0", "Low": "1", "Medium": "0", "High": "1"}


def test_fold_scores_are_averaged_and_pooled(spark, tables):
    # Per-class F1 is 1 and 1 in fold 0, 2/3 and 0 in fold 1, and 4/5 and 2/3 when pooled.
    rows = [
        ("a", "Low", "Low", 0),
        ("b", "High", "High", 0),
        ("c", "Low", "Low", 1),
        ("d", "High", "Low", 1),
    ]
    data_dir = tables(
        predictions=make_prediction_rows(1, *rows, ("e", "Low", "High"))
        + make_prediction_rows(2, ("a", "Low", "Low"))
    )
    (summary,) = result(evaluation.fold_score_summary, spark, data_dir)
    assert summary == pytest.approx((1, 4, 2, 2 / 3, 1 / 3, 11 / 15))


def test_verdicts_at_threshold_boundaries(spark, tables):
    expected_verdicts = {
        (0.3, 0.12): "no_better",
        (math.nan, math.nan): "no_better",
        (0.3, 0.1201): "macro_only",
        (0.3001, 0.12): "accuracy_only",
        (0.3199, 0.1499): "marginal",
        (0.32, 0.13): "beats_baseline",
        (0.31, 0.15): "beats_baseline",
    }
    log_entries = [
        {
            "entry_id": entry_id,
            "accuracy": accuracy,
            "macro_f1": f1,
            "baseline_accuracy": 0.3,
            "baseline_macro_f1": 0.1,
        }
        for entry_id, (accuracy, f1) in enumerate(expected_verdicts)
    ]
    assert [
        row[-1]
        for row in result(evaluation.run_verdicts, spark, tables(run_log=log_entries))
    ] == list(expected_verdicts.values())


def test_band_agreement_compares_frozen_and_current_bands(spark, tables):
    split_rows = [
        {"id": f"W{i}", "band": band, "split": "train"}
        for i, band in enumerate([0, 1, 1, 9, 0, 3])
    ]
    data_dir = tables(
        papers=made_up.make_papers_with_targets([0, 2, 3, 8, -1]),
        frozen_split=split_rows,
    )
    cells = result(splits.band_agreement, spark, data_dir)
    assert cells == [(0, 0, 1, 0.5), (1, 1, 1, 0.5), (1, 2, 1, 0.5), (9, 3, 1, 0.5)]


def test_profiles_columns_and_target_distribution(spark, tables):
    papers = [
        paper("a", 0, venue=None),
        paper("b", 1, venue=""),
        paper("c", 2),
        paper("d", 397),
    ]
    data_dir = tables(papers=[*papers, paper("e", -3, year=1999)])
    stats = {
        name: counts
        for name, *counts in result(profile.profile_columns, spark, data_dir)
    }
    assert (len(stats), stats["venue"], stats["year"], stats["id"]) == (
        9,
        [5, 1, 2],
        [5, 0, 2],
        [5, 0, 5],
    )
    assert result(profile.target_by_year, spark, data_dir) == [
        (1999, 1, -3, -3, 0),
        (2020, 4, 1.5, 100, 0.25),
    ]

    bins = result(profile.target_histograms, spark, data_dir)
    bin_assignments = [
        (name, bin_index)
        for name, bin_index, _, _, n_papers in bins
        for _ in range(n_papers)
    ]
    assert len(bins) == 90
    assert bin_assignments == [("clipped", n) for n in (0, 0, 1, 49)] + [
        ("log", n) for n in (0, 4, 7, 39)
    ]
