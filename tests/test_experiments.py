"""Comparison tables against exact fits, and the reports and logs that they leave behind."""

from collections import Counter
from functools import partial

import numpy as np
import pytest

from impactband.errors import InvalidData, InvalidRequest
from impactband.plans import evaluation, experiments, splits
from impactband.plans.experiments import Experiment
from impactband.sources.run_log import RunLog
from tests import brute_force, made_up
from tests.helpers import (
    collect_by_key,
    read_published_csv,
    collect_rows,
    read_table_rows,
)

SMALL_FOREST_PARAMS = {"n_trees": 40}


def assert_metrics_consistent(row: dict, scored: list[dict]) -> None:
    """The scores are those of the confusion matrix, and that covers every scored paper."""
    assert (
        np.reshape(row["confusion"], (4, 4)).sum(axis=1).tolist()
        == brute_force.one_hot_bands(scored).sum(0).tolist()
    )
    assert row["accuracy"] == pytest.approx(brute_force.accuracy(row["confusion"]))
    assert row["macro_f1"] == pytest.approx(brute_force.macro_f1(row["confusion"]))


def assert_matches_reference_fit(
    row: dict, fit: brute_force.LinearFit, scored: list[dict]
) -> None:
    assert_metrics_consistent(row, scored)
    assert row["confusion"] == fit.confusion(scored).ravel().tolist()
    assert row["n_features"] == len(fit.features.names)


@pytest.fixture(scope="module")
def outcomes(spark, odd_dir, pool, tmp_path_factory):
    """For each job that compares linear models, the future of its table and output folder."""

    def run(job, out_dir: str):
        return job(spark, odd_dir, out_dir), out_dir

    jobs = [
        experiments.ablate_venue,
        experiments.ablate_title,
        experiments.compare_title_models,
        experiments.compare_text_modes,
        experiments.final_test_blocks,
        experiments.final_test_feature_sets,
        experiments.cross_validate_blocks,
        experiments.cross_validate_feature_sets,
    ]
    return {
        job: pool.submit(run, job, str(tmp_path_factory.mktemp(job.__name__)))
        for job in jobs
    }


@pytest.fixture(scope="module")
def train(odd_dir):
    return brute_force.read_labelled_papers(odd_dir, "train")


@pytest.fixture(scope="module")
def val(odd_dir):
    return brute_force.read_labelled_papers(odd_dir, "val")


@pytest.fixture(scope="module")
def held_out(odd_dir):
    return brute_force.read_labelled_papers(odd_dir, "test")


@pytest.fixture(scope="module")
def fold_confusions(spark, odd_dir, train, val):
    folds = {
        id: row["fold"]
        for id, row in collect_by_key(splits.assign_folds(spark, odd_dir), "id").items()
    }

    def of_fold(blocks: str, fold: int) -> np.ndarray:
        fit = brute_force.fit_logistic(
            blocks, [row for row in train + val if folds[row["id"]] != fold]
        )
        return fit.confusion([row for row in train + val if folds[row["id"]] == fold])

    return lambda blocks: [of_fold(blocks, fold) for fold in range(1, 6)]


def test_venue_ablation(outcomes, train, val):
    table, out_dir = outcomes[experiments.ablate_venue].result()
    found = collect_by_key(table, "features")
    assert found.keys() == {"title+meta+refs", "title+meta+refs+venue", "venue"}
    for blocks, row in found.items():
        assert (row["n_train"], row["n_val"]) == (len(train), len(val))
        assert_matches_reference_fit(row, brute_force.fit_logistic(blocks, train), val)
    assert all(
        "f1_high" in row
        for row in read_published_csv(f"{out_dir}/reports/venue_ablation")
    )
    n_venues = len(
        {"Unknown" if row["venue"] is None else row["venue"] for row in train}
    )
    assert read_published_csv(f"{out_dir}/reports/training_venues") == [
        {"n_training_venues": str(n_venues)}
    ]


def test_title_ablation(outcomes, train, val):
    table, _ = outcomes[experiments.ablate_title].result()
    found = collect_by_key(table, "features")
    assert found.keys() == {"title", "title+meta+refs", "meta+refs", "topic", "refs"}
    for blocks, row in found.items():
        assert_matches_reference_fit(row, brute_force.fit_logistic(blocks, train), val)


def test_title_models(outcomes, train, val):
    table, _ = outcomes[experiments.compare_title_models].result()
    found = collect_by_key(table, "model")
    assert_matches_reference_fit(
        found["logreg"], brute_force.fit_logistic("title", train), val
    )
    assert_matches_reference_fit(
        found["linear_svc"],
        brute_force.fit_squared_hinge("title", train, c=0.3, balanced=False),
        val,
    )
    features = brute_force.Features("title", train)
    sums = features.matrix(train).T @ brute_force.one_hot_bands(train)
    sums[:-1] = (sums[:-1] + 0.5) / (sums[:-1] + 0.5).sum(axis=0)
    assert_matches_reference_fit(
        found["multinomial_nb"], brute_force.LinearFit(features, np.log(sums), 0), val
    )


def test_text_modes(outcomes, odd_dir, train, val):
    vectors = [partial(brute_force.fit_vectors, odd_dir)]
    table, _ = outcomes[experiments.compare_text_modes].result()
    found = collect_by_key(table, "text_mode")
    modes = {
        "tfidf": brute_force.TITLE,
        "embeddings": vectors,
        "both": brute_force.TITLE + vectors,
    }
    for mode, blocks in modes.items():
        assert_matches_reference_fit(
            found[mode], brute_force.fit_logistic(blocks, train, balanced=True), val
        )


def test_final_test_of_blocks(outcomes, train, val, held_out):
    table, out_dir = outcomes[experiments.final_test_blocks].result()
    found = collect_by_key(table, "features")
    majority = found.pop("majority")
    assert_metrics_consistent(majority, held_out)
    assert majority["n_features"] == 0
    assert sum(majority["confusion"][::4]) == len(held_out)
    assert len(found) == 6
    for blocks, row in found.items():
        assert_matches_reference_fit(
            row, brute_force.fit_logistic(blocks, train + val), held_out
        )
    shares = [
        float(row["row_share"])
        for row in read_published_csv(f"{out_dir}/reports/block_confusions")
    ]
    assert (len(shares), sum(shares)) == (32, pytest.approx(8))


def test_final_test_of_feature_sets_is_logged(outcomes, spark, train, val, held_out):
    table, out_dir = outcomes[experiments.final_test_feature_sets].result()
    found = collect_by_key(table, "feature_set")
    logged = collect_by_key(RunLog(spark, out_dir).read(), "feature_set")
    always_uncited = np.outer(
        brute_force.one_hot_bands(held_out).sum(axis=0), [1, 0, 0, 0]
    )
    assert len(found) == len(logged) == 5
    for name, row in found.items():
        assert_matches_reference_fit(
            row, brute_force.fit_logistic(name, train + val), held_out
        )
        assert row["baseline_accuracy"] == pytest.approx(
            brute_force.accuracy(always_uncited)
        )
        assert row["baseline_macro_f1"] == pytest.approx(
            brute_force.macro_f1(always_uncited)
        )
        assert (logged[name]["eval_split"], logged[name]["macro_f1"]) == (
            "test",
            round(row["macro_f1"], 4),
        )
        assert None not in logged[name].values()


def test_cross_validation_of_blocks(outcomes, fold_confusions):
    table, out_dir = outcomes[experiments.cross_validate_blocks].result()
    found = collect_by_key(table, "features")
    report = {
        row["features"]: row
        for row in read_published_csv(f"{out_dir}/reports/block_cross_validation")
    }
    assert len(found) == len(report) == 6
    for blocks, row in found.items():
        scores = [
            brute_force.macro_f1(confusion) for confusion in fold_confusions(blocks)
        ]
        assert [
            float(report[blocks][f"fold_{fold}_macro_f1"])
            for fold in range(len(scores))
        ] == pytest.approx(scores)
        assert row["fold_macro_f1"] == pytest.approx(scores)
        assert (row["macro_f1_mean"], row["macro_f1_std"]) == pytest.approx(
            (np.mean(scores), np.std(scores))
        )


def test_cross_validation_of_feature_sets(outcomes, spark, train, val, fold_confusions):
    table, out_dir = outcomes[experiments.cross_validate_feature_sets].result()
    found = collect_by_key(table, "feature_set")
    for name, row in found.items():
        assert_metrics_consistent(row, train + val)
        assert row["confusion"] == sum(fold_confusions(name)).ravel().tolist()
        assert row["baseline_accuracy"] == pytest.approx(
            brute_force.one_hot_bands(train + val).mean(axis=0).max()
        )
    assert [
        row["eval_split"] for row in collect_rows(RunLog(spark, out_dir).read())
    ] == ["cv"] * 5


def test_tree_sweeps_beat_the_baseline_and_use_their_own_log(
    spark, odd_dir, out_dir, val
):
    forests = collect_rows(
        experiments.sweep_random_forest(
            spark, odd_dir, out_dir, model_options=SMALL_FOREST_PARAMS
        )
    )
    boosted = collect_rows(
        experiments.sweep_gradient_boosting(
            spark, odd_dir, out_dir, model_options={"max_rounds": 20}
        )
    )
    assert (len(forests), len(boosted)) == (5, 2)
    for row in forests + boosted:
        assert_metrics_consistent(row, val)
        assert row["macro_f1"] > (0.25 if row["feature_set"] == "B3_meta_only" else 0.5)
    assert not RunLog(spark, out_dir, "main").exists()
    report = collect_by_key(
        evaluation.model_comparison_report(spark, odd_dir, logs_dir=out_dir),
        "feature_set",
    )
    for column, rows in {"forest_val": forests, "boosting_val": boosted}.items():
        assert all(
            report[row["feature_set"]][column] == round(row["macro_f1"], 4)
            for row in rows
        )


def test_invalid_experiments_are_refused_and_the_others_run(spark, odd_dir, held_out):
    requests = [
        Experiment("B4_title_venue", "complement_nb", {"char_terms": False}),
        Experiment(
            "A3_venue_only",
            "mlp",
            model_options={"hidden_layers": [8], "max_passes": 20, "decay": 0.1},
        ),
        Experiment("B1_title_only", "multinomial_nb", {"text_mode": "both"}),
        Experiment("B1_title_only", "logreg", model_options={"depth": 3}),
        *experiments.STANDARD_EXPERIMENTS[4:],
    ]
    statuses = ["ok", "ok", "negative_features", "unknown_model_option"]
    statuses += ["negative_features", "unknown_feature_set", "unknown_model"]
    found = collect_by_key(
        experiments.run_named_experiments(spark, odd_dir, experiments=requests),
        "feature_set",
        "model",
    )
    for request, status in zip(requests, statuses, strict=True):
        row = found[request.feature_set, request.model]
        assert row["status"] == status
        if status == "ok":
            assert_metrics_consistent(row, held_out)
            assert row["macro_f1"] > 0.5
        else:
            assert set(list(row.values())[3:]) == {None}


def test_a_single_experiment_comes_with_its_baseline_and_verdict(spark, odd_dir):
    (row,) = collect_rows(
        experiments.run_experiment(spark, odd_dir, "A3_venue_only", "complement_nb")
    )
    assert row["macro_f1_lift"] == pytest.approx(
        row["macro_f1"] - row["baseline_macro_f1"]
    )
    assert row["verdict"] == "beats_baseline"
    with pytest.raises(InvalidRequest, match="choose from complement_nb, hist_gbm"):
        experiments.run_experiment(spark, odd_dir, model="guess")


def test_baselines_score_as_expected(spark, sample_dir, out_dir):
    train, val = (
        brute_force.read_labelled_papers(sample_dir, split)
        for split in ("train", "val")
    )
    train_shares, val_shares = (
        brute_force.one_hot_bands(rows).mean(axis=0) for rows in (train, val)
    )
    chances = {
        "majority": np.eye(4)[train_shares.argmax()],
        "stratified": train_shares,
        "uniform": np.full(4, 0.25),
    }
    found = collect_by_key(
        experiments.baseline_report(spark, sample_dir, out_dir), "model"
    )
    for name, row in found.items():
        slack = 1e-12 if name == "majority" else 2 / np.sqrt(len(val))
        assert_metrics_consistent(row, val)
        assert row["expected_accuracy"] == pytest.approx(chances[name] @ val_shares)
        assert row["accuracy"] == pytest.approx(row["expected_accuracy"], abs=slack)
        assert np.reshape(row["confusion"], (4, 4)).sum(axis=0) / len(
            val
        ) == pytest.approx(chances[name], abs=slack)
    assert {
        row["model"] for row in read_published_csv(f"{out_dir}/reports/baselines")
    } == chances.keys()


def test_smoke_run_on_a_sound_table(spark, sample_dir, out_dir):
    found = collect_by_key(experiments.smoke_run(spark, sample_dir, out_dir), "model")
    sizes = Counter(
        np.searchsorted([0, 2, 7], row["cites_2yr"])
        for row in read_table_rows(sample_dir, "papers")
    )
    held_out = np.reshape(found["logreg"]["confusion"], (4, 4)).sum(axis=1)
    assert held_out == pytest.approx([0.2 * sizes[band] for band in range(4)], abs=1)
    assert max(found, key=lambda name: found[name]["macro_f1"]) == "logreg"
    assert len(found) == 4
    assert len(read_published_csv(f"{out_dir}/reports/smoke_runs")) == 1


def test_smoke_run_names_every_problem(spark, tables):
    papers = [
        made_up.paper("W1", -1, year=2018),
        made_up.paper("W2", 5, cites_total=1),
        made_up.paper("W3", 9, year=2023),
    ]
    with pytest.raises(
        InvalidData, match="bad_years,negative_counts,impossible_rows,year_trend"
    ):
        experiments.smoke_run.strict(spark, tables(papers=papers))
