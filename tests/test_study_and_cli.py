"""End-to-end tests for the study pipeline, starting from raw records, and for the CLI."""

from pathlib import Path

import pytest

from impactband import cli
from impactband.errors import InvalidData, InvalidRequest
from impactband.plans import experiments, study
from tests import made_up
from tests.helpers import collect_by_key, read_published_parquet


def test_interrupted_study_resumes_without_rerunning_completed_steps(
    spark, sample_dir, out_dir, monkeypatch
):
    def crash(*_):
        raise RuntimeError("power cut")

    with monkeypatch.context() as patched, pytest.raises(
        RuntimeError, match="power cut"
    ):
        patched.setattr(experiments, "baseline_report", crash)
        study.reproduce_study(spark, sample_dir, out_dir, sample_size=40)
    result = collect_by_key(
        study.reproduce_study(spark, sample_dir, out_dir, sample_size=40),
        "step",
        "variant",
    )

    assert {
        len(list(step_dir.glob("v*"))) for step_dir in Path(out_dir).glob("*.parquet")
    } == {1}
    assert len(result) == 3 + 3 + 3 + 5 + 6 + 7
    assert (
        result["final_test", "title+meta+refs+venue"]["macro_f1"]
        > 0.35
        > result["final_test", "majority"]["macro_f1"]
    )
    n_written = sum(
        row["n_written"] for row in read_published_parquet(f"{out_dir}/sample.parquet")
    )
    n_papers, n_split = (
        len(read_published_parquet(f"{out_dir}/{name}.parquet"))
        for name in ("papers", "frozen_split")
    )
    assert 0.9 * n_written < n_papers == n_split <= n_written

    for changed_settings in ({"sample_size": 41}, {"sample_size": 40, "seed": 1}):
        with pytest.raises(InvalidRequest, match="other settings"):
            study.reproduce_study(spark, sample_dir, out_dir, **changed_settings)


def test_year_trend_check_can_abort_study_before_training(spark, tables, out_dir):
    works = [
        made_up.work(
            f"W{year}", publication_year=year, counts=[(year + 1, year - 2019)]
        )
        for year in range(2019, 2024)
    ]
    data_dir = tables(
        raw_works=[*works, made_up.work("impossible", cited_by_count=1)],
        subfields=made_up.SUBFIELDS,
    )
    with pytest.raises(InvalidData, match="problems: year_trend$"):
        study.reproduce_study.strict(spark, data_dir, out_dir, stop_on_problems=True)
    assert [
        row["id"] for row in read_published_parquet(f"{out_dir}/set_aside.parquet")
    ] == ["impossible"]


def test_cli_options_match_job_parameters():
    parse = cli.build_parser().parse_args
    options = parse(
        [
            "run_experiment",
            "data",
            "--model",
            "mlp",
            "--model-options",
            '{"max_passes": 5}',
        ]
    )
    assert (options.model, options.model_options, "feature_set" in options) == (
        "mlp",
        {"max_passes": 5},
        False,
    )
    assert parse(["fit_quantile_bands", "data", "--n-bands", "3", "5"]).n_bands == [
        3,
        5,
    ]
    assert parse(["tfidf_word", "data", "--no-strip-accents"]).strip_accents is False
    assert "reproduce_study" in cli.build_parser().format_help()


def test_cli_writes_and_prints_job_result(spark, small_dir, out_dir, capsys):
    assert (
        cli.main(["top_venues", small_dir, "--out-dir", out_dir, "--n-venues", "2"])
        == 0
    )
    assert [
        row["place"] for row in read_published_parquet(f"{out_dir}/results/top_venues")
    ] == [1, 2]
    assert "n_papers" in capsys.readouterr().out


def test_cli_returns_nonzero_exit_code_on_invalid_input(spark, tables, out_dir):
    assert (
        cli.main(
            [
                "smoke_run",
                tables(papers=[made_up.paper("W1", year=1999)]),
                "--out-dir",
                out_dir,
            ]
        )
        == 1
    )
    assert cli.main(["profile_columns", out_dir]) == 1


def test_long_text_is_truncated_in_stdout_but_stored_in_full(
    spark, tables, out_dir, capsys
):
    title = "0123456789" * 20
    data_dir = tables(
        raw_works=[made_up.work("W1", title=title)], subfields=made_up.SUBFIELDS
    )
    assert cli.main(["build_paper_table", data_dir, "--out-dir", out_dir]) == 0
    assert f"|{title[:57]}...|" in capsys.readouterr().out
    assert [
        row["title"]
        for row in read_published_parquet(f"{out_dir}/results/build_paper_table")
    ] == [title]
