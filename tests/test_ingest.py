"""Tests for the outputs and resume behaviour of the ingest and data quality jobs."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from impactband.errors import InvalidData
from impactband.operators import keyed as keyed_operators
from impactband.plans import ingest, ingest_sql, quality, quality_sql
from impactband.schemas import PAPER_COLUMNS
from impactband.sources.tables import read_table
from tests import made_up
from tests.helpers import (
    assert_matches_sql,
    collect_by_key,
    latest_version_dir,
    read_published_csv,
    collect_rows,
    read_published_parquet,
    read_table_rows,
    write_rows,
)


def get_file_mtimes(directory: str) -> dict[Path, int]:
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


def test_citation_window_uses_last_entry_per_year(spark, tables):
    cases = {
        "plain": ([(2020, 9), (2021, 2), (2022, 3), (2023, 9)], 5),
        "twice": ([(2021, 7), (2021, 1)], 1),
        "then null": ([(2022, 7), (2022, None), (None, 4)], 0),
        "negative": ([(2021, -2)], -2),
    }
    data_dir = tables(
        raw_works=[
            made_up.work(work_id, counts=counts)
            for work_id, (counts, _) in cases.items()
        ]
    )
    actual = collect_by_key(ingest.forward_window_citations(spark, data_dir), "id")
    assert {work_id: row["cites_2yr"] for work_id, row in actual.items()} == {
        work_id: total for work_id, (_, total) in cases.items()
    }


def test_paper_table_from_json_matches_sql_and_replaces_existing_table(
    spark, odd_dir, tables, tmp_path, out_dir
):
    ingest.build_paper_table(
        spark,
        tables(raw_works=[made_up.work("old")], subfields=made_up.SUBFIELDS),
        out_dir,
    )
    read_table(spark, odd_dir, "raw_works").write.json(f"{tmp_path}/landed")
    ingest.build_paper_table(spark, odd_dir, out_dir, works_json=f"{tmp_path}/landed")
    assert_matches_sql(
        read_table(spark, out_dir, "papers"), ingest_sql.BUILD_PAPER_TABLE, odd_dir
    )


def test_stratified_pull_samples_before_filtering_untitled_works_and_resumes(
    spark, tables, out_dir
):
    works = [made_up.work(f"W{i}", title="" if i % 2 else "titled") for i in range(60)]
    works += [
        made_up.work("moved", 1, publication_year=2019),
        made_up.work("moved", 2, publication_year=2021),
    ]
    works += [
        made_up.work("late title", minute, publication_year=2019, title=title)
        for minute, title in enumerate(["", "x"])
    ]
    data_dir = tables(raw_works=works, subfields=made_up.SUBFIELDS)

    ingest.pull_stratified_sample(
        spark, data_dir, out_dir, sample_size=20, years=[2020]
    )
    initial_mtimes = get_file_mtimes(f"{out_dir}/sampled_strata")
    actual = collect_by_key(
        ingest.pull_stratified_sample(spark, data_dir, out_dir, sample_size=20),
        "year",
        "subfield_id",
    )
    assert (
        initial_mtimes.items() <= get_file_mtimes(f"{out_dir}/sampled_strata").items()
    )

    counts = {stratum: list(row.values())[2:] for stratum, row in actual.items()}
    *sampling_counts, n_written = counts.pop((2020, "s/1701"))
    assert sampling_counts == [60, 30, 20]
    assert 0 < n_written < 20
    assert (counts.pop((2019, "s/1701")), counts.pop((2021, "s/1701"))) == (
        [2, 1, 2, 1],
        [1, 0, 1, 1],
    )
    assert list(counts.values()) == [[0, 0, 0, 0]] * 12
    papers = collect_by_key(read_table(spark, out_dir, "papers"), "id")
    assert (len(papers), papers["moved"]["year"]) == (n_written + 1, 2019)


def test_partially_written_stratum_is_rewritten(spark, odd_dir, out_dir):
    partial_file = Path(out_dir, "strata/v000001/rows/stratum=2020_1701/part-0.parquet")
    partial_file.parent.mkdir(parents=True)
    # Simulate a truncated file left by a crashed run.
    partial_file.write_text("cut off")
    expected_sql = ingest_sql.PULL_STRATA.replace("1 AS written_by", "2 AS written_by")
    assert_matches_sql(
        ingest.pull_strata(spark, odd_dir, out_dir), expected_sql, odd_dir
    )
    initial_mtimes = get_file_mtimes(out_dir)
    ingest.pull_strata(spark, odd_dir, out_dir)
    assert get_file_mtimes(out_dir) == initial_mtimes


def test_invalid_responses_are_quarantined_once_with_reason(spark, odd_dir, out_dir):
    ingest.ingest_api_replies(spark, odd_dir, out_dir)
    reasons = sorted(
        (row["reply_id"], row["reason"])
        for row in read_published_parquet(f"{out_dir}/quarantined_replies")
    )
    expected = ["no_body"] + ["broken_json"] * 7 + ["no_results"] * 4
    assert reasons == [*enumerate(expected), (90, "status_500")]
    assert (
        latest_version_dir(f"{out_dir}/reply_papers") / "stratum=2020_1702"
    ).is_dir()


def test_consolidate_strata_deduplicates_in_file_name_and_row_order(
    spark, tmp_path, out_dir
):
    rows_by_file = {
        "try 1+/2020_1.parquet": [made_up.paper("W1", 1), made_up.paper("W2", 2)],
        "try 1+/2019_1.parquet": [
            made_up.paper("W2", 3, venue=None),
            made_up.paper("W2", 4),
        ],
        "other/2023_1.parquet": [made_up.paper("W2", 5)],
    }
    for name, rows in rows_by_file.items():
        write_rows(tmp_path / "pulls" / name, "papers", rows)
    actual = collect_by_key(
        ingest.consolidate_strata(spark, "", out_dir, f"{tmp_path}/pulls"),
        "pull_name",
        "id",
    )
    assert {
        key: (row["cites_2yr"], row["venue"], row["n_copies"])
        for key, row in actual.items()
    } == {
        ("try 1+", "W1"): (1, "Journal A", 1),
        ("try 1+", "W2"): (3, None, 3),
        ("other", "W2"): (5, "Journal A", 1),
    }
    assert sorted(
        row["n_rows"] for row in read_published_csv(f"{out_dir}/reports/rows_per_year")
    ) == ["1", "2"]


def test_upsert_is_idempotent_and_retains_previous_versions(spark, odd_dir, out_dir):
    first_run, second_run = (
        collect_by_key(ingest.refresh_paper_table(spark, odd_dir, out_dir), "id")
        for _ in range(2)
    )
    assert {row.pop("action") for row in first_run.values()} == {
        "inserted",
        "updated",
        "unchanged",
        "kept",
    }
    assert {row.pop("action") for row in second_run.values()} == {"unchanged", "kept"}
    assert (
        first_run
        == second_run
        == collect_by_key(read_table(spark, out_dir, "papers"), "id")
    )
    assert pq.read_table(
        f"{out_dir}/papers.parquet/v000001"
    ).to_pylist() == read_table_rows(odd_dir, "papers")


def test_validation_reports_extra_columns_and_invalid_years(
    spark, odd_dir, tmp_path, out_dir, caplog
):
    table = pq.read_table(f"{odd_dir}/stratum_rows.parquet")
    pq.write_table(
        table.append_column("remark", table["id"]), tmp_path / "stratum_rows.parquet"
    )
    actual = collect_by_key(
        quality.validate_pulls(spark, str(tmp_path), out_dir), "pull_name"
    )
    assert (
        actual["rising"]["problems"],
        actual["constant"]["passed"],
        actual[""]["skew"],
    ) == ("year_trend", True, None)
    assert "not checked: remark" in caplog.text
    year_report = read_published_csv(f"{out_dir}/reports/pull_years")
    assert {row["year"] for row in year_report if row["bad_year"] == "true"} == {
        "2018",
        "2024",
    }


def test_validation_error_lists_missing_columns(spark, odd_dir, tmp_path):
    table = pq.read_table(f"{odd_dir}/stratum_rows.parquet")
    pq.write_table(
        table.drop_columns(["venue", "cites_2yr"]), tmp_path / "stratum_rows.parquet"
    )
    with pytest.raises(InvalidData, match="lacks the columns cites_2yr, venue"):
        quality.validate_pulls(spark, str(tmp_path))


def test_quarantine_preserves_all_input_rows_with_broadcast_disabled(
    spark, odd_dir, out_dir, monkeypatch
):
    monkeypatch.setattr(keyed_operators, "BROADCAST_ROWS", 0)
    result_df = quality.quarantine_invalid_rows(spark, odd_dir, out_dir)
    assert_matches_sql(result_df, quality_sql.QUARANTINE_INVALID_ROWS, odd_dir)
    output_rows = read_published_parquet(
        f"{out_dir}/quarantined_rows"
    ) + read_published_parquet(f"{out_dir}/valid_rows")
    input_rows = read_table_rows(odd_dir, "stratum_rows")
    output_rows, input_rows = (
        sorted(repr([row[name] for name in PAPER_COLUMNS]) for row in rows)
        for rows in (output_rows, input_rows)
    )
    assert output_rows == input_rows


def test_only_valid_split_files_are_loaded(spark, odd_dir, out_dir):
    actual = collect_rows(quality.check_split_files(spark, odd_dir, out_dir))
    assert {row["file_name"] for row in actual if row["accepted"]} == {
        "good.csv",
        "moved.csv",
        "bare.csv",
    }
    assert sorted(
        tuple(row.values())
        for row in read_published_parquet(f"{out_dir}/accepted_splits")
    ) == [
        ("good.csv", "W,2", 3, "test"),
        ("good.csv", "W1", 0, "train"),
        ("moved.csv", "W3", 2, "val"),
    ]
