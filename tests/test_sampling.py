"""Tests that samples, splits and folds are correctly sized, randomized and independent of row order."""

from collections import Counter
from pathlib import Path

import numpy as np
import pytest

from impactband.errors import InvalidData, MissingColumns
from impactband.plans import splits, splits_sql
from impactband.sources.dataset import read_checked_dataset
from tests import brute_force, made_up
from tests.helpers import (
    assert_matches_sql,
    collect_by_key,
    read_published_csv,
    read_table_rows,
)


@pytest.fixture
def reversed_dir(odd_dir, tables):
    return tables(
        **{
            name: read_table_rows(odd_dir, name)[::-1]
            for name in ("papers", "frozen_split", "raw_works")
        }
    )


def test_frozen_split_is_stratified_reused_and_deterministic(
    spark, odd_dir, reversed_dir, out_dir
):
    result = collect_by_key(splits.freeze_split(spark, odd_dir, out_dir), "id")
    stratum_sizes = Counter((row["band"], row["year"]) for row in result.values())
    split_counts = Counter(
        (row["band"], row["year"], row["split"]) for row in result.values()
    )
    assert len(result) == len(read_table_rows(odd_dir, "papers"))
    for stratum, size in stratum_sizes.items():
        assert all(
            abs(split_counts[(*stratum, name)] - share * size) <= 1
            for name, share in splits.SPLIT_SHARES.items()
        )
    assert list(read_published_csv(f"{out_dir}/frozen_split.csv")[0]) == [
        "id",
        "band",
        "split",
    ]
    assert len(read_published_csv(f"{out_dir}/reports/split_balance")) == 12

    assert (
        collect_by_key(splits.freeze_split(spark, odd_dir, out_dir, seed=1), "id")
        == result
    )
    assert collect_by_key(splits.freeze_split(spark, reversed_dir), "id") == result
    loaded = collect_by_key(
        splits.load_dataset(spark, odd_dir, f"{out_dir}/frozen_split.csv"), "id"
    )
    assert {id: row["split"] for id, row in loaded.items()} == {
        id: row["split"] for id, row in result.items()
    }


def test_frozen_split_round_trips_special_ids_and_excludes_negative_targets(
    spark, tables
):
    ids = ["", " padded ", 'a,"b"', "line\nbreak", "back\\slash", "#hash", "null"]
    papers = [*map(made_up.paper, ids), made_up.paper("negative", -1)]
    assert collect_by_key(
        splits.freeze_split(spark, tables(papers=papers)), "id"
    ).keys() == set(ids)


def test_holdout_is_stratified_by_band(spark, odd_dir, reversed_dir):
    result = collect_by_key(splits.holdout_split(spark, odd_dir, test_share=0.3), "id")
    for band, size in Counter(row["band"] for row in result.values()).items():
        assert (
            abs(
                sum(
                    row["band"] == band and row["split"] == "test"
                    for row in result.values()
                )
                - 0.3 * size
            )
            <= 1
        )
    assert (
        collect_by_key(splits.holdout_split(spark, reversed_dir, test_share=0.3), "id")
        == result
    )
    assert (
        collect_by_key(
            splits.holdout_split(spark, odd_dir, test_share=0.3, seed=1), "id"
        )
        != result
    )


def test_folds_are_balanced_within_each_stratum(spark, odd_dir, reversed_dir):
    result = collect_by_key(splits.assign_folds(spark, odd_dir), "id")
    assert result.keys() == {
        row["id"] for row in brute_force.read_labelled_papers(odd_dir, "train", "val")
    }
    fold_counts = Counter(
        (row["band"], row["year"], row["fold"]) for row in result.values()
    )
    assert all(
        np.ptp([fold_counts[band, year, fold] for fold in range(1, 6)]) <= 1
        for band, year, _ in fold_counts
    )
    assert collect_by_key(splits.assign_folds(spark, reversed_dir), "id") == result


def test_sample_has_expected_size_per_stratum(spark, odd_dir, reversed_dir):
    result = collect_by_key(
        splits.sample_per_stratum(spark, odd_dir, sample_size=8), "id"
    )
    stratum_sizes = Counter(
        (row["year"], row["subfield_id"]) for row in result.values()
    )
    sample_sizes = Counter(
        (row["year"], row["subfield_id"]) for row in result.values() if row["sampled"]
    )
    assert min(stratum_sizes.values()) < 8 < max(stratum_sizes.values())
    assert sample_sizes == {
        stratum: min(size, 8) for stratum, size in stratum_sizes.items()
    }
    assert all(
        row["stratum_size"] == stratum_sizes[row["year"], row["subfield_id"]]
        for row in result.values()
    )
    assert (
        collect_by_key(
            splits.sample_per_stratum(spark, reversed_dir, sample_size=8), "id"
        )
        == result
    )


@pytest.mark.parametrize("share", [0, 1, 1.5])
def test_rejects_out_of_range_test_share(spark, odd_dir, share):
    with pytest.raises(ValueError, match="shares"):
        splits.holdout_split(spark, odd_dir, test_share=share)


def test_dataset_exposes_splits_and_warns_on_unmatched_ids(spark, tables, caplog):
    split_names = ["train"] * 6 + ["val"] * 2 + ["test"] * 2
    split = [
        {"id": f"W{i}", "band": i % 4, "split": name}
        for i, name in enumerate(split_names)
    ]
    dataset = read_checked_dataset(
        spark,
        tables(papers=made_up.make_papers_with_targets([0] * 9), frozen_split=split),
    )
    assert [
        df.count() for df in (dataset.train, dataset.val, dataset.test, dataset.dev)
    ] == [6, 2, 1, 8]
    assert "1 ids of the split have no paper" in caplog.text


def test_invalid_split_returns_no_rows_and_logs_unknown_values(spark, tables, caplog):
    split = [
        {"id": "W0", "band": 7, "split": "train"},
        {"id": "W1", "band": 0, "split": "training"},
    ]
    data_dir = tables(
        papers=made_up.make_papers_with_targets([0, 1]), frozen_split=split
    )
    assert_matches_sql(
        splits.load_dataset(spark, data_dir), splits_sql.LOAD_DATASET, data_dir
    )
    assert "band '7', split 'training'" in caplog.text


@pytest.mark.parametrize(
    "content, message",
    [
        ("id,band\nW1,0\n", "lacks the columns split"),
        ("split,id,band\ntest,W1,Low\n,W2,1\n", "band 'Low', split ''"),
    ],
)
def test_strict_load_rejects_invalid_split_files(
    spark, odd_dir, tmp_path, content, message
):
    Path(tmp_path, "split.csv").write_text(content)
    with pytest.raises(InvalidData, match=message):
        splits.load_dataset.strict(spark, odd_dir, f"{tmp_path}/split.csv")


def test_load_raises_on_missing_column(spark, odd_dir, tmp_path):
    Path(tmp_path, "split.csv").write_text("id,split\nW1,train\n")
    with pytest.raises(MissingColumns, match="band"):
        splits.load_dataset(spark, odd_dir, f"{tmp_path}/split.csv")


def test_missing_input_error_includes_file_name(spark, tables):
    with pytest.raises(FileNotFoundError, match="frozen_split.parquet does not exist"):
        splits.load_dataset(spark, tables(papers=[]))


def test_reports_all_invalid_split_values(spark, tables):
    split = [{"id": f"W{i}", "band": 0, "split": f"part {i}"} for i in range(60)]
    with pytest.raises(InvalidData, match="and 10 more; all are listed in") as exc_info:
        read_checked_dataset(spark, tables(papers=[], frozen_split=split))
    report_rows = read_published_csv(
        str(exc_info.value).split()[-1].removeprefix("file:")
    )
    assert {row["fault"] for row in report_rows} == {
        f"split 'part {i}'" for i in range(60)
    }
