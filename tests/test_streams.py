"""Tests that streams reach the same final state regardless of input order, batching and restarts."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from impactband.plans import streams, streams_sql
from impactband.runtime import create_local_df
from impactband.sources import storage
from impactband.streaming import monitors
from impactband.streaming.landing import run_stream, replay_table
from impactband.streaming.merged_table import MergedTable
from tests import made_up
from tests.helpers import (
    assert_matches_sql,
    read_published_parquet,
    read_table_rows,
    write_rows,
)

STREAMS = {
    "api_replies": (streams.stream_ingest_replies, streams_sql.STREAM_INGEST_REPLIES),
    "raw_works": (streams.stream_upsert_works, streams_sql.STREAM_UPSERT_WORKS),
    "stratum_rows": (streams.stream_year_monitor, streams_sql.STREAM_YEAR_MONITOR),
    "predictions": (streams.stream_run_scores, streams_sql.STREAM_RUN_SCORES),
}


@pytest.mark.parametrize("table", STREAMS)
def test_restarted_stream_processes_new_files(spark, odd_dir, tables, out_dir, table):
    job, reference_sql = STREAMS[table]
    data_dir = tables(subfields=made_up.SUBFIELDS)
    rows = read_table_rows(odd_dir, table)
    random.Random(1).shuffle(rows)
    for file_index in range(2):
        write_rows(
            f"{data_dir}/{table}.parquet/{file_index}.parquet",
            table,
            rows[file_index::2],
        )
        assert_matches_sql(job(spark, data_dir, out_dir), reference_sql, data_dir)


def test_batch_replay_after_crash_is_idempotent(spark, odd_dir, out_dir, monkeypatch):
    def crash(*_):
        raise RuntimeError("power cut between merging and publishing")

    with monkeypatch.context() as patched, pytest.raises(Exception, match="power cut"):
        patched.setattr(monitors, "publish", crash)
        streams.stream_run_scores(spark, odd_dir, out_dir)
    assert_matches_sql(
        streams.stream_run_scores(spark, odd_dir, out_dir),
        streams_sql.STREAM_RUN_SCORES,
        odd_dir,
    )
    assert (
        len(
            list(
                storage.iter_published_versions(
                    spark, f"{out_dir}/streams/runs/figures"
                )
            )
        )
        == 3
    )


def test_merge_write_amplification_is_logarithmic(spark, out_dir):
    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("n").alias("n"))

    def open_table():
        return MergedTable(spark, out_dir, schema, sum_by_key, fan_in=2)

    schema = StructType.fromDDL("key string, n bigint")
    n_written = 0
    table = open_table()
    assert table.read().count() == 0
    for batch_id in range(17):
        batch_df = create_local_df(spark, [("hot", 1), (f"key {batch_id}", 10)], schema)
        table.merge(batch_df, batch_id)
        n_written += sum(row["key"] != "hot" for row in read_published_parquet(out_dir))
        if batch_id == 2:
            table = open_table()
            table.merge(batch_df, batch_id)
    assert dict(table.read().collect()) == {"hot": 17} | {
        f"key {batch_id}": 10 for batch_id in range(17)
    }
    assert n_written == 17 + 4 * 8
    # The second MergedTable instance must not delete versions left by the first.
    assert [
        version.number for version in storage.iter_published_versions(spark, out_dir)
    ] == [17, 16, 3, 2]


def test_stream_started_on_one_file_reads_later_burst_in_one_batch(spark, tmp_path):
    def write_input_file(index: int) -> None:
        write_rows(
            f"{tmp_path}/raw_works.parquet/{index}.parquet",
            "raw_works",
            [made_up.work(f"W{index}")],
        )

    write_input_file(0)
    stream_df = replay_table(spark, str(tmp_path), "raw_works", f"{tmp_path}/out")
    batch_sizes = []
    for burst in ([], range(1, 21)):
        for index in burst:
            write_input_file(index)
        run_stream(
            stream_df.writeStream.foreachBatch(
                lambda df, _: batch_sizes.append(df.count())
            ),
            f"{tmp_path}/checkpoint",
        )
    assert batch_sizes == [1, 20]


def test_resumed_stream_reads_rows_added_to_single_file(spark, tables, out_dir):
    works = [made_up.work(f"W{i}") for i in range(2)]
    data_dir = tables()
    for n_works in (0, 1, 1, 2):
        write_rows(f"{data_dir}/raw_works.parquet", "raw_works", works[:n_works])
        assert streams.stream_upsert_works(spark, data_dir, out_dir).count() == n_works


def test_lists_version_numbers_beyond_six_digits(spark, tmp_path):
    (tmp_path / "v999999").mkdir()
    for _ in range(2):
        with storage.new_version(spark, str(tmp_path)):
            pass
    assert [
        version.number
        for version in storage.iter_published_versions(spark, str(tmp_path))
    ] == [1_000_001, 1_000_000]
