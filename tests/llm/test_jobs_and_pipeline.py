"""Test jobs and stages on empty tables and extra columns, and the pipeline end to end on known cases."""

import random
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from impactband.llm import joins, queries
from impactband.llm.stages import limit_arrow_batches
from impactband.llm.tables import read_corpus_table
from impactband.runtime import create_local_df
from impactband.sources import storage
from tests.helpers import read_published_parquet
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    in_order,
    make_edge_case_rows,
    generate_text,
)

JOBS = [
    queries.token_ids,
    queries.token_counts,
    queries.balanced_shards,
    queries.language_model_scores,
    queries.benchmark_contamination,
    queries.simhash_groups,
    queries.personal_data_surrogates,
    queries.warc_round_trip,
    queries.quality_verdicts,
    queries.packed_pieces,
    corpus_pipeline.run,
]
CONFLICTING_COLUMNS = """key value count group row size point shard slot n_tokens n_words kept clean_text contaminated fingerprint
    hashes n_entities held_out score length offset ids payload place _key0 _found0 _metadata with.dot""".split()


def with_clashing_columns(table):
    return table.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS))


@pytest.fixture(scope="module")
def results(spark, pool, corpus_dir, write_corpus, tmp_path_factory):
    """Submit every job on three corpora and return the (dtypes, rows) futures and the stage output directories."""
    corpora = {
        "odd": corpus_dir,
        "empty": write_corpus([]),
        "wide": write_corpus(make_edge_case_rows(), with_clashing_columns),
    }
    stage_dirs = {name: str(tmp_path_factory.mktemp("stages")) for name in corpora}

    def run_job(job, name):
        result_df = job(
            spark,
            corpora[name],
            *([stage_dirs[name]] if job is corpus_pipeline.run else []),
        )
        return result_df.dtypes, in_order(result_df.collect())

    return {
        (job, name): pool.submit(run_job, job, name)
        for job in reversed(JOBS)
        for name in corpora
    }, stage_dirs


@pytest.mark.parametrize("job", JOBS)
def test_empty_input_returns_no_rows_with_same_schema(results, job):
    futures, _ = results
    assert futures[job, "empty"].result() == (futures[job, "odd"].result()[0], [])


@pytest.mark.parametrize("job", JOBS)
def test_extra_columns_do_not_affect_output(results, job):
    futures, _ = results
    assert futures[job, "wide"].result() == futures[job, "odd"].result()


@pytest.mark.parametrize("stage", [name for name, _ in corpus_pipeline.STAGES[:-1]])
def test_stages_preserve_input_columns(results, stage):
    futures, stage_dirs = results
    futures[corpus_pipeline.run, "wide"].result()
    for row in read_published_parquet(f"{stage_dirs['wide']}/{stage}"):
        assert list(row) == [
            "doc_id",
            "text",
            "lang",
            "source",
            "n_chars",
            *CONFLICTING_COLUMNS,
        ]
        assert [
            row[name] for name in CONFLICTING_COLUMNS
        ] == CONFLICTING_COLUMNS and row["n_chars"] == len(row["text"])


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[1:]])
def test_downstream_stages_handle_unfiltered_edge_case_rows(spark, corpus_dir, stage):
    output_ids = {
        row.doc_id
        for row in stage(
            spark, read_corpus_table(spark, corpus_dir), corpus_dir
        ).collect()
    }
    assert (
        None in output_ids
        and len(output_ids) > 60
        and output_ids <= {doc_id for doc_id, *_ in make_edge_case_rows()}
    )


@pytest.mark.parametrize(
    ("stage", "n_python_steps"),
    list(zip(dict(corpus_pipeline.STAGES).values(), [1, 0, 1, 0])),
)
def test_stages_scan_text_once_and_broadcast_small_lookups(
    spark, small_dir, stage, n_python_steps
):
    result_df = stage(
        spark, spark.read.parquet(f"{small_dir}/documents.parquet"), small_dir
    )
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert (plan.count("text:string"), plan.count("ArrowEvalPython")) == (
        1,
        n_python_steps,
    )
    assert plan.count("Exchange") == plan.count("BroadcastExchange")


@pytest.mark.parametrize("broadcast_bytes", [joins.BROADCAST_BYTES, 0])
def test_packed_token_ids_reflect_every_stage(
    spark, tmp_path, library_ids, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(18)
    clean_texts = [generate_text(rng, 80) for _ in range(15)]
    item = generate_text(rng, 30)
    long_text = generate_text(rng, 3000)
    texts = {
        doc_id: f"{text}\nFollow us for more" for doc_id, text in enumerate(clean_texts)
    }
    texts |= {
        20: "too short",
        21: None,
        22: "again and again " * 20,
        23: f"{generate_text(rng, 18)}\nFollow us for more",
    }
    texts |= {
        30: long_text,
        31: long_text,
        32: f"{long_text} more",
        40: f"{generate_text(rng, 50)} {item}",
    }
    # The email address is synthetic.
    texts[50] = f"{generate_text(rng, 40)} someone@site.example"
    rows = [(doc_id, text, "en", "host", 0) for doc_id, text in texts.items()]
    create_local_df(spark, rows + rows[:2], DOCUMENTS_SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    create_local_df(spark, [(1, item)], "item_id long, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )

    chunks = (
        corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out")
        .orderBy("doc_id", "piece")
        .collect()
    )
    stage_outputs = [
        read_published_parquet(f"{tmp_path}/out/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert [
        sorted(row["doc_id"] for row in output if row["doc_id"] >= 15)
        for output in stage_outputs
    ] == [
        [30, 31, 32, 40, 50],
        [30, 40, 50],
        [30, 50],
        [30, 50],
    ]
    *unchanged, masked = (
        text
        for _, text in sorted((row["doc_id"], row["text"]) for row in stage_outputs[-1])
    )
    assert (
        unchanged == [*clean_texts, long_text]
        and "someone" not in masked
        and "@" in masked
    )
    expected = [
        token
        for text in [*unchanged, masked]
        for token in library_ids["byte_bpe_50k.json"](text) + [0]
    ]
    assert (
        np.frombuffer(b"".join(row.ids for row in chunks), "<u4").tolist() == expected
    )


def test_arrow_batch_limit_respects_explicit_config(spark):
    session = spark.newSession()
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    limit_arrow_batches(session)
    assert int(session.conf.get(config_key)) < 4 * 2**20
    session.conf.set(config_key, "9m")
    limit_arrow_batches(session)
    assert session.conf.get(config_key) == "9m"


def test_job_leaves_only_output_in_shared_dir(spark, corpus_dir, results):
    for future in results[0].values():
        future.result()
    shared_dir = Path(storage.get_shared_dir(spark).removeprefix("file:"))
    existing = set(shared_dir.iterdir())
    queries.token_ids(spark, corpus_dir)
    assert [
        child.name
        for new_dir in set(shared_dir.iterdir()) - existing
        for child in new_dir.iterdir()
    ] == ["tokens"]
