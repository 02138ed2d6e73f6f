"""Tests for the physical plan properties needed to scale to large inputs."""

import re

import pytest
from pyspark.sql.functions import col, desc, raise_error, spark_partition_id, when

from impactband.features.sets import get_feature_blocks
from impactband.features.space import FeatureSpace
from impactband.operators import keyed, works
from impactband.operators.ranking import with_row_number
from impactband.plans import ingest
from impactband.runtime import spread
from impactband.sources import storage
from impactband.sources.dataset import read_dataset
from impactband.sources.tables import read_table


def get_query_plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.fixture
def fixed_partitions(spark):
    """Use 16 shuffle partitions and disable AQE and auto-broadcast, which could coalesce or skip the shuffle."""
    settings = {
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name, value in original_settings.items():
        spark.conf.set(name, value)


@pytest.fixture
def skewed(spark):
    """Return a DataFrame of 20,000 rows, 90% of which share one key."""
    return spark.range(20_000).withColumn(
        "key", when(col("id") % 10 > 0, 0).otherwise(col("id"))
    )


def largest_task_share(df) -> float:
    partition_ids = df.withColumn("task", spark_partition_id()).toArrow()["task"]
    return max(partition_ids.value_counts().field("counts").to_pylist()) / len(
        partition_ids
    )


def test_row_number_distributes_skewed_group_across_partitions(
    fixed_partitions, skewed
):
    ranked_df = with_row_number(skewed, ["key"], [desc("id")], "place")
    assert largest_task_share(ranked_df) < 0.3
    hot_key_rows = sorted(ranked_df.filter("key = 0").select("place", "id").collect())
    assert hot_key_rows == list(
        enumerate(id for id in reversed(range(20_000)) if id % 10 or not id)
    )


def test_large_lookup_join_salts_hot_key(spark, fixed_partitions, skewed):
    lookup_df = spark.range(20_000).selectExpr("id AS key", "-id AS found")
    joined_df = keyed.join_lookup(
        skewed, lookup_df, ["key"], keyed.BROADCAST_ROWS + 1, salt_by=["id"]
    )
    assert largest_task_share(joined_df) < 0.2
    assert joined_df.filter("found = -key").count() == 20_000


def test_deduplication_uses_partial_aggregation_and_predicate_pushdown(
    spark, small_dir, capsys
):
    tables = (read_table(spark, small_dir, name) for name in ("raw_works", "subfields"))
    plan = get_query_plan(works.paper_table(*tables), capsys)
    assert "partial_min_by" in plan
    assert len(re.findall(r"\(\d+\) Exchange", plan)) == 1
    assert "EqualTo(type,article)" in plan


def test_unused_nested_fields_are_pruned(spark, small_dir, capsys):
    plan = get_query_plan(ingest.works_per_year(spark, small_dir), capsys)
    assert "primary_topic:struct<field:struct<id:string>>" in plan
    assert "title" not in plan


def test_feature_transform_has_no_shuffle_and_one_python_eval(spark, small_dir, capsys):
    space = FeatureSpace.fit(
        read_dataset(spark, small_dir).train, get_feature_blocks("A1_all")
    )
    plan = get_query_plan(
        space.transform(read_table(spark, small_dir, "papers")).select(
            "id", "features"
        ),
        capsys,
    )
    assert not re.search(r"\(\d+\) Exchange", plan)
    assert len(re.findall(r"\(\d+\) \w+EvalPython", plan)) == 1
    assert "cites_total" not in plan


def test_spread_repartitions_only_under_partitioned_inputs(spark, tmp_path, capsys):
    cores = spark.sparkContext.defaultParallelism
    one_file_df, many_files_df = (
        storage.publish(spark.range(0, 100, 1, n), f"{tmp_path}/a b%/{n}")
        for n in (1, cores)
    )
    assert "Exchange" in get_query_plan(spread(one_file_df, "id"), capsys)
    assert "Exchange" not in get_query_plan(spread(many_files_df, "id"), capsys)


def test_failed_write_keeps_previous_version_current(spark, out_dir):
    storage.publish(spark.range(3), out_dir)
    with pytest.raises(Exception, match="disk full"):
        storage.publish(
            spark.range(3).select(raise_error("disk full").cast("long").alias("id")),
            out_dir,
        )
    assert storage.get_current_version(spark, out_dir).number == 1
    assert storage.publish(spark.range(5), out_dir).count() == 5
