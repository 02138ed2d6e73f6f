"""Test lookup joins and prefix sums on skewed keys."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, expr, lit, spark_partition_id

from impactband.llm import joins
from impactband.llm.ordering import with_exclusive_prefix_sum


@pytest.fixture
def uncoalesced(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "10")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.mark.parametrize("broadcast_bytes", [joins.BROADCAST_BYTES, 1000])
def test_lookup_join_avoids_skew_for_matched_and_unmatched_hot_keys(
    uncoalesced, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    join_key = expr(
        "CASE id % 4 WHEN 0 THEN 3 WHEN 1 THEN 4 WHEN 2 THEN NULL ELSE id END"
    )
    df = uncoalesced.range(0, 4000, 1, 10).withColumns(
        {"key": join_key, "value": lit("kept"), "_key0": lit(0)}
    )
    lookup_df = uncoalesced.range(0, 4000, 3).selectExpr("id AS key", "-id AS value")
    joined_df = joins.join_lookup(df, "found", col("key"), lookup_df, col("id"))
    assert (
        "SortMergeJoin" in joined_df._jdf.queryExecution().executedPlan().toString()
    ) == (broadcast_bytes == 1000)
    assert joined_df.columns == [*df.columns, "found"]

    actual = joined_df.withColumn("task", spark_partition_id()).collect()
    assert sorted(row.id for row in actual) == list(range(4000))
    assert all(
        row.found == (-row.key if row.key and row.key % 3 == 0 else None)
        for row in actual
    )
    assert max(Counter(row.task for row in actual).values()) < 500


def test_prefix_sum_accumulates_across_range_partitions(uncoalesced):
    df = uncoalesced.range(3000).selectExpr(
        "if(id % 3 = 0, id, 7) AS hot", "id", "id % 5 AS weight"
    )
    total = 0
    for row in sorted(
        with_exclusive_prefix_sum(df, "before", ["hot", "id"], col("weight")).collect()
    ):
        assert row.before == total
        total += row.weight
    assert total == 6000
