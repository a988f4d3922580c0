"""Tests for salted skew joins and bucketed tables."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tacit.joins import write_bucketed, skew_join
from tests.test_scale import get_physical_plan


@pytest.fixture
def plain_shuffles(configure):
    configure(
        {
            "spark.sql.adaptive.enabled": False,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
    )


@pytest.mark.parametrize("hot", ["7", "null", "-1"])
def test_skew_join_spreads_matched_and_unmatched_hot_keys_across_partitions(
    spark, plain_shuffles, hot
):
    facts_df = spark.range(30_000).selectExpr(
        "id", f"if(id % 3 = 0, {hot}, id % 2000) as key", "0 as _salt"
    )
    lookup_df = spark.range(1000).selectExpr("nullif(id, 0) as key", "id as value")
    rows = (
        skew_join(facts_df, lookup_df, "key", "id", "left")
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    values_by_key = dict(lookup_df.collect())
    assert sorted(row[:4] for row in rows) == [
        (*fact, values_by_key.get(fact.key)) for fact in facts_df.collect()
    ]
    assert max(Counter(row.task for row in rows).values()) < 30_000 / 6


@pytest.mark.parametrize("ours, theirs", [("int", "bigint"), ("bigint", "int")])
def test_skew_join_preserves_hot_key_rows_when_join_key_types_differ(
    spark, ours, theirs
):
    facts_df = spark.range(3_000).selectExpr("id", f"{ours}(7) as key")
    assert (
        skew_join(
            facts_df, spark.range(10).selectExpr(f"{theirs}(id) as key"), "key", "id"
        ).count()
        == 3_000
    )


def test_bucketed_table_aggregates_without_shuffle(spark, plain_shuffles, capsys):
    counts_df = (
        write_bucketed(spark.range(100).selectExpr("id % 10 as key"), ["key"], 4)
        .groupBy("key")
        .count()
    )
    assert "Exchange" not in get_physical_plan(counts_df, capsys)
    assert (
        sorted(counts_df.collect()) == [(key, 10) for key in range(10)]
        and spark.catalog.listTables() == []
    )
