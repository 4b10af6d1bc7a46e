"""Test that skew-aware joins match regular joins and split a hot key holding a third of the rows across tasks."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from roamlake.operators.sets import find_common_items
from roamlake.operators.skew import lookup_join, pair_join
from roamlake.scratch import materialize
from tests.compare import assert_same_table

NUM_PARTITIONS = 16


@pytest.fixture(autouse=True)
def many_tasks(configure, no_broadcasts):
    configure(
        {
            "spark.sql.shuffle.partitions": str(NUM_PARTITIONS),
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


def make_skewed_df(spark, num_rows: int, id_col: str = "id"):
    return spark.range(num_rows).selectExpr(
        "if(id % 3 = 0, 0, id % 1000) AS key", f"id AS {id_col}"
    )


def largest_partition_fraction(df) -> float:
    partition_sizes = [
        size for _, size in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join(spark, how):
    skewed_df = make_skewed_df(spark, 30_000)
    lookup_df = spark.range(500).selectExpr("id AS key", "-id AS value")
    joined_df = lookup_join(skewed_df, lookup_df, ["key"], how, part_rows=200)
    assert_same_table(joined_df, skewed_df.join(lookup_df, "key", how))
    assert largest_partition_fraction(joined_df) < 2.5 / NUM_PARTITIONS


def test_pair_join(spark):
    left_df = make_skewed_df(spark, 1_800)
    right_df = make_skewed_df(spark, 1_500, "other_id")
    joined_df = pair_join(left_df, right_df, ["key"], part_rows=50)
    assert_same_table(joined_df, left_df.join(right_df, "key"))
    assert largest_partition_fraction(joined_df) < 2.5 / NUM_PARTITIONS


def test_set_intersection_splits_hot_key_in_every_join(spark, configure, capsys):
    configure(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        }
    )
    pairs = spark.range(1, 20_000, numPartitions=8).selectExpr(
        "if(id % 2 = 0, 0, id) AS a", "id - a AS b"
    )
    members = materialize(spark.range(20_000).selectExpr("id AS owner", "7 AS item"))
    common_items = find_common_items(pairs, ["a", "b"], members, "owner")
    assert len(common_items.collect()) == 19_999
    common_items.explain()
    assert capsys.readouterr().out.partition("Initial Plan")[0].count("skew=true") == 4
