"""Tests comparing skew-resistant joins with plain joins when one key holds a third of the rows."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tillroll.operators.joins import salted_join, anti_join

N_ROWS = 6_000


@pytest.fixture
def sides(spark):
    """Return a skewed DataFrame (hot keys 7, null, 9) and a lookup with 7 twice and no null or 9."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "16")
    key_expr = "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 9 = 1 THEN NULL WHEN id % 9 = 2 THEN 9 ELSE id END"
    skewed_df = session.range(N_ROWS, numPartitions=16).selectExpr(
        "id", f"{key_expr} AS key"
    )
    lookup_keys_df = session.range(7, N_ROWS, 5).union(session.range(7, 8))
    return skewed_df, lookup_keys_df.selectExpr("int(id) AS key", "-id AS value")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(sides, how):
    skewed_df, lookup_df = sides
    salted_df = salted_join(skewed_df, lookup_df, ["key"], ["id"], how, slice_rows=100)
    plain_df = skewed_df.join(lookup_df, ["key"], how)
    assert salted_df.columns == plain_df.columns
    assert Counter(salted_df.collect()) == Counter(plain_df.collect())


def test_salted_join_distributes_hot_key_across_partitions(sides):
    def get_max_partition_size(**options):
        joined_df = salted_join(*sides, ["key"], ["id"], "left_semi", **options)
        return max(Counter(joined_df.select(F.spark_partition_id()).collect()).values())

    assert get_max_partition_size() >= N_ROWS / 3
    assert get_max_partition_size(slice_rows=20) < N_ROWS / 12


def test_salted_join_rejects_full_outer_join(sides):
    with pytest.raises(ValueError, match="copies"):
        salted_join(*sides, ["key"], ["id"], "full")


def test_anti_join_avoids_null_key_skew(sides):
    def get_max_nulls_per_partition(joined_df):
        key_partitions = joined_df.select("key", F.spark_partition_id()).collect()
        return max(
            Counter(
                partition_id for key, partition_id in key_partitions if key is None
            ).values()
        )

    skewed_df, lookup_df = sides
    actual_df = anti_join(skewed_df, lookup_df, ["key"])
    plain_df = skewed_df.join(lookup_df, "key", "left_anti")
    assert Counter(actual_df.collect()) == Counter(
        plain_df.select(skewed_df.columns).collect()
    )
    assert (
        get_max_nulls_per_partition(actual_df)
        < get_max_nulls_per_partition(plain_df) / 8
    )


def test_anti_join_applies_extra_join_conditions(spark):
    left_df = spark.createDataFrame(
        [(1, 1), (1, 2), (1, 3), (None, 1), (2, 1)], "key int, age int"
    )
    right_df = spark.createDataFrame([(1, 2), (None, 2)], "key int, age int")
    unmatched_df = anti_join(
        left_df, right_df, ["key"], F.col("rows.age") < F.col("others.age")
    )
    assert Counter(map(tuple, unmatched_df.collect())) == Counter(
        [(1, 2), (1, 3), (None, 1), (2, 1)]
    )
