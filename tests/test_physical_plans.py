"""Tests for the physical plan properties that scalability depends on."""

import re

import pytest
from pyspark.sql import functions as F

from tests.helpers import get_executed_plan, get_input_row_counts, session_settings
from tillroll import REPORTING_RANGE, STORES
from tillroll.operators.joins import (
    FILTER_WORDS,
    exclude_keys,
    lookup_join,
    bloom_prefilter,
)
from tillroll.operators.ranking import get_top_totals
from tillroll.operators.totals import sum_lines
from tillroll.plans import item_rankings, lines, plausibility, totals
from tillroll.sources.saved_table import SavedTable
from tillroll.sources.tables import read_sales
from tillroll.sources.text import read_lines

# Disable auto-broadcast and lower the AQE thresholds so the test data counts as skewed.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


@pytest.fixture(autouse=True)
def whole_plans(spark):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        yield


@pytest.fixture
def skewed(spark):
    key = F.when(F.col("id") % 10 > 0, 0).otherwise(F.col("id"))
    return spark.range(20_000, numPartitions=8).withColumn("key", key)


def test_totals_use_pushdown_column_pruning_and_partial_aggregation(spark, small_dir):
    plan = get_executed_plan(totals.sum_net_paid_by_store(spark, small_dir))
    assert "GreaterThanOrEqual(ss_sold_date_sk,2451392)" in plan
    assert (
        "struct<ss_sold_date_sk:bigint,ss_store_sk:bigint,ss_net_paid:decimal(18,2)>"
        in plan
    )
    assert "partial_sum" in plan and plan.count("Exchange") == 1


def test_text_aggregation_runs_in_jvm_and_extracts_each_field_once(spark, sales_file):
    plan = get_executed_plan(
        sum_lines(read_lines(spark, sales_file), STORES, REPORTING_RANGE)
    )
    assert "partial_sum" in plan and "Python" not in plan
    assert plan.count("substring_index(") == 2 * len(STORES.fields)


def test_filters_do_not_repeat_line_split(spark, small_dir):
    assert get_executed_plan(lines.parse_numbers(spark, small_dir)).count("split(") == 1


def test_top_k_avoids_global_sort(spark, small_dir):
    plan = get_executed_plan(item_rankings.top_k_distinct_totals(spark, small_dir))
    assert "TakeOrderedAndProject(limit=10" in plan
    assert "rangepartitioning" not in plan and "SinglePartition" not in plan


def test_top_k_with_collapsed_ties_sorts_only_top_rows(spark):
    distinct_df = spark.range(50_000, numPartitions=8).withColumn(
        "total", F.col("id") * 3
    )
    assert (
        max(get_input_row_counts("Sort", get_top_totals(distinct_df, "id", 10))) == 10
    )

    tied_df = get_top_totals(distinct_df.withColumn("total", F.col("id") % 1), "id", 10)
    assert max(get_input_row_counts("Exchange", tied_df)) == 8
    assert tied_df.collect() == [(1, 9999, 0)]


def test_void_detection_shuffle_is_bounded_by_refund_count(spark, large_dir):
    refund_count = read_sales(spark, large_dir).filter("ss_net_paid < 0").count()
    assert (
        max(
            get_input_row_counts(
                "Exchange", plausibility.store_refunds(spark, large_dir)
            )
        )
        < 2 * refund_count
    )


def test_top_k_per_group_applies_limit_before_shuffle(spark, small_dir):
    plan = get_executed_plan(item_rankings.top_items_per_store(spark, small_dir))
    assert re.search(r"WindowGroupLimit .*, 10, Partial", plan)


def test_cube_grouping_filter_prunes_partitions(spark, small_dir):
    plan = get_executed_plan(
        totals.sales_cube(spark, small_dir).filter("grouped_by = 'store'")
    )
    assert re.search(r"PartitionFilters: \[[^]]*grouped_by#\d+ = store", plan)


def test_lookup_join_broadcasts_when_small_and_handles_skew_when_large(spark, skewed):
    counts_df = skewed.groupBy("key").count()
    assert "BroadcastHashJoin" in get_executed_plan(
        lookup_join(skewed, counts_df, ["key"], "left")
    )
    with session_settings(spark, LARGE_TABLE_CONF):
        assert "skew=true" in get_executed_plan(
            lookup_join(skewed, counts_df, ["key"], "left")
        )


@pytest.mark.parametrize("words", [FILTER_WORDS, 64])
def test_bloom_prefilter_keeps_all_matches_with_few_false_positives(
    spark, monkeypatch, words
):
    monkeypatch.setattr("tillroll.operators.joins.FILTER_WORDS", words)
    df = spark.range(20_000)
    keys_df = spark.range(0, 20_000, 50)
    with session_settings(spark, LARGE_TABLE_CONF):
        filtered_df = bloom_prefilter(df, keys_df, ["id"])
        assert "hashpartitioning(id" not in get_executed_plan(filtered_df)
    assert keys_df.exceptAll(filtered_df).isEmpty() and filtered_df.count() < 1_200


def test_exclude_keys_limits_shuffle_with_mismatched_key_types(spark):
    df = spark.range(20_000).selectExpr("nullif(int(id), 7) AS id")
    excluded_keys_df = spark.range(50).selectExpr("nullif(id, 7) AS id")
    with session_settings(spark, LARGE_TABLE_CONF):
        filtered_df = exclude_keys(df, excluded_keys_df, "id")
        assert max(get_input_row_counts("Exchange", filtered_df)) == 50
    assert filtered_df.agg(F.count("*"), F.min("id")).first() == (19_950, 50)


def test_saved_table_read_uses_skew_join(spark, tmp_path, skewed):
    table = SavedTable(spark, str(tmp_path), dict(skewed.dtypes), key=["key"])
    table.replace(skewed)
    table.upsert(skewed.filter("key > 0"))
    with session_settings(spark, LARGE_TABLE_CONF):
        assert "skew=true" in get_executed_plan(table.read())
