"""Tests that approximate queries stay within their error bounds of the exact results."""

import math
import random
from bisect import bisect_left, bisect_right
import shutil
from collections import Counter
from decimal import Decimal

import pytest

from tests.helpers import (
    create_df,
    collect_sorted_rows,
    run_sql,
    sale,
    session_settings,
    write_tables,
)
from tillroll import PERIOD_CUTS
from tillroll.operators.heavy_hitters import find_heavy_hitters
from tillroll.plans import estimates

parametrize_datasets = pytest.mark.parametrize(
    "data_dir", ["large", "odd", "extreme", "empty"], indirect=True
)


def query_exact_rows(data_dir, query):
    return run_sql(data_dir, query)[1]


@parametrize_datasets
def test_approx_top_items_within_error_bounds(spark, data_dir):
    query = """
        SELECT ss_item_sk, sum(ss_quantity) FROM store_sales
        WHERE ss_item_sk IS NOT NULL AND ss_quantity > 0 GROUP BY ALL"""
    exact = dict(query_exact_rows(data_dir, query))
    threshold = sum(exact.values()) / 1000
    approx = dict(estimates.approx_top_items(spark, data_dir).collect())
    assert set(approx) >= {
        item for item, total in exact.items() if total >= 1.25 * threshold
    }
    for item, estimate in approx.items():
        assert max(threshold, exact[item] - threshold / 4) <= estimate <= exact[item]


def shuffled(rows):
    return random.Random(2).sample(rows, len(rows))


@pytest.mark.parametrize("order", [sorted, reversed, shuffled])
def test_finds_heavy_hitters_regardless_of_row_order(spark, order):
    rows = [(-1, 1)] * 399 + [(-2, 700)] + [(key, 1) for key in range(3000)]
    weighted_df = create_df(
        spark, {"item": "bigint", "units": "int"}, list(order(rows))
    )
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 100}):
        approx = dict(
            find_heavy_hitters(
                weighted_df.coalesce(2), "item", "units", one_in=16
            ).collect()
        )
    error_bound = sum(units for _, units in rows) / 16 / 4
    assert set(approx) == {-1, -2}
    assert (
        399 - error_bound < approx[-1] <= 399 and 700 - error_bound < approx[-2] <= 700
    )


@parametrize_datasets
def test_approx_distinct_counts_within_error_bounds(spark, data_dir):
    period_expr = " + ".join(
        f"(ss_sold_date_sk >= {boundary})::INTEGER" for boundary in PERIOD_CUTS
    )
    query = f"""
        SELECT ss_store_sk, period, count(*), count(DISTINCT ss_item_sk),
               count(DISTINCT ss_customer_sk)
        FROM (SELECT *, unnest([-1, {period_expr}]) AS period FROM store_sales)
        WHERE ss_store_sk IS NOT NULL AND ss_sold_date_sk IS NOT NULL GROUP BY ALL"""
    exact = query_exact_rows(data_dir, query)
    approx = collect_sorted_rows(estimates.approx_distinct_per_store(spark, data_dir))
    assert [row[:3] for row in approx] == [row[:3] for row in exact]
    for approx_row, exact_row in zip(approx, exact):
        assert approx_row[3:] == pytest.approx(exact_row[3:], rel=0.05, abs=2)


@parametrize_datasets
def test_approx_quantiles_within_error_bounds(spark, data_dir):
    query = """
        SELECT ss_store_sk, list(ss_net_paid ORDER BY ss_net_paid) FROM store_sales
        WHERE ss_store_sk IS NOT NULL AND ss_net_paid IS NOT NULL GROUP BY ALL"""
    exact = query_exact_rows(data_dir, query)
    approx = collect_sorted_rows(estimates.approx_net_paid_quantiles(spark, data_dir))
    assert [row[:2] for row in approx] == [
        (store, len(amounts)) for store, amounts in exact
    ]
    for (_, count, *quantiles), (_, amounts) in zip(approx, exact):
        assert quantiles == sorted(quantiles)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = bisect_left(amounts, value) + 1
            max_rank = bisect_right(amounts, value)
            tolerance = 0.002 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= probability * count <= max_rank + tolerance
            )


def test_quantiles_preserve_precision_of_large_decimals(spark, tmp_path):
    max_amount = Decimal("9999999999999999.99")
    sales = [sale(store=1, paid=max_amount), sale(store=1, paid=-max_amount)]
    quantiles_df = estimates.approx_net_paid_quantiles(
        spark, write_tables(tmp_path, store_sales=sales)
    )
    assert collect_sorted_rows(quantiles_df) == [
        (1, 2, -max_amount, max_amount, max_amount)
    ]


@parametrize_datasets
def test_sampled_totals_within_error_bounds(spark, data_dir):
    query = """
        SELECT ss_store_sk, count(*), sum(ss_net_paid), sqrt(sum(ss_net_paid ** 2)) FROM store_sales
        WHERE ss_store_sk IS NOT NULL AND ss_net_paid IS NOT NULL GROUP BY ALL"""
    exact = query_exact_rows(data_dir, query)
    approx = collect_sorted_rows(estimates.sampled_store_totals(spark, data_dir))
    population_size = sum(row[1] for row in exact)
    assert abs(sum(row[1] for row in approx) - population_size / 10) <= 1.5 * math.sqrt(
        population_size
    )
    approx_totals = Counter({store: total for store, _, total in approx})
    within_bounds = [
        abs(approx_totals[store] - total) <= 12 * l2_norm
        for store, _, total, l2_norm in exact
    ]
    assert sum(within_bounds) >= 0.95 * len(within_bounds)


def test_sample_depends_on_seed_but_not_partitioning(spark, large_dir):
    sample = collect_sorted_rows(estimates.sampled_store_totals(spark, large_dir))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": 500_000}):
        assert (
            collect_sorted_rows(estimates.sampled_store_totals(spark, large_dir))
            == sample
        )
    assert (
        collect_sorted_rows(estimates.sampled_store_totals(spark, large_dir, seed=1))
        != sample
    )


def test_sample_is_independent_of_file_name(spark, tmp_path, typical_dir):
    (tmp_path / "store_sales.parquet").mkdir()
    shutil.copy(
        f"{typical_dir}/store_sales.parquet",
        tmp_path / "store_sales.parquet" / "renamed",
    )
    samples = [
        estimates.sampled_store_totals(spark, path)
        for path in (typical_dir, str(tmp_path))
    ]
    assert collect_sorted_rows(samples[0]) == collect_sorted_rows(samples[1])


def test_duplicate_rows_are_sampled_independently(spark, tmp_path):
    data_dir = write_tables(tmp_path, store_sales=[sale(store=1, paid=2)] * 10_000)
    ((_, sample_size, estimate),) = collect_sorted_rows(
        estimates.sampled_store_totals(spark, data_dir)
    )
    assert abs(sample_size - 1000) <= 150 and estimate == 20 * sample_size
