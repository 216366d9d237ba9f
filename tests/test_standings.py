"""Check rank stability and revenue bridges against brute-force and hand-computed results."""

import math
import random
from collections import Counter, defaultdict
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.helpers import collect_sorted_rows, sale, write_tables
from tillroll import REPORTING_RANGE
from tillroll.columns import DATE, NET_PAID, STORE, TICKET
from tillroll.functions.dates import AUTUMN_1999, AUTUMN_2000
from tillroll.plans.standings import (
    TICKET_BUCKETS,
    store_rank_stability,
    store_revenue_bridge,
)
from tillroll.sources.tables import read_sales


def half_samples():
    hadamard = np.ones((1, 1))
    while len(hadamard) < TICKET_BUCKETS:
        hadamard = np.block([[hadamard, hadamard], [hadamard, -hadamard]])
    return [row == sign for row in hadamard[1:] for sign in (-1, 1)]


@pytest.mark.parametrize("data_dir", ["small", "odd", "empty"], indirect=True)
def test_rank_stability_matches_brute_force_half_sampling(spark, data_dir):
    sales_df = read_sales(spark, data_dir).select(
        STORE, DATE, NET_PAID, F.xxhash64(TICKET, DATE)
    )
    valid_rows = [
        row for row in sales_df.dropna().collect() if row[DATE] in REPORTING_RANGE.days
    ]
    ranks = defaultdict(list)
    estimates = defaultdict(list)
    for sample_mask in half_samples():
        totals = Counter()
        for store, _, paid, ticket_hash in valid_rows:
            totals[store] += (
                2 * paid if sample_mask[ticket_hash % TICKET_BUCKETS] else 0
            )
        for rank, store in enumerate(
            sorted(totals, key=lambda key: (-totals[key], str(key))), 1
        ):
            ranks[store].append(rank)
            estimates[store].append(float(totals[store]))

    actual = collect_sorted_rows(store_rank_stability(spark, data_dir, k=3))
    assert [row[0] for row in actual] == sorted(ranks)
    for store, total, *stats in actual:
        assert [float(total), *stats] == pytest.approx(
            [
                fmean(estimates[store]),
                np.std(estimates[store]),
                *np.quantile(ranks[store], [0.05, 0.95], method="inverted_cdf"),
                fmean(rank <= 3 for rank in ranks[store]),
            ],
            abs=1e-6,
        )


def test_standard_error_matches_independent_ticket_estimate(spark, tmp_path):
    rng = random.Random(4)
    amounts_by_store = {
        store: [rng.randint(1, 50 * store) for _ in range(2000)] for store in (1, 2)
    }
    rows = [
        sale(store=store, date=2451500, ticket=10_000 * store + index, paid=paid)
        for store, amounts in amounts_by_store.items()
        for index, paid in enumerate(amounts)
    ]
    result_df = store_rank_stability(
        spark, write_tables(tmp_path, store_sales=rows), k=1
    )
    for store, _, standard_error, *rank_stats in collect_sorted_rows(result_df):
        assert standard_error == pytest.approx(
            math.hypot(*amounts_by_store[store]), rel=0.3
        )
        assert rank_stats == {1: [2, 2, 0.0], 2: [1, 1, 1.0]}[store]


def test_revenue_bridge_decomposes_change_into_effects(spark, tmp_path):
    sales_by_day = {
        AUTUMN_1999.start: [(1, 10, 20), (2, 1, 7), (1, -1, -2)],
        AUTUMN_2000.end: [(1, 15, 45), (3, 1, 9), (None, 1, 4)],
    }
    rows = [
        sale(store=1, date=day, item=item, quantity=quantity, paid=paid)
        for day, entries in sales_by_day.items()
        for item, quantity, paid in entries
    ]
    (bridge,) = store_revenue_bridge(
        spark, write_tables(tmp_path, store_sales=rows)
    ).collect()
    assert bridge.asDict() == {
        STORE: 1,
        "total_before": 25,
        "total_after": 58,
        "volume_effect": 10,
        "price_effect": 15,
        "new_items": 9,
        "dropped_items": -7,
        "other_rows": 6,
    }


def test_revenue_bridge_effects_sum_to_total_change(spark, odd_dir):
    for _, total_before, total_after, *effects in store_revenue_bridge(
        spark, odd_dir
    ).collect():
        assert sum(map(float, effects)) == pytest.approx(
            float(total_after - total_before), abs=1e-6
        )
