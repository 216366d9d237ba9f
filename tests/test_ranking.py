"""Check rankings and running sums on skewed groups against a plain Python reference."""

import random
from itertools import accumulate, count, groupby, repeat
from math import ceil

import pytest
from pyspark.sql import functions as F

from tests.helpers import (
    create_df,
    collect_sorted_rows,
    sale,
    session_settings,
    write_tables,
)
from tillroll import DateRange
from tillroll.operators.percentiles import compute_exact_percentiles
from tillroll.operators.ranking import get_top_totals, with_rank
from tillroll.operators.running import with_running_sums
from tillroll.plans.store_rankings import RankingRequest, rank_stores_for_many_ranges

_rng = random.Random(1)
TOTALS = [
    (_rng.choice([0] * 8 + [1, 2]), key, _rng.randint(-9, 30)) for key in range(400)
]


@pytest.fixture
def totals(spark):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        yield create_df(
            spark, {"band": "int", "key": "bigint", "total": "bigint"}, TOTALS
        )


def groups(group_cols):
    for group_key, rows in groupby(
        sorted(TOTALS), key=lambda row: row[: len(group_cols)]
    ):
        yield group_key, [(key, total) for _, key, total in rows]


@pytest.mark.parametrize("within", [[], ["band"]])
@pytest.mark.parametrize("ties", ["collapse", "keep"])
@pytest.mark.parametrize("k", [-1, 7, 10**6])
def test_top_totals(totals, k, ties, within):
    expected = []
    for group_key, rows in groups(within):
        rows.sort(key=lambda row: (-row[1], str(row[0])))
        if ties == "collapse":
            rows = list({total: (key, total) for key, total in rows}.values())
        expected += [
            (*group_key, rank, *row) for rank, row in enumerate(rows, 1) if rank <= k
        ]
    ranked_df = get_top_totals(
        totals.select(*within, "key", "total"), "key", k, ties, within
    )
    assert collect_sorted_rows(ranked_df) == expected


def test_rejects_unknown_tie_strategy(totals):
    with pytest.raises(ValueError, match="ties"):
        get_top_totals(totals, "key", 1, "first")


@pytest.mark.parametrize("within", [[], ["band"]])
def test_running_sums_accumulate_across_partitions(totals, within):
    expected = []
    for _, rows in groups(within):
        keys, values = zip(*sorted(rows, reverse=True))
        expected += zip(keys, count(1), accumulate(values), repeat(sum(values)))
    running_sums = {"number": F.lit(1), "running": F.col("total")}
    group_sums = {"whole": F.col("total")}
    result_df = with_running_sums(
        totals, [F.desc("key")], running_sums, within, group_sums=group_sums
    )
    assert collect_sorted_rows(
        result_df.select("key", *running_sums, *group_sums)
    ) == sorted(expected)


def test_large_group_is_split_across_partitions(spark, totals):
    result_df = with_running_sums(totals, ["key"], {"number": F.lit(1)}, ["band"])
    row_counts = [spark.read.parquet(path).count() for path in result_df.inputFiles()]
    assert max(row_counts) < len(TOTALS) / 4


def test_tied_totals_share_a_rank(totals):
    expected = [
        (key, 1 + sum(other_total > total for _, other_total in rows))
        for _, rows in groups(["band"])
        for key, total in rows
    ]
    assert collect_sorted_rows(
        with_rank(totals, ["band"]).select("key", "rank")
    ) == sorted(expected)


def test_percentiles_are_exact_for_raw_and_preaggregated_rows(totals):
    percentiles = {"least": 0, "median": 50, "high": 99, "greatest": 100}
    expected = []
    for group_key, rows in groups(["band"]):
        values = sorted(total for _, total in rows)
        positions = [
            max(ceil(len(values) * percentile / 100), 1)
            for percentile in percentiles.values()
        ]
        expected.append(
            (*group_key, len(values), *[values[position - 1] for position in positions])
        )
    assert (
        collect_sorted_rows(
            compute_exact_percentiles(totals, "total", percentiles, ["band"])
        )
        == expected
    )

    counts_df = totals.groupBy("band", "total").count()
    result_df = compute_exact_percentiles(
        counts_df, "total", percentiles, ["band"], copies="count"
    )
    assert collect_sorted_rows(result_df) == expected


def test_ranking_requests_are_evaluated_independently(spark, tmp_path):
    sales = [sale(date=1, store=1, paid=5), sale(date=2, store=2, paid=3)]
    data_dir = write_tables(tmp_path, store_sales=sales)
    both_days = DateRange(1, 2)
    requests = [
        RankingRequest(1, both_days),
        RankingRequest(-1, both_days),
        RankingRequest(5, DateRange(2, 2)),
    ]
    result_df = rank_stores_for_many_ranges(spark, data_dir, requests=requests)
    assert collect_sorted_rows(result_df) == [(1, 1, 1, 5), (3, 1, 2, 3)]
    assert rank_stores_for_many_ranges(spark, data_dir, requests=[]).collect() == []
