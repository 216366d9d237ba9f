"""Property-based ranking tests that check generated lines against a plain Python reference."""

from collections import Counter
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import create_df, collect_sorted_rows, sales_line, store_line
from tillroll import DAYS, ITEMS, STORES, DateRange
from tillroll.columns import LINE
from tillroll.operators.filters import filter_positive_totals
from tillroll.operators.ranking import get_top_totals
from tillroll.operators.stores import (
    join_all_stores,
    parse_floor_spaces,
    sum_by_source,
    tag_by_source,
    join_trading_stores,
)
from tillroll.operators.totals import sum_lines

DATES = DateRange(2, 4)
FIELDS = {
    STORES: ("store", "paid"),
    ITEMS: ("item", "quantity"),
    DAYS: ("date", "with_tax"),
}

hypothesis_settings = settings(
    max_examples=8, deadline=None, derandomize=True, database=None
)

keys = st.sampled_from([None, "2", "9", "10", "09", " 9", "é"])
amounts = st.sampled_from([None, "1", "1.005", "-1.005", "0", "25E-1", "-3.5"])
sale_fields = {
    "date": st.sampled_from([None, "1", "2", "3", "03", "4", "5"]),
    "store": keys,
    "item": keys,
    "quantity": st.sampled_from([None, "1", "-1", "2147483647"]),
    "paid": amounts,
    "with_tax": amounts,
}
sales_strategy = st.lists(st.fixed_dictionaries(sale_fields), min_size=20, max_size=60)
stores_strategy = st.lists(
    st.tuples(keys, st.sampled_from([None, 0, 90, 100])), min_size=3
)


def create_lines_df(spark, lines):
    return create_df(spark, {LINE: "string"}, [(line,) for line in lines])


def compute_expected_totals(sales, metric):
    key, measure = FIELDS[metric]
    totals = Counter()
    for sale in sales:
        if (
            sale["date"]
            and sale[key]
            and sale[measure]
            and int(sale["date"]) in DATES.days
        ):
            totals[sale[key]] += Decimal(sale[measure]).quantize(
                Decimal("0.01"), ROUND_HALF_UP
            )
    return totals


@hypothesis_settings
@given(sales=sales_strategy, k=st.integers(1, 5), tasks=st.integers(1, 5))
def test_ranking_is_independent_of_partitioning(spark, sales, k, tasks):
    lines_df = create_lines_df(
        spark, [sales_line(**sale) for sale in sales]
    ).repartition(tasks)
    for metric in FIELDS:
        key_by_total = {
            total: key
            for key, total in sorted(compute_expected_totals(sales, metric).items())
        }
        top_totals = sorted(key_by_total, reverse=True)[:k]
        ranked_df = get_top_totals(sum_lines(lines_df, metric, DATES), metric.key, k)
        assert collect_sorted_rows(ranked_df) == [
            (rank, key_by_total[total], total)
            for rank, total in enumerate(top_totals, 1)
        ]


@hypothesis_settings
@given(sales=sales_strategy, cut=st.integers(1, 4))
def test_totals_are_additive_across_adjacent_date_ranges(spark, sales, cut):
    lines_df = create_lines_df(spark, [sales_line(**sale) for sale in sales])
    combined_totals = Counter()
    for date_range in (DateRange(DATES.start, cut), DateRange(cut + 1, DATES.end)):
        combined_totals.update(dict(sum_lines(lines_df, STORES, date_range).collect()))
    assert dict(combined_totals) == dict(compute_expected_totals(sales, STORES))


@hypothesis_settings
@given(sales=sales_strategy, stores=stores_strategy)
def test_store_joins_match_tagged_union(spark, sales, stores):
    sales_lines_df = create_lines_df(spark, [sales_line(**sale) for sale in sales])
    store_lines_df = create_lines_df(spark, [store_line(*store) for store in stores])
    totals_df = sum_lines(sales_lines_df, STORES, DATES)
    floor_spaces_df = parse_floor_spaces(store_lines_df)
    joined_df = join_all_stores(totals_df, floor_spaces_df)
    assert collect_sorted_rows(
        sum_by_source(tag_by_source(sales_lines_df, store_lines_df, DATES))
    ) == collect_sorted_rows(joined_df)
    assert collect_sorted_rows(
        join_trading_stores(totals_df, floor_spaces_df)
    ) == collect_sorted_rows(filter_positive_totals(joined_df))
