"""Edge-case tests for reports, using small inputs and hand-calculated expected results."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from tests.helpers import collect_sorted_rows, sale, sales_line, write_tables
from tillroll.catalog import find_queries

FIRST, LAST, NEW_YEAR = 2451392, 2451894, 2451545


@pytest.fixture
def answer(spark, tmp_path):
    def run_query(query_name, sales=(), **tables):
        data_dir = write_tables(tmp_path, store_sales=list(sales), **tables)
        return collect_sorted_rows(find_queries()[query_name](spark, data_dir))

    return run_query


def make_upload_rows(day, lines, number=1):
    delivery = {"upload_id": number, "received_at": datetime(2000, 1, day)}
    return [
        {**delivery, "line_no": line_no, "line": line}
        for line_no, line in enumerate(lines, start=1)
    ]


def test_sales_gap_requires_at_least_seven_days(answer):
    days = [FIRST - 1, FIRST + 7, FIRST + 14, FIRST + 22, FIRST + 22, LAST - 6]
    sales = [sale(store=1, date=day) for day in days] + [sale(store=2, date=LAST + 1)]
    assert answer("store_sales_gaps", sales) == [
        (1, 2451392, 2451398, 7),
        (1, 2451407, 2451413, 7),
        (1, 2451415, 2451887, 473),
    ]


def test_item_starting_at_80_or_95_percent_gets_next_abc_class(answer):
    paid_by_item = {1: 80, 3: 10, 10: 5, 2: 5, 4: 0, 5: -7}
    assert answer(
        "item_abc_classes",
        [sale(item=item, paid=paid_by_item[item]) for item in paid_by_item],
    ) == [
        (1, 1, 80, 80, "A"),
        (2, 4, 5, 100, "C"),
        (3, 2, 10, 90, "B"),
        (10, 3, 5, 95, "B"),
    ]


def test_outlier_requires_over_four_deviations_nonzero_spread_and_five_days(answer):
    totals_by_store = {
        1: [9, 10, 10, 11, 15],
        2: [6, 9, 10, 10, 11],
        3: [5, 5, 5, 5, 99],
        4: [1, 2, 3, 99],
    }
    sales = [
        sale(store=store, date=FIRST + day, paid=paid)
        for store, totals in totals_by_store.items()
        for day, paid in enumerate(totals)
    ]
    store_days = answer("unusual_store_days", sales)
    assert {(row[0], *row[4:6]) for row in store_days} == {
        (1, 10, 1),
        (2, 10, 1),
        (3, 5, 0),
        (4, 2, 1),
    }
    assert [row for row in store_days if row[6]] == [(1, 2451396, 0, 15, 10, 1, True)]


def test_overlapping_versions_attribute_sale_once_to_larger_floor_space(answer):
    columns = (
        "s_store_sk",
        "s_store_id",
        "s_rec_start_date",
        "s_rec_end_date",
        "s_floor_space",
    )
    versions = [
        (1, "A", None, date(2000, 1, 2), 100),
        (2, "A", date(2000, 1, 2), date(2000, 1, 3), 200),
        (2, "A", date(2000, 1, 2), date(2000, 1, 3), 200),
        (3, None, None, None, 300),
    ]
    sales = [
        sale(store=1, date=NEW_YEAR + day, paid=10**day) for day in (0, 1, 1, 2, 3)
    ]
    sales.append(sale(store=3, date=NEW_YEAR, paid=5))
    store_dim = [dict(zip(columns, version)) for version in versions]
    assert answer("revenue_by_floor_space_at_sale", sales, store=store_dim) == [
        ("A", 0, 1, 1, 1000),
        ("A", 100, 1, 1, 1),
        ("A", 200, 3, 2, 120),
    ]


def test_sale_counts_in_four_windows_and_ties_break_lexicographically(answer):
    sunday = 2451546
    sales = [
        sale(date=sunday, item=2, quantity=5),
        sale(date=sunday + 1, item=10, quantity=5),
    ]
    tied_rows = [
        (end, *row)
        for end in (2451553, 2451560, 2451567)
        for row in ((1, 10, 5), (2, 2, 5))
    ]
    assert answer("rolling_top_items", sales) == [
        (2451546, 1, 2, 5),
        *tied_rows,
        (2451574, 1, 10, 5),
    ]


def test_line_outcome_uses_first_matching_rule(answer):
    # Synthetic corrupt lines. Each also matches the rule for the next line's outcome.
    lines = [
        sales_line(date="x"),
        sales_line(date="x", paid="y"),
        sales_line(date="x", store=1, paid="y"),
        sales_line(date=LAST + 1, store=1, paid="y"),
        sales_line(date=LAST, store=1, paid="y"),
        sales_line(date=LAST, store=1, paid=1),
        sales_line(date=LAST, store=1, with_tax=1),
    ]
    counts = answer(
        "line_outcome_audit", store_sales_uploads=make_upload_rows(1, lines)
    )
    assert len(counts) == 18
    assert [row for row in counts if row[2]] == [
        ("days", "counted", 1),
        ("days", "short", 6),
        ("items", "empty_field", 6),
        ("items", "short", 1),
        ("stores", "bad_date", 1),
        ("stores", "bad_measure", 1),
        ("stores", "counted", 1),
        ("stores", "empty_field", 2),
        ("stores", "out_of_range", 1),
        ("stores", "short", 1),
    ]


def test_imputes_missing_net_paid_from_tax_with_unit_price_fallback(answer):
    sales = [
        sale(item=7, quantity=3, paid=9),
        sale(store=1, item=7, quantity=1, paid=1),
        sale(store=1, item=7, quantity=-1, paid=-50),
        sale(store=1, item=7, quantity=2, with_tax=11, tax=1),
        sale(store=1, item=7, quantity=3, with_tax=11),
        sale(store=1, item=7, quantity=-2),
        sale(store=2, item=8, quantity=1),
    ]
    estimates = answer("estimate_missing_net_paid", sales)
    assert estimates == [(1, -49, 3, 3, 17.5, -5), (2, 0, 1, 0, 0, 0)]


def test_store_strength_adjusts_for_trading_days(answer):
    # Store 2 trades only on the peak day, when its revenue is three times that of store 1.
    daily_totals = [(1, 1, 10), (1, 2, 100), (2, 2, 300), (2, 1, -5), (3, 1, 0)]
    sales = [
        sale(store=store, date=day, paid=paid) for store, day, paid in daily_totals
    ]
    assert answer("season_adjusted_store_strength", sales) == [
        (1, 2, 110, pytest.approx(0.5)),
        (2, 1, 300, pytest.approx(1.5)),
    ]


def test_customers_with_equal_rfm_values_get_equal_scores(answer):
    visits = {1: {1: 90}, 2: {2: 10}, 3: {3: 20}, 4: {4: 20}, 5: {4: 30, 5: 30}}
    sales = [
        sale(customer=customer, date=FIRST + day, paid=paid)
        for customer, paid_by_day in visits.items()
        for day, paid in paid_by_day.items()
    ]
    assert answer("customer_segments", sales) == [
        (1, 2451393, 1, 90, 1, 1, 5, "lapsing"),
        (2, 2451394, 1, 10, 2, 1, 1, "dormant"),
        (3, 2451395, 1, 20, 3, 1, 2, "regular"),
        (4, 2451396, 1, 20, 4, 1, 2, "new"),
        (5, 2451397, 2, 60, 5, 5, 4, "best"),
    ]


def test_refunds_are_excluded_from_cohort_assignment_and_retention(answer):
    visits = [(1, 30, 5), (1, 31, 7), (2, -1, -9), (2, 0, 1), (2, 31, -1), (3, 31, 2)]
    sales = [
        sale(customer=customer, date=NEW_YEAR + day, paid=paid)
        for customer, day, paid in visits
    ]
    assert answer("customer_retention", sales) == [
        (date(2000, 1, 1), 0, 2, 6, 1.0),
        (date(2000, 1, 1), 1, 1, 7, 0.5),
        (date(2000, 2, 1), 0, 1, 2, 1.0),
    ]


def test_promotion_baseline_uses_non_promoted_sales_of_same_items(answer):
    rows = [(1, None, 1, 4), (1, None, 3, 8), (1, 9, 6, 3), (1, 9, 4, 3)]
    rows += [(1, 9, -5, -9), (2, 9, 7, 7)]
    sale_fields = {"date": FIRST, "ss_ext_wholesale_cost": 1}
    sales = [
        sale(
            **sale_fields,
            item=item,
            ss_promo_sk=promotion,
            quantity=quantity,
            paid=paid
        )
        for item, promotion, quantity, paid in rows
    ]
    assert answer("promotion_lift", sales) == [(9, 1, 2, 10, 4.0, 4, 10.0, 2.5)]


def test_refund_voids_one_sale_with_same_amount_item_and_ticket(answer):
    rows = [(1, 1, 10), (1, 1, -10), (1, 1, -10), (1, 2, 26), (1, 2, -6)]
    rows += [(1, None, 4), (1, None, -4)]
    sales = [
        sale(date=FIRST, item=7, store=store, ticket=ticket, paid=paid)
        for store, ticket, paid in [*rows, (2, 2, -26)]
    ]
    assert answer("store_refunds", sales) == [
        (1, 40, 30, 10, 0.75),
        (2, 0, 26, 0, None),
    ]


def test_duplicate_stores_require_identical_daily_totals_and_at_least_five_days(answer):
    daily_totals = [1, 2, 3, 4, 5]
    totals_by_store = {
        1: daily_totals,
        2: daily_totals,
        3: daily_totals[::-1],
        4: [*daily_totals, 0],
        5: daily_totals[:4],
        6: daily_totals[:4],
    }
    sales = [
        sale(store=store, date=day, paid=paid)
        for store, totals in totals_by_store.items()
        for day, paid in enumerate(totals)
    ]
    duplicate_stores = answer("twin_store_keys", sales)
    assert duplicate_stores == [
        (1, 5, Decimal("15.00"), 1, 2),
        (2, 5, Decimal("15.00"), 1, 2),
    ]


def test_redelivery_is_compared_with_previous_delivery_ignoring_line_order(answer):
    uploads = (
        make_upload_rows(1, "aab")
        + make_upload_rows(2, "bacc")
        + make_upload_rows(3, "ccab")
        + make_upload_rows(1, "z", number=2)
    )
    assert answer("redelivery_changes", store_sales_uploads=uploads) == [
        (1, 2, datetime(2000, 1, 2), 4, 2, 1),
        (1, 3, datetime(2000, 1, 3), 4, 0, 0),
    ]
