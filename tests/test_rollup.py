"""Check that the daily rollup matches the ranking jobs' totals. Corrupt lines are synthetic."""

import pytest

from tests.helpers import (
    get_executed_plan,
    create_df,
    collect_sorted_rows,
    sales_line,
    session_settings,
)
from tillroll import DAYS, ITEMS, REPORTING_RANGE, STORES, DateRange
from tillroll.columns import LINE
from tillroll.operators.totals import sum_lines
from tillroll.plans.rollup import DailyTotals
from tillroll.sources.tables import read_table


@pytest.fixture
def saved(spark, tmp_path):
    return DailyTotals(spark, str(tmp_path))


def test_incremental_rollup_matches_direct_totals_for_any_range(spark, odd_dir, saved):
    lines_df = read_table(spark, odd_dir, "store_sales_text")
    for export_id in (0, 1, 0):
        saved.add(lines_df.filter(f"line_id % 2 = {export_id}"), f"export-{export_id}")
    for metric in (STORES, ITEMS, DAYS):
        for date_range in (
            REPORTING_RANGE,
            DateRange(2451500, 2451500),
            DateRange(9, 1),
        ):
            result_df = saved.totals(metric, date_range)
            expected_df = sum_lines(lines_df, metric, date_range)
            assert result_df.dtypes == expected_df.dtypes
            assert collect_sorted_rows(result_df) == collect_sorted_rows(expected_df)


def test_malformed_number_fails_only_affected_queries(spark, saved):
    lines = [
        sales_line(date=1, store=7, item=8, quantity=1, paid=2, with_tax=3),
        sales_line(date=2, store=7, paid="n/a", with_tax=3),
        sales_line(date="oops", item=8, quantity=1),
    ]
    saved.add(create_df(spark, {LINE: "string"}, [(line,) for line in lines]), "export")
    assert collect_sorted_rows(saved.totals(STORES, DateRange(1, 1))) == [("7", 2)]
    assert collect_sorted_rows(saved.totals(DAYS, DateRange(1, 2))) == [
        ("1", 3),
        ("2", 3),
    ]
    for metric, date_range in ((STORES, DateRange(1, 2)), (ITEMS, DateRange(1, 1))):
        with pytest.raises(ValueError, match="malformed"):
            saved.totals(metric, date_range)


def test_rejects_unrounded_metric(saved):
    with pytest.raises(ValueError, match="not kept"):
        saved.totals(STORES.as_double(), REPORTING_RANGE)


def test_metric_and_date_filters_are_pushed_down(spark, small_dir, saved):
    saved.add(read_table(spark, small_dir, "store_sales_text"), "export")
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        plan = get_executed_plan(saved.totals(ITEMS, REPORTING_RANGE))
    assert "= items)" in plan.split("PartitionFilters")[1]
    assert "GreaterThanOrEqual(ss_sold_date_sk,2451392)" in plan
    for path in saved.table.read().inputFiles():
        days = [row.ss_sold_date_sk or 0 for row in spark.read.parquet(path).collect()]
        assert days == sorted(days)
