"""Tests for FIFO refund matching, sales version history and monthly compaction."""

import random
from collections import Counter, defaultdict, deque
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests.helpers import (
    append_rows,
    make_change_row,
    create_df,
    collect_sorted_rows,
    sale,
    session_settings,
)
from tillroll.plans.compaction import SalesFiles, compact_sales_table
from tillroll.plans.refunds import match_refunds
from tillroll.plans.versions import SalesHistory
from tillroll.sources.schemas import TABLE_SCHEMAS

JANUARY, FEBRUARY = 2451545, 2451576


def create_sales_df(spark, rows):
    return create_df(spark, TABLE_SCHEMAS["store_sales"], rows)


def brute_force_unit_matches(rows):
    units_by_key = Counter()
    purchase_queues = defaultdict(deque)
    matches = Counter()
    for customer, item, date, ticket, store, quantity in rows:
        if quantity:
            units_by_key[customer, item, date, quantity < 0, ticket, store] += abs(
                quantity
            )
    for key in sorted(units_by_key, key=lambda key: [value or 0 for value in key]):
        customer, item, date, is_refund, *ticket_and_store = key
        queue = deque() if None in key else purchase_queues[customer, item]
        for _ in range(units_by_key[key]):
            if is_refund:
                purchase = queue.popleft() if queue else (None, None, None)
                matches[(customer, item, date, *ticket_and_store, *purchase)] += 1
            else:
                queue.append((date, *ticket_and_store))
    return Counter((*key, units) for key, units in matches.items())


def test_refund_matching_is_fifo_across_partitions(spark):
    rng = random.Random(4)
    field_names = ("customer", "item", "date", "ticket", "store", "quantity")
    key_choices = [[1] * 12 + [2, 3, None], [7] * 5 + [8]]
    field_choices = [*key_choices, [*range(60), None], [9, 10], [-1, 2], range(-5, 6)]
    rows = [tuple(map(rng.choice, field_choices)) for _ in range(1500)]
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        matches_df = match_refunds(
            create_sales_df(
                spark, [sale(**dict(zip(field_names, row))) for row in rows]
            )
        )
        assert Counter(collect_sorted_rows(matches_df)) == brute_force_unit_matches(
            rows
        )


def test_versions_are_ordered_by_change_id_regardless_of_arrival_order(spark, tmp_path):
    def day(day_of_month):
        return datetime(2000, 1, day_of_month)

    def merge_changes(*changes):
        sale_key = {"ticket": 1, "item": 1}
        change_rows = [
            make_change_row(seq, op, **sale_key, paid=seq, changed_at=day(seq))
            for seq, op in changes
        ]
        history.merge(
            create_df(spark, TABLE_SCHEMAS["store_sales_changes"], change_rows)
        )

    history = SalesHistory(spark, str(tmp_path))
    history.add(
        create_sales_df(spark, [sale(ticket=1, item=1, paid=1), sale(item=1, paid=0)]),
        "first",
    )
    merge_changes((9, "I"), (6, "D"), (9, "I"), (2, "x"))
    history.add(create_sales_df(spark, [sale(ticket=1, item=1, paid=1)]), "second")
    for _ in range(2):
        merge_changes((4, "U"), (6, "D"))
    assert collect_sorted_rows(
        history.read().select("ss_net_paid", "valid_from", "ended_by", "valid_to")
    ) == [
        (0, day(1), None, None),
        (1, day(1), 4, day(4)),
        (1, day(1), 4, day(4)),
        (4, day(4), 6, day(6)),
        (9, day(9), None, None),
    ]
    snapshots = [
        collect_sorted_rows(history.read(as_of=day(n)).select("ss_net_paid"))
        for n in (4, 6)
    ]
    assert snapshots == [[(0,), (4,)], [(0,)]]
    assert len(list(tmp_path.glob("rows/*"))) == 4


class TestCompaction:
    def test_bounds_file_count_and_size_and_rewrites_only_changed_months(
        self, spark, tmp_path
    ):
        def run_compaction():
            options = {"rows_per_file": 100, "output": table.folder}
            monthly_summary_df = compact_sales_table(spark, str(tmp_path), **options)
            return collect_sorted_rows(monthly_summary_df)

        table = SalesFiles(spark, str(tmp_path / "table"))
        rows = [sale(date=JANUARY, quantity=1)] * 450 + [sale(date=FEBRUARY, paid=2)]
        append_rows(tmp_path, "store_sales", [*rows, sale(), sale(date=2**62)])
        undated, january, february = run_compaction()
        assert (undated, february) == (
            (0, 2, None, None, None, 1),
            (200002, 1, None, 2, None, 1),
        )
        assert january[:3] == (200001, 450, 450) and 5 <= january[5] <= 10
        max_file_rows_df = (
            table.read().groupBy("_metadata.file_path").count().agg(F.max("count"))
        )
        assert max_file_rows_df.first()[0] <= 100

        january_files = set(table.read(200001).inputFiles())
        backdated_sale = sale(date=FEBRUARY, paid=3, received_at=datetime(1999, 1, 1))
        append_rows(tmp_path, "store_sales", [backdated_sale])
        assert run_compaction() == [undated, january, (200002, 2, None, 5, None, 1)]
        assert set(table.read(200001).inputFiles()) == january_files

    def test_output_that_fails_validation_is_not_published(
        self, spark, tmp_path, monkeypatch
    ):
        table = SalesFiles(spark, str(tmp_path))
        original_scan = SalesFiles._scan
        rows = [
            sale(date=JANUARY, item=n, received_at=datetime(2000, 1, n))
            for n in (2, 3, 9)
        ]
        table.land(create_sales_df(spark, rows), "first")
        landed_files = table.read().inputFiles()
        assert len(landed_files) == 2

        def scan_with_corruption(self, names):
            names = list(names)
            df = original_scan(self, names)
            return df.withColumn("ss_item_sk", F.lit(0)) if "months" in names[0] else df

        monkeypatch.setattr(SalesFiles, "_scan", scan_with_corruption)
        with pytest.raises(RuntimeError, match="differs"):
            table.compact()
        assert table.read().inputFiles() == landed_files
