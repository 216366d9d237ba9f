"""Tests that loads, corrections and refreshes are unaffected by batching and interruptions."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests.helpers import (
    append_rows,
    assert_matches_sql,
    make_change_row,
    get_executed_plan,
    create_df,
    collect_sorted_rows,
    sale,
    sales_line,
    write_tables,
)
from tillroll import DateRange
from tillroll.plans.compaction import compact_sales_table
from tillroll.plans.corrections import (
    CorrectedSales,
    merge_sales_changes,
    restate_store_totals,
)
from tillroll.plans.refresh import (
    ItemTotals,
    backfill_late_sales,
    incremental_item_totals,
)
from tillroll.plans.rollup import rank_from_daily_totals
from tillroll.plans.uploads import UploadedSales, load_sales_uploads
from tillroll.plans.versions import sales_version_history
from tillroll.sources.arrivals import apply_new_files
from tillroll.sources.schemas import TABLE_SCHEMAS
from tillroll.sources.tables import read_files, read_sales, read_table


def create_upload_df(spark, day, lines):
    rows = [
        (1, datetime(2000, 1, day), line_no, line)
        for line_no, line in enumerate(lines, start=1)
    ]
    return create_df(spark, TABLE_SCHEMAS["store_sales_uploads"], rows)


class TestUploads:
    def test_loads_out_of_order_deliveries_across_runs(self, spark, tmp_path, odd_dir):
        uploads = read_table(spark, odd_dir, "store_sales_uploads")
        table = UploadedSales(spark, str(tmp_path))
        for day in (2, 3, 1, 3):
            table.load(uploads.filter(F.day("received_at") == day))
        assert_matches_sql(table.read(), load_sales_uploads, odd_dir)

        full_load = UploadedSales(spark, str(tmp_path / "at_once"))
        full_load.load(uploads)
        assert (
            collect_sorted_rows(table.read_quarantine())
            == collect_sorted_rows(full_load.read_quarantine())
            != []
        )

    def test_fully_quarantined_delivery_replaces_previous_delivery(
        self, spark, tmp_path
    ):
        table = UploadedSales(spark, str(tmp_path))
        table.load(create_upload_df(spark, 1, [sales_line(date=2451500, paid=1)]))
        # Synthetic malformed line with a decimal comma.
        malformed_line = sales_line(date=2451500, paid="1,5")
        table.load(create_upload_df(spark, 2, [malformed_line]))
        assert table.read().collect() == []
        assert collect_sorted_rows(
            table.read_quarantine().select("reason", "line")
        ) == [("bad_net_paid", malformed_line)]

    @pytest.mark.parametrize(
        "step", ["deliveries/*append", "lines/*append", "deliveries/*upsert"]
    )
    def test_restart_does_not_duplicate_rows(
        self, spark, tmp_path, stop_before_commit, step
    ):
        lines = create_upload_df(
            spark, 1, [sales_line(date=2451500, paid=1)] * 2 + [""]
        )
        table = UploadedSales(spark, str(tmp_path))
        stop_before_commit(f"*/{step}*")
        with pytest.raises(InterruptedError):
            table.load(lines)
        table.load(lines)
        assert collect_sorted_rows(table.read().select("line_no")) == [(1,), (2,)]
        assert collect_sorted_rows(table.read_quarantine().select("line_no")) == [(3,)]

    def test_date_range_prunes_month_partitions(self, spark, tmp_path):
        table = UploadedSales(spark, str(tmp_path))
        days = (2451400, 2451545, 2451546, 2451600)
        table.load(
            create_upload_df(spark, 1, [sales_line(date=day, paid=1) for day in days])
        )
        january_sales = table.read(DateRange(2451546, 2451560))
        assert collect_sorted_rows(january_sales.select("ss_sold_date_sk")) == [
            (2451546,)
        ]
        assert (
            ">= 200001" in get_executed_plan(january_sales).split("PartitionFilters")[1]
        )


class TestCorrections:
    def test_merge_is_idempotent_and_order_independent(self, spark, tmp_path, odd_dir):
        changes = read_table(spark, odd_dir, "store_sales_changes")
        table = CorrectedSales(spark, str(tmp_path))
        table.add(read_sales(spark, odd_dir), "all")
        for predicate in ("change_id % 2 = 0", "change_id % 2 = 1", "true"):
            table.merge(changes.filter(predicate))
        assert_matches_sql(table.sales.read(), merge_sales_changes, odd_dir)
        table.sales.compact()
        assert_matches_sql(table.sales.read(), merge_sales_changes, odd_dir)

    def test_changes_apply_to_late_arriving_sales(self, spark, tmp_path, odd_dir):
        table = CorrectedSales(spark, str(tmp_path))
        table.merge(read_table(spark, odd_dir, "store_sales_changes"))
        table.add(read_sales(spark, odd_dir), "late")
        assert_matches_sql(table.sales.read(), merge_sales_changes, odd_dir)

    @pytest.mark.parametrize("step", ["sales/_commits/*upsert*", "applied/_commits/*"])
    def test_interrupted_merge_can_restart(
        self, spark, tmp_path, odd_dir, stop_before_commit, step
    ):
        stop_before_commit(f"*/{step}")
        with pytest.raises(InterruptedError):
            merge_sales_changes(spark, odd_dir, output=str(tmp_path))
        count_before_restart = CorrectedSales(spark, str(tmp_path)).sales.read().count()
        merged = merge_sales_changes(spark, odd_dir, output=str(tmp_path))
        assert count_before_restart in (
            read_sales(spark, odd_dir).count(),
            merged.count(),
        )
        assert_matches_sql(merged, merge_sales_changes, odd_dir)

    def test_totals_apply_new_changes_and_ignore_replays(self, spark, tmp_path):
        sale_fields = {"ticket": 1, "item": 1, "date": 2451500}
        data_dir = write_tables(
            tmp_path,
            store_sales=[sale(**sale_fields, store=1, paid=10)] * 2,
            store_sales_changes=[
                make_change_row(1, "U", **sale_fields, store=2, paid=7)
            ],
        )
        output = str(tmp_path / "totals")
        for _ in range(2):
            restated = restate_store_totals(spark, data_dir, output=output)
            assert collect_sorted_rows(restated) == [(1, 20, 0, -20), (2, 0, 7, 7)]
        append_rows(
            tmp_path,
            "store_sales_changes",
            [make_change_row(2, "U", **sale_fields, store=1, paid=9)],
        )
        assert collect_sorted_rows(
            restate_store_totals(spark, data_dir, output=output)
        ) == [(1, 20, 9, -11)]

    def test_totals_include_sales_added_since_last_run(self, spark, tmp_path):
        sale_fields = {"item": 1, "date": 2451500, "store": 1, "paid": 10}
        data_dir = write_tables(tmp_path, store_sales=[sale(**sale_fields, ticket=1)])
        output = str(tmp_path / "totals")
        restate_store_totals(spark, data_dir, output=output)
        new_sales = [
            sale(**sale_fields, ticket=ticket, received_at=datetime(2000, 1, 2))
            for ticket in (2, 3)
        ]
        append_rows(tmp_path, "store_sales", new_sales)
        append_rows(
            tmp_path, "store_sales_changes", [make_change_row(1, "D", ticket=2, item=1)]
        )
        for _ in range(2):
            restated = restate_store_totals(spark, data_dir, output=output)
            assert collect_sorted_rows(restated) == [(1, 30, 20, -10)]


class TestRefresh:
    def test_item_totals_are_independent_of_batch_boundaries(
        self, spark, tmp_path, odd_dir
    ):
        sales = read_sales(spark, odd_dir)
        totals = ItemTotals(spark, str(tmp_path))
        for bucket in (2, 0, 2, 1):
            totals.add(
                sales.filter(F.pmod(F.hash("ss_store_sk"), F.lit(3)) == bucket),
                f"part-{bucket}",
            )
        assert_matches_sql(totals.table.read(), incremental_item_totals, odd_dir)

    def test_item_totals_resume_from_first_uncommitted_quarter(
        self, spark, tmp_path, odd_dir, stop_before_commit
    ):
        stop_before_commit("*_2000-Q4")
        with pytest.raises(InterruptedError):
            incremental_item_totals(spark, odd_dir, output=str(tmp_path))
        totals = incremental_item_totals(spark, odd_dir, output=str(tmp_path))
        assert_matches_sql(totals, incremental_item_totals, odd_dir)
        committed_quarters = [
            path.name[-7:] for path in sorted((tmp_path / "_commits").glob("0*/0*"))
        ]
        assert committed_quarters == ["1999-Q4", "2000-Q1", "2000-Q4", "2001-Q1"]

    def test_item_totals_include_new_rows_in_processed_quarter(self, spark, tmp_path):
        output = str(tmp_path / "totals")
        for sale_count, month in enumerate((1, 2, 4), start=1):
            row = sale(
                date=1, item=7, quantity=10, received_at=datetime(2000, month, 1)
            )
            append_rows(tmp_path, "store_sales", [row])
            for _ in range(2):
                totals = incremental_item_totals(spark, str(tmp_path), output=output)
                assert collect_sorted_rows(totals) == [
                    (7, 10 * sale_count, sale_count, row["received_at"])
                ]

    def test_backfill_is_idempotent_and_writes_only_affected_days(
        self, spark, tmp_path
    ):
        late_arrival = datetime(2000, 12, 1)
        sales = [sale(date=day, with_tax=5) for day in (1, 2)]
        sales += [
            sale(date=day, with_tax=0, received_at=late_arrival) for day in (2, 3)
        ]
        data_dir = write_tables(tmp_path, store_sales=sales)
        output = tmp_path / "days"
        for _ in range(2):
            assert collect_sorted_rows(
                backfill_late_sales(spark, data_dir, output=str(output))
            ) == [
                (1, 5, 5, 0, "unchanged"),
                (2, 5, 5, 1, "restated"),
                (3, None, 0, 1, "new"),
            ]
        (upsert_dir,) = output.glob("rows/commit=*upsert*")
        assert collect_sorted_rows(
            spark.read.parquet(str(upsert_dir)).select("ss_sold_date_sk")
        ) == [(2,), (3,)]

        append_rows(
            tmp_path,
            "store_sales",
            [sale(date=2, with_tax=4, received_at=late_arrival)],
        )
        daily_totals = collect_sorted_rows(
            backfill_late_sales(spark, data_dir, output=str(output))
        )
        assert daily_totals[1] == (2, 5, 9, 2, "restated")

    def test_backfill_includes_backdated_rows_added_after_publication(
        self, spark, tmp_path
    ):
        append_rows(tmp_path, "store_sales", [sale(date=1, with_tax=5)])
        data_dir = str(tmp_path)
        output = str(tmp_path / "days")
        backfill_late_sales(spark, data_dir, output=output)
        append_rows(tmp_path, "store_sales", [sale(date=1, with_tax=7)])
        with pytest.raises(ValueError, match="other settings"):
            backfill_late_sales(
                spark, data_dir, published_at=datetime(1999, 1, 1), output=output
            )
        for _ in range(2):
            daily_totals = backfill_late_sales(spark, data_dir, output=output)
            assert collect_sorted_rows(daily_totals) == [(1, 5, 12, 1, "restated")]


class TestNewFiles:
    """Incremental loads of files with timestamps at, before and after those already processed."""

    @staticmethod
    def land(data_dir, ticket):
        sale_fields = {
            "ticket": ticket,
            "date": 2451500,
            "store": 1,
            "quantity": 1,
            "paid": 10,
        }
        timestamps = [
            datetime(2000, 2, 1),
            datetime(2000 - ticket, 2, 1),
            datetime(2000 + ticket, 2, 1),
        ]
        rows = [
            sale(**sale_fields, item=item, received_at=ts)
            for item, ts in enumerate(timestamps)
        ]
        append_rows(data_dir, "store_sales", rows)
        append_rows(
            data_dir,
            "store_sales_changes",
            [make_change_row(ticket, "D", ticket=ticket + 1, item=0)],
        )

    @pytest.mark.parametrize(
        ("query", "step"),
        [
            (incremental_item_totals, "*/loads/_commits/*"),
            (incremental_item_totals, "*_load-1_1998-Q1"),
            (incremental_item_totals, "*_load-1_2000-Q1"),
            (incremental_item_totals, "*_load-1_2002-Q1"),
            (restate_store_totals, "*/uncorrected/_commits/*"),
            (restate_store_totals, "*/restated/_commits/*"),
            (merge_sales_changes, "*/applied/_commits/*"),
            (sales_version_history, "*upsert*"),
            (compact_sales_table, "*/listing/_commits/*replace*"),
        ],
    )
    def test_rerun_after_interruption_matches_fresh_run(
        self, spark, tmp_path, stop_before_commit, query, step
    ):
        data_dir = write_tables(tmp_path)
        output = str(tmp_path / "output")
        self.land(tmp_path, 1)
        query(spark, data_dir, output=output)
        self.land(tmp_path, 2)
        stop_before_commit(step)
        with pytest.raises(InterruptedError):
            query(spark, data_dir, output=output)
        self.land(tmp_path, 3)
        assert_matches_sql(query(spark, data_dir, output=output), query, data_dir)

    def test_load_reads_only_new_files_and_rejects_modified_files(
        self, spark, tmp_path
    ):
        data_dir = tmp_path / "odd name%"
        recorded_loads = []

        def ingest_new_files():
            def record_load(df, load_id):
                recorded_loads.append((load_id, len(df.inputFiles()), df.count()))

            paths = apply_new_files(
                spark, str(data_dir), "store_sales", str(tmp_path / "out"), record_load
            )
            return read_files(spark, "store_sales", paths)

        self.land(data_dir, 1)
        first_file = data_dir / "store_sales.parquet" / "part-000.parquet"
        first_file = first_file.rename(first_file.with_name("a[1] {b}*.parquet"))
        assert ingest_new_files().count() == 3
        self.land(data_dir, 2)
        assert [ingest_new_files().count(), ingest_new_files().count()] == [6, 6]
        assert recorded_loads == [("load-0", 1, 3), ("load-1", 1, 3)]
        # Deliberately corrupt a file that has already been ingested.
        first_file.write_bytes(b"PAR1")
        with pytest.raises(ValueError, match="has changed"):
            ingest_new_files()

    def test_daily_totals_include_rows_appended_to_export(self, spark, tmp_path):
        row = {"line": sales_line(date=2451500, item=7, quantity=2)}
        for expected_total in (2, 4):
            append_rows(tmp_path, "store_sales_text", [row])
            ranking = rank_from_daily_totals(
                spark, str(tmp_path), output=str(tmp_path / "days")
            )
            assert collect_sorted_rows(ranking) == [(1, "7", expected_total)]
