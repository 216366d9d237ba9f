"""Check that streaming results are independent of micro-batch boundaries and restarts."""

import os
import time
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException
from tests.helpers import (
    append_rows,
    make_change_row,
    collect_sorted_rows,
    sale,
    sales_line,
    session_settings,
    shared_folder_at,
    write_lines,
)
from tillroll.sources.tables import read_register
from tillroll.streaming import leaderboards, sales, totals
from tillroll.streaming.runner import (
    STATE_SETTINGS,
    start_batches,
    stream_lines,
    stream_table,
)

MONDAY = 2451547


def test_store_totals_quarantine_bad_lines_exactly_once(
    spark, tmp_path, stop_before_commit
):
    landing_dir = tmp_path / "landing"
    output_dir = str(tmp_path / "output")
    # Synthetic line with a malformed amount.
    bad_line = sales_line(date=1, store=7, paid="n/a")
    write_lines(
        landing_dir / "a.dat", [sales_line(date=1, store=7, paid="1.005"), "cut|off"]
    )
    write_lines(
        landing_dir / "b.dat", [sales_line(date=9, store=7, paid=2), bad_line, bad_line]
    )
    lines_df = stream_lines(spark, str(landing_dir), files_per_batch=1)

    stop_before_commit("*/totals/*_batch-1")
    with pytest.raises(StreamingQueryException, match="stopped for the test"):
        totals.start_store_totals(lines_df, output_dir).wait()
    assert collect_sorted_rows(
        totals.start_store_totals(lines_df, output_dir).wait()
    ) == [("7", Decimal("3.01"), 2)]
    quarantine_df = totals.quarantine_table(spark, output_dir).read()
    assert collect_sorted_rows(quarantine_df) == [
        ("b.dat", bad_line, "bad_net_paid", 2)
    ]


def test_new_file_with_old_modification_time_is_processed(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    line = sales_line(date=1, store=7, paid=2)
    write_lines(landing_dir / "new.dat", [line])
    lines_df = stream_lines(spark, str(landing_dir))
    totals.start_store_totals(lines_df, str(tmp_path / "out")).wait()
    os.utime(write_lines(landing_dir / "old.dat", [line]), (1, 1))
    assert collect_sorted_rows(
        totals.start_store_totals(lines_df, str(tmp_path / "out")).wait()
    ) == [("7", 4, 2)]


def test_late_sales_are_written_to_side_output_exactly_once(spark, tmp_path, odd_dir):
    for _ in range(2):
        daily_totals_df = totals.stream_daily_totals(
            spark, odd_dir, output=str(tmp_path)
        )
    late_row_count = sum(row.late_rows for row in daily_totals_df.collect())
    assert spark.read.parquet(str(tmp_path / "late")).count() == late_row_count > 0


def test_refund_updates_published_leaderboard(spark, tmp_path):
    def process_sales(*new_sales):
        rows = [
            sale(date=day, item=item, quantity=quantity)
            for day, item, quantity in new_sales
        ]
        append_rows(tmp_path, "store_sales", rows)
        stream_df = stream_table(spark, str(tmp_path), "store_sales")
        return collect_sorted_rows(
            leaderboards.start_top_items(stream_df, str(tmp_path / "out"), k=2).wait()
        )

    previous_week_row = (MONDAY - 7, 1, 5, 1)
    assert process_sales(
        (MONDAY, 1, 9), (MONDAY, 2, 5), (MONDAY + 6, 3, 4), (MONDAY - 1, 5, 1)
    ) == [
        previous_week_row,
        (MONDAY, 1, 1, 9),
        (MONDAY, 2, 2, 5),
    ]
    assert process_sales((MONDAY, 1, -5), (MONDAY, 2, -1)) == [
        previous_week_row,
        (MONDAY, 1, 3, 4),
    ]


def test_only_newer_change_restores_deleted_sale(spark, tmp_path):
    def apply_change(change_id, change_type):
        row = make_change_row(change_id, change_type, ticket=1, item=1)
        append_rows(tmp_path, "store_sales_changes", [row])
        current_df = sales.stream_sales_changes(
            spark, str(tmp_path), output=str(tmp_path / "out")
        )
        return [row.change_id for row in current_df.collect()]

    assert [
        apply_change(1, "I"),
        apply_change(5, "D"),
        apply_change(3, "U"),
        apply_change(6, "U"),
    ] == [[1], [], [], [6]]


def test_stream_with_trigger_interval_runs_until_stopped(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    lines_df = stream_lines(spark, str(landing_dir))
    job = totals.start_store_totals(
        lines_df, str(tmp_path / "out"), interval="200 milliseconds"
    )
    try:
        write_lines(tmp_path / "a.dat", [sales_line(date=1, store=7, paid=2)])
        (landing_dir / "a.dat").hardlink_to(tmp_path / "a.dat")
        deadline = time.monotonic() + 120
        while not job.table.has_batch("batch-0") and time.monotonic() < deadline:
            time.sleep(0.2)
        assert collect_sorted_rows(job.table.read()) == [("7", 2, 1)]
        assert all(query.isActive for query in job.queries)
    finally:
        job.stop()
    assert not spark.streams.active


def test_uses_rocksdb_state_store_without_changing_session_conf(
    spark, tmp_path, small_dir
):
    changes_df = stream_table(spark, small_dir, "store_sales_changes")
    job = sales.start_corrected_sales(changes_df, str(tmp_path))
    job.wait()
    assert "rocksdb" in job.queries[0].lastProgress.json
    assert all(spark.conf.get(name, None) is None for name in STATE_SETTINGS)


def test_micro_batches_run_with_aqe_enabled(spark, tmp_path, small_dir):
    aqe_settings = []

    def record_aqe_setting(batch_df, batch):
        aqe_settings.append(
            batch_df.sparkSession.conf.get("spark.sql.adaptive.enabled")
        )

    stream_df = stream_table(spark, small_dir, "store_sales")
    start_batches(
        stream_df, str(tmp_path), record_aqe_setting, interval=None
    ).awaitTermination()
    assert aqe_settings == ["true"]


@pytest.mark.parametrize(
    ("start", "changed"),
    [
        (leaderboards.start_top_items, {"k": 3}),
        (totals.start_daily_totals, {"grace_days": 5}),
        (totals.start_sliding_store_totals, {"hours": 2}),
        (sales.start_distinct_sales, {"fields": ["ss_item_sk"]}),
    ],
)
def test_rejects_restart_with_changed_settings(
    spark, tmp_path, empty_dir, start, changed
):
    stream_df = stream_table(spark, empty_dir, "store_sales")
    start(stream_df, str(tmp_path)).wait()
    with pytest.raises(ValueError, match="other settings"):
        start(stream_df, str(tmp_path), **changed)


def test_streaming_rankings_prune_columns_and_push_down_date_filter(
    spark, tmp_path, small_dir, capsys
):
    def capture_plan(job):
        job.wait()
        job.queries[0].explain()
        return capsys.readouterr().out

    stream_df = stream_table(spark, small_dir, "store_sales")
    stores_df = read_register(spark, small_dir)
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        top_items_plan = capture_plan(
            leaderboards.start_top_items(stream_df, str(tmp_path / "a"))
        )
        floor_space_plan = capture_plan(
            leaderboards.start_floor_space_ranking(
                stream_df, stores_df, str(tmp_path / "b")
            )
        )
    assert (
        "struct<ss_sold_date_sk:bigint,ss_item_sk:bigint,ss_quantity:int>"
        in top_items_plan
    )
    assert (
        "struct<ss_sold_date_sk:bigint,ss_store_sk:bigint,ss_net_paid:decimal(18,2)>"
        in floor_space_plan
    )
    assert "GreaterThanOrEqual(ss_sold_date_sk,2451392)" in floor_space_plan


def test_micro_batches_leave_no_files_in_shared_folder(spark, tmp_path, small_dir):
    write_lines(tmp_path / "landing" / "a.dat", [sales_line(date=1, store=7, paid=2)])
    lines_df = stream_lines(spark, str(tmp_path / "landing"))
    with shared_folder_at(spark, tmp_path / "shared"):
        totals.start_store_totals(lines_df, str(tmp_path / "stores")).wait()
        leaderboards.stream_top_items(spark, small_dir, output=str(tmp_path / "items"))
    assert not (tmp_path / "shared").exists()
