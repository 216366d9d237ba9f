"""End-to-end tests for the ranking jobs on text files. Malformed records are synthetic."""

import gzip
from pathlib import Path

import pytest

from tests import golden
from tests.helpers import (
    collect_sorted_rows,
    sales_line,
    store_line,
    write_lines,
    read_output_lines,
)
from tillroll import DAYS, ITEMS, PERIOD_CUTS, REPORTING_RANGE, STORES, DateRange
from tillroll.jobs import FloorSpaceJob, TotalsJob
from tillroll.operators.totals import sum_lines
from tillroll.sources.schemas import SALES_LAYOUT
from tillroll.sources.text import read_lines

VALID_SALE = {
    "date": 2451500,
    "store": 1,
    "item": 1,
    "quantity": 1,
    "paid": 1,
    "with_tax": 1,
}


@pytest.mark.parametrize(
    ("metric", "ties", "expected"),
    [
        (STORES, "collapse", golden.TOP_STORES),
        (STORES, "keep", golden.TOP_STORES_WITH_TIES),
        (ITEMS, "collapse", golden.TOP_ITEMS),
        (DAYS, "collapse", golden.TOP_DAYS),
    ],
)
def test_writes_single_file_in_rank_order(
    spark, tmp_path, sales_file, metric, ties, expected
):
    ranking_df = TotalsJob(metric, REPORTING_RANGE, sales_file, ties).run(
        spark, 10, str(tmp_path)
    )
    assert read_output_lines(tmp_path / "out6") == expected
    assert len(list((tmp_path / "out6").glob("part-*"))) == 1
    actual = [
        (rank, f"{key}\t{total}")
        for rank, key, total in collect_sorted_rows(ranking_df)
    ]
    assert actual == list(enumerate(expected, start=1))


def test_floor_space_job_saves_all_stores_and_ranks_active_stores(
    spark, tmp_path, sales_file, store_file
):
    FloorSpaceJob(REPORTING_RANGE, sales_file, store_file).run(spark, 10, str(tmp_path))
    assert sorted(read_output_lines(tmp_path / "out5")) == sorted(golden.ALL_STORES)
    assert read_output_lines(tmp_path / "out6") == golden.TOP_FLOOR_SPACE


@pytest.mark.parametrize("k", [-1, 0, 2, 2**31 - 1])
def test_k_limits_ranking_but_not_saved_totals(spark, tmp_path, sales_file, k):
    ranking_df = TotalsJob(STORES, REPORTING_RANGE, sales_file).run(
        spark, k, str(tmp_path)
    )
    expected = golden.TOP_STORES[: max(k, 0)]
    assert read_output_lines(tmp_path / "out6") == expected
    assert len(list((tmp_path / "out6").glob("part-*"))) == 1
    assert len(ranking_df.collect()) == len(expected)
    assert sorted(read_output_lines(tmp_path / "out5")) == sorted(
        golden.TOP_STORES_WITH_TIES
    )


def test_reversed_date_range_yields_zero_totals_and_empty_ranking(
    spark, tmp_path, sales_file, store_file
):
    job = FloorSpaceJob(DateRange(2451894, 2451392), sales_file, store_file)
    assert job.run(spark, 10, str(tmp_path)).collect() == []
    assert [line.split("\t")[1] for line in read_output_lines(tmp_path / "out5")] == [
        "0.00"
    ] * 7


@pytest.mark.parametrize(
    ("line", "failing"),
    [
        ("|".join(SALES_LAYOUT), {STORES, ITEMS, DAYS}),
        (sales_line(**{**VALID_SALE, "date": "oops", "store": None}), {ITEMS, DAYS}),
        (sales_line(**{**VALID_SALE, "paid": "oops"}), {STORES}),
        (sales_line(**{**VALID_SALE, "quantity": 2**31}), {ITEMS}),
        (
            sales_line(
                **{**VALID_SALE, "date": 2451391, "paid": "oops", "with_tax": "NaN"}
            ),
            set(),
        ),
    ],
)
def test_malformed_number_fails_only_jobs_that_parse_it(spark, tmp_path, line, failing):
    lines_df = read_lines(
        spark, write_lines(tmp_path / "sales.dat", [sales_line(**VALID_SALE), line])
    )
    for metric in (STORES, ITEMS, DAYS):
        totals_df = sum_lines(lines_df, metric, REPORTING_RANGE)
        if metric in failing:
            with pytest.raises(Exception, match="malformed ss_"):
                totals_df.collect()
        else:
            assert len(totals_df.collect()) == 1


def test_malformed_floor_space_fails_even_for_store_without_sales(
    spark, tmp_path, sales_file
):
    store_path = write_lines(tmp_path / "bad.dat", [store_line(4711, "large")])
    with pytest.raises(Exception, match="malformed s_floor_space: 'large'"):
        FloorSpaceJob(REPORTING_RANGE, sales_file, store_path).run(
            spark, 10, str(tmp_path)
        )
    assert not (tmp_path / "out6").exists()


def test_keys_remain_strings_and_quantity_sums_do_not_overflow(spark, tmp_path):
    item_quantities = [
        ("1", 2_000_000_000),
        ("1", 2_000_000_000),
        ("01", 3),
        (" 1", 2),
        ('"1\\', 1),
    ]
    lines = [
        sales_line(**{**VALID_SALE, "item": item, "quantity": units})
        for item, units in item_quantities
    ]
    job = TotalsJob(ITEMS, REPORTING_RANGE, write_lines(tmp_path / "sales.dat", lines))
    ranking = collect_sorted_rows(job.run(spark, 10, str(tmp_path)))
    assert ranking == [
        (1, "1", 4_000_000_000),
        (2, "01", 3),
        (3, " 1", 2),
        (4, '"1\\', 1),
    ]


def test_reads_directory_of_plain_and_compressed_files(spark, tmp_path):
    input_dir = tmp_path / "sales"
    write_lines(input_dir / "a.dat", [f"{line}\r" for line in golden.SALES_LINES[::2]])
    (input_dir / "b.dat.gz").write_bytes(
        gzip.compress("\n".join(golden.SALES_LINES[1::2]).encode())
    )
    TotalsJob(STORES, REPORTING_RANGE, str(input_dir)).run(spark, 10, str(tmp_path))
    assert read_output_lines(tmp_path / "out6") == golden.TOP_STORES


def test_doubles_are_written_unrounded_in_java_format(spark, tmp_path):
    paid_by_store = {1: "12345678.9", 2: "100", 3: "1.005"}
    lines = [
        sales_line(**{**VALID_SALE, "store": store, "paid": text})
        for store, text in paid_by_store.items()
    ]
    job = TotalsJob(
        STORES.as_double(), REPORTING_RANGE, write_lines(tmp_path / "s.dat", lines)
    )
    job.run(spark, 10, str(tmp_path))
    assert read_output_lines(tmp_path / "out6") == [
        "1\t1.23456789E7",
        "2\t100.0",
        "3\t1.005",
    ]


def test_partitions_totals_by_period_without_changing_ranking(
    spark, tmp_path, sales_file
):
    job = TotalsJob(DAYS, REPORTING_RANGE, sales_file, period_cuts=PERIOD_CUTS)
    job.run(spark, 10, str(tmp_path))
    days_by_partition = {
        partition_dir.name: sorted(
            int(line.split("\t")[0]) for line in read_output_lines(partition_dir)
        )
        for partition_dir in (tmp_path / "out5").glob("period=*")
    }
    assert days_by_partition == {
        "period=0": [2451392, 2451484],
        "period=1": [2451485, 2451546],
        "period=2": [],
        "period=3": [2451759, 2451850],
        "period=4": [2451851, 2451894],
    }
    assert read_output_lines(tmp_path / "out6") == golden.TOP_DAYS


@pytest.mark.parametrize("taken", ["out5", "out6"])
def test_existing_output_raises_and_is_not_overwritten(
    spark, tmp_path, sales_file, taken
):
    output_dir = tmp_path / "output"
    write_lines(output_dir / taken / "part-0", ["keep me"])
    with pytest.raises(FileExistsError):
        TotalsJob(STORES, REPORTING_RANGE, sales_file).run(spark, 10, str(output_dir))
    assert [directory.name for directory in output_dir.iterdir()] == [taken]
    assert read_output_lines(output_dir / taken) == ["keep me"]


class TestResume:
    @pytest.fixture
    def job(self, sales_file, store_file):
        return FloorSpaceJob(REPORTING_RANGE, sales_file, store_file)

    def test_reuses_completed_totals_without_reading_inputs(self, spark, tmp_path, job):
        job.save_totals(spark, str(tmp_path))
        for path in (job.sales_path, job.store_path):
            write_lines(Path(path), ["unreadable|" * 23])
        for _ in range(2):
            assert job.run(spark, 10, str(tmp_path), resume=True).count() == 6
        assert read_output_lines(tmp_path / "out6") == golden.TOP_FLOOR_SPACE
        assert sorted(path.name for path in tmp_path.glob("out*")) == ["out5", "out6"]

    def test_recomputes_incomplete_totals(self, spark, tmp_path, job):
        write_lines(tmp_path / "out5" / "part-0", ["1\t5.00\t99999"])
        job.run(spark, 10, str(tmp_path), resume=True)
        assert read_output_lines(tmp_path / "out6") == golden.TOP_FLOOR_SPACE
        assert sorted(read_output_lines(tmp_path / "out5")) == sorted(golden.ALL_STORES)
        assert read_output_lines(tmp_path / "out5.unfinished-1") == ["1\t5.00\t99999"]

    def test_interrupted_stage_publishes_no_output(
        self, spark, tmp_path, job, monkeypatch
    ):
        def raise_interrupted(spark, path):
            raise InterruptedError("stopped for the test")

        with monkeypatch.context() as patched, pytest.raises(InterruptedError):
            patched.setattr(
                "tillroll.sources.files.create_empty_file", raise_interrupted
            )
            job.run(spark, 10, str(tmp_path))
        assert list(tmp_path.glob("out*")) == []
        job.run(spark, 10, str(tmp_path))
        assert read_output_lines(tmp_path / "out6") == golden.TOP_FLOOR_SPACE

    def test_rejects_stage_written_with_different_settings(self, spark, tmp_path, job):
        job.run(spark, 10, str(tmp_path))
        single_day_job = FloorSpaceJob(
            DateRange(2451484, 2451484), job.sales_path, job.store_path
        )
        for resumed_job, k in ((job, 2), (single_day_job, 10)):
            with pytest.raises(FileExistsError, match="other settings"):
                resumed_job.run(spark, k, str(tmp_path), resume=True)
        assert read_output_lines(tmp_path / "out6") == golden.TOP_FLOOR_SPACE

    @pytest.mark.parametrize(
        "line", ["1\t5.00", "1\t-5.00\tbig", "1\t\t7", "1\t5.00\t7\t8", ""]
    )
    def test_fails_on_malformed_line_in_saved_totals(self, spark, tmp_path, job, line):
        write_lines(Path(job.save_totals(spark, str(tmp_path)), "part-99"), [line])
        with pytest.raises(Exception, match="malformed line"):
            job.run(spark, 10, str(tmp_path), resume=True)
