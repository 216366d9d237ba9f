"""Tests for CLI commands, options and exit codes."""

import pytest

from tests import golden
from tests.helpers import (
    collect_sorted_rows,
    sale,
    sales_line,
    shared_folder_at,
    write_lines,
    write_tables,
    read_output_lines,
)
from tillroll.catalog import find_queries
from tillroll.cli import main
from tillroll.streaming.totals import store_totals_table

DATE_RANGE_ARGS = ["2451392", "2451894"]

pytestmark = pytest.mark.usefixtures("spark")


@pytest.mark.parametrize(
    ("command", "extra", "expected"),
    [
        ("top-stores", ["--ties", "keep"], golden.TOP_STORES_WITH_TIES[:2]),
        ("top-stores", ["--doubles"], ["3\t300.0", "9\t100.0"]),
        ("top-items", [], golden.TOP_ITEMS[:2]),
        ("top-days", ["one", "more"], golden.TOP_DAYS[:2]),
    ],
)
def test_totals_commands(tmp_path, sales_file, command, extra, expected):
    assert (
        main([command, "2", *DATE_RANGE_ARGS, sales_file, str(tmp_path), *extra]) == 0
    )
    assert read_output_lines(tmp_path / "out6") == expected


def test_rerun_requires_resume_flag(tmp_path, sales_file, store_file):
    command = [
        "top-floor-space",
        "10",
        *DATE_RANGE_ARGS,
        sales_file,
        store_file,
        str(tmp_path),
    ]
    assert [main(command), main(command), main([*command, "--resume"])] == [0, 1, 0]
    assert read_output_lines(tmp_path / "out6") == golden.TOP_FLOOR_SPACE


def test_rerank_reads_totals_partitioned_by_period(tmp_path, sales_file):
    assert (
        main(
            [
                "top-days",
                "-1",
                *DATE_RANGE_ARGS,
                sales_file,
                str(tmp_path),
                "--by-period",
            ]
        )
        == 0
    )
    assert len(list((tmp_path / "out5").glob("period=*"))) == 5
    rerank_dir = tmp_path / "again"
    assert (
        main(["rerank", "3", str(tmp_path / "out5"), str(rerank_dir), "--of", "days"])
        == 0
    )
    assert read_output_lines(rerank_dir) == golden.TOP_DAYS[:3]


def test_rerank_reads_floor_space_totals(tmp_path, sales_file, store_file):
    assert (
        main(
            [
                "top-floor-space",
                "1",
                *DATE_RANGE_ARGS,
                sales_file,
                store_file,
                str(tmp_path),
            ]
        )
        == 0
    )
    rerank_dir = tmp_path / "again"
    assert (
        main(
            [
                "rerank",
                "4",
                str(tmp_path / "out5"),
                str(rerank_dir),
                "--of",
                "floor-space",
            ]
        )
        == 0
    )
    assert read_output_lines(rerank_dir) == golden.TOP_FLOOR_SPACE[:4]


def test_rerank_rejects_incomplete_totals(tmp_path):
    write_lines(tmp_path / "out5" / "part-0", ["1\t5"])
    rerank_dir = tmp_path / "again"
    assert (
        main(["rerank", "3", str(tmp_path / "out5"), str(rerank_dir), "--of", "items"])
        == 1
    )
    assert not rerank_dir.exists()


def test_text_query_reads_input_files_in_place(spark, tmp_path, sales_file, store_file):
    options = ["--sales", sales_file, "--stores", store_file, "--output", str(tmp_path)]
    with shared_folder_at(spark, tmp_path / "shared"):
        assert main(["query", "top_stores_by_floor_space", "no tables", *options]) == 0
    assert read_output_lines(tmp_path / "out6") == golden.TOP_FLOOR_SPACE
    assert not (tmp_path / "shared").exists()


def test_report_writes_one_file_per_ranking(tmp_path, small_dir):
    assert main(["report", "3", *DATE_RANGE_ARGS, small_dir, str(tmp_path)]) == 0
    line_counts = {
        directory.name: len(read_output_lines(directory))
        for directory in tmp_path.iterdir()
    }
    assert line_counts == dict.fromkeys(["stores", "items", "days", "floor_space"], 3)


def test_listed_query_writes_parquet_output(spark, tmp_path, small_dir, capsys):
    assert main(["list"]) == 0
    assert "top_k_rows: The top items" in capsys.readouterr().out
    assert main(["query", "top_k_rows", small_dir, str(tmp_path / "result")]) == 0
    assert spark.read.parquet(str(tmp_path / "result")).count() == 10


@pytest.mark.parametrize(
    ("name", "options", "expected"),
    [
        ("top_k_rows", "--k 1 --dates 2000-01-01..2000-01-02", [(1, 8, 3)]),
        ("top_k_rows", "--dates 2451545..2451545", [(1, 7, 2)]),
        ("project_key_measure", "--metric items", [(7, 2), (8, 3)]),
        (
            "top_stores_per_period",
            "--cuts 5 2451546",
            [(1, 1, 1, 4, 4), (2, 1, 1, 5, 5)],
        ),
        (
            "rank_stores_for_many_ranges",
            "--requests 0:1..2 1:0..2451545",
            [(2, 1, 1, 4)],
        ),
    ],
)
def test_query_parameters_are_exposed_as_cli_options(
    spark, tmp_path, name, options, expected
):
    sales = [
        sale(date=2451545, store=1, item=7, quantity=2, paid=4),
        sale(date=2451546, store=1, item=8, quantity=3, paid=5),
    ]
    data_dir = write_tables(tmp_path, store_sales=sales)
    output_dir = str(tmp_path / "result")
    assert main(["query", name, data_dir, output_dir, *options.split()]) == 0
    assert collect_sorted_rows(spark.read.parquet(output_dir)) == expected


def test_query_without_output_dir_prints_preview(small_dir, capsys):
    assert main(["query", "top_k_rows", small_dir]) == 0
    assert "|place|ss_item_sk|total|" in capsys.readouterr().out


def test_query_help_includes_docstring_summary(capsys):
    for name, query in find_queries().items():
        with pytest.raises(SystemExit, match="0"):
            main(["query", name, "--help"])
        assert query.__doc__.splitlines()[0] in capsys.readouterr().out


def test_watch_ingests_each_file_exactly_once(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    output_dir = str(tmp_path / "output")
    for name in ("a.dat", "b.dat"):
        write_lines(landing_dir / name, [sales_line(date=1, store=7, paid=2)])
        assert main(["watch", str(landing_dir), output_dir]) == 0
    assert collect_sorted_rows(store_totals_table(spark, output_dir).read()) == [
        ("7", 4, 2)
    ]


@pytest.mark.parametrize(
    "arguments",
    [
        [],
        ["top-stores", "10", *DATE_RANGE_ARGS, "sales"],
        ["top-items", "10", *DATE_RANGE_ARGS, "sales", "output", "more"],
        ["top-days", "10", *DATE_RANGE_ARGS, "sales"],
        ["top-floor-space", "10", *DATE_RANGE_ARGS, "sales", "output"],
        ["query", "no_such_query", "tables", "output"],
        ["query", "top_k_rows", "tables", "--dates", "2000-01-01"],
        ["query", "write_totals", "tables", "--metric", "weeks"],
    ],
)
def test_invalid_arguments_exit_with_code_2(arguments):
    with pytest.raises(SystemExit) as exc_info:
        main(arguments)
    assert exc_info.value.code == 2


def test_failed_stage_exits_with_code_1(tmp_path):
    # Synthetic record with a malformed amount.
    sales_path = write_lines(
        tmp_path / "sales.dat", [sales_line(date=2451500, store=1, paid="oops")]
    )
    assert (
        main(
            ["top-stores", "10", *DATE_RANGE_ARGS, sales_path, str(tmp_path / "first")]
        )
        == 1
    )
    assert (
        main(
            [
                "top-stores",
                "10",
                *DATE_RANGE_ARGS,
                sales_path + ".missing",
                str(tmp_path / "second"),
            ]
        )
        == 1
    )
