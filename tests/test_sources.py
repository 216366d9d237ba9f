"""Tests for delimited text parsing, result files and the shared working directory."""

from decimal import Decimal
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.helpers import (
    collect_sorted_rows,
    session_settings,
    shared_folder_at,
    write_lines,
    read_output_lines,
)
from tillroll import STORES
from tillroll.jobs import totals_schema
from tillroll.plans.ranking_jobs import write_ranking
from tillroll.sources import results
from tillroll.sources.schemas import STORE_LAYOUT
from tillroll.sources.text import read_delimited
from tillroll.sources.workspace import materialize, get_shared_folder

MANY_PARTITIONS_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.files.maxPartitionBytes": 20_000,
}


def test_delimited_fields_are_read_verbatim(spark, tmp_path):
    lines = ['1|"a|b\\|#c|NULL| é |\x00|900|more|fields|', "2|x", "", "   ", "|||"]
    df = read_delimited(spark, write_lines(tmp_path / "store.dat", lines), STORE_LAYOUT)
    assert collect_sorted_rows(df) == [
        ("1", '"a', "b\\", "#c", "NULL", " é ", "\x00", "900"),
        ("2", "x", *[None] * 6),
        (None,) * 8,
    ]


def test_totals_written_as_doubles_can_be_read_as_decimals(spark, tmp_path):
    path = write_lines(
        tmp_path / "totals", ["1\t1.23456789E7", "2\t100.00000000000001"]
    )
    totals_df = results.read_rows(spark, path, totals_schema(STORES))
    assert collect_sorted_rows(totals_df) == [
        ("1", Decimal("12345678.90")),
        ("2", Decimal("100.00")),
    ]


@pytest.mark.parametrize("one_file", [True, False])
def test_export_preserves_order_across_partitions(spark, tmp_path, large_dir, one_file):
    output_dir = tmp_path / "export"
    with session_settings(spark, MANY_PARTITIONS_CONF):
        numbered_lines = collect_sorted_rows(
            write_ranking(spark, large_dir, one_file=one_file, output=str(output_dir))
        )
    lines = read_output_lines(output_dir)
    assert (len(list(output_dir.glob("part-*"))) == 1) == one_file
    assert numbered_lines == list(enumerate(lines, start=1))
    rows = [line.split("\t") for line in lines]
    assert rows == sorted(rows, key=lambda row: (-Decimal(row[1]), row[0]))


def test_write_sorted_writes_multiple_files_by_default(spark, tmp_path):
    output_dir = tmp_path / "export"
    with session_settings(spark, MANY_PARTITIONS_CONF):
        results.write_sorted(spark.range(1000), [F.desc("id")], str(output_dir))
    assert len(list(output_dir.glob("part-*"))) > 1
    assert read_output_lines(output_dir) == [
        str(number) for number in reversed(range(1000))
    ]


def test_writers_do_not_overwrite_existing_output(spark, tmp_path):
    write_lines(tmp_path / "part-0", ["keep me"])
    df = spark.range(3).select(
        F.col("id").alias("place"), F.col("id").alias("ss_sold_date_sk")
    )
    for write in (
        lambda path: results.write_rows(df, path),
        lambda path: results.write_top(df, path),
        lambda path: results.write_by_period(df, path, [1]),
        lambda path: results.write_sorted(df, [F.col("place")], path),
    ):
        with pytest.raises(Exception, match="already exists"):
            write(str(tmp_path))
    assert read_output_lines(tmp_path) == ["keep me"]


def test_materialize_writes_to_configured_shared_folder(spark, tmp_path):
    with shared_folder_at(spark, tmp_path):
        materialized_df = materialize(spark.range(5), "numbers")
    assert all(str(tmp_path) in path for path in materialized_df.inputFiles())
    assert materialized_df.count() == 5


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_shared_folder(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
