"""Tests for SavedTable updates."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.helpers import create_df, collect_sorted_rows
from tillroll.sources import saved_table
from tillroll.sources.files import create_empty_file, publish
from tillroll.sources.saved_table import ConcurrentUpdateError, SavedTable

SCHEMA = {"key": "int", "value": "string"}


@pytest.fixture
def table(spark, tmp_path):
    return SavedTable(spark, str(tmp_path), SCHEMA, key=["key"], compact_after=3)


@pytest.fixture
def rows(spark):
    return lambda *values: create_df(spark, SCHEMA, values)


def test_new_table_is_empty(table):
    assert table.read().dtypes == list(SCHEMA.items())
    assert table.read().collect() == []


def test_append_and_upsert_apply_inserts_updates_and_deletes(table, rows):
    table.replace(rows((1, "a"), (1, "b"), (2, "c"), (3, "d"), (None, "e")))
    table.append(rows((3, "y")), delete=rows((2, None), (None, None)))
    table.upsert(rows((1, "x")))
    assert collect_sorted_rows(table.read()) == [
        (1, "x"),
        (3, "d"),
        (3, "y"),
        (None, "e"),
    ]
    table.upsert(rows((2, "back")), delete=rows((1, None)))
    assert collect_sorted_rows(table.read()) == [
        (2, "back"),
        (3, "d"),
        (3, "y"),
        (None, "e"),
    ]


def test_batch_writes_are_idempotent_after_compaction(table, rows):
    for _ in range(2):
        for day in range(4):
            table.append(rows((day, "a")), batch=f"day_{day}")
    assert collect_sorted_rows(table.read()) == [(day, "a") for day in range(4)]
    assert table.has_batch("day_0") and not table.has_batch("day")
    assert len(table.unused_folders()) == 4
    active_files = table.read().inputFiles()
    assert not any(
        unused_dir in path
        for unused_dir in table.unused_folders()
        for path in active_files
    )


def test_interrupted_update_is_not_visible_and_can_be_retried(
    table, rows, stop_before_commit
):
    table.replace(rows((1, "old")))
    snapshot_df = table.read()
    stop_before_commit("*_second")
    with pytest.raises(InterruptedError):
        table.upsert(rows((1, "new")), batch="second")
    assert collect_sorted_rows(table.read()) == [(1, "old")]

    table.upsert(rows((1, "new")), batch="second")
    assert collect_sorted_rows(table.read()) == [(1, "new")]
    assert collect_sorted_rows(snapshot_df) == [(1, "old")]


def test_long_commit_log_is_not_listed_or_fully_scanned(
    tmp_path, table, rows, monkeypatch
):
    for version in range(5000):
        commit_dir = tmp_path / "_commits" / f"{version:09d}"
        commit_dir.mkdir(parents=True)
        (commit_dir / f"{version:09d}_replace_0_").touch()
    accessed_paths = []

    def spy_on(func):
        return lambda spark, path, *args: accessed_paths.append(path) or func(
            spark, path, *args
        )

    for name in ("exists", "list_names"):
        monkeypatch.setattr(saved_table, name, spy_on(getattr(saved_table, name)))
    table.replace(rows((1, "a")))
    table.upsert(rows((2, "b")), batch="new")
    table.upsert(rows((3, "c")), batch="new")
    assert collect_sorted_rows(table.read()) == [(1, "a"), (2, "b")]
    assert len(list(tmp_path.glob("_commits/000005001/*_upsert_*_new"))) == 1
    assert len(accessed_paths) < 50 and str(tmp_path / "_commits") not in accessed_paths


@pytest.mark.parametrize("batch", ["same", "other", ""])
def test_conflicting_write_leaves_table_unchanged(spark, table, rows, batch):
    concurrent_writer = SavedTable(spark, table.path, SCHEMA, key=["key"])
    assert concurrent_writer.read().isEmpty()
    table.append(rows((1, "first")), batch="same")
    if batch == "same":
        concurrent_writer.append(rows((1, "second")), batch=batch)
    else:
        with pytest.raises(ConcurrentUpdateError):
            concurrent_writer.append(rows((1, "second")), batch=batch)
        assert not concurrent_writer.has_batch(batch)
    assert collect_sorted_rows(concurrent_writer.read()) == [(1, "first")]
    concurrent_writer.append(rows((2, "again")), batch="other")
    assert collect_sorted_rows(table.read()) == [(1, "first"), (2, "again")]


def test_exactly_one_concurrent_publish_succeeds_per_target(spark, tmp_path):
    def try_publish(writer_id):
        staging_dir = f"{tmp_path}/_draft-{writer_id}"
        create_empty_file(spark, f"{staging_dir}/by-{writer_id}")
        return publish(spark, staging_dir, f"{tmp_path}/{writer_id // 8}")

    with ThreadPoolExecutor(8) as pool:
        successful_ids = [
            writer_id
            for writer_id, published in enumerate(pool.map(try_publish, range(80)))
            if published
        ]
    assert [writer_id // 8 for writer_id in successful_ids] == list(range(10))
    assert {path.name for path in tmp_path.glob("[0-9]/by-*")} == {
        f"by-{writer_id}" for writer_id in successful_ids
    }


def test_small_updates_do_not_rewrite_large_table(spark, table, rows):
    large_df = spark.range(5000).selectExpr("id AS key", "md5(string(id)) AS value")
    table.replace(large_df)
    for key in range(5):
        table.upsert(rows((key, "a")))
    assert table.unused_folders() == []
    table.upsert(large_df)
    assert len(table.unused_folders()) == 7 and table.read().count() == 5000


def test_partitions_can_be_read_selectively(spark, tmp_path, rows):
    table = SavedTable(spark, str(tmp_path), SCHEMA, partition_by="key")
    table.append(rows())
    table.append(rows((1, "a"), (2, "b")))
    table.append(rows((1, "c")))
    assert collect_sorted_rows(table.read_like(rows((1, "z")), ["key"])) == [
        (1, "a"),
        (1, "c"),
    ]
    table.compact()
    assert collect_sorted_rows(table.read()) == [(1, "a"), (1, "c"), (2, "b")]


def test_rejects_invalid_batch_name_and_upsert_without_key(
    spark, tmp_path, table, rows
):
    with pytest.raises(ValueError, match="batch name"):
        table.append(rows(), batch="../elsewhere")
    with pytest.raises(ValueError, match="no key"):
        SavedTable(spark, str(tmp_path), SCHEMA).upsert(rows())
