"""Exactly-once incremental processing of a table's files, independent of row timestamps.

The new files found in a run form one *load*. They are recorded in a ledger before processing, so an
interrupted load is retried with the same files and batch id, which lets a saved table skip a batch
it has already written.
"""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.sources.files import join_path, create_empty_file, exists
from tillroll.sources.saved_table import SavedTable
from tillroll.sources.tables import read_files, table_path

_LEDGER_SCHEMA = {"file": "string", "bytes": "bigint", "load": "int"}


def apply_new_files(
    spark: SparkSession,
    data_dir: str,
    table: str,
    output: str,
    process_batch: Callable[[DataFrame, str], None],
) -> list[str]:
    """Call ``process_batch`` with the rows and batch id of each load pending for ``output``.

    Returns the paths of all files processed so far. Raises ``ValueError`` if a recorded file has
    changed size or been removed, since the saved results would no longer match the table.
    """
    ledger = SavedTable(spark, join_path(output, "loads"), _LEDGER_SCHEMA)
    # Safe to collect: both have one entry per file, like Spark's own file listing for a scan.
    paths = _list_files(spark, data_dir, table)
    load_ids = {
        (file_name, size): load_id
        for file_name, size, load_id in ledger.read().collect()
    }
    if changed_files := load_ids.keys() - paths.keys():
        name, _ = min(changed_files)
        raise ValueError(
            f"{table}.parquet{name} has changed since it went into {output}"
        )

    def process_load(load_id: int) -> None:
        marker_path = join_path(ledger.path, "_finished", str(load_id))
        if not exists(spark, marker_path):
            load_paths = [
                paths[file_key]
                for file_key, file_load_id in load_ids.items()
                if file_load_id == load_id
            ]
            process_batch(read_files(spark, table, load_paths), f"load-{load_id}")
            create_empty_file(spark, marker_path)

    last_load_id = max(load_ids.values(), default=-1)
    if load_ids:
        process_load(last_load_id)
    if new_files := sorted(paths.keys() - load_ids.keys()):
        entries = pa.table(
            [*zip(*new_files), [last_load_id + 1] * len(new_files)],
            names=list(_LEDGER_SCHEMA),
        )
        ledger.append(spark.createDataFrame(entries).coalesce(1))
        load_ids |= dict.fromkeys(new_files, last_load_id + 1)
        process_load(last_load_id + 1)
    return list(paths.values())


def _list_files(
    spark: SparkSession, data_dir: str, table: str
) -> dict[tuple[str, int], str]:
    """Map each file's (table-relative name, size) to its path, without opening any files."""
    files = spark.read.format("binaryFile").load(table_path(data_dir, table))
    relative_name = F.substring_index("path", f"/{table}.parquet", -1)
    # Escape glob characters, since Spark readers treat paths as glob patterns.
    escaped_path = F.regexp_replace("path", r"[*?\[\]{}\\]", r"\\$0")
    file_rows = files.select(relative_name, "length", escaped_path).collect()
    return {(file_name, size): path for file_name, size, path in file_rows}
