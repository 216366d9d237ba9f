"""Read files as streams, and write streams to saved tables with exactly-once semantics."""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from tillroll.columns import LINE
from tillroll.sources.files import join_path, is_file
from tillroll.sources.saved_table import SavedTable
from tillroll.sources.schemas import TABLE_SCHEMAS, to_ddl
from tillroll.sources.tables import table_path

BatchHandler = Callable[[DataFrame, str], None]

# Cap the files per micro-batch so that stopping partway through a backlog loses little work.
FILES_PER_BATCH = 10_000
ROWS_PER_FILE = 1_000_000

# Keep state on disk instead of the heap, and checkpoint changelogs instead of full snapshots.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Counting the keys would cost a lookup for every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_SETTINGS_LOCK = Lock()


@dataclass(frozen=True)
class LiveTable:
    """A saved table and the streaming queries that write to it and its side outputs."""

    table: SavedTable
    queries: Sequence[StreamingQuery]

    def wait(self) -> DataFrame:
        """Wait for all queries to terminate and return the table. If one fails, all are stopped."""
        active_queries = list(self.queries)
        try:
            while active_queries:
                active_queries = [
                    query for query in active_queries if not query.awaitTermination(1)
                ]
        finally:
            self.stop()
        return self.table.read()

    def stop(self) -> None:
        """Stop all queries. An interrupted batch is replayed on restart."""
        for query in self.queries:
            query.stop()


def stream_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read a table as a stream, including files that are added to it later."""
    path = table_path(data_dir, table_name)
    if is_file(spark, path):
        # The file source requires a directory or glob, so use a glob matching only this file.
        path = table_path(data_dir, "{" + table_name + "}")
    return (
        _create_stream_reader(spark, files_per_batch)
        .schema(to_ddl(TABLE_SCHEMAS[table_name]))
        .parquet(path)
    )


def stream_lines(
    spark: SparkSession, input_dir: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream the text files in ``input_dir`` as ``file_name`` and ``line`` columns."""
    lines = _create_stream_reader(spark, files_per_batch).text(input_dir)
    return lines.select("_metadata.file_name", "value").toDF("file_name", LINE)


def start_batches(
    rows: DataFrame, output: str, handler: BatchHandler, interval: str | None
) -> StreamingQuery:
    """Start a query that calls ``handler`` with each micro-batch and its name.

    After a restart Spark may replay a batch under the same name, and a saved table then skips it.
    With an ``interval`` such as "1 minute" the query runs until it is stopped; without one it
    terminates after processing the available files.

    Filter and project ``rows`` beforehand: nothing in ``handler`` is pushed down to the scan.
    """
    writer = rows.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, batch_id: handler(batch_df, f"batch-{batch_id}")
    )
    return _start_query(writer, join_path(output, "_checkpoints", "batches"), interval)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` within the context. Writing them out would leave a directory per batch."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def start_updates(
    aggregated_df: DataFrame, output: str, handler: BatchHandler, interval: str | None
) -> StreamingQuery:
    """Run :func:`start_batches` on a streaming aggregation; each batch holds the updated rows."""

    def process_batch(batch_df: DataFrame, batch_name: str) -> None:
        with cached(batch_df):
            # Spark commits state only if the batch is fully evaluated, even when it is skipped.
            # Stateful batches don't use AQE, so coalesce small partitions here.
            if row_count := batch_df.count():
                handler(
                    batch_df.coalesce(math.ceil(row_count / ROWS_PER_FILE)), batch_name
                )

    with _SETTINGS_LOCK, _use_state_store_defaults(aggregated_df.sparkSession):
        return start_batches(aggregated_df, output, process_batch, interval)


def start_upserts(
    totals: DataFrame,
    key: Sequence[str],
    output: str,
    interval: str | None,
    side_outputs: Mapping[str, DataFrame] | None = None,
) -> LiveTable:
    """Upsert a streaming aggregation into the ``totals`` table under ``output``.

    Only updated rows are written. Each of ``side_outputs`` is appended, exactly once, to a
    Parquet directory of the same name.
    """
    table = SavedTable(
        totals.sparkSession, join_path(output, "totals"), dict(totals.dtypes), key
    )

    def upsert_batch(batch_df: DataFrame, batch_name: str) -> None:
        table.upsert(batch_df, batch=batch_name)

    queries = [start_updates(totals, output, upsert_batch, interval)]
    for name, side_output_df in (side_outputs or {}).items():
        writer = side_output_df.writeStream.format("parquet").option(
            "path", join_path(output, name)
        )
        queries.append(
            _start_query(writer, join_path(output, "_checkpoints", name), interval)
        )
    return LiveTable(table, queries)


def _create_stream_reader(
    spark: SparkSession, files_per_batch: int
) -> DataStreamReader:
    # By default Spark would skip a file that arrives with a modification time over a week old.
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )


def _start_query(
    writer: DataStreamWriter, checkpoint_dir: str, interval: str | None
) -> StreamingQuery:
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        writer.option("checkpointLocation", checkpoint_dir).trigger(**trigger).start()
    )


@contextmanager
def _use_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store configs. A query copies them at startup."""
    unset_keys = [key for key in STATE_SETTINGS if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, STATE_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
