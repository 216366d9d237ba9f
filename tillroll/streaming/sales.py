"""Streaming deduplication and change data capture (CDC) for individual sales."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.columns import DATE, MONTH, SALE_KEY
from tillroll.functions.dates import month_of
from tillroll.functions.identity import FINGERPRINT_COLUMNS, fingerprint
from tillroll.operators.changes import DELETED, get_latest_changes
from tillroll.operators.joins import bloom_prefilter
from tillroll.sources.files import join_path, pin_settings
from tillroll.sources.saved_table import SavedTable
from tillroll.sources.schemas import RANKED_SALE_SCHEMA, SALES_LAYOUT
from tillroll.sources.workspace import new_folder_path
from tillroll.streaming.runner import (
    LiveTable,
    cached,
    start_batches,
    start_updates,
    stream_table,
)


def start_distinct_sales(
    sales: DataFrame,
    output: str,
    *,
    fields: Collection[str] = tuple(RANKED_SALE_SCHEMA),
    interval: str | None = None,
) -> LiveTable:
    """Append deduplicated sales to a table, no matter how often or how late they are redelivered.

    Duplicates match on all 23 fields. Only ``fields`` are shuffled and stored, with a fingerprint.

    The table itself is the deduplication state: each batch is anti-joined against the fingerprints
    in its month partitions. Only stored rows that pass Bloom filters on the batch's fingerprints
    and dates are shuffled. ``dropDuplicates`` on the stream would keep unbounded state on the
    executors, and send every duplicate of a sale to the same task.
    """
    pin_settings(sales.sparkSession, output, fields=sorted(fields))
    field_schema = {name: SALES_LAYOUT[name] for name in fields}
    table = SavedTable(
        sales.sparkSession,
        join_path(output, "sales"),
        {**field_schema, **dict.fromkeys(FINGERPRINT_COLUMNS, "bigint"), MONTH: "int"},
        partition_by=MONTH,
        compact_after=None,
    )

    def append_new_sales(batch_df: DataFrame, batch_name: str) -> None:
        with cached(batch_df.dropDuplicates(list(FINGERPRINT_COLUMNS))) as deduped_df:
            existing_df = table.read_like(deduped_df, FINGERPRINT_COLUMNS)
            existing_df = (
                bloom_prefilter(existing_df, deduped_df, [DATE])
                if DATE in fields
                else existing_df
            )
            new_df = deduped_df.join(
                existing_df, list(FINGERPRINT_COLUMNS), "left_anti"
            )
            table.append(new_df.hint("rebalance", MONTH), batch=batch_name)

    fingerprinted_df = sales.withColumns(
        {MONTH: month_of(F.col(DATE)), **fingerprint(SALES_LAYOUT)}
    )
    projected_df = fingerprinted_df.select(*table.schema)
    return LiveTable(
        table, [start_batches(projected_df, output, append_new_sales, interval)]
    )


def start_corrected_sales(
    changes: DataFrame, output: str, *, interval: str | None = None
) -> LiveTable:
    """Maintain the current values of every sale in a change log.

    Deletes stay in state as tombstones, so a late-arriving older change cannot restore a sale.
    """
    latest_changes = get_latest_changes(changes)
    schema = dict(latest_changes.drop(DELETED).dtypes)
    table = SavedTable(
        changes.sparkSession, join_path(output, "sales"), schema, key=SALE_KEY
    )

    def apply_changes(batch_df: DataFrame, batch_name: str) -> None:
        is_deleted = F.col(DELETED)
        table.upsert(
            batch_df.filter(~is_deleted),
            delete=batch_df.filter(is_deleted),
            batch=batch_name,
        )

    return LiveTable(
        table, [start_updates(latest_changes, output, apply_changes, interval)]
    )


def stream_distinct_sales(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Deduplicate the sales stream so that redelivered records don't inflate the rankings."""
    sales = stream_table(spark, data_dir, "store_sales")
    output = output or new_folder_path(spark, "live_distinct_sales")
    return (
        start_distinct_sales(sales, output, interval=interval)
        .wait()
        .select(*RANKED_SALE_SCHEMA)
    )


def stream_sales_changes(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Return each corrected sale's current state, handling duplicate and out-of-order changes."""
    changes = stream_table(spark, data_dir, "store_sales_changes")
    output = output or new_folder_path(spark, "live_changes")
    return start_corrected_sales(changes, output, interval=interval).wait()
