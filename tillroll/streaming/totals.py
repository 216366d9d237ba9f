"""Streaming totals per store, per day and per sliding window."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.columns import (
    DATE,
    LINE,
    MONEY_TYPE,
    NET_PAID,
    NET_PAID_INC_TAX,
    RECEIVED_AT,
    SALE_ROWS,
    STORE,
    TIME,
    TOTAL,
)
from tillroll.functions.dates import DateRange, calendar_date, day_number
from tillroll.functions.money import money_sum, money_sum_or_zero
from tillroll.metrics import DAYS, STORES
from tillroll.operators.filters import filter_by_date_range, filter_complete_rows
from tillroll.operators.totals import merge_with_saved_totals
from tillroll.operators.validation import REASON, validate_complete_lines
from tillroll.sources.files import join_path, pin_settings
from tillroll.sources.saved_table import SavedTable
from tillroll.sources.text import unpack_text_table
from tillroll.sources.workspace import new_folder_path
from tillroll.streaming.runner import (
    LiveTable,
    cached,
    start_batches,
    start_upserts,
    stream_lines,
    stream_table,
)

# Event times outside this range are treated as invalid and excluded from windowing.
EVENT_TIME_RANGE = DateRange.of_dates(date(1970, 1, 1), date(2999, 12, 31))
SECONDS_PER_DAY = 86_400

STORE_TOTAL_SCHEMA = {STORE: "string", TOTAL: MONEY_TYPE, "line_count": "bigint"}
REJECTED_LINE_SCHEMA = {
    "file_name": "string",
    LINE: "string",
    REASON: "string",
    "line_count": "bigint",
}


def start_store_totals(
    lines_df: DataFrame, output: str, *, interval: str | None = None
) -> LiveTable:
    """Start a stream that sums net paid per store from raw sales lines. Keys remain strings.

    Lines with malformed numbers are written to the ``quarantine`` table without failing the stream.
    Parsing dominates the cost, so both tables are written from a single pass over each micro-batch.
    """
    spark = lines_df.sparkSession
    totals = store_totals_table(spark, output)
    quarantine = quarantine_table(spark, output)

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        is_rejected = F.col(REASON).isNotNull()
        source_cols = [
            F.when(is_rejected, F.col(name)).alias(name) for name in ("file_name", LINE)
        ]
        aggregated_df = (
            validate_complete_lines(batch_df, STORES)
            .groupBy(STORE, REASON, *source_cols)
            .agg(money_sum(NET_PAID).alias(TOTAL), F.count("*").alias("line_count"))
        )
        with cached(aggregated_df):
            quarantine.append(
                aggregated_df.filter(is_rejected).hint("rebalance"), batch=batch_id
            )
            valid_df = aggregated_df.filter(~is_rejected)
            merged_df = merge_with_saved_totals(
                valid_df, totals.read(), totals.key, [TOTAL, "line_count"]
            )
            totals.upsert(merged_df.hint("rebalance"), batch=batch_id)

    return LiveTable(totals, [start_batches(lines_df, output, process_batch, interval)])


def store_totals_table(spark: SparkSession, output: str) -> SavedTable:
    """Return the totals table written by :func:`start_store_totals`. Other applications can read it."""
    return SavedTable(
        spark, join_path(output, "totals"), STORE_TOTAL_SCHEMA, key=[STORE]
    )


def quarantine_table(spark: SparkSession, output: str) -> SavedTable:
    """Return the table of lines rejected by :func:`start_store_totals`, with occurrences per file."""
    return SavedTable(spark, join_path(output, "quarantine"), REJECTED_LINE_SCHEMA)


def start_daily_totals(
    sales: DataFrame, output: str, *, grace_days: int = 2, interval: str | None = None
) -> LiveTable:
    """Start a stream that sums daily revenue including tax.

    Sales received more than ``grace_days`` after the sale date are aggregated separately and copied
    to the ``late`` directory. Lateness depends only on each row's sale date and received date.
    """
    pin_settings(sales.sparkSession, output, grace_days=grace_days)
    valid_df = filter_complete_rows(sales, *DAYS.fields)
    is_late = F.col(DATE) < day_number(F.col(RECEIVED_AT)) - grace_days
    amount = F.col(NET_PAID_INC_TAX)
    totals_df = valid_df.groupBy(DATE).agg(
        F.count_if(~is_late).alias("on_time_rows"),
        money_sum_or_zero(F.when(~is_late, amount)).alias(TOTAL),
        F.count_if(is_late).alias("late_rows"),
        money_sum_or_zero(F.when(is_late, amount)).alias("late_total"),
    )
    return start_upserts(
        totals_df, [DATE], output, interval, {"late": valid_df.filter(is_late)}
    )


def start_sliding_store_totals(
    sales: DataFrame, output: str, *, hours: int = 3, interval: str | None = None
) -> LiveTable:
    """Start a stream that sums net paid per store over windows of ``hours``, sliding on the hour."""
    pin_settings(sales.sparkSession, output, hours=hours)
    valid_df = filter_by_date_range(
        filter_complete_rows(sales, STORE, NET_PAID), EVENT_TIME_RANGE
    ).filter(F.col(TIME).between(0, SECONDS_PER_DAY - 1))
    midnight = calendar_date(F.col(DATE)).cast("timestamp_ntz")
    totals_df = (
        valid_df.withColumn("sold_at", F.timestamp_add("SECOND", F.col(TIME), midnight))
        .groupBy(STORE, F.window("sold_at", f"{hours} hours", "1 hour"))
        .agg(F.count("*").alias(SALE_ROWS), money_sum(NET_PAID).alias(TOTAL))
        .select(STORE, F.col("window.start").alias("window_start"), SALE_ROWS, TOTAL)
    )
    return start_upserts(totals_df, [STORE, "window_start"], output, interval)


def stream_store_totals(
    spark: SparkSession, data_dir: str, *, sales: str | None = None
) -> DataFrame:
    """Stream the sales export files from a directory and return net paid per store."""
    lines_df = stream_lines(
        spark, sales or unpack_text_table(spark, data_dir, "store_sales_text")
    )
    return start_store_totals(
        lines_df, new_folder_path(spark, "live_store_totals")
    ).wait()


def stream_daily_totals(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Return daily revenue with a two-day grace period, aggregating late arrivals separately."""
    sales = stream_table(spark, data_dir, "store_sales")
    output = output or new_folder_path(spark, "live_daily_totals")
    return start_daily_totals(sales, output, interval=interval).wait()


def stream_sliding_store_totals(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Return net paid per store over three-hour event-time windows that slide hourly."""
    sales = stream_table(spark, data_dir, "store_sales")
    output = output or new_folder_path(spark, "live_windows")
    return start_sliding_store_totals(sales, output, interval=interval).wait()
