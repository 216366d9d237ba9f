"""Streaming rankings.

A refund can drop one key out of the top k and bring another back, so each batch must also rank
totals that it didn't change. Spark's state store exposes only the current batch's keys, so the
totals are kept in a saved table instead, and every batch is merged into it.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.columns import (
    DATE,
    FLOOR_SPACE,
    ITEM,
    MONEY_TYPE,
    MONTH,
    RANK,
    STORE,
    TOTAL,
    WEEK,
)
from tillroll.functions.dates import REPORTING_RANGE, DateRange, month_of, week_start
from tillroll.metrics import ITEMS, STORES
from tillroll.operators.filters import filter_metric_sales, filter_complete_rows
from tillroll.operators.ranking import get_top_totals
from tillroll.operators.stores import (
    get_floor_spaces,
    get_largest_stores,
    join_trading_stores,
)
from tillroll.operators.totals import merge_with_saved_totals, sum_sales
from tillroll.sources.files import join_path, pin_settings
from tillroll.sources.saved_table import SavedTable
from tillroll.sources.tables import read_register
from tillroll.sources.workspace import new_folder_path
from tillroll.streaming.runner import LiveTable, cached, start_batches, stream_table

WEEKLY_TOTAL_SCHEMA = {MONTH: "int", WEEK: "bigint", ITEM: "bigint", TOTAL: "bigint"}
WEEKLY_RANK_SCHEMA = {WEEK: "bigint", RANK: "int", ITEM: "bigint", TOTAL: "bigint"}
STORE_TOTAL_SCHEMA = {STORE: "bigint", TOTAL: MONEY_TYPE}
STORE_RANK_SCHEMA = {RANK: "int", **STORE_TOTAL_SCHEMA, FLOOR_SPACE: "bigint"}


def start_top_items(
    sales: DataFrame, output: str, *, k: int = 10, interval: str | None = None
) -> LiveTable:
    """Maintain the top ``k`` items by quantity for each week.

    Each batch reads only its month partitions of the saved totals, and re-ranks only affected weeks.
    """
    spark = sales.sparkSession
    pin_settings(spark, output, k=k)
    totals = SavedTable(
        spark,
        join_path(output, "totals"),
        WEEKLY_TOTAL_SCHEMA,
        key=[MONTH, WEEK, ITEM],
        partition_by=MONTH,
    )
    leaderboards = SavedTable(
        spark, join_path(output, "ranking"), WEEKLY_RANK_SCHEMA, key=[WEEK]
    )

    def process_batch(batch_df: DataFrame, batch_name: str) -> None:
        sales_with_week = batch_df.withColumn(WEEK, week_start(F.col(DATE)))
        weekly_totals = sum_sales(sales_with_week, ITEMS, within=[WEEK]).withColumn(
            MONTH, month_of(F.col(WEEK))
        )
        with cached(weekly_totals) as deltas:
            merged_totals = merge_with_saved_totals(
                deltas, totals.read_like(deltas, totals.key), totals.key, [TOTAL]
            )
            totals.upsert(merged_totals.hint("rebalance", MONTH), batch=batch_name)
            affected_week_totals = totals.read_like(deltas, [WEEK])
            leaderboards.upsert(
                get_top_totals(affected_week_totals, ITEM, k, within=[WEEK]),
                batch=batch_name,
            )

    valid_sales = filter_complete_rows(sales, *ITEMS.fields).select(*ITEMS.fields)
    return LiveTable(
        leaderboards, [start_batches(valid_sales, output, process_batch, interval)]
    )


def start_floor_space_ranking(
    sales: DataFrame,
    store_dim: DataFrame,
    output: str,
    *,
    k: int = 10,
    dates: DateRange = REPORTING_RANGE,
    interval: str | None = None,
) -> LiveTable:
    """Maintain the top ``k`` trading stores by floor space, using a static store dimension."""
    spark = sales.sparkSession
    pin_settings(spark, output, k=k, dates=dates)
    totals = SavedTable(
        spark, join_path(output, "totals"), STORE_TOTAL_SCHEMA, key=[STORE]
    )
    ranking = SavedTable(spark, join_path(output, "ranking"), STORE_RANK_SCHEMA)

    def process_batch(batch_df: DataFrame, batch_name: str) -> None:
        deltas = sum_sales(batch_df, STORES)
        totals.upsert(
            merge_with_saved_totals(deltas, totals.read(), totals.key, [TOTAL]),
            batch=batch_name,
        )
        stores = join_trading_stores(totals.read(), get_floor_spaces(store_dim))
        ranking.replace(get_largest_stores(stores, k), batch=batch_name)

    valid_sales = filter_metric_sales(sales, STORES, dates)
    return LiveTable(
        ranking, [start_batches(valid_sales, output, process_batch, interval)]
    )


def stream_top_items(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = 10,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Stream sales into weekly leaderboards of the top items by quantity and return them."""
    sales = stream_table(spark, data_dir, "store_sales")
    output = output or new_folder_path(spark, "live_top_items")
    return start_top_items(sales, output, k=k, interval=interval).wait()


def stream_floor_space_ranking(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = 10,
    dates: DateRange = REPORTING_RANGE,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Stream sales into the floor space ranking and return it."""
    sales = stream_table(spark, data_dir, "store_sales")
    store_dim = read_register(spark, data_dir)
    output = output or new_folder_path(spark, "live_floor_space")
    live_table = start_floor_space_ranking(
        sales, store_dim, output, k=k, dates=dates, interval=interval
    )
    return live_table.wait()
