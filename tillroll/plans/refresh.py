"""Incremental updates of saved totals from newly arrived files."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.columns import (
    DATE,
    ITEM,
    LAST_RECEIVED,
    MONEY_TYPE,
    NET_PAID_INC_TAX,
    QUANTITY,
    RECEIVED_AT,
    SALE_ROWS,
    TOTAL,
)
from tillroll.functions.dates import timestamp_ntz_literal
from tillroll.functions.money import money_sum, zero_if_null
from tillroll.metrics import DAYS, ITEMS
from tillroll.operators.filters import filter_complete_rows
from tillroll.operators.totals import merge_with_saved_totals, sum_sales
from tillroll.sources.arrivals import apply_new_files
from tillroll.sources.files import pin_settings
from tillroll.sources.saved_table import SavedTable
from tillroll.sources.workspace import materialize, new_folder_path

ITEM_TOTAL_SCHEMA = {
    ITEM: "bigint",
    TOTAL: "bigint",
    SALE_ROWS: "bigint",
    LAST_RECEIVED: "timestamp_ntz",
}
PUBLISHED_DAY_SCHEMA = {
    DATE: "bigint",
    "published_total": MONEY_TYPE,
    TOTAL: MONEY_TYPE,
    "added_rows": "bigint",
}


class ItemTotals:
    """Units sold per item, stored in ``folder`` and updated incrementally in batches."""

    def __init__(self, spark: SparkSession, folder: str):
        self.table = SavedTable(spark, folder, ITEM_TOTAL_SCHEMA, key=[ITEM])

    def add(self, sales: DataFrame, batch_id: str) -> None:
        """Merge a batch of sales into the totals. Idempotent per ``batch_id``."""
        self._upsert(self._summarize(sales), batch_id)

    def add_by_quarter(self, sales: DataFrame, load_id: str) -> None:
        """Merge sales in one batch per calendar quarter of arrival, oldest first.

        The sales are scanned once for all batches. The number of quarters is bounded, so they are
        safe to collect to the driver.
        """
        with_quarter = sales.withColumn(
            "quarter", F.year(RECEIVED_AT) * 10 + F.quarter(RECEIVED_AT)
        )
        batches = materialize(
            self._summarize(with_quarter, "quarter"), "quarters", ["quarter"]
        )
        for (key,) in sorted(batches.select("quarter").distinct().collect()):
            year, quarter = divmod(key, 10)
            self._upsert(
                batches.filter(F.col("quarter") == key), f"{load_id}_{year}-Q{quarter}"
            )

    @staticmethod
    def _summarize(sales: DataFrame, *group_cols: str) -> DataFrame:
        return (
            filter_complete_rows(sales, *ITEMS.fields)
            .groupBy(*group_cols, ITEM)
            .agg(
                F.sum(QUANTITY).alias(TOTAL),
                F.count("*").alias(SALE_ROWS),
                F.max(RECEIVED_AT).alias(LAST_RECEIVED),
            )
        )

    def _upsert(self, summary: DataFrame, batch_id: str) -> None:
        saved = self.table.read()
        updates = merge_with_saved_totals(
            summary, saved, [ITEM], [TOTAL, SALE_ROWS], maxima=[LAST_RECEIVED]
        )
        self.table.upsert(updates, batch=batch_id)


class PublishedDays:
    """Originally published and current daily revenue including tax, stored in ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.table = SavedTable(spark, folder, PUBLISHED_DAY_SCHEMA, key=[DATE])

    def publish(self, sales: DataFrame, batch_id: str) -> bool:
        """Publish daily totals if the table is new; return whether this is the published batch."""
        if self.table.is_new():
            initial_cols = {"published_total": F.col(TOTAL), "added_rows": F.lit(0)}
            daily_totals = sum_sales(sales, DAYS).withColumns(initial_cols)
            self.table.replace(daily_totals, batch=f"{batch_id}_published")
        return self.table.has_batch(f"{batch_id}_published")

    def backfill(self, sales: DataFrame, batch_id: str) -> None:
        """Add unpublished sales, upserting only the affected days. Idempotent per ``batch_id``."""
        late_totals = (
            filter_complete_rows(sales, *DAYS.fields)
            .groupBy(DATE)
            .agg(
                money_sum(NET_PAID_INC_TAX).alias("late_total"),
                F.count("*").alias("late_rows"),
            )
        )
        restated_cols = {
            TOTAL: zero_if_null(TOTAL) + F.col("late_total"),
            "added_rows": zero_if_null("added_rows") + F.col("late_rows"),
        }
        updates = late_totals.join(self.table.read(), DATE, "left").withColumns(
            restated_cols
        )
        self.table.upsert(updates, batch=batch_id)

    def read(self) -> DataFrame:
        """Return each day with its ``status``: new, restated or unchanged since publication."""
        status = (
            F.when(F.col("published_total").isNull(), "new")
            .when(F.col("added_rows") > 0, "restated")
            .otherwise("unchanged")
        )
        return self.table.read().withColumn("status", status)


def incremental_item_totals(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Merge each quarter's arrivals into the saved item totals without reaggregating old sales.

    Rerunning with the same ``output`` reads only the files that have landed since the last run.
    """
    totals = ItemTotals(spark, output or new_folder_path(spark, "item_totals"))
    apply_new_files(
        spark, data_dir, "store_sales", totals.table.path, totals.add_by_quarter
    )
    return totals.table.read()


def backfill_late_sales(
    spark: SparkSession,
    data_dir: str,
    *,
    published_at: datetime = datetime(2000, 12, 1),
    output: str | None = None,
) -> DataFrame:
    """Return daily totals both as originally published and as restated with late-arriving sales.

    The first run publishes the sales received before ``published_at``. Rerunning with the same
    ``output`` backfills all rows from newly landed files, regardless of their received timestamp.
    """
    output = output or new_folder_path(spark, "published_days")
    pin_settings(spark, output, published_at=published_at)
    published_days = PublishedDays(spark, output)
    is_on_time = F.col(RECEIVED_AT) < timestamp_ntz_literal(published_at.isoformat())

    def process_batch(sales: DataFrame, batch_id: str) -> None:
        is_initial_load = published_days.publish(sales.filter(is_on_time), batch_id)
        published_days.backfill(
            sales.filter(~is_on_time) if is_initial_load else sales, batch_id
        )

    apply_new_files(spark, data_dir, "store_sales", output, process_batch)
    return published_days.read()
