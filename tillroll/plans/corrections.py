"""Apply the change log (inserts, updates and deletes) to stored sales and saved totals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.columns import MONEY_TYPE, NET_PAID, SALE_KEY, STORE, TOTAL
from tillroll.functions.dates import REPORTING_RANGE, DateRange
from tillroll.functions.money import zero_if_null
from tillroll.metrics import STORES
from tillroll.operators.changes import (
    CHANGE_ID,
    DELETED,
    get_latest_changes,
    filter_new_versions,
)
from tillroll.operators.filters import filter_by_date_range, filter_complete_rows
from tillroll.operators.joins import bloom_prefilter, anti_join
from tillroll.operators.totals import merge_with_saved_totals, sum_sales
from tillroll.sources.arrivals import apply_new_files
from tillroll.sources.files import join_path
from tillroll.sources.saved_table import SavedTable
from tillroll.sources.schemas import RANKED_SALE_SCHEMA
from tillroll.sources.tables import read_files, read_table
from tillroll.sources.workspace import materialize, new_folder_path

APPLIED_CHANGE_SCHEMA = dict.fromkeys((*SALE_KEY, CHANGE_ID), "bigint")
UNCORRECTED_TOTAL_SCHEMA = {STORE: "bigint", TOTAL: MONEY_TYPE}
RESTATED_TOTAL_SCHEMA = {
    STORE: "bigint",
    **dict.fromkeys(("total_before", "total_after", "adjustment"), MONEY_TYPE),
}


class CorrectedSales:
    """A sales table in ``folder`` that supports merging change logs.

    A merge writes only the changed sales; ``sales.compact()`` merges them into the base data. The
    last change applied to each sale is also tracked, so that older changes arriving out of order
    are ignored.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.sales = SavedTable(
            spark,
            join_path(folder, "sales"),
            RANKED_SALE_SCHEMA,
            key=SALE_KEY,
            compact_after=None,
        )
        self.applied = SavedTable(
            spark, join_path(folder, "applied"), APPLIED_CHANGE_SCHEMA, key=SALE_KEY
        )

    def add(self, sales: DataFrame, batch_id: str) -> None:
        """Append a batch idempotently, excluding sales superseded by an applied change.

        Applied changes are prefiltered to roughly this batch's keys before the shuffle.
        """
        if not self.applied.is_new():
            sales = anti_join(sales, self.applied.read_like(sales, SALE_KEY), SALE_KEY)
        self.sales.append(sales, batch=batch_id)

    def merge(self, changes: DataFrame) -> None:
        """Apply a change log. Inserts and updates leave one row per sale key; deletes leave none.

        Changes are marked as applied last, so an interrupted merge is replayed idempotently.
        """
        applied = self.applied.read_like(changes, SALE_KEY)
        new_changes = filter_new_versions(
            get_latest_changes(changes), applied, SALE_KEY, CHANGE_ID
        )
        pending = materialize(new_changes, "changes")
        if pending.isEmpty():
            return
        self.sales.upsert(
            pending.filter(~F.col(DELETED)), delete=pending.filter(DELETED)
        )
        self.applied.upsert(pending)


def compute_store_adjustments(
    sales: DataFrame, changes: DataFrame, dates: DateRange
) -> DataFrame:
    """Compute a change log's net effect on each store's total: added rows minus removed rows."""
    latest_changes = materialize(get_latest_changes(changes), "changes")
    upserts = latest_changes.filter(~F.col(DELETED))
    superseded = bloom_prefilter(sales, latest_changes, SALE_KEY).join(
        latest_changes, list(SALE_KEY), "left_semi"
    )
    reversals = superseded.withColumn(NET_PAID, -F.col(NET_PAID))
    deltas = upserts.select(*STORES.fields).union(reversals.select(*STORES.fields))
    return sum_sales(deltas, STORES, dates).withColumnRenamed(TOTAL, "adjustment")


def merge_sales_changes(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Merge the change log into the stored sales and return the result.

    Reruns with the same ``output`` are incremental: only new files and changes are applied.
    """
    output = output or new_folder_path(spark, "corrected_sales")
    table = CorrectedSales(spark, output)
    apply_new_files(spark, data_dir, "store_sales", output, table.add)
    table.merge(read_table(spark, data_dir, "store_sales_changes"))
    return table.sales.read()


def restate_store_totals(
    spark: SparkSession,
    data_dir: str,
    *,
    dates: DateRange = REPORTING_RANGE,
    output: str | None = None,
) -> DataFrame:
    """Apply corrections to the saved store totals and return the totals before and after.

    The uncorrected totals in ``output`` are updated incrementally from newly landed files. The
    adjustment is recomputed from the full change log against exactly the ingested files, so a
    redelivered or extended log is never double-counted.
    """
    folder = join_path(
        output or new_folder_path(spark, "restated"), f"{dates.start}-{dates.end}"
    )
    uncorrected = SavedTable(
        spark, join_path(folder, "uncorrected"), UNCORRECTED_TOTAL_SCHEMA, key=[STORE]
    )
    restated = SavedTable(spark, join_path(folder, "restated"), RESTATED_TOTAL_SCHEMA)

    def upsert_batch_totals(new_sales: DataFrame, batch_id: str) -> None:
        totals = sum_sales(new_sales, STORES, dates)
        uncorrected.upsert(
            merge_with_saved_totals(totals, uncorrected.read(), [STORE], [TOTAL]),
            batch=batch_id,
        )

    ingested_files = apply_new_files(
        spark, data_dir, "store_sales", folder, upsert_batch_totals
    )
    sales = filter_by_date_range(
        filter_complete_rows(
            read_files(spark, "store_sales", ingested_files), *STORES.fields
        ),
        dates,
    )
    changes = read_table(spark, data_dir, "store_sales_changes")
    merged = uncorrected.read().join(
        compute_store_adjustments(sales, changes, dates), STORE, "full"
    )
    before = zero_if_null(TOTAL)
    adjustment = zero_if_null("adjustment")
    restated_columns = {
        "total_before": before,
        "total_after": before + adjustment,
        "adjustment": adjustment,
    }
    restated.replace(merged.withColumns(restated_columns))
    return restated.read()
