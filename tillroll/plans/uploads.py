"""Ingestion of raw sales files into a typed table, with a quarantine for invalid lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.columns import (
    DATE,
    ITEM,
    LINE,
    MEASURES,
    MONTH,
    RANK,
    RECEIVED_AT,
    STORE,
    TICKET,
)
from tillroll.functions.dates import (
    REPORTING_RANGE,
    DateRange,
    timestamp_ntz_literal,
    month_of,
)
from tillroll.metrics import STORES
from tillroll.operators.changes import filter_new_versions
from tillroll.operators.filters import filter_by_date_range, filter_complete_rows
from tillroll.operators.joins import lookup_join
from tillroll.operators.ranking import get_top_totals, with_row_number
from tillroll.operators.totals import sum_sales
from tillroll.operators.validation import REASON, validate_lines
from tillroll.sources.files import join_path
from tillroll.sources.saved_table import SavedTable
from tillroll.sources.schemas import SALES_LAYOUT
from tillroll.sources.tables import read_table
from tillroll.sources.workspace import materialize, new_folder_path

UPLOAD_ID = "upload_id"

DELIVERY_SCHEMA = {UPLOAD_ID: "bigint", RECEIVED_AT: "timestamp_ntz"}
REJECTED_LINE_SCHEMA = {
    **DELIVERY_SCHEMA,
    "line_no": "int",
    REASON: "string",
    LINE: "string",
}
LOADED_SALE_SCHEMA = {
    UPLOAD_ID: "bigint",
    "line_no": "int",
    DATE: "bigint",
    **dict.fromkeys((ITEM, STORE, TICKET), "string"),
    **{measure: SALES_LAYOUT[measure] for measure in MEASURES},
}
# Partition value for rejected lines. Valid sales are partitioned by month.
QUARANTINE_PARTITION = 0


class UploadedSales:
    """Validated lines from the latest delivery of each upload, stored under ``path``.

    Sales and quarantined lines are partitions of one table, so a load parses each line once and
    updates both together. A second table tracks which delivery is loaded for each upload.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.lines = SavedTable(
            spark,
            join_path(path, "lines"),
            {**LOADED_SALE_SCHEMA, **REJECTED_LINE_SCHEMA, MONTH: "int"},
            key=[UPLOAD_ID],
            partition_by=MONTH,
            compact_after=None,
        )
        self.deliveries = SavedTable(
            spark, join_path(path, "deliveries"), DELIVERY_SCHEMA, key=[UPLOAD_ID]
        )

    def load(self, lines: DataFrame) -> None:
        """Load complete deliveries in any order, skipping those already loaded or superseded.

        An upload is registered before its rows are written, and its delivery timestamp is set only
        afterwards. An interrupted load is therefore retried and replaces its partial output. An
        unregistered upload has no rows to replace, so reads need no delete check for it.
        """
        registered = self.deliveries.read()
        latest_deliveries = lines.groupBy(UPLOAD_ID).agg(
            F.max(RECEIVED_AT).alias(RECEIVED_AT)
        )
        new_deliveries = materialize(
            filter_new_versions(
                latest_deliveries, registered, [UPLOAD_ID], RECEIVED_AT
            ),
            "deliveries",
        )
        (min_received_at,) = new_deliveries.agg(
            F.min(RECEIVED_AT).cast("string")
        ).first()
        if min_received_at is None:
            return
        # Lines are parsed before the join to keep its rows narrow, so drop earlier loads first.
        recent_lines = lines.filter(
            F.col(RECEIVED_AT) >= timestamp_ntz_literal(min_received_at)
        )
        is_rejected = F.col(REASON).isNotNull()
        routing_cols = {
            MONTH: F.when(is_rejected, QUARANTINE_PARTITION).otherwise(
                month_of(F.col(DATE))
            ),
            LINE: F.when(is_rejected, F.col(LINE)),
        }
        validated = (
            validate_lines(recent_lines)
            .withColumns(routing_cols)
            .join(new_deliveries, list(DELIVERY_SCHEMA))
        )

        self.deliveries.append(new_deliveries.withColumn(RECEIVED_AT, F.lit(None)))
        replaced_uploads = new_deliveries.join(registered, UPLOAD_ID, "left_semi")
        self.lines.append(validated.hint("rebalance", MONTH), delete=replaced_uploads)
        self.deliveries.upsert(new_deliveries)

    def read(self, dates: DateRange | None = None) -> DataFrame:
        """Read the loaded sales, optionally filtered to ``dates`` with month partition pruning."""
        sales = self.lines.read().filter(F.col(MONTH) != QUARANTINE_PARTITION)
        if dates is not None:
            partition_filter = F.col(MONTH).between(
                month_of(F.lit(dates.start)), month_of(F.lit(dates.end))
            )
            sales = filter_by_date_range(sales.filter(partition_filter), dates)
        return sales.select(*LOADED_SALE_SCHEMA)

    def read_quarantine(self) -> DataFrame:
        """Read the raw rejected lines of loaded deliveries, with source and rejection reason."""
        return (
            self.lines.read()
            .filter(F.col(MONTH) == QUARANTINE_PARTITION)
            .select(*REJECTED_LINE_SCHEMA)
        )


def load_sales_uploads(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Load uploads into a typed table, replacing redelivered files and quarantining bad lines."""
    table = UploadedSales(spark, output or new_folder_path(spark, "uploads"))
    table.load(read_table(spark, data_dir, "store_sales_uploads"))
    return table.read()


def top_stores_from_uploads(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = 10,
    dates: DateRange = REPORTING_RANGE,
    output: str | None = None,
) -> DataFrame:
    """Load uploads and return the top k stores, ignoring invalid lines and superseded deliveries.

    If ``output`` points to an earlier load, only new deliveries are written before ranking.
    """
    table = UploadedSales(spark, output or new_folder_path(spark, "uploads"))
    table.load(read_table(spark, data_dir, "store_sales_uploads"))
    return get_top_totals(sum_sales(table.read(dates), STORES), STORE, k)


def quarantine_bad_lines(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Quarantine and return lines that the rankings can't use or could fail on, with the reason."""
    quarantine = SavedTable(
        spark, output or new_folder_path(spark, "quarantine"), REJECTED_LINE_SCHEMA
    )
    validated = validate_lines(read_table(spark, data_dir, "store_sales_uploads"))
    quarantine.replace(filter_complete_rows(validated, REASON))
    return quarantine.read()


def redelivery_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines each redelivery adds and removes relative to the file's previous delivery.

    Lines are matched by text regardless of position, so a corrected line counts as both added and
    removed. Only files delivered more than once are compared.
    """
    lines = read_table(spark, data_dir, "store_sales_uploads")
    line_counts = lines.groupBy(*DELIVERY_SCHEMA).agg(F.count("*").alias("line_count"))
    deliveries = materialize(
        with_row_number(line_counts, [RECEIVED_AT], within=[UPLOAD_ID]), "deliveries"
    )
    deliveries_to_compare = deliveries.join(
        deliveries.filter(F.col(RANK) == 2), UPLOAD_ID, "left_semi"
    )

    # Each line contributes +1 to its own delivery and -1 to the next.
    sign_by_delivery = F.create_map(RANK, F.lit(1), F.col(RANK) + 1, F.lit(-1))
    count_delta = F.col("surplus")
    changes = (
        lookup_join(lines, deliveries_to_compare, DELIVERY_SCHEMA)
        .select(UPLOAD_ID, LINE, F.explode(sign_by_delivery).alias(RANK, "sign"))
        .groupBy(UPLOAD_ID, RANK, LINE)
        .agg(F.sum("sign").alias("surplus"))
        .groupBy(UPLOAD_ID, RANK)
        .agg(
            F.sum(F.greatest(count_delta, F.lit(0))).alias("lines_added"),
            F.sum(F.greatest(-count_delta, F.lit(0))).alias("lines_removed"),
        )
    )
    redeliveries = deliveries.filter(F.col(RANK) > 1)
    return redeliveries.join(changes, [UPLOAD_ID, RANK]).withColumnRenamed(
        RANK, "delivery_no"
    )
