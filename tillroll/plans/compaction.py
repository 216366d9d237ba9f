"""Compact small sales files partitioned by arrival week into large files partitioned by sale month."""

import uuid
from collections.abc import Iterable, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.columns import (
    DATE,
    MONTH,
    NET_PAID,
    NET_PAID_INC_TAX,
    QUANTITY,
    RECEIVED_AT,
    SALE_ROWS,
)
from tillroll.functions.dates import CALENDAR_RANGE, day_number, month_of, week_start
from tillroll.functions.identity import FINGERPRINT_COLUMNS, fingerprint
from tillroll.functions.money import money_sum
from tillroll.sources.arrivals import apply_new_files
from tillroll.sources.files import join_path
from tillroll.sources.saved_table import SavedTable
from tillroll.sources.schemas import TABLE_SCHEMAS, to_ddl
from tillroll.sources.workspace import materialize, new_folder_path

ROWS_PER_FILE = 1_000_000
UNDATED_MONTH = 0

_SALES_SCHEMA = TABLE_SCHEMAS["store_sales"]


class SalesFiles:
    """Sales stored in ``folder`` as landed batches until compaction repartitions them by month.

    A small manifest table lists the active subfolders and their months (null for landed batches).
    It is updated atomically, so readers see every row exactly once even if a job is interrupted.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self.listing = SavedTable(
            spark, join_path(folder, "listing"), {"name": "string", MONTH: "int"}
        )

    def land(self, sales: DataFrame, batch_id: str) -> None:
        """Write a batch of sales idempotently, partitioned by arrival week."""
        if self.listing.has_batch(batch_id):
            return
        subdir = f"landed/{uuid.uuid4().hex}"
        weekly = sales.select(
            *_SALES_SCHEMA, week_start(day_number(F.col(RECEIVED_AT))).alias("week")
        )
        weekly.hint("rebalance", "week").write.parquet(
            join_path(self.folder, subdir), partitionBy="week"
        )
        self.listing.append(self._entries({subdir: None}), batch=batch_id)

    def compact(self, rows_per_file: int = ROWS_PER_FILE) -> None:
        """Rewrite the months with newly landed rows. Raise without committing if validation fails."""
        if rows_per_file < 1:
            raise ValueError("a file must have room for a row")
        manifest = dict(self.listing.read().collect())
        landed_dirs = [subdir for subdir, month in manifest.items() if month is None]
        if not landed_dirs:
            return
        # The calendar range limits the number of months, so this collect and the broadcast below are safe.
        months = {
            month
            for (month,) in self._scan(landed_dirs)
            .select(_month())
            .distinct()
            .collect()
        }
        stale_dirs = [
            subdir
            for subdir, month in manifest.items()
            if month is None or month in months
        ]
        source_stats = materialize(
            _summarize_by_month(self._scan(stale_dirs), _checksum()), "months"
        )

        # Salt each month into one task per output file. Hashing the row index spreads duplicate rows.
        salt = F.xxhash64(*_SALES_SCHEMA, "_metadata.row_index").alias("lot")
        salted = self._scan(stale_dirs).select(*_SALES_SCHEMA, _month(), salt)
        file_counts = source_stats.select(
            MONTH, F.ceil(F.col(SALE_ROWS) / rows_per_file).alias("files")
        )
        repartitioned = salted.join(F.broadcast(file_counts), MONTH).repartition(
            MONTH, F.pmod("lot", "files")
        )
        subdir = f"months/{uuid.uuid4().hex}"
        writer = repartitioned.select(*_SALES_SCHEMA, MONTH).write.option(
            "maxRecordsPerFile", rows_per_file
        )
        writer.parquet(join_path(self.folder, subdir), partitionBy=MONTH)

        written = {join_path(subdir, f"{MONTH}={month}"): month for month in months}
        if set(_summarize_by_month(self._scan(written), _checksum()).collect()) != set(
            source_stats.collect()
        ):
            raise RuntimeError(
                f"{subdir} in {self.folder} differs from the files it should replace"
            )
        unchanged = {
            subdir: manifest[subdir] for subdir in manifest.keys() - stale_dirs
        }
        self.listing.replace(self._entries(unchanged | written))

    def read(self, month: int | None = None) -> DataFrame:
        """Read all sales, or a single ``yyyymm`` month with the other month partitions pruned."""
        manifest = self.listing.read().collect()
        if month is None:
            return self._scan(subdir for subdir, _ in manifest)
        sales = self._scan(
            subdir
            for subdir, partition_month in manifest
            if partition_month in (month, None)
        )
        return sales.filter(_month() == month)

    def _scan(self, subdirs: Iterable[str]) -> DataFrame:
        reader = self.spark.read.schema(to_ddl(_SALES_SCHEMA)).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(*[join_path(self.folder, subdir) for subdir in subdirs])

    def _entries(self, month_by_dir: Mapping[str, int | None]) -> DataFrame:
        columns = [
            pa.array(list(month_by_dir), pa.string()),
            pa.array(list(month_by_dir.values()), pa.int32()),
        ]
        return self.spark.createDataFrame(
            pa.table(columns, list(self.listing.schema))
        ).coalesce(1)


def compact_sales_table(
    spark: SparkSession,
    data_dir: str,
    *,
    rows_per_file: int = ROWS_PER_FILE,
    output: str | None = None,
) -> DataFrame:
    """Ingest sales by arrival week, compact them by sale month, and return a monthly summary.

    Month 0 holds sales whose date is null or outside the years 1 to 9999. Reruns with the same
    ``output`` are incremental: only the months affected by new files are rewritten.
    """
    table = SalesFiles(spark, output or new_folder_path(spark, "compacted_sales"))
    apply_new_files(spark, data_dir, "store_sales", table.folder, table.land)
    table.compact(rows_per_file)
    return _summarize_by_month(
        table.read(), F.count_distinct("_metadata.file_path").alias("files")
    )


def _month() -> Column:
    day = F.col(DATE)
    return (
        F.when(CALENDAR_RANGE.holds(day), month_of(day))
        .otherwise(UNDATED_MONTH)
        .alias(MONTH)
    )


def _checksum() -> Column:
    return F.sum(
        fingerprint(_SALES_SCHEMA)[FINGERPRINT_COLUMNS[0]].cast("decimal(28,0)")
    ).alias("checksum")


def _summarize_by_month(sales: DataFrame, extra_agg: Column) -> DataFrame:
    return sales.groupBy(_month()).agg(
        F.count("*").alias(SALE_ROWS),
        F.sum(QUANTITY).alias("quantity"),
        money_sum(NET_PAID).alias("net_paid"),
        money_sum(NET_PAID_INC_TAX).alias("net_paid_inc_tax"),
        extra_agg,
    )
