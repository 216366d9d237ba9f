"""Daily rollups, built in one pass over the text export, for ranking any date range.

A ranking job rescans all sales for every range. When pre-aggregated by day, the store and day
totals don't grow with sales volume, and the item totals grow only with the catalogue.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.columns import DATE, MONEY_TYPE, TOTAL
from tillroll.functions.dates import REPORTING_RANGE, DateRange
from tillroll.metrics import ITEMS, RANKED_METRICS, Metric
from tillroll.operators.filters import filter_by_date_range
from tillroll.operators.ranking import get_top_totals
from tillroll.operators.validation import explode_by_metric
from tillroll.sources.arrivals import apply_new_files
from tillroll.sources.saved_table import SavedTable
from tillroll.sources.workspace import new_folder_path

DAILY_TOTAL_SCHEMA = {
    "metric": "string",
    DATE: "bigint",
    "key": "string",
    TOTAL: MONEY_TYPE,
    "malformed_lines": "bigint",
}


class DailyTotals:
    """Daily totals for each store, item and date key, stored in ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.table = SavedTable(
            spark, folder, DAILY_TOTAL_SCHEMA, partition_by="metric", compact_after=None
        )

    def add(self, lines: DataFrame, batch_id: str) -> None:
        """Aggregate export lines and append the totals. Idempotent per ``batch_id``.

        Malformed lines are counted without raising an error. Rows are sorted by date so that date
        range filters can skip most row groups.
        """
        is_malformed = F.isnull(DATE) | F.isnull("measure")
        daily_totals = (
            explode_by_metric(lines, RANKED_METRICS)
            .groupBy("metric", DATE, "key")
            .agg(
                F.sum("measure").alias(TOTAL),
                F.count_if(is_malformed).alias("malformed_lines"),
            )
        )
        self.table.append(daily_totals.orderBy("metric", DATE, "key"), batch=batch_id)

    def totals(self, metric: Metric, dates: DateRange) -> DataFrame:
        """Return the same totals as a ranking job over all added lines, raising where it would."""
        if metric not in RANKED_METRICS:
            raise ValueError(f"daily totals are not kept for {metric}")
        daily_totals = self.table.read().filter(F.col("metric") == metric.name)
        rows_to_validate = daily_totals.filter(
            dates.holds(F.col(DATE)) | F.isnull(DATE)
        )
        if bad_row := rows_to_validate.filter(F.col("malformed_lines") > 0).first():
            raise ValueError(
                f"malformed number on a line with {metric.key} '{bad_row.key}'"
            )
        return (
            filter_by_date_range(daily_totals, dates)
            .groupBy(F.col("key").alias(metric.key))
            .agg(F.sum(TOTAL).cast(metric.total_type).alias(TOTAL))
        )


def rank_from_daily_totals(
    spark: SparkSession,
    data_dir: str,
    *,
    metric: Metric = ITEMS,
    k: int = 10,
    dates: DateRange = REPORTING_RANGE,
    output: str | None = None,
) -> DataFrame:
    """Return the top ``k`` keys for ``metric`` using a saved daily rollup of the sales export.

    Rerunning with the same ``output`` reads only new files, for any metric, ``k`` or date range.
    """
    rollup = DailyTotals(spark, output or new_folder_path(spark, "daily_totals"))
    apply_new_files(spark, data_dir, "store_sales_text", rollup.table.path, rollup.add)
    return get_top_totals(rollup.totals(metric, dates), metric.key, k)
