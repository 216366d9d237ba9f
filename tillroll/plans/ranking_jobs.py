"""End-to-end ranking jobs that write their results as tab-separated files.

Jobs given a ``sales`` or ``stores`` path read those text files in place. The export archived in
the data directory is unpacked only when the path is omitted.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.columns import (
    DATE,
    FLOOR_SPACE,
    ITEM,
    LINE,
    MONEY_TYPE,
    PERIOD,
    RANK,
    TOTAL,
)
from tillroll.functions.dates import PERIOD_CUTS, REPORTING_RANGE, DateRange
from tillroll.jobs import FloorSpaceJob, TotalsJob, read_ranking, totals_schema
from tillroll.metrics import DAYS, ITEM_REVENUE, ITEMS, RANKED_METRICS, STORES, Metric
from tillroll.operators.ranking import ranking_order, get_top_totals, with_row_number
from tillroll.operators.stores import (
    get_floor_spaces,
    get_largest_stores,
    join_trading_stores,
)
from tillroll.operators.totals import sum_lines, sum_sales, sum_several
from tillroll.session import run_concurrently
from tillroll.sources import results
from tillroll.sources.files import join_path
from tillroll.sources.tables import read_register, read_sales, read_table, table_path
from tillroll.sources.text import unpack_text_table
from tillroll.sources.workspace import new_folder_path


def top_stores_by_net_paid(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = 10,
    dates: DateRange = REPORTING_RANGE,
    sales: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Rank stores in the sales export by net paid, saving the totals and the top ``k``."""
    return _run_totals_job(spark, data_dir, STORES, k, dates, sales, output)


def top_items_by_quantity(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = 10,
    dates: DateRange = REPORTING_RANGE,
    sales: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Rank items in the sales export by units sold, saving the totals and the top ``k``."""
    return _run_totals_job(spark, data_dir, ITEMS, k, dates, sales, output)


def top_days_by_net_paid_inc_tax(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = 10,
    dates: DateRange = REPORTING_RANGE,
    sales: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Rank days in the export by net paid including tax, saving the totals and the top ``k``."""
    return _run_totals_job(spark, data_dir, DAYS, k, dates, sales, output)


def top_stores_by_floor_space(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = 10,
    dates: DateRange = REPORTING_RANGE,
    sales: str | None = None,
    stores: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Return the largest active stores and their net paid from the sales and store exports."""
    sales = sales or unpack_text_table(spark, data_dir, "store_sales_text")
    stores = stores or unpack_text_table(spark, data_dir, "store_text")
    job = FloorSpaceJob(dates, sales, stores)
    return job.run(spark, k, output or new_folder_path(spark, "floor_space"))


def resume_floor_space_ranking(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = 100,
    dates: DateRange = REPORTING_RANGE,
    output: str | None = None,
) -> DataFrame:
    """Run the floor space job in two steps: save the totals, then resume from them.

    Rerunning with the same ``output`` skips completed stages.
    """
    output = output or new_folder_path(spark, "floor_space")
    sales_path = table_path(data_dir, "store_sales_text")
    job = FloorSpaceJob(dates, sales_path, table_path(data_dir, "store_text"))
    job.save_totals(spark, output, resume=True)
    return job.run(spark, k, output, resume=True)


def write_totals(
    spark: SparkSession,
    data_dir: str,
    *,
    metric: Metric = STORES,
    dates: DateRange = REPORTING_RANGE,
    output: str | None = None,
) -> DataFrame:
    """Aggregate ``metric`` over the sales export, write the totals as text and read them back."""
    output = output or new_folder_path(spark, f"{metric.name}_totals")
    lines = read_table(spark, data_dir, "store_sales_text")
    results.write_rows(sum_lines(lines, metric, dates), output)
    return results.read_rows(spark, output, totals_schema(metric))


def store_totals_as_double(
    spark: SparkSession,
    data_dir: str,
    *,
    dates: DateRange = REPORTING_RANGE,
    output: str | None = None,
) -> DataFrame:
    """Write store totals of unrounded amounts for consumers expecting doubles (100.0, 1.2345E7)."""
    return write_totals(
        spark, data_dir, metric=STORES.as_double(), dates=dates, output=output
    )


def scan_saved_totals(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = 100,
    dates: DateRange = REPORTING_RANGE,
    output: str | None = None,
) -> DataFrame:
    """Save item totals and rank from them, since changing ``k`` needs no rescan of the sales."""
    saved_totals = write_totals(
        spark, data_dir, metric=ITEMS, dates=dates, output=output
    )
    return get_top_totals(saved_totals, ITEM, k)


def write_totals_by_period(
    spark: SparkSession,
    data_dir: str,
    *,
    dates: DateRange = REPORTING_RANGE,
    cuts: Sequence[int] = PERIOD_CUTS,
    sales: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Write daily totals from the sales export, partitioned by period, and read them back."""
    sales = sales or unpack_text_table(spark, data_dir, "store_sales_text")
    job = TotalsJob(DAYS, dates, sales, period_cuts=cuts)
    totals_path = job.save_totals(
        spark, output or new_folder_path(spark, "days_by_period")
    )
    return results.read_rows(spark, totals_path, job.schema).select(
        F.col(PERIOD).cast("int"), DATE, TOTAL
    )


def write_ranking(
    spark: SparkSession,
    data_dir: str,
    *,
    dates: DateRange = REPORTING_RANGE,
    one_file: bool = True,
    output: str | None = None,
) -> DataFrame:
    """Export all items in descending order of net paid and return the numbered output lines."""
    output = output or new_folder_path(spark, "item_ranking")
    totals = sum_sales(read_sales(spark, data_dir), ITEM_REVENUE, dates)
    results.write_sorted(totals, ranking_order(ITEM), output, one_file=one_file)
    lines = with_row_number(
        results.read_ordered_lines(spark, output), results.FILE_ORDER
    )
    return lines.select(F.col(RANK).alias("line_no"), LINE)


def all_rankings_report(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = 10,
    dates: DateRange = REPORTING_RANGE,
    output: str | None = None,
) -> DataFrame:
    """Build the store, item, day and floor space rankings in one scan of the loaded sales.

    Each ranking is written as a single file to a subdirectory named after it.
    """
    output = output or new_folder_path(spark, "rankings")
    totals = sum_several(read_sales(spark, data_dir), RANKED_METRICS, dates)
    stores = join_trading_stores(
        totals[STORES], get_floor_spaces(read_register(spark, data_dir))
    )
    rankings = {
        metric.name: get_top_totals(totals[metric], metric.key, k) for metric in totals
    }
    rankings["floor_space"] = get_largest_stores(stores, k)

    def publish_ranking(name: str) -> DataFrame:
        path = join_path(output, name)
        schema = dict(rankings[name].drop(RANK).dtypes)
        results.write_top(rankings[name], path)
        key, *_ = schema
        floor_space = F.col(FLOOR_SPACE) if FLOOR_SPACE in schema else F.lit(None)
        return read_ranking(spark, path, schema, k).select(
            F.lit(name).alias("ranking"),
            RANK,
            F.col(key).alias("ranked_key"),
            F.col(TOTAL).cast(MONEY_TYPE),
            floor_space.cast("bigint").alias(FLOOR_SPACE),
        )

    return reduce(
        DataFrame.union, run_concurrently(spark, publish_ranking, list(rankings))
    )


def _run_totals_job(
    spark: SparkSession,
    data_dir: str,
    metric: Metric,
    k: int,
    dates: DateRange,
    sales: str | None,
    output: str | None,
) -> DataFrame:
    job = TotalsJob(
        metric, dates, sales or unpack_text_table(spark, data_dir, "store_sales_text")
    )
    return job.run(spark, k, output or new_folder_path(spark, metric.name))
