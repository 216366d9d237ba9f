"""Queries for each stage of the pipeline from loaded sales to aggregated totals."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.columns import (
    DATE,
    ITEM,
    LINE,
    NET_PAID,
    NET_PAID_INC_TAX,
    PERIOD,
    QUANTITY,
    SALE_KEY,
    SALE_ROWS,
    STORE,
)
from tillroll.functions.dates import PERIOD_CUTS, REPORTING_RANGE, DateRange, period_of
from tillroll.functions.fields import format_result_line
from tillroll.functions.money import money_sum
from tillroll.metrics import DAYS, ITEMS, STORES, Metric
from tillroll.operators.filters import (
    filter_metric_sales,
    filter_by_date_range,
    filter_positive_totals,
    filter_complete_rows,
)
from tillroll.operators.stores import (
    join_all_stores,
    get_floor_spaces,
    join_trading_stores,
)
from tillroll.operators.totals import sum_sales
from tillroll.sources.schemas import RANKED_SALE_SCHEMA
from tillroll.sources.tables import read_register, read_sales
from tillroll.sources.workspace import materialize, new_folder_path


def require_fields(
    spark: SparkSession, data_dir: str, *, metric: Metric = STORES
) -> DataFrame:
    """Return sales with no nulls in the metric's fields (by default date, store and net paid)."""
    return filter_complete_rows(read_sales(spark, data_dir), *metric.fields).select(
        *RANKED_SALE_SCHEMA
    )


def filter_date_range(
    spark: SparkSession, data_dir: str, *, dates: DateRange = REPORTING_RANGE
) -> DataFrame:
    """Return sales within an inclusive date range."""
    return filter_by_date_range(read_sales(spark, data_dir), dates).select(
        *RANKED_SALE_SCHEMA
    )


def project_key_measure(
    spark: SparkSession,
    data_dir: str,
    *,
    metric: Metric = STORES,
    dates: DateRange = REPORTING_RANGE,
) -> DataFrame:
    """Select the metric's key and measure (by default store and net paid) from eligible sales."""
    return filter_metric_sales(read_sales(spark, data_dir), metric, dates)


def date_period(
    spark: SparkSession, data_dir: str, *, cuts: Sequence[int] = PERIOD_CUTS
) -> DataFrame:
    """Assign each dated sale to a sales period. Boundary dates belong to the later period."""
    dated_sales = filter_complete_rows(read_sales(spark, data_dir), DATE)
    period = period_of(F.col(DATE), cuts).alias(PERIOD)
    return dated_sales.select(*SALE_KEY, DATE, NET_PAID_INC_TAX, period)


def sum_net_paid_by_store(
    spark: SparkSession, data_dir: str, *, dates: DateRange = REPORTING_RANGE
) -> DataFrame:
    """Sum net paid by store over a date range."""
    return sum_sales(read_sales(spark, data_dir), STORES, dates)


def sum_quantity_by_item(
    spark: SparkSession, data_dir: str, *, dates: DateRange = REPORTING_RANGE
) -> DataFrame:
    """Sum units sold by item over a date range."""
    return sum_sales(read_sales(spark, data_dir), ITEMS, dates)


def sum_net_paid_inc_tax_by_day(
    spark: SparkSession, data_dir: str, *, dates: DateRange = REPORTING_RANGE
) -> DataFrame:
    """Sum net paid including tax by day over a date range."""
    return sum_sales(read_sales(spark, data_dir), DAYS, dates)


def having_positive_total(
    spark: SparkSession, data_dir: str, *, dates: DateRange = REPORTING_RANGE
) -> DataFrame:
    """Return net paid by store over a date range, keeping only positive totals."""
    return filter_positive_totals(sum_net_paid_by_store(spark, data_dir, dates=dates))


def one_floor_per_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum floor space in the register for each store key."""
    return get_floor_spaces(read_register(spark, data_dir))


def join_full_outer_defaults(
    spark: SparkSession, data_dir: str, *, dates: DateRange = REPORTING_RANGE
) -> DataFrame:
    """Full outer join each store's net paid with its floor space, filling missing values with 0."""
    totals = sum_net_paid_by_store(spark, data_dir, dates=dates)
    return join_all_stores(totals, one_floor_per_store(spark, data_dir))


def join_left_defaults(
    spark: SparkSession, data_dir: str, *, dates: DateRange = REPORTING_RANGE
) -> DataFrame:
    """Return net paid and floor space for all trading stores, even those not in the register."""
    totals = sum_net_paid_by_store(spark, data_dir, dates=dates)
    return join_trading_stores(totals, one_floor_per_store(spark, data_dir))


def format_result_lines(
    spark: SparkSession, data_dir: str, *, dates: DateRange = REPORTING_RANGE
) -> DataFrame:
    """Format each store's net paid and floor space as a tab-separated result line."""
    stores = join_full_outer_defaults(spark, data_dir, dates=dates)
    return stores.select(STORE, format_result_line(stores.columns).alias(LINE))


def sales_cube(
    spark: SparkSession,
    data_dir: str,
    *,
    cuts: Sequence[int] = PERIOD_CUTS,
    output: str | None = None,
) -> DataFrame:
    """Write and return a cube over period, store and item, so rankings need not rescan the sales.

    The table is partitioned by ``grouped_by``, so each grouping set can be read independently. A
    sale with a null store or item still counts in the grouping sets that don't use that column.
    """
    sales = filter_complete_rows(read_sales(spark, data_dir), DATE).select(
        period_of(F.col(DATE), cuts).alias(PERIOD),
        STORE,
        ITEM,
        F.lit(1).alias(SALE_ROWS),
        F.col(QUANTITY).alias("quantity"),
        F.col(NET_PAID).alias("net_paid"),
        F.col(NET_PAID_INC_TAX).alias("net_paid_inc_tax"),
    )
    agg_funcs = {
        SALE_ROWS: F.sum,
        "quantity": F.sum,
        "net_paid": money_sum,
        "net_paid_inc_tax": money_sum,
    }
    agg_exprs = [agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]
    base_totals = materialize(
        sales.groupBy(PERIOD, STORE, ITEM).agg(*agg_exprs), "cells"
    )
    by_store = materialize(base_totals.groupBy(PERIOD, STORE).agg(*agg_exprs), "cells")
    by_item = materialize(base_totals.groupBy(PERIOD, ITEM).agg(*agg_exprs), "cells")

    def aggregate_by(df: DataFrame, *keys: str) -> DataFrame:
        return filter_complete_rows(df, *keys).groupBy(*keys).agg(*agg_exprs)

    # Roll up each grouping set from the smallest finer one; ``cube`` would expand every row 8x.
    grouping_sets = {
        "period_store_item": filter_complete_rows(base_totals, STORE, ITEM),
        "store_item": aggregate_by(base_totals, STORE, ITEM),
        "period_item": filter_complete_rows(by_item, ITEM),
        "item": aggregate_by(by_item, ITEM),
        "period_store": filter_complete_rows(by_store, STORE),
        "store": aggregate_by(by_store, STORE),
        "period": aggregate_by(by_store, PERIOD),
        "all": filter_complete_rows(by_store.agg(*agg_exprs), SALE_ROWS),
    }
    labeled_dfs = [
        df.select(F.lit(name).alias("grouped_by"), "*")
        for name, df in grouping_sets.items()
    ]
    cube = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), labeled_dfs)

    output = output or new_folder_path(spark, "cube")
    cube.write.partitionBy("grouped_by").parquet(output)
    return spark.read.schema(cube.schema).parquet(output).select(*cube.columns)
