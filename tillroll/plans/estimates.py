"""Approximate aggregations that need far less memory or shuffling than their exact equivalents."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.columns import (
    AMOUNT_TYPE,
    CUSTOMER,
    DATE,
    ITEM,
    MONEY_TYPE,
    NET_PAID,
    PERIOD,
    QUANTITY,
    SALE_ROWS,
    STORE,
    TICKET,
)
from tillroll.functions.dates import PERIOD_CUTS, period_of
from tillroll.operators.filters import filter_complete_rows
from tillroll.operators.heavy_hitters import find_heavy_hitters
from tillroll.sources.tables import read_sales
from tillroll.sources.workspace import new_folder_path

# 2^13 HyperLogLog buckets: at most 8 KB per sketch, and a standard error of 1.2%.
HLL_BUCKET_BITS = 13
# A KLL sketch of this size has a rank error below 0.1% with 99% confidence.
KLL_SIZE = 4096

ALL_PERIODS = -1


def approx_top_items(
    spark: SparkSession, data_dir: str, *, one_in: int = 1000
) -> DataFrame:
    """Find items with at least ``1 / one_in`` of all units sold, without aggregating every item."""
    positive_sales = filter_complete_rows(read_sales(spark, data_dir), ITEM).filter(
        F.col(QUANTITY) > 0
    )
    return find_heavy_hitters(positive_sales, ITEM, QUANTITY, one_in).toDF(
        ITEM, "estimated_total"
    )


def approx_distinct_per_store(
    spark: SparkSession,
    data_dir: str,
    *,
    cuts: Sequence[int] = PERIOD_CUTS,
    output: str | None = None,
) -> DataFrame:
    """Estimate each store's distinct item and customer counts, per period and overall.

    HLL sketches for each store and period are written to ``output``. The overall estimates,
    reported as period -1, come from the union of the saved sketches.
    """
    distinct_columns = {"item": ITEM, "customer": CUSTOMER}
    sketches = [
        F.hll_sketch_agg(key, HLL_BUCKET_BITS).alias(name)
        for name, key in distinct_columns.items()
    ]
    summaries = (
        filter_complete_rows(read_sales(spark, data_dir), DATE, STORE)
        .groupBy(STORE, period_of(F.col(DATE), cuts).alias(PERIOD))
        .agg(F.count("*").alias(SALE_ROWS), *sketches)
    )
    output = output or new_folder_path(spark, "store_sketches")
    summaries.write.parquet(output)

    saved = spark.read.schema(summaries.schema).parquet(output)
    overall = saved.groupBy(STORE).agg(
        F.lit(ALL_PERIODS).alias(PERIOD),
        F.sum(SALE_ROWS).alias(SALE_ROWS),
        *[F.hll_union_agg(name).alias(name) for name in distinct_columns],
    )
    estimates = [
        F.hll_sketch_estimate(name).alias(f"{name}_estimate")
        for name in distinct_columns
    ]
    return saved.unionByName(overall).select(STORE, PERIOD, SALE_ROWS, *estimates)


def approx_net_paid_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of net paid per sale for each store.

    The sketch stores integer cents rather than doubles, so every result is an amount in the data.
    """

    def percentile(percent: int) -> Column:
        cents = F.kll_sketch_get_quantile_bigint("sketch", F.lit(percent / 100))
        return (
            (cents.cast("decimal(18,0)") / 100).cast(AMOUNT_TYPE).alias(f"p{percent}")
        )

    sketch = F.kll_sketch_agg_bigint((F.col(NET_PAID) * 100).cast("bigint"), KLL_SIZE)
    return (
        filter_complete_rows(read_sales(spark, data_dir), STORE, NET_PAID)
        .groupBy(STORE)
        .agg(F.count("*").alias(SALE_ROWS), sketch.alias("sketch"))
        .select(STORE, SALE_ROWS, *map(percentile, (50, 90, 99)))
    )


def sampled_store_totals(
    spark: SparkSession, data_dir: str, *, one_in: int = 10, seed: int = 0
) -> DataFrame:
    """Estimate store totals from a deterministic sample of about ``1 / one_in`` of the sales.

    Rows are sampled by a hash of their values and file row index, independent of the file name.
    ``DataFrame.sample`` would select different rows depending on cluster size, and hashing only
    the values would include or exclude all duplicates of a sale together.
    """
    hash_columns = ["_metadata.row_index", TICKET, STORE, NET_PAID]
    bucket = F.pmod(F.xxhash64(F.lit(seed), *hash_columns), F.lit(one_in))
    estimate = (F.sum(NET_PAID) * one_in).cast(MONEY_TYPE)
    return (
        filter_complete_rows(
            read_sales(spark, data_dir).filter(bucket == 0), STORE, NET_PAID
        )
        .groupBy(STORE)
        .agg(F.count("*").alias("sample_rows"), estimate.alias("estimated_total"))
    )
