"""Store rankings and per-store day rankings."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.columns import BUSINESS_ID, DATE, FLOOR_SPACE, PERIOD, RANK, STORE, TOTAL
from tillroll.functions.dates import PERIOD_CUTS, REPORTING_RANGE, DateRange, period_of
from tillroll.functions.money import money_sum, safe_divide
from tillroll.metrics import DAYS, STORES
from tillroll.operators.filters import RANGE_NO, explode_by_date_range
from tillroll.operators.ranking import ranking_order, get_top_totals, with_row_number
from tillroll.operators.stores import (
    get_business_ids,
    get_floor_spaces,
    floor_space_order,
    sized_stores,
    join_trading_stores,
)
from tillroll.operators.totals import sum_sales
from tillroll.sources.tables import read_register, read_sales
from tillroll.sources.workspace import materialize


class RankingRequest(NamedTuple):
    """A request for the top ``k`` stores in a date range."""

    k: int
    dates: DateRange


STANDING_REQUESTS = (
    RankingRequest(10, REPORTING_RANGE),
    RankingRequest(5, DateRange(2451485, 2451546)),
    RankingRequest(1_000_000, DateRange(2451500, 2451758)),
    RankingRequest(3, DateRange(2451851, 2451851)),
    RankingRequest(0, REPORTING_RANGE),
    RankingRequest(10, DateRange(2451894, 2451392)),
)


def sort_multi_key(
    spark: SparkSession, data_dir: str, *, dates: DateRange = REPORTING_RANGE
) -> DataFrame:
    """Rank all trading stores by floor space (0 if not in the register), then by net paid."""
    totals = sum_sales(read_sales(spark, data_dir), STORES, dates)
    stores = join_trading_stores(
        totals, get_floor_spaces(read_register(spark, data_dir))
    )
    return with_row_number(stores, floor_space_order()).select(
        RANK, STORE, TOTAL, FLOOR_SPACE
    )


def revenue_per_floor_space(
    spark: SparkSession, data_dir: str, *, dates: DateRange = REPORTING_RANGE
) -> DataFrame:
    """Rank trading stores of known size by net paid per unit of floor space."""
    totals = sum_sales(read_sales(spark, data_dir), STORES, dates)
    stores = sized_stores(totals, get_floor_spaces(read_register(spark, data_dir)))
    sales_density = stores.withColumn(
        "per_unit", safe_divide(F.col(TOTAL), F.col(FLOOR_SPACE))
    )
    ranked = with_row_number(sales_density, ranking_order(STORE, "per_unit"))
    return ranked.select(STORE, RANK, TOTAL, FLOOR_SPACE, "per_unit")


def rank_stores_by_business_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank physical stores by net paid, summing across all store keys of a rebuilt store."""
    business_totals = (
        sum_sales(read_sales(spark, data_dir), STORES)
        .join(get_business_ids(read_register(spark, data_dir)), STORE)
        .groupBy(BUSINESS_ID)
        .agg(F.count("*").alias("store_keys"), money_sum(TOTAL).alias(TOTAL))
    )
    ranked = with_row_number(business_totals, ranking_order(BUSINESS_ID))
    return ranked.select(BUSINESS_ID, RANK, "store_keys", TOTAL)


def rank_stores_for_many_ranges(
    spark: SparkSession,
    data_dir: str,
    *,
    requests: Sequence[RankingRequest] = STANDING_REQUESTS,
) -> DataFrame:
    """Rank stores for multiple requests with a single scan of the sales.

    Requests are numbered from 1. A request with an empty range or k < 1 produces no rows.
    """
    daily_totals = sum_sales(read_sales(spark, data_dir), STORES, within=[DATE])
    totals = (
        explode_by_date_range(daily_totals, [request.dates for request in requests])
        .groupBy(RANGE_NO, STORE)
        .agg(money_sum(TOTAL).alias(TOTAL))
    )
    limits = [request.k for request in requests]
    return (
        get_top_totals(totals, STORE, max(limits, default=0), within=[RANGE_NO])
        .filter(F.col(RANK) <= F.element_at(F.lit(limits), F.col(RANGE_NO)))
        .withColumnRenamed(RANGE_NO, "request_no")
    )


def top_stores_per_period(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = 10,
    cuts: Sequence[int] = PERIOD_CUTS,
) -> DataFrame:
    """Return the top k stores in each sales period, with the period's total net paid."""
    sales = read_sales(spark, data_dir).withColumn(PERIOD, period_of(F.col(DATE), cuts))
    store_totals = materialize(
        sum_sales(sales, STORES, within=[PERIOD]), "period_totals"
    )
    period_totals = store_totals.groupBy(PERIOD).agg(
        money_sum(TOTAL).alias("period_total")
    )
    # Safe to broadcast: there are only len(cuts) + 1 periods.
    return get_top_totals(store_totals, STORE, k, within=[PERIOD]).join(
        F.broadcast(period_totals), PERIOD
    )


def top_days_per_store(spark: SparkSession, data_dir: str, *, k: int = 10) -> DataFrame:
    """Return each store's top k days by net paid including tax."""
    totals = sum_sales(read_sales(spark, data_dir), DAYS, within=[STORE])
    return get_top_totals(totals, DATE, k, within=[STORE])
