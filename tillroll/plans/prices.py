"""Item price analysis based on sales data."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.columns import (
    ITEM,
    NET_PAID,
    NET_PAID_INC_TAX,
    QUANTITY,
    SALE_ROWS,
    STORE,
    TAX,
    UNIT_PRICE,
)
from tillroll.functions.money import (
    money_sum,
    money_sum_or_zero,
    zero_if_null,
    safe_divide,
)
from tillroll.operators.filters import filter_complete_rows
from tillroll.operators.joins import lookup_join
from tillroll.sources.tables import read_sales

# A slope smaller than this is floating-point noise.
_NEGLIGIBLE_SLOPE = 1e-9


def item_price_elasticity(
    spark: SparkSession, data_dir: str, *, min_rows: int = 10
) -> DataFrame:
    """Estimate each item's price elasticity as the log-log slope of quantity per sale on price.

    The regression is a single aggregation of running moments, so no item's rows are collected.
    """
    valid_sales = filter_complete_rows(read_sales(spark, data_dir), ITEM).filter(
        (F.col(QUANTITY) > 0) & (F.col(UNIT_PRICE) > 0)
    )
    fits = valid_sales.groupBy(ITEM).agg(
        F.count("*").alias(SALE_ROWS),
        (F.min(UNIT_PRICE) < F.max(UNIT_PRICE)).alias("price_varies"),
        F.regr_slope(F.ln(QUANTITY), F.ln(UNIT_PRICE)).alias("slope"),
    )
    elasticity = F.when(F.abs("slope") >= _NEGLIGIBLE_SLOPE, F.col("slope")).otherwise(
        0.0
    )
    return fits.filter(F.col("price_varies") & (F.col(SALE_ROWS) >= min_rows)).select(
        ITEM, SALE_ROWS, elasticity.alias("elasticity")
    )


def estimate_missing_net_paid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the sales and refunds missing from each store's total because net paid is null.

    Impute net paid as the tax-inclusive amount minus tax, falling back to the quantity times the
    item's average price across all stores.
    """
    sales = read_sales(spark, data_dir)
    avg_prices = (
        filter_complete_rows(sales, ITEM, NET_PAID)
        .filter(F.col(QUANTITY) > 0)
        .groupBy(ITEM)
        .agg(safe_divide(F.sum(NET_PAID), F.sum(QUANTITY)).alias("price"))
    )

    is_missing = F.col(NET_PAID).isNull()
    net_of_tax = F.when(is_missing, F.col(NET_PAID_INC_TAX) - F.col(TAX))
    units = F.when(
        is_missing & net_of_tax.isNull() & F.col(ITEM).isNotNull(), F.col(QUANTITY)
    )
    # Keep the item key only for price lookups, so other rows aggregate to a few per store.
    partial_totals = (
        filter_complete_rows(sales, STORE)
        .groupBy(
            STORE,
            F.when(units.isNotNull(), F.col(ITEM)).alias(ITEM),
            (F.coalesce(net_of_tax, units) < 0).alias("is_negative"),
        )
        .agg(
            money_sum(NET_PAID).alias("known"),
            F.count_if(is_missing).alias("missing_rows"),
            F.sum(net_of_tax).cast("double").alias("untaxed"),
            F.sum(units).alias("units"),
        )
    )
    estimate = F.coalesce("untaxed", F.col("units") * F.col("price"))

    def sum_where(condition: Column, value: Column) -> Column:
        return zero_if_null(F.sum(F.when(condition, value)))

    return (
        lookup_join(partial_totals, avg_prices, [ITEM], "left")
        .groupBy(STORE)
        .agg(
            money_sum_or_zero("known").alias("known_total"),
            F.sum("missing_rows").alias("missing_rows"),
            sum_where(estimate.isNotNull(), F.col("missing_rows")).alias(
                "estimated_rows"
            ),
            sum_where(estimate > 0, estimate).alias("missing_sales"),
            sum_where(estimate < 0, estimate).alias("missing_refunds"),
        )
    )
