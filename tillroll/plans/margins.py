"""Gross profit analysis (net paid minus cost of goods). Sales with unknown cost are excluded."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.columns import (
    COST,
    COUPON,
    DISCOUNT,
    ITEM,
    NET_PAID,
    RANK,
    PROMOTION,
    QUANTITY,
    SALE_ROWS,
    STORE,
    TOTAL,
)
from tillroll.functions.dates import REPORTING_RANGE, DateRange
from tillroll.functions.money import money_sum, money_sum_or_zero, safe_divide
from tillroll.operators.filters import filter_by_date_range, filter_complete_rows
from tillroll.operators.joins import lookup_join
from tillroll.operators.ranking import ranking_order, with_row_number
from tillroll.sources.tables import read_sales
from tillroll.sources.workspace import materialize

PROFIT = "profit"


def store_margins(
    spark: SparkSession, data_dir: str, *, dates: DateRange = REPORTING_RANGE
) -> DataFrame:
    """Rank stores by net paid and by profit to reveal those whose revenue rank relies on discounts."""
    stores = (
        filter_complete_rows(_read_sales_with_profit(spark, data_dir, dates), STORE)
        .groupBy(STORE)
        .agg(
            money_sum(NET_PAID).alias(TOTAL),
            money_sum_or_zero(DISCOUNT).alias("discounts"),
            money_sum_or_zero(COUPON).alias("coupons"),
            money_sum(PROFIT).alias(PROFIT),
        )
        .withColumn(
            "margin", F.when(F.col(TOTAL) > 0, safe_divide(F.col(PROFIT), F.col(TOTAL)))
        )
    )
    for measure in (TOTAL, PROFIT):
        ranked = with_row_number(stores, ranking_order(STORE, measure))
        stores = ranked.withColumnRenamed(RANK, f"place_by_{measure}")
    return stores


def promotion_lift(
    spark: SparkSession, data_dir: str, *, dates: DateRange = REPORTING_RANGE
) -> DataFrame:
    """Compare each promotion's units and profit with as many non-promoted sales of the same items.

    Refunds and items that never sell without a promotion are excluded.
    """
    item_promo_totals = materialize(
        filter_complete_rows(_read_sales_with_profit(spark, data_dir, dates), ITEM)
        .filter(F.col(QUANTITY) > 0)
        .groupBy(ITEM, PROMOTION)
        .agg(
            F.count("*").alias(SALE_ROWS),
            F.sum(QUANTITY).alias("units"),
            money_sum(PROFIT).alias(PROFIT),
        ),
        "offers",
    )
    row_count = F.col(SALE_ROWS)
    baseline = item_promo_totals.filter(F.isnull(PROMOTION)).select(
        ITEM,
        *[
            safe_divide(F.col(name), row_count).alias(f"usual_{name}")
            for name in ("units", PROFIT)
        ],
    )
    return (
        lookup_join(
            filter_complete_rows(item_promo_totals, PROMOTION), baseline, [ITEM]
        )
        .groupBy(PROMOTION)
        .agg(
            F.count("*").alias("items"),
            F.sum(row_count).alias(SALE_ROWS),
            F.sum("units").alias("units"),
            F.sum(row_count * F.col("usual_units")).alias("expected_units"),
            money_sum(PROFIT).alias(PROFIT),
            F.sum(row_count * F.col("usual_profit")).alias("expected_profit"),
        )
        .withColumn("lift", F.col("units") / F.col("expected_units"))
    )


def _read_sales_with_profit(
    spark: SparkSession, data_dir: str, dates: DateRange
) -> DataFrame:
    sales = filter_by_date_range(
        filter_complete_rows(read_sales(spark, data_dir), NET_PAID, COST), dates
    )
    return sales.withColumn(PROFIT, F.col(NET_PAID) - F.col(COST))
