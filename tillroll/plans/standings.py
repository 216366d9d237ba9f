"""Store ranking analysis: top-k streaks, rank stability and revenue change decomposition."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.columns import (
    DATE,
    ITEM,
    NET_PAID,
    RANK,
    QUANTITY,
    STORE,
    TICKET,
    TOTAL,
    WEEK,
)
from tillroll.functions.dates import (
    AUTUMN_1999,
    AUTUMN_2000,
    REPORTING_RANGE,
    DateRange,
    week_start,
)
from tillroll.functions.money import (
    money_sum,
    money_sum_or_zero,
    zero_if_null,
    safe_divide,
)
from tillroll.metrics import STORES
from tillroll.operators.filters import (
    RANGE_NO,
    is_complete,
    explode_by_date_range,
    filter_complete_rows,
)
from tillroll.operators.ranking import ranking_order, get_top_totals, with_row_number
from tillroll.operators.totals import sum_sales
from tillroll.sources.tables import read_sales

# Number of ticket hash buckets used to build half-samples. Must be a power of two.
TICKET_BUCKETS = 64


def store_top_streaks(spark: SparkSession, data_dir: str, *, k: int = 10) -> DataFrame:
    """Return each store's number of weeks in the weekly top k and its longest streak.

    If streaks tie on length, the earliest is reported. Tied stores get distinct ranks.
    """
    sales = read_sales(spark, data_dir).withColumn(WEEK, week_start(F.col(DATE)))
    top_stores = get_top_totals(
        sum_sales(sales, STORES, within=[WEEK]), STORE, k, "keep", within=[WEEK]
    )
    # Gaps and islands: week - 7 * row_number is constant across consecutive weeks.
    streak_id = F.col(WEEK) - 7 * F.row_number().over(
        Window.partitionBy(STORE).orderBy(WEEK)
    )
    return (
        top_stores.withColumn("run", streak_id)
        .groupBy(STORE, "run")
        .agg(
            F.count("*").alias("weeks"),
            F.min(WEEK).alias(WEEK),
            F.min(RANK).alias(RANK),
        )
        .groupBy(STORE)
        .agg(
            F.sum("weeks").alias("weeks_in_top"),
            F.min(RANK).alias("best_place"),
            F.max("weeks").alias("longest_run"),
            F.min_by(WEEK, F.struct(-F.col("weeks"), WEEK)).alias("run_start"),
        )
    )


def store_rank_stability(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = 10,
    dates: DateRange = REPORTING_RANGE,
) -> DataFrame:
    """Estimate the sampling variability of each store's rank from half-samples of the tickets.

    ``top_share`` is the fraction of half-samples in which the store ranks in the top k.
    ``high_place`` and ``low_place`` bound the central 90% of its ranks.

    Sales are aggregated once, by store and ticket bucket. The rows of a Hadamard matrix then split
    the buckets in half, as in balanced repeated replication (McCarthy, "Pseudo-Replication:
    Half Samples", 1969). Twice a half-sample's total equals the full total plus or minus ``swing``.
    """
    bucket = F.pmod(F.xxhash64(TICKET, DATE), F.lit(TICKET_BUCKETS))
    bucket_totals = sum_sales(
        read_sales(spark, data_dir).withColumn("lot", bucket), STORES, dates, ["lot"]
    )
    in_first_half = F.bit_count(F.col("lot").bitwiseAND(F.col("split"))) % 2 == 0
    signed_total = F.when(in_first_half, F.col(TOTAL)).otherwise(-F.col(TOTAL))
    half_samples = (
        bucket_totals.withColumn(
            "split", F.explode(F.sequence(F.lit(1), F.lit(TICKET_BUCKETS - 1)))
        )
        .groupBy(STORE, "split")
        .agg(money_sum(TOTAL).alias(TOTAL), money_sum(signed_total).alias("swing"))
        .withColumn("side", F.explode(F.lit([-1, 1])))
        .withColumn(
            "estimate", F.col(TOTAL) + F.col("side").cast("tinyint") * F.col("swing")
        )
    )
    return (
        with_row_number(
            half_samples, ranking_order(STORE, "estimate"), within=["split", "side"]
        )
        .groupBy(STORE, TOTAL)
        .agg(
            F.sqrt(F.avg(F.pow("swing", 2))).alias("standard_error"),
            # With so few values per store, these percentiles are exact.
            F.percentile_approx(RANK, 0.05).alias("high_place"),
            F.percentile_approx(RANK, 0.95).alias("low_place"),
            F.avg((F.col(RANK) <= k).cast("int")).alias("top_share"),
        )
    )


def store_revenue_bridge(
    spark: SparkSession,
    data_dir: str,
    *,
    base_dates: DateRange = AUTUMN_1999,
    comparison_dates: DateRange = AUTUMN_2000,
) -> DataFrame:
    """Decompose each store's net paid change between two seasons by volume, price and assortment.

    For an item sold in both seasons, the volume effect is the change in units at the base price,
    and the price effect is the remainder. Refunds and sales with no item or quantity are reported
    in ``other_rows``. The five components sum to the total change.
    """
    sales = explode_by_date_range(
        filter_complete_rows(read_sales(spark, data_dir), *STORES.fields),
        [base_dates, comparison_dates],
    )
    agg_exprs = [
        F.sum(F.when(F.col(RANGE_NO) == range_no, F.col(measure))).alias(
            f"{prefix}_{season}"
        )
        for prefix, measure in {"paid": NET_PAID, "units": QUANTITY}.items()
        for range_no, season in enumerate(("before", "after"), start=1)
    ]
    sold_item = F.when(F.col(QUANTITY) > 0, F.col(ITEM))
    item_totals = sales.groupBy(STORE, sold_item.alias(ITEM)).agg(*agg_exprs)

    paid_change = zero_if_null("paid_after") - zero_if_null("paid_before")
    base_price = safe_divide(F.col("paid_before"), F.col("units_before"))
    volume_effect = F.when(
        is_complete(ITEM), (F.col("units_after") - F.col("units_before")) * base_price
    )

    def sum_change_where(condition: Column) -> Column:
        return money_sum_or_zero(F.when(condition, paid_change))

    return item_totals.groupBy(STORE).agg(
        money_sum_or_zero("paid_before").alias("total_before"),
        money_sum_or_zero("paid_after").alias("total_after"),
        zero_if_null(F.sum(volume_effect)).alias("volume_effect"),
        zero_if_null(F.sum(paid_change - volume_effect)).alias("price_effect"),
        sum_change_where(is_complete(ITEM) & F.isnull("paid_before")).alias(
            "new_items"
        ),
        sum_change_where(is_complete(ITEM) & F.isnull("paid_after")).alias(
            "dropped_items"
        ),
        sum_change_where(F.isnull(ITEM)).alias("other_rows"),
    )
