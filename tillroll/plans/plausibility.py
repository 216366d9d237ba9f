"""Detect well-formed sales that distort rankings: price outliers, duplicates, voids and late data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.columns import (
    DATE,
    ITEM,
    NET_PAID,
    RECEIVED_AT,
    SALE_KEY,
    SALE_ROWS,
    STORE,
    TOTAL,
    UNIT_PRICE,
)
from tillroll.functions.dates import REPORTING_RANGE, DateRange, day_number
from tillroll.functions.identity import FINGERPRINT_COLUMNS, fingerprint
from tillroll.functions.money import (
    money_sum,
    money_sum_or_zero,
    zero_if_null,
    safe_divide,
)
from tillroll.metrics import STORES
from tillroll.operators.filters import filter_by_date_range, filter_complete_rows
from tillroll.operators.joins import lookup_join, bloom_prefilter
from tillroll.operators.percentiles import GROUP_ROWS, compute_exact_percentiles
from tillroll.operators.totals import sum_sales
from tillroll.sources.tables import read_sales
from tillroll.sources.workspace import materialize


def price_outliers(
    spark: SparkSession, data_dir: str, *, factor: int = 2, min_rows: int = 3
) -> DataFrame:
    """Find unit prices at least ``factor`` times above or below the item median, with their revenue.

    A ``price_ratio`` near 100 suggests that cents were entered as whole currency units.
    """
    prices = materialize(
        filter_complete_rows(read_sales(spark, data_dir), ITEM)
        .filter(F.col(UNIT_PRICE) > 0)
        .groupBy(ITEM, UNIT_PRICE)
        .agg(
            F.count("*").alias(SALE_ROWS),
            money_sum_or_zero(NET_PAID).alias(TOTAL),
            F.min(DATE).alias("first_day"),
            F.max(DATE).alias("last_day"),
        ),
        "prices",
    )
    item_medians = compute_exact_percentiles(
        prices, UNIT_PRICE, {"median_price": 50}, [ITEM], copies=SALE_ROWS
    )
    reliable_medians = item_medians.filter(F.col(GROUP_ROWS) >= min_rows).drop(
        GROUP_ROWS
    )
    price = F.col(UNIT_PRICE)
    median = F.col("median_price")
    return (
        lookup_join(prices, reliable_medians, [ITEM])
        .filter((price >= median * factor) | (price * factor <= median))
        .withColumn("price_ratio", safe_divide(price, median))
    )


def twin_store_keys(
    spark: SparkSession, data_dir: str, *, min_days: int = 5
) -> DataFrame:
    """Find store keys with identical daily net paid, which suggests a duplicated store.

    Avoids pairwise comparison by hashing each store's daily totals and grouping by the fingerprint.
    """
    histories = materialize(
        sum_sales(read_sales(spark, data_dir), STORES, within=[DATE])
        .withColumns(fingerprint([DATE, TOTAL]))
        .groupBy(STORE)
        .agg(
            F.count("*").alias("trading_days"),
            money_sum(TOTAL).alias(TOTAL),
            *[
                F.bit_xor(hash_column).alias(hash_column)
                for hash_column in FINGERPRINT_COLUMNS
            ],
        )
        .filter(F.col("trading_days") >= min_days),
        "store_histories",
    )
    duplicates = (
        histories.groupBy(*FINGERPRINT_COLUMNS)
        .agg(F.min(STORE).alias("first_key"), F.count("*").alias("store_keys"))
        .filter(F.col("store_keys") > 1)
    )
    return lookup_join(histories, duplicates, FINGERPRINT_COLUMNS).drop(
        *FINGERPRINT_COLUMNS
    )


def store_refunds(
    spark: SparkSession, data_dir: str, *, dates: DateRange = REPORTING_RANGE
) -> DataFrame:
    """Compute gross sales and refunds per store, to explain zero or negative totals.

    ``voided`` is the portion of refunds that each cancel a sale with the same amount, item and
    ticket. Only the refunds and their candidate matches are shuffled to compute it.
    """
    paid = F.col(NET_PAID)
    sold = money_sum_or_zero(F.when(paid > 0, paid)).alias("sold")
    refunded = money_sum_or_zero(F.when(paid < 0, -paid)).alias("refunded")
    valid_sales = filter_by_date_range(
        filter_complete_rows(read_sales(spark, data_dir), *STORES.fields), dates
    )

    match_keys = [STORE, *SALE_KEY, "amount"]
    keyed_sales = filter_complete_rows(valid_sales, *SALE_KEY).withColumn(
        "amount", F.abs(paid)
    )
    voids = (
        bloom_prefilter(keyed_sales, keyed_sales.filter(paid < 0), match_keys)
        .groupBy(*match_keys)
        .agg(sold, refunded)
        .groupBy(STORE)
        .agg(money_sum(F.least("sold", "refunded")).alias("voided"))
    )
    refund_rate = safe_divide(F.col("refunded"), F.col("sold"))
    stores = valid_sales.groupBy(STORE).agg(sold, refunded).join(voids, STORE, "left")
    return stores.withColumns(
        {"voided": zero_if_null("voided"), "refund_rate": refund_rate}
    )


def arrival_delays(
    spark: SparkSession, data_dir: str, *, grace_days: int = 2
) -> DataFrame:
    """Compute each store's arrival delay percentiles in days, to show how soon a ranking is final.

    ``late_rows`` arrived more than ``grace_days`` after their sale date. ``early_rows`` arrived
    before their sale date, which indicates clock skew at the store.
    """
    delay = F.col("delay")
    sales = read_sales(spark, data_dir).withColumn(
        "delay", F.try_subtract(day_number(F.col(RECEIVED_AT)), DATE)
    )
    counts = {
        "early_rows": (delay < 0).cast("int"),
        "late_rows": (delay > grace_days).cast("int"),
    }
    percentiles = {"median_days": 50, "p95_days": 95, "p99_days": 99, "max_days": 100}
    stores = compute_exact_percentiles(
        sales, "delay", percentiles, [STORE], sums=counts
    )
    return stores.withColumnRenamed(GROUP_ROWS, SALE_ROWS)
