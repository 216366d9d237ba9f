"""Time series queries over store sales.

These queries pre-aggregate sales by store and day or month, so each window partition holds at most
one row per day regardless of the store's sales volume.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.columns import (
    BUSINESS_ID,
    DATE,
    FLOOR_SPACE,
    MONEY_TYPE,
    NET_PAID,
    PERIOD,
    SALE_ROWS,
    STORE,
    TOTAL,
)
from tillroll.functions.dates import (
    PERIOD_CUTS,
    REPORTING_RANGE,
    DateRange,
    calendar_date,
    day_number,
    period_of,
)
from tillroll.functions.money import money_sum, zero_if_null, safe_divide
from tillroll.metrics import STORES
from tillroll.operators.filters import filter_by_date_range, filter_complete_rows
from tillroll.operators.stores import get_business_ids
from tillroll.operators.totals import sum_sales
from tillroll.sources.tables import read_register, read_sales


def store_daily_series(
    spark: SparkSession,
    data_dir: str,
    *,
    dates: DateRange = REPORTING_RANGE,
    trailing_days: int = 7,
) -> DataFrame:
    """Return each store's net paid for every day in a range, with running and trailing totals."""
    date_window = Window.partitionBy(STORE).orderBy(DATE)
    # Fill date gaps: each trading day covers the gap before it, and the last extends to dates.end.
    fill_start = F.coalesce(F.lag(DATE).over(date_window) + 1, F.lit(dates.start))
    fill_end = F.when(F.lead(DATE).over(date_window).isNull(), dates.end).otherwise(
        F.col(DATE)
    )
    daily_total = zero_if_null(F.when(F.col("day") == F.col(DATE), F.col(TOTAL)))
    daily_series = (
        sum_sales(read_sales(spark, data_dir), STORES, dates, within=[DATE])
        .withColumn("days", F.sequence(fill_start, fill_end))
        .withColumn("day", F.explode("days"))
        .select(STORE, F.col("day").alias(DATE), daily_total.alias(TOTAL))
    )

    def sum_from_offset(offset: int) -> Column:
        return F.sum(TOTAL).over(date_window.rowsBetween(offset, 0)).cast(MONEY_TYPE)

    return daily_series.withColumns(
        {
            "running_total": sum_from_offset(Window.unboundedPreceding),
            "trailing_total": sum_from_offset(1 - trailing_days),
        }
    )


def store_sales_gaps(
    spark: SparkSession,
    data_dir: str,
    *,
    dates: DateRange = REPORTING_RANGE,
    min_days: int = 7,
) -> DataFrame:
    """Find date gaps in each store's sales, since missing data would lower its rank."""
    sale_dates = filter_by_date_range(
        filter_complete_rows(read_sales(spark, data_dir), STORE), dates
    ).select(STORE, DATE)
    date_window = Window.partitionBy(STORE).orderBy(DATE)
    day = F.col(DATE)

    def build_gap(first_day: Column, last_day: Column) -> Column:
        return F.struct(
            first_day.cast("bigint").alias("first_day"), last_day.alias("last_day")
        )

    initial_gap = F.when(
        F.lag(day).over(date_window).isNull(), build_gap(F.lit(dates.start), day - 1)
    )
    next_gap = build_gap(
        day + 1, F.coalesce(F.lead(day).over(date_window) - 1, F.lit(dates.end))
    )
    return (
        sale_dates.distinct()
        .withColumn("silences", F.array(initial_gap, next_gap))
        .select(STORE, F.inline("silences"))
        .withColumn(
            "gap_days", (F.col("last_day") - F.col("first_day") + 1).cast("int")
        )
        .filter(F.col("gap_days") >= max(min_days, 1))
    )


def same_store_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute year-over-year growth in each store's monthly net paid."""
    date = calendar_date(F.col(DATE))
    calendar_cols = {"sale_year": F.year(date), "sale_month": F.month(date)}
    sales = read_sales(spark, data_dir).withColumns(calendar_cols)
    prior_year_window = (
        Window.partitionBy(STORE, "sale_month")
        .orderBy("sale_year")
        .rangeBetween(-1, -1)
    )
    prior_total = F.col("prior_total")
    return (
        sum_sales(sales, STORES, within=list(calendar_cols))
        .select(STORE, *calendar_cols, TOTAL)
        .withColumn("prior_total", F.max(TOTAL).over(prior_year_window))
        .withColumn(
            "growth",
            F.when(
                prior_total > 0, safe_divide(F.col(TOTAL) - prior_total, prior_total)
            ),
        )
    )


def unusual_store_days(
    spark: SparkSession,
    data_dir: str,
    *,
    cuts: Sequence[int] = PERIOD_CUTS,
    mad_threshold: int = 4,
    min_days: int = 5,
) -> DataFrame:
    """Return daily store totals, flagging outliers within each store and sales period.

    Distance from the median is measured in median absolute deviations (MAD), since both statistics
    are robust to the outliers being detected.
    """
    period_window = Window.partitionBy(STORE, PERIOD)

    def with_median(df: DataFrame, output_col: str, value: Column) -> DataFrame:
        is_median = F.row_number().over(period_window.orderBy(value)) == F.ceil(
            F.col("days") / 2
        )
        marked = df.withColumn(output_col, F.when(is_median, value.cast(MONEY_TYPE)))
        return marked.withColumn(output_col, F.max(output_col).over(period_window))

    daily_totals = (
        sum_sales(read_sales(spark, data_dir), STORES, within=[DATE])
        .withColumn(PERIOD, period_of(F.col(DATE), cuts))
        .withColumn("days", F.count("*").over(period_window))
    )
    abs_deviation = F.abs(F.col(TOTAL) - F.col("median_total"))
    mad = F.col("deviation")
    daily_totals = with_median(
        with_median(daily_totals, "median_total", F.col(TOTAL)),
        "deviation",
        abs_deviation,
    )
    is_outlier = (
        (F.col("days") >= min_days) & (mad > 0) & (abs_deviation > mad * mad_threshold)
    )
    return daily_totals.select(
        STORE,
        DATE,
        PERIOD,
        TOTAL,
        "median_total",
        "deviation",
        is_outlier.alias("unusual"),
    )


def revenue_by_floor_space_at_sale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum net paid by physical store and its floor space as of the sale date.

    Store versions are joined on business id and date, so a stale store key does not affect the
    result. If versions overlap, the largest floor space is used; if none matches, it defaults to 0.
    """
    register = read_register(spark, data_dir)
    daily_totals = (
        filter_complete_rows(read_sales(spark, data_dir), *STORES.fields)
        .groupBy(STORE, DATE)
        .agg(F.count("*").alias(SALE_ROWS), money_sum(NET_PAID).alias(TOTAL))
        .join(get_business_ids(register), STORE)
    )
    store_versions = (
        filter_complete_rows(register, BUSINESS_ID, FLOOR_SPACE)
        .groupBy(
            F.col(BUSINESS_ID).alias("version_of"),
            day_number(F.col("s_rec_start_date")).alias("first_day"),
            day_number(F.col("s_rec_end_date")).alias("last_day"),
        )
        .agg(F.max(FLOOR_SPACE).alias(FLOOR_SPACE))
    )
    day = F.col(DATE)
    join_conditions = [
        F.col(BUSINESS_ID) == F.col("version_of"),
        day.between(F.coalesce("first_day", day), F.coalesce("last_day", day)),
    ]
    return (
        daily_totals.join(store_versions, join_conditions, "left")
        .groupBy(*daily_totals.columns)
        .agg(zero_if_null(F.max(FLOOR_SPACE)).alias(FLOOR_SPACE))
        .groupBy(BUSINESS_ID, FLOOR_SPACE)
        .agg(
            F.sum(SALE_ROWS).alias(SALE_ROWS),
            F.count_distinct(DATE).alias("trading_days"),
            money_sum(TOTAL).alias(TOTAL),
        )
    )
