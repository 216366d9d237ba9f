"""Derive sales periods from the data instead of using manually chosen boundaries."""

from collections.abc import Sequence
from itertools import accumulate, pairwise
from math import lcm

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.columns import DATE, NET_PAID_INC_TAX, PERIOD, SALE_ROWS, TOTAL
from tillroll.functions.dates import REPORTING_RANGE, DateRange
from tillroll.functions.money import money_sum, money_sum_or_zero, safe_divide
from tillroll.metrics import DAYS
from tillroll.operators.filters import filter_complete_rows
from tillroll.operators.running import with_running_sums
from tillroll.operators.totals import sum_sales
from tillroll.sources.tables import read_sales
from tillroll.sources.workspace import materialize


def balanced_period_cuts(
    spark: SparkSession, data_dir: str, *, periods: int = 5
) -> DataFrame:
    """Bucket dates into periods with roughly equal sales counts. A day is never split."""
    daily = (
        filter_complete_rows(read_sales(spark, data_dir), *DAYS.fields)
        .groupBy(DATE)
        .agg(F.count("*").alias(SALE_ROWS), money_sum(NET_PAID_INC_TAX).alias(TOTAL))
    )
    rows = F.col(SALE_ROWS)
    daily = with_running_sums(
        daily, [DATE], {"rows_so_far": rows}, group_sums={"all_rows": rows}
    )
    period = F.call_function(
        "div", (F.col("rows_so_far") - rows) * periods, F.col("all_rows")
    )
    return (
        daily.withColumn(PERIOD, period.cast("int"))
        .groupBy(PERIOD)
        .agg(
            F.min(DATE).alias("first_day"),
            F.max(DATE).alias("last_day"),
            F.sum(SALE_ROWS).alias(SALE_ROWS),
            money_sum(TOTAL).alias(TOTAL),
        )
    )


def fit_sales_seasons(
    spark: SparkSession,
    data_dir: str,
    *,
    dates: DateRange = REPORTING_RANGE,
    periods: int = 5,
    min_days: int = 14,
) -> DataFrame:
    """Segment daily revenue into contiguous periods by least squares, with each one's daily mean.

    Spark aggregates the sales to one total per day in ``dates``; only that series is collected.
    """
    daily = materialize(
        sum_sales(read_sales(spark, data_dir), DAYS, dates), "daily_totals"
    )
    cents_by_day = dict(daily.select(DATE, F.col(TOTAL) * 100).collect())
    bounds = find_least_squares_breakpoints(
        [int(cents_by_day.get(day, 0)) for day in dates.days], periods, min_days
    )

    seasons = []
    for period, (start, end) in enumerate(pairwise(bounds)):
        season = DateRange(dates.start + start, dates.start + end - 1)
        total = money_sum_or_zero(F.when(season.holds(F.col(DATE)), F.col(TOTAL)))
        seasons.append(
            F.struct(
                F.lit(period).alias(PERIOD),
                F.lit(season.start).cast("bigint").alias("first_day"),
                F.lit(season.end).cast("bigint").alias("last_day"),
                safe_divide(total, F.lit(end - start)).alias("mean_total"),
            )
        )
    return daily.agg(F.array(*seasons).alias("seasons")).select(F.inline("seasons"))


def find_least_squares_breakpoints(
    values: Sequence[int], num_segments: int, min_length: int
) -> list[int]:
    """Return the segment boundaries, from 0 to ``len(values)``, that minimize squared error.

    Ties are broken by the earliest breakpoints. Integer arithmetic keeps the cost comparisons
    exact.
    """
    length = len(values)
    if min(num_segments, min_length) < 1 or num_segments * min_length > length:
        raise ValueError(
            f"{length} days don't hold {num_segments} periods of {min_length} days or more"
        )
    prefix_sums = [0, *accumulate(values)]
    denominator = lcm(*range(1, length + 1))
    weights = {size: denominator // size for size in range(1, length + 1)}

    def compute_cost(start: int, end: int) -> int:
        # The sum of squared values is the same for every segmentation, so it is omitted.
        return -((prefix_sums[end] - prefix_sums[start]) ** 2) * weights[end - start]

    # Dynamic programming: best[start] is the optimal (cost, boundaries) for values[start:].
    # Each iteration adds one segment.
    best = {length: (0, [length])}
    for _ in range(num_segments):
        next_best = {}
        for start in range(max(best) - min_length + 1):
            ends = (end for end in best if end - start >= min_length)
            min_cost, end = min(
                (compute_cost(start, end) + best[end][0], end) for end in ends
            )
            next_best[start] = (min_cost, [start, *best[end][1]])
        best = next_best
    return best[0][1]
