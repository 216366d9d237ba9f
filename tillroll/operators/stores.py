"""Joins between store totals and the store dimension.

Both sides are aggregated to one row per store before the join, so duplicate dimension keys cannot
fan out sales, and a store with most of the sales causes no skew.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.columns import (
    BUSINESS_ID,
    FLOOR_SPACE,
    NET_PAID,
    STORE_DIM_KEY,
    STORE,
    TOTAL,
)
from tillroll.functions.dates import DateRange
from tillroll.functions.money import money_sum_or_zero, zero_if_null
from tillroll.functions.numbers import number
from tillroll.metrics import STORES
from tillroll.operators.filters import (
    filter_metric_lines,
    filter_positive_totals,
    filter_complete_rows,
)
from tillroll.operators.ranking import ranking_order, get_top_rows
from tillroll.sources.schemas import STORE_LAYOUT
from tillroll.sources.text import with_fields

# Tags that identify the source file of each row in a tagged union.
SALES_TAG = "Sales"
STORE_TAG = "Store"


def get_floor_spaces(store_dim: DataFrame) -> DataFrame:
    """Return the maximum floor space for each store key."""
    return _get_max_per_store(store_dim, FLOOR_SPACE)


def extract_store_fields(store_lines: DataFrame) -> DataFrame:
    """Extract the store key and floor space as strings, dropping lines that are missing either."""
    fields = [STORE_DIM_KEY, FLOOR_SPACE]
    return filter_complete_rows(with_fields(store_lines, STORE_LAYOUT, fields), *fields)


def parse_floor_spaces(store_lines: DataFrame) -> DataFrame:
    """Compute :func:`get_floor_spaces` from raw text lines.

    Keys remain strings. A malformed floor space fails the job.
    """
    max_floor_space = F.max(number(FLOOR_SPACE, "bigint")).alias(FLOOR_SPACE)
    return (
        extract_store_fields(store_lines)
        .groupBy(F.col(STORE_DIM_KEY).alias(STORE))
        .agg(max_floor_space)
    )


def get_business_ids(store_dim: DataFrame) -> DataFrame:
    """Return each store key's business id, taking the greatest in byte order if there are several."""
    return _get_max_per_store(store_dim, BUSINESS_ID)


def join_all_stores(totals: DataFrame, floor_spaces: DataFrame) -> DataFrame:
    """Full outer join store totals and floor spaces, filling missing values with 0."""
    return _with_defaults(totals.join(floor_spaces, STORE, "full"))


def join_trading_stores(totals: DataFrame, floor_spaces: DataFrame) -> DataFrame:
    """Left join stores with a positive total to their floor space, which defaults to 0."""
    return _with_defaults(
        filter_positive_totals(totals).join(floor_spaces, STORE, "left")
    )


def sized_stores(totals: DataFrame, floor_spaces: DataFrame) -> DataFrame:
    """Return the stores whose total and floor space are both positive."""
    return join_trading_stores(totals, floor_spaces).filter(F.col(FLOOR_SPACE) > 0)


def floor_space_order() -> list[Column]:
    """Order by floor space and total descending, then by store key as a string."""
    return ranking_order(STORE, FLOOR_SPACE, TOTAL)


def get_largest_stores(stores: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` stores by floor space, among those with a positive total."""
    return get_top_rows(filter_positive_totals(stores), floor_space_order(), k)


def tag_by_source(
    sales_lines: DataFrame, store_lines: DataFrame, dates: DateRange
) -> DataFrame:
    """Union both files' valid lines into string columns ``store_key``, ``source`` and ``value``."""
    sales = filter_metric_lines(sales_lines, STORES, dates).select(
        STORE, F.lit(SALES_TAG), NET_PAID
    )
    stores = extract_store_fields(store_lines).select(
        STORE_DIM_KEY, F.lit(STORE_TAG), FLOOR_SPACE
    )
    return sales.union(stores).toDF("store_key", "source", "value")


def sum_by_source(tagged: DataFrame) -> DataFrame:
    """Compute the result of :func:`join_all_stores` from tagged rows, with one aggregation and no join."""
    source = F.col("source")
    net_paid = F.when(source == SALES_TAG, number("value", STORES.measure_type))
    floor_space = F.when(source == STORE_TAG, number("value", "bigint"))
    return tagged.groupBy(F.col("store_key").alias(STORE)).agg(
        money_sum_or_zero(net_paid).alias(TOTAL),
        zero_if_null(F.max(floor_space)).alias(FLOOR_SPACE),
    )


def _get_max_per_store(store_dim: DataFrame, column: str) -> DataFrame:
    complete_rows = filter_complete_rows(store_dim, STORE_DIM_KEY, column)
    return complete_rows.groupBy(F.col(STORE_DIM_KEY).alias(STORE)).agg(
        F.max(column).alias(column)
    )


def _with_defaults(joined: DataFrame) -> DataFrame:
    return joined.select(
        STORE, *[zero_if_null(name).alias(name) for name in (TOTAL, FLOOR_SPACE)]
    )
