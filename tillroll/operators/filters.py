"""Filters that select the sales included in a metric.

Each metric filters on its own required fields only. A sale with a null store still counts towards
the item and day metrics, so there is no single cleaned table.
"""

from collections.abc import Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.columns import DATE, LINE, TOTAL
from tillroll.functions.dates import DateRange
from tillroll.functions.fields import extract_field
from tillroll.functions.numbers import raise_malformed_error, number, try_parse_number
from tillroll.metrics import Metric
from tillroll.sources.schemas import get_field_index
from tillroll.sources.text import with_columns_once

# Numeric date of a sales line. The original date field stays a string because it can be a key.
DAY = "day"
RANGE_NO = "range_no"


def is_complete(*fields: str) -> Column:
    """Return a predicate that is true when all ``fields`` are non-null."""
    return reduce(and_, [F.col(name).isNotNull() for name in fields])


def filter_complete_rows(df: DataFrame, *fields: str) -> DataFrame:
    """Keep rows with no nulls in ``fields``. Unlike ``dropna``, this allows predicate pushdown."""
    return df.filter(is_complete(*fields))


def filter_by_date_range(sales: DataFrame, date_range: DateRange) -> DataFrame:
    """Filter typed sales to ``date_range``. The predicate is pushed down to the Parquet scan."""
    return sales.filter(date_range.holds(F.col(DATE)))


def filter_metric_sales(
    sales: DataFrame, metric: Metric, date_range: DateRange
) -> DataFrame:
    """Select the key and measure of typed sales in ``date_range`` that have all metric fields."""
    return filter_by_date_range(
        filter_complete_rows(sales, *metric.fields), date_range
    ).select(metric.key, metric.measure)


def explode_by_date_range(
    sales: DataFrame, date_ranges: Sequence[DateRange]
) -> DataFrame:
    """Return one row per sale and matching date range, with a one-based ``range_no``."""
    conditions = [date_range.holds(F.col(DATE)) for date_range in date_ranges]
    range_numbers = F.array(
        *[F.when(in_range, i) for i, in_range in enumerate(conditions, start=1)]
    )
    matched = sales.filter(reduce(or_, conditions, F.lit(False)))
    return filter_complete_rows(
        matched.withColumn(RANGE_NO, F.explode(range_numbers.cast("array<int>"))),
        RANGE_NO,
    )


def filter_positive_totals(totals: DataFrame) -> DataFrame:
    """Keep rows whose total is greater than zero."""
    return totals.filter(F.col(TOTAL) > 0)


def filter_metric_lines(
    lines: DataFrame, metric: Metric, date_range: DateRange
) -> DataFrame:
    """Keep lines that have all of the metric's fields and a date in ``date_range``.

    Replaces ``line`` with those fields, as strings, plus ``day``. A malformed date fails the job,
    but only if the line is otherwise complete.
    """
    dated = with_columns_once(lines, {DATE: extract_field(LINE, get_field_index(DATE))})
    dated = with_columns_once(dated, {DAY: try_parse_number(F.col(DATE), "bigint")})
    day = F.col(DAY)
    # The date is the first field, so out-of-range lines are dropped before the rest is parsed.
    candidates = dated.filter(date_range.holds(day) | day.isNull())
    other_fields = {
        name: extract_field(LINE, get_field_index(name))
        for name in metric.fields
        if name != DATE
    }
    has_valid_date = F.when(day.isNotNull(), True).otherwise(
        raise_malformed_error(DATE)
    )
    is_valid = F.when(is_complete(*metric.fields), has_valid_date)
    return with_columns_once(candidates, other_fields).filter(is_valid).drop(LINE)


def parse_metric_lines(
    lines: DataFrame, metric: Metric, date_range: DateRange
) -> DataFrame:
    """Apply :func:`filter_metric_lines` and parse the measure. A malformed number fails the job."""
    measure = number(metric.measure, metric.measure_type)
    return filter_metric_lines(lines, metric, date_range).withColumn(
        metric.measure, measure
    )
