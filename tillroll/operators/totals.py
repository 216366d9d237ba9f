"""Grouped sums. With partial aggregation, a hot key shuffles only one row per task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.columns import AMOUNT_TYPE, TOTAL
from tillroll.functions.dates import DateRange
from tillroll.functions.money import zero_if_null
from tillroll.metrics import Metric
from tillroll.operators.filters import (
    parse_metric_lines,
    filter_by_date_range,
    filter_complete_rows,
)
from tillroll.sources.workspace import materialize


def sum_sales(
    sales: DataFrame,
    metric: Metric,
    dates: DateRange | None = None,
    within: Sequence[str] = (),
) -> DataFrame:
    """Compute the metric's ``total``, grouped by its key and the ``within`` columns.

    Rows with a null grouping column or measure are dropped, so no group or total is null.
    If ``dates`` is None, all sales are included, even those without a date.
    """
    valid_sales = filter_complete_rows(sales, *within, metric.key, metric.measure)
    if dates is not None:
        valid_sales = filter_by_date_range(valid_sales, dates)
    return valid_sales.groupBy(*within, metric.key).agg(
        F.sum(metric.measure).alias(TOTAL)
    )


def sum_lines(lines: DataFrame, metric: Metric, dates: DateRange) -> DataFrame:
    """Compute the metric's ``total`` per key from sales lines. Keys remain strings: '07' != '7'."""
    parsed = parse_metric_lines(lines, metric, dates)
    return parsed.groupBy(metric.key).agg(F.sum(metric.measure).alias(TOTAL))


def sum_several(
    sales: DataFrame, metrics: Sequence[Metric], dates: DateRange
) -> dict[Metric, DataFrame]:
    """Compute :func:`sum_sales` for each of ``metrics`` with a single scan and a single shuffle."""
    metric_structs = [
        F.struct(
            F.lit(index).alias("metric"),
            F.col(metric.key).alias("key"),
            F.col(metric.measure).cast(AMOUNT_TYPE).alias("measure"),
        )
        for index, metric in enumerate(metrics)
    ]
    unpivoted = filter_complete_rows(
        filter_by_date_range(sales, dates).select(F.inline(F.array(*metric_structs))),
        "key",
        "measure",
    )
    totals = unpivoted.groupBy("metric", "key").agg(F.sum("measure").alias(TOTAL))
    materialized = materialize(totals, "totals")
    return {
        metric: materialized.filter(F.col("metric") == index).select(
            F.col("key").alias(metric.key), F.col(TOTAL).cast(metric.total_type)
        )
        for index, metric in enumerate(metrics)
    }


def merge_with_saved_totals(
    batch: DataFrame,
    saved_totals: DataFrame,
    join_keys: Sequence[str],
    sums: Sequence[str],
    maxima: Sequence[str] = (),
) -> DataFrame:
    """Return the row to upsert for each key in ``batch``. Both inputs must have one row per key.

    The ``sums`` columns are added together, and the ``maxima`` columns take the greater value.
    """
    merge_exprs = {
        name: F.col(f"new.{name}") + zero_if_null(f"old.{name}") for name in sums
    }
    merge_exprs |= {name: F.greatest(f"new.{name}", f"old.{name}") for name in maxima}
    joined = batch.alias("new").join(saved_totals.alias("old"), list(join_keys), "left")
    return joined.select(
        *join_keys, *[expr.alias(name) for name, expr in merge_exprs.items()]
    )
