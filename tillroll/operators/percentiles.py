"""Exact percentiles for groups of any size. Spark's ``percentile`` collects a group in one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.filters import filter_complete_rows
from tillroll.operators.running import with_running_sums

GROUP_ROWS = "group_rows"


def compute_exact_percentiles(
    df: DataFrame,
    value_col: str,
    percentiles: Mapping[str, int],
    within: Sequence[str],
    *,
    sums: Mapping[str, Column] | None = None,
    copies: str | None = None,
) -> DataFrame:
    """Compute each group's row count (``group_rows``), ``sums`` and named ``percentiles``.

    Uses the nearest-rank method, without interpolation: percentile p of n ascending values is the
    one at position ceil(n * p / 100), so 0 is the minimum and 100 the maximum. Rows with a null
    value or group key are ignored. ``copies`` optionally names a frequency weight column.

    Rows are pre-aggregated by value, and large groups are sorted across multiple tasks.
    """
    sum_exprs = {GROUP_ROWS: F.col(copies) if copies else F.lit(1), **(sums or {})}
    value_counts = (
        filter_complete_rows(df, *within, value_col)
        .groupBy(*within, value_col)
        .agg(*[F.sum(expr).alias(name) for name, expr in sum_exprs.items()])
    )
    frequency = F.col(GROUP_ROWS)
    cumulative_counts = with_running_sums(
        value_counts,
        [value_col],
        {"_position": frequency},
        within,
        group_sums={"_size": frequency},
    )

    def build_percentile_agg(percentile: int) -> Column:
        return F.min(
            F.when(
                F.col("_position") * 100 >= F.col("_size") * percentile,
                F.col(value_col),
            )
        )

    return cumulative_counts.groupBy(*within).agg(
        *[F.sum(name).alias(name) for name in sum_exprs],
        *[
            build_percentile_agg(percentile).alias(name)
            for name, percentile in percentiles.items()
        ],
    )
