"""Top-k and complete rankings, overall or per group."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.columns import RANK, TOTAL
from tillroll.operators.joins import lookup_join
from tillroll.operators.running import with_running_sums

TieStrategy = Literal["collapse", "keep"]

# Up to this k, every task keeps its top k rows in a heap and one task merges the heaps.
MAX_HEAP_SIZE = 10_000

_GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"


def ranking_order(key: str, *measures: str) -> list[Column]:
    """Order by ``measures`` (default: total) descending, then by key as a string (10 before 2)."""
    return [*map(F.desc, measures or [TOTAL]), F.col(key).cast("string").asc()]


def tie_breaker(key: str) -> Column:
    """Return an aggregate that selects the lexicographically greatest key (9 over 10)."""
    return F.max_by(key, F.col(key).cast("string"))


def get_top_totals(
    totals: DataFrame,
    key: str,
    k: int,
    ties: TieStrategy = "collapse",
    within: Sequence[str] = (),
) -> DataFrame:
    """Return the top ``k`` totals per group, with their rank as ``place``.

    ``ties="collapse"`` returns the k highest distinct totals, each with the key selected by
    :func:`tie_breaker`. ``ties="keep"`` gives every key its own rank.
    """
    if ties == "keep":
        return get_top_rows(totals, ranking_order(key), k, within)
    if ties != "collapse":
        raise ValueError(f"ties must be 'collapse' or 'keep', got {ties!r}")
    if not within and k <= MAX_HEAP_SIZE:
        # Tie-breaking requires a sort, so filter to the top k distinct totals first.
        top_totals = (
            totals.select(TOTAL).distinct().orderBy(F.desc(TOTAL)).limit(max(k, 0))
        )
        totals = totals.join(F.broadcast(top_totals), TOTAL, "left_semi")
    deduplicated = totals.groupBy(*within, TOTAL).agg(tie_breaker(key).alias(key))
    return get_top_rows(
        deduplicated.select(*within, key, TOTAL), [F.desc(TOTAL)], k, within
    )


def get_top_rows(
    df: DataFrame, order_by: Sequence[Column | str], k: int, within: Sequence[str] = ()
) -> DataFrame:
    """Return the first ``k`` rows per group, with their rank as ``place``; empty if k <= 0.

    Each task emits at most k rows per group, so a hot group is never shuffled whole to one task.
    Spark only applies this optimization for small k, so for large k all rows are numbered in
    parallel instead.
    """
    row_number = F.row_number().over(Window.partitionBy(*within).orderBy(*order_by))
    if not within and k <= MAX_HEAP_SIZE:
        ranked = df.orderBy(*order_by).limit(max(k, 0)).withColumn(RANK, row_number)
    elif within and k <= int(df.sparkSession.conf.get(_GROUP_LIMIT_SETTING)):
        ranked = df.withColumn(RANK, row_number).filter(F.col(RANK) <= k)
    else:
        ranked = with_row_number(df, order_by, within).filter(F.col(RANK) <= k)
    other_cols = [name for name in df.columns if name not in within]
    return ranked.select(*within, F.col(RANK).cast("int"), *other_cols)


def with_row_number(
    df: DataFrame, order_by: Sequence[Column | str], within: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based row number per group as ``place``. Scales to groups of any size."""
    return with_running_sums(df, order_by, {RANK: F.lit(1)}, within)


def with_rank(totals: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Add ``rank``: 1 plus the number of rows in the group with a higher total.

    Only the distinct totals are sorted. ``totals`` is read twice, so it should be cheap to read.
    """
    tie_counts = totals.groupBy(*within, TOTAL).agg(F.count("*").alias("tied"))
    cumulative_counts = with_running_sums(
        tie_counts, [F.desc(TOTAL)], {"reached": F.col("tied")}, within
    )
    ranks = cumulative_counts.select(
        *within, TOTAL, (F.col("reached") - F.col("tied") + 1).alias("rank")
    )
    return lookup_join(totals, ranks, [*within, TOTAL])
