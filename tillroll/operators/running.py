"""Running sums and maxima over tables or groups too large for a single window partition."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillroll.functions.money import zero_if_null
from tillroll.sources.workspace import materialize

_PARTITION_ID = "_slice"


def with_running_sums(
    df: DataFrame,
    order_by: Sequence[Column | str],
    sums: Mapping[str, Column],
    within: Sequence[str] = (),
    *,
    group_sums: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add ``sums`` as inclusive running sums per group, and ``group_sums`` as group totals.

    Rows are range-partitioned into roughly equal partitions, so a large group spans several. Each
    partition is summed locally, then offset by the other partitions' subtotals. The partitions are
    materialized because their bounds are sampled and would differ if recomputed.

    ``order_by`` must have no ties, and neither ``within`` nor the summed values may be null.
    """
    sum_exprs = {**sums, **(group_sums or {})}
    partitioned = _range_partition(df, order_by, within)
    partition_keys = [*within, _PARTITION_ID]

    def with_frame(name: str, window: WindowSpec) -> WindowSpec:
        frame_end = Window.currentRow if name in sums else Window.unboundedFollowing
        return window.rowsBetween(Window.unboundedPreceding, frame_end)

    group_window = Window.partitionBy(*within)
    offset_exprs = {
        f"_carried_{name}": F.sum(name).over(
            with_frame(name, group_window.orderBy(_PARTITION_ID))
        )
        - F.col(name)
        for name in sum_exprs
    }
    offsets = (
        partitioned.groupBy(*partition_keys)
        .agg(*[F.sum(expr).alias(name) for name, expr in sum_exprs.items()])
        .withColumns(
            {**offset_exprs, "_is_spread": F.count("*").over(group_window) > 1}
        )
        .filter("_is_spread")
        .select(*partition_keys, *offset_exprs)
    )

    local_window = Window.partitionBy(*partition_keys).orderBy(*order_by)
    sum_cols = [
        (
            zero_if_null(f"_carried_{name}")
            + F.sum(expr).over(with_frame(name, local_window))
        ).alias(name)
        for name, expr in sum_exprs.items()
    ]
    # Only a partition's first and last groups can span partitions: at most two broadcast rows each.
    return partitioned.join(F.broadcast(offsets), partition_keys, "left").select(
        *df.columns, *sum_cols
    )


def with_preceding_maxima(
    df: DataFrame,
    order_by: Sequence[Column | str],
    values: Mapping[str, Column],
    within: Sequence[str],
) -> DataFrame:
    """Add the maximum of each of ``values`` over the group's preceding rows, or null if none.

    Large groups are partitioned as in :func:`with_running_sums`. ``within`` must not contain nulls.
    """
    partitioned = _range_partition(df, order_by, within)
    partition_keys = [*within, _PARTITION_ID]
    preceding_frame = Window.rowsBetween(Window.unboundedPreceding, -1)
    preceding_partitions = preceding_frame.partitionBy(*within).orderBy(_PARTITION_ID)
    prior_max_exprs = {
        f"_carried_{name}": F.max(name).over(preceding_partitions) for name in values
    }
    prior_maxima = (
        partitioned.groupBy(*partition_keys)
        .agg(*[F.max(expr).alias(name) for name, expr in values.items()])
        .withColumns(
            {
                **prior_max_exprs,
                "_continues": F.count("*").over(preceding_partitions) > 0,
            }
        )
        .filter("_continues")
        .select(*partition_keys, *prior_max_exprs)
    )

    local_window = preceding_frame.partitionBy(*partition_keys).orderBy(*order_by)
    max_cols = [
        F.greatest(f"_carried_{name}", F.max(expr).over(local_window)).alias(name)
        for name, expr in values.items()
    ]
    # Only a partition's first group can start in an earlier one: at most one broadcast row each.
    return partitioned.join(F.broadcast(prior_maxima), partition_keys, "left").select(
        *df.columns, *max_cols
    )


def _range_partition(
    df: DataFrame, order_by: Sequence[Column | str], within: Sequence[str]
) -> DataFrame:
    partitioned = df.repartitionByRange(*within, *order_by)
    return materialize(
        partitioned.withColumn(_PARTITION_ID, F.spark_partition_id()), "slices"
    )
