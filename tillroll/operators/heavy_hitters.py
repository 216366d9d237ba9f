"""Weighted heavy hitter detection using fixed-size summaries.

Each task maintains a weighted Misra-Gries summary (Agarwal et al., "Mergeable Summaries", 2012).
Its error bound is deterministic and independent of row order. Spark's built-in frequency sketches
only count rows and do not support weights.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.sources.workspace import materialize


def find_heavy_hitters(
    df: DataFrame, key_col: str, weight_col: str, one_in: int
) -> DataFrame:
    """Return keys with at least ``1 / one_in`` of the total weight, and their weight ``estimate``.

    Keys must be non-null integers, and weights must be positive integers. Estimates never exceed
    the true weight and undercount by less than a quarter of the threshold; a key within this
    margin may be missed.
    """
    max_counters = 4 * one_in

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        keys = np.empty(0, np.int64)
        counts = np.empty(0, np.int64)
        partition_weight = 0
        for batch in batches:
            weights = batch["weight"].to_numpy()
            partition_weight += int(weights.sum())
            keys, key_indices = np.unique(
                np.append(keys, batch["key"].to_numpy()), return_inverse=True
            )
            weights = np.append(counts, weights)
            counts = np.zeros(len(keys), np.int64)
            np.add.at(counts, key_indices, weights)
            if len(keys) > max_counters:
                counts -= np.partition(counts, -max_counters - 1)[-max_counters - 1]
                keys = keys[counts > 0]
                counts = counts[counts > 0]
        yield pa.record_batch({"key": keys, "weight": counts})
        # Emit the partition's total weight with null as a sentinel key.
        yield pa.record_batch(
            {"key": pa.nulls(1, pa.int64()), "weight": [partition_weight]}
        )

    typed_df = df.select(
        F.col(key_col).cast("bigint"), F.col(weight_col).cast("bigint")
    )
    summaries = typed_df.toDF("key", "weight").mapInArrow(
        summarize_partition, "key bigint, weight bigint"
    )
    merged = materialize(
        summaries.groupBy("key").agg(F.sum("weight").alias("estimate")), "summary"
    )
    total_weight = merged.filter(F.col("key").isNull()).select("estimate").scalar()
    heavy_hitters = merged.filter(
        F.col("key").isNotNull() & (F.col("estimate") >= total_weight / one_in)
    )
    return heavy_hitters.withColumnRenamed("key", key_col)
