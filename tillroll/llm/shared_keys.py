"""Drop rows whose key occurs only once, using a single skew-resistant shuffle.

A task that sees a key twice already knows it is a duplicate. It leaves one of those rows unsalted
(``MESSENGER``) so that rows from other tasks can match it, and salts the rest (``PASSENGER``) to
spread hot keys across partitions. Rows not yet known to be duplicates (``UNKNOWN``) stay unsalted.
"""

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.arrays import changes

UNKNOWN, MESSENGER, PASSENGER = 0, 1, 2


class RoleAssigner:
    """Assigns each row in a task's batches its role for :func:`keep_duplicate_keys`."""

    def __init__(self) -> None:
        self._announced = np.empty(0, np.int64)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        order = np.argsort(keys)
        sorted_keys = keys[order]
        is_first = changes(sorted_keys) & ~np.isin(sorted_keys, self._announced)
        is_last = changes(sorted_keys[::-1])[::-1]
        roles = np.empty(len(keys), np.int8)
        roles[order] = np.where(
            is_first, np.where(is_last, UNKNOWN, MESSENGER), PASSENGER
        )
        # Tracking only this batch's duplicate keys is enough, as a hot key appears in every batch.
        self._announced = sorted_keys[is_last & ~is_first]
        return roles


def keep_duplicate_keys(df: DataFrame, key: str, salt_col: str) -> DataFrame:
    """Return the rows whose ``key`` occurs more than once, dropping the ``role`` column."""
    salt = F.when(F.col("role") == PASSENGER, F.col(salt_col))
    salted_window = Window.partitionBy(key, salt)
    with_counts = df.withColumn("met", F.count("*").over(salted_window))
    return with_counts.filter((F.col("met") > 1) | (F.col("role") != UNKNOWN)).drop(
        "met", "role"
    )
