"""Deduplication and version filtering for change logs with at-least-once, out-of-order delivery."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.columns import SALE_KEY, SALE_VALUES
from tillroll.operators.filters import filter_complete_rows

CHANGE_ID = "change_id"
DELETED = "deleted"


def filter_valid_changes(changes: DataFrame) -> DataFrame:
    """Keep changes with a non-null sale key and a known change type, and add a ``deleted`` flag."""
    change_type = F.col("change_type")
    valid_changes = filter_complete_rows(changes, *SALE_KEY).filter(
        change_type.isin("I", "U", "D")
    )
    return valid_changes.withColumn(DELETED, change_type == "D")


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the change with the highest ID per ticket and item after :func:`filter_valid_changes`.

    Uses an aggregation rather than a window, so changes to the same sale are combined before the
    shuffle. This also works on streaming DataFrames.
    """
    # Rows with the same ID are duplicates, so these values all come from the same change.
    latest_values = [
        F.max_by(name, CHANGE_ID).alias(name) for name in (*SALE_VALUES, DELETED)
    ]
    return (
        filter_valid_changes(changes)
        .groupBy(*SALE_KEY)
        .agg(F.max(CHANGE_ID).alias(CHANGE_ID), *latest_values)
    )


def filter_new_versions(
    incoming: DataFrame, existing: DataFrame, keys: Sequence[str], version_col: str
) -> DataFrame:
    """Return incoming rows that have a new key or a newer version than the existing rows."""
    key_conditions = [
        F.col(f"offered.{name}") == F.col(f"known.{name}") for name in keys
    ]
    is_stale = F.col(f"offered.{version_col}") <= F.col(f"known.{version_col}")
    return incoming.alias("offered").join(
        existing.alias("known"), [*key_conditions, is_stale], "left_anti"
    )
