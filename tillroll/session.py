"""SparkSession setup and concurrency helpers. The library itself works with any session."""

from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")
R = TypeVar("R")

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Split skewed join partitions even if a downstream aggregation then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Sketches are small, so hold this many groups per task before the sort-based fallback.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "2048",
    # Recording the Python call site of every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session, leaving master, memory and shuffle size to ``spark-submit``."""
    merged_settings = {**DEFAULT_SETTINGS, **(settings or {})}
    return (
        SparkSession.builder.appName(app_name).config(map=merged_settings).getOrCreate()
    )


def run_concurrently(
    spark: SparkSession, func: Callable[[T], R], inputs: Sequence[T]
) -> list[R]:
    """Call ``func`` on each input concurrently, so that small Spark jobs share the cluster."""
    with ThreadPoolExecutor(len(inputs)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), arg) for arg in inputs
        ]
    return [future.result() for future in futures]
