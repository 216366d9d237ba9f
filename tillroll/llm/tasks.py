"""Run vectorized code in Spark tasks, on batches small enough to bound worker memory."""

import os
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillroll.llm.arrays import chunk_by_size
from tillroll.llm.corpus import sanitize_utf8

SLICE_BYTES = 1 << 20

Columns = Mapping[str, object]
Batches = Iterator[pa.RecordBatch]


def map_batches(
    df: DataFrame,
    func: Callable[[Batches], Iterable[Columns]],
    schema: str | StructType,
) -> DataFrame:
    """Wrap ``mapInArrow`` for a function that yields mappings of column name to list or array."""
    _add_library_to_worker_path(df.sparkSession)
    output_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    fields = list(to_arrow_schema(output_schema))

    def process_partition(batches: Batches) -> Batches:
        for columns in func(_with_memory_release(batches)):
            yield pa.record_batch(
                {f.name: _to_arrow_array(columns[f.name], f.type) for f in fields}
            )

    return df.mapInArrow(process_partition, output_schema)


def map_texts(
    docs: DataFrame,
    func: Callable[[pa.Array], Columns],
    schema: str,
    carry: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Map each row of ``docs`` to its ``carry`` columns, followed by those computed from its text.

    ``func`` receives complete texts, with nulls replaced by empty strings. A computed column
    replaces a ``carry`` column of the same name. No shuffle is required.
    """
    computed_schema = StructType.fromDDL(schema)
    passthrough_cols = [
        name for name in carry if name.lower() not in computed_schema.names
    ]
    non_text_cols = [name for name in passthrough_cols if name != "text"]
    df = docs.select(sanitize_utf8().alias("text"), *non_text_cols)

    def process_batches(batches: Batches) -> Iterator[Columns]:
        for batch in slices(batches, "text"):
            yield {name: batch[name] for name in passthrough_cols} | func(
                batch["text"].fill_null("")
            )

    return map_batches(
        df,
        process_batches,
        StructType([*(df.schema[c] for c in passthrough_cols), *computed_schema]),
    )


def slices(batches: Batches, column: str, max_bytes: int = SLICE_BYTES) -> Batches:
    """Split batches so that each has at most ``max_bytes`` in ``column``, or is a single row."""
    for batch in batches:
        for row_slice in chunk_by_size(
            pc.binary_length(batch[column]).fill_null(0).to_numpy(), max_bytes
        ):
            yield batch[row_slice]


def _with_memory_release(batches: Batches) -> Batches:
    """Yield the batches, releasing unused Arrow memory after each large one.

    Workers are reused across tasks, and their allocators would otherwise retain peak memory.
    """
    for batch in batches:
        yield batch
        if batch.nbytes > SLICE_BYTES:
            pa.default_memory_pool().release_unused()
            pa.system_memory_pool().release_unused()


def _to_arrow_array(values: object, data_type: pa.DataType) -> pa.Array:
    return (
        values.cast(data_type)
        if isinstance(values, pa.Array)
        else pa.array(values, data_type)
    )


def _add_library_to_worker_path(spark: SparkSession) -> None:
    """Add this library to the worker ``PYTHONPATH`` in local mode. Clusters use ``--py-files``."""
    sc = spark.sparkContext
    root = str(Path(__file__).resolve().parents[2])
    paths = sc.environment.get("PYTHONPATH", "").split(os.pathsep)
    if sc.master.partition("[")[0] == "local" and root not in paths:
        sc.environment["PYTHONPATH"] = os.pathsep.join(filter(None, [*paths, root]))
