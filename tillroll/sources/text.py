"""Read and write headerless pipe-delimited text, and split its lines into named fields."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.columns import LINE
from tillroll.functions.fields import get_field, split_line
from tillroll.sources.schemas import Schema, get_field_index
from tillroll.sources.tables import read_table
from tillroll.sources.workspace import new_folder_path

_BYTE_ORDER_MARK = "\ufeff"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or compressed text from a file, directory or glob into the ``line`` column."""
    return spark.read.text(path).withColumnRenamed("value", LINE)


def write_lines(lines: DataFrame, path: str) -> None:
    """Write the ``line`` column, one file per task, so that it reads back unchanged."""
    # Readers strip a byte order mark at the start of a file. If it is data, prepend another.
    is_first_row = F.monotonically_increasing_id() % 2**33 == 0
    extra_bom = F.when(
        is_first_row & F.col(LINE).startswith(_BYTE_ORDER_MARK), _BYTE_ORDER_MARK
    )
    lines.select(F.coalesce(F.concat(extra_bom, LINE), LINE)).write.text(path)


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read an export's lines from text files, or from Parquet if the path ends in ``.parquet``."""
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.parquet(path).select(LINE)
    return read_lines(spark, path).select(LINE)


def read_delimited(spark: SparkSession, path: str, layout: Schema) -> DataFrame:
    """Read non-blank lines as string columns per ``layout``. Bad records never fail the read."""
    lines = read_export(spark, path).filter(F.ltrim(LINE) != "")
    return with_fields(lines, layout).drop(LINE)


def with_fields(
    lines: DataFrame, layout: Schema, fields: Sequence[str] = ()
) -> DataFrame:
    """Add ``fields`` (all by default) as string columns. Lines are split only as far as needed."""
    field_indexes = {name: get_field_index(name, layout) for name in fields or layout}
    parts = split_line(LINE, max(field_indexes.values()) + 1)
    field_columns = {
        name: get_field("_parts", index) for name, index in field_indexes.items()
    }
    return (
        with_columns_once(lines, {"_parts": parts})
        .withColumns(field_columns)
        .drop("_parts")
    )


def with_columns_once(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add columns that are evaluated once per row, and only on rows that passed earlier filters.

    With ``withColumns``, Catalyst inlines an expression into every later filter that uses it, so
    a line would be split again for each predicate, making a text scan several times slower.
    Generator output cannot be inlined, and a single-row generator adds little overhead.
    """
    struct_column = F.struct(*[column.alias(name) for name, column in columns.items()])
    return df.select("*", F.inline(F.array(struct_column)))


def unpack_text_table(spark: SparkSession, data_dir: str, table_name: str) -> str:
    """Restore an export archived as a table of lines to text files, and return their directory.

    Each task writes its own file, so one very large source file doesn't cause a straggler.
    """
    path = new_folder_path(spark, table_name)
    write_lines(read_table(spark, data_dir, table_name).select(LINE), path)
    return path
