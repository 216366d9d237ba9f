"""Read and write totals and rankings as headerless TSV. Writers never overwrite existing output."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.columns import DATE, LINE, MONEY_TYPE, PERIOD, RANK
from tillroll.functions.dates import period_of
from tillroll.functions.fields import (
    RESULT_SEPARATOR,
    get_field,
    format_result_line,
    split_line,
)
from tillroll.functions.numbers import raise_malformed_error, try_parse_number
from tillroll.sources.files import join_path, create_empty_file, exists
from tillroll.sources.schemas import Schema
from tillroll.sources.text import read_lines, with_columns_once, write_lines
from tillroll.sources.workspace import checkpoint

# Sort columns that restore the original file order of the rows from read_ordered_lines.
FILE_ORDER = ("_file", "_split", "_row")


def write_rows(df: DataFrame, path: str) -> None:
    """Write all columns, in parallel and in no particular order."""
    write_lines(_format_lines(df), path)


def write_by_period(
    daily_totals: DataFrame, path: str, boundaries: Sequence[int]
) -> None:
    """Write daily totals partitioned into ``period=N`` directories, including empty periods."""
    spark = daily_totals.sparkSession
    period = period_of(F.col(DATE).cast("bigint"), boundaries)
    lines = daily_totals.select(
        format_result_line(daily_totals.columns).alias(LINE), period.alias(PERIOD)
    )
    lines.write.partitionBy(PERIOD).text(path)
    for period_index in range(len(boundaries) + 1):
        partition_dir = join_path(path, f"{PERIOD}={period_index}")
        if not exists(spark, partition_dir):
            create_empty_file(spark, join_path(partition_dir, "part-00000.txt"))


def write_top(ranking: DataFrame, path: str) -> None:
    """Write a top-k ranking to a single file in rank order, without the rank column."""
    write_lines(_format_lines(ranking.orderBy(RANK).drop(RANK)).coalesce(1), path)


def write_sorted(
    df: DataFrame, order_by: Sequence[Column], path: str, *, one_file: bool = False
) -> None:
    """Write a DataFrame of any size, sorted by ``order_by``.

    Sorting and formatting run in parallel. Reading the part files by name gives the global order.
    With ``one_file``, a final task only copies the formatted lines, in constant memory.
    """
    lines = _format_lines(df.orderBy(*order_by))
    write_lines(checkpoint(lines).coalesce(1) if one_file else lines, path)


def read_rows(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Read saved results, including partition columns from ``name=value`` directories."""
    return parse_rows(read_lines(spark, path), schema)


def read_ordered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the lines at ``path`` along with the ``FILE_ORDER`` sort columns."""
    sort_columns = (
        F.col("_metadata.file_name"),
        F.col("_metadata.file_block_start"),
        F.monotonically_increasing_id(),
    )
    return spark.read.text(path).select("value", *sort_columns).toDF(LINE, *FILE_ORDER)


def parse_rows(lines: DataFrame, schema: Schema) -> DataFrame:
    """Replace ``line`` with typed columns. A missing, extra or malformed field fails the job."""
    split_df = with_columns_once(
        lines, {"_parts": split_line(LINE, len(schema), RESULT_SEPARATOR)}
    )
    field_count_matches = F.size("_parts") == len(schema)
    parsed_columns = {}
    for index, (name, sql_type) in enumerate(schema.items()):
        value = get_field("_parts", index)
        if sql_type != "string":
            value = try_parse_number(value, sql_type, double_fits=MONEY_TYPE)
        parsed_columns[name] = F.coalesce(
            F.when(field_count_matches, value), raise_malformed_error(LINE)
        )
    # Evaluate the fields together so all are validated, even on lines that a later filter drops.
    return with_columns_once(split_df, parsed_columns).drop(LINE, "_parts")


def _format_lines(df: DataFrame) -> DataFrame:
    return df.select(format_result_line(df.columns).alias(LINE))
