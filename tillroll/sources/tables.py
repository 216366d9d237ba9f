"""Read Parquet tables from a data directory. Each is a ``<table>.parquet`` file or directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillroll.sources.files import join_path
from tillroll.sources.schemas import TABLE_SCHEMAS, to_ddl


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table in ``data_dir``."""
    return join_path(data_dir, f"{table_name}.parquet")


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table with its declared schema, avoiding a schema inference job."""
    return read_files(spark, table_name, [table_path(data_dir, table_name)])


def read_files(spark: SparkSession, table_name: str, paths: Sequence[str]) -> DataFrame:
    """Read the given files or directories of a table; return no rows if ``paths`` is empty."""
    return spark.read.schema(to_ddl(TABLE_SCHEMAS[table_name])).parquet(*paths)


def read_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the sales fact table, with one row per item scanned on a ticket."""
    return read_table(spark, data_dir, "store_sales")


def read_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the store dimension table, with one row per version of a store."""
    return read_table(spark, data_dir, "store")
