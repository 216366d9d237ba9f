"""Helpers for building small test tables and comparing results."""

import math
import os
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tillroll import columns
from tillroll.catalog import Query, load_reference_sql
from tillroll.session import build_session
from tillroll.sources.schemas import SALES_LAYOUT, STORE_LAYOUT, TABLE_SCHEMAS, to_ddl

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    columns.AMOUNT_TYPE: pa.decimal128(18, 2),
    columns.MONEY_TYPE: pa.decimal128(28, 2),
}
_SPARK_TYPES = {"INTEGER": "int", "VARCHAR": "string", "TIMESTAMP": "timestamp_ntz"}
_SHORT_NAMES = {
    "date": columns.DATE,
    "time": columns.TIME,
    "item": columns.ITEM,
    "customer": columns.CUSTOMER,
    "store": columns.STORE,
    "ticket": columns.TICKET,
    "quantity": columns.QUANTITY,
    "price": columns.UNIT_PRICE,
    "tax": columns.TAX,
    "paid": columns.NET_PAID,
    "with_tax": columns.NET_PAID_INC_TAX,
}


def start_session(shared_folder: Path) -> SparkSession:
    """Start a local session in a time zone with DST. Results must not depend on the time zone."""
    spark = build_session(
        "tillroll tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/Sao_Paulo",
            "spark.log.level": "OFF",
        },
    )
    if not spark.conf.get("spark.checkpoint.dir", None):
        spark.sparkContext.setCheckpointDir(str(shared_folder))
    return spark


def get_test_data_dir(name: str) -> str:
    """Return the path to a pregenerated dataset under ``TEST_DATA_DIR``."""
    if not os.environ.get("TEST_DATA_DIR"):
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def sale(**values) -> dict:
    """Build a ``store_sales`` row from short column names. Amounts may be passed as strings."""
    row = {_SHORT_NAMES.get(name, name): value for name, value in values.items()}
    for name, value in row.items():
        if SALES_LAYOUT.get(name) == columns.AMOUNT_TYPE and value is not None:
            row[name] = Decimal(value)
    return {columns.RECEIVED_AT: datetime(2000, 1, 1), **row}


def make_change_row(change_id: int, change_type: str, **values) -> dict:
    """Build a ``store_sales_changes`` row."""
    metadata = {
        "change_id": change_id,
        "changed_at": datetime(2000, 1, 1),
        "change_type": change_type,
    }
    return {**metadata, **sale(**values)}


def sales_line(**values) -> str:
    """Build a sales line from short column names, leaving all other fields empty."""
    return format_line(
        {_SHORT_NAMES.get(name, name): value for name, value in values.items()}
    )


def store_line(key: object, floor_space: object) -> str:
    """Build a store line with only the key and floor space populated."""
    return format_line(
        {columns.STORE_DIM_KEY: key, columns.FLOOR_SPACE: floor_space}, STORE_LAYOUT
    )


def format_line(row: Mapping, layout: Mapping = SALES_LAYOUT) -> str:
    """Format a row as a pipe-delimited line."""
    return "".join(f"{'' if row.get(name) is None else row[name]}|" for name in layout)


def write_lines(path: Path, lines: Sequence[str]) -> str:
    """Write a text file and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(path)


def read_output_lines(folder: Path) -> list[str]:
    """Read the lines of all part files in ``folder``, in file name order."""
    parts = sorted(folder.glob("part-*"))
    return [
        line for part in parts for line in part.read_text(encoding="utf-8").splitlines()
    ]


def append_rows(data_dir: Path, table: str, rows: Sequence[Mapping]) -> None:
    """Append rows to a table as one new Parquet file."""
    folder = data_dir / f"{table}.parquet"
    folder.mkdir(parents=True, exist_ok=True)
    file_name = f"part-{len(list(folder.iterdir())):03d}.parquet"
    pq.write_table(_to_arrow_table(TABLE_SCHEMAS[table], rows), folder / file_name)


def write_tables(data_dir: Path, **tables: Sequence[Mapping]) -> str:
    """Write every table as three Parquet files. Omitted tables are written empty."""
    for table in TABLE_SCHEMAS:
        for part in range(3):
            append_rows(data_dir, table, tables.get(table, [])[part::3])
    return str(data_dir)


def create_df(
    spark: SparkSession, schema: Mapping[str, str], rows: Sequence
) -> DataFrame:
    """Create a DataFrame from dicts or tuples."""
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema, row)) for row in rows
    ]
    return spark.createDataFrame(_to_arrow_table(schema, records), to_ddl(schema))


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect all rows as a sorted list of tuples."""
    return _sort_rows(df.collect())


def run_sql(data_dir: str, statement: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run ``statement`` on the tables in DuckDB and return its column types and sorted rows."""
    with duckdb.connect() as conn:
        for table in TABLE_SCHEMAS:
            path = Path(data_dir, f"{table}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            conn.read_parquet(str(files)).create_view(table)
        result = conn.sql(statement)
        types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in result.types
        ]
        return list(zip(result.columns, types)), _sort_rows(result.fetchall())


def assert_matches_sql(df: DataFrame, query: Query, data_dir: str) -> None:
    """Assert that the column names, types and rows of ``df`` match the query's reference SQL."""
    expected_dtypes, expected = run_sql(data_dir, load_reference_sql(query))
    assert df.dtypes == expected_dtypes
    actual = collect_sorted_rows(df)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == expected_row or all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


@contextmanager
def session_settings(
    spark: SparkSession, values: Mapping[str, object]
) -> Iterator[None]:
    """Temporarily override session configuration."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def shared_folder_at(spark: SparkSession, folder: Path) -> Iterator[None]:
    """Temporarily use ``folder`` as the shared folder (``spark.checkpoint.dir``)."""
    with (
        session_settings(
            spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": False}
        ),
        session_settings(spark, {"spark.checkpoint.dir": str(folder)}),
    ):
        yield


def get_executed_plan(df: DataFrame) -> str:
    """Execute ``df`` and return the final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def get_input_row_counts(operator: str, df: DataFrame) -> list[int]:
    """Execute ``df`` and return the input row count of each plan node named ``operator``."""

    def get_children(node) -> list:
        if node.nodeName() == "AdaptiveSparkPlan":
            return [node.executedPlan()]
        if node.nodeName().endswith("QueryStage"):
            return [node.plan()]
        return [node.children().apply(i) for i in range(node.children().size())]

    def count_output_rows(node) -> int:
        metric = node.metrics().get("numOutputRows")
        return (
            metric.get().value()
            if metric.isDefined()
            else sum(map(count_output_rows, get_children(node)))
        )

    def collect_input_counts(node) -> list[int]:
        counts = (
            [sum(map(count_output_rows, get_children(node)))]
            if node.nodeName() == operator
            else []
        )
        return counts + [
            count
            for child in get_children(node)
            for count in collect_input_counts(child)
        ]

    df.collect()
    return collect_input_counts(df._jdf.queryExecution().executedPlan())


def _to_arrow_table(schema: Mapping[str, str], rows: Sequence[Mapping]) -> pa.Table:
    fields = [(name, _ARROW_TYPES[sql_type]) for name, sql_type in schema.items()]
    return pa.Table.from_pylist(list(rows), pa.schema(fields))


def _sort_rows(rows: Sequence) -> list[tuple]:
    return sorted(
        map(tuple, rows), key=lambda row: [(value is None, value) for value in row]
    )


def _values_equal(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-8)
    return got == wanted
