"""The corpus table reader and the helpers shared by all corpus operators."""

import json
import string
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.sources.tables import table_path

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def read_corpus(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read a corpus table: ``documents``, ``pages``, ``benchmark`` or ``labels``."""
    return spark.read.parquet(table_path(data_dir, table))


def sanitize_utf8(col_name: str = "text") -> Column:
    """Replace invalid UTF-8 sequences, which Spark strings may contain, with U+FFFD."""
    return F.make_valid_utf8(F.col(col_name).cast("string"))


def text_or_empty(col_name: str = "text") -> Column:
    """Apply :func:`sanitize_utf8` and replace null with an empty string."""
    return F.coalesce(sanitize_utf8(col_name), F.lit(""))


def lower_ascii(text: Column) -> Column:
    """Lowercase only A to Z. Pure ASCII text uses ``lower``, which is equivalent and faster."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(
        translated
    )


def create_literal_df(
    spark: SparkSession, rows: Sequence[Mapping], schema: str
) -> DataFrame:
    """Embed a few config rows as a literal in the query plan, avoiding Python on the executors."""
    parsed_rows = F.from_json(F.lit(json.dumps(list(rows))), f"array<struct<{schema}>>")
    return spark.range(1, numPartitions=1).select(F.inline(parsed_rows))


def deduplicate_by_doc_id(docs_df: DataFrame) -> DataFrame:
    """Return one row per ``doc_id``, for operators that use it as a unique key.

    Rows with a null id cannot be referenced and are dropped. For duplicate ids, the row with the
    lexicographically greatest text is kept. Only the ids are shuffled unless there are duplicates.
    """
    valid_df = docs_df.filter(F.col("doc_id").isNotNull())
    if valid_df.groupBy("doc_id").count().filter("count > 1").isEmpty():
        return valid_df
    row_struct = F.struct(*[valid_df[i] for i in range(len(valid_df.columns))])
    max_row = F.max_by(row_struct, F.struct(text_or_empty(), F.to_json(row_struct)))
    return valid_df.groupBy("doc_id").agg(max_row.alias("row")).select("row.*")
