"""Parse and format delimited lines. No quoting, escaping or trimming; empty fields are null."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

INPUT_SEPARATOR = "|"
RESULT_SEPARATOR = "\t"


def split_line(
    line: Column | str, num_fields: int, separator: str = INPUT_SEPARATOR
) -> Column:
    """Split a line into an array of its first ``num_fields`` fields plus any unsplit remainder."""
    return F.split(line, re.escape(separator), num_fields + 1)


def get_field(fields: Column | str, position: int) -> Column:
    """Return the field at zero-based ``position`` of a split line, or null if empty or missing."""
    text = F.get(fields, position)
    return F.when(text != "", text)


def extract_field(line: Column | str, position: int) -> Column:
    """Extract one field from a raw input line, with the same semantics as :func:`get_field`.

    This is faster than splitting when only a few fields are needed.
    """
    padded = F.concat(line, F.lit(INPUT_SEPARATOR * position))
    prefix = F.substring_index(padded, INPUT_SEPARATOR, position + 1)
    return F.nullif(F.substring_index(prefix, INPUT_SEPARATOR, -1), F.lit(""))


def fields_empty_from(line: Column | str, position: int) -> Column:
    """Return whether all fields from ``position`` onward are missing or empty."""
    remainder = F.coalesce(F.get(split_line(line, position), position), F.lit(""))
    return F.replace(remainder, F.lit(INPUT_SEPARATOR)) == ""


def format_result_line(columns: Sequence[str]) -> Column:
    """Format columns as a tab-separated line. Decimals print as 100.00, doubles as 1.2345E7."""
    string_columns = [
        F.coalesce(F.col(name).cast("string"), F.lit("")) for name in columns
    ]
    return F.concat_ws(RESULT_SEPARATOR, *string_columns)
