"""Strict numeric parsing for string columns.

An integer is an optional sign followed by ASCII digits. An amount may also have a decimal point
and an exponent, and is rounded to cents, half away from zero. Leading and trailing spaces are
ignored. Any other text, or a value that overflows its type, is malformed.

A plain cast would accept more inputs (``NaN``, full-width digits, control characters), and whether
it fails would depend on the session's ANSI setting.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.columns import AMOUNT_TYPE

_MANTISSA = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"
_INTEGER = r"\A *[+-]?[0-9]++ *\z"
_PLAIN_AMOUNT = rf"\A *{_MANTISSA} *\z"
_AMOUNT_WITH_EXPONENT = rf"\A *{_MANTISSA}[eE][+-]?[0-9]++ *\z"


def try_parse_number(
    text: Column, sql_type: str, *, double_fits: str = AMOUNT_TYPE
) -> Column:
    """Parse ``text`` as an int, bigint, double or decimal with scale 2.

    Return null for null or malformed input. Doubles are not rounded, but must be within the range
    of the decimal type ``double_fits``.
    """
    if sql_type in ("int", "bigint"):
        return F.when(text.rlike(_INTEGER), text.try_cast(sql_type))
    if sql_type == "double":
        return F.when(
            _try_parse_amount(text, double_fits).isNotNull(), text.try_cast("double")
        )
    if sql_type.startswith("decimal"):
        return _try_parse_amount(text, sql_type)
    raise ValueError(f"not a number type: {sql_type}")


def number(col_name: str, sql_type: str) -> Column:
    """Parse a string column as a number. Nulls are preserved; malformed values fail the job."""
    text = F.col(col_name)
    return F.when(
        text.isNotNull(),
        F.coalesce(try_parse_number(text, sql_type), raise_malformed_error(col_name)),
    )


def raise_malformed_error(col_name: str) -> Column:
    """Return an expression that fails the job and reports the malformed value in ``col_name``."""
    return F.raise_error(
        F.concat(F.lit(f"malformed {col_name}: '"), col_name, F.lit("'"))
    )


def _try_parse_amount(text: Column, sql_type: str) -> Column:
    # Treat tiny values as zero: rounding 1e-99999999 as a decimal would first build a number with
    # about 100 million digits.
    is_near_zero = F.abs(text.try_cast("double")) < 0.001
    return F.when(text.rlike(_PLAIN_AMOUNT), text.try_cast(sql_type)).when(
        text.rlike(_AMOUNT_WITH_EXPONENT),
        F.when(is_near_zero, F.lit("0")).otherwise(text).try_cast(sql_type),
    )
