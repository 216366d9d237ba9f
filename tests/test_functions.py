"""Tests for column expressions that handle numbers, delimited fields, money and dates."""

import re
from datetime import date
from decimal import ROUND_HALF_UP, Context, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.helpers import create_df, session_settings
from tillroll import REPORTING_RANGE, DateRange
from tillroll.columns import AMOUNT_TYPE
from tillroll.functions.dates import (
    calendar_date,
    day_number,
    month_of,
    period_of,
    week_start,
)
from tillroll.functions.fields import (
    extract_field,
    fields_empty_from,
    get_field,
    format_result_line,
    split_line,
)
from tillroll.functions.identity import fingerprint
from tillroll.functions.money import safe_divide
from tillroll.functions.numbers import number, try_parse_number
from tillroll.sources.schemas import SALES_LAYOUT

hypothesis_settings = settings(
    max_examples=8, deadline=None, derandomize=True, database=None
)


def evaluate(spark, sql_type, values, build_expr):
    df = create_df(spark, {"x": sql_type}, [(value,) for value in values])
    return [value for (value,) in df.select(build_expr(F.col("x"))).collect()]


# Synthetic input strings, many deliberately malformed, mapped to their expected amounts.
AMOUNT_CASES = {
    "12.50": "12.50",
    "  +3 ": "3.00",
    "1.005": "1.01",
    "-1.005": "-1.01",
    "1.004" + "9" * 60: "1.00",
    "1293E-2": "12.93",
    ".5e1": "5.00",
    "5.": "5.00",
    "5e-3": "0.01",
    "0e400": "0.00",
    "1e-999999999": "0.00",
    "0" * 60 + "7": "7.00",
    "9999999999999999.994": "9999999999999999.99",
    **dict.fromkeys(
        ["9999999999999999.995", "1e16", "1e999999999", "NaN", "Infinity", "1d"]
    ),
    **dict.fromkeys(
        ["12,50", "１２", "1\u2028", "\x0b1", " ", ".", "-", "e3", "1e", "1.2.3", None]
    ),
}


@pytest.mark.parametrize("ansi", [True, False])
def test_parses_amount_formats(spark, ansi):
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        parsed = evaluate(
            spark,
            "string",
            AMOUNT_CASES,
            lambda text: try_parse_number(text, AMOUNT_TYPE),
        )
    assert dict(zip(AMOUNT_CASES, parsed)) == {
        text: amount and Decimal(amount) for text, amount in AMOUNT_CASES.items()
    }


@hypothesis_settings
@given(st.lists(st.text("0159.eE+- ", max_size=6), min_size=60, max_size=120))
def test_amount_parsing_matches_python_decimal(spark, texts):
    def parse_with_decimal(text):
        if not re.fullmatch(r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", text):
            return None
        rounded = Decimal(text).quantize(
            Decimal("0.01"), ROUND_HALF_UP, Context(prec=20_000)
        )
        return rounded if abs(rounded) < 10**16 else None

    parsed = evaluate(
        spark, "string", texts, lambda text: try_parse_number(text, AMOUNT_TYPE)
    )
    assert parsed == [parse_with_decimal(text) for text in texts]


def test_malformed_or_out_of_range_integers_parse_to_null(spark):
    texts = [
        " +07 ",
        "-2147483648",
        "2147483648",
        str(2**63),
        "1.0",
        "1e3",
        "７",
        "7\x00",
        "+",
    ]
    as_int = evaluate(
        spark, "string", texts, lambda text: try_parse_number(text, "int")
    )
    as_long = evaluate(
        spark, "string", texts, lambda text: try_parse_number(text, "bigint")
    )
    assert as_int == [7, -(2**31)] + [None] * 7
    assert as_long == [7, -(2**31), 2**31] + [None] * 6


def test_double_parsing_validates_without_rounding(spark):
    texts = ["1.005", "1e-9", "NaN", "1f", "1e16"]
    parsed = evaluate(
        spark, "string", texts, lambda text: try_parse_number(text, "double")
    )
    assert parsed == [1.005, 1e-9, None, None, None]


@pytest.mark.parametrize("ansi", [True, False])
def test_strict_parsing_preserves_null_and_reports_malformed_value(spark, ansi):
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert evaluate(spark, "string", ["4", None], lambda _: number("x", "int")) == [
            4,
            None,
        ]
        with pytest.raises(Exception, match="malformed x: 'four'"):
            evaluate(spark, "string", ["4", "four"], lambda _: number("x", "int"))


@hypothesis_settings
@given(
    st.lists(st.text('||| "\\aé😀', max_size=9), min_size=40, max_size=80),
    st.integers(0, 4),
)
def test_field_extraction_matches_python_split(spark, lines, position):
    def build_field_struct(line):
        split_field = get_field(split_line(line, position + 1), position)
        return F.struct(
            split_field,
            extract_field(line, position),
            fields_empty_from(line, position),
        )

    for line, actual in zip(
        lines, evaluate(spark, "string", lines, build_field_struct)
    ):
        remaining_fields = line.split("|")[position:]
        field = remaining_fields[0] or None if remaining_fields else None
        assert tuple(actual) == (field, field, not any(remaining_fields))


def test_result_line_formats_numbers_and_preserves_column_positions(spark):
    schema = {"key": "string", "amount": AMOUNT_TYPE, "floating": "double"}
    rows = [(' "7', Decimal("0.00"), 100.0), (None, Decimal("-1E+10"), 12345678.9)]
    lines = (
        create_df(spark, schema, rows)
        .select(format_result_line(list(schema)))
        .collect()
    )
    assert [line for (line,) in lines] == [
        ' "7\t0.00\t100.0',
        "\t-10000000000.00\t1.23456789E7",
    ]


def test_safe_divide_returns_same_double_for_equal_ratios(spark):
    amounts = [Decimal("0.10"), Decimal("0.30"), Decimal("0.70")]
    assert (
        evaluate(spark, AMOUNT_TYPE, amounts, lambda x: safe_divide(x, x * 10))
        == [0.1] * 3
    )


def test_boundary_day_belongs_to_later_period(spark):
    days = [
        -1,
        2451484,
        2451485,
        2451546,
        2451547,
        2451758,
        2451759,
        2451850,
        2451851,
        2**62,
        None,
    ]
    assert evaluate(spark, "bigint", days, period_of) == [
        0,
        0,
        1,
        1,
        2,
        2,
        3,
        3,
        4,
        4,
        None,
    ]
    assert evaluate(spark, "bigint", [4, 5], lambda day: period_of(day, [5])) == [0, 1]
    with pytest.raises(ValueError, match="ascending"):
        period_of(F.col("x"), [5, 5])


def test_julian_day_and_calendar_conversions(spark):
    assert DateRange.of_dates(date(1999, 8, 1), date(2000, 12, 15)) == REPORTING_RANGE
    days = [2451547, 2451553, -1, 2**62, None]
    assert evaluate(spark, "bigint", days[:3], week_start) == [2451547, 2451547, -7]
    assert evaluate(spark, "bigint", days, calendar_date)[1:] == [
        date(2000, 1, 9),
        *[None] * 3,
    ]
    assert evaluate(spark, "bigint", days, month_of) == [
        200001,
        200001,
        101,
        999912,
        101,
    ]
    assert evaluate(spark, "date", [date(2000, 1, 3)], day_number) == [2451547]


def test_fingerprint_distinguishes_same_value_in_different_columns(spark):
    sales_df = create_df(
        spark, SALES_LAYOUT, [{}, *({field: 1} for field in SALES_LAYOUT)] * 2
    )
    fingerprints = set(sales_df.select(*fingerprint(SALES_LAYOUT).values()).collect())
    assert len({hash_value for pair in fingerprints for hash_value in pair}) == 2 * (
        len(SALES_LAYOUT) + 1
    )
