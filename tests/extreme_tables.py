"""Small tables of boundary values for each data type.

All rows, including the lines with control characters, are synthetic test data.
"""

import random
from datetime import date, datetime
from decimal import Decimal

from tests.helpers import format_line, sales_line, store_line
from tillroll.columns import AMOUNT_TYPE, DATE, TIME
from tillroll.sources.schemas import STORE_LAYOUT, TABLE_SCHEMAS, Schema

_MAX_AMOUNT = Decimal("9999999999999999.99")
_VALUES_BY_TYPE = {
    "bigint": [-(2**63), -1, 1, 2**53 + 1, 2**63 - 2, 2**63 - 1, None],
    "int": [-(2**31), 1, 2**31 - 1, 2**31 - 1, None],
    AMOUNT_TYPE: [-_MAX_AMOUNT, Decimal("0.01"), _MAX_AMOUNT - 1, _MAX_AMOUNT, None],
    "date": [date.min, date.max, None],
    "string": ["", "\x00", "x" * 70_000, None],
    "timestamp_ntz": [datetime.min, datetime(1582, 10, 10), datetime.max],
}
_VALUES_BY_COLUMN = {
    DATE: [*_VALUES_BY_TYPE["bigint"], *range(2451400, 2451900, 30), 1721426, 5373484],
    TIME: [*_VALUES_BY_TYPE["bigint"], 0, 86399],
    "change_type": ["I", "U", "D"],
}
# Characters that some parsers treat as a line terminator, whitespace or a byte order mark.
_SPECIAL_CHAR_KEYS = [
    "a\u2028b",
    "\x85",
    "\x0b\x0c",
    "\x00",
    "\x1a",
    "\xa07",
    "\ufeff7",
    "\uffff",
]


def build(seed: int = 3) -> dict[str, list[dict]]:
    """Generate the rows of all six tables, keyed by table name."""
    rng = random.Random(seed)

    def generate_rows(schema: Schema, count: int) -> list[dict]:
        choices = {
            name: _VALUES_BY_COLUMN.get(name) or _VALUES_BY_TYPE[sql_type]
            for name, sql_type in schema.items()
        }
        return [
            {name: rng.choice(choices[name]) for name in schema} for _ in range(count)
        ]

    sales = generate_rows(TABLE_SCHEMAS["store_sales"], 600)
    stores = generate_rows(STORE_LAYOUT, 12)
    lines = [format_line(row) for row in sales[::3]]
    for n_copies, key in enumerate(_SPECIAL_CHAR_KEYS, start=40):
        sale_fields = {
            "store": key,
            "item": key,
            "quantity": 2**31 - 1,
            "paid": _MAX_AMOUNT,
        }
        lines += [sales_line(date=2451500, **sale_fields)] * (
            n_copies + 9 * key.count("\ufeff")
        )
    store_lines = [format_line(row, STORE_LAYOUT) for row in stores]
    store_lines = [
        store_line(key, 2**63 - 1) for key in _SPECIAL_CHAR_KEYS[::-1]
    ] + store_lines
    upload_metadata = {
        "file_name": "",
        "upload_id": 2**63 - 1,
        "received_at": datetime.max,
    }
    upload_rows = [{**upload_metadata, "line": line} for line in lines]
    return {
        "store_sales": sales,
        "store": stores,
        "store_sales_text": _add_row_numbers(upload_rows, "line_id"),
        "store_text": _add_row_numbers(
            [{"line": line} for line in store_lines], "line_id"
        ),
        "store_sales_uploads": _add_row_numbers(upload_rows, "line_no"),
        "store_sales_changes": _add_row_numbers(
            generate_rows(TABLE_SCHEMAS["store_sales_changes"], 20), "change_id"
        ),
    }


def _add_row_numbers(rows: list[dict], column: str) -> list[dict]:
    return [{**row, column: row_number} for row_number, row in enumerate(rows, start=1)]
