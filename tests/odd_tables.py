"""Small edge-case tables with ties, nulls, duplicates and extreme values.

All rows, including the malformed lines, are synthetic test data.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from tests.helpers import format_line, make_change_row, sale, sales_line, store_line
from tillroll import PERIOD_CUTS, REPORTING_RANGE
from tillroll.columns import COST, COUPON, DISCOUNT, PROMOTION

STORES = [1, 2, 9, 10, 11, 19, 100, -3, 0, 2**40]
ITEMS = [*range(1, 14), 99, 100, -7, 2**35]
EDGE_DATES = [
    *(
        day + delta
        for day in (REPORTING_RANGE.start, REPORTING_RANGE.end)
        for delta in (-1, 0, 1)
    ),
    *(boundary + delta for boundary in PERIOD_CUTS for delta in (-1, 0)),
    # Dates from misconfigured clocks: out of range, at the calendar limits, at the Gregorian
    # cutover, and around the years 1970 and 3000.
    *(
        -5,
        0,
        1721425,
        1721426,
        2299155,
        2440587,
        2440588,
        2816787,
        2816788,
        5373484,
        5373485,
    ),
    2**40,
    # 1999-10-03: midnight does not exist on this day in the test session's time zone.
    2451455,
]
MALFORMED_NUMBERS = [
    "n/a",
    "NaN",
    "Infinity",
    "12,50",
    " ",
    "-",
    ".",
    "1e",
    "1 2",
    "１２",
    "9" * 20,
]
EDGE_CASE_AMOUNTS = [
    "1.005",
    "-1.005",
    " 2.50 ",
    "+3",
    "1293E-2",
    "1e3",
    ".5",
    "5.",
    "-0.004",
    "007",
]
MALFORMED_LINES = [
    "",
    "   ",
    "|||",
    "|" * 30,
    "# till restarted",
    "2451500|1|11",
    '"|\\|NULL|é|😀',
]


def build(seed: int = 7) -> dict[str, list[dict]]:
    """Generate the rows for every table, keyed by table name."""
    rng = random.Random(seed)
    sales = _generate_sales(rng)
    return {
        "store_sales": sales,
        "store": _generate_stores(rng),
        "store_sales_text": [
            {"line_id": line_id, "file_name": "export.dat", "line": line}
            for line_id, line in enumerate(_generate_export_lines(rng, sales))
        ],
        "store_text": [
            {"line_id": line_id, "line": line}
            for line_id, line in enumerate(_make_store_lines())
        ],
        "store_sales_uploads": _generate_uploads(rng, sales),
        "store_sales_changes": _generate_changes(rng),
        "franchise_sales": sales,
    }


def _random_choice_or_null(rng: random.Random, values):
    return None if rng.random() < 0.1 else rng.choice(values)


def _generate_sale_values(rng: random.Random) -> dict:
    typical_dates = range(2451180, 2451911, 5)
    return {
        "date": _random_choice_or_null(
            rng, EDGE_DATES if rng.random() < 0.25 else typical_dates
        ),
        "store": _random_choice_or_null(rng, STORES),
        "item": _random_choice_or_null(rng, ITEMS),
        "ticket": _random_choice_or_null(rng, range(60)),
        "quantity": _random_choice_or_null(rng, [-2, 0, 1, 1, 1, 2, 3]),
        "paid": _random_choice_or_null(
            rng, ["-10.00", "0.00", "0.10", "10.00", "10.00", "25.50"]
        ),
        "with_tax": _random_choice_or_null(rng, ["-11.00", "0.00", "11.00", "28.05"]),
    }


def _generate_sales(rng: random.Random) -> list[dict]:
    arrival_times = [
        datetime(1999, 10, 3, 0, 30),
        datetime(2000, 12, 1),
        datetime(2001, 1, 1),
    ]
    rows = [
        sale(
            **_generate_sale_values(rng),
            time=_random_choice_or_null(
                rng, [-1, 0, 1800, 3599, 3600, 43200, 86399, 86400]
            ),
            customer=_random_choice_or_null(rng, range(1, 160)),
            price=_random_choice_or_null(
                rng, ["-1.00", "0.00", "1.99", "2.49", "300.00"]
            ),
            tax=_random_choice_or_null(rng, ["0.00", "1.00", None]),
            received_at=rng.choice(arrival_times)
            - timedelta(microseconds=rng.randrange(2)),
        )
        for _ in range(900)
    ]
    day = 2451500
    rows += [
        sale(date=day, item=500, quantity=2**31 - 1, paid="99999.99", store=77)
    ] * 3
    rows += [sale(date=day, store=store, paid="5.00") for store in (20, 200, 3)]
    rows += [sale(date=day, store=5, paid=paid) for paid in ("7.00", "-7.00")]
    rows += [sale(date=day, store=6, paid="-1.00"), sale(store=8), sale()]
    rows += [sale(ticket=1, item=item, quantity=1) for item in range(1000, 1300)]
    _add_costs_and_promotions(rows[:900])
    return rows + rng.sample(rows, 80) + _make_duplicate_sales()


def _add_costs_and_promotions(rows: list[dict]) -> None:
    rng = random.Random(1)
    amounts = [Decimal(text) for text in ("-4.00", "0.00", "12.34")]
    for row in rows:
        row.update(
            {
                name: _random_choice_or_null(rng, amounts)
                for name in (COST, DISCOUNT, COUPON)
            }
        )
        row[PROMOTION] = rng.choice([None, None, 0, 7, 2**40])


def _make_duplicate_sales() -> list[dict]:
    """Return sales that exercise duplicate detection.

    Three stores have identical daily sales, a fourth has the same amounts in a different
    day order, and a fifth has duplicate line items that are partially voided.
    """
    amounts_by_store = dict.fromkeys((31, 300, -31), (1, 2, 3, 4, 0)) | {
        32: (2, 1, 3, 4, 0)
    }
    rows = [
        sale(store=store, date=day, paid=paid)
        for store, amounts in amounts_by_store.items()
        for day, paid in enumerate(amounts, start=2451600)
    ]
    line_item = {"store": 33, "date": 2451600, "ticket": 70, "item": 1}
    return rows + [sale(**line_item, paid=paid) for paid in (3, 3, 3, -3, -3, -2)]


def _generate_stores(rng: random.Random) -> list[dict]:
    dates = [
        None,
        date(1999, 1, 1),
        date(1999, 11, 2),
        date(2000, 1, 2),
        date(2000, 8, 2),
    ]
    rows = [
        {
            "s_store_sk": _random_choice_or_null(rng, [*STORES[2:], 5, 6, 55]),
            "s_store_id": _random_choice_or_null(
                rng, ["A", "a", "A ", "B", "Ａ", "😀", ""]
            ),
            "s_rec_start_date": rng.choice(dates),
            "s_rec_end_date": rng.choice(dates),
            "s_floor_space": _random_choice_or_null(
                rng, [-5, 0, 900, 19_999, 20_000, 2**33]
            ),
        }
        for _ in range(24)
    ]
    rows += [{"s_store_sk": store, "s_floor_space": 900} for store in (20, 200, 3)]
    return [*rows, *rows[:3], {"s_store_sk": 77}]


def _generate_export_lines(rng: random.Random, sales: list[dict]) -> list[str]:
    """Generate sales export lines, including unusual formats and malformed values.

    Malformed numbers appear only in rows that rankings over the default date range exclude.
    """
    lines = [format_line(row) for row in sales[::2]] + MALFORMED_LINES
    for amount in EDGE_CASE_AMOUNTS * 4:
        line = sales_line(
            date=rng.choice(["2451500", "+2451500", "02451500", " 2451547 "]),
            store=rng.choice(["9", "09", " 9", "S9", "s9", '"9', "9\\", " ", "é"]),
            item=rng.choice(["9", "09", "+9", "9 ", "-0", "0", '"9"', "#9", "NULL"]),
            quantity=rng.choice(["+2", " 3 ", "-004", "2147483647"]),
            paid=amount,
            with_tax=amount,
        )
        lines.append(rng.choice([line, line.rstrip("|"), line + "x" * 5000 + "|y"]))
    for invalid in MALFORMED_NUMBERS:
        lines += [
            sales_line(
                date=2451391,
                store=1,
                item=1,
                quantity=invalid,
                paid=invalid,
                with_tax=invalid,
            ),
            sales_line(date=invalid, store=1, item=1),
            sales_line(date=2451500, quantity=invalid, paid=invalid),
        ]
    return lines


def _make_store_lines() -> list[str]:
    stores = [
        (9, 900),
        (9, 1000),
        ("09", "+70"),
        (" 9", "007"),
        (10, 1000),
        (2, 1000),
        (55, 5),
    ]
    return [
        store_line(*store) for store in [*stores, (11, -4), (1, None), (None, "n/a")]
    ] + MALFORMED_LINES


def _generate_uploads(rng: random.Random, sales: list[dict]) -> list[dict]:
    valid_row = {
        "date": 2451500,
        "store": 1,
        "item": 2,
        "quantity": 3,
        "paid": 4,
        "with_tax": 5,
    }
    lines = _generate_export_lines(rng, sales[::4])
    for invalid in [
        *MALFORMED_NUMBERS,
        "2147483648",
        "1.5",
        "1e16",
        "9999999999999999.995",
    ]:
        lines += [sales_line(**{**valid_row, field: invalid}) for field in valid_row]
    rng.shuffle(lines)
    deliveries = [
        (upload, day) for upload in range(12) for day in range(1, upload % 3 + 2)
    ]
    return [
        {
            "upload_id": upload,
            "received_at": datetime(2000, 1, day),
            "line_no": line_no,
            "line": line,
        }
        for index, (upload, day) in enumerate(deliveries)
        for line_no, line in enumerate(lines[index :: len(deliveries)], start=1)
    ]


def _generate_changes(rng: random.Random) -> list[dict]:
    rows = [
        make_change_row(change_id, rng.choice("IUUUDDuX"), **_generate_sale_values(rng))
        for change_id in range(500)
    ]
    rows.append(
        make_change_row(
            500, "I", ticket=9000, item=1, date=2451500, store=4242, paid="0.00"
        )
    )
    rows += rng.sample(rows, 40)
    rng.shuffle(rows)
    return rows
