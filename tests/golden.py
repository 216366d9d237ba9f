"""Golden dataset of synthetic sales and stores, with expected rankings computed by hand."""

from tests.helpers import sales_line, store_line

_FIELDS = ("date", "item", "store", "quantity", "paid", "with_tax")
_SALES = [
    (2451392, 9, 9, 5, "100.00", "110.00"),  # first day of the date range
    (
        2451894,
        10,
        10,
        5,
        "100.00",
        "110.00",
    ),  # last day of the date range; ties with the row above
    (2451484, 2, 2, 2, "60.00", "66.00"),
    (2451485, 2, 2, 3, "40.00", "44.00"),  # completes a three-way tie
    (2451391, 2, 2, 99, "999.00", "999.00"),  # one day before the date range
    (2451895, 2, 2, 99, "999.00", "999.00"),  # one day after the date range
    (None, 2, 2, 99, "999.00", "999.00"),
    (
        2451546,
        3,
        None,
        20,
        "500.00",
        "550.00",
    ),  # counts toward item and day totals only
    (2451547, None, 3, 7, "300.00", None),  # counts toward the store total only
    (2451758, 4, 3, 1, None, None),  # counts toward the item total only
    (
        2451759,
        5,
        4,
        None,
        "25.50",
        "28.25",
    ),  # store 4 is missing from the store dimension
    (2451850, 6, 5, 4, "10.00", "11.00"),
    (2451850, 6, 5, 4, "-10.00", "-11.00"),  # store 5 nets to zero
    (2451851, 7, 6, 3, "-5.00", "-5.50"),  # store 6 has a negative total
    (2451851, 8, 7, 2, "12.25", "13.75"),  # store 7 has null floor space
]
_FLOOR_SPACES = {
    2: 5000,
    3: 5000,
    5: 9000,
    6: 9500,
    7: None,
    8: 9900,
    9: 7000,
    10: 5000,
}

SALES_LINES = [sales_line(**dict(zip(_FIELDS, row))) for row in _SALES] + [
    "2451500|1|11",
    "",
]
STORE_LINES = [
    store_line(*store) for store in [*_FLOOR_SPACES.items(), (9, 7000), (9, 800)]
]


def _lines(text: str) -> list[str]:
    return ["\t".join(row.split()) for row in text.split(",")]


TOP_STORES = _lines("3 300.00, 9 100.00, 4 25.50, 7 12.25, 5 0.00, 6 -5.00")
TOP_STORES_WITH_TIES = _lines(
    "3 300.00, 10 100.00, 2 100.00, 9 100.00, 4 25.50, 7 12.25, 5 0.00, 6 -5.00"
)
TOP_ITEMS = _lines("3 20, 6 8, 9 5, 7 3, 8 2, 4 1")
TOP_DAYS = _lines(
    "2451546 550.00, 2451894 110.00, 2451484 66.00, 2451485 44.00, 2451759 28.25, 2451851 8.25,"
    "2451850 0.00"
)
TOP_FLOOR_SPACE = _lines(
    "9 100.00 7000, 3 300.00 5000, 10 100.00 5000, 2 100.00 5000, 4 25.50 0, 7 12.25 0"
)
ALL_STORES = TOP_FLOOR_SPACE + _lines("5 0.00 9000, 6 -5.00 9500, 8 0.00 9900")
