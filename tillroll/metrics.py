"""Metric definitions for rankings: the measure to sum and the key to group by."""

from __future__ import annotations

from dataclasses import dataclass, replace

from tillroll.columns import (
    AMOUNT_TYPE,
    CUSTOMER,
    DATE,
    ITEM,
    MONEY_TYPE,
    NET_PAID,
    NET_PAID_INC_TAX,
    QUANTITY,
    STORE,
)


@dataclass(frozen=True)
class Metric:
    """A sales measure, summed per grouping key."""

    name: str
    key: str
    measure: str
    measure_type: str = AMOUNT_TYPE
    total_type: str = MONEY_TYPE

    @property
    def fields(self) -> list[str]:
        """The fields required for a sale to be included; all other fields may be null."""
        return list(dict.fromkeys([DATE, self.key, self.measure]))

    def as_double(self) -> Metric:
        """Return a copy of this metric that reads amounts unrounded and sums them as doubles."""
        if self.measure_type != AMOUNT_TYPE:
            raise ValueError(f"{self.measure} is not an amount of money")
        return replace(self, measure_type="double", total_type="double")


STORES = Metric("stores", STORE, NET_PAID)
ITEMS = Metric("items", ITEM, QUANTITY, measure_type="int", total_type="bigint")
DAYS = Metric("days", DATE, NET_PAID_INC_TAX)
RANKED_METRICS = (STORES, ITEMS, DAYS)

ITEM_REVENUE = Metric("item_revenue", ITEM, NET_PAID)
CUSTOMERS = Metric("customers", CUSTOMER, NET_PAID)
