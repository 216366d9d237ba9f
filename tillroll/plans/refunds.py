"""Match refunds to their original purchases."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.columns import CUSTOMER, DATE, ITEM, QUANTITY, STORE, TICKET
from tillroll.operators.filters import is_complete
from tillroll.operators.joins import bloom_prefilter
from tillroll.operators.running import with_preceding_maxima, with_running_sums
from tillroll.sources.tables import read_sales
from tillroll.sources.workspace import materialize

_ACCOUNT_KEY = (CUSTOMER, ITEM)
_ORIGIN_COLUMNS = {"date": DATE, "ticket": TICKET, "store": STORE}


def match_refunds_to_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate refunded units to purchases in FIFO order, across all stores.

    Rows with the same quantity sign, customer, item, date, ticket and store form one entry. Entries
    for each customer and item are ordered by date, purchases before refunds, then ticket and
    store. Units that no earlier purchase covers get a row with null sale columns, as do refunds
    with a null in that key.
    """
    return match_refunds(read_sales(spark, data_dir))


def match_refunds(sales: DataFrame) -> DataFrame:
    """Match refunds in FIFO order without iterating over each (customer, item) account.

    An account's purchased units are numbered sequentially, so each purchase covers an interval.
    Running totals give each refund's interval, and overlapping intervals are matches. Every step
    runs on ordered slices of the data, so heavily skewed accounts are supported.
    """
    quantity = F.col(QUANTITY)
    units = F.col("units")
    key = [*_ACCOUNT_KEY, *_ORIGIN_COLUMNS.values()]
    entries = materialize(
        bloom_prefilter(
            sales.filter(quantity != 0), sales.filter(quantity < 0), _ACCOUNT_KEY
        )
        .groupBy(*key, (quantity < 0).alias("is_refund"))
        .agg(F.abs(F.sum(quantity)).alias("units")),
        "entries",
    )
    is_refund = F.col("is_refund")
    order = [DATE, "is_refund", TICKET, STORE]
    sums = {
        "bought": units * (~is_refund).cast("int"),
        "refunded": units * is_refund.cast("int"),
    }
    ledger = with_running_sums(
        entries.filter(is_complete(*key)), order, sums, _ACCOUNT_KEY
    )
    ledger = materialize(ledger, "ledger")

    # Cumulative unmatched units are the running maximum of refunded minus bought, floored at zero.
    excess = F.col("refunded") - F.col("bought")
    refunds = with_preceding_maxima(
        ledger.filter(is_refund), order, {"was_ahead": excess}, _ACCOUNT_KEY
    )
    prior_unmatched_units = F.greatest("was_ahead", F.lit(0))
    unmatched_units = F.greatest(excess - prior_unmatched_units, F.lit(0))
    start = F.col("refunded") - units - prior_unmatched_units
    refunds = materialize(
        refunds.withColumns({"start": start, "lost": unmatched_units}), "refunds"
    )

    refund_intervals = _build_unit_intervals(
        refunds.filter(units > unmatched_units),
        "refund",
        F.col("start"),
        units - unmatched_units,
    )
    sale_intervals = _build_unit_intervals(
        ledger.filter(~is_refund), "sale", F.col("bought") - units, units
    )
    null_key_refunds = entries.filter(is_refund & ~is_complete(*key)).select(
        *key, "units"
    )
    unmatched = null_key_refunds.union(refunds.filter("lost > 0").select(*key, "lost"))
    unmatched_output = unmatched.withColumnsRenamed(
        {old: f"refund_{new}" for new, old in _ORIGIN_COLUMNS.items()}
    )
    return _find_interval_overlaps(refund_intervals, sale_intervals).unionByName(
        unmatched_output, allowMissingColumns=True
    )


def _build_unit_intervals(
    entries: DataFrame, side: str, start: Column, length: Column
) -> DataFrame:
    interval = F.struct((start + length).alias("end"), *_ORIGIN_COLUMNS.values())
    return entries.select(*_ACCOUNT_KEY, start.alias("start"), interval.alias(side))


def _find_interval_overlaps(
    refund_intervals: DataFrame, sale_intervals: DataFrame
) -> DataFrame:
    """Match each interval to the other side's latest interval, if still open at its start."""
    intervals = refund_intervals.unionByName(sale_intervals, allowMissingColumns=True)
    sides = {f"earlier_{side}": F.col(side) for side in ("refund", "sale")}
    candidates = with_preceding_maxima(
        intervals, ["start", F.isnull("sale")], sides, _ACCOUNT_KEY
    )
    current = {side: F.coalesce(side, f"earlier_{side}") for side in ("refund", "sale")}
    units = F.least(current["refund"]["end"], current["sale"]["end"]) - F.col("start")
    origin_cols = [
        interval[column].alias(f"{side}_{name}")
        for side, interval in current.items()
        for name, column in _ORIGIN_COLUMNS.items()
    ]
    overlapping = candidates.filter(current["refund"].isNotNull() & (units > 0))
    return overlapping.select(*_ACCOUNT_KEY, *origin_cols, units.alias("units"))
