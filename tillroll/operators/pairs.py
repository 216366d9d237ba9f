"""Exact frequent item pair counts, without enumerating every pair on each ticket.

One ticket may hold most of the catalogue, giving too many pairs to enumerate. This module uses
prefix filtering (Bayardo, Ma and Srikant, "Scaling Up All Pairs Similarity Search", 2007). If a
pair must share n tickets, each item can skip its n - 1 longest tickets and the pair still co-occurs
on another. The skipped tickets are then checked for the few candidates that can still reach n.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.columns import ITEM, RANK, QUANTITY, TICKET
from tillroll.functions.money import zero_if_null
from tillroll.operators.filters import filter_complete_rows
from tillroll.operators.joins import lookup_join
from tillroll.operators.ranking import get_top_rows
from tillroll.sources.workspace import materialize

SUPPORT = "support"
REQUIRED_SUPPORT = "needed"
PAIR_COLUMNS = ("item_a", "item_b")

# Approximate size limit for item arrays. Tickets with more items are treated as long.
BLOCK_SIZE = 64
# Maximum number of long tickets skipped per item; the rest are paired block by block.
MOST_SAT_OUT = 100
# Number of longest tickets (N) to broadcast. Every other ticket holds less than 1/N of the rows.
_GIANT_TICKETS = 10_000


def get_purchases(sales: DataFrame) -> DataFrame:
    """Return the ticket and item of every scan, keeping duplicates and excluding refunds."""
    return (
        filter_complete_rows(sales, TICKET, ITEM)
        .filter(F.col(QUANTITY) > 0)
        .select(TICKET, ITEM)
    )


def ticket_items(bought: DataFrame, items: DataFrame | None = None) -> DataFrame:
    """Deduplicate the output of :func:`get_purchases`, optionally filtered to ``items``.

    The result is materialized because it is read repeatedly.
    """
    if items is not None:
        bought = lookup_join(bought, items, [ITEM], "left_semi", spread_by=[TICKET])
    return materialize(bought.distinct(), "ticket_items")


def count_item_support(basket_items: DataFrame) -> DataFrame:
    """Count the tickets that contain each item, as ``support``.

    On raw :func:`get_purchases` rows this gives an upper bound, without a large deduplication shuffle.
    """
    return basket_items.groupBy(ITEM).agg(F.count("*").alias(SUPPORT))


def mine_frequent_pairs(
    basket_items: DataFrame, items: DataFrame, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return the pairs of ``items`` whose shared ticket count meets both items' required support.

    ``basket_items`` is the output of :func:`ticket_items`. ``items`` has each item's ``support``
    and required support (``needed``, at least 1). The result has ``item_a`` < ``item_b``, their
    shared ticket count as ``tickets``, and their supports as ``tickets_a`` and ``tickets_b``.
    """
    items = materialize(
        items.filter(F.col(SUPPORT) >= F.col(REQUIRED_SUPPORT)), "items"
    )
    frequent_rows = basket_items.join(items, ITEM)
    long_tickets = (
        _find_long_tickets(frequent_rows, block_size)
        if items.count() > block_size
        else None
    )

    if long_tickets is None or long_tickets.isEmpty():
        pair_counts = _count_pairs(
            _build_short_ticket_block_pairs(
                frequent_rows.withColumn("sat_out", F.lit(0))
            )
        )
    else:
        pair_counts = _count_pairs_with_long_tickets(
            basket_items, items, long_tickets, block_size
        )
    return filter_pairs_by_support(pair_counts, items)


def filter_pairs_by_support(counted: DataFrame, items: DataFrame) -> DataFrame:
    """Keep pairs whose ``tickets`` meets both items' required support, and add each item's support."""
    for side in "ab":
        item_support = items.select(ITEM, SUPPORT, REQUIRED_SUPPORT).toDF(
            f"item_{side}", f"tickets_{side}", REQUIRED_SUPPORT
        )
        meets_support = F.col("tickets") >= F.col(REQUIRED_SUPPORT)
        counted = (
            counted.join(item_support, f"item_{side}")
            .filter(meets_support)
            .drop(REQUIRED_SUPPORT)
        )
    return counted.select(*PAIR_COLUMNS, "tickets", "tickets_a", "tickets_b")


def _find_long_tickets(basket_items: DataFrame, block_size: int) -> DataFrame:
    ticket_sizes = basket_items.groupBy(TICKET).agg(F.count("*").alias("size"))
    return materialize(ticket_sizes.filter(F.col("size") > block_size), "long_tickets")


def _count_pairs_with_long_tickets(
    basket_items: DataFrame, items: DataFrame, long_tickets: DataFrame, block_size: int
) -> DataFrame:
    long_ticket_rows = materialize(
        basket_items.join(long_tickets, TICKET).join(items, ITEM), "on_long_tickets"
    )
    longest_per_item = get_top_rows(
        long_ticket_rows, [F.desc("size"), TICKET], MOST_SAT_OUT, within=[ITEM]
    )
    skipped_rows = materialize(
        longest_per_item.filter(F.col(RANK) < F.col(REQUIRED_SUPPORT)).select(
            TICKET, ITEM
        ),
        "sat_out",
    )
    skips_per_item = skipped_rows.groupBy(ITEM).agg(F.count("*").alias("sat_out"))
    items = materialize(
        items.join(skips_per_item, ITEM, "left").fillna({"sat_out": 0}), "items"
    )

    # Drop the longest tickets first with a bounded broadcast, to avoid skew when shuffling by ticket.
    longest_tickets = long_tickets.orderBy(F.desc("size")).limit(_GIANT_TICKETS)
    short_ticket_rows = basket_items.join(
        F.broadcast(longest_tickets), TICKET, "left_anti"
    )
    short_ticket_rows = short_ticket_rows.join(long_tickets, TICKET, "left_anti")
    prefix_rows = long_ticket_rows.select(TICKET, ITEM).join(
        skipped_rows, [TICKET, ITEM], "left_anti"
    )
    block_pairs = _build_short_ticket_block_pairs(
        short_ticket_rows.join(items, ITEM)
    ).union(_build_long_ticket_block_pairs(prefix_rows.join(items, ITEM), block_size))
    candidates = materialize(_count_pairs(block_pairs), "candidate_pairs")

    def find_skipped_tickets(skipped_col: str, other_col: str) -> DataFrame:
        other_tickets = long_ticket_rows.select(TICKET, F.col(ITEM).alias(other_col))
        skipped_tickets = candidates.join(
            skipped_rows.withColumnRenamed(ITEM, skipped_col), skipped_col
        )
        return skipped_tickets.join(
            other_tickets, [TICKET, other_col], "left_semi"
        ).select(*PAIR_COLUMNS, TICKET)

    skipped_cooccurrences = find_skipped_tickets("item_a", "item_b").union(
        find_skipped_tickets("item_b", "item_a")
    )
    skips_per_pair = skipped_cooccurrences.groupBy(*PAIR_COLUMNS).agg(
        F.count_distinct(TICKET).alias("missed")
    )
    ticket_count = F.col("tickets") + zero_if_null("missed")
    return candidates.join(skips_per_pair, list(PAIR_COLUMNS), "left").select(
        *PAIR_COLUMNS, ticket_count.alias("tickets")
    )


def _build_item_blocks(basket_items: DataFrame, *keys: str) -> DataFrame:
    """Collect each block's items, with the minimum co-occurrence count for a candidate pair."""
    member = F.struct(
        ITEM,
        SUPPORT,
        REQUIRED_SUPPORT,
        (F.col(REQUIRED_SUPPORT) - F.col("sat_out")).alias("to_meet"),
    )
    return basket_items.groupBy(*keys).agg(
        F.sort_array(F.collect_list(member)).alias("members")
    )


def _build_short_ticket_block_pairs(basket_items: DataFrame) -> DataFrame:
    """Build one block per short ticket and pair it with itself."""
    return (
        _build_item_blocks(basket_items, TICKET)
        .select("members", "members")
        .toDF("left", "right")
    )


def _build_long_ticket_block_pairs(
    basket_items: DataFrame, block_size: int
) -> DataFrame:
    """Split each long ticket's remaining items into blocks and distribute the block pairs across tasks."""
    block_counts = basket_items.groupBy(TICKET).agg(
        F.ceil(F.count("*") / block_size).alias("blocks")
    )
    with_block_id = lookup_join(basket_items, block_counts, [TICKET]).withColumn(
        "block", F.pmod(F.xxhash64(ITEM), "blocks")
    )
    blocks = _build_item_blocks(with_block_id, TICKET, "block", "blocks")
    right_block_id = F.explode(F.sequence("block", F.col("blocks") - 1))
    left = blocks.select(
        TICKET, right_block_id.alias("block"), F.col("members").alias("left")
    )
    right = blocks.select(TICKET, "block", F.col("members").alias("right"))
    return left.join(right, [TICKET, "block"]).select("left", "right")


def _count_pairs(block_pairs: DataFrame) -> DataFrame:
    """Count co-occurrences, keeping the pairs that can still meet both items' required support."""
    a, b = F.col("a"), F.col("b")
    is_same_block = F.col("left")[0][ITEM] == F.col("right")[0][ITEM]
    slice_start = F.when(is_same_block, F.col("index") + 2).otherwise(1)
    pair_items = a[ITEM], b[ITEM]
    return (
        block_pairs.select("*", F.posexplode("left").alias("index", "a"))
        .select(
            "a", F.explode(F.slice("right", slice_start, F.size("right"))).alias("b")
        )
        .filter(
            (a[SUPPORT] >= b[REQUIRED_SUPPORT]) & (b[SUPPORT] >= a[REQUIRED_SUPPORT])
        )
        .groupBy(
            F.least(*pair_items).alias("item_a"),
            F.greatest(*pair_items).alias("item_b"),
        )
        .agg(
            F.count("*").alias("tickets"),
            F.max(F.greatest(a["to_meet"], b["to_meet"])).alias("to_meet"),
        )
        .filter(F.col("tickets") >= F.col("to_meet"))
        .drop("to_meet")
    )
