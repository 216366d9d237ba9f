"""Frequent itemset mining for items that are bought together.

Itemsets are extended one item at a time, and only with items that already form a frequent itemset
with all but their last item (Agrawal and Srikant, "Fast Algorithms for Mining Association Rules",
1994). MLlib's FP-growth cannot limit itemset size, so a few long, similar tickets would cause a
combinatorial explosion.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.columns import ITEM, TICKET
from tillroll.operators.joins import lookup_join
from tillroll.operators.pairs import (
    REQUIRED_SUPPORT,
    PAIR_COLUMNS,
    mine_frequent_pairs,
    count_item_support,
)
from tillroll.sources.workspace import materialize


def mine_frequent_itemsets(
    ticket_items: DataFrame, min_tickets: int, max_size: int
) -> DataFrame:
    """Find all itemsets of size 2 to ``max_size`` that occur on at least ``min_tickets`` tickets.

    Returns each itemset as a sorted ``items`` array, with its support count in ``tickets``.
    """
    item_support = count_item_support(ticket_items).withColumn(
        REQUIRED_SUPPORT, F.lit(min_tickets)
    )
    pairs = mine_frequent_pairs(ticket_items, item_support).select(
        F.array(*PAIR_COLUMNS).alias("items"), "tickets"
    )
    levels = [materialize(pairs, "item_sets")]

    # Each row holds a frequent itemset, the basket items that sort after it, and a ticket count.
    frontier = _extend_itemsets(_build_baskets(ticket_items, levels[0]))
    for size in range(3, max_size + 1):
        if levels[-1].isEmpty():
            break
        extensions = (
            levels[-1]
            .groupBy(F.slice("items", 1, size - 2).alias("items"))
            .agg(F.collect_list(F.element_at("items", -1)).alias("followers"))
        )
        candidate_items = F.sort_array(F.array_intersect("rest", "followers"))
        frontier = _extend_itemsets(
            lookup_join(frontier, extensions, ["items"]).withColumn(
                "rest", candidate_items
            )
        )
        support_counts = (
            frontier.select("items", F.explode("rest").alias("next"), "tickets")
            .groupBy(F.array_append("items", F.col("next")).alias("items"))
            .agg(F.sum("tickets").alias("tickets"))
        )
        levels.append(
            materialize(
                support_counts.filter(F.col("tickets") >= min_tickets), "item_sets"
            )
        )
    return reduce(DataFrame.union, levels)


def _build_baskets(ticket_items: DataFrame, pairs: DataFrame) -> DataFrame:
    """Prune tickets to the items in frequent pairs and merge identical baskets.

    This bounds basket size by the number of such items, regardless of the original ticket length.
    """
    paired_items = pairs.select(F.explode("items").alias(ITEM)).distinct()
    baskets = (
        lookup_join(ticket_items, paired_items, [ITEM], "left_semi", spread_by=[TICKET])
        .groupBy(TICKET)
        .agg(F.sort_array(F.collect_list(ITEM)).alias("rest"))
        .filter(F.size("rest") > 2)
        .groupBy("rest")
        .agg(F.count("*").alias("tickets"))
    )
    return materialize(baskets, "baskets").withColumn("items", F.slice("rest", 1, 0))


def _extend_itemsets(itemsets: DataFrame) -> DataFrame:
    """Extend ``items`` with each item of ``rest`` in turn, leaving only later items in ``rest``."""
    exploded = itemsets.select("*", F.posexplode("rest").alias("index", "next"))
    return exploded.filter(F.col("index") + 1 < F.size("rest")).select(
        F.array_append("items", F.col("next")).alias("items"),
        F.slice("rest", F.col("index") + 2, F.size("rest")).alias("rest"),
        "tickets",
    )
