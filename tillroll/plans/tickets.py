"""Ticket value statistics and market basket analysis."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.columns import ITEM, MONEY_TYPE, STORE, TICKET, TOTAL
from tillroll.metrics import STORES
from tillroll.operators.components import find_component_roots
from tillroll.operators.itemsets import mine_frequent_itemsets
from tillroll.operators.joins import lookup_join
from tillroll.operators.overlaps import Overlaps, top_pairs
from tillroll.operators.pairs import (
    REQUIRED_SUPPORT,
    SUPPORT,
    count_item_support,
    get_purchases,
    ticket_items,
)
from tillroll.operators.percentiles import GROUP_ROWS, compute_exact_percentiles
from tillroll.operators.totals import sum_sales
from tillroll.sources.tables import read_sales


def store_ticket_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's ticket count and exact median, 90th percentile and max ticket value."""
    ticket_totals = sum_sales(read_sales(spark, data_dir), STORES, within=[TICKET])
    percentiles = {"median_value": 50, "p90_value": 90, "max_value": 100}
    store_stats = compute_exact_percentiles(
        ticket_totals, TOTAL, percentiles, [STORE], sums={"worth": F.col(TOTAL)}
    )
    total = F.col("worth").cast(MONEY_TYPE).alias(TOTAL)
    return store_stats.select(
        STORE, F.col(GROUP_ROWS).alias("tickets"), total, *percentiles
    )


def top_item_pairs(spark: SparkSession, data_dir: str, *, k: int = 100) -> DataFrame:
    """Return the k item pairs most often bought on the same ticket."""
    return top_pairs(get_purchases(read_sales(spark, data_dir)), k)


def frequent_item_sets(
    spark: SparkSession,
    data_dir: str,
    *,
    min_tickets: int = 5,
    support_denominator: int = 200,
    max_size: int = 5,
) -> DataFrame:
    """Find itemsets of size 2 to ``max_size`` that meet the minimum support.

    An itemset must appear on at least ``min_tickets`` tickets and on at least
    ``1 / support_denominator`` of all tickets.
    """
    purchases = get_purchases(read_sales(spark, data_dir))
    ticket_count = purchases.select(TICKET).distinct().count()
    min_support = max(
        min_tickets, (ticket_count + support_denominator - 1) // support_denominator
    )
    basket_items = ticket_items(
        purchases, count_item_support(purchases).filter(F.col(SUPPORT) >= min_support)
    )
    return mine_frequent_itemsets(basket_items, min_support, max_size).select(
        F.array_join(F.col("items").cast("array<string>"), ",").alias("item_set"),
        F.size("items").alias("set_size"),
        "tickets",
    )


def item_families(
    spark: SparkSession,
    data_dir: str,
    *,
    min_tickets: int = 3,
    jaccard_denominator: int = 5,
) -> DataFrame:
    """Group co-purchased items into families, each identified by its smallest item key.

    Two items share an edge if they co-occur on at least ``min_tickets`` tickets and their Jaccard
    similarity is at least ``1 / jaccard_denominator``. A family is a connected component.
    """
    basket_items = ticket_items(get_purchases(read_sales(spark, data_dir)))
    # A pair's ticket union is at least either item's support, which bounds the required overlap.
    min_support = F.greatest(
        F.lit(min_tickets), F.ceil(F.col(SUPPORT) / jaccard_denominator)
    )
    items = count_item_support(basket_items).withColumn(REQUIRED_SUPPORT, min_support)
    edges = Overlaps.of(basket_items, items).spanning_links(jaccard_denominator)

    members = find_component_roots(edges).toDF(ITEM, "family")
    family_sizes = members.groupBy("family").agg(
        (F.count("*") + 1).alias("family_size")
    )
    # Use a sort-merge join, as most items may be members. Join keys are unique, so there is no skew.
    labeled_items = items.join(members.hint("merge"), ITEM, "left")
    labeled_items = labeled_items.withColumn("family", F.coalesce("family", ITEM))
    return lookup_join(labeled_items, family_sizes, ["family"], "left").select(
        ITEM, "family", F.coalesce("family_size", F.lit(1)).alias("family_size")
    )
