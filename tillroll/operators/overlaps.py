"""Top item pairs and item graph edges, robust to very large tickets with overlapping items.

Three tickets with the same 100,000 items produce five billion pairs that each share three tickets.
No filter can prune those, so they are not enumerated. Items that appear on the same set of
oversized tickets form a *group*, and those tickets are counted once per pair of groups. An item
pair is enumerated only if it also co-occurs on a regular ticket, or is needed for the result.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.columns import ITEM, RANK, TICKET
from tillroll.functions.identity import FINGERPRINT_COLUMNS, fingerprint
from tillroll.functions.money import zero_if_null
from tillroll.operators.joins import lookup_join
from tillroll.operators.pairs import (
    BLOCK_SIZE,
    REQUIRED_SUPPORT,
    PAIR_COLUMNS,
    SUPPORT,
    mine_frequent_pairs,
    count_item_support,
    ticket_items,
    filter_pairs_by_support,
)
from tillroll.operators.ranking import get_top_rows
from tillroll.sources.workspace import materialize

# Tickets with more items than this are treated as oversized.
GIANT_SIZE = 512

_GROUP_PAIR_COLUMNS = ("group_a", "group_b")


@dataclass(frozen=True)
class Overlaps:
    """A compact representation of the result of :func:`mine_frequent_pairs`.

    ``listed`` holds exact counts for the pairs that co-occur on a regular ticket. Every other pair
    is covered by a row of ``grouped`` (two groups, or a group with itself), whose ``tickets`` is
    its count. ``members`` maps each item to its ``group``, identified by the group's smallest item.
    ``members`` and ``grouped`` are None if there are no oversized tickets.
    """

    items: DataFrame
    listed: DataFrame
    members: DataFrame | None = None
    grouped: DataFrame | None = None

    @classmethod
    def of(
        cls, basket_items: DataFrame, items: DataFrame, block_size: int = BLOCK_SIZE
    ) -> "Overlaps":
        """Compute the overlaps. Takes the same arguments as :func:`mine_frequent_pairs`."""
        items = materialize(
            items.filter(F.col(SUPPORT) >= F.col(REQUIRED_SUPPORT)), "items"
        )
        frequent_rows = basket_items.join(items, ITEM, "left_semi")
        oversized_tickets = (
            frequent_rows.groupBy(TICKET)
            .count()
            .filter(F.col("count") > GIANT_SIZE)
            .select(TICKET)
        )
        if oversized_tickets.isEmpty():
            return cls(items, mine_frequent_pairs(basket_items, items, block_size))

        oversized_tickets = materialize(oversized_tickets, "giants")
        oversized_rows = materialize(
            frequent_rows.join(oversized_tickets, TICKET, "left_semi"), "on_giants"
        )
        members = materialize(
            _group_by_tickets(oversized_rows).join(items, ITEM), "members"
        )
        representatives = members.filter(F.col(ITEM) == F.col("group"))
        group_tickets = materialize(
            oversized_rows.join(representatives, ITEM, "left_semi"), "group_holdings"
        )

        residual_support = {
            SUPPORT: F.col(SUPPORT) - zero_if_null("giants"),
            REQUIRED_SUPPORT: F.greatest(
                F.col(REQUIRED_SUPPORT) - zero_if_null("giants"), F.lit(1)
            ),
        }
        adjusted_items = items.join(
            members.select(ITEM, "giants"), ITEM, "left"
        ).withColumns(residual_support)
        regular_rows = basket_items.join(oversized_tickets, TICKET, "left_anti")
        pairs = mine_frequent_pairs(
            regular_rows, adjusted_items.drop("giants"), block_size
        ).select(*PAIR_COLUMNS, "tickets")
        listed = filter_pairs_by_support(
            _add_giant_ticket_counts(pairs, members, group_tickets), items
        )
        return cls(
            items,
            listed,
            members,
            _count_group_pairs(members, group_tickets, block_size),
        )

    def best(self, k: int) -> DataFrame:
        """Return the top ``k`` pairs ranked by shared ticket count, then by ascending item keys."""
        pairs = self.listed
        if self.grouped is not None:
            candidates = pairs.select(*PAIR_COLUMNS, "tickets").unionByName(
                self._first_of_groups(k)
            )
            pair_counts = candidates.groupBy(*PAIR_COLUMNS).agg(
                F.max("tickets").alias("tickets")
            )
            pairs = filter_pairs_by_support(pair_counts, self.items)
        return get_top_rows(pairs, _pair_ranking_order(), k)

    def spanning_links(self, one_in: int) -> DataFrame:
        """Return edges that preserve the connected components of the item similarity graph.

        Two items are similar if their Jaccard similarity is at least 1 / ``one_in``. Between two
        groups, that holds for every pair whose summed support is within a fixed bound. An item with
        any neighbor in the other group is therefore adjacent to that group's rarest item, and so is
        the rarest item of its own group.
        """
        max_support_sum = F.col("tickets") * (one_in + 1)
        edges = self.listed.filter(
            F.col("tickets_a") + F.col("tickets_b") <= max_support_sum
        ).select(*PAIR_COLUMNS)
        if self.grouped is None:
            return edges

        rarest_items = self.members.groupBy("group").agg(
            F.min(F.struct(SUPPORT, ITEM)).alias("rarest")
        )
        group_edges = self.grouped.union(
            self.grouped.select("group_b", "group_a", "tickets")
        )
        for group_col, rarest_col in zip(_GROUP_PAIR_COLUMNS, ("own", "other")):
            group_edges = lookup_join(
                group_edges, rarest_items.toDF(group_col, rarest_col), [group_col]
            )
        group_edges = group_edges.withColumn(
            "reach", max_support_sum - F.col("other")[SUPPORT]
        )
        group_edges = group_edges.filter(F.col("own")[SUPPORT] <= F.col("reach"))
        edges_by_hub = group_edges.groupBy(
            F.col("group_a").alias("group"), F.col("own")[ITEM].alias("hub")
        )
        members_with_hub = lookup_join(
            self.members, edges_by_hub.agg(F.max("reach").alias("reach")), ["group"]
        )
        intra_group_edges = members_with_hub.filter(
            F.col(SUPPORT) <= F.col("reach")
        ).select(ITEM, "hub")
        return edges.union(intra_group_edges).union(
            group_edges.select(F.col("own")[ITEM], F.col("other")[ITEM])
        )

    def _first_of_groups(self, k: int) -> DataFrame:
        """Return a superset of the top ``k`` pairs, counting only oversized tickets.

        At least i * j / 2 pairs from two groups sort at or before the pair of their i-th and j-th
        items, which bounds the number of candidates.
        """
        smallest_members = get_top_rows(
            self.members.select("group", ITEM), [ITEM], k + 1, within=["group"]
        )
        smallest_members = materialize(smallest_members, "smallest_members")
        second_members = (
            smallest_members.filter(F.col(RANK) == 2)
            .select("group", ITEM)
            .toDF("group_a", "second")
        )
        intra_group_item_b = F.when(
            F.col("group_a") == F.col("group_b"), F.col("second")
        )
        order_by = [
            F.desc("tickets"),
            "group_a",
            F.coalesce(intra_group_item_b, "group_b"),
        ]
        ranks_b = F.sequence(
            F.lit(1), F.least(F.floor(2 * k / F.col("place_a")), F.lit(k + 1))
        )
        pairs = (
            get_top_rows(
                self.grouped.join(second_members, "group_a", "left"), order_by, k
            )
            .withColumn("place_a", F.explode(F.sequence(F.lit(1), F.lit(max(k, 1)))))
            .join(
                smallest_members.toDF("group_a", "place_a", "a"), ["group_a", "place_a"]
            )
            .withColumn("place_b", F.explode(ranks_b))
            .join(
                smallest_members.toDF("group_b", "place_b", "b"), ["group_b", "place_b"]
            )
            .filter("a != b")
        )
        sorted_pair = F.least("a", "b"), F.greatest("a", "b")
        return pairs.select(*sorted_pair, "tickets").toDF(*PAIR_COLUMNS, "tickets")


def _group_by_tickets(basket_items: DataFrame) -> DataFrame:
    """Assign each item a ``group`` by ticket set fingerprint, with its ticket count as ``giants``."""
    xor_aggs = [F.bit_xor(hash_col).alias(hash_col) for hash_col in FINGERPRINT_COLUMNS]
    fingerprinted = basket_items.withColumns(fingerprint([TICKET]))
    items = materialize(
        fingerprinted.groupBy(ITEM).agg(F.count("*").alias("giants"), *xor_aggs),
        "marked",
    )
    groups = items.groupBy(*FINGERPRINT_COLUMNS).agg(F.min(ITEM).alias("group"))
    return lookup_join(items, groups, FINGERPRINT_COLUMNS).select(
        ITEM, "giants", "group"
    )


def _add_giant_ticket_counts(
    pairs: DataFrame, members: DataFrame, group_tickets: DataFrame
) -> DataFrame:
    for item_col, group_col in zip(PAIR_COLUMNS, _GROUP_PAIR_COLUMNS):
        pairs = pairs.join(
            members.select(ITEM, "group").toDF(item_col, group_col), item_col, "left"
        )
    pairs = materialize(pairs, "met_pairs")
    tickets_a, tickets_b = (
        group_tickets.withColumnRenamed(ITEM, group_col)
        for group_col in _GROUP_PAIR_COLUMNS
    )
    shared = (
        pairs.select(*_GROUP_PAIR_COLUMNS)
        .distinct()
        .join(tickets_a, "group_a")
        .join(tickets_b, [TICKET, "group_b"])
    )
    pair_counts = lookup_join(
        pairs, shared.groupBy(*_GROUP_PAIR_COLUMNS).count(), _GROUP_PAIR_COLUMNS, "left"
    )
    return pair_counts.select(
        *PAIR_COLUMNS, (F.col("tickets") + zero_if_null("count")).alias("tickets")
    )


def _count_group_pairs(
    members: DataFrame, group_tickets: DataFrame, block_size: int
) -> DataFrame:
    groups = members.groupBy(F.col("group").alias(ITEM)).agg(
        F.max("giants").alias(SUPPORT),
        F.min(REQUIRED_SUPPORT).alias(REQUIRED_SUPPORT),
        F.count("*").alias("members"),
    )
    inter_group = mine_frequent_pairs(group_tickets, groups.drop("members"), block_size)
    intra_group = groups.filter(
        (F.col("members") > 1) & (F.col(SUPPORT) >= F.col(REQUIRED_SUPPORT))
    )
    group_pairs = inter_group.select(*PAIR_COLUMNS, "tickets").union(
        intra_group.select(ITEM, ITEM, SUPPORT)
    )
    return materialize(group_pairs.toDF(*_GROUP_PAIR_COLUMNS, "tickets"), "group_pairs")


def top_pairs(bought: DataFrame, k: int, leaders: int = 256) -> DataFrame:
    """Return the top ``k`` pairs and their rank, by shared ticket count, then ascending item keys.

    ``bought`` is the output of :func:`get_purchases`. A pair's ticket count cannot exceed the scan
    count of its rarer item. The top pairs among the ``leaders`` most scanned items therefore give
    a support threshold that prunes most of the other items, and often all of them.
    """
    scan_counts = materialize(count_item_support(bought), "scans")

    def mine_top_pairs(
        items: DataFrame, min_support: int, block_size: int = BLOCK_SIZE
    ) -> DataFrame:
        basket_items = ticket_items(bought, items)
        support = count_item_support(basket_items).withColumn(
            REQUIRED_SUPPORT, F.lit(min_support)
        )
        return materialize(
            Overlaps.of(basket_items, support, block_size).best(k), "top_pairs"
        )

    top_k = mine_top_pairs(
        scan_counts.orderBy(F.desc(SUPPORT), ITEM).limit(leaders), 1, leaders
    )
    num_pairs, min_tickets = top_k.agg(F.count("*"), F.min("tickets")).first()
    threshold = min_tickets if num_pairs == k else 1
    if k <= 0 or scan_counts.filter(F.col(SUPPORT) >= threshold).count() <= leaders:
        return top_k

    threshold = max(threshold, 2)
    top_k = mine_top_pairs(scan_counts.filter(F.col(SUPPORT) >= threshold), threshold)
    if top_k.count() == k:
        return top_k
    single_ticket_pairs = _get_smallest_pair_candidates(ticket_items(bought), k).join(
        top_k, list(PAIR_COLUMNS), "left_anti"
    )
    return get_top_rows(
        top_k.drop(RANK).unionByName(single_ticket_pairs), _pair_ranking_order(), k
    )


def _get_smallest_pair_candidates(basket_items: DataFrame, k: int) -> DataFrame:
    """Return a superset of the first ``k`` pairs in item order, each with a ticket count of 1.

    The pair of a ticket's i-th smallest item and the j-th item after it has at least i * j pairs
    from the same ticket sorting at or before it, so only pairs with i * j <= k are generated.
    """
    smallest_items = get_top_rows(basket_items, [ITEM], k + 1, within=[TICKET])
    baskets = smallest_items.groupBy(TICKET).agg(
        F.sort_array(F.collect_list(ITEM)).alias("basket")
    )
    following_items = F.slice(
        "basket", F.col("index") + 2, F.floor(k / (F.col("index") + 1)).cast("int")
    )
    pairs = (
        baskets.select("basket", F.posexplode("basket").alias("index", "item_a"))
        .select(
            "item_a",
            F.explode(following_items).alias("item_b"),
            F.lit(1).alias("tickets"),
        )
        .distinct()
    )
    support = count_item_support(basket_items).withColumn(REQUIRED_SUPPORT, F.lit(1))
    return filter_pairs_by_support(pairs, materialize(support, "support"))


def _pair_ranking_order() -> list[Column | str]:
    return [F.desc("tickets"), *PAIR_COLUMNS]
