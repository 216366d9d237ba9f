"""Recommend items that a store doesn't sell yet but similar stores do.

Stores are clustered into peer groups by item mix, and all items are ranked once per group. Each
store gets the top-ranked items missing from its assortment. This avoids pairwise store comparisons
and scoring each store against the full catalogue, so the cost scales only with the number of
(store, item) pairs in the sales.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.columns import DATE, ITEM, RANK, QUANTITY, SALE_ROWS, STORE
from tillroll.functions.dates import PERIOD_CUTS
from tillroll.functions.money import zero_if_null
from tillroll.operators.clustering import CLUSTER, with_clusters
from tillroll.operators.filters import filter_complete_rows
from tillroll.operators.ranking import get_top_rows, with_row_number
from tillroll.session import run_concurrently
from tillroll.sources.tables import read_table
from tillroll.sources.workspace import materialize

# Size of a store's hashed item mix vector, independent of the catalogue size.
MIX_DIMENSIONS = 128
# Weight of the chain-wide prior in an item's score, in peer stores. Smooths small groups' scores.
CHAIN_WEIGHT = 100
# Candidate ranks are generated in chunks of this size to distribute a large store across tasks.
_RUN_LENGTH = 4096


def recommend_items_for_stores(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = 10,
    groups: int = 6,
    franchise: bool = False,
) -> DataFrame:
    """Recommend ``k`` items that each store has no transactions for, ranked by peer popularity.

    Set ``franchise`` to use the franchise stores, which choose their own assortments.
    """
    return recommend_items(_read(spark, data_dir, franchise), k, groups)


def recommendation_hit_rate(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = 10,
    groups: int = 6,
    first_held_out_day: int = PERIOD_CUTS[-1],
    franchise: bool = True,
) -> DataFrame:
    """Compute the hit rate on a holdout period for recommendations based on earlier sales.

    The baseline (``peer_groups`` = 1) recommends the items sold by the most stores chain-wide.
    Franchise sales are used by default because peer groups only help where assortments differ.
    """
    sales = _read(spark, data_dir, franchise)
    is_holdout = F.col(DATE) >= first_held_out_day

    def recommend(peer_groups: int) -> DataFrame:
        recommendations = recommend_items(sales.filter(~is_holdout), k, peer_groups)
        return recommendations.withColumn("peer_groups", F.lit(peer_groups))

    holdout_pairs = (
        sales.filter(is_holdout & (F.col(QUANTITY) > 0)).groupBy(STORE, ITEM).count()
    )
    return (
        reduce(DataFrame.union, run_concurrently(spark, recommend, sorted({1, groups})))
        .join(holdout_pairs, [STORE, ITEM], "left")
        .groupBy("peer_groups")
        .agg(F.count("*").alias("suggestions"), F.count("count").alias("hits"))
        .withColumn("hit_rate", F.col("hits") / F.col("suggestions"))
    )


def recommend_items(sales: DataFrame, k: int, groups: int) -> DataFrame:
    """Return the top ``k`` new items per store, or fewer if the chain sells no other items.

    ``score`` is the estimated share of stores in the ``peer_group`` that sell the item, and
    ``selling_peers`` is the observed count.
    """
    assortments = materialize(
        filter_complete_rows(sales, STORE, ITEM)
        .groupBy(STORE, ITEM)
        .agg(F.count_if(F.col(QUANTITY) > 0).alias(SALE_ROWS)),
        "assortments",
    )
    stores = materialize(_cluster_peer_groups(assortments, groups), "peer_groups")
    ranked_items = _rank_items(assortments.filter(F.col(SALE_ROWS) > 0), stores, groups)

    candidates = (
        _generate_candidate_ranks(stores, k)
        .join(ranked_items, [CLUSTER, "group_place"])
        .join(assortments, [STORE, ITEM], "left_anti")
    )
    return get_top_rows(candidates, ["group_place"], k, within=[STORE]).select(
        STORE, RANK, ITEM, "score", F.col(CLUSTER).alias("peer_group"), "selling_peers"
    )


def _read(spark: SparkSession, data_dir: str, franchise: bool) -> DataFrame:
    return read_table(
        spark, data_dir, "franchise_sales" if franchise else "store_sales"
    )


def _cluster_peer_groups(assortments: DataFrame, groups: int) -> DataFrame:
    """Cluster stores by item mix and return each store's cluster and item count (``items``).

    Signed feature hashing approximately preserves cosine similarity (Weinberger et al., "Feature
    Hashing for Large Scale Multitask Learning", 2009). Weights are log-scaled so that best
    sellers don't dominate.
    """
    hashed = F.xxhash64(ITEM)
    weight = F.ceil(F.log2(F.col(SALE_ROWS) + 1)) * F.when(hashed < 0, -1).otherwise(1)
    item_mixes = (
        assortments.groupBy(
            STORE, F.pmod(hashed, F.lit(MIX_DIMENSIONS)).cast("int").alias("dimension")
        )
        .agg(F.count("*").alias("items"), F.sum(weight).alias("weight"))
        .groupBy(STORE)
        .agg(
            F.sum("items").alias("items"),
            F.map_from_entries(F.collect_list(F.struct("dimension", "weight"))).alias(
                "mix"
            ),
            F.sqrt(F.sum(F.pow("weight", 2))).alias("length"),
        )
    )
    unit_vector = F.transform(
        F.sequence(F.lit(0), F.lit(MIX_DIMENSIONS - 1)),
        lambda dimension: zero_if_null(
            F.try_divide(F.try_element_at("mix", dimension), "length")
        ),
    )
    features = item_mixes.select(STORE, "items", unit_vector.alias("direction"))
    return with_clusters(features, F.col("direction"), groups, restarts=2).drop(
        "direction"
    )


def _rank_items(sold_items: DataFrame, stores: DataFrame, groups: int) -> DataFrame:
    """Score every item the chain sells and rank it within each peer group as ``group_place``."""
    group_sizes = dict(stores.groupBy(CLUSTER).count().collect())
    peer_count = F.get(
        F.lit([group_sizes.get(group, 0) for group in range(groups)]), CLUSTER
    )
    seller_counts = F.array(
        *[F.count_if(F.col(CLUSTER) == group) for group in range(groups)]
    )
    chain_share = F.col("selling_stores") / sum(group_sizes.values())
    score = (F.col("selling_peers") + CHAIN_WEIGHT * chain_share) / (
        peer_count + CHAIN_WEIGHT
    )
    scored_items = (
        sold_items.join(stores, STORE)
        .groupBy(ITEM)
        .agg(F.count("*").alias("selling_stores"), seller_counts.alias("sellers"))
        .select(
            ITEM,
            "selling_stores",
            F.posexplode("sellers").alias(CLUSTER, "selling_peers"),
        )
        .select(CLUSTER, ITEM, score.alias("score"), "selling_peers")
    )
    ranked_items = with_row_number(
        scored_items, [F.desc("score"), ITEM], within=[CLUSTER]
    )
    return ranked_items.withColumnRenamed(RANK, "group_place")


def _generate_candidate_ranks(stores: DataFrame, k: int) -> DataFrame:
    """Generate ranks 1 to n + k for a store with n items, enough to cover ``k`` new items."""
    max_rank = F.col("items") + k
    chunk_starts = F.sequence(F.lit(1), max_rank, F.lit(_RUN_LENGTH))
    chunks = stores.withColumn("run", F.explode(chunk_starts)).repartition(STORE, "run")
    ranks = F.sequence("run", F.least(F.col("run") + _RUN_LENGTH - 1, max_rank))
    candidates = chunks.select(STORE, CLUSTER, F.explode(ranks).alias("group_place"))
    # Force a sort-merge join: Spark estimates one row per store and would broadcast these rows.
    return candidates.hint("merge")
