"""Cluster near-duplicate documents with a multi-index Hamming join on MinHash signatures.

Documents with identical shingle sets are collapsed into one *node*. Nodes are grouped into
*buckets* by LSH key; see ``Similarity``. Every pair in a bucket that is within the maximum
signature distance is either verified on its full shingle sets or already connected. This produces
the same clusters as the full join without enumerating all of its pairs:

1. Merge buckets that have the same minimum node id, their *leader*. Similar nodes share many
   buckets but few merged buckets, which reduces the row count for later steps.
2. Compare each node with one candidate, the most frequent leader of its buckets. This connects a
   group of n near duplicates with n comparisons.
3. Drop merged buckets whose nodes are all connected. In the rest, compare the signatures of nodes
   outside the largest cluster with those of all nodes, in tiles of bounded size. Verify each such
   node's top-k nearest candidates from other clusters.
4. Repeat step 3 with a larger k for the merged buckets of nodes that have unchecked candidates.

Every join on a shingle set, bucket, merged bucket or candidate is salted to handle skew, since a
single key may account for most documents.
"""

from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm import arrays
from tillroll.llm.corpus import deduplicate_by_doc_id, text_or_empty
from tillroll.llm.minhash import Similarity
from tillroll.llm.shared_keys import RoleAssigner, keep_duplicate_keys
from tillroll.llm.tasks import Batches, Columns, map_batches, map_texts, slices
from tillroll.operators.components import find_component_roots
from tillroll.operators.joins import (
    exclude_keys,
    lookup_join,
    bloom_prefilter,
    salted_join,
)
from tillroll.sources.workspace import materialize

TILE_NODES = 2048

_FIRST_QUOTA, _QUOTA_GROWTH = 5, 16
_PAIR_BATCH_SIZE = 1 << 14
_TEXTS_PER_PARTNER = 10_000


def find_duplicate_clusters(
    docs: DataFrame, similarity: Similarity = Similarity(), tile_nodes: int = TILE_NODES
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` for each document.

    ``component_id`` is the minimum id in the document's connected component. The similarity
    threshold is inclusive. Null, empty or blank texts have no shingles and never match; long texts
    are not truncated. Duplicate and null ids are handled by ``deduplicate_by_doc_id``.

    There are no false positives, and a true match is missed with probability at most
    ``similarity.miss_rate``. Other columns are ignored, and empty input returns no rows.
    """
    texts = deduplicate_by_doc_id(docs.select("doc_id", "text")).select(
        F.col("doc_id").cast("bigint"), text_or_empty().alias("text")
    )
    schema = "n_shingles bigint, set_digest binary, sketch binary"
    sketches = materialize(map_texts(texts, similarity.sketch, schema), "sketches")
    non_empty = sketches.filter("n_shingles > 0")
    node_aggs = F.min("doc_id").alias("node"), F.first("sketch").alias("sketch")
    nodes = materialize(non_empty.groupBy("set_digest").agg(*node_aggs), "nodes")

    roots = _find_components(
        nodes.select("node", "sketch"), texts, similarity, tile_nodes
    )
    component_id = F.coalesce("root", "node").alias("component_id")
    clusters = nodes.join(roots, "node", "left").select("set_digest", component_id)
    clustered_docs = salted_join(non_empty, clusters, ["set_digest"], ["doc_id"])
    blank_docs = sketches.filter("n_shingles = 0").select(
        "doc_id", "n_shingles", "doc_id"
    )
    return clustered_docs.select("doc_id", "n_shingles", "component_id").union(
        blank_docs
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep the row with the minimum id in each cluster, preserving all columns."""
    deduped = deduplicate_by_doc_id(docs)
    clusters = find_duplicate_clusters(deduped, similarity)
    return exclude_keys(
        deduped, clusters.filter(F.col("doc_id") != F.col("component_id")), "doc_id"
    )


def _find_components(
    nodes: DataFrame, texts: DataFrame, similarity: Similarity, tile_nodes: int
) -> DataFrame:
    """Return each ``node`` that is connected to a lower id, with its component's ``root``."""
    lsh_keys = map_batches(
        nodes,
        partial(_compute_lsh_keys, similarity),
        "key bigint, node bigint, role tinyint",
    )
    postings = materialize(keep_duplicate_keys(lsh_keys, "key", "node"), "postings")
    leaders = postings.groupBy("key").agg(F.min("node").alias("leader"))
    with_leaders = lookup_join(postings, leaders, ["key"], spread_by=["node"])
    buckets = materialize(with_leaders.groupBy("leader", "node").count(), "circles")
    candidate_nodes = materialize(bloom_prefilter(nodes, buckets, ["node"]), "involved")
    texts = texts.select(F.col("doc_id").alias("node"), F.col("text").cast("binary"))
    texts = materialize(
        bloom_prefilter(texts, candidate_nodes, ["node"]).join(candidate_nodes, "node"),
        "texts",
    )

    roots = find_component_roots(
        _confirm(_select_best_candidates(buckets), texts, similarity)
    )
    top_k = _FIRST_QUOTA
    while True:
        buckets = _find_unresolved_buckets(buckets.select("leader", "node"), roots)
        tiles = _build_tiles(buckets.join(candidate_nodes, "node"), tile_nodes)
        schema = "node bigint, other bigint, distance int"
        candidates = map_batches(
            tiles, partial(_compare_tiles, similarity, top_k), schema
        )
        rank = F.dense_rank().over(
            Window.partitionBy("node").orderBy("distance", "other")
        )
        nearest = materialize(
            candidates.withColumn("rank", rank).filter(F.col("rank") <= top_k), "pairs"
        )
        (max_rank,) = nearest.agg(F.max("rank")).first()
        if max_rank:
            endpoints = F.greatest("node", "other"), F.least("node", "other")
            pairs = nearest.select(*endpoints).toDF("node", "other").distinct()
            roots = find_component_roots(
                roots.union(_confirm(pairs, texts, similarity))
            )
        if max_rank != top_k:
            return roots
        # Bloom filter false positives are harmless: a few extra buckets are compared again.
        unresolved = bloom_prefilter(
            buckets, nearest.filter(F.col("rank") == top_k), ["node"]
        )
        buckets = bloom_prefilter(buckets, unresolved, ["leader"])
        top_k = top_k * _QUOTA_GROWTH


def _compute_lsh_keys(similarity: Similarity, batches: Batches) -> Iterator[Columns]:
    assign_roles = RoleAssigner()
    for batch in slices(batches, "sketch"):
        keys = similarity.keys(similarity.unpack(batch["sketch"]))
        nodes = np.repeat(batch["node"].to_numpy(), keys.shape[1])
        yield {"key": keys.ravel(), "node": nodes, "role": assign_roles(keys.ravel())}


def _select_best_candidates(buckets: DataFrame) -> DataFrame:
    most_frequent_leader = F.max_by(
        "leader", F.struct("count", F.bitwise_not("leader"))
    )
    return (
        buckets.filter("node != leader")
        .groupBy("node")
        .agg(most_frequent_leader.alias("other"))
    )


def _confirm(pairs: DataFrame, texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Return the pairs that pass both the signature distance and exact Jaccard checks."""

    def verify_pairs(batches: Batches) -> Iterator[Columns]:
        # One cache entry is enough: the join tends to emit a candidate's pairs consecutively.
        cached_shingles = lru_cache(maxsize=1)(similarity.shingles)
        for batch in slices(batches, "text"):
            sketches = similarity.unpack(batch["sketch"]), similarity.unpack(
                batch["other_sketch"]
            )
            within_distance = similarity.distances(*sketches) <= similarity.max_distance
            candidates = batch.filter(within_distance & similarity.may_link(*sketches))
            text_pairs = zip(
                arrays.to_pylist(candidates["text"]),
                arrays.to_pylist(candidates["other_text"]),
            )
            is_match = [
                similarity.links(similarity.shingles(a), cached_shingles(b))
                for a, b in text_pairs
            ]
            yield candidates.filter(np.array(is_match, bool))

    def prepare_join_side(key: str, prefix: str) -> DataFrame:
        renamed = texts.select("node", "text", "sketch").toDF(
            key, f"{prefix}text", f"{prefix}sketch"
        )
        return bloom_prefilter(renamed, pairs, [key])

    pairs = materialize(pairs, "pairs")
    joined = salted_join(
        pairs.join(prepare_join_side("node", ""), "node"),
        prepare_join_side("other", "other_"),
        ["other"],
        ["node"],
        slice_rows=_TEXTS_PER_PARTNER,
        counted=pairs,
    )
    return map_batches(joined, verify_pairs, "node bigint, other bigint")


def _find_unresolved_buckets(buckets: DataFrame, roots: DataFrame) -> DataFrame:
    """Return the nodes of merged buckets that span multiple clusters.

    Each row includes the root of the bucket's largest cluster, the bucket's node count, and the
    number of nodes outside that cluster.
    """
    with_roots = buckets.join(roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )
    cluster_sizes = with_roots.groupBy("leader", "root").count()
    stats = cluster_sizes.groupBy("leader").agg(
        F.max_by("root", "count").alias("main_root"),
        F.sum("count").alias("n_nodes"),
        (F.sum("count") - F.max("count")).alias("n_outside"),
    )
    unresolved = lookup_join(
        with_roots, stats.filter("n_outside > 0"), ["leader"], spread_by=["node"]
    )
    return materialize(unresolved, "circles")


def _build_tiles(buckets: DataFrame, tile_nodes: int) -> DataFrame:
    """Partition each merged bucket's comparisons into tiles, returning one row per tile.

    A tile has up to roughly ``tile_nodes`` probes (nodes outside the largest cluster) and up to
    roughly ``tile_nodes`` targets (any nodes in the bucket).
    """
    n_rows, n_cols = (
        F.ceil(F.col(name) / tile_nodes) for name in ("n_outside", "n_nodes")
    )
    tile_row, tile_col = (F.pmod(F.xxhash64("node"), n) for n in (n_rows, n_cols))
    is_outside = F.col("root") != F.col("main_root")
    target_tiles = F.sequence(tile_col, n_rows * n_cols - 1, n_cols)
    probe_tiles = F.sequence(tile_row * n_cols, (tile_row + 1) * n_cols - 1)
    tile_ids = F.when(is_outside, F.array_union(target_tiles, probe_tiles)).otherwise(
        target_tiles
    )
    member = F.struct(
        "node",
        "root",
        "sketch",
        (is_outside & (F.floor(F.col("tile") / n_cols) == tile_row)).alias("is_probe"),
        (F.col("tile") % n_cols == tile_col).alias("is_target"),
    )
    exploded = buckets.withColumn("tile", F.explode(tile_ids))
    return exploded.groupBy("leader", "tile").agg(
        F.collect_list(member).alias("members")
    )


def _compare_tiles(
    similarity: Similarity, most: int, batches: Batches
) -> Iterator[Columns]:
    """Yield up to ``most`` nearest candidates for each probe in each tile."""
    for batch in batches:
        members = batch["members"].flatten()
        nodes, roots, is_probe, is_target = (
            members.field(name).to_numpy(zero_copy_only=False)
            for name in ("node", "root", "is_probe", "is_target")
        )
        sketches = similarity.unpack(members.field("sketch"))
        offsets = arrays.get_list_offsets(batch["members"])
        tiles, probes, targets = arrays.get_parent_indices(offsets), *map(
            np.flatnonzero, (is_probe, is_target)
        )
        target_offsets = np.searchsorted(targets, offsets)
        starts = target_offsets[tiles[probes]]
        counts = np.diff(target_offsets)[tiles[probes]]

        for chunk in arrays.chunk_by_size(counts, _PAIR_BATCH_SIZE):
            left = np.repeat(probes[chunk], counts[chunk])
            pairs = np.array(
                [left, targets[arrays.concat_ranges(starts[chunk], counts[chunk])]]
            )
            pairs = pairs[:, np.not_equal(*roots[pairs])]
            pairs = pairs[:, similarity.may_link(*sketches.take(pairs, axis=0))]
            distances = similarity.distances(*sketches.take(pairs, axis=0))
            order = np.lexsort((nodes[pairs[1]], distances, pairs[0]))
            (left, right), distances = pairs[:, order], distances[order]
            ranks = np.arange(len(left)) - np.searchsorted(left, left)
            is_nearest = (ranks < most) & (distances <= similarity.max_distance)
            node = nodes[left[is_nearest]]
            other = nodes[right[is_nearest]]
            yield {"node": node, "other": other, "distance": distances[is_nearest]}
