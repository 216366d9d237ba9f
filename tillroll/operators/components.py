"""Connected components using alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond", 2014. A path of n nodes takes
about log n iterations, and the edge count never grows. Adjacency lists are never collected: each
step is a min aggregation with a map-side combine, followed by a join that salts hot keys.

Broadcast joins are disabled. Both sides of each join are about as large as the graph, so
broadcasting would collect the entire graph on one machine twice per iteration.
"""

import math
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.joins import lookup_join
from tillroll.sources.workspace import materialize

# Number of Arrow batches a task contracts at a time: one million edges by default.
BATCHES_AT_ONCE = 100
LINKS_PER_TASK = 500_000


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its connected component.

    ``edges`` must have two integer columns. No row is returned for the roots themselves.
    """
    contracted = materialize(_contract_within_partitions(edges), "links")
    while not _is_star_forest(contracted):
        contracted = _small_star(_large_star(contracted))
    return contracted


def _contract_within_partitions(edges: DataFrame) -> DataFrame:
    """Connect each node to the smallest node reachable within its partition.

    This removes cycles and shortens paths, reducing the iterations over the full graph. The
    partition count scales with the edge count, since small partitions allow little contraction.
    """

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, BATCHES_AT_ONCE)):
            columns = [
                column.to_numpy() for column in pa.Table.from_batches(chunk).columns
            ]
            nodes, node_indices = np.unique(
                np.concatenate(columns), return_inverse=True
            )
            endpoints = node_indices.reshape(2, -1)
            roots = np.arange(len(nodes))
            while (endpoints[0] != endpoints[1]).any():
                np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
                while (roots[roots] != roots).any():
                    roots = roots[roots]
                endpoints = roots[endpoints]
            is_non_root = nodes != nodes[roots]
            yield pa.record_batch(
                {"node": nodes[is_non_root], "root": nodes[roots[is_non_root]]}
            )

    endpoints = [F.col(name).cast("bigint") for name in edges.columns]
    typed_edges = materialize(edges.select(*endpoints), "edges")
    n_partitions = max(1, math.ceil(typed_edges.count() / LINKS_PER_TASK))
    return typed_edges.repartition(n_partitions).mapInArrow(
        contract_partition, "node bigint, root bigint"
    )


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to the minimum neighbour of its smaller endpoint."""
    min_neighbours = _find_min_neighbours(edges).withColumnRenamed("node", "root")
    root = F.coalesce("lowest", "root").alias("root")
    joined = lookup_join(
        edges, min_neighbours, ["root"], "left", spread_by=["node"], may_broadcast=False
    )
    return materialize(joined.select("node", root).distinct(), "links")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    min_neighbours = _find_min_neighbours(edges)
    joined = lookup_join(
        edges, min_neighbours, ["node"], spread_by=["root"], may_broadcast=False
    )
    return materialize(
        joined.select(node, "lowest").toDF("node", "root").distinct(), "links"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every ``node`` has exactly one root and is not itself a root."""
    as_node = edges.select("node", F.lit(True).alias("has_root"))
    as_root = edges.select("root", F.lit(False))
    degrees = (
        as_node.union(as_root)
        .groupBy("node")
        .agg(F.count("*").alias("links"), F.max("has_root").alias("has_root"))
    )
    return degrees.filter(F.col("has_root") & (F.col("links") > 1)).isEmpty()
