"""Connected components by randomized contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, min_by, xxhash64

from reelmart.operators.joins import lookup_join, lookup_join_pairs
from reelmart.sources.scratch import materialize

# Each task runs union-find on this many Arrow batches at a time (about a million edges).
BATCHES_AT_ONCE = 100


def union_find(roots: np.ndarray, endpoints: np.ndarray) -> np.ndarray:
    """Run vectorized union-find on the (2, n) edge `endpoints` and return the lowest node in each node's component."""
    endpoints = roots[endpoints]
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
    return roots


def _leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to its `leader`: the lowest-hash node that any task found connected to it."""

    def find_local_leaders(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, BATCHES_AT_ONCE)):
            a, b, hash_a, hash_b = (
                column.to_numpy() for column in pa.Table.from_batches(chunk).columns
            )
            hashes, first_indices, endpoints = np.unique(
                np.append(hash_a, hash_b), return_index=True, return_inverse=True
            )
            nodes = np.append(a, b)[first_indices]
            roots = union_find(np.arange(len(hashes)), endpoints.reshape(2, -1))
            yield pa.record_batch(
                {"node": nodes, "leader": nodes[roots], "priority": hashes[roots]}
            )

    hashed_edges = edges.select(
        "a", "b", xxhash64(lit(seed), "a"), xxhash64(lit(seed), "b")
    )
    local_leaders = hashed_edges.mapInArrow(
        find_local_leaders, "node BIGINT, leader BIGINT, priority BIGINT"
    )
    return local_leaders.groupBy("node").agg(
        min_by("leader", "priority").alias("leader")
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    """Replace each endpoint with its leader, then drop self-loops and deduplicate the edges."""
    leader_edges = lookup_join_pairs(edges, leaders, "node").filter(
        "leader_a != leader_b"
    )
    return leader_edges.selectExpr(
        "least(leader_a, leader_b) AS a", "greatest(leader_a, leader_b) AS b"
    ).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node in the (a, b) edge list with its `component`, identified by a representative node.

    Each iteration contracts nodes into their leaders. Regardless of partitioning, this removes a constant fraction
    of the nodes on average, so even a long chain converges in O(log n) iterations on a shrinking graph.
    A node's neighbors are never collected in one place, so there is no limit on node degree.
    """
    edges = materialize(
        edges.toDF("a", "b").selectExpr("bigint(a) AS a", "bigint(b) AS b")
    )
    leader_mappings = []
    while not (leader_mappings and edges.isEmpty()):
        leader_mappings.append(materialize(_leaders(edges, seed=len(leader_mappings))))
        edges = materialize(_contract_edges(edges, leader_mappings[-1]))
    labels = leader_mappings.pop()
    for mapping in reversed(leader_mappings):
        joined = lookup_join(
            mapping, labels.toDF("leader", "final"), "leader", "left", spread_by="node"
        )
        labels = materialize(
            joined.selectExpr("node", "coalesce(final, leader) AS leader")
        )
    return labels.toDF("node", "component")
