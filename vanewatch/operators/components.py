"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020), with a map-side combiner.

In each iteration, every node merges into the lowest-hash node it is known to be connected to. Merging direct
neighbours alone removes a constant fraction of the nodes, so a chain of any length converges in a logarithmic number
of iterations on a shrinking graph. Each task also computes components over its local edges, which resolves short chains
immediately. All joins use `LookupTable`, so neither a high-degree node nor a giant component skews a single task.
"""

from collections.abc import Callable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vanewatch.operators.skew import LookupTable
from vanewatch.sources.workspace import materialize_to_temp_table

Batches = Iterator[pa.RecordBatch]

_MAX_BUFFERED_BATCHES = 32


def connected_components(edges: DataFrame) -> DataFrame:
    """Return `(node, component)` rows for undirected `edges(a, b)`. Each component is identified by one of its nodes.

    Nodes are strings or integers. A node with only a self-loop forms its own component.
    """
    merge_maps = []
    remaining_edges = materialize_to_temp_table(edges)
    while not merge_maps or not remaining_edges.isEmpty():
        merge_maps.append(
            LookupTable(_select_merge_targets(remaining_edges, seed=len(merge_maps)))
        )
        remaining_edges = materialize_to_temp_table(
            _contract_edges(remaining_edges, merge_maps[-1])
        )

    # Propagate labels from the last (smallest) merge map back to the original nodes.
    labels = merge_maps.pop().table
    for merge_map in reversed(merge_maps):
        joined = LookupTable(labels.toDF("component", "final")).attach(
            merge_map.table, ["component"], "node", "left"
        )
        labels = joined.select(
            "node", F.coalesce("final", "component").alias("component")
        )
    return labels


def _select_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    hashed = edges.select(
        "a",
        "b",
        *[
            F.xxhash64(endpoint, F.lit(seed)).alias(f"{endpoint}_hash")
            for endpoint in ("a", "b")
        ],
    )
    node_type = edges.schema["a"].dataType.simpleString()
    candidates = hashed.mapInArrow(
        _make_local_components_mapper(),
        f"node {node_type}, hash bigint, offer {node_type}",
    )
    return candidates.groupBy("node").agg(
        F.min(F.struct("hash", "offer"))["offer"].alias("component")
    )


def _contract_edges(edges: DataFrame, merge_map: LookupTable) -> DataFrame:
    half_relabelled = merge_map.attach(
        edges.toDF("node", "other"), ["node"], "other"
    ).select("other", "component")
    relabelled = merge_map.attach(
        half_relabelled.toDF("node", "other"), ["node"], "other"
    )
    endpoints = F.col("component"), F.col("other")
    return (
        relabelled.where(endpoints[0] != endpoints[1])
        .select(F.least(*endpoints).alias("a"), F.greatest(*endpoints).alias("b"))
        .distinct()
    )


def _make_local_components_mapper() -> Callable[[Batches], Batches]:
    """Build a mapper that finds components in bounded chunks of edges. A closure, so executors don't need this package."""

    def find_roots(a: np.ndarray, b: np.ndarray, num_nodes: int) -> np.ndarray:
        """Union-find: attach each root to its lowest adjacent root and compress paths until no edge spans two trees."""
        roots = np.arange(num_nodes)
        while (spans_trees := a != b).any():
            a, b = a[spans_trees], b[spans_trees]
            np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
            while ((compressed := roots[roots]) != roots).any():
                roots = compressed
            a, b = roots[a], roots[b]
        return roots

    def emit_merge_candidates(batches: Batches) -> Batches:
        while buffered := list(islice(batches, _MAX_BUFFERED_BATCHES)):
            endpoints = pa.concat_arrays(
                [batch[endpoint] for endpoint in "ab" for batch in buffered]
            ).dictionary_encode()
            indices = endpoints.indices.to_numpy()
            hashes = np.empty(len(endpoints.dictionary), np.int64)
            hashes[indices] = np.concatenate(
                [batch[f"{endpoint}_hash"] for endpoint in "ab" for batch in buffered]
            )
            hash_order = np.argsort(hashes)
            roots = hash_order[
                find_roots(*np.split(np.argsort(hash_order)[indices], 2), len(hashes))
            ]
            nodes = endpoints.dictionary
            yield pa.record_batch(
                {
                    "node": nodes.take(hash_order),
                    "hash": hashes[roots],
                    "offer": nodes.take(roots),
                }
            )

    return emit_merge_candidates
