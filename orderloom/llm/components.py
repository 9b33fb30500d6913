"""Distributed connected components, and per-task reduction of edges to spanning forests."""

from collections.abc import Iterable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.operators.joins import skew_aware_join
from orderloom.sources.folders import staged

LINKS_AT_ONCE = 2**19


def spanning_links(pair_arrays: Iterable[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Yield batches of (``left``, ``right``) edges with the same connectivity as the ``(2, n)`` input arrays.

    Pairs are buffered and reduced to a spanning forest, which is flushed when it grows large. This bounds memory
    use and reduces a fully connected cluster to one edge per node.
    """
    buffer = [np.empty((2, 0), np.int64)]
    buffer_size = 0
    for pairs in pair_arrays:
        buffer.append(pairs)
        buffer_size += pairs.shape[1]
        if buffer_size > LINKS_AT_ONCE:
            forest = _union_find(np.hstack(buffer))
            if forest.shape[1] > LINKS_AT_ONCE // 2:
                yield pa.record_batch(list(forest), ["left", "right"])
                forest = forest[:, :0]
            buffer, buffer_size = [forest], forest.shape[1]
    yield pa.record_batch(list(_union_find(np.hstack(buffer))), ["left", "right"])


def _union_find(pairs: np.ndarray) -> np.ndarray:
    """Pair each non-root node with the smallest node in its component, using a vectorized union-find."""
    nodes, edges = np.unique(pairs, return_inverse=True)
    roots = np.arange(len(nodes))
    edges = edges.reshape(2, -1)
    while edges.size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        edges = roots[edges]
        edges = edges[:, edges[0] != edges[1]]
    return np.stack([nodes, nodes[roots]])[:, nodes != nodes[roots]]


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with a (``left``, ``right``) edge to another, and a member of its component as ``label``.

    Each iteration contracts every node into its neighbour with the lowest hash, itself included. The hash is salted
    per iteration, so the graph shrinks by a constant factor regardless of topology, and chains converge in a
    logarithmic number of iterations. Each iteration is materialized to shared storage.
    """
    edges = staged(_deduplicate_edges(edges))
    merges = []
    for iteration in count():
        if edges.isEmpty():
            break
        endpoints = F.array("left", "right")
        neighbours = edges.select(
            F.explode(endpoints).alias("node"), endpoints.alias("ends")
        )
        neighbours = neighbours.select("node", F.explode("ends").alias("neighbour"))
        min_hash_neighbour = F.min_by(
            "neighbour", F.xxhash64(F.lit(iteration), "neighbour")
        )
        merges.append(
            staged(neighbours.groupBy("node").agg(min_hash_neighbour.alias("label")))
        )
        edges = staged(
            _deduplicate_edges(
                _relabel_nodes(
                    _relabel_nodes(edges, "left", merges[-1]), "right", merges[-1]
                )
            )
        )

    labels = merges.pop() if merges else edges.toDF("node", "label")
    for previous_labels in reversed(merges):
        labels = staged(_relabel_nodes(previous_labels, "label", labels))
    return labels


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected edges and drop self-loops."""
    sorted_endpoints = [
        F.least("left", "right").alias("left"),
        F.greatest("left", "right").alias("right"),
    ]
    return (
        edges.filter(F.col("left") != F.col("right"))
        .select(*sorted_endpoints)
        .distinct()
    )


def _relabel_nodes(rows: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its label, leaving unlabelled nodes unchanged."""
    lookup = labels.select(
        F.col("node").alias(column), F.col("label").alias("new_label")
    )
    joined = skew_aware_join(rows, lookup, column, "left")
    return joined.withColumn(column, F.coalesce("new_label", column)).select(
        *rows.columns
    )
