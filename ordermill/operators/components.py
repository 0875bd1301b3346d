"""Connected components of a graph represented as an edge list.

Implements the algorithm of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014).
Its large-star and small-star steps converge in a number of iterations that grows with the logarithm
of the longest path, and never increase the number of edges.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, greatest, least, posexplode, when

from ordermill.operators.joins import salt
from ordermill.storage.scratch import materialize


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    Args:
        edge_list: Two non-null columns of the same type. Direction and duplicates are ignored.
    """
    src, dst = edge_list.columns
    edges = _build_edges(edge_list, greatest(src, dst), least(src, dst))
    while True:
        edges = materialize(_compress_paths(edges))
        if _has_converged(edges):
            return edges
        edges = _small_star(_large_star(edges))


def merge_roots(roots: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Return each node's smallest reachable node after adding a 2 x N edge array, within a task."""
    roots, endpoints = roots.copy(), roots[edges]
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
    return roots


def _build_edges(df: DataFrame, node: Column, root: Column) -> DataFrame:
    pairs = df.select(node.alias("node"), root.alias("root"))
    return pairs.filter(F.col("node") != F.col("root")).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    bidirectional = _with_min_root(edges.union(edges.select("root", "node")))
    larger_neighbours = bidirectional.filter(F.col("root") > F.col("node"))
    return _build_edges(larger_neighbours, F.col("root"), least("node", "smallest"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    root, min_root = F.col("root"), F.col("smallest")
    new_node = when(root == min_root, F.col("node")).otherwise(root)
    return _build_edges(_with_min_root(edges), new_node, min_root)


def _with_min_root(edges: DataFrame) -> DataFrame:
    """Add each node's minimum root as ``smallest``. Salting avoids skew from high-degree nodes."""
    salted = edges.withColumn("salt", salt(edges.sparkSession, "root"))
    min_roots = (
        salted.groupBy("node", "salt")
        .agg(F.min("root").alias("smallest"))
        .withColumn("smallest", F.min("smallest").over(Window.partitionBy("node")))
    )
    return salted.join(min_roots, ["node", "salt"])


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node has exactly one root and is not itself a root."""
    endpoints = edges.select(posexplode(array("root", "node")).alias("is_node", "end"))
    degrees = endpoints.groupBy("end").agg(
        F.max("is_node").alias("is_node"), count("*").alias("uses")
    )
    return degrees.filter((F.col("is_node") == 1) & (F.col("uses") > 1)).isEmpty()


def _compress_paths(edges: DataFrame) -> DataFrame:
    """Apply path compression within each Arrow batch to reduce the number of global iterations."""

    def compress_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            node_ids = pc.unique(pa.chunked_array(batch.columns)).sort()
            endpoints = np.stack(
                [pc.index_in(col, node_ids).to_numpy() for col in batch.columns]
            )
            roots = merge_roots(np.arange(len(node_ids)), endpoints)
            non_roots = np.flatnonzero(roots != np.arange(len(node_ids)))
            yield pa.record_batch(
                [node_ids.take(non_roots), node_ids.take(roots[non_roots])],
                batch.schema,
            )

    return edges.sortWithinPartitions("root").mapInArrow(compress_batches, edges.schema)
