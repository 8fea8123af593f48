"""Connected components of a graph whose nodes are 64-bit integers."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from tierforge.llm.batches import Batches
from tierforge.llm.workspace import Workspace

_EDGES_PER_CHUNK = 1 << 19


def connected_components(edges: DataFrame, workspace: Workspace) -> DataFrame:
    """Return (node, root) for each non-root node, where root is its component's smallest node.

    ``edges`` must have two node id columns. Large-star and small-star steps alternate until every
    component is a star, which takes a logarithmic number of passes even on long chains (Kiveris et
    al., "Connected components in MapReduce and beyond", 2014). Each step is an aggregation and a
    join, so a node's neighbours are never collected in a single task.
    """
    edges = workspace.store(_reduce_edges(edges))
    while not _is_star_forest(edges):
        min_neighbours = _find_min_neighbours(edges, workspace)
        joined = edges.join(min_neighbours.toDF("root", "lowest"), "root", "left")
        large_star = workspace.store(
            joined.select("node", coalesce("lowest", "root").alias("root"))
        )
        workspace.release(edges, min_neighbours)
        min_neighbours = _find_min_neighbours(large_star, workspace)
        small_star = large_star.join(min_neighbours, "node").select("root", "lowest")
        edges = workspace.store(
            _reduce_edges(small_star.union(min_neighbours).distinct())
        )
        workspace.release(large_star, min_neighbours)
    return edges.distinct()


def _find_min_neighbours(edges: DataFrame, workspace: Workspace) -> DataFrame:
    return workspace.store(edges.groupBy("node").agg(F.min("root").alias("lowest")))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has exactly one root and no root points to another node."""
    by_node = edges.union(edges.select("root", "root")).groupBy("node")
    return (
        by_node.agg((F.min("root") < F.max("root")).alias("torn"))
        .filter("torn")
        .isEmpty()
    )


def _reduce_edges(edges: DataFrame) -> DataFrame:
    """Reduce each partition's edges to (node, smaller root) pairs, preserving connectivity."""
    return edges.toDF("one", "other").mapInArrow(
        _build_local_stars, "node long, root long"
    )


def _build_local_stars(batches: Batches) -> Iterator[pa.RecordBatch]:
    pending = []
    for batch in batches:
        pending.append(np.array([column.to_numpy() for column in batch.columns]))
        if sum(edges.shape[1] for edges in pending) >= _EDGES_PER_CHUNK:
            yield _build_star_edges(np.hstack(pending))
            pending = []
    if pending:
        yield _build_star_edges(np.hstack(pending))


def _build_star_edges(edges: np.ndarray) -> pa.RecordBatch:
    nodes, endpoints = np.unique(edges, return_inverse=True)
    roots = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        endpoints = roots[endpoints]
    is_non_root = roots != np.arange(len(nodes))
    return pa.record_batch(
        {"node": nodes[is_non_root], "root": nodes[roots[is_non_root]]}
    )
