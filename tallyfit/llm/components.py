"""Connected components of a graph with integer node IDs."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, count

from tallyfit.llm.batches import flatten_list_array
from tallyfit.operators.skew import join_by_group
from tallyfit.sources.scratch import materialize

EDGE_SCHEMA = "node bigint, parent bigint"


def local_connected_components(
    n_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest ID in each node's component, for a task-local graph with 0-based IDs."""
    root = np.arange(n_nodes)
    while len(src):
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparent := root[root], root):
            root = grandparent
        src, dst = root[src], root[dst]
        roots_differ = src != dst
        src, dst = src[roots_differ], dst[roots_differ]
    return root


def to_star_edges(src: np.ndarray, dst: np.ndarray) -> pa.RecordBatch:
    """Reduce each component to a star, with one edge from every other node to its smallest node."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    parents = nodes[local_connected_components(len(nodes), *np.split(endpoints, 2))]
    is_leaf = nodes != parents
    return pa.record_batch({"node": nodes[is_leaf], "parent": parents[is_leaf]})


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with the smallest node in its component as its ``parent``.

    Each input edge must point from a ``node`` to a smaller ``parent``. The smallest node of a
    component has no output row. Each iteration applies pointer jumping and contracts the edges
    within each task, so path lengths shrink geometrically. Edges are grouped only by their larger
    endpoint, so a huge component stays distributed across all tasks. Each iteration is
    materialized in the shared folder to survive executor loss.
    """
    while True:
        parents = edges.groupBy("node").agg(collect_set("parent").alias("parents"))
        edges = materialize(parents.mapInArrow(_contract_edges, EDGE_SCHEMA))
        unconverged = materialize(_find_unconverged_nodes(edges))
        if unconverged.isEmpty():
            return edges
        joined = join_by_group(edges, unconverged, ["parent"], "node", "left")
        edges = joined.select("node", coalesce("grandparent", "parent").alias("parent"))


def _find_unconverged_nodes(edges: DataFrame) -> DataFrame:
    """Return the non-root nodes with degree above 1, each with its smallest parent."""
    parent_edges = edges.select(
        col("node").alias("parent"), col("parent").alias("grandparent")
    )
    endpoints = parent_edges.unionByName(
        edges.select("parent"), allowMissingColumns=True
    )
    nodes = endpoints.groupBy("parent").agg(
        F.min("grandparent").alias("grandparent"), count("*").alias("degree")
    )
    return nodes.where(col("grandparent").isNotNull() & (col("degree") > 1)).drop(
        "degree"
    )


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        parents, counts = flatten_list_array(batch["parents"])
        yield to_star_edges(np.repeat(batch["node"].to_numpy(), counts), parents)
