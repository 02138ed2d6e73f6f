"""Connected components of a graph with 64-bit node ids. Only counts are collected to the driver."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    size,
)

from impactband.llm.arrays import Lists
from impactband.llm.joins import join_lookup
from impactband.runtime import checkpoint_to_table, ship_package
from impactband.sources.storage import ScratchDir

EDGE_SCHEMA = "node long, parent long"


def build_star_edges(src: np.ndarray, dst: np.ndarray) -> pa.RecordBatch:
    """Return an edge from each non-root node to the smallest node in its component, preserving connectivity."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    src, dst = endpoints[: len(src)], endpoints[len(src) :]
    root = np.arange(len(nodes))
    while (unmerged := src != dst).any():
        src, dst = src[unmerged], dst[unmerged]
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while ((grandparent := root[root]) != root).any():
            root = grandparent
        src, dst = root[src], root[dst]
    has_parent = root != np.arange(len(nodes))
    return pa.record_batch(
        {"node": nodes[has_parent], "parent": nodes[root[has_parent]]}
    )


def find_connected_components(edges: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Given edges from ``node`` to a smaller ``parent``, set each node's parent to the smallest id in its component.

    Each iteration redirects every edge to its parent's smallest parent, then merges components locally within each
    task. These are the large-star and small-star steps of Kiveris et al. (2014): the edge count never grows, and
    path lengths at least halve per iteration. Skewed parents with many children are looked up by broadcast.
    """
    ship_package(edges.sparkSession)
    while True:
        nodes = checkpoint_to_table(
            edges.groupBy("node").agg(collect_set("parent").alias("parents")), scratch
        )
        edges = nodes.select("node", explode("parents").alias("parent"))
        child_counts = edges.groupBy(col("parent").alias("key")).agg(
            count("*").alias("uses")
        )
        min_parents = nodes.select(
            col("node").alias("key"), array_min("parents").alias("value")
        )
        grandparents = checkpoint_to_table(
            child_counts.join(min_parents, "key"), scratch
        )
        if grandparents.isEmpty() and nodes.filter(size("parents") > 1).isEmpty():
            return edges
        joined = join_lookup(edges, "above", col("parent"), grandparents, col("node"))
        adjacency = joined.groupBy("node").agg(
            collect_set(coalesce("above", "parent")).alias("parents")
        )
        edges = adjacency.mapInArrow(_merge_batches, EDGE_SCHEMA)


def _merge_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        parents = Lists.from_arrow(batch["parents"])
        yield build_star_edges(
            batch["node"].to_numpy()[parents.owners()], parents.values
        )
