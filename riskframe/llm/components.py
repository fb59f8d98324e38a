"""Distributed connected components for graphs of any size with bigint node ids."""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, when

from riskframe.llm.documents import stored
from riskframe.llm.hot_keys import HotKeys

EDGES_SCHEMA = "node bigint, root bigint"
EDGES_PER_TASK = 500_000


def connected_components(
    edges: DataFrame, scratch_dir: str, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    Every input edge must have ``node > root``. Each iteration contracts a bounded number of edges
    per task, then applies the small-star and large-star operations of Kiveris et al. (2014).
    These are joins that salt high-degree nodes, so no single task has to hold all of a node's
    neighbours. Every iteration and the result are materialized in ``scratch_dir``.
    """
    for iteration in itertools.count():
        checkpoint = partial(stored, folder=f"{scratch_dir}/step-{iteration}")
        edges = checkpoint(edges, "links")
        coalesced = edges.coalesce(edges.count() // links_per_task + 1)
        contracted = coalesced.mapInArrow(
            partial(_contract_edges, links_per_task), EDGES_SCHEMA
        )
        edges = checkpoint(contracted, "contracted")
        if _is_star_forest(edges):
            return edges.distinct()
        edges = checkpoint(
            _small_star(edges, checkpoint(_get_min_neighbours(edges), "lowest")),
            "small-star",
        )
        edges = _large_star(edges, checkpoint(_get_min_neighbours(edges), "new-lowest"))


def build_spanning_forest(
    edge_blocks: Iterable[np.ndarray], max_links: int = EDGES_PER_TASK
) -> Iterator[pa.RecordBatch]:
    """Yield a reduced edge set with the same connectivity. Each block has shape (2, n_edges)."""
    pending, n_pending = [], 0
    for block in edge_blocks:
        pending.append(block)
        n_pending += block.shape[1]
        if n_pending > 2 * max_links:
            pending = [_link_to_roots(np.hstack(pending))]
            n_pending = pending[0].shape[1]
            if n_pending > max_links:
                yield pa.record_batch(list(pending.pop()), ["node", "root"])
                n_pending = 0
    if n_pending:
        yield pa.record_batch(
            list(_link_to_roots(np.hstack(pending))), ["node", "root"]
        )


def _link_to_roots(edges: np.ndarray) -> np.ndarray:
    """Link each node to the smallest reachable node, using hooking and pointer jumping."""
    nodes, endpoints = np.unique(edges.ravel(), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return np.array([nodes, nodes[parent]])[:, nodes != nodes[parent]]


def _contract_edges(
    max_links: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    edge_blocks = (
        np.array([column.to_numpy() for column in batch.columns]) for batch in batches
    )
    return build_spanning_forest(edge_blocks, max_links)


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has a single root and no root has a parent."""
    with_loops = edges.union(edges.select("root", "root"))
    conflicts = with_loops.groupBy("node").agg(
        (F.min("root") != F.max("root")).alias("undecided")
    )
    return conflicts.filter("undecided").count() == 0


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _small_star(edges: DataFrame, min_neighbours: DataFrame) -> DataFrame:
    """Link each node, and all its smaller neighbours, to the smallest of them."""
    src = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    return edges.join(min_neighbours, "node").select(
        src.alias("node"), col("lowest").alias("root")
    )


def _large_star(edges: DataFrame, min_neighbours: DataFrame) -> DataFrame:
    """Link the larger neighbours of each node to its smallest neighbour."""
    hot_roots = HotKeys(edges.groupBy("root").agg(count("*").alias("n")), "root")
    joined = hot_roots.join(
        edges, min_neighbours.withColumnRenamed("node", "root"), "left"
    )
    return joined.select("node", coalesce("lowest", "root").alias("root")).distinct()
