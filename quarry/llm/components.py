"""Connected components of a large graph by alternating star contractions.

Every round hangs each node's neighbours on its smallest neighbour, first the larger ones
and then the smaller ones, until every node hangs on the smallest node of its component.
Only minima are grouped, so a node with very many neighbours is never gathered in one
place. Rounds grow with the logarithm of the longest path and are checkpointed to the
shared folder, so a lost executor costs one round at most. Once at most ``TASK_EDGES`` edges are
left to work on, one task finishes them in memory, which spares many small shuffles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TASK_EDGES = 1 << 20  # 16 MB of node ids


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of the undirected links ``a, b``.

    Nodes are whole numbers. ``component`` is the smallest node reachable. Self links and repeated
    links do no harm; nodes without links do not appear.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges = edges.distinct().checkpoint()
    state = _state(edges)
    while state[0]:
        if state[0] <= TASK_EDGES:
            return edges.coalesce(1).mapInArrow(_components_in_memory, "node bigint, component bigint")
        edges = _small_star(_large_star(edges)).checkpoint()
        before, state = state, _state(edges)
        if state == before:
            break
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct()
    )


def _components_in_memory(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Components of all edges of one task."""
    ends = [np.concatenate([batch.column("a").to_numpy(), batch.column("b").to_numpy()]).reshape(2, -1) for batch in batches]
    if not ends:
        return
    nodes, places = np.unique(np.concatenate(ends, axis=1), return_inverse=True)
    a, b = places.reshape(2, -1)
    least = np.arange(len(nodes))
    while True:
        low = np.minimum(least[a], least[b])
        moved = least.copy()
        for side in (a, b):
            np.minimum.at(moved, least[side], low)
            np.minimum.at(moved, side, low)
        moved = moved[moved]
        if (moved == least).all():
            break
        least = moved
    yield pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(nodes[least])], ["node", "component"])


def _state(edges: DataFrame) -> tuple:
    """Count and order-free checksum of the edges, equal once a round changes nothing."""
    mark = F.xxhash64("a", "b")
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(mark % 1_000_003), F.bit_xor(mark)).first())


def _large_star(edges: DataFrame) -> DataFrame:
    """Hang each node's larger neighbours on the smallest of the node and its neighbours."""
    both = edges.union(edges.select("b", "a"))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Hang each node and its smaller neighbours on the smallest of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = edges.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(least).distinct()
