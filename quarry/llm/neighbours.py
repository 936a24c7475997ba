"""Near duplicates among embedding vectors, by an inverted multi-index.

The halves of the vectors have codebooks of their own, learned by k-means on a bounded sample.
Each pair of codes, one for each half, is a cell, so two small codebooks make a fine grid. A
vector lies in the cell of its nearest codes. To find its neighbours, it visits the cells around
it, nearest first, up to a distance that is measured beforehand: from sample vectors, moved at
random by as much as two linked vectors may differ, and from linked pairs of the sample, so that
the wanted share of links is found.

In a cell, vectors are compared by their exact cosine, in blocks. Only link counts and the links
of a spanning forest leave a cell, so groups of near copies never turn into lists of pairs.
Equal vectors are one from the start.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm import tiles
from quarry.llm.components import components

SAMPLE_VECTORS = 16_384  # vectors that the codebooks and the reach are learned from
CELL_VECTORS = 1024  # vectors per cell, on average
BLOCK_VECTORS = 8192  # vectors of a block of a cell that must be cut
FOUND_SHARE = 0.99  # of the links, by the sample
_PLACE = "home int, cell int, visits array<int>"
_FOUND = pa.schema([("node", pa.int64()), ("links", pa.int64()), ("root", pa.int64())])


def _units(vectors: pa.Array, width: int) -> np.ndarray:
    """Vectors of length 1 with ``width`` numbers; longer ones are cut, shorter ones filled with zeros."""
    vectors = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    sizes = vectors.value_lengths().to_numpy()
    if (sizes == width).all():
        out = values.reshape(-1, width)
    else:
        out = np.zeros((len(sizes), width))
        begin = np.cumsum(sizes) - sizes
        for size in np.unique(sizes).tolist():
            rows = np.flatnonzero(sizes == size)
            out[rows, : min(size, width)] = values[begin[rows, None] + np.arange(min(size, width))]
    largest = np.abs(out).max(axis=1, keepdims=True)  # keeps squares of very large or small numbers in range
    out = out / np.where(largest > 0, largest, 1)
    return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-12)


def _squares(points: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Squared distance of every point to every code."""
    return (points**2).sum(axis=1)[:, None] - 2 * points @ codes.T + (codes**2).sum(axis=1)


def _codebook(points: np.ndarray, n_codes: int, rng: np.random.Generator) -> np.ndarray:
    """Means of ``n_codes`` clusters at most."""
    codes = np.unique(points[rng.permutation(len(points))[:n_codes]], axis=0)
    for _ in range(10):
        nearest = _squares(points, codes).argmin(axis=1)
        count = np.bincount(nearest, minlength=len(codes))
        sums = np.stack([np.bincount(nearest, weights=column, minlength=len(codes)) for column in points.T], axis=1)
        codes = np.where(count[:, None] > 0, sums / np.maximum(count, 1)[:, None], codes)
    return np.unique(codes, axis=0)


class MultiIndex:
    """The grid of cells, and how far from a vector its neighbours' cells may lie."""

    def __init__(self, sample: np.ndarray, n_codes: int, cosine: float, found_share: float):
        rng = np.random.default_rng(1)
        self.width = sample.shape[1]
        self.middle = (self.width + 1) // 2
        self.codes = [_codebook(half, n_codes, rng) for half in self._halves(sample)]
        self.reach = self._measured_reach(sample, cosine, found_share, rng)

    def _halves(self, vectors: np.ndarray) -> list[np.ndarray]:
        return [vectors[:, : self.middle], vectors[:, self.middle :]]

    def distances(self, vectors: np.ndarray) -> list[np.ndarray]:
        """For each half, the squared distance of each vector to the border of each code's cells."""
        out = []
        for half, codes in zip(self._halves(vectors), self.codes, strict=True):
            squares = _squares(half, codes)
            own = squares.argmin(axis=1)
            apart = np.sqrt(np.maximum(_squares(codes, codes), 1e-12))
            out.append(((squares - squares.min(axis=1)[:, None]) / (2 * apart[own])) ** 2)
            out[-1][np.arange(len(half)), own] = 0
        return out

    def _measured_reach(self, sample: np.ndarray, cosine: float, share: float, rng: np.random.Generator) -> float:
        """The distance within which ``share`` of the links see each other's cell, on one side at least."""
        off = rng.standard_normal(sample.shape)
        off -= (off * sample).sum(axis=1)[:, None] * sample
        off /= np.maximum(np.linalg.norm(off, axis=1), 1e-12)[:, None]
        first, second = [sample], [cosine * sample + np.sqrt(1 - cosine**2) * off]
        for begin in range(0, len(sample), 1024):
            a, b = np.nonzero(sample[begin : begin + 1024] @ sample.T >= cosine)
            kept = np.flatnonzero(a + begin < b)
            kept = rng.permutation(kept)[:4096]
            first.append(sample[a[kept] + begin])
            second.append(sample[b[kept]])
        reach = []
        for links in ((first[:1], second[:1]), (first[1:], second[1:])):
            a, b = (self.distances(np.concatenate(x)) for x in links)
            if len(a[0]):
                rows = np.arange(len(a[0]))
                sees = [sum(half[rows, (other == 0).argmax(axis=1)] for half, other in zip(x, y, strict=True)) for x, y in ((a, b), (b, a))]
                reach.append(float(np.quantile(np.minimum(*sees), share)))
        return max(reach)

    def visits(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row and cell of every visit. A vector's own cell comes first, then the next nearest ones."""
        near = self.distances(vectors)
        order = [np.argsort(half, axis=1, kind="stable") for half in near]
        first, second = (np.take_along_axis(half, o, axis=1) for half, o in zip(near, order, strict=True))
        rows, cells = [], []
        for i in range(first.shape[1]):
            active = np.flatnonzero(first[:, i] <= self.reach)
            for j in range(second.shape[1]):
                active = active[first[active, i] + second[active, j] <= self.reach]
                if not len(active):
                    break
                rows.append(active)
                cells.append(order[0][active, i] * len(self.codes[1]) + order[1][active, j])
            if not (first[:, i] <= self.reach).any():
                break
        rows, cells = np.concatenate(rows), np.concatenate(cells)
        order = np.argsort(rows, kind="stable")
        return rows[order], cells[order]


def fit_index(nodes: DataFrame, cosine: float, found_share: float) -> MultiIndex | None:
    """Learn the grid from the first ``SAMPLE_VECTORS`` vectors in hash order; None without vectors."""
    sample = nodes.select("node", "vector").orderBy(F.xxhash64("node"), "node").limit(SAMPLE_VECTORS).toArrow()["vector"]
    if not len(sample):
        return None
    sizes = sample.combine_chunks().value_lengths().to_numpy()
    n_codes = min(max(int(np.sqrt(nodes.count() / CELL_VECTORS)), 4), SAMPLE_VECTORS // 32)
    return MultiIndex(_units(sample, int(np.bincount(sizes).argmax())), n_codes, cosine, found_share)


def _visits(nodes: DataFrame, index: MultiIndex) -> DataFrame:
    """One row per vector and cell that it visits, its own cell among them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            rows, cells = index.visits(_units(batch.column("vector"), index.width))
            first = np.searchsorted(rows, np.arange(batch.num_rows + 1)).astype(np.int32)
            taken, cells = batch.take(pa.array(rows)), pa.array(cells.astype(np.int32))
            visits = pa.ListArray.from_arrays(pa.array(first), cells).take(pa.array(rows))
            home = cells.take(pa.array(first[rows]))
            yield pa.RecordBatch.from_arrays([*taken.columns, home, cells, visits], [*taken.schema.names, "home", "cell", "visits"])

    return nodes.mapInArrow(run, ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in nodes.schema) + f", {_PLACE}")


def _links(cosine: float):
    """Compare the vectors of one tile of a cell."""

    def forest(root: np.ndarray, a: int, others: np.ndarray) -> None:
        """Put a row and its links under one root."""
        own = root[others]
        low = min(int(own.min()), int(root[a]))
        if root[a] != low or (own != low).any():
            root[np.isin(root, np.append(own, root[a]))] = low

    def run(key: tuple, rows: pa.Table) -> pa.Table:
        cell = key[2].as_py()
        rows = rows.take(pa.array(np.lexsort((rows["node"].to_numpy(), rows["block"].to_numpy()))))
        node, copies, home, block = (rows[c].to_numpy() for c in ("node", "copies", "home", "block"))
        vectors = _units(rows["vector"], key[1].as_py())
        at_home = home == cell
        # Vectors that visit each other's cell meet twice; the smaller cell counts.
        others, which = np.unique(home, return_inverse=True)
        visits = rows["visits"].combine_chunks()
        owner = np.repeat(np.arange(len(node)), visits.value_lengths().to_numpy())
        visited = visits.flatten().to_numpy()
        known = np.minimum(np.searchsorted(others, visited), len(others) - 1)
        hit = (others[known] == visited) & (visited < cell)
        met_before = np.zeros((len(node), len(others)), dtype=bool)
        met_before[owner[hit], known[hit]] = True
        split = int(np.searchsorted(block, block[-1])) if block[0] != block[-1] else 0
        links, root = np.zeros(len(node), dtype=np.int64), np.arange(len(node))
        for begin in range(0, split or len(node), 512):
            end = min(begin + 512, split or len(node))
            low = split or begin  # all of the other block, or all rows from here on
            linked = vectors[begin:end] @ vectors[low:].T >= cosine
            if not split:
                linked &= np.arange(low, len(node)) > np.arange(begin, end)[:, None]
            home_a, home_b = at_home[begin:end, None], at_home[None, low:]
            linked &= home_a | home_b
            if not linked.any():
                continue
            linked &= ~(home_a & ~home_b & met_before[begin:end][:, which[low:]])
            linked &= ~(home_b & ~home_a & met_before[low:][:, which[begin:end]].T)
            links[begin:end] += (linked @ copies[low:].astype(np.float64)).astype(np.int64)
            links[low:] += (copies[begin:end].astype(np.float64) @ linked).astype(np.int64)
            for a in np.flatnonzero(linked.any(axis=1)).tolist():
                forest(root, begin + a, low + np.flatnonzero(linked[a]))
        found = np.flatnonzero(links)
        return pa.table([node[found], links[found], node[root[found]]], schema=_FOUND)

    return run


def near_vectors(vectors: DataFrame, cosine: float = 0.98, found_share: float = FOUND_SHARE) -> DataFrame:
    """Link vectors of equal ``label`` whose cosine is at least ``cosine``.

    Takes ``vec_id, embedding, label``; other columns are ignored. Returns one row per row:
    ``vec_id, n_links, component_id, kept``: the number of other vectors linked with it, the
    smallest vec_id reachable by links, itself included, and whether that is its own. Every
    link is exact; about ``found_share`` of the links that exist are found, and all of those
    between equal vectors. Rows with a null vec_id or label, and vectors that are null, empty or
    zero or that hold null, infinite or undefined numbers, link with nothing, and neither do
    vectors of different length. Repeated rows count as vectors of their own.
    """
    numbers = F.col("embedding").cast("array<double>")
    largest = F.array_max(F.transform(numbers, F.abs))  # null without numbers; NaN is the largest of all
    usable = (largest > 0) & (largest < float("inf")) & ~F.exists(numbers, F.isnull)
    usable = F.coalesce(usable & F.col("vec_id").isNotNull() & F.col("label").isNotNull(), F.lit(False))
    rows = vectors.select(
        F.col("vec_id").cast("bigint").alias("vec_id"), F.col("label").cast("string").alias("label"),
        F.when(usable, F.xxhash64("embedding")).alias("mark"), F.when(usable, F.xxhash64(F.lit(1), "embedding")).alias("mark2"), "embedding",
    )
    same = ["label", "mark", "mark2"]
    nodes = rows.where("mark is not null").groupBy(*same).agg(
        F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("copies"), F.first("embedding").alias("embedding")
    )
    nodes = nodes.checkpoint()
    distinct = nodes.select("node", "copies", "label", F.size("embedding").alias("size"), F.col("embedding").alias("vector"))
    index = fit_index(distinct, cosine, found_share)
    member = nodes.select(*same, "node", "copies", F.lit(0).cast("bigint").alias("links"), F.col("node").alias("component"))
    if index is not None:
        dealt = tiles.deal(_visits(distinct, index), ["label", "size", "cell"], F.xxhash64("node"), BLOCK_VECTORS)
        found = dealt.groupBy("label", "size", "cell", "tile_a", "tile_b").applyInArrow(_links(cosine), "node bigint, links bigint, root bigint")
        found = found.checkpoint()
        links = found.groupBy("node").agg(F.sum("links").alias("found"))
        reached = components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
        member = member.join(links, "node", "left").join(reached.withColumnRenamed("component", "reached"), "node", "left").select(
            *same, "node", "copies", F.coalesce("found", F.lit(0)).alias("links"), F.coalesce("reached", "node").alias("component")
        )
    member = member.select(*same, (F.col("links") + F.col("copies") - 1).alias("links"), "component").checkpoint()
    joined = rows.drop("embedding").join(member, same, "left")
    component = F.coalesce("component", "vec_id")
    return joined.select(
        "vec_id", F.coalesce("links", F.lit(0)).cast("bigint").alias("n_links"), component.alias("component_id"),
        (F.col("vec_id") == component).alias("kept"),
    )
