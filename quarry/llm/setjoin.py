"""Similarity join of documents by the Jaccard similarity of their word shingles.

Two documents link when ``100 * |A & B| >= 75 * |A | B|`` for their sets of five-word
shingles. Candidates come from PartEnum signatures:

* Sets are put into size bands. Linked sets differ by at most a third in size, so a set
  signs for its own band and, where a smaller partner could lie there, the band below.
* Within a band the shingle domain is cut into groups of three parts each. A signature
  covers two parts of a group: all three ways to leave one part out are enumerated, so a
  group still gives a common signature when all differences fall into one of its parts.
* The number of groups per band is the smallest for which two sets exactly at the
  similarity limit miss every common signature with a probability below 1e-9. Sets too
  small for that sign with single shingles (the first ones in hash order, which is exact).

Signatures travel as packed blocks, one per task and signature range, so the shuffle
moves a few bytes for each signature instead of a row. Equal sets are one node from the
start: exact copies never meet each other. In a first pass, every node is paired with two
others at most, the first and the nearest that it meets in an eighth of its signatures: enough to
connect groups of near copies, however large. Every candidate is verified on the full sets.

Members of a signature that are then still in different components are compared with each
other, some heads at a time against all the rest, until every member has been a head or the
rest is one component. So every pair that shares a signature is either compared or already
connected. Parity sketches give a lower bound of how far two sets differ and spare most of
the full comparisons.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm import words
from quarry.llm.components import components

SHINGLE_WORDS = 5
MISS = 1e-9
FILTER_BITS = 1 << 24
PART_NODES = 1 << 20  # members of signatures that are handled together
BUCKET_NODES = 1 << 15  # nodes whose labels are looked up together
OPEN_NODES = 1 << 22  # members of open signatures that one task may get
HEAD_RANGES = 16  # tasks that share them while there are fewer
PAIRED = 8  # one in so many signatures gives pairs for the first pass
SKETCH_BITS = 1024
_BITS = np.uint64(48)  # bits kept of a shingle's hash
_MASK = (1 << 48) - 1


def _groups_for(low: int, high: int) -> int:
    """Groups for sets of ``low`` to ``high`` shingles, or 0 if none reach the bound."""
    differing = high / 3
    for n in range(2, 4 * high):
        clean = math.exp(-differing / (3 * n))
        agree = clean * clean * (3 - 2 * clean)
        filled = 1 - math.exp(-2 * 0.75 * low / (3 * n))
        if agree * filled < 1 and n * math.log1p(-agree * filled) <= math.log(MISS):
            return n
    return 0


def _bands(largest: int) -> tuple[np.ndarray, np.ndarray]:
    """Lower size limit and number of groups of each band up to ``largest`` shingles."""
    lows, groups = [1], [0]
    low = 8
    while low <= largest:
        high = low * 4 // 3
        n = _groups_for(low, high)
        if n:
            lows.append(low)
            groups.append(n)
        low = high + 1
    return np.array([*lows, np.iinfo(np.int64).max]), np.array(groups)


def _slice_sets(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct 48-bit shingles of each document, sorted, and where each set begins."""
    found = words.find_words(data, bounds, words.NOT_SPACE)
    values, doc = words.hash_windows(words.hash_words(data, found), found.first, SHINGLE_WORDS)
    keys = np.sort((doc.astype(np.uint64) << _BITS) | (values >> np.uint64(16)))
    keys = keys[np.concatenate([[True], keys[1:] != keys[:-1]])] if len(keys) else keys
    first = np.searchsorted(keys, np.arange(len(bounds), dtype=np.uint64) << _BITS)
    return keys & np.uint64(_MASK), first


def _node_ids(shingles: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One id per distinct set; 0 for the empty set."""
    sums = np.zeros(len(shingles) + 1, dtype=np.uint64)
    np.cumsum(words.mix(shingles + np.uint64(1)), out=sums[1:])
    ids = words.mix((sums[first[1:]] - sums[first[:-1]]) ^ np.diff(first).astype(np.uint64)) | np.uint64(1)
    return np.where(np.diff(first) > 0, ids, np.uint64(0)).view(np.int64)


def shingle_nodes(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, node`` of every document; equal sets have equal nodes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, data, bounds in words.slices(batch.column("text")):
                shingles, first = _slice_sets(data, bounds)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[a:b], pa.array(np.diff(first)), pa.array(_node_ids(shingles, first))],
                    ["doc_id", "n_shingles", "node"],
                )

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(
        run, "doc_id bigint, n_shingles bigint, node bigint"
    )


def _node_filter(nodes: DataFrame) -> np.ndarray:
    """A bit for each of 2^24 residues, set where a node has it: 2 MB for any number of nodes."""
    place = F.col("node").bitwiseAND(F.lit(FILTER_BITS - 1))
    bit = F.expr("shiftleft(1L, cast(node & 63 as int))")
    parts = nodes.select(F.shiftright(place, 6).alias("word"), bit.alias("bit")).groupBy("word").agg(F.bit_or("bit").alias("bits"))
    found = np.zeros(FILTER_BITS >> 6, dtype=np.int64)
    for row in parts.toLocalIterator():
        found[row.word] = row.bits
    return found


def _shingle_sets(docs: DataFrame, asked: np.ndarray) -> DataFrame:
    """``doc_id, node, shingles`` with the whole set as packed sorted 6-byte values.

    Sets that ``asked``, a node filter, rules out are left out early; a few others stay.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, data, bounds in words.slices(batch.column("text")):
                shingles, first = _slice_sets(data, bounds)
                packed = shingles.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6].tobytes()
                nodes = _node_ids(shingles, first)
                keep = np.flatnonzero((asked[(nodes & (FILTER_BITS - 1)) >> 6] >> (nodes & 63)) & 1)
                sets = [packed[6 * first[i] : 6 * first[i + 1]] for i in keep.tolist()]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[a:b].take(pa.array(keep)), pa.array(nodes[keep]), pa.array(sets, pa.binary())],
                    ["doc_id", "node", "shingles"],
                )

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(
        run, "doc_id bigint, node bigint, shingles binary"
    )


def _unpack(packed: bytes) -> np.ndarray:
    wide = np.zeros((len(packed) // 6, 8), dtype=np.uint8)
    wide[:, :6] = np.frombuffer(packed, dtype=np.uint8).reshape(-1, 6)
    return wide.view("<u8").ravel()


def _band_signatures(shingles: np.ndarray, first: np.ndarray, rows: np.ndarray, band: int, groups: int):
    """Signatures of the sets ``rows`` for one band, and the row of each signature."""
    sizes = np.diff(first)[rows]
    at = np.repeat(first[rows] - np.concatenate([[0], np.cumsum(sizes)[:-1]]), sizes) + np.arange(sizes.sum())
    values, owner = shingles[at], np.repeat(np.arange(len(rows)), sizes)
    seed = np.uint64((band + 1) * 0x632BE59BD9B4E019 % (1 << 64))
    if not groups:  # small sets: the first shingles in hash order, enough to share one
        place = np.arange(len(at)) - np.repeat(np.concatenate([[0], np.cumsum(sizes)[:-1]]), sizes)
        keep = place < np.repeat(sizes - (3 * sizes + 3) // 4 + 1, sizes)
        return words.mix(values[keep] ^ seed), rows[owner[keep]]
    parts = 3 * groups
    # Shingles are sorted, so each part of the domain is a run of a set's shingles.
    part = ((values >> np.uint64(16)) * np.uint64(parts)) >> np.uint64(32)
    cell = owner * parts + part.astype(np.int64)
    begins = np.flatnonzero(np.concatenate([[True], cell[1:] != cell[:-1]]))
    sums = np.zeros(len(rows) * parts, dtype=np.uint64)
    sums[cell[begins]] = np.add.reduceat(words.mix(values ^ seed), begins)
    sums = sums.reshape(-1, 3)
    label = np.tile(np.arange(groups, dtype=np.uint64), len(rows))
    out, owners = [], []
    for left_out in range(3):
        rest = sums[:, (left_out + 1) % 3] * np.uint64(3) + sums[:, (left_out + 2) % 3]
        some = np.flatnonzero(rest)
        out.append(words.mix(rest[some] + seed * (label[some] * np.uint64(3) + np.uint64(left_out + 1))))
        owners.append(rows[some // groups])
    return np.concatenate(out), np.concatenate(owners)


def _signatures(shingles: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    sizes = np.diff(first)
    lows, groups = _bands(int(sizes.max(initial=0)))
    band = np.searchsorted(lows, sizes, side="right") - 1
    below = np.searchsorted(lows, (3 * sizes + 3) // 4, side="right") - 1  # of the smallest partner
    found = [(np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64))]
    for k in range(len(groups)):
        rows = np.flatnonzero((sizes > 0) & (below <= k) & (k <= band))
        if len(rows):
            found.append(_band_signatures(shingles, first, rows, k, int(groups[k])))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def shared_signatures(docs: DataFrame, ranges: int) -> DataFrame:
    """The distinct nodes of every signature that at least two have: ``part, nodes, sizes, paired``.

    A part packs the members of many signatures, how many each has, and whether its members
    are paired first. ``ranges`` is the number of signature ranges, each handled by one task.
    """

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = []
            for _, _, data, bounds in words.slices(batch.column("text")):
                shingles, first = _slice_sets(data, bounds)
                marks, owner = _signatures(shingles, first)
                held.append((marks, _node_ids(shingles, first)[owner]))
            if not held:
                continue
            marks, nodes = (np.concatenate(x) for x in zip(*held, strict=True))
            order = np.argsort(marks)
            marks, nodes = marks[order], nodes[order]
            cuts = np.searchsorted(marks, [np.uint64((k << 64) // ranges) for k in range(ranges)]).tolist() + [len(marks)]
            filled = [k for k in range(ranges) if cuts[k] < cuts[k + 1]]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(filled, pa.int32()),
                    pa.array([_pack(marks[cuts[k] : cuts[k + 1]] * np.uint64(ranges), nodes[cuts[k] : cuts[k + 1]]) for k in filled], pa.binary()),
                ],
                ["range", "block"],
            )

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_range: dict[int, list[bytes]] = {}
        for batch in batches:
            for k, block in zip(batch.column("range").to_pylist(), batch.column("block").to_pylist(), strict=True):
                by_range.setdefault(k, []).append(block)
        for k in list(by_range):
            nodes, sizes, paired = _members(b"".join(by_range.pop(k)))
            ends = np.cumsum(sizes)
            cuts = [0, *(np.flatnonzero(np.diff(ends // PART_NODES)) + 1).tolist(), len(sizes)]
            for i, (low, high) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
                if low < high:
                    yield _part(k << 32 | i, nodes[ends[low] - sizes[low] : ends[high - 1]], sizes[low:high], paired[low:high])

    return (
        docs.select("text")
        .mapInArrow(sign, "range int, block binary")
        .repartition(ranges, "range")
        .mapInArrow(link, _PARTS)
    )


def _pack(marks: np.ndarray, nodes: np.ndarray) -> bytes:
    """The upper four bytes of each signature's place in its range, then its node."""
    out = np.empty((len(marks), 12), dtype=np.uint8)
    out[:, :4] = marks.astype(">u8").view(np.uint8).reshape(-1, 8)[:, :4]
    out[:, 4:] = nodes.astype("<i8").view(np.uint8).reshape(-1, 8)
    return out.tobytes()


def _members(block: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct nodes of each signature that has two or more, their number, and which are paired first."""
    raw = np.frombuffer(block, dtype=np.uint8).reshape(-1, 12)
    marks = np.ascontiguousarray(raw[:, :4]).view(">u4").ravel().astype(np.uint64)
    order = np.argsort(marks)
    marks = marks[order]
    shared = np.zeros(len(marks) + 1, dtype=bool)
    shared[1:-1] = marks[1:] == marks[:-1]
    keep = shared[1:] | shared[:-1]
    marks, order = marks[keep], order[keep]
    nodes = np.ascontiguousarray(raw[order, 4:]).view("<i8").ravel()
    order = np.lexsort((nodes, marks))
    m, n = marks[order], nodes[order]
    new = np.concatenate([[True], (m[1:] != m[:-1]) | (n[1:] != n[:-1])]) if len(m) else np.zeros(0, dtype=bool)
    m, n = m[new], n[new]
    heads = np.flatnonzero(np.concatenate([[True], m[1:] != m[:-1]])) if len(m) else np.zeros(0, dtype=np.int64)
    sizes = np.diff(np.concatenate([heads, [len(m)]])) if len(m) else heads
    return n[np.repeat(sizes > 1, sizes)], sizes[sizes > 1], m[heads][sizes > 1] % np.uint64(PAIRED) == 0


_PARTS = "part bigint, nodes binary, sizes binary, paired binary"


def _part(part: int, nodes: np.ndarray, sizes: np.ndarray, paired: np.ndarray) -> pa.RecordBatch:
    packed = [pa.array([x.astype(kind).tobytes()], pa.binary()) for x, kind in ((nodes, "<i8"), (sizes, "<i8"), (paired, "?"))]
    return pa.RecordBatch.from_arrays([pa.array([part], pa.int64()), *packed], ["part", "nodes", "sizes", "paired"])


def _numbers(packed: pa.Scalar) -> np.ndarray:
    return np.frombuffer(packed.as_buffer(), "<i8")


def _distinct_pairs(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    a, b = np.minimum(a, b), np.maximum(a, b)
    order = np.lexsort((b, a))
    a, b = a[order], b[order]
    new = np.concatenate([[True], (a[1:] != a[:-1]) | (b[1:] != b[:-1])]) if len(a) else np.zeros(0, dtype=bool)
    return a[new], b[new]


def first_pairs(parts: DataFrame) -> DataFrame:
    """Distinct pairs ``a < b``: each node with the first and the nearest node before it.

    Nodes have a fixed order, so the members of a group mostly meet the same first node.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for nodes, sizes, paired in zip(*(batch.column(c) for c in ("nodes", "sizes", "paired")), strict=True):
                nodes, sizes, paired = _numbers(nodes), _numbers(sizes), np.frombuffer(paired.as_buffer(), "?")
                head = np.repeat(np.cumsum(sizes) - sizes, sizes)
                rest = np.flatnonzero((np.arange(len(nodes)) != head) & np.repeat(paired, sizes))
                rest = rest[np.argsort(nodes[rest], kind="stable")]
                node, first, nearest = nodes[rest], nodes[head[rest]], nodes[rest - 1]
                begins = np.flatnonzero(np.concatenate([[True], node[1:] != node[:-1]])) if len(node) else rest
                if len(begins):
                    columns = node[begins], np.minimum.reduceat(first, begins), np.maximum.reduceat(nearest, begins)
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["b", "first", "nearest"])

    met = parts.mapInArrow(run, "b bigint, first bigint, nearest bigint").groupBy("b").agg(
        F.min("first").alias("first"), F.max("nearest").alias("nearest")
    )
    return met.select(F.explode(F.array_distinct(F.array("first", "nearest"))).alias("a"), "b")


def _asked_nodes(parts: DataFrame) -> DataFrame:
    """The distinct nodes of all parts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(np.unique(np.concatenate([_numbers(x) for x in batch.column("nodes")])))], ["node"])

    return parts.mapInArrow(run, "node bigint").distinct()


def _labels_of_parts(parts: DataFrame, labels: DataFrame) -> DataFrame:
    """``part, nodes`` and packed ``component, size, sketch`` of the nodes of each part.

    ``labels`` holds ``node, component, size, sketch``; nodes without a label are their own
    component. Parts ask for labels in packed lists, one for each bucket of nodes.
    """
    buckets = labels.count() // BUCKET_NODES + 1

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, packed in zip(batch.column("part").to_pylist(), batch.column("nodes"), strict=True):
                nodes = np.unique(_numbers(packed))
                bucket = nodes % buckets
                filled = np.unique(bucket).tolist()
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(filled, pa.int64()), pa.array([part] * len(filled), pa.int64()),
                        pa.array([nodes[bucket == k].tobytes() for k in filled], pa.binary()),
                    ],
                    ["bucket", "part", "nodes"],
                )

    def tell(asked: pa.Table, known: pa.Table) -> pa.Table:
        order = np.argsort(known["node"].to_numpy())
        node, component, size = (known[c].to_numpy()[order] for c in ("node", "component", "size"))
        sketch = np.frombuffer(b"".join(known["sketch"].to_pylist()), f"V{SKETCH_BITS // 8}") if len(order) and known["sketch"].null_count == 0 else None
        out = []
        for packed in asked["nodes"]:
            nodes = _numbers(packed)
            at = np.minimum(np.searchsorted(node, nodes), max(len(node) - 1, 0))
            hit = node[at] == nodes if len(node) else np.zeros(len(nodes), dtype=bool)
            found = np.where(hit, component[at], nodes) if len(node) else nodes
            sizes = size[at].astype("<i8") if sketch is not None else nodes[:0]
            marks = sketch[order[at]] if sketch is not None else nodes[:0]
            out.append([x.tobytes() for x in (found.astype("<i8"), sizes, marks)])
        columns = [pa.array([row[i] for row in out], pa.binary()) for i in range(3)]
        return pa.table([asked["part"], asked["nodes"], *columns], names=["part", "nodes", "component", "size", "sketch"])

    asked = parts.mapInArrow(ask, "bucket bigint, part bigint, nodes binary")
    placed = labels.withColumn("bucket", F.pmod("node", F.lit(buckets)))
    return asked.groupBy("bucket").cogroup(placed.groupBy("bucket")).applyInArrow(
        tell, "part bigint, nodes binary, component binary, size binary, sketch binary"
    )


def _unpacked(told: pa.Table, *columns: str) -> list[np.ndarray]:
    """The nodes of a part in ascending order, and number columns in that order."""
    nodes, *rest = (np.frombuffer(b"".join(told[c].to_pylist()), "<i8") for c in ("nodes", *columns))
    order = np.argsort(nodes)
    return [nodes[order], *(x[order] for x in rest)]


def _sketches(sets: DataFrame) -> DataFrame:
    """``node, size, sketch``: for each of the sketch's bits, whether an odd number of shingles fall on it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_unpack(x.as_buffer()) for x in batch.column("shingles")]
            odd = [np.bincount((x % np.uint64(SKETCH_BITS)).astype(np.int64), minlength=SKETCH_BITS) & 1 for x in found]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("node"),
                    pa.array([len(x) for x in found], pa.int64()),
                    pa.array([np.packbits(x.astype(np.uint8)).tobytes() for x in odd], pa.binary()),
                ],
                ["node", "size", "sketch"],
            )

    return sets.mapInArrow(run, "node bigint, size bigint, sketch binary")


def _still_open(nodes: np.ndarray, sizes: np.ndarray, component: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The signatures whose members are in several components, equal ones once."""
    nodes, component, sizes = nodes.astype(np.int64), component.astype(np.int64), sizes[sizes > 0]
    if not len(sizes):
        return nodes, sizes
    begins = np.cumsum(sizes) - sizes
    several = np.minimum.reduceat(component, begins) != np.maximum.reduceat(component, begins)
    same = np.add.reduceat(words.mix(nodes.view(np.uint64)), begins) ^ sizes.astype(np.uint64)
    first = np.zeros(len(sizes), dtype=bool)
    first[np.unique(same, return_index=True)[1]] = True
    keep = several & first
    return nodes[np.repeat(keep, sizes)], sizes[keep]


def _open_parts(parts: DataFrame, roots: DataFrame) -> DataFrame:
    """The signatures that the first pass leaves in several components."""

    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        known, component = _unpacked(right, "component")
        out = []
        for part, nodes, sizes in zip(left["part"].to_pylist(), map(_numbers, left["nodes"]), map(_numbers, left["sizes"]), strict=True):
            nodes, sizes = _still_open(nodes, sizes, component[np.searchsorted(known, nodes)])
            if len(nodes):
                out.append(_part(part, nodes, sizes, sizes[:0]))
        return pa.Table.from_batches(out, _part(0, nodes[:0], sizes[:0], sizes[:0]).schema)

    labels = roots.select("node", "component", F.lit(0).cast("bigint").alias("size"), F.lit(None).cast("binary").alias("sketch"))
    told = _labels_of_parts(parts, labels)
    return parts.groupBy("part").cogroup(told.groupBy("part")).applyInArrow(run, _PARTS)


def _regrouped(parts: DataFrame) -> DataFrame:
    """Open signatures dealt anew by their first member, equal ones once.

    The signatures of a group of similar texts mostly begin with the same node. Together, they
    name each pair to compare once, not once in every part. ``slices`` keeps the parts bounded
    even if all signatures begin alike.
    """
    members = parts.agg(F.sum(F.octet_length("nodes"))).first()[0] or 0
    slices = members // 8 // OPEN_NODES + 1

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, nodes, sizes in zip(batch.column("part").to_pylist(), batch.column("nodes"), batch.column("sizes"), strict=True):
                nodes, sizes = _numbers(nodes), _numbers(sizes)
                head = words.mix(nodes[np.cumsum(sizes) - sizes].view(np.uint64)) % np.uint64(HEAD_RANGES)
                for k in np.unique(head).tolist():
                    keep = head == k
                    yield _part(k * slices + (part >> 32) % slices, nodes[np.repeat(keep, sizes)], sizes[keep], sizes[:0])

    def merge(met: pa.Table) -> pa.Table:
        nodes, sizes = (np.frombuffer(b"".join(met[c].to_pylist()), "<i8") for c in ("nodes", "sizes"))
        begins = np.cumsum(sizes) - sizes
        same = np.add.reduceat(words.mix(nodes.view(np.uint64)), begins) ^ sizes.astype(np.uint64)
        keep = np.zeros(len(sizes), dtype=bool)
        keep[np.unique(same, return_index=True)[1]] = True
        return pa.Table.from_batches([_part(met["part"][0].as_py(), nodes[np.repeat(keep, sizes)], sizes[keep], sizes[:0])])

    return parts.mapInArrow(deal, _PARTS).groupBy("part").applyInArrow(merge, _PARTS)


def _compare_heads(parts: DataFrame, labels: DataFrame, heads: int, percent: int) -> DataFrame:
    """Compare up to ``heads`` members of each signature with the others of other components.

    Returns rows ``a, b`` for pairs that may link, and rows ``part, nodes, sizes`` with the
    signatures that have more to compare. ``labels`` holds ``node, component, size, sketch``.
    """

    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        known, component, size = _unpacked(right, "component", "size")
        order = np.argsort(np.frombuffer(b"".join(right["nodes"].to_pylist()), "<i8"))
        sketch = np.frombuffer(b"".join(right["sketch"].to_pylist()), np.uint64).reshape(-1, SKETCH_BITS // 64)[order]
        a, b, out = [], [], []
        for part, nodes, sizes in zip(left["part"].to_pylist(), map(_numbers, left["nodes"]), map(_numbers, left["sizes"]), strict=True):
            nodes, sizes = _still_open(nodes, sizes, component[np.searchsorted(known, nodes)])
            at, rest = np.searchsorted(known, nodes), []
            for own in np.split(at, np.cumsum(sizes)[:-1]) if len(sizes) else []:
                # Members of small components first: the rest is one component the sooner.
                _, which, count = np.unique(component[own], return_inverse=True, return_counts=True)
                own = own[np.lexsort((which, count[which]))]
                for k, head in enumerate(own[:heads].tolist()):
                    others = own[k + 1 :]
                    others = others[component[others] != component[head]]
                    differ = np.bitwise_count(sketch[others] ^ sketch[head]).sum(axis=1, dtype=np.int64)
                    least = np.maximum(differ, np.abs(size[others] - size[head]))
                    others = others[(100 + percent) * least <= (100 - percent) * (size[others] + size[head])]
                    a.append(np.full(len(others), known[head]))
                    b.append(known[others])
                rest.append(own[heads:])
            left_at = np.concatenate([np.zeros(0, dtype=np.int64), *rest])
            nodes, sizes = _still_open(known[left_at], np.array([len(x) for x in rest], dtype=np.int64), component[left_at])
            if len(nodes):
                out.append(_part(part, nodes, sizes, sizes[:0]))
        none = np.zeros(0, dtype=np.int64)
        low, high = _distinct_pairs(np.concatenate([none, *a]), np.concatenate([none, *b]))
        pairs = pa.table({"a": low, "b": high})
        more = pa.Table.from_batches(out, _part(0, none, none, none).schema)
        return pa.concat_tables([pairs, more], promote_options="default")

    told = _labels_of_parts(parts, labels)
    return parts.groupBy("part").cogroup(told.groupBy("part")).applyInArrow(run, f"a bigint, b bigint, {_PARTS}")


def _verified(pairs: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets reach the similarity."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            last, one = None, np.zeros(0, dtype=np.uint64)
            for i, (x, y) in enumerate(zip(batch.column("set_a"), batch.column("set_b"), strict=True)):
                small, large = sorted((len(x.as_buffer()) // 6, len(y.as_buffer()) // 6))
                if 100 * small < percent * large:
                    continue
                packed = x.as_buffer()
                if last is None or not packed.equals(last):
                    last, one = packed, _unpack(packed)
                both = np.concatenate([one, _unpack(y.as_buffer())])
                both.sort()
                common = int(np.count_nonzero(both[1:] == both[:-1]))
                if 100 * common >= percent * (small + large - common):
                    keep.append(i)
            yield batch.select(["a", "b"]).take(pa.array(keep, pa.int64()))

    return pairs.mapInArrow(check, "a bigint, b bigint")


def near_duplicate_components(docs: DataFrame, percent: int = 75) -> DataFrame:
    """Group documents that are connected by links of at least ``percent`` similarity.

    Takes ``doc_id`` and ``text``; other columns are ignored. Returns one row per document:
    ``doc_id, n_shingles, component_id``, the smallest doc_id reachable by links. A null or
    wordless text has no shingles and is its own component. Copies of a row give equal
    rows. A row without a doc_id takes the component of its equal texts, else null.
    ``percent`` must be 75 or more, the similarity for which the signatures are laid out.
    """
    if not 75 <= percent <= 100:
        raise ValueError("percent must be between 75 and 100")
    ranges = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    info = shingle_nodes(docs).checkpoint()
    parts = shared_signatures(docs, ranges).checkpoint()
    pairs = first_pairs(parts).checkpoint()
    holders = info.where("node <> 0").groupBy("node").agg(F.min("doc_id").alias("doc_id"))

    def sets_of(asked: DataFrame) -> DataFrame:
        return (
            _shingle_sets(docs, _node_filter(asked))
            .join(holders.join(asked, "node", "left_semi"), ["doc_id", "node"], "left_semi")
            .select("node", "shingles")
        )

    def links_of(pairs: DataFrame, sets: DataFrame) -> DataFrame:
        first = sets.select(F.col("node").alias("a"), F.col("shingles").alias("set_a"))
        second = sets.select(F.col("node").alias("b"), F.col("shingles").alias("set_b"))
        return _verified(pairs.join(second, "b").join(first, "a"), percent)

    roots = components(links_of(pairs, sets_of(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct())))
    parts = _regrouped(_open_parts(parts, roots).checkpoint()).checkpoint()
    if not parts.isEmpty():
        sets = sets_of(_asked_nodes(parts)).dropDuplicates(["node"]).checkpoint()
        sketches = _sketches(sets).checkpoint()
    heads = 8
    while not parts.isEmpty():
        labels = sketches.join(roots, "node", "left").withColumn("component", F.coalesce("component", "node"))
        found = _compare_heads(parts, labels, heads, percent).checkpoint()
        links = links_of(found.where("a is not null").select("a", "b").distinct(), sets).checkpoint()
        if not links.isEmpty():
            roots = components(roots.select(F.col("node").alias("a"), F.col("component").alias("b")).union(links))
        parts = found.where("part is not null").select("part", "nodes", "sizes", "paired")
        heads *= 4
    classes = holders.join(roots, "node", "left").select(
        "node", "doc_id", F.coalesce("component", "node").alias("component")
    )
    smallest = classes.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    member = classes.join(smallest, "component").select("node", "component_id")
    return info.join(member, "node", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )
