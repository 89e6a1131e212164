"""Compressing vectors by product quantization with codebooks from dual-tree Lloyd rounds.

Vectors are cut into parts, and every part is replaced by the number of the
nearest entry in a codebook of its position.  In each round a tree over the
parts of a block of vectors meets a tree over the entries: bounds on the
distances between two nodes drop most pairs of them, a node for which a single
entry is left is assigned as a whole with its stored sums, and only the leaves
that stay uncertain compare parts with entries.

All values are whole numbers.  They are held in doubles, which are exact within
the bound that is checked when vectors are read.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postwave.llm.text import stored
from postwave.sources.tables import read_table

SCALE = 1024
PARTS = 4
ENTRIES = 256
ROUNDS = 4
# Parts in a leaf of their tree, about.
LEAF = 32
# Vectors are kept in blocks of at most so many values.
BLOCK_VALUES = 4_000_000


class Tree:
    """Points in an order in which every node of a level is a run, with the corners of each node's box."""

    def __init__(self, points: np.ndarray, depth: int, order: np.ndarray | None = None):
        self.depth = depth
        self.order = self._split(points) if order is None else order
        self.points = points[self.order]
        self.low = [np.minimum.reduceat(self.points, self.bounds(level)[:-1]) for level in range(depth + 1)]
        self.high = [np.maximum.reduceat(self.points, self.bounds(level)[:-1]) for level in range(depth + 1)]

    def bounds(self, level: int) -> np.ndarray:
        """Where the nodes of ``level`` begin and end; those of the next level halve them."""
        return np.arange(2**level + 1) * len(self.points) // 2**level

    def _split(self, points: np.ndarray) -> np.ndarray:
        """Halve every node along the dimension in which it is widest."""
        self.points, order = points, np.arange(len(points))
        for level in range(self.depth):
            bounds = self.bounds(level)
            spread = np.maximum.reduceat(points[order], bounds[:-1]) - np.minimum.reduceat(points[order], bounds[:-1])
            node = np.repeat(np.arange(2**level), np.diff(bounds))
            order = order[np.lexsort((points[order, spread.argmax(1)[node]], node))]
        return order


def _part_depth(count: int) -> int:
    return max(0, int(np.log2(max(1, count / LEAF))))


def _entry_tree(entries: np.ndarray) -> Tree:
    """A tree whose leaves are single entries; copies of the first one, which never win a tie, fill it up."""
    depth = int(np.ceil(np.log2(len(entries))))
    return Tree(np.concatenate([entries, np.repeat(entries[:1], 2**depth - len(entries), 0)]), depth)


def nearest(parts: Tree, entries: Tree) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of every part, the lowest number of equally near ones, and the sums of parts by entry.

    Both are in the order of ``parts``; the last column of the sums is the number of parts.
    """
    count = len(entries.points)
    found = np.full(len(parts.points), -1)
    sums = np.zeros((count, parts.points.shape[1] + 1))
    upto = np.zeros((len(parts.points) + 1, sums.shape[1]))
    np.cumsum(np.concatenate([parts.points, np.ones((len(parts.points), 1))], 1), 0, out=upto[1:])

    nodes, rivals, level = np.zeros(1, int), np.zeros(1, int), 0
    for step in range(max(parts.depth, -(-entries.depth // 2)) + 1):
        here = min(step, parts.depth)
        next_level = min(2 * step, entries.depth)
        if step and here == step:
            nodes, rivals = np.repeat(nodes * 2, 2) + np.tile([0, 1], len(nodes)), np.repeat(rivals, 2)
        width = 2 ** (next_level - level)
        nodes, rivals = np.repeat(nodes, width), (rivals[:, None] * width + np.arange(width)).ravel()
        level = next_level
        # A stable sort keeps the pairs of a node together.
        order = np.argsort(nodes, kind="stable")
        nodes, rivals = nodes[order], rivals[order]

        low, high = parts.low[here][nodes], parts.high[here][nodes]
        e_low, e_high = entries.low[level][rivals], entries.high[level][rivals]
        gap = np.maximum(0, np.maximum(e_low - high, low - e_high))
        reach = np.maximum(high - e_low, e_high - low)
        least, most = (gap**2).sum(1), (reach**2).sum(1)
        starts = np.flatnonzero(np.diff(nodes, prepend=-1))
        sizes = np.diff(np.append(starts, len(nodes)))
        keep = least <= np.repeat(np.minimum.reduceat(most, starts), sizes)
        if level == entries.depth:
            # Of single entries, those go that are farther than a good one from every point of the box.
            best = np.lexsort((most, nodes))[starts]
            good = np.repeat(e_low[best], sizes, 0)
            away = e_low - good
            keep &= (good**2 - e_low**2 + 2 * np.maximum(low * away, high * away)).sum(1) >= 0
        nodes, rivals = nodes[keep], rivals[keep]

        if level == entries.depth:
            alone = np.bincount(nodes, minlength=2**here)[nodes] == 1
            bounds = parts.bounds(here)
            for node, rival in zip(nodes[alone].tolist(), entries.order[rivals[alone]].tolist(), strict=True):
                found[bounds[node]:bounds[node + 1]] = rival
                sums[rival] += upto[bounds[node + 1]] - upto[bounds[node]]
            nodes, rivals = nodes[~alone], rivals[~alone]
        if not len(nodes):
            return found, sums

    bounds, by_number = parts.bounds(parts.depth), entries.points[np.argsort(entries.order)]
    uncertain = found < 0
    starts = np.flatnonzero(np.diff(nodes, prepend=-1))
    for start, end in zip(starts.tolist(), [*starts[1:].tolist(), len(nodes)], strict=True):
        first, last = bounds[nodes[start]], bounds[nodes[start] + 1]
        numbers = np.sort(entries.order[rivals[start:end]])
        candidates = by_number[numbers]
        found[first:last] = numbers[((candidates**2).sum(1) - 2 * parts.points[first:last] @ candidates.T).argmin(1)]
    np.add.at(sums, found[uncertain], np.diff(upto, axis=0)[uncertain])
    return found, sums


def is_whole(vector: Column) -> Column:
    """Whether ``vector`` and all its components are there and finite."""
    return F.coalesce(vector.isNotNull() & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))), F.lit(False))


def _numbers(vectors: pa.Array) -> np.ndarray:
    """The vectors' components times SCALE, rounded down, one row per vector."""
    lengths = pc.unique(pc.list_value_length(vectors)).to_pylist()
    if len(lengths) > 1 or lengths[0] == 0 or lengths[0] % PARTS:
        raise ValueError(f"vectors must have one length, a multiple of {PARTS}; found {sorted(lengths)[:9]}")
    values = np.floor(SCALE * vectors.flatten().to_numpy(zero_copy_only=False).astype("float64")).reshape(len(vectors), -1)
    if np.abs(values).max() ** 2 * 4 * values.shape[1] >= 2**53:
        raise ValueError("vectors have components that are too large to be compared exactly")
    return values


def _blocks(kept: DataFrame) -> DataFrame:
    """The vectors in blocks, with the order of each block's parts in their trees."""
    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = 0
            while start < len(batch):
                size = max(1, BLOCK_VALUES // max(1, len(batch["vector"][start])))
                part = batch.slice(start, size)
                values = _numbers(part["vector"])
                orders = [Tree(points, _part_depth(len(points))).order for points in np.split(values, PARTS, 1)]
                ends = pa.array([0, len(part)], pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [pa.ListArray.from_arrays(ends, part["id"]), pa.ListArray.from_arrays(ends, part["label"]),
                     pa.array([values.astype("int32").tobytes()]), pa.array([np.stack(orders).astype("int32").tobytes()])],
                    ["ids", "labels", "numbers", "orders"])
                start += size

    ids, labels = (kept.schema[c].dataType.simpleString() for c in ("id", "label"))
    return stored(kept.mapInArrow(gather, f"ids array<{ids}>, labels array<{labels}>, numbers binary, orders binary"), "vector_blocks")


def _trees(numbers: bytes, orders: bytes, count: int) -> Iterator[Tree]:
    """The tree over each position's parts of one block."""
    values = np.frombuffer(numbers, "int32").reshape(count, -1).astype("float64")
    for points, order in zip(np.split(values, PARTS, 1), np.frombuffer(orders, "int32").reshape(PARTS, count), strict=True):
        yield Tree(points, _part_depth(count), order)


def _next_codebooks(blocks: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Replace every entry by the mean, rounded down, of the parts nearest to it; an entry without any stays."""
    shape = (*codebooks.shape[:2], codebooks.shape[2] + 1)

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = [_entry_tree(entries) for entries in codebooks]
        sums = np.zeros(shape)
        for batch in batches:
            for row in batch.to_pylist():
                for k, parts in enumerate(_trees(row["numbers"], row["orders"], row["count"])):
                    sums[k] += nearest(parts, trees[k])[1][:shape[1]]
        used = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(sums.ravel()[used].astype("int64"))], ["slot", "value"])

    sums = np.zeros(shape, "int64")
    # As many rows as the codebooks have values and entries.
    totals = (blocks.select("numbers", "orders", F.size("ids").alias("count")).mapInArrow(total, "slot long, value long")
              .groupBy("slot").agg(F.sum("value").alias("value")).toArrow())
    sums.ravel()[totals["slot"].to_numpy()] = totals["value"].to_numpy()
    counts = sums[:, :, -1:]
    return np.where(counts > 0, sums[:, :, :-1] // np.maximum(counts, 1), codebooks.astype("int64")).astype("float64")


def compress_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                     entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """A code for every whole vector, and the codebooks by part, entry and position.

    The rows have the id, the label, ``code`` (the number of an entry for each
    part) and ``error``, the squared distance between the vector and its code,
    in units of 1/SCALE.  Vectors that are null or hold a null, an infinity or a
    NaN are left out.  The codebooks start from the vectors with the smallest
    ids (of equal ids, the smallest vectors); with fewer vectors than
    ``entries`` they have as many entries as there are vectors.  Repeated rows
    count each.  Vectors of several lengths are an error.
    """
    kept = vectors.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector")).where(is_whole(F.col("vector")))
    first = kept.orderBy(F.col("id").asc_nulls_last(), "vector").limit(entries).select("vector").toArrow()["vector"].combine_chunks()
    codebooks = np.stack(np.split(_numbers(first), PARTS, 1)) if len(first) else np.zeros((PARTS, 0, 0))
    blocks = _blocks(kept)
    for _ in range(rounds if len(first) else 0):
        codebooks = _next_codebooks(blocks, codebooks)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = [_entry_tree(e) for e in codebooks if len(e)]
        for batch in batches:
            for i in range(len(batch)):
                ids, labels = batch["ids"][i].values, batch["labels"][i].values
                codes, errors = np.empty((len(ids), PARTS), "int32"), np.zeros(len(ids))
                for k, parts in enumerate(_trees(batch["numbers"][i].as_py(), batch["orders"][i].as_py(), len(ids))):
                    found, _ = nearest(parts, trees[k])
                    codes[parts.order, k] = found
                    errors[parts.order] += ((parts.points - codebooks[k][found])**2).sum(1)
                ends = pa.array(np.arange(len(ids) + 1) * PARTS, pa.int32())
                yield pa.RecordBatch.from_arrays([ids, labels, pa.ListArray.from_arrays(ends, pa.array(codes.ravel())),
                                                  pa.array(errors.astype("int64"))], ["id", "label", "code", "error"])

    kinds = {c: kept.schema[c].dataType.simpleString() for c in ("id", "label")}
    coded = blocks.mapInArrow(encode, f"id {kinds['id']}, label {kinds['label']}, code array<int>, error long")
    return coded.toDF(id_col, label_col, "code", "error"), codebooks.astype("int64")


def compressed_embeddings(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every embedding's code in hexadecimal digits, with its error and that of all vectors of its label."""
    coded, codebooks = compress_vectors(read_table(spark, table_dir, "embeddings"))
    coded = stored(coded, "vector_codes")
    labels = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    digits = F.array_join(F.transform("code", lambda c: F.lpad(F.lower(F.hex(c)), 2, "0")), "")
    digest = sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return coded.join(labels, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", digits.alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
