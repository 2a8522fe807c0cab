"""Short codes for vectors: each part of a vector becomes the number of its nearest codebook entry.

Codebooks are fitted in rounds, in whole numbers throughout, so the result does not
depend on how rows are spread. Parts that lie close together on a Hilbert curve share a
block. A block's bounding box rules out most entries for all its parts at once; where one
entry is left, the block's stored sum is all that a round needs.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revload.llm.common import sized, stored
from revload.llm.vectors import matrix, sound_vectors
from revload.sources.layers import cut_lineage

#: Parts of a block, and vectors that are put in order at a time.
BLOCK, VECTORS_AT_ONCE = 64, 8192
SCALE = 4096
#: Larger components could make squared distances overflow.
LARGEST = 1 << 27


def whole_numbers(vectors: np.ndarray) -> np.ndarray:
    """Components times ``SCALE``, rounded down."""
    scaled = np.floor(vectors * SCALE)
    if scaled.size and np.abs(scaled).max() > LARGEST:
        raise ValueError(f"vector components must lie between {-LARGEST // SCALE} and {LARGEST // SCALE}")
    return scaled.astype(np.int64)


def hilbert_order(points: np.ndarray) -> np.ndarray:
    """The order of ``points`` along a Hilbert curve through their bounding box."""
    width = min(points.shape[1], 21)  # further components would get too few bits to matter
    bits = 63 // width
    low, high = points.min(axis=0), points.max(axis=0)
    grid = ((points - low) * ((1 << bits) - 1) // np.maximum(high - low, 1))[:, :width].astype(np.uint64)
    x = list(grid.T.copy())
    for k in reversed(range(1, bits)):
        bit, below = np.uint64(1 << k), np.uint64((1 << k) - 1)
        for i in range(width):
            # A set bit mirrors the lower bits of the first axis, a clear one swaps them with this axis.
            mirrored = (x[i] & bit) != 0
            swapped = np.where(mirrored, 0, (x[0] ^ x[i]) & below)
            x[0] ^= np.where(mirrored, below, swapped)
            x[i] ^= swapped
    for i in range(1, width):
        x[i] ^= x[i - 1]
    turn = np.zeros(len(points), np.uint64)
    for k in reversed(range(1, bits)):
        turn ^= np.where((x[-1] & np.uint64(1 << k)) != 0, np.uint64((1 << k) - 1), np.uint64(0))
    key = np.zeros(len(points), np.uint64)
    for k in reversed(range(bits)):
        for axis in x:
            key = (key << np.uint64(1)) | (((axis ^ turn) >> np.uint64(k)) & np.uint64(1))
    return np.argsort(key, kind="stable")


class Blocks:
    """Parts in flat order, cut at ``cuts``, with the bounding box and sum of every block."""

    def __init__(self, values: np.ndarray, cuts: np.ndarray, boxes: tuple[np.ndarray, np.ndarray, np.ndarray] | None = None) -> None:
        self.values, self.cuts = values, cuts
        self.low, self.high, self.sums = boxes or (f.reduceat(values, cuts[:-1]) for f in (np.minimum, np.maximum, np.add))

    def shortlists(self, entries: np.ndarray) -> np.ndarray:
        """Which entries can be the nearest to some part of each block.

        An entry is out if even the box's nearest corner is farther from it than
        the farthest corner is from another entry.
        """
        below, above = self.low[:, None] - entries, entries - self.high[:, None]
        least = (np.maximum(np.maximum(below, above), 0) ** 2).sum(axis=2)
        most = (np.maximum(np.abs(entries - self.low[:, None]), np.abs(entries - self.high[:, None])) ** 2).sum(axis=2)
        return least <= most.min(axis=1)[:, None]

    def nearest(self, entries: np.ndarray, first: int, last: int, listed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The entry nearest to each part ``first`` to ``last`` - 1, the lower of equals, and its squared distance."""
        off = self.values[first:last, None] - entries[listed]
        distances = np.einsum("pew,pew->pe", off, off)
        best = distances.argmin(axis=1)
        return listed[best], distances[np.arange(last - first), best]

    def totals(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How many parts each entry is nearest to, and their sum."""
        count, total = np.zeros(len(entries), np.int64), np.zeros(entries.shape, np.int64)
        short = self.shortlists(entries)
        alone, only = short.sum(axis=1) == 1, short.argmax(axis=1)
        np.add.at(count, only[alone], np.diff(self.cuts)[alone])
        np.add.at(total, only[alone], self.sums[alone])
        for b in np.flatnonzero(~alone):
            first, last = self.cuts[b], self.cuts[b + 1]
            chosen, _ = self.nearest(entries, first, last, np.flatnonzero(short[b]))
            np.add.at(count, chosen, 1)
            np.add.at(total, chosen, self.values[first:last])
        return count, total

    def codes(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest entry and squared distance of every part."""
        short = self.shortlists(entries)
        found = [self.nearest(entries, first, last, np.flatnonzero(listed))
                 for first, last, listed in zip(self.cuts[:-1], self.cuts[1:], short)]
        return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def _blocks(part: np.ndarray) -> tuple[Blocks, np.ndarray]:
    """The rows of ``part`` in blocks, and the row at each place."""
    order = hilbert_order(part)
    return Blocks(part[order], np.append(np.arange(0, len(part), BLOCK), len(part))), order


def _stored_blocks(vectors: DataFrame, length: int, parts: int) -> DataFrame:
    """A row for each block of each part position."""
    names, width = ["part", "flat", "low", "high", "sums"], length // parts

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, VECTORS_AT_ONCE):
                numbers = whole_numbers(matrix(batch.column(0).slice(at, VECTORS_AT_ONCE), length))
                for p in range(parts):
                    blocks, _ = _blocks(numbers[:, p * width:(p + 1) * width])
                    flat = pa.ListArray.from_arrays(pa.array(blocks.cuts * width, pa.int32()), pa.array(blocks.values.astype(np.int32).ravel()))
                    ends = pa.array(np.arange(len(blocks.cuts)) * width, pa.int32())
                    boxes = [pa.ListArray.from_arrays(ends, pa.array(x.ravel())) for x in (blocks.low, blocks.high, blocks.sums)]
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(flat), p, np.int32)), flat, *boxes], names)

    kinds = "part int, flat array<int>, low array<long>, high array<long>, sums array<long>"
    return stored(vectors.select("embedding").mapInArrow(cut, kinds), "blocks")


def _round(blocks: DataFrame, books: np.ndarray) -> np.ndarray:
    """The codebooks after one round; entries that are nearest to no part stay."""
    parts, entries, width = books.shape

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, total = np.zeros((parts, entries), np.int64), np.zeros(books.shape, np.int64)
        for batch in batches:
            of = batch.column(0).to_numpy()
            for p in np.unique(of):
                flat, *boxes = pa.Table.from_batches([batch]).filter(pa.array(of == p)).combine_chunks().columns[1:]
                flat, boxes = flat.chunk(0), tuple(matrix(b.chunk(0), width) for b in boxes)
                cuts = np.append(0, np.cumsum(flat.value_lengths().to_numpy())) // width
                n, s = Blocks(matrix(flat, width).astype(np.int64), cuts, boxes).totals(books[p])
                count[p] += n
                total[p] += s
        at = np.argwhere(count)
        sums = pa.ListArray.from_arrays(pa.array(np.arange(len(at) + 1) * width, pa.int32()), pa.array(total[count > 0].ravel()))
        yield pa.RecordBatch.from_arrays([pa.array(at[:, 0]), pa.array(at[:, 1]), pa.array(count[count > 0]), sums], ["part", "entry", "n", "sums"])

    found = (blocks.mapInArrow(added, "part long, entry long, n long, sums array<long>").groupBy("part", "entry")
             .agg(F.sum("n"), F.array(*[F.sum(F.col("sums")[i]) for i in range(width)])).collect())
    after = books.copy()
    for part, entry, n, sums in found:
        after[part, entry] = [s // n for s in sums]
    return after


def compress(table: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6) -> DataFrame:
    """``vec_id``, ``label``, ``code``, ``error``, ``label_error`` and ``codebooks_sha256`` of every usable vector.

    Vectors are cut into ``parts`` equal pieces of whole numbers (see ``whole_numbers``). The
    codebook of a piece starts as that piece of the vectors with the smallest ``vec_id``, fewer
    than ``entries`` if there are fewer vectors. ``code`` has two hex digits for each piece,
    ``error`` is the squared distance from the coded vector, ``label_error`` its sum over rows of the
    same ``label`` (null is one). Null vectors and those with null or non-finite components have no
    row, nor have vectors of another length than the first. Repeated rows count and return each.
    """
    vectors, length = sound_vectors(table, "label")
    if length % parts:
        raise ValueError(f"vectors of {length} components can't be cut into {parts} equal parts")
    first = vectors.orderBy(F.col("vec_id").asc_nulls_last(), "embedding").limit(entries).select("embedding").collect()
    width = length // parts
    books = whole_numbers(np.array([r[0] for r in first], np.float64).reshape(len(first), parts, width)).swapaxes(0, 1)
    if length:
        blocks = _stored_blocks(vectors, length, parts)
        for _ in range(rounds):
            before, books = books, _round(blocks, books)
            if np.array_equal(before, books):
                break  # further rounds would repeat this one
    digest = sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, VECTORS_AT_ONCE):
                batch = whole.slice(at, VECTORS_AT_ONCE)
                numbers = whole_numbers(matrix(batch.column(2), length))
                codes, error = np.empty((len(numbers), parts), np.uint8), np.zeros(len(numbers), np.int64)
                for p in range(parts):
                    part, order = _blocks(numbers[:, p * width:(p + 1) * width])
                    codes[order, p], distance = part.codes(books[p])
                    error[order] += distance
                yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array([c.tobytes().hex() for c in codes]), pa.array(error)],
                                                 ["vec_id", "label", "code", "error"])

    kinds = {f.name: f.dataType.simpleString() for f in table.schema}
    result = cut_lineage(vectors.select("vec_id", "label", "embedding").mapInArrow(
        coded, f"vec_id {kinds['vec_id']}, label {kinds['label']}, code string, error long"))
    labels = result.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return (result.join(sized(labels), F.expr("label <=> of_label"))
            .select("vec_id", "label", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")))
