"""Nearest neighbours by largest inner product, with multiprobe p-stable hashing.

A table of hash functions cuts space into buckets: each projects a vector on a random
direction and numbers the slot in which it falls. A query visits not only its own
bucket but those around it, the likeliest first, until a neighbour as near as
the ones it looks for would be among the visited ones with a set probability. How near
these are, it learns from a bounded sample of the vectors. What the visits find is compared exactly.

Inner products turn into distances by one more component, which makes all
candidates equally long; a query has zero there.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revload.llm.common import sized
from revload.llm.vectors import matrix, sound_vectors
from revload.sources.layers import cut_lineage

#: Vectors that tell each query how near its neighbours are; they fit in a few megabytes.
SAMPLE = 4096
#: Vectors that a bucket holds on average. Its number of functions follows from it.
BUCKET = 1024
#: Vectors and queries of a bucket that meet in one task; crowded buckets are dealt over several.
VECTORS_AT_ONCE, QUERIES_AT_ONCE = 16_384, 4096
#: Slots are numbered from -SLOTS to SLOTS, two standard deviations wide; the outermost are open.
SLOTS = 2
_CELLS = np.arange(-SLOTS, SLOTS + 1)
_normal = np.vectorize(NormalDist().cdf, otypes=[float])


class Tables:
    """Hash functions fitted to a sample: directions, offsets and the spread along each direction."""

    def __init__(self, sample: np.ndarray, longest: float, total: int, tables: int, seed: int) -> None:
        rng, length = np.random.default_rng(seed), sample.shape[1] + 1
        self.functions = max(1, round(math.log2(max(2, total / BUCKET))))
        self.longest = longest
        # Directions at right angles don't repeat what another one tells.
        self.directions = np.concatenate([
            np.linalg.qr(rng.standard_normal((length, max(1, min(length, self.functions)))))[0].T for _ in range(tables)
            for _ in range(-(-self.functions // length))])[:tables * self.functions]
        across = self.candidates(sample) @ self.directions.T
        self.centre, self.spread = across.mean(axis=0), np.maximum(across.std(axis=0), 1e-9)
        self.shift = rng.random(len(self.directions))
        self.mixer = rng.integers(1, 1 << 62, (tables, self.functions), np.int64) * 2 + 1

    def candidates(self, vectors: np.ndarray) -> np.ndarray:
        """``vectors`` in units of the longest, with the component that makes them equally long."""
        scaled = vectors / self.longest
        return np.column_stack([scaled, np.sqrt(np.maximum(0, 1 - (scaled ** 2).sum(axis=1)))])

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """The bucket of each vector in each table."""
        places = (self.candidates(vectors) @ self.directions.T - self.centre) / (2 * self.spread) + self.shift
        cells = np.clip(np.floor(places), -SLOTS, SLOTS).astype(np.int64).reshape(len(vectors), *self.mixer.shape)
        return ((cells + SLOTS + 1) * self.mixer).sum(axis=2)

    def visits(self, query: np.ndarray, near: float, chance: float) -> np.ndarray:
        """The likeliest buckets of each table that hold a neighbour with cosine ``near`` with probability ``chance``."""
        along = self.directions[:, :-1] @ query
        # Beyond what it shares with the query, a neighbour scatters as all vectors do.
        middle = self.centre * (1 - near) + near * along
        scatter = self.spread * math.sqrt(max(1e-12, 1 - near * near))
        edges = self.centre[:, None] + (_CELLS[1:] - self.shift[:, None]) * 2 * self.spread[:, None]
        below = _normal((edges - middle[:, None]) / scatter[:, None])
        shares = np.diff(below, axis=1, prepend=0, append=1).reshape(*self.mixer.shape, len(_CELLS))
        found = []
        for share, mixer in zip(shares, self.mixer):
            odds, keys = np.ones(1), np.zeros(1, np.int64)
            for by_cell, factor in zip(share, mixer):
                odds = np.outer(odds, by_cell).ravel()
                keys = (keys[:, None] + (_CELLS + SLOTS + 1) * factor).ravel()
                order = np.argsort(-odds, kind="stable")
                # What is left out at each function is a small part of the chance to miss.
                enough = np.searchsorted(np.cumsum(odds[order]), odds.sum() - (1 - chance) / (8 * len(mixer))) + 1
                odds, keys = odds[order[:enough]], keys[order[:enough]]
            found.append(keys[:np.searchsorted(np.cumsum(odds), chance) + 1])
        return np.concatenate(found)


def best(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int,
         least: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query, vector and inner product of up to ``k`` best vectors a query, none clearly below ``least``."""
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    for at in range(0, len(queries), 256):
        some, names = queries[at:at + 256], query_ids[at:at + 256]
        rough = some @ vectors.T
        rough[names[:, None] == ids] = -np.inf
        # Rounding may hide ties, so whatever comes close is computed again, the same way for every vector.
        close = 1e-9 * np.abs(rough, where=np.isfinite(rough), out=np.zeros_like(rough)).max(axis=1, initial=0)
        limit = np.partition(rough, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(some), -np.inf)
        query, vector = np.nonzero((rough >= np.maximum(limit, least[at:at + 256])[:, None] - close[:, None]) & np.isfinite(rough))
        score = np.concatenate([np.zeros(0), *[(some[query[i:i + 65536]] * vectors[vector[i:i + 65536]]).sum(axis=1)
                                               for i in range(0, len(query), 65536)]])
        order = np.lexsort((ids[vector], -score, query))
        query, vector, score = query[order], vector[order], score[order]
        first = np.searchsorted(query, query)  # where the query's rows begin
        top = np.arange(len(query)) - first < k
        found.append((names[query[top]], ids[vector[top]], score[top]))
    return tuple(map(np.concatenate, zip(*found)))


_FOUND = "query_id long, vec_id long, score double"


def _found(*columns: np.ndarray) -> pa.Table:
    return pa.table(dict(zip(("query_id", "vec_id", "score"), map(pa.array, columns))))


def nearest(table: DataFrame, every: int = 20, k: int = 20, chance: float = 0.95, tables: int = 2, seed: int = 3) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of the ``k`` nearest vectors found for each query.

    Queries are the rows whose ``vec_id`` is divisible by ``every``; candidates are all other
    rows. ``score`` is the inner product in double precision; ties go to the smaller ``vec_id``. A
    neighbour is found with a probability of about ``chance``; in tables of up to ``SAMPLE``
    vectors all are. Null and zero vectors and those with null or non-finite components take no
    part, nor do rows without ``vec_id`` and vectors of another length than the first. Rows that
    repeat a ``vec_id`` count as one, with the best score of any.
    """
    spark = table.sparkSession
    vectors, length = sound_vectors(table.where("vec_id is not null").withColumn("vec_id", F.col("vec_id").cast("long")))
    vectors = vectors.where(F.exists("embedding", lambda x: x != 0))
    square = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x * x)
    total, longest = vectors.agg(F.count("*"), F.sqrt(F.max(square))).first()
    if not total:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    sample = vectors.orderBy(F.xxhash64(F.lit(seed), "vec_id"), "vec_id").limit(SAMPLE).toArrow().combine_chunks()
    sample_ids, sample_rows = sample["vec_id"].to_numpy(), matrix(sample["embedding"].chunk(0), length)
    fitted = Tables(sample_rows, longest, total, tables, seed)
    known = spark.sparkContext.broadcast((fitted, sample_ids, sample_rows))
    alone = 1 - (1 - chance) ** (1 / tables)  # each table may miss what another one finds

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = known.value[0].keys(matrix(batch.column(1), length))
            ends = pa.array(np.arange(len(keys) + 1) * tables, pa.int32())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(ends, pa.array(keys.ravel()))], ["vec_id", "embedding", "keys"])

    def planned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The visits of each query, its best vectors of the sample, and the last one's inner product."""
        fitted, ids, rows = known.value
        for batch in batches:
            queries, names = matrix(batch.column(1), length), batch.column(0).to_numpy()
            keys, others, scores, least = [], [], [], []
            for query, name in zip(queries, names):
                _, other, score = best(query[None], np.array([name]), rows, ids, k, np.array([-np.inf]))
                # Of the k best among all, so many should lie in the sample.
                place = min(len(score), math.ceil(k * len(ids) / total)) - 1
                size = float(np.linalg.norm(query))
                near = float(np.clip(score[place] / (size * longest), -1, 1)) if len(score) else -1.0
                keys.append(fitted.visits(query / size, near, alone))
                others.append(other)
                scores.append(score)
                least.append(score[-1] if len(score) == k else -np.inf)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(keys, pa.list_(pa.int64())), pa.array(others, pa.list_(pa.int64())),
                                              pa.array(scores, pa.list_(pa.float64())), pa.array(least, pa.float64())],
                                             ["query_id", "query", "keys", "others", "scores", "least"])

    def compared(left: pa.Table, right: pa.Table) -> pa.Table:
        if not left.num_rows or not right.num_rows:
            return _found(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
        left, right = left.combine_chunks(), right.combine_chunks()
        return _found(*best(matrix(right["query"].chunk(0), length), right["query_id"].to_numpy(), matrix(left["embedding"].chunk(0), length),
                            left["vec_id"].to_numpy(), k, right["least"].to_numpy()))

    placed = vectors.mapInArrow(hashed, "vec_id long, embedding array<double>, keys array<long>")
    plans = cut_lineage(vectors.where(F.col("vec_id") % every == 0).repartition(spark.sparkContext.defaultParallelism).mapInArrow(
        planned, "query_id long, query array<double>, keys array<long>, others array<long>, scores array<double>, least double"))
    entries = placed.select("vec_id", "embedding", F.explode("keys").alias("key"))
    visits = plans.select("query_id", "query", "least", F.explode("keys").alias("key"))

    # Both sides of a crowded bucket are dealt into blocks, and every two blocks meet.
    held = placed.select(F.explode("keys").alias("key")).groupBy("key").agg(F.ceil(F.count("*") / VECTORS_AT_ONCE).cast("int").alias("parts"))
    asked = visits.groupBy("key").agg(F.ceil(F.count("*") / QUERIES_AT_ONCE).cast("int").alias("turns"))
    crowded = sized(cut_lineage(held.join(asked, "key").where("parts > 1 or turns > 1")))
    share = lambda rows, name, own, other: (
        rows.join(crowded, "key", "left").withColumn(own, F.coalesce(F.pmod(F.xxhash64(name), own), F.lit(0)).cast("int"))
        .withColumn(other, F.explode(F.sequence(F.lit(0), F.coalesce(other, F.lit(1)) - 1))))
    entries, visits = share(entries, "vec_id", "parts", "turns"), share(visits, "query_id", "turns", "parts")
    block = ["key", "parts", "turns"]
    met = entries.groupBy(*block).cogroup(visits.groupBy(*block)).applyInArrow(compared, _FOUND)

    sampled = plans.select("query_id", F.explode(F.arrays_zip("others", "scores")).alias("r")).select("query_id", "r.others", "r.scores")
    found = met.unionByName(sampled.toDF("query_id", "vec_id", "score")).groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
