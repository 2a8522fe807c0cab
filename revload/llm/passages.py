"""Passages that several documents share, by the least hashes of word runs.

Of every twelve neighbouring runs of thirteen words, the one with the least hash
is a seed. Two texts that share 24 words anywhere thus share a seed, whatever stands
around them and however the text is punctuated. Seeds are counted, never compared in
pairs, so common ones cost no more than others. Where a row of shared seeds ends, it is
extended word by word; stretches that only a few edited words separate make one passage.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revload.llm.bagminhash import SHINGLE, _mix
from revload.llm.common import sized, stored
from revload.sources.layers import cut_lineage

#: Words of a seed, and neighbouring runs of which one is a seed. Seeds overlap, as RUN > NEAR.
#: A passage of 50 words with one edited word, of similarity 0.8, keeps 24 words in a row.
RUN, NEAR = 13, 12
_BASE = 0x9E3779B97F4A7C15


class WordHashes(dict):
    """Hashes of words, remembered for the most part."""

    def __missing__(self, word: str) -> int:
        value = xxhash.xxh64_intdigest(word)
        if len(word) <= 50:
            if len(self) >= 300_000:
                self.clear()
            self[word] = value
        return value

    def of(self, text: str | None) -> np.ndarray:
        words = (text or "").split()
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def run_hashes(hashes: np.ndarray) -> np.ndarray:
    """Hashes of all runs of ``RUN`` words."""
    runs = np.zeros(max(0, len(hashes) - RUN + 1), np.uint64)
    for k in range(RUN):
        runs *= np.uint64(_BASE)
        runs += hashes[k:k + len(runs)]
    return _mix(runs)


def _sliding(choose: np.ufunc, values: np.ndarray) -> np.ndarray:
    """``choose`` (minimum or maximum) over every ``NEAR`` neighbours."""
    width = 1
    while width < NEAR:
        step = min(width, NEAR - width)
        values, width = choose(values[:-step], values[step:]), width + step
    return values


def seeds(runs: np.ndarray) -> np.ndarray:
    """Places of the runs that have the least hash of some ``NEAR`` neighbours."""
    if len(runs) < NEAR:
        return np.zeros(0, np.int64)
    # The largest of the minima around a run equals its hash only if it is one of them.
    return np.flatnonzero(_sliding(np.maximum, np.pad(_sliding(np.minimum, runs), NEAR - 1)) == runs)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The seeds of texts, with their places and distances from the seed before."""
    known, names = WordHashes(), ["doc_id", "mark", "start", "gap", "content"]
    kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int64()]
    for batch in batches:
        columns: list[list[np.ndarray]] = [[np.zeros(0, np.int64)] for _ in names]
        for doc_id, mark, text in zip(*(c.to_pylist() for c in batch.columns)):
            runs = run_hashes(known.of(text))
            starts = seeds(runs)
            if len(starts):
                values = [np.full(len(starts), doc_id), np.full(len(starts), mark), starts, np.diff(starts, prepend=starts[0]), runs[starts].view(np.int64)]
                for column, part in zip(columns, values):
                    column.append(part)
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c).astype(k.to_pandas_dtype()), k) for c, k in zip(columns, kinds)], names)


def _extended(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Wanted seeds with one to ``NEAR`` - 1 more words before or after them, and hashes of these stretches.

    Seeds that are extended only for others to compare with have no places.
    """
    known, names = WordHashes(), ["doc_id", "mark", "start", "end", "content"]
    kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int64()]
    for batch in batches:
        columns: list[list[np.ndarray]] = [[np.zeros(0, np.int64)] for _ in names]
        for doc_id, mark, text, *sides in zip(*(c.to_pylist() for c in batch.columns)):
            hashes = known.of(text)
            runs = run_hashes(hashes)
            for side, starts in zip((-1, 1), sides):
                # An open seed is given as its place, another one as -1 - its place.
                given = np.array(starts, np.int64)
                at, own = np.where(given < 0, -1 - given, given), given >= 0
                key = _mix(runs[at] + np.uint64(side + 2))
                for k in range(1, NEAR):
                    new = at - k if side < 0 else at + RUN - 1 + k
                    inside = (new >= 0) & (new < len(hashes))
                    at, own, new = at[inside], own[inside], new[inside]
                    key = _mix(key[inside] * np.uint64(_BASE) + hashes[new])
                    parts = [np.full(len(at), doc_id), mark * own, np.minimum(at, new) * own, np.maximum(at + RUN, new + 1) * own, key.view(np.int64)]
                    for column, part in zip(columns, parts):
                        column.append(part)
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c).astype(k.to_pandas_dtype()), k) for c, k in zip(columns, kinds)], names)


def join_stretches(doc_id: int, spans: list[tuple[int, int, int, int]], similarity: float, min_words: int) -> list[tuple[int, int, int]]:
    """Start, end and main first document of the passages that ``spans`` make.

    A span has a start, an end, and the first and last document that hold it. Overlapping
    spans make a stretch. Stretches with a common other document are joined as long as the
    five-word runs lost between them leave the whole a Jaccard similarity of ``similarity``.
    """
    done: list[list] = []  # start, end, lost runs, spans of each first document, documents at the start and at the end
    for start, end, first, last in sorted(spans):
        others = {first, last} - {doc_id}
        if done and start < done[-1][1]:
            top = done[-1]
            top[3][first] += 1
            if end >= top[1]:
                top[5] = others | (top[5] if end == top[1] else set())
                top[1] = end
            if start == top[0]:
                top[4] |= others
        else:
            done.append([start, end, 0, Counter([first]), others, others])
    joined: list[list] = []
    for stretch in done:
        while joined:
            before = joined[-1]
            lost = before[2] + stretch[2] + stretch[0] - before[1] + SHINGLE - 1
            runs = stretch[1] - before[0] - SHINGLE + 1
            if not before[5] & stretch[4] or runs - lost < similarity * (runs + lost):
                break
            joined.pop()
            stretch = [before[0], stretch[1], lost, before[3] + stretch[3], before[4], stretch[5]]
        joined.append(stretch)
    return [(start, end, min(firsts, key=lambda d: (-firsts[d], d))) for start, end, _, firsts, _, _ in joined if end - start >= min_words]


def find_passages(doc_id: int, spans: list[tuple[int, int, int, int]], similarity: float, min_words: int) -> list[tuple[int, int, bool, int]]:
    """Passages of a document to remove, as earlier ones have them, and those that it keeps for later ones."""
    removed = join_stretches(doc_id, [s for s in spans if s[2] < doc_id], similarity, min_words)
    # What earlier documents hold only in short pieces still counts towards passages shared with later ones.
    starts, ends = (np.array([p[k] for p in removed], np.int64) for k in (0, 1))
    left = []
    for span in spans:
        at = np.searchsorted(starts, span[0], "right") - 1
        if at < 0 or span[1] > ends[at]:
            left.append(span)
    return [(*p[:2], True, p[2]) for p in removed] + [(*p[:2], False, doc_id) for p in join_stretches(doc_id, left, similarity, min_words)]


def shared_passages(docs: DataFrame, similarity: float = 0.8, min_words: int = 40) -> DataFrame:
    """``doc_id``, ``first_word``, ``end_word``, ``removed`` and ``kept_in`` for every shared passage.

    A passage is a stretch of at least ``min_words`` words (24 or more) that also stands in
    other documents, word for word or with so few edits that the Jaccard similarity over
    five-word runs is ``similarity`` or more. It is removed if documents with a smaller
    ``doc_id`` have it; ``kept_in`` is the one that was first to hold most of it. Documents
    without shared passages have no row, nor have null, empty and short texts and rows
    without ``doc_id``. Rows with the same ``doc_id`` are one document. Other columns are ignored.
    """
    if min_words < RUN + NEAR - 1:
        raise ValueError(f"min_words must be {RUN + NEAR - 1} or more")
    marked = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("mark"), "text")
    placed = stored(marked.mapInArrow(_cut, "doc_id long, mark long, start int, gap int, content long"), "seeds")

    def held_by_several(rows: DataFrame) -> DataFrame:
        """The contents that several documents have, with the first and last of them."""
        # Spark combines repeats before it shuffles them.
        return cut_lineage(rows.groupBy("content").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last"))

    shared = placed.join(held_by_several(placed), "content")
    # A row of seeds ends where the next one is not shared, or not by the same documents.
    text = Window.partitionBy("doc_id", "mark").orderBy("start")
    here, came_from = F.struct("start", "first", "last"), F.struct(F.expr("start - gap").alias("start"), "first", "last")
    shared = stored(shared.select("*", (~came_from.eqNullSafe(F.lag(here).over(text))).alias("opens"),
                                  (~here.eqNullSafe(F.lead(came_from).over(text))).alias("closes")), "shared")
    # What is extended in one document is extended in all that have the seed.
    ends = cut_lineage(shared.where("opens or closes").groupBy("content").agg(F.max("opens").alias("left"), F.max("closes").alias("right")))
    wanted = cut_lineage(shared.join(ends, "content").groupBy(F.col("doc_id").alias("in_doc"), F.col("mark").alias("in_text"))
                         .agg(F.expr("collect_set(if(opens, start, -1 - start)) filter (where left)").alias("left"),
                              F.expr("collect_set(if(closes, start, -1 - start)) filter (where right)").alias("right")))
    longer = stored(marked.join(sized(wanted), F.expr("doc_id = in_doc and mark = in_text")).select("doc_id", "mark", "text", "left", "right")
                    .mapInArrow(_extended, "doc_id long, mark long, start int, end int, content long"), "extended")

    def passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = list(zip(*(c.to_numpy().tolist() for c in batch.column(1).flatten().flatten())))
            ends = np.cumsum(batch.column(1).value_lengths().to_numpy()).tolist()
            rows = [(doc_id, *p) for doc_id, start, end in zip(batch.column(0).to_pylist(), [0, *ends], ends)
                    for p in find_passages(doc_id, spans[start:end], similarity, min_words)]
            kinds = [pa.int64(), pa.int32(), pa.int32(), pa.bool_(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds)],
                                             ["doc_id", "first_word", "end_word", "removed", "kept_in"])

    columns = ["doc_id", "mark", "start", "end", "first", "last"]
    spans = shared.withColumn("end", F.col("start") + RUN).select(columns).unionByName(
        longer.where("end > 0").join(held_by_several(longer), "content").select(columns))
    return (spans.groupBy("doc_id", "mark").agg(F.collect_set(F.struct("start", "end", "first", "last")).alias("spans"))
            .select("doc_id", "spans").mapInArrow(passages, "doc_id long, first_word int, end_word int, removed boolean, kept_in long"))
