"""Importance resampling of documents towards a target text distribution.

Words and pairs of neighbouring words are counted in hashed buckets, once for all
documents and once for the target texts. What a bucket gains the target over the
documents is its log ratio. Documents are drawn without return by the mean gain
of their features plus Gumbel noise, which draws each in proportion to its weight.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revload.llm.common import sized
from revload.llm.interning import SlotTable, Words
from revload.sources.layers import cut_lineage

BUCKETS = 10_000
#: Texts taken apart at a time, and words interned at a time; long texts are interned in pieces.
TEXTS_AT_ONCE, WORDS_AT_ONCE = 512, 1 << 17


def _tables(texts: list[str | None], buckets: int) -> Iterator[tuple[SlotTable, np.ndarray]]:
    """Interned features of ``texts`` with the number of the text of each."""
    words = Words(texts)
    for at in range(0, len(words.start), WORDS_AT_ONCE):
        start, end, text = words.runs(at, min(at + WORDS_AT_ONCE, len(words.start)))
        yield SlotTable(words.data, start, end, buckets), text


def bucket_counts(texts: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of the column ``text`` fall in each bucket."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                for table, _ in _tables(batch.column(0).slice(at, TEXTS_AT_ONCE).to_pylist(), buckets):
                    total += np.bincount(table.bucket, table.count, buckets).astype(np.int64)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["bucket", "n"])

    result = np.zeros(buckets, np.int64)
    for bucket, n in texts.select("text").mapInArrow(counted, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        result[bucket] = n
    return result


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the log ratio of the smoothed shares of each bucket, rounded down."""
    more, less = float(documents.sum()) + len(documents), float(target.sum()) + len(target)
    return np.array([math.floor(1000 * math.log((float(t) + 1) * more / ((float(s) + 1) * less)))
                     for s, t in zip(documents, target)], np.int64)


def weigh(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features`` and ``weight``, the mean gain rounded down, of every row."""
    known = docs.sparkSession.sparkContext.broadcast(gains)

    def weighed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, TEXTS_AT_ONCE):
                batch = whole.slice(at, TEXTS_AT_ONCE)
                words, features, total = (np.zeros(batch.num_rows, np.int64) for _ in range(3))
                for table, text in _tables(batch.column(1).to_pylist(), len(gains)):
                    gain = known.value[table.bucket][table.slot]
                    features += np.bincount(text, minlength=batch.num_rows)
                    # Sums of integers below 2 ** 53 are exact in doubles.
                    total += np.bincount(text, gain, batch.num_rows).astype(np.int64)
                words = (features + 1) // 2  # n words make n - 1 pairs
                yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, (words, features, total // np.maximum(features, 1)))],
                                                 ["doc_id", "n_words", "n_features", "weight"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(weighed, f"doc_id {kind}, n_words long, n_features long, weight long")


def resample(docs: DataFrame, target: DataFrame, percent: int = 25, min_words: int = 20, seed: int = 7,
             buckets: int = BUCKETS) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features``, ``weight``, ``score`` and ``rank`` of every document.

    ``target`` has texts of the wanted kind in its column ``text``. Of the documents with at least
    ``min_words`` words, ``percent`` in a hundred are drawn, those with the highest ``score``;
    ``rank`` counts them from 1 and is null for all others. Ties go to the smaller ``doc_id``.
    Null and empty texts have no features and weight 0. Rows that repeat a ``doc_id`` are rows of
    their own with the same noise. Noise depends on ``seed`` and ``doc_id`` alone. Other columns are ignored.
    """
    gains = bucket_gains(bucket_counts(docs, buckets), bucket_counts(target, buckets))
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    draw = F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((draw + 0.5) / 4294967296.0)))
    scored = cut_lineage(weigh(docs, gains).withColumn("score", (F.col("weight") + noise).cast("long")))

    # Scores are whole thousandths of logarithms, so there are at most some 100,000 different ones.
    able = F.col("n_words") >= min_words
    levels = scored.where(able).groupBy("score").count().orderBy(F.desc("score")).collect()
    drawn, above, places = percent * sum(n for _, n in levels) // 100, 0, []
    for score, n in levels:
        if above >= drawn:
            break
        places.append((score, above))
        above += n
    before = docs.sparkSession.createDataFrame(places, "level long, above long")
    ties = Window.partitionBy("score", able).orderBy(F.col("doc_id").asc_nulls_last(), "n_features", "weight")
    rank = F.col("above") + F.row_number().over(ties)
    return (scored.join(sized(before), F.expr("score = level") & able, "left")
            .withColumn("rank", F.when(rank <= drawn, rank).cast("long"))
            .select("doc_id", "n_words", "n_features", "weight", "score", "rank"))
