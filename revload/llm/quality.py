"""Quality rules: fixed limits, then robust multivariate outliers by language and source.

Simple statistics of each text are transformed so that ordinary prose scatters
evenly. For every language and source the minimum covariance determinant
estimate finds the centre and spread of its most coherent three quarters:
starting from medians, it keeps the closest texts, estimates again, and repeats.
Texts far from that centre by Mahalanobis distance are rejected.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revload.llm.common import sized
from revload.sources.layers import cut_lineage

WINDOW = 8
SYMBOLS = "#*$%&|<>"
_WORD = re.compile(r"[^\x20\x09-\x0D]+")
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_short", "n_adjacent"]

#: Transformed statistics and the least spread that counts for each, so that a
#: statistic that hardly varies in a source doesn't reject harmless texts.
FEATURES = [
    ("ln((word_chars + 1) / (n_words + 1))", 0.03),
    ("asin(sqrt(least(n_symbols / greatest(word_chars, 1), 1)))", 0.05),
    ("asin(sqrt(n_short / greatest(n_words, 1)))", 0.05),
    ("asin(sqrt(n_adjacent / greatest(n_words, 1)))", 0.05),
]
SIZE = len(FEATURES)
PAIRS = list(combinations_with_replacement(range(SIZE), 2))
#: Share of each source that the estimate rests on, and the factor that makes its
#: covariance right for normal data (for four statistics).
CORE_SHARE, CORE_FACTOR = 0.75, 1.49


def text_counts(text: str) -> tuple[int, ...]:
    """The ``COUNTS`` of one text.

    ``n_repeat_words`` are the words in eight-word windows that occur twice or more,
    ``n_dup_lines`` the lines with a word that equal an earlier line, ``n_short``
    the words of up to three characters, ``n_adjacent`` those equal to the one before.
    """
    words = _WORD.findall(text)
    n, ids = len(words), {}
    series = np.fromiter((ids.setdefault(w, len(ids)) for w in words), np.uint64, n)
    repeated = 0
    if n > WINDOW:
        # Windows are compared by the exact sequence of their word numbers.
        windows = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(series.astype(np.uint32), WINDOW))
        _, which, times = np.unique(windows.view(f"V{4 * WINDOW}").ravel(), return_inverse=True, return_counts=True)
        starts = np.flatnonzero(times[which] > 1)
        if len(starts):
            edges = np.zeros(n + 1, np.int64)
            np.add.at(edges, starts, 1)
            np.add.at(edges, starts + WINDOW, -1)
            repeated = int(np.count_nonzero(np.cumsum(edges[:n])))
    lines = [line for line in text.split("\n") if _WORD.search(line)]
    return (n, sum(map(len, words)), sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)), repeated,
            sum(len(w) <= 3 for w in words), int(np.count_nonzero(series[1:] == series[:-1])))


def _counted(rows: DataFrame, keep_text: bool = False) -> DataFrame:
    """``rows`` with the ``COUNTS`` of their last column and ``x``, the ``FEATURES``."""
    kept = len(rows.columns) - (not keep_text)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = [text_counts(value.as_py() or "") for value in batch.column(batch.num_columns - 1)]
            columns = [pa.array(c, pa.int64()) for c in zip(*counts)] or [pa.array([], pa.int64())] * len(COUNTS)
            yield pa.RecordBatch.from_arrays([*batch.columns[:kept], *columns], [*batch.schema.names[:kept], *COUNTS])

    schema = T.StructType(rows.schema.fields[:kept] + [T.StructField(c, T.LongType()) for c in COUNTS])
    return rows.mapInArrow(count, schema).withColumn("x", F.array(*[F.expr(f).cast("double") for f, _ in FEATURES]))


def _base_failed(min_words: int, max_repeated: int) -> Column:
    return (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated * F.col("n_words"))


def _fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Centre and inverse covariance from the sums of each language and source."""
    floors = np.diag([floor ** 2 for _, floor in FEATURES])
    for batch in batches:
        centres, inverses = [], []
        for n, sums, products in zip(*(batch[c].to_pylist() for c in ("n", "sums", "products"))):
            mean, square = np.array(sums) / n, np.zeros((SIZE, SIZE))
            for (i, j), value in zip(PAIRS, products):
                square[i, j] = square[j, i] = value / n
            inverse = np.linalg.inv(CORE_FACTOR * (square - np.outer(mean, mean)) + floors)
            centres.append(mean.tolist())
            inverses.append([float(inverse[i, j] * (1 if i == j else 2)) for i, j in PAIRS])
        yield pa.RecordBatch.from_arrays(
            [batch["of_lang"], batch["of_source"], pa.array(centres, pa.list_(pa.float64())), pa.array(inverses, pa.list_(pa.float64()))],
            ["of_lang", "of_source", "centre", "inverse"])


def _distance() -> Column:
    """Squared Mahalanobis distance of ``x`` from ``centre``."""
    off = [F.col("x")[i] - F.col("centre")[i] for i in range(SIZE)]
    return sum(F.col("inverse")[k] * off[i] * off[j] for k, (i, j) in enumerate(PAIRS))


def core_estimates(texts: DataFrame, steps: int = 4, borrowed: float = 50.0) -> DataFrame:
    """``centre`` and ``inverse`` covariance for each language and source of ``texts`` (``lang``, ``source``, ``x``).

    Each source borrows as much evidence from its language as ``borrowed`` texts
    would give, which steadies sources with few texts.
    """
    quartiles = [F.percentile_approx(F.col("x")[i], [0.25, 0.5, 0.75]).alias(f"q{i}") for i in range(SIZE)]
    spread = [F.pow((F.col(f"q{i}")[2] - F.col(f"q{i}")[0]) / 1.349, 2) + floor ** 2 for i, (_, floor) in enumerate(FEATURES)]
    start = texts.groupBy(F.col("lang").alias("of_lang")).agg(*quartiles).select(
        "of_lang", F.array(*[F.col(f"q{i}")[1] for i in range(SIZE)]).alias("centre"),
        F.array(*[1 / spread[i] if i == j else F.lit(0.0) for i, j in PAIRS]).alias("inverse"))
    known, same = sized(cut_lineage(start)), "lang <=> of_lang"
    for _ in range(steps):
        placed = texts.join(known, F.expr(same)).select("lang", "source", "x", _distance().alias("distance"))
        limits = placed.groupBy(F.col("lang").alias("of_lang"), F.col("source").alias("of_source")).agg(
            F.percentile_approx("distance", CORE_SHARE).alias("limit"))
        core = placed.join(sized(cut_lineage(limits)), F.expr("lang <=> of_lang and source <=> of_source and distance <= limit"))
        sums = [F.sum(F.col("x")[i]) for i in range(SIZE)] + [F.sum(F.col("x")[i] * F.col("x")[j]) for i, j in PAIRS]
        own = cut_lineage(core.groupBy("of_lang", "of_source").agg(F.count("*").cast("double").alias("n"), F.array(*sums).alias("s")))
        whole = own.groupBy(F.col("of_lang").alias("in_lang")).agg(
            F.sum("n").alias("all_n"), F.array(*[F.sum(F.col("s")[k]) for k in range(len(sums))]).alias("all_s"))
        lent = lambda a, b: a + b * F.lit(borrowed) / F.col("all_n")
        moments = own.join(sized(whole), F.expr("of_lang <=> in_lang")).select(
            "of_lang", "of_source", (F.col("n") + borrowed).alias("n"), F.zip_with("s", "all_s", lent).alias("s"))
        moments = moments.select("of_lang", "of_source", "n", F.slice("s", 1, SIZE).alias("sums"), F.slice("s", SIZE + 1, len(PAIRS)).alias("products"))
        known = sized(cut_lineage(moments.mapInArrow(
            _fit, "of_lang string, of_source string, centre array<double>, inverse array<double>")))
        same = "lang <=> of_lang and source <=> of_source"
    return known


def judge_quality(docs: DataFrame, min_words: int = 20, max_repeated: int = 30, max_distance: float = 40.0) -> DataFrame:
    """``doc_id``, the ``COUNTS``, ``base_failed``, ``distance`` and ``kept`` for every document.

    ``base_failed``: fewer than ``min_words`` words, or more than ``max_repeated`` percent of
    them in repeated passages. Others are kept unless their squared distance from their source's
    centre exceeds ``max_distance`` (about one in ten million for normal data). Null texts have
    no words. A null language or source is one of its own. Repeated rows count and return each;
    ``mark``, a hash of the text, tells rows with the same ``doc_id`` apart. Other columns are ignored.
    """
    counted = _counted(docs.select("doc_id", F.col("lang").cast("string"), F.col("source").cast("string"), F.xxhash64("text").alias("mark"), "text"))
    measured = cut_lineage(counted.withColumn("base_failed", _base_failed(min_words, max_repeated)))
    known = core_estimates(measured.where("not base_failed").select("lang", "source", "x"))
    return (measured.join(known, F.expr("lang <=> of_lang and source <=> of_source"), "left")
            .select("doc_id", "mark", *COUNTS, "base_failed", _distance().alias("distance"))
            .withColumn("kept", ~F.col("base_failed") & (F.col("distance") <= max_distance)))


def keep_good(docs: DataFrame, min_words: int = 20, max_repeated: int = 30, max_distance: float = 40.0) -> DataFrame:
    """The rows of ``docs`` that ``judge_quality`` keeps, with all their columns.

    Texts are counted twice, for the estimates and for the verdicts, so that no text has to
    move between tasks: each row is judged where it is read.
    """
    origin = [F.col("lang").cast("string"), F.col("source").cast("string")]
    passed = ~_base_failed(min_words, max_repeated)
    known = core_estimates(cut_lineage(_counted(docs.select(*origin, "text")).where(passed).select("lang", "source", "x")))
    rest = F.struct(F.lit(0).alias("none"), *[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("rest")
    judged = _counted(docs.select(rest, *origin, "text"), keep_text=True).where(passed)
    return (judged.join(known, F.expr("lang <=> of_lang and source <=> of_source")).where(_distance() <= max_distance)
            .select(*[F.col("text") if c == "text" else F.col(f"rest.`{c}`") for c in docs.columns]))
