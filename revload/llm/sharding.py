"""A uniform shuffle of a table into shards of exactly equal size.

The rows of every block of the input are permuted locally. A communication matrix
says how many of them go to each shard; it is drawn from the law that a uniform
permutation of all rows would give (multivariate hypergeometric, row by row),
so shard sizes are exact, and the exchange needs no central list of rows. Each
shard is then permuted again.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revload.llm.common import sized, stored
from revload.sources.layers import cut_lineage

#: Neighbouring rows of a file that are permuted together.
BLOCK_ROWS = 1 << 16


def hypergeometric(rng: np.random.Generator, good: int, bad: int, draws: int) -> int:
    """How many of ``draws`` balls are good, taken from ``good`` + ``bad`` without return.

    Inverts the distribution over 13 standard deviations around its mode
    (beyond them lies less than 1e-30), which holds for urns of any size.
    """
    low, high, total = max(0, draws - bad), min(good, draws), good + bad
    if low == high:
        return low
    mode = (draws + 1) * (good + 1) // (total + 2)
    spread = 13 * math.sqrt(draws * good / total * (bad / total)) + 13
    k = np.arange(max(low, mode - int(spread)), min(high, mode + int(spread)) + 1, dtype=np.float64)
    up = np.log((good - k[:-1]) * (draws - k[:-1])) - np.log((k[:-1] + 1) * (bad - draws + k[:-1] + 1))
    weight = np.concatenate([[0.0], np.cumsum(up)])
    cumulated = np.cumsum(np.exp(weight - weight.max()))
    return int(k[np.searchsorted(cumulated, rng.random() * cumulated[-1], side="right")])


def communication_matrix(rows: list[int], shards: int, seed: int) -> list[list[int]]:
    """Rows that each block of the input sends to each shard; shard totals differ by one at most."""
    rng = np.random.default_rng(seed)
    total = sum(rows)
    room = [total // shards + (j < total % shards) for j in range(shards)]
    matrix = []
    for n in rows:
        sent, rest = [], sum(room)
        for j in range(shards):
            rest -= room[j]
            k = hypergeometric(rng, room[j], rest, n)
            sent.append(k)
            n -= k
            room[j] -= k
        matrix.append(sent)
    return matrix


def shuffle_into_shards(rows: DataFrame, shards: int = 16, seed: int = 11, chunk_rows: int = 5_000,
                        at_rest: bool = False) -> DataFrame:
    """All ``rows`` with ``shard`` (0 to ``shards`` - 1) and ``slot``, the place in the shard.

    ``at_rest`` says that ``rows`` are whole stored files, just as Spark reads them; other rows are
    stored first. Slots of a shard run from 0 without gaps. Repeated, empty and null rows are
    rows like any other; an empty table gives an empty one. Columns of the input
    named ``shard`` or ``slot`` are replaced. The driver and the tasks hold ``shards`` numbers
    for every ``BLOCK_ROWS`` rows. A shard is permuted in random chunks of about
    ``chunk_rows`` rows, so no task holds a whole shard. What happens to a row depends on the
    seed and its place in its file alone, so a task that is run again deals alike.
    """
    spark = rows.sparkSession
    files = rows if at_rest else stored(rows, "shuffle")
    named = files.select(F.struct(*[files[f"`{c}`"] for c in files.columns if c.lower() not in ("shard", "slot")]).alias("row"),
                         F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("at"))
    blocks = sorted(named.groupBy("file", F.floor(F.col("at") / BLOCK_ROWS)).count().collect())
    ends = [np.cumsum(sent) for sent in communication_matrix([n for *_, n in blocks], shards, seed)]
    known = spark.sparkContext.broadcast({(file, block): (k, ends[k]) for k, (file, block, _) in enumerate(blocks)})

    @F.pandas_udf("int")
    def dealt_to(file: pd.Series, at: pd.Series) -> pd.Series:
        shard = np.empty(len(at), np.int32)
        for block, places in at.groupby([file, at // BLOCK_ROWS]).indices.items():
            number, until = known.value[block]
            order = np.random.default_rng([seed, number]).permutation(until[-1])
            shard[places] = np.searchsorted(until, order[at.to_numpy()[places] % BLOCK_ROWS], "right")
        return pd.Series(shard)

    chunks = max(1, math.ceil(sum(n for *_, n in blocks) / shards / chunk_rows))
    dealt = named.select("row", "file", "at", dealt_to("file", "at").alias("shard"),
                         F.pmod(F.xxhash64(F.lit(seed), "file", "at"), F.lit(chunks)).alias("chunk"))
    before = Window.partitionBy("shard").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (dealt.groupBy("shard", "chunk").count()
               .select("shard", "chunk", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset")))
    inside = Window.partitionBy("shard", "chunk").orderBy(F.xxhash64(F.lit(seed + 1), "file", "at"), "file", "at")
    return (dealt.withColumn("rank", F.row_number().over(inside))
            .join(sized(cut_lineage(offsets)), ["shard", "chunk"])
            .select("row.*", "shard", (F.col("offset") + F.col("rank") - 1).alias("slot")))
