"""Helpers shared by the text operators."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revload.session import storage_root

#: What may be sent to every executor: rows, and bytes of their values.
BROADCAST_ROWS, BROADCAST_BYTES = 200_000, 64 << 20


def _bytes(name: str, kind: T.DataType) -> Column:
    """About how much room a value of the column takes."""
    if isinstance(kind, (T.StringType, T.BinaryType)):
        return F.coalesce(F.octet_length(name), F.lit(0)) + 16
    if isinstance(kind, T.ArrayType):
        text = isinstance(kind.elementType, T.StringType)
        inside = F.octet_length(F.array_join(name, "")) if text else F.lit(0)
        return F.coalesce(8 * F.size(name) * (1 + text) + inside, F.lit(0)) + 16
    return F.lit(8)


def sized(small: DataFrame, rows: int = BROADCAST_ROWS, most: int = BROADCAST_BYTES) -> DataFrame:
    """``small`` marked for broadcasting if it has at most ``rows`` rows and takes at most ``most`` bytes.

    Give it stored or otherwise cheap DataFrames: it is measured at once. A larger one stays as it is, and
    Spark joins it by a shuffle.
    """
    width = sum((_bytes(f"`{f.name}`", f.dataType) for f in small.schema), F.lit(0))
    found, taken = small.select(width.cast("long").alias("width")).limit(rows + 1).agg(F.count("*"), F.sum("width")).first()
    return F.broadcast(small) if found <= rows and (taken or 0) <= most else small


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared storage root and read it back.

    Later steps then see fixed rows, whatever executors are lost, and read
    only the columns they need. The folder is new for every call and stays
    until the storage root is emptied.
    """
    spark: SparkSession = df.sparkSession
    path = f"{storage_root(spark)}/scratch/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _listed(docs: DataFrame, listed: DataFrame, how: str) -> DataFrame:
    named = sized(listed.select(F.col("doc_id").alias("listed_id"), F.col("mark").alias("listed_mark")))
    return docs.join(named, docs["doc_id"].eqNullSafe(named["listed_id"]) & (F.xxhash64(docs["text"]) == named["listed_mark"]), how)


def only_listed(docs: DataFrame, listed: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` and text ``listed`` (``doc_id``, ``mark``) names."""
    return _listed(docs, listed, "left_semi")


def without_listed(docs: DataFrame, listed: DataFrame) -> DataFrame:
    """The other rows of ``docs``. Where most rows stay, this list is the shorter one."""
    return _listed(docs, listed, "left_anti")
