"""Helpers for tables of vectors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sound_vectors(table: DataFrame, *others: str) -> tuple[DataFrame, int]:
    """``vec_id``, ``embedding`` (doubles) and the columns ``others`` of rows with a usable vector, and its length.

    Null vectors and those with null or non-finite components are left out, as are
    vectors of another length than the one with the smallest ``vec_id``.
    """
    rows = table.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"), *others)
    odd = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    rows = rows.where((F.size("embedding") > 0) & ~F.exists("embedding", odd))
    length = rows.agg(F.min(F.struct(F.col("vec_id").isNull(), "vec_id", F.size("embedding").alias("n")))["n"]).first()[0] or 0
    return rows.where(F.size("embedding") == length), length


def matrix(column: pa.Array, length: int) -> np.ndarray:
    """A column of equally long lists of numbers as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, length)
