"""Incremental refresh equals a full rebuild; reruns replace, never append."""

import datetime as dt

from pyspark.sql import functions as F
from revload.sources import layers


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_write_replaces_data_and_columns(spark, tmp_path):
    root = str(tmp_path)
    layers.write_layer_table(spark, spark.range(5).withColumn("x", F.lit("a")), "1_bronze", "t", root)
    out = layers.write_layer_table(spark, spark.range(3), "1_bronze", "t", root)
    assert out.columns == ["id"] and out.count() == 3
    by_path = layers.read_layer_table(spark, path=layers.table_path(root, "1_bronze", "t"))
    assert _rows(by_path) == _rows(out)
