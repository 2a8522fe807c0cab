"""Layer tables: named tables of the bronze, silver and gold schemas.

A layer schema is created when absent, at ``<root>/<layer>``; a table is
stored at ``<root>/<layer>/<table>`` and registered under ``layer.table``.
Writes replace data and columns; a rerun replaces, never appends.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def qualified(layer: str, table: str) -> str:
    return f"`{layer}`.`{table}`"


def table_path(root: str, layer: str, table: str) -> str:
    return f"{root.rstrip('/')}/{layer}/{table}"


def ensure_schema(spark: SparkSession, layer: str, root: str) -> None:
    """CREATE SCHEMA IF NOT EXISTS at ``<root>/<layer>``."""
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{layer}` LOCATION '{root.rstrip('/')}/{layer}'")


def write_layer_table(spark: SparkSession, df: DataFrame, layer: str, table: str, root: str,
                      mode: str = "overwrite", fmt: str = "parquet",
                      partition_by: Sequence[str] | None = None) -> DataFrame:
    """Store ``df`` as ``layer.table`` at its path and return the stored table.

    ``overwrite`` replaces any earlier data and column set. A plan that reads
    the table it replaces must have its lineage cut first (see
    ``cut_lineage``).
    """
    ensure_schema(spark, layer, root)
    writer = df.write.format(fmt).mode(mode).option("path", table_path(root, layer, table))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(qualified(layer, table))
    return spark.table(qualified(layer, table))


def replace_partitions(spark: SparkSession, df: DataFrame, layer: str, table: str, root: str,
                       partition_by: Sequence[str], fmt: str = "parquet") -> DataFrame:
    """Replace the partitions of the stored table that ``df`` has rows for; the others stay as they are."""
    (df.write.format(fmt).mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).save(table_path(root, layer, table)))
    spark.catalog.recoverPartitions(qualified(layer, table))
    spark.catalog.refreshTable(qualified(layer, table))
    return spark.table(qualified(layer, table))


def read_layer_table(spark: SparkSession, layer: str | None = None, table: str | None = None,
                     path: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Scan a stored table by catalog name, or by storage path."""
    if path is not None:
        return spark.read.format(fmt).load(path)
    return spark.table(qualified(layer, table))


def table_exists(spark: SparkSession, layer: str, table: str) -> bool:
    return spark.catalog.tableExists(f"{layer}.{table}")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the session's reliable checkpoint folder, so it no
    longer depends on the files it was computed from."""
    from revload.session import ensure_checkpoint_dir
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
