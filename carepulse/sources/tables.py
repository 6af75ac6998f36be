"""Storing and exposing tables.

Stored tables are Parquet folders that a rerun replaces completely, so every build is
idempotent.  Large tables can be partitioned so that readers filtering on the partition
columns skip whole folders.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from carepulse.session import scratch_path

# Zstandard keeps stored tables a good deal smaller than the default codec.
TABLE_CODEC = "zstd"


def replace_table(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] | None = None,
) -> DataFrame:
    """Write ``df`` to ``path``, replacing what was there, and return the stored table.

    The stored table is read back with the original column order, so partition columns
    do not move to the end.
    """
    writer = df.write.mode("overwrite").option("compression", TABLE_CODEC)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return read_table(df.sparkSession, path, df.schema)


def read_table(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """A stored table; with ``schema``, partition columns keep their types and places."""
    if schema is None:
        return spark.read.parquet(path)
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to a new folder under the shared checkpoint folder, and read again.

    It cuts the plan as a checkpoint does, outlives lost executors, and gives later joins the
    real size of the table.
    """
    path = scratch_path(df.sparkSession, purpose)
    df.write.option("compression", TABLE_CODEC).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def register_views(spark: SparkSession, tables: Mapping[str, DataFrame]) -> list[str]:
    """Expose each DataFrame as a temporary view under its name, for SQL users."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return sorted(tables)
