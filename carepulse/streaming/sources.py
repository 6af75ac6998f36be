"""Extracts read as streams.

A streaming extract is a folder where new part files arrive (``<source>/<name>/``) or a
single extract file (``<source>/<name>.<fmt>``).  Files are taken oldest first, optionally
a few per micro-batch, and every column is read as text, as in the batch loader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType


def text_schema(columns: list[str]) -> StructType:
    return StructType([StructField(c, StringType(), True) for c in columns])


def stream_location(spark: SparkSession, source: str, name: str, fmt: str = "parquet") -> str:
    """Where the stream of ``name`` arrives: its folder if present, else its single file.

    ``source`` may lie in any file system that Spark reads.  A single file is addressed through
    a one-name pattern, since a stream watches a folder.
    """
    jvm, conf = spark._jvm, spark._jsparkSession.sessionState().newHadoopConf()

    def exists(location: str) -> bool:
        path = jvm.org.apache.hadoop.fs.Path(location)
        return path.getFileSystem(conf).exists(path)

    folder = f"{source.rstrip('/')}/{name}"
    if exists(folder):
        return folder
    if not exists(f"{folder}.{fmt}"):
        raise FileNotFoundError(f"neither {folder} nor {folder}.{fmt} exists")
    return f"{source.rstrip('/')}/{{{name}.{fmt}}}"


def read_extract_stream(
    spark: SparkSession,
    source: str,
    name: str,
    columns: list[str],
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """The extract ``name`` as an all-text stream, in file arrival order."""
    reader = spark.readStream.schema(text_schema(columns)).option("latestFirst", False)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    location = stream_location(spark, source, name, fmt)
    if fmt == "csv":
        return (
            reader.option("header", True)
            .option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .csv(location)
        )
    return reader.parquet(location)
