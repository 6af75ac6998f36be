"""Loading a delivery of extracts into raw tables.

Each extract found is stored unchanged as an all-text Parquet table, fully replacing the
previous load, and its rows are counted as they are written.  A missing extract is
reported and skipped, leaving any earlier raw table of that name in place.
"""

from __future__ import annotations

import warnings
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from carepulse.session import configure
from carepulse.sources.extracts import EXTRACT_NAMES, try_read_extract

# Extracts written at the same time.
CONCURRENT_LOADS = 4

LOAD_REPORT_SCHEMA = StructType(
    [
        StructField("table_name", StringType(), False),
        StructField("row_count", LongType(), True),
        StructField("loaded", BooleanType(), False),
    ]
)


def raw_table_path(raw_dir: str, name: str) -> str:
    return f"{raw_dir.rstrip('/')}/{name}"


def load_raw_extracts(spark: SparkSession, source: str, raw_dir: str, fmt: str = "parquet") -> DataFrame:
    """Store the seven extracts under ``raw_dir`` as text tables; report rows per extract.

    In patients the text ``\\N`` becomes NULL while empty strings and ``N/A`` stay as they
    are; every other value is stored unchanged.  Loading the same extracts twice gives
    identical raw tables.
    """
    configure(spark)
    # Counting during a write leaves something on its session that later ML jobs cannot serialise, so
    # the extracts are read and written in a session of their own.
    own = configure(spark.newSession())
    found = {name: try_read_extract(own, source, name, fmt) for name in EXTRACT_NAMES}
    for name, df in found.items():
        if df is None:
            warnings.warn(f"extract {name!r} not found under {source}; skipped", stacklevel=2)

    def store(name: str) -> tuple[str, int | None, bool]:
        df = found[name]
        if df is None:
            return (name, None, False)
        counted = Observation()
        df.observe(counted, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(raw_table_path(raw_dir, name))
        return (name, counted.get["rows"], True)

    # The extracts are independent, so they are written as concurrent Spark jobs.
    with ThreadPoolExecutor(max_workers=CONCURRENT_LOADS) as pool:
        rows = list(pool.map(store, EXTRACT_NAMES))
    return spark.createDataFrame(rows, LOAD_REPORT_SCHEMA)


def read_raw_tables(spark: SparkSession, raw_dir: str) -> dict[str, DataFrame]:
    """The raw tables stored by ``load_raw_extracts``."""
    return {name: spark.read.parquet(raw_table_path(raw_dir, name)) for name in EXTRACT_NAMES}
