"""Reading the clinic network's extracts as all-text raw tables.

Each extract is one entity with a header row.  Every column is kept as text: types are
applied later, in staging, where a malformed value fails the job instead of turning into a
silent NULL.  Names come from the header, so extra or reordered columns are harmless.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse.functions.cleaning import null_marker_to_null

# The seven extracts of a delivery, in load order.
EXTRACT_NAMES = (
    "clinics",
    "doctors",
    "patients",
    "treatments_catalog",
    "appointments",
    "appointment_treatments",
    "billing",
)

# In the patients extract only this exact text means "no value"; the empty string and
# "N/A" are ordinary values there.
PATIENTS_NULL_MARKER = "\\N"

FORMATS = ("parquet", "csv")


def read_text_csv(spark: SparkSession, path: str) -> DataFrame:
    """A headered CSV with every column as text; an empty field is NULL.

    Quoted fields may hold commas, and a doubled quote inside quotes is one quote.
    Padding is kept, since cleaning it is staging's job.
    """
    return (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_csv_null_marker(spark: SparkSession, path: str, marker: str = PATIENTS_NULL_MARKER) -> DataFrame:
    """A headered CSV where only ``marker`` is NULL and empty fields stay empty strings."""
    df = read_text_csv(spark, path)
    return df.select(
        [null_marker_to_null(F.coalesce(F.col(c), F.lit("")), marker).alias(c) for c in df.columns]
    )


def as_text(df: DataFrame) -> DataFrame:
    """Cast every column to string, keeping names and order."""
    return df.select([F.col(c).cast("string").alias(c) for c in df.columns])


def extract_path(source: str, name: str, fmt: str) -> str:
    return f"{source.rstrip('/')}/{name}.{fmt}"


def read_extract(spark: SparkSession, source: str, name: str, fmt: str = "parquet") -> DataFrame:
    """One extract as an all-text raw table.

    ``fmt`` is ``parquet`` (``<source>/<name>.parquet``, text columns) or ``csv``
    (``<source>/<name>.csv``, a file or a folder of parts).  In patients the null marker
    becomes NULL.
    """
    if fmt not in FORMATS:
        raise ValueError(f"unknown extract format {fmt!r}; expected one of {FORMATS}")
    path = extract_path(source, name, fmt)
    if fmt == "csv":
        if name == "patients":
            return read_csv_null_marker(spark, path)
        return read_text_csv(spark, path)
    df = as_text(spark.read.parquet(path))
    if name == "patients":
        df = df.select([null_marker_to_null(c, PATIENTS_NULL_MARKER).alias(c) for c in df.columns])
    return df


def try_read_extract(spark: SparkSession, source: str, name: str, fmt: str = "parquet") -> DataFrame | None:
    """``read_extract``, or None when the extract does not exist."""
    try:
        df = read_extract(spark, source, name, fmt)
        df.schema  # resolves the path now, so a missing file is detected here
        return df
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return None
        raise


def read_extracts(spark: SparkSession, source: str, fmt: str = "parquet") -> dict[str, DataFrame]:
    """All seven extracts of a delivery as raw DataFrames, keyed by name."""
    return {name: read_extract(spark, source, name, fmt) for name in EXTRACT_NAMES}
