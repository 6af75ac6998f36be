"""Join helpers for dimension lookups.

A dimension is broadcast only after its size has been checked: counting at most
``max_rows + 1`` rows is cheap for a real dimension and stops early for a large one.  Above
the bound the join stays a shuffle join, where adaptive execution still converts it to a
broadcast from runtime statistics when it can, and splits skewed partitions (for example
the triage doctor that holds a tenth of all appointments) when it cannot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension, in rows, that is broadcast to every executor.  Dimension rows here are
# a few short strings, so this bound keeps a broadcast well under 100 MB.
DIMENSION_BROADCAST_MAX_ROWS = 500_000


def bounded_broadcast(df: DataFrame, max_rows: int = DIMENSION_BROADCAST_MAX_ROWS) -> DataFrame:
    """``df`` with a broadcast hint when it has at most ``max_rows`` rows, else unchanged."""
    rows = df.limit(max_rows + 1).count()
    return F.broadcast(df) if rows <= max_rows else df
