"""Column expressions shared by the staging jobs.

All of them are built-in Spark expressions, so they stay inside whole-stage code generation
and run on the executors; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped from both ends of text by ``clean_trim``: the ASCII space and the
# Unicode spaces U+00A0, U+1680, U+2000 to U+200A, U+202F, U+205F and U+3000.  Tabs are
# deliberately kept.
TRIM_CHARACTERS = (
    "\u0020\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u202f\u205f\u3000"
)

# Clinic keys are repaired to this prefix followed by a zero-padded number of this width.
CLINIC_KEY_PREFIX = "CLIN-"
CLINIC_KEY_WIDTH = 3

# Money in every extract is stored with two decimals.
MONEY = "decimal(10,2)"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_trim(c: str | Column) -> Column:
    """Strip spaces, including no-break and other Unicode spaces, from both ends."""
    return F.btrim(_col(c), F.lit(TRIM_CHARACTERS))


def trim_upper(c: str | Column) -> Column:
    return F.upper(clean_trim(c))


def trim_lower(c: str | Column) -> Column:
    return F.lower(clean_trim(c))


def mixed_date(c: str | Column) -> Column:
    """Read a date written either day first (``5/3/1984``, ``05/03/1984``) or as ISO.

    Text containing a slash is trimmed and read as day/month/year; anything else is cast
    as an ISO date.  An impossible date raises an error under ANSI mode.
    """
    c = _col(c)
    return F.when(c.contains("/"), F.to_date(clean_trim(c), "d/M/yyyy")).otherwise(c.cast("date"))


def iso_date(c: str | Column) -> Column:
    return _col(c).cast("date")


def time_of_day(c: str | Column) -> Column:
    """Read ``9:30``, ``09:30`` or ``09:30:00`` and write it as ``HH:mm:ss``."""
    parsed = F.to_timestamp_ntz(_col(c), F.lit("H:mm[:ss]"))
    return F.date_format(parsed, "HH:mm:ss")


def repaired_clinic_key(
    c: str | Column, prefix: str = CLINIC_KEY_PREFIX, width: int = CLINIC_KEY_WIDTH
) -> Column:
    """Rebuild a clinic key such as ``C7`` or ``clin-7`` as ``CLIN-007``.

    A key that already starts with the prefix is kept as it is, even when short
    (``CLIN-4``).  Otherwise the first run of digits is left-padded with zeros to ``width``
    characters, or truncated to it (``C1234`` gives ``CLIN-123``); no digits give zeros.
    """
    c = _col(c)
    digits = F.regexp_extract(c, r"[0-9]+", 0)
    return F.when(c.startswith(prefix), c).otherwise(F.concat(F.lit(prefix), F.lpad(digits, width, "0")))


def money(c: str | Column) -> Column:
    """Decimal text as ``decimal(10,2)``, rounding half away from zero beyond two places."""
    return _col(c).cast(MONEY)


def is_malformed(c: str | Column, kind: str) -> Column:
    """Whether staging would fail on a value: text that is there but cannot be read as ``kind``.

    ``kind`` is ``mixed date``, ``time`` or the name of a type.
    """
    c = _col(c)
    if kind == "mixed date":
        read = F.when(c.contains("/"), F.try_to_timestamp(clean_trim(c), F.lit("d/M/yyyy")).cast("date")).otherwise(c.try_cast("date"))
    elif kind == "time":
        read = F.try_to_timestamp(c, F.lit("H:mm[:ss]"))
    else:
        read = c.try_cast(kind)
    return c.isNotNull() & read.isNull()


def full_name(first: str | Column, last: str | Column) -> Column:
    """First and last name joined by one space; NULL when either part is NULL."""
    return F.concat(_col(first), F.lit(" "), _col(last))


def null_marker_to_null(c: str | Column, marker: str) -> Column:
    """Turn the exact text ``marker`` into NULL and keep every other value."""
    c = _col(c)
    return F.when(c == F.lit(marker), F.lit(None).cast("string")).otherwise(c)


def value_shape(c: str | Column) -> Column:
    """The value with every ASCII digit replaced by 9 (``C7`` gives ``C9``)."""
    return F.regexp_replace(_col(c), r"[0-9]", "9")
