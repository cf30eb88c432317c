"""Stable row fingerprints.

Ids must not depend on partitioning, run or engine, and must treat NULL explicitly, so they
are built from an explicitly formatted, delimited text of the fields: the first 15 hex digits
of its MD5 digest, read as a non-negative 64-bit integer (60 bits).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FIELD_SEPARATOR = "\x1f"  # ASCII unit separator, never part of exported text
EPOCH_NTZ = "1970-01-01 00:00:00.000000"
TS_PATTERN = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def ts_text(col: Column, null_as: str | None = EPOCH_NTZ) -> Column:
    """Wall-clock time as fixed-width text; NULL becomes ``null_as``."""
    text = F.date_format(col, TS_PATTERN)
    return F.coalesce(text, F.lit(null_as)) if null_as is not None else text


def money_text(col: Column, null_as_zero: bool = True) -> Column:
    """A decimal(18,2) amount as text such as ``-12.50``."""
    value = col.cast("decimal(18,2)")
    if null_as_zero:
        value = F.coalesce(value, F.lit(0).cast("decimal(18,2)"))
    return value.cast("string")


def fingerprint(*texts: Column) -> Column:
    """64-bit id of the already-formatted text fields (any NULL field gives NULL)."""
    joined = F.concat(*[x for t in texts for x in (t, F.lit(FIELD_SEPARATOR))][:-1])
    return F.conv(F.substring(F.md5(joined), 1, 15), 16, 10).cast("bigint")


def bucket_hash(col: Column, buckets: int) -> Column:
    """A fixed, engine-independent bucket in ``[0, buckets)`` for a text value."""
    digest = F.conv(F.substring(F.md5(F.coalesce(col.cast("string"), F.lit(""))), 1, 15), 16, 10)
    return F.pmod(digest.cast("bigint"), F.lit(buckets)).cast("int")
