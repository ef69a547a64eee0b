"""Checksums for detecting whether an input has changed since a stored result was computed."""

import hashlib
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, xxhash64


def checksum(columns: Sequence[str]) -> Column:
    """Aggregate rows into an order-independent checksum string that changes on any insert, update or delete."""
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    row_hash = xxhash64(*columns, *(col(name).isNull() for name in columns))
    return concat_ws("/", count("*"), F.sum(row_hash.cast("decimal(38, 0)")))


def fingerprint(*parts: object) -> str:
    """Return a short digest of checksums and settings."""
    return hashlib.sha256(repr(parts).encode()).hexdigest()[:32]
