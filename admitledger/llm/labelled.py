"""Which labelled documents a classifier may learn from."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def fold(key: Column | str, n: int) -> Column:
    """Fold 0 to n - 1 of a row, by the checksum of its id as text; null ids are in fold 0."""
    key = F.col(key) if isinstance(key, str) else key
    return F.coalesce(F.pmod(F.crc32(key.cast("string").cast("binary")), F.lit(n)), F.lit(0)).cast("int")
