"""Small reproducible samples of large tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F


def first_by_hash(rows: DataFrame, n: int, condition: Column | None = None) -> list[Row]:
    """The ``n`` distinct rows with the smallest hashes, of those for which ``condition`` holds.

    Hashes are spread evenly, so only rows below a bound are looked at, and the
    bound rises until enough are found.  The driver gets a few times ``n`` rows at
    most, however many tasks read the table.
    """
    total, key = rows.count(), F.xxhash64(*rows.columns)
    share = min(1.0, 2 * n / max(1, total))
    while True:
        some = rows.where(key <= min(int(share * 2 ** 64) - 2 ** 63, 2 ** 63 - 1))
        if condition is not None:
            some = some.where(condition)
        found = some.distinct().withColumn("__hash", key).collect()
        if len(found) >= n or share >= 1:
            found.sort(key=lambda row: (row["__hash"], str(row)))
            return found[:n]
        share = min(1.0, 4 * share)
