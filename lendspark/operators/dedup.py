"""Latest-version selection and duplicate detection.

Exact copies are removed with ``distinct`` first: it is a partial aggregate,
so even a row copied millions of times collapses inside each map task before
any shuffle.  The latest version per key is then kept with a semi-join against
the per-key maximum timestamp, joined on the pair (key, timestamp) so no single
key's versions need to meet in one task.

Most keys are on one row, which is its own latest version.  Only keys and
timestamps are shuffled to find the others, and rows with a key of their own
stay where they are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


MARKS = 1 << 20
"""Words of 64 bits that mark keys on several rows.  With very many such keys more rows are compared."""


def _split_by_marks(df: DataFrame, key: str, marks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows whose key is on no other row, and all that may share theirs."""
    marked = df.withColumn("__word", _word(key)).join(F.broadcast(marks), "__word", "left")
    shared = F.coalesce(F.getbit("__bits", _bit(key)) == 1, F.lit(False))
    return marked.where(~shared).select(df.columns), marked.where(shared).select(df.columns)


def _word(key: str) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(MARKS))


def _bit(key: str) -> Column:
    return F.pmod(F.shiftright(F.xxhash64(key), 32), F.lit(64)).cast("int")


def _marks(keys: DataFrame, key: str) -> DataFrame:
    return keys.groupBy(_word(key).alias("__word")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), _bit(key))).alias("__bits"))


def split_by_keys(df: DataFrame, keys: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """The rows whose ``key`` is surely not in ``keys``, and all others, which a join must decide.

    With few ``keys`` this spares most rows a shuffle.
    """
    return _split_by_marks(df, key, _marks(keys, key))


def latest_rows(df: DataFrame, key: str, ts: str, columns: Sequence[str] = ()) -> DataFrame:
    """Per ``key``, the distinct rows with the latest ``ts``.

    Exact copies (all columns equal, null equal to null) are dropped; distinct
    rows tying on the latest ``ts`` are all kept.  Idempotent: applying it to
    its own output returns the same rows.

    With ``columns`` only those are returned, still one row per distinct whole
    row: a hash of the row stands for the others, which are never shuffled.
    """
    latest = df.groupBy(key).agg(F.max(ts).alias(ts), F.count(F.lit(1)).alias("__n"))
    marks = _marks(latest.where("__n > 1"), key)
    alone, rows = _split_by_marks(df, key, marks)
    _, latest = _split_by_marks(latest, key, marks)
    if columns:
        # The hash skips nulls, so where they are counts too.
        whole = F.xxhash64(*df.columns, *[F.isnull(c) for c in df.columns])
        rows = rows.select(*dict.fromkeys([key, ts, *columns]), whole.alias("__row"))
    kept = rows.distinct().join(latest, [key, ts], "left_semi").select(*(columns or df.columns))
    return alone.where(F.col(key).isNotNull() & F.col(ts).isNotNull()).select(
        *(columns or df.columns)).unionByName(kept)


def duplicate_groups(df: DataFrame, key: str, ts: str, prefix: str) -> DataFrame:
    """Keys on two or more rows, with row and distinct-version counts and time span.

    Returns ``key, row_count, version_count, first_<prefix>, last_<prefix>``.
    Versions are counted from the distinct rows, collapsed by a partial
    aggregate before being counted per key.
    """
    rows = df.groupBy(key).agg(F.count(F.lit(1)).alias("row_count"),
                               F.min(ts).alias(f"first_{prefix}"),
                               F.max(ts).alias(f"last_{prefix}"))
    versions = df.distinct().groupBy(key).agg(F.count(F.lit(1)).alias("version_count"))
    return (rows.where(F.col("row_count") >= 2)
                .join(versions, key, "inner")
                .select(key, "row_count", "version_count", f"first_{prefix}", f"last_{prefix}"))
