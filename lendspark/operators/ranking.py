"""Top row per group, global top-k and tiling, without single-task windows.

``top_row_per_group`` picks each group's first row under an ordering with a
``max`` of a struct: an ordinary aggregate, partially evaluated in every map
task, so a group holding a third of the table is reduced in parallel instead
of being sorted in one window task.  Per-group totals can be computed in the
same aggregation, so a query needing both costs one shuffle.

``ntile_positions`` cuts a global order into ``n`` near-equal tiles, as SQL's
``NTILE`` does, but without the single partition an unpartitioned window
needs: rows are range-partitioned on the order, each range computes its
running totals locally, and the ranges' own totals (one row per range, a
bounded table) supply each range's offset.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendspark.session import reliable_checkpoint


@dataclass(frozen=True)
class Order:
    """One sort key: a column, its direction and where nulls go."""
    column: str
    descending: bool = False
    nulls_last: bool = True

    def max_key(self) -> list[Column]:
        """Struct fields whose maximum is the first row under this order.

        Struct comparison ranks null lowest, so a leading is-null flag puts
        nulls where they belong; negation turns ascending into a maximum.
        """
        c = F.col(self.column)
        flag = c.isNull() if not self.nulls_last else c.isNotNull()
        value = c if self.descending else _negate(c)
        return [flag, value]


def _negate(c: Column) -> Column:
    # Ascending order as a maximum: negate numbers; for any other type the
    # caller must pass a numeric surrogate.
    return -c


def top_row_per_group(df: DataFrame, keys: list[str], order: list[Order],
                      payload: list[str], aggregates: list[Column] | None = None,
                      row_field: str = "__top") -> DataFrame:
    """Each group's first row under ``order``, plus optional group aggregates.

    Returns ``keys``, the ``payload`` columns of the first row and the
    ``aggregates`` (named columns such as ``F.sum('x').alias('total')``).
    Order columns must be numeric or timestamps (ascending text is not
    supported).  One aggregation, hence one shuffle, with map-side combining.
    """
    order_fields = []
    for i, o in enumerate(order):
        flag, value = o.max_key()
        order_fields += [flag.alias(f"__o{i}f"), value.alias(f"__o{i}v")]
    packed = F.struct(*order_fields, F.struct(*[F.col(c) for c in payload]).alias("row"))
    aggs = [F.max(packed).alias(row_field)] + list(aggregates or [])
    out = df.groupBy(*keys).agg(*aggs)
    return out.select(*keys, *[F.col(f"{row_field}.row.{c}").alias(c) for c in payload],
                      *[c for c in out.columns if c not in keys and c != row_field])


def top_k(df: DataFrame, k: int, order: list[Column], rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows under ``order`` with a 1-based ``rank`` column.

    ``orderBy(...).limit(k)`` plans as a per-partition top-k followed by a
    merge of at most ``k`` rows per partition, so no task sees the whole input.
    The rank is then numbered over those ``k`` rows only.
    """
    top = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return top.withColumn(rank_name, F.row_number().over(w))


def ntile_positions(df: DataFrame, n: int, order: list[Column], weight: str | None = None,
                    tile_name: str = "tile", ranges: int | None = None) -> DataFrame:
    """Tile number of each row's first position when ``order`` is cut into ``n`` tiles.

    Each row of ``df`` stands for ``weight`` consecutive positions (1 when
    ``weight`` is None); the tile is that of the row's first position, exactly
    as ``NTILE(n)`` numbers a sequence of ``sum(weight)`` rows: sizes differ by
    at most one and larger tiles come first.  ``order`` must be a total order.

    The rows are checkpointed together with their range number.  Range bounds
    come from a sample, so running totals and range totals agree only when both
    are taken from the same ranges.
    """
    spark = df.sparkSession
    w = F.col(weight).cast("long") if weight else F.lit(1).cast("long")
    parts = ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = reliable_checkpoint(df.withColumn("__w", w).repartitionByRange(parts, *order)
                                 .withColumn("__range", F.spark_partition_id()))
    in_range = Window.partitionBy("__range").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    local = ranged.withColumn("__upto", F.sum("__w").over(in_range))
    # One row per range: a table bounded by the number of ranges.
    totals = ranged.groupBy("__range").agg(F.sum("__w").alias("__range_total"))
    offsets = totals.select(
        "__range",
        F.coalesce(F.sum("__range_total").over(
            Window.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0)).alias("__offset"),
        F.sum("__range_total").over(Window.partitionBy(F.lit(1))).alias("__n"))
    pos = (local.join(F.broadcast(offsets), "__range")
                .withColumn("__p", F.col("__offset") + F.col("__upto") - F.col("__w") + 1))
    q = F.floor(F.col("__n") / n)
    r = F.col("__n") - q * n
    big = r * (q + 1)
    tile = F.when(F.col("__p") <= big, F.ceil(F.col("__p") / (q + 1))).otherwise(
        r + F.ceil(F.try_divide(F.col("__p") - big, q)))
    return pos.withColumn(tile_name, tile.cast("long")).drop(
        "__w", "__range", "__upto", "__offset", "__n", "__p")
