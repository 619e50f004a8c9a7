"""Exact top-k inner products by searching blocks of vectors in order of their bounds.

Vectors become integers, so scores are exact.  The table is packed into shards
whose vectors are ordered so that similar ones are neighbours, and cut into
short blocks.  The largest and smallest value of a block in each component
give the highest score that a query can reach there.  A query reads its blocks
from the highest bound down and stops when no bound reaches its k-th score.

Queries travel in groups, and a task keeps the scores of one group while the
shards stream past it, so no task holds the whole table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHARD_VECTORS = 4096
BLOCK_VECTORS = 64
QUERY_GROUP = 8192
SHARD_STREAMS = 8
"""Tasks among which the shards are dealt for each group of queries."""
_READ_AT_ONCE = 8
_PACKED = "part int, vec_ids binary, vectors binary, width int"


def _usable(embedding: str) -> Column:
    finite = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(F.col(embedding).isNotNull() & finite, F.lit(False))


def _packed(vectors: DataFrame, parts: int, scale: float) -> DataFrame:
    """One row per part, which holds about the same number of vectors; their order is by likeness."""

    def pack(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("vec_id", kind="stable")
        width = int(part["embedding"].map(len).max())
        held = np.zeros((len(part), width))
        for row, values in zip(held, part["embedding"], strict=True):
            row[:len(values)] = values
        seeds = held[np.linspace(0, len(held) - 1, min(len(held), 64)).astype(int)]
        order = np.argsort((held @ seeds.T).argmax(axis=1), kind="stable")
        scaled = np.floor(held[order] * scale).astype(np.int64)
        return pd.DataFrame({
            "part": part["part"].iloc[:1], "vec_ids": [part["vec_id"].to_numpy(np.int64)[order].tobytes()],
            "vectors": [scaled.tobytes()], "width": width})

    dealt = vectors.select("vec_id", F.col("embedding").cast("array<double>"),
                           F.pmod(F.xxhash64("vec_id", F.lit(3)), F.lit(parts)).cast("int").alias("part"))
    return dealt.groupBy("part").applyInPandas(pack, _PACKED)


def top_k_products(vectors: DataFrame, queries: Column, k: int = 20, scale: float = 64) -> DataFrame:
    """The ``k`` highest inner products of each query with all other vectors.

    ``vectors`` needs ``vec_id`` and ``embedding``; rows where ``queries`` holds
    are the queries.  Each component x counts as floor(scale * x), and a shorter
    vector is filled up with zeros; sums must stay within 64 bits.  Returns
    ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; equal scores go to
    the smaller ``vec_id``.  A query with fewer than ``k`` others gets all.
    Rows without an id, and vectors that are null or hold null or non-finite
    components, take no part.  A query is never compared with rows of its own
    id; rows that repeat an id are candidates like any others.
    """
    usable = vectors.where(_usable("embedding") & F.col("vec_id").isNotNull())
    asked = usable.where(queries).dropDuplicates(["vec_id"])
    counts = usable.agg(F.count("*"), F.count_if(queries)).first()
    shards = _packed(usable, -(-max(1, counts[0]) // SHARD_VECTORS), scale)
    groups = -(-max(1, counts[1]) // QUERY_GROUP)
    group = F.explode(F.sequence(F.lit(0), F.lit(groups - 1)))
    streams = F.explode(F.sequence(F.lit(0), F.lit(SHARD_STREAMS - 1)))
    sent = (_packed(asked, groups, scale).select(
        F.col("part").alias("group"), streams.alias("stream"), F.lit(0).alias("turn"), "vec_ids", "vectors", "width")
        .unionByName(shards.select(
            group.alias("group"), F.pmod("part", F.lit(SHARD_STREAMS)).alias("stream"),
            (F.col("part") + 1).alias("turn"), "vec_ids", "vectors", "width")))
    dealt = sent.repartition(groups * SHARD_STREAMS, "group", "stream").sortWithinPartitions(
        "group", "stream", "turn")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = None
        for batch in batches:
            for row in range(batch.num_rows):
                turn, ids, held, width = (batch.column(c)[row].as_py()
                                          for c in ("turn", "vec_ids", "vectors", "width"))
                ids = np.frombuffer(ids, np.int64)
                held = np.frombuffer(held, np.int64).reshape(len(ids), width)
                if turn == 0:
                    if search:
                        yield search.result()
                    search = _Search(ids, held, k)
                elif search:
                    search.read(ids, held)
        if search:
            yield search.result()

    found = dealt.mapInArrow(search, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


class _Search:
    """The best scores so far of one group of queries."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, k: int):
        self.ids, self.queries, self.k = ids, queries, k
        self.found = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in ids]

    def read(self, ids: np.ndarray, held: np.ndarray) -> None:
        width = max(held.shape[1], self.queries.shape[1])
        held, queries = (np.pad(x, ((0, 0), (0, width - x.shape[1]))) for x in (held, self.queries))
        largest = float(np.abs(held).max(initial=0)) * float(np.abs(queries).max(initial=0)) * width
        kind = np.float64 if largest < 2 ** 53 else np.int64
        held, queries = held.astype(kind), queries.astype(kind)
        starts = np.arange(0, len(ids), BLOCK_VECTORS)
        high, low = np.maximum.reduceat(held, starts), np.minimum.reduceat(held, starts)
        bounds = np.maximum(queries, 0) @ high.T + np.minimum(queries, 0) @ low.T
        orders = np.argsort(-bounds, axis=1, kind="stable")
        inside = np.arange(BLOCK_VECTORS)
        for q, order in enumerate(orders):
            scores, names = self.found[q]
            for at in range(0, len(order), _READ_AT_ONCE):
                blocks = order[at:at + _READ_AT_ONCE]
                if len(scores) == self.k:
                    blocks = blocks[bounds[q, blocks] >= scores[-1]]
                    if not len(blocks):
                        break
                rows = (starts[blocks][:, None] + inside).ravel()
                rows = rows[rows < len(ids)]
                new = (held[rows] @ queries[q]).astype(np.int64)
                keep = ids[rows] != self.ids[q]
                if len(scores) == self.k:
                    keep &= new >= scores[-1]
                if keep.any():
                    scores, names = np.append(scores, new[keep]), np.append(names, ids[rows][keep])
                    best = np.lexsort((names, -scores))[:self.k]
                    scores, names = scores[best], names[best]
            self.found[q] = scores, names

    def result(self) -> pa.RecordBatch:
        sizes = [len(scores) for scores, _ in self.found]
        return pa.RecordBatch.from_arrays(
            [np.repeat(self.ids, sizes), np.concatenate([n for _, n in self.found]),
             np.concatenate([s for s, _ in self.found])], names=["query_id", "vec_id", "score"])
