"""Hard negatives for contrastive training, by a secondary sort of scored pairs.

Vectors become integers, so scores are exact.  Anchors meet all vectors in packed
blocks.  A first pass finds each anchor's positives.  A second one keeps, of each
block, the pairs that can become negatives: the block's first few rows within each
positive's window of scores.  These pairs are shuffled by anchor and sorted by
(anchor, descending score, id).  A single pass over the sorted rows opens a window
at each positive and emits the negatives that follow, so an anchor's pairs are
never held together.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendspark.llm.tables import stored

BLOCK_VECTORS = 16_384
ANCHOR_GROUP = 512
_SCORED_AT_ONCE = 64
_PACKED = "block int, vec_ids binary, labels binary, vectors binary, windows binary"


def _usable(embedding: str) -> Column:
    finite = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(F.col(embedding).isNotNull() & finite, F.lit(False))


def _matrix(lists: pa.ChunkedArray) -> np.ndarray:
    """Lists of integers as the rows of a matrix, short ones filled up with zeros."""
    lists = lists.combine_chunks()
    sizes = np.diff(lists.offsets.to_numpy())
    filled = np.zeros((len(sizes), int(sizes.max(initial=0))), np.int64)
    filled[np.arange(filled.shape[1]) < sizes[:, None]] = lists.flatten().to_numpy()
    return filled


def _packed(rows: DataFrame, blocks: int) -> DataFrame:
    """One row per block of about the same number of vectors, in order of ``vec_id``."""

    def pack(block: pa.Table) -> pa.Table:
        block = block.take(np.argsort(block["vec_id"].to_numpy(), kind="stable"))
        return pa.table([
            block["block"][:1], [block["vec_id"].to_numpy().tobytes()], [block["label"].to_numpy().tobytes()],
            [_matrix(block["vector"]).tobytes()], [_matrix(block["windows"]).tobytes()]],
            names=["block", "vec_ids", "labels", "vectors", "windows"])

    block = F.pmod(F.xxhash64("vec_id", "vector"), F.lit(blocks)).cast("int")
    return rows.select("vec_id", "label", "vector", "windows", block.alias("block")).groupBy("block").applyInArrow(
        pack, _PACKED)


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of the rows of two integer matrices; missing columns count as zeros."""
    width = min(a.shape[1], b.shape[1])
    a, b = a[:, :width], b[:, :width]
    largest = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * width
    return (a.astype(float) @ b.T.astype(float)).astype(np.int64) if largest < 2 ** 53 else a @ b.T


def _first(places: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Of some places in a row of scores those of the ``k`` highest; of equal scores the first."""
    if len(places) <= k:
        return places
    held = scores[places]
    least = np.partition(held, len(held) - k)[len(held) - k]
    above = places[held > least]
    return np.concatenate([above, places[held == least][:k - len(above)]])


def _scored(anchors: DataFrame, blocks: DataFrame, count: int,
            choose: Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], np.ndarray]) -> DataFrame:
    """Score packed anchors against all packed vectors and return the pairs that ``choose`` keeps.

    For one anchor and block, ``choose(scores, alike, unlike, windows)`` names the
    places to keep; ``alike`` and ``unlike`` tell which rows have the anchor's label
    and which another one.  Rows with the anchor's own id are neither.
    """
    asked = anchors.select(
        F.explode(F.sequence(F.lit(0), F.lit(count - 1))).alias("block"),
        *(F.col(c).alias(f"anchor_{c}") for c in ("vec_ids", "labels", "vectors", "windows")))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                ids, labels, vectors, anchor_ids, anchor_labels, anchor_vectors, windows = (
                    np.frombuffer(batch.column(c)[row].as_py(), np.int64) for c in (
                        "vec_ids", "labels", "vectors", "anchor_vec_ids", "anchor_labels", "anchor_vectors",
                        "anchor_windows"))
                vectors = vectors.reshape(len(ids), -1)
                anchor_vectors, windows = (x.reshape(len(anchor_ids), -1) for x in (anchor_vectors, windows))
                for start in range(0, len(anchor_ids), _SCORED_AT_ONCE):
                    scores = _products(anchor_vectors[start:start + _SCORED_AT_ONCE], vectors)
                    kept = []
                    for anchor, found in enumerate(scores, start):
                        same, other = labels == anchor_labels[anchor], ids != anchor_ids[anchor]
                        kept.append(choose(found, same & other, ~same & other, windows[anchor]))
                    yield pa.RecordBatch.from_arrays(
                        [np.repeat(anchor_ids[start:start + _SCORED_AT_ONCE], [len(k) for k in kept]),
                         ids[np.concatenate(kept)], np.concatenate([s[k] for s, k in zip(scores, kept, strict=True)])],
                        names=["anchor_id", "vec_id", "score"])

    return asked.join(blocks, "block").mapInArrow(score, "anchor_id long, vec_id long, score long")


def _emitted(rows: Iterator[tuple[int, int, bool, int]], low: int, high: int, k: int) -> Iterator[tuple]:
    """Negatives of the windows that positives open in rows sorted by anchor and falling score."""
    current, windows = None, []
    for anchor, score, negative, vec_id in rows:
        if anchor != current:
            current, windows = anchor, []
        if not negative:
            windows.append([vec_id, score, 0])
            continue
        for window in windows:
            positive, reached, emitted = window
            if emitted < k and low * reached <= 100 * score <= high * reached:
                window[2] += 1
                yield anchor, positive, emitted + 1, vec_id, reached, score


def mine_hard_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 10,
                        window: tuple[int, int] = (30, 90), scale: float = 256) -> DataFrame:
    """For each anchor and positive the highest-scoring rows of other labels within a window of scores.

    ``vectors`` needs ``vec_id``, ``label`` (an integer) and ``embedding``; rows
    where ``anchors`` holds are the anchors.  Each component x counts as
    floor(scale * x), a shorter vector is filled up with zeros, and a pair's
    score is its inner product; 100 times a score must stay within 64 bits.  An
    anchor's positives are its ``positives`` highest-scoring other rows of the same
    label.  Its negatives for a positive of score p are the first ``negatives``
    rows of other labels whose score is from ``window[0]`` to ``window[1]`` percent
    of p.  Equal scores go to the smaller ``vec_id``.

    Returns ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``,
    ``positive_score`` and ``negative_score``.  Rows with a null id, label or
    vector, or with null or non-finite components, take no part.  Rows that repeat
    an id count as often as they occur, though never against an anchor of their
    id; of an anchor's rows the one with the smallest label and vector counts.
    """
    usable = vectors.where(_usable("embedding") & F.col("vec_id").isNotNull() & F.col("label").isNotNull())
    scaled = usable.select(
        F.col("vec_id").cast("long"), F.col("label").cast("long"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("vector"),
        F.array().cast("array<long>").alias("windows"), F.coalesce(anchors, F.lit(False)).alias("asked"))
    count = -(-scaled.count() // BLOCK_VECTORS) or 1
    blocks = stored(_packed(scaled, count), "vectors").drop("windows")
    asked = stored(scaled.where("asked").groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("first"))
                   .select("vec_id", "first.*", F.array().cast("array<long>").alias("windows")), "anchors")
    groups = -(-asked.count() // ANCHOR_GROUP) or 1

    def own_label(scores: np.ndarray, alike: np.ndarray, *_: np.ndarray) -> np.ndarray:
        return _first(np.flatnonzero(alike), scores, positives)

    low, high = window

    def in_windows(scores: np.ndarray, _: np.ndarray, unlike: np.ndarray, reached: np.ndarray) -> np.ndarray:
        return np.unique(np.concatenate([
            _first(np.flatnonzero(unlike & (low * p <= 100 * scores) & (100 * scores <= high * p)), scores, negatives)
            for p in np.unique(reached)]))

    best = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "vec_id")
    nearest = stored(_scored(_packed(asked, groups), blocks, count, own_label).withColumn(
        "place", F.row_number().over(best)).where(F.col("place") <= positives).drop("place"), "positives")
    reached = nearest.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list("score").alias("windows"))
    found = _scored(_packed(asked.drop("windows").join(reached, "vec_id"), groups), blocks, count, in_windows)

    pairs = nearest.withColumn("negative", F.lit(False)).unionByName(found.withColumn("negative", F.lit(True)))
    # Of equal scores positives come first, so that their windows are open in time.
    ordered = pairs.repartition("anchor_id").sortWithinPartitions("anchor_id", F.desc("score"), "negative", "vec_id")
    columns = ["anchor_id", "score", "negative", "vec_id"]
    result = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    names = [field.split()[0] for field in result.split(", ")]

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches
                for row in zip(*(batch.column(c).to_pylist() for c in columns), strict=True))
        emitted = _emitted(rows, low, high, negatives)
        while some := list(islice(emitted, 10_000)):
            held = [pa.array(c, pa.int64()) for c in zip(*some, strict=True)]
            held[2] = held[2].cast(pa.int32())
            yield pa.RecordBatch.from_arrays(held, names=names)

    return ordered.select(*columns).mapInArrow(emit, result)
