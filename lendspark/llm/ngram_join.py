"""Exact similarity join of documents on their sets of word n-grams.

Two documents are linked when the Jaccard similarity of their n-gram sets
reaches a threshold.  No link is missed, yet documents are compared only where
a link is possible:

* Documents with equal sets are one class, which is compared once.
* The range of n-gram hashes is cut into more parts than two linked sets can
  have differing n-grams, so two linked sets agree exactly on some part.  The
  number of parts follows from the size band, and a set near the upper end of
  its band also takes the next band's parts.  n-grams that very many documents
  share are left out of the parts, which can only make two sets differ less;
  documents that hold little else are matched on their whole sets as well.
  Classes that agree on a part, directly or through others, form a
  neighbourhood.
* A neighbourhood is compared in tiles: blocks of one size band against blocks
  of the same or the next band.  Tiles first see only bitmap signatures, whose
  bit counts bound each overlap from above.  The n-gram sets follow for classes
  that have a possible partner, and pairs that pass the bound and are not yet
  connected have their sorted n-gram arrays intersected.

A tile returns one link per document that it connects, never all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendspark.llm.components import connected_components
from lendspark.llm.tables import send_small_batches, stored
from lendspark.llm.text_arrays import mix, shingle_sets, slices_by_bytes

BAND_GROWTH = 1.4
"""How much larger the sets of the next band are when choosing parts."""

COMMON_SHARE = 1 / 5000
"""Share of the documents from which an n-gram counts as common, but at least ``COMMON_LEAST``."""

COMMON_LEAST = 20

COUNTED_AT_ONCE = 1 << 22
"""n-grams that a task sorts at a time to find the common ones."""

PARTS_IN_TASK = 1 << 20
"""About how many parts a task sorts, which keeps them in memory however many documents there are."""

RARE_SHARE = 0.6
"""Share of rare n-grams in a document down to which its parts alone are enough."""

BLOCK_SHINGLES = 1 << 20
"""n-grams in a block, which bounds the memory of a tile whatever the documents' lengths."""

BLOCK_COST = 1024
"""What a document counts in a block besides its n-grams, so that blocks of tiny texts stay short."""

FILTER_BITS = 1 << 26
"""Bits of the map that tells which texts have a neighbourhood."""

LEAST_BITS = 1024
"""Bits in the signature of a small set; a larger one has at least a bit for each n-gram."""


def similarity_components(docs: DataFrame, words: int = 5,
                          similarity: Fraction = Fraction(8, 10)) -> DataFrame:
    """Group documents that are linked by n-gram similarity, directly or through others.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns
    one row per input row: ``doc_id``, ``n_shingles`` (size of its set) and
    ``component_id``, the least ``doc_id`` of its group.  A null or blank text
    has an empty set and a group of its own.  Repeated rows, and rows that
    share a ``doc_id`` with different texts, are treated one by one.  A row
    without ``doc_id`` links others, but never names a group unless no member
    has an id.
    """
    send_small_batches(docs)
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    profiles = stored(_profiles(texts, words), "set-profiles")
    classes = stored(profiles.where("n_shingles > 0").groupBy("node").agg(
        F.min(F.struct("doc_id", "text_key")).alias("sample"), F.min("doc_id").alias("least_id"),
        F.min("n_shingles").alias("n_shingles"), F.any_value("bits").alias("bits")), "set-classes")
    nearby = connected_components(_shared_parts(texts, words, similarity, _part_tasks(profiles)))
    links = _tile_links(_tiles(texts, classes, nearby, words, similarity), similarity)
    groups = connected_components(links)
    named = classes.select("node", "least_id").join(groups, "node", "left").withColumn(
        "component", F.coalesce("component", "node"))
    names = named.groupBy("component").agg(F.min("least_id").alias("component_id"))
    found = named.join(names, "component").select("node", "component_id")
    return profiles.join(found, "node", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def drop_near_copies(docs: DataFrame, words: int = 5,
                     similarity: Fraction = Fraction(8, 10)) -> DataFrame:
    """Keep one document of each group of near copies: the one with the least ``doc_id``.

    All columns stay.  Documents without words, and rows without ``doc_id``,
    are kept; of rows repeating the kept ``doc_id`` one stays.  The ids to drop are
    stored first: Spark then knows that they are few, and sends them to the texts
    rather than shuffling all texts.
    """
    groups = stored(similarity_components(docs, words, similarity), "copy-groups")
    lost = stored(groups.where("n_shingles > 0 AND doc_id != component_id").select("doc_id").distinct(), "near-copies")
    kept = docs.join(lost, "doc_id", "left_anti")
    repeated = stored(groups.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("doc_id").count().where(
        "count > 1").select("doc_id"), "repeated-ids")
    if repeated.isEmpty():
        return kept
    return kept.join(repeated, "doc_id", "left_anti").unionByName(
        kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])).select(docs.columns)


def _parts_by_band(similarity: Fraction, longest: int) -> list[tuple[int, int, int]]:
    """``(least size, parts, spare parts)`` of each size band up to ``longest``.

    Two linked sets of sizes a and b differ in at most (a + b)(1 - s)/(1 + s)
    n-grams.  With ``spare + 1`` more parts than that, they agree on that many
    parts, so a part on which both are empty matters only to a set with more
    empty parts than ``spare``; the spare parts are chosen to make that rare.
    """
    bands, low = [], 1
    while low <= longest:
        high = max(low + 1, math.ceil(low * BAND_GROWTH))
        differ = math.floor(2 * (high - 1) * (1 - similarity) / (1 + similarity))
        spare = 0
        while True:
            parts = differ + 1 + spare
            fill = RARE_SHARE * low / parts
            empty = math.exp(-fill)
            spread = math.sqrt(max(0.0, parts * (empty - (1 + fill) * empty * empty)))
            if parts == 1 or spare + 1 > parts * empty + 3 * spread or parts > 2 * low:
                break
            spare += 1
        bands.append((low, parts, spare))
        low = high
    return bands


def _common_shingles(docs: DataFrame, words: int) -> np.ndarray:
    """Hashes of the n-grams that very many documents hold, sorted.

    Tasks count the n-grams of a few thousand documents at a time and pass on those that repeat, so
    a count may be a little low.  That is harmless, since any choice of common
    n-grams gives the same links.  The result is bounded: at most
    ``1 / COMMON_SHARE`` times the n-grams of an average document.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [np.zeros(0, np.uint64)], 0
        for whole in batches:
            for batch in slices_by_bytes(whole, "text"):
                held.append(np.concatenate([np.zeros(0, np.uint64), *shingle_sets(batch.column("text"), words)]))
                size += len(held[-1])
                if size > COUNTED_AT_ONCE:
                    yield _repeated(held)
                    held, size = [np.zeros(0, np.uint64)], 0
        yield _repeated(held)

    least = max(COMMON_LEAST, int(docs.count() * COMMON_SHARE))
    found = docs.select("text").mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(
        F.sum("n").alias("n")).where(F.col("n") >= least).select("shingle").toPandas()
    return np.sort(found["shingle"].to_numpy(np.int64).view(np.uint64))


def _repeated(held: list[np.ndarray]) -> pa.RecordBatch:
    """Values that occur more than once, and how often."""
    values = np.concatenate(held)
    values.sort()
    repeated, more = np.unique(values[1:][values[1:] == values[:-1]], return_counts=True)
    return pa.RecordBatch.from_arrays(
        [repeated.view(np.int64), (more + 1).astype(np.int64)], names=["shingle", "n"])


def _part_keys(found: np.ndarray, common: np.ndarray, bands: list[tuple[int, int, int]], lows: np.ndarray,
               similarity: Fraction) -> np.ndarray:
    """Hashes of the parts of a sorted set, for each band that may hold a linked set as large or larger."""
    rare = found
    if len(common):
        rare = found[common[np.minimum(np.searchsorted(common, found), len(common) - 1)] != found]
    size = len(found)
    first = int(np.searchsorted(lows, size, side="right")) - 1
    last = int(np.searchsorted(lows, math.floor(size / similarity), side="right")) - 1
    keys = []
    for band in range(first, last + 1):
        _, parts, spare = bands[band]
        names = mix(np.arange(parts, dtype=np.uint64) + np.uint64((band << 40) + 1))
        contents, filled = _parts(rare, parts)
        keys.append(mix(contents[filled] ^ names[filled]))
        if parts - int(filled.sum()) > spare:
            contents, filled = _parts(found, parts)
            if parts - int(filled.sum()) > spare:
                filled[:] = True
            keys.append(mix(contents[filled] ^ ~names[filled]))
    return np.concatenate(keys).view(np.int64)


def _parts(found: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash of what a sorted set has in each of ``parts`` equal ranges, and whether it has anything."""
    limits = np.arange(1, parts, dtype=np.uint64) * np.uint64((2**64 - 1) // parts)
    cuts = np.concatenate([[0], np.searchsorted(found, limits), [len(found)]])
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(found + np.uint64(1)))])
    return sums[cuts[1:]] - sums[cuts[:-1]], cuts[1:] > cuts[:-1]


def _set_ids(sets: list[np.ndarray]) -> np.ndarray:
    """A 64-bit hash of each set, equal for equal sets."""
    return mix(np.array([mix(s).sum(dtype=np.uint64) for s in sets], np.uint64)).view(np.int64)


def _profiles(docs: DataFrame, words: int) -> DataFrame:
    """Per document its set's size and signature, and ``node``, the id of its class: all with this set."""

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices_by_bytes(whole, "text"):
                sets = shingle_sets(batch.column("text"), words)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), batch.column("text_key"), pa.array([len(s) for s in sets], pa.int64()),
                     _set_ids(sets), pa.array([_bitmap(s).tobytes() for s in sets], pa.binary())],
                    names=["doc_id", "text_key", "n_shingles", "node", "bits"])

    return docs.select("doc_id", "text", F.xxhash64("text").alias("text_key")).mapInArrow(
        profile, "doc_id long, text_key long, n_shingles long, node long, bits binary")


def _part_tasks(profiles: DataFrame) -> int:
    """How many tasks the parts are dealt to.  Most sets have at most as many parts as n-grams."""
    return max(1, math.ceil((profiles.agg(F.sum("n_shingles")).first()[0] or 0) / PARTS_IN_TASK))


def _shared_parts(docs: DataFrame, words: int, similarity: Fraction, tasks: int) -> DataFrame:
    """Links from each class to the least class that agrees with it on a part."""
    common = _common_shingles(docs, words)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bands = _parts_by_band(similarity, 1 << 12)
        for whole in batches:
            for batch in slices_by_bytes(whole, "text"):
                sets = [s for s in shingle_sets(batch.column("text"), words) if len(s)]
                largest = max(map(len, sets), default=0) / similarity
                if largest >= bands[-1][0]:
                    bands = _parts_by_band(similarity, 2 * math.ceil(largest))
                lows = np.array([low for low, _, _ in bands])
                parts = [_part_keys(s, common, bands, lows, similarity) for s in sets]
                yield pa.RecordBatch.from_arrays(
                    [np.concatenate([np.zeros(0, np.int64), *parts]), np.repeat(_set_ids(sets), list(map(len, parts)))],
                    names=["part", "node"])

    # Both uses below read one shuffle, since they ask for the same rows in the same places.
    parts = docs.select("text").mapInArrow(cut, "part long, node long").where(
        "part IS NOT NULL AND node IS NOT NULL").repartition(tasks, "part")
    shared = parts.groupBy("part").agg(F.min("node").alias("b"), F.max("node").alias("top")).where(
        "b < top").select("part", "b")
    return parts.join(shared, "part").where("node != b").select(F.col("node").alias("a"), "b").distinct()


def _placed(members: DataFrame) -> DataFrame:
    """``members(component, band, n_shingles, node, ...)``, once for each ``tile`` that a class takes part in."""
    cost = F.sum(F.col("n_shingles") + BLOCK_COST)
    blocks = members.groupBy("component", "band").agg(
        F.ceil(cost / BLOCK_SHINGLES).cast("int").alias("blocks"), cost.alias("cost"))
    whole = blocks.groupBy("component").agg((F.sum("cost") <= BLOCK_SHINGLES).alias("single"))
    blocks = blocks.join(whole, "component").select("component", "band", "blocks", "single")
    above = blocks.select("component", (F.col("band") - 1).alias("band"), F.col("blocks").alias("above"))
    below = blocks.select("component", (F.col("band") + 1).alias("band"), F.col("blocks").alias("below"))
    plan = blocks.join(above, ["component", "band"], "left").join(
        below, ["component", "band"], "left").fillna(0, ["above", "below"])

    own = F.pmod(F.hash("node"), F.col("blocks"))
    upto = lambda n: F.when(n > 0, F.sequence(F.lit(0), n - 1)).otherwise(F.array().cast("array<int>"))
    tile = lambda kind, band, x, y: F.struct(
        F.lit(kind).alias("kind"), band.alias("low_band"), x.cast("int").alias("x"), y.cast("int").alias("y"))
    tiles = F.when(F.col("single"), F.array(tile(0, F.lit(0), F.lit(0), F.lit(0)))).otherwise(F.concat(
        F.transform(upto(F.col("blocks")), lambda k: tile(
            1, F.col("band"), F.least(k, own), F.greatest(k, own))),
        F.transform(upto(F.col("above")), lambda k: tile(2, F.col("band"), own, k)),
        F.transform(upto(F.col("below")), lambda k: tile(2, F.col("band") - 1, k, own))))

    return members.join(plan, ["component", "band"]).withColumn("tile", F.explode(tiles))


def _with_possible_partner(members: DataFrame, similarity: Fraction) -> DataFrame:
    """The members that some other member of a tile may be linked to, judged by their signatures."""

    def find(tile: pd.DataFrame) -> pd.DataFrame:
        tile = tile.sort_values("n_shingles", kind="stable")
        possible = np.zeros(len(tile), bool)
        bits = [np.frombuffer(b, np.uint64) for b in tile["bits"]]
        for i, near in _possible_partners(tile["n_shingles"].to_numpy(), bits, similarity):
            possible[near] = True
            possible[i] |= len(near) > 0
        return tile.loc[possible, ["node"]]

    found = _placed(members).select("component", "tile", "node", "n_shingles", "bits").groupBy(
        "component", "tile").applyInPandas(find, "node long").distinct()
    return members.drop("bits").join(found, "node")


def _tiles(docs: DataFrame, classes: DataFrame, nearby: DataFrame, words: int,
           similarity: Fraction) -> DataFrame:
    """Classes that may have a link, with their sorted sets, once for each tile they take part in."""
    band = F.floor(F.log(F.col("n_shingles")) / math.log(1 / similarity) + 1e-9)
    neighbours = stored(nearby.join(classes, "node").select(
        "node", "component", "n_shingles", F.col("sample.doc_id").alias("sample_id"),
        F.col("sample.text_key").alias("sample_key"), band.cast("int").alias("band"), "bits"), "neighbours")
    members = stored(_with_possible_partner(neighbours, similarity), "tile-members")
    wanted = _text_filter(members)

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole_batch in batches:
            place = whole_batch.column("key").to_numpy() & (FILTER_BITS - 1)
            near = (wanted[place >> 6] >> (place & 63)) & 1
            for batch in slices_by_bytes(whole_batch.filter(pa.array(near == 1)), "text"):
                found = [s.tobytes() for s in shingle_sets(batch.column("text"), words)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id"), batch.column("key"), pa.array(found, pa.binary())],
                    names=["id", "key", "shingles"])

    texts = docs.select(F.col("doc_id").alias("id"), F.xxhash64("text").alias("key"), "text").mapInArrow(
        sets, "id long, key long, shingles binary")
    placed = _placed(members).select("node", "component", "sample_id", "sample_key", "tile")
    same = placed.sample_id.eqNullSafe(texts.id) & (placed.sample_key == texts.key)
    return placed.join(texts, same).select("node", "component", "tile", "shingles")


def _text_filter(samples: DataFrame) -> np.ndarray:
    """A bitmap of fixed size with the text keys that occur in ``samples``.

    It spares texts that have no near copy the way through the join below.  With
    very many samples it lets more of them pass, and the join still decides.
    """
    place = f"(sample_key & {FILTER_BITS - 1})"
    words = samples.groupBy(F.expr(f"shiftright({place}, 6)").alias("word")).agg(
        F.expr(f"bit_or(shiftleft(1L, cast({place} & 63 AS int)))").alias("bits")).toPandas()
    found = np.zeros(FILTER_BITS // 64, np.int64)
    found[words["word"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64)
    return found


def _tile_links(tiles: DataFrame, similarity: Fraction) -> DataFrame:
    """Links that connect similar classes of each tile: from each class to the least of its group."""
    over, under = similarity.numerator, similarity.denominator

    def compare(tile: pd.DataFrame) -> pd.DataFrame:
        sets = [np.frombuffer(s, np.uint64) for s in tile["shingles"]]
        order = np.argsort([len(s) for s in sets], kind="stable")
        nodes, sets = tile["node"].to_numpy()[order], [sets[i] for i in order]
        sizes = np.array([len(s) for s in sets], np.int64)
        group = np.arange(len(sets))
        for i, near in _possible_partners(sizes, [_bitmap(s) for s in sets], similarity):
            near = near[group[near] != group[i]]
            while len(near):
                j, near = near[-1], near[:-1]
                shared = _shared(sets[j], sets[i])
                if under * shared >= over * (sizes[i] + sizes[j] - shared):
                    group[group == group[j]] = group[i]
                    near = near[group[near] != group[i]]
        least = pd.Series(nodes).groupby(group).transform("min").to_numpy()
        return pd.DataFrame({"a": nodes[least != nodes], "b": least[least != nodes]}, dtype="int64")

    return tiles.groupBy("component", "tile").applyInPandas(compare, "a long, b long")


def _possible_partners(sizes: np.ndarray, bits: list[np.ndarray],
                       similarity: Fraction) -> Iterator[tuple[int, np.ndarray]]:
    """For each set, the earlier ones that it may be linked to.  ``sizes`` ascend.

    Signatures of different widths are compared after folding the wider one.
    """
    over, under = similarity.numerator, similarity.denominator
    widths = np.array([len(b) for b in bits])
    starts = np.flatnonzero(np.append(True, widths[1:] != widths[:-1]))
    ends = np.append(starts[1:], len(bits))
    tables = [np.stack(bits[a:b]) for a, b in zip(starts, ends, strict=True)]
    for i in range(1, len(sizes)):
        low = int(np.searchsorted(sizes, -(-over * sizes[i] // under)))
        if low >= i:
            continue
        differ = []
        for a, b, table in zip(starts, ends, tables, strict=True):
            first, last = max(a, low), min(b, i)
            if first < last:
                own = np.bitwise_xor.reduce(bits[i].reshape(-1, table.shape[1]), axis=0)
                differ.append(np.bitwise_count(table[first - a:last - a] ^ own).sum(axis=1, dtype=np.int64))
        both = sizes[low:i] + sizes[i]
        overlap = (both - np.concatenate(differ)) // 2
        yield i, low + np.flatnonzero(under * overlap >= over * (both - overlap))


def _bitmap(found: np.ndarray) -> np.ndarray:
    """One bit per n-gram hash, flipped for each n-gram that falls on it.

    Two sets whose bitmaps differ in d bits differ in at least d n-grams.
    """
    width = max(LEAST_BITS, 1 << (len(found) - 1).bit_length())
    places = (found & np.uint64(width - 1)).astype(np.int64)
    odd = (np.bincount(places, minlength=width) & 1).astype(bool)
    return np.packbits(odd).view(np.uint64)


def _shared(a: np.ndarray, b: np.ndarray) -> int:
    """Size of the intersection of two sorted arrays of distinct values."""
    at = np.searchsorted(b, a)
    at[at == len(b)] = 0
    return int((b[at] == a).sum())
