"""Pack tokenised documents into training sequences of a fixed length.

Only the number of pieces of each length matters for packing, so the plan is
made from that histogram, whose size does not grow with the corpus:

1. Lengths are rounded up to a coarse grid, and all patterns of two to four
   lengths that fill a sequence exactly are listed.
2. Non-negative least squares finds how often to repeat each pattern so that
   together they use up the histogram; counts are rounded.
3. Sequences that did not become full are broken up again if that saves any.
4. What is left over goes, longest first, into the fullest sequence with room.

Pieces of one length are interchangeable, so each piece then finds its place
from its number among the pieces of its length.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendspark.llm.tables import send_small_batches, stored

GRID_CELLS = 128
"""Cells that a full sequence has on the coarse grid of lengths."""

FOUR_PIECE_CELLS = 32
"""Patterns of four pieces have lengths that are multiples of this fraction of a sequence."""

_SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
"""How the byte-level vocabulary splits a text before merging bytes."""

FITTED_SHARES = (1, 0.9, 0.5, 0.25, 0.1)
"""Shares of the fitted patterns to try: the other pieces, of all lengths, fill up what rounding leaves open."""

LONG_SPACE = 100_000
"""White space of this length makes the fast encoder's pattern search give up."""

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


class _Encoder:
    """Token ids of a text, as ``tokenizers`` gives them for ``byte_bpe_50k.json``.

    The same vocabulary is loaded as ranks, which encode several times faster.
    A text that may hold a special token's string, or very long white space, goes
    through ``tokenizers``.
    """

    def __init__(self, folder: str):
        import tiktoken
        self._file = os.path.join(folder, "byte_bpe_50k.json")
        with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._ranks = tiktoken.Encoding("bytes", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})
        self._whole = None
        self._long_space = re.compile(rf"\s{{{LONG_SPACE}}}")

    def __call__(self, text: str) -> np.ndarray:
        if "<|" not in text and (len(text) < LONG_SPACE or not self._long_space.search(text)):
            return np.array(self._ranks.encode_ordinary(text), np.uint32)
        if self._whole is None:
            from tokenizers import Tokenizer
            self._whole = Tokenizer.from_file(self._file)
        return np.array(self._whole.encode(text, add_special_tokens=False).ids, np.uint32)


def token_pieces(docs: DataFrame, tokenizer_dir: str, capacity: int = 2048) -> DataFrame:
    """Tokenise ``docs(doc_id, text)`` and cut what is longer than ``capacity``.

    A document is its token ids and a closing id 0; a null text is empty.  Texts of
    any length are encoded whole, and repeated rows each give their pieces.  Of
    a cut document every piece but the first has ``capacity`` tokens.  Returns
    ``doc_id``, ``piece`` (from 0), ``start`` and ``length`` in tokens, and
    ``ids_crc32`` over the ids as little-endian 32-bit numbers.
    """

    send_small_batches(docs)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _Encoder(tokenizer_dir)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                ids = np.append(encoder(text.as_py() or ""), np.uint32(0)).astype("<u4")
                first = (len(ids) - 1) % capacity + 1
                cuts = [0, *range(first, len(ids) + 1, capacity)]
                rows += [(doc_id, k, a, b - a, zlib.crc32(ids[a:b].tobytes()))
                         for k, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False))]
            columns = list(zip(*rows, strict=True)) or [()] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, _PIECE_TYPES, strict=True)], names=_PIECE_NAMES)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, PIECES)


_PIECE_NAMES = ["doc_id", "piece", "start", "length", "ids_crc32"]
_PIECE_TYPES = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]


def fit_patterns(patterns: np.ndarray, wanted: np.ndarray, rounds: int = 2000) -> np.ndarray:
    """Non-negative least squares: repeats x >= 0 with ``patterns @ x`` closest to ``wanted``.

    The active-set method: the pattern that would help most joins the fit, the
    free ones are solved exactly, and those that would turn negative leave.
    No more patterns are used than there are lengths.
    """
    repeats = np.zeros(patterns.shape[1])
    free = np.zeros(patterns.shape[1], bool)
    gram, aim = patterns.T @ patterns, patterns.T @ wanted
    least = 1e-7 * max(1.0, float(np.abs(aim).max(initial=0)))
    for _ in range(rounds):
        gain = np.where(free, -np.inf, aim - gram @ repeats)
        best = int(gain.argmax())
        if gain[best] <= least:
            break
        free[best] = True
        while True:
            at = np.flatnonzero(free)
            exact = np.linalg.lstsq(gram[np.ix_(at, at)], aim[at], rcond=None)[0]
            bad = exact <= 0
            if not bad.any():
                repeats[:] = 0
                repeats[at] = exact
                break
            step = np.min(repeats[at][bad] / np.maximum(repeats[at][bad] - exact[bad], 1e-300))
            repeats[at] += step * (exact - repeats[at])
            free[at[(repeats[at] <= 1e-12) & bad]] = False
            repeats[~free] = 0
    return repeats


def _full_patterns(cells: int) -> list[tuple[int, ...]]:
    """Lengths, in grid cells, of two to four pieces that fill a sequence exactly."""
    found = [(a, cells - a) for a in range(1, cells // 2 + 1)]
    found += [(a, b, cells - a - b) for a, b in combinations_with_replacement(range(1, cells), 2)
              if cells - a - b >= b]
    wide = cells // FOUR_PIECE_CELLS
    return found + [
        (a * wide, b * wide, c * wide, cells - (a + b + c) * wide)
        for a, b, c in combinations_with_replacement(range(1, FOUR_PIECE_CELLS), 3)
        if FOUR_PIECE_CELLS - a - b - c >= c] if wide else found


def plan_sequences(histogram: dict[int, int], capacity: int = 2048) -> list[tuple[tuple[int, ...], int]]:
    """Kinds of sequences, each a tuple of piece lengths and how many there are of it.

    ``histogram`` maps lengths, from 1 to ``capacity``, to numbers of pieces;
    the plan uses every piece once.
    """
    left = defaultdict(int, {n: c for n, c in histogram.items() if c and n < capacity})
    kinds = [((capacity,), histogram[capacity])] if histogram.get(capacity) else []
    cells = min(GRID_CELLS, capacity)
    cell = -(-capacity // cells)
    cells = capacity // cell
    held = defaultdict(list)
    for length in sorted(left, reverse=True):
        held[-(-length // cell)].append(length)

    patterns = [p for p in _full_patterns(cells) if all(held.get(x) for x in p)]
    if not patterns:
        return kinds + _best_fit(left, [], capacity)
    rows = np.zeros((cells + 1, len(patterns)))
    for k, pattern in enumerate(patterns):
        for x in pattern:
            rows[x, k] += 1
    wanted = np.array([sum(left[n] for n in held.get(x, ())) for x in range(cells + 1)], float)
    repeats = fit_patterns(rows, wanted)
    fewest = -(-sum(n * c for n, c in left.items()) // capacity)
    best: list[tuple[tuple[int, ...], int]] | None = None
    for share in FITTED_SHARES:
        rest = left.copy()
        filled = _repeated(patterns, np.rint(share * repeats).astype(np.int64), held, rest, capacity)
        for room in (0, cell, capacity):
            plan = _best_fit(*_broken_up(filled, rest, capacity - room), capacity)
            if best is None or _sequences(plan) < _sequences(best):
                best = plan
            if _sequences(best) == fewest:
                return kinds + best
    return kinds + best


def _sequences(plan: list[tuple[tuple[int, ...], int]]) -> int:
    return sum(count for _, count in plan)


def _repeated(patterns: list[tuple[int, ...]], repeats: np.ndarray, held: dict[int, list[int]], left: dict[int, int],
              capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Fill sequences by the patterns, as often as asked or as pieces last, and take the pieces from ``left``."""
    kinds = []
    for k in np.argsort(-repeats, kind="stable"):
        todo = int(repeats[k])
        while todo > 0:
            lengths = _take(patterns[k], held, left, capacity)
            if lengths is None:
                break
            count = min(todo, *(left[n] // lengths.count(n) for n in set(lengths)))
            for n in lengths:
                left[n] -= count
            kinds.append((lengths, count))
            todo -= count
    return kinds


def _broken_up(kinds: list[tuple[tuple[int, ...], int]], left: dict[int, int], least: int
               ) -> tuple[dict[int, int], list[tuple[tuple[int, ...], int]]]:
    """Break up sequences of fewer than ``least`` tokens: the pieces then left over, and the other sequences."""
    pieces = defaultdict(int, left)
    for lengths, count in kinds:
        if sum(lengths) < least:
            for length in lengths:
                pieces[length] += count
    return pieces, [kind for kind in kinds if sum(kind[0]) >= least]


def _take(pattern: tuple[int, ...], held: dict[int, list[int]], left: dict[int, int],
          capacity: int) -> tuple[int, ...] | None:
    """Real lengths for a pattern's cells, or None if a cell ran out.

    Each cell gives its longest piece left.  The last piece is the longest that
    still fits, so the room that rounding up the others leaves is used.
    """
    used: dict[int, int] = defaultdict(int)
    lengths: list[int] = []
    for k, x in enumerate(pattern):
        choices = held[x]
        if k == len(pattern) - 1:
            room = capacity - sum(lengths)
            choices = range(room, max(0, room - 2 * capacity // GRID_CELLS), -1)
        length = next((n for n in choices if left.get(n, 0) > used[n]), None)
        if length is None:
            return None
        used[length] += 1
        lengths.append(length)
    return tuple(lengths)


def _best_fit(left: dict[int, int], kinds: list[tuple[tuple[int, ...], int]], capacity: int
              ) -> list[tuple[tuple[int, ...], int]]:
    """Put the remaining pieces, longest first, where they leave the least room."""
    by_room: dict[int, list[tuple[tuple[int, ...], int]]] = defaultdict(list)
    rooms: list[int] = []

    def keep(lengths: tuple[int, ...], count: int) -> None:
        room = capacity - sum(lengths)
        if not by_room[room]:
            insort(rooms, room)
        by_room[room].append((lengths, count))

    for lengths, count in kinds:
        keep(lengths, count)
    for length in sorted((n for n, c in left.items() if c), reverse=True):
        todo = left[length]
        while todo:
            at = bisect_left(rooms, length)
            if at == len(rooms):
                fit = capacity // length
                if todo >= fit:
                    keep((length,) * fit, todo // fit)
                if todo % fit:
                    keep((length,) * (todo % fit), 1)
                break
            room = rooms[at]
            lengths, count = by_room[room].pop()
            if not by_room[room]:
                rooms.pop(at)
            used = min(count, todo)
            if count > used:
                keep(lengths, count - used)
            keep((*lengths, length), used)
            todo -= used
    return [kind for found in by_room.values() for kind in found]


def _slots(kinds: list[tuple[tuple[int, ...], int]]) -> np.ndarray:
    """Rows ``(length, first number, first sequence, offset)``, sorted: where pieces of a length go."""
    taken: dict[int, int] = defaultdict(int)
    rows, sequence = [], 0
    for lengths, count in kinds:
        offset = 0
        for length in lengths:
            rows.append((length, taken[length], sequence, offset))
            taken[length] += count
            offset += length
        sequence += count
    return np.array(sorted(rows), np.int64).reshape(-1, 4)


def pack(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces``, which needs a ``length`` column.

    Sequences hold at most ``capacity`` tokens, without gaps from offset 0.
    The pieces of a length are numbered in two levels, over random groups and
    then inside each, so that a very common length is never sorted in one task.
    """
    pieces = stored(pieces, "pieces")
    counts = {r.length: r.n for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    slots = _slots(plan_sequences(counts, capacity))
    groups = int(max(1, sum(counts.values())) ** 0.5) + 1
    grouped = pieces.withColumn("__group", F.pmod(F.xxhash64(*pieces.columns), F.lit(groups)))
    before = Window.partitionBy("length").orderBy("__group").rowsBetween(Window.unboundedPreceding, -1)
    starts = grouped.groupBy("length", "__group").agg(F.count("*").alias("n")).select(
        "length", "__group", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("__before"))
    inside = Window.partitionBy("length", "__group").orderBy(
        *[c for c in pieces.columns if c != "length"])
    numbered = grouped.join(starts, ["length", "__group"]).withColumn(
        "__number", F.col("__before") + F.row_number().over(inside) - 1)

    span = np.int64(1) << 48

    @F.pandas_udf("struct<sequence_id long, offset long>")
    def place(length, number):
        import pandas as pd
        key = length.to_numpy() * span + number.to_numpy()
        at = np.searchsorted(slots[:, 0] * span + slots[:, 1], key, side="right") - 1
        return pd.DataFrame({"sequence_id": slots[at, 2] + number.to_numpy() - slots[at, 1],
                             "offset": slots[at, 3]})

    return numbered.withColumn("__place", place("length", "__number")).select(
        *pieces.columns, "__place.sequence_id", "__place.offset")
