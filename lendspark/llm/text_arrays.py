"""Words of many texts at once, as NumPy arrays of 64-bit hashes.

An Arrow batch of texts is one long run of UTF-8 bytes, so words can be found
and hashed for the whole batch with a few array operations and no Python loop
per word.  White space is the space and the bytes 9 to 13; letters A-Z are
lower-cased; everything else counts as it is.  A null text has no words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

WINDOW_BYTES = 1 << 19
"""Bytes hashed at a time; keeps the intermediate arrays small for texts of any length."""

_BASE = np.uint64(0x9E3779B97F4A7C15)
_WHITE_SPACE = np.zeros(256, bool)
_WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def _byte_values() -> np.ndarray:
    """A random number for each byte value; white space is 0, capitals equal small letters."""
    values = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
    values[65:91] = values[97:123]
    values[_WHITE_SPACE] = 0
    return values


_BYTE_VALUE = _byte_values()


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit of the result depends on every input bit."""
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def slices_by_bytes(batch: pa.RecordBatch, column: str, limit: int = 2 << 20
                    ) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose ``column`` holds about ``limit`` bytes at most.

    A longer single text makes a run of its own.
    """
    _, offsets = text_bytes(batch.column(column))
    start = 0
    while start < batch.num_rows:
        end = int(np.searchsorted(offsets, offsets[start] + limit, side="right")) - 1
        end = min(max(end, start + 1), batch.num_rows)
        yield batch.slice(start, end - start)
        start = end


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All UTF-8 bytes of a text column in a row, and where each text starts and ends."""
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1] \
        if len(texts) else np.zeros(1, np.int64)
    held = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return held[offsets[0]:offsets[-1]], offsets - offsets[0]


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """``(hashes, bounds)``: text ``i`` has the words ``hashes[bounds[i]:bounds[i + 1]]``."""
    (hashes,), bounds = word_and_prefix_hashes(texts, ())
    return hashes, bounds


def word_and_prefix_hashes(texts: pa.Array, prefixes: tuple[int, ...]
                           ) -> tuple[list[np.ndarray], np.ndarray]:
    """As ``word_hashes``, followed by the hashes of the words' first bytes for each length given."""
    data, offsets = text_bytes(texts)
    inside = ~_WHITE_SPACE[data]
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    text_starts = offsets[:-1][offsets[:-1] < len(data)]
    starts[text_starts] = inside[text_starts]
    first = np.flatnonzero(starts)
    hashes = [np.empty(len(first), np.uint64) for _ in range(1 + len(prefixes))]
    begin = 0
    while begin < len(first):
        end = max(int(np.searchsorted(first, first[begin] + WINDOW_BYTES)), begin + 1)
        low, high = first[begin], first[end] if end < len(first) else len(data)
        at = first[begin:end] - low
        place = np.arange(high - low) - np.repeat(at, np.diff(at, append=high - low))
        powers = np.full(int(place.max()) + 1, _BASE)
        powers[0] = 1
        terms = _BYTE_VALUE[data[low:high]] * np.cumprod(powers)[place]
        hashes[0][begin:end] = np.add.reduceat(terms, at)
        for found, length in zip(hashes[1:], prefixes, strict=True):
            found[begin:end] = np.add.reduceat(terms * (place < length), at)
        begin = end
    return [mix(found) for found in hashes], np.searchsorted(first, offsets)


def shingle_sets(texts: pa.Array, words: int) -> list[np.ndarray]:
    """For each text the sorted, distinct hashes of its runs of ``words`` words.

    A text of fewer words has its whole word sequence as its only shingle; a
    text without words, or a null one, has none.
    """
    hashes, bounds = word_hashes(texts)
    runs = np.zeros(max(0, len(hashes) - words + 1), np.uint64)
    for k in range(words):
        runs = runs * _BASE + hashes[k:k + len(runs)]
    runs = mix(runs)
    sets = []
    for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        if end - start >= words:
            found = np.sort(runs[start:end - words + 1])
            sets.append(found[np.append(True, found[1:] != found[:-1])])
        elif end > start:
            whole = np.array([end - start], np.uint64)
            for k in range(start, end):
                whole = whole * _BASE + hashes[k]
            sets.append(mix(whole))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets
