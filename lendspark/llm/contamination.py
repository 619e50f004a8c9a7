"""Find benchmark passages in documents with an Aho-Corasick automaton over words.

Texts are normalised to words of ASCII letters, digits and non-ASCII characters,
with A-Z lower-cased.  Every window of consecutive benchmark words is one key of
the automaton, whose alphabet is the benchmark's words.  Each document is scanned
once; a key that ends at word i covers known words, whose places in the original
text follow from the text's bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendspark.llm.tables import send_small_batches, stored

WINDOW_WORDS = 10
SCAN_BYTES = 4_000_000
"""Benchmark text searched for in one scan.  Its automaton takes a few hundred MB in each worker."""

_FOUND = "n_words long, hits array<struct<start: long, end: long, first_word: long, last_word: long>>, items array<string>"

_IN_WORD = np.ones(256, bool)
_IN_WORD[:128] = False
_IN_WORD[[*b"0123456789", *b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", *b"abcdefghijklmnopqrstuvwxyz"]] = True
_NORMAL = bytes(byte if _IN_WORD[byte] else 32 for byte in range(256)).replace(
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
"""What each byte becomes: A-Z small letters, other bytes of words themselves, the rest spaces."""


def words_of(text: bytes) -> list[bytes]:
    """The normalised words of a text in UTF-8."""
    return text.translate(_NORMAL).split()


def word_places(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Where each word of a text in UTF-8 starts and ends, in code points."""
    data = np.frombuffer(text, np.uint8)
    edges = np.flatnonzero(np.diff(_IN_WORD[data].astype(np.int8), prepend=0, append=0))
    characters = np.append(0, np.cumsum((data & 0xC0) != 0x80))[edges]
    return characters[::2], characters[1::2]


class Windows:
    """An automaton over all word windows of some benchmark texts."""

    def __init__(self, items: list[tuple[str, str]], length: int):
        self.numbers: dict[bytes, int] = {}
        owners: dict[tuple[int, ...], set[str]] = {}
        for item, text in items:
            words = [self.numbers.setdefault(word, len(self.numbers) + 1) for word in words_of(text.encode())]
            for start in range(max(len(words) - length, 0) + 1 if words else 0):
                owners.setdefault(tuple(words[start:start + length]), set()).add(item)
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
        for window, found in owners.items():
            self.automaton.add_word(window, (len(window), found))
        if owners:
            self.automaton.make_automaton()
        self.empty = not owners

    def search(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Merged ranges (first word, last word) that windows cover, and the items they come from."""
        ranges: list[tuple[int, int]] = []
        items: set[str] = set()
        if self.empty or not words:
            return ranges, items
        numbers = self.numbers
        for last, (length, found) in self.automaton.iter(tuple([numbers.get(word, 0) for word in words])):
            first = last - length + 1
            items |= found
            while ranges and ranges[-1][1] >= first - 1:
                first = min(first, ranges.pop()[0])
            ranges.append((first, last))
        return ranges, items


def _merged(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for first, last in sorted(ranges):
        if merged and first <= merged[-1][1] + 1:
            merged[-1] = merged[-1][0], max(last, merged[-1][1])
        else:
            merged.append((first, last))
    return merged


def _scan(docs: DataFrame, items: list[tuple[str, str]], length: int, again: bool) -> DataFrame:
    """Search all documents for some items; ``again`` adds to what earlier scans have found."""
    kept = [c for c in docs.columns if not again or c not in ("n_words", "hits", "items")]
    schema = docs.select(*kept).schema
    for field in docs.sparkSession.createDataFrame([], _FOUND).schema:
        schema.add(field)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = Windows(items, length)
        for batch in batches:
            counts, hits, owners = [], [], []
            for row, text in enumerate(batch.column("text").cast(pa.binary())):
                text = text.as_py() or b""
                words = words_of(text)
                ranges, found = windows.search(words)
                if again:
                    ranges = _merged(ranges + [(hit["first_word"], hit["last_word"])
                                               for hit in batch.column("hits")[row].as_py()])
                    found |= set(batch.column("items")[row].as_py())
                starts, ends = word_places(text) if ranges else ((), ())
                counts.append(len(words))
                hits.append([{"start": int(starts[first]), "end": int(ends[last]), "first_word": first,
                              "last_word": last} for first, last in ranges])
                owners.append(sorted(found))
            place = pa.struct([(name, pa.int64()) for name in ("start", "end", "first_word", "last_word")])
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), pa.array(counts, pa.int64()),
                 pa.array(hits, pa.list_(place)), pa.array(owners, pa.list_(pa.string()))],
                names=[*kept, "n_words", "hits", "items"])

    return docs.mapInArrow(search, schema)


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS,
                            scan_bytes: int = SCAN_BYTES) -> DataFrame:
    """Where documents repeat ``window`` consecutive words of a benchmark item.

    ``docs`` needs ``text``, ``benchmark`` needs ``item_id`` and ``text``.  An item
    of fewer words, but not none, must occur whole.  Adds to each row of ``docs``:

    * ``n_words``: the text's words, 0 for a null or empty text;
    * ``hits``: the stretches that windows cover, touching ones joined, with
      ``start`` and ``end`` in code points of the original text (end exclusive) and
      the numbers of their first and last word, from 0;
    * ``items``: ids of the items found, as strings in order.

    Rows that repeat stay as often as they are, and other columns stay as they
    are; ones named like the three are replaced.  Items that repeat an id count
    as one item, and those without an id as the item ``''``.  Texts of any length
    are searched whole.  An empty benchmark hits nothing.

    Workers hold the automaton, so a benchmark of more than ``scan_bytes`` is
    searched for in parts, with one scan of the documents each.
    """
    send_small_batches(docs)
    docs = docs.drop("n_words", "hits", "items")
    asked = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"),
                             "text").where(F.col("text").isNotNull()).distinct()
    size = asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = -(-size // scan_bytes) or 1
    part = F.pmod(F.xxhash64("item", "text"), F.lit(parts))
    for number in range(parts):
        items = [(row.item, row.text) for row in asked.where(part == number).collect()]
        docs = _scan(docs, items, window, again=number > 0)
        if number + 1 < parts:
            docs = stored(docs, "contamination")
    return docs
