"""Document fingerprints by one-permutation MinHash, as SQL expressions.

Every run of five words is hashed once.  The top bits of a hash choose one of
128 bins and each bin keeps its least hash.  An empty bin borrows from another:
it tries bins in an order of its own, which is the same for all documents, and
takes the first that is filled.  Only the lowest 8 bits of each bin are stored,
as two hexadecimal digits; the share of equal bins then overrates the likeness
by chance hits, which the comparison takes out.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

BIN_BITS = 7
BINS = 1 << BIN_BITS
STORED_BITS = 8
WORDS = 5

_SPACES = r"[\x20\x09-\x0D]+"
_SHIFT = 64 - BIN_BITS
_TRIES = ((37, 11), (91, 53), (23, 101), (67, 29), (113, 83), (45, 7))
"""Multipliers (odd) and offsets that lead an empty bin to the first bins it tries."""


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` names it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _bin(value: Column) -> Column:
    """Number of a hash's bin; ascending hashes have ascending bins."""
    return F.shiftright(value, _SHIFT)


def _shingle_hashes(text: Column) -> Column:
    """Hashes of all runs of five words; fewer words are one run, none give an empty array."""
    words = F.filter(F.split(text, _SPACES), lambda w: w != "")

    def runs(h: Column) -> Column:
        hashed = F.transform(F.slice(h, 1, F.greatest(F.size(h) - WORDS + 1, F.lit(1))), lambda x, i: F.xxhash64(
            x, *[F.get(h, i + k) for k in range(1, WORDS)]))
        return F.when(F.size(h) > 0, hashed).otherwise(F.array().cast("array<long>"))

    return _once(F.transform(words, lambda w: F.xxhash64(w)), runs)


def _least_by_bin(hashes: Column) -> Column:
    """The least hash of each bin in order, null for an empty bin.

    Each bin's highest possible hash is added before sorting, so every bin has
    a first value, and an empty bin is one whose first value is that.
    """
    tops = F.array(*[F.lit(((b + 1 - BINS // 2) << _SHIFT) - 1) for b in range(BINS)])

    def firsts(values: Column) -> Column:
        first = F.filter(values, lambda x, i: ~_bin(x).eqNullSafe(_bin(F.get(values, i - 1))))
        return F.transform(first, lambda x: F.when(x.bitwiseOR(-1 << _SHIFT) != -1, x))

    return _once(F.sort_array(F.concat(hashes, tops)), firsts)


def _filled(bins: Column) -> Column:
    """Give each empty bin the value of the first filled one in its own order of bins."""

    def borrowed(j: Column) -> Column:
        tried = [F.get(bins, F.pmod(j * a + b, F.lit(BINS))) for a, b in _TRIES]
        ranked = F.transform(bins, lambda x, i: F.when(x.isNotNull(), F.struct(F.hash(i, j).alias("order"), x.alias("value"))))
        return F.coalesce(*tried, F.array_min(ranked)["value"])

    return F.transform(bins, lambda x, j: F.coalesce(x, borrowed(j)))


def fingerprint(text: Column | str) -> Column:
    """256 hexadecimal digits for a text, or an empty string if it is null or has no words.

    Equal texts have equal fingerprints.
    """
    text = F.col(text) if isinstance(text, str) else text
    pairs = F.array(*[F.lit(f"{k:02x}") for k in range(1 << STORED_BITS)])
    digits = lambda x: F.get(pairs, x.bitwiseAND((1 << STORED_BITS) - 1))
    packed = _once(_least_by_bin(_shingle_hashes(text)), lambda bins: F.array_join(
        F.transform(_filled(bins), digits), ""))
    return F.when(F.coalesce(text, F.lit("")).rlike(r"[^\x20\x09-\x0D]"), packed).otherwise("")


def likeness(a: Column | str, b: Column | str) -> Column:
    """Estimated Jaccard similarity, 0 to 1, of the texts behind two fingerprints.

    Two texts without words are alike (1), one with and one without are not (0).
    """
    a, b = (F.col(x) if isinstance(x, str) else x for x in (a, b))
    places = F.sequence(F.lit(1), F.lit(2 * BINS), F.lit(2))
    equal = F.size(F.filter(places, lambda i: F.substr(a, i, F.lit(2)) == F.substr(b, i, F.lit(2)))) / BINS
    chance = 1 / (1 << STORED_BITS)
    return F.when(a == b, 1.0).when((a == "") | (b == ""), 0.0).otherwise(
        F.greatest(F.lit(0.0), (equal - chance) / (1 - chance)))
