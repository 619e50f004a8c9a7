"""Phrases whose words occur together more often than chance, mined length by length.

Texts become arrays of word occurrences, in the order of their pieces.  Pieces are
the stretches between punctuation marks.  For each length, occurrences of frequent
phrases are joined with the words at the adjacent position, and the new phrases are
grouped and counted; those of frequent groups are extended in turn.

A block holds the occurrences of about ``BLOCK_BYTES`` of text in one language.
In an occurrence array, the index is the place of an occurrence and the value its
word or phrase; pieces are one empty place apart, so that adjacent places always
belong to one piece.

Each block counts its own phrases and deals the counts into ``_BUCKETS``, where they
are added up over all blocks; the blocks get back which of them are frequent.  Most
phrases of a corpus are rare, so these counts are the bulk of what is shuffled.  They
travel as packed arrays, a few bytes for each distinct phrase of a block, and never
outnumber the words of the texts.  All counts are exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from lendspark.llm.tables import Interim, send_small_batches, stored

BLOCK_BYTES = 16 << 20
_BLOCK_BITS = 13
"""A block's id holds its number in its task, and the task's partition."""
_BUCKETS = 512
"""A frequent phrase's id is its number in its bucket times this, plus the bucket; it fits 31 bits."""
_SALTS = 64

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BREAKS = np.zeros(256, bool)
_BREAKS[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_IN_WORD = ~_BREAKS
_IN_WORD[[0x20, 0x09]] = False

_OCCURRENCES = pa.schema([
    ("block", pa.int64()), ("lang", pa.string()), ("n", pa.int64()), ("words", pa.binary()), ("phrases", pa.binary()),
    ("bucket", pa.int32()), ("text", pa.binary()), ("counted", pa.binary())])
"""A block's row has its ``words`` and ``phrases``; its rows by ``bucket`` have what it counted."""
_GROUPS = pa.schema([
    ("block", pa.int64()), ("bucket", pa.int32()), ("numbers", pa.binary()),
    *((name, pa.int64()) for name in ("id", "prefix", "last", "a")), ("lang", pa.string()), ("word", pa.string())])
"""A row for each frequent group, and one with ``numbers`` for each row of counts, which answers it."""


def word_occurrences(text: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """The occurrence array of UTF-8 bytes, and the distinct words that its values number."""
    inside = _IN_WORD[text]
    edges = np.flatnonzero(np.diff(inside.view(np.int8), prepend=0, append=0))
    starts, ends = edges[::2], edges[1::2]
    offsets = np.append(0, np.cumsum(ends - starts)).astype(np.int64)
    words = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts), [
        None, pa.py_buffer(offsets), pa.py_buffer(_LOWER[text[inside]])]).dictionary_encode()
    pieces = np.searchsorted(np.flatnonzero(_BREAKS[text]), starts)
    places = np.arange(len(starts)) + np.append(0, np.cumsum(pieces[1:] != pieces[:-1]))[:len(starts)]
    held = np.full(int(places[-1]) + 1 if len(places) else 0, -1, np.int32)
    held[places] = words.indices.to_numpy()
    return held, words.dictionary.cast(pa.large_string())


def _bytes_by_weight(*columns: np.ndarray) -> np.ndarray:
    """Columns of whole numbers below 2^31 as rows of bytes of equal weight; the high ones are mostly 0 and compress."""
    return np.vstack([column.astype("<i4").view(np.uint8).reshape(-1, 4).T for column in columns])


def _numbers(packed: bytes, columns: int = 1) -> np.ndarray:
    """The columns that ``_bytes_by_weight`` packed, as rows of a matrix."""
    weights = np.frombuffer(packed, np.uint8).reshape(columns, 4, -1)
    return np.ascontiguousarray(weights.transpose(0, 2, 1)).view("<i4")[:, :, 0]


def _by_bucket(buckets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """An order by bucket that keeps equal ones as they are, the buckets in use, and where each starts and ends."""
    order = np.argsort(buckets.astype(np.uint16), kind="stable")
    used, starts = np.unique(buckets[order], return_index=True)
    return order, used, np.append(starts, len(buckets))


def _table(schema: pa.Schema, size: int, **columns) -> pa.Table:
    return pa.table([pa.array(columns[field.name], field.type) if field.name in columns else pa.nulls(size, field.type)
                     for field in schema], schema=schema)


def _first_block(texts: list[bytes], lang: str, block: int) -> Iterator[pa.RecordBatch]:
    held, words = word_occurrences(np.frombuffer(b"\n".join(texts), np.uint8))
    order, used, edges = _by_bucket(pd.util.hash_array(
        words.to_numpy(zero_copy_only=False), categorize=False) % _BUCKETS)
    codes = np.full(len(words) + 1, -1, np.int32)
    codes[order] = np.arange(len(words))
    held = codes[held]
    counts = np.bincount(held[held >= 0], minlength=len(words))
    yield from _table(_OCCURRENCES, 1, block=[block], lang=[lang], n=[counts.sum()],
                      words=[_bytes_by_weight(held).tobytes()]).to_batches()
    parts = [words.take(pa.array(order[start:end])) for start, end in zip(edges[:-1], edges[1:], strict=True)]
    lengths = [np.diff(np.frombuffer(part.buffers()[1], np.int64)[:len(part) + 1]) for part in parts]
    yield from _table(
        _OCCURRENCES, len(used), block=[block] * len(used), lang=[lang] * len(used), bucket=used.astype(np.int32),
        text=[part.buffers()[2].to_pybytes()[:int(length.sum())] for part, length in zip(parts, lengths, strict=True)],
        counted=[_bytes_by_weight(length, counts[start:start + len(length)]).tobytes()
                 for length, start in zip(lengths, edges[:-1], strict=True)]).to_batches()


def _cut_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per block with its occurrences, and its counted words by bucket."""
    held: dict[str, list[bytes]] = {}
    size, block = 0, TaskContext.get().partitionId() << _BLOCK_BITS
    for batch in batches:
        for text, lang in zip(batch.column("text").cast(pa.binary()), batch.column("lang"), strict=True):
            text = text.as_py()
            held.setdefault(lang.as_py(), []).append(text)
            size += len(text)
            if size >= BLOCK_BYTES:
                for block, (name, texts) in enumerate(held.items(), block):
                    yield from _first_block(texts, name, block)
                held, size, block = {}, 0, block + 1
    for block, (name, texts) in enumerate(held.items(), block):
        yield from _first_block(texts, name, block)


def _pairs(phrases: np.ndarray, words: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Join phrases of ``length`` words with the word at the next position: places, and both ids in one number."""
    places = np.flatnonzero((phrases[:-length] >= 0) & (words[length:] >= 0)) if len(words) > length \
        else np.zeros(0, np.int64)
    return places, phrases[places].astype(np.int64) << 32 | words[places + length]


def _pair_buckets(pairs: np.ndarray) -> np.ndarray:
    """Buckets that spread the pairs of a common word, and tell the last digits of one id from the other."""
    return ((pairs >> 32) + (pairs & 0xFFFFFFFF)) % _BUCKETS


def _without_gaps(words: np.ndarray, phrases: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Close up the places that no phrase of ``length`` words covers, but for one after each run of covered ones."""
    starts = phrases >= 0
    kept = starts.copy()
    for place in range(1, length + 1):
        kept[place:] |= starts[:-place]
    return words[kept], phrases[kept]


def _extended(length: int, last: bool) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """A function that keeps a block's frequent phrases of ``length`` words and counts those with one more.

    The ``last`` extension returns counts only, as no other needs the occurrences.
    """

    def extend(answers: pa.Table, relation: pa.Table) -> pa.Table:
        if not answers.num_rows:
            return _OCCURRENCES.empty_table()
        answers = answers.sort_by("bucket")
        ids = []
        for bucket, packed in zip(answers["bucket"].to_pylist(), answers["numbers"].to_pylist(), strict=True):
            numbers = _numbers(packed)[0]
            ids.append(np.where(numbers > 0, (numbers - 1) * _BUCKETS + bucket, -1))
        ids = np.concatenate(ids).astype(np.int32)
        words = _numbers(relation["words"][0].as_py())[0]
        if length == 1:
            words = phrases = np.append(ids, np.int32(-1))[words]
        else:
            before = relation["phrases"][0].as_py()
            places, pairs = _pairs(words if before is None else _numbers(before)[0], words, length - 1)
            distinct, codes = np.unique(pairs, return_inverse=True)
            by_code = np.empty_like(ids)
            by_code[_by_bucket(_pair_buckets(distinct))[0]] = ids
            phrases = np.full(len(words), -1, np.int32)
            phrases[places] = by_code[codes]
            # A longer phrase can be frequent only if it also ends in a frequent one.
            lasts = np.flatnonzero(phrases >= 0) + length - 1
            ending = np.full(len(words), -1, np.int32)
            ending[lasts] = words[lasts]
            words = ending
        words, phrases = _without_gaps(words, phrases, length)
        pairs, counts = np.unique(_pairs(phrases, words, length)[1], return_counts=True)
        order, used, edges = _by_bucket(_pair_buckets(pairs))
        prefixes = pairs[order] >> 32
        steps = np.diff(prefixes, prepend=0)
        steps[edges[:-1]] = prefixes[edges[:-1]]
        counted = _bytes_by_weight(steps, (pairs[order] & 0xFFFFFFFF) // _BUCKETS, counts[order])
        block = relation["block"][0].as_py()
        found = _table(_OCCURRENCES, len(used), block=[block] * len(used), bucket=used.astype(np.int32), counted=[
            counted[:, start:end].tobytes() for start, end in zip(edges[:-1], edges[1:], strict=True)])
        if last or not len(used):
            return found
        return pa.concat_tables([found, _table(
            _OCCURRENCES, 1, block=[block], words=[_bytes_by_weight(words).tobytes()],
            phrases=[None if length == 1 else _bytes_by_weight(phrases).tobytes()])])

    return extend


def _frequent_groups(length: int, least: int) -> Callable[[pa.Table], pa.Table]:
    """A function that adds up a bucket's counts of all blocks and keeps groups with ``least`` occurrences or more."""

    def add_up(sent: pa.Table) -> pa.Table:
        bucket = sent["bucket"][0].as_py()
        parts = [_numbers(packed, 2 if length == 1 else 3) for packed in sent["counted"].to_pylist()]
        sizes = [part.shape[1] for part in parts]
        counts = np.concatenate([part[-1] for part in parts])
        if length == 1:
            offsets = np.append(0, np.cumsum(np.concatenate([part[0] for part in parts]), dtype=np.int64))
            words = pa.LargeStringArray.from_buffers(len(counts), pa.py_buffer(offsets), pa.py_buffer(
                b"".join(sent["text"].to_pylist()))).dictionary_encode()
            langs = sent["lang"].combine_chunks().dictionary_encode()
            keys = np.repeat(langs.indices.to_numpy().astype(np.int64), sizes) << 32 | words.indices.to_numpy()
        else:
            prefixes = np.concatenate([np.cumsum(part[0], dtype=np.int64) for part in parts])
            lasts = np.concatenate([part[1] for part in parts]).astype(np.int64) * _BUCKETS
            keys = prefixes << 32 | lasts + (bucket - prefixes) % _BUCKETS
        del parts
        groups, which = np.unique(keys, return_inverse=True)
        total = np.bincount(which, counts).astype(np.int64)
        frequent = total >= least
        first, second = groups[frequent] >> 32, groups[frequent] & 0xFFFFFFFF
        named = {"prefix": first, "last": second} if length > 1 else {
            "lang": langs.dictionary.take(pa.array(first)).to_pylist(),
            "word": words.dictionary.take(pa.array(second)).to_pylist()}
        numbers = np.where(frequent, np.cumsum(frequent), 0)[which]
        answers = [_bytes_by_weight(part).tobytes() for part in np.split(numbers, np.cumsum(sizes)[:-1])]
        return pa.concat_tables([
            _table(_GROUPS, len(first), id=np.arange(len(first)) * _BUCKETS + bucket, a=total[frequent], **named),
            _table(_GROUPS, len(sizes), block=sent["block"].to_pylist(), bucket=[bucket] * len(sizes),
                   numbers=answers)])

    return add_up


def frequent_phrases(docs: DataFrame, longest: int, least: int) -> tuple[DataFrame, DataFrame]:
    """All phrases of 1 to ``longest`` words with ``least`` occurrences, and the words of each language.

    The first table has ``lang``, ``phrase``, ``length`` and ``a``, the occurrences;
    the second ``lang`` and ``n``.
    """
    send_small_batches(docs)
    texts = docs.select(F.coalesce("text", F.lit("")).alias("text"), F.coalesce("lang", F.lit("und")).alias("lang"))
    occurrences, groups_schema = from_arrow_schema(_OCCURRENCES), from_arrow_schema(_GROUPS)
    found = Interim(texts.mapInArrow(_cut_blocks, occurrences), "word-occurrences")
    totals = stored(found.rows.where(F.col("n") > 0).groupBy("lang").agg(F.sum("n").alias("n")), "language-words")
    phrases = []
    for length in range(1, longest + 1):
        counted = found.rows.where(F.col("bucket").isNotNull()).select("block", "bucket", "lang", "text", "counted")
        groups = stored(counted.groupBy("bucket").applyInArrow(_frequent_groups(length, least), groups_schema),
                        "frequent-groups")
        once = groups.where(F.col("id").isNotNull())
        if length == 1:
            named = words = once.select("id", "lang", F.col("word").alias("phrase"), "a")
        else:
            named = stored(
                once.select("id", "prefix", "last", "a")
                .join(phrases[-1].select(F.col("id").alias("prefix"), "lang", "phrase"), "prefix")
                .join(words.select(F.col("id").alias("last"), F.col("phrase").alias("word")), "last")
                .select("id", "lang", F.concat_ws(" ", "phrase", "word").alias("phrase"), "a"), "phrases")
        phrases.append(named)
        if length < longest:
            answers = groups.where(F.col("numbers").isNotNull()).select("block", "bucket", "numbers")
            relation = found.rows.where(F.col("words").isNotNull()).select("block", "words", "phrases")
            extended = answers.groupBy("block").cogroup(relation.groupBy("block")).applyInArrow(
                _extended(length, length == longest - 1), occurrences)
            found, before = Interim(extended, "phrase-occurrences"), found
            before.remove()
    found.remove()
    tables = [p.select("lang", "phrase", F.lit(k).alias("length"), "a") for k, p in enumerate(phrases, 1)]
    union = tables[0]
    for table in tables[1:]:
        union = union.unionByName(table)
    return union, totals


def _part(first: Column | int, length: Column | int) -> Column:
    return F.array_join(F.slice("words", first, length), " ")


def collocations(docs: DataFrame, longest: int = 5, least: int = 100, top: int = 2000, absorb: int = 100) -> DataFrame:
    """The ``top`` phrases of each language by how much more often they occur than their parts suggest.

    ``docs`` needs ``text`` and ``lang``.  A-Z are lower-cased, texts are split into
    pieces at ``. , ; : ! ?`` and line ends, and pieces into words at spaces and tabs.
    Candidates are phrases of 2 to ``longest`` words with ``least`` occurrences, a,
    within pieces.  A candidate cut in two, with l and r occurrences of its parts
    and n words in the language, scores floor(1000 * a * n / (l * r)); its lowest cut
    counts, of equal ones the first.  Candidates inside a longer one that occurs at
    least ``absorb`` percent as often are left out.

    Returns ``lang``, ``rank`` from 1, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``,
    ranked by score, then a, both descending, then phrase in the order of its
    UTF-8 bytes.  A null text is empty and a null language ``und``.  Repeated rows
    count as often as they occur, texts of any length count whole, and other columns
    are ignored.  Without any frequent phrase the result is empty.
    """
    found, totals = frequent_phrases(docs, longest, least)
    phrases = stored(found, "all-phrases")
    candidates = phrases.where(F.col("length") > 1).withColumn("words", F.split("phrase", " "))

    spans = F.explode(F.expr(
        "flatten(transform(sequence(2, length - 1), k -> transform(sequence(1, length - k + 1), i -> struct(i, k))))"))
    inner = candidates.where(F.col("length") > 2).select("lang", "words", "a", spans.alias("span")).groupBy(
        "lang", _part(F.col("span.i"), F.col("span.k")).alias("phrase")).agg(F.max("a").alias("longer"))
    own = candidates.join(inner, ["lang", "phrase"], "left").where(
        F.coalesce(100 * F.col("longer") < absorb * F.col("a"), F.lit(True)))

    cuts = own.withColumn("cut", F.explode(F.expr("sequence(1, length - 1)"))).select(
        "lang", "phrase", "a", "cut", _part(1, F.col("cut")).alias("head"),
        _part(F.col("cut") + 1, F.col("length") - F.col("cut")).alias("tail"))
    heads = phrases.select("lang", F.col("phrase").alias("head"), F.col("a").alias("l"))
    tails = phrases.select("lang", F.col("phrase").alias("tail"), F.col("a").alias("r"))
    scored = cuts.join(heads, ["lang", "head"]).join(tails, ["lang", "tail"]).join(totals, "lang").withColumn(
        "score", F.expr("cast(a * cast(1000 as decimal(4, 0)) as decimal(19, 0)) * cast(n as decimal(19, 0))"
                        " div (cast(l as decimal(19, 0)) * cast(r as decimal(19, 0)))"))
    lowest = scored.groupBy("lang", "phrase", "a", "n").agg(
        F.min(F.struct("score", "cut", "l", "r")).alias("lowest")).select("lang", "phrase", "a", "n", "lowest.*")

    order = [F.desc("score"), F.desc("a"), "phrase"]
    # Each salt's best rows first, so that no task ranks all phrases of a common language.
    salt = F.pmod(F.xxhash64("phrase"), F.lit(_SALTS))
    some = lowest.withColumn("rank", F.row_number().over(Window.partitionBy("lang", salt).orderBy(*order))).where(
        F.col("rank") <= top)
    ranked = some.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)))
    return ranked.where(F.col("rank") <= top).select(
        "lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")
