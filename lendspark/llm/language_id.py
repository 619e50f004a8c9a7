"""Language identification with hyperdimensional letter profiles.

Every letter has a random vector of +1 and -1.  The vector of three letters in
a row is the product of their vectors, each rotated by its place, so that
order counts.  A text is the sum of the vectors of its letter triples, and a
language is the sum over its training texts.  A text belongs to the language
whose vector has the highest cosine with its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendspark.llm.tables import send_small_batches
from lendspark.llm.text_arrays import slices_by_bytes

DIMENSIONS = 1024
UNDETERMINED = "und"
SLICE_BYTES = 1 << 19
_SPACE = 32
_TABLE_CODES = 1 << 22
_FOLDED = np.full(0x110000, -1, np.int32)


@cache
def _letter(code: int) -> np.ndarray:
    """The random vector of a letter; the same in every process."""
    return np.random.default_rng(code).choice(np.array([-1, 1], np.float32), DIMENSIONS)


def _letters(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case letters of all texts in a row, and the text each belongs to.

    Runs of other characters become one space; every text begins and ends with one.
    """
    codes = np.frombuffer((" " + " ".join(texts) + " ").encode("utf-32-le", "replace"), np.uint32)
    seen = np.flatnonzero(np.bincount(codes))
    for code in seen[_FOLDED[seen] < 0].tolist():
        _FOLDED[code] = ord(chr(code).lower()[0]) if chr(code).isalpha() else _SPACE
    letters = _FOLDED[codes]
    owner = np.repeat(np.arange(len(texts)), [len(t) + 1 for t in texts])
    owner = np.append(owner, len(texts) - 1)
    keep = letters != _SPACE
    keep[1:] |= letters[:-1] != _SPACE
    keep[0] = True
    return letters[keep], owner[keep]


def _triples(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(owner, which, vectors)``: text ``owner[i]`` holds the triple with ``vectors[which[i]]``."""
    letters, owner = _letters(texts)
    present = np.flatnonzero(np.bincount(letters))
    small = np.zeros(int(present[-1]) + 1, np.int64)
    small[present] = np.arange(len(present))
    at, n = small[letters], len(present)
    codes = (at[:-2] * n + at[1:-1]) * n + at[2:]
    inside = (letters[1:-1] != _SPACE)
    codes, owner = codes[inside], owner[1:-1][inside]
    if n ** 3 <= _TABLE_CODES:
        kinds = np.flatnonzero(np.bincount(codes, minlength=1))
        place = np.zeros(n ** 3, np.int64)
        place[kinds] = np.arange(len(kinds))
        which = place[codes]
    else:
        kinds, which = np.unique(codes, return_inverse=True)
    vectors = np.stack([_letter(c) for c in present.tolist()])
    bound = np.roll(vectors, 2, axis=1)[kinds // (n * n)]
    bound *= np.roll(vectors, 1, axis=1)[kinds // n % n]
    bound *= vectors[kinds % n]
    return owner, which, bound


def _bundles(texts: list[str], owner_of: np.ndarray, owners: int) -> np.ndarray:
    """Sum of triple vectors for each owner; ``owner_of`` maps texts to owners."""
    owner, which, vectors = _triples(texts)
    counts = np.bincount(owner_of[owner] * len(vectors) + which, minlength=owners * len(vectors))
    return counts.reshape(owners, -1).astype(np.float32) @ vectors


def language_profiles(labelled: DataFrame) -> dict[str, np.ndarray]:
    """The vector of each language, from all rows of ``labelled(text, lang)``.

    Every task adds up its own texts; the sums meet in one row per language.
    Rows without text or language are left out.
    """

    send_small_batches(labelled)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for whole in batches:
            for batch in slices_by_bytes(whole, "text", SLICE_BYTES):
                names, owner_of = np.unique(batch.column("lang").to_numpy(zero_copy_only=False).astype(str),
                                            return_inverse=True)
                found = _bundles(batch.column("text").to_pylist(), owner_of, len(names))
                for name, vector in zip(names.tolist(), found.astype(np.float64), strict=True):
                    sums[name] = sums.get(name, 0) + vector
        yield pa.RecordBatch.from_pydict(
            {"lang": pa.array(list(sums), pa.string()),
             "bundle": pa.array([v.tolist() for v in sums.values()], pa.list_(pa.float64()))})

    def total(part: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"lang": part["lang"].iloc[:1], "bundle": [np.sum(np.stack(part["bundle"]), axis=0)]})

    sums = (labelled.select("text", "lang").where("text IS NOT NULL AND lang IS NOT NULL")
            .mapInArrow(add, "lang string, bundle array<double>")
            .groupBy("lang").applyInPandas(total, "lang string, bundle array<double>"))
    return {row.lang: np.array(row.bundle) for row in sums.orderBy("lang").collect()}


def identify_languages(docs: DataFrame, profiles: dict[str, np.ndarray]) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the cosine with that language's vector (0 to 1).

    A text that is null or has no letter is ``und`` with score 0, as is every
    text when there are no profiles.  Existing columns of these names are replaced.
    """
    send_small_batches(docs)
    kept = docs.drop("lang_pred", "score")
    names = np.array([*profiles, UNDETERMINED])
    known = np.stack([*profiles.values(), np.zeros(DIMENSIONS)]).astype(np.float32)
    known /= np.maximum(np.linalg.norm(known, axis=1, keepdims=True), 1e-9)

    @F.pandas_udf("struct<lang_pred string, score double>")
    def predict(texts: pd.Series) -> pd.DataFrame:
        found, scores = [np.zeros(0, int)], [np.zeros(0)]
        batch = pa.RecordBatch.from_arrays([pa.array(texts, pa.string())], names=["text"])
        for part in slices_by_bytes(batch, "text", SLICE_BYTES):
            held = part.column("text").fill_null("").to_pylist()
            sums = _bundles(held, np.arange(len(held)), len(held))
            length = np.linalg.norm(sums, axis=1)
            cosine = sums @ known[:-1].T / np.maximum(length, 1e-9)[:, None]
            cosine = np.column_stack([cosine, np.where(length > 0, -2.0, 2.0)])
            best = cosine.argmax(axis=1)
            found.append(best)
            scores.append(np.where(best == len(names) - 1, 0.0, cosine.max(axis=1).clip(0, 1)))
        return pd.DataFrame({"lang_pred": names[np.concatenate(found)], "score": np.concatenate(scores)})

    return kept.select("*", predict("text").alias("__language")).select(
        *[F.col(f"`{c}`") for c in kept.columns], "__language.lang_pred", "__language.score")
