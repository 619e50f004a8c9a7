"""A toxicity classifier that does not mistake the mention of a group for an insult.

A text is the set of its words and word beginnings.  A logistic model is
fitted on labelled texts with an extra penalty: in texts that mention a group
of people, the term is swapped for another group's, and any change of the
score is punished.  So weight that identity terms would pick up from a biased
sample goes to the words that really make a text toxic.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendspark.llm.tables import send_small_batches
from lendspark.llm.text_arrays import slices_by_bytes, word_and_prefix_hashes

PER_LABEL = 4000
"""Labelled documents of each class, chosen by hash, from which the model learns."""
MAX_FEATURES = 1024
"""Words and word beginnings that the model weighs: those that tell the classes apart best."""
LEAST_DOCUMENTS = 5
PREFIXES = (4, 5, 6, 7)
SWAP_PENALTY = 10.0
STEPS = 400

IDENTITY_TERMS = (
    ("women", "men", "girls", "boys"), ("woman", "man", "girl", "boy"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("gay", "straight", "lesbian", "bisexual", "transgender"),
    ("black", "white", "asian", "latino", "african", "european", "arab"),
    ("immigrants", "refugees", "natives", "foreigners"), ("disabled", "deaf", "blind", "autistic"),
    ("frauen", "männer"), ("muslime", "christen", "juden"), ("ausländer", "deutsche"),
    ("femmes", "hommes"), ("musulmans", "chrétiens", "juifs"), ("étrangers", "français"),
    ("mujeres", "hombres"), ("musulmanes", "cristianos", "judíos"), ("extranjeros", "españoles"),
)
"""Terms for groups of people; those of one line can stand for each other in a sentence."""

_NEXT_TERM = {term: group[(k + 1) % len(group)] for group in IDENTITY_TERMS for k, term in enumerate(group)}
_WORD = re.compile(r"\w+")
_TERM = re.compile(rf"(?i)\b(?:{'|'.join(_NEXT_TERM)})\b")


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of word hashes, which are sorted, and an intercept."""

    features: np.ndarray
    weights: np.ndarray
    intercept: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        owner, which = _known_features(texts, self.features)
        margin = self.intercept + np.bincount(owner, self.weights[which], minlength=len(texts))
        return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


def swap_identities(text: str) -> str:
    """Every term for a group of people becomes the next one of its line."""
    return _TERM.sub(lambda m: _NEXT_TERM.get(m[0].lower(), m[0]), text)


def _all_features(texts: pa.Array) -> list[np.ndarray]:
    """The distinct features of each text."""
    kinds, bounds = word_and_prefix_hashes(texts, PREFIXES)
    kinds = [kinds[0], *(k ^ np.uint64(n) for k, n in zip(kinds[1:], PREFIXES, strict=True))]
    return [np.unique(np.concatenate([k[a:b] for k in kinds]))
            for a, b in zip(bounds[:-1], bounds[1:], strict=True)]


def _known_features(texts: pa.Array, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct pairs of a text's number and the place of a feature that it has in ``known``."""
    kinds, bounds = word_and_prefix_hashes(texts, PREFIXES)
    pairs = [np.zeros(0, np.int64)]
    for found, salt in zip(kinds, (0, *PREFIXES), strict=True):
        found = found ^ np.uint64(salt)
        if len(known):
            at = np.minimum(np.searchsorted(known, found), len(known) - 1)
            hits = np.flatnonzero(known[at] == found)
            pairs.append((np.searchsorted(bounds, hits, side="right") - 1) * len(known) + at[hits])
    pairs = np.unique(np.concatenate(pairs))
    return pairs // max(1, len(known)), pairs % max(1, len(known))


def _frequent(values: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values that occur ``least`` times or more, and how often; sorts ``values`` in place."""
    values.sort()
    starts = np.flatnonzero(np.append(True, values[1:] != values[:-1])[:len(values)])
    times = np.diff(starts, append=len(values))
    return values[starts[times >= least]], times[times >= least]


def _telling_features(sets: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """The features whose presence says most about the label, sorted by hash."""
    none = np.zeros(0, np.uint64)
    names, with_it = _frequent(np.concatenate([none, *sets]), LEAST_DOCUMENTS)
    found, times = _frequent(np.concatenate([none, *(s for s, y in zip(sets, labels, strict=True) if y)]), 1)
    toxic = np.zeros(len(names))
    _, at, of = np.intersect1d(names, found, assume_unique=True, return_indices=True)
    toxic[at] = times[of]
    share = labels.mean()
    expected = with_it * share
    gain = (toxic - expected) ** 2 / np.maximum(expected * (1 - share), 1e-9)
    best = np.argsort(-gain, kind="stable")[:MAX_FEATURES]
    return np.sort(names[best[gain[best] > 0]])


def fit_toxicity(texts: list[str], labels: np.ndarray, swap_penalty: float = SWAP_PENALTY) -> ToxicityModel:
    """Fit the model on texts in memory; both classes weigh the same."""
    labels = np.asarray(labels, float)
    if not 0 < labels.sum() < len(labels):
        share = float(np.clip(labels.mean() if len(labels) else 0.0, 0.01, 0.99))
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), float(np.log(share / (1 - share))))
    step, sets = 500, []
    for k in range(0, len(texts), step):
        sets += _all_features(pa.array(texts[k:k + step], pa.string()))
    features = _telling_features(sets, labels)

    def rows(held: list[str]) -> np.ndarray:
        table = np.zeros((len(held), len(features)), np.float32)
        for k in range(0, len(held), step):
            owner, which = _known_features(pa.array(held[k:k + step], pa.string()), features)
            table[owner + k, which] = 1
        return table

    x = rows(texts)
    mention = [k for k, t in enumerate(texts) if not _NEXT_TERM.keys().isdisjoint(_WORD.findall(t.lower()))]
    change = rows([swap_identities(texts[k]) for k in mention]) - x[mention]
    weight = np.where(labels == 1, 0.5 / labels.sum(), 0.5 / (len(labels) - labels.sum())).astype(np.float32)
    labels = labels.astype(np.float32)
    fit, bias = np.zeros(len(features), np.float32), np.float32(0)
    ahead, ahead_bias, speed = fit, bias, np.float32(1)
    size = np.float32(_steepest(x, weight) / 4 + 1)
    swap = np.float32(swap_penalty / max(1, len(mention)))
    if len(mention):
        size += _steepest(change, np.full(len(mention), swap))
    for _ in range(STEPS):
        error = weight * (1 / (1 + np.exp(-np.clip(x @ ahead + ahead_bias, -30, 30))) - labels)
        slope = error @ x + np.float32(1e-4) * ahead
        if len(mention):
            slope += swap * ((change @ ahead) @ change)
        new, new_bias = ahead - slope / size, ahead_bias - error.sum() / size
        faster = (1 + np.sqrt(1 + 4 * speed ** 2)) / 2
        ahead, ahead_bias = (new + (speed - 1) / faster * (new - fit),
                             new_bias + (speed - 1) / faster * (new_bias - bias))
        fit, bias, speed = new, new_bias, faster
    return ToxicityModel(features, fit, float(bias))


def _steepest(rows: np.ndarray, weight: np.ndarray) -> np.float32:
    """Just above the largest curvature of the weighted squares of ``rows``, by power iteration."""
    direction = np.full(rows.shape[1], 1, np.float32)
    for _ in range(20):
        direction /= max(np.linalg.norm(direction), 1e-12)
        direction = (weight * (rows @ direction)) @ rows
    return np.float32(1.2 * np.linalg.norm(direction))


def learn_toxicity(docs: DataFrame, labels: DataFrame, per_label: int = PER_LABEL) -> ToxicityModel:
    """Fit the model on at most ``per_label`` labelled documents of each class.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1); rows with nulls are left
    out, and a document with conflicting labels counts as toxic.
    """
    known = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id").agg(
        F.max("toxic").alias("toxic")).withColumn("key", F.xxhash64("doc_id"))
    chosen = known.where("toxic = 1").orderBy("key", "doc_id").limit(per_label).unionByName(
        known.where("toxic = 0").orderBy("key", "doc_id").limit(per_label)).select("doc_id", "toxic")
    found = docs.select("doc_id", "text").where("text IS NOT NULL").join(
        F.broadcast(chosen), "doc_id").select("toxic", "text").toPandas()
    found = found.sort_values(["text", "toxic"], kind="stable")
    return fit_toxicity(found["text"].tolist(), found["toxic"].to_numpy())


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with ``score``, the probability that the whole text is toxic; a null text is empty.

    An existing column ``score`` is replaced.
    """

    send_small_batches(docs)

    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in texts:
            batch = pa.RecordBatch.from_arrays([pa.array(part, pa.string())], names=["text"])
            yield pd.Series(np.concatenate([np.zeros(0), *(
                model.scores(piece.column("text")) for piece in slices_by_bytes(batch, "text"))]))

    return docs.withColumn("score", score("text"))
