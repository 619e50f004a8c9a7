"""Find and redact personal data: e-mail and IP addresses, card and phone numbers.

Strict patterns with checks (Luhn, address ranges, digit counts) find the plain
cases.  For the rest, generous generators propose spans that may overlap, such
as phone numbers without a country code, spelt-out e-mail addresses or IPv6
addresses.  Boosted trees score each proposal by its format and context, and
those whose calibrated probability passes a threshold are taken, best first,
where they don't overlap what is already taken.

No labelled spans exist, so the trees learn from a sample of the corpus: strict
finds, rewritten the way people also write them, are the positive examples;
spoiled copies of them and other numbers are the negative ones.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendspark.llm.boosting import BoostedTrees, fit_trees
from lendspark.llm.tables import send_small_batches
from lendspark.operators.sampling import first_by_hash

KINDS = ("email", "ip", "card", "phone")
SAMPLE_DOCUMENTS = 2000
"""Documents from which the trees learn, chosen by hash among those with digits or @; rare kinds get a share."""
THRESHOLD = 0.9
"""Calibrated probability from which a proposal is redacted."""

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_ANY = re.compile(r"[0-9@]|[\[(] ?(?:at|AT) ?[\])]|(?:[A-Fa-f]{1,4}:){4}")

_PROPOSALS = (
    ("email", re.compile(r"[\w.+-]{1,64} ?[\[(] ?(?:at|AT) ?[\])] ?[\w-]{1,63}"
                         r"(?:(?: ?[\[(] ?(?:dot|DOT) ?[\])] ?|\.)[\w-]{1,63}){1,8}")),
    ("ip", re.compile(r"(?<![0-9A-Za-z:])(?:[0-9A-Fa-f]{1,4}:){4,7}[0-9A-Fa-f]{1,4}(?![0-9A-Za-z:])")),
    ("card", re.compile(r"(?<![0-9A-Za-z.])[0-9]{4}(?:[ ./-]{1,2}[0-9]{4}){3}(?![0-9A-Za-z])")),
    ("phone", re.compile(r"(?<![0-9A-Za-z.+])(?:00[0-9]{1,3}[ .-]?)?\(?[0-9]{2,4}\)?"
                         r"(?:[ ./-]{1,2}[0-9]{2,4}){1,4}(?![0-9A-Za-z])")),
)
_MAY_TEACH = {"email": r"[A-Za-z0-9._%+-]@[A-Za-z0-9-]+\.[A-Za-z0-9-]", "ip": r"[0-9]\.[0-9]+\.[0-9]+\.[0-9]",
              "card": "[0-9](?:[ -]?[0-9]){15}", "phone": r"\+[0-9]"}
"""Quick patterns that match every text with a strict find of the kind."""
_CUES = re.compile(r"(?i)\b(?:tel|phone|mobile|call|fax|contact|mail|write|card|visa|credit|ip|host|address)\b")
_NOT_CUES = re.compile(r"(?i)\b(?:version|page|isbn|no|order|total|price|date|year|key|token|secret|password)\b")


class Span(NamedTuple):
    kind: str
    start: int
    end: int


def _luhn(digits: str) -> bool:
    odd = sum(map(int, digits[::-2]))
    return (odd + sum(d * 2 - 9 * (d > 4) for d in map(int, digits[-2::-2]))) % 10 == 0


def _small(part: str) -> bool:
    part = part.lstrip("0")
    return len(part) <= 3 and int(part or "0") <= 255


def strict_spans(text: str) -> list[Span]:
    """Spans of the strict patterns, by kind and then by start; each kind's don't overlap.

    E-mail addresses are looked up from their @ signs, which takes time in
    proportion to the text even where it has very long words.
    """
    found, done, at = [], 0, text.find("@")
    while at >= 0:
        domain = _DOMAIN.match(text, at)
        start = at
        while domain and start > done and text[start - 1] in _LOCAL:
            start -= 1
        if start < at:
            done = domain.end()
            found.append(Span("email", start, done))
        at = text.find("@", max(at + 1, done))
    found += [Span("ip", *m.span()) for m in _IP.finditer(text) if all(map(_small, m[0].split(".")))]
    for m in _DIGITS.finditer(text):
        if m.end() - m.start() >= 13:
            digits = m[0].replace(" ", "").replace("-", "")
            if 13 <= len(digits) <= 19 and _luhn(digits):
                found.append(Span("card", *m.span()))
    found += [Span("phone", *m.span()) for m in _PHONE.finditer(text)
              if 9 <= sum(map(str.isdigit, m[0])) <= 15]
    return found


def proposed_spans(text: str) -> list[Span]:
    """Everything that might be personal data though no strict pattern takes it; may overlap."""
    return [Span(kind, *m.span()) for kind, pattern in _PROPOSALS for m in pattern.finditer(text)]


def span_features(text: str, span: Span) -> list[float]:
    """Format and context of a span, as numbers."""
    inside, before = text[span.start:span.end], text[max(0, span.start - 30):span.start]
    digits = re.sub(r"[^0-9]", "", inside)
    groups = [len(g) for g in re.findall(r"[0-9]+", inside)] or [0]
    after = text[span.end:span.end + 2]
    return [
        KINDS.index(span.kind), len(inside), len(digits), len(groups), max(groups), groups[0], groups[-1],
        inside.count("(") + inside.count("["), inside.count("."), inside.count("-"), inside.count(" "),
        inside.count("/"), inside.count(":"), float(len(digits) >= 12 and _luhn(digits)),
        len(set(digits)), float(digits[:2] in ("19", "20")), float(digits.startswith("00")),
        float(bool(_CUES.search(before))), float(bool(_NOT_CUES.search(before))),
        float(before[-1:].isspace() or not before), float(after[:1].isspace() or not after),
        float(after[:1] in ("%", "$", "€") or before.rstrip()[-1:] in ("$", "€", "#", "=", "v")),
    ]


def _rewritten(text: str, span: Span, rng: np.random.Generator) -> Iterator[tuple[str, Span, int]]:
    """Other ways to write a strict find, with label 1, and spoiled ones, with label 0, in its context."""
    value = text[span.start:span.end]
    digits = re.sub(r"[^0-9]", "", value)
    if span.kind == "email":
        user, host = value.split("@")
        forms = [(f"{user} (at) {host}", 1), (f"{user}[at]{host.replace('.', '[dot]')}", 1)]
    elif span.kind == "ip":
        parts = [f"{int(rng.integers(4096, 65536)):x}" for _ in range(8)]
        forms = [(":".join(parts), 1), (":".join(p[:2] for p in parts[:5]), 0)]
    elif span.kind == "card":
        spoiled = digits[:-1] + str((int(digits[-1]) + int(rng.integers(1, 10))) % 10)
        forms = [(mark.join(re.findall("....", d)), label) for mark in (".", "/", "  ")
                 for d, label in ((digits, 1), (spoiled, 0)) if len(digits) == 16]
    else:
        area, office, line = digits[-10:-7] or "30", digits[-7:-4], digits[-4:]
        date = f"{rng.integers(1950, 2030)}-{rng.integers(1, 13):02}-{rng.integers(1, 29):02}"
        forms = [(f"({area}) {office}-{line}", 1), (f"{area}-{office}-{line}", 1),
                 (f"{area}.{office}.{line}", 1), (f"00{digits[:-10] or 1} {area} {office} {line}", 1),
                 (date, 0), (date.replace("-", "/"), 0), (f"{office} {line}", 0),
                 (f"{area}.{office[:2]}", 0), (f"{office}-{area}", 0), (f"{area} {office}", 0)]
    for form, label in forms:
        yield (text[max(0, span.start - 40):span.start] + form + text[span.end:span.end + 10],
               Span(span.kind, min(span.start, 40), min(span.start, 40) + len(form)), label)


def training_examples(texts: list[str], seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Features and labels made from the texts' strict finds and other proposals."""
    rng, rows, labels = np.random.default_rng(seed), [], []
    for text in texts:
        strict = strict_spans(text)
        for span in strict:
            for changed, at, label in _rewritten(text, span, rng):
                for proposal in proposed_spans(changed):
                    if proposal[1:] == at[1:]:
                        rows.append(span_features(changed, proposal))
                        labels.append(label if proposal.kind == at.kind else 0)
        for span in _apart(proposed_spans(text), strict):
            rows.append(span_features(text, span))
            labels.append(0)
    return np.array(rows, float) if rows else np.zeros((0, 1)), np.array(labels, float)


def _apart(spans: list[Span], taken: list[Span]) -> list[Span]:
    return [s for s in spans if all(s.end <= t.start or t.end <= s.start for t in taken)]


def _teaches(text: str, kind: str) -> bool:
    """Whether the text has a strict find that can be rewritten as a positive example of the kind."""
    return any(s.kind == kind and (kind != "card" or sum(map(str.isdigit, text[s.start:s.end])) == 16)
               for s in strict_spans(text))


def training_texts(docs: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> list[str]:
    """At most ``sample`` texts chosen by hash, a twentieth for each kind of personal data the corpus has.

    The whole corpus is searched only for kinds that the plain sample has too few of.
    """
    texts_only = docs.select("text")

    def first(n: int, condition: Column) -> list[str]:
        return [r.text for r in first_by_hash(texts_only, n, condition)]

    @F.pandas_udf("boolean")
    def teaches(texts, kinds):
        return texts.combine(kinds, _teaches)

    texts, share = first(sample, F.col("text").rlike("[0-9@]")), max(1, sample // 20)
    if len(texts) < sample:
        return texts
    send_small_batches(docs)
    added: list[str] = []
    for kind in KINDS:
        if sum(_teaches(t, kind) for t in texts) < share:
            added += first(share, F.col("text").rlike(_MAY_TEACH[kind]) & teaches("text", F.lit(kind)))
    if added:
        texts.sort(key=lambda t: not any(_teaches(t, kind) for kind in KINDS))
        texts = list(dict.fromkeys(added + texts))[:sample]
    return texts


def learn_proposals(docs: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> BoostedTrees | None:
    """Fit and calibrate the trees on at most ``sample`` documents.

    Trees see four examples of five and the calibration the fifth.  Returns
    None, which accepts no proposal, when the sample has no positive or no
    negative example.
    """
    rows, labels = training_examples(training_texts(docs, sample))
    if len(set(labels)) < 2:
        return None
    later = np.random.default_rng(1).random(len(rows)) < 0.2
    trees = fit_trees(rows[~later], labels[~later])
    return trees.calibrated(rows[later], labels[later])


def all_spans(text: str, trees: BoostedTrees | None, threshold: float = THRESHOLD
              ) -> tuple[list[Span], list[Span]]:
    """``(strict, added)`` spans of a text."""
    if not _ANY.search(text):
        return [], []
    strict, added = strict_spans(text), []
    proposals = _apart(proposed_spans(text), strict) if trees else []
    if proposals:
        scores = trees.probability(np.array([span_features(text, s) for s in proposals]))
        for k in np.argsort(-scores, kind="stable"):
            if scores[k] >= threshold:
                added += _apart([proposals[k]], added)
    return strict, added


def _by_kind(spans: list[Span]) -> list[Span]:
    return sorted(spans, key=lambda s: (KINDS.index(s.kind), s.start))


def find_personal_data(docs: DataFrame, trees: BoostedTrees | None) -> DataFrame:
    """Spans in every whole text of ``docs(doc_id, text)``.

    Returns ``doc_id``, ``strict`` and ``spans``: arrays of (kind, start, end)
    in code points, end exclusive, by kind and then by start; ``spans`` also
    holds those that the trees add.  A null text has none.
    """

    send_small_batches(docs)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            found = [all_spans(t.as_py() or "", trees) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"),
                pa.array([[s._asdict() for s in strict] for strict, _ in found], kind),
                pa.array([[s._asdict() for s in _by_kind(strict + added)] for strict, added in found], kind),
            ], names=["doc_id", "strict", "spans"])

    span = "array<struct<kind string, start long, end long>>"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        find, f"doc_id long, strict {span}, spans {span}")


def redact(text: str, spans: list[Span]) -> str:
    """Put ``[KIND]`` in the place of each span; overlapping spans become one, named after the first."""
    pieces, done = [], 0
    for span in sorted(spans, key=lambda s: (s.start, -s.end)):
        if span.start >= done:
            pieces += [text[done:span.start], f"[{span.kind.upper()}]"]
        done = max(done, span.end)
    return "".join(pieces) + text[done:]


def redact_documents(docs: DataFrame, trees: BoostedTrees | None) -> DataFrame:
    """``docs`` with personal data replaced in ``text``; ``n_chars``, where there is one, follows."""

    send_small_batches(docs)

    @F.pandas_udf("string")
    def cleaned(texts):
        return texts.map(lambda t: t if t is None else redact(t, sum(all_spans(t, trees), [])))

    done = docs.withColumn("text", cleaned("text"))
    if "n_chars" in docs.columns:
        done = done.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return done
