"""Collocations against a plain count of every phrase."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest

from lendspark.llm import collocations


def plain_collocations(rows, longest, least, top, absorb=100):
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = lang or "und"
        text = re.sub("[A-Z]", lambda found: found[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for length in range(1, longest + 1):
                counts[lang].update(tuple(words[i:i + length]) for i in range(len(words) - length + 1))
    result = []
    for lang, found in counts.items():
        candidates = {p: a for p, a in found.items() if len(p) > 1 and a >= least}
        inside = {p[i:j] for p, a in candidates.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                  if j - i < len(p) and 100 * a >= absorb * found[p[i:j]]}
        scored = []
        for phrase, a in candidates.items():
            if phrase not in inside:
                score, cut = min((1000 * a * totals[lang] // (found[phrase[:k]] * found[phrase[k:]]), k)
                                 for k in range(1, len(phrase)))
                scored.append((-score, -a, " ".join(phrase).encode(), found[phrase[:cut]], found[phrase[cut:]]))
        result += [(lang, rank, phrase.decode(), -a, left, right, totals[lang], -score)
                   for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1)]
    return sorted(result)


@pytest.fixture(scope="module")
def rows():
    """Texts made up for the test: repeated phrases, separators of all kinds, odd rows."""
    rng = np.random.default_rng(1)
    vocabulary = ["New", "york", "é", "état", "the", "of", "x\x0by", "　", "zz", "a-b", "|"]
    gaps = [" ", " ", " ", "  ", "\t", ", ", ". ", "\n", "!?"]
    texts = ["".join(vocabulary[min(int(w), 10)] + gaps[int(g)] for w, g in zip(
        rng.geometric(0.3, 60) - 1, rng.integers(0, 9, 60), strict=True)) for _ in range(60)]
    rows = [(text, ["en", "fr", None][i % 3]) for i, text in enumerate(texts)]
    return rows + [("new york " * 2000, "en"), ("one two three four five six", "de"), (None, "en"), ("", "en"), (" .", "xx"),
                   *[("same words in every copy", "fr")] * 30]


@pytest.mark.parametrize(("block", "absorb", "top"), [(collocations.BLOCK_BYTES, 100, 2000), (500, 80, 15)])
def test_phrases_equal_a_plain_count(spark, rows, monkeypatch, block, absorb, top):
    monkeypatch.setattr(collocations, "BLOCK_BYTES", block)
    docs = spark.createDataFrame([(t, lang, "x", 1) for t, lang in rows], "text string, lang string, phrase string, n int")
    found = collocations.collocations(docs, least=8, top=top, absorb=absorb).collect()
    assert sorted(map(tuple, found)) == plain_collocations(rows, 5, 8, top, absorb)


def test_nothing_frequent_and_empty_table(spark, rows):
    docs = spark.createDataFrame(rows, "text string, lang string")
    assert collocations.collocations(docs, least=10**6).count() == 0
    assert collocations.collocations(docs.limit(0)).count() == 0


def test_counts_of_rare_phrases_take_few_bytes(spark, monkeypatch):
    """Nearly every pair of these words, drawn at random for the test, is rare and distinct."""
    sizes = []

    class Measured(collocations.Interim):
        def remove(self):
            folder = Path(self._path.removeprefix("file:"))
            sizes.append(sum(file.stat().st_size for file in folder.glob("*.parquet")))
            super().remove()

    monkeypatch.setattr(collocations, "Interim", Measured)
    drawn = np.random.default_rng(2).integers(0, 1000, (200, 1000))
    texts = [(" ".join(f"w{word}" for word in text), "en") for text in drawn]
    docs = spark.createDataFrame(texts, "text string, lang string").coalesce(1)
    phrases, _ = collocations.frequent_phrases(docs, longest=2, least=100)
    assert phrases.count() == 1000
    assert len(sizes) == 2
    assert sizes[1] < 5 * drawn.size
