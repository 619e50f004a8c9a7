"""The corpus queries on whole tables against plain Python, and the corpus pipeline on odd rows."""

from __future__ import annotations

import hashlib
import os
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from lendspark.llm import queries

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def accepted(kind, value):
    digits = re.sub("[^0-9]", "", value)
    if kind == "ip":
        return all(int(part) <= 255 for part in value.split("."))
    if kind == "card":
        doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
        return 13 <= len(digits) <= 19 and sum(d - 9 * (d > 9) for d in doubled) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def test_strict_personal_data_equals_the_plain_patterns(spark, sf0001):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    for row in queries.personal_data(spark, sf0001).collect():
        spans = [(kind, *m.span()) for kind, pattern in PATTERNS.items()
                 for m in re.finditer(pattern, texts[row.doc_id] or "") if accepted(kind, m[0])]
        joined = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        assert row.base_sha256 == hashlib.sha256(joined.encode()).hexdigest()
        assert [row[f"n_{kind}"] for kind in PATTERNS] == [sum(s[0] == kind for s in spans) for kind in PATTERNS]
        assert row.n_spans == len(row.spans.split(",")) if row.spans else row.n_spans == 0


def test_mixture_targets_equal_a_plain_share_out(spark, sf0001):
    rows = queries.source_mixture(spark, sf0001).collect()
    sizes, taken = defaultdict(int), defaultdict(int)
    for row in rows:
        sizes[row.source] += row.size
        taken[row.source] += row.taken
    weights = {source: (3, 1, 2)[k % 3] for k, source in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    left, targets = 1.5 * sum(sizes.values()), {}
    while True:
        each = left / sum(w for s, w in weights.items() if s not in targets)
        full = [s for s, w in weights.items() if s not in targets and each * w > 2 * sizes[s]]
        if not full:
            break
        for source in full:
            targets[source] = 2 * sizes[source]
            left -= targets[source]
    targets |= {s: each * w for s, w in weights.items() if s not in targets}
    for row in rows:
        assert row.source_size == sizes[row.source] and row.target == pytest.approx(targets[row.source])
    assert all(abs(taken[s] - targets[s]) <= 1 for s in targets)


def test_held_out_toxicity(spark, sf001):
    found = queries.document_toxicity(spark, sf001).where("held_out").join(
        spark.read.parquet(f"{sf001}/labels.parquet"), "doc_id")
    right = F.avg((F.col("predicted") == F.col("toxic")).cast("int"))
    assert found.select(right).first()[0] > 0.9


@pytest.fixture
def odd_folder(spark, tmp_path):
    """Made-up documents: copies, null and blank texts, a repeated row, an address, and a column named like a result."""
    rows = [(1, "the same long text about the sea and its tides " * 9, "en", "a"), (2, "the same long text about the sea and its tides " * 9, "en", "b"),
            (3, None, "en", "a"), (4, "  ", None, "a"), (5, "write to anna@example.org about the tides", "en", None), (6, "12 34", "de", "b"),
            (7, "der Hund und die Katze sind im Haus und schlafen", "de", "b"), (7, "der Hund und die Katze sind im Haus und schlafen", "de", "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").select(
        "*", F.length("text").cast("long").alias("n_chars"), F.concat(F.lit("own "), "doc_id").alias("score"))
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    return docs, str(tmp_path)
