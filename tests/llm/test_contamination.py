"""Benchmark passages in documents, against a search that compares every window."""

from __future__ import annotations

import re

import pytest

from lendspark.llm import contamination, queries

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
TEN = "One, two; three four five six seven eight nine ten"

# Texts made up for the test.
DOCS = [
    (1, f"Zéro {TEN.upper()}! eleven", "kept"), (2, TEN[:-4], None), (3, None, "x"), (4, "", "x"), (5, "?!", "x"),
    (6, "ünï short item ünï short item", "x"), (6, "ünï short item ünï short item", "x"),
    (7, f"{TEN} eleven\n\ttwelve. " * 300, "x"), (None, "a b " * 5, "x"),
]
ITEMS = [(10, f"{TEN} eleven twelve"), (9, "Short item"), (9, "a b"), (8, None), (7, ""), (None, "three four")]


def lower(text):
    return re.sub("[A-Z]", lambda found: found[0].lower(), text or "")


def plain_search(text, items, length=10):
    words, hit, owners = WORD.findall(lower(text)), set(), set()
    for item, passage in items:
        wanted = WORD.findall(lower(passage))
        size = min(length, len(wanted))
        windows = {tuple(wanted[i:i + size]) for i in range(len(wanted) - size + 1)} if wanted else set()
        for i in range(len(words) - size + 1):
            if tuple(words[i:i + size]) in windows:
                hit |= set(range(i, i + size))
                owners.add("" if item is None else str(item))
    return len(words), hit, sorted(owners)


@pytest.mark.parametrize("scan_bytes", [contamination.SCAN_BYTES, 40])
def test_passages_equal_a_plain_search(spark, scan_bytes):
    docs = spark.createDataFrame(DOCS, "doc_id long, text string, hits string")
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    rows = contamination.find_benchmark_passages(docs, items, scan_bytes=scan_bytes).collect()
    assert sorted((r.doc_id or 0, r.text or "") for r in rows) == sorted((d[0] or 0, d[1] or "") for d in DOCS)
    for row in rows:
        n_words, hit, owners = plain_search(row.text, ITEMS)
        found = {i for h in row.hits for i in range(h.first_word, h.last_word + 1)}
        assert (row.n_words, found, row["items"]) == (n_words, hit, owners)
        for h in row.hits:
            words = WORD.findall(lower(row.text))
            assert WORD.findall(lower(row.text[h.start:h.end])) == words[h.first_word:h.last_word + 1]


def test_empty_tables(spark):
    docs = spark.createDataFrame(DOCS, "doc_id long, text string, hits string")
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    assert not any(r.hits for r in contamination.find_benchmark_passages(docs, items.limit(0)).collect())
    assert contamination.find_benchmark_passages(docs.limit(0), items).count() == 0


def test_all_documents_equal_a_plain_search(spark, sf0001):
    items = [tuple(r) for r in spark.read.parquet(f"{sf0001}/benchmark.parquet").collect()]
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    rows = queries.benchmark_contamination(spark, sf0001).collect()
    assert {r.doc_id for r in rows} == set(texts) and any(r.contaminated for r in rows)
    for row in rows:
        n_words, hit, owners = plain_search(texts[row.doc_id], items)
        assert (row.n_words, row.n_hit, row.n_items, row.contaminated) == (n_words, len(hit), len(owners), bool(hit))
