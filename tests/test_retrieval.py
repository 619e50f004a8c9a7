"""Retrieval operators against brute-force NumPy over the same vectors."""

from __future__ import annotations

import ast
import glob
import math
import os
import tempfile

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from lendspark.operators import code_split
from lendspark.sources.tables import read_table


@pytest.fixture(scope="module")
def vectors(spark, sf001):
    return read_table(spark, sf001, "text_vectors")


@pytest.fixture(scope="module")
def brute(sf001):
    pdf = pq.read_table(os.path.join(sf001, "text_vectors.parquet")).to_pandas()
    pdf = pdf.drop_duplicates("vec_id").set_index("vec_id").sort_index()

    def usable(v):
        if v is None or len(v) != 64:
            return False
        a = np.asarray(v, dtype=float)
        return bool(np.isfinite(a).all() and (a != 0).any())

    pdf["usable"] = pdf["embedding"].map(usable)
    q = pdf[(pdf.corpus == "query") & pdf.usable]
    c = pdf[(pdf.corpus == "function") & pdf.usable]
    qm = np.stack(q.embedding.map(np.asarray).to_list())
    cm = np.stack(c.embedding.map(np.asarray).to_list())
    sim = (qm @ cm.T) / np.outer(np.linalg.norm(qm, axis=1), np.linalg.norm(cm, axis=1))
    return {"all": pdf, "q": q, "c": c, "sim": sim}


# Made-up source files for the test: plain, nested, decorated, async, method,
# lambda, and one that does not parse.
SOURCES = {
    "pkg/a.py": "import os\n\n@wrap\ndef top(x):\n    def inner(y):\n        return y\n"
                "    return inner(x)\n\nasync def later():\n    return 1\n\nf = lambda z: z\n",
    "pkg/b.py": "class K:\n\tdef method(self):\n\t\treturn 2\n",
    "pkg/broken.py": "def broken(:\n    pass\n",
    "notes.md": "def not_python():\n    pass\n",
}


def test_extract_functions_rules(spark):
    df = spark.createDataFrame(list(SOURCES.items()), "file string, text string")
    rows = sorted((r.path, r.function, r.lineno, r.source) for r in
                  code_split.extract_functions(df).collect())
    assert rows == [
        ("pkg/a.py", "inner", 5, "def inner(y):\n        return y"),
        ("pkg/a.py", "top", 4, "def top(x):\n    def inner(y):\n        return y\n"
                               "    return inner(x)"),
        ("pkg/b.py", "method", 2, "def method(self):\n\t\treturn 2"),
    ]


def test_extract_functions_on_table(spark, sf001):
    files = read_table(spark, sf001, "source_files")
    got = code_split.extract_functions(files).count()
    expected = 0
    for rec in pq.read_table(os.path.join(sf001, "source_files.parquet")).to_pylist():
        path, text = rec["file"], rec["text"]
        if text is None or not path.endswith(".py"):
            continue
        try:
            tree = ast.parse(text)
        except SyntaxError:
            continue
        expected += sum(isinstance(n, ast.FunctionDef) for n in ast.walk(tree))
    assert got == expected


def test_scan_text_corpus(spark):
    from lendspark.sources.text_corpus import scan_text_corpus
    root = tempfile.mkdtemp(prefix="corpus-")
    os.makedirs(os.path.join(root, "sub"))
    # Made-up query files for the test.
    files = {"a.sql": "SELECT 1\n", "b.sql": "SELECT\n  2", "sub/c.sql": "SELECT 3",
             "notes.txt": "not a query"}
    for name, text in files.items():
        with open(os.path.join(root, name), "w") as f:
            f.write(text)
    flat = {r.name: r.text for r in scan_text_corpus(spark, root).collect()}
    assert flat == {"a.sql": "SELECT 1\n", "b.sql": "SELECT\n  2"}
    deep = {r.name: r.text for r in scan_text_corpus(spark, root, recursive=True).collect()}
    assert deep == {"a.sql": "SELECT 1\n", "b.sql": "SELECT\n  2", "sub/c.sql": "SELECT 3"}


def _rows_sent_at_a_time(spark, build):
    """The batch size for Python workers after ``build``, which finds Spark's default."""
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    build()
    return int(spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch"))


def test_source_files_are_parsed_in_small_batches(spark):
    files = spark.createDataFrame([("a.py", "def f(): pass")], "file string, text string")
    assert _rows_sent_at_a_time(spark, lambda: code_split.split_files(files)) <= 2000
