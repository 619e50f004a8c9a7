"""Splitting Python source files into one row per function definition.

Parsing is done by the standard ``ast`` module inside ``mapInPandas`` tasks:
each task parses the files of its own partition, so the corpus is never
gathered in one place.
"""

from __future__ import annotations

import ast
import warnings

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendspark.llm.tables import send_small_batches

FUNCTION_SCHEMA = "path string, file string, function string, lineno int, source string"


def _parse(text: str):
    with warnings.catch_warnings():
        warnings.simplefilter("ignore")
        return ast.parse(text)


def functions_in(path: str, text: str) -> list[tuple]:
    """``(path, file, function, lineno, source)`` for every ``def`` at any depth.

    ``async def`` and lambdas give no rows.  ``lineno`` is the line of the
    ``def`` keyword (decorators excluded) and ``source`` runs from ``def`` to
    the end of the function's last statement, later lines keeping their
    indentation.  Raises ``SyntaxError`` (or ``ValueError``) when ``text`` does
    not parse.
    """
    tree = _parse(text)
    base = path.rsplit("/", 1)[-1]
    rows = []
    for node in ast.walk(tree):
        if isinstance(node, ast.FunctionDef):
            rows.append((path, base, node.name, node.lineno,
                         ast.get_source_segment(text, node)))
    rows.sort(key=lambda r: r[3])
    return rows


def _python_files(source_files: DataFrame) -> DataFrame:
    return source_files.where(F.col("file").endswith(".py") & F.col("text").isNotNull())


def split_files(source_files: DataFrame) -> DataFrame:
    """One row per function definition, and one with only a ``path`` per ``.py`` file that does not parse."""
    def split(batches):
        for pdf in batches:
            rows = []
            for path, text in zip(pdf["file"], pdf["text"]):
                try:
                    rows.extend(functions_in(path, text))
                except (SyntaxError, ValueError, RecursionError, MemoryError):
                    rows.append((path, None, None, None, None))
            yield pd.DataFrame(rows, columns=["path", "file", "function", "lineno", "source"]).astype(
                {"lineno": "Int32"})

    send_small_batches(source_files)
    return _python_files(source_files).select("file", "text").mapInPandas(split, FUNCTION_SCHEMA)


def extract_functions(source_files: DataFrame) -> DataFrame:
    """One row per function definition in every parseable ``.py`` file; other files give no rows."""
    return split_files(source_files).where(F.col("function").isNotNull())
