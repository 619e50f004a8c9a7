"""Which table columns SQL queries fetch for code that never reads them."""

from __future__ import annotations

import ast
import re
import warnings

import pandas as pd
from pyspark.sql import DataFrame

from lendspark.llm.tables import send_small_batches
from lendspark.schemas import CUSTOMERS_SCHEMA, LOAN_SCHEMA

TABLE_COLUMNS = {"loan": LOAN_SCHEMA.names, "customers": CUSTOMERS_SCHEMA.names}
NEVER_A_COLUMN = "desc"
"""In a query this word is the sort order, though the loan table has a column of that name."""

_TABLE = re.compile(r"""\b(?:from|join)\s+[`"]?(?:[\w$-]+[`"]?\.[`"]?)*(loan|customers)\b[`"]?(?![.\w(])"""
                    r"""(?:\s+(?:as\s+)?(?!(?:on|using|where|inner|left|right|full|cross|join|group|order|having|limit|"""
                    r"""union|select|window|qualify)\b)(\w+))?""")
_INNERMOST = re.compile(r"\(([^()]*)\)")
_STAR = re.compile(r"(?:\bselect|\bdistinct|\ball|,)\s*\*")
_UNREAD = "sql_query string, table_name string, column_name string, matched_path string, matched_lineno int"


def fetched_columns(query: str) -> set[tuple[str, str]]:
    """The (table, column) pairs of the loan and customer tables that a SQL text fetches.

    Case and comments don't count.  A used table's column is fetched when its name
    occurs as a whole word, or when all columns are selected straight from the table.
    """
    text = re.sub(r"--[^\r\n]*", "", query).lower()
    used = {table for table, _ in _TABLE.findall(text)}
    words = set(re.findall(r"\w+", text, re.ASCII)) - {NEVER_A_COLUMN}
    fetched = {(table, column) for table in used for column in words.intersection(TABLE_COLUMNS[table])}

    # Without quoted texts, take out one innermost pair of parentheses at a time: each holds at most one query.
    scopes, rest = [], re.sub(r"'[^']*'", "''", text)
    while inner := _INNERMOST.search(rest):
        scopes.append(inner[1])
        rest = f"{rest[:inner.start()]} _ {rest[inner.end():]}"
    for scope in [*scopes, rest]:
        for select in re.split(r"\b(?=select\b)", scope):
            for table, alias in _TABLE.findall(select):
                names = "|".join(re.escape(name) for name in {table, alias} if name)
                if _STAR.search(select) or re.search(rf"(?<![\w.])(?:{names})\s*\.\s*\*", select):
                    fetched |= {(table, column) for column in TABLE_COLUMNS[table]}
    return fetched


def parsed_function(source: str) -> ast.Module:
    """The source of a function as parsed code, without the warnings that old code may give."""
    with warnings.catch_warnings():
        warnings.simplefilter("ignore")
        return ast.parse(source)


def string_constants(source: str) -> set[str]:
    """All string constants in the source of a function."""
    return {node.value for node in ast.walk(parsed_function(source)) if isinstance(node, ast.Constant) and isinstance(node.value, str)}


def unread_columns(matches: DataFrame) -> DataFrame:
    """One row per matched query and fetched column whose name its function doesn't hold as a string.

    ``matches`` has ``sql_query``, ``query_text``, ``source``, ``matched_path`` and ``matched_lineno``.
    """
    def review(batches):
        for batch in batches:
            rows = [(row.sql_query, table, column, row.matched_path, row.matched_lineno)
                    for row in batch.itertuples(index=False)
                    for read in [string_constants(row.source)]
                    for table, column in sorted(fetched_columns(row.query_text)) if column not in read]
            yield pd.DataFrame(rows, columns=["sql_query", "table_name", "column_name", "matched_path", "matched_lineno"])

    send_small_batches(matches)
    return matches.select("sql_query", "query_text", "source", "matched_path", "matched_lineno").mapInPandas(
        review, _UNREAD)
