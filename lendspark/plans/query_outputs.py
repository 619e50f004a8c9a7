"""Whether SQL queries deliver the columns that their consuming functions look up."""

from __future__ import annotations

import ast
import re
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame

from lendspark.llm.tables import send_small_batches
from lendspark.plans.query_review import TABLE_COLUMNS, parsed_function

_TOKEN = re.compile(r"""--[^\r\n]*|\#[^\r\n]*|/\*.*?\*/ | (?P<text>'(?:[^'\\]|\\.|'')*') | (?P<quoted>`[^`]*`|"[^"]*")
                        | (?P<word>[^\W\d]\w*) | (?P<other>\d\w*|\S)""", re.VERBOSE | re.DOTALL)
_SET_OPERATIONS = {"union", "intersect", "except", "minus"}
_AFTER_FROM = _SET_OPERATIONS | {"where", "group", "having", "qualify", "window", "order", "limit", "offset", "fetch", ";"}
_BEFORE_SOURCE = {"from", "join", ","}
_NO_ALIAS = {"on", "using", "inner", "left", "right", "full", "outer", "cross", "natural", "semi", "anti", "join", ",",
             "lateral", "tablesample", "pivot", "unpivot", "for"}
_CLOSING_WORDS = {"end", "null", "true", "false"}
_OPEN_WORDS = {"and", "or", "not", "in", "is", "like", "between", "from", "div", "distinct", "all", "collate", "interval"}
_CHECKED = "sql_query string, column_name string, delivered boolean, matched_path string, matched_lineno int"


@dataclass
class Outputs:
    """Column names that a query or table delivers.  ``hidden`` is null, or if a star over an
    unknown table may deliver any other column, the names which that star leaves out."""

    names: set[str] = field(default_factory=set)
    hidden: set[str] | None = None

    def add(self, other: Outputs, left_out: set[str] = frozenset()) -> None:
        self.names |= other.names - left_out
        if other.hidden is not None:
            hidden = other.hidden | left_out
            self.hidden = hidden if self.hidden is None else self.hidden & hidden

    def delivers(self, name: str) -> bool | None:
        return True if name in self.names else False if self.hidden is None or name in self.hidden else None


@dataclass(frozen=True)
class Token:
    kind: str
    text: str


def _nested(tokens: list[Token]) -> list | None:
    """The tokens with each pair of parentheses or brackets as a list of its own; null if they don't match."""
    levels: list[list] = [[]]
    for token in tokens:
        if token.kind == "other" and token.text in "([":
            levels.append([])
        elif token.kind == "other" and token.text in ")]":
            if len(levels) == 1:
                return None
            inner = levels.pop()
            levels[-1].append(inner)
        else:
            levels[-1].append(token)
    return levels[0] if len(levels) == 1 else None


def _is(part, *texts: str) -> bool:
    return isinstance(part, Token) and part.kind in ("word", "other") and part.text in texts


def _name(part) -> str | None:
    """The name that an identifier stands for; of a path within one pair of quotes, its last part."""
    return part.text.split(".")[-1] if isinstance(part, Token) and part.kind in ("word", "quoted") else None


def _split(parts: list) -> list[list]:
    items: list[list] = [[]]
    for part in parts:
        if _is(part, ","):
            items.append([])
        else:
            items[-1].append(part)
    return items


def _names(parts: list) -> set[str]:
    return {name for item in _split(parts) if item and (name := _name(item[-1]))}


def _query(parts: list, known: dict[str, Outputs]) -> Outputs | None:
    """The outputs of a query within a scope of named WITH parts; null if it isn't a query."""
    known, at = dict(known), 0
    if parts and _is(parts[0], "with"):
        at = 2 if len(parts) > 1 and _is(parts[1], "recursive") else 1
        while at < len(parts) and (name := _name(parts[at])):
            named = next((i for i in range(at + 1, len(parts)) if _is(parts[i], "as")), len(parts))
            body = next((i for i in range(named, len(parts)) if isinstance(parts[i], list)), None)
            if body is None:
                return None
            columns = _names(parts[at + 1]) if isinstance(parts[at + 1], list) else None
            known[name] = Outputs(columns) if columns else _query(parts[body], known) or Outputs(hidden=set())
            at = body + 1
            if at < len(parts) and _is(parts[at], ","):
                at += 1
            else:
                break
    if at < len(parts) and isinstance(parts[at], list):
        return _query(parts[at], known)
    if at >= len(parts) or not _is(parts[at], "select"):
        return None
    rest = parts[at + 1:]
    start = next((i for i, part in enumerate(rest) if _is(part, "from")), None)
    if start is None:
        ends = (i for i, part in enumerate(rest) if _is(part, *_AFTER_FROM) and not _is(rest[i - 1], "*"))
        return _selected(rest[:next(ends, len(rest))], {})
    end = next((i for i in range(start, len(rest)) if _is(rest[i], *_AFTER_FROM)), len(rest))
    return _selected(rest[:start], _sources(rest[start:end], known))


def _sources(parts: list, known: dict[str, Outputs]) -> dict[str, Outputs]:
    """The outputs of every table and subquery in a FROM clause, by alias or name."""
    sources: dict[str, Outputs] = {}
    for i, part in enumerate(parts[:-1]):
        if not _is(part, *_BEFORE_SOURCE):
            continue
        at = i + 1
        if isinstance(parts[at], list):
            inner = _query(parts[at], known)
            if inner is None:  # joined tables in parentheses
                sources |= _sources([Token("word", "from"), *parts[at]], known)
                continue
            name, outputs = f"({i})", inner
        else:
            path = [parts[at]]
            while at + 2 < len(parts) and _is(parts[at + 1], ".", "-"):
                path += parts[at + 1:at + 3]
                at += 2
            name = _name(path[-1]) or f"({i})"
            alone = len(path) == 1 and "." not in path[0].text
            if alone and name in known:
                outputs = known[name]
            elif name in TABLE_COLUMNS and not (at + 1 < len(parts) and isinstance(parts[at + 1], list)):
                outputs = Outputs(set(TABLE_COLUMNS[name]))
            else:
                outputs = Outputs(hidden=set())
        at += 1
        if at < len(parts) and isinstance(parts[at], list):  # arguments of a table function
            at += 1
        if at < len(parts) and _is(parts[at], "as"):
            at += 1
        if at < len(parts) and _name(parts[at]) and not _is(parts[at], *_NO_ALIAS):
            name = _name(parts[at])
            if at + 1 < len(parts) and isinstance(parts[at + 1], list):
                outputs = Outputs(_names(parts[at + 1]))
        sources[name] = outputs
    return sources


def _selected(parts: list, sources: dict[str, Outputs]) -> Outputs:
    """The outputs of a SELECT list over the given sources."""
    outputs = Outputs()
    if parts and _is(parts[0], "distinct", "all"):
        parts = parts[1:]
    for item in _split(parts):
        star = next((i for i, part in enumerate(item) if _is(part, "*") and (i == 0 or _is(item[i - 1], "."))), None)
        if star is not None:
            left_out = {name for i in range(star + 1, len(item) - 1) if _is(item[i], "except", "exclude")
                        and isinstance(item[i + 1], list) for name in _names(item[i + 1])}
            of = list(sources.values()) if star == 0 else [sources.get(_name(item[star - 2]), Outputs(hidden=set()))]
            for source in of:
                outputs.add(source, left_out)
        elif item and (name := _name(item[-1])) and not _is(item[-1], *_CLOSING_WORDS):
            before = item[-2] if len(item) > 1 else None
            plain = all(_name(part) if i % 2 == 0 else _is(part, ".") for i, part in enumerate(item))
            ends_value = isinstance(before, list) or (isinstance(before, Token) and not _is(before, *_OPEN_WORDS) and (
                before.kind != "other" or before.text[0].isdigit()))
            if plain or ends_value:
                outputs.names.add(name)
    return outputs


def delivered_columns(query: str) -> Outputs | None:
    """The columns of a SQL text's outermost SELECT in lower case, or null if the text isn't a query.

    These are each alias or plain column name.  Stars stand for all columns of their
    source, followed through WITH parts and subqueries to the loan and customer tables.
    """
    tokens = [Token(match.lastgroup, match[0].lower().strip('`"')) for match in _TOKEN.finditer(query) if match.lastgroup]
    parts = _nested(tokens)
    return None if parts is None else _query(parts, {})


def looked_up_names(source: str) -> set[str]:
    """String keys, in lower case, that a function reads as ``x["name"]`` or ``x.get("name")``."""
    keys = []
    for node in ast.walk(parsed_function(source)):
        if isinstance(node, ast.Subscript) and isinstance(node.ctx, ast.Load):
            keys.append(node.slice)
        elif isinstance(node, ast.Call) and isinstance(node.func, ast.Attribute) and node.func.attr == "get":
            keys += node.args[:1]
    return {key.value.lower() for key in keys if isinstance(key, ast.Constant) and isinstance(key.value, str)}


def looked_up_columns(matches: DataFrame) -> DataFrame:
    """One row per matched query and name its function looks up, with whether the query delivers it.

    ``delivered`` is null if the text isn't a query, or if only a star over an unknown
    table could deliver the column.  ``matches`` has ``sql_query``, ``query_text``,
    ``source``, ``matched_path`` and ``matched_lineno``.
    """
    def check(batches):
        for batch in batches:
            rows = [(row.sql_query, name, outputs and outputs.delivers(name), row.matched_path, row.matched_lineno)
                    for row in batch.itertuples(index=False)
                    for outputs in [delivered_columns(row.query_text)]
                    for name in sorted(looked_up_names(row.source))]
            yield pd.DataFrame(rows, columns=["sql_query", "column_name", "delivered", "matched_path", "matched_lineno"])

    send_small_batches(matches)
    return matches.select("sql_query", "query_text", "source", "matched_path", "matched_lineno").mapInPandas(check, _CHECKED)
