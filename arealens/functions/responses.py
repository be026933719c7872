"""Classifying landed survey responses and decoding good bodies.

A good body is a JSON array of arrays of strings (or nulls): a header row of
variable codes, then data rows. Two cheap JVM-side passes decide it:

* ``from_json`` reads the body as ``array<array<string>>``. It is fast, but
  lenient: it would turn a number, a boolean or a nested value into text,
  and it accepts single-quoted strings and trailing text.
* A regex over the body's skeleton makes it strict: every string literal is
  replaced by a placeholder, and what remains must be exactly an array of
  arrays of placeholders or ``null``, with JSON white space only.

A body passing both is well formed, and ``from_json`` gives its values.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

OUTCOMES = ["ok", "empty", "malformed", "http_error", "transport_error"]

# A JSON string literal (escapes included), matched without backtracking.
JSON_STRING = r'"(?:[^"\\]++|\\.)*+"'
# The skeleton of a well-formed body once each string literal became the letter s.
# Its loops never give back what they took, so a body of any number of rows needs no deeper stack.
_WS = r"[ \t\n\r]*"
_CELL = r"(?:s|null)"
_ROW = rf"\[{_WS}(?:{_CELL}(?:{_WS},{_WS}{_CELL})*+)?{_WS}\]"
SKELETON = rf"^{_WS}\[{_WS}(?:{_ROW}(?:{_WS},{_WS}{_ROW})*+)?{_WS}\]{_WS}$"


def cells(body: str = "body") -> Column:
    """The body read as rows of text cells (lenient; see ``well_formed``)."""
    return F.from_json(F.col(body), "array<array<string>>")


def well_formed(body: str = "body") -> Column:
    """True when the body is a JSON array whose elements are arrays of strings or nulls."""
    return F.regexp_replace(F.col(body), JSON_STRING, "s").rlike(SKELETON)


def outcome(status: str = "status", body: str = "body", parsed: str = "_cells") -> Column:
    """transport_error, http_error, malformed, empty or ok, in that order of precedence.

    ``parsed`` names a column holding ``cells(body)``.
    """
    return (
        F.when(F.col(status).isNull(), F.lit("transport_error"))
        .when(F.col(status) != 200, F.lit("http_error"))
        .when(F.col(body).isNull() | F.col(parsed).isNull() | ~well_formed(body), F.lit("malformed"))
        .when(F.size(F.col(parsed)) < 2, F.lit("empty"))
        .otherwise(F.lit("ok"))
    )


def entries(parsed: str = "_cells") -> Column:
    """(key, value, idx) for header name i and data value i, i below the shorter row length."""
    return F.expr(
        f"""
        transform(
          slice(zip_with(get({parsed}, 0), get({parsed}, 1), (k, v) -> struct(k AS key, v AS value)),
                1, least(size(get({parsed}, 0)), size(get({parsed}, 1)))),
          (e, i) -> struct(e.key AS key, e.value AS value, i AS idx))
        """
    )


def record(entries_col: str = "_entries") -> Column:
    """The decoded record from ``entries``: a map from variable code to value text.

    Later data rows are ignored, a name given twice keeps its last value, a
    JSON null stays a NULL value and a NULL name is skipped. Callers apply
    it to ok responses only.
    """
    return F.expr(
        f"""
        map_from_entries(transform(
          filter({entries_col}, e -> e.key IS NOT NULL
                 AND NOT exists({entries_col}, o -> o.idx > e.idx AND o.key <=> e.key)),
          e -> struct(e.key AS key, e.value AS value)))
        """
    )
