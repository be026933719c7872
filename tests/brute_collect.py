"""A plain-Python restatement of the collection rules, used to check the Spark jobs.

It reads whole (small) tables with DuckDB and applies the rules row by row
with the standard ``json`` module.
"""

from __future__ import annotations

import json
import math
import re

PLAIN = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?")
METRICS = ["median_income", "poverty_rate", "unemployment_rate", "hs_grad_rate", "uninsured_rate",
           "snap_rate", "median_gross_rent", "no_vehicle_pct", "pct_hispanic", "pct_white", "pct_black"]


def clean(text):
    if text is None:
        return None
    t = text.strip()
    if not PLAIN.fullmatch(t):
        return None
    v = float(t)
    return v if math.isfinite(v) and v >= 0 else None


def decode(status, body):
    if status is None:
        return "transport_error", None
    if status != 200:
        return "http_error", None
    if body is None:
        return "malformed", None
    try:
        data = json.loads(body)
    except ValueError:
        return "malformed", None
    if not isinstance(data, list) or not all(
        isinstance(r, list) and all(x is None or isinstance(x, str) for x in r) for r in data
    ):
        return "malformed", None
    if len(data) < 2:
        return "empty", None
    record = {}
    for k, v in zip(data[0], data[1]):
        if k is not None:
            record[k] = v
    return "ok", record


def load(duck):
    rows = duck.sql(
        "SELECT response_id, run_id, area_code, year, endpoint, attempt, status, body, fetched_at, landed_at "
        "FROM survey_responses").fetchall()
    seen = {}
    for r in rows:
        seen[r[0]] = r
    catalog = duck.sql("SELECT metric, endpoint, code, year FROM metric_catalog").fetchall()
    return list(seen.values()), catalog


def resolve(catalog, metric, year):
    exact = [c for c in catalog if c[0] == metric and c[3] == year]
    default = [c for c in catalog if c[0] == metric and c[3] is None]
    pick = exact or default
    return pick[0] if pick else None


def decoded(duck):
    rows, _ = load(duck)
    out = []
    for r in rows:
        outcome, record = decode(r[6], r[7])
        out.append((r[0], r[2], r[3], r[4], r[8], outcome, record))
    return out


def mapped(duck):
    rows, catalog = load(duck)
    out = []
    for r in rows:
        outcome, record = decode(r[6], r[7])
        if outcome != "ok":
            continue
        values = []
        for m in METRICS:
            c = resolve(catalog, m, r[3])
            values.append(record.get(c[2]) if c and c[1] == r[4] else None)
        out.append((r[0], r[2], r[3], r[4], *values))
    return out


def panel(duck):
    rows, catalog = load(duck)
    areas = {r[2] for r in rows}
    years = {r[3] for r in rows}
    best = {}
    for r in rows:
        outcome, record = decode(r[6], r[7])
        key = (r[2], r[3], r[4])
        rank = (outcome == "ok", r[8], r[0])
        if key not in best or rank > best[key][0]:
            best[key] = (rank, outcome, record, r[3], r[4])
    out = []
    for a in areas:
        for y in years:
            values = [None] * len(METRICS)
            outcomes = {}
            for e in ("subject", "profile"):
                b = best.get((a, y, e))
                outcomes[e] = b[1] if b else "missing"
                if b and b[2] is not None:
                    for i, m in enumerate(METRICS):
                        c = resolve(catalog, m, y)
                        if c and c[1] == e:
                            values[i] = clean(b[2].get(c[2]))
            out.append((a, y, *values, outcomes["subject"], outcomes["profile"]))
    return out
