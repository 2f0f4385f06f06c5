"""Plain-Python statements of the fetch-log results, row by row, for tests.

Deliberately naive: read whole tables with pandas and loop.  Only for the
small test tables.
"""

from __future__ import annotations

import datetime as dt
import os
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pandas as pd

VALUES = ("bills", "coupons", "floaters", "linkers", "agency_debt", "mbs", "cmbs", "total")
ALLOWED = ("as_of_date",) + VALUES


def load(tables_dir, name):
    return pd.read_parquet(os.path.join(tables_dir, f"{name}.parquet"))


def none(v):
    return None if v is None or (isinstance(v, float) and v != v) or v is pd.NaT else v


def lines_of(body):
    if body is None:
        return []
    out = []
    for ln in body.split("\n"):
        if ln.endswith("\r"):
            ln = ln[:-1]
        if re.search(r"\S", ln):
            out.append(ln)
    return out


def split_cells(line):
    cells, cur, quoted = [], [], False
    for ch in line:
        if ch == '"':
            quoted = not quoted
        if ch == "," and not quoted:
            cells.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    cells.append("".join(cur))
    return [c[1:-1].replace('""', '"') if len(c) >= 2 and c.startswith('"') and c.endswith('"') else c for c in cells]


def norm(name):
    return name.strip(" ").lower().replace(" ", "_")


def amount(text):
    if text is None:
        return None
    t = text.strip(" \t\n\v\f\r")
    if not re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", t):
        return None
    try:
        d = Decimal(t).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return d if len(d.as_tuple().digits) <= 24 else None


def iso(text):
    if text is None:
        return None
    t = text.strip(" ")
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", t):
        return None
    try:
        return dt.date.fromisoformat(t)
    except ValueError:
        return None


def read_rows(body):
    """Amounts of each data line of a response body; None when its header is rejected."""
    head, *data = lines_of(body)
    names = [norm(c) for c in split_cells(head)]
    if len(set(names)) != len(names) or any(n not in ALLOWED for n in names):
        return None
    return [tuple(amount(dict(zip(names, split_cells(line))).get(c)) for c in VALUES) for line in data]


def attempts(tables_dir):
    df = load(tables_dir, "fetch_attempts").drop_duplicates(subset=["attempt_id"])
    out = []
    for r in df.to_dict("records"):
        r = {k: none(v) for k, v in r.items()}
        ls = lines_of(r["body"])
        st = r["http_status"]
        is2 = st is not None and 200 <= int(st) <= 299
        if r["error"] is not None:
            reason = "error"
        elif not is2:
            reason = "http"
        elif len(ls) == 0:
            reason = "empty"
        elif len(ls) == 1:
            reason = "no_rows"
        else:
            reason = None
        r["lines"], r["reason"], r["ok"] = ls, reason, reason is None
        out.append(r)
    return out


def outcomes(tables_dir):
    periods = {}
    for a in attempts(tables_dir):
        periods.setdefault((a["run_id"], a["feed_id"], a["requested_date"]), []).append(a)
    rows = []
    for key, atts in periods.items():
        oks = sorted((a for a in atts if a["ok"]), key=lambda a: (a["attempt_no"], a["attempt_id"]))
        by_no = {}
        for a in atts:
            by_no.setdefault(a["attempt_no"], a["reason"])
        if oks:
            a_n = oks[0]["attempt_no"]
            last = by_no.get(a_n - 1) if a_n > 1 else None
            rows.append((*key, "ok", a_n, oks[0]["attempt_id"], sum(1.5 ** k for k in range(1, a_n)), last))
        else:
            a_n = max(a["attempt_no"] for a in atts)
            rows.append((*key, "failed", a_n, None, sum(1.5 ** k for k in range(1, a_n)), by_no.get(a_n)))
    return rows


def history(tables_dir, kind="backfill", runs_filter=None):
    runs = load(tables_dir, "fetch_runs")
    runs = runs[runs["kind"] == kind]
    if runs_filter is not None:
        runs = runs[runs_filter(runs)]
    run_ids = set(runs["run_id"])
    chosen = {}
    for a in attempts(tables_dir):
        if a["run_id"] not in run_ids or not a["ok"]:
            continue
        key = (a["run_id"], a["feed_id"], a["requested_date"])
        if key not in chosen or (a["attempt_no"], a["attempt_id"]) < (chosen[key]["attempt_no"], chosen[key]["attempt_id"]):
            chosen[key] = a
    best = {}
    for a in chosen.values():
        names = [norm(c) for c in split_cells(a["lines"][0])]
        if len(set(names)) != len(names) or any(n not in ALLOWED for n in names):
            continue
        for i, line in enumerate(a["lines"][1:], start=1):
            cells = split_cells(line)
            row = {n: (cells[j] if j < len(cells) else None) for j, n in enumerate(names)}
            if kind == "backfill" or "as_of_date" not in names:
                d = a["requested_date"]
            else:
                d = iso(row.get("as_of_date"))
                if d is None:
                    continue
            key = (a["feed_id"], d)
            rank = (a["run_id"], i)
            if key not in best or rank < best[key][0]:
                best[key] = (rank, tuple(amount(row.get(c)) for c in VALUES))
    return {k: (v[0][0], v[1]) for k, v in best.items()}
