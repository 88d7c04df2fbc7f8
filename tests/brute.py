"""Plain-Python versions of the validation rules, for checking the Spark expressions row by row."""

from __future__ import annotations

import ast
import datetime
import re

DIGITS = re.compile(r"[0-9]+\Z")
DECIMAL = re.compile(r"[+-]?[0-9]+(?:\.[0-9]+)?\Z")
MDY = re.compile(r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\Z")
ORDER = ("arity", "budget", "revenue", "movie_id", "popularity", "release_date",
         "voting_score", "voting_count", "genres", "companies")


def _digits(s):
    return bool(DIGITS.match(s))


def _positive_long(s):
    return _digits(s) and 0 < int(s) < 2**63


def _date(s):
    m = MDY.match(s)
    if not m:
        return None
    try:
        return datetime.date(int(m.group(3)), int(m.group(1)), int(m.group(2)))
    except ValueError:
        return None


def parse_list(s):
    """The parsed list, or None when it is not a list of dicts with an id and a name."""
    try:
        value = ast.literal_eval(s)
    except (ValueError, SyntaxError, MemoryError, RecursionError, TypeError):
        return None
    if not isinstance(value, list):
        return None
    out = []
    for d in value:
        if not isinstance(d, dict) or not {"id", "name"} <= set(d):
            return None
        i, n = d["id"], d["name"]
        if type(i) is not int or not (-(2**63) <= i < 2**63):
            return None
        if n is not None and not isinstance(n, str):
            return None
        out.append((i, n))
    return out


def reason(line):
    if line is None:
        return "arity"
    f = line.split("\t")
    if len(f) != 24:
        return "arity"
    if not _positive_long(f[2]):
        return "budget"
    if not _positive_long(f[15]):
        return "revenue"
    if not (_digits(f[5]) and int(f[5]) < 2**63):
        return "movie_id"
    if not DECIMAL.match(f[10]):
        return "popularity"
    if _date(f[14]) is None:
        return "release_date"
    if not DECIMAL.match(f[22]):
        return "voting_score"
    if not (_digits(f[23]) and int(f[23]) < 2**31):
        return "voting_count"
    if parse_list(f[3]) is None:
        return "genres"
    if parse_list(f[12]) is None:
        return "companies"
    return None


def typed(line):
    f = line.split("\t")
    d = _date(f[14])
    return (int(f[5]), int(f[2]), float(f[10]), d.year, d.month, int(f[15]), f[20], float(f[22]), int(f[23]))


def feed_rows(data_dir):
    """Bus records as plain dicts, value decoded."""
    import pyarrow.parquet as pq

    rows = pq.read_table(f"{data_dir}/feed_messages.parquet").to_pylist()
    for r in rows:
        v = r["value"]
        r["line"] = None if v is None else bytes(v).decode("utf-8")
    return rows


def distinct_records(rows):
    seen, out = set(), []
    for r in rows:
        k = (r["topic"], r["partition"], r["offset"])
        if k not in seen:
            seen.add(k)
            out.append(r)
    return out


def accepted_rows(rows):
    return [r for r in rows if reason(r["line"]) is None]


def lists_of(line):
    f = line.split("\t")
    return parse_list(f[3]), parse_list(f[12])
