"""Quarantine recovery, movie details, export comparison, chart points and lists with further keys, against plain Python."""

from __future__ import annotations

import ast
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from filmlake import schemas as S
from filmlake.operators import analytics as A
from filmlake.operators import validate as V
from filmlake.plans import loads, streams
from filmlake.plans.common import read_table
from filmlake.streaming.ingest import recover_quarantine
from tests import brute
from tests.feedlines import movie_line


def table(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


@pytest.fixture(scope="module")
def records(odd):
    rows = brute.distinct_records(brute.feed_rows(odd))
    return sorted(rows, key=lambda r: (r["timestamp"], r["partition"], r["offset"], r["topic"]))


def lenient(line):
    """The typed row of a line whose optional values may be missing, or None."""
    f = (line or "").split("\t")
    if len(f) != 24:
        return None
    date = brute._date(f[14])
    number = lambda s: float(s) if brute.DECIMAL.match(s) else None
    count = int(f[23]) if brute._digits(f[23]) and int(f[23]) < 2**31 else None
    full = f[:10] + ["1"] + f[11:14] + ["1/1/2000"] + f[15:22] + ["1", "1"]
    if brute.reason("\t".join(full)) is not None:
        return None
    return int(f[5]), int(f[2]), number(f[10]), date and date.year, date and date.month, int(f[15]), f[20], number(f[22]), count


def test_quarantine_recovery(spark, odd, records):
    taken = {m["movie_id"] for m in table(odd, "movie_base")} | {int(r["line"].split("\t")[5]) for r in records if brute.reason(r["line"]) is None}
    rejected = [r for r in records if brute.reason(r["line"]) is not None]
    passing = {row[0]: row for r in rejected if (row := lenient(r["line"])) and row[0] not in taken}
    catalog = streams.run_feed_ingest(spark, odd)
    assert sorted(map(tuple, recover_quarantine(catalog).collect())) == sorted(passing.values())
    left = {(r["partition"], r["offset"]) for r in catalog.table("rejects").collect()}
    assert left == {(r["partition"], r["offset"]) for r in rejected if lenient(r["line"]) is None}
    assert recover_quarantine(catalog).count() == 0
    assert {m["movie_id"] for m in catalog.table("movie").collect()} == taken | set(passing)


def test_movie_details(spark, odd, records):
    def literal(text, kind):
        try:
            value = ast.literal_eval(text)
        except (ValueError, SyntaxError):
            return None
        return value if isinstance(value, kind) else None

    want = {m["movie_id"]: [None] * 4 for m in table(odd, "movie_base")}
    for r in records:
        f = (r["line"] or "").split("\t")
        if len(f) != 24 or not brute._digits(f[5]) or int(f[5]) not in want:
            continue
        countries, collection = literal(f[13], list), literal(f[1], dict)
        codes = countries is not None and all(isinstance(d, dict) and isinstance(d.get("iso_3166_1"), str) for d in countries)
        values = (
            f[7] or None,
            int(f[16]) if brute._digits(f[16]) and int(f[16]) < 2**31 else None,
            [d["iso_3166_1"] for d in countries] if codes else None,
            collection.get("name") if collection and isinstance(collection.get("name"), str) else None,
        )
        want[int(f[5])] = [old if new is None else new for old, new in zip(want[int(f[5])], values, strict=True)]
    got = {r["movie_id"]: list(r)[1:] for r in loads.movie_details_backfill(spark, odd).collect()}
    assert got == want


def test_export_run_changes(spark, odd):
    dump = table(odd, "catalog_dump")
    header = min((r for r in dump if r["line_no"] == 1), key=lambda r: r["file_name"])["value"]

    def movies(name):
        rows = defaultdict(list)
        for r in table(odd, name):
            if r["value"] != header and brute.reason(r["value"]) is None:
                row = brute.typed(r["value"])
                rows[row[0]].append(row)
        return {k: min(v) for k, v in rows.items()}

    old, new = movies("catalog_dump"), movies("catalog_rerun")
    want = [(k, "removed", []) for k in old.keys() - new.keys()] + [(k, "added", []) for k in new.keys() - old.keys()]
    for k in old.keys() & new.keys():
        if fields := [c for c, a, b in zip(S.MOVIE_COLUMNS, old[k], new[k], strict=True) if a != b]:
            want.append((k, "changed", fields))
    assert sorted(tuple(r) for r in loads.export_run_changes(spark, odd).collect()) == sorted(want)


def test_chart_points_stand_for_near_ones(spark, sf001):
    points = A.profit_series(A.movie_profit(read_table(spark, sf001, "movie_base")))
    given = [tuple(r) for r in points.collect()]
    kept = [tuple(r) for r in A.thin_points(points, 10).collect()]
    assert sum(r[3] for r in kept) == len(given) and len(kept) <= 100 + 44 and {r[:3] for r in kept} <= set(given)
    for axis in (0, 1):
        low, high = min(p[axis] for p in given), max(p[axis] for p in given)
        assert {low, high} <= {r[axis] for r in kept}
        assert all(any(abs(p[0] - r[0]) <= (max(q[0] for q in kept) - min(q[0] for q in kept)) / 10 and abs(p[axis] - r[axis]) <= (high - low) / 10 for r in kept) for p in given[::50])
    same = spark.createDataFrame([(5, 5, "a"), (5, 5, "a"), (5, 5, "b")], "x bigint, y bigint, label string")
    assert [tuple(r) for r in A.thin_points(same).collect()] == [(5, 5, "a", 3)]
    assert A.thin_points(same.limit(0)).count() == 0


def test_lists_with_further_keys(spark):
    plain = "[{'id': 1, 'name': 'Noir'}, {'name': \"Gallo's, 'id': 9\", 'id': -2},]"
    lists = [
        plain,
        "[{'id': 1, 'logo': None, 'name': 'Noir'}, {'k': {'id': 5, 'a': [1, {'b': (\"}\")}]}, 'name': \"Gallo's, 'id': 9\", 'id': -2, 'x': 1.5e3}]".replace("(", "").replace(")", ""),
        "[{'z': [], 'y': {}, 'w': [[], [1, 'a',],], 'id': 1, 'name': None, 'ok': True, }]",
        "[{'id': 1, 'name': 'a', 'k': [1 2]}]", "[{'id': 1, 'name': 'a', 'k': }]", "[{'id': 1, 'name': 'a' 'k': 1}]", "[{'id': 'x', 'name': 'a'}]",
        "[{'id': 1.5, 'name': 'a'}]", "[{'id': 1, 'k': 2}]", "[{'id': 1, 'name': 5}]", "[{'id': 1, 'name': 'a', 'k': 2},, {'id': 1, 'name': 'a'}]", "{'id': 1, 'name': 'a', 'k': 2}",
    ]
    rows = [(i, movie_line(genres=text)) for i, text in enumerate(lists)]
    got = V.classify(spark.createDataFrame(rows, "i int, line string")).orderBy("i").collect()
    for (_, line), r in zip(rows, got, strict=True):
        assert r["reason"] == brute.reason(line), line
        if r["reason"] is None:
            assert [tuple(g) for g in r["genres"]] == brute.parse_list(line.split("\t")[3])
    assert Counter(r["reason"] for r in got) == {None: 3, "genres": len(lists) - 3}
