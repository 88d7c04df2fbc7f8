"""Feed and catalog reports against plain-Python versions over the odd tables."""

from __future__ import annotations

import collections
import math
import statistics

import pyarrow.parquet as pq
import pytest

from filmlake.plans import feed, loads, reports, streams
from tests import brute


@pytest.fixture(scope="module")
def records(odd):
    rows = {(r["topic"], r["partition"], r["offset"]): r for r in pq.read_table(f"{odd}/feed_messages.parquet").to_pylist()}
    out = []
    for r in rows.values():
        line = None if r["value"] is None else r["value"].decode("utf-8", "replace")
        out.append({**r, "line": line, "reason": brute.reason(line), "at": (r["timestamp"], r["partition"], r["offset"], r["topic"])})
    return out


def table(odd, name):
    return pq.read_table(f"{odd}/{name}.parquet").to_pylist()


def test_genre_name_drift(spark, odd, records):
    stored = {(g["id"], g["name"]) for g in table(odd, "genre_base")}
    counts = collections.Counter()
    for r in records:
        if r["reason"] is None:
            counts.update(set(brute.parse_list(r["line"].split("\t")[3])))
    expected = {(i, s, n, c) for (i, n), c in counts.items() for j, s in stored if i == j and n is not None and s is not None and n != s}
    found = [tuple(r) for r in feed.feed_genre_name_drift(spark, odd).collect()]
    assert set(found) == expected and len(found) == len(expected) > 0


def test_movies_kept_out(spark, odd, records):
    stored, known, out = {m["movie_id"] for m in table(odd, "movie_base")}, set(), collections.defaultdict(list)
    for r in records:
        fields = (r["line"] or "").split("\t")
        if len(fields) == 24 and brute.DIGITS.match(fields[5]) and int(fields[5]) < 2**63:
            known.add(int(fields[5])) if r["reason"] is None else out[int(fields[5])].append(r)
    expected = {
        (i, len(rs), max(rs, key=lambda r: r["at"])["reason"], max(rs, key=lambda r: r["at"])["timestamp"].replace(tzinfo=None))
        for i, rs in out.items() if i not in known | stored
    }
    assert {tuple(r) for r in feed.movies_kept_out(spark, odd).collect()} == expected != set()


def test_movie_history(spark, odd, records):
    versions = collections.defaultdict(list)
    for r in sorted((r for r in records if r["reason"] is None), key=lambda r: r["at"]):
        row = tuple(brute.typed(r["line"]))
        own = versions[int(r["line"].split("\t")[5])]
        if not own or own[-1][0] != row:
            own.append((row, r["timestamp"].replace(tzinfo=None)))
    expected = set()
    for own in versions.values():
        ends = [start for _, start in own[1:]] + [None]
        expected |= {(*map(str, row), i + 1, start, end) for i, ((row, start), end) in enumerate(zip(own, ends, strict=True))}
    found = [(*map(str, tuple(r)[:9]), *tuple(r)[9:]) for r in feed.movie_history(spark, odd).collect()]
    assert set(found) == expected and len(found) == len(expected)


def test_duplicate_lines_between_files(spark, odd):
    dump, rerun = table(odd, "catalog_dump"), table(odd, "catalog_rerun")
    header = min((r for r in dump if r["line_no"] == 1), key=lambda r: r["file_name"])["value"]
    files = collections.defaultdict(collections.Counter)
    for r in dump + rerun:
        if r["value"] is not None and r["value"] != header and brute.reason(r["value"]) is None:
            files[r["file_name"]][tuple(brute.typed(r["value"]))] += 1
    expected = set()
    for a in files:
        for b in files:
            if a < b and (both := files[a].keys() & files[b].keys()):
                expected.add((a, b, len(both), sum(files[a][x] for x in both), sum(files[b][x] for x in both)))
    assert {tuple(r) for r in loads.dump_duplicate_lines(spark, odd).collect()} == expected != set()


def test_movie_documents(spark, odd):
    found = {r.movie_id: r for r in loads.movie_documents(spark, odd).collect()}
    assert found.keys() == {m["movie_id"] for m in table(odd, "movie_base")}
    for links, column, target, base in (("movie_company_base", "companies", "company_id", "company_base"), ("movie_genre_base", "genres", "genre_id", "genre_base")):
        names, linked = {}, collections.defaultdict(set)
        for e in table(odd, base):
            names[e["id"]] = min((n for n in (names.get(e["id"]), e["name"]) if n is not None), default=None)
        for link in table(odd, links):
            linked[link["movie_id"]].add(link[target])
        for movie, row in found.items():
            ids = sorted(linked[movie], key=lambda i: (i is None, i))
            assert [tuple(e) for e in row[column]] == [(i, names.get(i)) for i in ids]


def smallest(rows):
    """The row an insert-only load keeps: nulls first, column by column in name order."""
    columns = ["budget", "popularity", "release_year", "release_month", "revenue", "title", "voting_score", "voting_count"]
    return min(rows, key=lambda r: [(r[c] is not None, r[c] if r[c] is not None else 0) for c in columns])


def test_catalog_repair(spark, odd, records):
    stored = collections.defaultdict(list)
    for m in table(odd, "movie_base"):
        stored[m["movie_id"]].append(m)
    linked = {r["movie_id"] for name in ("movie_company_base", "movie_genre_base") for r in table(odd, name)}
    fed = {int(r["line"].split("\t")[5]) for r in records if r["reason"] is None}
    found = [r.asDict() for r in loads.catalog_repair(spark, odd).collect()]
    assert sorted(r["movie_id"] for r in found) == sorted(stored.keys() | (linked & fed - stored.keys()))
    assert all(r == smallest(stored[r["movie_id"]]) for r in found if r["movie_id"] in stored)


def test_live_company_finance(spark, odd, records):
    latest, expected = {}, collections.defaultdict(lambda: [0, 0, 0])
    for r in sorted((r for r in records if r["reason"] is None), key=lambda r: r["at"]):
        latest[int(r["line"].split("\t")[5])] = r["line"].split("\t")
    for f in latest.values():
        if int(f[2]) > 10000:
            for company in {i for i, _ in brute.parse_list(f[12])}:
                for place, value in enumerate((1, int(f[2]), int(f[15]))):
                    expected[company][place] += value
    found = {r.company_id: [r.movies, r.bud, r.rev] for r in streams.live_company_finance(spark, odd).collect()}
    assert found == dict(expected)


def test_catalog_from_scratch(spark, odd, records):
    dump = table(odd, "catalog_dump")
    header = min((r for r in dump if r["line_no"] == 1), key=lambda r: r["file_name"])["value"]
    lines = [r["value"] for r in dump if r["value"] != header and brute.reason(r["value"]) is None]
    movies = collections.defaultdict(set)
    for line in lines + [r["line"] for r in records if r["reason"] is None]:
        for company, _ in brute.parse_list(line.split("\t")[12]):
            movies[company].add(line.split("\t")[5].lstrip("0"))
    found = [(r.company_id, r.movienum) for r in streams.catalog_from_scratch(spark, odd).collect()]
    assert sorted(found) == sorted((c, len(m)) for c, m in movies.items())


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_expected_revenue_beats_simple_guesses(spark, data_root, size):
    found = reports.expected_revenue(spark, f"{data_root}/{size}").collect()
    movies = {m["movie_id"] for m in table(f"{data_root}/{size}", "movie_base")}
    assert len({r.movie_id for r in found}) == len(found) > 500 and {r.movie_id for r in found} <= movies
    assert all(0 < r.expected < math.inf and math.isclose(r.ratio, r.revenue / r.expected) for r in found)
    error = lambda guess: statistics.median(abs(math.log(guess(r) / r.revenue)) for r in found)
    middle, rate = statistics.median(r.revenue for r in found), statistics.median(r.revenue / r.budget for r in found)
    best_simple = min(error(lambda r: middle), error(lambda r: rate * r.budget))
    assert error(lambda r: r.expected) <= 0.05 + 1.1 * best_simple
