"""Batch loads, merges and export-file jobs against plain-Python versions."""

from __future__ import annotations

import collections

import pyarrow.parquet as pq
import pytest

from filmlake.plans import loads
from tests import brute
from tests.compare import norm_rows, spark_rows

MOVIE = ("movie_id", "budget", "popularity", "release_year", "release_month", "revenue", "title", "voting_score", "voting_count")


def _key(row):
    """Sort key with nulls first, as the loads order rows."""
    return tuple((v is not None, v) for v in row)


@pytest.fixture(scope="module")
def feed(odd):
    return brute.feed_rows(odd)


@pytest.fixture(scope="module")
def stored(odd):
    return pq.read_table(f"{odd}/movie_base.parquet").to_pylist()


def test_incremental_movies(spark, odd, feed, stored):
    ids = {m["movie_id"] for m in stored}
    best = {}
    for r in brute.accepted_rows(feed):
        t = brute.typed(r["line"])
        if t[0] in ids:
            continue
        if t[0] not in best or _key(t[1:]) < _key(best[t[0]][1:]):
            best[t[0]] = t
    assert spark_rows(loads.incremental_movies(spark, odd)) == norm_rows(best.values())


@pytest.mark.parametrize("table,pos,job", [("company_base", 1, loads.incremental_companies), ("genre_base", 0, loads.incremental_genres)])
def test_incremental_entities(spark, odd, feed, table, pos, job):
    ids = {c["id"] for c in pq.read_table(f"{odd}/{table}.parquet").to_pylist()}
    best = {}
    for r in brute.accepted_rows(feed):
        for i, n in brute.lists_of(r["line"])[pos]:
            if i in ids:
                continue
            if i not in best or _key((n,)) < _key((best[i],)):
                best[i] = n
    assert spark_rows(job(spark, odd)) == norm_rows(best.items())


def test_links_snapshot(spark, odd, feed):
    want_c, want_g = [], []
    for r in brute.accepted_rows(feed):
        mid = brute.typed(r["line"])[0]
        g, c = brute.lists_of(r["line"])
        want_c += [(mid, i) for i, _ in c]
        want_g += [(mid, i) for i, _ in g]
    assert spark_rows(loads.company_links_snapshot(spark, odd)) == norm_rows(want_c)
    assert spark_rows(loads.genre_links_snapshot(spark, odd)) == norm_rows(want_g)


def test_upsert_latest(spark, odd, feed, stored):
    latest = {}
    for r in brute.accepted_rows(feed):
        t = brute.typed(r["line"])
        k = (r["timestamp"], r["partition"], r["offset"])
        if t[0] not in latest or k > latest[t[0]][0]:
            latest[t[0]] = (k, t)
    want = [tuple(m[c] for c in MOVIE) for m in stored if m["movie_id"] not in latest]
    want += [t for _, t in latest.values()]
    assert spark_rows(loads.movie_upsert_latest(spark, odd)) == norm_rows(want)


def test_stored_dedupe_and_partitioned_copy(spark, odd, stored):
    best = {}
    for m in stored:
        t = tuple(m[c] for c in MOVIE)
        if t[0] not in best or _key(t[1:]) < _key(best[t[0]][1:]):
            best[t[0]] = t
    assert spark_rows(loads.stored_movie_dedupe(spark, odd)) == norm_rows(best.values())
    assert spark_rows(loads.movie_table_by_year(spark, odd)) == norm_rows([tuple(m[c] for c in MOVIE) for m in stored])


@pytest.fixture(scope="module")
def dump(odd):
    lines = pq.read_table(f"{odd}/catalog_dump.parquet").to_pylist()
    first = min(lines, key=lambda r: (r["file_name"], r["line_no"]) if r["line_no"] == 1 else ("￿", 0))
    return lines, first["value"]


def test_dump_header_rejects_profile(spark, odd, dump):
    lines, header = dump
    kept = [r for r in lines if r["value"] != header]
    assert spark_rows(loads.drop_header(spark, odd)) == norm_rows([(r["file_name"], r["line_no"], r["value"]) for r in kept])
    rejected = [(r["file_name"], r["line_no"], r["value"], brute.reason(r["value"])) for r in kept if brute.reason(r["value"])]
    assert spark_rows(loads.dump_rejected_lines(spark, odd)) == norm_rows(rejected)
    prof = collections.defaultdict(lambda: [0, 0, 0, 0])
    for r in lines:
        p = prof[r["file_name"]]
        p[0] += 1
        if r["value"] == header:
            p[1] += 1
        else:
            p[3] += brute.reason(r["value"]) is not None
        p[2] += r["value"] == ""
    assert spark_rows(loads.dump_file_profile(spark, odd)) == norm_rows([(k, *v) for k, v in prof.items()])


def test_dump_batch_ingest(spark, odd, dump, stored):
    lines, header = dump
    ids = {m["movie_id"] for m in stored}
    best = {}
    for r in lines:
        if r["value"] == header or brute.reason(r["value"]) is not None:
            continue
        t = brute.typed(r["value"])
        if t[0] in ids:
            continue
        if t[0] not in best or _key(t[1:]) < _key(best[t[0]][1:]):
            best[t[0]] = t
    assert spark_rows(loads.dump_batch_ingest(spark, odd)) == norm_rows(best.values())


def test_partitioned_write_replaces_only_present_years(spark, scratch):
    from filmlake import schemas as S
    from filmlake.sources.catalog import write_partitioned

    folder = f"{scratch}/by_year"
    first = [(1, 20000, 1.0, 1995, 1, 50000, "A", 5.0, 3), (2, 30000, 1.0, 1996, 2, 60000, "B", 5.0, 3),
             (3, 40000, 1.0, None, None, 70000, "", None, None)]
    write_partitioned(spark.createDataFrame(first, S.MOVIE), folder, "release_year")
    second = [(4, 50000, 2.0, 1996, 3, 80000, "D", 6.0, 4)]
    write_partitioned(spark.createDataFrame(second, S.MOVIE), folder, "release_year")
    got = sorted(tuple(r) for r in spark.read.schema(S.MOVIE).parquet(folder).select(*S.MOVIE_COLUMNS).collect())
    assert [r[0] for r in got] == [1, 3, 4]
    assert got[1][3] is None and got[1][6] == ""
