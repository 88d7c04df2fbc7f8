"""Laws of the streaming feed ingest jobs over the odd tables."""

from __future__ import annotations

import collections

import pyarrow.parquet as pq
import pytest

from filmlake.plans import streams
from tests import brute


@pytest.fixture(scope="module")
def catalog(spark, odd):
    return streams.run_feed_ingest(spark, odd)


@pytest.fixture(scope="module")
def expected(odd):
    rows = brute.accepted_rows(brute.feed_rows(odd))
    typed = collections.defaultdict(set)
    genres, companies, glinks, clinks = collections.defaultdict(set), collections.defaultdict(set), set(), set()
    for r in rows:
        t = brute.typed(r["line"])
        typed[t[0]].add(t)
        g, c = brute.lists_of(r["line"])
        for i, n in g:
            genres[i].add(n)
            glinks.add((t[0], i))
        for i, n in c:
            companies[i].add(n)
            clinks.add((t[0], i))
    return typed, genres, companies, glinks, clinks


def _stored(odd, table):
    return pq.read_table(f"{odd}/{table}.parquet").to_pylist()


def test_movies_added(spark, odd, catalog, expected):
    typed = expected[0]
    stored_ids = {m["movie_id"] for m in _stored(odd, "movie_base")}
    added = catalog.added("movie").collect()
    ids = [r["movie_id"] for r in added]
    assert len(ids) == len(set(ids))
    assert set(ids) == set(typed) - stored_ids
    for r in added:
        assert tuple(r) in typed[r["movie_id"]]


@pytest.mark.parametrize("table,base,pos", [("genre", "genre_base", 1), ("company", "company_base", 2)])
def test_dimensions_added(spark, odd, catalog, expected, table, base, pos):
    names = expected[pos]
    stored_ids = {c["id"] for c in _stored(odd, base)}
    added = catalog.added(table).collect()
    ids = [r["id"] for r in added]
    assert len(ids) == len(set(ids))
    assert set(ids) == set(names) - stored_ids
    for r in added:
        assert r["name"] in names[r["id"]]


@pytest.mark.parametrize("table,base,pos,col", [
    ("movie_genre", "movie_genre_base", 3, "genre_id"),
    ("movie_company", "movie_company_base", 4, "company_id"),
])
def test_links_added(spark, odd, catalog, expected, table, base, pos, col):
    stored = {(r["movie_id"], r[col]) for r in _stored(odd, base)}
    added = [tuple(r) for r in catalog.added(table).collect()]
    assert len(added) == len(set(added))
    assert set(added) == expected[pos] - stored


def test_audit_sums(spark, odd, catalog):
    audit = catalog.table("audit").collect()
    totals = collections.Counter()
    for r in audit:
        totals[r["table_name"]] += r["rows"]
    assert totals["movie"] == catalog.added("movie").count()
    assert totals["company"] == catalog.added("company").count()
    rejected = {(r["topic"], r["partition"], r["offset"]) for r in catalog.table("rejects").collect()}
    assert totals["rejects"] >= len(rejected)
    distinct = brute.distinct_records(brute.feed_rows(odd))
    assert len(rejected) == sum(1 for r in distinct if brute.reason(r["line"]) is not None)


def test_batch_cuts_do_not_change_the_catalog(spark, odd, scratch, catalog):
    import os

    import pyarrow as pa

    from filmlake.plans.common import seeded_catalog
    from filmlake.sources.feed import read_bus_stream
    from filmlake.streaming.ingest import LoadOptions, start_feed_ingest

    table = pq.read_table(f"{odd}/feed_messages.parquet")
    rows = table.to_pylist()
    folder = os.path.join(scratch, "cut")
    os.makedirs(folder)
    # Three files by bus partition; the last one also repeats every tenth record (redeliveries).
    parts = [[r for r in rows if r["partition"] % 3 == k] for k in range(3)]
    parts[2] += rows[::10]
    for k, part in enumerate(parts):
        path = os.path.join(folder, f"part-{k}.parquet")
        pq.write_table(pa.Table.from_pylist(part, schema=table.schema), path)
        os.utime(path, (1_700_000_000 + k * 10, 1_700_000_000 + k * 10))

    cut = seeded_catalog(spark, odd, "cut_ingest")
    stream = read_bus_stream(spark, folder, max_files_per_trigger=1)
    start_feed_ingest(cut, stream, os.path.join(scratch, "ck"), LoadOptions(), {"availableNow": True}).awaitTermination()

    def ids(cat, table_name, cols):
        return sorted(tuple(r) for r in cat.table(table_name).select(*cols).distinct().collect())

    assert ids(cut, "movie", ["movie_id"]) == ids(catalog, "movie", ["movie_id"])
    assert cut.table("movie").count() == catalog.table("movie").count()
    assert ids(cut, "genre", ["id"]) == ids(catalog, "genre", ["id"])
    assert ids(cut, "company", ["id"]) == ids(catalog, "company", ["id"])
    assert ids(cut, "movie_genre", ["movie_id", "genre_id"]) == ids(catalog, "movie_genre", ["movie_id", "genre_id"])
    assert ids(cut, "movie_company", ["movie_id", "company_id"]) == ids(catalog, "movie_company", ["movie_id", "company_id"])
    assert {r[0] for r in cut.table("audit").select("batch_id").collect()} == {0, 1, 2}
