"""The streaming feed ingest over several micro-batches, in both load modes, and replays."""

from __future__ import annotations

import os

import pytest

from filmlake.operators import analytics as A
from filmlake.sources.catalog import Catalog
from filmlake.sources.feed import read_bus_stream
from filmlake.streaming.ingest import LoadOptions, start_feed_ingest
from tests.feedlines import companies, movie_line, write_batches

BATCHES = [
    [
        movie_line(id="1", title="Alpha", companies=companies((7, "North"))),
        movie_line(id="1", title="Alpha", companies=companies((7, "North"))),
        movie_line(id="2", title="Beta", companies=companies((7, "North"), (8, "South"))),
    ],
    [
        movie_line(id="2", title="Beta Recut", companies=companies((8, "South Renamed"))),
        movie_line(id="3", title="Gamma", companies=companies((9, "East"))),
        movie_line(id="4", title="Delta", companies=companies((9, "Eastern"))),
    ],
    [movie_line(id="5", budget="0")],
]


def run(spark, feed_dir, catalog, options, checkpoint):
    stream = read_bus_stream(spark, feed_dir, max_files_per_trigger=1)
    q = start_feed_ingest(catalog, stream, checkpoint, options, {"availableNow": True})
    q.awaitTermination()


def rows(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


@pytest.fixture()
def feed_dir(spark, scratch):
    folder = os.path.join(scratch, "feed")
    os.makedirs(folder)
    write_batches(spark, folder, BATCHES)
    return folder


def test_default_mode(spark, scratch, feed_dir):
    catalog = Catalog(spark, os.path.join(scratch, "catalog"))
    options = LoadOptions()
    run(spark, feed_dir, catalog, options, os.path.join(scratch, "ck"))
    assert rows(catalog.table("movie"), "movie_id", "title") == [(1, "Alpha"), (2, "Beta"), (3, "Gamma"), (4, "Delta")]
    assert rows(catalog.table("company"), "id", "name") == [(7, "North"), (8, "South"), (9, "East")]
    assert rows(catalog.table("movie_company"), "movie_id", "company_id") == [(1, 7), (2, 7), (2, 8), (3, 9), (4, 9)]
    q2 = A.company_movie_counts(catalog.table("company"), catalog.table("movie_company"))
    assert rows(q2, "name", "movienum") == [("East", 2), ("North", 2), ("South", 1)]
    q3 = A.company_yearly_finance(catalog.table("movie"), catalog.table("movie_company"), company_id=7)
    assert rows(q3, "release_year", "bud", "rev", "num") == [(1995, 40000, 100000, 2)]
    audit = rows(catalog.table("audit"), "batch_id", "table_name", "rows")
    assert {b for b, _, _ in audit} == {0, 1, 2}
    per_table = {}
    for _, t, n in audit:
        per_table[t] = per_table.get(t, 0) + n
    assert per_table["movie"] == 4 and per_table["company"] == 3 and per_table["movie_company"] == 5
    assert per_table["rejects"] == 1
    assert rows(catalog.table("rejects"), "offset", "reason", "batch_id") == [(6, "budget", 2)]

    # Delivering every batch again, from a fresh checkpoint, changes no table.
    before = {t: rows(catalog.table(t), *catalog.table(t).columns) for t in ("movie", "company", "genre", "movie_genre", "movie_company")}
    run(spark, feed_dir, catalog, options, os.path.join(scratch, "ck2"))
    after = {t: rows(catalog.table(t), *catalog.table(t).columns) for t in before}
    assert before == after


def test_reference_mode(spark, scratch, feed_dir):
    catalog = Catalog(spark, os.path.join(scratch, "catalog"))
    options = LoadOptions(links="snapshot", dedupe="none")
    run(spark, feed_dir, catalog, options, os.path.join(scratch, "ck"))
    assert rows(catalog.table("movie"), "movie_id", "title") == [(1, "Alpha"), (1, "Alpha"), (2, "Beta"), (3, "Gamma"), (4, "Delta")]
    assert rows(catalog.table("company"), "id", "name") == [(7, "North"), (8, "South"), (9, "East"), (9, "Eastern")]
    assert rows(catalog.table("movie_company"), "movie_id", "company_id") == [(2, 8), (3, 9), (4, 9)]
    q2 = A.company_movie_counts(catalog.table("company"), catalog.table("movie_company"))
    assert rows(q2, "name", "movienum") == [("East", 2), ("Eastern", 2), ("South", 1)]
    q3 = A.company_yearly_finance(catalog.table("movie"), catalog.table("movie_company"), company_id=7)
    assert q3.count() == 0


def test_restart_resumes_without_duplicates(spark, scratch, feed_dir):
    catalog = Catalog(spark, os.path.join(scratch, "catalog"))
    ck = os.path.join(scratch, "ck")
    stream = read_bus_stream(spark, feed_dir, max_files_per_trigger=1)
    first = start_feed_ingest(catalog, stream, ck, LoadOptions(), {"processingTime": "0 seconds"})
    first.processAllAvailable()
    first.stop()
    run(spark, feed_dir, catalog, LoadOptions(), ck)
    assert rows(catalog.table("movie"), "movie_id") == [(1,), (2,), (3,), (4,)]
    assert catalog.table("movie_company").count() == 5


def test_failure_mid_batch_then_restart(spark, scratch, feed_dir, monkeypatch):
    catalog = Catalog(spark, os.path.join(scratch, "catalog"))
    ck = os.path.join(scratch, "ck")
    real_append = Catalog.append
    calls = {"n": 0}

    def failing_append(self, name, df):
        # Made-up fault for the test: the company-link write of the second batch fails once.
        if name == "movie_company":
            calls["n"] += 1
            if calls["n"] == 2:
                raise RuntimeError("injected failure")
        return real_append(self, name, df)

    monkeypatch.setattr(Catalog, "append", failing_append)
    with pytest.raises(Exception):
        run(spark, feed_dir, catalog, LoadOptions(), ck)
    # The second batch wrote its movies and companies before failing.
    assert rows(catalog.table("movie"), "movie_id") == [(1,), (2,), (3,), (4,)]
    monkeypatch.setattr(Catalog, "append", real_append)
    run(spark, feed_dir, catalog, LoadOptions(), ck)
    assert rows(catalog.table("movie"), "movie_id", "title") == [(1, "Alpha"), (2, "Beta"), (3, "Gamma"), (4, "Delta")]
    assert rows(catalog.table("company"), "id", "name") == [(7, "North"), (8, "South"), (9, "East")]
    assert rows(catalog.table("movie_company"), "movie_id", "company_id") == [(1, 7), (2, 7), (2, 8), (3, 9), (4, 9)]
    assert {r[0] for r in catalog.table("audit").select("batch_id").collect()} == {0, 1, 2}
