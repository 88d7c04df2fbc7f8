"""Live company totals against a plain count of each movie's latest record, however the feed is cut."""

from __future__ import annotations

import os
import random
from collections import defaultdict

from filmlake.sources.catalog import Catalog
from filmlake.streaming.finance import current_totals, start_company_finance, update_totals
from filmlake.sources.feed import read_bus_stream
from tests.feedlines import companies, movie_line, write_batches
from filmlake import schemas as S


def invented_feed(seed=1, n=60):
    """Bus records of few movies, so most are revisions; some rejected, some late, some delivered twice."""
    draw = random.Random(seed)
    rows, latest = [], {}
    for offset in range(n):
        movie, budget = draw.randrange(1, 9), draw.choice([0, 10_000, 20_000, 30_000])
        listed = [draw.randrange(1, 6) for _ in range(draw.randrange(0, 4))]
        at = draw.randrange(0, 40)
        line = movie_line(id=str(movie), budget=str(budget), revenue="50000", companies=companies(*[(c, "x") for c in listed]))
        stamp = __import__("datetime").datetime(2026, 11, 1 + at // 24, at % 24)
        rows.append((b"k", line.encode(), "t", 0, offset, stamp, 0))
        if budget:
            latest[movie] = max(latest.get(movie, ((-1,),)), ((at, offset), budget, tuple(set(listed))))
    totals = defaultdict(lambda: [0, 0, 0])
    for _, budget, listed in latest.values():
        for company in listed if budget > 10_000 else ():
            totals[company] = [a + b for a, b in zip(totals[company], (1, budget, 50_000), strict=True)]
    want = {c: (m, b, r, r - b) for c, (m, b, r) in totals.items()}
    return [*rows, *rows[::7]], want


def found(sink):
    return {r["company_id"]: tuple(r)[1:] for r in current_totals(sink).collect()}


def test_totals_of_batches_of_any_size_with_repeats_and_reductions(spark, scratch):
    rows, want = invented_feed()
    for size in (9, 1000):
        sink = Catalog(spark, os.path.join(scratch, f"sink{size}"))
        sink.ensure("movie_figures", "company_totals")
        for i in range(0, len(rows), size):
            batch = spark.createDataFrame(rows[i : i + size], S.BUS_RECORD)
            update_totals(sink, batch, i // size, 10_000)
            if i // size in (1, 4):
                update_totals(sink, batch, i // size, 10_000)
        assert found(sink) == want


def test_stream_that_starts_with_rejected_records(spark, scratch):
    folder = os.path.join(scratch, "feed")
    os.makedirs(folder)
    write_batches(spark, folder, [
        [movie_line(id="1", budget="0")],
        [movie_line(id="1", budget="20000", revenue="30000", companies=companies((7, "a"), (7, "a")))],
        [movie_line(id="1", budget="40000", revenue="30000", companies=companies((8, "b")))],
        [movie_line(id="2", budget="20000", revenue="30000", companies=companies((8, "b")))],
    ])
    sink = Catalog(spark, os.path.join(scratch, "sink"))
    stream = read_bus_stream(spark, folder, max_files_per_trigger=1)
    start_company_finance(sink, stream, os.path.join(scratch, "ck"), 10_000, {"availableNow": True}, reduce_every=2).awaitTermination()
    assert found(sink) == {8: (2, 60_000, 60_000, 0)}
