"""Ties, boundary values, repeats and odd names, against small hand-written results."""

from __future__ import annotations

import datetime as dt
import glob
import os
import random

import pytest

from filmlake import schemas as S
from filmlake.functions.literals import is_entity_list, parse_entity_list
from filmlake.operators import analytics as A
from filmlake.operators import bus, loads, sketches
from filmlake.plans import loads as load_jobs
from filmlake.plans import streams
from filmlake.plans.common import seeded_catalog
from pyspark.sql import functions as F


def movies(spark, rows):
    """Rows of (movie_id, budget, revenue, release_year)."""
    full = [(m, b, 0.0, y, 1, r, f"t{m}", 0.0, 0) for m, b, r, y in rows]
    names = ["movie_id", "budget", "popularity", "release_year", "release_month", "revenue", "title", "voting_score", "voting_count"]
    frame = spark.createDataFrame(full, names)
    return frame.select(*[F.col(f.name).cast(f.dataType) for f in S.MOVIE.fields])


@pytest.mark.parametrize("threshold", ["-1", "10m"])
def test_sessions_with_equal_timestamps(spark, threshold):
    rng, epoch = random.Random(1), dt.datetime(2026, 11, 1)
    records, expected = [], {}
    for key in range(40):
        at, session = 0, None
        for _ in range(30):
            at += rng.choice([0, 0, 0, 60, 3599, 3600, 7200])
            if session is None or at - last >= 3600:
                session = at
            last = at
            records.append((f"{key}".encode(), None, "t", 0, len(records), epoch + dt.timedelta(seconds=at), 0))
            n, _ = expected.get((f"{key}", session), (0, 0))
            expected[f"{key}", session] = n + 1, last
    rng.shuffle(records)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
        frame = spark.createDataFrame(records, "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, x int")
        seconds = lambda t: int((t - epoch).total_seconds())
        found = {(bytes(r.key).decode(), seconds(r.session_start)): (r.records, seconds(r.session_end) - 3600) for r in bus.key_sessions(frame).collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert found == expected


def test_escapes_in_names(spark):
    # Made-up names; the last list holds an escape beyond the last code point.
    texts = [
        r"[{'id': 1, 'name': '\ud83d\ude00 x'}]", r"[{'id': 2, 'name': 'a\ud83d'}]", r"[{'id': 3, 'name': '\U0010ffff'}]",
        r"[{'id': 4, 'name': '\U0001F600'}]", r"[{'id': 5, 'name': '\U00110000'}]",
    ]
    frame = spark.createDataFrame([(t,) for t in texts], "t string").select(is_entity_list("t").alias("ok"), "t")
    named = frame.select("ok", F.when(F.col("ok"), parse_entity_list(F.col("t"))).alias("e")).collect()
    assert [r.ok for r in named] == [True, True, True, True, False]
    assert [r.e[0].name for r in named[:4]] == ["\U0001F600 x", r"a\ud83d", "\U0010ffff", "\U0001F600"]


def test_sample_does_not_depend_on_splits(spark, sf001):
    path = os.path.join(sf001, "movie_base.parquet")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    samples = []
    try:
        for size in ("128m", "20k"):
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
            samples.append(sorted(map(str, A.sample_movies(spark.read.parquet(path), 0.2).collect())))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert samples[0] == samples[1]
    assert 0.1 < len(samples[0]) / spark.read.parquet(path).count() < 0.3


def test_small_movie_counts_are_exact(spark):
    links = spark.range(20_000).select((F.col("id") % 99).alias("movie_id"), F.floor(F.col("id") / 99).alias("company_id"))
    counted = sketches.approx_movies_per_company(links.unionByName(links)).groupBy("movies_est").count().collect()
    assert {(r.movies_est, r["count"]) for r in counted} == {(99.0, 202), (2.0, 1)}


def test_finance_counts_repeats(spark):
    stored = movies(spark, [(1, 20000, 50000, 1990), (1, 20000, 50000, 1990), (2, 10000, 1, 1990), (3, 10001, 0, 1970), (4, 90000, 5, 1969), (5, 30000, None, None)])
    links = spark.createDataFrame([(1, 7), (1, 7), (2, 7), (3, 7), (4, 7), (5, 7), (9, 7), (1, 8)], "movie_id bigint, company_id bigint")
    assert {tuple(r) for r in A.company_yearly_finance(stored, links, 7).collect()} == {(1990, 80000, 200000, 4), (1970, 10001, 0, 1)}
    totals = {tuple(r) for r in A.company_profit_totals(stored, links).collect()}
    assert totals == {(7, 210001, 200005, -9996, 7), (8, 40000, 100000, 60000, 2)}
    shares = {tuple(r) for r in A.revenue_share_by_year(stored, links, "company_id").collect()}
    assert (7, 1970, 0, None) in shares and (8, 1990, 100000, 1.0) in shares
    plan = A.company_yearly_finance(stored, links, 7)._jdf.queryExecution().toString()
    assert "REPARTITION_BY" not in plan


def test_one_row_per_movie_is_picked_before_stored_ids_are_looked_up(spark):
    batch = movies(spark, [(1, 5, 1, 1990), (1, 4, 1, 1990), (2, 1, 1, 1990)])
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        fresh = loads.new_movies(batch, movies(spark, [(2, 0, 0, 2000)]))
        plan = fresh._jdf.queryExecution().executedPlan().toString()
        assert [(r.movie_id, r.budget) for r in fresh.collect()] == [(1, 4)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert plan.index("SortMergeJoin") < plan.index("min(struct") and "partial_min" in plan


def test_stored_tables_are_read_in_place(spark, sf001, scratch):
    state = lambda: {p: (os.stat(p).st_mtime_ns, os.stat(p).st_size) for p in glob.glob(f"{sf001}/*")}
    before = state()
    catalog = seeded_catalog(spark, sf001, "in_place")
    stored = catalog.table("movie").count()
    catalog.append("movie", movies(spark, [(-5, 1, 1, 1990)]))
    assert catalog.table("movie").count() == stored + 1 and catalog.added("movie").count() == 1
    catalog.replace("genre", spark.createDataFrame([(1, "only")], "id bigint, name string"))
    assert [tuple(r) for r in catalog.table("genre").collect()] == [(1, "only")]
    assert state() == before


def test_loading_exports_twice_adds_nothing(spark, sf001):
    catalog = load_jobs._ingest_dump(spark, sf001, "twice")
    sizes = {name: catalog.table(name).count() for name in ("movie", "movie_genre", "company", "dump_rejects")}
    lines, header = load_jobs._dump(spark, sf001)
    load_jobs.ingest_dump_lines(catalog, lines, header)
    assert sizes == {name: catalog.table(name).count() for name in sizes} and sizes["dump_rejects"] > 0


def test_records_exactly_48_hours_late_count(spark, scratch):
    import pyarrow.parquet as pq
    import pyarrow as pa

    folder, newest = os.path.join(scratch, "feed_messages.parquet"), dt.datetime(2026, 11, 20, 12, 30)
    os.makedirs(folder)
    times = [newest, newest + dt.timedelta(minutes=1) - dt.timedelta(minutes=1), newest - dt.timedelta(hours=48)]
    kinds = pa.schema([("key", pa.binary()), ("value", pa.binary()), ("topic", pa.string()), ("partition", pa.int32()), ("offset", pa.int64()), ("timestamp", pa.timestamp("us", "UTC")), ("timestampType", pa.int32())])
    for i, at in enumerate(times):
        row = {"key": None, "value": b"x", "topic": "t", "partition": 0, "offset": i, "timestamp": at, "timestampType": 0}
        pq.write_table(pa.Table.from_pylist([row], kinds), f"{folder}/part-{i}.parquet")
        os.utime(f"{folder}/part-{i}.parquet", (1_700_000_000 + i * 10,) * 2)
    original = streams.read_bus_stream
    try:
        streams.read_bus_stream = lambda spark, path: original(spark, folder, max_files_per_trigger=1)
        found = {r.window_start: r.records for r in streams.feed_counts_per_hour(spark, scratch).collect()}
    finally:
        streams.read_bus_stream = original
    assert found == {dt.datetime(2026, 11, 20, 12): 2, dt.datetime(2026, 11, 18, 12): 1}
