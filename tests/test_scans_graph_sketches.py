"""Range-partitioned scans, connected components and sketches against exact plain-Python answers."""

from __future__ import annotations

import collections
import datetime
import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from filmlake.operators import graph
from filmlake.plans import reports, streams
from tests import brute
from tests.compare import norm_rows, spark_rows


@pytest.fixture(scope="module")
def hot_rows():
    """Made-up rows where group 0 holds most of the data, with many ties."""
    rng = random.Random(7)
    rows = [(0 if rng.random() < 0.6 else rng.randrange(1, 20), rng.randrange(0, 300), i) for i in range(6000)]
    return rows


def test_components_match_union_find(spark, odd):
    links = pq.read_table(f"{odd}/movie_company_base.parquet").to_pylist()
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_movie = collections.defaultdict(set)
    for r in links:
        parent.setdefault(r["company_id"], r["company_id"])
        by_movie[r["movie_id"]].add(r["company_id"])
    for cs in by_movie.values():
        cs = sorted(cs)
        for c in cs[1:]:
            a, b = find(cs[0]), find(c)
            if a != b:
                parent[max(a, b)] = min(a, b)
    members = collections.defaultdict(list)
    for c in parent:
        members[find(c)].append(c)
    want = [(c, min(ms), len(ms)) for ms in members.values() for c in ms]
    assert spark_rows(reports.company_collaboration_components(spark, odd)) == norm_rows(want)


def test_components_of_a_chain(spark):
    # A path a-b-c-d-e through shared movies needs several rounds to settle.
    links = [(m, c) for m, pair in enumerate([(5, 4), (4, 3), (3, 2), (2, 1)]) for c in pair] + [(99, 42)]
    df = spark.createDataFrame(links, "movie_id long, company_id long")
    got = sorted(tuple(r) for r in graph.company_components(df).collect())
    assert got == [(1, 1, 5), (2, 1, 5), (3, 1, 5), (4, 1, 5), (5, 1, 5), (42, 42, 1)]


def test_approx_movies_per_company_bounds(spark, sf001):
    links = pq.read_table(f"{sf001}/movie_company_base.parquet").to_pylist()
    exact = collections.defaultdict(set)
    for r in links:
        exact[r["company_id"]].add(r["movie_id"])
    got = dict(reports.approx_movies_per_company(spark, sf001).collect())
    assert set(got) == set(exact)
    for c, ms in exact.items():
        n = len(ms)
        if n < 100:
            assert got[c] == n
        else:
            assert abs(got[c] - n) <= 0.05 * n


def test_approx_profit_quantiles_rank_error(spark, sf001):
    movies = pq.read_table(f"{sf001}/movie_base.parquet").to_pylist()
    per_year = collections.defaultdict(list)
    for m in movies:
        if m["budget"] > 10000 and m["release_year"] is not None:
            per_year[m["release_year"]].append(m["revenue"] - m["budget"])
    got = reports.approx_profit_quantiles(spark, sf001).collect()
    assert {r[0] for r in got} == set(per_year)
    for year, n, *qs in got:
        vals = per_year[year]
        assert n == len(vals)
        for q, v in zip((0.25, 0.5, 0.75), qs):
            assert sum(x < v for x in vals) <= (q + 0.01) * n
            assert sum(x <= v for x in vals) >= (q - 0.01) * n


def test_sample_is_reproducible_and_sized(spark, sf001):
    a = spark_rows(reports.sample_movies(spark, sf001))
    b = spark_rows(reports.sample_movies(spark, sf001))
    assert a == b
    n = len(pq.read_table(f"{sf001}/movie_base.parquet"))
    assert abs(len(a) - n * 0.01) <= 4 * (n * 0.01 * 0.99) ** 0.5


def _hour(ts):
    ts = ts.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return ts.replace(minute=0, second=0, microsecond=0)


def test_feed_hourly_reports(spark, odd):
    rows = brute.distinct_records(brute.feed_rows(odd))
    per = collections.defaultdict(lambda: [0, 0, 0])
    movies = collections.defaultdict(set)
    for r in rows:
        h = _hour(r["timestamp"])
        why = brute.reason(r["line"])
        per[h][0] += 1
        per[h][1 if why is None else 2] += 1
        if why is None:
            movies[h].add(brute.typed(r["line"])[0])
    want = [(h, h + datetime.timedelta(hours=1), *v) for h, v in per.items()]
    assert spark_rows(streams.feed_counts_per_hour(spark, odd)) == norm_rows(want)
    est = dict(streams.approx_feed_movies_per_hour(spark, odd).collect())
    assert {_hour(k) if k.tzinfo else k for k in est} == set(movies)
    for h, ms in movies.items():
        assert abs(est[h] - len(ms)) <= 0.05 * len(ms)


def test_distinct_words_per_hour(spark, odd):
    words = collections.defaultdict(set)
    for r in pq.read_table(f"{odd}/word_lines.parquet").to_pylist():
        words[_hour(r["received_at"])].update(r["value"].split(" "))
    est = dict(streams.approx_distinct_words_per_hour(spark, odd).collect())
    assert set(est) == set(words)
    for h, ws in words.items():
        assert abs(est[h] - len(ws)) <= 0.05 * len(ws)


def test_long_chains_take_few_jobs(spark):
    links = [(i, c) for i in range(300) for c in (i, i + 1)] + [(-1, 1000), (None, 1001)]
    df = spark.createDataFrame(links, "movie_id long, company_id long").repartition(5)
    spark.sparkContext.setJobGroup("chain", "components of a chain")
    got = dict(map(tuple, graph.connected_members(df, "movie_id", "company_id").collect()))
    jobs = spark.sparkContext.statusTracker().getJobIdsForGroup("chain")
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    want = {i: 0 for i in range(301)} | {1000: 1000, 1001: 1001}
    assert got == want and len(jobs) < 20
    # More links than a task settles at once.
    assert dict(map(tuple, graph.connected_members(df, "movie_id", "company_id", at_once=50).collect())) == want
