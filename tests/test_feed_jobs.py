"""Feed jobs checked row by row against plain-Python versions of the same rules."""

from __future__ import annotations

import collections
import datetime

import pytest

from filmlake.plans import feed
from tests import brute
from tests.compare import norm_rows, spark_rows

MOVIE = ("movie_id", "budget", "popularity", "release_year", "release_month", "revenue", "title", "voting_score", "voting_count")


@pytest.fixture(scope="module")
def rows(odd):
    return brute.feed_rows(odd)


def test_decode_and_split(spark, odd, rows):
    got = spark_rows(feed.decode_messages(spark, odd))
    assert got == norm_rows([(r["partition"], r["offset"], r["timestamp"], r["line"]) for r in rows])
    got = spark_rows(feed.split_records(spark, odd))
    want = []
    for r in rows:
        f = None if r["line"] is None else r["line"].split("\t")
        want.append((r["partition"], r["offset"], f, None if f is None else len(f)))
    assert got == norm_rows(want)


def test_arity_project_financials_dates(spark, odd, rows):
    full = [r for r in rows if r["line"] is not None and len(r["line"].split("\t")) == 24]
    assert spark_rows(feed.arity_filter(spark, odd)) == norm_rows([(r["partition"], r["offset"], r["line"]) for r in full])
    want = []
    for r in full:
        f = r["line"].split("\t")
        want.append((r["partition"], r["offset"], f[5], f[2], f[10], f[14], f[15], f[20], f[22], f[23], f[3], f[12]))
    assert spark_rows(feed.project_fields(spark, odd)) == norm_rows(want)
    fin = []
    for r in full:
        f = r["line"].split("\t")
        if brute._positive_long(f[2]) and brute._positive_long(f[15]):
            fin.append((r["partition"], r["offset"], int(f[2]), int(f[15])))
    assert spark_rows(feed.valid_financials(spark, odd)) == norm_rows(fin)
    dates = []
    for r in full:
        f = r["line"].split("\t")
        d = brute._date(f[14])
        dates.append((r["partition"], r["offset"], f[14], d and d.year, d and d.month))
    assert spark_rows(feed.release_date_parts(spark, odd)) == norm_rows(dates)


def test_validate_records(spark, odd, rows):
    want = [(r["partition"], r["offset"], brute.reason(r["line"])) for r in rows]
    assert spark_rows(feed.validate_records(spark, odd)) == norm_rows(want)


def test_typed_and_lists(spark, odd, rows):
    acc = brute.accepted_rows(rows)
    assert spark_rows(feed.typed_movies(spark, odd)) == norm_rows([brute.typed(r["line"]) for r in acc])
    companies, genres, links_c, links_g = [], [], [], []
    for r in acc:
        mid = brute.typed(r["line"])[0]
        g, c = brute.lists_of(r["line"])
        companies += [(mid, i, n) for i, n in c]
        genres += [(mid, i, n) for i, n in g]
        links_c += [(mid, i) for i, _ in c]
        links_g += [(mid, i) for i, _ in g]
    assert spark_rows(feed.explode_companies(spark, odd)) == norm_rows(companies)
    assert spark_rows(feed.explode_genres(spark, odd)) == norm_rows(genres)
    assert spark_rows(feed.movie_company_links(spark, odd)) == norm_rows(links_c)
    assert spark_rows(feed.movie_genre_links(spark, odd)) == norm_rows(links_g)
    assert spark_rows(feed.distinct_companies(spark, odd)) == norm_rows({(i, n) for _, i, n in companies})
    parsed = spark_rows(feed.parse_entity_lists(spark, odd))
    want = []
    for r in acc:
        g, c = brute.lists_of(r["line"])
        want.append((brute.typed(r["line"])[0], g, c))
    assert parsed == norm_rows(want)


def test_escaped_and_null_names_survive(spark, odd):
    names = {r[2] for r in feed.explode_companies(spark, odd).collect()}
    assert any(n is not None and " " in n for n in names)
    assert None in names
    assert not any(n is not None and "\\x" in n for n in names)


def test_rejected_records_and_summary(spark, odd, rows):
    distinct = brute.distinct_records(rows)
    want = []
    for r in distinct:
        why = brute.reason(r["line"])
        if why is not None:
            want.append((r["topic"], r["partition"], r["offset"], r["timestamp"], r["line"], why))
    assert spark_rows(feed.rejected_records(spark, odd)) == norm_rows(want)
    per = collections.Counter(w[-1] for w in want)
    summary = spark_rows(feed.reject_reason_summary(spark, odd))
    assert summary == norm_rows([(k, v, v / len(distinct)) for k, v in per.items()])


def test_field_value_counts(spark, odd, rows):
    counts = collections.Counter()
    for r in rows:
        if r["line"] is not None:
            counts.update(r["line"].split("\t"))
    assert spark_rows(feed.field_value_counts(spark, odd)) == norm_rows(counts.items())


def test_redelivery_dedupe(spark, odd, rows):
    got = feed.feed_redelivery_dedupe(spark, odd)
    assert got.count() == len(brute.distinct_records(rows))
    assert got.select("topic", "partition", "offset").distinct().count() == got.count()


def test_unseen_and_ignored(spark, odd, rows):
    import pyarrow.parquet as pq

    stored = pq.read_table(f"{odd}/movie_base.parquet").to_pylist()
    stored_ids = {m["movie_id"] for m in stored}
    typed = [brute.typed(r["line"]) for r in brute.accepted_rows(rows)]
    assert spark_rows(feed.unseen_movie_ids(spark, odd)) == norm_rows({(t[0],) for t in typed if t[0] not in stored_ids})
    stored_rows = {tuple(m[c] for c in MOVIE) for m in stored}
    want = {t for t in typed if t[0] in stored_ids and t not in stored_rows}
    assert spark_rows(feed.ignored_feed_updates(spark, odd)) == norm_rows(want)


def test_revision_counts(spark, odd, rows):
    per = collections.defaultdict(list)
    for r in brute.accepted_rows(brute.distinct_records(rows)):
        per[brute.typed(r["line"])[0]].append(r)
    want = []
    for mid, rs in per.items():
        ts = [r["timestamp"] for r in rs]
        want.append((mid, len(rs), len({brute.typed(r["line"]) for r in rs}), min(ts), max(ts)))
    assert spark_rows(feed.feed_revision_counts(spark, odd)) == norm_rows(want)


def test_company_name_conflicts(spark, odd, rows):
    import pyarrow.parquet as pq

    names = collections.defaultdict(set)
    for c in pq.read_table(f"{odd}/company_base.parquet").to_pylist():
        if c["name"] is not None:
            names[c["id"]].add(c["name"])
    for r in brute.accepted_rows(rows):
        for i, n in brute.lists_of(r["line"])[1]:
            if n is not None:
                names[i].add(n)
    want = [(i, len(ns), sorted(ns)) for i, ns in names.items() if len(ns) >= 2]
    assert spark_rows(feed.company_name_conflicts(spark, odd)) == norm_rows(want)


def test_late_records(spark, odd, rows):
    parts = collections.defaultdict(list)
    for r in brute.distinct_records(rows):
        parts[(r["topic"], r["partition"])].append(r)
    want = []
    for (topic, part), rs in parts.items():
        rs.sort(key=lambda r: r["offset"])
        best = None
        for r in rs:
            if best is not None and r["timestamp"] < best:
                want.append((topic, part, r["offset"], r["timestamp"], (best - r["timestamp"]) // datetime.timedelta(microseconds=1)))
            best = r["timestamp"] if best is None else max(best, r["timestamp"])
    assert spark_rows(feed.late_feed_records(spark, odd)) == norm_rows(want)


def test_top_keys_and_sessions(spark, odd, rows):
    distinct = brute.distinct_records(rows)
    keyed = collections.Counter(bytes(r["key"]) for r in distinct if r["key"] is not None)
    top = sorted(keyed.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
    assert spark_rows(feed.top_feed_keys(spark, odd)) == norm_rows([(k, n, n / len(distinct)) for k, n in top])
    by_key = collections.defaultdict(list)
    for r in distinct:
        if r["key"] is not None:
            by_key[bytes(r["key"])].append(r["timestamp"])
    hour = datetime.timedelta(hours=1)
    want = []
    for k, ts in by_key.items():
        ts.sort()
        start, last, n = ts[0], ts[0], 1
        for t in ts[1:]:
            if t - last >= hour:
                want.append((k, start, last + hour, n))
                start, n = t, 0
            last = t
            n += 1
        want.append((k, start, last + hour, n))
    assert spark_rows(feed.key_sessions(spark, odd)) == norm_rows(want)


def test_genre_name_conflicts(spark, odd, rows):
    import pyarrow.parquet as pq

    names = collections.defaultdict(set)
    for g in pq.read_table(f"{odd}/genre_base.parquet").to_pylist():
        names[g["id"]].add(g["name"])
    for r in brute.accepted_rows(rows):
        for i, n in brute.lists_of(r["line"])[0]:
            if n is not None:
                names[i].add(n)
    want = [(i, len(ns), sorted(ns)) for i, ns in names.items() if len(ns) >= 2]
    got = spark_rows(feed.genre_name_conflicts(spark, odd))
    assert got == norm_rows(want) and got
