"""Related movies against scores of all pairs in plain Python."""

from __future__ import annotations

from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from filmlake import schemas as S
from filmlake.operators.related import related_movies
from filmlake.plans import reports


def all_scores(movies, genre_links, company_links):
    known = set(movies)
    links = {(m, kind, e) for kind, pairs in (("g", genre_links), ("c", company_links)) for m, e in pairs if m in known}
    sizes = Counter(link[1:] for link in links)
    members = defaultdict(list)
    for movie, *entity in links:
        members[tuple(entity)].append(movie)
    scores = defaultdict(Counter)
    for entity, linked in members.items():
        for a in linked:
            for b in linked:
                if a != b:
                    scores[a][b] += 1 / sizes[entity]
    return scores


def check(found, scores, count):
    ranked = defaultdict(list)
    for row in sorted(found, key=lambda r: (r.movie_id, r.rank)):
        ranked[row.movie_id].append(row)
    assert ranked.keys() == scores.keys()
    for movie, rows in ranked.items():
        assert [r.rank for r in rows] == list(range(1, min(count, len(scores[movie])) + 1))
        assert len({r.related_id for r in rows}) == len(rows)
        assert [r.score for r in rows] == pytest.approx([scores[movie][r.related_id] for r in rows])
        assert [r.score for r in rows] == pytest.approx(sorted(scores[movie].values(), reverse=True)[:count])


@pytest.fixture(scope="module")
def odd_scores(odd):
    read = lambda name, *columns: list(zip(*(pq.read_table(f"{odd}/{name}.parquet")[c].to_pylist() for c in columns)))
    movies = [m for m, in read("movie_base", "movie_id")]
    return all_scores(movies, read("movie_genre_base", "movie_id", "genre_id"), read("movie_company_base", "movie_id", "company_id"))


def test_best_partners_of_stored_movies(spark, odd, odd_scores):
    check(reports.related_movies(spark, odd).collect(), odd_scores, 10)


@pytest.mark.parametrize("max_links", [0, 3])
def test_movies_with_many_links(spark, odd, odd_scores, max_links):
    read = lambda name: spark.read.parquet(f"{odd}/{name}.parquet")
    links = {"genre_id": read("movie_genre_base"), "company_id": read("movie_company_base")}
    check(related_movies(read("movie_base"), links, 4, max_links).collect(), odd_scores, 4)


def test_movies_without_partners(spark):
    movies = spark.createDataFrame([(1,), (2,), (2,), (3,), (4,)], "movie_id bigint")
    genres = spark.createDataFrame([(1, 5), (1, 5), (2, 6), (3, 6), (9, 5), (4, None)], S.MOVIE_GENRE)
    companies = spark.createDataFrame([], S.MOVIE_COMPANY)
    found = related_movies(movies, {"genre_id": genres, "company_id": companies})
    assert sorted(map(tuple, found.collect())) == [(2, 1, 3, 0.5), (3, 1, 2, 0.5)]
    assert related_movies(movies.limit(0), {"genre_id": genres, "company_id": companies}).count() == 0
