"""Readers: export files with line numbers, bus-record decoding, and the record checks on edge cases."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from filmlake import schemas as S
from filmlake.operators import validate as V
from filmlake.sources.files import read_export_files
from tests import brute
from tests.feedlines import bus_records, movie_line


def test_export_files_keep_line_numbers(spark, scratch):
    folder = os.path.join(scratch, "exports")
    os.makedirs(folder)
    with open(os.path.join(folder, "catalog-export-00000.tsv"), "w", encoding="utf-8") as fh:
        fh.write("h1\th2\nfirst\n\nthird\n")
    with open(os.path.join(folder, "catalog-export-00001.tsv"), "w", encoding="utf-8") as fh:
        fh.write("only\n")
    got = sorted(tuple(r) for r in read_export_files(spark, folder).collect())
    assert got == [
        ("catalog-export-00000.tsv", 1, "h1\th2"),
        ("catalog-export-00000.tsv", 2, "first"),
        ("catalog-export-00000.tsv", 3, ""),
        ("catalog-export-00000.tsv", 4, "third"),
        ("catalog-export-00001.tsv", 1, "only"),
    ]


def test_key_plays_no_part(spark):
    lines = ["a b a", "A  b,", "", None]
    rows = bus_records(lines)
    keyed = spark.createDataFrame(rows, S.BUS_RECORD)
    rekeyed = keyed.withColumn("key", F.lit(None).cast("binary"))
    a = sorted(tuple(r) for r in V.decode_messages(keyed).collect())
    b = sorted(tuple(r) for r in V.decode_messages(rekeyed).collect())
    assert a == b
    assert sorted((r[3] is None, r[3] or "") for r in a) == [(False, ""), (False, "A  b,"), (False, "a b a"), (True, "")]


# Edge cases of the record checks: each made-up line and the reason it must get (None when accepted).
EDGE_CASES = [
    (movie_line(), None),
    (movie_line() + "\textra", "arity"),
    ("\t".join(movie_line().split("\t")[:23]), "arity"),
    ("", "arity"),
    (movie_line(budget="0"), "budget"),
    (movie_line(budget="-5"), "budget"),
    (movie_line(budget="+5"), "budget"),
    (movie_line(budget="5.0"), "budget"),
    (movie_line(budget="1e6"), "budget"),
    (movie_line(budget=""), "budget"),
    (movie_line(budget=" 5"), "budget"),
    (movie_line(budget="9" * 20), "budget"),
    (movie_line(revenue="0"), "revenue"),
    (movie_line(id="x1"), "movie_id"),
    (movie_line(popularity=""), "popularity"),
    (movie_line(date="1995-02-03"), "release_date"),
    (movie_line(date="2/30/1995"), "release_date"),
    (movie_line(date="2/3/95"), "release_date"),
    (movie_line(date=""), "release_date"),
    (movie_line(score="n/a"), "voting_score"),
    (movie_line(count="5.0"), "voting_count"),
    (movie_line(count=""), "voting_count"),
    (movie_line(genres=""), "genres"),
    (movie_line(genres="[{'id': 1, 'name': 'Noir'}"), "genres"),
    (movie_line(genres="{'id': 1, 'name': 'Noir'}"), "genres"),
    (movie_line(genres="[{'name': 'Noir'}]"), "genres"),
    (movie_line(companies="[{'name': 'North, 'id': 7}]"), "companies"),
    (movie_line(budget="007"), None),
    (movie_line(date="12/31/1969"), None),
    (movie_line(date="01/01/1970"), None),
    (movie_line(revenue="3000000000"), None),
    (movie_line(genres="[]"), None),
    (movie_line(genres="[{'id': 1, 'name': 'Noir'},]"), None),
    (movie_line(companies="""[{'name': "O'Neil", 'id': 7}]"""), None),
    (movie_line(companies="[{'name': 'Café', 'id': 7}]"), None),
    (movie_line(companies="[{'name': 'None', 'id': 7}]"), None),
    (movie_line(companies="[{'name': None, 'id': 7}]"), None),
    (movie_line(companies="[{'name': 'a\\xa0b', 'id': 7}]"), None),
    (movie_line(companies="[{'name': 'it\\'s', 'id': 7}]"), None),
    (movie_line(title=""), None),
    (movie_line(title='"Quoted'), None),
]


def test_edge_case_reasons_and_values(spark):
    df = spark.createDataFrame([(i, line) for i, (line, _) in enumerate(EDGE_CASES)], "n int, line string")
    got = {r["n"]: r for r in V.classify(df, "line").collect()}
    for i, (line, want) in enumerate(EDGE_CASES):
        assert got[i]["reason"] == want, line
        assert brute.reason(line) == want, line
        if want is None:
            assert tuple(got[i][c] for c in S.MOVIE_COLUMNS) == brute.typed(line)
            f = line.split("\t")
            assert [(e["id"], e["name"]) for e in got[i]["companies"]] == brute.parse_list(f[S.POS_COMPANIES])
            assert [(e["id"], e["name"]) for e in got[i]["genres"]] == brute.parse_list(f[S.POS_GENRES])


def test_kafka_source_options():
    from filmlake.sources.feed import kafka_options

    opts = kafka_options("broker:9092", "catalog.movies")
    assert opts["kafka.bootstrap.servers"] == "broker:9092"
    assert opts["subscribe"] == "catalog.movies"
    assert opts["startingOffsets"] == "earliest"


def test_socket_source_options(spark, monkeypatch):
    from filmlake.sources.files import read_socket_stream

    seen = {}
    reader = type(spark.readStream)
    monkeypatch.setattr(reader, "format", lambda self, name: seen.update(format=name) or self)
    monkeypatch.setattr(reader, "option", lambda self, key, value: seen.update({key: value}) or self)
    monkeypatch.setattr(reader, "load", lambda self: "lines")
    assert read_socket_stream(spark, "host", 9999) == "lines"
    assert seen == {"format": "socket", "host": "host", "port": "9999"}


def test_export_lines_keep_their_numbers_over_splits(spark, scratch):
    import os

    from filmlake.sources.files import read_export_files

    folder, expected = os.path.join(scratch, "exports"), []
    os.makedirs(folder)
    for name, lines in (("a.tsv", 3000), ("b.tsv", 1), ("c.tsv", 700)):
        text = [f"{name} line {i} " + "x" * (i % 50) for i in range(lines)]
        with open(os.path.join(folder, name), "w") as file:
            file.write("\n".join(text) + "\n")
        expected += [(name, i + 1, line) for i, line in enumerate(text)]
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "10000b")
        lines = read_export_files(spark, folder)
        assert sorted(map(tuple, lines.collect())) == sorted(expected)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
