"""Vector codes against a plain search over all entries, on vectors invented for the tests."""

from __future__ import annotations

import math
import random
from collections import defaultdict

import numpy as np

from filmlake.llm import vector_codes

SCHEMA = "vec_id bigint, embedding array<float>, label int"


def plain_codes(rows, parts=8, entries=16, rounds=6):
    """Codes, errors and codebooks by comparing every part with every entry in Python integers."""
    kept = {k: [math.floor(4096 * x) for x in v] for k, v, _ in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    width = len(next(iter(kept.values()))) // parts
    cut = lambda v, p: v[p * width : (p + 1) * width]
    books = [[cut(kept[k], p) for k in sorted(kept)[:entries]] for p in range(parts)]

    def best(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry, strict=True)), i) for i, entry in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            groups = defaultdict(list)
            for v in kept.values():
                groups[best(cut(v, p), book)[1]].append(cut(v, p))
            for i, own in groups.items():
                book[i] = [sum(column) // len(own) for column in zip(*own, strict=True)]
    found = {k: [best(cut(v, p), books[p]) for p in range(parts)] for k, v in kept.items()}
    return {k: ("".join(f"{i:02x}" for _, i in f), sum(d for d, _ in f)) for k, f in found.items()}, books


def invented_vectors():
    draw = random.Random(3)
    rows = [(i, [float(np.float32(draw.choice([-1, 0, 1]) + draw.gauss(0, 0.3))) for _ in range(16)], draw.choice([1, 2, None])) for i in range(5, 300)]
    rows += [(1000 + i, rows[0][1], 7) for i in range(50)]
    return rows + [(0, None, 1), (1, [None] * 16, 1), (2, [math.nan] * 16, None), (3, [math.inf] + [0.0] * 15, 2)]


def test_codes_equal_a_plain_search(spark):
    rows = invented_vectors()
    vectors = spark.createDataFrame(rows, SCHEMA).repartition(5)
    books = vector_codes.fit(vectors)
    codes = vector_codes.with_group_sum(vector_codes.encode(vectors, books, keep=["label"]), "label", "error", "total")
    want, want_books = plain_codes(rows)
    assert books.tolist() == want_books
    got = codes.collect()
    assert {r["vec_id"]: (r["code"], r["error"]) for r in got} == want
    totals = defaultdict(int)
    for r in got:
        totals[r["label"]] += r["error"]
    assert all(r["total"] == totals[r["label"]] for r in got) and len(got) == len(want)


def test_error_is_the_distance_to_the_decoded_vector(spark):
    rows = invented_vectors()[:200]
    vectors = spark.createDataFrame(rows, SCHEMA)
    books = vector_codes.fit(vectors, parts=4, entries=8, rounds=2)
    got = vector_codes.encode(vectors, books).orderBy("vec_id").collect()
    decoded = vector_codes.decode([r["code"] for r in got], books)
    whole = np.floor(np.array([v for _, v, _ in rows]) * 4096)
    assert [r["error"] for r in got] == ((whole - decoded) ** 2).sum(1).tolist()


def test_group_sums_of_large_and_small_groups(spark):
    rows = spark.createDataFrame([(None if i % 3 == 0 else i, i) for i in range(3000)], "g int, v bigint")
    got = {r["v"]: r["s"] for r in vector_codes.with_group_sum(rows, "g", "v", "s").collect()}
    assert got == {i: sum(range(0, 3000, 3)) if i % 3 == 0 else i for i in range(3000)}


def test_ties_uneven_lengths_and_huge_values(spark):
    rows = [(1, [1.0, 1.0], 1), (2, [1.0, 1.0], 1), (3, [1.0], 1), (4, [], 1), (5, [3e38, -3e38], 1), (None, [0.0, 2.0], 1)]
    vectors = spark.createDataFrame(rows, SCHEMA)
    books = vector_codes.fit(vectors, parts=2, rounds=0)
    got = {r["vec_id"]: (r["code"], r["error"]) for r in vector_codes.encode(vectors, books).collect()}
    assert got[1] == got[2] == ("0000", 0)
    assert got[3] == ("0002", 0) and got[4] == ("0302", 0) and got[5] == ("0404", 0) and got[None] == ("0305", 0)


def test_empty_table(spark):
    vectors = spark.createDataFrame([], SCHEMA)
    assert vector_codes.encode(vectors, vector_codes.fit(vectors)).count() == 0
