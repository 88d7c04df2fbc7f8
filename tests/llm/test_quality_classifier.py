"""The quality classifier on held-out texts, all invented for the tests."""

from __future__ import annotations

import random

from filmlake.llm import quality_classifier as Q

WORDS = ["river", "stone", "a", "the", "of", "walks", "quiet", "morning", "and", "train", "letter", "under", "window"]


def invented_documents(n, seed):
    """Sentences, and as bad texts: symbols behind words, capitals, and one word over and over."""
    draw = random.Random(seed)
    rows = []
    for i in range(n):
        words = [draw.choice(WORDS) + draw.choice(["", "", "s", "ed", "ly"]) for _ in range(draw.randrange(30, 200))]
        bad = i % 4 == 0
        if bad:
            words = draw.choice([[w + "$$$ ###" for w in words], [w.upper() + "!!" for w in words], words[:1] * len(words)])
        rows.append((seed * 10_000 + i, " ".join(words) + ".", 0 if bad else 1))
    return rows


def test_held_out_accuracy(spark):
    rows = invented_documents(600, 1)
    odd = [(-1, None, 5), (-2, "", 5), (-3, "word " * 300_000, 5)]
    documents = spark.createDataFrame(rows + odd, "doc_id bigint, text string, score int").repartition(3)
    labels = spark.createDataFrame([(k, q) for k, _, q in rows if k % 3] + [(None, 1), (rows[0][0], None)], "doc_id bigint, quality int")
    got = {r["doc_id"]: r for r in Q.score(documents, Q.fit(documents, labels)).collect()}
    held_out = [(got[k]["predicted"], q) for k, _, q in rows if k % 3 == 0]
    assert sum(p == q for p, q in held_out) >= 0.95 * len(held_out)
    assert all(0 <= r["score"] <= 1 and r["predicted"] == int(r["score"] >= 0.3) for r in got.values())
    assert got[-1]["score"] == got[-2]["score"] and len(got) == len(rows) + 3


def test_word_vectors_do_not_depend_on_the_dealing(spark):
    documents = spark.createDataFrame(invented_documents(80, 2), "doc_id bigint, text string, q int")
    assert (Q.learn_vectors(documents.repartition(1)) == Q.learn_vectors(documents.repartition(7))).all()


def test_one_label_and_empty_tables(spark):
    documents = spark.createDataFrame([(1, "some text"), (2, None)], "doc_id bigint, text string")
    labels = spark.createDataFrame([(1, 1)], "doc_id bigint, quality int")
    scores = [r["score"] for r in Q.score(documents, Q.fit(documents, labels)).collect()]
    assert scores == [0.75, 0.75]
    none = Q.fit(documents.limit(0), labels.limit(0))
    assert [r["score"] for r in Q.score(documents, none).collect()] == [0.5, 0.5]
    assert Q.score(documents.limit(0), none).count() == 0
