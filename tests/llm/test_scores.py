"""Quality, toxicity and license operators over small corpora."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from filmlake.llm import licenses, quality, toxicity
from tests.llm.corpora import SCHEMA, rows, sentence


def expected_counts(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
    repeated = {i + k for i in range(len(words) - 4) for k in range(5) if runs[tuple(words[i : i + 5])] > 1}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated), failed


def test_quality_counts(spark):
    documents = rows(4) + [(500, "a b c d e f a b c d e f g " * 3, "en", 1, None), (501, "x\ny\nx\n x\n#*|", "en", 1, None)]
    found = quality.judge(spark.createDataFrame(documents, SCHEMA)).collect()
    assert Counter(tuple(r)[:7] for r in found) == Counter((row[0], *expected_counts(row[1])) for row in documents)
    assert not any(r.kept and r.base_failed for r in found)


def test_quality_rejects_texts_unlike_their_language(spark):
    rng = random.Random(5)
    english = lambda n: " ".join(rng.choice(["the", "of", "and", "to", "house", "river", "walks", "green", "stone"]) + rng.choice(["", "", "s"]) for _ in range(n))
    documents = [(i, english(200), "en", 1, None) for i in range(40)]
    documents += [(100, english(200).upper(), "en", 1, None), (101, english(200).replace(" ", "### "), "en", 1, None), (102, english(15), "en", 1, None)]
    found = {r.doc_id: r.kept for r in quality.judge(spark.createDataFrame(documents, SCHEMA)).collect()}
    assert [key for key, kept in found.items() if not kept] == [100, 101] or {k for k, v in found.items() if not v} == {100, 101}
    assert quality.keep_good(spark.createDataFrame(documents, SCHEMA)).columns == ["doc_id", "text", "lang", "score", "_row"]


def test_quality_verdicts_do_not_depend_on_other_documents(spark):
    rng = random.Random(8)
    english = lambda n: " ".join(rng.choice(["the", "of", "and", "to", "house", "river", "walks", "green", "stone"]) + rng.choice(["", "", "s"]) for _ in range(n))
    documents = [(i, english(120), "en", 1, None) for i in range(30)] + [(50, english(120).upper(), "en", 1, None), (51, None, "en", 1, None)]
    # Made-up junk: distinct strings of digits and capitals, which pass the rules of repetition.
    junk = [(100 + i, " ".join(f"X{rng.randrange(10**6)}#" for _ in range(200)), "en", 1, None) for i in range(150)]
    good = spark.createDataFrame([(i,) for i in range(10)], "doc_id bigint")
    verdicts = lambda rows: {tuple(r) for r in quality.judge(spark.createDataFrame(rows, SCHEMA), good=good).collect()}
    alone, among = verdicts(documents), verdicts(documents + junk)
    assert alone <= among
    kept = {r[0] for r in among if r[7]}
    assert kept == set(range(30))
    assert {r.doc_id for r in quality.keep_good(spark.createDataFrame(documents + junk, SCHEMA), good=good).collect()} == kept


def histogram_distance(left: list[float], right: list[float]) -> float:
    p, q = ([x / sum(side) for x in side] for side in (left, right))
    entropy = lambda shares: -sum(x * math.log2(x) for x in shares if x)
    return math.sqrt(max(entropy([(a + b) / 2 for a, b in zip(p, q)]) - (entropy(p) + entropy(q)) / 2, 0))


def test_histogram_distances(spark):
    pairs = [([1.0, 0.0, 3.0], [1.0, 0.0, 3.0]), ([1.0, 0.0], [0.0, 5.0]), ([4.0, 1.0, 0.0], [1.0, 7.0, 2.0])]
    frame = spark.createDataFrame([*pairs, ([0.0, 0.0], [1.0, 1.0])], "a array<double>, b array<double>")
    found = [r.d for r in frame.select(quality.jensen_shannon(F.col("a"), F.col("b")).alias("d")).collect()]
    assert found == pytest.approx([histogram_distance(*p) for p in pairs] + [0.0], abs=1e-9)


def test_toxicity_finds_held_out_texts(spark):
    rng = random.Random(6)
    # Made-up words stand for insults.
    insults = ["grobnik", "flurzak", "mistelkopp"]
    texts, labels = [], []
    for i in range(900):
        words = sentence(rng, 60).split()
        toxic = int(i % 3 == 0)
        for _ in range(4 * toxic):
            words[rng.randrange(60)] = rng.choice(insults)
        texts.append((i, " ".join(words)))
        labels.append((i, toxic))
    texts += [(1000, None), (1001, ""), (None, "grobnik flurzak " * 20), (5, texts[0][1])]
    documents = spark.createDataFrame(texts, "doc_id bigint, text string")
    model = toxicity.fit(documents, spark.createDataFrame(labels[:700] + [(1, None), (None, 1)], "doc_id bigint, toxic int"))
    found = toxicity.score(documents, model).collect()
    assert len(found) == len(texts) and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in found)
    held_out = [(r.predicted, labels[r.doc_id][1]) for r in found if r.doc_id is not None and 700 <= r.doc_id < 900]
    assert sum(said == truth for said, truth in held_out) >= 0.95 * len(held_out)
    assert all(r.predicted == 0 for r in found if r.doc_id in (1000, 1001))


def test_toxicity_without_labels(spark):
    documents = spark.createDataFrame([(1, "text"), (2, None)], "doc_id bigint, text string")
    model = toxicity.fit(documents, spark.createDataFrame([], "doc_id bigint, toxic int"))
    assert [r.predicted for r in toxicity.score(documents, model).collect()] == [0, 0]


def test_license_scan(spark):
    documents = [
        (1, "Licensed under CC BY-NC 4.0.\nAll rights reserved. all RIGHTS reserved"),
        (2, "under the GNU Lesser General Public License, version 3."),
        (3, "Released under the Apache License, Version 2.0 (cc by cc by)"),
        (4, "nothing to see"), (5, None), (6, ""), (4, "SPDX-License-Identifier: MIT"),
        (7, "Ünlicensed general public licenses"),
    ]
    found = licenses.scan(spark.createDataFrame(documents, "doc_id bigint, text string")).collect()
    places = {(r.doc_id, r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for r in found}
    assert places == {
        (1, 13, 3, 2, 10, "cc-by,reserved"), (2, 9, 1, 4, 4, "gpl"), (3, 12, 2, 8, 10, "cc-by"), (4, 3, 0, None, None, ""),
        (5, 0, 0, None, None, ""), (6, 0, 0, None, None, ""), (4, 4, 0, None, None, ""), (7, 4, 0, None, None, ""),
    }
    labels = {(r.doc_id, r.labels) for r in found}
    assert {(1, "cc-by,cc-by-nc,reserved"), (2, "gpl,lgpl-3.0"), (3, "apache-2.0,cc-by"), (4, "mit"), (4, ""), (7, "")} <= labels
    assert len(licenses.signature_rules()) > 150


def shortest_match(pattern: str) -> str:
    """A text that a rule matches, without anything optional."""
    for _ in range(2):  # optional groups stand in each other
        pattern = re.sub(r"\(\?:[^()]*\)\?", "", pattern)
    pattern = re.sub(r"\(\?:([^()|]*)[^()]*\)", r"\1", pattern)
    pattern = re.sub(r".\?", "", pattern)
    return re.sub(r"\[(.)[^]]*\](?:\{(\d)\})?", lambda m: m[1] * int(m[2] or 1), pattern)


def test_every_license_rule_finds_its_shortest_notice(spark):
    rules = licenses.signature_rules()
    samples = [shortest_match(rule.pattern) for rule in rules]
    assert all(re.fullmatch(rule.pattern, sample) for rule, sample in zip(rules, samples, strict=True))
    documents = [(i, "Photo: " + sample.title().replace(" ", "\n")) for i, sample in enumerate(samples)]
    score = {r.doc_id: r.score for r in licenses.scan(spark.createDataFrame(documents, "doc_id bigint, text string")).collect()}
    assert [rule for i, rule in enumerate(rules) if score[i] < licenses.CONFIDENCE[rule.priority]] == []
