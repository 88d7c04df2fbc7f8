"""Spelling groups against a comparison of all pairs of words, on texts invented for the tests."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

from filmlake.llm import spelling


def plain_counts(rows, slips):
    counts = Counter()
    for key, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = "".join(c.lower() if c < "\x7f" else c for c in run)
            check = zlib.crc32(f"{'' if key is None else key}:{word}".encode())
            if check % slips == 0:
                place = check % len(word)
                word = word[:place] + word[place + 1 :]
            counts[word] += 1
    return {w: n for w, n in counts.items() if len(w) >= 5}


def one_edit(a, b):
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain_groups(counts):
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for word, others in near.items():
        top = min(others, key=lambda v: (-counts[v], v), default=None)
        form[word] = top if top and counts[top] >= 2 * counts[word] else None
    out = set()
    for word in counts:
        root = word
        while form[root]:
            root = form[root]
        out.add((word, form[word], root, counts[word], len(near[word]), counts.get(form[word])))
    return out


def test_counts_with_slips(spark):
    draw = random.Random(1)
    words = ["House", "GARDEN", "Étés-chauds", "étésm", "straße", "naïve2times", "ab", "œuvres", "x×y÷zz"]
    rows = [(i, " ".join(draw.choices(words, k=30))) for i in range(200)] + [(900, None), (901, ""), (None, "garden")]
    got = spelling.count_words(spark.createDataFrame(rows, "doc_id bigint, text string"), slips=7)
    assert {r["word"]: r["n"] for r in got.collect()} == plain_counts(rows, 7)


def test_groups_equal_a_comparison_of_all_pairs(spark):
    draw = random.Random(2)
    counts = {}
    for length, letters in ((5, "ab"), (6, "abÿ"), (7, "abc"), (20, "ab"), (21, "ab")):
        for _ in range(150):
            counts["".join(draw.choices(letters, k=length))] = draw.choice([1, 2, 4, 8, 16, 32, 64, 128, 256])
    for word in [w for w in counts if len(w) > 19][:60]:
        place = draw.randrange(len(word))
        counts[word[:place] + draw.choice("abc") + word[place + draw.choice([0, 1]) :]] = draw.randrange(1, 300)
    counts |= {"z" * 300: 9, "z" * 301: 20, "z" * 299 + "y": 3}
    words = spark.createDataFrame(list(counts.items()), "word string, n bigint").repartition(4)
    got = spelling.group_variants(words).collect()
    assert len(got) == len(counts)
    assert {tuple(r) for r in got} == plain_groups(counts)


def test_blocks_that_span_arrow_batches(spark):
    counts = {f"{a}{b}middle": 1 + i for i, (a, b) in enumerate((a, b) for a in "abcdefgh" for b in "abcdefgh")}
    size = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        got = spelling.group_variants(spark.createDataFrame(list(counts.items()), "word string, n bigint")).collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", size)
    assert {tuple(r) for r in got} == plain_groups(counts)


def test_no_words(spark):
    documents = spark.createDataFrame([(1, None), (2, "a 1")], "doc_id bigint, text string")
    assert spelling.group_variants(spelling.count_words(documents)).count() == 0
    assert spelling.group_variants(spelling.count_words(documents.limit(0))).count() == 0
