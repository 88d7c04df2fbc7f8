"""Deduplication operators against brute-force versions over small corpora."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from filmlake.llm import jaccard_join, line_dedup, suffix_dedup
from tests.llm.corpora import SCHEMA, rows, sentence

LAST = 1 << 63


def lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def expected_removals(documents: list[tuple]) -> Counter:
    first: dict[bytes, int] = {}
    texts = [((LAST if row[0] is None else row[0]), row[0], (row[1] or "").encode()) for row in documents]
    for rank, _, data in texts:
        for i in range(len(data) - 49):
            first[data[i : i + 50]] = min(rank, first.get(data[i : i + 50], LAST))
    out = Counter()
    for rank, key, data in texts:
        gone = [False] * len(data)
        for i in range(len(data) - 49):
            if first[data[i : i + 50]] < rank:
                gone[i : i + 50] = [True] * 50
        spans = sum(gone[i] and not (i and gone[i - 1]) for i in range(len(data)))
        kept = bytes(b for b, g in zip(data, gone, strict=True) if not g)
        out[key, len(data), sum(gone), spans, hashlib.sha256(kept).hexdigest()] += 1
    return out


@pytest.mark.parametrize("seed", [1, 2])
def test_repeated_bytes(spark, seed):
    documents = rows(seed)
    found = suffix_dedup.remove_repeats(spark.createDataFrame(documents, SCHEMA)).collect()
    assert Counter((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in found) == expected_removals(documents)
    assert {r.score for r in found} == {7, 1, None}


def test_removed_text_keeps_whole_characters(spark):
    # The second text starts in the middle of the first one's repeated characters.
    frame = spark.createDataFrame([(1, "x" + "é" * 40), (2, "y" + "é" * 40 + "z")], "doc_id bigint, text string")
    kept = {r.doc_id: r.text for r in suffix_dedup.remove_repeats(frame).collect()}
    assert kept == {1: "x" + "é" * 40, 2: "yz"}


def test_repeated_bytes_go_from_every_place_of_a_text(spark):
    # The first text is too long to be compared in one chunk with the second.
    rng = random.Random(6)
    header, stretch = sentence(rng, 60), "and " * 100
    filler = rng.randbytes(suffix_dedup.CHUNK_BYTES // 2 + 1000).hex()
    documents = [(1, f"{filler}|{header}|{stretch}|"), (2, f"<{header}>new<{header}>text<{stretch}>and<{header}>")]
    frame = spark.createDataFrame(documents, "doc_id bigint, text string")
    kept = {r.doc_id: r.text for r in suffix_dedup.remove_repeats(frame).collect()}
    assert kept == {1: documents[0][1], 2: "<>new<>text<>and<>"}


def shingles(text: str | None) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
    return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def expected_components(documents: list[tuple]) -> Counter:
    sets = [shingles(row[1]) for row in documents]
    label = list(range(len(sets)))
    for i, one in enumerate(sets):
        for j, other in enumerate(sets[:i]):
            if one and other and 100 * len(one & other) >= 75 * len(one | other):
                old, new = label[i], label[j]
                label = [new if x == old else x for x in label]
    smallest: dict[int, int | None] = {}
    for row, component in zip(documents, label, strict=True):
        keys = [k for k in (row[0], smallest.get(component)) if k is not None]
        smallest[component] = min(keys, default=None)
    return Counter((row[0], len(s), smallest[c]) for row, s, c in zip(documents, sets, label, strict=True))


@pytest.mark.parametrize("block", [4000, 2])
def test_near_duplicate_components(spark, block):
    documents = rows(3)
    # A chain whose ends are not similar, and a crowd around one text.
    words = [f"w{i}" for i in range(100)]
    documents += [(200 + i, " ".join(words[i * 6 : i * 6 + 60]), "en", 1, None) for i in range(6)]
    documents += [(300 + i, " ".join([*words[:50], f"n{i}", *words[50:]]), "en", 1, None) for i in range(8)]
    found = jaccard_join.near_duplicate_components(spark.createDataFrame(documents, SCHEMA), block=block).collect()
    assert Counter(map(tuple, found)) == expected_components(documents)


def test_one_document_of_each_component_stays(spark):
    documents = [row for row in rows(3) if row[0] != 4]
    kept = jaccard_join.keep_one_per_component(spark.createDataFrame(documents, SCHEMA))
    assert kept.columns == ["doc_id", "text", "lang", "score", "_row"]
    texts = [r.text for r in kept.collect()]
    sets = [s for s in map(shingles, texts) if s]
    assert all(100 * len(a & b) < 75 * len(a | b) for i, a in enumerate(sets) for b in sets[:i])
    assert len(sets) == len({c for _, n, c in expected_components(documents) if n})


def test_repeated_passages(spark):
    line = "one two three four five six seven eight nine ten"
    documents = [
        (2, f"ünique\n{line.upper()}!\nend"), (1, f"{line}\nshort\nother {line}\n{line}"), (3, "short"), (None, None), (4, ""), (2, "other"),
        # Sentences within a line, with one that is too short to compare between them.
        (5, f"New start here now. {line}. So. Alpha beta gamma delta epsilon. tail"), (6, f"x. {line}. So. Alpha beta gamma delta epsilon. Other end"),
    ]
    frame = spark.createDataFrame(documents, "doc_id bigint, text string")
    found = {(r.doc_id, r.text): [tuple(p) for p in r.removed] for r in line_dedup.remove_repeated_passages(frame, least_words=10).collect()}
    assert found == {
        (2, "ünique\nend"): [(8, 58)], (1, f"{line}\nshort\nother {line}\n"): [(110, 158)], (3, "short"): [], (None, None): [], (4, ""): [],
        (2, "other"): [], (5, "New start here now. So. Alpha beta gamma delta epsilon. tail"): [(20, 70)], (6, "x. Other end"): [(3, 89)],
    }
    alone = line_dedup.remove_repeated_passages(frame, least_words=15).collect()
    assert {r.doc_id for r in alone if r.removed} == {6}


def test_passages_end_at_new_text(spark):
    line = "one two three four five six seven eight nine ten"
    documents = [(1, f"{line}.\nyes\n{line} eleven"), (2, f"{line}.\nPrice 42\n{line} eleven\n--\nYes\n{line}")]
    frame = spark.createDataFrame(documents, "doc_id bigint, text string")
    kept = {r.doc_id: r.text for r in line_dedup.remove_repeated_passages(frame, least_words=10).collect()}
    assert kept == {1: documents[0][1], 2: "Price 42\n"}


def test_short_lines_and_whole_copies_are_repeats(spark):
    verse = "".join(f"{word} we\n" for word in "sing walk read swim rest".split())
    documents = [(1, f"Title\n{verse}"), (2, f"Other\n{verse}end"), (3, "Hello there. You"), (4, "hello there. You!"), (5, "Hello there."), (6, "end")]
    frame = spark.createDataFrame(documents, "doc_id bigint, text string")
    kept = {r.doc_id: r.text for r in line_dedup.remove_repeated_passages(frame, least_words=10).collect()}
    assert kept == dict(documents) | {2: "Other\nend", 4: ""}


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert suffix_dedup.remove_repeats(empty).count() == 0
    assert jaccard_join.near_duplicate_components(empty).count() == 0
    assert line_dedup.remove_repeated_passages(empty).count() == 0


def test_texts_cross_the_shuffle_compressed(spark):
    texts = ["", "Zoë went home. " * 4000, *(f"Line {i} of a made-up text about house number {i % 7}.\n" * 9 for i in range(40))]
    rows = spark.createDataFrame(list(enumerate(texts)), "id long, text string").coalesce(1)
    packed = suffix_dedup._compress_texts(rows)
    assert packed.agg(F.sum(F.octet_length("text"))).first()[0] < sum(map(len, texts)) / 4
    back = packed.mapInArrow(suffix_dedup._decompress_texts, "id long, text string")
    assert [text for _, text in sorted(back.collect())] == texts
