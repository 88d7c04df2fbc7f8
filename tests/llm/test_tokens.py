"""Token counts, packing, sharding and decontamination over small corpora."""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import sentencepiece
from tokenizers import Tokenizer

from filmlake.llm import decontamination, packing, sharding, token_counts
from tests.llm.corpora import SCHEMA, rows
from tests.llm.test_dedup import lower

ODD_TEXTS = [" lead", "trail ", "two  spaces", "a▁b c", "<s> </s>", "tab\tnew\nline", "<|endoftext|> The END.", "<|ENDOFTEXT|>",
             "It's, they're.", "é ,. ...", "漢字 かな", "İstanbul ΣΑΣ", "İ. x İ, yİ!"]


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def corpus() -> list[tuple]:
    return rows(7) + [(600 + i, text, "en", 1, None) for i, text in enumerate(ODD_TEXTS)]


def test_token_counts_and_cache(spark, scratch):
    documents, path = corpus(), tokenizer_path("piece_bpe_32k.model")
    processor = sentencepiece.SentencePieceProcessor(model_file=path)
    frame, cache = spark.createDataFrame(documents, SCHEMA), f"{scratch}/cache"
    expected = Counter((r[0], len((r[1] or "").encode()), len(processor.encode(r[1] or ""))) for r in documents)
    assert Counter(map(tuple, token_counts.count_tokens(frame.limit(20), cache, path).collect())) <= expected
    before = token_counts.read_cache(spark, cache).count()
    assert Counter(map(tuple, token_counts.count_tokens(frame, cache, path).collect())) == expected
    stored = token_counts.read_cache(spark, cache)
    assert before < stored.count() == stored.distinct().count() == len({r[1] or "" for r in documents})


def test_packing_loses_no_token(spark):
    documents, path = corpus(), tokenizer_path("word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    expected = Counter((r[0], tuple(tokenizer.encode(r[1] or "", add_special_tokens=False).ids + [2])) for r in documents)
    pieces = packing.pack(spark.createDataFrame(documents, SCHEMA), path).collect()
    sequences = defaultdict(list)
    for piece in pieces:
        ids = np.frombuffer(piece.ids, "<u4")
        assert len(ids) == piece.length and zlib.crc32(piece.ids) == piece.ids_crc32
        sequences[piece.sequence_id].append((piece.offset, piece.length))
        if piece.length == piece.doc_tokens:
            assert expected[piece.doc_id, tuple(ids.tolist())]
    assert sum(p.length for p in pieces) == sum(len(ids) * n for (_, ids), n in expected.items())
    for parts in sequences.values():
        parts.sort()
        assert [o for o, _ in parts] == [0, *np.cumsum([n for _, n in parts])[:-1]]
    assert sorted(sum(n for _, n in parts) for parts in sequences.values())[1:] == [4096] * (len(sequences) - 1)


def test_frequent_words_are_encoded_once(monkeypatch):
    monkeypatch.setattr(packing, "CACHED_WORDS", 20)
    with open(tokenizer_path("word_bpe_49k.json"), encoding="utf-8") as file:
        tokenizer = packing.WordTokenizer(file.read())
    encoded, encode_word = Counter(), tokenizer.encode_word
    monkeypatch.setattr(tokenizer, "encode_word", lambda word: encoded.update([word]) or encode_word(word))
    for i in range(10):
        text = "river stone " + " ".join("rare" + chr(97 + i) + chr(97 + j) for j in range(15))
        ids = tokenizer.encode_column(pa.array([text]))[0]
        assert ids.tolist() == tokenizer.tokenizer.encode(text, add_special_tokens=False).ids
        assert len(tokenizer.recent) + len(tokenizer.older) < 80
    assert encoded["river"] == encoded["stone"] == 1


def test_windows_take_the_nearest_documents():
    rng = np.random.default_rng(0)
    topics = [rng.integers(1000 * t, 1000 * t + 200, 300).astype(np.uint32) for t in (0, 1, 0, 1, 0, 1)]
    together = defaultdict(set)
    for document, _, _, sequence, _ in packing.fill_windows(topics, 900):
        together[sequence].add(document)
    assert dict(together) == {0: {0, 2, 4}, 1: {1, 3, 5}}


def test_neighbours_equal_a_plain_bm25():
    rng = np.random.default_rng(1)
    texts = [rng.zipf(1.3, rng.integers(1, 200)).clip(max=900).astype(np.uint32) for _ in range(60)]
    counts, mean = [Counter(t.tolist()) for t in texts], np.mean([len(t) for t in texts])
    df = Counter(term for c in counts for term in c)

    def plain(seed, other):
        norm = 1.2 * (0.25 + 0.75 * len(texts[other]) / mean)
        weight = lambda t: np.log1p((60 - df[t] + 0.5) / (df[t] + 0.5)) * counts[other][t] * 2.2 / (counts[other][t] + norm)
        return sum(weight(t) for t in counts[seed] if t in counts[other])

    index = packing.NeighbourIndex(texts)
    for seed in (0, 7, 31):
        assert np.allclose(index.scores(seed), [plain(seed, other) for other in range(60)], rtol=1e-4)


def test_documents_of_a_topic_share_shards(spark, monkeypatch):
    rng = np.random.default_rng(2)
    words = [f"{a}{b}" for a in ("river", "stone", "cloud", "amber", "violet", "marble") for b in range(100, 300)]
    topics = [rng.choice(words, 12, replace=False) for _ in range(40)]
    texts = [(i, " ".join(rng.choice(topics[i % 40], 60))) for i in range(800)]
    path = tokenizer_path("word_bpe_49k.json")
    monkeypatch.setattr(packing, "SHARD_TOKENS", 20_000)
    pieces = packing.pack(spark.createDataFrame(texts, "doc_id bigint, text string"), path).collect()
    together = defaultdict(set)
    for p in pieces:
        together[p.sequence_id].add(p.doc_id % 40)
    # Dealt at random, the 20 or so documents of a sequence would come from some 16 topics.
    assert np.mean([len(t) for t in together.values()]) < 8


def test_shards(spark):
    documents = spark.createDataFrame(rows(8, 400), SCHEMA)
    placed = sharding.assign_shards(documents, [1.0, 1.0, 2.0]).collect()
    slots = defaultdict(list)
    for r in placed:
        slots[r.shard].append(r.slot)
        assert r.grown_shard in (r.shard, 3)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert len(slots[2]) > 1.4 * max(len(slots[0]), len(slots[1]))
    assert len({(r.doc_id, r.shard) for r in placed}) == len({r.doc_id for r in placed})
    grown = {(r.doc_id, r.shard) for r in sharding.assign_shards(documents, [1.0, 1.0, 2.0, 4 / 3]).collect()}
    assert grown == {(r.doc_id, r.grown_shard) for r in placed}


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def test_benchmark_passages(spark):
    documents = rows(9)
    long = [row[1] for row in documents if row[1] and len(words(row[1])) > 50]
    items = [(10, " ".join(words(long[0])[5:40])), (9, long[1].upper()), (1, "one"), (2, "absent words here"), (3, None), (4, ""),
             (5, " ".join(words(long[2])[:9])), (5, " ".join(words(long[2])[:9])), (None, long[3])]
    windows = defaultdict(set)
    for item, text in items:
        own = words(text)
        if own and item is not None:
            for i in range(max(1, len(own) - 9)):
                windows[tuple(own[i : i + 10])].add(str(item))
    expected = Counter()
    for row in documents:
        own, hit, found = words(row[1]), set(), set()
        for size in range(1, 11):
            for i in range(len(own) - size + 1):
                if match := windows.get(tuple(own[i : i + size])):
                    hit.update(range(i, i + size))
                    found |= match
        expected[row[0], len(own), len(hit), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()] += 1
    frame, benchmark = spark.createDataFrame(documents, SCHEMA), spark.createDataFrame(items, "item_id bigint, text string")
    found = decontamination.find_benchmark(frame, benchmark)
    assert Counter((r.doc_id, r.n_words, r.n_hit, r.items_sha256) for r in found.collect()) == expected
    clean = decontamination.remove_contaminated(frame, benchmark)
    assert clean.columns == frame.columns
    assert clean.count() == sum(n for (_, _, hit, _), n in expected.items() if not hit)
    assert decontamination.find_benchmark(frame, benchmark.limit(0)).where("n_hit > 0").count() == 0


def test_benchmark_search_needs_one_worker_a_task(spark, capsys):
    frame = spark.createDataFrame([(1, "red fox jumps")], "doc_id bigint, text string")
    items = spark.createDataFrame([(7, "fox jumps")], "item_id bigint, text string")
    decontamination.find_benchmark(frame, items).explain()
    assert capsys.readouterr().out.count("MapInArrow") == 1


def test_benchmark_of_several_blocks(spark, monkeypatch):
    frame = spark.createDataFrame([(1, "red fox jumps"), (2, "one dog")], "doc_id bigint, text string")
    items = spark.createDataFrame([(7, "fox jumps"), (8, "dog"), (9, "red fox")], "item_id bigint, text string")
    blocks = [decontamination.cut_windows([i], [text]) for i, text in (("7", "fox jumps"), ("8", "dog"), ("9", "red fox"))]
    monkeypatch.setattr(decontamination, "item_blocks", lambda *_: iter(blocks))
    found = decontamination.find_benchmark(frame, items).collect()
    assert {(r.doc_id, r.n_hit, tuple(r.items)) for r in found} == {(1, 3, ("7", "9")), (2, 1, ("8",))}


def test_proximity_matches(spark):
    frame = spark.createDataFrame([(1, "red fox jumps over one dog"), (2, "dog " * 30 + "red fox")], "doc_id bigint, text string")
    items = spark.createDataFrame([(7, "fox red jumps dog")], "item_id bigint, text string")
    found = decontamination.find_benchmark(frame, items, reach=5).collect()
    assert {(r.doc_id, tuple(r.items), tuple(r.near_items)) for r in found} == {(1, (), ("7",)), (2, (), ())}


def test_empty_tables(spark, scratch):
    empty = spark.createDataFrame([], SCHEMA)
    benchmark = spark.createDataFrame([(1, "a b")], "item_id bigint, text string")
    assert token_counts.count_tokens(empty, f"{scratch}/none", tokenizer_path("piece_bpe_32k.model")).count() == 0
    assert packing.pack(empty, tokenizer_path("word_bpe_49k.json")).count() == 0
    assert sharding.assign_shards(empty, [1.0]).count() == 0
    assert decontamination.find_benchmark(empty, benchmark).count() == 0
