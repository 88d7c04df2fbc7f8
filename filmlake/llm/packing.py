"""Training sequences packed from related documents.

Documents are tokenized and sorted by a signature of their rarer tokens: two
documents get the same one the more likely, the more of those they share. What lies
together in that order is cut into shards of about half a million tokens. Each shard
builds a BM25 inverted index over its documents. A sequence starts from a seed
document; its best-ranked unused neighbours follow until the window is full. The
last one is cut where the window ends, and its rest seeds the next window, so only
the last sequence of a shard needs padding.

A task takes up one shard at a time, so its memory does not depend on how many
documents are alike; a longer document is a shard by itself.
"""

from __future__ import annotations

import functools
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from filmlake.llm.text import chunks, mix, release_memory, text_bytes
from filmlake.session import work_dir

WINDOW_TOKENS = 4096
SHARD_TOKENS = 1 << 19
TASK_TOKENS = 1 << 24
BATCH_BYTES = 1 << 20
CACHED_WORDS = 150_000


def _byte_characters() -> dict[int, str]:
    """The character that stands for each byte in a byte-level vocabulary.

    Visible Latin-1 characters stand for their own byte, the others for the
    remaining bytes from U+0100 on.
    """
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [byte for byte in range(256) if byte not in visible]
    return {byte: chr(byte) for byte in visible} | {byte: chr(0x100 + i) for i, byte in enumerate(hidden)}


class WordTokenizer:
    """Token ids of a byte-level tokenizer that lower-cases and never joins words over white space.

    Words met lately are not encoded again: once there are ``CACHED_WORDS`` new
    ones, those not used since the last such time are forgotten. Words of Latin letters need none of the
    tokenizer's normalisation and go to its vocabulary model directly; all
    others pass through the whole tokenizer. Texts that might hold a special
    token, whose capitals matter, are encoded whole, as are those with the one
    letter that becomes two characters in lower case.
    """

    BYTES = _byte_characters()

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.model = self.tokenizer.model
        self.recent: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def encode(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def encode_word(self, word: str) -> bytes:
        small = word.lower() if word.isascii() else "".join(map(str.lower, word))
        if not small.isalpha() or max(small) >= "\u0250":
            return self.encode(word)
        if not small.isascii():
            small = "".join(map(self.BYTES.__getitem__, small.encode()))
        return array("I", [token.id for token in self.model.tokenize(small)]).tobytes()

    def _lookup(self, words: list[str]) -> list[bytes]:
        if len(self.recent) > CACHED_WORDS:
            self.older, self.recent = self.recent, {}
        for word in words:
            if word not in self.recent:
                self.recent[word] = self.older.get(word) or self.encode_word(word)
        return [self.recent[word] for word in words]

    def encode_column(self, column: pa.Array) -> list[np.ndarray]:
        column = column.fill_null("")
        whole = pc.match_substring_regex(column, r"<\||\x{130}").to_numpy(zero_copy_only=False)
        out: list[np.ndarray] = [np.zeros(0, np.uint32)] * len(column)
        for row in np.flatnonzero(whole):
            out[row] = np.frombuffer(self.encode(column[row].as_py()), "<u4")
        plain = pc.ascii_lower(column.filter(pa.array(~whole)))
        if not len(plain):
            return out
        # Punctuation between a letter and white space is a token by itself: "end." is "end" and ".".
        plain = pc.replace_substring_regex(plain, r"(\pL)([^\pL\pN\pM\pZ\pC]+)( |\n|$)", r"\1 \2\3")
        words = pc.split_pattern(pc.replace_substring(plain, "\n", " "), " ")
        encoded = words.flatten().dictionary_encode()
        pieces = self._lookup(encoded.dictionary.to_numpy(zero_copy_only=False).tolist())
        sizes = np.array([len(piece) // 4 for piece in pieces], np.int64)
        flat, begins = np.frombuffer(b"".join(pieces), "<u4"), np.cumsum(sizes) - sizes
        codes = encoded.indices.to_numpy()
        first = np.append(0, np.cumsum(pc.list_value_length(words).to_numpy(zero_copy_only=False)))
        for row, begin, end in zip(np.flatnonzero(~whole), first[:-1], first[1:], strict=True):
            own = codes[begin:end]
            n = sizes[own]
            out[row] = flat[np.arange(n.sum()) + np.repeat(begins[own] - (np.cumsum(n) - n), n)]
        return out


@functools.lru_cache(maxsize=1)
def word_tokenizer(definition: str) -> WordTokenizer:
    """One tokenizer a process, so later tasks know the words of earlier ones."""
    return WordTokenizer(definition)


def narrow_ids(definition: str) -> str:
    """The smallest unsigned type that holds every id of a tokenizer."""
    return "<u2" if Tokenizer.from_str(definition).get_vocab_size() <= 1 << 16 else "<u4"


@functools.lru_cache(maxsize=1)
def _draws(vocabulary: int) -> np.ndarray:
    """Two fixed random times for each token, the earlier the rarer it is; ids of a merged vocabulary rise with rarity."""
    ids = np.arange(1, vocabulary + 1, dtype=np.uint64)
    chance = np.stack([mix(ids), mix(ids * np.uint64(3))]).astype(np.float64) / 2.0**64
    return -np.log(chance + 1e-300) / (ids / vocabulary) ** 2


def signatures(documents: list[np.ndarray], vocabulary: int) -> np.ndarray:
    """Two numbers a document, each the earliest time of its tokens; equal ones mean a shared token, rather a rare one."""
    starts = np.cumsum([0, *map(len, documents)])[:-1]
    return np.minimum.reduceat(_draws(vocabulary)[:, np.concatenate(documents)], starts, axis=1)


def tokenize(documents: DataFrame, definition: str, end_id: int, key: str, text: str) -> DataFrame:
    """``key``, ``first`` and ``second`` signature, and ``ids``: each text's token ids with ``end_id``, as :func:`narrow_ids`."""
    width = narrow_ids(definition)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(definition)
        vocabulary = max(tokenizer.tokenizer.get_vocab_size(), end_id + 1)
        release_memory()
        for batch in batches:
            _, offsets = text_bytes(batch.column(1))
            for begin, end in chunks(offsets, BATCH_BYTES):
                part = batch.slice(begin, end - begin)
                ids = [np.append(x, np.uint32(end_id)).astype(width) for x in tokenizer.encode_column(part.column(1))]
                first, second = signatures(ids, vocabulary)
                columns = [part.column(0), pa.array(first), pa.array(second), pa.array([x.tobytes() for x in ids], pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["key", "first", "second", "ids"])
            batch = part = ids = columns = None
            release_memory()

    kind = documents.schema[key].dataType.simpleString()
    return documents.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text")).mapInArrow(
        run, f"key {kind}, first double, second double, ids binary"
    )


class NeighbourIndex:
    """BM25 over the token ids of a shard's documents, with the used ones struck out."""

    def __init__(self, documents: list[np.ndarray], k1: float = 1.2, b: float = 0.75):
        n = len(documents)
        parts = [np.unique(ids, return_counts=True) for ids in documents]
        self.terms_of = np.cumsum([0, *(len(p[0]) for p in parts)])
        terms = np.concatenate([p[0] for p in parts])
        tf = np.concatenate([p[1].astype(np.float32) for p in parts])
        owner = np.repeat(np.arange(n, dtype=np.int32), np.diff(self.terms_of))
        length = np.array([len(ids) for ids in documents], np.float32)
        order = np.argsort(terms, kind="stable")
        _, self.place, self.df = np.unique(terms, return_inverse=True, return_counts=True)
        self.begins = np.cumsum(self.df) - self.df
        idf = np.log1p((n - self.df + 0.5) / (self.df + 0.5)).astype(np.float32)
        norm = k1 * (1 - b + b * length / length.mean())
        self.owner = owner[order]
        self.weight = np.repeat(idf, self.df) * (tf * np.float32(k1 + 1) / (tf + norm[owner]))[order]
        self.unused = np.ones(n, bool)

    def use(self, document: int) -> None:
        self.unused[document] = False

    def scores(self, document: int) -> np.ndarray:
        """BM25 of every document for all terms of one."""
        terms = self.place[self.terms_of[document] : self.terms_of[document + 1]]
        n = self.df[terms]
        postings = np.arange(n.sum()) + np.repeat(self.begins[terms] - (np.cumsum(n) - n), n)
        return np.bincount(self.owner[postings], self.weight[postings], len(self.unused))

    def neighbours(self, document: int) -> Iterator[int]:
        """Unused documents from the best match on; those that share no term come last, in order."""
        scores = np.where(self.unused, self.scores(document), -1)
        while (best := int(scores.argmax())) >= 0 and scores[best] >= 0:
            scores[best] = -1
            yield best


def fill_windows(documents: list[np.ndarray], size: int = WINDOW_TOKENS) -> Iterator[tuple[int, int, int, int, int]]:
    """Pieces as (document, start, length, sequence, offset); every token lies in one piece."""
    index, seeds = NeighbourIndex(documents), iter(range(len(documents)))
    sequence = offset = start = 0
    current, ranked = None, iter(())
    while True:
        if current is None:
            if offset:
                current = next(ranked, None)
            else:
                current = next((seed for seed in seeds if index.unused[seed]), None)
                ranked = index.neighbours(current)
            if current is None:
                return
            index.use(current)
            start = 0
        length = min(len(documents[current]) - start, size - offset)
        yield current, start, length, sequence, offset
        start, offset = start + length, offset + length
        if offset == size:
            sequence, offset = sequence + 1, 0
            ranked = index.neighbours(current)
        if start == len(documents[current]):
            current = None


def pack(
    documents: DataFrame, tokenizer_path: str, end_id: int = 2, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Per piece: ``key``, ``start``, ``length``, ``ids``, ``doc_tokens``, ``sequence_id`` and ``offset``.

    Joining the ``ids`` of a sequence by ``offset`` gives its tokens. Null and
    empty texts are single end tokens. Copies and repeated keys are documents like
    any others and are packed next to each other.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = file.read()
    width = narrow_ids(definition)
    folder = work_dir(documents.sparkSession, "packing-tokens")
    tokenize(documents, definition, end_id, key, text).write.parquet(folder)
    tokens = documents.sparkSession.read.parquet(folder)
    total = tokens.agg(F.sum(F.length("ids"))).first()[0] or 0
    tasks = total // np.dtype(width).itemsize // TASK_TOKENS + 1
    order = ["first", "second", F.xxhash64("key", "ids")]
    ordered = tokens.repartitionByRange(tasks, *order).sortWithinPartitions(*order).select(
        "key", "ids", F.spark_partition_id().cast("bigint").alias("task")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A process that tokenized before needs its words no more.
        word_tokenizer.cache_clear()
        release_memory()
        done, keys, held = 0, [], []

        def flush() -> pa.RecordBatch:
            nonlocal done, keys, held
            chosen, start, length, sequence, offset = (np.array(x, np.int64) for x in zip(*fill_windows(held), strict=True))
            ids = [held[d][s : s + n].astype("<u4").tobytes() for d, s, n in zip(chosen, start, length, strict=True)]
            columns = [
                pa.concat_arrays(keys).take(pa.array(chosen)), start, length, pa.array(ids, pa.binary()), np.array([zlib.crc32(x) for x in ids]),
                np.array([len(held[d]) for d in chosen]), (task << 32) + done + sequence, offset,
            ]
            done, keys, held = done + int(sequence[-1]) + 1, [], []
            return pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c, pa.int64()) for c in columns], names)

        size = 0
        for batch in batches:
            task = batch.column(2)[0].as_py() if batch.num_rows else 0
            first = 0
            for row, ids in enumerate(batch.column(1)):
                held.append(np.frombuffer(ids.as_py(), width))
                size += len(held[-1])
                if size >= SHARD_TOKENS:
                    keys.append(batch.column(0).slice(first, row + 1 - first))
                    yield flush()
                    first, size = row + 1, 0
            keys.append(batch.column(0).slice(first))
        if held:
            yield flush()

    names = ["key", "start", "length", "ids", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    kinds = [tokens.schema["key"].dataType.simpleString(), "bigint", "bigint", "binary", *["bigint"] * 4]
    packed = ordered.mapInArrow(run, ", ".join(f"{n} {k}" for n, k in zip(names, kinds, strict=True)))
    return packed.withColumnRenamed("key", key)
