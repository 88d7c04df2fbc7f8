"""Spelling variants: words that differ from a more frequent one by a single letter.

Two words differ by one inserted, deleted or replaced letter exactly if their
common prefix and common suffix together reach the length of the longer word less
one. Words are laid out as padded matrices of code points, so prefixes and
suffixes of whole blocks of pairs are measured at once.

To find the pairs without comparing all words, the place of the edit is limited to
one segment of the longer word: the words then agree on everything before and
behind it. Each word is sent once for every segment, to the block of words with
the same rest. A block's words differ in a few letters only, which keeps it small
however large the vocabulary is.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmlake.session import ensure_checkpoint_dir

# Letters a to z and U+00C0 to U+00FF in UTF-8.
LETTERS = re.compile(rb"(?:[a-z]|\xC3[\x80-\xBF])+")
# One in so many words of a document loses a letter.
SLIP_RATE = 97
SEGMENT_LETTERS = 2
MOST_SEGMENTS = 8
HELD_WORDS = 300_000
TILE_LETTERS = 4 << 20


def _with_slip(word: bytes, place: int) -> bytes:
    letters = word.decode()
    place %= len(letters)
    return (letters[:place] + letters[place + 1 :]).encode()


def count_words(documents: DataFrame, key: str = "doc_id", text: str = "text", slips: int = SLIP_RATE, least_length: int = 5) -> DataFrame:
    """``word`` and ``n``, its occurrences over all documents, for words of at least ``least_length`` letters.

    Words are runs of Latin letters with A to Z in lower case. In one of ``slips``
    pairs of document and word, chosen by a checksum, the word loses a letter
    wherever the document has it, so that misspelt forms with a known origin are
    among the words. A null text has no words; a null key counts as empty.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[bytes] = Counter()

        def flush() -> pa.RecordBatch:
            words = [word for word in held if len(word) >= least_length and len(word.decode()) >= least_length]
            columns = [pa.array([w.decode() for w in words], pa.string()), pa.array([held[w] for w in words], pa.int64())]
            held.clear()
            return pa.RecordBatch.from_arrays(columns, ["word", "n"])

        for batch in batches:
            for name, content in zip(batch.column(0), batch.column(1), strict=True):
                start = zlib.crc32(f"{name.as_py() or ''}:".encode())
                for word, n in Counter(LETTERS.findall((content.as_py() or "").encode().lower())).items():
                    check = zlib.crc32(word, start)
                    held[word if check % slips else _with_slip(word, check)] += n
                if len(held) > HELD_WORDS:
                    yield flush()
        yield flush()

    counted = documents.select(F.col(key).cast("string"), F.col(text).cast("string")).mapInArrow(run, "word string, n bigint")
    return counted.groupBy("word").agg(F.sum("n").alias("n"))


def _blocks(words: DataFrame) -> DataFrame:
    """Each word once for every segment that may hold an edit, as the longer word of a pair or as the shorter one."""
    length = F.length("word")

    def segments(longer: Column, missing: int) -> Column:
        step = F.greatest(F.lit(SEGMENT_LETTERS), F.ceil(longer / MOST_SEGMENTS).cast("int"))
        rest = lambda at: F.xxhash64(
            longer, at, F.substring("word", F.lit(1), at), F.substring("word", at + step + 1 - missing, length)
        )
        return F.transform(
            F.sequence(F.lit(0), longer - 1, step),
            lambda at: F.struct(longer.alias("longer"), rest(at).alias("rest"), at.alias("begin"), (at + step).alias("end")),
        )

    return words.select("word", "n", F.inline(F.concat(segments(length, 0), segments(length + 1, 1))))


def _matrix(words: np.ndarray) -> np.ndarray:
    return words.view(np.uint32).reshape(len(words), -1)


def _common(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Letters that rows of two matrices share from the left on; rows differ somewhere."""
    return (left != right).argmax(1)


def compare_blocks(words: np.ndarray, block: np.ndarray, longer: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Pairs of rows, as two columns, whose words are one edit apart; rows of a block are neighbours.

    A pair counts only in the block of the segment with its first difference.
    """
    lengths = np.char.str_len(words)
    forward, backward = _matrix(words), _matrix(np.array([w[::-1] for w in words.tolist()], words.dtype))
    pairs = [np.zeros((0, 2), np.int64)]
    tile = max(1, TILE_LETTERS // forward.shape[1])
    left = np.arange(len(words))
    for shift in range(1, len(words)):
        left = left[left < len(words) - shift]
        left = left[block[left] == block[left + shift]]
        if not len(left):
            break
        for cut in range(0, len(left), tile):
            a = left[cut : cut + tile]
            b = a + shift
            prefix, suffix = _common(forward[a], forward[b]), _common(backward[a], backward[b])
            near = (np.maximum(lengths[a], lengths[b]) == longer[a]) & (prefix + suffix >= longer[a] - 1)
            near &= (begin[a] <= prefix) & (prefix < end[a])
            pairs.append(np.column_stack([a[near], b[near]]))
    return np.concatenate(pairs)


def _summary(rows: pa.Table) -> pa.RecordBatch:
    """Per word of some blocks: how many near words it has there, and the most frequent of them."""
    column = lambda name: rows.column(name).to_numpy()
    words = np.array(rows.column("word").to_pylist(), str)
    pairs = compare_blocks(words, column("rest"), column("longer"), column("begin"), column("end"))
    word, other = np.concatenate([pairs, pairs[:, ::-1]]).T
    _, rank = np.unique(words, return_inverse=True)
    n = column("n")
    order = np.lexsort((rank[other], -n[other], rank[word]))
    word, other = word[order], other[order]
    first = np.flatnonzero(np.append(True, np.diff(rank[word]) != 0)[: len(word)])
    count = np.diff(np.append(first, len(word)))
    return pa.RecordBatch.from_arrays(
        [pa.array(words[word[first]].tolist(), pa.string()), pa.array(count), pa.array(n[other[first]]), pa.array(words[other[first]].tolist(), pa.string())],
        ["word", "n_near", "form_n", "form"],
    )


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``n``, ``n_near`` (words one edit away), and ``form`` with its ``form_n``: the most frequent of those.

    Of equally frequent near words the first by code point is taken. ``words`` holds
    each word once, with ``n``. Words without near ones have 0 and nulls.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            rest = batch.column("rest").to_numpy()
            # The last block of a batch may go on in the next one.
            last = int(np.flatnonzero(rest != rest[-1])[-1]) + 1 if (rest != rest[-1]).any() else 0
            if last or (held and held[-1].column("rest")[-1].as_py() != rest[0]):
                yield _summary(pa.Table.from_batches([*held, batch.slice(0, last)]))
                held = []
            held.append(batch.slice(last))
        if held:
            yield _summary(pa.Table.from_batches(held))

    blocks = _blocks(words).repartition("rest").sortWithinPartitions("longer", "rest")
    found = blocks.mapInArrow(run, "word string, n_near bigint, form_n bigint, form string")
    none = words.select("word", F.lit(0).cast("bigint").alias("n_near"), F.lit(None).cast("bigint").alias("form_n"), F.lit(None).cast("string").alias("form"), "n")
    best = F.min(F.when(F.col("form").isNotNull(), F.struct(-F.col("form_n"), "form")))
    return (
        found.withColumn("n", F.lit(None).cast("bigint"))
        .unionByName(none)
        .groupBy("word")
        .agg(F.max("n").alias("n"), F.sum("n_near").alias("n_near"), best.alias("_best"))
        .select("word", "n", "n_near", F.col("_best.form").alias("form"), (-F.col("_best.col1")).alias("form_n"))
    )


def follow(links: DataFrame, start: str, to: str, end: str) -> DataFrame:
    """``start`` and ``end``: where following ``to`` from word to word ends. Links must not form a circle.

    Every round doubles the distance covered, and words that have arrived take no
    part in later ones.
    """
    ensure_checkpoint_dir(links.sparkSession)
    links = links.select(F.col(start).alias("_from"), F.col(to).alias("_to"), F.lit(True).alias("_open")).checkpoint()
    while not links.where("_open").isEmpty():
        ahead = links.select(F.col("_from").alias("_to"), F.col("_to").alias("_next"), F.col("_open").alias("_more"))
        moved = links.where("_open").join(ahead, "_to", "left").select(
            "_from", F.coalesce("_next", "_to").alias("_to"), F.coalesce("_more", F.lit(False)).alias("_open")
        )
        links = links.where("not _open").unionByName(moved).checkpoint()
    return links.select(F.col("_from").alias(start), F.col("_to").alias(end))


def group_variants(words: DataFrame, dominance: int = 2) -> DataFrame:
    """``word``, its ``form``, the ``root`` of its group, ``n``, ``n_near`` and ``form_n``.

    A word is a variant of its most frequent near word if that one occurs at least
    ``dominance`` times as often, which must be more than once; otherwise its
    ``form`` is null. Following the forms leads to the root, which a word without a
    form is itself.
    """
    ensure_checkpoint_dir(words.sparkSession)
    near = near_words(words.checkpoint())
    variant = F.col("form_n") >= dominance * F.col("n")
    near = near.withColumn("form", F.when(variant, F.col("form"))).withColumn("form_n", F.when(variant, F.col("form_n"))).checkpoint()
    roots = follow(near.where("form is not null"), "word", "form", "root")
    return near.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
