"""Benchmark passages in training documents, found through a positional inverted index.

The index is partitioned by document: a segment covers about a megabyte of
text and lists, for every term, the positions it occurs at. Benchmark items
are cut into windows of consecutive words. Within a segment, a window starts
from the posting list of its rarest term and intersects it with the others,
shifted by their distance in the window, so most windows end at a term that
the segment lacks. No posting ever leaves the task that made it, and the
index can be stored as it is to be searched again.

Benchmark items travel to the data in blocks of bounded size; each block is
one more pass over the segments of the same stage.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmlake.llm.text import ALPHANUMERIC, chunks, hash_words, release_memory, text_bytes, with_row_key

WINDOW_WORDS = 10
BLOCK_ITEMS = 20_000

FOUND = pa.list_(
    pa.struct([("item", pa.string()), ("start", pa.int64()), ("length", pa.int64()), ("exact", pa.bool_())])
)
FOUND_TYPE = "array<struct<item:string,start:bigint,length:bigint,exact:boolean>>"
SUMMARY_TYPE = "n_words bigint, n_hit bigint, items array<string>, items_sha256 string, near_items array<string>"
SEGMENT_TYPE = f"first array<bigint>, terms binary, counts binary, positions binary, found {FOUND_TYPE}"

Step = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


class Block(NamedTuple):
    """Windows of some items: ``words[i, :length[i]]`` are indexes into the sorted ``terms``."""

    items: list[str]
    terms: np.ndarray
    words: np.ndarray
    length: np.ndarray
    item: np.ndarray


def cut_windows(ids: list[str], texts: list[str], size: int = WINDOW_WORDS) -> Block:
    """Every run of ``size`` words of each text; a shorter text is one window, an empty one none."""
    data, offsets = text_bytes(pa.array(texts, pa.string()))
    words = hash_words(data, offsets, ALPHANUMERIC)
    terms, codes = np.unique(words.hashes, return_inverse=True)
    n = np.diff(words.first)
    windows = np.where(n == 0, 0, np.maximum(n - size + 1, 1))
    item = np.repeat(np.arange(len(texts)), windows)
    start = words.first[:-1][item] + np.arange(len(item)) - np.repeat(np.cumsum(windows) - windows, windows)
    length = np.minimum(n[item], size)
    inside = np.arange(size) < length[:, None]
    matrix = np.full((len(item), size), -1)
    matrix[inside] = codes[(start[:, None] + np.arange(size))[inside]]
    return Block(ids, terms, matrix, length, item)


def _index_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Index segments of batches of keys and texts."""
    release_memory()
    for batch in batches:
        data, offsets = text_bytes(batch.column(1))
        for begin, end in chunks(offsets):
            own = offsets[begin : end + 1]
            words = hash_words(data[own[0] : own[-1]], own - own[0], ALPHANUMERIC)
            positions = np.argsort(words.hashes, kind="stable").astype(np.int32)
            terms, counts = np.unique(words.hashes, return_counts=True)
            lists = [batch.column(0).slice(begin, end - begin), pa.array(words.first, pa.int64())]
            wrapped = [pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x) for x in lists]
            binary = [pa.array([x.tobytes()], pa.binary()) for x in (terms, counts.astype(np.int32), positions)]
            yield pa.RecordBatch.from_arrays(
                [*wrapped, *binary, pa.array([[]], FOUND)], ["keys", "first", "terms", "counts", "positions", "found"]
            )
    batch = data = None
    release_memory()


def _keyed_texts(documents: DataFrame, key: str, text: str) -> tuple[DataFrame, str]:
    """Keys and texts of documents, and the columns of their index."""
    rows = documents.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    return rows, f"keys array<{rows.schema['key'].dataType.simpleString()}>, {SEGMENT_TYPE}"


def build_index(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Index segments: ``keys`` of the documents and the posting lists of their words.

    Words are runs of ASCII letters and digits and non-ASCII characters, with A
    to Z lower-cased. Document ``i`` of a segment owns the positions from
    ``first[i]`` to ``first[i + 1]``.
    """
    rows, columns = _keyed_texts(documents, key, text)
    return rows.mapInArrow(_index_texts, columns)


def _intersect(
    block: Block, terms: np.ndarray, counts: np.ndarray, positions: np.ndarray, first: np.ndarray, reach: int
) -> tuple[np.ndarray, np.ndarray]:
    """Windows that occur in a segment and where: exactly, or with every word within ``reach`` of the rarest."""
    none = np.zeros(0, np.int64), np.zeros(0, np.int64)
    if not len(terms) or not len(block.terms):
        return none
    at = np.minimum(np.searchsorted(terms, block.terms), len(terms) - 1)
    frequency = np.append(np.where(terms[at] == block.terms, counts[at], 0), np.iinfo(np.int32).max)
    alive = np.flatnonzero(frequency[block.words].min(axis=1) > 0)
    if not len(alive):
        return none
    rarest_first = np.argsort(frequency[block.words[alive]], axis=1, kind="stable")
    begins = np.cumsum(counts, dtype=np.int64) - counts
    # One sorted list of (term, position) answers whether a term stands at a position.
    width = len(positions) + 2 * reach + WINDOW_WORDS
    postings = np.repeat(np.arange(len(terms)), counts) * width + positions
    code = at[block.words[alive, rarest_first[:, 0]]]
    row = np.repeat(np.arange(len(alive)), counts[code])
    anchor = positions[np.arange(len(row)) - np.repeat(np.cumsum(counts[code]) - counts[code], counts[code]) + begins[code][row]]
    anchor = anchor.astype(np.int64)
    start = anchor - rarest_first[row, 0]
    document = np.searchsorted(first, anchor, side="right")
    fits = (start >= first[document - 1]) & (start + block.length[alive[row]] <= first[document]) if not reach else slice(None)
    row, anchor, start, document = row[fits], anchor[fits], start[fits], document[fits]
    for turn in range(1, block.words.shape[1]):
        offset = rarest_first[row, turn]
        term = block.words[alive[row], offset]
        if reach:
            low, high = np.maximum(anchor - reach, first[document - 1]), np.minimum(anchor + reach, first[document] - 1)
        else:
            low = high = start + offset
        wanted = at[term] * width
        place = np.searchsorted(postings, wanted + low)
        found = (term < 0) | (postings[np.minimum(place, len(postings) - 1)] <= wanted + high) & (place < len(postings))
        row, anchor, start, document = row[found], anchor[found], start[found], document[found]
    return alive[row], anchor if reach else start


def _searching(block: Block, reach: int) -> Step:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1)
                first = row.column("first").flatten().to_numpy()
                read = lambda name, kind: np.frombuffer(row.column(name)[0].as_buffer(), kind)
                lists = read("terms", np.uint64), read("counts", np.int32), read("positions", np.int32), first
                found = row.column("found")[0].as_py()
                for near in (0, reach) if reach else (0,):
                    windows, places = _intersect(block, *lists, near)
                    items, lengths = block.item[windows], np.full(len(windows), 1) if near else block.length[windows]
                    found += [
                        {"item": block.items[item], "start": place, "length": length, "exact": not near}
                        for item, place, length in zip(items.tolist(), places.tolist(), lengths.tolist(), strict=True)
                    ]
                columns = [pa.array([found], FOUND) if name == "found" else row.column(name) for name in row.schema.names]
                yield pa.RecordBatch.from_arrays(columns, row.schema.names)

    return run


def search(index: DataFrame, block: Block, reach: int = 0) -> DataFrame:
    """Add the occurrences of a block's windows to the ``found`` lists of the index.

    Exact occurrences name the first word and the length. With ``reach``,
    places where all words of a window lie within that many words of its rarest
    one are added too, as spans of that one word.
    """
    return index.mapInArrow(_searching(block, reach), index.schema)


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(len(batch)):
            keys, first = batch.column("keys")[i].values, batch.column("first")[i].values.to_numpy()
            found = batch.column("found")[i].as_py()
            edges, items, near = np.zeros(first[-1] + 1, np.int64), [set() for _ in keys], [set() for _ in keys]
            for match in found:
                document = int(np.searchsorted(first, match["start"], side="right")) - 1
                (items if match["exact"] else near)[document].add(match["item"])
                if match["exact"]:
                    edges[match["start"]] += 1
                    edges[match["start"] + match["length"]] -= 1
            hits = np.append(0, np.cumsum(np.cumsum(edges[:-1]) > 0))[first]
            digests = [hashlib.sha256(",".join(sorted(x)).encode()).hexdigest() for x in items]
            yield pa.RecordBatch.from_arrays(
                [
                    keys, pa.array(np.diff(first), pa.int64()), pa.array(np.diff(hits), pa.int64()),
                    pa.array([sorted(x) for x in items], pa.list_(pa.string())), pa.array(digests),
                    pa.array([sorted(x) for x in near], pa.list_(pa.string())),
                ],
                ["key", "n_words", "n_hit", "items", "items_sha256", "near_items"],
            )


def summarise(index: DataFrame, key: str = "doc_id") -> DataFrame:
    """Per document of a searched index: its words, the words hit, the items found and the spans."""
    kind = index.schema["keys"].dataType.elementType.simpleString()
    return index.mapInArrow(_summaries, f"key {kind}, {SUMMARY_TYPE}").withColumnRenamed("key", key)


def item_blocks(benchmark: DataFrame, item: str, text: str, size: int = BLOCK_ITEMS) -> Iterator[Block]:
    """The benchmark in blocks of at most ``size`` items, read one at a time; items without an id or text are left out."""
    ids, texts = [], []
    rows = benchmark.select(F.col(item).cast("string"), F.col(text).cast("string")).dropna().distinct()
    for name, content in rows.toLocalIterator():
        ids.append(name)
        texts.append(content)
        if len(ids) == size:
            yield cut_windows(ids, texts)
            ids, texts = [], []
    if ids:
        yield cut_windows(ids, texts)


def _then(first: Step | None, second: Step) -> Step:
    """Both steps in one process, batch by batch."""
    return (lambda batches: second(first(batches))) if first else second


def find_benchmark(
    documents: DataFrame,
    benchmark: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    item: str = "item_id",
    item_text: str = "text",
    reach: int = 0,
) -> DataFrame:
    """Per document: ``n_words``, ``n_hit`` words inside benchmark windows, and the ``items`` they belong to.

    Null and empty documents have no words. Repeated documents are searched
    each; repeated items with one id count once. An empty benchmark hits nothing.
    """
    rows, columns = _keyed_texts(documents, key, text)
    # One Python worker builds, searches and sums up a segment; only each further block takes another.
    step = _index_texts
    for i, block in enumerate(item_blocks(benchmark, item, item_text)):
        if i:
            rows, step = rows.mapInArrow(step, columns), None
        step = _then(step, _searching(block, reach))
    kind = documents.schema[key].dataType.simpleString()
    return rows.mapInArrow(_then(step, _summaries), f"key {kind}, {SUMMARY_TYPE}").withColumnRenamed("key", key)


def remove_contaminated(documents: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents, with all their columns, that hold no benchmark window."""
    rows, row = with_row_key(documents, key, text)
    hit = find_benchmark(rows, benchmark, row, text).where("n_hit > 0").select(row).distinct()
    return rows.join(hit, row, "left_anti").select(documents.columns)
