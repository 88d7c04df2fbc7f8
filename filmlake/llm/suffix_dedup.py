"""Removal of long byte strings that an earlier document already holds.

Suffixes are ordered only as far as the threshold: two suffixes that agree in
their first 50 bytes are a repeat, whatever follows. The order is built by
radix passes over digits of decreasing weight, and after each pass only groups
with suffixes of several documents go on.

1. The first digit of a suffix is an anchor: of all short grams in its first 50
   bytes, the one with the smallest hash. Neighbouring suffixes mostly share
   their anchor, so one entry stands for a run of about 17 suffixes. Anchors that
   one document alone has end here, and with them most of the text.
2. The second digit is the rest of the 50 bytes. It is dealt out by anchor, and
   equal groups are exactly the repeated windows; every member but that of the
   smallest key is removed.

Exact copies of a text share everything with each other. They are recognised by
their text alone, and only the first of them takes part in the comparison.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmlake.llm.lists import PACKED, gather_lists, pack_lists
from filmlake.llm.text import chunks, mix, powers, prefix_sums, release_memory, span_hashes, text_bytes

WINDOW_BYTES = 50
GRAM_BYTES = 16
CHUNK_BYTES = 2 << 20
NO_KEY = np.iinfo(np.int64).max


class Runs(NamedTuple):
    """Runs of window starts ``begin`` to ``end`` (included) with one anchor, in the text ``document``."""

    anchor: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    document: np.ndarray


def _sliding_argmin(values: np.ndarray, width: int) -> np.ndarray:
    """For every full window of ``width`` values, the place of its first smallest one."""
    best, covered = np.arange(len(values), dtype=np.int32), 1
    while covered < width:
        step = min(covered, width - covered)
        left, right = best[:-step], best[step:]
        best = np.where(values[left] <= values[right], left, right)
        covered += step
    return best


def anchor_runs(sums: np.ndarray, offsets: np.ndarray) -> Runs:
    """Anchored runs of all windows that lie inside one text."""
    n = len(sums) - 1
    if n < WINDOW_BYTES:
        return Runs(*[np.zeros(0, np.int64)] * 4)
    grams = mix((sums[GRAM_BYTES:] - sums[:-GRAM_BYTES]) * powers(n + 1, -1)[: n + 1 - GRAM_BYTES])
    anchors = _sliding_argmin(grams, WINDOW_BYTES - GRAM_BYTES + 1)
    sizes = np.diff(offsets)
    document = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)[: len(anchors)]
    inside = np.arange(len(anchors)) + WINDOW_BYTES <= offsets[1:][document]
    starts = np.flatnonzero(inside)
    if not len(starts):
        return Runs(*[np.zeros(0, np.int64)] * 4)
    anchors, document = anchors[starts], document[starts]
    new = np.flatnonzero(np.append(True, (np.diff(anchors) != 0) | (np.diff(document) != 0)))
    return Runs(grams[anchors[new]], starts[new], starts[np.append(new[1:], len(starts)) - 1], document[new])


def _groups(codes: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each distinct code with the places of its members."""
    order = np.argsort(codes, kind="stable")
    cuts = np.flatnonzero(np.append(True, np.diff(codes[order]) != 0)) if len(codes) else []
    for begin, end in zip(cuts, np.append(cuts[1:], len(codes)).astype(int) if len(codes) else [], strict=True):
        yield int(codes[order[begin]]), order[begin:end]


def _first_of_equal(digests: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which rows have the smallest key among the rows with their digest."""
    order = np.lexsort((keys, digests))
    first = np.append(True, digests[order][1:] != digests[order][:-1])
    out = np.zeros(len(keys), bool)
    out[order[first]] = True
    return out


def _join_runs(rows: np.ndarray) -> np.ndarray:
    """Sorted rows of key, digest, begin and count, with runs that continue each other as one."""
    if not len(rows):
        return rows
    rows = rows[np.lexsort(rows[:, 2::-1].T)]
    goes_on = (rows[1:, :2] == rows[:-1, :2]).all(axis=1) & (rows[1:, 2] == rows[:-1, 2] + rows[:-1, 3])
    new = np.flatnonzero(np.append(True, ~goes_on))
    return np.column_stack([rows[new, :3], np.add.reduceat(rows[:, 3], new)])


def _squeeze(numbers: np.ndarray) -> bytes:
    """Compressed 64-bit numbers, their bytes sorted by weight: most are small and neighbours are alike."""
    planes = np.ascontiguousarray(numbers, "<i8").reshape(-1, 1).view(np.uint8).T
    return zstandard.ZstdCompressor(level=1).compress(planes.tobytes())


def _unsqueeze(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).view("<i8").ravel()


def _compress_texts(texts: DataFrame) -> DataFrame:
    """``text`` as compressed bytes, for rows that cross a shuffle."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compress = zstandard.ZstdCompressor(level=3).compress
        for batch in batches:
            place = batch.schema.get_field_index("text")
            packed = pa.array([compress(text.as_buffer()) for text in batch.column(place)], pa.binary())
            yield batch.set_column(place, "text", packed)

    kinds = {f.name: f.dataType.simpleString() for f in texts.schema.fields} | {"text": "binary"}
    return texts.mapInArrow(run, ", ".join(f"{name} {kind}" for name, kind in kinds.items()))


def _decompress_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches of :func:`_compress_texts` with their texts as before, in slices of a bounded size."""
    decompress = zstandard.ZstdDecompressor().decompress
    for batch in batches:
        place, packed = batch.schema.get_field_index("text"), batch.column("text")
        sizes = [zstandard.frame_content_size(text.as_buffer()) for text in packed]
        for begin, end in chunks(np.append(0, np.cumsum(sizes, dtype=np.int64)), CHUNK_BYTES):
            part = pa.array([decompress(text.as_buffer()) for text in packed[begin:end]], pa.large_binary())
            yield batch.slice(begin, end - begin).set_column(place, "text", part.cast(pa.large_string()))


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Slices of batches with the bytes and offsets of their ``text`` column."""
    release_memory()
    for batch in batches:
        data, offsets = text_bytes(batch.column("text"))
        for begin, end in chunks(offsets, CHUNK_BYTES):
            own = offsets[begin : end + 1]
            yield batch.slice(begin, end - begin), data[own[0] : own[-1]], own - own[0]
    batch = data = None
    release_memory()


def _shared_anchors(texts: DataFrame, buckets: int) -> DataFrame:
    """First pass. Per document key: ``anchors`` that another key has too, as 32-bit hashes.

    Bucket and 32 bits of the hash tell anchors apart. A chance agreement only
    sends one more run on to the second pass, which compares whole windows.
    """

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data, offsets in _parts(batches):
            keys, digests = part.column("id").to_numpy(), part.column("digest").to_numpy()
            runs = anchor_runs(prefix_sums(data), offsets)
            own = np.flatnonzero(_first_of_equal(digests, keys)[runs.document])
            anchors, ids = runs.anchor[own], keys[runs.document[own]]
            rows = []
            for bucket, members in _groups(((anchors >> np.uint64(40)) % np.uint64(buckets)).astype(np.int64)):
                ordered, counts = np.unique(ids[members], return_counts=True)
                members = members[np.argsort(ids[members], kind="stable")]
                rows.append((bucket, ordered.tobytes(), counts.astype(np.int32).tobytes(), anchors[members].astype(np.uint32).tobytes()))
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, row, strict=True)) for row in rows], schema)

    def meet(table: pa.Table) -> pa.Table:
        release_memory()
        read = lambda name, kind: np.concatenate([np.frombuffer(x, kind) for x in table.column(name).to_pylist()])
        ids = np.repeat(read("ids", np.int64), read("counts", np.int32))
        anchors = read("anchors", np.uint32)
        order = np.lexsort((ids, anchors))
        ids, anchors = ids[order], anchors[order]
        first = np.append(0, np.flatnonzero(anchors[1:] != anchors[:-1]) + 1)
        last = np.append(first[1:], len(anchors)) - 1
        shared = np.repeat(ids[first] != ids[last], last - first + 1)
        ids, anchors = ids[shared], anchors[shared]
        return pack_lists(ids, anchors, buckets)

    schema = pa.schema([("bucket", pa.int64()), ("ids", pa.binary()), ("counts", pa.binary()), ("anchors", pa.binary())])
    dealt = texts.select("id", "digest", "text").mapInArrow(deal, "bucket bigint, ids binary, counts binary, anchors binary")
    return gather_lists(dealt.groupBy("bucket").applyInArrow(meet, PACKED), "id", "anchors", 4)


def _later_windows(texts: list[bytes], sent: list[int], sizes: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Run, first step and count of neighbouring windows that a smaller key has too.

    ``texts[i]`` holds the next ``sent[i]`` runs; run ``r`` has ``sizes[r]`` windows and belongs to the key ``ids[r]``.
    """
    decompress, windows, first = zstandard.ZstdDecompressor().decompress, [], 0
    for text, count in zip(texts, sent, strict=True):
        own = np.repeat(np.arange(count), sizes[first : first + count])
        start = np.arange(len(own)) + own * (WINDOW_BYTES - 1)
        windows.append(span_hashes(prefix_sums(np.frombuffer(decompress(text), np.uint8)), start, start + WINDOW_BYTES))
        first += count
    windows = np.concatenate(windows)
    run = np.repeat(np.arange(len(ids), dtype=np.int32), sizes)
    keys = ids[run]
    order = np.lexsort((keys, windows))
    windows, keys = windows[order], keys[order]
    first = np.append(0, np.flatnonzero(windows[1:] != windows[:-1]) + 1)
    del windows
    later = np.zeros(len(run), bool)
    later[order] = keys > np.repeat(keys[first], np.diff(np.append(first, len(order))))
    del order, keys
    later = np.flatnonzero(later)
    new = np.flatnonzero(np.append(True, (np.diff(later) != 1) | (np.diff(run[later]) != 0)))[: len(later)]
    owner = run[later[new]]
    return owner, later[new] - (np.cumsum(sizes) - sizes)[owner], np.diff(np.append(new, len(later)))


def _covered_windows(texts: DataFrame, shared: DataFrame, buckets: int) -> DataFrame:
    """Second pass. Per document key: ``covered`` runs of window starts that a smaller key has too."""
    names = ["ids", "digests", "begins", "sizes", "text", "again", "known"]
    schema = pa.schema([("bucket", pa.int64()), ("counts", pa.int64()), *[(name, pa.binary()) for name in names]])

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compress = zstandard.ZstdCompressor(level=3).compress
        for part, data, offsets in _parts(_decompress_texts(batches)):
            keys, digests = part.column("id").to_numpy(), part.column("digest").to_numpy()
            sums = prefix_sums(data)
            runs = anchor_runs(sums, offsets)
            lists = [np.frombuffer(x, np.uint32) for x in part.column("anchors").to_pylist()]
            place = lambda document, anchor: document.astype(np.uint64) << np.uint64(32) | anchor & np.uint64(0xFFFFFFFF)
            wanted = place(np.repeat(np.arange(len(lists)), [len(a) for a in lists]), np.concatenate(lists).astype(np.uint64))
            original = [d not in (known or ()) for d, known in zip(digests.tolist(), part.column("copies").to_pylist(), strict=True)]
            own = np.isin(place(runs.document, runs.anchor), wanted) & (np.array(original) & _first_of_equal(digests, keys))[runs.document]
            anchor, begin, end, document = (x[own] for x in runs)
            # Of runs that are equal as a whole, one of the smallest key speaks for all of this task.
            content = span_hashes(sums, begin, end + WINDOW_BYTES)
            speaks = _first_of_equal(content, keys[document])
            _, group = np.unique(content, return_inverse=True)
            speaker = np.zeros(len(content), np.int64)
            speaker[group[speaks]] = np.flatnonzero(speaks)
            speaker = speaker[group]
            known = keys[document] > keys[document[speaker]]
            at, size = begin - offsets[document], end - begin + 1
            rows = []
            for bucket, members in _groups((anchor % np.uint64(buckets)).astype(np.int64)):
                send, done = members[speaks[members]], members[known[members]]
                # Further places of the smallest key share its fate; those of a periodic stretch follow each other.
                same = members[~speaks[members] & ~known[members]]
                same = same[np.argsort(speaker[same], kind="stable")]
                a, b = same[:-1], same[1:]
                goes_on = (speaker[a] == speaker[b]) & (document[a] == document[b]) & (at[a] + size[a] == at[b])
                new = np.flatnonzero(np.append(True, ~goes_on))[: len(same)]
                times, same = np.diff(np.append(new, len(same))), same[new]
                pieces = b"".join(data[b : e + WINDOW_BYTES].tobytes() for b, e in zip(begin[send], end[send], strict=True))
                rows.append({
                    "bucket": bucket,
                    "counts": len(send),
                    "ids": _squeeze(keys[document[send]]), "digests": _squeeze(digests[document[send]]),
                    "begins": _squeeze(at[send]), "sizes": _squeeze(size[send]),
                    "text": compress(pieces),
                    "again": _squeeze(np.column_stack([np.searchsorted(send, speaker[same]), digests[document[same]], at[same], times])),
                    "known": _squeeze(_join_runs(
                        np.column_stack([keys[document[done]], digests[document[done]], at[done], size[done]]).astype(np.int64)
                    )),
                })
            yield pa.RecordBatch.from_pylist(rows, schema)

    def meet(table: pa.Table) -> pa.Table:
        release_memory()
        read = lambda name: np.concatenate([_unsqueeze(x) for x in table.column(name).to_pylist()])
        ids, digests, begins, sizes = map(read, ("ids", "digests", "begins", "sizes"))
        covered = [read("known").reshape(-1, 4)]
        if len(ids):
            sent = table.column("counts").to_pylist()
            owner, step, count = _later_windows(table.column("text").to_pylist(), sent, sizes, ids)
            # All places of each run: its own and the further ones of its key.
            again = [_unsqueeze(x).reshape(-1, 4) for x in table.column("again").to_pylist()]
            base = np.repeat(np.cumsum(sent) - sent, [len(x) for x in again])
            again = np.concatenate(again)
            same, times = again[:, 0] + base, again[:, 3]
            nth = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
            places = np.concatenate([np.arange(len(ids)), np.repeat(same, times)])
            digests = np.append(digests, np.repeat(again[:, 1], times))
            begins = np.append(begins, np.repeat(again[:, 2], times) + nth * np.repeat(sizes[same], times))
            order, n = np.argsort(places, kind="stable"), np.bincount(places, minlength=len(ids))
            found = np.repeat(np.arange(len(owner)), n[owner])
            nth = np.arange(len(found)) - np.repeat(np.cumsum(n[owner]) - n[owner], n[owner])
            place = order[(np.cumsum(n) - n)[owner[found]] + nth]
            covered.append(np.column_stack([ids[owner[found]], digests[place], begins[place] + step[found], count[found]]))
        rows = _join_runs(np.concatenate(covered))
        return pack_lists(rows[:, 0], rows[:, 1:], buckets)

    # All columns of the texts go along, so that this join and the last one read the same shuffle.
    dealt = texts.join(shared, "id").mapInArrow(deal, "bucket bigint, counts bigint, " + ", ".join(f"{name} binary" for name in names))
    return gather_lists(dealt.groupBy("bucket").applyInArrow(meet, PACKED), "id", "covered", 24)


def removed_spans(length: int, starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Disjoint (begin, end) byte spans that windows at runs of starts cover in a text of ``length`` bytes."""
    edges = np.zeros(length + 1, np.int32)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + counts + WINDOW_BYTES - 1, -1)
    covered = np.concatenate([[0], np.cumsum(edges[:-1]) > 0, [0]])
    return np.flatnonzero(np.diff(covered)).reshape(-1, 2)


def whole_characters(data: bytes, spans: np.ndarray) -> list[tuple[int, int]]:
    """The spans without characters that they cover in part only."""
    out = []
    for begin, end in spans.tolist():
        while begin < end and data[begin] & 0xC0 == 0x80:
            begin += 1
        while end > begin and end < len(data) and data[end] & 0xC0 == 0x80:
            end -= 1
        out.append((begin, end))
    return out


def _without(data: bytes, spans: list[tuple[int, int]]) -> bytes:
    edges = [0, *(edge for span in spans for edge in span), len(data)]
    return b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))


def remove_repeats(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """All columns, with ``text`` as it remains, and what was removed from it.

    A byte goes if a 50-byte string covering it also starts in a document with a
    smaller integer ``key``; strings are compared in the input, never across
    documents. New columns: ``n_bytes``, ``n_removed``, ``n_spans``, ``spans``
    (begin and end in the original bytes) and ``kept_sha256`` of the remaining
    bytes. The text itself keeps characters that are covered in part.

    Null and empty texts count as empty and lose nothing; a null text stays
    null. A null key ranks after all others. Rows with equal keys never cause
    removals in each other. Columns named like a new one are replaced.
    """
    spark = documents.sparkSession
    new = ["n_bytes", "n_removed", "n_spans", "spans", "kept_sha256"]
    documents = documents.drop(*new)
    content = F.coalesce(F.col(text).cast("string"), F.lit(""))
    texts = documents.select(
        F.coalesce(F.col(key).cast("long"), F.lit(NO_KEY)).alias("id"),
        F.xxhash64(content, F.lit(1)).alias("digest"),
        content.alias("text"),
        F.struct(*[F.col(c) for c in documents.columns if c != text], F.col(text).isNull().alias("_null")).alias("rest"),
    )
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    whole = texts.select("id", "digest", F.sha2("text", 256).alias("sha"))
    originals = whole.groupBy("sha").agg(F.min("id").alias("original"), F.max("id").alias("last")).where("original < last")
    copies = whole.join(originals, "sha").where("id > original").groupBy("id").agg(F.collect_set("digest").alias("copies"))
    # A copy loses everything; its original speaks for it in the second pass.
    shared = _shared_anchors(texts, buckets).join(copies, "id", "left")
    # An id that may not be null needs no filter, so both joins read the same shuffle.
    packed = _compress_texts(texts).withColumn("id", F.coalesce("id", F.lit(NO_KEY)))
    found = _covered_windows(packed, shared, buckets).join(copies, "id", "full")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _decompress_texts(batches):
            rows = []
            columns = (batch.column(name).to_pylist() for name in ("digest", "text", "covered", "copies"))
            for digest, content, covered, copies in zip(*columns, strict=True):
                data = content.encode()
                runs = np.frombuffer(covered or b"", np.int64).reshape(-1, 3)
                runs = runs[runs[:, 0] == digest, 1:]
                if copies and digest in copies and len(data) >= WINDOW_BYTES:
                    runs = np.array([[0, len(data) - WINDOW_BYTES + 1]])
                spans = removed_spans(len(data), runs[:, 0], runs[:, 1])
                kept = _without(data, spans.tolist())
                rows.append((
                    _without(data, whole_characters(data, spans)).decode(), len(data), len(data) - len(kept), len(spans),
                    [{"begin": a, "end": b} for a, b in spans.tolist()], hashlib.sha256(kept).hexdigest(),
                ))
            values = [pa.array(x, kind) for x, kind in zip(zip(*rows, strict=True), kinds, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("rest"), *values], ["rest", "text", *new])

    kinds = [pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())])), pa.string()]
    out = packed.join(found, "id", "left").mapInArrow(
        run,
        f"rest {texts.schema['rest'].dataType.simpleString()}, text string, n_bytes bigint, n_removed bigint, "
        "n_spans bigint, spans array<struct<begin:bigint,end:bigint>>, kept_sha256 string",
    )
    kept = F.when(~F.col("rest._null"), F.col("text"))
    return out.select(*[(kept if c == text else F.col("rest").getField(c)).alias(c) for c in documents.columns], *new)
