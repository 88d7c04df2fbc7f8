"""Removal of passages that an earlier document, or an earlier place in the same one, already has.

Texts are cut into units, lines and the sentences within them, and each unit is
compared by a digest of its words, so case, punctuation and spacing make no
difference. Repeated units that follow each other form a passage, and passages
of enough words are removed; a lone repeated sentence or license line stays.
Copies of a whole text are removed however short they are.
Only digests and places are shuffled to find the earliest occurrence of each
unit; texts are read again just to cut the others out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmlake.llm.text import ALPHANUMERIC, chunks, hash_words, mix, powers, text_bytes, with_row_key

PASSAGE_WORDS = 30
# Whole texts count as units of so many words, which makes their copies long enough for any limit.
WHOLE_TEXT_WORDS = 1 << 40
PLACE = pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())]))


def unit_digests(documents: DataFrame, key: str, text: str) -> DataFrame:
    """``key``, ``digest``, ``begin`` and ``end`` in bytes and ``words`` of every unit and every whole text that has a word."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column(1))
            for first, last in chunks(offsets):
                own = offsets[first : last + 1] - offsets[first]
                part = data[offsets[first] : offsets[last]]
                # Units end behind a line feed, behind a stop and a space, or with their text.
                stops = np.flatnonzero(np.isin(part[:-1], np.frombuffer(b".!?", np.uint8)) & (part[1:] == 32)) + 2
                edges = np.unique(np.concatenate([[0], np.flatnonzero(part == 10) + 1, stops, own]))
                words = hash_words(part, edges, ALPHANUMERIC)
                sums = np.append(np.uint64(0), np.cumsum(words.hashes * powers(len(words.hashes)), dtype=np.uint64))
                # The edges around each unit, then those around each whole text.
                texts = np.searchsorted(edges, own)
                left = np.append(np.arange(len(edges) - 1), texts[:-1])
                right = np.append(np.arange(1, len(edges)), texts[1:])
                begin, end = words.first[left], words.first[right]
                digests = mix((sums[end] - sums[begin]) * powers(len(sums), -1)[begin] + (end - begin).astype(np.uint64))
                # Mixed once more, the digest of a text is never that of a line with the same words.
                digests[len(edges) - 1 :] = mix(digests[len(edges) - 1 :])
                sizes = np.where(np.arange(len(left)) < len(edges) - 1, end - begin, WHOLE_TEXT_WORDS)
                worded = np.flatnonzero(end > begin)
                left, right = edges[left[worded]], edges[right[worded]]
                document = np.searchsorted(own, left, side="right") - 1
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(pa.array(first + document)), pa.array(digests[worded].astype(np.int64)),
                        pa.array(left - own[document]), pa.array(right - own[document]), pa.array(sizes[worded]),
                    ],
                    ["key", "digest", "begin", "end", "words"],
                )

    rows = documents.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    return rows.mapInArrow(run, f"key {rows.schema['key'].dataType.simpleString()}, digest bigint, begin bigint, end bigint, words bigint")


def passages(data: bytes, units: list[dict], least_words: int) -> list[dict]:
    """Join repeated units of a text, sorted by place, that have no word between them; keep what has enough words."""
    joined: list[dict] = []
    for unit in units:
        if joined and not ALPHANUMERIC[np.frombuffer(data[joined[-1]["end"] : unit["begin"]], np.uint8)].any():
            joined[-1]["end"] = max(joined[-1]["end"], unit["end"])
            joined[-1]["words"] += unit["words"]
        else:
            joined.append(dict(unit))
    return [{"begin": p["begin"], "end": p["end"]} for p in joined if p["words"] >= least_words]


def remove_repeated_passages(
    documents: DataFrame, key: str = "doc_id", text: str = "text", least_words: int = PASSAGE_WORDS
) -> DataFrame:
    """All columns, with ``text`` as it remains and the ``removed`` places in the bytes of the original.

    Of equal units the one with the smallest key, then the first in its text,
    counts as the original. Copies of a whole text go even if they have fewer
    than ``least_words`` words. A null text stays null; a null key ranks first.
    Equal rows keep and lose the same passages.
    """
    documents, row = with_row_key(documents.drop("removed"), key, text)
    units = unit_digests(documents, row, text)
    place = F.struct("key", "begin")
    first = units.groupBy("digest").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first < last")
    repeats = (
        units.join(first, "digest")
        .where(F.col("first") < place)
        .groupBy(F.col("key").alias(row))
        .agg(F.array_sort(F.collect_set(F.struct("begin", "end", "words"))).alias("_units"))
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, texts, places = batch.schema.get_field_index(text), [], []
            for content, units in zip(batch.column(at).to_pylist(), batch.column("_units").to_pylist(), strict=True):
                data = content.encode() if units else b""
                removed = passages(data, units or [], least_words)
                if removed:
                    edges = [0, *(edge for span in removed for edge in (span["begin"], span["end"])), len(data)]
                    content = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)).decode()
                texts.append(content)
                places.append(removed)
            columns = [pa.array(texts, pa.string()) if i == at else c for i, c in enumerate(batch.columns[:-1])]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(places, PLACE)], [*batch.schema.names[:-1], "removed"])

    joined = documents.withColumn(text, F.col(text).cast("string")).join(repeats, row, "left").drop(row)
    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in joined.schema.fields[:-1])
    return joined.mapInArrow(run, f"{kept}, removed array<struct<begin:bigint,end:bigint>>")
