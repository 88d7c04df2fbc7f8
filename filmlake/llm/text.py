"""Words of Arrow text columns as numpy arrays of 64-bit hashes.

Texts are handled as UTF-8 bytes. A word is a maximal run of word bytes inside
one text; a 256-entry table says which bytes those are. Word hashes come from
one running polynomial sum over the whole buffer, so a batch costs a handful
of vectorised passes and no Python loop over words.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHUNK_BYTES = 1 << 20

_BYTES = np.arange(256)
_UPPER = (_BYTES >= 0x41) & (_BYTES <= 0x5A)
LOWER = np.where(_UPPER, _BYTES + 32, _BYTES).astype(np.uint8)
# Bytes of letters, digits and every non-ASCII character.
ALPHANUMERIC = (_BYTES >= 0x80) | ((_BYTES >= 0x30) & (_BYTES <= 0x39)) | ((_BYTES >= 0x61) & (_BYTES <= 0x7A)) | _UPPER
# Every byte but space, tab, line feed, vertical tab, form feed and carriage return.
NOT_SPACE = ~((_BYTES == 0x20) | ((_BYTES >= 0x09) & (_BYTES <= 0x0D)))

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_powers = {1: np.ones(1, np.uint64), -1: np.ones(1, np.uint64)}


def release_memory() -> None:
    """Return freed memory to the system.

    Python workers outlive their tasks, so what one stage keeps for reuse adds to
    what the executor needs in the next.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all input bits."""
    x = np.asarray(x, np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)


def powers(n: int, sign: int = 1) -> np.ndarray:
    """The first ``n`` powers of the hash base (of its inverse for ``sign`` -1), modulo 2**64."""
    have = _powers[sign]
    if len(have) < n:
        size = (n >> 16) + 1 << 16
        have = np.full(size, _BASE if sign == 1 else _BASE_INVERSE, np.uint64)
        have[0] = 1
        _powers[sign] = have = np.multiply.accumulate(have)
    return have[:n]


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """Running polynomial sums: entry ``i`` covers the first ``i`` bytes."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * powers(len(data)), out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of byte spans that depend on the bytes alone, not on where the span lies."""
    return mix((sums[ends] - sums[starts]) * powers(len(sums), -1)[starts] + (ends - starts).astype(np.uint64))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the n + 1 offsets of its texts; a null text is empty."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8) if len(column) else np.zeros(1, np.int64)
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return whole[offsets[0] : offsets[-1]], offsets - offsets[0]


def chunks(offsets: np.ndarray, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of rows whose texts hold about ``limit`` bytes together; a longer text stands alone."""
    row, rows = 0, len(offsets) - 1
    while row < rows:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1)
        yield row, end
        row = end


class Words(NamedTuple):
    """Words of several texts in order; text ``i`` owns words ``first[i]`` to ``first[i + 1]``."""

    hashes: np.ndarray
    first: np.ndarray


def hash_words(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray) -> Words:
    """Hash every word after lower-casing A to Z."""
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = word_bytes[data]
    step = np.diff(inside)
    starts, ends = np.flatnonzero(step == 1), np.flatnonzero(step == -1)
    cuts = np.unique(offsets[1:-1])
    cuts = cuts[(inside[cuts] == 1) & (inside[cuts + 1] == 1)]
    if len(cuts):
        starts, ends = np.sort(np.append(starts, cuts)), np.sort(np.append(ends, cuts))
    hashes = span_hashes(prefix_sums(LOWER[data]), starts, ends)
    return Words(hashes, np.searchsorted(starts, offsets))


def hash_windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of every run of ``size`` consecutive words, across text borders too."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.full(n, size, np.uint64)
    for k in range(size):
        total += hashes[k : k + n] * powers(size + 1)[k + 1]
    return mix(total)


def distinct_words(column: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Distinct white-space separated words, the code of each word in order, and n + 1 word offsets of the texts."""
    lists = pc.utf8_split_whitespace(column.fill_null("")) if len(column) else pa.array([], pa.list_(pa.string()))
    encoded = lists.flatten().dictionary_encode()
    sizes = pc.list_value_length(lists).to_numpy(zero_copy_only=False)
    return encoded.dictionary, encoded.indices.to_numpy(zero_copy_only=False), np.append(0, np.cumsum(sizes)).astype(np.int64)


def with_row_key(documents: DataFrame, key: str, text: str) -> tuple[DataFrame, str]:
    """Add a column, under an unused name, that tells rows apart by key and text; equal rows stay equal."""
    name = "_row"
    while name in documents.columns:
        name += "_"
    content = F.coalesce(F.col(text).cast("string"), F.lit(""))
    return documents.withColumn(name, F.struct(F.col(key).alias("key"), F.xxhash64(content).alias("text"))), name
