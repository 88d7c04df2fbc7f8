"""Short codes for vectors: each part of a vector is replaced by the nearest entry of a codebook.

Vectors become integers and are cut into equal parts. Every part position has its
own codebook, which some rounds of assigning and averaging fit to all vectors.
Integers make the result the same however the rows are dealt over tasks.

The nearest entry is found by an equal-average search. Entries are sorted by the
sum of their components; starting at the part's own sum, the search moves outward
and stops once the squared gap between the sums, divided by the number of
components, exceeds the best distance so far, because no entry further out can be
nearer. Only sums and counts for each entry ever reach the Spark driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmlake.session import ensure_checkpoint_dir

SCALE = 4096
# A group with more than this share of the rows has company from at most 1 / share others.
LARGE_GROUP = 0.001


def nearest(vectors: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each row, the first of equally near ones, and its squared distance."""
    width, last = vectors.shape[1], len(entries)
    order = np.argsort(entries.sum(1), kind="stable")
    sums, own = entries.sum(1)[order], vectors.sum(1)
    above = np.searchsorted(sums, own)
    below = above - 1
    index, best = np.full(len(vectors), last), np.full(len(vectors), np.iinfo(np.int64).max // width)
    rows = np.arange(len(vectors))
    none = np.iinfo(np.int64).max
    while True:
        up, down = above[rows], below[rows]
        gap_up = np.where(up < last, sums[np.minimum(up, last - 1)] - own[rows], none)
        gap_down = np.where(down >= 0, own[rows] - sums[np.maximum(down, 0)], none)
        gap = np.minimum(gap_up, gap_down)
        within = gap < none
        within[within] = gap[within] ** 2 <= best[rows[within]] * width
        rows, up, down, rising = rows[within], up[within], down[within], (gap_up <= gap_down)[within]
        if not len(rows):
            return index, best
        entry = order[np.where(rising, up, down)]
        distance = ((vectors[rows] - entries[entry]) ** 2).sum(1)
        better = (distance < best[rows]) | ((distance == best[rows]) & (entry < index[rows]))
        index[rows[better]], best[rows[better]] = entry[better], distance[better]
        above[rows[rising]] += 1
        below[rows[~rising]] -= 1


def usable(vector: str) -> Column:
    """True for a vector that is not null and whose components are all finite."""
    wrong = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return F.col(vector).isNotNull() & ~F.exists(vector, wrong)


def to_parts(column: pa.Array, parts: int, width: int) -> np.ndarray:
    """Integer vectors as ``[part, row, component]``; a vector shorter than the others ends in zeros.

    Components beyond what sums and squares can hold in 64 bits stay at that limit.
    """
    sizes = np.diff(column.offsets.to_numpy())
    row = np.repeat(np.arange(len(sizes)), sizes)
    place = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    limit = (1 << 30) // width
    whole = np.zeros((len(sizes), parts * width), np.int64)
    values = np.floor(column.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * SCALE)
    whole[row, place] = np.clip(values, -limit, limit).astype(np.int64)
    return np.ascontiguousarray(whole.reshape(len(sizes), parts, width).transpose(1, 0, 2))


def fit(
    vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", parts: int = 8, entries: int = 16, rounds: int = 6
) -> np.ndarray:
    """Codebooks as ``[part, entry, component]``, fitted to every usable vector.

    They start from the vectors with the smallest keys, null keys last. With fewer
    vectors than ``entries`` a codebook has one entry for each; without any it is
    empty. An entry that no part is nearest to stays as it is.
    """
    rows = vectors.where(usable(vector)).select(F.col(key).alias("key"), F.col(vector).alias("vector"))
    first = rows.orderBy(F.col("key").asc_nulls_last(), "vector").limit(entries).collect()
    longest = rows.agg(F.max(F.size("vector"))).first()[0] or 0
    width = max(1, -(-longest // parts))
    books = to_parts(pa.array([r["vector"] for r in first], pa.list_(pa.float64())), parts, width)
    if not first:
        return books

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((parts, len(first), width + 1), np.int64)
        for batch in batches:
            for part, own in enumerate(to_parts(batch.column(0), parts, width)):
                entry, _ = nearest(own, books[part])
                np.add.at(total[part], entry, np.column_stack([own, np.ones(len(own), np.int64)]))
        used = np.argwhere(total[:, :, -1])
        columns = [used[:, 0], used[:, 1], *total[used[:, 0], used[:, 1]].T]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)

    names = ["part", "entry", *(f"c{i}" for i in range(width + 1))]
    for _ in range(rounds):
        found = rows.select("vector").mapInArrow(sums, ", ".join(f"{n} bigint" for n in names))
        for part, entry, *total, count in found.groupBy("part", "entry").agg(*[F.sum(n) for n in names[2:]]).collect():
            books[part, entry] = [t // count for t in total]
    return books


def encode(
    vectors: DataFrame, books: np.ndarray, key: str = "vec_id", vector: str = "embedding", keep: Sequence[str] = ()
) -> DataFrame:
    """``key``, the columns to ``keep``, ``code`` (two hex digits a part) and ``error`` (squared distance) of usable vectors."""
    parts, _, width = books.shape
    names = [key, *keep]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [nearest(own, books[part]) for part, own in enumerate(to_parts(batch.column(len(names)), parts, width))]
            codes = np.column_stack([index for index, _ in found]).astype(np.uint8)
            error = sum(distance for _, distance in found)
            columns = [*batch.columns[: len(names)], pa.array([c.tobytes().hex() for c in codes], pa.string()), pa.array(error)]
            yield pa.RecordBatch.from_arrays(columns, [f"_{i}" for i in range(len(columns))])

    rows = vectors.where(usable(vector)).select(*[F.col(n).alias(f"_{i}") for i, n in enumerate([*names, vector])])
    kinds = ", ".join(f"_{i} {rows.schema[i].dataType.simpleString()}" for i in range(len(names)))
    n = len(names)
    return rows.mapInArrow(run, f"{kinds}, _{n} string, _{n + 1} bigint").toDF(*names, "code", "error")


def decode(codes: Sequence[str], books: np.ndarray) -> np.ndarray:
    """The vectors that codes stand for, in units of 1 / ``SCALE``."""
    index = np.array([list(bytes.fromhex(code)) for code in codes], np.int64).reshape(-1, len(books))
    return np.concatenate([book[index[:, part]] for part, book in enumerate(books)], axis=1)


def fingerprint(books: np.ndarray) -> str:
    """SHA-256 of all components in order, comma-separated."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def with_group_sum(rows: DataFrame, group: str, value: str, name: str) -> DataFrame:
    """Add the sum of ``value`` over all rows with an equal ``group``; nulls form a group.

    Groups with a large share of the rows are few, so their sums are broadcast and
    none of them is gathered in one task; the others are joined by ``group``.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    rows = rows.checkpoint()
    least = rows.count() * LARGE_GROUP
    sums = rows.groupBy(F.col(group).alias("_group")).agg(F.sum(value).alias(name), F.count(F.lit(1)).alias("_rows")).checkpoint()
    equal = F.col(group).eqNullSafe(F.col("_group"))
    large, small = F.broadcast(sums.where(F.col("_rows") > least)), sums.where(F.col("_rows") <= least)
    joined = rows.join(large, equal).unionByName(rows.join(large, equal, "left_anti").join(small, equal))
    return joined.select(*rows.columns, name)
