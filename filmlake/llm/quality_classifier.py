"""Quality scores from word vectors that random indexing learns on the corpus.

Every token has a fixed random index vector: a few components of 1 or -1, chosen
by its hash. Adding up the index vectors of a token's neighbours over the whole
corpus gives its context vector, so tokens used alike have similar ones, without a
vocabulary or a matrix of word pairs. Tokens share a fixed number of rows by their
hash, which bounds the model whatever the corpus.

A document is the mean context vector of its tokens, with its length and how much
it repeats itself. A network of two layers turns that into a probability. It is
trained on a bounded sample of labelled documents, and a temperature fitted on
documents that training has not seen makes the probabilities honest.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmlake.llm.text import ALPHANUMERIC, NOT_SPACE, chunks, mix, prefix_sums, span_hashes, text_bytes

ROWS = 1 << 13
DIMENSIONS = 64
INDEX_ENTRIES = 2
NEIGHBOURS = 2
HIDDEN = 16
DECISION = 0.3
SLICE_ROWS = 256
# Spaces, letters with digits, and symbols: a token is a run of one of the last two.
KIND = np.where(ALPHANUMERIC, 1, np.where(NOT_SPACE, 2, 0)).astype(np.int8)


class QualityModel(NamedTuple):
    vectors: np.ndarray
    center: np.ndarray
    spread: np.ndarray
    hidden: np.ndarray
    output: np.ndarray
    temperature: float


class _Tokens(NamedTuple):
    """Tokens of several texts in order: the text and the table row of each, and its index vector's entries."""

    text: np.ndarray
    row: np.ndarray
    place: np.ndarray
    sign: np.ndarray


def _tokens(data: np.ndarray, offsets: np.ndarray) -> _Tokens:
    kind = KIND[data]
    border = np.ones(len(data) + 1, bool)
    border[1:-1] = kind[1:] != kind[:-1]
    border[offsets] = True
    edges = np.flatnonzero(border)
    starts, ends = edges[:-1], edges[1:]
    real = kind[starts] > 0
    starts, ends = starts[real], ends[real]
    hashes = span_hashes(prefix_sums(data), starts, ends)
    bits = mix(hashes)[:, None] >> (np.arange(INDEX_ENTRIES, dtype=np.uint64) * np.uint64(16))
    return _Tokens(
        np.searchsorted(offsets, starts, side="right") - 1,
        (hashes % np.uint64(ROWS)).astype(np.int64),
        (bits % np.uint64(DIMENSIONS)).astype(np.int64),
        np.where(bits >> np.uint64(15) & np.uint64(1), 1.0, -1.0),
    )


def _parts(batch: pa.RecordBatch, column: int) -> Iterator[tuple[int, int, _Tokens]]:
    data, offsets = text_bytes(batch.column(column))
    for first, last in chunks(offsets):
        yield first, last, _tokens(data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])


def learn_vectors(documents: DataFrame, text: str = "text") -> np.ndarray:
    """Context vectors of length 1 (0 for rows no token has), learned from every text."""
    slices = ROWS // SLICE_ROWS
    shape = "slice int, sums binary"

    def emit(total: np.ndarray) -> Iterator[pa.RecordBatch]:
        used = [i for i in range(slices) if total[i].any()]
        sums = pa.array([total[i].tobytes() for i in used], pa.binary())
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), sums], ["slice", "sums"])

    def contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(ROWS * DIMENSIONS, np.int64)
        for batch in batches:
            for _, _, tokens in _parts(batch, 0):
                cells, signs = [], []
                for distance in range(1, NEIGHBOURS + 1):
                    left, right = slice(None, -distance), slice(distance, None)
                    same = tokens.text[left] == tokens.text[right]
                    for own, other in ((left, right), (right, left)):
                        cells.append((tokens.row[own][same, None] * DIMENSIONS + tokens.place[other][same]).ravel())
                        signs.append(tokens.sign[other][same].ravel())
                total += np.bincount(np.concatenate(cells), np.concatenate(signs), ROWS * DIMENSIONS).astype(np.int64)
        yield from emit(total.reshape(slices, -1))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((slices, SLICE_ROWS * DIMENSIONS), np.int64)
        for batch in batches:
            for part, sums in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                total[part] += np.frombuffer(sums.as_buffer(), np.int64)
        yield from emit(total)

    found = documents.select(F.col(text).cast("string")).mapInArrow(contexts, shape)
    vectors = np.zeros((slices, SLICE_ROWS * DIMENSIONS))
    for part, sums in found.repartition(slices, "slice").mapInArrow(add, shape).collect():
        vectors[part] += np.frombuffer(sums, np.int64)
    vectors = vectors.reshape(ROWS, DIMENSIONS)
    return (vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)).astype(np.float32)


def describe(tokens: _Tokens, texts: int, vectors: np.ndarray) -> np.ndarray:
    """Per text: its mean context vector, how alike its tokens are, and its length; zeros without tokens."""
    count = np.bincount(tokens.text, minlength=texts)
    out = np.zeros((texts, DIMENSIONS + 2))
    filled = np.flatnonzero(count)
    if len(filled):
        out[filled, :DIMENSIONS] = np.add.reduceat(vectors[tokens.row], (np.cumsum(count) - count)[filled], dtype=np.float64)
    cells = (tokens.text[:, None] * DIMENSIONS + tokens.place).ravel()
    index = np.bincount(cells, tokens.sign.ravel(), texts * DIMENSIONS).reshape(texts, DIMENSIONS)
    mean = np.maximum(count, 1)[:, None]
    out[:, :DIMENSIONS] /= mean
    # Index vectors are nearly orthogonal, so their mean is long only where few tokens make up the text.
    out[:, DIMENSIONS] = np.log1p(100 * ((index / mean) ** 2).sum(1))
    out[:, DIMENSIONS + 1] = np.log1p(count)
    return out


def _with_one(x: np.ndarray) -> np.ndarray:
    return np.column_stack([x, np.ones(len(x))])


def _logits(features: np.ndarray, center: np.ndarray, spread: np.ndarray, hidden: np.ndarray, output: np.ndarray) -> np.ndarray:
    return _with_one(np.tanh(_with_one((features - center) / spread) @ hidden)) @ output


def _probability(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(logits, -30, 30)))


def train(vectors: np.ndarray, features: np.ndarray, labels: np.ndarray, steps: int = 400, rate: float = 0.02, decay: float = 1e-3) -> QualityModel:
    """Train the network on two thirds of the rows and its temperature on the rest.

    If one label is missing, every document gets the share of good ones as its score.
    """
    center, spread = np.zeros(features.shape[1]), np.ones(features.shape[1])
    draw = np.random.default_rng(0)
    weights = [draw.normal(0, 0.1, (features.shape[1] + 1, HIDDEN)), np.zeros(HIDDEN + 1)]
    if len(np.unique(labels)) < 2:
        share = (labels.sum() + 0.5) / (len(labels) + 1)
        weights[1][-1] = np.log(share / (1 - share))
        return QualityModel(vectors, center, spread, *weights, 1.0)
    center, spread = features.mean(0), features.std(0) + 1e-6
    unseen = np.arange(len(labels)) % 3 == 0
    x, y = _with_one((features[~unseen] - center) / spread), labels[~unseen]
    moment, scale = [0.0, 0.0], [0.0, 0.0]
    for step in range(1, steps + 1):
        inner = np.tanh(x @ weights[0])
        error = (_probability(_with_one(inner) @ weights[1]) - y) / len(y)
        back = error[:, None] * weights[1][:-1] * (1 - inner**2)
        for i, slope in enumerate((x.T @ back, _with_one(inner).T @ error)):
            slope = slope + decay * weights[i]
            moment[i] = 0.9 * moment[i] + 0.1 * slope
            scale[i] = 0.99 * scale[i] + 0.01 * slope**2
            weights[i] = weights[i] - rate * (moment[i] / (1 - 0.9**step)) / (np.sqrt(scale[i] / (1 - 0.99**step)) + 1e-8)
    logits = _logits(features[unseen], center, spread, *weights)
    sign = np.where(labels[unseen] == 1, -1, 1)
    temperature = min(np.geomspace(0.25, 8, 41), key=lambda t: np.logaddexp(0, sign * logits / t).sum())
    return QualityModel(vectors, center, spread, *weights, float(temperature))


def fit(
    documents: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality", sample_rows: int = 5000
) -> QualityModel:
    """Learn word vectors from all documents and the network from a sample of labelled ones.

    At most ``sample_rows`` keys of either label are taken, in the order of their
    hash. Null keys and labels do not take part; a key labelled more than once is
    good if any label is. Only numbers that describe the sampled texts reach the
    Spark driver.
    """
    vectors = learn_vectors(documents, text)
    marks = labels.where(F.col(key).isNotNull() & F.col(label).isNotNull()).groupBy(key).agg(F.max(label).alias("_label"))
    parts = [marks.where(F.col("_label") == value).orderBy(F.xxhash64(key), key).limit(sample_rows) for value in (0, 1)]
    chosen = F.broadcast(parts[0].unionByName(parts[1]))
    rows = documents.select(key, F.col(text).cast("string").alias("_text")).join(chosen, key)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, tokens in _parts(batch, 1):
                features = [x.tobytes() for x in describe(tokens, last - first, vectors)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, last - first), pa.array(features, pa.binary())], ["label", "features"])

    found = sorted(rows.select(F.col("_label").cast("int"), "_text").mapInArrow(run, "label int, features binary").collect(), key=lambda r: r[1])
    features = np.array([np.frombuffer(r[1]) for r in found]).reshape(-1, DIMENSIONS + 2)
    return train(vectors, features, np.array([r[0] for r in found], float))


def score(documents: DataFrame, model: QualityModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: ``key``, ``score`` (0 to 1, higher for better texts) and ``predicted`` (1 from a score of 0.3).

    Whole texts are scored. Null and empty texts have no tokens and all get the same
    score; repeated rows are scored alike.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, tokens in _parts(batch, 1):
                features = describe(tokens, last - first, model.vectors)
                p = _probability(_logits(features, *model[1:5]) / model.temperature)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, last - first), pa.array(p), pa.array((p >= DECISION).astype(np.int32))],
                    ["key", "score", "predicted"],
                )

    rows = documents.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(run, f"key {kind}, score double, predicted int").withColumnRenamed("key", key)
