"""Toxicity scores from compression distance.

Two zstandard dictionaries are trained, one on words typical of toxic texts and
one on ordinary wording. Every word of a text is a window: it is compressed
with either dictionary, and its gain is the number of bytes, if any, that the
toxic dictionary saves over the ordinary one. The two largest gains of a text decide;
the step from gains to a probability is calibrated on labelled texts that
neither dictionary has seen.

Short blocks give zstandard nothing to work on, so every window is followed by
the same filler; both lengths contain it and it cancels out. Inflected forms are
found as well, since a match may cover only a part of the word.
"""

from __future__ import annotations

import random
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmlake.llm.text import chunks, distinct_words, text_bytes

# Two bytes a character, so that matching even a short word saves more than coding the match costs.
ENCODING = "utf-16-le"
FILLER = ("=" * 16).encode(ENCODING)
PUNCTUATION = ".,;:!?\"'()[]{}<>*#$%&|"
WINDOW_CHARS = 48
CACHED_WORDS = 400_000
BATCH_BYTES = 16 << 20
DECISION = 0.3


class ToxicityModel(NamedTuple):
    toxic_dictionary: bytes
    ordinary_dictionary: bytes
    weights: tuple[float, float]


def _windows(word: str) -> list[bytes]:
    """One window for a word; overlapping pieces for a run too long to be one."""
    pieces = [word] if len(word) <= WINDOW_CHARS else [word[i : i + WINDOW_CHARS] for i in range(0, len(word), WINDOW_CHARS // 2)]
    return [f" {piece} ".encode(ENCODING) + FILLER for piece in pieces]


class _Scorer:
    """Bytes that the toxic dictionary saves on each word, and document features from them."""

    def __init__(self, toxic: bytes, ordinary: bytes):
        self.known: dict[str, int] = {}
        params = zstandard.ZstdCompressionParameters.from_level(
            6, window_log=16, min_match=3, write_checksum=False, write_content_size=False, write_dict_id=False
        )
        self.toxic, self.ordinary = (
            zstandard.ZstdCompressor(
                dict_data=zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT),
                compression_params=params,
            ).compress
            for content in (toxic, ordinary)
        )

    def gains(self, words: list[str]) -> np.ndarray:
        known, toxic, ordinary = self.known, self.toxic, self.ordinary
        if len(known) > CACHED_WORDS:
            known.clear()
        out = np.empty(len(words), np.int64)
        for i, word in enumerate(words):
            word = word.lower().strip(PUNCTUATION)
            gain = known.get(word)
            if gain is None:
                gain = known[word] = max(0, *(len(ordinary(w)) - len(toxic(w)) for w in _windows(word)))
            out[i] = gain
        return out

    def strongest(self, column: pa.Array) -> np.ndarray:
        """Per text, the sum of its two largest gains; a text without words has 0."""
        words, codes, first = distinct_words(column)
        gains = self.gains(words.to_pylist())[codes]
        out = np.zeros(len(column))
        for row in np.flatnonzero(first[1:] > first[:-1]):
            own = gains[first[row] : first[row + 1]]
            out[row] = own[0] if len(own) == 1 else np.partition(own, -2)[-2:].sum()
        return out


def _probability(strongest: np.ndarray, weights: tuple[float, float]) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(weights[0] + weights[1] * strongest, -30, 30)))


def _logistic(strongest: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Weights of a lightly regularised logistic regression, by Newton's method."""
    x, w, ridge = np.column_stack([np.ones(len(labels)), strongest]), np.zeros(2), np.diag([1e-3, 1e-2])
    for _ in range(40):
        p = _probability(strongest, w)
        w = w - np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (p - labels) + ridge @ w)
    return float(w[0]), float(w[1])


def _contexts(texts: list[str]) -> dict[str, int]:
    """How many different words each word follows: repeated copies of a text add nothing."""
    seen: dict[str, set[str]] = {}
    for text in texts:
        before = ""
        for word in text.lower().split():
            word = word.strip(PUNCTUATION)
            seen.setdefault(word, set()).add(before)
            before = word
    return {word: len(before) for word, before in seen.items()}


def _surplus(here: int, there: int, share: float) -> float:
    """Log-likelihood ratio of a word against toxic texts holding just their ``share`` of its contexts."""
    n = here + there
    return 2 * (here * np.log(here / (share * n)) + (there * np.log(there / ((1 - share) * n)) if there else 0))


def train(
    toxic: list[str],
    ordinary: list[str],
    toxic_bytes: int = 4096,
    ordinary_bytes: int = 16_384,
    evidence: float = 14.0,
) -> ToxicityModel:
    """Train on texts of either kind: dictionaries on two thirds of them, the calibration on the rest.

    The toxic dictionary learns words that are eight times as frequent in toxic
    texts, counted once for each word they follow, with a log-likelihood ratio
    of at least ``evidence``. If there are none, or if one kind of text is
    missing, every text gets the share of toxic ones as its score.
    """
    toxic, ordinary = list(dict.fromkeys(toxic)), list(dict.fromkeys(ordinary))
    here, there = (_contexts([t for i, t in enumerate(texts) if i % 3]) for texts in (toxic, ordinary))
    share = (sum(here.values()) + 1) / (sum(here.values()) + sum(there.values()) + 2)
    typical = {
        word: n
        for word, n in here.items()
        if len(word) > 2
        and n * (1 - share) > 8 * share * there.get(word, 0)
        and _surplus(n, there.get(word, 0), share) >= evidence
    }
    contents = _dictionary(typical, toxic_bytes), _dictionary(there, ordinary_bytes)
    labels = np.array([1] * len(toxic[::3]) + [0] * len(ordinary[::3]))
    if not typical or len(set(labels)) < 2:
        rate = (len(toxic) + 0.5) / (len(toxic) + len(ordinary) + 10)
        return ToxicityModel(*contents, (float(np.log(rate / (1 - rate))), 0.0))
    return ToxicityModel(*contents, _logistic(_Scorer(*contents).strongest(pa.array(toxic[::3] + ordinary[::3])), labels))


def _dictionary(words: dict[str, int], size: int, samples: int = 100_000) -> bytes:
    """Content that zstandard selects from samples of the words, drawn by their counts."""
    if not words:
        return FILLER
    names, draw = sorted(words), random.Random(0)
    drawn = [f" {word} ".encode(ENCODING) for word in draw.choices(names, [words[w] for w in names], k=samples)]
    return zstandard.train_dictionary(size, drawn).as_bytes()


def fit(
    documents: DataFrame,
    labels: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
    sample_rows: int = 5000,
    sample_chars: int = 20_000,
) -> ToxicityModel:
    """Train on a bounded, reproducible sample of labelled documents.

    At most ``sample_rows`` keys of either label are taken, in the order of
    their hash, and texts over ``sample_chars`` characters are left out, so
    what reaches the Spark driver is bounded. Keys or labels that are null do
    not take part; a key labelled more than once is toxic if any label is.
    """
    marks = labels.where(F.col(key).isNotNull() & F.col(label).isNotNull()).groupBy(key).agg(F.max(label).alias("_toxic"))
    parts = [
        marks.where(F.col("_toxic") == value).orderBy(F.xxhash64(key), key).limit(sample_rows) for value in (1, 0)
    ]
    chosen = F.broadcast(parts[0].unionByName(parts[1]))
    rows = (
        documents.select(key, text)
        .where(F.length(text) <= sample_chars)
        .join(chosen, key)
        .select("_toxic", text)
        .collect()
    )
    rows.sort()
    return train([r[1] for r in rows if r[0] == 1], [r[1] for r in rows if r[0] == 0])


def score(documents: DataFrame, model: ToxicityModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: ``key``, ``score`` (0 to 1), ``predicted`` (1 from a score of 0.3) and ``gain``.

    Whole texts are scored. Null and empty texts have no windows and get the
    score of a text without toxic ones; repeated rows are scored alike.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = _Scorer(model.toxic_dictionary, model.ordinary_dictionary)
        for batch in batches:
            _, offsets = text_bytes(batch.column(1))
            for begin, end in chunks(offsets, BATCH_BYTES):
                part = batch.slice(begin, end - begin)
                gain = scorer.strongest(part.column(1))
                p = _probability(gain, model.weights)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(p), pa.array((p >= DECISION).astype(np.int32)), pa.array(gain)],
                    ["key", "score", "predicted", "gain"],
                )

    rows = documents.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    scored = rows.mapInArrow(run, f"key {kind}, score double, predicted int, gain double")
    return scored.withColumnRenamed("key", key)
