"""Token counts through a digest cache.

A count is stored under two digests: one of the text, one of the tokenizer's
model file. Counting a corpus first looks every distinct text up, encodes only
those without a stored count, appends their counts to the cache, and then reads
all counts from it. Copies are encoded once, and a later run over a grown
corpus pays for the new texts alone.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmlake.llm.text import chunks, text_bytes

CACHE_SCHEMA = "tokenizer string, digest binary, n_tokens bigint"
BATCH_BYTES = 8 << 20
CACHED_WORDS = 500_000


class PieceCounter:
    """Counts SentencePiece tokens, encoding each distinct word once.

    No piece of the supported models reaches from one word over the following
    space, so a text has as many tokens as its space-separated words together.
    Texts with runs of spaces, spaces at an end or the space mark itself are
    encoded whole, as are all texts if the model has pieces that span a space.
    """

    MARK = "▁"

    def __init__(self, model: bytes):
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = (self.processor.id_to_piece(i).lstrip(self.MARK) for i in range(self.processor.vocab_size()))
        probe = "a  b\tc ﬁ "
        self.by_word = not any(self.MARK in piece for piece in pieces) and self.processor.normalize(
            probe
        ) == self.MARK + probe.replace(" ", self.MARK)
        self.known: dict[str, int] = {}

    def encoded_lengths(self, texts: list[str]) -> list[int]:
        return [len(ids) for ids in self.processor.encode(texts, num_threads=1)]

    def count(self, column: pa.Array) -> np.ndarray:
        column = column.fill_null("")
        counts = np.zeros(len(column), np.int64)
        whole = np.full(len(column), not self.by_word)
        if self.by_word:
            whole = pc.match_substring_regex(column, f"^ |  | $|{self.MARK}").to_numpy(zero_copy_only=False)
        if whole.any():
            counts[whole] = self.encoded_lengths(column.filter(pa.array(whole)).to_pylist())
        words = pc.split_pattern(column.filter(pa.array(~whole)), " ")
        if len(words):
            encoded = words.flatten().dictionary_encode()
            sizes = self.word_counts(encoded.dictionary.to_pylist())[encoded.indices.to_numpy()]
            first = np.append(0, np.cumsum(pc.list_value_length(words).to_numpy(zero_copy_only=False)))
            counts[~whole] = np.diff(np.append(0, np.cumsum(sizes))[first])
        return counts

    def word_counts(self, words: list[str]) -> np.ndarray:
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        new = [word for word in words if word not in self.known]
        self.known.update(zip(new, self.encoded_lengths(new), strict=True))
        return np.array([self.known[word] for word in words], np.int64)


def _encode(texts: DataFrame, model: bytes) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PieceCounter(model)
        for batch in batches:
            _, offsets = text_bytes(batch.column(1))
            for begin, end in chunks(offsets, BATCH_BYTES):
                part = batch.slice(begin, end - begin)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(counter.count(part.column(1)))], ["digest", "n_tokens"]
                )

    return texts.select("digest", "text").mapInArrow(run, "digest binary, n_tokens bigint")


def read_cache(spark: SparkSession, path: str) -> DataFrame:
    """Stored counts; none while nothing has been written to ``path``."""
    try:
        return spark.read.schema(CACHE_SCHEMA).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], CACHE_SCHEMA)


def count_tokens(
    documents: DataFrame, cache_path: str, model_path: str, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Per document: ``key``, ``n_bytes`` of its UTF-8 text and ``n_tokens``, without begin or end tokens.

    ``cache_path`` is a folder on shared storage; counts of new texts are
    appended to it. A null text counts as empty, with no tokens. Repeated rows
    each get their count. Runs that append the same texts at the same time
    store equal counts twice, which later runs read as one.
    """
    spark = documents.sparkSession
    with open(model_path, "rb") as file:
        model = file.read()
    tokenizer = hashlib.sha256(model).hexdigest()
    content = F.coalesce(F.col(text).cast("string"), F.lit(""))
    rows = documents.select(F.col(key), content.alias("text")).withColumn("digest", F.unhex(F.sha2("text", 256)))

    stored = lambda: (
        read_cache(spark, cache_path).where(F.col("tokenizer") == tokenizer).groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))
    )
    misses = rows.select("digest", "text").dropDuplicates(["digest"]).join(stored(), "digest", "left_anti")
    counted = _encode(misses, model).select(F.lit(tokenizer).alias("tokenizer"), "digest", "n_tokens")
    counted.write.mode("append").parquet(cache_path)
    return rows.select(key, F.octet_length("text").cast("long").alias("n_bytes"), "digest").join(stored(), "digest").drop("digest")
