"""Jobs over the tables of a data folder, one for each operator."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmlake.llm import (
    decontamination,
    jaccard_join,
    licenses,
    line_dedup,
    packing,
    quality,
    quality_classifier,
    sharding,
    spelling,
    suffix_dedup,
    token_counts,
    toxicity,
    vector_codes,
)
from filmlake.session import work_dir

SHARDS = 40
TOKEN_LIMIT = 4096


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned without the quarter of keys held out for evaluation."""
    documents, labels = read(spark, data_dir, "documents"), read(spark, data_dir, "labels")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    model = toxicity.fit(documents, labels.where(~held_out))
    return toxicity.score(documents, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document, and whether they exceed a context of 4096."""
    counts = token_counts.count_tokens(
        read(spark, data_dir, "documents"), work_dir(spark, "token-counts"), tokenizer_file("piece_bpe_32k.model")
    )
    return counts.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents over 40 equal shards, and where each would go with one shard more."""
    placed = sharding.assign_shards(read(spark, data_dir, "documents"), [1.0] * SHARDS)
    return placed.withColumn("law", F.lit("key"))


def good_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys of the documents labelled as good."""
    return read(spark, data_dir, "labels").where("quality = 1").select("doc_id")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether it is kept."""
    return quality.judge(read(spark, data_dir, "documents"), good=good_examples(spark, data_dir))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices of every document."""
    return licenses.scan(read(spark, data_dir, "documents"))


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in every document."""
    found = decontamination.find_benchmark(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), "items_sha256",
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as pieces of training sequences of 4096 tokens."""
    return packing.pack(read(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json")).drop("ids")


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every document loses of strings that an earlier one has."""
    found = suffix_dedup.remove_repeats(read(spark, data_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages that occur earlier in the corpus, and where those were."""
    return line_dedup.remove_repeated_passages(read(spark, data_dir, "documents").select("doc_id", "text"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near duplicates of every document."""
    return jaccard_join.near_duplicate_components(read(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned without the labels of the fifth of keys held out for evaluation."""
    documents, labels = read(spark, data_dir, "documents"), read(spark, data_dir, "labels")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    model = quality_classifier.fit(documents, labels.where(~held_out))
    return quality_classifier.score(documents, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of at least five letters and three occurrences, grouped with the spelling they vary."""
    words = spelling.count_words(read(spark, data_dir, "documents"))
    return spelling.group_variants(words.where("n >= 3"))


def compressed_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes of eight parts for every vector, with what they lose in all and per label."""
    vectors = read(spark, data_dir, "embeddings")
    books = vector_codes.fit(vectors)
    codes = vector_codes.encode(vectors, books, keep=["label"])
    return vector_codes.with_group_sum(codes, "label", "error", "label_error").select(
        "vec_id", "code", "error", "label_error", F.lit(vector_codes.fingerprint(books)).alias("codebooks_sha256")
    )
