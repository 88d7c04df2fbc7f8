"""Quality rules from how far a text's make-up lies from its language.

Two histograms describe a text: its characters by class, and its common words.
Each is compared with the histogram of good texts of the same language by
Jensen-Shannon distance (0 for equal, 1 for disjoint). Short texts have too few
words for a fair comparison, so below a minimum length only the counts of
repetition decide.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmlake.llm.text import with_row_key
from filmlake.session import ensure_checkpoint_dir

SPACES = " \t\n\x0b\f\r"
SPACE_RUN = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
# Capitals, digits, punctuation and non-ASCII characters; with symbols and white space, all but small letters.
CHARACTER_CLASSES = [r"[A-Z]", r"[0-9]", r"[.,;:!?'\"()-]", r"[^\x00-\x7F]"]
# Frequent function words of the languages that are told apart by them.
COMMON_WORDS = {
    "en": ["the", "of", "and", "to", "a", "in", "is", "that", "for", "it", "with", "as"],
    "fr": ["de", "la", "le", "et", "les", "des", "en", "un", "du", "une", "que", "est"],
    "de": ["der", "die", "und", "in", "den", "von", "zu", "das", "mit", "sich", "des", "ist"],
    "es": ["de", "la", "que", "el", "en", "y", "a", "los", "del", "se", "las", "por"],
}
MIN_WORDS = 40
# A short text strays further from its language by chance: the limits are base + slack / sqrt(words).
CHARACTER_LIMIT = (0.20, 0.35)
WORD_LIMIT = (0.15, 1.0)


def _bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for all its uses in an expression."""
    return F.transform(F.array(value), use)[0]


def split_words(text: Column) -> Column:
    trimmed = F.btrim(text, F.lit(SPACES))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, SPACE_RUN))


def repeated_words(words: Column) -> Column:
    """How many words lie in runs of five words that the text holds at least twice."""
    n = F.size(words)
    combine = lambda left, right, shift: F.zip_with(left, F.slice(right, shift + 1, n), lambda x, y: F.xxhash64(x, y))

    def covered(runs: Column) -> Column:
        """Equal runs are neighbours after sorting; add up what each repeated one covers beyond the one before."""
        twice = F.filter(
            runs,
            lambda run, i: (run.hash == F.get(runs, i - 1).hash) | (run.hash == F.get(runs, i + 1).hash),
        )
        return F.aggregate(
            F.array_sort(F.transform(twice, lambda run: run.at)),
            F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n")),
            lambda done, at: F.struct(
                (at + 5).alias("end"), (done.n + at + 5 - F.greatest(at, done.end)).alias("n")
            ),
            lambda done: done.n,
        )

    def count(runs: Column) -> Column:
        places = F.transform(runs, lambda x, i: F.struct(x.alias("hash"), i.alias("at")))
        return F.when(F.size(F.array_distinct(runs)) == F.size(runs), F.lit(0).cast("long")).otherwise(
            _bind(F.sort_array(places), covered)
        )

    # Hashes of runs of two words make those of four, and these with one word more those of five.
    runs = _bind(
        F.transform(words, lambda w: F.xxhash64(w)),
        lambda one: _bind(
            combine(one, one, 1),
            lambda two: F.slice(combine(combine(two, two, 2), one, 4), F.lit(1), n - 4),
        ),
    )
    return F.when(n < 6, F.lit(0).cast("long")).otherwise(_bind(runs, count))


def _common_counts(words: Column, lang: Column) -> Column:
    """Occurrences of each common word of the language, then of all other words."""
    counts = F.lit(None)
    for name, common in COMMON_WORDS.items():
        found = F.filter(words, lambda w: w.isin(common))
        bins = _bind(
            found,
            lambda own: F.array(
                *[F.size(F.filter(own, lambda w: w == word)).cast("double") for word in common],
                (F.size(words) - F.size(own)).cast("double"),
            ),
        )
        counts = F.when(lang == name, bins).otherwise(counts)
    return counts


def measure(documents: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang") -> DataFrame:
    """Per document: the key, its language, counts of words, symbols and repetition, and both histograms."""
    content = F.coalesce(F.col(text).cast("string"), F.lit(""))
    rows = documents.select(F.col(key), F.col(lang).alias("_lang"), content.alias("_text")).withColumn(
        "_words", split_words(F.col("_text"))
    )
    lines = F.filter(F.split("_text", "\n", -1), lambda line: F.btrim(line, F.lit(SPACES)) != "")
    counted = rows.select(
        key,
        "_lang",
        F.length("_text").alias("_length"),
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.regexp_count("_text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        _bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("_words")).alias("n_repeat_words"),
        F.array(*[F.regexp_count("_text", F.lit(c)).cast("double") for c in CHARACTER_CLASSES]).alias("_classes"),
        _common_counts(F.col("_words"), F.col("_lang")).alias("_common"),
    )
    known = F.array(F.col("n_symbols").cast("double"), (F.col("_length") - F.col("word_chars")).cast("double"))
    small = F.col("_length") - F.aggregate(F.concat("_classes", known), F.lit(0.0), lambda a, x: a + x)
    return counted.withColumn("_characters", F.concat("_classes", known, F.array(small))).drop("_classes", "_length")


def _shares(counts: Column) -> Column:
    return _bind(F.aggregate(counts, F.lit(0.0), lambda a, x: a + x), lambda n: F.transform(counts, lambda x: F.try_divide(x, n)))


def jensen_shannon(counts: Column, reference: Column) -> Column:
    """Distance between two histograms of counts; 0 if either is null or empty, as nothing tells them apart."""
    term = lambda p, m: F.when(p > 0, p * F.log2(p / m)).otherwise(0.0)
    parts = F.zip_with(
        _shares(counts), _shares(reference), lambda p, q: (term(p, (p + q) / 2) + term(q, (p + q) / 2)) / 2
    )
    return F.sqrt(F.greatest(F.aggregate(parts, F.lit(0.0), lambda a, x: a + x), F.lit(0.0)))


def language_references(measured: DataFrame) -> DataFrame:
    """Summed histograms of every language over the documents that :func:`measure` describes."""
    sums = lambda name, bins: F.array(*[F.sum(F.col(name)[i]) for i in range(bins)]).alias(f"{name}_reference")
    longest = max(map(len, COMMON_WORDS.values()))
    return measured.groupBy("_lang").agg(
        sums("_characters", len(CHARACTER_CLASSES) + 3), sums("_common", longest + 1)
    )


def judge(
    documents: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang", good: DataFrame | None = None
) -> DataFrame:
    """Per document: the counts of :func:`measure`, both distances, ``base_failed`` and ``kept``.

    ``base_failed`` marks texts of fewer than 10 words and texts with more than
    a fifth of their words in repeated runs. Of the others, those of at least
    ``MIN_WORDS`` words are kept if both distances are within their limits.
    A null or empty text has no words and fails. Documents without a language form a
    language of their own; where no common words are known, characters decide.

    ``good`` lists keys of documents known to be good, which the languages are
    learned from, so that no other document changes a verdict; a language without
    any keeps what passes the base rules. By default the languages are learned from
    all documents that pass the base rules.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    # Read twice, for the references and for the verdicts; one row of numbers a document.
    measured = measure(documents, key, text, lang).checkpoint()
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    examples = measured.where(~failed)
    if good is not None:
        examples = examples.join(good.select(key), key, "left_semi")
    references = language_references(examples).withColumnRenamed("_lang", "_reference_lang")
    within = lambda distance, limit: F.coalesce(distance, F.lit(0.0)) <= limit[0] + limit[1] / F.sqrt(F.greatest("n_words", F.lit(1)))
    near = within(F.col("character_distance"), CHARACTER_LIMIT) & within(F.col("word_distance"), WORD_LIMIT)
    return (
        measured.join(references, F.col("_lang").eqNullSafe(F.col("_reference_lang")), "left")
        .withColumn("character_distance", jensen_shannon(F.col("_characters"), F.col("_characters_reference")))
        .withColumn("word_distance", jensen_shannon(F.col("_common"), F.col("_common_reference")))
        .withColumn("base_failed", failed)
        .withColumn("kept", ~failed & ((F.col("n_words") < MIN_WORDS) | near))
        .select(
            key, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
            "base_failed", "kept", "character_distance", "word_distance",
        )
    )


def keep_good(
    documents: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang", good: DataFrame | None = None
) -> DataFrame:
    """The documents, with all their columns, that :func:`judge` keeps."""
    rows, row = with_row_key(documents, key, text)
    examples = None if good is None else rows.select(row, key).join(good.select(key), key, "left_semi")
    kept = judge(rows, row, text, lang, examples).where("kept").select(row).distinct()
    return rows.join(kept, row, "left_semi").select(documents.columns)
