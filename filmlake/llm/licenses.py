"""License notices in texts, found by ordered signature rules.

A rule is a regular expression over the lower-cased words of a text, joined by
single spaces, so line breaks and punctuation never hide a notice. A text meets
only the rules whose keyword it contains; most texts contain none and stop
there. Where detections overlap, one that lies inside another of equal or
higher priority is suppressed, so "gnu lesser general public license" is not
reported as the GPL as well.

All steps are DataFrame expressions. A text's detections are rows of their own
until they are summed up, so a text with very many of them needs no large row.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SMALL, CAPITAL = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WORD_ANY_CASE = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

# Phrases whose every place is counted, with their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}


class License(NamedTuple):
    """``name`` is a pattern over words; ``keyword`` stands in every text that it matches."""

    label: str
    keyword: str
    name: str
    identifier: str = ""


VERSION = r"(?: version| v)?"
LICENSES = [
    License("apache-2.0", "apache", rf"apache(?: software)?(?: license)?{VERSION} 2(?: 0)?", "apache 2 0"),
    License("apache-1.1", "apache", rf"apache(?: software)?(?: license)?{VERSION} 1 1", "apache 1 1"),
    License("apache", "apache", r"apache(?: software)? license"),
    License("mit", "mit", r"(?:the )?mit license", "mit"),
    License("mit-0", "mit", r"mit no attribution license", "mit 0"),
    License("bsd-2-clause", "bsd", r"(?:bsd 2 clause|2 clause bsd|simplified bsd|freebsd)(?: license)?", "bsd 2 clause"),
    License("bsd-3-clause", "bsd", r"(?:bsd 3 clause|3 clause bsd|new bsd|modified bsd)(?: license)?", "bsd 3 clause"),
    License("bsd-4-clause", "bsd", r"(?:bsd 4 clause|4 clause bsd|original bsd)(?: license)?", "bsd 4 clause"),
    License("bsd", "bsd", r"bsd(?: style)? license"),
    License("0bsd", "bsd", r"(?:zero clause bsd|bsd zero clause|0bsd)(?: license)?", "0bsd"),
    License("gpl-2.0", "general public", rf"(?:gnu )?general public license{VERSION} 2(?: 0)?", "gpl 2 0(?: only| or later)?"),
    License("gpl-3.0", "general public", rf"(?:gnu )?general public license{VERSION} 3(?: 0)?", "gpl 3 0(?: only| or later)?"),
    License("gpl", "general public", r"(?:gnu )?general public license"),
    License("lgpl-2.1", "lesser general", rf"(?:gnu )?lesser general public license{VERSION} 2 1", "lgpl 2 1(?: only| or later)?"),
    License("lgpl-3.0", "lesser general", rf"(?:gnu )?lesser general public license{VERSION} 3(?: 0)?", "lgpl 3 0(?: only| or later)?"),
    License("lgpl", "general public", r"(?:gnu )?(?:lesser|library) general public license"),
    License("agpl-3.0", "affero", rf"(?:gnu )?affero general public license{VERSION} 3(?: 0)?", "agpl 3 0(?: only| or later)?"),
    License("agpl", "affero", r"(?:gnu )?affero general public license"),
    License("gfdl", "free documentation", r"(?:gnu )?free documentation license", r"gfdl 1 [123](?: only| or later)?"),
    License("mpl-1.1", "mozilla", rf"mozilla public license{VERSION} 1 1", "mpl 1 1"),
    License("mpl-2.0", "mozilla", rf"mozilla public license{VERSION} 2(?: 0)?", "mpl 2 0"),
    License("mpl", "mozilla", r"mozilla public license"),
    License("epl-1.0", "eclipse", rf"eclipse public license{VERSION} 1(?: 0)?", "epl 1 0"),
    License("epl-2.0", "eclipse", rf"eclipse public license{VERSION} 2(?: 0)?", "epl 2 0"),
    License("edl-1.0", "eclipse", rf"eclipse distribution license{VERSION} 1(?: 0)?"),
    License("cddl-1.0", "common development", r"common development and distribution license", r"cddl 1 [01]"),
    License("cpl-1.0", "common public", r"common public license", "cpl 1 0"),
    License("isc", "isc", r"isc license", "isc"),
    License("zlib", "zlib", r"zlib(?: libpng)? license", "zlib"),
    License("boost-1.0", "boost", r"boost software license", "bsl 1 0"),
    License("artistic-2.0", "artistic", r"artistic license(?: 2(?: 0)?)?", "artistic 2 0"),
    License("unlicense", "unlicense", r"(?:the )?unlicense", "unlicense"),
    License("wtfpl", "wtfpl", r"wtfpl", "wtfpl"),
    License("python-2.0", "python", r"python software foundation license", "psf 2 0"),
    License("postgresql", "postgresql", r"postgresql license", "postgresql"),
    License("openssl", "openssl", r"openssl license", "openssl"),
    License("php-3.01", "php", r"php license", "php 3 01"),
    License("ruby", "ruby", r"ruby license", "ruby"),
    License("eupl-1.2", "european union public", r"european union public licen[cs]e", r"eupl 1 [12]"),
    License("ms-pl", "microsoft", r"microsoft public license", "ms pl"),
    License("ms-rl", "microsoft", r"microsoft reciprocal license", "ms rl"),
    License("upl-1.0", "universal permissive", r"universal permissive license", "upl 1 0"),
    License("osl-3.0", "open software", r"open software license", "osl 3 0"),
    License("afl-3.0", "academic free", r"academic free license", "afl 3 0"),
    License("odbl-1.0", "database license", r"open(?: data commons open)? database license", "odbl 1 0"),
    License("odc-by-1.0", "open data commons", r"open data commons attribution license", "odc by 1 0"),
    License("ofl-1.1", "open font", r"(?:sil )?open font license", "ofl 1 1"),
    License("vim", "vim", r"vim license", "vim"),
    License("w3c", "w3c", r"w3c software(?: notice and)? license", "w3c"),
    License("cc0-1.0", "cc0", r"cc0", "cc0 1 0"),
    License("cc-by", "cc", r"cc by(?: [1-4] [05])?", r"cc by [1-4] [05]"),
    License("cc-by-sa", "cc", r"cc by sa(?: [1-4] [05])?", r"cc by sa [1-4] [05]"),
    License("cc-by-nd", "cc", r"cc by nd(?: [1-4] [05])?", r"cc by nd [1-4] [05]"),
    License("cc-by-nc", "cc", r"cc by nc(?: [1-4] [05])?", r"cc by nc [1-4] [05]"),
    License("cc-by-nc-sa", "cc", r"cc by nc sa(?: [1-4] [05])?", r"cc by nc sa [1-4] [05]"),
    License("cc-by-nc-nd", "cc", r"cc by nc nd(?: [1-4] [05])?", r"cc by nc nd [1-4] [05]"),
    License("cc-by", "creative commons", r"creative commons attribution(?: license)?"),
    License("cc-by-sa", "creative commons", r"creative commons attribution share ?alike(?: license)?"),
    License("cc-by-nd", "creative commons", r"creative commons attribution no ?deriv(?:ative)?s(?: license)?"),
    License("cc-by-nc", "creative commons", r"creative commons attribution non ?commercial(?: license)?"),
    License("public-domain", "public domain", r"(?:in|into|to) the public domain"),
]

# Wording around a license's name that makes a notice certain, from the most to the least telling.
IDENTIFIER = "spdx license identifier {identifier}"
GRANT = (
    r"(?:licensed|released|distributed|available|published|provided|redistribute it|use it) under"
    r"(?: the)?(?: terms of)?(?: the)?(?: conditions of)?(?: the)? {name}"
)
ADDRESS = r"opensource org licen[sc]es? {identifier}"
# Notices that name no license: label, keyword and pattern.
NOTICES = [
    ("reserved", "rights reserved", r"(?:all|some|no) rights reserved"),
    ("copyright", "copyright", r"copyright(?: c)?(?: by)? (?:19|20)[0-9]{2}"),
    ("proprietary", "proprietary", r"proprietary and confidential"),
    ("proprietary", "permission", r"without(?: the)?(?: express| prior)?(?: written)? permission"),
    ("warranty", "warrant", r"without warrant(?:y|ies) of any kind"),
    ("as-is", "as is", r"provided as is"),
]


class Rule(NamedTuple):
    priority: int
    label: str
    keyword: str
    pattern: str


def signature_rules() -> list[Rule]:
    """All rules in order of priority: identifiers, grants, addresses, bare names, general notices."""
    identified = [x for x in LICENSES if x.identifier]
    rules = [Rule(1, x.label, "spdx", IDENTIFIER.format(identifier=x.identifier)) for x in identified]
    rules += [Rule(2, x.label, x.keyword, GRANT.format(name=x.name)) for x in LICENSES]
    rules += [Rule(3, x.label, "opensource", ADDRESS.format(identifier=x.identifier)) for x in identified]
    rules += [Rule(4, x.label, x.keyword, x.name) for x in LICENSES]
    return rules + [Rule(5, *notice) for notice in NOTICES]


# Every rule and phrase contains one of these; texts without them are not searched.
STEMS = ["licen", "cc", "rights", "spdx", "copyright", "public", "permission", "proprietary", "warrant", "provided",
         "apache", "bsd", "wtfpl", "commons"]

# How sure a detection of each priority makes a text's license.
CONFIDENCE = {1: 1.0, 2: 0.95, 3: 0.9, 4: 0.7, 5: 0.3}


def _count_words(padded: Column) -> Column:
    return F.length(padded) - F.length(F.replace(padded, F.lit(" "), F.lit("")))


def detect(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every place a rule matches: one row each, or one without a rule for a text that has none.

    Columns: ``row`` (one value an input row), ``key``, ``n_words``, ``priority``
    (0 for the counted phrases), ``label``, ``start`` and ``end`` in words.
    """
    rules = [Rule(0, label, phrase.split()[0], phrase) for phrase, label in PHRASES.items()] + signature_rules()
    table = F.array(*[F.struct(*[F.lit(v).alias(n) for n, v in rule._asdict().items()]) for rule in rules])
    content = F.coalesce(F.col(text).cast("string"), F.lit(""))
    words = F.regexp_replace(F.translate("_text", CAPITAL, SMALL), NOT_WORD, " ")
    suspicious = F.transform(
        F.array(F.lower("_text")), lambda lower: reduce(Column.__or__, [lower.contains(stem) for stem in STEMS])
    )[0]
    return (
        documents.select(F.monotonically_increasing_id().alias("row"), F.col(key).alias("key"), content.alias("_text"))
        .withColumn("n_words", F.regexp_count("_text", F.lit(WORD_ANY_CASE)).cast("long"))
        .withColumn("_words", F.when(suspicious, F.concat(F.lit(" "), F.btrim(words), F.lit(" "))))
        .select(
            "row", "key", "n_words", "_words",
            F.explode_outer(F.filter(table, lambda rule: F.contains(F.col("_words"), rule.keyword))).alias("_rule"),
        )
        # The space after a match is left for the next one to start with.
        .withColumn("_pattern", F.concat(F.lit(" (?:"), F.col("_rule.pattern"), F.lit(")(?= )")))
        .withColumn("_matches", F.regexp_extract_all("_words", F.col("_pattern"), F.lit(0)))
        .withColumn("_gaps", F.when(F.size("_matches") > 0, F.split("_words", F.col("_pattern"), -1)))
        .select("row", "key", "n_words", "_rule", F.explode_outer(F.arrays_zip("_matches", "_gaps")).alias("_place"))
        .select(
            "row", "key", "n_words",
            F.col("_rule.priority").alias("priority"), F.col("_rule.label").alias("label"),
            F.col("_rule.pattern").alias("pattern"),
            _count_words(F.col("_place._gaps")).alias("_gap"), _count_words(F.col("_place._matches")).alias("_size"),
            F.monotonically_increasing_id().alias("_order"),
        )
    )


def scan(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: words, places of the counted phrases, license labels and a confidence.

    ``labels`` are those of detections that no other of equal or higher priority
    contains, with the labels of the counted phrases; ``score`` is the
    confidence of the best detection, 0 without any. Null and empty texts have
    no words and no labels; repeated rows are reported each.
    """
    found = detect(documents, key, text).repartition("row")
    so_far = Window.partitionBy("row", "priority", "label", "pattern").orderBy("_order")
    found = found.withColumn("end", F.sum(F.col("_gap") + F.col("_size")).over(so_far)).withColumn(
        "start", F.col("end") - F.col("_size")
    )
    # What follows the last match of a rule is a gap without a match.
    real = F.col("_size").isNotNull()
    # Longer detections come first where several start together; equal spans go by priority.
    earlier = (
        Window.partitionBy("row")
        .orderBy("start", F.col("end").desc(), "priority", "label", "_order")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    covers = [
        (F.col("priority") >= p) & (F.max(F.when(real & F.col("priority").between(1, p), F.col("end"))).over(earlier) >= F.col("end"))
        for p in CONFIDENCE
    ]
    contained = covers[0]
    for cover in covers[1:]:
        contained = contained | F.coalesce(cover, F.lit(False))
    found = found.withColumn("_kept", real & (F.col("priority") > 0) & ~F.coalesce(contained, F.lit(False)))
    phrase = real & (F.col("priority") == 0)
    confidence = F.lit(0.0)
    for priority, value in CONFIDENCE.items():
        confidence = F.when(F.col("priority") == priority, F.lit(value)).otherwise(confidence)
    joined = lambda which: F.array_join(F.array_sort(F.collect_set(F.when(which, F.col("label")))), ",")
    return (
        found.groupBy("row")
        .agg(
            F.first("key").alias(key),
            F.first("n_words").alias("n_words"),
            F.count(F.when(phrase, 1)).alias("n_base"),
            F.min(F.when(phrase, F.col("start"))).alias("first_word"),
            F.max(F.when(phrase, F.col("start"))).alias("last_word"),
            joined(phrase).alias("base_labels"),
            joined(phrase | F.col("_kept")).alias("labels"),
            F.coalesce(F.max(F.when(F.col("_kept") | phrase, F.greatest(confidence, F.when(phrase, 0.3)))), F.lit(0.0)).alias("score"),
        )
        .drop("row")
    )
