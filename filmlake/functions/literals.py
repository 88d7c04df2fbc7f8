"""Python-literal entity lists as Spark columns.

The genre and company fields hold Python list literals such as
``[{'id': 35, 'name': 'Comedy'}]`` or ``[{'name': "Gallo's Reel", 'id': 7}]``.
They are not JSON: strings may use either quote, ``None`` stands for a null
name, lists and dicts may end with a comma, and strings carry Python escapes
such as ``\\xa0``.

Everything here is a built-in expression. A whole-text regular expression
checks the grammar, ``regexp_extract_all`` cuts the list into its dicts, and a
second regular expression reads each dict's id and name. Escapes are decoded
only for names that contain a backslash: the name is cut into escape
sequences and plain runs, and each escape is turned into its code point with
``decode(unhex(...), 'UTF-32')``.

Accepted grammar: ``[`` then zero or more dicts separated by commas, an
optional trailing comma, then ``]``, with any whitespace between tokens. A
dict has the keys ``'id'`` and ``'name'`` (either quote, any order, optional
trailing comma); the id is a decimal integer within BIGINT and the name is a
single- or double-quoted string or ``None``. Further keys may hold any literal,
nested up to ``DEPTH`` levels; they are cut out before the list is read. Anything
else is not a valid list and its record is quarantined.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from filmlake.functions.records import as_column

_WS = r"\s*"
# A backslash escape Python accepts inside a str literal.
_ESCAPE = r"\\(?:x[0-9a-fA-F]{2}|u[0-9a-fA-F]{4}|U00(?:0[0-9a-fA-F]|10)[0-9a-fA-F]{4}|N\{[A-Za-z0-9 \-]+\}|[^xuUN])"
_SQ = r"'(?:[^'\\]++|" + _ESCAPE + r")*+'"
_DQ = r'"(?:[^"\\]++|' + _ESCAPE + r')*+"'
_NAME_VALUE = r"(?:None|" + _SQ + "|" + _DQ + ")"
_ID_VALUE = r"-?[0-9]+"
_ID_KEY = r"""(?:'id'|"id")"""
_NAME_KEY = r"""(?:'name'|"name")"""
_ID_PAIR = _ID_KEY + _WS + ":" + _WS
_NAME_PAIR = _NAME_KEY + _WS + ":" + _WS


def _dict_re(groups: bool) -> str:
    wrap = (lambda p: "(" + p + ")") if groups else (lambda p: p)
    id_first = _ID_PAIR + wrap(_ID_VALUE) + _WS + "," + _WS + _NAME_PAIR + wrap(_NAME_VALUE)
    name_first = _NAME_PAIR + wrap(_NAME_VALUE) + _WS + "," + _WS + _ID_PAIR + wrap(_ID_VALUE)
    return r"\{" + _WS + "(?:" + id_first + "|" + name_first + ")" + _WS + ",?" + _WS + r"\}"


DICT_RE = _dict_re(groups=False)
# Groups: 1 id and 2 name when the id comes first, 3 name and 4 id when the name comes first.
DICT_PARTS_RE = r"\A" + _dict_re(groups=True) + r"\z"
# A dict whose id is captured (group 1) by a lookahead at its opening brace, whatever the key order.
ID_IN_DICT_RE = (
    r"(?=\{" + _WS + "(?:" + _NAME_PAIR + _NAME_VALUE + _WS + "," + _WS + ")?" + _ID_KEY + _WS + ":" + _WS
    + "(" + _ID_VALUE + "))" + DICT_RE
)
LIST_RE = (
    r"\A\[" + _WS + "(?:" + DICT_RE + _WS + "(?:," + _WS + DICT_RE + _WS + ")*+(?:," + _WS + ")?)?" + r"\]\z"
)
# How deep lists and dicts may be nested in the value of a further key.
DEPTH = 4
STRING = "(?:" + _SQ + "|" + _DQ + ")"


def _literal_re(depth: int) -> str:
    """A literal: text, number, True, False, None, or a list or dict of literals."""
    atom = STRING + r"|[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|True|False|None"
    if not depth:
        return "(?:" + atom + ")"
    inner = _literal_re(depth - 1) + _WS
    items = lambda item, end: _WS + "(?:" + item + "(?:," + _WS + "|(?=" + end + ")))*+" + end
    pair = "(?:" + STRING + r"|-?[0-9]+)" + _WS + ":" + _WS + inner
    return "(?:" + atom + r"|\[" + items(inner, r"\]") + r"|\{" + items(pair, r"\}") + ")"


def only_pairs(text: Column, kept: str) -> Column:
    """Cut from dict literals every pair that the pattern ``kept`` does not match; other text stays as it is.

    Pairs, brackets and commas are consumed one after the other, so nothing inside a
    string is ever taken for a pair.
    """
    end = _WS + r"(?:," + _WS + r"|(?=\}))"
    return F.regexp_replace(text, r"((?:" + kept + r")|[\[\]{},\s])|(?<=[{,]\s{0,99})" + STRING + _WS + ":" + _WS + _literal_re(DEPTH) + end, "$1")


ENTITY_PAIR = _ID_PAIR + _ID_VALUE + r"(?![\w.])|" + _NAME_PAIR + _NAME_VALUE


def text_values(text: Column, key: str) -> Column:
    """The quoted text under ``key`` of each dict in a list literal, in order; null unless every dict has one."""
    pair = "(?:'" + key + "'|\"" + key + "\")" + _WS + ":" + _WS + STRING
    one = r"\{" + _WS + pair + _WS + r"(?:," + _WS + r")?\}" + _WS
    plain = only_pairs(text, pair)
    shaped = plain.rlike(r"\A\[" + _WS + "(?:" + one + "(?:," + _WS + r"|(?=\])))*+\]\z")
    values = F.regexp_extract_all(plain, F.lit(r"[{,\s]['\"]" + key + r"['\"]" + _WS + ":" + _WS + "(" + STRING + ")"), 1)
    return F.when(shaped, F.transform(values, py_string_value))


def text_value(text: Column, key: str) -> Column:
    """The quoted text under ``key`` of a dict literal, else null."""
    values = text_values(F.concat(F.lit("["), text, F.lit("]")), key)
    return F.when(F.size(values) == 1, F.get(values, F.lit(0)))


# Two escapes that are one character beyond U+FFFF in UTF-16.
_SURROGATE_PAIR = r"\\u[dD][89abAB][0-9a-fA-F]{2}\\u[dD][c-fC-F][0-9a-fA-F]{2}"
# Pieces of a string body: a surrogate pair, one escape sequence, or a run of plain characters.
BODY_PIECE_RE = _SURROGATE_PAIR + r"|\\(?:x[0-9a-fA-F]{2}|u[0-9a-fA-F]{4}|U[0-9a-fA-F]{8}|N\{[^}]*\}|[0-7]{1,3}|.)|[^\\]+"

# Single-character Python escapes and the characters they stand for.
_SIMPLE_ESCAPES = {
    "\\\\": "\\", "\\'": "'", '\\"': '"', "\\a": "\x07", "\\b": "\x08",
    "\\f": "\x0c", "\\n": "\n", "\\r": "\r", "\\t": "\t", "\\v": "\x0b",
}


def is_entity_list(text: Column | str) -> Column:
    """True when the text is a well-formed list literal of {id, name} dicts with BIGINT ids.

    Built only from expressions with generated code (no lambdas), so the check
    stays inside whole-stage code generation: the grammar is one regular
    expression, and the ids (read in dict order through a lookahead) must all
    survive a cast to BIGINT.
    """
    text = as_column(text)
    shaped = F.coalesce(text.rlike(LIST_RE), F.lit(False))
    ids = F.regexp_extract_all(text, F.lit(ID_IN_DICT_RE), 1)
    # An id outside BIGINT casts to null; joining with a null marker finds it without a lambda.
    joined = F.array_join(ids.try_cast("array<bigint>").cast("array<string>"), ",", "x")
    fits = F.instr(joined, "x") == 0
    return shaped & F.coalesce(fits, F.lit(False))


def entity_dicts(text: Column | str) -> Column:
    """The dict literals of a list, in order, as texts."""
    return F.regexp_extract_all(as_column(text), F.lit(DICT_RE), 0)


def _id_text(d: Column) -> Column:
    # Exactly one of the two id groups matched (the key order decides which); the other is empty.
    return F.concat(F.regexp_extract(d, DICT_PARTS_RE, 1), F.regexp_extract(d, DICT_PARTS_RE, 4))


def _name_text(d: Column) -> Column:
    return F.concat(F.regexp_extract(d, DICT_PARTS_RE, 2), F.regexp_extract(d, DICT_PARTS_RE, 3))


def parse_dicts(dicts: Column) -> Column:
    """Dict texts to ``array<struct<id: bigint, name: string>>``.

    Each step binds its result to a lambda variable, so every regular
    expression runs once per dict (lambdas get no common-subexpression
    elimination).
    """
    raw = F.transform(dicts, lambda d: F.struct(_id_text(d).alias("i"), _name_text(d).alias("n")))
    return F.transform(
        raw,
        lambda e: F.struct(e["i"].try_cast("bigint").alias("id"), py_string_value(e["n"]).alias("name")),
    )


def parse_entity_list(text: Column | str) -> Column:
    """The list as ``array<struct<id: bigint, name: string>>``, element order and repeats kept.

    Only meaningful where :func:`is_entity_list` holds; callers gate on it.
    """
    return parse_dicts(entity_dicts(text))


def py_string_value(literal: Column) -> Column:
    """A Python name literal (quoted string or ``None``) to its text; ``None`` gives null."""
    body = F.substring(literal, F.lit(2), F.length(literal) - 2)
    return (
        F.when(literal == "None", F.lit(None).cast("string"))
        .when(~literal.contains("\\"), body)
        .otherwise(unescape_py(body))
    )


def unescape_py(body: Column) -> Column:
    """Decode Python escapes in a string body: ``\\xa0`` is U+00A0, ``\\'`` a quote, and so on.

    Unknown escapes stay as written, as in Python. Named escapes (``\\N{...}``)
    stay as written too, since they need Unicode's name table. Two escaped
    surrogates in a row are the character they encode; a single one is no
    character and stays as written.
    """
    pieces = F.regexp_extract_all(body, F.lit(BODY_PIECE_RE), 0)
    return F.array_join(F.transform(pieces, _decode_piece), "")


def _code_point(hex_digits: Column) -> Column:
    return F.decode(F.unhex(F.lpad(hex_digits, 8, "0")), "UTF-32")


def _decode_piece(p: Column) -> Column:
    kind = F.substring(p, 2, 1)
    rule = F.when(~p.startswith("\\"), p)
    for escape, char in _SIMPLE_ESCAPES.items():
        rule = rule.when(p == escape, F.lit(char))
    return (
        rule.when(p.rlike(_SURROGATE_PAIR), F.decode(F.unhex(F.concat(F.substring(p, 3, 4), F.substring(p, 9, 4))), "UTF-16BE"))
        .when(p.rlike(r"^\\(?:u|U0000)[dD][89a-fA-F]"), p)
        .when(kind.isin("x", "u", "U"), _code_point(F.substring(p, 3, 8)))
        .when(kind.rlike("[0-7]"), _code_point(F.conv(F.substring(p, 2, 3), 8, 16)))
        .otherwise(p)
    )
