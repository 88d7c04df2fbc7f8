"""The validation rules restated in plain SQL (DuckDB dialect), for checking the Spark jobs.

``classified_sql(source)`` returns common table expressions that classify
every row of ``source`` (a relation with a ``line`` column) and end in a
relation named ``classified`` with ``reason``, the typed movie columns and the
genre and company dict texts. The list grammar is the same as the Spark
expressions', written for RE2 (no possessive quantifiers).
"""

from __future__ import annotations

from filmlake.functions import literals as L


def _re2(pattern: str) -> str:
    return pattern.replace("*+", "*").replace("++", "+")


def _lit(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


LIST_RE = _lit(_re2(L.LIST_RE))
DICT_RE = _lit(_re2(L.DICT_RE))
PARTS_RE = _lit(_re2(L.DICT_PARTS_RE))
PIECE_RE = _lit(_re2(L.BODY_PIECE_RE))
DIGITS = "'[0-9]+'"
DECIMAL = r"'[+-]?[0-9]+(\.[0-9]+)?'"
MDY = "'[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}'"


def list_valid(text: str) -> str:
    ids_fit = (
        f"list_bool_and(list_transform(regexp_extract_all({text}, {DICT_RE}, 0), "
        f"lambda d: TRY_CAST(regexp_extract(d, {PARTS_RE}, 1) || regexp_extract(d, {PARTS_RE}, 4) AS BIGINT) IS NOT NULL))"
    )
    return f"coalesce(regexp_full_match({text}, {LIST_RE}) AND coalesce({ids_fit}, true), false)"


def dict_id(d: str) -> str:
    return f"TRY_CAST(regexp_extract({d}, {PARTS_RE}, 1) || regexp_extract({d}, {PARTS_RE}, 4) AS BIGINT)"


def _piece(p: str) -> str:
    simple = {
        "\\\\": "'\\'", "\\'": "''''", '\\"': "'\"'", "\\a": "chr(7)", "\\b": "chr(8)", "\\f": "chr(12)",
        "\\n": "chr(10)", "\\r": "chr(13)", "\\t": "chr(9)", "\\v": "chr(11)",
    }
    whens = " ".join(f"WHEN {p} = {_lit(k)} THEN {v}" for k, v in simple.items())
    return (
        f"CASE WHEN NOT starts_with({p}, '\\') THEN {p} {whens} "
        f"WHEN substr({p}, 2, 1) IN ('x', 'u', 'U') THEN chr(CAST('0x' || substr({p}, 3) AS INTEGER)) "
        f"WHEN regexp_full_match(substr({p}, 2, 1), '[0-7]') THEN chr(CAST('0o' || substr({p}, 2) AS INTEGER)) "
        f"ELSE {p} END"
    )


def dict_name(d: str) -> str:
    lit = f"(regexp_extract({d}, {PARTS_RE}, 2) || regexp_extract({d}, {PARTS_RE}, 3))"
    body = f"substr({lit}, 2, length({lit}) - 2)"
    decoded = f"array_to_string(list_transform(regexp_extract_all({body}, {PIECE_RE}, 0), lambda p: {_piece('p')}), '')"
    return f"CASE WHEN {lit} = 'None' THEN NULL WHEN NOT contains({lit}, '\\') THEN {body} ELSE {decoded} END"


def classified_sql(source: str) -> str:
    """CTEs classifying ``source`` (which must expose ``line``); the last one is ``classified``."""
    return f"""
_src AS ({source}),
_split AS (SELECT *, string_split(line, chr(9)) AS _f FROM _src),
_checked AS (
  SELECT *,
    line IS NULL OR len(_f) <> 24 AS _bad_arity,
    CASE WHEN regexp_full_match(_f[3], {DIGITS}) AND TRY_CAST(_f[3] AS BIGINT) > 0 THEN TRY_CAST(_f[3] AS BIGINT) END AS budget,
    CASE WHEN regexp_full_match(_f[16], {DIGITS}) AND TRY_CAST(_f[16] AS BIGINT) > 0 THEN TRY_CAST(_f[16] AS BIGINT) END AS revenue,
    CASE WHEN regexp_full_match(_f[6], {DIGITS}) THEN TRY_CAST(_f[6] AS BIGINT) END AS movie_id,
    CASE WHEN regexp_full_match(_f[11], {DECIMAL}) THEN TRY_CAST(_f[11] AS DOUBLE) END AS popularity,
    CASE WHEN regexp_full_match(_f[15], {MDY}) THEN try_strptime(_f[15], '%m/%d/%Y') END AS _date,
    CASE WHEN regexp_full_match(_f[23], {DECIMAL}) THEN TRY_CAST(_f[23] AS DOUBLE) END AS voting_score,
    CASE WHEN regexp_full_match(_f[24], {DIGITS}) THEN TRY_CAST(_f[24] AS INTEGER) END AS voting_count,
    _f[21] AS title, _f[4] AS genres_text, _f[13] AS companies_text
  FROM _split
),
classified AS (
  SELECT *,
    CASE
      WHEN _bad_arity THEN 'arity'
      WHEN budget IS NULL THEN 'budget'
      WHEN revenue IS NULL THEN 'revenue'
      WHEN movie_id IS NULL THEN 'movie_id'
      WHEN popularity IS NULL THEN 'popularity'
      WHEN _date IS NULL OR year(_date) < 1 THEN 'release_date'
      WHEN voting_score IS NULL THEN 'voting_score'
      WHEN voting_count IS NULL THEN 'voting_count'
      WHEN NOT {list_valid('genres_text')} THEN 'genres'
      WHEN NOT {list_valid('companies_text')} THEN 'companies'
    END AS reason,
    CAST(year(_date) AS INTEGER) AS release_year,
    CAST(month(_date) AS INTEGER) AS release_month
  FROM _checked
)"""


# Timestamps are read as naive UTC values, as Spark returns them.
UTC_TS = """timezone('UTC', "timestamp")"""
FEED_SOURCE = f'SELECT key, topic, "partition", "offset", {UTC_TS} AS "timestamp", decode(value) AS line FROM feed_messages'
DISTINCT_FEED_SOURCE = (
    f'SELECT DISTINCT key, topic, "partition", "offset", {UTC_TS} AS "timestamp", decode(value) AS line FROM feed_messages'
)
TYPED = "movie_id, budget, popularity, release_year, release_month, revenue, title, voting_score, voting_count"
