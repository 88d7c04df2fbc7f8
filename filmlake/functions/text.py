"""Tokenising text lines for word counts."""

from __future__ import annotations

from pyspark.sql import Column

from filmlake.functions.records import as_column, split_fields


def tokens(line: Column | str, separator: str = " ") -> Column:
    """Split on every single separator, keeping empty tokens.

    An empty line gives one empty token and a double space gives an empty token
    between its neighbours. Case, punctuation, tabs and Unicode forms are kept.
    """
    return split_fields(as_column(line), separator)
