"""Splitting texts into tokens, as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token is a run of letters, marks, digits and '_' or any other single
# character that is not white space or a separator.
TOKEN_PATTERN = r"[\p{L}\p{M}\p{N}_]+|[^\s\p{Z}]"
# Tokens of the first kind ("word" tokens) are the only ones segmentation joins.
WORD_TOKEN_PATTERN = r"^[\p{L}\p{M}\p{N}_]+$"
# Runs of Unicode white space, no-break spaces included.
WHITESPACE_PATTERN = r"(?U)[\s\p{Z}]+"


def tokenize(text: Column) -> Column:
    """Tokens of ``text`` in order; null text has none."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(TOKEN_PATTERN), 0)


def whitespace_split(text: Column) -> Column:
    """Non-empty pieces of ``text`` split on Unicode white space (null as empty)."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), WHITESPACE_PATTERN), lambda x: x != "")
