"""Tokenizing text columns.

Tokens come from lower-casing a line and splitting it on a regular
expression.  The pattern is Java's: ``\\W`` and ``\\w`` are ASCII-only, so
``café`` splits into ``caf``.  ``WORD_SEPARATORS`` yields words;
``WORD_RUNS`` yields the separators between words instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_SEPARATORS = r"\W+"
WORD_RUNS = r"\w+"


def split_tokens(line: str | Column, pattern: str = WORD_SEPARATORS) -> Column:
    """Array of the non-empty pieces of ``lower(line)`` split at ``pattern``."""
    col = F.col(line) if isinstance(line, str) else line
    pieces = F.split(F.lower(col), pattern, -1)
    return F.filter(pieces, lambda p: F.length(p) > 0)


def explode_tokens(line: str | Column, pattern: str = WORD_SEPARATORS) -> Column:
    """One row per non-empty piece; a null or empty line gives no rows."""
    return F.explode(split_tokens(line, pattern))
