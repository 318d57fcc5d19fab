"""Tokenizer expressions.

Three tokenizers exist on purpose; they differ in which characters separate
tokens and in what they keep:

* whitespace tokens: runs of characters other than space, tab, LF, CR and form
  feed.  Vertical tab and no-break space belong to tokens.
* terms of a physical line: a value is first cut at LF, CR or CRLF into pieces,
  then each piece is split on space, tab, LF, VT, FF and CR.
* clean words: split at hyphens and at every single whitespace character, keep
  pieces without ASCII digits, underscores or a non-final period, then keep
  only ASCII letters, lower-cased.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separators of whitespace tokens: space, tab, LF, CR, form feed.
TOKEN_SEPARATORS = "[ \\t\\n\\r\\f]+"
# Line breaks that cut a value into pieces: CRLF, CR or LF.
PIECE_BREAK = "\\r\\n|\\r|\\n"
# Separators of terms inside a piece: space, tab, LF, VT, FF, CR.
TERM_SEPARATORS = "[ \\t\\n\\x0B\\f\\r]+"
# Clean-word splitting: each single hyphen or whitespace character.
CLEAN_SPLIT = "[ \\t\\n\\x0B\\f\\r-]"
# A clean-word piece is kept when it has no digit or underscore and at most one
# period, which must be its last character.
CLEAN_KEEP = "\\A[^0-9_.]*\\.?\\z"


def _split_nonempty(col: Column, pattern: str) -> Column:
    return F.array_remove(F.split(col, pattern), F.lit(""))


def whitespace_tokens(col: Column) -> Column:
    """Array of whitespace tokens of ``col`` (null for a null value)."""
    return _split_nonempty(col, TOKEN_SEPARATORS)


def pieces(col: Column) -> Column:
    """Array of the physical lines of ``col``, empty pieces included."""
    return F.split(col, PIECE_BREAK)


def piece_terms(piece: Column) -> Column:
    """Array of the terms of one piece, in order."""
    return _split_nonempty(piece, TERM_SEPARATORS)


def clean_pieces(col: Column) -> Column:
    """Non-empty hyphen/whitespace pieces of ``col`` before filtering."""
    return _split_nonempty(col, CLEAN_SPLIT)


def is_clean_piece(piece: Column) -> Column:
    return piece.rlike(CLEAN_KEEP)


def normalize_clean(piece: Column) -> Column:
    """ASCII letters of ``piece``, lower-cased; may be the empty string."""
    return F.lower(F.regexp_replace(piece, "[^a-zA-Z]", ""))


def clean_words(col: Column) -> Column:
    """Array of clean words of ``col``, computed without leaving the JVM."""
    kept = F.filter(clean_pieces(col), is_clean_piece)
    return F.transform(kept, normalize_clean)
