"""Tokenizing text lines and counting words."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linestats.functions import text as T
from linestats.session import staged


def _cols(keep: Sequence[str]) -> list:
    return [F.col(c) for c in keep]


def tokenize(df: DataFrame, col: str = "value", keep: Sequence[str] = ()) -> DataFrame:
    """One row per whitespace token of ``col``: ``keep`` columns and ``word``.

    Tokens are runs of characters other than space, tab, LF, CR and form feed,
    kept exactly.  Null, empty and blank values give no rows.
    """
    return df.select(*_cols(keep), F.explode(T.whitespace_tokens(F.col(col))).alias("word"))


def term_sequences(
    df: DataFrame, col: str = "value", keep: Sequence[str] = (), drop_empty: bool = True
) -> DataFrame:
    """One row per physical line (piece) of ``col`` that holds a term.

    A value is cut at LF, CR or CRLF into pieces numbered from 1 (empty pieces
    are counted); ``terms`` are the piece's runs of characters other than
    space, tab, LF, VT, FF and CR.  Columns: ``keep``, ``piece``, ``terms``.
    Pieces without terms are dropped unless ``drop_empty`` is false (consumers
    that explode the terms anyway can skip that filter).
    """
    exploded = df.select(*_cols(keep), F.posexplode(T.pieces(F.col(col))).alias("__p", "__text"))
    seqs = exploded.select(
        *_cols(keep),
        (F.col("__p") + 1).cast("int").alias("piece"),
        T.piece_terms(F.col("__text")).alias("terms"),
    )
    return seqs.where(F.size("terms") > 0) if drop_empty else seqs


def clean_words(df: DataFrame, col: str = "value", keep: Sequence[str] = ()) -> DataFrame:
    """One row per clean word of ``col``: ``keep`` columns and ``word``.

    Pieces are split at hyphens and single whitespace characters; a piece with
    an ASCII digit, an underscore or a period before its last character is
    rejected; the rest keep only ASCII letters, lower-cased.  A kept piece
    without letters is the empty word ''.
    """
    return df.select(*_cols(keep), F.explode(T.clean_words(F.col(col))).alias("word"))


def count_words(words: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``by`` columns, ``word`` and ``n``, the occurrences of each word.

    The aggregation is partial on the map side, so a frequent word costs one
    row per task in the shuffle, not one per occurrence.
    """
    return words.groupBy(*by, "word").agg(F.count(F.lit(1)).alias("n"))


def word_count(df: DataFrame, col: str = "value") -> DataFrame:
    """Whitespace-token counts: ``word``, ``n``."""
    return count_words(tokenize(df, col))


def clean_word_count(df: DataFrame, col: str = "value") -> DataFrame:
    """Clean-word counts over all rows: ``word``, ``n``."""
    return count_words(clean_words(df, col))


def clean_word_count_by(df: DataFrame, by: str, col: str = "value") -> DataFrame:
    """Clean-word counts per ``by`` (a file or source): ``by``, ``word``, ``n``.

    A null ``by`` forms its own group.
    """
    return count_words(clean_words(df, col, keep=[by]), by=[by])


def replace_word_counts(stored: DataFrame, lines: DataFrame, source: str = "source") -> DataFrame:
    """Word counts per file after the files of ``lines`` were read again.

    ``stored`` has ``source, word, n``; ``lines`` has ``source, value`` and holds whole
    files.  Their new counts take the place of all they had, so words that a file lost
    go.  Other files keep their counts.  Adds ``refreshed``: whether the count is new.
    """
    again = lines.select(source).distinct()
    kept = stored.select(source, "word", "n").join(again, source, "left_anti")
    fresh = clean_word_count_by(lines, source)
    return kept.withColumn("refreshed", F.lit(False)).unionByName(fresh.withColumn("refreshed", F.lit(True)))


def word_weights(counts: DataFrame, source: str = "file") -> DataFrame:
    """Weigh each word of a file by how typical it is of that file (tf-idf).

    ``counts`` has ``source, word, n`` and is read several times; pass a materialized
    table.  Adds ``files``, the number of files with the word, and ``weight``, which is
    ``n * ln(F / files)`` for ``F`` files in all: 0 for a word that every file has.
    """
    files = counts.groupBy("word").agg(F.count(F.lit(1)).alias("files"))
    # One row: the number of files.
    whole = F.broadcast(counts.select(source).distinct().agg(F.count(F.lit(1)).alias("__all")))
    # Written as a table first, so that a word which very many files have can be split.
    joined = counts.join(staged(files, "files-of-words").hint("merge"), "word").crossJoin(whole)
    weight = F.col("n") * F.log(F.col("__all") / F.col("files"))
    return joined.select(source, "word", "n", "files", weight.alias("weight"))
