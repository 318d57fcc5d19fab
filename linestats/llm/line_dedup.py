"""Removal of multi-line passages that other documents have already.

A passage is told by its pairs of neighbouring lines: where a pair occurs earlier,
both of its lines go.  So a repeated passage begins and ends where its content does,
whatever lines surround it and however short it is, from two lines on.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linestats.llm.common import row_key, staged


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once and not again for each element."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def text_lines(text: Column) -> Column:
    """The lines of a text, each with the blank lines after it; they join with line ends."""
    return F.split(text, r"\n(?=[^\S\n]*+\S)")


def _bare(line: Column) -> Column:
    """A line without the blank lines after it."""
    return F.substring_index(line, "\n", 1)


def _pair_hashes(lines: Column) -> Column:
    """A hash of every two neighbouring lines; null if the first is blank."""
    one = F.transform(lines, lambda x: F.when(_bare(x).rlike(r"\S"), F.xxhash64(_bare(x))))
    pair = lambda a, b: F.when(a.isNotNull() & b.isNotNull(), F.xxhash64(a, b))
    return _with(one, lambda h: F.zip_with(h, F.slice(h, 2, F.size(h)), pair))


def repeated_pairs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``key, place``: the line pairs to remove, by the place of their first line.

    A pair goes where the same bytes occur earlier, in the order of id and place.
    The first occurrence stays, and so does a pair that shares a line with it.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), row_key(id_col, text).alias("key"), text.alias("text"))
    # An outer explode: for a plain one, Catalyst adds a filter that splits each text again.
    pairs = rows.select("key", F.posexplode_outer(_pair_hashes(text_lines(F.col("text")))).alias("place", "hash"))
    pairs = staged(pairs.where("hash is not null"), "line-pairs")
    often = pairs.groupBy("hash").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("hash")
    # Written as tables, both sides of a join can be split where one pair has very many rows.
    places = pairs.join(staged(often, "frequent-pairs"), "hash").groupBy("key").agg(F.collect_set("place").alias("places"))

    def pair_at(lines: Column) -> Column:
        both = lambda i: F.concat(_bare(F.get(lines, i)), F.lit("\n"), _bare(F.get(lines, i + 1)))
        return F.transform("places", lambda i: F.struct(i.alias("place"), both(i).alias("pair")))

    found = F.explode_outer(_with(text_lines(F.col("text")), pair_at)).alias("found")
    again = staged(rows.join(places, "key").select("id", "key", found).select("id", "key", "found.*"), "repeated-pairs")
    # Grouped and joined by the lines themselves, that is, by their bytes.
    first = again.groupBy("pair").agg(F.min(F.struct("id", "key", "place")).alias("first"))
    apart = (F.col("key") != F.col("first.key")) | (F.col("place") > F.col("first.place") + 1)
    return again.join(staged(first, "first-pairs"), "pair").where(apart).select("key", "place")


def remove_repeated_chunks(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All rows and columns of ``docs``, without the passages that occur earlier.

    A passage has two lines at least, not counting blank ones; a single line that
    repeats stays.  What occurs earlier is judged by the texts as they come in, so the
    first occurrence of every line stays.  A document that has nothing new keeps its
    row and its id, with an empty text.  Null texts stay null.  Rows that agree in id
    and text count as one document.
    """
    gone = repeated_pairs(docs, id_col, text_col).groupBy("key").agg(F.collect_set("place").alias("gone"))
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    key = row_key(id_col, F.coalesce(F.col(text_col), F.lit("")))
    joined = docs.select(row.alias("row"), key.alias("key")).join(gone, "key", "left")

    def kept(lines: Column) -> Column:
        both = F.concat("gone", F.transform("gone", lambda i: i + 1))
        stay = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), both)
        return F.array_join(F.transform(stay, lambda i: F.get(lines, i)), "\n")

    # The text is taken out of the row after the join, so that it is shuffled once.
    text = F.col("row").getField(text_col)
    new = F.when(F.col("gone").isNull(), text).otherwise(_with(text_lines(text), kept))
    return joined.select(F.col("row").withField(f"`{text_col}`", new).alias("row")).select("row.*")
