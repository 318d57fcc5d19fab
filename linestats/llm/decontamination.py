"""Benchmark items that leaked into documents, found despite small changes.

An item with an error budget of ``e`` edits is cut into ``e + 1`` pieces.  By the
pigeonhole principle at least one piece is unchanged in any copy within the
budget.  Pieces are joined with the documents by hash.  Around each hit, Myers'
bit-parallel algorithm computes the edit distance of the whole item (Myers, *A Fast
Bit-Vector Algorithm for Approximate String Matching*, 1999).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linestats.llm.common import HashFilter, row_key, staged

ERROR_RATE = 0.05
MIN_CHARACTERS = 40
HASHED_CHARACTERS = 16  # of each piece; pieces of items from 80 characters on all have as many
STRETCH = 1 << 16
_BASE = 0x9E3779B97F4A7C15
_MIX = np.uint64(0xD6E8FEB86659FD93)


def _powers(base: int) -> np.ndarray:
    factors = np.full(STRETCH + HASHED_CHARACTERS, base, np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


_UP, _DOWN = _powers(_BASE), _powers(pow(_BASE, -1, 1 << 64))


def substring_hashes(text: str, sizes: list[int]) -> Iterator[tuple[int, np.ndarray]]:
    """Hashes of all substrings that have one of the ``sizes``, in runs of neighbours.

    Each run comes with the place of its first substring.
    """
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    for start in range(0, len(codes), STRETCH):
        part = codes[start : start + STRETCH + HASHED_CHARACTERS - 1]
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(part * _UP[: len(part)], out=sums[1:])
        for size in sizes:
            many = min(STRETCH, len(part) - size + 1)
            if many > 0:
                found = (sums[size : size + many] - sums[:many]) * _DOWN[:many] + np.uint64(size)
                found *= _MIX
                yield start, found ^ found >> np.uint64(32)


def normalized(text: str) -> str:
    """Lower case, with single spaces."""
    return " ".join(text.lower().split())


def pieces_of(item: str, errors: int) -> list[tuple[int, str]]:
    """``errors + 1`` pieces of about equal length, each with its place."""
    cuts = [len(item) * k // (errors + 1) for k in range(errors + 2)]
    return [(a, item[a:b]) for a, b in zip(cuts, cuts[1:])]


def best_match(item: str, text: str) -> tuple[int, int]:
    """The least edit distance of ``item`` from any part of ``text``, and that part's end."""
    masks: dict[str, int] = {}
    for i, c in enumerate(item):
        masks[c] = masks.get(c, 0) | 1 << i
    full, top = (1 << len(item)) - 1, 1 << (len(item) - 1)
    plus, minus, score = full, 0, len(item)
    best = (score, 0)
    for at, c in enumerate(text, 1):
        match = masks.get(c, 0)
        vertical = match | minus
        horizontal = (((match & plus) + plus) ^ plus) | match
        up = minus | ~(horizontal | plus) & full
        down = plus & horizontal
        score += bool(up & top) - bool(down & top)
        up, down = up << 1 & full, down << 1 & full
        plus = down | ~(vertical | up) & full
        minus = up & vertical
        best = min(best, (score, at))
    return best


def budget(item: str, error_rate: float) -> int:
    """The edits that a copy of an item may have; short items say too little for any."""
    return int(len(item) * error_rate) if len(item) >= MIN_CHARACTERS else 0


def inside_word(item: str, text: str, begin: int) -> bool:
    """Whether the copy of ``item`` at ``begin`` starts or ends within a longer word."""
    end = begin + len(item)
    return (item[0].isalnum() and text[max(0, begin - 1) : begin].isalnum()) or (item[-1].isalnum() and text[end : end + 1].isalnum())


def normalized_items(benchmark: DataFrame, id_col: str, text_col: str, shortest: int) -> DataFrame:
    """``number, item_id, item``: the items of at least ``shortest`` characters."""
    kinds = pa.schema([("item_id", pa.int64()), ("item", pa.string())])

    def normalize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            items = [normalized(x) for x in batch.column("item").to_pylist()]
            kept = pa.array([len(x) >= shortest for x in items], pa.bool_())
            yield pa.record_batch([batch.column("item_id"), pa.array(items, pa.string())], schema=kinds).filter(kept)

    rows = benchmark.select(F.col(id_col).cast("long").alias("item_id"), F.col(text_col).alias("item")).dropna()
    items = rows.mapInArrow(normalize, "item_id long, item string")
    return staged(items.withColumn("number", F.monotonically_increasing_id()), "benchmark-items")


def item_pieces(items: DataFrame, error_rate: float) -> DataFrame:
    """``hash, size, number, place, length, errors``: the pieces of all items."""
    kinds = pa.schema([(c, pa.int64()) for c in ("hash", "size", "number", "place", "length", "errors")])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for number, item in zip(batch.column("number").to_pylist(), batch.column("item").to_pylist()):
                errors = budget(item, error_rate)
                for place, piece in pieces_of(item, errors):
                    size = min(len(piece), HASHED_CHARACTERS)
                    _, found = next(substring_hashes(piece[:size], [size]))
                    out.append((int(found.view(np.int64)[0]), size, number, place, len(item), errors))
            yield pa.record_batch([pa.array([x[k] for x in out], pa.int64()) for k in range(6)], schema=kinds)

    pieces = items.select("number", "item").mapInArrow(cut, ", ".join(f"{c} long" for c in kinds.names))
    return staged(pieces, "benchmark-pieces")


def piece_hits(rows: DataFrame, pieces: DataFrame) -> DataFrame:
    """``a, b, at, hash``: where documents may hold a piece."""
    sizes = sorted(r["size"] for r in pieces.select("size").distinct().collect())  # 1 to HASHED_CHARACTERS
    known = HashFilter(pieces)
    kinds = pa.schema([(c, pa.int64()) for c in ("a", "b", "at", "hash")])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = (batch.column(c).to_numpy() for c in "ab")
            found = []
            for i, text in enumerate(batch.column("text")):
                for start, hashes in substring_hashes(normalized(text.as_py()), sizes):
                    at = np.flatnonzero(known.has(hashes))
                    if len(at):
                        found.append((np.full(len(at), i), at + start, hashes[at]))
            if found:
                doc, at, hashes = map(np.concatenate, zip(*found))
                yield pa.record_batch([pa.array(x) for x in (a[doc], b[doc], at, hashes.view(np.int64))], schema=kinds)

    return rows.select("key.a", "key.b", "text").mapInArrow(scan, "a long, b long, at long, hash long")


def suspect_parts(rows: DataFrame, copies: DataFrame) -> DataFrame:
    """``row, doc_id, number, errors, first, begin, part``: the text around each possible copy.

    ``first`` is where the part begins, ``begin`` where the copy should, within the part.
    """
    names = "row long, doc_id long, number long, errors long, first long, begin long, part string"
    kinds = pa.schema([(c, pa.int64()) for c in ("row", "doc_id", "number", "errors", "first", "begin")] + [("part", pa.string())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for row, doc, text, found in zip(*(batch.column(c) for c in ("row", "doc_id", "text", "copies"))):
                text, last = normalized(text.as_py()), None
                for number, errors, length, begin in sorted(tuple(x.values()) for x in found.as_py()):
                    # Hits of one copy's pieces begin within the budget of each other.
                    if last and last[0] == number and begin - last[1] <= errors:
                        continue
                    last = number, begin
                    first = max(0, begin - 2 * errors - 1)
                    part = text[first : begin + length + 3 * errors + 1]
                    out.append((row.as_py(), doc.as_py(), number, errors, first, begin - first, part))
            columns = [pa.array([x[k] for x in out], kind.type) for k, kind in enumerate(kinds)]
            yield pa.record_batch(columns, schema=kinds)

    of_document = copies.groupBy("a", "b").agg(F.collect_set(F.struct("number", "errors", "length", "begin")).alias("copies"))
    texts = rows.select("doc_id", "key.a", "key.b", "text").join(of_document, ["a", "b"])
    numbered = texts.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text", "copies")
    return staged(numbered.mapInArrow(cut, names), "suspect-parts")


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    error_rate: float = ERROR_RATE,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    shortest: int = 1,
) -> DataFrame:
    """``doc_id, item_id, errors, start, end`` for every leaked item of a document.

    A document holds an item if some part of it is within ``error_rate`` edits per
    character of the whole item, after lower-casing and with single spaces.
    ``start`` to ``end`` is where the best match lies in that form of the text,
    ``start`` give or take the errors.  Items under ``MIN_CHARACTERS`` must occur
    unchanged and as whole words, and those under ``shortest`` are not searched.
    Null texts, items and item ids and empty items never match; repeated rows are
    each reported.
    """
    text = F.col(text_col)
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), row_key(id_col, text_col).alias("key"), text.alias("text"))
    rows = rows.where("text is not null")
    items = normalized_items(benchmark, item_id_col, item_text_col, max(1, shortest))
    pieces = item_pieces(items, error_rate)
    hits = staged(piece_hits(rows, pieces), "piece-hits")
    copies = hits.join(pieces, "hash").select("a", "b", "number", "errors", "length", (F.col("at") - F.col("place")).alias("begin"))
    parts = suspect_parts(rows, copies)
    names = ("row", "doc_id", "item_id", "errors", "start", "end", "number")
    kinds = pa.schema([(c, pa.int64()) for c in names])

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for x in batch.to_pylist():
                item, part, begin, first = x["item"], x["part"], x["begin"], x["first"]
                if len(item) >= MIN_CHARACTERS:
                    distance, at = best_match(item, part)
                elif begin >= 0 and part.startswith(item, begin) and not inside_word(item, part, begin):
                    distance, at = 0, begin + len(item)
                else:
                    continue
                if distance <= x["errors"]:
                    end = first + at
                    out.append((x["row"], x["doc_id"], x["item_id"], distance, max(0, end - len(item)), end, x["number"]))
            yield pa.record_batch([pa.array([x[k] for x in out], pa.int64()) for k in range(7)], schema=kinds)

    found = parts.join(items, "number").mapInArrow(verify, ", ".join(f"{c} long" for c in names))
    best = found.groupBy("row", "doc_id", "number", "item_id").agg(F.min(F.struct("errors", "start", "end")).alias("best"))
    return best.select("doc_id", "item_id", "best.*")
