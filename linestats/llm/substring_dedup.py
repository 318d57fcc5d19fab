"""Removal of long word sequences that occur more than once, by de Bruijn graphs.

The edges of the graph are windows of ``k`` consecutive words.  Windows are
grouped into paths that cannot branch: the run of windows that share the same
smallest word group (their anchor).  A path that occurs twice compacts to a single
row through a join, and all of its edges repeat.  Only where different paths
share an anchor does the graph branch, and only there are single edges compared.
Repeated edges are then mapped back to their source coordinates and merged into
the spans to remove.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linestats.llm.common import row_key, staged

WORD = re.compile(rb"[^ \t-\r]+")
ANCHOR = 8
ODD = np.uint64(0x9E3779B97F4A7C15)
STRETCH = 1 << 22


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def _sequence_hashes(words: np.ndarray, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
    """A hash of the word hashes from each start on, from one running sum."""
    with np.errstate(over="ignore"):
        inverse = np.uint64(pow(int(ODD), -1, 1 << 64))
        down = np.cumprod(np.full(len(words), inverse, np.uint64))
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * down)])
        up = np.cumprod(np.full(len(words), ODD, np.uint64))
        return _mixed((sums[starts + lengths] - sums[starts]) * up[starts])


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def paths(words: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """Unbranched runs of the ``k``-word windows: start, windows, anchor, digest.

    The anchor of a window is the smallest of its ``ANCHOR``-word hashes, the
    leftmost if several are equal, so equal windows have equal anchors at the
    same place.
    """
    wide = min(ANCHOR, k)
    groups = _sequence_hashes(words, np.arange(len(words) - wide + 1), wide)
    # Hash above, position below: the minimum is also the leftmost.
    low = np.uint64(24)
    best = (groups >> low << low) | np.arange(len(groups), dtype=np.uint64)
    need, have = k - wide + 1, 1
    while have < need:
        step = min(have, need - have)
        best = np.minimum(best[:-step], best[step:])
        have += step
    at = (best & np.uint64((1 << 24) - 1)).astype(np.int64)
    starts = np.concatenate([[0], np.flatnonzero(at[1:] != at[:-1]) + 1])
    many = np.diff(np.append(starts, len(at)))
    return starts, many, groups[at[starts]], _sequence_hashes(words, starts, many + k - 1)


def _signed(x: np.ndarray) -> pa.Array:
    return pa.array(x.view(np.int64))


def document_paths(rows: DataFrame, k: int) -> DataFrame:
    """``key, start, many, anchor, digest`` for every path of every text."""
    kinds = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("start", pa.int64()), ("many", pa.int32()), ("anchor", pa.int64()), ("digest", pa.int64())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = (batch.column(c).to_numpy() for c in "ab")
            found = []
            for i, text in enumerate(batch.column("text")):
                words = word_hashes(WORD.findall(text.as_py()))
                for first in range(0, len(words) - k + 1, STRETCH):
                    part = paths(words[first : first + STRETCH + k - 1], k)
                    found.append((np.full(len(part[0]), i), part[0] + first, *part[1:]))
            if found:
                doc, start, many, anchor, digest = map(np.concatenate, zip(*found))
                yield pa.record_batch([pa.array(a[doc]), pa.array(b[doc]), pa.array(start), pa.array(many.astype(np.int32)), _signed(anchor), _signed(digest)], schema=kinds)

    return rows.select("key.a", "key.b", "text").mapInArrow(cut, "a long, b long, start long, many int, anchor long, digest long")


def branch_edges(rows: DataFrame, wanted: DataFrame, k: int) -> DataFrame:
    """``a, b, at, anchor, edge, open``: the single windows of the wanted paths."""
    kinds = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("at", pa.int64()), ("anchor", pa.int64()), ("edge", pa.int64()), ("open", pa.bool_())])

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = (batch.column(c).to_numpy() for c in "ab")
            found = []
            for i, (text, parts) in enumerate(zip(batch.column("text"), batch.column("paths"))):
                words = word_hashes(WORD.findall(text.as_py()))
                table = parts.values
                start, many = table.field("start").to_numpy(), table.field("many").to_numpy().astype(np.int64)
                first = np.cumsum(many) - many
                at = np.repeat(start - first, many) + np.arange(int(many.sum()))
                anchor = np.repeat(table.field("anchor").to_numpy(), many)
                single = np.repeat(table.field("open").to_numpy(zero_copy_only=False), many)
                found.append((np.full(len(at), i), at, anchor, _sequence_hashes(words, at, k).view(np.int64), single))
            if found:
                doc, at, anchor, edge, single = map(np.concatenate, zip(*found))
                yield pa.record_batch([pa.array(a[doc]), pa.array(b[doc]), pa.array(at), pa.array(anchor), pa.array(edge), pa.array(single)], schema=kinds)

    of_document = wanted.groupBy("a", "b").agg(F.collect_set(F.struct("start", "many", "anchor", "open")).alias("paths"))
    texts = rows.select("key.a", "key.b", "text").join(of_document, ["a", "b"])
    return texts.mapInArrow(expand, "a long, b long, at long, anchor long, edge long, open boolean")


def repeated_spans(rows: DataFrame, k: int) -> DataFrame:
    """``a, b, start, end``: words covered by a window that occurs more than once.

    Spans of a document can overlap.  ``rows`` has ``key`` and ``text`` (binary).
    """
    found = staged(document_paths(rows, k), "paths")
    compact = found.groupBy("anchor", "digest").agg(F.count(F.lit(1)).alias("times"), F.min("a").alias("sample"))
    compact = staged(compact, "compact-paths")
    anchors = compact.groupBy("anchor").agg(F.count(F.lit(1)).alias("paths"), F.sum("times").alias("all")).where("all > 1")
    shared = compact.join(anchors, "anchor").select("anchor", "digest", "times", "sample", "paths")
    placed = found.join(shared, ["anchor", "digest"])
    placed = staged(placed.select("a", "b", "start", "many", "anchor", (F.col("times") == 1).alias("open"), ((F.col("paths") > 1) & ((F.col("times") == 1) | (F.col("a") == F.col("sample")))).alias("branches")), "shared-paths")
    whole = placed.where("not open").select("a", "b", "start", (F.col("start") + F.col("many") + k - 1).alias("end"))
    edges = staged(branch_edges(rows, placed.where("branches"), k), "edges")
    again = edges.groupBy("anchor", "edge").agg(F.count(F.lit(1)).alias("times")).where("times > 1")
    single = edges.where("open").join(again, ["anchor", "edge"]).select("a", "b", F.col("at").alias("start"), (F.col("at") + k).alias("end"))
    return whole.unionByName(single)


def remove_repeated_spans(docs: DataFrame, k: int = 35, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove every word covered by a ``k``-word window that also starts elsewhere.

    One row per row of ``docs``: ``doc_id``, ``n_words``, ``n_removed``, ``kept``
    (the words that stay, joined by single spaces, as UTF-8 bytes) and ``spans`` (the removed
    ``start, end`` in words).  All occurrences go, the first one too, and a
    window may repeat inside its own document.  Repeated rows repeat each other.
    Null, empty and shorter texts lose nothing.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), row_key(id_col, text).alias("key"), text.cast("binary").alias("text"))
    spans = repeated_spans(rows, k).groupBy("a", "b").agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    out = "doc_id long, n_words long, n_removed long, kept binary, spans array<struct<start:long,end:long>>"
    span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    kinds = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept", pa.binary()), ("spans", span)])

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total, gone, kept, merged = [], [], [], []
            for text, parts in zip(batch.column("text"), batch.column("spans")):
                words = WORD.findall(text.as_py())
                cover = np.zeros(len(words) + 1, np.int64)
                if parts.is_valid:
                    np.add.at(cover, parts.values.field("start").to_numpy(), 1)
                    np.add.at(cover, parts.values.field("end").to_numpy(), -1)
                covered = np.cumsum(cover) > 0
                edge = np.flatnonzero(np.diff(covered.astype(np.int8), prepend=0))
                cuts = edge.reshape(-1, 2).tolist()
                total.append(len(words))
                gone.append(int(covered.sum()))
                inner = [0, *edge.tolist(), len(words)]
                kept.append(b" ".join(w for a, b in zip(inner[::2], inner[1::2]) for w in words[a:b]))
                merged.append([{"start": a, "end": b} for a, b in cuts])
            yield pa.record_batch([batch.column("doc_id"), pa.array(total, pa.int64()), pa.array(gone, pa.int64()), pa.array(kept, pa.binary()), pa.array(merged, span)], schema=kinds)

    texts = rows.select("doc_id", "key.a", "key.b", "text").join(spans, ["a", "b"], "left")
    return texts.select("doc_id", "text", "spans").mapInArrow(remove, out)
