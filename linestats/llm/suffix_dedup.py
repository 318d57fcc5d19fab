"""Removal of long byte strings that occur more than once, by a family of suffix arrays.

A suffix array of every byte would be many times as large as the text.  Here an array has
only sampled suffixes: of each string of ``length`` bytes, the one whose first ``CORE``
bytes have the smallest hash.  The choice depends on the string alone, so both copies of
a repeated string have the same suffix sampled, and it agrees with its copy in those bytes.

Documents arrive in batches.  Each batch gets an array of its own, ordered by the suffixes'
first bytes, which is scanned side by side with the arrays that exist (:func:`add_batch`).
Arrays of equal size are merged, as in a binary counter, so ``n`` batches leave at most
``log2(n) + 1`` arrays, and a suffix is rewritten as many times at most.

Suffixes that agree are then extended to both sides.  Where the whole surroundings of two
suffixes are equal, all strings in them repeat.  Only where they differ are single strings
compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linestats.llm.common import HashFilter, row_key, staged

CORE = 100
BATCHES = 4
STRETCH = 1 << 20
# Different surroundings of one suffix that a task compares at once; more are compared by hash.
TOGETHER = 4096

_ODD = np.uint64(0x9E3779B97F4A7C15)
_BYTES = np.random.default_rng(7).integers(0, 1 << 64, 256, np.uint64)


def _powers(base: int) -> np.ndarray:
    with np.errstate(over="ignore"):
        return np.cumprod(np.concatenate([[np.uint64(1)], np.full(STRETCH + 4096, base, np.uint64)]))


_UP, _DOWN = _powers(int(_ODD)), _powers(pow(int(_ODD), -1, 1 << 64))


class Hashes:
    """Hashes of all substrings of a stretch of bytes, from one running sum."""

    def __init__(self, text: np.ndarray):
        with np.errstate(over="ignore"):
            self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTES[text] * _DOWN[: len(text)])])

    @staticmethod
    def _mixed(x: np.ndarray) -> np.ndarray:
        x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
        return x ^ (x >> np.uint64(29))

    def every(self, size: int) -> np.ndarray:
        """The hash of ``size`` bytes from each place on."""
        with np.errstate(over="ignore"):
            return self._mixed((self.sums[size:] - self.sums[:-size]) * _UP[: len(self.sums) - size])

    def at(self, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        with np.errstate(over="ignore"):
            return self._mixed((self.sums[starts + sizes] - self.sums[starts]) * _UP[starts])


def sampled(text: np.ndarray, length: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """The sampled suffixes of a text, in stretches of at most ``STRETCH`` strings.

    Gives ``offset, starts, many, place, core, whole``: the strings from ``starts`` on, ``many``
    one after another, share the suffix at ``place``; ``core`` is the hash of its first
    bytes, and ``whole`` that of all bytes of these strings.  Places count from ``offset``.
    """
    core = min(CORE, length)
    low = np.uint64((1 << 24) - 1)
    for offset in range(0, len(text) - length + 1, STRETCH):
        hashes = Hashes(text[offset : offset + STRETCH + length - 1])
        cores = hashes.every(core)
        # Hash above, place below: the minimum is the leftmost of the smallest.
        best = (cores & ~low) | np.arange(len(cores), dtype=np.uint64)
        need, have = length - core + 1, 1
        while have < need:
            step = min(have, need - have)
            best = np.minimum(best[:-step], best[step:])
            have += step
        at = (best & low).astype(np.int64)
        starts = np.flatnonzero(np.append(True, at[1:] != at[:-1]))
        many = np.diff(np.append(starts, len(at)))
        place = at[starts]
        yield offset, starts, many, place, cores[place], hashes.at(starts, many + length - 1)


def _as_bytes(text: pa.BinaryScalar) -> np.ndarray:
    return np.frombuffer(text.as_buffer(), np.uint8)


def _batch(kinds: pa.Schema, columns: list) -> pa.RecordBatch:
    return pa.record_batch([pa.array(c.view(np.int64) if isinstance(c, np.ndarray) and c.dtype == np.uint64 else c, k.type) for c, k in zip(columns, kinds)], schema=kinds)


def suffix_arrays(rows: DataFrame, length: int) -> DataFrame:
    """``batch, core, n``: the different sampled suffixes of every batch and how many there are."""
    kinds = pa.schema([("batch", pa.int32()), ("core", pa.int64()), ("n", pa.int32())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            number = batch.column("batch").to_numpy()
            found = [(n, cores) for n, text in zip(number, batch.column("text")) for *_, cores, _ in sampled(_as_bytes(text), length)]
            for n in np.unique([n for n, _ in found]):
                cores, many = np.unique(np.concatenate([c for m, c in found if m == n]), return_counts=True)
                yield _batch(kinds, [np.full(len(cores), n), cores, many])

    return rows.select("batch", "text").mapInArrow(cut, "batch int, core long, n int").groupBy("batch", "core").agg(F.sum("n").alias("n"))


def add_batch(levels: dict[int, DataFrame], batch: DataFrame) -> tuple[dict[int, DataFrame], DataFrame]:
    """Add a batch's suffix array (``core, n``) to the family.

    Returns the new family, by level, and the suffixes that the batch has twice or shares
    with an earlier batch.  The array of level ``i`` has those of ``2**i`` batches.
    """
    repeated = batch.where("n > 1").select("core")
    for level in levels.values():
        repeated = repeated.unionByName(batch.select("core").join(level.select("core"), "core"))
    at, levels = 0, dict(levels)
    while at in levels:
        batch = batch.unionByName(levels.pop(at)).groupBy("core").agg(F.sum("n").alias("n"))
        at += 1
    if at:
        batch = staged(batch.sortWithinPartitions("core"), f"suffix-level-{at}")
    return levels | {at: batch}, staged(repeated, "repeated-suffixes")


def repeated_suffixes(rows: DataFrame, length: int) -> DataFrame:
    """``core`` of all sampled suffixes that occur more than once, from batch to batch."""
    arrays = staged(suffix_arrays(rows, length).sortWithinPartitions("batch", "core"), "suffix-arrays")
    levels, found = {}, []
    for number in range(BATCHES):
        levels, repeated = add_batch(levels, arrays.where(F.col("batch") == number).select("core", F.col("n").cast("long")))
        found.append(repeated)
    together = found[0]
    for more in found[1:]:
        together = together.unionByName(more)
    return together


def located(rows: DataFrame, wanted: HashFilter, length: int) -> DataFrame:
    """``a, b, start, many, core, whole``: where suffixes lie that may repeat."""
    kinds = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("start", pa.int64()), ("many", pa.int32()), ("core", pa.int64()), ("whole", pa.int64())])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, text in zip(batch.column("a").to_pylist(), batch.column("b").to_pylist(), batch.column("text")):
                for offset, starts, many, _, core, whole in sampled(_as_bytes(text), length):
                    if (hit := wanted.has(core)).any():
                        n = int(hit.sum())
                        yield _batch(kinds, [np.full(n, a), np.full(n, b), starts[hit] + offset, many[hit], core[hit], whole[hit]])

    return rows.select("key.a", "key.b", "text").mapInArrow(_joined(find, kinds), "a long, b long, start long, many int, core long, whole long")


def _joined(work, kinds: pa.Schema, size: int = 1 << 15):
    """``work`` with its small batches put together."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for batch in work(batches):
            held.append(batch)
            n += batch.num_rows
            if n >= size:
                yield from pa.Table.from_batches(held, kinds).combine_chunks().to_batches()
                held, n = [], 0
        if held:
            yield from pa.Table.from_batches(held, kinds).combine_chunks().to_batches()

    return run


def surroundings(rows: DataFrame, wanted: HashFilter, length: int) -> DataFrame:
    """``core, whole, before, bytes``: the bytes around the wanted suffixes, ``before`` of them
    in front of the suffix."""
    kinds = pa.schema([("core", pa.int64()), ("whole", pa.int64()), ("before", pa.int32()), ("bytes", pa.binary())])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, text in zip(batch.column("a").to_numpy().view(np.uint64), batch.column("text")):
                data = _as_bytes(text)
                for offset, starts, many, place, core, whole in sampled(data, length):
                    if (hit := np.flatnonzero(wanted.has(core ^ whole ^ a))).size:
                        ends = starts + many + length - 1
                        cut = [data[offset + starts[i] : offset + ends[i]].tobytes() for i in hit]
                        yield _batch(kinds, [core[hit], whole[hit], (place - starts)[hit], cut])

    return rows.select("key.a", "text").mapInArrow(_joined(find, kinds, 1 << 12), "core long, whole long, before int, bytes binary")


def _strings(table: pa.Table, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, place against the suffix, and hash of every string in some surroundings."""
    before = table.column("before").to_numpy()
    row, place, found = [], [], []
    for i, text in enumerate(table.column("bytes")):
        hashes = Hashes(_as_bytes(text)).every(length)
        row.append(np.full(len(hashes), i))
        place.append(np.arange(len(hashes)) - before[i])
        found.append(hashes)
    return np.concatenate(row), np.concatenate(place), np.concatenate(found)


def _by_core(batches: Iterator[pa.RecordBatch], size: int = TOGETHER) -> Iterator[pa.Table]:
    """Tables of about ``size`` rows or more, with all rows of a ``core`` in one of them."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        core = batch.column("core").to_numpy()
        if held and sum(x.num_rows for x in held) >= size:
            last = held[-1].column("core")[-1].as_py()
            if (new := np.flatnonzero(core != last)).size:
                yield pa.Table.from_batches([*held, batch.slice(0, new[0])])
                held, batch = [], batch.slice(new[0])
        if batch.num_rows:
            held.append(batch)
    if held:
        yield pa.Table.from_batches(held)


def partly_repeated(around: DataFrame, length: int) -> DataFrame:
    """``core, whole, low, high``: the part of some surroundings, from their first byte on,
    that is covered by strings which others have as well."""
    out = "core long, whole long, low int, high int"
    kinds = pa.schema([("core", pa.int64()), ("whole", pa.int64()), ("low", pa.int32()), ("high", pa.int32())])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _by_core(batches):
            row, place, found = _strings(table, length)
            core, whole, before = (table.column(c).to_numpy() for c in ("core", "whole", "before"))
            with np.errstate(over="ignore"):
                keys = found + core.view(np.uint64)[row] * _ODD + place.astype(np.uint64)
            _, index, many = np.unique(keys, return_inverse=True, return_counts=True)
            row, place = row[many[index] > 1], place[many[index] > 1]
            low, high = np.full(len(core), 1 << 30), np.full(len(core), -(1 << 30))
            np.minimum.at(low, row, place)
            np.maximum.at(high, row, place)
            rows = np.unique(row)
            yield _batch(kinds, [core[rows], whole[rows], (low + before)[rows], (high + before)[rows] + length])

    single = pa.schema([("core", pa.int64()), ("whole", pa.int64()), ("before", pa.int32()), ("place", pa.int32()), ("string", pa.int64())])

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                row, place, found = _strings(pa.Table.from_batches([batch]), length)
                yield _batch(single, [*(batch.column(c).to_numpy()[row] for c in ("core", "whole", "before")), place, found])

    columns = ["core", "whole", "before", "bytes"]
    few = around.where(F.col("others") <= TOGETHER).select(*columns)
    few = few.repartition("core").sortWithinPartitions("core").mapInArrow(compare, out)
    # A suffix with very many different surroundings: each of their strings is a row.
    many = around.where(F.col("others") > TOGETHER).select(*columns)
    strings = staged(many.mapInArrow(spread, "core long, whole long, before int, place int, string long"), "single-strings")
    again = strings.groupBy("core", "place", "string").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    found = strings.join(staged(again, "repeated-strings"), ["core", "place", "string"]).groupBy("core", "whole", "before")
    found = found.agg(F.min("place").alias("low"), F.max("place").alias("high"))
    return few.unionByName(found.select("core", "whole", F.expr("low + before").alias("low"), (F.expr("high + before") + length).alias("high")))


def repeated_spans(rows: DataFrame, length: int) -> DataFrame:
    """``a, b, start, end``: bytes covered by strings that occur more than once.

    ``rows`` has ``key``, ``batch`` and ``text`` (binary).  Spans can overlap.
    """
    found = staged(located(rows, HashFilter(repeated_suffixes(rows, length), "core"), length), "located-suffixes")
    wholes = staged(found.groupBy("core", "whole").agg(F.count(F.lit(1)).alias("n"), F.min("a").alias("a")), "surroundings")
    others = wholes.groupBy("core").agg(F.count(F.lit(1)).alias("others")).where("others > 1")
    differ = staged(wholes.join(staged(others, "branching-suffixes"), "core"), "differing-surroundings")
    # The bytes are read from one document for each; the filter may let others pass.
    one = HashFilter(differ.select(F.col("core").bitwiseXOR(F.col("whole")).bitwiseXOR(F.col("a")).alias("hash")))
    around = surroundings(rows, one, length).join(differ.select("core", "whole", "others"), ["core", "whole"])
    parts = partly_repeated(staged(around.dropDuplicates(["core", "whole"]), "compared-surroundings"), length)
    full = wholes.where("n > 1").select("core", "whole", F.lit(0).alias("low"), F.lit(1 << 30).alias("high"))
    covered = parts.unionByName(full).groupBy("core", "whole").agg(F.min("low").alias("low"), F.max("high").alias("high"))
    end = F.col("start") + F.least(F.col("high"), F.col("many") + length - 1)
    return found.join(staged(covered, "covered"), ["core", "whole"]).select("a", "b", (F.col("start") + F.col("low")).alias("start"), end.alias("end"))


def remove_repeated_strings(docs: DataFrame, length: int = 200, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that also starts elsewhere.

    One row per row of ``docs``: ``doc_id``, ``n_bytes`` (of the text in UTF-8),
    ``n_removed``, ``kept`` (the bytes that stay, put together; a character can be cut) and
    ``spans`` (the removed ``start, end``; they don't touch).  All occurrences go, the first
    one too; they may overlap, and lie in one document.  Matches don't go across documents.
    Repeated rows repeat each other.  Null, empty and shorter texts lose nothing.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    key = row_key(id_col, text)
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), key.alias("key"), F.pmod(key["a"], F.lit(BATCHES)).cast("int").alias("batch"), text.cast("binary").alias("text"))
    spans = repeated_spans(rows, length).groupBy("a", "b").agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    out = "doc_id long, n_bytes long, n_removed long, kept binary, spans array<struct<start:long,end:long>>"
    span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    kinds = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("kept", pa.binary()), ("spans", span)])

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, gone, kept, merged = [], [], [], []
            for text, parts in zip(batch.column("text"), batch.column("spans")):
                data, runs = memoryview(text.as_buffer()), []
                if parts.is_valid:
                    starts, ends = (parts.values.field(c).to_numpy() for c in ("start", "end"))
                    order = np.argsort(starts)
                    starts, ends = starts[order], np.maximum.accumulate(ends[order])
                    new = np.append(True, starts[1:] > ends[:-1])
                    runs = list(zip(starts[new].tolist(), ends[np.append(new[1:], True)].tolist()))
                edges = [0, *(x for run in runs for x in run), len(data)]
                sizes.append(len(data))
                gone.append(sum(b - a for a, b in runs))
                kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])))
                merged.append([{"start": a, "end": b} for a, b in runs])
            yield _batch(kinds, [batch.column("doc_id"), sizes, gone, kept, merged])

    texts = rows.select("doc_id", "key.a", "key.b", "text").join(spans, ["a", "b"], "left")
    return texts.select("doc_id", "text", "spans").mapInArrow(remove, out)
