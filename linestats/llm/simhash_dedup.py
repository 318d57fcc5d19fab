"""Near-duplicate documents by SimHash fingerprints and vantage-point trees.

Documents with equal fingerprints are one point.  Points are dealt into shards
by the bits they agree on: if two fingerprints differ in at most ``r`` of 64
bits, they agree on one of ``r + 1`` blocks of bits, so every close pair meets in
a shard.  Inside a shard a vantage-point tree splits the points by their Hamming
distance from a vantage point.  The triangle inequality prunes all branches whose
distance from it differs by more than ``r``; branches that a ball of radius ``r``
overlaps are searched, so the result is exact.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linestats.llm.common import by_group, groups_of, meeting_groups, row_key, spanning_links, staged
from linestats.llm.components import connected_components

WORD = re.compile(rb"[^ \t-\r]+")
BITS_AT_ONCE = 1 << 16
LEAF = 64
SHARD_POINTS = 8192


def simhash(text: bytes, shingle: int = 4) -> int:
    """The 64-bit fingerprint of a UTF-8 text.

    A bit is set if over half of the word shingles' XXH64 hashes (seed 42) have
    it, repeats included.  A text with fewer words is one shingle; one without
    words has fingerprint 0.
    """
    words = WORD.findall(text.lower())
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    k = min(shingle, len(words))
    starts = np.concatenate([[0], ends[: len(words) - k]]).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42) for a, b in zip(starts, (ends[k - 1 :] - 1).tolist())], "<u8")
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), BITS_AT_ONCE):
        part = hashes[at : at + BITS_AT_ONCE].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, key, fp``: id, row key and fingerprint (a signed 64-bit number) of every row."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [simhash(t.as_py(), shingle) for t in batch.column("text")]
            prints = pa.array(np.array(found, "<u8").view("<i8"))
            yield pa.record_batch([batch.column("doc_id"), batch.column("key"), prints], names=["doc_id", "key", "fp"])

    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(
        F.col(id_col).cast("long").alias("doc_id"), row_key(id_col, text).alias("key"), text.cast("binary").alias("text")
    )
    return rows.mapInArrow(compute, "doc_id long, key struct<a:long,b:long>, fp long")


class VantagePointTree:
    """Points of a shard, split by distance from a vantage point, level by level.

    A branch holds the points at one distance.  :meth:`near` walks only the
    branches whose distance from the vantage point is within the radius of the
    query's.
    """

    def __init__(self, points: np.ndarray, members: np.ndarray | None = None, depth: int = 0):
        self.points = points
        self.members = np.arange(len(points)) if members is None else members
        self.branches: dict[int, VantagePointTree] = {}
        if len(self.members) > LEAF and depth < 4:
            self.vantage = points[self.members[len(self.members) // 2]]
            distance = np.bitwise_count(points[self.members] ^ self.vantage)
            order = np.argsort(distance, kind="stable")
            kinds, cuts = np.unique(distance[order], return_index=True)
            for kind, part in zip(kinds.tolist(), np.split(self.members[order], cuts[1:])):
                self.branches[kind] = VantagePointTree(points, part, depth + 1)

    def near(self, query: np.uint64, radius: int) -> list[np.ndarray]:
        """Members within ``radius`` bits of ``query``, in parts."""
        if not self.branches:
            return [self.members[np.bitwise_count(self.points[self.members] ^ query) <= radius]]
        at = int(np.bitwise_count(query ^ self.vantage))
        return [
            part
            for distance in range(at - radius, at + radius + 1)
            if distance in self.branches
            for part in self.branches[distance].near(query, radius)
        ]


def shard_links(points: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """A spanning forest of the points that lie within ``radius`` bits of each other."""
    if len(points) <= 4 * LEAF:
        close = np.bitwise_count(points[:, None] ^ points[None, :]) <= radius
        if int(close.sum()) == len(points):
            return []
        return spanning_links(len(points), lambda front, rest: close[np.ix_(front, rest)].any(0))
    tree = VantagePointTree(points)
    seen = np.zeros(len(points), bool)
    links = []
    for root in range(len(points)):
        if seen[root]:
            continue
        seen[root] = True
        todo = [root]
        while todo:
            found = np.concatenate(tree.near(points[todo.pop()], radius))
            found = found[~seen[found]]
            seen[found] = True
            todo.extend(found.tolist())
            links.extend((root, int(x)) for x in found)
    return links


def close_fingerprints(points: DataFrame, radius: int, blocks: int | None = None) -> DataFrame:
    """Links ``u, v`` that connect all distinct ``fp`` within ``radius`` bits.

    ``blocks`` is the number of bit blocks; a shard fixes ``blocks - radius`` of
    them.  The default, ``radius + 1``, suits up to some hundred million points;
    more blocks give more and smaller shards.
    """
    from itertools import combinations

    blocks = blocks or radius + 1
    cuts = [64 * k // blocks for k in range(blocks + 1)]
    shards = []
    for number, kept in enumerate(combinations(range(blocks), blocks - radius)):
        mask = sum(((1 << cuts[k + 1]) - (1 << cuts[k])) for k in kept)
        signed = mask - (1 << 64) if mask >> 63 else mask
        shards.append(F.concat_ws("/", F.lit(number), F.hex(F.col("fp").bitwiseAND(F.lit(signed).cast("long")))))
    dealt = meeting_groups(points.select("fp", F.explode(F.array(*shards)).alias("shard")), "shard", "fp", SHARD_POINTS)
    kinds = pa.schema([("u", pa.int64()), ("v", pa.int64())])

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in groups_of(batches):
            fps = np.unique(group.column("fp").to_numpy())
            if found := shard_links(fps.view(np.uint64), radius):
                pairs = np.array(found)
                yield pa.record_batch([pa.array(fps[pairs[:, 0]]), pa.array(fps[pairs[:, 1]])], schema=kinds)

    return by_group(dealt.select("group", "fp")).mapInArrow(link, "u long, v long")


def near_duplicates(
    docs: DataFrame, shingle: int = 4, max_bits: int = 4, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``doc_id, key, fp, component, component_id`` for every row of ``docs``.

    Documents whose fingerprints differ in at most ``max_bits`` bits are linked;
    ``component`` is the smallest fingerprint that links reach, and ``component_id``
    the smallest id.  ``key`` is the row's key.  Texts without words
    (null and empty ones too) have fingerprint 0 and are linked like any other.
    Repeated rows are linked with each other; a null id is never the smallest.
    """
    prints = staged(fingerprints(docs, shingle, id_col, text_col), "fingerprints")
    points = prints.groupBy("fp").agg(F.min("doc_id").alias("first"))
    points = staged(points, "fingerprint-points")
    components = connected_components(close_fingerprints(points, max_bits))
    classes = points.join(components.withColumnRenamed("node", "fp"), "fp", "left").select(
        "fp", "first", F.coalesce("component", "fp").alias("component")
    )
    firsts = classes.groupBy("component").agg(F.min("first").alias("component_id"))
    classes = classes.join(firsts, "component").select("fp", "component", "component_id")
    return prints.join(classes, "fp").select("doc_id", "key", "fp", "component", "component_id")


def keep_one_of_each(docs: DataFrame, shingle: int = 4, max_bits: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of each group of near-duplicates: the one with the smallest id.

    Rows without an id come last in their group.  Different texts that share an id,
    or that have none, are told apart; of rows that agree in id and text, one stays.
    All columns are returned unchanged.
    """
    groups = near_duplicates(docs, shingle, max_bits, id_col, text_col)
    order = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "key")
    first = groups.groupBy("component").agg(F.min(order).alias("first")).select("first.key")
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    key = row_key(id_col, F.coalesce(F.col(text_col), F.lit("")))
    kept = docs.select(row.alias("row"), key.alias("key")).join(first, "key", "left_semi")
    return kept.groupBy("key").agg(F.any_value("row").alias("row")).select("row.*")
