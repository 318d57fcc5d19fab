"""Near-duplicate vectors by lattice hashing.

A table of the index projects every unit vector to a few random planes of eight
dimensions and rounds each projection to the nearest point of the E8 lattice, the
densest packing there is, so a cell is almost a ball and close vectors tend to
share it.  A vector is stored in its own cell and probes the neighbouring cell
it lies nearest to.

Cells hold 128-bit sketches, not vectors.  Only vectors whose sketches are close to
another one's in some cell are fetched and compared by exact cosine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linestats.llm.common import by_group, groups_of, meeting_groups, spanning_links, staged
from linestats.llm.components import connected_components

TABLES = 12
SCALE = 0.7
CELL_VECTORS = 4096
SKETCH_BITS = 128


def _nearest_d8(x: np.ndarray) -> np.ndarray:
    """The nearest integer points with an even sum."""
    near = np.rint(x)
    odd = near.sum(1) % 2 != 0
    worst = np.abs(x - near).argmax(1)
    rows = np.flatnonzero(odd)
    step = np.where(x[rows, worst[rows]] >= near[rows, worst[rows]], 1, -1)
    near[rows, worst[rows]] += step
    return near


def e8_points(x: np.ndarray) -> np.ndarray:
    """The nearest point of E8 and the nearest one of its other half, doubled.

    E8 is the integer points with an even sum and the same points moved by one
    half in every coordinate.  Shape ``(2, rows, 8)``, nearest first.
    """
    whole, half = _nearest_d8(x), _nearest_d8(x - 0.5) + 0.5
    swap = ((x - half) ** 2).sum(1) < ((x - whole) ** 2).sum(1)
    first = np.where(swap[:, None], half, whole)
    second = np.where(swap[:, None], whole, half)
    return (np.stack([first, second]) * 2).astype(np.int64)


def lattice_cells(vectors: np.ndarray, table: int, seed: int = 7) -> np.ndarray:
    """Cell numbers ``(rows, 2)`` of unit vectors: the own cell and a neighbour."""
    planes = np.random.default_rng([seed, table]).standard_normal((vectors.shape[1], 8))
    odd = np.random.default_rng([seed, table, 1]).integers(1, 1 << 62, 8) * 2 + 1
    points = e8_points(vectors @ planes * SCALE)
    return (points * odd).sum(2).T


def _unit(batch: pa.RecordBatch) -> np.ndarray:
    x = np.array(batch.column("vector").to_pylist(), np.float64)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def sketches(vectors: np.ndarray, seed: int = 7) -> np.ndarray:
    """On which side of ``SKETCH_BITS`` random planes each vector lies, as ``(rows, 2)`` words."""
    planes = np.random.default_rng([seed, SKETCH_BITS]).standard_normal((vectors.shape[1], SKETCH_BITS))
    return np.packbits(vectors @ planes > 0, axis=1).view(np.int64)


def sketch_radius(min_cosine: float) -> int:
    """The bits in which sketches of vectors with that cosine can differ.

    A bit differs with the probability ``angle / pi``.  Four and a half standard
    deviations above the mean leave out fewer than one pair in 100,000.
    """
    odds = np.arccos(min_cosine) / np.pi
    return int(np.ceil(SKETCH_BITS * odds + 4.5 * np.sqrt(SKETCH_BITS * odds * (1 - odds))))


def cells(vectors: DataFrame, tables: int) -> DataFrame:
    """``first, a, b, cell``: every vector's sketch in its own and its neighbouring cell."""
    kinds = pa.schema([("first", pa.int64()), ("a", pa.int64()), ("b", pa.int64()), ("cell", pa.string())])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            sizes = np.array([len(v) for v in batch.column("vector")])
            for size in np.unique(sizes).tolist():  # vectors of other lengths never compare
                part = batch.take(pa.array(np.flatnonzero(sizes == size)))
                unit = _unit(part)
                a, b = map(pa.array, sketches(unit).T)
                for table in range(tables):
                    # Cells are known by 40 bits: two that share them only add comparisons.
                    for found in (lattice_cells(unit, table).T.view(np.uint64) >> np.uint64(24)).tolist():
                        names = [f"{size}.{table}.{x:x}" for x in found]
                        yield pa.record_batch([part.column("first"), a, b, pa.array(names)], schema=kinds)

    return vectors.select("first", "vector").mapInArrow(encode, "first long, a long, b long, cell string")


def candidate_sets(dealt: DataFrame, radius: int) -> DataFrame:
    """``root, first``: vectors connected by close sketches within a cell, in sets named by
    their smallest member.  Sets that several tables find are returned once."""
    kinds = pa.schema([("root", pa.int64()), ("first", pa.int64())])

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in groups_of(batches):
            ids, at = np.unique(group.column("first").to_numpy(), return_index=True)
            a, b = (group.column(c).to_numpy()[at].view(np.uint64) for c in "ab")

            def near(front: np.ndarray, rest: np.ndarray) -> np.ndarray:
                apart = np.bitwise_count(a[front][:, None] ^ a[rest]) + np.bitwise_count(b[front][:, None] ^ b[rest])
                return (apart <= radius).any(0)

            if found := spanning_links(len(ids), near):
                ends = np.array(found)
                roots = np.unique(ends[:, 0])
                root, first = np.append(ends[:, 0], roots), np.append(ends[:, 1], roots)
                yield pa.record_batch([pa.array(ids[root]), pa.array(ids[first])], schema=kinds)

    return by_group(dealt.select("group", "first", "a", "b")).mapInArrow(gather, "root long, first long").distinct()


def link_vectors(
    vectors: DataFrame,
    min_cosine: float = 0.9,
    tables: int = TABLES,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """``vec_id, n_links, component_id``, one row per row of ``vectors``.

    Vectors are linked if their cosine, in double precision, is at least
    ``min_cosine``.  ``n_links`` counts the other vectors linked directly;
    ``component_id`` is the smallest id that links reach.  Vectors that are null,
    empty, zero or hold a null or non-finite number have no links, and vectors of
    different lengths never link.  Repeated rows link with each other.
    """
    vector = F.col(vector_col).cast("array<double>")
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    fine = vector.isNotNull() & ~F.exists(vector, bad) & F.exists(vector, lambda x: x != 0)
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.when(fine, vector).alias("vector"))
    # Equal vectors are one point of the index.
    points = rows.where("vector is not null").groupBy("vector").agg(
        F.count(F.lit(1)).alias("copies"), F.min("vec_id").alias("smallest")
    )
    points = staged(points.withColumn("first", F.monotonically_increasing_id()), "vectors")
    dealt = meeting_groups(cells(points, tables), "cell", "first", CELL_VECTORS)
    sets = staged(candidate_sets(dealt, sketch_radius(min_cosine)), "candidate-sets")
    near = meeting_groups(sets.withColumn("root", F.col("root").cast("string")), "root", "first", CELL_VECTORS)
    pair = pa.schema([("u", pa.int64()), ("v", pa.int64())])

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in groups_of(batches):
            ids, at = np.unique(group.column("first").to_numpy(), return_index=True)
            unit = _unit(group.take(pa.array(at)))
            found = spanning_links(len(ids), lambda front, rest: (unit[front] @ unit[rest].T >= min_cosine).any(0))
            if found:
                ends = np.array(found)
                yield pa.record_batch([pa.array(ids[ends[:, 0]]), pa.array(ids[ends[:, 1]])], schema=pair)

    fetched = near.select("group", "first").join(points.select("first", "vector"), "first")
    links = by_group(fetched).mapInArrow(link, "u long, v long")
    components = connected_components(links).withColumnRenamed("node", "first")
    members = staged(points.join(components, "first"), "linked-vectors")
    # All partners of a vector are in its component: count them there, in blocks.
    blocks = meeting_groups(members.withColumn("whole", F.col("component").cast("string")), "whole", "first", CELL_VECTORS)
    count = pa.schema([("first", pa.int64()), ("links", pa.int64())])

    def partners(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in groups_of(batches):
            unit, many = _unit(group), group.column("copies").to_numpy()
            _, one, other = group.column("group")[0].as_py().split(":")
            part = group.column("part").to_numpy()
            found = np.zeros(len(many), np.int64)
            for at in range(0, len(many), 1024):
                close = unit[at : at + 1024] @ unit.T >= min_cosine
                if one != other:  # pairs inside a part are counted in the part's own group
                    close &= part[at : at + 1024, None] != part
                found[at : at + 1024] = close @ many
            yield pa.record_batch([group.column("first").combine_chunks(), pa.array(found)], schema=count)

    counted = by_group(blocks.select("group", "first", "vector", "copies", "part")).mapInArrow(partners, "first long, links long")
    counted = counted.groupBy("first").agg(F.sum("links").alias("links"))
    smallest = members.groupBy("component").agg(F.min("smallest").alias("component_id"))
    linked = members.join(smallest, "component").join(counted, "first").select("first", "component_id", "links")
    classes = points.join(linked, "first", "left").select(
        "vector",
        F.coalesce("component_id", "smallest").alias("component_id"),
        (F.coalesce("links", "copies") - 1).alias("n_links"),
    )
    return rows.join(classes, "vector", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
    )
