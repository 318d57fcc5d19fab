"""Helpers shared by the corpus operators: staged tables, row keys and groups.

Every operator reads an id column and a text column and ignores the rest, so
extra columns never clash with its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linestats.session import new_run_dir

SLICE_BYTES = 8 << 20


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as a table in the shared checkpoint folder and read back.

    Later steps then start from files that every executor can reach, so a lost
    executor costs only its own tasks.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def row_key(id_col: str | Column, text: str | Column) -> Column:
    """A 128-bit key of a document row, made from its id and text alone.

    It is the same in every pass and after any recomputation.  Rows that agree
    in both id and text share a key, and are treated alike.
    """
    return F.struct(
        F.xxhash64(F.lit(1), id_col, text).alias("a"), F.xxhash64(F.lit(2), text, id_col).alias("b")
    )


def meeting_groups(df: DataFrame, key: str, member: str, limit: int) -> DataFrame:
    """Deal rows into bounded groups in which every two rows of a key meet.

    A key with up to ``limit`` rows is one group.  A larger one is cut into
    parts of about ``limit`` rows by a hash of ``member``, and each pair of parts is a
    group of its own, so that no task holds more than two parts.  Keys with a
    single row have no partner and go.  Adds ``group`` (``key:part:part``) and ``part``.
    """
    # As a table, the sizes are broadcast if small; otherwise a hot key's rows can be split.
    sizes = staged(df.groupBy(key).agg(F.count(F.lit(1)).alias("__n")).where("__n > 1"), "group-sizes")
    parts = F.ceil(F.col("__n") / F.lit(limit)).cast("int")
    part = F.pmod(F.xxhash64(member), parts).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("__parts") - 1))
    return (
        df.join(sizes, key)
        .withColumns({"__parts": parts, "part": part})
        .withColumn("__other", other)
        .withColumn(
            "group",
            F.concat_ws(
                ":", F.col(key), F.least("part", "__other"), F.greatest("part", "__other")
            ),
        )
        .drop("__n", "__parts", "__other")
    )


def by_group(df: DataFrame, group: str = "group") -> DataFrame:
    """Rows of a group together in one partition, one group after another."""
    return df.repartition(group).sortWithinPartitions(group)


def groups_of(batches: Iterator[pa.RecordBatch], group: str = "group") -> Iterator[pa.Table]:
    """The groups of a partition prepared by :func:`by_group`, each as a table."""
    rest: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        names = np.asarray(batch.column(group).to_pylist(), dtype=object)
        cuts = [0, *(np.flatnonzero(names[1:] != names[:-1]) + 1).tolist(), len(names)]
        if rest and rest[-1].column(group)[0].as_py() != names[0]:
            yield pa.Table.from_batches(rest)
            rest = []
        for start, end in zip(cuts[:-2], cuts[1:-1]):
            yield pa.Table.from_batches([*rest, batch.slice(start, end - start)])
            rest = []
        rest.append(batch.slice(cuts[-2]))
    if rest:
        yield pa.Table.from_batches(rest)


def spanning_links(n: int, near) -> list[tuple[int, int]]:
    """A spanning forest of the graph on ``0..n-1`` without listing its edges.

    ``near(front, rest)`` says which of the positions ``rest`` are linked with
    any of ``front``.  Every position is in ``front`` once, so a group whose
    members are all linked gives ``n - 1`` links, not a square of them.
    """
    links: list[tuple[int, int]] = []
    rest = np.arange(n)
    while len(rest) > 1:
        root, front, rest = int(rest[0]), rest[:1], rest[1:]
        while len(front) and len(rest):
            hit = np.zeros(len(rest), bool)
            for at in range(0, len(front), 512):
                hit |= near(front[at : at + 512], rest)
            front, rest = rest[hit], rest[~hit]
            links.extend((root, int(x)) for x in front)
    return links


def slices_of(batch: pa.RecordBatch, column: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of a batch in slices of about ``size`` bytes of text."""
    lengths = pc.binary_length(batch.column(column)).to_numpy(zero_copy_only=False)
    part = np.cumsum(lengths) // size
    cuts = [0, *(np.flatnonzero(part[1:] != part[:-1]) + 1).tolist(), batch.num_rows]
    yield from (batch.slice(a, b - a) for a, b in zip(cuts, cuts[1:]) if b > a)


class HashFilter:
    """Which 64-bit hashes can be in a set, for a set of any size, in fixed memory.

    A hash of the set is always found.  Others are found too where their lowest ``BITS``
    bits agree with one of the set: seldom, until the set has as many hashes as the
    filter has bits.  So it may only spare work, not decide results.
    """

    BITS = 27  # 16 MB, which is what the driver collects and sends to every executor

    def __init__(self, hashes: DataFrame, column: str = "hash"):
        place = F.col(column).bitwiseAND(F.lit((1 << self.BITS) - 1)) + 1
        pages = hashes.groupBy(F.bitmap_bucket_number(place).alias("page")).agg(
            F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")
        )
        bits = np.zeros((1 << self.BITS >> 15, 4096), np.uint8)
        for page, found in pages.toLocalIterator():
            bits[page - 1] = np.frombuffer(found, np.uint8)
        self.sent = hashes.sparkSession.sparkContext.broadcast(bits.reshape(-1))

    def __getstate__(self) -> dict:
        return {"sent": self.sent}

    def has(self, hashes: np.ndarray) -> np.ndarray:
        at = (hashes & np.uint64((1 << self.BITS) - 1)).astype(np.int64)
        return (self.sent.value[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool)
