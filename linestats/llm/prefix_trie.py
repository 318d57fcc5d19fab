"""The trie of shared conversation beginnings, built from sorted shards.

Conversations that begin with the same turns share the nodes of these turns, so a
prefix is stored, cached or trained on once.  Every conversation is a path: the digests
of its turns, one after another.  Paths are dealt to shards by range, between splitter
paths.  A node that reaches over the border of two shards is a beginning of the splitter
between them, so the few beginnings of splitters (the skeleton) are known in advance and
sent to all tasks.  A shard finishes all other nodes by itself, and gives partial sums
for the skeleton, which are then added up.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linestats.llm.common import staged

# A turn is 16 bytes of digest and 4 bytes with the code points of its text.
STEP = 20
# Splitters end after so many turns, which bounds the skeleton by shards * SPLITTER_TURNS nodes.
SPLITTER_TURNS = 64
# Ids of equal conversations are handed on in strings of about this size.
CHUNK = 1 << 20
NOBODY = hashlib.sha256(b"").hexdigest()


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``conv_id, path`` for every conversation; only digests of texts are shuffled.

    A conversation's path is one value of 20 bytes a turn.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.md5(F.concat_ws(":", F.length(role), F.concat(role, text)))
    step = F.concat(digest, F.lpad(F.hex(F.length(text)), 8, "0"))
    steps = turns.select(F.col("conv_id").cast("long"), F.struct("turn", step.alias("step")).alias("step"))
    if conversations is not None:
        steps = steps.unionByName(conversations.select(F.col("conv_id").cast("long")).distinct(), True)
    ordered = F.transform(F.sort_array(F.collect_list("step")), lambda x: x["step"])
    steps = steps.where("conv_id is not null").groupBy("conv_id").agg(ordered.alias("steps"))
    return steps.select("conv_id", F.unhex(F.array_join("steps", "")).alias("path"))


def splitters(paths: DataFrame, shards: int) -> list[bytes]:
    """Up to ``shards - 1`` paths that cut the different paths into even ranges.

    They are taken from the 32 paths per shard with the lowest hashes, an even sample
    that is the same whenever it is taken.
    """
    cut = F.substring("path", 1, SPLITTER_TURNS * STEP).alias("path")
    low = paths.select(cut, F.xxhash64("path").alias("hash")).distinct().orderBy("hash", "path").limit(32 * shards)
    sample = sorted({bytes(row["path"]) for row in low.collect()})
    return sorted({sample[len(sample) * i // shards] for i in range(1, shards)}) if sample else []


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 4096) -> Iterator[pa.RecordBatch]:
    """Rows as Arrow batches of up to ``size`` rows, and about 16 chunks of ids."""
    held: list[tuple] = []
    for row in rows:
        held.append(row)
        if len(held) == size or len(held) % 16 == 0 and sum(len(x[-1] or "") for x in held[-16:]) > CHUNK:
            yield pa.record_batch([pa.array(c, t.type) for c, t in zip(zip(*held), schema)], schema=schema)
            held = []
    if held:
        yield pa.record_batch([pa.array(c, t.type) for c, t in zip(zip(*held), schema)], schema=schema)


def equal_conversations(paths: DataFrame, bounds: list[bytes]) -> DataFrame:
    """``shard, path, first, n, ids``: conversations with the same path, put together.

    Sorting by path and id splits even a path that very many conversations share; it
    becomes one row per task, or per chunk of ids in ascending order.
    """
    kinds = pa.schema([("shard", pa.int32()), ("path", pa.binary()), ("first", pa.int64()), ("n", pa.int64()), ("ids", pa.string())])

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        now, ids, size = None, [], 0
        for path, conv in _rows(batches):
            if path != now or size > CHUNK:
                if ids:
                    yield bisect_right(bounds, now), now, ids[0], len(ids), ",".join(map(str, ids))
                now, ids, size = path, [], 0
            ids.append(conv)
            size += 20
        if ids:
            yield bisect_right(bounds, now), now, ids[0], len(ids), ",".join(map(str, ids))

    ordered = paths.select("path", "conv_id").repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
    return ordered.mapInArrow(lambda x: _batches(joined(x), kinds), "shard int, path binary, first long, n long, ids string")


class _Node:
    """An open node: what is known of it while its subtree is read."""

    __slots__ = ("path", "first", "n", "children", "leaves", "saved", "ends", "waiting")

    def __init__(self, path: bytes):
        self.path, self.first, self.n, self.ends = path, None, 0, NOBODY
        self.children = self.leaves = self.saved = 0
        self.waiting: list[tuple] = []  # finished children, until this node's smallest member is known


def shard_nodes(rows: Iterator[tuple], skeleton: frozenset[bytes]) -> Iterator[tuple]:
    """Nodes of one sorted shard: finished ones, and parts of those in the skeleton.

    ``rows`` are ``path, n, first, ends`` of different paths in ascending order.  Gives
    ``part, up, conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves,
    saved_tokens, ends_sha256``.  ``part`` is the path of a skeleton node; ``up`` that of a
    finished node's parent, where this is in the skeleton.
    """
    stack = [_Node(b"")]

    def close() -> Iterator[tuple]:
        node = stack.pop()
        depth = len(node.path) // STEP
        if node.path in skeleton:
            for row in node.waiting:
                yield None, node.path, *row[:2], None, *row[2:]
            yield node.path, None, node.first, depth, None, node.n, node.children, node.leaves, node.saved, node.ends
        else:
            for row in node.waiting:
                yield None, None, *row[:2], node.first, *row[2:]
            leaves = node.leaves or 1
            saved = node.saved + (node.n - 1) * int.from_bytes(node.path[-4:])
            stack[-1].waiting.append((node.first, depth, node.n, node.children, leaves, saved, node.ends))
            stack[-1].children += 1
            stack[-1].leaves += leaves
            stack[-1].saved += saved
        if stack:
            stack[-1].n += node.n
            stack[-1].first = node.first if stack[-1].first is None else min(stack[-1].first, node.first)

    for path, n, first, ends in rows:
        while not path.startswith(stack[-1].path):
            yield from close()
        for end in range(len(stack[-1].path) + STEP, len(path) + 1, STEP):
            stack.append(_Node(path[:end]))
        top = stack[-1]
        top.n, top.first, top.ends = n, first, ends
    while stack:
        if stack[-1].first is None and len(stack) == 1:
            break  # no rows at all
        yield from close()


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, shards: int | None = None) -> DataFrame:
    """One row per node of the trie of all conversations.

    ``turns`` has ``conv_id``, ``turn`` (its order, null first), ``role`` and ``text``;
    more columns are ignored.  A node is a different sequence of first turns; the root has
    none.  Its members are the conversations that begin with it.

    * ``conv_id``: the smallest member; ``depth``: number of turns
    * ``parent_conv_id``: that of the node one turn shorter, null for the root
    * ``n_convs``, ``n_children``: members, and nodes one turn longer
    * ``n_leaves``: nodes without children in the subtree, the node included
    * ``saved_tokens``: code points that sharing saves in the subtree: for each node, its
      last text times the members after the first
    * ``ends_sha256``: SHA-256 of the ids, ascending and joined by commas, of the members
      that end here

    A null role or text counts as empty.  Turns of equal order, repeated rows among them,
    are all kept, in an order that depends on their content alone.  Rows without a
    ``conv_id`` are left out.  ``conversations`` can name further ids; those without a turn
    belong to the root only.  Without any conversation there are no rows.
    """
    spark = turns.sparkSession
    shards = shards or int(spark.conf.get("spark.sql.shuffle.partitions"))
    paths = staged(conversation_paths(turns, conversations), "conversation-paths")
    bounds = splitters(paths, shards)
    skeleton = frozenset({b""} | {x[:end] for x in bounds for end in range(STEP, len(x) + 1, STEP)})

    def different(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        """Chunks of a path made one row; the digest takes them in order."""
        now = None
        for shard, path, first, n, ids in _rows(batches):
            if (shard, path) == now:
                total += n
                digest.update(b"," + ids.encode())
                continue
            if now:
                yield *now, total, least, digest.hexdigest()
            now, total, least, digest = (shard, path), n, first, hashlib.sha256(ids.encode())
        if now:
            yield *now, total, least, digest.hexdigest()

    out = ("part binary, up binary, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string")
    kinds = pa.schema([("part", pa.binary()), ("up", pa.binary()), *((c, pa.int64()) for c in ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")), ("ends_sha256", pa.string())])

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Shards of a task follow one another in ascending order, as one longer shard.
        yield from _batches(shard_nodes((row[1:] for row in different(batches)), skeleton), kinds)

    dealt = equal_conversations(paths, bounds).repartition(shards, "shard").sortWithinPartitions("shard", "path", "first")
    found = staged(dealt.mapInArrow(finish, out), "trie-nodes")

    # The skeleton: parts of a node are added up, then every node's sums go to all above it.
    parts = found.where("part is not null").groupBy("part").agg(
        F.min("conv_id").alias("conv_id"),
        F.first("depth").alias("depth"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")],
        F.max(F.when(F.col("ends_sha256") != NOBODY, F.col("ends_sha256"))).alias("ends"),
    )
    parts = staged(parts, "trie-skeleton")
    above = F.when(F.col("depth") > 0, F.substring(F.col("part"), F.lit(1), ((F.col("depth") - 1) * STEP).cast("int")))
    below = parts.select(above.alias("part")).where("part is not null").groupBy("part").agg(F.count(F.lit(1)).alias("more"))
    last = F.when(F.col("depth") > 0, F.conv(F.hex(F.substring("part", -4, 4)), 16, 10).cast("long")).otherwise(0)
    own = parts.join(below, "part", "left").withColumn("n_children", F.col("n_children") + F.coalesce("more", F.lit(0)))
    own = own.withColumns({
        "n_leaves": F.col("n_leaves") + F.when(F.col("n_children") == 0, 1).otherwise(0),
        "saved_tokens": F.col("saved_tokens") + (F.col("n_convs") - 1) * last,
    })
    lengths = F.explode(F.sequence(F.lit(0), F.col("depth"))).alias("length")
    sums = own.select("part", "n_leaves", "saved_tokens", lengths).groupBy(
        F.substring(F.col("part"), F.lit(1), (F.col("length") * STEP).cast("int")).alias("part")
    ).agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))
    own = own.drop("n_leaves", "saved_tokens").join(sums, "part")
    named = F.broadcast(parts.select(F.col("part").alias("up"), F.col("conv_id").alias("up_conv_id")))
    top = own.withColumns({"up": above, "ends_sha256": F.coalesce("ends", F.lit(NOBODY))}).join(named, "up", "left")
    rest = found.where("part is null").join(named, "up", "left")
    columns = ["conv_id", "depth", F.coalesce("parent_conv_id", "up_conv_id").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    return rest.select(*columns).unionByName(top.withColumn("parent_conv_id", F.lit(None).cast("long")).select(*columns))
