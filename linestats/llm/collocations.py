"""Collocations: phrases whose words occur together more often than chance.

Texts are gathered into shards of one language, each with word ids of its own.  A shard
gets a suffix order over its word ids and the Burrows-Wheeler transform of it (an
FM-index).  All intervals of that order are extended by one word to the left at a time,
which lists every phrase up to a limited depth with its count; the interval a phrase came
from and the one of its first words tell the counts of its parts.  Counts are then summed
over all shards.

Most phrases are too rare to matter, and most of the work would be to shuffle them.  So
phrases are counted by hash first, pairs before longer ones.  A phrase is extended, and in
the end spelled out, only if it can be frequent.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linestats.llm.common import HashFilter, staged

BREAKS = b".,;:!?\n\v\f\r"
# A byte that no UTF-8 text has stands for a break between pieces; its word id is 0.
BREAK = b"\xff"
_TO_BREAK = bytes.maketrans(BREAKS, BREAK * len(BREAKS))
SHARD_WORDS = 1 << 21
LONG_TEXT = 4 << 20
SLICE = 1 << 16
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _parts(text: memoryview, size: int = LONG_TEXT) -> Iterator[bytes]:
    """A text in parts of about ``size`` bytes that end at a break between pieces."""
    start = 0
    while len(text) - start > size:
        end = start + size
        while end < len(text) and text[end] not in BREAKS:
            end += 1
        yield bytes(text[start:end])
        start = end
    yield bytes(text[start:])


def encoded_shards(docs: DataFrame, text_col: str, lang_col: str) -> DataFrame:
    """``lang, words, ids``: shards of word ids (32 bits each) and their words, joined by
    spaces in the order of their ids."""
    kinds = pa.schema([("lang", pa.string()), ("words", pa.binary()), ("ids", pa.binary())])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def opened() -> tuple[defaultdict, list]:
            ids = defaultdict(count().__next__)
            ids[BREAK]
            return ids, [np.zeros(1, np.int32)]

        def flush() -> Iterator[pa.RecordBatch]:
            for lang, (ids, found) in shards.items():
                yield pa.record_batch([[lang], [b" ".join(ids)], [np.concatenate(found).tobytes()]], schema=kinds)
            shards.clear()

        shards: dict[str, tuple[defaultdict, list]] = defaultdict(opened)
        held = 0
        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
                ids, found = shards[lang]
                for part in _parts(memoryview(text.as_buffer())):
                    words = part.lower().translate(_TO_BREAK).replace(BREAK, b" \xff ").split()
                    found.append(np.fromiter(map(ids.__getitem__, words), np.int32, len(words)))
                    found.append(np.zeros(1, np.int32))
                    held += len(words)
                    if held > SHARD_WORDS:
                        yield from flush()
                        ids, found = shards[lang]
                        held = 0
        yield from flush()

    lang, text = F.coalesce(lang_col, F.lit("und")).alias("lang"), F.coalesce(text_col, F.lit(""))
    return docs.select(lang, text.cast("binary").alias("text")).mapInArrow(encode, "lang string, words binary, ids binary")


class ShardIndex:
    """All phrases of one shard, found by extending intervals of its suffix order.

    A phrase is known by its number.  Of every phrase of the present length there are
    ``first`` (the id of its first word), ``rest`` and ``head`` (the numbers, among the
    phrases one word shorter, of what is left without its first or its last word; -1 if
    that was left out), ``counts``, and ``words`` (one array of ids for each place).
    """

    def __init__(self, ids: np.ndarray, depth: int):
        n, size = len(ids), int(ids.max(initial=0)) + 1
        # Suffixes in the order of as many words as a phrase has when it is last extended.
        rank = ids
        for step in range(1, depth - 1):
            later = np.concatenate([ids[step:], np.zeros(min(step, n), np.int32)])
            rank = np.unique(rank.astype(np.int64) * size + later, return_inverse=True)[1].astype(np.int32)
        before = ids[np.argsort(rank, kind="stable") - 1]  # the transform
        # Where a suffix was before a word was put in front of it: an extended interval is a
        # run of suffixes that begin with the same word and come from the same interval.
        self.source = np.argsort(before, kind="stable").astype(np.int32)
        self.word = before[self.source]
        self.interval = np.zeros(n, np.int32)  # the empty phrase is in front of every suffix
        self.first, self.words = np.zeros(1, np.int32), []

    def grow(self) -> None:
        """Go on to phrases that are one word longer."""
        inner = self.interval[self.source]
        starts = np.flatnonzero(np.append(True, (self.word[1:] != self.word[:-1]) | (inner[1:] != inner[:-1])))
        ends = np.append(starts[1:], len(inner))
        live = (self.word[starts] > 0) & (inner[starts] >= 0)
        self.interval = np.repeat(np.where(live, np.cumsum(live) - 1, -1).astype(np.int32), ends - starts)
        first, rest = self.word[starts[live]], inner[starts[live]]
        if self.words:
            # Without its last word, a phrase is its first word before the head of its rest.
            many = len(self.above) + 1
            known = self.first.astype(np.int64) * many + self.rest
            wanted = first.astype(np.int64) * many + self.head[rest]
            head = np.minimum(np.searchsorted(known, wanted), len(known) - 1).astype(np.int32)
            self.above = self.first
            self.head = np.where(known[head] == wanted, head, -1) if len(known) else head
        else:
            self.above, self.head = self.first, np.zeros(len(first), np.int32)
        self.words = [first, *(w[rest] for w in self.words)]
        self.first, self.rest, self.counts = first, rest, (ends - starts)[live].astype(np.int32)

    def keep(self, stay: np.ndarray) -> None:
        """Leave out the other phrases of the present length and all that would hold them."""
        number = np.append(np.where(stay, np.cumsum(stay) - 1, -1), -1).astype(np.int32)
        self.interval = number[self.interval]
        self.words = [w[stay] for w in self.words]
        self.first, self.rest, self.head, self.counts = (x[stay] for x in (self.first, self.rest, self.head, self.counts))


def _hashes(lang: str, words: list[bytes]) -> np.ndarray:
    seed = xxhash.xxh32_intdigest(lang.encode())
    return np.fromiter((xxhash.xxh64_intdigest(w, seed) for w in words), np.uint64, len(words))


def _pair_hashes(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        x = a * _ODD + b
        x = (x ^ (x >> np.uint64(32))) * _ODD
        return x ^ (x >> np.uint64(29))


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[bytes], np.ndarray]]:
    for batch in batches:
        for lang, words, ids in zip(*(batch.column(c) for c in ("lang", "words", "ids"))):
            yield lang.as_py(), words.as_py().split(b" "), np.frombuffer(ids.as_buffer(), np.int32)


def _phrases(batches: Iterator[pa.RecordBatch], longest: int, often: list[HashFilter]) -> Iterator[tuple]:
    """``lang, words, size, index, hashes`` for the phrases of each shard, size by size,
    without those that ``often`` (a filter for each size) rules out."""
    for lang, words, ids in _shards(batches):
        single, index = _hashes(lang, words), ShardIndex(ids, longest)
        hashes = np.zeros(1, np.uint64)
        for size in range(1, longest + 1):
            index.grow()
            hashes = single[index.first] if size == 1 else _pair_hashes(single[index.first], hashes[index.rest])
            stay = index.head >= 0
            if size <= len(often):
                stay &= often[size - 1].has(hashes)
            index.keep(stay)
            hashes = hashes[stay]
            yield lang, words, size, index, hashes


def frequent_hashes(shards: DataFrame, size: int, least: int, often: list[HashFilter]) -> HashFilter:
    """The phrases of ``size`` words that can occur ``least`` times in a language."""
    kinds = pa.schema([("hash", pa.int64()), ("n", pa.int32())])

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, now, index, hashes in _phrases(batches, size, often):
            for at in range(0, len(hashes) if now == size else 0, SLICE):
                part = slice(at, at + SLICE)
                yield pa.record_batch([pa.array(hashes[part].view(np.int64)), pa.array(index.counts[part])], schema=kinds)

    sums = shards.mapInArrow(counted, "hash long, n int").groupBy("hash").agg(F.sum("n").alias("n"))
    return HashFilter(sums.where(F.col("n") >= least))


def phrase_counts(docs: DataFrame, longest: int = 3, least: int = 10, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """``lang, size, phrase, n``: phrases of up to ``longest`` words that occur ``least``
    times or more.  A row of size 0 has the number of all words of its language."""
    shards = staged(encoded_shards(docs, text_col, lang_col), "word-id-shards")
    often: list[HashFilter] = []
    for size in range(1, longest + 1):
        often.append(frequent_hashes(shards, size, least, often))
    kinds = pa.schema([("lang", pa.string()), ("size", pa.int32()), ("phrase", pa.string()), ("n", pa.int64())])

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, words, size, index, _ in _phrases(batches, longest, often):
            if size == 1:
                total = int((index.word > 0).sum())
                yield pa.record_batch([[lang], [0], [""], [total]], schema=kinds)
                spelled = pa.array([b"", *words[1:]], pa.binary()).cast(pa.string())
            for at in range(0, len(index.counts), SLICE):
                part = slice(at, at + SLICE)
                phrase = pc.binary_join_element_wise(*(spelled.take(pa.array(w[part])) for w in index.words), " ")
                n = len(phrase)
                yield pa.record_batch([pa.repeat(lang, n), pa.array(np.full(n, size, np.int32)), phrase, pa.array(index.counts[part]).cast(pa.int64())], schema=kinds)

    found = shards.mapInArrow(listed, "lang string, size int, phrase string, n long")
    sums = found.groupBy("lang", "size", "phrase").agg(F.sum("n").alias("n"))
    return sums.where((F.col("n") >= least) | (F.col("size") == 0))


def collocations(docs: DataFrame, longest: int = 3, least: int = 10, top: int = 2000, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The ``top`` phrases of each language whose words belong together.

    Words are runs without spaces and tabs, with A-Z in lower case; a phrase doesn't go
    across ``.,;:!?`` or a line end.  A phrase of 2 to ``longest`` words that occurs
    ``least`` times is cut after each of its words; with ``a`` occurrences of the phrase and
    ``l`` and ``r`` of its parts, the score of a cut is ``1000000 * a * a / (l * r)``, rounded
    down.  The lowest counts, of equal ones that after fewer words.  Phrases are left out if half of their
    occurrences or more lie in one longer phrase.

    Returns ``lang, rank, phrase, a, l, r, n, score``; ``n`` is the number of words of the
    language.  Equal scores go by ``a``, then by the phrase.  A null language counts as
    ``und``, a null text as empty; repeated rows count each time.  Other columns are ignored.
    """
    counts = staged(phrase_counts(docs, longest, least, text_col, lang_col), "phrase-counts")
    candidates = counts.where("size > 1").select("lang", "phrase", F.col("n").alias("a"), "size", F.split("phrase", " ").alias("words"))
    part = lambda start, size: F.array_join(F.slice("words", start, size), " ")
    cuts = candidates.select("lang", "phrase", "a", "size", "words", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("left"), part(F.col("k") + 1, F.col("size") - F.col("k")).alias("right"))
    parts = counts.where("size > 0")
    cuts = cuts.join(parts.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"])
    cuts = cuts.join(parts.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"])
    exact = {c: F.col(c).cast("decimal(15,0)") for c in "alr"}
    cuts = cuts.withColumns({"top": exact["a"] * exact["a"] * F.lit(1_000_000).cast("decimal(7,0)"), "low": exact["l"] * exact["r"]})
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(F.expr("top div low").alias("score"), "k", "l", "r")).alias("cut"))

    inner = F.expr("flatten(transform(sequence(2, size - 1), s -> transform(sequence(1, size - s + 1), i -> array_join(slice(words, i, s), ' '))))")
    inside = candidates.where("size > 2").select("lang", "a", F.explode(inner).alias("phrase"))
    inside = inside.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    kept = scored.join(inside, ["lang", "phrase"], "left").where("longer is null or 2 * longer < a")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = kept.select("lang", "phrase", "a", "cut.*").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    sizes = counts.where("size = 0").select("lang", "n")
    return ranked.join(sizes, "lang").select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")
