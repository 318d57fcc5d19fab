"""Packing documents into fixed token windows by non-negative least squares.

Every document is cut into full windows and one remainder.  Remainders are
packed by their length alone: the histogram of lengths has at most one row per
length, however many documents there are.  Shallow combinations of lengths that
fill a window exactly are enumerated, non-negative least squares gives each a
repeat count that matches the histogram (Krell et al., *Efficient Sequence
Packing without Cross-contamination*, 2021), and the counts are rounded.  What
is left over is laid end to end, longest first, and cut at window borders, so
that only the last window can hold padding.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linestats.llm.common import slices_of, staged

CACHED_WORDS = 1_500_000
MARKS = ".,;:!?#$%&*"


class PackedIds:
    """Token ids of many texts, with each distinct word encoded once.

    No token of the supported vocabularies crosses ASCII white space, and case
    does not matter to a vocabulary that lower-cases its input, but for its special
    tokens, so the ids of a text are those of its words, one after another.  Ids are unsigned,
    little-endian and 2 or 4 bytes wide, whichever the vocabulary needs.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.model = Tokenizer.from_file(path)
        self.model.no_truncation()
        self.model.no_padding()
        self.kind = "<u2" if self.model.get_vocab_size() <= 1 << 16 else "<u4"
        self.lower = len(self._encode(["A", "a"])) == 2 and len(set(self._encode(["A", "a"]))) == 1
        self.special = [token.content for token in self.model.get_added_tokens_decoder().values()]
        suffix = getattr(self.model.model, "end_of_word_suffix", None)
        self.ends = None
        if suffix:
            self.ends = np.zeros(self.model.get_vocab_size(), bool)
            self.ends[[i for token, i in self.model.get_vocab().items() if token.endswith(suffix)]] = True
        self.known: dict[str, bytes] = {}

    def _encode(self, words: list[str]) -> list[bytes]:
        found = self.model.encode_batch_fast(words, add_special_tokens=False)
        ids = np.fromiter((i for one in found for i in one.ids), self.kind).tobytes()
        width = int(self.kind[-1])
        ends = np.cumsum([len(one) * width for one in found]).tolist()
        return [ids[a:b] for a, b in zip([0, *ends], ends)]

    def _encode_letters(self, words: list[str]) -> list[bytes]:
        """As :meth:`_encode`, for words of letters only.

        If the vocabulary marks ends of words, many words are encoded as one text
        and told apart by the marks.
        """
        if self.ends is None:
            return self._encode(words)
        texts = [" ".join(words[i : i + 500]) for i in range(0, len(words), 500)]
        found = self.model.encode_batch_fast(texts, add_special_tokens=False)
        ids = np.concatenate([np.array(one.ids, self.kind) for one in found]) if found else np.zeros(0, self.kind)
        ends = (np.flatnonzero(self.ends[ids]) + 1) * int(self.kind[-1])
        if len(ends) != len(words):  # lower case can add a mark that is no letter
            return self._encode(words)
        ids, ends = ids.tobytes(), ends.tolist()
        return [ids[a:b] for a, b in zip([0, *ends], ends)]

    def _ids(self, words: list[str]) -> list[bytes]:
        """The ids of distinct words; what is new is encoded and kept."""
        known = self.known
        if len(known) > CACHED_WORDS:
            known.clear()
        ids = list(map(known.get, words))
        places = [i for i, x in enumerate(ids) if x is None]
        new = [words[i] for i in places]
        # Letters and the marks after them are separate tokens, unless lower case adds an
        # accent of its own to a letter, which then belongs to the marks.
        heads = [word.rstrip(MARKS) for word in new]
        apart = [head.isalpha() and head.lower().isalpha() for head in heads]
        split = [(word, head, word[len(head) :]) for word, head, free in zip(new, heads, apart) if free]
        letters = {head for _, head, _ in split}.difference(known)
        other = {word for word, free in zip(new, apart) if not free} | {tail for *_, tail in split}
        for parts, encode in ((list(letters), self._encode_letters), (list(other.difference(known)), self._encode)):
            known.update(zip(parts, encode(parts)))
        known.update((word, known[head] + known[tail]) for word, head, tail in split if tail)
        for i, word in zip(places, new):
            ids[i] = known[word]
        return ids

    def __call__(self, texts: pa.Array) -> list[bytes]:
        if self.lower:
            lower = pc.ascii_lower(texts)
            # In other letters, a special token is ordinary text.
            if not any(pc.any(pc.match_substring(lower, token)).as_py() for token in self.special):
                texts = lower
        words = pc.ascii_split_whitespace(texts)
        coded = words.values.dictionary_encode()
        ids = self._ids(coded.dictionary.to_pylist())
        # Gather every word's ids: first where each begins, then all of them at once.
        size = np.fromiter(map(len, ids), np.int32, len(ids)) // int(self.kind[-1])
        flat = np.frombuffer(b"".join(ids), self.kind)
        first, which = np.cumsum(size, dtype=np.int32) - size, coded.indices.to_numpy()
        many = size[which]
        ends = np.concatenate([[0], np.cumsum(many)]).astype(np.int32)
        place = np.repeat(first[which] - ends[:-1], many)
        place += np.arange(ends[-1], dtype=np.int32)
        out = flat[place].tobytes()
        cuts = (ends.astype(np.int64)[words.offsets.to_numpy() - words.offsets[0].as_py()] * int(self.kind[-1])).tolist()
        return [out[a:b] for a, b in zip(cuts, cuts[1:])]


def tokenize_documents(docs: DataFrame, tokenizer: str, end_id: int, id_col: str, text_col: str) -> DataFrame:
    """``uid, doc_id, width, n, ids``: every text's ids and then ``end_id``."""
    kinds = pa.schema(
        [("doc_id", pa.int64()), ("width", pa.int32()), ("n", pa.int64()), ("ids", pa.binary())]
    )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of = PackedIds(tokenizer)
        width = int(ids_of.kind[-1])
        end = np.array([end_id], ids_of.kind).tobytes()
        for batch in (part for whole in batches for part in slices_of(whole, "text")):
            ids = [x + end for x in ids_of(batch.column("text"))]
            sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // width
            widths = np.full(len(ids), width, np.int32)
            yield pa.record_batch([batch.column("doc_id"), widths, sizes, pa.array(ids, pa.binary())], schema=kinds)

    rows = docs.select(
        F.col(id_col).cast("long").alias("doc_id"),
        F.coalesce(F.col(text_col), F.lit("")).alias("text"),
    )
    ids = rows.mapInArrow(encode, "doc_id long, width int, n long, ids binary")
    return ids.withColumn("uid", F.monotonically_increasing_id())


def fill_combinations(lengths: np.ndarray, window: int) -> np.ndarray:
    """Rows ``a, i, b, j`` with ``a * i + b * j == window``, over the lengths present.

    A combination has one or two different lengths, each any number of times.
    """
    there = np.zeros(window + 1, bool)
    there[lengths] = True
    out = []
    for a in lengths.tolist():
        for i in range(1, window // a + 1):
            rest = window - a * i
            if rest == 0:
                out.append((a, i, a, 0))
            elif rest > 0:
                # b > a: each combination once.
                for j in range(1, rest // (a + 1) + 1):
                    if rest % j == 0 and there[rest // j]:
                        out.append((a, i, rest // j, j))
    return np.array(out, np.int64).reshape(-1, 4)


def repeat_counts(combos: np.ndarray, histogram: np.ndarray, steps: int = 100) -> np.ndarray:
    """Non-negative ``x`` that brings ``combinations * x`` close to the histogram,
    by multiplicative least-squares updates."""
    a, i, b, j = combos.T
    size = len(histogram)
    target = histogram[a] * i + histogram[b] * j
    x = np.minimum(histogram[a] / i, np.where(j > 0, histogram[b] / np.maximum(j, 1), np.inf)) / 8 + 1e-9
    for _ in range(steps):
        made = np.bincount(a, i * x, size) + np.bincount(b, j * x, size)
        x *= target / (made[a] * i + made[b] * j + 1e-12)
    return x


def packing_plan(histogram: np.ndarray, window: int) -> pd.DataFrame:
    """Where the pieces of each length go.

    Rows ``length, rank, copies, at``: from this rank among the pieces of its
    length on, ``copies`` pieces share a window and the first one begins at
    position ``at``, counted over all windows laid end to end.
    """
    left = histogram.astype(np.int64).copy()
    used = np.zeros_like(left)
    rows, windows = [], int(left[window])
    if windows:
        rows.append((window, 0, 1, 0))
        left[window] = 0
    lengths = np.flatnonzero(left)
    combos = fill_combinations(lengths, window) if len(lengths) else np.zeros((0, 4), np.int64)
    if len(combos):
        x = repeat_counts(combos, left.astype(float))
        order = np.argsort(-x, kind="stable")
        for (a, i, b, j), want in zip(combos[order].tolist(), np.ceil(x[order] - 0.05).tolist()):
            times = min(int(want), left[a] // i, left[b] // j if j else left[a] // i)
            if times <= 0:
                continue
            for length, copies, offset in ((a, i, 0), (b, j, a * i)):
                if copies:
                    rows.append((length, int(used[length]), copies, windows * window + offset))
                    used[length] += times * copies
                    left[length] -= times * copies
            windows += int(times)
    at = windows * window
    for length in np.flatnonzero(left)[::-1].tolist():
        rows.append((length, int(used[length]), 0, at))
        at += int(left[length]) * length
    return pd.DataFrame(rows, columns=["length", "rank", "copies", "at"]).sort_values(["length", "rank"])


def piece_ranks(pieces: DataFrame, total: int) -> DataFrame:
    """Number the pieces of each length from 0.

    Pieces are numbered inside about ``sqrt(total)`` chunks and the chunks' sizes
    are then added up, so a very frequent length is never in one task.
    """
    chunk = F.pmod(F.xxhash64("uid", "start"), F.lit(math.isqrt(total) + 1))
    pieces = pieces.withColumn("chunk", chunk)
    inside = Window.partitionBy("length", "chunk").orderBy("uid", "start")
    before = Window.partitionBy("length").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    sizes = pieces.groupBy("length", "chunk").agg(F.count(F.lit(1)).alias("size"))
    sizes = sizes.select("length", "chunk", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("first"))
    ranked = pieces.withColumn("place", F.row_number().over(inside) - 1)
    return ranked.join(sizes, ["length", "chunk"]).select(
        "uid", "start", "length", (F.col("first") + F.col("place")).alias("rank")
    )


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    window: int = 2048,
    end_id: int = 1,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Pack all texts into sequences of at most ``window`` tokens.

    One row per piece: ``doc_id``, ``start`` (tokens of its document before it),
    ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` (its place in the
    sequence) and ``ids`` (its token ids, unsigned little-endian 32-bit).  Every
    document is followed by ``end_id``, so a null or empty text is one token.
    Repeated rows are packed each on their own; an empty table gives no rows.
    """
    tokens = staged(tokenize_documents(docs, tokenizer, end_id, id_col, text_col), "tokens")
    pieces = tokens.select(
        "uid", "n", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n") - 1, F.lit(window).cast("long"))).alias("start")
    ).select("uid", "start", F.least(F.lit(window), F.col("n") - F.col("start")).alias("length"))
    histogram = np.zeros(window + 1, np.int64)
    for row in pieces.groupBy("length").count().collect():  # a row for each length, `window` at most
        histogram[row["length"]] = row["count"]
    plan = packing_plan(histogram, window)
    spread = np.int64(1) << 50
    lengths, ranks, copies, ats = (plan[c].to_numpy(np.int64) for c in plan)
    keys = lengths * spread + ranks

    @F.pandas_udf("long")
    def position(length: pd.Series, rank: pd.Series) -> pd.Series:
        k = np.searchsorted(keys, length.to_numpy() * spread + rank.to_numpy(), "right") - 1
        past, many = rank.to_numpy() - ranks[k], np.maximum(copies[k], 1)
        in_window = past // many * window + past % many * lengths[k]
        return pd.Series(ats[k] + np.where(copies[k] > 0, in_window, past * lengths[k]))

    placed = piece_ranks(pieces, int(histogram.sum())).withColumn("at", position("length", "rank"))
    room = window - F.pmod("at", F.lit(window))
    first = F.least("length", room)
    placed = placed.select(
        "uid",
        F.struct("start", first.alias("length"), "at").alias("head"),
        F.struct(
            (F.col("start") + room).alias("start"), (F.col("length") - room).alias("length"), (F.col("at") + room).alias("at")
        ).alias("tail"),
    )
    of_document = placed.groupBy("uid").agg(
        F.collect_list("head").alias("heads"), F.collect_list(F.when(F.col("tail.length") > 0, F.col("tail"))).alias("tails")
    )

    @F.pandas_udf("binary")
    def widen(ids: pd.Series) -> pd.Series:
        return ids.map(lambda x: np.frombuffer(x, "<u2").astype("<u4").tobytes())

    width = F.col("width")
    cut = F.transform(
        F.concat("heads", "tails"),
        lambda p: F.struct(
            p["start"].alias("start"),
            p["length"].alias("length"),
            p["at"].alias("at"),
            F.substring("ids", (p["start"] * width + 1).cast("int"), (p["length"] * width).cast("int")).alias("ids"),
        ),
    )
    out = tokens.join(of_document, "uid").select("doc_id", "width", F.col("n").alias("doc_tokens"), F.explode(cut).alias("p"))
    return out.select(
        "doc_id",
        "p.start",
        "p.length",
        "doc_tokens",
        F.expr(f"p.at div {window}").alias("sequence_id"),
        F.pmod("p.at", F.lit(window)).alias("offset"),
        F.when(width == 2, widen("p.ids")).otherwise(F.col("p.ids")).alias("ids"),
    )
