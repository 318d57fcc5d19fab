"""License notices in texts, by MinHash over overlapping windows.

Every template has windows of its own size.  A window steps on by a quarter of
that size, so some window covers a notice wholly and holds at most a third of
other words.  Only windows with enough word shingles that any template has can
match, and few have them.  MinHash values of their shingles are joined into bands;
any band that equals a template's retrieves it.  With 20 bands of 2 values, windows
as similar as 0.6 are retrieved with a probability of ``1 - (1 - 0.6**2)**20``, over
0.9998.  What share of the template's shingles the window holds then decides.

Short templates have shorter shingles and a lower share to reach, so that another
word or two do not lose them, and each of their 40 values is a band.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linestats.llm.common import slices_of
from linestats.llm.license_templates import TEMPLATES

WORD = re.compile(r"[^\W_]+(?:[.-][^\W_]+)*")
KEY = re.compile(r"\[(.*?)\]")
SHORT_WORDS = 10
SHINGLE, SHORT_SHINGLE = 5, 2
HASHES = 40
MIN_CONTAINMENT, SHORT_CONTAINMENT = 0.8, 0.6
KNOWN_BITS = 20


def words_of(text: str) -> list[str]:
    """Lower-case words; stops and hyphens inside a word belong to it."""
    return WORD.findall(text.lower().replace("licence", "license"))


def word_hashes(words: list[str]) -> np.ndarray:
    """A hash of every word, equal only inside one process."""
    return np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)


def shingle_hashes(one: np.ndarray, size: int) -> np.ndarray:
    """A hash of every ``size`` words in a row, from the hashes of the words."""
    many = len(one) - size + 1
    if many <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(many, np.uint64)
    for k in range(size):
        out = (out ^ (out >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + one[k : k + many]
    return out ^ (out >> np.uint64(32))


def window_shape(shingles: int) -> tuple[int, int]:
    """The step between windows and the number of shingles in a window."""
    step = max(1, shingles // 4)
    return step, -(-(shingles + step - 1) // step) * step


def minhashes(hashes: np.ndarray, starts: np.ndarray, wide: int) -> np.ndarray:
    """MinHash values of the windows at ``starts``, permutations by windows."""
    odd = np.random.default_rng(5).integers(1, 1 << 62, HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    # The last windows can be shorter: they repeat the last shingle.
    held = hashes[np.minimum(starts[:, None] + np.arange(wide), len(hashes) - 1)]
    return np.stack([(held * factor).min(1) for factor in odd])


class Template:
    """One wording of a license, ready to be compared with windows of words."""

    def __init__(self, order: int, license: str, number: int, text: str) -> None:
        words = words_of(text)
        short = len(words) < SHORT_WORDS
        self.order, self.license, self.number = order, license, number
        self.size = SHORT_SHINGLE if short else SHINGLE
        self.rows = 1 if short else 2
        self.keys = [f" {' '.join(words_of(key))} " for key in KEY.findall(text)]
        self.hashes = shingle_hashes(word_hashes(words), self.size)
        self.shingles = {tuple(words[i : i + self.size]) for i in range(len(self.hashes))}
        self.least = (SHORT_CONTAINMENT if short else MIN_CONTAINMENT) * len(self.shingles)
        self.signature = minhashes(self.hashes, np.zeros(1, np.int64), len(self.hashes))[:, 0]


def best_notices(found: list[tuple]) -> Iterator[tuple]:
    """Of overlapping notices of a license the one with the largest share, then the longest.

    ``found`` has ``doc, license, first, end, share, order, number``.  A family such as
    ``GPL`` gives way to its members.
    """
    for _, of_doc in groupby(sorted(found), lambda x: x[0]):
        kept: list[tuple] = []
        for new in of_doc:
            if kept and kept[-1][1] == new[1] and new[2] < kept[-1][3]:
                kept[-1] = max(kept[-1], new, key=lambda x: (x[4], x[3] - x[2], -x[5]))
            else:
                kept.append(new)
        taken = {(name, at) for _, name, first, end, *_ in kept for at in range(first, end)}
        names = {x[1] for x in kept}
        for x in kept:
            members = [name for name in names if name.startswith(x[1] + "-")]
            if not any((name, at) in taken for name in members for at in range(x[2], x[3])):
                yield x


def find_licenses(docs: DataFrame, templates: dict[str, tuple[str, ...]] = TEMPLATES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, license, template, first_word, containment`` for every notice found.

    A window matches if it holds at least ``MIN_CONTAINMENT`` of a template's different
    shingles of ``SHINGLE`` words, and what the template has in brackets.  For
    templates under ``SHORT_WORDS`` words, ``SHORT_CONTAINMENT`` of the shingles of
    ``SHORT_SHINGLE`` words are enough.  Of overlapping notices of one license the best
    is kept.  Null texts hold no notice; repeated rows are each reported.
    """
    kinds = pa.schema(
        [("doc_id", pa.int64()), ("license", pa.string()), ("template", pa.int32()), ("first_word", pa.int64()), ("containment", pa.float64())]
    )

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        listed = [(name, k, text) for name, texts in templates.items() for k, text in enumerate(texts)]
        by_shape: dict[tuple[int, int, int], list[Template]] = {}
        known = {size: np.zeros(1 << KNOWN_BITS, bool) for size in (SHINGLE, SHORT_SHINGLE)}
        low_bits = np.uint64((1 << KNOWN_BITS) - 1)
        for order, one in enumerate(listed):
            template = Template(order, *one)
            by_shape.setdefault((template.size, *window_shape(len(template.hashes))), []).append(template)
            known[template.size][template.hashes & low_bits] = True
        signatures = {shape: np.stack([t.signature for t in group], 1) for shape, group in by_shape.items()}
        for batch in (part for whole in batches for part in slices_of(whole, "text", 1 << 20)):
            texts = [words_of(t) for t in batch.column("text").to_pylist()]
            ends = np.cumsum([len(t) for t in texts])
            words = [w for t in texts for w in t]
            hashes = {size: shingle_hashes(word_hashes(words), size) for size in known}
            hits = {size: np.append(0, np.cumsum(known[size][h & low_bits])) for size, h in hashes.items()}
            found: list[tuple] = []
            for (size, step, wide), group in by_shape.items():
                starts = np.arange(0, len(hashes[size]), step)
                held = hits[size][np.minimum(starts + wide, len(hashes[size]))] - hits[size][starts]
                starts = starts[held >= min(t.least for t in group)]
                for some in np.array_split(starts, len(starts) // 1024 + 1):
                    low = minhashes(hashes[size], some, wide)
                    same = low[:, :, None] == signatures[size, step, wide][:, None]
                    rows = group[0].rows
                    same = same.reshape(HASHES // rows, rows, *same.shape[1:]).all(1).any(0)
                    for start, near in zip(some.tolist(), same):
                        if near.any():
                            found += matches(words, ends, start, start + wide + size - 1, [group[i] for i in np.flatnonzero(near)])
            ids = batch.column("doc_id").to_pylist()
            out = [(ids[doc], name, number, first - (int(ends[doc - 1]) if doc else 0), share) for doc, name, first, _, share, _, number in best_notices(found)]
            yield pa.record_batch([pa.array([x[c] for x in out], kinds.field(c).type) for c in range(5)], schema=kinds)

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return rows.mapInArrow(scan, "doc_id long, license string, template int, first_word long, containment double")


def matches(words: list[str], ends: np.ndarray, start: int, stop: int, group: list[Template]) -> Iterator[tuple]:
    """The templates that a window holds, as :func:`best_notices` takes them."""
    at = start
    # A window at a border belongs to each text that it reaches into.
    while at < min(stop, len(words)):
        doc = int(np.searchsorted(ends, at, "right"))
        until = min(stop, int(ends[doc]))
        text = f" {' '.join(words[at:until])} "
        size = group[0].size
        shingles = [tuple(words[i : i + size]) for i in range(at, until - size + 1)]
        for t in group:
            if all(key in text for key in t.keys):
                places = [i for i, x in enumerate(shingles, at) if x in t.shingles]
                share = len({shingles[i - at] for i in places})
                if places and share >= t.least:
                    yield doc, t.license, places[0], places[-1] + size, share / len(t.shingles), t.order, t.number
        at = until
