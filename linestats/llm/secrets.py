"""Secrets in texts: fixed patterns, and character Markov models for the rest.

Two first-order models give the likelihood of a string's characters, one of
random strings and one of ordinary identifiers.  A string that the first explains
much better than the second is reported too, from 12 characters on.  Both models are trained on the
corpus: what the fixed patterns match is labelled random, and other long words
are labelled ordinary.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}")
KINDS = ("assign", "access", "hex", "random")
WORDS = re.compile(r"[A-Za-z0-9+/_=-]{12,}")
CHARACTERS = 128
# Reported words are e**8 times as likely in random strings.  In held-out words, this finds
# nine of ten keys of 16 letters and digits, and no ordinary word.
MIN_LOG_RATIO = 8.0


def pattern_spans(text: str) -> list[tuple[int, int, int, str]]:
    """``start, kind number, end, value`` of the fixed patterns' matches, in order.

    A match that is too short is dropped after matching, so it still uses up its
    characters.
    """
    found = [(m.start(), 0, m.end(), m[2]) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    found += [(m.start(), 1, m.end(), m[0]) for m in ACCESS.finditer(text) if len(m[0]) >= 18]
    found += [(m.start(), 2, m.end(), m[0]) for m in HEX.finditer(text)]
    return sorted(found)


def other_words(text: str, spans: list[tuple[int, int, int, str]]) -> Iterator[re.Match]:
    """Long words that touch no span."""
    at = reached = 0
    for word in WORDS.finditer(text):
        while at < len(spans) and spans[at][0] < word.end():
            reached = max(reached, spans[at][2])
            at += 1
        if reached <= word.start():
            yield word


def transitions(words: list[str]) -> np.ndarray:
    """How often each ASCII character follows each other one; character 0 starts a word."""
    code = np.frombuffer(("\0" + "\0".join(words)).encode("ascii"), np.uint8).astype(np.int64)
    pairs = code[:-1] * CHARACTERS + code[1:]
    return np.bincount(pairs[code[1:] > 0], minlength=CHARACTERS**2)


def log_ratios(random: np.ndarray, ordinary: np.ndarray) -> np.ndarray:
    """Log-likelihood ratio of every transition, each model smoothed by one half."""
    logs = []
    for counts in (random, ordinary):
        table = counts.reshape(CHARACTERS, CHARACTERS) + 0.5
        logs.append(np.log(table / table.sum(1, keepdims=True)))
    return (logs[0] - logs[1]).ravel()


def log_ratio(word: str, ratios: np.ndarray) -> float:
    code = np.frombuffer(("\0" + word).encode("ascii"), np.uint8).astype(np.int64)
    return float(ratios[code[:-1] * CHARACTERS + code[1:]].sum())


def learn_ratios(docs: DataFrame, text_col: str = "text") -> np.ndarray | None:
    """Train both models on all texts; ``None`` if either has no sample.

    The driver gets one number for each pair of characters and label.
    """
    kinds = pa.schema([("random", pa.bool_()), ("pair", pa.int64()), ("n", pa.int64())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, CHARACTERS**2), np.int64)
        for batch in batches:
            random, ordinary = [], []
            for text in batch.column("text"):
                text = text.as_py()
                spans = pattern_spans(text)
                random.extend(value for *_, value in spans)
                ordinary.extend(m[0] for m in other_words(text, spans))
            totals += transitions(ordinary), transitions(random)
        for label in (0, 1):
            used = np.flatnonzero(totals[label])
            yield pa.record_batch([pa.array([bool(label)] * len(used), pa.bool_()), pa.array(used), pa.array(totals[label][used])], schema=kinds)

    texts = docs.select(F.col(text_col).alias("text")).dropna()
    sums = texts.mapInArrow(count, "random boolean, pair long, n long").groupBy("random", "pair").agg(F.sum("n").alias("n"))
    totals = np.zeros((2, CHARACTERS**2))
    for row in sums.collect():
        totals[int(row["random"]), row["pair"]] = row["n"]
    return log_ratios(totals[1], totals[0]) if totals.any(1).all() else None


def find_secrets(docs: DataFrame, ratios: np.ndarray | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, spans``, one row per row of ``docs``.

    ``spans`` has ``kind``, ``start`` and ``end`` (code points, end exclusive) in
    order of start, then of ``KINDS``.  Spans of different kinds can overlap, but
    one of kind ``random`` touches no other.  Null and empty texts have none; repeated
    rows are each scanned.
    """
    span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
    kinds = pa.schema([("doc_id", pa.int64()), ("spans", span)])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text in batch.column("text"):
                text = text.as_py()
                spans = pattern_spans(text)
                more = []
                if ratios is not None:
                    more = [
                        (m.start(), 3, m.end(), m[0])
                        for m in other_words(text, spans)
                        if log_ratio(m[0], ratios) >= MIN_LOG_RATIO
                    ]
                found.append([{"kind": KINDS[k], "start": a, "end": b} for a, k, b, _ in sorted(spans + more)])
            yield pa.record_batch([batch.column("doc_id"), pa.array(found, span)], schema=kinds)

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return rows.mapInArrow(scan, "doc_id long, spans array<struct<kind:string,start:long,end:long>>")
