"""Exact token counts of whole texts, huge ones included.

A text longer than one chunk is encoded in overlapping chunks.  Two neighbouring
chunks are spliced at a position where both have a token boundary and which no
token can cross: a single space between two other characters.  Pieces of the
supported vocabularies have a space only at their start, so what stands left of
such a position is encoded in the same way whatever follows, and the reverse.
If the overlap has no such position, it is widened, up to the end of the text.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STABLE = re.compile(r"(?<=[^\s▁]) (?=[^\s▁])")


class PieceEncoder:
    """A sentencepiece model file."""

    def __init__(self, path: str):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_file=path)

    def counts(self, texts: list[str]) -> list[int]:
        return [len(x) for x in self.model.encode(texts, num_threads=1, return_type="numpy")]

    def starts(self, text: str) -> np.ndarray:
        found = self.model.encode(text, return_type="offset_mapping")["offsets"]
        return np.fromiter((x[0] for x in found), np.int64, len(found))


class JsonEncoder:
    """A tokenizer file of the tokenizers library."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.model = Tokenizer.from_file(path)
        self.model.no_truncation()
        self.model.no_padding()

    def counts(self, texts: list[str]) -> list[int]:
        return [len(x.ids) for x in self.model.encode_batch(texts, add_special_tokens=False)]

    def starts(self, text: str) -> np.ndarray:
        found = self.model.encode(text, add_special_tokens=False).offsets
        return np.fromiter((x[0] for x in found), np.int64, len(found))


def load_encoder(path: str) -> PieceEncoder | JsonEncoder:
    """The library that a tokenizer file belongs to, by its ending."""
    return PieceEncoder(path) if path.endswith(".model") else JsonEncoder(path)


def spliced_count(text: str, starts: Callable[[str], np.ndarray], chunk: int, overlap: int) -> int:
    """Tokens of ``text``, encoded in chunks of ``chunk`` characters plus an overlap."""
    total, begin, splice = 0, 0, 0  # tokens that start before `splice` are counted
    here = None
    while True:
        width = overlap
        end = min(len(text), begin + chunk + width)
        here = starts(text[begin:end]) + begin if here is None else here
        if end == len(text):
            return total + int((here >= splice).sum())
        nxt = begin + chunk
        there = starts(text[nxt : nxt + chunk + overlap]) + nxt
        while True:
            stable = np.fromiter((m.start() for m in STABLE.finditer(text, nxt + 1, end)), np.int64)
            both = np.intersect1d(stable, np.intersect1d(here, there))
            if len(both):
                break
            if end == len(text):  # no common boundary up to the end: this chunk has the rest
                return total + int((here >= splice).sum())
            width *= 2
            end = min(len(text), begin + chunk + width)
            here = starts(text[begin:end]) + begin
            if end > nxt + chunk + overlap:
                there = starts(text[nxt:end]) + nxt
        cut = int(both[0])
        total += int(((here >= splice) & (here < cut)).sum())
        begin, splice = nxt, cut
        here = there if end <= nxt + chunk + overlap else None


def token_counts(
    docs: DataFrame,
    tokenizer: str,
    limit: int = 4096,
    id_col: str = "doc_id",
    text_col: str = "text",
    chunk: int = 16384,
    overlap: int = 512,
) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit``, one row per row of ``docs``.

    ``tokenizer`` is a file that all executors can read.  No begin, end or other
    special token is added, and nothing is cut off.  A null or empty text has no
    bytes and no tokens; a null id stays null; repeated rows are each counted.
    """
    kinds = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_tokens", pa.int64())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_encoder(tokenizer)
        for batch in batches:
            texts = batch.column("text").to_pylist()
            counts = np.zeros(len(texts), np.int64)
            short = [i for i, t in enumerate(texts) if len(t) <= chunk + overlap]
            counts[short] = encoder.counts([texts[i] for i in short])
            for i, text in enumerate(texts):
                if len(text) > chunk + overlap:
                    counts[i] = spliced_count(text, encoder.starts, chunk, overlap)
            yield pa.record_batch([batch.column("doc_id"), batch.column("n_bytes"), pa.array(counts)], schema=kinds)

    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(
        F.col(id_col).cast("long").alias("doc_id"),
        F.octet_length(text).cast("long").alias("n_bytes"),
        text.alias("text"),
    )
    counted = rows.mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
