"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1.  Three letters in a row are bound
into an n-gram vector: the elementwise product of their vectors, each rotated by
its place.  A language's prototype is the bundle (sum) of the n-gram vectors of
its labelled texts, and a text is compared with the prototypes by cosine
(Joshi et al., *Language Geometry using Random Indexing*, 2016).

A text's vector is a sum too, so its product with a prototype is the sum of its
n-grams' products, which are tabled once.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linestats.llm.common import slices_of

LETTERS = 64
GRAMS = LETTERS**3
DIMENSIONS = 1024
UNKNOWN = "und"


@lru_cache(maxsize=1)
def letter_numbers() -> np.ndarray:
    """A number below ``LETTERS`` for every code point: 0 if it is no letter,
    1 to 26 for a to z in either case; other letters share the rest."""
    points = np.zeros(0x110000, np.uint8)
    for p in range(0x110000):
        c = chr(p)
        if c.isalpha():
            low = ord(c.lower()[0])
            points[p] = low - 96 if 97 <= low <= 122 else 27 + low % (LETTERS - 27)
    return points


def gram_counts(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document number, n-gram and count, over whole texts.

    Whatever stands between two words counts as one space.
    """
    code = np.frombuffer("".join(f" {t} " for t in texts).encode("utf-32-le", "replace"), "<u4")
    doc = np.repeat(np.arange(len(texts), dtype=np.int32), [len(t) + 2 for t in texts])
    letter = letter_numbers()[code].astype(np.int64)
    keep = np.ones(len(letter), bool)
    keep[1:] = (letter[1:] > 0) | (letter[:-1] > 0) | (doc[1:] != doc[:-1])
    letter, doc = letter[keep], doc[keep]
    gram = (letter[:-2] * LETTERS + letter[1:-1]) * LETTERS + letter[2:]
    one = (doc[:-2] == doc[2:]) & (gram > 0)
    both, many = np.unique(doc[:-2][one].astype(np.int64) * GRAMS + gram[one], return_counts=True)
    return both // GRAMS, both % GRAMS, many


def bound_vectors(grams: np.ndarray, seed: int = 11) -> np.ndarray:
    """The vectors of n-grams: their letters' vectors, rotated by place and multiplied."""
    letters = np.random.default_rng(seed).choice(np.array([-1, 1], np.float32), (LETTERS, DIMENSIONS))
    first, second = np.roll(letters, 2, 1), np.roll(letters, 1, 1)
    return first[grams // LETTERS**2] * second[grams // LETTERS % LETTERS] * letters[grams % LETTERS]


def similarity_table(languages: Sequence[str], counts: np.ndarray) -> np.ndarray:
    """Every n-gram's cosine with every prototype; ``counts`` is languages by n-grams."""
    prototypes = np.zeros((len(languages), DIMENSIONS), np.float32)
    for at in range(0, GRAMS, 1 << 14):
        part = np.arange(at, at + (1 << 14))
        used = part[counts[:, part].any(0)]
        prototypes += counts[:, used].astype(np.float32) @ bound_vectors(used)
    prototypes /= np.maximum(np.linalg.norm(prototypes, axis=1, keepdims=True), 1e-9)
    table = np.empty((GRAMS, len(languages)), np.float32)
    for at in range(0, GRAMS, 1 << 14):
        table[at : at + (1 << 14)] = bound_vectors(np.arange(at, at + (1 << 14))) @ prototypes.T
    return table / np.float32(np.sqrt(DIMENSIONS))


def learn_profiles(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> tuple[list[str], np.ndarray]:
    """Languages and their table of similarities, learned from all labelled rows.

    Only n-gram totals reach the driver: at most ``LETTERS ** 3`` numbers a language.
    Rows without text or label teach nothing.
    """
    kinds = pa.schema([("lang", pa.string()), ("gram", pa.int64()), ("n", pa.int64())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in (part for whole in batches for part in slices_of(whole, "text", 1 << 20)):
            names = np.asarray(batch.column("lang").to_pylist(), dtype=object)
            doc, gram, many = gram_counts(batch.column("text").to_pylist())
            for name in set(names.tolist()):
                own = names[doc] == name
                totals[name] = totals.get(name, 0) + np.bincount(gram[own], many[own], GRAMS).astype(np.int64)
        for name, total in totals.items():
            used = np.flatnonzero(total)
            yield pa.record_batch([pa.array([name] * len(used), pa.string()), pa.array(used), pa.array(total[used])], schema=kinds)

    known = docs.select(F.col(lang_col).cast("string").alias("lang"), F.col(text_col).alias("text")).dropna()
    totals = known.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    found = totals.toPandas()
    languages = sorted(found["lang"].unique().tolist())
    counts = np.zeros((len(languages), GRAMS), np.int64)
    counts[[languages.index(x) for x in found["lang"]], found["gram"].to_numpy(np.int64)] = found["n"]
    return languages, similarity_table(languages, counts)


def identify_language(
    docs: DataFrame, profiles: tuple[list[str], np.ndarray], text_col: str = "text", keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """The ``keep`` columns, ``lang_pred`` and ``score``, one row per row of ``docs``.

    ``score`` is the cosine with the nearest prototype, between 0 and 1.  A null
    text and one without letters is ``und`` with score 0, as is every text if
    nothing was learned.  Equal cosines go to the first language by name.  Repeated
    rows are each predicted alike.
    """
    return _predicted(docs, profiles, text_col, keep).select("kept.*", "lang_pred", "score")


def recognizable(docs: DataFrame, profiles: tuple[list[str], np.ndarray], text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, whatever their columns are called, that have a language."""
    found = _predicted(docs, profiles, text_col, docs.columns)
    return found.where(F.col("lang_pred") != UNKNOWN).select("kept.*")


def _predicted(docs: DataFrame, profiles: tuple[list[str], np.ndarray], text_col: str, keep: Sequence[str]) -> DataFrame:
    languages, table = profiles
    shared = docs.sparkSession.sparkContext.broadcast(table)  # GRAMS numbers a language
    names = np.array([*languages, UNKNOWN], dtype=object)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices_of(whole, "text", 1 << 20)):
            doc, gram, many = gram_counts(batch.column("text").to_pylist())
            size = np.sqrt(np.bincount(doc, many.astype(float) ** 2, batch.num_rows))
            products = np.zeros((batch.num_rows, len(languages) + 1))
            for k in range(len(languages)):
                products[:, k] = np.bincount(doc, many * shared.value[gram, k], batch.num_rows)
            best = np.where((size > 0) & bool(languages), products[:, : max(1, len(languages))].argmax(1), len(languages))
            score = products[np.arange(batch.num_rows), best] / np.maximum(size, 1)
            yield pa.record_batch(
                [batch.column("kept"), pa.array(names[best].tolist(), pa.string()), pa.array(np.clip(score, 0, 1))],
                names=["kept", "lang_pred", "score"],
            )

    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in keep]).alias("kept"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    out = T.StructType([rows.schema["kept"]]).add("lang_pred", "string").add("score", "double")
    return rows.mapInArrow(predict, out)


def fold_of(id_col: str = "doc_id", folds: int = 3) -> Column:
    """A row's fold: the CRC-32 of its id as text, modulo ``folds``."""
    return F.pmod(F.crc32(F.col(id_col).cast("string").cast("binary")), F.lit(folds))
