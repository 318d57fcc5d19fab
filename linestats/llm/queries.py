"""Corpus queries over a folder of tables, one function each.

``TOKENIZER_DIR`` names the folder of tokenizer files, which all executors have.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linestats.llm import collocations as phrases
from linestats.llm import decontamination, embedding_dedup, language_id, licenses, line_dedup
from linestats.llm import packing, secrets, simhash_dedup, substring_dedup, suffix_dedup, token_counts
from linestats.sources.tables import read_table


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where every piece of every document lies in windows of 2048 tokens, with a
    checksum of its ids."""
    pieces = packing.pack_documents(read_table(spark, sf_dir, "documents"), _tokenizer("word_bpe_49k.json"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def leaked_benchmark_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, small changes included."""
    return decontamination.find_leaks(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 4096 tokens."""
    return token_counts.token_counts(read_table(spark, sf_dir, "documents"), _tokenizer("piece_bpe_32k.model"))


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets of every document: counts and a digest of the fixed patterns' spans,
    and all spans."""
    docs = read_table(spark, sf_dir, "documents")
    found = secrets.find_secrets(docs, secrets.learn_ratios(docs))

    def of(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    base = F.filter("spans", lambda s: s["kind"] != "random")
    return found.select(
        "doc_id",
        of("assign"),
        of("access"),
        of("hex"),
        F.sha2(listed(base), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def documents_without_repeated_chunks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents, without the multi-line chunks that an earlier one has."""
    return line_dedup.remove_repeated_chunks(read_table(spark, sf_dir, "documents"))


def license_notices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """License notices in documents, and where they begin."""
    return licenses.find_licenses(read_table(spark, sf_dir, "documents"))


def predicted_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learned from two of three folds of them."""
    docs = read_table(spark, sf_dir, "documents")
    profiles = language_id.learn_profiles(docs.where(language_id.fold_of() != 1))
    found = language_id.identify_language(docs, profiles)
    held_out = F.coalesce(language_id.fold_of() == 1, F.lit(False)).alias("held_out")
    return found.select("doc_id", held_out, "lang_pred", "score")


def linked_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every vector's number of near-duplicates and the group it belongs to."""
    links = embedding_dedup.link_vectors(read_table(spark, sf_dir, "embeddings"))
    return links.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def documents_without_repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words every document keeps once all passages of 35 words or more
    that occur twice are cut, and a digest of what it keeps."""
    kept = substring_dedup.remove_repeated_spans(read_table(spark, sf_dir, "documents"), 35)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's fingerprint and the group of near-duplicates it is in."""
    groups = simhash_dedup.near_duplicates(read_table(spark, sf_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 2000 phrases of two or three words of each language that belong together most."""
    return phrases.collocations(read_table(spark, sf_dir, "documents"))


def documents_without_repeated_strings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many bytes every document keeps once all strings of 200 bytes or more that
    occur twice are cut, and a digest of what it keeps."""
    kept = suffix_dedup.remove_repeated_strings(read_table(spark, sf_dir, "documents"))
    digest = F.sha2("kept", 256).alias("kept_sha256")
    return kept.select("doc_id", "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"), digest)
