"""From raw documents to packed training sequences, in five stages.

Every stage takes the documents that the one before it kept, and is written as a
table before the next begins.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linestats.llm import decontamination, language_id, line_dedup, packing, simhash_dedup
from linestats.llm.common import staged
from linestats.sources.tables import read_table


def recognize_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a recognizable language, such as those without letters."""
    return language_id.recognizable(docs, language_id.learn_profiles(docs))


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut multi-line chunks that an earlier document has."""
    kept = line_dedup.remove_repeated_chunks(docs)
    return kept.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else kept


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates."""
    return simhash_dedup.keep_one_of_each(docs, shingle=4, max_bits=4)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark.

    Short items, such as a bare "yes", occur by chance and are no reason to drop one.
    """
    # Ids can be missing or shared by different texts, so a row is known by a hash of both.
    rows = docs.withColumn("__row", F.xxhash64("doc_id", F.lit("/"), "text"))
    items = read_table(spark, sf_dir, "benchmark")
    leaks = decontamination.find_leaks(rows, items, id_col="__row", shortest=decontamination.MIN_CHARACTERS)
    leaked = leaks.select(F.col("doc_id").alias("__row")).distinct()
    return rows.join(leaked, "__row", "left_anti").select(*[f"`{c}`" for c in docs.columns])


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut and pack what is left into windows of 2048 tokens, with their ids."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language identification", recognize_language),
    ("line deduplication", remove_repeated_lines),
    ("near-duplicate removal", remove_near_duplicates),
    ("benchmark decontamination", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
