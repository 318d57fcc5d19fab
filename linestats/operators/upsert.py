"""Exactly-once batch upserts into a keyed summary table.

A store keeps the table split into ``buckets`` by a hash of the key, and
immutable versions::

    <store>/data/v=<n>/bucket=<b>/   rows of bucket b rewritten by version n
    <store>/v=<n>/manifest           (bucket, version) holding each bucket's rows
    <store>/v=<n>/ledger             batch ids applied up to version n
    <store>/v=<n>/_COMMITTED         written last; a version without it is ignored

Applying an offer of rows reads the newest committed version, drops rows of
batches already in its ledger (a re-offered batch changes nothing), merges the
rest into the buckets they touch - only those buckets are read and rewritten -
and writes version n+1.  A stop at any point leaves the last committed version
intact, and re-running the apply rewrites the same uncommitted version, so
nothing is counted twice.  Totals are sums, so the result equals applying
every distinct batch once in ascending order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linestats.session import list_names, path_exists, write_marker

DEFAULT_BUCKETS = 16


def _committed_versions(spark: SparkSession, store: str) -> list[int]:
    out = []
    for name in list_names(spark, store):
        if name.startswith("v=") and path_exists(spark, f"{store}/{name}/_COMMITTED"):
            out.append(int(name[2:]))
    return sorted(out)


def current_version(spark: SparkSession, store: str) -> int | None:
    versions = _committed_versions(spark, store)
    return versions[-1] if versions else None


def _bucket_paths(store: str, manifest: list[tuple[int, int]]) -> list[str]:
    return [f"{store}/data/v={v}/bucket={b}" for b, v in manifest]


def _read_buckets(spark, store, manifest, schema) -> DataFrame:
    if not manifest:
        return spark.createDataFrame([], schema)
    return (
        spark.read.schema(schema)
        .option("basePath", f"{store}/data")
        .parquet(*_bucket_paths(store, manifest))
        .select(*schema.fieldNames())
    )


def _stored_buckets(spark, store, v) -> int:
    return spark.read.parquet(f"{store}/v={v}/manifest").first()["buckets"]


def _manifest(spark, store, v) -> list[tuple[int, int]]:
    # One row per bucket: bounded by the bucket count.
    rows = spark.read.parquet(f"{store}/v={v}/manifest").collect()
    return sorted((r["bucket"], r["version"]) for r in rows)


def read_current(spark: SparkSession, store: str, schema: T.StructType) -> DataFrame:
    """The table of the newest committed version (empty if none)."""
    v = current_version(spark, store)
    manifest = [] if v is None else _manifest(spark, store, v)
    return _read_buckets(spark, store, manifest, schema)


def apply_batches(
    spark: SparkSession,
    store: str,
    rows: DataFrame,
    keys: Sequence[str],
    values: Sequence[str],
    batch: str = "batch_id",
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Apply every batch of ``rows`` not yet applied to the store.

    The table holds ``keys``, the summed ``values``, ``batches`` (distinct
    batch ids that touched the key) and ``last_batch_id``.  ``buckets`` is fixed by
    the first apply: choose it for the size the table will have; a later value is ignored.  Returns the table
    of the newest committed version.
    """
    keys, values = list(keys), list(values)
    key_fields = [f for f in rows.schema.fields if f.name in keys]
    schema = T.StructType(
        key_fields
        + [T.StructField(c, T.LongType()) for c in values]
        + [T.StructField("batches", T.LongType()), T.StructField("last_batch_id", T.LongType())]
    )
    v = current_version(spark, store)
    if v is None:
        ledger = spark.createDataFrame([], T.StructType([T.StructField(batch, T.LongType())]))
        manifest: list[tuple[int, int]] = []
    else:
        ledger = spark.read.parquet(f"{store}/v={v}/ledger")
        manifest = _manifest(spark, store, v)
        buckets = _stored_buckets(spark, store, v)

    fresh = rows.join(ledger, on=batch, how="left_anti")
    if fresh.isEmpty():
        return _read_buckets(spark, store, manifest, schema)

    bucket_of = F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int")
    # Per key and batch first, so `batches` counts distinct batch ids.
    per_batch = fresh.groupBy(*keys, batch).agg(*[F.sum(c).cast("long").alias(c) for c in values])
    delta = per_batch.groupBy(*keys).agg(
        *[F.sum(c).cast("long").alias(c) for c in values],
        F.count(F.lit(1)).alias("batches"),
        F.max(batch).cast("long").alias("last_batch_id"),
    ).withColumn("bucket", bucket_of)

    nxt = 0 if v is None else v + 1
    staged = f"{store}/v={nxt}/delta"
    delta.write.mode("overwrite").parquet(staged)
    delta = spark.read.parquet(staged)
    # At most `buckets` values.
    touched = sorted(r["bucket"] for r in delta.select("bucket").distinct().collect())
    touched_set = set(touched)
    old = _read_buckets(spark, store, [m for m in manifest if m[0] in touched_set], schema)
    merged = (
        old.withColumn("bucket", bucket_of)
        .unionByName(delta)
        .groupBy("bucket", *keys)
        .agg(
            *[F.sum(c).cast("long").alias(c) for c in values],
            F.sum("batches").cast("long").alias("batches"),
            F.max("last_batch_id").cast("long").alias("last_batch_id"),
        )
    )
    merged.repartition("bucket", *keys).write.mode("overwrite").partitionBy("bucket").parquet(
        f"{store}/data/v={nxt}"
    )
    new_manifest = {b: ver for b, ver in manifest}
    new_manifest.update({b: nxt for b in touched})
    spark.createDataFrame(
        [(b, ver, buckets) for b, ver in sorted(new_manifest.items())],
        "bucket int, version int, buckets int",
    ).write.mode("overwrite").parquet(f"{store}/v={nxt}/manifest")
    new_ledger = ledger.unionByName(fresh.select(F.col(batch).cast("long")).distinct()).distinct()
    new_ledger.write.mode("overwrite").parquet(f"{store}/v={nxt}/ledger")
    write_marker(spark, f"{store}/v={nxt}/_COMMITTED", str(nxt))
    return _read_buckets(spark, store, sorted(new_manifest.items()), schema)
