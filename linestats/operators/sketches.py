"""Approximate answers with stated error bounds.

* Distinct counts use Spark's HLL sketches.  A sketch is merged map-side and holds
  a small group's values exactly, so only large groups are estimated, with a
  relative standard deviation under 1%.
* Heavy hitters use the Misra-Gries summary: every task keeps at most ``k``
  counters over its rows (bounded memory regardless of the vocabulary), and
  summaries are merged by adding counters.  Each estimate undercounts by at
  most ``N / (k + 1)`` over ``N`` items, so with ``k + 1 >= 1 / eps`` the error
  is at most ``eps * N`` and never negative.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linestats.session import new_run_dir


def approx_distinct(
    df: DataFrame, group: str, item: Column, log_registers: int = 14, out: str = "est_distinct"
) -> DataFrame:
    """Estimated distinct ``item`` values per ``group`` (HLL sketch).

    Rows whose item is null still create their group, with estimate 0.
    """
    return df.groupBy(group).agg(
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(item, F.lit(log_registers))), F.lit(0))
        .cast("double")
        .alias(out)
    )


def _misra_gries(k: int):
    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = pa.array([], pa.string())
        counts = pa.array([], pa.int64())
        total = 0
        for batch in batches:
            items = batch.column(0)
            if pa.types.is_list(items.type) or pa.types.is_large_list(items.type):
                items = pc.list_flatten(items)
            items = items.drop_null()
            total += len(items)
            if len(items) == 0:
                continue
            vc = pc.value_counts(items)
            merged = pa.table(
                {
                    "k": pa.concat_arrays([keys, vc.field("values")]),
                    "c": pa.concat_arrays([counts, vc.field("counts").cast(pa.int64())]),
                }
            ).group_by("k").aggregate([("c", "sum")])
            keys, counts = merged.column("k").combine_chunks(), merged.column("c_sum").combine_chunks()
            if len(keys) > k:
                # Subtract the (k+1)-th largest counter and keep the positives.
                cut = pc.partition_nth_indices(pc.negate(counts), pivot=k)
                kth = pc.take(counts, cut).to_pylist()[k]
                keep = pc.greater(counts, kth)
                keys = pc.filter(keys, keep)
                counts = pc.subtract(pc.filter(counts, keep), pa.scalar(kth, pa.int64()))
        yield pa.RecordBatch.from_arrays(
            [pa.concat_arrays([keys, pa.array([None], pa.string())]),
             pa.concat_arrays([counts, pa.array([total], pa.int64())])],
            names=["item", "cnt"],
        )

    return summarize


def heavy_hitters(
    df: DataFrame, items: Column, support: float, eps: float, out: str = "est_n"
) -> DataFrame:
    """Frequent items with estimated counts: ``item``, ``est_n``.

    ``items`` is a string column or an array of strings per row (e.g. the tokens
    of a line).  With ``N`` items in total the result holds every item of count
    at least ``support * N`` and none below ``(support - eps) * N``; each
    ``est_n`` is within ``eps * N`` below the true count.
    """
    k = math.ceil(1.0 / eps)
    summaries = df.select(items.alias("items")).mapInArrow(
        _misra_gries(k), "item string, cnt long"
    )
    # Stored, because both the items and the total are read from it.
    path = new_run_dir(df.sparkSession, "heavy_hitters")
    summaries.groupBy("item").agg(F.sum("cnt").cast("long").alias("est")).write.parquet(path)
    merged = df.sparkSession.read.schema("item string, est long").parquet(path)
    total = merged.where(F.col("item").isNull()).select(F.col("est").alias("__total"))
    # One row: the grand total, broadcast to every task.
    found = merged.where(F.col("item").isNotNull()).crossJoin(F.broadcast(total))
    floor = (support - eps) * F.col("__total")
    return found.where(F.col("est") >= floor).select("item", F.col("est").alias(out))
