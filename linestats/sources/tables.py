"""Reading the named Parquet tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


PARTITIONS_CONF = "linestats.input.partitions"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """``<base_dir>/<name>.parquet`` as a DataFrame (column pruning and filter
    pushdown happen at the scan).

    A Parquet row group is read by one task.  Where row groups are few and each
    row makes much work, the session setting ``linestats.input.partitions`` deals
    the rows to that many partitions; unset, nothing is shuffled.
    """
    df = spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")
    partitions = spark.conf.get(PARTITIONS_CONF, None)
    return df.repartition(int(partitions)) if partitions else df
