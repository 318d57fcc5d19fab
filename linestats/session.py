"""Session helpers: where jobs may keep intermediate tables and checkpoints."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder that jobs keep intermediate tables and checkpoints in.

    It is what ``spark.checkpoint.dir`` or the context names.  A session that
    names none uses a folder in its warehouse, which all executors share as well.
    """
    context = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_CONF, None) or context.getCheckpointDir()
    if not root:
        root = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_checkpoints"
    if not context.getCheckpointDir():
        context.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder below the checkpoint root for one run of ``name``."""
    return f"{checkpoint_root(spark)}/linestats/{name}/{uuid.uuid4().hex}"


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly below ``path`` (empty if it does not exist)."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Create (or replace) a small marker file; used as a commit point."""
    fs, p = _fs_and_path(spark, path)
    out = fs.create(p, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()


def read_text(spark: SparkSession, path: str) -> str:
    """The content of a small UTF-8 file."""
    fs, p = _fs_and_path(spark, path)
    stream = fs.open(p)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def rename(spark: SparkSession, old: str, new: str) -> None:
    """Move a file or folder to a path that doesn't exist yet, in one step."""
    fs, p = _fs_and_path(spark, old)
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(new)
    if fs.exists(target) or not fs.rename(p, target):
        raise OSError(f"{old!r} can't be renamed to {new!r}")


def remove_made(spark: SparkSession, path: str) -> None:
    """Delete a folder from :func:`new_run_dir` that the caller has filled itself, in this run."""
    fs, p = _fs_and_path(spark, path)
    fs.delete(p, True)


def write_whole(spark: SparkSession, path: str, text: str) -> None:
    """Create a small file that readers see complete or not at all."""
    folder, _, name = path.rpartition("/")
    aside = f"{folder}/.{name}.{uuid.uuid4().hex}"
    write_marker(spark, aside, text)
    rename(spark, aside, path)


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as a table below the checkpoint folder, and read back.

    A join of two tables can be split by adaptive execution where one key has very many
    rows.  If a side is an aggregate on that key instead, it can't.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
