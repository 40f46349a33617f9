"""Paths and versioned tables.

Jobs that need scratch space (stream checkpoints, lakes built by a job) place it under the cluster's
shared checkpoint folder, read from the session's ``spark.checkpoint.dir``; never under a machine-local
temporary folder.

A versioned table is a folder with one folder of Parquet files per version. :func:`publish` writes a new
version and then creates an empty file that bears its name; the version named last is the table. Creating
an empty file is one atomic step on every store, so a run cut anywhere leaves the old table or the new
one, and readers write nothing. New content may be computed from the version it replaces. Earlier
versions stay for the readers that still use them; one job at a time may write a table.
"""

from __future__ import annotations

import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException


class MissingCheckpointDir(RuntimeError):
    pass


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``."""
    value = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not value:
        raise MissingCheckpointDir("set spark.checkpoint.dir to a folder shared by the cluster")
    return value.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the shared checkpoint folder."""
    return f"{checkpoint_dir(spark)}/salesmart/{name}-{uuid.uuid4().hex[:12]}"


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def remove_own_path(spark: SparkSession, path: str) -> None:
    """Delete a folder this library created in the same run (staging folders only)."""
    if "/_staging/" not in path:
        raise ValueError(f"refusing to remove {path}: not a staging folder")
    fs, p = _fs_path(spark, path)
    fs.delete(p, True)


def read_parquet_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None when it does not exist or holds no data yet."""
    fs, folder = _fs_path(spark, path)
    if not fs.exists(folder):
        return None
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def staging_path(target: str, tag: str) -> str:
    parent, _, name = target.rstrip("/").rpartition("/")
    return f"{parent}/_staging/{name}/{tag}"


def write_table(df: DataFrame, path: str, partition_by=(), mode: str = "overwrite") -> None:
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


class Version(NamedTuple):
    path: str
    tag: str


def published(spark: SparkSession, table: str) -> Version | None:
    """The newest version of the table in folder ``table``, or None before the first."""
    fs, names = _fs_path(spark, f"{table.rstrip('/')}/_published")
    if not fs.exists(names):
        return None
    newest = max((status.getPath().getName() for status in fs.listStatus(names)), default=None)
    return newest and Version(f"{table.rstrip('/')}/{newest}", newest.split("_")[1])


def publish(df: DataFrame, table: str, tag: str = "", partition_by=()) -> DataFrame:
    """Make ``df`` the new version of ``table`` and return it as stored.

    ``tag`` (without underscores) says what the version holds, such as the date it was brought up to; it
    becomes valid together with the rows.
    """
    spark = df.sparkSession
    before = published(spark, table)
    number = int(before.path.rpartition("/v")[2].split("_")[0]) + 1 if before else 1
    name = f"v{number:08d}_{tag}_{uuid.uuid4().hex[:12]}"
    path = f"{table.rstrip('/')}/{name}"
    write_table(df, path, partition_by)
    fs, marker = _fs_path(spark, f"{table.rstrip('/')}/_published/{name}")
    fs.createNewFile(marker)
    return spark.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a new folder under the shared checkpoint folder and read it back.

    Cuts the lineage of a result that several later steps read (one computation instead of one per
    reader) and survives the loss of executors, unlike a cache or a local checkpoint.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
