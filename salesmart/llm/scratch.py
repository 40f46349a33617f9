"""Intermediate tables in the folder that the whole cluster shares.

The folder is the session's ``spark.checkpoint.dir``. A table written there survives the loss of
executors, so later steps read it back instead of recomputing what came before.
"""

from __future__ import annotations

import tempfile
import uuid
from itertools import count

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder. Only a local session without one gets a temporary folder."""
    value = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not value:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that the whole cluster shares")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="llm-"))
        value = spark.sparkContext.getCheckpointDir()
    return value.rstrip("/")


class Scratch:
    """Tables of one run, each under a folder of its own."""

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.root = f"{shared_folder(spark)}/{job}-{uuid.uuid4().hex}"
        self._number = count()
        self._written: dict[str, str] = {}

    def path(self, name: str) -> str:
        """A new path for the table ``name``; :meth:`drop` removes it."""
        self._written[name] = f"{self.root}/{name}-{next(self._number)}"
        return self._written[name]

    def save(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` and return the stored table."""
        path = self.path(name)
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, name: str) -> None:
        """Remove a table that this object wrote and that nothing reads any more."""
        jvm_path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self._written.pop(name))
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        jvm_path.getFileSystem(conf).delete(jvm_path, True)
