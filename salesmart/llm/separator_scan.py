"""Token counts of documents in flat token files that have no index.

A flat file is a run of fixed-width integers in which one id ends every document. Files are cut into
blocks of equal size, and each task searches its blocks for the id with one vectorised comparison. A
document may begin in an earlier block than the one it ends in. A running maximum over the blocks'
last separators gives that start, and a running sum of their numbers gives the document's place.

Only block summaries are ordered, never tokens. Tokens after a file's last separator are a document
too. Executors read byte ranges through Arrow, so files may lie in any store that Arrow opens.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.llm.scratch import Scratch

BLOCK_BYTES = 8 << 20


def separators(tokens: np.ndarray, end_id: int, first: int, total: int) -> np.ndarray:
    """Positions of ``end_id`` in a file of ``total`` tokens whose block ``tokens`` starts at ``first``.

    A file that does not end with a separator gets one behind its last token.
    """
    found = np.flatnonzero(tokens == end_id) + first
    last = first + len(tokens) == total and len(tokens) and tokens[-1] != end_id
    return np.append(found, total) if last else found


def _read(path: str, offset: int, size: int) -> bytes:
    store, name = fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path))
    with store.open_input_file(name) as file:
        return file.read_at(size, offset)


def scan(spark: SparkSession, path: str, end_id: int, width: int = 2, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``file``, ``block`` and the positions of all separators in it, for every block under ``path``."""
    step = block_bytes // width * width
    files = spark.read.format("binaryFile").load(path).where("length > 0").select("path", "length")
    blocks = files.select("path", "length", F.explode(F.sequence(F.lit(0).cast("long"), F.col("length") - 1, F.lit(step).cast("long"))).alias("offset"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                tokens = np.frombuffer(_read(row["path"], row["offset"], min(step, row["length"] - row["offset"])), f"<u{width}")
                ends = separators(tokens, end_id, row["offset"] // width, row["length"] // width)
                yield pa.RecordBatch.from_pylist([{"file": row["path"], "block": row["offset"] // step, "ends": ends.tolist()}], SCHEMA)

    return blocks.repartition("path", "offset").mapInArrow(run, "file string, block long, ends array<long>")


SCHEMA = pa.schema([("file", pa.string()), ("block", pa.int64()), ("ends", pa.list_(pa.int64()))])


def token_counts(spark: SparkSession, path: str, end_id: int, width: int = 2, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Every document under ``path``: ``document`` (its number over all files in name order), ``file``,
    ``start`` (its first token in the file) and ``n_tokens``, separator excluded."""
    found = Scratch(spark, "separators").save(scan(spark, path, end_id, width, block_bytes), "blocks").where(F.size("ends") > 0)
    blocks = found.select("file", "block", F.size("ends").alias("n"), F.element_at("ends", -1).alias("last"))
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    stitched = blocks.select("file", "block", F.coalesce(F.max("last").over(earlier) + 1, F.lit(0)).alias("head"), F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    # One row per file stands in a single task here.
    files = blocks.groupBy("file").agg(F.sum("n").alias("n"))
    files = files.select("file", F.coalesce(F.sum("n").over(Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("files_before"))
    starts = F.concat(F.array("head"), F.transform(F.slice("ends", 1, F.size("ends") - 1), lambda e: e + 1))
    rows = found.join(stitched, ["file", "block"]).join(files, "file")
    rows = rows.select("file", (F.col("before") + F.col("files_before")).alias("before"), F.posexplode(F.arrays_zip(starts.alias("start"), F.col("ends").alias("end"))).alias("i", "d"))
    return rows.select((F.col("before") + F.col("i")).alias("document"), "file", F.col("d.start").alias("start"), (F.col("d.end") - F.col("d.start")).alias("n_tokens"))
