"""Helpers for tables of embedding vectors."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_finite(vector: str, limit: float = float("inf")) -> Column:
    """True for a vector whose components are all filled, finite and smaller in size than ``limit``."""
    fine = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(limit)))
    return F.coalesce(fine & (F.size(vector) > 0), F.lit(False))


def same_length(rows: DataFrame, vector: str) -> tuple[DataFrame, int]:
    """The rows whose vector has the most frequent length (the longest of equally frequent ones), and
    that length; 0 for an empty table. Vectors of other lengths cannot be compared with these."""
    sizes = rows.groupBy(F.size(vector).alias("size")).count()
    usual = sizes.orderBy(F.desc("count"), F.desc("size")).first()
    length = usual["size"] if usual else 0
    return rows.where(F.size(vector) == length), length


def matrix(column: pa.Array, kind: type = np.float64) -> np.ndarray:
    """An Arrow list column of vectors of one length as a matrix with one row per vector."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind, copy=False).reshape(len(column), -1)


def summed(rows: DataFrame, vector: str, part: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> list:
    """The sum of ``part(matrix)`` over all batches of ``vector``, as a flat list.

    Every task adds up its own batches. The tasks' sums meet in one grouped sum per position, so the
    driver gets one number per position, however many tasks there are.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                own = part(matrix(batch.column(0), np.int64 if kind == "long" else np.float64)).ravel()
                total = own if total is None else total + own
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total])], ["part"])

    parts = rows.select(vector).mapInArrow(run, f"part array<{kind}>").select(F.posexplode("part"))
    exact = F.sum(F.col("col").cast("decimal(38,0)" if kind == "long" else "double"))
    return [r["total"] for r in parts.groupBy("pos").agg(exact.alias("total")).orderBy("pos").collect()]
