"""Nearest neighbours by inner product over randomly rotated one-bit codes.

Every vector is centred, rotated at random into at least 256 dimensions and stored as the signs of its
coordinates, packed into bits, with three correction scalars. The bits alone estimate its inner product
with any query, with a known error bound. A query computes exact products only for those vectors whose
estimate plus bound reaches its best exact products so far.

The index holds every row. Queries and vectors are dealt into blocks of bounded size, and each pair of
blocks is one task's group, so no task holds a whole table and no pair of vectors leaves its task unless
it is among the best of its block.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.llm.scratch import Scratch
from salesmart.llm.vectors import is_finite, matrix, same_length, summed

#: Fewest bits of a code. More bits narrow the error bound.
BITS = 256
#: The error bound in standard deviations of the estimate.
SPREAD = 4.0
#: Vectors in a block of the index, queries in a block, and queries estimated at once.
INDEX_BLOCK, QUERY_BLOCK, SLICE = 8192, 8192, 256
CODES = "id long, vector array<double>, code binary, length double, scale double, shift double"


@dataclass(frozen=True)
class BitIndex:
    """Codes of all vectors (``codes``, see :data:`CODES`) with the rotation and centre behind them."""

    codes: DataFrame
    rotation: np.ndarray
    centre: np.ndarray


def rotation(size: int, bits: int, seed: int) -> np.ndarray:
    """A random (size x bits) matrix with orthonormal rows."""
    return np.linalg.qr(np.random.default_rng(seed).standard_normal((bits, size)))[0].T


def encode(vectors: np.ndarray, turn: np.ndarray, centre: np.ndarray) -> tuple[np.ndarray, ...]:
    """Packed signs of the rotated vectors and the scalars that correct their estimates.

    ``length`` is a vector's distance from the centre. ``scale`` turns the product of its signs with a
    rotated query into an estimate of their inner product. ``shift`` is its product with the centre.
    """
    apart = vectors - centre
    turned = apart @ turn
    length = np.sqrt((apart * apart).sum(1))
    size = np.abs(turned).sum(1)
    scale = np.divide(length**2, size, out=np.zeros_like(size), where=size > 0)
    return np.packbits(turned > 0, axis=1), length, scale, apart @ centre


def usable(rows: DataFrame, vector: str) -> DataFrame:
    """Rows whose vector is filled, finite, not zero and of the usual length."""
    fine = rows.where(is_finite(vector) & F.exists(vector, lambda c: c != 0))
    return same_length(fine, vector)[0]


def build(rows: DataFrame, key: str, vector: str, bits: int = BITS, seed: int = 11) -> BitIndex | None:
    """Index all ``rows`` (see :func:`usable`); None when there are none."""
    first = rows.select(vector).first()
    if first is None:
        return None
    size = len(first[0])
    *total, count = summed(rows, vector, lambda x: np.append(x.sum(0), len(x)))
    centre, turn = np.array(total) / count, rotation(size, max(bits, -(-size // 8) * 8), seed)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                code, *scalars = encode(matrix(batch.column("vector")), turn, centre)
                packed = pa.array([c.tobytes() for c in code], pa.binary())
                yield pa.RecordBatch.from_arrays([*batch.columns, packed, *map(pa.array, scalars)], ["id", "vector", "code", "length", "scale", "shift"])

    source = rows.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"))
    return BitIndex(Scratch(rows.sparkSession, "bit-codes").save(source.mapInArrow(run, CODES), "codes"), turn, centre)


def nearest(index: pd.DataFrame, queries: pd.DataFrame, turn: np.ndarray, centre: np.ndarray, count: int) -> pd.DataFrame:
    """The ``count`` vectors of one block with the largest exact product for every query of another."""
    ids, vectors = index["id"].to_numpy(np.int64), np.stack(index["vector"])
    bits = np.frombuffer(b"".join(index["code"]), np.uint8).reshape(len(index), -1)
    signs = np.unpackbits(bits, axis=1, count=turn.shape[1]).astype(np.float32) * 2 - 1
    length, scale, shift = (index[c].to_numpy() for c in ("length", "scale", "shift"))
    # the signs' share of a vector, which sets how far its estimate can be off
    share = np.divide(length, scale * np.sqrt(turn.shape[1]), out=np.ones_like(scale), where=scale > 0)
    doubt = length * (np.sqrt(np.maximum(0, 1 / share**2 - 1) / (turn.shape[1] - 1)) * SPREAD + 1e-5)
    found = []
    for start in range(0, len(queries), SLICE):
        asked = queries.iloc[start : start + SLICE]
        targets = np.stack(asked["vector"])
        apart = targets - centre
        guesses = (apart @ turn).astype(np.float32) @ signs.T * scale + shift + (apart @ centre + centre @ centre)[:, None]
        reach = np.sqrt((apart * apart).sum(1))
        for own, target, guess, far in zip(asked["id"], targets, guesses, reach):
            guess[ids == own] = -np.inf
            best = np.argpartition(-guess, count)[:count] if len(guess) > count else np.arange(len(guess))
            known = np.sort((vectors[best[guess[best] > -np.inf]] * target).sum(1))
            least = known[0] if len(known) == count else -np.inf
            near = np.flatnonzero((guess + doubt * far >= least) & (ids != own))
            scores = (vectors[near] * target).sum(1)
            kept = np.lexsort((ids[near], -scores))[:count]
            found.append(pd.DataFrame({"query_id": own, "vec_id": ids[near][kept], "score": scores[kept]}))
    return pd.concat(found)


def search(index: BitIndex, queries: DataFrame, count: int) -> DataFrame:
    """``query_id``, ``rank`` from 1, ``vec_id`` and ``score`` of the ``count`` nearest rows of each query.

    ``queries`` has the columns ``id`` and ``vector``. A row with the query's own id is no neighbour of
    it. Equal scores rank by the smaller id.
    """
    parts, asked = -(-index.codes.count() // INDEX_BLOCK), max(1, -(-queries.count() // QUERY_BLOCK))
    turn, centre = index.rotation, index.centre

    def dealt(rows: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        """Rows with their block, repeated for every block that they meet."""
        numbers = F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long"))
        return rows.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(blocks))).withColumn(other, F.explode(numbers))

    def run(block: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        if block.empty or wanted.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return nearest(block, wanted, turn, centre, count)

    left = dealt(index.codes, "part", parts, "asked", asked).groupBy("part", "asked")
    right = dealt(queries, "asked", asked, "part", parts).groupBy("part", "asked")
    found = left.cogroup(right).applyInPandas(run, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")


def neighbours_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest rows of ``embeddings`` for every row whose ``vec_id`` is divisible by 20."""
    rows = usable(spark.read.parquet(f"{tables_dir}/embeddings.parquet").select("vec_id", "embedding"), "embedding")
    index = build(rows, "vec_id", "embedding")
    if index is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    return search(index, index.codes.where("id % 20 = 0").select("id", "vector"), 20)
