"""Whitening of embeddings along their leading principal components.

Vectors are first rounded down to whole multiples of 1/256, so their sums are exact. The components are
the leading eigenvectors of the covariance of the distinct vectors. They are found by subspace
iteration: each step multiplies a block of vectors by the covariance in one pass over the data, and the
covariance itself is never built. Between two checks, a Chebyshev polynomial of the covariance damps the
part of the spectrum that is not wanted. QR and a Rayleigh-Ritz step then give the next estimates. The
iteration ends when their residuals certify every wanted component.

The driver holds a few blocks of (vector length x ``WIDTH``) numbers, whatever the number of rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.scratch import Scratch
from salesmart.llm.vectors import is_finite, matrix, same_length, summed

#: Vectors are rounded down to multiples of one over this.
SCALE = 256
#: Components of this size or more cannot be scaled exactly; vectors that hold one are left out.
LARGEST = float(1 << 40)
#: Vectors in the iterated block, steps of the polynomial between two checks, and steps that estimate
#: the lower end of the spectrum.
WIDTH, DEGREE, BOUND_STEPS = 32, 8, 8
#: Largest angle (in radians) between a certified component and the true one.
ANGLE = 1e-11
MAX_CHECKS = 200


@dataclass(frozen=True)
class Whitening:
    """Leading components of ``count`` distinct vectors with column sums ``sums``."""

    count: int
    sums: list[int]
    components: np.ndarray
    eigenvalues: np.ndarray
    trace: float
    identity_error: float


def _lower_bound(product: Callable, size: int, random: np.random.Generator) -> float:
    """A number that the smallest eigenvalue is unlikely to undercut, from a few Lanczos steps."""
    now, before, beta = random.standard_normal(size), np.zeros(size), 0.0
    now /= np.linalg.norm(now)
    diagonal, beside = [], []
    for _ in range(min(BOUND_STEPS, size)):
        then = product(now[:, None])[:, 0] - beta * before
        diagonal.append(then @ now)
        then -= diagonal[-1] * now
        beta = float(np.linalg.norm(then))
        beside.append(beta)
        if beta <= 1e-12 * abs(diagonal[0]):
            break
        before, now = now, then / beta
    small = np.diag(diagonal) + np.diag(beside[:-1], 1) + np.diag(beside[:-1], -1)
    return max(0.0, float(np.linalg.eigvalsh(small)[0]) - beta)


def _filtered(product: Callable, block: np.ndarray, low: float, cut: float, top: float) -> np.ndarray:
    """The Chebyshev polynomial that is small on [``low``, ``cut``], applied to ``block``.

    The scaling by ``top`` keeps the numbers in range and does not change the space they span.
    """
    middle, half = (cut + low) / 2, (cut - low) / 2
    first = scale = half / (top - middle)
    before, now = block, (product(block) - middle * block) * (scale / half)
    for _ in range(DEGREE - 1):
        following = 1 / (2 / first - scale)
        before, now = now, (product(now) - middle * now) * (2 * following / half) - scale * following * before
        scale = following
    return now


def leading_components(product: Callable, size: int, wanted: int, seed: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues of a covariance and their unit eigenvectors (columns).

    ``product(block)`` multiplies the covariance by a block. Eigenvalues that rounding cannot tell from
    zero are left out. A component is certified when its residual, divided by the distance to the next
    eigenvalue, is at most ``ANGLE``, or when the residual is down to rounding errors: equal eigenvalues
    leave the choice of their components open.
    """
    random = np.random.default_rng(seed)
    block = np.linalg.qr(random.standard_normal((size, min(size, WIDTH))))[0]
    low = None
    for _ in range(MAX_CHECKS):
        image = product(block)
        values, turn = np.linalg.eigh((block.T @ image + image.T @ block) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        block, image = block @ turn, image @ turn
        positive = min(wanted, int((values > max(values[0], 0) * size * 1e-14).sum()))
        residual = np.linalg.norm(image - block * values, axis=0)[:positive]
        apart = np.abs(values[:positive, None] - values + np.where(np.eye(positive, len(values)), np.inf, 0)).min(1, initial=np.inf)
        if (residual <= np.maximum(ANGLE * apart, size * 1e-16 * values[0])).all():
            return values[:positive], block[:, :positive]
        low = _lower_bound(product, size, random) if low is None else low
        cut = max(values[-1], low + 1e-6 * values[0])
        block = np.linalg.qr(_filtered(product, block, low, cut, values[0]))[0]
    raise RuntimeError("the components did not converge")


def whole_vectors(rows: DataFrame, vector: str) -> DataFrame:
    """Rows with a usable vector, and ``x``: that vector times 256, rounded down to whole numbers.

    Left out are rows whose vector is null, empty, of another length than most, or holds a null, a
    component that is not finite or one of 2^40 or more.
    """
    fine, _ = same_length(rows.where(is_finite(vector, LARGEST)), vector)
    return fine.withColumn("x", F.transform(vector, lambda c: F.floor(c.cast("double") * SCALE).cast("long")))


def fit(whole: DataFrame, wanted: int = 4) -> Whitening | None:
    """Components of the distinct vectors ``x`` of ``whole``; None when there is no vector."""
    scratch = Scratch(whole.sparkSession, "whitening")
    distinct = scratch.save(whole.select("x").distinct(), "distinct")
    count = distinct.count()
    if not count:
        return None
    sums = [int(s) for s in summed(distinct, "x", lambda x: x.sum(0), "long")]
    mean = np.array([s / count for s in sums])

    def product(block: np.ndarray) -> np.ndarray:
        def part(x: np.ndarray) -> np.ndarray:
            centred = x - mean
            return centred.T @ (centred @ block)

        return np.array(summed(distinct, "x", part)).reshape(block.shape) / count

    trace = summed(distinct, "x", lambda x: np.array([((x - mean) ** 2).sum()]))[0] / count
    values, components = leading_components(product, len(mean), wanted) if trace else (np.zeros(0), np.zeros((len(mean), 0)))
    scaled = components / np.sqrt(values)
    error = np.abs(scaled.T @ product(scaled) - np.eye(len(values))).max() if len(values) else 0.0
    return Whitening(count, sums, components, values, trace, float(error))


def deviations(x: np.ndarray, count: int, sums: list[int]) -> tuple[np.ndarray, list[int | None]]:
    """Exact ``count * x - sums`` and, per row, the sum of its squares (None beyond 64 bits)."""
    largest = 2 * count * max(int(np.abs(x).max(initial=0)), max(map(abs, sums)) // count + 1)
    kind = np.int64 if largest**2 * len(sums) < 1 << 63 else object
    apart = x.astype(kind) * count - np.array(sums, kind)
    return apart, [int(s) if s < 1 << 63 else None for s in (apart * apart).sum(1)]


def whiten(whole: DataFrame, model: Whitening, key: str) -> DataFrame:
    """One row per vector and component: the ``whitened`` coordinate, with the vector's exact squared
    ``deviation`` from the mean (times the squared count) and the share of variance ``explained``."""
    scaled = model.components / np.sqrt(model.eigenvalues)
    size = len(model.eigenvalues)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            apart, squares = deviations(matrix(batch.column("x"), np.int64), model.count, model.sums)
            whitened = (apart / model.count).astype(np.float64) @ scaled
            own = np.repeat(np.arange(batch.num_rows), size)
            columns = [
                batch.column(key).take(pa.array(own)),
                pa.array(np.tile(np.arange(1, size + 1, dtype=np.int32), batch.num_rows)),
                pa.array(squares, pa.int64()).take(pa.array(own)),
                pa.array(whitened.ravel()),
            ]
            yield pa.RecordBatch.from_arrays(columns, [key, "component", "deviation", "whitened"])

    kind = whole.schema[key].dataType.simpleString()
    found = whole.select(key, "x").mapInArrow(run, f"`{key}` {kind}, component int, deviation long, whitened double")
    shares = F.array(*[F.lit(float(v / model.trace)) for v in model.eigenvalues])
    return found.select(
        key, "component", F.lit(model.count).cast("long").alias("n"), "deviation", "whitened",
        (F.element_at(shares, F.col("component")) if size else F.lit(None).cast("double")).alias("explained"),
        F.lit(model.identity_error).alias("identity_error"),
    )


def whitening_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first four whitened coordinates of every usable row of ``embeddings``.

    A table without usable vectors, or whose vectors are all equal, gives no rows.
    """
    rows = spark.read.parquet(f"{tables_dir}/embeddings.parquet").select("vec_id", "embedding")
    whole = whole_vectors(rows, "embedding")
    model = fit(whole) or Whitening(0, [], np.zeros((0, 0)), np.zeros(0), 0.0, 0.0)
    return whiten(whole, model, "vec_id")
