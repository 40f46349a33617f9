"""Joins that stay safe at scale.

* :func:`bounded_broadcast` hints a broadcast only after measuring the side (a cheap job on a code
  table) and proving that it holds at most ``max_rows`` rows and ``max_bytes`` bytes; above that the
  join is left to Spark's planner, which shuffles it.
* :func:`hot_keys` finds the few keys that carry a large share of a big table (a head-office
  customer, a best-selling item) with their row counts: every key with more rows than one task
  should take. Tables smaller than that are not examined.
* :func:`salted_join` spreads the rows of each hot key over ``ceil(rows / rows_per_task)``
  reducers by salting them with a stable hash and replicating only the small side's hot rows, so
  no reducer receives much more than ``rows_per_task`` rows of one key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

BROADCAST_ROWS = 1_000_000
BROADCAST_BYTES = 64 << 20


def _bytes_of(field: T.StructField) -> Column:
    """About how many bytes a value takes: 8 for numbers and dates, the length of texts, and for nested
    values that of their JSON form."""
    column = F.col(f"`{field.name}`")
    if isinstance(field.dataType, (T.StringType, T.BinaryType)):
        return F.coalesce(F.octet_length(column), F.lit(0)) + 8
    if isinstance(field.dataType, (T.ArrayType, T.MapType, T.StructType)):
        return F.coalesce(F.length(F.to_json(column)), F.lit(0)) + 8
    return F.lit(8)


def fits(df: DataFrame, max_rows: int, max_bytes: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows of ``max_bytes`` in all; reads at most one row more."""
    size = sum((_bytes_of(f) for f in df.schema), F.lit(0))
    found = df.limit(max_rows + 1).agg(F.count(F.lit(1)).alias("rows"), F.sum(size).alias("bytes")).first()
    return found["rows"] <= max_rows and (found["bytes"] or 0) <= max_bytes


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROWS, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """``df`` with a broadcast hint when it is proven to stay within both bounds."""
    return F.broadcast(df) if fits(df, max_rows, max_bytes) else df


#: Marks of keys take at most this many bits (32 MB), in blocks of 4 KB.
MARK_BITS, BLOCK_BITS = 28, 15


def rows_near_keys(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """The ``rows`` whose ``key`` is in ``keys``, and a few others: all rows of a key stay or go together.

    Every key marks one bit by its hash. The marks are small at any number of keys, so they are broadcast and
    most other rows of a large table are gone before its next shuffle. Use it where more rows do no harm.
    """
    spot = F.pmod(F.xxhash64(F.col(key).cast("long")), F.lit(1 << MARK_BITS))
    block, bit = F.shiftright(spot, BLOCK_BITS).alias("__block"), spot.bitwiseAND(F.lit((1 << BLOCK_BITS) - 1))
    marks = keys.select(block, bit.alias("__bit")).groupBy("__block").agg(F.bitmap_construct_agg("__bit").alias("__marks"))
    octet = F.substr("__marks", (F.shiftright(bit, 3) + 1).cast("int"), F.lit(1))
    marked = F.getbit(F.conv(F.hex(octet), 16, 10).cast("int"), bit.bitwiseAND(F.lit(7)).cast("int")) == 1
    return rows.withColumn("__block", block).join(F.broadcast(marks), "__block").where(marked).select(*rows.columns)


ROWS_PER_TASK = 2_000_000


def hot_keys(df: DataFrame, key: str, rows_per_task: int = ROWS_PER_TASK, sample_rows: int = 20_000_000) -> dict:
    """Non-NULL values of ``key`` with more than ``rows_per_task`` rows in ``df``, with their counts.

    There can be no more of them than tasks' worths of rows in ``df``, so the result stays small
    however large the table is. The counting is map-side combined and reads one column. Beyond
    ``sample_rows`` rows it runs on a seeded sample, but never one so thin that a hot key has fewer
    than about 100 rows in it. The result only steers how joins spread work, never what they return.
    """
    df = df.select(key)
    total = df.count()
    if total <= rows_per_task:
        return {}
    share = min(1.0, max(sample_rows / total, 100 / max(1, rows_per_task)))
    if share < 1:
        df = df.sample(fraction=share, seed=17)
    counts = df.where(F.col(key).isNotNull()).groupBy(key).count().where(F.col("count") > rows_per_task * share)
    return {r[key]: int(r["count"] / share) for r in counts.collect()}


def salts_for(counts: dict, rows_per_task: int = ROWS_PER_TASK) -> dict:
    """Salt count per hot key: enough tasks that each gets about ``rows_per_task`` of its rows."""
    return {k: max(1, -(-n // rows_per_task)) for k, n in counts.items()}


def salted_join(
    big: DataFrame,
    small: DataFrame,
    key: str,
    how: str,
    hot,
    spread_by: str,
    buckets: int | None = None,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """``big.join(small, key, how)`` with the rows of hot keys spread over several tasks.

    ``hot`` maps hot key values to their row counts in ``big`` (a list gives each ``buckets``
    salts). Each hot key gets ``ceil(rows / rows_per_task)`` salts, or ``buckets`` when given. A
    row of ``big`` with a hot key gets the salt ``pmod(xxhash64(spread_by), salts)`` (a stable hash
    of a row identifier, so a retried task reassigns rows identically); other rows get salt 0.
    The rows of ``small`` with a hot key are replicated once per salt, the rest keep salt 0, and
    the join runs on ``(key, salt)``: ``small`` grows by at most the sum of the salt counts.
    ``how`` is ``inner`` or ``left`` (``big`` is the preserved side). The result equals the plain
    join for any ``hot``; it only decides which keys are spread.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"unsupported join type {how!r}")
    counts = dict(hot) if isinstance(hot, dict) else {k: None for k in hot}
    salts = (
        {k: buckets for k in counts}
        if buckets is not None
        else salts_for({k: n for k, n in counts.items() if n is not None}, rows_per_task)
    )
    salts = {k: n for k, n in salts.items() if n and n > 1}
    if not salts:
        return big.join(small, key, how)
    n_salts = F.lit(1)
    for k, n in salts.items():
        n_salts = F.when(F.col(key) == F.lit(k), F.lit(n)).otherwise(n_salts)
    salt = "__salt"
    big_s = big.withColumn(salt, F.pmod(F.xxhash64(spread_by), n_salts).cast("int"))
    small_s = small.withColumn(salt, F.explode(F.sequence(F.lit(0), n_salts - 1)))
    return big_s.join(small_s, [key, salt], how).drop(salt)
