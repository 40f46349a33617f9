"""Global ranks and running sums without a single-partition window.

``Window.orderBy(...)`` with no partition moves every row into one task. These operators instead
range-partition the rows on the ordering (Spark samples the bounds; equal values always land in
the same partition), compute the rank or running sum inside each partition, and add the totals of
all earlier partitions. Those per-partition totals are one row per partition, so they are broadcast
with a proven bound.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.storage import materialize

_PID = "__range_part"


def _range_partitioned(df: DataFrame, order: Sequence[Column], num_partitions: int | None) -> DataFrame:
    """The rows with the number of their range, stored once.

    Spark samples the bounds anew whenever the partitioning runs, so ranks inside the ranges and the
    totals of earlier ranges must come from one and the same split.
    """
    n = num_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return materialize(df.repartitionByRange(n, *order).withColumn(_PID, F.spark_partition_id()), "ranges")


def _earlier_partition_totals(parted: DataFrame, value: Column | None, out: str) -> DataFrame:
    """Per range partition: the total of all earlier partitions (``out``) and the grand total.

    One row per partition, so the single-partition windows here are bounded by the partition count.
    """
    agg = F.count(F.lit(1)) if value is None else F.sum(value)
    sizes = parted.groupBy(_PID).agg(agg.alias("__part_total"))
    before = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    return sizes.select(
        _PID,
        F.coalesce(F.sum("__part_total").over(before), F.lit(0)).alias(out),
        F.sum("__part_total").over(Window.partitionBy()).alias("__grand_total"),
    )


def count_strictly_before(
    df: DataFrame, value: str, out: str, descending: bool = False, num_partitions: int | None = None
) -> DataFrame:
    """Add ``out`` = number of rows whose ``value`` sorts strictly before this row's.

    With ``descending`` that is the number of rows with a strictly greater value. NULL values are
    not expected.
    """
    order = [F.col(value).desc()] if descending else [F.col(value).asc()]
    parted = _range_partitioned(df, order, num_partitions)
    offsets = _earlier_partition_totals(parted, None, "__offset")
    local = parted.withColumn("__local", F.rank().over(Window.partitionBy(_PID).orderBy(*order)) - 1)
    return (
        local.join(F.broadcast(offsets), _PID, "left")
        .withColumn(out, (F.col("__local") + F.col("__offset")).cast("long"))
        .drop("__local", "__offset", "__grand_total", _PID)
    )


def running_sum(
    df: DataFrame,
    order: Sequence[Column],
    value: str,
    out: str,
    total_out: str | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``out`` = sum of ``value`` over all rows up to and including this one in ``order``,
    and optionally ``total_out`` = the sum over all rows.

    ``order`` must be a total order (unique per row), e.g. a measure then a key.
    """
    parted = _range_partitioned(df, order, num_partitions)
    offsets = _earlier_partition_totals(parted, F.col(value), "__offset")
    w = Window.partitionBy(_PID).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = parted.withColumn("__local", F.sum(value).over(w))
    return (
        local.join(F.broadcast(offsets), _PID, "left")
        .withColumn(out, F.col("__local") + F.col("__offset"))
        .withColumnRenamed("__grand_total", total_out or "__grand_total")
        .drop("__local", "__offset", _PID, *([] if total_out else ["__grand_total"]))
    )
