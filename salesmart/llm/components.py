"""Connected components of a distributed set of links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.scratch import Scratch


def forest(close: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links ``(i, j)`` that join the rows of a symmetric true/false matrix as all its pairs would.

    At most one link per row leaves a dense group.
    """
    linked = np.flatnonzero(close.sum(1) > 1)
    close = close[np.ix_(linked, linked)]
    label = np.arange(len(linked))
    while len(linked):
        least = np.where(close, label, len(label)).min(1)
        least = least[least]
        if (least == label).all():
            break
        label = least
    moved = label != np.arange(len(linked))
    return linked[moved], linked[label[moved]]


def _stars(links: DataFrame, larger: bool) -> DataFrame:
    """One star operation on links ``(a, b)`` with ``a > b``.

    Every node knows its smallest neighbour. The large star moves the node's larger neighbours there,
    the small star its smaller ones. Both keep the components as they are and shorten the paths.
    """
    if larger:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("b"), F.least("a", "m").alias("m"))
        moved = links.join(least, "b").select("a", F.col("m").alias("b"))
    else:
        least = links.groupBy("a").agg(F.min("b").alias("m"))
        moved = links.join(least, "a").select(F.greatest("b", "m").alias("a"), F.least("b", "m").alias("b"))
        moved = moved.unionByName(least.withColumnRenamed("m", "b"))
    return moved.where("a > b").distinct()


def connected_components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """``(node, component)`` for every node of ``links`` (two columns of one type).

    ``component`` is the smallest node that can be reached. Rounds alternate large and small stars
    until nothing changes; their number grows with the logarithm of the longest path. Each round is
    written to the shared folder. Loops, repeated and reversed links change nothing.
    """
    first, second = links.columns
    ordered = links.select(F.greatest(first, second).alias("a"), F.least(first, second).alias("b")).where("a > b")
    now, before = scratch.save(ordered.distinct(), "links"), None
    while True:
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        following = scratch.save(_stars(_stars(now, larger=True), larger=False), "links")
        now = following
    members = now.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return members.unionByName(now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
