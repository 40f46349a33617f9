"""Labelled texts for fitting classifiers."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(key: str, folds: int) -> Column:
    """A stable fold number of a row: CRC-32 of its key as text, modulo ``folds``."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def training_texts(docs: DataFrame, labels: DataFrame, label: str, per_class: int, key: str = "doc_id", text: str = "text") -> pd.DataFrame:
    """Up to ``per_class`` whole texts of each label 0 and 1, as columns ``text`` and ``label``.

    The rows with the smallest key hashes are taken, so the choice does not depend on partitioning.
    Rows without a label are left out. Only the chosen keys are sent to the tables' tasks.
    """
    known = labels.select(key, F.col(label).cast("int").alias("label")).dropna()
    chosen = [known.where(F.col("label") == c).orderBy(F.xxhash64(key), key).limit(per_class) for c in (0, 1)]
    rows = docs.select(key, text).join(F.broadcast(chosen[0].union(chosen[1])), key)
    return rows.select(F.coalesce(text, F.lit("")).alias("text"), "label", key).toPandas().sort_values(key)[["text", "label"]]
