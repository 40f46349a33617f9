"""Current state of versioned tables.

A growing lake table holds every landed version of a key: changes (newer ``last_edited_when``),
copies landed again days later, exact duplicates within a batch and versions that land late. The
current state keeps, per key, the row with the greatest ``last_edited_when``; among rows tied on
it, the one with the latest landing date. A late version with an older edit time never replaces a
newer one.

``row_number() ... = 1`` over a key window is planned by Spark with a partial ``WindowGroupLimit``
before the shuffle, so duplicates and superseded versions are dropped map-side and only one row
per key and input partition crosses the network.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.sources.lake import EDITED, LANDING_COLUMNS, landed_by

_RANK = "__version_rank"


def newest_per_key(df: DataFrame, keys: Sequence[str] | str, order: Sequence[Column]) -> DataFrame:
    """Keep the first row per ``keys`` under ``order``; other columns unchanged."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(_RANK, F.row_number().over(w)).where(F.col(_RANK) == 1).drop(_RANK)


def version_order(edited: str = EDITED) -> list[Column]:
    """Newest edit first, then latest landing."""
    return [F.col(edited).desc_nulls_last()] + [F.col(c).desc_nulls_last() for c in LANDING_COLUMNS]


def current_state(df: DataFrame, key: Sequence[str] | str, as_of: dt.date | None = None) -> DataFrame:
    """Newest version of each key among rows landed on or before ``as_of`` (all rows when None)."""
    if as_of is not None:
        df = df.where(landed_by(as_of))
    return newest_per_key(df, key, version_order())


def drop_stamps(df: DataFrame) -> DataFrame:
    """Remove the landing-date columns."""
    return df.drop(*LANDING_COLUMNS)
