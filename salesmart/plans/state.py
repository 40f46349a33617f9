"""The current state of every lake table as of a landing date.

A refresh for day D reads each table in its state as of D: rows landed on or before D, per key the
newest version (see :mod:`salesmart.operators.current`). The frames are memoised, so a plan that
uses one table twice shares one subtree and Spark reuses its shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame

from salesmart.operators.current import current_state
from salesmart.operators.joins import rows_near_keys
from salesmart.sources.lake import TABLE_KEYS, Lake


class LakeState:
    def __init__(self, lake: Lake, as_of: dt.date | None = None):
        self.lake = lake
        self.as_of = as_of
        self._current: dict[str, DataFrame] = {}

    @property
    def spark(self):
        return self.lake.spark

    def rows(self, table: str) -> DataFrame:
        """Every stored row landed by the state's date, duplicates included."""
        return self.lake.as_of(table, self.as_of)

    def current(self, table: str) -> DataFrame:
        """Newest version per key, stamps kept."""
        if table not in self._current:
            self._current[table] = current_state(self.rows(table), TABLE_KEYS[table])
        return self._current[table]

    def current_of(self, table: str, keys: DataFrame) -> DataFrame:
        """Newest version per key, only for the keys in ``keys`` (a one-column frame of the key).

        The rows are cut to those keys before the versioning shuffle, so a daily run pays for the
        keys it touches, not for the whole table.
        """
        key = TABLE_KEYS[table]
        return current_state(self.rows(table).join(keys.select(key).distinct(), key, "left_semi"), key)

    def current_near(self, table: str, keys: DataFrame) -> DataFrame:
        """As :meth:`current_of`, with the newest versions of a few other keys among them; cheaper for a large
        table, whose other rows are dropped without a shuffle."""
        key = TABLE_KEYS[table]
        return current_state(rows_near_keys(self.rows(table), keys, key), key)
