"""Stored type-2 histories, extended by the batches landed since they were last brought up to date.

The version of a stored history names that date, so no batch is left out when nights were missed or a run
stopped, and applying a batch again changes nothing.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame

from salesmart.operators.merge import extend_history, stored_history
from salesmart.plans.warehouse import Warehouse
from salesmart.sources.lake import TABLE_KEYS, Lake
from salesmart.storage import publish, published


def refresh_history(lake: Lake, warehouse: Warehouse, run_date: dt.date, table: str, tracked: Sequence[str]) -> DataFrame:
    """Bring the stored history of a lake table up to ``run_date`` and return its intervals.

    The first run takes everything landed by then. A history that is there already, or further, stays as it is.
    """
    name, key = f"{table}_history", TABLE_KEYS[table]
    version, stored = published(warehouse.spark, warehouse.path(name)), warehouse.read(name)
    after = version and dt.date.fromisoformat(version.tag)
    if after is None or after < run_date:
        batch = lake.as_of(table, run_date) if after is None else lake.batch(table, run_date, after)
        stored = publish(extend_history(stored, batch, key, tracked), warehouse.path(name), tag=str(run_date))
    return stored_history(stored, key, tracked)
