"""Keyed merges of a stored table with an incoming batch.

* :func:`upsert` -- type 1: incoming rows replace stored rows with the same key, whole (NULLs
  included); stored keys absent from the batch stay; nothing is deleted. One anti-join and one
  union, no full outer join.
* :func:`classify_changes` -- per key: INSERT (incoming only), UPDATE (both), UNCHANGED (stored
  only), and whether an update really changes a value (NULL equals NULL).
* :func:`scd2_history` -- type 2: one row per distinct version with a ``[valid_from, valid_to)``
  day interval. Versions are compared with null-safe equality, never a hash.
* :func:`extend_history` -- the same history kept in a stored table: a batch works on its own keys only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


class MergeKeyError(ValueError):
    """Raised when an incoming batch has NULL or repeated keys."""


def _keys(keys: Sequence[str] | str) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def assert_unique_keys(df: DataFrame, keys: Sequence[str] | str) -> None:
    """Raise when a key column is NULL or a key appears twice (one small aggregation job)."""
    keys = _keys(keys)
    null_key = F.greatest(*[F.col(k).isNull().cast("int") for k in keys]) if len(keys) > 1 else F.col(keys[0]).isNull().cast("int")
    bad = (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("__n"), F.max(null_key).alias("__null"))
        .where((F.col("__n") > 1) | (F.col("__null") == 1))
        .limit(1)
        .collect()
    )
    if bad:
        raise MergeKeyError(f"incoming batch has a NULL or repeated key: {bad[0].asDict()}")


def upsert(current: DataFrame, incoming: DataFrame, keys: Sequence[str] | str, validate: bool = True) -> DataFrame:
    """Type-1 merge: ``current`` rows whose key is not in ``incoming``, plus all of ``incoming``."""
    keys = _keys(keys)
    if validate:
        assert_unique_keys(incoming, keys)
    kept = current.join(incoming.select(*keys), keys, "left_anti")
    return kept.unionByName(incoming.select(*current.columns))


def classify_changes(
    current: DataFrame, incoming: DataFrame, keys: Sequence[str] | str, compare: Sequence[str]
) -> DataFrame:
    keys = _keys(keys)
    c = current.select(*keys, *[F.col(x).alias(f"__c_{x}") for x in compare], F.lit(True).alias("__in_c"))
    i = incoming.select(*keys, *[F.col(x).alias(f"__i_{x}") for x in compare], F.lit(True).alias("__in_i"))
    j = c.join(i, keys, "full")
    action = (
        F.when(F.col("__in_c").isNull(), F.lit("INSERT"))
        .when(F.col("__in_i").isNull(), F.lit("UNCHANGED"))
        .otherwise(F.lit("UPDATE"))
    )
    same = F.lit(True)
    for x in compare:
        same = same & F.col(f"__c_{x}").eqNullSafe(F.col(f"__i_{x}"))
    return j.select(*keys, action.alias("action"), F.when(action == "UPDATE", ~same).alias("values_differ"))


def _newest_of_day(rows: DataFrame, key: str, edited: str, landing: Sequence[str]) -> DataFrame:
    """Per key and calendar day of the edit the newest version, with that day as ``valid_from``."""
    per_day = Window.partitionBy(key, F.to_date(edited)).orderBy(F.col(edited).desc(), *[F.col(c).desc() for c in landing])
    newest = rows.withColumn("__r", F.row_number().over(per_day)).where(F.col("__r") == 1).drop("__r")
    return newest.withColumn("valid_from", F.to_date(edited))


def _differs_from_last(tracked: Sequence[str], w: WindowSpec) -> Column:
    """Whether a version has no predecessor in ``w`` or differs from it in a tracked column."""
    changed = F.lag("valid_from").over(w).isNull()
    for c in tracked:
        changed = changed | ~F.col(c).eqNullSafe(F.lag(c).over(w))
    return changed


def scd2_history(
    rows: DataFrame,
    key: str,
    tracked: Sequence[str],
    edited: str = "last_edited_when",
    landing: Sequence[str] = ("ingestion_year", "ingestion_month", "ingestion_day"),
) -> DataFrame:
    """Type-2 history of a versioned table.

    Rows sharing ``key`` and ``edited`` are one version (the one landed last counts). Versions are
    ordered by edit time, not landing, so late rows take their place; of several versions on one
    calendar day the newest is kept. A version whose tracked columns all equal the previous kept
    version's is dropped (comparing with the immediate predecessor is equivalent, because a version
    is dropped only when it equals the one before). ``valid_from`` is the version's edit day,
    ``valid_to`` the next kept version's ``valid_from`` (NULL for the last).
    """
    daily = _newest_of_day(rows, key, edited, landing).select(key, *tracked, "valid_from")
    w = Window.partitionBy(key).orderBy("valid_from")
    kept = daily.withColumn("__keep", _differs_from_last(tracked, w)).where(F.col("__keep"))
    return kept.select(
        key,
        *tracked,
        "valid_from",
        F.lead("valid_from").over(w).alias("valid_to"),
    ).withColumn("is_current", F.col("valid_to").isNull())


def extend_history(
    stored: DataFrame | None,
    batch: DataFrame,
    key: str,
    tracked: Sequence[str],
    edited: str = "last_edited_when",
    landing: Sequence[str] = ("ingestion_year", "ingestion_month", "ingestion_day"),
) -> DataFrame:
    """The stored history with the versions of ``batch``, which may be new, late or there already.

    Only the keys in the batch are sorted and get new intervals; all other rows are copied as they are. The
    table keeps the newest version of every day, also one that repeats the version before it
    (``is_change`` is false): a late version between the two makes it a change again. :func:`stored_history`
    gives the intervals. The result equals :func:`scd2_history` over all batches, in whatever order they came.
    """
    columns = [key, *tracked, edited, *landing]
    rows, others = batch.select(*columns), None
    if stored is not None:
        touched = batch.select(key).distinct()
        matches = stored[key].eqNullSafe(touched[key])
        rows = rows.unionByName(stored.join(touched, matches, "left_semi").select(*columns))
        others = stored.join(touched, matches, "left_anti")
    daily = _newest_of_day(rows, key, edited, landing)
    changes = daily.withColumn("is_change", _differs_from_last(tracked, Window.partitionBy(key).orderBy("valid_from")))
    later = Window.partitionBy(key).orderBy(F.col("valid_from").desc()).rowsBetween(Window.unboundedPreceding, -1)
    redone = changes.withColumn("valid_to", F.min(F.when(F.col("is_change"), F.col("valid_from"))).over(later))
    return redone if others is None else others.unionByName(redone)


def stored_history(stored: DataFrame, key: str, tracked: Sequence[str]) -> DataFrame:
    """The type-2 history, with the columns of :func:`scd2_history`, from a table of :func:`extend_history`."""
    shown = stored.where("is_change").select(key, *tracked, "valid_from", "valid_to")
    return shown.withColumn("is_current", F.col("valid_to").isNull())
