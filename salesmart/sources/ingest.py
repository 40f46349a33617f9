"""Landing source tables in the lake.

A run lands one table for one run date D into ``<lake>/<table>``, partitioned by
``ingestion_year / ingestion_month / ingestion_day``, replacing only partition D (dynamic
partition overwrite), so rerunning a day is idempotent and other days are never touched.

Loading modes:

* ``all``     -- the whole source snapshot.
* ``by_id``   -- rows whose key is strictly above the largest key in partitions dated before D.
* ``by_date`` -- rows whose change column falls on or after ``mark + 1 - lookback_days`` days,
  where the mark is the calendar day of the latest change in partitions dated before D.

Marks come from partitions *before* D only, so a rerun of D sees the same mark as the first run.
With no lake folder, or no rows before D (a NULL mark), every mode is a full load. The mark is one
aggregated row collected to the driver and applied as a literal, which pushes into JDBC and
Parquet sources.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.dates import stamp_columns
from salesmart.sources.files import read_jdbc
from salesmart.sources.lake import CODE_TABLES, EDITED, GROWING_TABLES, LANDING_COLUMNS, TABLE_KEYS, landed_before, landed_on
from salesmart.storage import read_parquet_or_none

MODES = ("all", "by_id", "by_date")


class IngestArgumentError(ValueError):
    """Raised before any read or write when a run is asked for with bad arguments."""


@dataclass(frozen=True)
class LoadSpec:
    """How one table is landed."""

    table: str
    mode: str
    key: str | None = None
    change_column: str = EDITED
    lookback_days: int = 0

    def validate(self, run_date) -> None:
        if self.mode not in MODES:
            raise IngestArgumentError(f"unknown loading mode {self.mode!r} for {self.table}; use one of {MODES}")
        if not isinstance(run_date, dt.date):
            raise IngestArgumentError(f"a run date is required to land {self.table}")
        if self.mode == "by_id" and not self.key:
            raise IngestArgumentError(f"mode by_id needs the key column of {self.table}")
        if self.lookback_days < 0:
            raise IngestArgumentError("lookback_days must not be negative")


@dataclass(frozen=True)
class LoadResult:
    table: str
    run_date: dt.date
    mode: str
    effective_mode: str
    mark: object
    rows_written: int


def lake_table_path(lake_root: str, table: str) -> str:
    return f"{lake_root.rstrip('/')}/{table}"


def id_mark(rows: DataFrame, key: str):
    """Largest key of ``rows`` (None when empty)."""
    return rows.agg(F.max(key).alias("m")).collect()[0]["m"]


def date_mark(rows: DataFrame, column: str = EDITED) -> dt.date | None:
    """Calendar day of the latest ``column`` value of ``rows`` (None when empty)."""
    return rows.agg(F.to_date(F.max(column)).alias("m")).collect()[0]["m"]


def select_increment(source: DataFrame | Callable[..., DataFrame], spec: LoadSpec, mark) -> DataFrame:
    """The source rows a run lands, given the mark (None means a full load).

    ``source`` may be a function that reads the source. A run by date calls it with ``since``, the first day of
    changes that it wants, so a source that is stored by day can leave out the others; it may return more.
    """
    by_date = spec.mode == "by_date" and mark is not None
    since = mark + dt.timedelta(days=1 - spec.lookback_days) if by_date else None
    if callable(source):
        source = source(since=since) if by_date else source()
    if spec.mode == "all" or mark is None:
        return source
    if spec.mode == "by_id":
        return source.where(F.col(spec.key) > F.lit(mark))
    bound = F.lit(since).cast(source.schema[spec.change_column].dataType)
    return source.where(F.col(spec.change_column) >= bound)


def write_partition(df: DataFrame, path: str, run_date: dt.date) -> None:
    """Write ``df`` as partition ``run_date`` of the lake table at ``path``, replacing only it."""
    stamped = df.drop(*LANDING_COLUMNS).withColumns(stamp_columns("ingestion", run_date))
    (
        stamped.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*LANDING_COLUMNS)
        .parquet(path)
    )


def land(spark: SparkSession, source: DataFrame | Callable[..., DataFrame], lake_root: str, spec: LoadSpec, run_date: dt.date) -> LoadResult:
    """Land one table for one run date; returns what was written (counted from the lake).

    ``source`` is the table or a function that reads it, see :func:`select_increment`.
    """
    spec.validate(run_date)
    path = lake_table_path(lake_root, spec.table)
    lake = read_parquet_or_none(spark, path)
    mark = None
    if lake is not None and spec.mode != "all":
        before = lake.where(landed_before(run_date))
        mark = id_mark(before, spec.key) if spec.mode == "by_id" else date_mark(before, spec.change_column)
    rows = select_increment(source, spec, mark)
    write_partition(rows, path, run_date)
    written = read_parquet_or_none(spark, path)
    count = 0 if written is None else written.where(landed_on(run_date)).count()
    effective = spec.mode if mark is not None or spec.mode == "all" else "all"
    return LoadResult(spec.table, run_date, spec.mode, effective, mark, count)


def land_all(spark: SparkSession, sources: dict[str, DataFrame], lake_root: str, specs: list[LoadSpec], run_date) -> list[LoadResult]:
    """Land several tables for one run date; every argument is validated before any write."""
    for spec in specs:
        spec.validate(run_date)
        if spec.table not in sources:
            raise IngestArgumentError(f"unknown table {spec.table!r}")
    return [land(spark, sources[s.table], lake_root, s, run_date) for s in specs]


def nightly_specs(lookback_days: int = 7) -> list[LoadSpec]:
    """How the nightly job lands the warehouse's sources: code tables whole, growing tables by edit date
    with ``lookback_days`` days of overlap, which catch rows that the source committed late."""
    growing = [LoadSpec(t, "by_date", key=TABLE_KEYS[t], lookback_days=lookback_days) for t in GROWING_TABLES]
    return [LoadSpec(t, "all") for t in CODE_TABLES] + growing


def source_tables(spark: SparkSession, source: str, options: dict[str, str] | None = None) -> dict[str, DataFrame]:
    """The source's tables by name: from a database (``source`` is a ``jdbc:`` address, ``options`` its
    driver and credentials), from a catalog database (``catalog:`` and its name) or from a folder with one
    Parquet dataset per table.

    A database table is read in parallel ranges of its key.
    """
    if source.startswith("catalog:"):
        return {t: spark.table(f"{source.removeprefix('catalog:')}.{t}") for t in TABLE_KEYS}
    if not source.startswith("jdbc:"):
        return {t: spark.read.parquet(f"{source.rstrip('/')}/{t}") for t in TABLE_KEYS}
    tables = {}
    for table, key in TABLE_KEYS.items():
        bounds = read_jdbc(spark, source, f"(SELECT MIN({key}) AS low, MAX({key}) AS high FROM {table}) bounds", options or {}).first()
        ranges = {} if bounds[0] is None else {"partition_column": key, "lower_bound": int(bounds[0]), "upper_bound": int(bounds[1]) + 1}
        tables[table] = read_jdbc(spark, source, table, options or {}, **ranges)
    return tables
