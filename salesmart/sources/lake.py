"""The landed lake: one Parquet dataset per source table.

Every lake row carries the source columns, ``last_edited_when`` (when the source row last changed)
and its landing date as three integers ``ingestion_year``, ``ingestion_month``, ``ingestion_day``.
A landing date is one batch. Tables written by :mod:`salesmart.sources.ingest` are partitioned by
those three columns, so the date predicates below prune partitions; on unpartitioned files the
same predicates are pushed into the Parquet reader as row-group filters.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LANDING_COLUMNS = ("ingestion_year", "ingestion_month", "ingestion_day")
EDITED = "last_edited_when"

# Source tables and their key (first) column.
TABLE_KEYS = {
    "countries": "country_id",
    "state_provinces": "state_province_id",
    "cities": "city_id",
    "delivery_methods": "delivery_method_id",
    "package_types": "package_type_id",
    "suppliers": "supplier_id",
    "people": "person_id",
    "special_deals": "special_deal_id",
    "stock_items": "stock_item_id",
    "customers": "customer_id",
    "invoices": "invoice_id",
    "invoice_lines": "invoice_line_id",
}
CODE_TABLES = (
    "countries",
    "state_provinces",
    "cities",
    "delivery_methods",
    "package_types",
    "suppliers",
    "people",
    "special_deals",
)
GROWING_TABLES = ("stock_items", "customers", "invoices", "invoice_lines")


def landing_date() -> Column:
    """The landing date of a lake row as a DATE."""
    return F.make_date(*[F.col(c) for c in LANDING_COLUMNS])


def landing_order() -> list[Column]:
    """Sort expressions putting later landings first."""
    return [F.col(c).desc() for c in LANDING_COLUMNS]


def _compare(day: dt.date, op: str) -> Column:
    """Lexicographic comparison of the landing columns with ``day``.

    Written with plain comparisons of the partition columns, so it prunes partitions and pushes
    into Parquet row-group filters, unlike an expression over ``make_date``.
    """
    y, m, d = (F.col(c) for c in LANDING_COLUMNS)
    if op == "=":
        return (y == day.year) & (m == day.month) & (d == day.day)
    strict = op in ("<", ">")
    lt = op in ("<", "<=")
    first = (y < day.year) if lt else (y > day.year)
    second = (y == day.year) & ((m < day.month) if lt else (m > day.month))
    last_cmp = (d < day.day if strict else d <= day.day) if lt else (d > day.day if strict else d >= day.day)
    third = (y == day.year) & (m == day.month) & last_cmp
    return first | second | third


def landed_on(day: dt.date) -> Column:
    return _compare(day, "=")


def landed_by(day: dt.date) -> Column:
    """Rows landed on or before ``day``."""
    return _compare(day, "<=")


def landed_before(day: dt.date) -> Column:
    """Rows landed strictly before ``day``."""
    return _compare(day, "<")


def landed_after(day: dt.date) -> Column:
    return _compare(day, ">")


@dataclass
class Lake:
    """Read access to a lake root.

    ``layout`` maps a table name to its path; the default reads ``<root>/<table>.parquet``, which
    may be a single file or a partitioned folder.
    """

    spark: SparkSession
    root: str
    layout: str = "{root}/{table}.parquet"
    _cache: dict = field(default_factory=dict, repr=False)

    def path(self, table: str) -> str:
        return self.layout.format(root=self.root.rstrip("/"), table=table)

    def table(self, table: str) -> DataFrame:
        """All stored rows of a table, every batch, duplicates kept."""
        if table not in self._cache:
            self._cache[table] = self.spark.read.parquet(self.path(table))
        return self._cache[table]

    def batch(self, table: str, day: dt.date, after: dt.date | None = None) -> DataFrame:
        """The rows of one landing date, or of all landing dates later than ``after`` up to ``day``."""
        landed = landed_on(day) if after is None else landed_after(after) & landed_by(day)
        return self.table(table).where(landed)

    def as_of(self, table: str, day: dt.date | None) -> DataFrame:
        """Rows landed on or before ``day`` (all rows when ``day`` is None)."""
        df = self.table(table)
        return df if day is None else df.where(landed_by(day))
