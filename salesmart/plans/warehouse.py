"""The warehouse: sinks, refreshes and maintenance.

Every table is a versioned table (:mod:`salesmart.storage`) in a folder under one warehouse root, which
:func:`salesmart.plans.catalog.register` makes readable by name.

* Dimensions are merged by key (type-1 upsert); the merged result becomes the next version in one step.
* The fact is append-only, partitioned by ``month_key``. The first load becomes visible as a whole. Later
  ones add files to the current version, without the lines that are stored already, so a load that
  stopped halfway is completed by running it again.
* ``load_log`` records every finished load. It decides what a refresh has to cover: everything before the
  first finished load, and afterwards all landing dates since the last one.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.operators.current import newest_per_key, version_order
from salesmart.operators.joins import rows_near_keys
from salesmart.operators.merge import upsert
from salesmart.operators.promotions import attach_promotion
from salesmart.plans import contracts as C
from salesmart.plans.dimensions import build_dimensions, dim_customer, dim_date, dim_product, state_geography
from salesmart.plans.dimensions import dim_delivery_method, dim_promotion, dim_sales_person
from salesmart.plans.facts import build_fact_sales, fact_columns, fact_rows, invoice_headers, skew_keys
from salesmart.plans.state import LakeState
from salesmart.sources.lake import EDITED, LANDING_COLUMNS, Lake, landing_date
from salesmart.storage import materialize, publish, published, remove_own_path, staging_path, write_table

FILES_PER_MONTH = 4
ROWS_PER_FILE = 5_000_000
LOG = "load_log"
LOG_SCHEMA = "run_date date, table_name string, inserted bigint, replaced bigint, total bigint"
#: The tables that a refresh loads, in order.
LOADED = tuple(c.name for c in C.DIMENSIONS) + (C.FACT_SALES.name,)


def files_by_month(spark: SparkSession, rows: DataFrame) -> DataFrame:
    """Deal ``rows`` so that each month is written as one file per ``ROWS_PER_FILE`` rows, and as at most
    ``FILES_PER_MONTH``. The months' counts are bounded by the calendar, so they are collected."""
    counts = rows.groupBy("month_key").count().collect()
    files = [(r["month_key"], min(FILES_PER_MONTH, -(-r["count"] // ROWS_PER_FILE))) for r in counts]
    known = F.broadcast(spark.createDataFrame(files, "month_key int, __files int"))
    spread = F.pmod(F.xxhash64(*[c for c in rows.columns if c != "month_key"]), F.col("__files"))
    return rows.join(known, "month_key").repartition(F.col("month_key"), spread).select(*rows.columns)


class Warehouse:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def read(self, table: str) -> DataFrame | None:
        """A stored table (read with its contract's schema when it has one), or None before its first
        load. Reading changes nothing."""
        version = published(self.spark, self.path(table))
        if version is None:
            return None
        contract = C.BY_NAME.get(table)
        reader = self.spark.read.schema(contract.schema) if contract else self.spark.read
        return reader.parquet(version.path)

    def read_or_empty(self, table: str) -> DataFrame:
        """A stored warehouse table, or an empty frame of its contract when nothing is stored."""
        df = self.read(table)
        return df if df is not None else self.spark.createDataFrame([], C.BY_NAME[table].schema)

    def merge_dimension(self, rows: DataFrame, contract: C.Contract, unique: bool = True) -> tuple[int, int]:
        """Upsert ``rows`` into the dimension by its key; returns how many rows came and are stored now.

        ``unique`` states that ``rows`` has one row per key (true for rows built from the current
        state), which skips the key check. Both counts are taken while the table is written.
        """
        C.check_schema(rows, contract)
        stored = self.read(contract.name)
        merged = rows.withColumn("__came", F.lit(1))
        if stored is not None:
            kept = C.conform(stored, contract).withColumn("__came", F.lit(0))
            merged = upsert(kept, merged, list(contract.key), validate=not unique)
        seen = Observation()
        merged = merged.observe(seen, F.sum("__came").alias("came"), F.count(F.lit(1)).alias("total"))
        publish(merged.drop("__came"), self.path(contract.name), partition_by=contract.partition_by)
        return seen.get["came"] or 0, seen.get["total"]

    def append_fact(self, rows: DataFrame) -> None:
        """Append fact rows whose key is not stored yet.

        Each month of the new rows is written as files of the session's advisory partition size. An
        append to a stored fact first computes the candidate rows into a staging folder. Their lowest and
        highest key bound the read of stored keys (of all months, since an invoice may have moved to
        another one): keys rise with time, so Parquet skips most row groups.
        """
        C.check_schema(rows, C.FACT_SALES)
        rows = C.conform(rows, C.FACT_SALES)
        version = published(self.spark, self.path(C.FACT_SALES.name))
        if version is None:
            publish(rows.hint("rebalance", "month_key"), self.path(C.FACT_SALES.name), partition_by=("month_key",))
            return
        stage = staging_path(self.path(C.FACT_SALES.name), uuid.uuid4().hex)
        write_table(rows, stage)
        staged = self.spark.read.schema(C.FACT_SALES.schema).parquet(stage)
        span = staged.agg(F.min("invoice_line_key").alias("low"), F.max("invoice_line_key").alias("high")).first()
        if span["low"] is not None:
            keys = self.read(C.FACT_SALES.name).select("invoice_line_key")
            stored = keys.where(F.col("invoice_line_key").between(span["low"], span["high"]))
            new = staged.join(stored, "invoice_line_key", "left_anti").select(*C.FACT_SALES.columns)
            write_table(new.hint("rebalance", "month_key"), version.path, ("month_key",), mode="append")
        remove_own_path(self.spark, stage)

    def append_new_lines(self, rows: DataFrame) -> None:
        """Append fact rows of lines that are known not to be stored yet to the stored fact."""
        C.check_schema(rows, C.FACT_SALES)
        version = published(self.spark, self.path(C.FACT_SALES.name))
        write_table(C.conform(rows, C.FACT_SALES).hint("rebalance", "month_key"), version.path, ("month_key",), mode="append")

    def compact_fact(self) -> DataFrame:
        """Rewrite the fact so that each month holds few files; readers of the old files are not disturbed."""
        fact = self.read(C.FACT_SALES.name)
        return publish(files_by_month(self.spark, fact), self.path(C.FACT_SALES.name), partition_by=("month_key",))

    def row_counts(self, tables) -> DataFrame:
        rows = []
        for t in tables:
            df = self.read(t)
            rows.append((t, 0 if df is None else df.count()))
        return self.spark.createDataFrame(rows, "table_name string, row_count bigint")

    def load_log(self) -> DataFrame:
        """One row per finished load and table: keys new to the table, stored keys written again, and the
        rows stored afterwards."""
        log = self.read(LOG)
        return log if log is not None else self.spark.createDataFrame([], LOG_SCHEMA)

    def log_load(self, run_date: dt.date, counts: dict[str, tuple[int, int]]) -> None:
        """Record a finished load from each table's rows written and rows stored.

        New keys are counted against the last finished load, not against what an attempt that stopped had
        stored already. A date that is already recorded keeps its record.
        """
        log = self.load_log().collect()
        before = {r["table_name"]: r["total"] for r in sorted(log, key=lambda r: r["run_date"])}
        known = {r["table_name"] for r in log if r["run_date"] == run_date}
        rows = []
        for table, (written, total) in counts.items():
            inserted = total - before.get(table, 0)
            if table not in known:
                rows.append((run_date, table, inserted, max(0, written - inserted), total))
        if rows:
            publish(self.spark.createDataFrame([*map(tuple, log), *rows], LOG_SCHEMA).coalesce(1), self.path(LOG), tag=str(run_date))


# --- building the rows of one refresh -----------------------------------------------------------


def load_calendar(warehouse: Warehouse, start: dt.date, end: dt.date) -> DataFrame:
    """Write the calendar dimension for ``start``..``end`` (replacing any earlier calendar)."""
    rows = C.check_schema(dim_date(warehouse.spark, start, end), C.DIM_DATE)
    return publish(rows, warehouse.path(C.DIM_DATE.name))


def touched_lines(state: LakeState, lines: DataFrame, invoices: DataFrame) -> DataFrame:
    """The keys of ``lines`` and of all lines with a version that names one of ``invoices`` (two frames of keys,
    such as those of a batch), and a few others."""
    of_invoices = rows_near_keys(state.rows("invoice_lines"), invoices, "invoice_id")
    return lines.unionByName(of_invoices.select("invoice_line_id"))


def driving_lines(
    lake: Lake, state: LakeState, day: dt.date, after: dt.date | None = None, stored: DataFrame | None = None
) -> DataFrame:
    """Current lines (as of ``day``) that landed on ``day``, or whose invoice did; with ``after``, those
    of all landing dates later than that. Lines whose key is in ``stored`` are left out.

    Only rows of the touched lines are versioned, so a daily run shuffles one day's worth of lines.
    """
    batch_lines = lake.batch("invoice_lines", day, after).select("invoice_line_id").distinct()
    batch_invoices = lake.batch("invoices", day, after).select("invoice_id").distinct()
    touched = touched_lines(state, batch_lines, batch_invoices)
    current = state.current_near("invoice_lines", touched)
    if stored is not None:
        known = rows_near_keys(stored, touched, "invoice_line_id")
        current = current.join(known, "invoice_line_id", "left_anti")
    flagged = current.join(batch_lines.withColumn("__l", F.lit(True)), "invoice_line_id", "left").join(
        batch_invoices.withColumn("__i", F.lit(True)), "invoice_id", "left"
    )
    return flagged.where(F.col("__l").isNotNull() | F.col("__i").isNotNull()).drop("__l", "__i")


def fact_for_lines(state: LakeState, lines: DataFrame, match: str = "date", after: dt.date | None = None) -> DataFrame:
    """Fact rows of given current lines, with invoices and customers restricted to the keys they use.

    With ``after``, hot keys are looked for in the batches landed later than that only.
    """
    hot_c, hot_i = skew_keys(state, after)
    invoices = state.current_of("invoices", lines.select("invoice_id"))
    customers = state.current_of("customers", invoices.select(F.col("customer_id")))
    dates = state.rows("invoices").select("invoice_date")
    headers = invoice_headers(invoices, customers, state.current("special_deals"), match, hot_c, dates)
    return C.check_schema(fact_rows(lines, headers, state.current("stock_items"), hot_i), C.FACT_SALES)


DIMENSION_SOURCES = {
    "dim_customer": ("customers", "customer_id"),
    "dim_delivery_method": ("delivery_methods", "delivery_method_id"),
    "dim_sales_person": ("people", "person_id"),
    "dim_promotion": ("special_deals", "special_deal_id"),
    "dim_product": ("stock_items", "stock_item_id"),
}


def dimension_updates(lake: Lake, state: LakeState, after: dt.date, execution_date: dt.date) -> dict[str, DataFrame]:
    """Dimension rows of the keys that have a row landed later than ``after``, by the state's date.

    Dimensions whose source table has no such row are left out; the check reads those landing
    partitions only and stops at the first row.
    """

    def keys(table, key):
        return lake.batch(table, state.as_of, after).select(key)

    touched = {name for name, (table, key) in DIMENSION_SOURCES.items() if not keys(table, key).isEmpty()}
    builders = {
        "dim_customer": lambda: dim_customer(
            state.current_of("customers", keys("customers", "customer_id")), state_geography(state), execution_date
        ),
        "dim_delivery_method": lambda: dim_delivery_method(
            state.current_of("delivery_methods", keys("delivery_methods", "delivery_method_id")), execution_date
        ),
        "dim_sales_person": lambda: dim_sales_person(
            state.current_of("people", keys("people", "person_id")), execution_date
        ),
        "dim_promotion": lambda: dim_promotion(
            state.current_of("special_deals", keys("special_deals", "special_deal_id")), execution_date
        ),
        "dim_product": lambda: dim_product(
            state.current_of("stock_items", keys("stock_items", "stock_item_id")),
            state.current("suppliers"),
            state.current("package_types"),
            execution_date,
        ),
    }
    return {name: build() for name, build in builders.items() if name in touched}


def refresh(
    lake: Lake,
    warehouse: Warehouse,
    run_date: dt.date,
    execution_date: dt.date,
    tables: Sequence[str] = LOADED,
    after_write: Callable[[str], None] | None = None,
) -> list[str]:
    """Bring ``tables`` up to everything landed by ``run_date``; returns their names in order.

    The load log decides what that takes. Before the first finished load, everything is built from the
    state as of ``run_date``, also when an earlier attempt had stored some of it. Afterwards only keys and
    lines with a row landed since the last finished load are processed. Lines that are stored already are
    dropped before anything is looked up for them. Repeating a date covers the same
    landing dates again and adds only what is missing. A date before the last finished load has nothing
    to add: it would only bring back older rows, so it is refused.
    ``after_write`` is called with each table name once it is written.
    """
    wanted = [t for t in LOADED if t in tables]
    finished = warehouse.load_log().where(F.col("table_name").isin(wanted)).groupBy("run_date").count()
    dates = [r["run_date"] for r in finished.where(F.col("count") == len(wanted)).collect()]
    if max(dates, default=run_date) > run_date:
        raise ValueError(f"{run_date} is before the last finished load, {max(dates)}")
    after = max((d for d in dates if d < run_date), default=None)
    state, counts = LakeState(lake, run_date), {}
    dims = build_dimensions(state, execution_date) if after is None else dimension_updates(lake, state, after, execution_date)
    for name in wanted:
        if name in dims:
            counts[name] = warehouse.merge_dimension(dims[name], C.BY_NAME[name])
        elif name == C.FACT_SALES.name:
            fact = warehouse.read(name)
            stored = None if fact is None else fact.select(F.col("invoice_line_key").alias("invoice_line_id"))
            if after is None:
                rows = build_fact_sales(state, stored=stored)
            else:
                rows = fact_for_lines(state, driving_lines(lake, state, run_date, after, stored), after=after)
            (warehouse.append_fact if stored is None else warehouse.append_new_lines)(rows)
            counts[name] = (0, warehouse.read(name).count())
        else:
            counts[name] = (0, warehouse.read_or_empty(name).count())
        if after_write:
            after_write(name)
    warehouse.log_load(run_date, counts)
    return wanted


def landing_dates(lake: Lake, tables) -> list[dt.date]:
    """Distinct landing dates of ``tables`` in order (one row per date reaches the driver)."""
    frames = [lake.table(t).select(*LANDING_COLUMNS).distinct() for t in tables]
    union = frames[0]
    for f in frames[1:]:
        union = union.unionByName(f)
    return sorted(r["d"] for r in union.distinct().select(landing_date().alias("d")).collect())


# --- set-based backfill ---------------------------------------------------------------------------


def _as_of(rows: DataFrame, key: str, probes: DataFrame) -> DataFrame:
    """Per probe ``(key, __load)``: the newest version of ``key`` landed on or before ``__load``."""
    joined = probes.join(rows, key).where(landing_date() <= F.col("__load"))
    return newest_per_key(joined, [key, "__load"], version_order())


def first_loads(lines: DataFrame, invoices: DataFrame) -> DataFrame:
    """``invoice_line_id`` and ``__load``: the landing date whose refresh stores the line.

    From each of its landing dates until the next, a line names the invoice of its newest version so far.
    It loads on the first date in such a span on which that invoice has landed. A line whose invoices
    all land too late, or never, has no row. Both steps over the lines share one shuffle on their key.
    """
    by_date = (
        lines.select("invoice_line_id", "invoice_id", EDITED, landing_date().alias("__from"))
        .repartition("invoice_line_id")
        .groupBy("invoice_line_id", "__from")
        .agg(F.max(F.struct(EDITED, "__from", "invoice_id")).alias("__newest"))
    )
    dates = Window.partitionBy("invoice_line_id").orderBy("__from")
    spans = by_date.select(
        "invoice_line_id",
        "__from",
        F.lead("__from").over(dates).alias("__until"),
        F.max("__newest").over(dates)["invoice_id"].alias("invoice_id"),
    )
    landed = invoices.groupBy("invoice_id").agg(F.min(landing_date()).alias("__landed"))
    loads = spans.join(landed, "invoice_id").withColumn("__load", F.greatest("__from", "__landed"))
    in_time = F.col("__until").isNull() | (F.col("__load") < F.col("__until"))
    return loads.where(in_time).groupBy("invoice_line_id").agg(F.min("__load").alias("__load"))


def correctable_lines(lake: Lake) -> DataFrame:
    """``invoice_line_id`` of every line whose stored fact row may differ from its current one, and a few others.

    A line that landed once, on an invoice that landed once, is loaded as it still is. So only lines that
    landed several times, or whose invoice did, can differ. Rows without a landing date never load.
    """

    def landed_again(table: str, key: str) -> DataFrame:
        landings = F.sum(F.when(landing_date().isNull(), 2).otherwise(1))
        return lake.table(table).groupBy(key).agg(landings.alias("__n")).where(F.col("__n") > 1).select(key)

    again = touched_lines(LakeState(lake), landed_again("invoice_lines", "invoice_line_id"), landed_again("invoices", "invoice_id"))
    return materialize(again.distinct(), "correctable-lines")


def backfill_fact(lake: Lake, match: str = "date", keys: DataFrame | None = None) -> DataFrame:
    """The fact that daily refreshes over every landing date, in order, leave behind.

    With ``keys`` (``invoice_line_id``), only the rows of those lines and of a few others.

    A line loads on the date L that :func:`first_loads` finds, with every lookup in its state as of L.
    Instead of replaying one refresh per date, each lookup is an as-of join on ``(key, L)``: the
    probes are distinct ``(key, L)`` pairs, so a hot customer or item costs one probe per load date.
    """
    lines, invoices = lake.table("invoice_lines"), lake.table("invoices")
    dates = invoices.select("invoice_date")
    if keys is not None:
        lines = rows_near_keys(lines, keys, "invoice_line_id")
        invoices = rows_near_keys(invoices, lines.select("invoice_id"), "invoice_id")
    load = first_loads(lines, invoices)
    cur_lines = _as_of(lines, "invoice_line_id", load)
    inv_probe = cur_lines.select("invoice_id", "__load").distinct()
    cur_inv = _as_of(invoices, "invoice_id", inv_probe)
    cust_probe = cur_inv.select("customer_id", "__load").distinct()
    cur_cust = _as_of(lake.table("customers"), "customer_id", cust_probe).select("customer_id", "__load", "buying_group_id")
    item_probe = cur_lines.select("stock_item_id", "__load").distinct()
    cur_items = _as_of(lake.table("stock_items"), "stock_item_id", item_probe).select("stock_item_id", "__load", "unit_price")

    header = cur_inv.select(
        "invoice_id", "__load", "customer_id", "delivery_method_id", "salesperson_person_id", "invoice_date"
    ).join(cur_cust, ["customer_id", "__load"], "left")
    deals = lake.table("special_deals").withColumn("__landed", landing_date())
    header = attach_promotion(header, deals, match, as_of="__load", dates=dates)
    rows = cur_lines.select(
        "invoice_line_id", "invoice_id", "__load", "stock_item_id", "quantity", "unit_price", "line_profit", "extended_price"
    ).join(header, ["invoice_id", "__load"], "inner")
    prices = cur_items.select("stock_item_id", "__load", F.col("unit_price").alias("regular_unit_price"))
    rows = rows.join(prices, ["stock_item_id", "__load"], "left")
    return C.check_schema(fact_columns(rows), C.FACT_SALES)


def replay_refreshes(
    lake: Lake, warehouse: Warehouse, execution_date: dt.date, dates: list[dt.date] | None = None
) -> None:
    """Run the daily refresh for each landing date in order (the first one on an empty warehouse).

    :func:`backfill_fact` computes the same fact in one pass; this loop is the operational form
    used to catch up a few missed days.
    """
    days = dates if dates is not None else landing_dates(lake, ["invoices", "invoice_lines"])
    for day in days:
        refresh(lake, warehouse, day, execution_date)
