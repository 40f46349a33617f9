"""A stored sales summary: one row per customer, product and month, for reports that need no single lines.

Each refresh reads only the lines touched since the last one. It subtracts what they had added to the
summary and adds what they add now, so a corrected line counts once and a line that moves to another
invoice moves between groups. The version of the stored summary names the date it was brought up to, so a
change is applied exactly once, also when a run stops and starts again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.plans.facts import sales_rows
from salesmart.plans.state import LakeState
from salesmart.plans.warehouse import Warehouse, touched_lines
from salesmart.sources.lake import Lake
from salesmart.storage import publish, published

SUMMARY = "sales_summary"
KEYS = ("customer_key", "product_key", "month_key")
MEASURES = ("gross_revenue", "net_revenue", "cost_amount", "net_profit")


def _contributions(state: LakeState, touched: DataFrame | None, sign: int) -> DataFrame:
    """What the lines (all, or the ``touched`` ones) add to the summary, times ``sign``.

    Beside every measure stands how many lines have a value for it, which tells a sum of 0 from none.
    """
    lines = state.current("invoice_lines") if touched is None else state.current_near("invoice_lines", touched)
    invoices = state.current("invoices") if touched is None else state.current_of("invoices", lines.select("invoice_id"))
    one = F.lit(sign).cast("long")
    measures = [F.col(m) * sign for m in MEASURES]
    return sales_rows(lines, invoices).select(
        *KEYS, one.alias("lines"), (F.col("quantity") * one).alias("quantity"),
        *[F.coalesce(value, F.lit(0)).cast("decimal(28,2)").alias(m) for m, value in zip(MEASURES, measures)],
        *[F.when(F.col(m).isNotNull(), one).otherwise(0).alias(f"{m}_lines") for m in MEASURES],
    )


def _added_up(rows: DataFrame) -> DataFrame:
    """One row per group that has lines."""
    sums = [F.sum(f.name).cast(f.dataType).alias(f.name) for f in rows.schema if f.name not in KEYS]
    return rows.groupBy(*KEYS).agg(*sums).where("lines > 0")


def refresh_summary(lake: Lake, warehouse: Warehouse, run_date: dt.date) -> DataFrame:
    """Bring the stored summary up to the lake's state as of ``run_date`` and return it.

    A summary that is already there, or further, stays as it is.
    """
    version = published(warehouse.spark, warehouse.path(SUMMARY))
    now = LakeState(lake, run_date)
    if version is None:
        return publish(_added_up(_contributions(now, None, 1)), warehouse.path(SUMMARY), tag=str(run_date))
    after, stored = dt.date.fromisoformat(version.tag), warehouse.read(SUMMARY)
    if after >= run_date:
        return stored
    landed = lake.batch("invoice_lines", run_date, after).select("invoice_line_id")
    moved = lake.batch("invoices", run_date, after).select("invoice_id").distinct()
    touched = touched_lines(now, landed, moved)
    before = _contributions(LakeState(lake, after), touched, -1)
    changed = before.unionByName(_contributions(now, touched, 1))
    return publish(_added_up(stored.unionByName(changed)), warehouse.path(SUMMARY), tag=str(run_date))


def as_sales(summary: DataFrame) -> DataFrame:
    """The summary with the sales fact's column names, for reports that only add up measures.

    ``date_key`` is the first day of the month. ``lines`` is the number of lines behind each row.
    """
    measures = [F.when(F.col(f"{m}_lines") > 0, F.col(m)).alias(m) for m in MEASURES]
    return summary.select(*KEYS, (F.col("month_key") * 100 + 1).alias("date_key"), "lines", "quantity", *measures)
