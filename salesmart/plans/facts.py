"""The sales fact: one row per current invoice line with its dimension keys, promotion and ten
exact money measures.

Plan, from the largest input down:

1. Current lines and current invoices (one shuffle each, on their own keys).
2. The invoice header gets its customer's current buying group and its promotion. Customers are
   joined with :func:`salted_join`, so a head-office customer that owns a large share of the
   invoices does not land on one reducer; deals are looked up by group and day.
3. Lines join headers on ``invoice_id`` (inner: lines whose invoice does not exist are held
   back). This is the one large-to-large join; ``invoice_id`` is not skewed.
4. Lines get the current item price from a broadcast of all prices, which leaves the lines where they
   are. Too many prices for that are joined salted (a best-selling item is on a large share of all lines).

The fact's own foreign keys come from the line and its invoice and are kept when a lookup misses.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.dates import date_key, month_key
from salesmart.functions.money import sales_measures
from salesmart.operators.joins import bounded_broadcast, hot_keys, salted_join
from salesmart.operators.promotions import attach_promotion
from salesmart.plans import contracts as C
from salesmart.plans.state import LakeState


def invoice_headers(
    invoices: DataFrame,
    customers: DataFrame,
    deals: DataFrame,
    match: str = "date",
    hot_customers: Sequence = (),
    dates: DataFrame | None = None,
) -> DataFrame:
    """One row per invoice (per invoice and deal for ``match='group'``) with its promotion.

    ``dates`` (one column) spans the invoice dates, see :func:`attach_promotion`.
    """
    header = invoices.select(
        "invoice_id", "customer_id", "delivery_method_id", "salesperson_person_id", "invoice_date"
    )
    groups = customers.select("customer_id", "buying_group_id")
    header = salted_join(header, groups, "customer_id", "left", hot_customers, spread_by="invoice_id")
    return attach_promotion(header, deals, match, dates=dates)


def fact_rows(
    lines: DataFrame,
    headers: DataFrame,
    items: DataFrame,
    hot_items: Sequence = (),
) -> DataFrame:
    """Fact rows of ``lines`` (current versions) whose invoice is in ``headers``."""
    ln = lines.select(
        "invoice_line_id", "invoice_id", "stock_item_id", "quantity", "unit_price", "line_profit", "extended_price"
    )
    rows = ln.join(headers, "invoice_id", "inner")
    prices = bounded_broadcast(items.select("stock_item_id", F.col("unit_price").alias("regular_unit_price")))
    rows = salted_join(rows, prices, "stock_item_id", "left", hot_items, spread_by="invoice_line_id")
    return fact_columns(rows)


def fact_columns(rows: DataFrame) -> DataFrame:
    """The fact's columns from joined line, header and price columns, in contract order."""
    return C.conform(
        rows.select(
            F.col("invoice_line_id").alias("invoice_line_key"),
            F.col("invoice_id").alias("invoice_key"),
            F.col("customer_id").alias("customer_key"),
            F.col("stock_item_id").alias("product_key"),
            F.col("delivery_method_id").alias("delivery_method_key"),
            F.col("salesperson_person_id").alias("sales_person_key"),
            "promotion_key",
            date_key("invoice_date").alias("date_key"),
            "quantity",
            *sales_measures(),
            month_key("invoice_date").alias("month_key"),
        ),
        C.FACT_SALES,
    )


def sales_rows(lines: DataFrame, invoices: DataFrame) -> DataFrame:
    """Fact rows without their lookups: promotion, list price and discount are NULL.

    Reports that use none of the three need only this one join.
    """
    headers = invoices.select(
        "invoice_id", "customer_id", "delivery_method_id", "salesperson_person_id", "invoice_date",
        F.lit(None).cast("long").alias("promotion_key"), F.lit(None).cast("decimal(18,2)").alias("regular_unit_price"),
    )
    columns = ["invoice_line_id", "invoice_id", "stock_item_id", "quantity", "unit_price", "line_profit", "extended_price"]
    return fact_columns(lines.select(*columns).join(headers, "invoice_id"))


def skew_keys(state: LakeState, after=None) -> tuple[list, list]:
    """Hot customers (by invoice rows) and hot items (by line rows) of a state's raw tables, or of the
    batches landed later than ``after``."""

    def rows(table):
        return state.rows(table) if after is None else state.lake.batch(table, state.as_of, after)

    return (
        hot_keys(rows("invoices").select("customer_id"), "customer_id"),
        hot_keys(rows("invoice_lines").select("stock_item_id"), "stock_item_id"),
    )


def build_fact_sales(
    state: LakeState, match: str = "date", split_skew: bool = True, stored: DataFrame | None = None
) -> DataFrame:
    """The sales fact of a lake state, schema-checked against its contract, without the lines whose
    ``invoice_line_id`` is in ``stored``."""
    hot_c, hot_i = skew_keys(state) if split_skew else ([], [])
    dates = state.rows("invoices").select("invoice_date")
    headers = invoice_headers(
        state.current("invoices"), state.current("customers"), state.current("special_deals"), match, hot_c, dates
    )
    lines = state.current("invoice_lines")
    if stored is not None:
        lines = lines.join(stored, "invoice_line_id", "left_anti")
    fact = fact_rows(lines, headers, state.current("stock_items"), hot_i)
    return C.check_schema(fact, C.FACT_SALES)


def orphan_lines(lines: DataFrame, invoices: DataFrame) -> DataFrame:
    """Current lines whose ``invoice_id`` matches no invoice row of any version."""
    known = invoices.select("invoice_id").distinct()
    return lines.join(known, "invoice_id", "left_anti")
