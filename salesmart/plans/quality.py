"""Data-quality audits of the lake and the warehouse.

All audits are aggregations: they group first (map-side combined) and join only aggregated,
small frames, so a hot key never reaches one reducer with its raw rows.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.functions import json_fields
from salesmart.operators.current import newest_per_key
from salesmart.operators.joins import bounded_broadcast, salted_join
from salesmart.plans import contracts as C
from salesmart.sources.lake import EDITED, LANDING_COLUMNS, TABLE_KEYS, Lake, landed_before, landing_date

MONEY = "decimal(18,2)"


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def lake_partition_inventory(lake: Lake, tables=tuple(TABLE_KEYS)) -> DataFrame:
    """Per table and landing date: rows, distinct keys and the edit-time range of the batch."""
    frames = []
    for t in tables:
        frames.append(
            lake.table(t)
            .groupBy(*LANDING_COLUMNS)
            .agg(
                F.count(F.lit(1)).alias("rows"),
                F.count_distinct(TABLE_KEYS[t]).alias("distinct_keys"),
                F.min(EDITED).alias("min_edited"),
                F.max(EDITED).alias("max_edited"),
            )
            .select(
                F.lit(t).alias("table_name"),
                landing_date().alias("landing_date"),
                "rows",
                "distinct_keys",
                "min_edited",
                "max_edited",
            )
        )
    return _union(frames)


def high_water_marks(rows: DataFrame, key: str, edited: str = EDITED) -> DataFrame:
    """One row: the largest key and the calendar day of the largest edit time (NULLs when empty)."""
    return rows.agg(F.max(key).cast("long").alias("id_mark"), F.to_date(F.max(edited)).alias("date_mark"))


def lake_high_water_marks(lake: Lake, day: dt.date, tables=("stock_items", "customers", "invoices", "invoice_lines")) -> DataFrame:
    """Id and edit-date marks of each table over rows landed strictly before ``day``."""
    return _union(
        [
            high_water_marks(lake.table(t).where(landed_before(day)), TABLE_KEYS[t]).select(
                F.lit(t).alias("table_name"), "id_mark", "date_mark"
            )
            for t in tables
        ]
    )


def late_arrivals(rows: DataFrame, edited: str = EDITED) -> DataFrame:
    """Per landing date D with late rows: rows whose edit day is on or before mark(D), the latest
    edit day among rows landed before D, and the largest lag from edit day to D.

    Batch maxima are one row per landing date, so the running maximum over batches is a window over
    a frame bounded by the number of landing dates.
    """
    batches = rows.groupBy(*LANDING_COLUMNS).agg(F.max(F.to_date(edited)).alias("__batch_max"))
    prior = Window.orderBy(*LANDING_COLUMNS).rowsBetween(Window.unboundedPreceding, -1)
    marks = batches.select(*LANDING_COLUMNS, F.max("__batch_max").over(prior).alias("__mark"))
    day = landing_date()
    return (
        rows.join(bounded_broadcast(marks), list(LANDING_COLUMNS))
        .where(F.to_date(edited) <= F.col("__mark"))
        .groupBy(*LANDING_COLUMNS)
        .agg(
            F.count(F.lit(1)).alias("late_rows"),
            F.max(F.datediff(day, F.to_date(edited))).cast("int").alias("max_lag_days"),
        )
        .select(day.alias("landing_date"), "late_rows", "max_lag_days")
    )


def late_arrivals_report(lake: Lake, tables=("stock_items", "customers", "invoices", "invoice_lines")) -> DataFrame:
    return _union(
        [late_arrivals(lake.table(t)).select(F.lit(t).alias("table_name"), "landing_date", "late_rows", "max_lag_days") for t in tables]
    )


def duplicate_landing(rows: DataFrame, key: str, table: str) -> DataFrame:
    """rows, keys, exact duplicates, re-landed copies and keys with several versions (NULL = NULL)."""
    cols = rows.columns
    no_stamps = [c for c in cols if c not in LANDING_COLUMNS]
    t = F.lit(table).alias("table_name")
    totals = rows.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(key).alias("keys")).select(t, "*")
    distinct_all = rows.groupBy(*cols).count().agg(F.count(F.lit(1)).alias("__distinct")).select(t, "*")
    distinct_ns = rows.groupBy(*no_stamps).count().agg(F.count(F.lit(1)).alias("__distinct_ns")).select(t, "*")
    versioned = (
        rows.groupBy(key)
        .agg(F.count_distinct(EDITED).alias("__v"))
        .agg(F.count_if(F.col("__v") > 1).alias("versioned_keys"))
        .select(t, "*")
    )
    return (
        totals.join(distinct_all, "table_name")
        .join(distinct_ns, "table_name")
        .join(versioned, "table_name")
        .select(
            "table_name",
            "rows",
            "keys",
            (F.col("rows") - F.col("__distinct")).alias("exact_duplicates"),
            (F.col("__distinct") - F.col("__distinct_ns")).alias("relanded_copies"),
            "versioned_keys",
        )
    )


def duplicate_landing_report(lake: Lake, tables=("stock_items", "customers", "invoices", "invoice_lines")) -> DataFrame:
    return _union([duplicate_landing(lake.table(t), TABLE_KEYS[t], t) for t in tables])


# Relations of the source model: (child table, child column, parent table).
RELATIONS = (
    ("customers", "delivery_city_id", "cities"),
    ("suppliers", "delivery_city_id", "cities"),
    ("cities", "state_province_id", "state_provinces"),
    ("state_provinces", "country_id", "countries"),
    ("customers", "delivery_method_id", "delivery_methods"),
    ("invoices", "delivery_method_id", "delivery_methods"),
    ("stock_items", "supplier_id", "suppliers"),
    ("stock_items", "unit_package_id", "package_types"),
    ("invoice_lines", "package_type_id", "package_types"),
    ("invoices", "customer_id", "customers"),
    ("special_deals", "customer_id", "customers"),
    ("invoices", "salesperson_person_id", "people"),
    ("invoices", "contact_person_id", "people"),
    ("invoice_lines", "invoice_id", "invoices"),
    ("invoice_lines", "stock_item_id", "stock_items"),
    ("special_deals", "stock_item_id", "stock_items"),
)


def orphan_counts(child: DataFrame, column: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """One row: child rows (non-NULL value) whose value matches no parent key, and distinct values.

    The child side is first reduced to one row per value with its row count, so a value held by a
    large share of the rows is a single row before the anti-join.
    """
    values = child.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("__v")).agg(F.count(F.lit(1)).alias("__n"))
    keys = parent.select(F.col(parent_key).alias("__v")).distinct()
    orphans = values.join(keys, "__v", "left_anti")
    return orphans.agg(
        F.coalesce(F.sum("__n"), F.lit(0)).cast("long").alias("orphan_rows"), F.count(F.lit(1)).alias("orphan_values")
    )


def referential_integrity_audit(lake: Lake, relations=RELATIONS) -> DataFrame:
    return _union(
        [
            orphan_counts(lake.table(c), col, lake.table(p), TABLE_KEYS[p]).select(
                F.lit(c).alias("child_table"), F.lit(col).alias("child_column"), F.lit(p).alias("parent_table"), "*"
            )
            for c, col, p in relations
        ]
    )


def not_null_audit(df: DataFrame, contract: C.Contract, columns=None) -> DataFrame:
    """NULL counts of the contract's required columns (or ``columns``), zero counts included."""
    cols = list(columns or [c for c in contract.required if not c.startswith("execution_")])
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    return counts.unpivot([], cols, "column_name", "null_rows").select(
        F.lit(contract.name).alias("table_name"), "column_name", F.col("null_rows").cast("long")
    )


def schema_contract_check(spark: SparkSession, df: DataFrame, contract: C.Contract) -> DataFrame:
    return C.schema_report_frame(spark, df.schema, contract.schema)


def line_versions(lines: DataFrame, keep: str = "earliest") -> DataFrame:
    """One row per line version ``(invoice_line_id, last_edited_when)``; copies collapse into the
    copy with the earliest (or latest) landing date."""
    order = [F.col(c).asc() if keep == "earliest" else F.col(c).desc() for c in LANDING_COLUMNS]
    return newest_per_key(lines, ["invoice_line_id", EDITED], order)


def tax_amount_audit(lines: DataFrame) -> DataFrame:
    """Line versions whose tax amount or extended price disagree with price, quantity and rate.

    Expected tax is computed in exact decimals: ``unit_price * quantity * tax_rate * 0.01`` keeps
    scale 7, then rounds half away from zero to cents.
    """
    v = line_versions(lines)
    gross = (F.col("unit_price") * F.col("quantity")).cast("decimal(22,2)")
    tax = F.round(gross * F.col("tax_rate").cast("decimal(9,3)") * F.lit(Decimal("0.01")), 2).cast(MONEY)
    ext = (gross + F.col("tax_amount")).cast(MONEY)
    return (
        v.select(
            "invoice_line_id", EDITED, "tax_amount", tax.alias("expected_tax_amount"), "extended_price", ext.alias("expected_extended_price")
        )
        .where(
            ~F.col("tax_amount").eqNullSafe(F.col("expected_tax_amount"))
            | ~F.col("extended_price").eqNullSafe(F.col("expected_extended_price"))
        )
    )


def margin_exceptions(lines: DataFrame, items: DataFrame, hot_items=()) -> DataFrame:
    """Current lines (quantity > 0) sold below cost, above the item's RRP, or both."""
    ln = lines.where(F.col("quantity") > 0).select(
        "invoice_line_id", "invoice_id", "stock_item_id", "quantity", "unit_price", "line_profit"
    )
    rrp = items.select("stock_item_id", "recommended_retail_price")
    joined = salted_join(ln, rrp, "stock_item_id", "left", hot_items, spread_by="invoice_line_id")
    below = F.col("line_profit") < 0
    above = F.coalesce(F.col("unit_price") > F.col("recommended_retail_price"), F.lit(False))
    reason = F.when(below & above, "both").when(below, "below_cost").when(above, "above_rrp")
    return joined.select(
        "invoice_line_id", "invoice_id", "stock_item_id", "quantity", "unit_price", "recommended_retail_price", "line_profit", reason.alias("reason")
    ).where(F.col("reason").isNotNull())


def product_custom_fields(items: DataFrame) -> DataFrame:
    status = json_fields.parse_status("custom_fields")
    ok = status == "ok"
    return items.select(
        "stock_item_id",
        F.when(ok, json_fields.manufacturer("custom_fields")).alias("manufacturer"),
        F.when(ok, json_fields.tags("custom_fields")).alias("tags"),
        status.alias("parse_status"),
    )


def deal_overlap_report(deals: DataFrame) -> DataFrame:
    """Pairs of deals of one buying group whose non-empty date windows intersect (a code table)."""
    d = deals.where(F.col("buying_group_id").isNotNull() & (F.col("start_date") <= F.col("end_date"))).select(
        "buying_group_id", "special_deal_id", "start_date", "end_date"
    )
    a = d.select("buying_group_id", F.col("special_deal_id").alias("deal_a"), F.col("start_date").alias("sa"), F.col("end_date").alias("ea"))
    b = d.select("buying_group_id", F.col("special_deal_id").alias("deal_b"), F.col("start_date").alias("sb"), F.col("end_date").alias("eb"))
    start = F.greatest("sa", "sb")
    end = F.least("ea", "eb")
    return (
        a.join(bounded_broadcast(b), "buying_group_id")
        .where((F.col("deal_a") < F.col("deal_b")) & (start <= end))
        .select(
            "buying_group_id",
            "deal_a",
            "deal_b",
            start.alias("overlap_start"),
            end.alias("overlap_end"),
            (F.datediff(end, start) + 1).cast("int").alias("overlap_days"),
        )
    )


#: Fact columns that stay as they were loaded: what the deal and the list price were on that day.
AS_LOADED = ("promotion_key", "regular_unit_price", "discount_unit_price")


def fact_corrections(stored: DataFrame, current: DataFrame) -> DataFrame:
    """Lines whose stored fact row differs from the current one, with both sides' main measures.

    ``status`` is ``changed``, ``removed`` (only the stored row exists) or ``missing`` (only the current
    one does). Columns in :data:`AS_LOADED` are not compared; NULL equals NULL.
    """
    key, shown = "invoice_line_key", ("quantity", "net_revenue", "net_profit")
    compared = [c for c in stored.columns if c not in (key, *AS_LOADED)]
    sides = [df.select(key, F.struct(*compared).alias(name)) for df, name in ((stored, "stored"), (current, "current"))]
    both = sides[0].join(sides[1], key, "full").where(~F.col("stored").eqNullSafe(F.col("current")))
    status = F.when(F.col("current").isNull(), "removed").when(F.col("stored").isNull(), "missing").otherwise("changed")
    values = [F.col(f"{side}.{c}").alias(f"{side}_{c}") for c in shown for side in ("stored", "current")]
    return both.select(key, status.alias("status"), *values)
