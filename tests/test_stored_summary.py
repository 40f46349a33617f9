"""What is kept downstream of the sales fact: the summary, the corrections and the dimensions of many runs."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from salesmart import entrypoints as E
from salesmart.plans import summary
from salesmart.plans import warehouse as wh
from salesmart.plans.facts import build_fact_sales
from salesmart.plans.state import LakeState
from salesmart.sources.lake import TABLE_KEYS, Lake
from tests.conftest import data_dir
from tests.oracle import assert_same_rows, rows_of_spark

FROM_SUMMARY = [
    "sales_by_country_year", "sales_rollup_geography", "monthly_revenue_pivot", "top_products_by_year", "product_abc_classes",
    "year_over_year_growth_by_country", "supplier_revenue_share", "supplier_margin_by_month", "buying_group_sales",
]


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    """A warehouse whose summary took three refreshes to reach the newest rows."""
    root = str(tmp_path_factory.mktemp("summary"))
    lake = Lake(spark, data_dir("odd"))
    for day in (dt.date(2022, 3, 1), dt.date(2024, 6, 30), dt.date(2025, 12, 31)):
        summary.refresh_summary(lake, wh.Warehouse(spark, root), day)
    return root


@pytest.mark.parametrize("name", FROM_SUMMARY)
def test_reports_read_the_stored_summary(spark, stored, name):
    report = getattr(E, name)
    fast = report(spark, data_dir("odd"), warehouse=stored)
    assert_same_rows(rows_of_spark(fast), rows_of_spark(report(spark, data_dir("odd"))))
    if name != "product_abc_classes":  # it returns a table of its own
        read = "\n".join(fast.inputFiles())
        assert "sales_summary" in read and "invoice_lines" not in read and "invoices" not in read


def test_a_report_without_its_summary_says_so(spark, scratch):
    with pytest.raises(ValueError):
        E.monthly_revenue_pivot(spark, data_dir("odd"), warehouse=scratch)


def test_a_repeated_refresh_keeps_the_summary(spark, stored):
    store = wh.Warehouse(spark, stored)
    before = store.read(summary.SUMMARY).inputFiles()
    summary.refresh_summary(Lake(spark, data_dir("odd")), store, dt.date(2025, 12, 31))
    assert store.read(summary.SUMMARY).inputFiles() == before


def test_corrections_explain_the_difference_to_the_source(spark):
    base = data_dir("odd")
    lake = Lake(spark, base)
    stored = {r.invoice_line_key: r for r in wh.backfill_fact(lake).collect()}
    current = {r.invoice_line_key: r for r in build_fact_sales(LakeState(lake)).collect()}
    skipped = ("promotion_key", "regular_unit_price", "discount_unit_price")
    expected = []
    for key in stored.keys() | current.keys():
        a, b = stored.get(key), current.get(key)
        if a is None or b is None or any(a[c] != b[c] for c in a.__fields__ if c not in skipped):
            status = "missing" if a is None else "removed" if b is None else "changed"
            values = [side and side[c] for c in ("quantity", "net_revenue", "net_profit") for side in (a, b)]
            expected.append((key, status, *values))
    assert sorted(map(tuple, E.fact_corrections(spark, base).collect()), key=str) == sorted(expected, key=str) != []


def test_corrections_look_only_at_lines_that_landed_again(spark, scratch):
    lake = Lake(spark, data_dir("odd"))
    keys = wh.correctable_lines(lake)
    assert 0 < wh.backfill_fact(lake, keys=keys).count() < wh.backfill_fact(lake).count()
    once = {"invoices": "invoice_id", "invoice_lines": "invoice_line_id"}
    for table in TABLE_KEYS:
        rows = lake.table(table)
        rows = rows.dropDuplicates([once[table]]) if table in once else rows
        rows.write.parquet(f"{scratch}/{table}.parquet")
    assert wh.correctable_lines(Lake(spark, scratch)).isEmpty() and E.fact_corrections(spark, scratch).isEmpty()


def test_dimensions_after_many_refreshes(spark):
    """A stored customer is as its last refresh found it: the newest edit landed by that day."""
    first, last = dt.date(2023, 12, 31), dt.date(2024, 1, 4)
    found = E.warehouse_refresh_sequence(spark, data_dir("odd"), first, last).where("table_name = 'dim_customer'").collect()
    landed = F.make_date("ingestion_year", "ingestion_month", "ingestion_day").alias("landed")
    rows = Lake(spark, data_dir("odd")).table("customers").select("customer_id", "customer_name", "last_edited_when", landed).collect()
    expected = {}
    for key in {r.customer_id for r in rows if r.landed <= last}:
        own = [r for r in rows if r.customer_id == key and r.landed <= last]
        run = max(max(r.landed for r in own), first)
        expected[key] = (max(own, key=lambda r: (r.last_edited_when, r.landed)).customer_name, run)
    assert {r.row_key: (r.name, r.executed_on) for r in found} == expected
