"""Sources and sinks: CSV round trip, JDBC arguments, schema gate, DDL, name duplicates."""

import datetime as dt
import itertools
import os
from decimal import Decimal

import pytest

from salesmart import entrypoints as E
from salesmart.functions.text import normalize_name_text
from salesmart.plans import contracts as C
from salesmart.plans import catalog
from salesmart.plans.warehouse import Warehouse
from salesmart.sources.ingest import IngestArgumentError, LoadSpec, source_tables
from salesmart.sources.lake import TABLE_KEYS
from tests.conftest import data_dir

SCHEMA = "id bigint, name string, note string, price decimal(18,2), rate decimal(18,3), at timestamp_ntz, day date, flag boolean"

# Values made up for the test: separators, quotes, line breaks, padding, escapes and non-ASCII text.
ROWS = [
    (1, "Acme, Ltd", 'say "hi"', Decimal("262144.01"), Decimal("12.500"), dt.datetime(2024, 1, 2, 3, 4, 5, 123456), dt.date(2024, 2, 29), True),
    (2, "  padded  ", "line one\nline two", Decimal("0.10"), Decimal("0.000"), dt.datetime(2024, 1, 2, 0, 0, 0, 1), None, False),
    (3, "", None, None, None, None, dt.date(1999, 12, 31), None),
    (4, "back\\slash \\", "Zoë – Ürümqi 東京", Decimal("-5.00"), Decimal("100.125"), dt.datetime(2024, 12, 31, 23, 59, 59, 999999), dt.date(2024, 1, 1), True),
]


def test_load_spec_validation():
    with pytest.raises(IngestArgumentError):
        LoadSpec("invoices", "weekly").validate(dt.date(2024, 1, 1))
    with pytest.raises(IngestArgumentError):
        LoadSpec("invoices", "by_id").validate(dt.date(2024, 1, 1))
    with pytest.raises(IngestArgumentError):
        LoadSpec("invoices", "all").validate(None)


def test_schema_gate_names_every_bad_column(spark):
    df = spark.createDataFrame([], "invoice_line_id bigint, invoice_id string, quantity int, extra int")
    with pytest.raises(C.SchemaMismatch) as err:
        C.check_schema(df, C.INVOICE_LINES_SOURCE)
    msg = str(err.value)
    assert "invoice_id" in msg and "stock_item_id" in msg and "extra" in msg and "quantity:" not in msg
    report = {r.column_name: r.status for r in E.schema_contract_check(spark, data_dir("sf0.001")).collect()}
    assert report["invoice_line_id"] == "ok" and report["description"] == "extra"
    ok = spark.createDataFrame([], C.INVOICE_LINES_SOURCE.schema)
    assert C.check_schema(ok, C.INVOICE_LINES_SOURCE) is ok


def test_ddl_creates_the_warehouse_with_required_columns(spark, scratch):
    catalog.register(Warehouse(spark, scratch), "salesmart_ddl_test")
    cols = catalog.columns(spark, "salesmart_ddl_test")
    rows = {(r.table_name, r.column_name): r for r in cols.collect()}
    assert {t for t, _ in rows} == {c.name for c in C.WAREHOUSE}
    assert rows[("fact_sales", "month_key")].is_partition
    assert rows[("dim_customer", "delivery_country")].required
    assert {r.row_count for r in rows.values()} == {0}
    catalog.register(Warehouse(spark, scratch), "salesmart_ddl_test")
    assert catalog.columns(spark, "salesmart_ddl_test").count() == cols.count()


def test_name_duplicates_match_brute_force(spark):
    base = data_dir("odd")
    current = E._state(spark, base).current("customers").select("customer_id", "customer_name").collect()
    norm = [(r.customer_id, normalize_name_text(r.customer_name)) for r in current]
    want = sorted(
        (min(a[0], b[0]), max(a[0], b[0]), a[1]) for a, b in itertools.combinations(norm, 2) if a[1] == b[1] and a[1] is not None
    )
    got = sorted(tuple(r) for r in E.customer_name_duplicates(spark, base).collect())
    assert got == want


def test_source_tables_come_from_a_catalog_database(spark):
    for number, (table, key) in enumerate(TABLE_KEYS.items()):
        spark.range(number).withColumnRenamed("id", key).createOrReplaceGlobalTempView(table)
    found = source_tables(spark, "catalog:global_temp")
    assert {t: (df.columns, df.count()) for t, df in found.items()} == {t: ([k], n) for n, (t, k) in enumerate(TABLE_KEYS.items())}
