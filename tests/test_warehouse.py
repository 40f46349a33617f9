"""Warehouse refreshes: the one-pass backfill equals replaying the daily refresh, day by day."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from salesmart import storage
from salesmart.plans import catalog
from salesmart.plans import contracts as C
from salesmart.plans import warehouse as wh
from salesmart.plans.facts import build_fact_sales
from salesmart.plans.state import LakeState
from salesmart.sources.lake import TABLE_KEYS, Lake, landed_by, landing_date
from tests.conftest import data_dir
from tests.oracle import assert_same_rows, rows_of_spark


def small_lake(spark, scratch, first: dt.date, last: dt.date) -> Lake:
    """The sample lake cut to the batches landed from ``first`` to ``last`` (code tables kept)."""
    src = Lake(spark, data_dir("odd"))
    for table in TABLE_KEYS:
        df = src.table(table)
        if table in ("customers", "stock_items", "invoices", "invoice_lines"):
            df = df.where((landing_date() >= F.lit(first)) & landed_by(last))
        df.write.mode("overwrite").parquet(os.path.join(scratch, f"{table}.parquet"))
    return Lake(spark, scratch)


def test_backfill_equals_daily_replay(spark, scratch):
    lake = small_lake(spark, scratch, dt.date(2023, 3, 1), dt.date(2023, 3, 8))
    days = wh.landing_dates(lake, ["invoices", "invoice_lines"])
    assert 3 <= len(days) <= 8
    warehouse = wh.Warehouse(spark, os.path.join(scratch, "warehouse"))
    wh.replay_refreshes(lake, warehouse, dt.date(2025, 1, 10), days)
    replayed = warehouse.read("fact_sales")
    backfilled = wh.backfill_fact(lake)
    assert_same_rows(rows_of_spark(backfilled.select(*replayed.columns)), rows_of_spark(replayed))
    assert replayed.count() > 0


def test_backfill_of_lines_that_change_invoice_equals_replay(spark, scratch):
    """Every line gets two made-up later versions that name other invoices, some of which never land."""
    source = small_lake(spark, os.path.join(scratch, "source"), dt.date(2023, 3, 1), dt.date(2023, 3, 8))
    invoices = [r[0] for r in source.table("invoices").select("invoice_id").distinct().orderBy("invoice_id").collect()]
    named = F.array(*map(F.lit, [*invoices, *[-1 - i for i in range(len(invoices) // 2)]]))
    lines = source.table("invoice_lines").dropDuplicates(["invoice_line_id"])
    versions = lines
    for n in (1, 2):
        seed = F.xxhash64("invoice_line_id", F.lit(n))
        versions = versions.unionByName(
            lines.withColumn("invoice_id", F.element_at(named, (F.pmod(seed, F.size(named)) + 1).cast("int")))
            .withColumn("last_edited_when", F.expr(f"last_edited_when + make_interval(0, 0, 0, {n})"))
            .withColumn("ingestion_day", F.pmod(seed, F.lit(8)).cast("int") + 1)
        )
    lake_dir = os.path.join(scratch, "lake")
    for table in TABLE_KEYS:
        rows = versions if table == "invoice_lines" else source.table(table)
        rows.write.parquet(os.path.join(lake_dir, f"{table}.parquet"))
    lake, warehouse = Lake(spark, lake_dir), wh.Warehouse(spark, os.path.join(scratch, "warehouse"))
    wh.replay_refreshes(lake, warehouse, dt.date(2025, 1, 10))
    replayed = warehouse.read("fact_sales")
    assert_same_rows(rows_of_spark(wh.backfill_fact(lake).select(*replayed.columns)), rows_of_spark(replayed))
    assert 0 < replayed.count() < lines.count()


def test_rerun_of_a_day_adds_nothing(spark, scratch):
    lake = small_lake(spark, scratch, dt.date(2023, 3, 1), dt.date(2023, 3, 4))
    warehouse = wh.Warehouse(spark, os.path.join(scratch, "warehouse"))
    for day in (dt.date(2023, 3, 3), dt.date(2023, 3, 4)):
        wh.refresh(lake, warehouse, day, dt.date(2025, 1, 10))
    before = rows_of_spark(warehouse.read("fact_sales"))
    dims_before = {t: rows_of_spark(warehouse.read(t)) for t in ("dim_customer", "dim_product")}
    wh.refresh(lake, warehouse, dt.date(2023, 3, 4), dt.date(2025, 1, 10))
    assert_same_rows(rows_of_spark(warehouse.read("fact_sales")), before)
    for t, rows in dims_before.items():
        assert_same_rows(rows_of_spark(warehouse.read(t)), rows)
    keys = warehouse.read("fact_sales").groupBy("invoice_line_key").count().where("count > 1").count()
    assert keys == 0


VAN, POST, COURIER = (1, "Van", 2025, 1, 10), (2, "Post", 2025, 1, 10), (2, "Courier", 2025, 1, 11)
TRUCK = (3, "Truck", 2025, 1, 12)


@pytest.mark.parametrize("stop", ["before the files", "amid the files", "before the marker", "after the marker"])
def test_a_stopped_merge_leaves_the_old_or_the_new_table(spark, scratch, monkeypatch, stop):
    store = wh.Warehouse(spark, os.path.join(scratch, "warehouse"))
    rows = lambda *r: spark.createDataFrame(list(r), C.DIM_DELIVERY_METHOD.schema)
    merge = lambda *r: store.merge_dimension(rows(*r), C.DIM_DELIVERY_METHOD)
    read = lambda: sorted(map(tuple, store.read("dim_delivery_method").collect()))
    merge(VAN, POST)
    reader = store.read("dim_delivery_method")
    real_write, real_path = storage.write_table, storage._fs_path

    def write(df, path, *rest, **named):
        if stop == "before the files":
            raise InterruptedError
        real_write(df.limit(1) if stop == "amid the files" else df, path, *rest, **named)
        if stop == "amid the files":
            os.remove(os.path.join(path, "_SUCCESS"))
            raise InterruptedError

    def fs_path(session, path):
        if "/_published/" in path:
            if stop == "after the marker":
                fs, marker = real_path(session, path)
                fs.createNewFile(marker)
            raise InterruptedError
        return real_path(session, path)

    monkeypatch.setattr(storage, "write_table", write)
    monkeypatch.setattr(storage, "_fs_path", fs_path)
    with pytest.raises(InterruptedError):
        merge(COURIER)
    monkeypatch.undo()
    assert read() == ([VAN, COURIER] if stop == "after the marker" else [VAN, POST])
    merge(COURIER)
    assert read() == [VAN, COURIER]
    merge(TRUCK)
    assert read() == [VAN, COURIER, TRUCK]
    assert sorted(map(tuple, reader.collect())) == [VAN, POST]  # a report that began earlier goes on


def files_under(folder):
    return sorted((os.path.join(d, f), os.path.getmtime(os.path.join(d, f))) for d, _, files in os.walk(folder) for f in files)


def test_reading_changes_no_file(spark, scratch):
    store = wh.Warehouse(spark, os.path.join(scratch, "warehouse"))
    store.merge_dimension(spark.createDataFrame([VAN], C.DIM_DELIVERY_METHOD.schema), C.DIM_DELIVERY_METHOD)
    before = files_under(scratch)
    assert store.read("dim_delivery_method").count() == 1 and store.read("fact_sales") is None
    assert store.load_log().count() == 0 and files_under(scratch) == before


class StoppedWarehouse(wh.Warehouse):
    """A warehouse whose fact append stops after the first months."""

    def append_fact(self, rows):
        super().append_fact(rows.where("month_key < 202303"))
        raise InterruptedError


def test_a_first_load_that_stopped_is_completed(spark, scratch):
    lake, day, root = Lake(spark, data_dir("sf0.001")), dt.date(2023, 12, 31), os.path.join(scratch, "warehouse")
    with pytest.raises(InterruptedError):
        wh.refresh(lake, StoppedWarehouse(spark, root), day, day)
    store = wh.Warehouse(spark, root)
    assert 0 < store.read("fact_sales").count() and store.load_log().count() == 0
    wh.refresh(lake, store, day, day)
    whole = build_fact_sales(LakeState(lake, day))
    assert_same_rows(rows_of_spark(store.read("fact_sales")), rows_of_spark(whole))
    log = {r.table_name: r for r in store.load_log().collect()}
    assert log["fact_sales"].inserted == log["fact_sales"].total == whole.count()
    assert all(r.inserted == r.total and r.replaced == 0 for r in log.values()) and set(log) == set(wh.LOADED)


def test_a_refresh_covers_missed_days_and_refuses_earlier_ones(spark, scratch):
    lake = small_lake(spark, scratch, dt.date(2023, 3, 1), dt.date(2023, 3, 8))
    gap, daily = (wh.Warehouse(spark, os.path.join(scratch, name)) for name in ("gap", "daily"))
    for day in (2, 8, 8):
        wh.refresh(lake, gap, dt.date(2023, 3, day), dt.date(2023, 3, 8))
    for day in range(2, 9):
        wh.refresh(lake, daily, dt.date(2023, 3, day), dt.date(2023, 3, 8))
    for table in ("dim_customer", "dim_product"):
        assert_same_rows(rows_of_spark(gap.read(table)), rows_of_spark(daily.read(table)))
    keys = [sorted(r[0] for r in w.read("fact_sales").select("invoice_line_key").collect()) for w in (gap, daily)]
    assert keys[0] == keys[1] and len(keys[0]) == len(set(keys[0])) > 0
    assert gap.load_log().count() == 2 * len(wh.LOADED)
    with pytest.raises(ValueError):
        wh.refresh(lake, gap, dt.date(2023, 3, 5), dt.date(2023, 3, 8))


def test_tables_by_name_follow_the_data(spark, scratch):
    lake = small_lake(spark, scratch, dt.date(2023, 3, 1), dt.date(2023, 3, 6))
    store = wh.Warehouse(spark, os.path.join(scratch, "warehouse"))

    def check():
        catalog.register(store, "salesmart_names_test")
        for table in wh.LOADED:
            by_name = spark.sql(f"SELECT * FROM salesmart_names_test.{table}")
            assert_same_rows(rows_of_spark(by_name), rows_of_spark(store.read_or_empty(table)))
        return spark.table("salesmart_names_test.fact_sales").count()

    assert check() == 0
    counts = []
    for day in (3, 6):
        wh.refresh(lake, store, dt.date(2023, 3, day), dt.date(2023, 3, day))
        counts.append(check())
    store.compact_fact()
    assert 0 < counts[0] < counts[1] == check()


def test_fact_append_stores_each_line_once(spark, scratch):
    store = wh.Warehouse(spark, os.path.join(scratch, "warehouse"))
    row = lambda key, month: spark.createDataFrame([(key, month)], "invoice_line_key bigint, month_key int")
    fact = lambda key, month: C.conform(row(key, month).select(*[
        F.col(f.name) if f.name in ("invoice_line_key", "month_key") else F.lit(1).cast(f.dataType).alias(f.name) for f in C.FACT_SALES.schema
    ]), C.FACT_SALES)
    store.append_fact(fact(1, 202401))
    # Some clusters write no marker, and an append that stopped while committing leaves none.
    marker = os.path.join(storage.published(spark, store.path("fact_sales")).path, "_SUCCESS")
    if os.path.exists(marker):
        os.remove(marker)
    store.append_fact(fact(1, 202401))
    store.append_fact(fact(1, 202402))
    store.append_fact(fact(2, 202402))
    assert sorted(r.invoice_line_key for r in store.read("fact_sales").collect()) == [1, 2]


def test_a_repeated_refresh_builds_no_stored_line_again(spark, scratch):
    built = []

    class Counted(wh.Warehouse):
        def append_fact(self, rows):
            built.append(rows.count())
            super().append_fact(rows)

        def append_new_lines(self, rows):
            built.append(rows.count())
            super().append_new_lines(rows)

    lake = small_lake(spark, scratch, dt.date(2023, 3, 1), dt.date(2023, 3, 4))
    store = Counted(spark, os.path.join(scratch, "warehouse"))
    for day in (3, 3, 4, 4):
        wh.refresh(lake, store, dt.date(2023, 3, day), dt.date(2025, 1, 10), tables=["fact_sales"])
    assert built[0] > 0 < built[2] and built[1] == built[3] == 0
    assert store.read("fact_sales").count() == built[0] + built[2]


def test_calendar_load(spark, scratch):
    store = wh.Warehouse(spark, os.path.join(scratch, "warehouse"))
    cal = wh.load_calendar(store, dt.date(2023, 12, 30), dt.date(2024, 3, 1))
    rows = {r.date_key: r for r in cal.collect()}
    assert len(rows) == 63
    leap = rows[20240229]
    assert (leap.month, leap.day, leap.quarter, leap.day_of_week, leap.day_of_year, leap.week_of_year) == (2, 29, 1, 5, 60, 9)
    again = wh.load_calendar(store, dt.date(2023, 12, 30), dt.date(2024, 3, 1))
    assert again.count() == 63
