"""Physical plans: pushdown, pruning, no Python evaluation, no Cartesian products."""

import datetime as dt
import os

from salesmart import entrypoints as E
from salesmart.plans.facts import build_fact_sales
from salesmart.plans.state import LakeState
from salesmart.sources.ingest import write_partition
from salesmart.sources.lake import Lake
from tests.conftest import data_dir


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_fact_plan_is_jvm_only_and_dedupes_before_shuffle(spark):
    plan = plan_of(build_fact_sales(LakeState(Lake(spark, data_dir("sf0.001")))))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan
    assert "WindowGroupLimit" in plan


def test_reports_read_only_needed_columns(spark):
    plan = plan_of(E.sales_by_country_year(spark, data_dir("sf0.001")))
    lines_scans = [line for line in plan.splitlines() if "invoice_lines.parquet" in line]
    assert lines_scans
    for scan in lines_scans:
        assert "description" not in scan and "tax_amount" not in scan


def test_landing_filter_pushes_into_parquet(spark):
    df = Lake(spark, data_dir("sf0.001")).batch("invoices", dt.date(2023, 6, 30))
    plan = plan_of(df)
    assert "PushedFilters: [IsNotNull(ingestion_year)" in plan or "EqualTo(ingestion_year,2023)" in plan


def test_batch_scan_prunes_partitions_of_a_partitioned_lake(spark, scratch):
    src = spark.read.parquet(os.path.join(data_dir("sf0.001"), "invoices.parquet")).drop(
        "ingestion_year", "ingestion_month", "ingestion_day"
    )
    path = os.path.join(scratch, "invoices")
    write_partition(src.limit(20), path, dt.date(2023, 6, 29))
    write_partition(src.limit(30), path, dt.date(2023, 6, 30))
    lake = Lake(spark, scratch, layout="{root}/{table}")
    df = lake.batch("invoices", dt.date(2023, 6, 30))
    plan = plan_of(df)
    assert "PartitionFilters: [" in plan and "ingestion_day" in plan.split("PartitionFilters: [")[1].split("]")[0]
    assert df.count() == 30


def test_top_k_is_limited_before_the_shuffle(spark):
    plan = plan_of(E.top_products_by_year(spark, data_dir("sf0.001")))
    partial = [line for line in plan.splitlines() if "WindowGroupLimit [invoice_year" in line and "Partial" in line]
    assert partial and "row_number(), 10" in partial[0]
