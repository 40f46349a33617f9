"""The command line: nightly loads into a lasting warehouse."""

from __future__ import annotations

import datetime as dt

import pytest

from salesmart.__main__ import main
from salesmart.plans.facts import build_fact_sales
from salesmart.plans.state import LakeState
from salesmart.plans.warehouse import Warehouse
from salesmart.sources.lake import Lake
from tests.conftest import data_dir


def test_refresh_loads_days_into_one_warehouse(spark, scratch):
    lake, days = data_dir("sf0.001"), ("2023-12-31", "2024-01-31", "2024-01-31")
    stored = []
    for day in days:
        main(["refresh", "--lake", lake, "--warehouse", scratch, "--date", day, "--layout", "{root}/{table}.parquet"])
        keys = [r[0] for r in Warehouse(spark, scratch).read("fact_sales").select("invoice_line_key").collect()]
        assert len(keys) == len(set(keys))
        stored.append(set(keys))
    first = build_fact_sales(LakeState(Lake(spark, lake), dt.date(2023, 12, 31)))
    assert stored[0] == {r[0] for r in first.select("invoice_line_key").collect()}
    assert stored[0] <= stored[1] == stored[2]
    assert Warehouse(spark, scratch).read("dim_customer").count() > 0


def test_refresh_needs_a_date(scratch):
    with pytest.raises(SystemExit):
        main(["refresh", "--lake", scratch, "--warehouse", scratch])
