"""Approximate reports stay within their stated error bounds of the exact answers."""

import math

import pytest
from pyspark.sql import functions as F

from salesmart import entrypoints as E
from salesmart.plans.sales import with_iso_week
from tests.conftest import data_dir


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def base(request):
    return data_dir(request.param)


def test_distinct_customers_within_bound(spark, base):
    _, fact, geo = E._sold_and_geo(spark, base)
    approx = E.approx_distinct_customers_by_country_month(spark, base)
    g = geo.select(F.col("customer_id").alias("customer_key"), F.col("country_name").alias("delivery_country"))
    exact = fact.join(g, "customer_key", "left").groupBy("delivery_country", "month_key").agg(
        F.count_distinct("customer_key").alias("n")
    )
    joined = exact.join(approx, [exact.delivery_country.eqNullSafe(approx.delivery_country), exact.month_key == approx.month_key], "full")
    for r in joined.collect():
        assert r.n is not None and r.approx_customers is not None
        assert abs(r.approx_customers - r.n) <= (1 if r.n < 20 else 0.05 * r.n)


def test_quantiles_are_values_of_the_right_rank(spark, base):
    fact = E.fact_sales(spark, base).where(F.col("quantity") > 0)
    values = {}
    for r in fact.select("product_key", "gross_revenue").collect():
        values.setdefault(r.product_key, []).append(r.gross_revenue)
    got = E.approx_line_value_quantiles_by_item(spark, base).collect()
    assert {r.product_key for r in got} == set(values)
    for r in got:
        vs = sorted(values[r.product_key])
        n = len(vs)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.95, r.p95)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vs) if x == v]
            tol = max(1, 0.01 * n)
            assert ranks and min(abs(k - target) for k in ranks) <= tol


def test_top_items_by_week_thresholds(spark, base):
    fact = with_iso_week(E.fact_sales(spark, base))
    counts = fact.groupBy("iso_year", "iso_week", "product_key").count()
    totals = fact.groupBy("iso_year", "iso_week").agg(F.count(F.lit(1)).alias("total"))
    exact = {(r.iso_year, r.iso_week, r.product_key): (r["count"], r.total) for r in counts.join(totals, ["iso_year", "iso_week"]).collect()}
    got = {(r.iso_year, r.iso_week, r.product_key): r.approx_lines for r in E.approx_top_items_by_week(spark, base).collect()}
    for key, (c, total) in exact.items():
        if c >= 0.05 * total:
            assert key in got
        if c < 0.04 * total:
            assert key not in got
        if key in got:
            assert abs(got[key] - c) <= 0.005 * total
