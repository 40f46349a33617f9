"""Operators on small hand-built rows, including NULLs, repeats and ties."""

import datetime as dt
from decimal import Decimal
from random import Random

import pytest
from pyspark.sql import functions as F

from salesmart import storage
from salesmart.operators import joins, merge
from salesmart.operators.current import current_state
from salesmart.operators.joins import hot_keys, salted_join, salts_for
from salesmart.operators.ordering import count_strictly_before, running_sum
from salesmart.operators.promotions import attach_promotion
from tests.oracle import assert_same_rows, rows_of_spark

T = dt.datetime
VERSIONED = "k bigint, v string, last_edited_when timestamp_ntz, ingestion_year int, ingestion_month int, ingestion_day int"


def test_current_state_prefers_newest_edit_then_latest_landing(spark):
    rows = [
        (1, "a", T(2024, 1, 1), 2024, 1, 1),
        (1, "b", T(2024, 1, 2), 2024, 1, 2),
        (1, "old-late", T(2024, 1, 1, 12), 2024, 1, 9),  # lands late with an older edit
        (2, "x", T(2024, 1, 1), 2024, 1, 1),
        (2, "x", T(2024, 1, 1), 2024, 1, 3),  # the same version landed again
        (2, "x", T(2024, 1, 1), 2024, 1, 3),  # an exact duplicate
        (3, "later", T(2024, 1, 5), 2024, 1, 5),
    ]
    df = spark.createDataFrame(rows, VERSIONED)
    got = {r.k: (r.v, r.ingestion_day) for r in current_state(df, "k").collect()}
    assert got == {1: ("b", 2), 2: ("x", 3), 3: ("later", 5)}
    as_of = {r.k: r.v for r in current_state(df, "k", as_of=dt.date(2024, 1, 1)).collect()}
    assert as_of == {1: "a", 2: "x"}


def test_upsert_cases(spark):
    cur = spark.createDataFrame([(1, "a"), (2, "b")], "k bigint, v string")
    inc = spark.createDataFrame([(2, None), (3, "c")], "k bigint, v string")
    got = sorted(tuple(r) for r in merge.upsert(cur, inc, "k").collect())
    assert got == [(1, "a"), (2, None), (3, "c")]
    again = merge.upsert(merge.upsert(cur, inc, "k"), inc, "k")
    assert sorted(tuple(r) for r in again.collect()) == got
    empty = spark.createDataFrame([], "k bigint, v string")
    assert sorted(tuple(r) for r in merge.upsert(empty, inc, "k").collect()) == [(2, None), (3, "c")]
    assert sorted(tuple(r) for r in merge.upsert(cur, empty, "k").collect()) == [(1, "a"), (2, "b")]
    with pytest.raises(merge.MergeKeyError):
        merge.upsert(cur, spark.createDataFrame([(3, "c"), (3, "d")], "k bigint, v string"), "k")
    with pytest.raises(merge.MergeKeyError):
        merge.upsert(cur, spark.createDataFrame([(None, "c")], "k bigint, v string"), "k")


def test_classify_changes(spark):
    cur = spark.createDataFrame([(1, "a", None), (2, "b", 5), (4, "d", None)], "k bigint, v string, w int")
    inc = spark.createDataFrame([(2, "b", 5), (3, "c", 1), (4, "d ", None)], "k bigint, v string, w int")
    got = {r.k: (r.action, r.values_differ) for r in merge.classify_changes(cur, inc, "k", ["v", "w"]).collect()}
    assert got == {1: ("UNCHANGED", None), 2: ("UPDATE", False), 3: ("INSERT", None), 4: ("UPDATE", True)}


def test_scd2_history(spark):
    rows = [
        (1, "a", T(2024, 1, 1), 2024, 1, 1),
        (1, "a", T(2024, 1, 2), 2024, 1, 2),
        (1, "b", T(2024, 1, 3), 2024, 1, 3),
        (1, "c", T(2024, 1, 3, 5), 2024, 1, 4),  # same day, newer: replaces b
        (2, None, T(2024, 1, 1), 2024, 1, 1),
        (2, None, T(2024, 1, 7), 2024, 1, 7),  # NULL equals NULL: no new version
    ]
    df = spark.createDataFrame(rows, VERSIONED)
    got = sorted(tuple(r) for r in merge.scd2_history(df, "k", ["v"]).collect())
    assert got == [
        (1, "a", dt.date(2024, 1, 1), dt.date(2024, 1, 3), False),
        (1, "c", dt.date(2024, 1, 3), None, True),
        (2, None, dt.date(2024, 1, 1), None, True),
    ]


def test_history_by_batch_equals_full_rebuild(spark):
    """Made-up versions, late ones and copies among them, arrive in six batches; after each the stored history
    equals the one rebuilt from all rows so far."""
    rng = Random(5)
    schema = "k int, v string, w int, last_edited_when timestamp, ingestion_year int, ingestion_month int, ingestion_day int"
    stored, landed = None, []
    for day in range(1, 7):
        batch = []
        for _ in range(40):
            edited = dt.datetime(2024, 1, rng.randint(1, 9), rng.randint(0, 3))
            batch.append((rng.choice([None, *range(8)]), rng.choice([None, "a", "b"]), rng.choice([None, 1]), edited, 2024, 2, day))
        batch = list({(r[0], r[3]): r for r in batch}.values())  # one row per version and landing date
        landed += batch
        stored = storage.materialize(merge.extend_history(stored, spark.createDataFrame(batch * 2, schema), "k", ["v", "w"]), "history")
        rebuilt = merge.scd2_history(spark.createDataFrame(landed, schema), "k", ["v", "w"])
        got = merge.stored_history(stored, "k", ["v", "w"])
        assert got.columns == rebuilt.columns
        assert_same_rows(rows_of_spark(got), rows_of_spark(rebuilt))


def test_salted_join_equals_plain_join(spark):
    big = spark.range(0, 3000).select(
        F.col("id").alias("row_id"), F.when(F.col("id") % 3 == 0, F.lit(7)).otherwise(F.col("id") % 50).alias("k")
    ).union(spark.createDataFrame([(99999, None)], "row_id bigint, k bigint"))
    small = spark.createDataFrame([(k, f"v{k}") for k in range(0, 40)], "k bigint, v string")
    hot = hot_keys(big, "k", rows_per_task=300)
    assert list(hot) == [7] and hot[7] == 1040
    assert salts_for(hot, rows_per_task=300) == {7: 4}
    for how in ("inner", "left"):
        b = sorted(tuple(r) for r in big.join(small, "k", how).select("row_id", "k", "v").collect())
        for kwargs in ({"buckets": 8}, {"rows_per_task": 100}):
            joined = salted_join(big, small, "k", how, hot, "row_id", **kwargs)
            assert sorted(tuple(r) for r in joined.select("row_id", "k", "v").collect()) == b
    assert hot_keys(big, "k") == {}


def test_global_rank_and_running_sum_match_brute_force(spark):
    vals = [(i, (i * 37) % 11, Decimal(i % 7) + Decimal("0.25")) for i in range(200)]
    df = spark.createDataFrame(vals, "id bigint, v int, m decimal(10,2)")
    got = {r.id: r.g for r in count_strictly_before(df, "v", "g", descending=True, num_partitions=5).collect()}
    assert got == {i: sum(1 for _, w, _ in vals if w > v) for i, v, _ in vals}
    order = sorted(vals, key=lambda t: (-t[2], t[0]))
    running, want = Decimal(0), {}
    for i, _, m in order:
        running += m
        want[i] = running
    rs = running_sum(df, [F.col("m").desc(), F.col("id").asc()], "m", "cum", "total", num_partitions=4).collect()
    assert {r.id: r.cum for r in rs} == want
    assert {r.total for r in rs} == {running}


def test_promotion_rules(spark):
    deals = spark.createDataFrame(
        [
            (1, 1, dt.date(1996, 1, 1), dt.date(1996, 3, 31)),
            (2, 2, dt.date(1996, 4, 1), dt.date(1996, 6, 30)),
            (3, 1, dt.date(1996, 3, 1), dt.date(1996, 12, 31)),
            (4, None, dt.date(1997, 1, 1), dt.date(1997, 12, 31)),
            (5, 1, dt.date(1996, 9, 1), dt.date(1996, 8, 1)),
        ],
        "special_deal_id bigint, buying_group_id bigint, start_date date, end_date date",
    )
    header = spark.createDataFrame(
        [(10, 1, dt.date(1996, 3, 15)), (11, None, dt.date(1997, 5, 1)), (12, 2, dt.date(1997, 1, 1))],
        "invoice_id bigint, buying_group_id bigint, invoice_date date",
    )
    by_date = {r.invoice_id: r.promotion_key for r in attach_promotion(header, deals).collect()}
    assert by_date == {10: 3, 11: None, 12: None}
    by_group = sorted((r.invoice_id, r.promotion_key) for r in attach_promotion(header, deals, "group").collect())
    assert by_group == [(10, 1), (10, 3), (10, 5), (11, None), (12, 2)]
    with pytest.raises(ValueError):
        attach_promotion(header, deals, "nearest")



@pytest.mark.parametrize("partitions", [8, 200])
def test_global_order_holds_for_many_rows(spark, partitions):
    """Enough rows that two samples of the range bounds would differ."""
    n = 300_000
    value = F.pmod(F.xxhash64("id"), F.lit(50_000)).cast("int")
    rows = spark.range(0, n, 1, 16).select("id", value.alias("v"))
    local = rows.toPandas()
    ranked = count_strictly_before(rows, "v", "g", num_partitions=partitions).toPandas().set_index("id")["g"].sort_index()
    want = local.set_index("id")["v"].sort_index().rank(method="min").astype("int64") - 1
    assert (ranked == want).all()
    summed = running_sum(rows, [F.col("v"), F.col("id")], "v", "s", num_partitions=partitions).toPandas()
    ordered = local.sort_values(["v", "id"])
    assert (summed.set_index("id")["s"].sort_index() == ordered.set_index("id")["v"].cumsum().sort_index()).all()


@pytest.mark.parametrize("known", [True, False])
def test_deals_match_brute_force(spark, known):
    random, day = Random(6), lambda n: dt.date(2024, 1, 1) + dt.timedelta(days=n)
    deals = [(i, random.choice([None, 1, 2]), day(a := random.randrange(40)), day(a + random.randrange(-3, 25)), day(random.randrange(40))) for i in range(80)]
    invoices = [(i, random.choice([None, 1, 2, 3]), day(random.randrange(45)), day(random.randrange(45))) for i in range(300)]
    header = spark.createDataFrame(invoices, "invoice_id long, buying_group_id long, invoice_date date, seen date")
    table = spark.createDataFrame(deals, "special_deal_id long, buying_group_id long, start_date date, end_date date, __landed date")
    if not known:
        table = table.drop("__landed")
    found = {r.invoice_id: r.promotion_key for r in attach_promotion(header, table, as_of="seen" if known else None).collect()}
    assert len(found) == 300
    for key, group, date, seen in invoices:
        fits = [(start, i) for i, g, start, end, landed in deals if g is not None and g == group and start <= date <= end and (not known or landed <= seen)]
        assert found[key] == (max(fits)[1] if fits else None)


def test_broadcast_bounds_rows_and_bytes(spark):
    rows = spark.range(100).select(F.repeat(F.lit("x"), 100).alias("text"))
    assert joins.fits(rows, 100, 20_000) and not joins.fits(rows, 99, 20_000) and not joins.fits(rows, 100, 9_000)


def test_rows_near_keys_keep_every_match_and_drop_nearly_all_others(spark):
    rows = spark.range(-50_000, 50_000).withColumnRenamed("id", "k").selectExpr("k", "k % 7 AS v")
    near = joins.rows_near_keys(rows, rows.where("k % 100 = 0").select("k"), "k")
    assert near.columns == ["k", "v"]
    assert near.where("k % 100 = 0").count() == 1_000
    assert near.count() < 1_010
    assert joins.rows_near_keys(rows, rows.where("false").select("k"), "k").count() == 0
