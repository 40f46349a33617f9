"""Column functions: money measures, dates, JSON fields and name normalisation on hand-built rows."""

import datetime as dt
from decimal import Decimal


from salesmart.functions import json_fields
from salesmart.functions.dates import calendar_attributes, date_key, iso_week, iso_year, month_key
from salesmart.functions.money import sales_measures
from salesmart.functions.text import normalize_name_text, normalized_name

LINE = "quantity int, extended_price decimal(18,2), unit_price decimal(18,2), regular_unit_price decimal(18,2), line_profit decimal(18,2)"


def measures(spark, rows):
    return [r.asDict() for r in spark.createDataFrame(rows, LINE).select(sales_measures()).collect()]


def test_measures_of_a_typical_line(spark):
    m = measures(spark, [(3, Decimal("34.50"), Decimal("10.00"), Decimal("12.00"), Decimal("10.00"))])[0]
    assert m["discount_unit_price"] == Decimal("2.00")
    assert m["unit_profit"] == Decimal("3.3333")
    assert m["unit_cost"] == Decimal("6.6667")
    assert m["net_revenue"] == Decimal("30.00")
    assert m["cost_amount"] == Decimal("20.00")
    assert m["gross_profit"] == Decimal("14.50")
    assert m["net_profit"] == Decimal("10.00")


def test_measures_keep_large_prices_exact(spark):
    m = measures(spark, [(1, Decimal("262144.01"), Decimal("262144.01"), None, Decimal("0.01"))])[0]
    assert m["gross_revenue"] == Decimal("262144.01")
    assert m["net_revenue"] == Decimal("262144.01")
    assert m["regular_unit_price"] is None and m["discount_unit_price"] is None


def test_zero_quantity_nulls_the_divided_measures(spark):
    m = measures(spark, [(0, Decimal("0.00"), Decimal("5.00"), Decimal("5.00"), Decimal("1.00"))])[0]
    for k in ("unit_profit", "unit_cost", "cost_amount", "gross_profit", "net_profit"):
        assert m[k] is None
    assert m["net_revenue"] == Decimal("0.00")


def test_unit_profit_rounds_half_away_from_zero(spark):
    rows = [(8, Decimal("0"), Decimal("1.00"), None, Decimal("0.01")), (-8, Decimal("0"), Decimal("1.00"), None, Decimal("0.01"))]
    got = [m["unit_profit"] for m in measures(spark, rows)]
    assert got == [Decimal("0.0013"), Decimal("-0.0013")]


def test_calendar_attributes_of_a_leap_day(spark):
    r = spark.createDataFrame([(dt.date(2024, 2, 29),)], "d date").select(calendar_attributes("d")).first()
    assert (r.date_key, r.month, r.day, r.quarter, r.day_of_week, r.day_of_year, r.week_of_year) == (20240229, 2, 29, 1, 5, 60, 9)


def test_iso_weeks_near_new_year(spark):
    df = spark.createDataFrame([(dt.date(2024, 12, 30),), (dt.date(2021, 1, 3),), (None,)], "d date")
    got = [(r.y, r.w, r.k, r.m) for r in df.select(iso_year("d").alias("y"), iso_week("d").alias("w"), date_key("d").alias("k"), month_key("d").alias("m")).collect()]
    assert got == [(2025, 1, 20241230, 202412), (2020, 53, 20210103, 202101), (None, None, None, None)]


JSON_CASES = [
    (None, "null", None, None),
    ("{broken", "invalid", None, None),
    ("", "invalid", None, None),
    ("[]", "invalid", None, None),
    ('{"Tags":[]}', "ok", None, []),
    ('{"CountryOfManufacture":" China ","Tags":["a",null,"a"]}', "ok", " China ", ["a", None, "a"]),
    ('{"countryofmanufacture":"x","tags":["y"]}', "ok", None, None),
    ('{"CountryOfManufacture":"Japan","Tags":"not a list"}', "ok", "Japan", None),
    ('{"CountryOfManufacture":null,"Tags":null}', "ok", None, None),
    ('  {"CountryOfManufacture":"caf\\u00e9"}  ', "ok", "café", None),
]


def test_custom_fields_parsing(spark):
    df = spark.createDataFrame([(c,) for c, *_ in JSON_CASES], "c string")
    got = df.select(
        json_fields.parse_status("c").alias("s"), json_fields.manufacturer("c").alias("m"), json_fields.tags("c").alias("t")
    ).collect()
    assert [(r.s, r.m, r.t) for r in got] == [(s, m, t) for _, s, m, t in JSON_CASES]


def test_name_normalisation_laws(spark):
    # Names made up for the test: case, padding, full-width brackets and decomposed accents.
    pairs = [
        ("  ACME  Trading ", "acme trading"),
        ("Acme（Trading）", "acme(trading)"),
        ("Café", normalize_name_text("Café")),
        ("Straße", "strasse"),
    ]
    for raw, want in pairs:
        assert normalize_name_text(raw) == want
    assert normalize_name_text("Café") != normalize_name_text("Cafe")
    df = spark.createDataFrame([(a,) for a, _ in pairs] + [(None,)], "n string")
    assert [r[0] for r in df.select(normalized_name("n")).collect()] == [w for _, w in pairs] + [None]
