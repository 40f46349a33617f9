"""Values that look like something else must come through unchanged."""

import os

from pyspark.sql import functions as F

from salesmart import entrypoints
from salesmart.functions.json_fields import parse_status
from tests.conftest import data_dir


def test_only_one_complete_json_object_is_ok(spark):
    texts = {
        '{"Tags":["a"]}': "ok", ' {"Tags":[]} ': "ok", "{}": "ok", '{"Tags":["a"]} xyz': "invalid", "{'Tags':['a']}": "invalid",
        "{},{}": "invalid", '{"a":1},"b":{}': "invalid", "[]": "invalid", "": "invalid", "{": "invalid", None: "null",
    }
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", parse_status("t").alias("s")).collect()
    assert {r.t: r.s for r in rows} == texts


def test_every_date_key_is_in_the_calendar(spark):
    base = data_dir("sf0.01")
    days = entrypoints.dim_date(spark, base).select("date_key")
    opened = entrypoints.dim_customer(spark, base).select(F.col("open_date_key").alias("date_key"))
    sold = entrypoints.fact_sales(spark, base).select("date_key")
    assert opened.union(sold).dropna().join(days, "date_key", "left_anti").isEmpty()
