"""Money owed: open invoices per paying customer, against credit limits and due dates.

An invoice's open value is what its lines charge less what was paid. Lines and payments are summed per
invoice before they meet the invoice, so neither join repeats rows or moves more than one row per key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.operators.current import newest_per_key, version_order

MONEY = "decimal(28,2)"


def open_invoices(invoices: DataFrame, lines: DataFrame, payments: DataFrame) -> DataFrame:
    """Current invoices with ``open_value``; negative for credit notes and overpaid invoices."""
    charged = lines.groupBy("invoice_id").agg(F.sum("extended_price").alias("charged"))
    paid = payments.groupBy("invoice_id").agg(F.sum("amount").alias("paid"))
    zero = F.lit(0).cast(MONEY)
    value = F.coalesce(F.col("charged").cast(MONEY), zero) - F.coalesce(F.col("paid").cast(MONEY), zero)
    return invoices.join(charged, "invoice_id", "left").join(paid, "invoice_id", "left").withColumn("open_value", value.cast(MONEY))


def days_on_hold(versions: DataFrame, until: dt.date) -> DataFrame:
    """Per customer, the days up to ``until`` at whose end the newest edit had the credit hold set."""
    daily = newest_per_key(versions.withColumn("day", F.to_date("last_edited_when")).where(F.col("day") <= F.lit(until)), ["customer_id", "day"], version_order())
    following = F.lead("day").over(Window.partitionBy("customer_id").orderBy("day"))
    held = F.datediff(F.coalesce(following, F.date_add(F.lit(until), 1)), "day")
    return daily.withColumn("held", F.when(F.col("is_on_credit_hold"), held).otherwise(0)).groupBy("customer_id").agg(F.sum("held").cast("int").alias("days_on_hold"))


def credit_exposure(open_: DataFrame, customers: DataFrame, versions: DataFrame, until: dt.date) -> DataFrame:
    """Per customer or paying id: open value, credit limit, what is left of it, and days on hold."""
    owed = open_.groupBy(F.col("bill_to_customer_id").alias("customer_id")).agg(F.sum("open_value").alias("owed"))
    known = customers.select("customer_id", "credit_limit").join(owed, "customer_id", "full")
    value = F.coalesce("owed", F.lit(0)).cast(MONEY)
    return known.join(days_on_hold(versions, until), "customer_id", "left").select(
        "customer_id",
        value.alias("open_value"),
        "credit_limit",
        (F.col("credit_limit") - value).cast(MONEY).alias("available_credit"),
        F.coalesce("days_on_hold", F.lit(0)).alias("days_on_hold"),
    )


def aging(open_: DataFrame, customers: DataFrame, until: dt.date) -> DataFrame:
    """Per paying customer, open value by how many days it is overdue at ``until``."""
    terms = customers.select(F.col("customer_id").alias("bill_to_customer_id"), "payment_days")
    late = F.datediff(F.lit(until), F.date_add("invoice_date", F.coalesce("payment_days", F.lit(0))))
    rows = open_.where("open_value != 0").join(terms, "bill_to_customer_id", "left").withColumn("late", late)
    ranges = {"not_due": "late <= 0", "overdue_1_30": "late between 1 and 30", "overdue_31_60": "late between 31 and 60", "overdue_61_90": "late between 61 and 90", "overdue_over_90": "late > 90"}
    sums = [F.sum(F.when(F.expr(test), F.col("open_value")).otherwise(0)).cast(MONEY).alias(name) for name, test in ranges.items()]
    return rows.groupBy("bill_to_customer_id").agg(F.count("*").alias("open_invoices"), *sums)
