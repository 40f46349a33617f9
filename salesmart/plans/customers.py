"""Customer analytics over the sales fact and the customer tables.

Per-customer reports aggregate the fact by ``customer_key`` with map-side partial aggregation, so a
customer owning a large share of the lines costs one pre-aggregated row per map task. Sequence
reports (intervals, episodes) first reduce the fact to distinct purchase days per customer, which is
bounded by the number of days in the time span, before any per-customer window.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.dates import date_from_key, months_between_keys
from salesmart.functions.text import normalized_name
from salesmart.storage import materialize
from salesmart.operators.ordering import count_strictly_before

SUM = "decimal(28,2)"


def customer_lifetime_summary(fact: DataFrame) -> DataFrame:
    return fact.groupBy("customer_key").agg(
        date_from_key(F.min("date_key")).alias("first_invoice_date"),
        date_from_key(F.max("date_key")).alias("last_invoice_date"),
        F.count_distinct("invoice_key").alias("invoices"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("net_revenue").cast(SUM).alias("net_revenue"),
        F.sum("net_profit").cast(SUM).alias("net_profit"),
        F.count_distinct("month_key").alias("active_months"),
    )


def customer_rfm_segments(fact: DataFrame, reference_date: dt.date) -> DataFrame:
    """Recency, frequency and monetary scores 1-5: ``1 + floor(5 * rank_count / n)``.

    The rank counts (customers with a strictly worse value) are computed by a range-partitioned
    global rank, not a single-partition window.
    """
    per = fact.groupBy("customer_key").agg(
        F.max("date_key").alias("__last"),
        F.count_distinct("invoice_key").alias("frequency"),
        F.coalesce(F.sum("net_revenue"), F.lit(0)).cast(SUM).alias("monetary"),
    )
    # One row per customer, used by three global ranks: computed once and its lineage cut.
    per = per.select(
        "customer_key",
        F.datediff(F.lit(reference_date), date_from_key("__last")).cast("int").alias("recency_days"),
        "frequency",
        "monetary",
    )
    per = materialize(per, "rfm-customers")
    per = count_strictly_before(per, "recency_days", "__g", descending=True)
    per = count_strictly_before(per, "frequency", "__s")
    per = count_strictly_before(per, "monetary", "__m")
    # n, the number of customers, comes from a one-row aggregate joined on a constant key.
    total = per.agg(F.count(F.lit(1)).alias("__n")).withColumn("__one", F.lit(1))
    scored = per.withColumn("__one", F.lit(1)).join(F.broadcast(total), "__one")

    def score(c):
        return (F.lit(1) + F.floor(F.lit(5) * F.col(c) / F.col("__n"))).cast("int")

    return scored.select(
        "customer_key",
        "recency_days",
        "frequency",
        "monetary",
        score("__g").alias("r_score"),
        score("__s").alias("f_score"),
        score("__m").alias("m_score"),
    ).withColumn("segment", F.concat(F.col("r_score").cast("string"), F.col("f_score").cast("string"), F.col("m_score").cast("string")))


def cohort_retention(fact: DataFrame) -> DataFrame:
    active = fact.select("customer_key", "month_key").distinct()
    cohorts = active.groupBy("customer_key").agg(F.min("month_key").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    return (
        active.join(cohorts, "customer_key")
        .withColumn("months_since", months_between_keys("month_key", "cohort_month"))
        .groupBy("cohort_month", "months_since")
        .agg(F.count(F.lit(1)).alias("active_customers"))
        .join(sizes, "cohort_month")
        .select("cohort_month", "months_since", "cohort_size", "active_customers")
    )


def purchase_days(fact: DataFrame) -> DataFrame:
    """Distinct (customer_key, invoice_date) pairs with the day's invoice count and revenue.

    An invoice has one date, so summing per-day distinct invoice counts over days is exact.
    """
    return (
        fact.groupBy("customer_key", "date_key")
        .agg(F.count_distinct("invoice_key").alias("invoices"), F.sum("net_revenue").alias("nr"))
        .withColumn("invoice_date", date_from_key("date_key"))
    )


def purchase_interval_stats(fact: DataFrame) -> DataFrame:
    days = purchase_days(fact).select("customer_key", "invoice_date")
    w = Window.partitionBy("customer_key").orderBy("invoice_date")
    gaps = days.withColumn("gap", F.datediff("invoice_date", F.lag("invoice_date").over(w))).where(F.col("gap").isNotNull())
    return gaps.groupBy("customer_key").agg(
        F.count(F.lit(1)).alias("gaps"),
        F.min("gap").cast("int").alias("min_gap_days"),
        F.max("gap").cast("int").alias("max_gap_days"),
        F.avg("gap").cast("double").alias("mean_gap_days"),
        F.median("gap").cast("double").alias("median_gap_days"),
    )


def customer_churn_candidates(
    fact: DataFrame, reference_date: dt.date, min_invoices: int = 3, inactive_days: int = 180
) -> DataFrame:
    per = fact.groupBy("customer_key").agg(
        F.count_distinct("invoice_key").alias("invoices"), date_from_key(F.max("date_key")).alias("last_invoice_date")
    )
    since = F.datediff(F.lit(reference_date), F.col("last_invoice_date")).cast("int")
    return (
        per.withColumn("days_since_last", since)
        .where((F.col("invoices") >= min_invoices) & (F.col("days_since_last") >= inactive_days))
        .select("customer_key", "invoices", "last_invoice_date", "days_since_last")
    )


def customer_buying_episodes(fact: DataFrame, max_gap_days: int = 30) -> DataFrame:
    days = purchase_days(fact)
    w = Window.partitionBy("customer_key").orderBy("invoice_date")
    starts = F.when(
        F.lag("invoice_date").over(w).isNull()
        | (F.datediff("invoice_date", F.lag("invoice_date").over(w)) > max_gap_days),
        1,
    ).otherwise(0)
    marked = days.withColumn("__start", starts).withColumn(
        "__episode", F.sum("__start").over(w.rowsBetween(Window.unboundedPreceding, 0))
    )
    return marked.groupBy("customer_key", "__episode").agg(
        F.min("invoice_date").alias("episode_start"),
        F.max("invoice_date").alias("episode_end"),
        F.sum("invoices").cast("long").alias("invoices"),
        F.sum("nr").cast(SUM).alias("net_revenue"),
    ).drop("__episode")


def credit_note_ratio_by_customer(invoices: DataFrame) -> DataFrame:
    per = invoices.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("invoices"), F.count_if(F.col("is_credit_note")).alias("credit_notes")
    )
    return per.withColumn("credit_note_ratio", F.col("credit_notes").cast("double") / F.col("invoices"))


def customer_name_duplicates(customers: DataFrame) -> DataFrame:
    """Pairs of different customers whose normalised names are equal.

    Customers are joined to each other only within one normalised name, so the work is the number
    of pairs reported.
    """
    named = customers.select("customer_id", normalized_name("customer_name").alias("normalized_name"))
    a = named.select(F.col("customer_id").alias("customer_id_a"), "normalized_name")
    b = named.select(F.col("customer_id").alias("customer_id_b"), "normalized_name")
    return (
        a.join(b, "normalized_name")
        .where(F.col("customer_id_a") < F.col("customer_id_b"))
        .select("customer_id_a", "customer_id_b", "normalized_name")
    )


def delivery_method_mix(invoices: DataFrame, methods: DataFrame) -> DataFrame:
    days = F.datediff(F.to_date("confirmed_delivery_time"), F.col("invoice_date"))
    per = (
        invoices.withColumn("invoice_year", F.year("invoice_date").cast("int"))
        .groupBy("delivery_method_id", "invoice_year")
        .agg(F.count(F.lit(1)).alias("invoices"), F.avg(days).cast("double").alias("avg_delivery_days"))
    )
    # Rows per year = delivery methods (a code table), so the year window is bounded.
    share = F.col("invoices").cast("double") / F.sum("invoices").over(Window.partitionBy("invoice_year"))
    names = methods.select("delivery_method_id", "delivery_method_name")
    return per.join(names, "delivery_method_id", "left").select(
        "delivery_method_id", "delivery_method_name", "invoice_year", "invoices", share.alias("share"), "avg_delivery_days"
    )
