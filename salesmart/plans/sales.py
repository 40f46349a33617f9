"""Sales reports over the sales fact.

Reports that group by a customer attribute (country, territory, buying group) first aggregate the
fact per customer and grouping key, then join the customer attributes to that much smaller result
and aggregate again. A head-office customer owning a large share of the lines is thereby collapsed
map-side before any shuffle, and the customer join never sees fact-sized input.

Sums of ``decimal(18,2)`` measures are reported as ``decimal(28,2)``; NULL measures are ignored and
an all-NULL group sums to NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.dates import date_from_key, iso_week, iso_year, year_from_key
from salesmart.operators.joins import bounded_broadcast
from salesmart.storage import materialize
from salesmart.operators.ordering import running_sum

SUM = "decimal(28,2)"


def _sum(c: str, alias: str | None = None):
    return F.sum(c).cast(SUM).alias(alias or c)


def _lines(fact: DataFrame):
    """The number of lines, also of a summary whose rows stand for several."""
    return (F.sum("lines") if "lines" in fact.columns else F.count(F.lit(1))).alias("lines")


def with_year(fact: DataFrame) -> DataFrame:
    return fact.withColumn("invoice_year", year_from_key("date_key"))


def sales_by_country_year(fact: DataFrame, customer_geo: DataFrame) -> DataFrame:
    """Lines, net revenue and net profit per delivery country (NULL its own group) and year."""
    per_customer = (
        with_year(fact)
        .groupBy("customer_key", "invoice_year")
        .agg(_lines(fact), F.sum("net_revenue").alias("nr"), F.sum("net_profit").alias("np"))
    )
    geo = customer_geo.select(F.col("customer_id").alias("customer_key"), F.col("country_name").alias("delivery_country"))
    return (
        per_customer.join(geo, "customer_key", "left")
        .groupBy("delivery_country", "invoice_year")
        .agg(F.sum("lines").cast("long").alias("lines"), _sum("nr", "net_revenue"), _sum("np", "net_profit"))
    )


def sales_by_territory_month(fact: DataFrame, customer_geo: DataFrame) -> DataFrame:
    per_customer = fact.groupBy("customer_key", "month_key").agg(
        F.count_distinct("invoice_key").alias("inv"), F.sum("net_revenue").alias("nr"), F.sum("gross_profit").alias("gp")
    )
    geo = customer_geo.select(F.col("customer_id").alias("customer_key"), "sales_territory")
    return (
        per_customer.join(geo, "customer_key", "left")
        .groupBy("sales_territory", "month_key")
        .agg(
            F.sum("inv").cast("long").alias("invoices"),
            F.count_distinct("customer_key").alias("customers"),
            _sum("nr", "net_revenue"),
            _sum("gp", "gross_profit"),
        )
    )


_LEVELS = {0: "state", 1: "country", 3: "continent", 7: "all"}


def sales_rollup_geography(fact: DataFrame, customer_geo: DataFrame) -> DataFrame:
    """Yearly net revenue at state, country, continent and grand-total level (a ROLLUP)."""
    per_customer = with_year(fact).groupBy("customer_key", "invoice_year").agg(F.sum("net_revenue").alias("nr"))
    geo = customer_geo.select(
        F.col("customer_id").alias("customer_key"), "continent", "country_name", "state_province_name"
    )
    rolled = (
        per_customer.join(geo, "customer_key", "left")
        .rollup("invoice_year", "continent", "country_name", "state_province_name")
        .agg(_sum("nr", "net_revenue"), F.grouping_id().alias("gid"))
        .where(F.col("gid") < 8)
    )
    level = F.lit(None).cast("string")
    for gid, name in _LEVELS.items():
        level = F.when(F.col("gid") == gid, F.lit(name)).otherwise(level)
    return rolled.select("invoice_year", level.alias("level"), "continent", "country_name", "state_province_name", "net_revenue")


def monthly_revenue_pivot(fact: DataFrame) -> DataFrame:
    """One row per year, columns m01..m12 and the year's total."""
    f = with_year(fact).withColumn("m", (F.floor(F.col("date_key") / 100) % 100).cast("int"))
    months = [F.sum(F.when(F.col("m") == m, F.col("net_revenue"))).cast(SUM).alias(f"m{m:02d}") for m in range(1, 13)]
    return f.groupBy("invoice_year").agg(*months, _sum("net_revenue", "total"))


def top_products_by_year(fact: DataFrame, items: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` products by net profit per year; NULL sums rank last, ties to the smaller key.

    ``row_number() <= top`` is planned with a partial per-partition limit before the shuffle, so each
    year's final ranking sees at most ``top`` rows per input partition.
    """
    per = with_year(fact).groupBy("invoice_year", "product_key").agg(_sum("net_profit"))
    w = Window.partitionBy("invoice_year").orderBy(F.col("net_profit").desc_nulls_last(), F.col("product_key").asc())
    ranked = per.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
    names = items.select(F.col("stock_item_id").alias("product_key"), F.col("stock_item_name").alias("product_name"))
    return ranked.join(names, "product_key", "left").select(
        "invoice_year", F.col("rank").cast("int"), "product_key", "product_name", "net_profit"
    )


def salesperson_monthly_ranking(fact: DataFrame, people: DataFrame) -> DataFrame:
    per = fact.groupBy("month_key", "sales_person_key").agg(
        F.count_distinct("invoice_key").alias("invoices"), _sum("net_revenue")
    )
    w = Window.partitionBy("month_key").orderBy(F.col("net_revenue").desc_nulls_last())
    names = people.select(F.col("person_id").alias("sales_person_key"), "full_name")
    return (
        per.withColumn("revenue_rank", F.rank().over(w).cast("int"))
        .join(names, "sales_person_key", "left")
        .select("month_key", "sales_person_key", "full_name", "invoices", "net_revenue", "revenue_rank")
    )


def product_abc_classes(fact: DataFrame) -> DataFrame:
    """Pareto classes: A while the running share before a product is below 80%, B below 95%, else C.

    The running share is a global running sum over products ordered by revenue, computed by
    :func:`salesmart.operators.ordering.running_sum` without a single-partition window.
    """
    # One row per product, read by the running sum and the non-positive branch: computed once.
    per = materialize(fact.groupBy("product_key").agg(_sum("net_revenue")), "abc-products")
    positive = per.where(F.col("net_revenue") > 0)
    ranked = running_sum(
        positive, [F.col("net_revenue").desc(), F.col("product_key").asc()], "net_revenue", "__cum", "__total"
    )
    before = F.col("__cum") - F.col("net_revenue")
    cls = (
        F.when(before * 20 < F.col("__total") * 16, F.lit("A"))
        .when(before * 20 < F.col("__total") * 19, F.lit("B"))
        .otherwise(F.lit("C"))
    )
    pos = ranked.select(
        "product_key",
        "net_revenue",
        (F.col("__cum").cast("double") / F.col("__total").cast("double")).alias("cumulative_share"),
        cls.alias("abc_class"),
    )
    rest = per.where(~(F.col("net_revenue") > 0) | F.col("net_revenue").isNull()).select(
        "product_key", "net_revenue", F.lit(None).cast("double").alias("cumulative_share"), F.lit("C").alias("abc_class")
    )
    return pos.unionByName(rest)


def year_over_year_growth_by_country(fact: DataFrame, customer_geo: DataFrame) -> DataFrame:
    cy = sales_by_country_year(fact, customer_geo).select("delivery_country", "invoice_year", "net_revenue")
    prior = cy.select(
        F.col("delivery_country").alias("p_country"),
        (F.col("invoice_year") + 1).alias("p_year"),
        F.col("net_revenue").alias("prior_net_revenue"),
    )
    joined = cy.join(
        prior,
        F.col("delivery_country").eqNullSafe(F.col("p_country")) & (F.col("invoice_year") == F.col("p_year")),
        "left",
    )
    growth = F.when(
        F.col("prior_net_revenue").isNotNull() & (F.col("prior_net_revenue") != 0) & F.col("net_revenue").isNotNull(),
        (F.col("net_revenue") - F.col("prior_net_revenue")).cast("double") / F.col("prior_net_revenue").cast("double"),
    )
    return joined.select("delivery_country", "invoice_year", "net_revenue", "prior_net_revenue", growth.alias("growth"))


def rolling_28_day_item_revenue(fact: DataFrame, days: int = 28) -> DataFrame:
    """Per product and sale day, net revenue over the trailing ``days`` calendar days.

    The window is partitioned by product and ranges over day numbers, so gaps are calendar days;
    a product has at most one row per day of the time span.
    """
    per_day = fact.groupBy("product_key", "date_key").agg(_sum("net_revenue", "day_net_revenue"))
    per_day = per_day.withColumn("invoice_date", date_from_key("date_key")).withColumn(
        "__day", F.unix_date("invoice_date")
    )
    w = Window.partitionBy("product_key").orderBy("__day").rangeBetween(-(days - 1), 0)
    return per_day.select(
        "product_key", "invoice_date", "day_net_revenue", F.sum("day_net_revenue").over(w).cast(SUM).alias("rolling_28d_net_revenue")
    )


def running_ytd_revenue_by_country(fact: DataFrame, customer_geo: DataFrame) -> DataFrame:
    per_customer = fact.groupBy("customer_key", "date_key").agg(F.sum("net_revenue").alias("nr"))
    geo = customer_geo.select(F.col("customer_id").alias("customer_key"), F.col("country_name").alias("delivery_country"))
    per_day = (
        per_customer.join(geo, "customer_key", "left")
        .groupBy("delivery_country", "date_key")
        .agg(_sum("nr", "day_net_revenue"))
        .withColumn("invoice_date", date_from_key("date_key"))
        .withColumn("__year", year_from_key("date_key"))
    )
    w = Window.partitionBy("delivery_country", "__year").orderBy("date_key").rowsBetween(Window.unboundedPreceding, 0)
    return per_day.select(
        "delivery_country", "invoice_date", "day_net_revenue", F.sum("day_net_revenue").over(w).cast(SUM).alias("ytd_net_revenue")
    )


def weekday_sales_profile(fact: DataFrame) -> DataFrame:
    per = (
        fact.withColumn("day_of_week", F.dayofweek(date_from_key("date_key")).cast("int"))
        .groupBy("day_of_week")
        .agg(F.count_distinct("invoice_key").alias("invoices"), F.count(F.lit(1)).alias("lines"), _sum("net_revenue"))
    )
    return per.withColumn("revenue_per_invoice", F.col("net_revenue").cast("double") / F.col("invoices"))


def with_iso_week(fact: DataFrame) -> DataFrame:
    d = date_from_key("date_key")
    return fact.withColumn("iso_year", iso_year(d)).withColumn("iso_week", iso_week(d))


def sales_by_iso_week(fact: DataFrame) -> DataFrame:
    return (
        with_iso_week(fact)
        .groupBy("iso_year", "iso_week")
        .agg(F.count(F.lit(1)).alias("lines"), F.count_distinct("invoice_key").alias("invoices"), _sum("net_revenue"))
    )


def basket_pair_counts(fact: DataFrame, min_support: int = 20) -> DataFrame:
    """Pairs of products on at least ``min_support`` invoices, with support and lift.

    Apriori pruning: a pair can only reach the support if both products do, so baskets are cut to
    frequent products (a size-checked broadcast of the frequent set) before the self-join on the
    invoice key.
    """
    # Baskets feed the item counts, the basket total and the pair join: computed once.
    baskets = materialize(fact.where(F.col("quantity") > 0).select("invoice_key", "product_key").distinct(), "baskets")
    item_counts = baskets.groupBy("product_key").agg(F.count(F.lit(1)).alias("n"))
    frequent = item_counts.where(F.col("n") >= min_support)
    # A global aggregate is exactly one row; it is joined on a constant key by broadcast.
    total = baskets.agg(F.count_distinct("invoice_key").alias("__baskets")).withColumn("__one", F.lit(1))
    fb = baskets.join(bounded_broadcast(frequent.select("product_key")), "product_key", "inner")
    a = fb.select("invoice_key", F.col("product_key").alias("item_a"))
    b = fb.select("invoice_key", F.col("product_key").alias("item_b"))
    pairs = (
        a.join(b, "invoice_key")
        .where(F.col("item_a") < F.col("item_b"))
        .groupBy("item_a", "item_b")
        .agg(F.count(F.lit(1)).alias("pair_invoices"))
        .where(F.col("pair_invoices") >= min_support)
    )
    na = frequent.select(F.col("product_key").alias("item_a"), F.col("n").alias("item_a_invoices"))
    nb = frequent.select(F.col("product_key").alias("item_b"), F.col("n").alias("item_b_invoices"))
    return (
        pairs.join(na, "item_a")
        .join(nb, "item_b")
        .withColumn("__one", F.lit(1))
        .join(F.broadcast(total), "__one")
        .select(
            "item_a",
            "item_b",
            "pair_invoices",
            "item_a_invoices",
            "item_b_invoices",
            (
                F.col("pair_invoices").cast("double")
                * F.col("__baskets")
                / (F.col("item_a_invoices").cast("double") * F.col("item_b_invoices"))
            ).alias("lift"),
        )
    )


def supplier_revenue_share(fact: DataFrame, items: DataFrame, suppliers: DataFrame) -> DataFrame:
    per_product = fact.groupBy("product_key").agg(F.sum("net_revenue").alias("nr"))
    item_sup = items.select(F.col("stock_item_id").alias("product_key"), "supplier_id")
    per_supplier = (
        per_product.join(item_sup, "product_key", "left").groupBy("supplier_id").agg(_sum("nr", "net_revenue"))
    )
    names = suppliers.select("supplier_id", "supplier_name")
    # One row per supplier: a code table, so the share's total is a window over a bounded frame.
    total = F.sum("net_revenue").over(Window.partitionBy())
    return per_supplier.join(names, "supplier_id", "left").select(
        "supplier_id",
        "supplier_name",
        "net_revenue",
        (F.col("net_revenue").cast("double") / total.cast("double")).alias("revenue_share"),
    )


def supplier_margin_by_month(fact: DataFrame, items: DataFrame, suppliers: DataFrame) -> DataFrame:
    measures = ("net_revenue", "cost_amount", "net_profit")
    per_product = fact.groupBy("product_key", "month_key").agg(*[F.sum(m).alias(m) for m in measures])
    item_sup = items.select(F.col("stock_item_id").alias("product_key"), "supplier_id")
    sums = [F.coalesce(F.sum(m), F.lit(0)).cast("decimal(28,2)").alias(m) for m in measures]
    per_supplier = per_product.join(item_sup, "product_key", "left").groupBy("supplier_id", "month_key").agg(*sums)
    named = per_supplier.join(suppliers.select("supplier_id", "supplier_name"), "supplier_id", "left")
    return named.select("supplier_id", "month_key", "supplier_name", "net_revenue", "cost_amount", F.col("net_profit").alias("margin"))


def promotion_effectiveness(fact: DataFrame, deals: DataFrame) -> DataFrame:
    per = fact.where(F.col("promotion_key").isNotNull()).groupBy("promotion_key").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("invoice_key").alias("invoices"),
        F.count_distinct("customer_key").alias("customers"),
        F.sum("gross_revenue").alias("gr"),
        F.sum("net_profit").alias("np"),
    )
    d = deals.select(F.col("special_deal_id").alias("promotion_key"), "buying_group_id", "start_date", "end_date")
    zero = F.lit(0).cast(SUM)
    return d.join(per, "promotion_key", "left").select(
        "promotion_key",
        "buying_group_id",
        "start_date",
        "end_date",
        F.coalesce("lines", F.lit(0)).cast("long").alias("lines"),
        F.coalesce("invoices", F.lit(0)).cast("long").alias("invoices"),
        F.coalesce("customers", F.lit(0)).cast("long").alias("customers"),
        F.coalesce(F.col("gr").cast(SUM), zero).alias("gross_revenue"),
        F.coalesce(F.col("np").cast(SUM), zero).alias("net_profit"),
    )


def buying_group_sales(fact: DataFrame, customers: DataFrame) -> DataFrame:
    per_customer = (
        with_year(fact)
        .withColumn("quarter", F.quarter(date_from_key("date_key")).cast("int"))
        .groupBy("customer_key", "invoice_year", "quarter")
        .agg(F.sum("net_revenue").alias("nr"))
    )
    groups = customers.select(F.col("customer_id").alias("customer_key"), "buying_group_id")
    return (
        per_customer.join(groups, "customer_key", "left")
        .groupBy("buying_group_id", "invoice_year", "quarter")
        .agg(F.count_distinct("customer_key").alias("customers"), _sum("nr", "net_revenue"))
    )


def approx_distinct_customers_by_country_month(fact: DataFrame, customer_geo: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct buying customers per country and month."""
    per_customer = fact.select("customer_key", "month_key").distinct()
    geo = customer_geo.select(F.col("customer_id").alias("customer_key"), F.col("country_name").alias("delivery_country"))
    return (
        per_customer.join(geo, "customer_key", "left")
        .groupBy("delivery_country", "month_key")
        .agg(F.approx_count_distinct("customer_key", rsd).alias("approx_customers"))
    )


def approx_line_value_quantiles_by_item(fact: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median and 95th percentile of ``gross_revenue`` per product from a mergeable quantile sketch.

    ``percentile_approx`` returns observed values whose rank error is at most ``n / accuracy``.
    """
    q = F.percentile_approx("gross_revenue", [0.5, 0.95], accuracy)
    return (
        fact.where(F.col("quantity") > 0)
        .groupBy("product_key")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("__q"))
        .select(
            "product_key",
            "n",
            F.col("__q")[0].cast("decimal(18,2)").alias("p50"),
            F.col("__q")[1].cast("decimal(18,2)").alias("p95"),
        )
    )


def approx_top_items_by_week(fact: DataFrame, share: float = 0.05) -> DataFrame:
    """Products with at least ``share`` of their ISO week's lines.

    Counts per (week, product) come from a map-side combined aggregation, so they are exact, which
    is within any error bound; week totals are one row per week of the span.
    """
    wk = with_iso_week(fact)
    per = wk.groupBy("iso_year", "iso_week", "product_key").agg(F.count(F.lit(1)).alias("approx_lines"))
    totals = wk.groupBy("iso_year", "iso_week").agg(F.count(F.lit(1)).alias("__week_lines"))
    return (
        per.join(bounded_broadcast(totals), ["iso_year", "iso_week"])
        .where(F.col("approx_lines") >= F.col("__week_lines") * share)
        .select("iso_year", "iso_week", "product_key", "approx_lines")
    )


def sales_by_country_year_as_of(fact: DataFrame, history: DataFrame, geo: DataFrame) -> DataFrame:
    """Like :func:`sales_by_country_year`, with the customer's delivery city as of the invoice date.

    ``history`` is a type-2 customer history (``customer_id``, ``delivery_city_id``, ``valid_from``,
    ``valid_to``). A date before every version takes the earliest version. The fact is first reduced
    to one row per customer and day, so the interval join sees at most one row per customer-day.
    """
    per_day = fact.groupBy("customer_key", "date_key").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("net_revenue").alias("nr"), F.sum("net_profit").alias("np")
    )
    first = Window.partitionBy("customer_id").orderBy("valid_from")
    versions = history.select(
        F.col("customer_id").alias("customer_key"),
        "delivery_city_id",
        F.when(F.row_number().over(first) == 1, F.lit(None).cast("date")).otherwise(F.col("valid_from")).alias("__from"),
        F.col("valid_to").alias("__to"),
    )
    d = date_from_key("date_key")
    matched = per_day.join(
        versions,
        (per_day["customer_key"] == versions["customer_key"])
        & (versions["__from"].isNull() | (versions["__from"] <= d))
        & (versions["__to"].isNull() | (d < versions["__to"])),
        "left",
    ).drop(versions["customer_key"])
    places = geo.select(F.col("city_id").alias("delivery_city_id"), F.col("country_name").alias("delivery_country"))
    return (
        matched.join(places, "delivery_city_id", "left")
        .withColumn("invoice_year", year_from_key("date_key"))
        .groupBy("delivery_country", "invoice_year")
        .agg(F.sum("lines").cast("long").alias("lines"), _sum("nr", "net_revenue"), _sum("np", "net_profit"))
    )
