"""Runnable jobs: each function takes a SparkSession and the lake root folder and returns the
job's result as a DataFrame.

Parameters that a scheduler would pass (run dates, execution dates, thresholds) are keyword
arguments with the defaults of the standard reports. Reports that only add up sales per customer, product
and month take the folder of a lasting ``warehouse`` and then read its stored summary, not the lines.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.operators import merge
from salesmart.operators.current import current_state
from salesmart.operators.joins import hot_keys, rows_near_keys
from salesmart.plans import catalog
from salesmart.plans import contracts as C
from salesmart.plans import customers as cust
from salesmart.plans import dimensions as dims
from salesmart.plans import quality, receivables, sales
from salesmart.plans import warehouse as wh
from salesmart.plans.facts import build_fact_sales, orphan_lines, sales_rows
from salesmart.plans.history import refresh_history
from salesmart.plans.state import LakeState
from salesmart.plans.summary import SUMMARY, as_sales, refresh_summary
from salesmart.sources.lake import LANDING_COLUMNS, TABLE_KEYS, Lake, landed_after, landed_by, landing_date
from salesmart.storage import new_work_dir, publish, write_table

EXECUTION_DATE = dt.date(2025, 1, 10)
CALENDAR_START = dt.date(1750, 1, 1)
#: The day for which money owed is reported.
BALANCE_DATE = dt.date(2024, 12, 31)


def _state(spark: SparkSession, lake_dir: str, as_of: dt.date | None = None) -> LakeState:
    return LakeState(Lake(spark, lake_dir), as_of)


def _sold(st: LakeState, warehouse: str | None = None) -> DataFrame:
    """What was sold, for reports that use no promotion or list price: the stored summary of ``warehouse``
    (customer, product and month), or the current lines joined with their invoices."""
    if warehouse is None:
        return sales_rows(st.current("invoice_lines"), st.current("invoices"))
    stored = wh.Warehouse(st.spark, warehouse).read(SUMMARY)
    if stored is None:
        raise ValueError(f"{warehouse} holds no sales summary yet")
    return as_sales(stored)


def _sold_and_geo(spark, lake_dir, warehouse=None):
    st = _state(spark, lake_dir)
    geo = dims.customer_geography(st.current("customers"), dims.state_geography(st))
    return st, _sold(st, warehouse), geo


# --- star schema -----------------------------------------------------------------------------


def _stored(spark: SparkSession, table: str, rows: DataFrame) -> DataFrame:
    """Write ``rows`` through the warehouse sink of ``table`` into a new warehouse; read it back.

    The sink checks the schema against the contract, merges dimensions by key and appends the fact
    (partitioned by month, skipping stored keys).
    """
    warehouse = wh.Warehouse(spark, new_work_dir(spark, "warehouse"))
    if table == C.FACT_SALES.name:
        warehouse.append_fact(rows)
    else:
        warehouse.merge_dimension(rows, C.BY_NAME[table])
    return warehouse.read_or_empty(table)


def fact_sales(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The sales fact over the current state of the whole lake (promotions matched by date),
    written partitioned by month through the fact sink and read back."""
    return _stored(spark, "fact_sales", build_fact_sales(_state(spark, lake_dir)))


def fact_sales_group_match(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The sales fact with every deal of the customer's buying group, ignoring dates."""
    return build_fact_sales(_state(spark, lake_dir), match="group")


def dim_customer(spark: SparkSession, lake_dir: str, execution_date: dt.date = EXECUTION_DATE) -> DataFrame:
    """The customer dimension: current customers with their delivery geography."""
    st = _state(spark, lake_dir)
    return _stored(spark, "dim_customer", dims.dim_customer(st.current("customers"), dims.state_geography(st), execution_date))


def dim_delivery_method(spark: SparkSession, lake_dir: str, execution_date: dt.date = EXECUTION_DATE) -> DataFrame:
    """The delivery-method dimension, stamped with the execution date."""
    return _stored(spark, "dim_delivery_method", dims.dim_delivery_method(_state(spark, lake_dir).current("delivery_methods"), execution_date))


def dim_sales_person(spark: SparkSession, lake_dir: str, execution_date: dt.date = EXECUTION_DATE) -> DataFrame:
    """The salesperson dimension from all people, flags as booleans."""
    return _stored(spark, "dim_sales_person", dims.dim_sales_person(_state(spark, lake_dir).current("people"), execution_date))


def dim_promotion(spark: SparkSession, lake_dir: str, execution_date: dt.date = EXECUTION_DATE) -> DataFrame:
    """The promotion dimension from the special deals."""
    return _stored(spark, "dim_promotion", dims.dim_promotion(_state(spark, lake_dir).current("special_deals"), execution_date))


def dim_product(spark: SparkSession, lake_dir: str, execution_date: dt.date = EXECUTION_DATE) -> DataFrame:
    """The product dimension: current items with supplier, package and parsed custom fields."""
    st = _state(spark, lake_dir)
    built = dims.dim_product(st.current("stock_items"), st.current("suppliers"), st.current("package_types"), execution_date)
    return _stored(spark, "dim_product", built)


def dim_date(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The calendar dimension from 1750 to the end of the last year with an invoice or a new account,
    so that every date key of the warehouse finds its day."""
    lake = Lake(spark, lake_dir)
    invoiced = lake.table("invoices").agg(F.max("invoice_date").alias("day"))
    opened = lake.table("customers").agg(F.max("account_opened_date").alias("day"))
    last = invoiced.union(opened).agg(F.max("day")).first()[0] or EXECUTION_DATE
    return dims.dim_date(spark, CALENDAR_START, dt.date(last.year, 12, 31))


def geography_flatten(spark: SparkSession, lake_dir: str) -> DataFrame:
    """One row per city with an unbroken city -> state -> country chain."""
    return dims.state_geography(_state(spark, lake_dir))


# --- sales reports -----------------------------------------------------------------------------


def sales_by_country_year(spark: SparkSession, lake_dir: str, warehouse: str | None = None) -> DataFrame:
    """Net revenue and net profit by customer delivery country and invoice year."""
    _, fact, geo = _sold_and_geo(spark, lake_dir, warehouse)
    return sales.sales_by_country_year(fact, geo)


def sales_by_territory_month(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Invoices, customers, net revenue and gross profit per sales territory and month."""
    _, fact, geo = _sold_and_geo(spark, lake_dir)
    return sales.sales_by_territory_month(fact, geo)


def sales_rollup_geography(spark: SparkSession, lake_dir: str, warehouse: str | None = None) -> DataFrame:
    """Yearly net revenue at state, country, continent and grand-total level."""
    _, fact, geo = _sold_and_geo(spark, lake_dir, warehouse)
    return sales.sales_rollup_geography(fact, geo)


def monthly_revenue_pivot(spark: SparkSession, lake_dir: str, warehouse: str | None = None) -> DataFrame:
    """Net revenue per year with one column per calendar month and the year's total."""
    return sales.monthly_revenue_pivot(_sold(_state(spark, lake_dir), warehouse))


def top_products_by_year(spark: SparkSession, lake_dir: str, warehouse: str | None = None) -> DataFrame:
    """The ten products with the highest net profit in each invoice year."""
    st = _state(spark, lake_dir)
    return sales.top_products_by_year(_sold(st, warehouse), st.current("stock_items"))


def salesperson_monthly_ranking(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Monthly invoices, net revenue and revenue rank of every salesperson on the fact."""
    st = _state(spark, lake_dir)
    return sales.salesperson_monthly_ranking(_sold(st), st.current("people"))


def product_abc_classes(spark: SparkSession, lake_dir: str, warehouse: str | None = None) -> DataFrame:
    """Pareto (A/B/C) classes of products by their share of net revenue."""
    return sales.product_abc_classes(_sold(_state(spark, lake_dir), warehouse))


def year_over_year_growth_by_country(spark: SparkSession, lake_dir: str, warehouse: str | None = None) -> DataFrame:
    """Yearly net revenue per delivery country with the prior year and the growth rate."""
    _, fact, geo = _sold_and_geo(spark, lake_dir, warehouse)
    return sales.year_over_year_growth_by_country(fact, geo)


def rolling_28_day_item_revenue(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Per product and sale day, net revenue over the trailing 28 calendar days."""
    return sales.rolling_28_day_item_revenue(_sold(_state(spark, lake_dir)))


def running_ytd_revenue_by_country(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Daily and year-to-date net revenue per delivery country."""
    _, fact, geo = _sold_and_geo(spark, lake_dir)
    return sales.running_ytd_revenue_by_country(fact, geo)


def weekday_sales_profile(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Invoices, lines and net revenue by day of the week (Sunday = 1)."""
    return sales.weekday_sales_profile(_sold(_state(spark, lake_dir)))


def sales_by_iso_week(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Lines, invoices and net revenue per ISO 8601 week."""
    return sales.sales_by_iso_week(_sold(_state(spark, lake_dir)))


def basket_pair_counts(spark: SparkSession, lake_dir: str, min_support: int = 20) -> DataFrame:
    """Pairs of products bought on the same invoice at least ``min_support`` times, with lift."""
    return sales.basket_pair_counts(_sold(_state(spark, lake_dir)), min_support)


def supplier_revenue_share(spark: SparkSession, lake_dir: str, warehouse: str | None = None) -> DataFrame:
    """Net revenue and share of the total per supplier of the products sold."""
    st = _state(spark, lake_dir)
    return sales.supplier_revenue_share(_sold(st, warehouse), st.current("stock_items"), st.current("suppliers"))


def supplier_margin_by_month(spark: SparkSession, lake_dir: str, warehouse: str | None = None) -> DataFrame:
    """Monthly net revenue, cost and margin per supplier of the products sold."""
    st = _state(spark, lake_dir)
    return sales.supplier_margin_by_month(_sold(st, warehouse), st.current("stock_items"), st.current("suppliers"))


def _open_invoices(st: LakeState) -> DataFrame:
    payments = current_state(st.rows("customer_payments"), "payment_id")
    return receivables.open_invoices(st.current("invoices"), st.current("invoice_lines"), payments)


def customer_credit_exposure(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Per customer, unpaid invoice value against the credit limit, and days on credit hold."""
    st = _state(spark, lake_dir)
    return receivables.credit_exposure(_open_invoices(st), st.current("customers"), st.rows("customers"), BALANCE_DATE)


def receivables_aging(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Unpaid invoice value per paying customer, split by how long it is overdue."""
    st = _state(spark, lake_dir)
    return receivables.aging(_open_invoices(st), st.current("customers"), BALANCE_DATE)


def promotion_effectiveness(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Per special deal: lines, invoices, customers, revenue and profit attributed by date."""
    st = _state(spark, lake_dir)
    return sales.promotion_effectiveness(build_fact_sales(st), st.current("special_deals"))


def buying_group_sales(spark: SparkSession, lake_dir: str, warehouse: str | None = None) -> DataFrame:
    """Quarterly customers and net revenue per buying group."""
    st = _state(spark, lake_dir)
    return sales.buying_group_sales(_sold(st, warehouse), st.current("customers"))


def approx_distinct_customers_by_country_month(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Estimated distinct buying customers per delivery country and month (HyperLogLog++)."""
    _, fact, geo = _sold_and_geo(spark, lake_dir)
    return sales.approx_distinct_customers_by_country_month(fact, geo)


def approx_line_value_quantiles_by_item(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Estimated median and 95th percentile of line value per product."""
    return sales.approx_line_value_quantiles_by_item(_sold(_state(spark, lake_dir)))


def approx_top_items_by_week(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Products with at least 5% of their ISO week's invoice lines."""
    return sales.approx_top_items_by_week(_sold(_state(spark, lake_dir)))


# --- customer reports ------------------------------------------------------------------------


def customer_lifetime_summary(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Per customer: first and last invoice, invoices, lines, revenue, profit and active months."""
    return cust.customer_lifetime_summary(_sold(_state(spark, lake_dir)))


def customer_rfm_segments(spark: SparkSession, lake_dir: str, reference_date: dt.date = dt.date(2025, 1, 1)) -> DataFrame:
    """Recency, frequency and monetary scores 1-5 and the combined segment of every customer."""
    return cust.customer_rfm_segments(_sold(_state(spark, lake_dir)), reference_date)


def cohort_retention(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Customers active in each month after their first purchase month, per cohort."""
    return cust.cohort_retention(_sold(_state(spark, lake_dir)))


def purchase_interval_stats(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Per customer, statistics of the days between consecutive purchase dates."""
    return cust.purchase_interval_stats(_sold(_state(spark, lake_dir)))


def customer_churn_candidates(
    spark: SparkSession, lake_dir: str, reference_date: dt.date = dt.date(2024, 12, 31)
) -> DataFrame:
    """Customers with at least three invoices and none in the last 180 days."""
    return cust.customer_churn_candidates(_sold(_state(spark, lake_dir)), reference_date)


def customer_buying_episodes(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Each customer's purchases split into episodes separated by gaps over 30 days."""
    return cust.customer_buying_episodes(_sold(_state(spark, lake_dir)))


def credit_note_ratio_by_customer(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Per customer, the number and share of current invoices that are credit notes."""
    return cust.credit_note_ratio_by_customer(_state(spark, lake_dir).current("invoices"))


def delivery_method_mix(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Yearly share of invoices per delivery method and average days to confirmed delivery."""
    st = _state(spark, lake_dir)
    return cust.delivery_method_mix(st.current("invoices"), st.current("delivery_methods"))


def customer_name_duplicates(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Pairs of customers whose names match after NFKC, case folding and space collapsing."""
    return cust.customer_name_duplicates(_state(spark, lake_dir).current("customers"))


# --- lake scans and data-quality audits ---------------------------------------------------------


def lake_batch_scan(spark: SparkSession, lake_dir: str, day: dt.date = dt.date(2023, 6, 30)) -> DataFrame:
    """Every invoices row landed on ``day``, duplicates kept; only that batch is read."""
    return Lake(spark, lake_dir).batch("invoices", day)


def lake_current_state(spark: SparkSession, lake_dir: str, day: dt.date = dt.date(2024, 6, 30)) -> DataFrame:
    """The newest version of each customer among rows landed on or before ``day``."""
    return _state(spark, lake_dir, day).current("customers")


def lake_high_water_marks(spark: SparkSession, lake_dir: str, day: dt.date = dt.date(2024, 1, 1)) -> DataFrame:
    """Id and edit-date high-water marks of the growing tables before a run date."""
    return quality.lake_high_water_marks(Lake(spark, lake_dir), day)


def lake_partition_inventory(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Rows, distinct keys and edit-time range of every landing batch of every table."""
    return quality.lake_partition_inventory(Lake(spark, lake_dir))


def late_arrivals_report(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Per table and batch, rows landed after the edit-date mark had passed them."""
    return quality.late_arrivals_report(Lake(spark, lake_dir))


def duplicate_landing_report(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Per growing table: exact duplicates, re-landed copies and keys with several versions."""
    return quality.duplicate_landing_report(Lake(spark, lake_dir))


def referential_integrity_audit(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Child rows and values whose foreign key matches no parent row, per relation."""
    return quality.referential_integrity_audit(Lake(spark, lake_dir))


def dedupe_invoice_lines(spark: SparkSession, lake_dir: str) -> DataFrame:
    """One row per line version, the earliest-landed copy."""
    return quality.line_versions(Lake(spark, lake_dir).table("invoice_lines"))


def tax_amount_audit(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Line versions whose tax amount or extended price disagree with price, quantity and rate."""
    return quality.tax_amount_audit(Lake(spark, lake_dir).table("invoice_lines"))


def margin_exceptions(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Current lines sold below cost or above the item's recommended retail price."""
    st = _state(spark, lake_dir)
    hot = hot_keys(st.rows("invoice_lines").select("stock_item_id"), "stock_item_id")
    return quality.margin_exceptions(st.current("invoice_lines"), st.current("stock_items"), hot)


def product_custom_fields(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Country of manufacture, tag list and parse status of current stock items' JSON fields."""
    return quality.product_custom_fields(_state(spark, lake_dir).current("stock_items"))


def deal_overlap_report(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Pairs of deals of one buying group whose date windows overlap."""
    return quality.deal_overlap_report(_state(spark, lake_dir).current("special_deals"))


def not_null_audit(spark: SparkSession, lake_dir: str) -> DataFrame:
    """NULL counts in the customer dimension's required columns."""
    return quality.not_null_audit(dim_customer(spark, lake_dir), C.DIM_CUSTOMER)


def schema_contract_check(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The landed invoice lines' schema against the columns the sales fact expects."""
    return quality.schema_contract_check(spark, Lake(spark, lake_dir).table("invoice_lines"), C.INVOICE_LINES_SOURCE)


def fact_orphan_lines(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Current lines whose invoice exists in no version, written to a quarantine table."""
    lake = Lake(spark, lake_dir)
    st = LakeState(lake)
    orphans = orphan_lines(st.current("invoice_lines"), lake.table("invoices")).select(
        "invoice_line_id", "invoice_id", "stock_item_id", "quantity", "extended_price", landing_date().alias("landing_date")
    )
    target = new_work_dir(spark, "quarantine") + "/orphan_invoice_lines"
    write_table(orphans, target)
    return spark.read.parquet(target)


# --- keyed merges and history -------------------------------------------------------------------

CUSTOMER_SCD1_COLUMNS = ["customer_id", "customer_name", "buying_group_id", "delivery_city_id", "credit_limit", "last_edited_when"]


def _customer_batches(spark, lake_dir, d1: dt.date, d2: dt.date):
    rows = Lake(spark, lake_dir).table("customers")
    target = current_state(rows, "customer_id", as_of=d1)
    incoming = current_state(rows.where(landed_after(d1) & landed_by(d2)), "customer_id")
    return target, incoming


def classify_changes(
    spark: SparkSession, lake_dir: str, d1: dt.date = dt.date(2023, 1, 1), d2: dt.date = dt.date(2023, 6, 30)
) -> DataFrame:
    """INSERT / UPDATE / UNCHANGED per customer key of merging the D2 batch into the D1 state."""
    target, incoming = _customer_batches(spark, lake_dir, d1, d2)
    compare = [c for c in target.columns if c not in ("customer_id", "last_edited_when", *LANDING_COLUMNS)]
    return merge.classify_changes(target, incoming, "customer_id", compare)


def scd1_upsert_customers(
    spark: SparkSession, lake_dir: str, d1: dt.date = dt.date(2023, 1, 1), d2: dt.date = dt.date(2023, 6, 30)
) -> DataFrame:
    """Type-1 upsert of the customers landed in (d1, d2] into a stored table holding the d1 state.

    The merge result becomes the table's next version, which is read back.
    """
    target, incoming = _customer_batches(spark, lake_dir, d1, d2)

    def project(df):
        return df.select(*CUSTOMER_SCD1_COLUMNS, landing_date().alias("landed_on"))

    store = new_work_dir(spark, "scd1") + "/customers"
    stored = publish(project(target), store, tag=str(d1))
    return publish(merge.upsert(stored, project(incoming), "customer_id"), store, tag=str(d2))


CUSTOMER_TRACKED = [
    "customer_name",
    "bill_to_customer_id",
    "customer_category_id",
    "buying_group_id",
    "delivery_method_id",
    "delivery_city_id",
    "credit_limit",
    "account_opened_date",
    "standard_discount_percentage",
    "is_on_credit_hold",
    "payment_days",
    "phone_number",
    "fax_number",
    "website_url",
    "delivery_postal_code",
]
PRODUCT_TRACKED = ["stock_item_name", "supplier_id", "unit_price", "recommended_retail_price"]


def customer_history(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Type-2 history of all customers (every tracked column), as a DataFrame."""
    return merge.scd2_history(Lake(spark, lake_dir).table("customers"), "customer_id", CUSTOMER_TRACKED)


def scd2_customer_history(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Type-2 customer history, written to its history table and read back."""
    target = new_work_dir(spark, "history") + "/customer_history"
    return publish(customer_history(spark, lake_dir), target)


def customer_history_refresh(spark: SparkSession, lake_dir: str, nights: int = 7) -> DataFrame:
    """Type-2 customer history in a stored table: one load of all but the last landing dates, then one batch
    for each of those ``nights``. Equal to the history rebuilt from all rows."""
    lake = Lake(spark, lake_dir)
    warehouse = wh.Warehouse(spark, new_work_dir(spark, "warehouse"))
    for day in wh.landing_dates(lake, ["customers"])[-nights - 1 :] or [EXECUTION_DATE]:
        history = refresh_history(lake, warehouse, day, "customers", CUSTOMER_TRACKED)
    return history


def scd2_product_history(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Type-2 price and name history of stock items with validity intervals."""
    return merge.scd2_history(Lake(spark, lake_dir).table("stock_items"), "stock_item_id", PRODUCT_TRACKED)


def sales_by_customer_city_as_of(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Revenue by delivery country and year with each customer's address as of the invoice date."""
    st, fact, _ = _sold_and_geo(spark, lake_dir)
    history = merge.scd2_history(st.rows("customers"), "customer_id", CUSTOMER_TRACKED)
    return sales.sales_by_country_year_as_of(fact, history, dims.state_geography(st))


# --- warehouse ----------------------------------------------------------------------------------

WAREHOUSE_TABLES = list(wh.LOADED)


def warehouse_ddl(spark: SparkSession, lake_dir: str, execution_date: dt.date = EXECUTION_DATE) -> DataFrame:
    """Load everything landed into a new warehouse, declare its seven tables in a new catalog database,
    and list their columns with the rows found by name."""
    lake = Lake(spark, lake_dir)
    warehouse = wh.Warehouse(spark, new_work_dir(spark, "warehouse"))
    days = wh.landing_dates(lake, ["customers", "invoices", "invoice_lines"])
    wh.refresh(lake, warehouse, days[-1] if days else execution_date, execution_date)
    wh.load_calendar(warehouse, dt.date(days[0].year, 1, 1) if days else execution_date, execution_date)
    database = "salesmart_" + warehouse.root.rsplit("-", 1)[-1]
    catalog.register(warehouse, database)
    return catalog.columns(spark, database)


def warehouse_refresh_one_day(
    spark: SparkSession, lake_dir: str, day: dt.date = dt.date(2023, 12, 31), execution_date: dt.date = EXECUTION_DATE
) -> DataFrame:
    """Full refresh of an empty warehouse from the lake as of ``day``; row counts read back."""
    warehouse = wh.Warehouse(spark, new_work_dir(spark, "warehouse"))
    wh.refresh(Lake(spark, lake_dir), warehouse, day, execution_date)
    return warehouse.row_counts(WAREHOUSE_TABLES)


def warehouse_two_runs(
    spark: SparkSession,
    lake_dir: str,
    d1: dt.date = dt.date(2023, 12, 31),
    d2: dt.date = dt.date(2024, 1, 1),
    execution_date: dt.date = EXECUTION_DATE,
) -> DataFrame:
    """A full refresh for d1, an incremental one for d2 and a rerun of d2; the fact read back."""
    lake = Lake(spark, lake_dir)
    warehouse = wh.Warehouse(spark, new_work_dir(spark, "warehouse"))
    for day in (d1, d2, d2):
        wh.refresh(lake, warehouse, day, execution_date)
    return warehouse.read_or_empty(C.FACT_SALES.name)


def fact_append_idempotent(
    spark: SparkSession, lake_dir: str, d1: dt.date = dt.date(2023, 3, 1), d2: dt.date = dt.date(2023, 3, 2)
) -> DataFrame:
    """Daily fact appends for d1, d2 and d2 again into an empty fact; the fact read back."""
    lake = Lake(spark, lake_dir)
    warehouse = wh.Warehouse(spark, new_work_dir(spark, "warehouse"))
    for day in (d1, d2, d2):
        state = LakeState(lake, day)
        warehouse.append_fact(wh.fact_for_lines(state, wh.driving_lines(lake, state, day), after=day - dt.timedelta(days=1)))
    return warehouse.read_or_empty(C.FACT_SALES.name)


def warehouse_backfill_all_days(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The append-only fact after a daily refresh for every landing date, computed in one pass."""
    return wh.backfill_fact(Lake(spark, lake_dir))


def _last_landing(lake: Lake) -> dt.date:
    """The latest landing date of any warehouse source."""
    return max(wh.landing_dates(lake, list(TABLE_KEYS)), default=EXECUTION_DATE)


CATCH_UP_DATES = (dt.date(2023, 12, 31), dt.date(2024, 6, 30))


def sales_summary_refresh(spark: SparkSession, lake_dir: str, dates: tuple = CATCH_UP_DATES) -> DataFrame:
    """The stored sales summary by customer, product and month after refreshes for ``dates``, the latest
    landing date and that date again."""
    lake = Lake(spark, lake_dir)
    warehouse = wh.Warehouse(spark, new_work_dir(spark, "warehouse"))
    last = _last_landing(lake)
    for day in (*dates, last, last):
        stored = refresh_summary(lake, warehouse, day)
    return stored.select("customer_key", "product_key", "month_key", "lines", "quantity", "gross_revenue", "net_revenue", "net_profit")


def warehouse_refresh_sequence(
    spark: SparkSession, lake_dir: str, first: dt.date = dt.date(2023, 12, 31), last: dt.date = dt.date(2024, 1, 31)
) -> DataFrame:
    """The five dimensions after one refresh per day from ``first`` to ``last`` and a repeated one, each
    merged by key into what the day before left; one row per table and key."""
    lake = Lake(spark, lake_dir)
    warehouse = wh.Warehouse(spark, new_work_dir(spark, "warehouse"))
    for number in [*range((last - first).days + 1), (last - first).days]:
        day = first + dt.timedelta(days=number)
        wh.refresh(lake, warehouse, day, day, tables=[c.name for c in C.DIMENSIONS])
    names = ("customer_name", "delivery_method_name", "full_name", "promotion_description", "product_name")
    rows = []
    for contract, name in zip(C.DIMENSIONS, names):
        stored = warehouse.read_or_empty(contract.name)
        optional = {"delivery_city": "string", "unit_price": "decimal(18,2)"}
        shown = [(F.col(c) if c in stored.columns else F.lit(None)).cast(t).alias(c) for c, t in optional.items()]
        executed = F.make_date("execution_year", "execution_month", "execution_day").alias("executed_on")
        key = F.col(contract.key[0]).cast("long").alias("row_key")
        rows.append(stored.select(F.lit(contract.name).alias("table_name"), key, F.col(name).alias("name"), *shown, executed))
    return reduce(DataFrame.unionByName, rows)


def fact_corrections(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Rows of the append-only fact that the source has corrected since they were loaded.

    Both sides are built for the lines that can differ at all.
    """
    lake = Lake(spark, lake_dir)
    state, keys = LakeState(lake), wh.correctable_lines(lake)
    lines = rows_near_keys(state.rows("invoice_lines"), keys, "invoice_line_id")
    invoices = rows_near_keys(state.rows("invoices"), lines.select("invoice_id"), "invoice_id")
    current = sales_rows(current_state(lines, "invoice_line_id"), current_state(invoices, "invoice_id"))
    return quality.fact_corrections(wh.backfill_fact(lake, keys=keys), current)
