"""The warehouse dimensions and the calendar.

Each builder takes current-state frames (see :class:`salesmart.plans.state.LakeState`) and returns
the dimension in its contract's column order, stamped with the execution date. Source keys become
dimension keys unchanged; there are no surrogate keys.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions import json_fields
from salesmart.functions.dates import calendar_attributes, date_key, stamp_columns
from salesmart.plans import contracts as C
from salesmart.plans.state import LakeState


def geography(cities: DataFrame, states: DataFrame, countries: DataFrame) -> DataFrame:
    """One row per city with an unbroken city -> state -> country chain; broken cities drop out."""
    st = states.select("state_province_id", "state_province_name", "sales_territory", "country_id")
    co = countries.select("country_id", "country_name", "continent")
    return (
        cities.select("city_id", "city_name", "state_province_id")
        .join(st, "state_province_id", "inner")
        .join(co, "country_id", "inner")
        .select(
            "city_id",
            "city_name",
            "state_province_id",
            "state_province_name",
            "sales_territory",
            "country_id",
            "country_name",
            "continent",
        )
    )


def state_geography(state: LakeState) -> DataFrame:
    return geography(state.current("cities"), state.current("state_provinces"), state.current("countries"))


def customer_geography(customers: DataFrame, geo: DataFrame) -> DataFrame:
    """Customers with their delivery place; all place columns NULL when any link is broken."""
    return customers.join(geo.withColumnRenamed("city_id", "delivery_city_id"), "delivery_city_id", "left")


def dim_customer(customers: DataFrame, geo: DataFrame, execution_date: dt.date) -> DataFrame:
    df = customer_geography(customers, geo).select(
        F.col("customer_id").alias("customer_key"),
        "customer_name",
        "customer_category_id",
        "buying_group_id",
        date_key("account_opened_date").alias("open_date_key"),
        "phone_number",
        "fax_number",
        "website_url",
        F.col("city_name").alias("delivery_city"),
        F.col("state_province_name").alias("delivery_state_province"),
        F.col("country_name").alias("delivery_country"),
    )
    return C.conform(df.withColumns(stamp_columns("execution", execution_date)), C.DIM_CUSTOMER)


def dim_delivery_method(methods: DataFrame, execution_date: dt.date) -> DataFrame:
    df = methods.select(F.col("delivery_method_id").alias("delivery_method_key"), "delivery_method_name")
    return C.conform(df.withColumns(stamp_columns("execution", execution_date)), C.DIM_DELIVERY_METHOD)


def dim_sales_person(people: DataFrame, execution_date: dt.date) -> DataFrame:
    """All people (not only salespeople); 0/1 flags become booleans, NULL stays NULL."""
    df = people.select(
        F.col("person_id").alias("sales_person_key"),
        "full_name",
        "preferred_name",
        "search_name",
        F.col("is_system_user").cast("boolean").alias("is_system_user"),
        F.col("is_employee").cast("boolean").alias("is_employee"),
        F.col("is_salesperson").cast("boolean").alias("is_sales_person"),
        "phone_number",
        "fax_number",
        "email_address",
    )
    return C.conform(df.withColumns(stamp_columns("execution", execution_date)), C.DIM_SALES_PERSON)


def dim_promotion(deals: DataFrame, execution_date: dt.date) -> DataFrame:
    df = deals.select(
        F.col("special_deal_id").alias("promotion_key"),
        F.col("deal_description").alias("promotion_description"),
        "start_date",
        "end_date",
        "discount_amount",
        "discount_percentage",
    )
    return C.conform(df.withColumns(stamp_columns("execution", execution_date)), C.DIM_PROMOTION)


def dim_product(items: DataFrame, suppliers: DataFrame, packages: DataFrame, execution_date: dt.date) -> DataFrame:
    """Current stock items with supplier and unit-package names and parsed custom fields."""
    sup = suppliers.select("supplier_id", "supplier_name")
    pkg = packages.select(F.col("package_type_id").alias("unit_package_id"), "package_type_name")
    df = (
        items.join(sup, "supplier_id", "left")
        .join(pkg, "unit_package_id", "left")
        .select(
            F.col("stock_item_id").alias("product_key"),
            F.col("stock_item_name").alias("product_name"),
            "supplier_name",
            "color_id",
            "package_type_name",
            "brand",
            "size",
            "barcode",
            "tax_rate",
            "unit_price",
            "recommended_retail_price",
            "typical_weight_per_unit",
            json_fields.tags("custom_fields").alias("tags"),
            json_fields.manufacturer("custom_fields").alias("manufacturer"),
        )
    )
    return C.conform(df.withColumns(stamp_columns("execution", execution_date)), C.DIM_PRODUCT)


def dim_date(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive, generated in parallel by ``range``."""
    n = (end - start).days + 1
    days = spark.range(max(n, 0)).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("d"))
    return C.conform(days.select(calendar_attributes("d")), C.DIM_DATE)


def build_dimensions(state: LakeState, execution_date: dt.date) -> dict[str, DataFrame]:
    """The five entity dimensions of a state, by table name."""
    return {
        "dim_customer": dim_customer(state.current("customers"), state_geography(state), execution_date),
        "dim_delivery_method": dim_delivery_method(state.current("delivery_methods"), execution_date),
        "dim_sales_person": dim_sales_person(state.current("people"), execution_date),
        "dim_promotion": dim_promotion(state.current("special_deals"), execution_date),
        "dim_product": dim_product(
            state.current("stock_items"), state.current("suppliers"), state.current("package_types"), execution_date
        ),
    }
