"""Column contracts of the warehouse tables.

A contract is the single definition of a table: its columns and types in order, its key, the
columns that must never be NULL and its partition column. The same contract drives the schema gate
before every write, the CREATE TABLE statements and the NOT NULL audit.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

EXECUTION_STAMPS = "execution_year int, execution_month int, execution_day int"

_SIMPLE_TYPES = {
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "string": T.StringType(),
    "boolean": T.BooleanType(),
    "date": T.DateType(),
    "timestamp_ntz": T.TimestampNTZType(),
    "timestamp": T.TimestampType(),
    "double": T.DoubleType(),
}


def parse_type(text: str) -> T.DataType:
    """Parse the type names used by the contracts: simple types, decimal(p,s) and array<...>."""
    text = text.strip().lower()
    if text in _SIMPLE_TYPES:
        return _SIMPLE_TYPES[text]
    if text.startswith("decimal(") and text.endswith(")"):
        p, s = text[len("decimal(") : -1].split(",")
        return T.DecimalType(int(p), int(s))
    if text.startswith("array<") and text.endswith(">"):
        return T.ArrayType(parse_type(text[len("array<") : -1]))
    raise ValueError(f"unsupported type {text!r}")


def parse_columns(ddl: str) -> T.StructType:
    """``"a bigint, b decimal(18,2)"`` -> StructType (all fields nullable)."""
    fields, depth, start = [], 0, 0
    for i, ch in enumerate(ddl + ","):
        if ch in "(<":
            depth += 1
        elif ch in ")>":
            depth -= 1
        elif ch == "," and depth == 0:
            name, typ = ddl[start:i].strip().split(None, 1)
            fields.append(T.StructField(name, parse_type(typ)))
            start = i + 1
    return T.StructType(fields)


@dataclass(frozen=True)
class Contract:
    name: str
    ddl: str
    key: tuple[str, ...]
    required: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()
    comment: str = ""

    @property
    def schema(self) -> T.StructType:
        return parse_columns(self.ddl)

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()


_FACT_COLUMNS = (
    "invoice_line_key bigint, invoice_key bigint, customer_key bigint, product_key bigint, "
    "delivery_method_key bigint, sales_person_key bigint, promotion_key bigint, date_key int, "
    "quantity int, gross_revenue decimal(18,2), net_unit_price decimal(18,2), "
    "regular_unit_price decimal(18,2), discount_unit_price decimal(18,2), unit_profit decimal(18,4), "
    "unit_cost decimal(18,4), net_revenue decimal(18,2), cost_amount decimal(18,2), "
    "gross_profit decimal(18,2), net_profit decimal(18,2), month_key int"
)

DIM_CUSTOMER = Contract(
    "dim_customer",
    "customer_key bigint, customer_name string, customer_category_id bigint, buying_group_id bigint, "
    "open_date_key int, phone_number string, fax_number string, website_url string, "
    "delivery_city string, delivery_state_province string, delivery_country string, " + EXECUTION_STAMPS,
    key=("customer_key",),
    required=(
        "customer_key",
        "customer_name",
        "open_date_key",
        "delivery_city",
        "delivery_state_province",
        "delivery_country",
        "execution_year",
        "execution_month",
        "execution_day",
    ),
    comment="Current customers with their delivery geography",
)
DIM_DELIVERY_METHOD = Contract(
    "dim_delivery_method",
    "delivery_method_key bigint, delivery_method_name string, " + EXECUTION_STAMPS,
    key=("delivery_method_key",),
    required=("delivery_method_key", "delivery_method_name", "execution_year", "execution_month", "execution_day"),
    comment="Delivery methods",
)
DIM_SALES_PERSON = Contract(
    "dim_sales_person",
    "sales_person_key bigint, full_name string, preferred_name string, search_name string, "
    "is_system_user boolean, is_employee boolean, is_sales_person boolean, phone_number string, "
    "fax_number string, email_address string, " + EXECUTION_STAMPS,
    key=("sales_person_key",),
    required=("sales_person_key", "full_name", "execution_year", "execution_month", "execution_day"),
    comment="All people, with their flags as booleans",
)
DIM_PROMOTION = Contract(
    "dim_promotion",
    "promotion_key bigint, promotion_description string, start_date date, end_date date, "
    "discount_amount decimal(18,2), discount_percentage decimal(18,3), " + EXECUTION_STAMPS,
    key=("promotion_key",),
    required=(
        "promotion_key",
        "promotion_description",
        "start_date",
        "end_date",
        "execution_year",
        "execution_month",
        "execution_day",
    ),
    comment="Special deals",
)
DIM_PRODUCT = Contract(
    "dim_product",
    "product_key bigint, product_name string, supplier_name string, color_id bigint, "
    "package_type_name string, brand string, size string, barcode string, tax_rate decimal(18,3), "
    "unit_price decimal(18,2), recommended_retail_price decimal(18,2), "
    "typical_weight_per_unit decimal(18,3), tags array<string>, manufacturer string, " + EXECUTION_STAMPS,
    key=("product_key",),
    required=(
        "product_key",
        "product_name",
        "tax_rate",
        "unit_price",
        "recommended_retail_price",
        "typical_weight_per_unit",
        "execution_year",
        "execution_month",
        "execution_day",
    ),
    comment="Current stock items with supplier, package and custom fields",
)
DIM_DATE = Contract(
    "dim_date",
    "date_key int, date date, year int, month int, day int, quarter int, day_of_week int, "
    "day_of_month int, day_of_year int, week_of_year int",
    key=("date_key",),
    required=("date_key", "date", "year", "month", "day", "quarter", "day_of_week", "day_of_year", "week_of_year"),
    comment="One row per calendar day",
)
FACT_SALES = Contract(
    "fact_sales",
    _FACT_COLUMNS,
    key=("invoice_line_key",),
    required=(
        "invoice_line_key",
        "invoice_key",
        "customer_key",
        "product_key",
        "delivery_method_key",
        "sales_person_key",
        "date_key",
        "quantity",
        "month_key",
    ),
    partition_by=("month_key",),
    comment="One row per invoice line",
)

DIMENSIONS = (DIM_CUSTOMER, DIM_DELIVERY_METHOD, DIM_SALES_PERSON, DIM_PROMOTION, DIM_PRODUCT)
WAREHOUSE = DIMENSIONS + (DIM_DATE, FACT_SALES)
BY_NAME = {c.name: c for c in WAREHOUSE}

# Expected layout of landed invoice lines (the source columns that feed the fact).
INVOICE_LINES_SOURCE = Contract(
    "invoice_lines",
    "invoice_line_id bigint, invoice_id bigint, stock_item_id bigint, package_type_id bigint, "
    "quantity int, unit_price decimal(18,2), tax_rate decimal(18,3), tax_amount decimal(18,2), "
    "line_profit decimal(18,2), extended_price decimal(18,2)",
    key=("invoice_line_id",),
)


class SchemaMismatch(ValueError):
    """Raised by the schema gate; the message names every missing or mistyped column."""


def conform(df: DataFrame, contract: Contract) -> DataFrame:
    """Select the contract's columns in order, cast to the contract's types."""
    return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in contract.schema.fields])


def schema_report(actual: T.StructType, expected: T.StructType) -> list[tuple]:
    """Per column name in either schema: (name, expected type, actual type, status).

    Names match case-sensitively; order, nullability and metadata are not compared. Status is
    'ok', 'type_mismatch', 'missing' (expected only) or 'extra' (actual only).
    """
    exp = {f.name: f.dataType.simpleString() for f in expected.fields}
    act = {f.name: f.dataType.simpleString() for f in actual.fields}
    rows = []
    for name in list(exp) + [n for n in act if n not in exp]:
        e, a = exp.get(name), act.get(name)
        status = "missing" if a is None else "extra" if e is None else "ok" if a == e else "type_mismatch"
        rows.append((name, e, a, status))
    return rows


REPORT_SCHEMA = "column_name string, expected_type string, actual_type string, status string"


def schema_report_frame(spark: SparkSession, actual: T.StructType, expected: T.StructType) -> DataFrame:
    return spark.createDataFrame(schema_report(actual, expected), REPORT_SCHEMA)


def check_schema(df: DataFrame, contract: Contract, allow_extra: bool = False) -> DataFrame:
    """Gate: return ``df`` unchanged, or raise naming every missing or mistyped column."""
    bad = [r for r in schema_report(df.schema, contract.schema) if r[3] != "ok" and not (allow_extra and r[3] == "extra")]
    if bad:
        detail = "; ".join(f"{n}: {s} (expected {e}, found {a})" for n, e, a, s in bad)
        raise SchemaMismatch(f"{contract.name} does not match its contract: {detail}")
    return df


def create_table_sql(contract: Contract, table: str, location: str) -> str:
    """``CREATE TABLE IF NOT EXISTS`` for a contract, required columns marked NOT NULL."""
    cols = ",\n  ".join(
        f"`{f.name}` {f.dataType.simpleString().upper()}" + (" NOT NULL" if f.name in contract.required else "")
        for f in contract.schema.fields
    )
    parts = f"\nPARTITIONED BY ({', '.join(contract.partition_by)})" if contract.partition_by else ""
    comment = contract.comment.replace("'", "\\'")
    return (
        f"CREATE TABLE IF NOT EXISTS {table} (\n  {cols}\n) USING parquet{parts}\n"
        f"COMMENT '{comment}'\nLOCATION '{location}'"
    )
