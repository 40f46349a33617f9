"""Warehouse tables by name.

:func:`register` points catalog tables at the current versions of a warehouse's tables. It runs after
every refresh, so ``SELECT ... FROM salesmart.fact_sales`` always sees what the last one stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesmart.plans import contracts as C
from salesmart.plans.warehouse import Warehouse
from salesmart.storage import published


def _location(spark: SparkSession, table: str) -> str:
    details = spark.sql(f"DESCRIBE FORMATTED {table}").where("col_name = 'Location'").first()
    return details["data_type"]


def register(warehouse: Warehouse, database: str) -> None:
    """Create the seven warehouse tables in ``database``, if absent, and point them at the stored data.

    An unpartitioned table moves to its new version in one step. The fact keeps its folder between
    appends and only learns its new months; after a compaction, which gives it a new folder, it is
    declared anew. A table that was never loaded is empty.
    """
    spark = warehouse.spark
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for contract in C.WAREHOUSE:
        table, version = f"{database}.{contract.name}", published(spark, warehouse.path(contract.name))
        path = version.path if version else f"{warehouse.path(contract.name)}/unloaded"
        spark.sql(C.create_table_sql(contract, table, path))
        if _location(spark, table).rstrip("/").rpartition("/")[2] != path.rpartition("/")[2]:
            if contract.partition_by:
                spark.sql(f"DROP TABLE {table}")
                spark.sql(C.create_table_sql(contract, table, path))
            else:
                spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
        if contract.partition_by and version:
            spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")
        spark.catalog.refreshTable(table)


def columns(spark: SparkSession, database: str) -> DataFrame:
    """One row per column of the warehouse tables as the catalog reports it, with the contract's NOT NULL
    flags and the number of rows that the table holds by name."""
    rows = []
    for contract in C.WAREHOUSE:
        count = spark.table(f"{database}.{contract.name}").count()
        for col in spark.catalog.listColumns(f"{database}.{contract.name}"):
            rows.append((contract.name, col.name, col.dataType, col.name in contract.required, bool(col.isPartition), count))
    return spark.createDataFrame(
        rows,
        "table_name string, column_name string, data_type string, required boolean, is_partition boolean, row_count bigint",
    )
