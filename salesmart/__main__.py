"""Run a report, or one half of the nightly load, from the command line.

    python -m salesmart sales_by_country_year --lake /data/lake --out /data/reports/by_country
    spark-submit --py-files salesmart.zip salesmart/__main__.py sales_by_country_year --lake ... --out ...

    python -m salesmart land --source /exports/tonight --lake /data/lake --date 2024-01-01
    python -m salesmart refresh --lake /data/lake --warehouse /data/warehouse --date 2024-01-01

``land`` writes the source's tables as the lake's partition ``--date``: code tables whole, growing tables
from a week before their latest stored edit. ``--source`` is a folder of Parquet datasets, ``catalog:`` with
the name of a catalog database, or a ``jdbc:`` address with ``--option driver=...``.

``refresh`` brings the warehouse and its sales summary up to everything landed by ``--date``, and declares
its tables in ``--database``. The first run fills an empty warehouse; later ones add what has landed since
the last finished run, so a missed or stopped night is made up by the next. Repeating a date adds nothing.

``--list`` prints the available reports. Those that take a warehouse read its stored summary when
``--warehouse`` is given. The session comes from ``spark-submit`` (or a local one); jobs that stage data
need ``spark.checkpoint.dir`` set on it.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect

from pyspark.sql import SparkSession

from salesmart import entrypoints
from salesmart.plans import warehouse as wh
from salesmart.plans.catalog import register
from salesmart.plans.history import refresh_history
from salesmart.plans.summary import refresh_summary
from salesmart.sources.ingest import land_all, nightly_specs, source_tables
from salesmart.sources.lake import Lake


def jobs() -> dict:
    return {
        name: fn
        for name, fn in inspect.getmembers(entrypoints, inspect.isfunction)
        if fn.__module__ == entrypoints.__name__
        and not name.startswith("_")
        and list(inspect.signature(fn).parameters)[:2] == ["spark", "lake_dir"]
    }


def land_night(spark: SparkSession, args: argparse.Namespace) -> None:
    options = dict(pair.split("=", 1) for pair in args.option)
    land_all(spark, source_tables(spark, args.source, options), args.lake, nightly_specs(), args.date)


def refresh_night(spark: SparkSession, args: argparse.Namespace) -> None:
    lake = Lake(spark, args.lake, layout=args.layout)
    warehouse = wh.Warehouse(spark, args.warehouse)
    wh.refresh(lake, warehouse, args.date, args.execution_date or dt.date.today())
    refresh_summary(lake, warehouse, args.date)
    refresh_history(lake, warehouse, args.date, "customers", entrypoints.CUSTOMER_TRACKED)
    register(warehouse, args.database)


NIGHTLY = {"land": (land_night, ("source", "lake", "date")), "refresh": (refresh_night, ("lake", "warehouse", "date"))}


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="salesmart", description="Run a salesmart report or nightly load.")
    parser.add_argument("job", nargs="?", help="report name, land or refresh")
    parser.add_argument("--lake", help="lake root folder")
    parser.add_argument("--out", help="reports: folder to write the result to (Parquet, overwritten)")
    parser.add_argument("--warehouse", help="folder of the lasting warehouse")
    parser.add_argument("--date", type=dt.date.fromisoformat, help="land, refresh: landing date (YYYY-MM-DD)")
    parser.add_argument("--execution-date", type=dt.date.fromisoformat, help="refresh: stamp of the dimensions (default: today)")
    parser.add_argument("--source", help="land: folder of Parquet datasets, catalog:DATABASE, or a jdbc: address")
    parser.add_argument("--option", action="append", default=[], help="land: connection option name=value, repeatable")
    parser.add_argument("--database", default="salesmart", help="refresh: catalog database of the warehouse tables")
    parser.add_argument("--layout", default="{root}/{table}", help="refresh: where the lake keeps a table")
    parser.add_argument("--list", action="store_true", help="list the reports and exit")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        for name, fn in sorted(available.items()):
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0] if fn.__doc__ else ''}")
        return
    if args.job in NIGHTLY:
        run, needed = NIGHTLY[args.job]
        if not all(getattr(args, name) for name in needed):
            parser.error(f"{args.job} needs " + ", ".join(f"--{name}" for name in needed))
        run(SparkSession.builder.appName(f"salesmart-{args.job}").getOrCreate(), args)
        return
    if args.job not in available or not args.lake or not args.out:
        parser.error("give a known report, --lake and --out")
    report = available[args.job]
    stored = {"warehouse": args.warehouse} if args.warehouse and "warehouse" in inspect.signature(report).parameters else {}
    spark = SparkSession.builder.appName(f"salesmart-{args.job}").getOrCreate()
    report(spark, args.lake, **stored).write.mode("overwrite").parquet(args.out)


if __name__ == "__main__":
    main()
