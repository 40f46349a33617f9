"""Attribution of special deals to invoices.

Two rules:

* ``date``  -- the deal of the customer's buying group whose ``[start_date, end_date]`` contains
  the invoice date; the latest ``start_date`` wins, then the highest deal id. At most one deal per
  invoice.
* ``group`` -- every deal of the customer's buying group, ignoring dates (one row per deal; an
  invoice without any deal keeps one row with a NULL promotion).

The date rule looks its deal up in a calendar of winners: one row per buying group and day, worked out
once from the deals. The calendar's size depends on the groups and the days with invoices, not on the
number of deals, and an invoice finds its deal by one equality join at any number of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def deal_calendar(deals: DataFrame, dates: DataFrame, group_col: str = "buying_group_id", date_col: str = "invoice_date") -> DataFrame:
    """``group_col, date_col, __deals``: the winning deal of each group and day between the first and the
    last of ``dates`` (one column).

    ``__deals`` is an array of ``(start_date, special_deal_id, __landed)``. With a ``__landed`` date on the
    deals it holds every deal that was the winner from its landing on, until a better one landed; without
    one it holds the winner alone.
    """
    span = dates.agg(F.min(dates.columns[0]).alias("low"), F.max(dates.columns[0]).alias("high")).first()
    low, high = F.lit(span["low"]).cast("date"), F.lit(span["high"]).cast("date")
    first, last = F.greatest("start_date", low), F.least("end_date", high)
    valid = deals.where(F.col("buying_group_id").isNotNull() & (F.col("start_date") <= F.col("end_date")) & (first <= last))
    days = valid.withColumn(date_col, F.explode(F.sequence(first, last)))
    deal = F.struct("start_date", "special_deal_id", "__landed")
    best = days.groupBy(F.col("buying_group_id").alias(group_col), date_col, "__landed").agg(F.max(deal).alias("deal"))
    earlier = Window.partitionBy(group_col, date_col).orderBy("__landed").rowsBetween(Window.unboundedPreceding, -1)
    leading = best.withColumn("beaten", F.max("deal").over(earlier) > F.col("deal")).where(F.coalesce(~F.col("beaten"), F.lit(True)))
    return leading.groupBy(group_col, date_col).agg(F.collect_list("deal").alias("__deals"))


def attach_promotion(
    header: DataFrame,
    deals: DataFrame,
    match: str = "date",
    group_col: str = "buying_group_id",
    date_col: str = "invoice_date",
    out: str = "promotion_key",
    as_of: str | None = None,
    dates: DataFrame | None = None,
) -> DataFrame:
    """Add ``out`` to ``header`` (one row per invoice) by the chosen rule.

    With ``as_of`` (a date column of ``header``), only deals whose ``__landed`` date is on or before
    it are eligible: the deals known at that date. ``dates`` (one column) spans the invoice dates; it
    saves reading them from ``header``.
    """
    if as_of is None:
        deals = deals.withColumn("__landed", F.lit(None).cast("date"))
    known = (lambda landed: F.lit(True)) if as_of is None else (lambda landed: landed <= F.col(as_of))
    if match == "group":
        pairs = deals.select(F.col("buying_group_id").alias("__g"), F.col("special_deal_id").alias(out), "__landed")
        return header.join(pairs, (F.col(group_col) == F.col("__g")) & known(F.col("__landed")), "left").drop("__g", "__landed")
    if match != "date":
        raise ValueError(f"unknown promotion match {match!r}; use 'date' or 'group'")
    calendar = deal_calendar(deals, header.select(date_col) if dates is None else dates, group_col, date_col)
    winner = F.array_max(F.filter("__deals", lambda deal: known(deal["__landed"])))
    joined = header.join(calendar, [group_col, date_col], "left")
    return joined.withColumn(out, winner["special_deal_id"]).drop("__deals")
