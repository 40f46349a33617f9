"""Exact sales measures of an invoice line.

All money is decimal. ``unit_profit`` is the only division; it is rounded half away from zero to
four places (Spark's ``round`` uses HALF_UP, which rounds ties away from zero). ``cost_amount`` is
derived as ``net_revenue - line_profit`` rather than ``unit_cost * quantity``, so no rounding is
multiplied up. A quantity of zero makes every measure built on the division NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"
RATIO = "decimal(18,4)"


def sales_measures(
    quantity: str = "quantity",
    extended_price: str = "extended_price",
    unit_price: str = "unit_price",
    regular_unit_price: str = "regular_unit_price",
    line_profit: str = "line_profit",
) -> list[Column]:
    """The ten measures of a fact row, in warehouse order."""
    q = F.col(quantity)
    nonzero = q != 0
    net_unit = F.col(unit_price).cast(MONEY)
    unit_profit = F.when(nonzero, F.round(F.col(line_profit) / q, 4)).cast(RATIO)
    net_revenue = (net_unit * q).cast(MONEY)
    cost_amount = F.when(nonzero, net_revenue - F.col(line_profit)).cast(MONEY)
    return [
        F.col(extended_price).cast(MONEY).alias("gross_revenue"),
        net_unit.alias("net_unit_price"),
        F.col(regular_unit_price).cast(MONEY).alias("regular_unit_price"),
        (F.col(regular_unit_price) - net_unit).cast(MONEY).alias("discount_unit_price"),
        unit_profit.alias("unit_profit"),
        (net_unit - unit_profit).cast(RATIO).alias("unit_cost"),
        net_revenue.alias("net_revenue"),
        cost_amount.alias("cost_amount"),
        (F.col(extended_price) - cost_amount).cast(MONEY).alias("gross_profit"),
        (net_revenue - cost_amount).cast(MONEY).alias("net_profit"),
    ]

