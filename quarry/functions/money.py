"""Exact money arithmetic on columns.

Monetary doubles are turned into integers before any summation so that totals
do not depend on the order in which partitions are combined.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def cents(amount: Column | str) -> Column:
    """round(amount * 100) as BIGINT, halves away from zero; null stays null."""
    return F.round(F.col(amount) * 100 if isinstance(amount, str) else amount * 100, 0) \
        .cast("bigint")


def revenue_e4(price: Column | str, discount: Column | str) -> Column:
    """Discounted line revenue in ten-thousandths of a unit, as an exact integer.

    round(price * 100) * (100 - round(discount * 100)); null when an input is null.
    """
    return cents(price) * (F.lit(100).cast("bigint") - cents(discount))


def minor_unit_exponent(currency: Column) -> Column:
    """Decimal places of the minor unit: 0 for JPY, 2 for everything else."""
    return F.when(currency == "JPY", F.lit(0)).otherwise(F.lit(2))


def minor_to_major(amount_minor: Column, currency: Column) -> Column:
    """Amount in whole currency units (double) from minor units."""
    return amount_minor.cast("double") / F.pow(F.lit(10.0), minor_unit_exponent(currency))
