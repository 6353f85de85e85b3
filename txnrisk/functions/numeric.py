"""Null-safe arithmetic: a zero or null divisor gives null, never an error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY = DecimalType(18, 2)


def ratio(num: Column, den: Column) -> Column:
    return F.try_divide(num.cast("double"), den.cast("double"))


def money(c: Column) -> Column:
    """Cast to decimal(18,2); values that do not fit become null."""
    return c.try_cast(MONEY)


def money_sum(c: Column) -> Column:
    """Exact decimal sum of money, nulls ignored, 0.00 over no values."""
    return F.coalesce(F.sum(c), F.lit(0)).try_cast(MONEY)
