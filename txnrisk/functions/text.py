"""Text normalisation."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lower_trim(c: str | Column) -> Column:
    return F.lower(F.trim(col(c)))


def upper_trim(c: str | Column) -> Column:
    return F.upper(F.trim(col(c)))


def in_domain(c: Column, values: Iterable[str]) -> Column:
    """The value when it belongs to the domain, otherwise null."""
    return F.when(c.isin(list(values)), c)
