"""Time helpers that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import col


def epoch_seconds(ts: str | Column) -> Column:
    return F.unix_seconds(col(ts))


def utc_date(ts: str | Column) -> Column:
    """Calendar date of a timestamp in UTC."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(col(ts)) / 86400).cast("int"))


def utc_hour(ts: str | Column) -> Column:
    return (F.pmod(F.unix_seconds(col(ts)), F.lit(86400)) / 3600).cast("int")


def utc_day_number(ts: str | Column) -> Column:
    """Days since 1970-01-01 in UTC."""
    return F.floor(F.unix_seconds(col(ts)) / 86400).cast("long")


def _parse(text: Column, pattern: str, regex: str) -> Column:
    return F.when(
        text.rlike(regex),
        F.try_to_timestamp(F.concat(text, F.lit(" +0000")), F.lit(pattern + " Z")))


def parse_filed_at(c: str | Column) -> Column:
    """Parse report filing times in every form the feed sends, as UTC.

    Accepted: ``yyyy-MM-ddTHH:mm:ss`` and ``yyyy-MM-dd HH:mm:ss``, each with an
    optional trailing ``Z``, and ``dd/MM/yyyy HH:mm``. Anything else is null.
    """
    text = F.trim(col(c))
    core = F.regexp_replace(text, "Z$", "")
    return F.coalesce(
        _parse(core, "yyyy-MM-dd'T'HH:mm:ss", r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}$"),
        _parse(core, "yyyy-MM-dd HH:mm:ss", r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"),
        _parse(text, "dd/MM/yyyy HH:mm", r"^\d{2}/\d{2}/\d{4} \d{2}:\d{2}$"),
    )


def parse_utc_z(c: str | Column) -> Column:
    """Parse ``yyyy-MM-ddTHH:mm:ssZ`` text as a UTC timestamp, else null."""
    text = col(c)
    return F.when(
        text.rlike(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z$"),
        F.try_to_timestamp(F.concat(F.regexp_replace(text, "Z$", ""), F.lit(" +0000")),
                           F.lit("yyyy-MM-dd'T'HH:mm:ss Z")))
