"""Months, dates and version stamps."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from erario.functions._util import as_col

# The source publishes its times at a fixed UTC-5 offset, with no daylight saving.
SOURCE_OFFSET = dt.timezone(dt.timedelta(hours=-5))
SOURCE_OFFSET_SECONDS = -5 * 3600
VERSION_FORMAT = "yyyy-MM-dd HH:mm:ss"
UNKNOWN_VERSION = "No disponible"

# Three-letter Spanish month names used by the reports (September is 'Set').
MONTH_NAMES = ["Ene", "Feb", "Mar", "Abr", "May", "Jun",
               "Jul", "Ago", "Set", "Oct", "Nov", "Dic"]
NO_MONTH = "Sin mes"


def month_label(month) -> Column:
    """Month name for 1-12; 0, NULL and anything else read 'Sin mes'."""
    m = as_col(month)
    expr = None
    for number, name in enumerate(MONTH_NAMES, start=1):
        expr = (F.when(m == number, F.lit(name)) if expr is None
                else expr.when(m == number, F.lit(name)))
    return expr.otherwise(F.lit(NO_MONTH))


def month_start(year, month) -> Column:
    """First day of the month for months 1-12, else NULL (never an error)."""
    m = as_col(month)
    return F.when(m.between(1, 12), F.make_date(as_col(year), m, F.lit(1)))


def month_default(month) -> Column:
    """A missing month read as the no-month budget row (0)."""
    return F.coalesce(as_col(month), F.lit(0))


def version_text(instant) -> Column:
    """An instant shown as the source's local text, 'yyyy-MM-dd HH:mm:ss' at UTC-5.

    Built from epoch seconds on a time-zone-free timestamp, so the text does
    not depend on the session time zone.
    """
    seconds = F.unix_seconds(as_col(instant)) + F.lit(SOURCE_OFFSET_SECONDS)
    local = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(
        F.lit(0), F.lit(0), F.lit(0), seconds)
    return local.cast("string")


def parse_as_of(as_of: str | dt.datetime | None) -> dt.datetime:
    """An as-of instant; naive values and text are read at the source's UTC-5."""
    if as_of is None:
        return DEFAULT_AS_OF
    if isinstance(as_of, str):
        as_of = dt.datetime.fromisoformat(as_of)
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=SOURCE_OFFSET)
    return as_of


def local_date(as_of: dt.datetime) -> dt.date:
    """Calendar date of an instant at UTC-5."""
    return parse_as_of(as_of).astimezone(SOURCE_OFFSET).date()


def last_closed_year(as_of: dt.datetime) -> int:
    """A fiscal year closes on 1 February of the next year, at UTC-5."""
    day = local_date(as_of)
    return day.year - 1 if day.month >= 2 else day.year - 2


def as_of_literal(as_of: dt.datetime) -> Column:
    """The instant as a timestamp literal (epoch based, time-zone independent)."""
    return F.timestamp_seconds(F.lit(int(parse_as_of(as_of).timestamp())))


DEFAULT_AS_OF = dt.datetime(2026, 11, 28, 23, 59, 59, tzinfo=SOURCE_OFFSET)
