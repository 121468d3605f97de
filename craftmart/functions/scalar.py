"""Scalar column functions of the report and the load.

All are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# The platform keeps a tenth of what customers pay.
PLATFORM_RATE = Decimal("0.1")


def ntz(value: dt.datetime | dt.date | str) -> Column:
    """A ``timestamp_ntz`` literal. Built from text, so neither the Python
    process's zone nor the session zone can shift the wall-clock value."""
    if isinstance(value, dt.datetime):
        text = value.isoformat(sep=" ")
    elif isinstance(value, dt.date):
        text = f"{value.isoformat()} 00:00:00"
    else:
        text = value
    return F.lit(text).cast("timestamp_ntz")


def report_period(created: str | Column) -> Column:
    """Year and month of a date, such as '2022-03' (``MM`` is the month;
    ``mm`` would be minutes)."""
    return F.date_format(F.col(created) if isinstance(created, str) else created, "yyyy-MM")


def completion_days(done: str, created: str) -> Column:
    """Whole days from creation to completion; NULL while open; negatives kept."""
    return F.datediff(F.col(done), F.col(created))


def platform_fee(total: str | Column, rate: Decimal = PLATFORM_RATE) -> Column:
    """``rate`` of a monthly total, rounded once, halves away from zero, to a
    whole number. The rate stays decimal so nothing is truncated."""
    col = F.col(total) if isinstance(total, str) else total
    return F.round(col * F.lit(rate), 0).cast("long")


def birthday_timestamp(birthday: str) -> Column:
    """A birthday date as a ``timestamp_ntz`` at midnight."""
    return F.col(birthday).cast("timestamp_ntz")


def latest_stamp(*cols: str) -> Column:
    """The greatest of several load stamps (NULLs are skipped)."""
    return F.greatest(*[F.col(c) for c in cols])
