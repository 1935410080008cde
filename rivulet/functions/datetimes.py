"""Datetimes as text: which forms are read, and how."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

#: A date and a time to the second, parted by T or a space; a fraction and an offset may follow.
DATETIME_FORM = ("^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?"
                 r"(Z|[+-][0-9]{2}:[0-9]{2})?\z")


def timestamp_sql(text: str) -> str:
    """SQL that reads ``text`` (SQL itself) as a timestamp.

    Spark also reads a date, a year or a time of day alone, the last as of today; such text
    is NULL here, like any other that is not in DATETIME_FORM.
    """
    return f"try_cast(CASE WHEN {text} RLIKE r'{DATETIME_FORM}' THEN {text} END AS TIMESTAMP)"


def read_timestamp(text: Column) -> Column:
    """``timestamp_sql`` for a column."""
    return F.when(text.rlike(DATETIME_FORM), text).try_cast("timestamp")
