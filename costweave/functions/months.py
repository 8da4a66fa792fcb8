"""Calendar-month helpers. A month is the half-open interval [first day, first day of next month)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def month_start(c: Column) -> Column:
    """First day of the calendar month of a date or timestamp, as a DATE.

    ``trunc`` keeps the value zone-free, unlike ``date_trunc`` which yields a
    zoned timestamp.
    """
    return F.trunc(c, "MM")


def month_label(c: Column) -> Column:
    return F.date_format(c, "yyyy-MM")


def month_bounds(period_start: dt.date, period_end: dt.date) -> tuple[dt.date, dt.date]:
    """First day of the first month and first day of the last month a range touches.

    A start after the end is an error.
    """
    if period_start > period_end:
        raise ValueError(f"period start {period_start} is after period end {period_end}")
    return period_start.replace(day=1), period_end.replace(day=1)


def month_calendar(spark: SparkSession, period_start: dt.date, period_end: dt.date) -> DataFrame:
    """One row per calendar month the range touches, both ends included: ``month`` DATE."""
    first, last = month_bounds(period_start, period_end)
    return spark.range(1).select(
        F.explode(
            F.sequence(F.lit(first), F.lit(last), F.expr("INTERVAL 1 MONTH"))
        ).alias("month")
    )


def month_report(spark: SparkSession, period_start: dt.date, period_end: dt.date) -> DataFrame:
    """The run report of a recalculation: one ``(YYYY-MM, ok)`` row per month, empty months included."""
    return month_calendar(spark, period_start, period_end).select(
        month_label(F.col("month")).alias("month"), F.lit("ok").alias("status")
    )
