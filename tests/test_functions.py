"""Month helpers, id canonicalisation and the month scan boundary."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from costweave.functions.months import month_bounds, month_calendar, month_report
from costweave.operators.validation import uuid_sql


def test_month_calendar_covers_both_ends(spark):
    months = [r.month for r in month_calendar(spark, dt.date(2024, 11, 30), dt.date(2025, 2, 1)).collect()]
    assert months == [dt.date(2024, 11, 1), dt.date(2024, 12, 1), dt.date(2025, 1, 1), dt.date(2025, 2, 1)]
    report = [tuple(r) for r in month_report(spark, dt.date(2024, 12, 5), dt.date(2024, 12, 6)).collect()]
    assert report == [("2024-12", "ok")]
    with pytest.raises(ValueError):
        month_bounds(dt.date(2024, 2, 1), dt.date(2024, 1, 31))


def test_canonical_ids(spark):
    cases = [
        ("0A1B2C3D-0000-4000-8000-00000000000A", "0a1b2c3d-0000-4000-8000-00000000000a"),
        ("{0a1b2c3d-0000-4000-8000-00000000000a}", "0a1b2c3d-0000-4000-8000-00000000000a"),
        ("0a1b2c3d000040008000000000000000", "0a1b2c3d-0000-4000-8000-000000000000"),
        ("0a1b2c3d-0000-4000-8000-00000000000", None),
        ("not an id", None),
    ]
    df = spark.createDataFrame([(a,) for a, _ in cases], "t string")
    got = [r[0] for r in df.select(F.expr(uuid_sql("t"))).collect()]
    assert got == [b for _, b in cases]
