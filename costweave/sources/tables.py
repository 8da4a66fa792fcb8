"""Reading and writing the mirrored ERP tables.

A *store* is a folder holding one Parquet dataset per table, named
``<table>.parquet``. The five dated tables (transfers, the three expense
registers and the mart) may be laid out by calendar month of ``date`` in a
``month=YYYY-MM-DD`` partition column; reads of one month then touch only
that folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costweave.functions.months import month_start

#: Tables stored one folder per calendar month of ``date``.
MONTH_PARTITIONED = (
    "doc_transfers",
    "reg_direct_expenses",
    "reg_warehouse_expenses",
    "reg_general_expenses",
    "dm_goods_expense_alloc",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one stored table; a month partition column, if present, is dropped."""
    df = spark.read.parquet(table_path(root, name))
    if "month" in df.columns and name in MONTH_PARTITIONED:
        df = df.drop("month")
    return df



def with_month(df: DataFrame, date_col: str = "date") -> DataFrame:
    """Add the ``month`` partition column: first day of the calendar month of ``date``."""
    return df.withColumn("month", month_start(F.col(date_col)))


def write_month_partitioned(df: DataFrame, path: str, extra_partitions: tuple[str, ...] = ()) -> None:
    """Write a dated table laid out by month (plus any extra partition columns).

    Rows are clustered by their partition values first, so each task writes
    few files; a partition too large for one task is split.
    """
    if "month" not in df.columns:
        df = with_month(df)
    parts = [*extra_partitions, "month"]
    (
        df.hint("rebalance", *parts)
        .write.mode("overwrite")
        .partitionBy(*parts)
        .parquet(path)
    )

