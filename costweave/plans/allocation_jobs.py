"""Allocation queries over a store of ERP tables: each takes ``(spark, root)``.

``root`` is a folder holding the stored tables as ``<table>.parquet``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costweave.operators.allocation import allocate, prorata_shares
from costweave.operators.joins import join_small, null_safe_join
from costweave.plans.costing import PRECISION, allocate_rules, mart_rows, period_months, rule_outcomes
from costweave.plans.freight import (
    DIRECT,
    GENERAL,
    LINE_KEY,
    MART_KEY,
    WAREHOUSE,
    CostingTables,
    direct_pool,
    expense_lines,
    general_pool,
    warehouse_pool,
)

FULL_PERIOD = (dt.date(2022, 1, 1), dt.date(2025, 12, 31))

ALLOCATION_COLUMNS = [
    "type_expense", "registrar_id", "goods_id", "cost_category_id", "department_id", "date", "amount",
]


def expense_totals(spark: SparkSession, root: str) -> DataFrame:
    """Total of each expense line: registrar, category, document and date."""
    t = CostingTables.read(spark, root)
    return expense_lines(t).select(*LINE_KEY, "amount", "rows")


def _direct_lines_with_pool(t: CostingTables) -> DataFrame:
    lines = expense_lines(t).filter(F.col("type_expense") == DIRECT)
    pool = direct_pool(t).withColumnRenamed("transfer_id", "goods_doc_id")
    return join_small(pool, lines.select(*LINE_KEY[1:], "amount"), ["goods_doc_id"])


def pool_direct(spark: SparkSession, root: str) -> DataFrame:
    """Recipients of each direct line: valued goods of the transfer it names, with the sender's department."""
    t = CostingTables.read(spark, root)
    return _direct_lines_with_pool(t).select(
        "registrar_id", "cost_category_id", "goods_doc_id", "date", "goods_id", "weight", "department_id"
    )


def pool_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Monthly dispatch pool of each department."""
    t = CostingTables.read(spark, root)
    return warehouse_pool(t)


def pool_general(spark: SparkSession, root: str) -> DataFrame:
    """Monthly export-loading pool of general overhead."""
    t = CostingTables.read(spark, root)
    return general_pool(t)


def _direct_shares(t: CostingTables) -> DataFrame:
    pairs = _direct_lines_with_pool(t)
    line = ["registrar_id", "cost_category_id", "goods_doc_id", "date"]
    totals = pairs.groupBy(*line).agg(F.sum("weight").cast("decimal(38,4)").alias("total"))
    pairs = join_small(pairs, totals, line)
    return prorata_shares(pairs, "amount", "weight", "total", PRECISION)


def prorata_shares_query(spark: SparkSession, root: str) -> DataFrame:
    """Rounded pro-rata share of each direct line per recipient goods, before residual correction."""
    t = CostingTables.read(spark, root)
    return _direct_shares(t).select(
        "registrar_id", "cost_category_id", "goods_doc_id", "date", "goods_id", "weight", "total", "share"
    )


def distribute_residual_query(spark: SparkSession, root: str) -> DataFrame:
    """Direct shares corrected so that each line adds up exactly to its expense."""
    t = CostingTables.read(spark, root)
    line = ["registrar_id", "cost_category_id", "goods_doc_id", "date"]
    lines = expense_lines(t).filter(F.col("type_expense") == DIRECT).select(*line, "amount")
    pool = direct_pool(t).select(F.col("transfer_id").alias("goods_doc_id"), "goods_id", "weight")
    out = allocate(lines, pool, ["goods_doc_id"], line, precision=PRECISION)
    return out.select(*line, "goods_id", "share", "rank", F.col("allocated").alias("amount"))


def _rule(spark: SparkSession, root: str, rule: str, basis: str = "registrar") -> DataFrame:
    t = CostingTables.read(spark, root)
    return mart_rows(t, (rule,), basis).select(*ALLOCATION_COLUMNS)


def allocate_direct(spark: SparkSession, root: str) -> DataFrame:
    """Every direct expense spread over the goods of its transfer, pro rata to value, exact totals."""
    return _rule(spark, root, DIRECT)


def allocate_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Warehouse expenses over the department's dispatched goods, weights summed per registrar."""
    return _rule(spark, root, WAREHOUSE)


def allocate_general(spark: SparkSession, root: str) -> DataFrame:
    """General overhead over the month's export loadings, weights summed per registrar."""
    return _rule(spark, root, GENERAL)


def allocate_warehouse_line_basis(spark: SparkSession, root: str) -> DataFrame:
    """Warehouse allocation in true proportions (weights summed per line)."""
    return _rule(spark, root, WAREHOUSE, "line")


def allocate_general_line_basis(spark: SparkSession, root: str) -> DataFrame:
    """General allocation in true proportions (weights summed per line)."""
    return _rule(spark, root, GENERAL, "line")


def mart_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Per-pool-row allocations of all three rules rolled up to the mart grain, with the rows merged."""
    t = CostingTables.read(spark, root)
    return mart_rows(t).select(*MART_KEY, "amount", "pool_rows")


def allocation_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Every expense line the three rules cannot allocate, with the first reason."""
    t = CostingTables.read(spark, root)
    status, _ = rule_outcomes(t)
    return status.filter(F.col("reason").isNotNull()).select(*LINE_KEY, "amount", "reason")


def unallocated_by_reason(spark: SparkSession, root: str) -> DataFrame:
    """Expense that reaches no goods, per month, expense type and reason: lines and their amount.

    Tells a data team why money stays unallocated (no recipients, zero
    weight, missing department or amount) and where to fix the source data.
    """
    t = CostingTables.read(spark, root)
    status, _ = rule_outcomes(t)
    return (
        status.filter(F.col("reason").isNotNull())
        .groupBy("month", "type_expense", "reason")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(28,4)").alias("amount"),
        )
    )


def allocation_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Per line: expense, allocated total, recipients and status ('balanced' or 'rejected')."""
    t = CostingTables.read(spark, root)
    totals, status = allocate_rules(t, total_by=LINE_KEY)
    per_line = totals.select(
        *LINE_KEY, F.col("allocated").cast("decimal(18,4)").alias("allocated"), F.col("pool_rows").alias("recipients")
    )
    joined = null_safe_join(status.select(*LINE_KEY, F.col("amount").alias("expense"), "reason"), per_line, LINE_KEY, "left")
    return joined.select(
        *LINE_KEY,
        "expense",
        F.when(F.col("reason").isNull(), F.col("allocated")).alias("allocated"),
        F.when(F.col("reason").isNull(), F.col("recipients")).otherwise(F.lit(0)).cast("bigint").alias("recipients"),
        F.when(F.col("reason").isNotNull(), F.lit("rejected"))
        .when(F.col("allocated") == F.col("expense"), F.lit("balanced"))
        .otherwise(F.lit("unbalanced"))
        .alias("status"),
    )


def recalculated_mart(spark: SparkSession, root: str, period=FULL_PERIOD) -> DataFrame:
    """The fresh mart rows of every month the period touches (no writes)."""
    t = CostingTables.read(spark, root)
    return mart_rows(t, months=period_months(*period)).select(*ALLOCATION_COLUMNS)


def monthly_costs(spark: SparkSession, root: str, by: Sequence[str], period=FULL_PERIOD) -> DataFrame:
    """:func:`recalculated_mart` added up per month, expense type and ``by``; ``date`` is the first day of the month.

    The mart has a row for every expense line and goods item of a pool. Here these are added up where they are worked
    out, so reports that need no single lines take far fewer rows.
    """
    t = CostingTables.read(spark, root)
    totals, _ = allocate_rules(t, months=period_months(*period), total_by=["type_expense", "month", *by])
    return totals.select("type_expense", F.col("month").alias("date"), *by, F.col("allocated").alias("amount"))


__all__ = [
    "allocate_direct",
    "allocate_general",
    "allocate_general_line_basis",
    "allocate_warehouse",
    "allocate_warehouse_line_basis",
    "allocation_reconciliation",
    "allocation_rejects",
    "distribute_residual_query",
    "expense_totals",
    "mart_rollup",
    "monthly_costs",
    "pool_direct",
    "pool_general",
    "pool_warehouse",
    "prorata_shares_query",
    "recalculated_mart",
    "unallocated_by_reason",
]
