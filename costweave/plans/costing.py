"""Cost allocation of the three expense registers over goods.

For each rule the work is split in two:

* **line level** (small): every line meets the aggregate of its pool
  (row count, weight sum, rows without department). This decides each
  line's denominator and whether it can be allocated at all, without
  building any line-and-goods pair;
* **pair level** (large): only allocatable lines are joined to their pool
  rows; shares are rounded exactly and the residual is corrected by the
  rank of each row in its pool.

The three rules share one layout of lines and pools, so a recalculation
unions them and ranks all pools in one sort.

Denominators (``basis``): direct lines always use their own pool weight.
Warehouse and general lines use, by default, the weight summed over every
line-and-pool pair of the same registrar and month (``"registrar"``), so
two lines of one registrar on one pool first get half each and the residual
rule spreads the rest evenly. ``"line"`` gives true proportions.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costweave.functions.months import month_bounds, month_start
from costweave.operators.allocation import spread
from costweave.operators.joins import join_small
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

PRECISION = 2
REASONS = ("null_amount", "no_recipients", "zero_weight", "null_department")

LINE_STATUS_COLUMNS = [*LINE_KEY, "amount", "month", "pool_key", "pool_rows", "total", "reason"]

#: What tells apart rows of equal weight and goods in one pool: the document that put them there.
POOL_SOURCE = {"pool_ref": "string", "pool_date": "timestamp_ntz", "pool_ref_type": "string"}

#: A pool is known by these. Pools of a month have it as ``pool_month``; those of a transfer belong to no month.
POOL_ID = ["type_expense", "pool_month", "pool_key"]
NO_MONTH = dt.date(1970, 1, 1)


def _in_months(c: Column, months) -> Column:
    """``months`` is None (all), a ``(first, last)`` pair of month starts, or a list of month starts."""
    if months is None:
        return F.lit(True)
    if isinstance(months, list):
        return c.isin(*months)
    first, last = months
    return (c >= F.lit(first)) & (c <= F.lit(last))


def _date_window(months) -> Column | None:
    """A pushable ``first <= date < month after last`` predicate for a month restriction."""
    if months is None:
        return None
    first, last = (min(months), max(months)) if isinstance(months, list) else months
    upper = dt.date(last.year + (last.month == 12), last.month % 12 + 1, 1)
    return (F.col("date") >= F.lit(f"{first.isoformat()} 00:00:00").cast("timestamp_ntz")) & (
        F.col("date") < F.lit(f"{upper.isoformat()} 00:00:00").cast("timestamp_ntz")
    )


def _restricted(t: CostingTables, months) -> CostingTables:
    """Registers and goods movements cut to the months' date range before any work (pushed to the scan)."""
    window = _date_window(months)
    if window is None:
        return t
    return CostingTables(
        direct=t.direct.filter(window),
        warehouse=t.warehouse.filter(window),
        general=t.general.filter(window),
        transfers=t.transfers,
        links=t.links,
        locations=t.locations.filter(window),
        goods=t.goods,
        warehouses=t.warehouses,
        departments=t.departments,
        countries=t.countries,
    )


def _reason(amount: Column, pool_rows: Column, total: Column, null_depts: Column) -> Column:
    return (
        F.when(amount.isNull(), F.lit("null_amount"))
        .when(pool_rows == 0, F.lit("no_recipients"))
        .when(total == 0, F.lit("zero_weight"))
        .when(null_depts > 0, F.lit("null_department"))
    )


def _registrar_totals(lines: DataFrame) -> DataFrame:
    """Denominator per registrar and month: the pool weight of all its lines added up."""
    totals = lines.groupBy("type_expense", "registrar_id", "month").agg(
        F.sum(F.coalesce(F.col("pool_weight"), F.lit(0))).alias("total")
    )
    return lines.join(totals, ["type_expense", "registrar_id", "month"])


def _finish_lines(lines: DataFrame) -> DataFrame:
    lines = lines.withColumn("pool_rows", F.coalesce(F.col("pool_rows"), F.lit(0)).cast("bigint"))
    return lines.withColumn(
        "reason",
        _reason(F.col("amount"), F.col("pool_rows"), F.col("total"), F.coalesce(F.col("null_depts"), F.lit(0))),
    )


def _pool_month(month: Column) -> Column:
    return F.when(F.col("type_expense") == DIRECT, F.lit(NO_MONTH)).otherwise(month)


def _pool_rows(pool: DataFrame, rule: str, key: Column, **source: str) -> DataFrame:
    """A rule's pool in the shared layout; ``source`` maps columns of ``POOL_SOURCE`` to the pool's own."""
    return pool.select(
        F.lit(rule).alias("type_expense"),
        (F.lit(NO_MONTH) if rule == DIRECT else F.col("month")).alias("pool_month"),
        key.alias("pool_key"),
        "goods_id",
        "weight",
        "department_id",
        *[
            (F.col(source[name]) if name in source else F.lit(None)).cast(kind).alias(name)
            for name, kind in POOL_SOURCE.items()
        ],
    )


def direct_rule(t: CostingTables, lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Line status and pools of direct expenses (pool: the transfer; denominator: the line)."""
    mine = lines.filter(F.col("type_expense") == DIRECT)
    pool = direct_pool(t, mine.select(F.col("goods_doc_id").alias("transfer_id")))
    stats = pool.groupBy(F.col("transfer_id").alias("goods_doc_id")).agg(
        F.count(F.lit(1)).alias("pool_rows"),
        F.sum("weight").alias("pool_weight"),
        F.count(F.when(F.col("department_id").isNull(), 1)).alias("null_depts"),
    )
    status = _line_status(join_small(mine, stats, ["goods_doc_id"], "left"), F.col("goods_doc_id"), "line")
    return status, _pool_rows(pool, DIRECT, F.col("transfer_id"))


def warehouse_rule(
    t: CostingTables, lines: DataFrame, basis: str = "registrar", months: tuple[dt.date, dt.date] | None = None
) -> tuple[DataFrame, DataFrame]:
    """Line status and pools of warehouse expenses (pool: department and month)."""
    pool = warehouse_pool(t).filter(_in_months(F.col("month"), months))
    stats = pool.groupBy("department_id", "month").agg(
        F.count(F.lit(1)).alias("pool_rows"), F.sum("weight").alias("pool_weight")
    )
    mine = join_small(
        lines.filter(F.col("type_expense") == WAREHOUSE), stats, ["department_id", "month"], "left"
    ).withColumn("null_depts", F.lit(0))
    key = F.concat_ws(" ", "month", "department_id")
    return _line_status(mine, key, basis), _pool_rows(
        pool, WAREHOUSE, key, pool_ref="registrar_id", pool_date="date", pool_ref_type="registrar_type"
    )


def general_rule(
    t: CostingTables, lines: DataFrame, basis: str = "registrar", months: tuple[dt.date, dt.date] | None = None
) -> tuple[DataFrame, DataFrame]:
    """Line status and pools of general overhead (pool: all export loadings of the month)."""
    pool = general_pool(t).filter(_in_months(F.col("month"), months))
    stats = pool.groupBy("month").agg(
        F.count(F.lit(1)).alias("pool_rows"),
        F.sum("weight").alias("pool_weight"),
        F.count(F.when(F.col("department_id").isNull(), 1)).alias("null_depts"),
    )
    mine = join_small(lines.filter(F.col("type_expense") == GENERAL), stats, ["month"], "left")
    key = F.col("month").cast("string")
    return _line_status(mine, key, basis), _pool_rows(pool, GENERAL, key, pool_ref="transfer_id")


def _line_status(lines: DataFrame, pool_key: Column, basis: str) -> DataFrame:
    if basis == "registrar":
        lines = _registrar_totals(lines)
    elif basis == "line":
        lines = lines.withColumn("total", F.col("pool_weight"))
    else:
        raise ValueError(f"unknown basis {basis!r}; use 'registrar' or 'line'")
    lines = lines.withColumn("total", F.col("total").cast("decimal(38,4)")).withColumn("pool_key", pool_key)
    return _finish_lines(lines).select(*LINE_STATUS_COLUMNS)


def rule_outcomes(
    t: CostingTables,
    rules: tuple[str, ...] = (DIRECT, WAREHOUSE, GENERAL),
    basis: str = "registrar",
    months: tuple[dt.date, dt.date] | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Line status (with reject reason) and pools of the chosen rules, for lines in ``months``.

    The two meet on ``type_expense`` and ``pool_key``; pools also have their ``pool_month``.
    """
    t = _restricted(t, months)
    lines = expense_lines(t).filter(_in_months(F.col("month"), months))
    statuses, pools = [], []
    for rule in rules:
        if rule == DIRECT:
            s, p = direct_rule(t, lines)
        elif rule == WAREHOUSE:
            s, p = warehouse_rule(t, lines, basis, months)
        elif rule == GENERAL:
            s, p = general_rule(t, lines, basis, months)
        else:
            raise ValueError(f"unknown expense type {rule!r}")
        statuses.append(s)
        pools.append(p)
    return reduce(DataFrame.unionByName, statuses), reduce(DataFrame.unionByName, pools)


def roll_up(allocated: DataFrame, with_counts: bool = False) -> DataFrame:
    """Mart grain: one row per type, registrar, goods, category, department and date.

    The document is dropped and repeated goods merge. Rows that are merged in part have their number in ``pool_rows``.
    """
    aggs = [F.sum("allocated").cast("decimal(18,4)").alias("amount")]
    if with_counts:
        number = F.sum("pool_rows") if "pool_rows" in allocated.columns else F.count(F.lit(1))
        aggs.append(number.cast("int").alias("pool_rows"))
    return allocated.groupBy(*MART_KEY).agg(*aggs)


def allocate_rules(
    t: CostingTables,
    rules: tuple[str, ...] = (DIRECT, WAREHOUSE, GENERAL),
    basis: str = "registrar",
    months: tuple[dt.date, dt.date] | None = None,
    precision: int = PRECISION,
    merge: list[str] | None = None,
    total_by: list[str] | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Allocations and line status for the chosen rules: one row per line and pool row, or per line and ``merge``.

    With ``total_by`` they are only added up, per these columns of the lines (``month`` included) and the pools.
    """
    status, pools = rule_outcomes(t, rules, basis, months)
    lines = status.filter(F.col("reason").isNull()).select(
        *LINE_KEY, "amount", "total", _pool_month(F.col("month")).alias("pool_month"), "pool_key",
        *(["month"] if total_by else []),
    )
    tie = [F.col(c).asc_nulls_first() for c in ("goods_id", *POOL_SOURCE)]
    return spread(lines, pools, POOL_ID, tie, precision=precision, merge=merge, total_by=total_by), status


def mart_parts(
    t: CostingTables,
    rules: tuple[str, ...] = (DIRECT, WAREHOUSE, GENERAL),
    basis: str = "registrar",
    months: tuple[dt.date, dt.date] | None = None,
) -> list[DataFrame]:
    """The mart rows of the chosen rules with their ``pool_rows`` and ``month``, in up to two parts.

    Direct lines of one registrar can name several transfers with the same goods, so their rows are grouped. Warehouse
    and general lines are the mart's grain once repeated goods of a pool are merged. These many rows are never shuffled,
    and each partition has them sorted by type and month.
    """
    merged, _ = allocate_rules(t, rules, basis, months, merge=["goods_id", "department_id"])
    columns = [*MART_KEY, "amount", "pool_rows", "month"]
    parts = []
    if DIRECT in rules:
        direct = roll_up(merged.filter(F.col("type_expense") == DIRECT), with_counts=True)
        parts.append(direct.withColumn("month", month_start(F.col("date"))).select(*columns))
    if set(rules) - {DIRECT}:
        pooled = merged.filter(F.col("type_expense") != DIRECT).drop("amount")
        parts.append(pooled.withColumnsRenamed({"allocated": "amount", "pool_month": "month"}).select(*columns))
    return parts


def mart_rows(*args, **kwargs) -> DataFrame:
    """:func:`mart_parts` as one table."""
    return reduce(DataFrame.unionByName, mart_parts(*args, **kwargs))


def period_months(period_start: dt.date, period_end: dt.date) -> tuple[dt.date, dt.date]:
    return month_bounds(period_start, period_end)
