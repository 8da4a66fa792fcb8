"""Months whose stored expense mart is older than the data behind it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from costweave.functions.months import month_start
from costweave.operators.joins import maybe_broadcast
from costweave.plans.freight import (
    DISPATCHED,
    HOME_COUNTRY,
    TRUCK_LOADING,
    WAREHOUSE,
    CostingTables,
    expense_lines,
    latest_headers,
)
from costweave.sources.tables import read_table


def _latest(*columns: str) -> Column:
    """Greatest of the rows' load times; nulls are ignored."""
    return F.max(F.greatest(*columns)).alias("changed")


def _valued_goods(t: CostingTables) -> DataFrame:
    return t.goods.filter(F.col("amount").isNotNull()).select(
        F.col("id").alias("goods_id"), F.col("created_at").alias("goods_at")
    )


def month_changes(t: CostingTables) -> DataFrame:
    """``month, changed``: load times of the rows that feed each month's mart, one row or more per month.

    These are the expense rows dated in the month and every row that puts goods into the pools of their lines. Load
    times are reduced to one per transfer, or per department and month, before they meet the expenses.
    """
    registers = [
        r.select(month_start(F.col("date")).alias("month"), F.col("created_at").alias("changed"))
        for r in (t.direct, t.warehouse, t.general)
    ]
    headers = latest_headers(
        t.transfers.select("id", "date", "type_transfer", "out_warehouse_id", "in_warehouse_id", "created_at")
    ).select(
        F.col("id").alias("transfer_id"), F.col("created_at").alias("header_at"),
        "date", "type_transfer", "out_warehouse_id", "in_warehouse_id",
    )
    places = t.warehouses.select("id", "department_id", "country_id", F.col("created_at").alias("place_at"))
    senders = maybe_broadcast(places.withColumnRenamed("id", "out_warehouse_id"))
    contents = (
        t.links.select("transfer_id", "goods_id", F.col("created_at").alias("link_at"))
        .join(_valued_goods(t), "goods_id")
        .groupBy("transfer_id")
        .agg(_latest("link_at", "goods_at").alias("contents_at"))
    )
    loaded = headers.join(senders, "out_warehouse_id").join(contents, "transfer_id")

    direct = (
        t.direct.select(month_start(F.col("date")).alias("month"), F.col("goods_doc_id").alias("transfer_id"))
        .distinct()
        .join(loaded, "transfer_id")
        .groupBy("month")
        .agg(_latest("header_at", "place_at", "contents_at"))
    )

    departments = maybe_broadcast(
        t.departments.select(F.col("id").alias("department_id"), F.col("created_at").alias("department_at"))
    )
    dispatched = (
        t.locations.filter(F.col("goods_status") == DISPATCHED)
        .select(
            F.col("registrar_id").alias("transfer_id"), "goods_id", month_start(F.col("date")).alias("month"),
            F.col("sender_warehouse_id").alias("out_warehouse_id"), F.col("created_at").alias("move_at"),
        )
        .join(senders, "out_warehouse_id")
        .join(departments, "department_id")
        .join(headers.select("transfer_id", "header_at"), "transfer_id")
        .join(_valued_goods(t), "goods_id")
        .groupBy("department_id", "month")
        .agg(_latest("move_at", "place_at", "department_at", "header_at", "goods_at"))
    )
    paying = expense_lines(t).filter(F.col("type_expense") == WAREHOUSE).select("department_id", "month")
    warehouse = dispatched.join(paying, ["department_id", "month"], "left_semi").select("month", "changed")

    countries = t.countries.select(
        F.col("id").alias("country_id"), "name", F.col("created_at").alias("country_at")
    )
    home = maybe_broadcast(
        countries.filter(F.col("name") == HOME_COUNTRY).select("country_id", "country_at")
    )
    abroad = maybe_broadcast(
        places.join(countries.filter(F.col("name") != HOME_COUNTRY), "country_id").select(
            F.col("id").alias("in_warehouse_id"), F.greatest("place_at", "country_at").alias("destination_at")
        )
    )
    general = (
        loaded.filter(F.col("type_transfer") == TRUCK_LOADING)
        .join(home, "country_id")
        .join(abroad, "in_warehouse_id")
        .withColumn("month", month_start(F.col("date")))
        .join(t.general.select(month_start(F.col("date")).alias("month")), "month", "left_semi")
        .groupBy("month")
        .agg(_latest("header_at", "place_at", "contents_at", "country_at", "destination_at"))
    )
    return reduce(DataFrame.unionByName, [*registers, direct, warehouse, general])


def stale_months(spark: SparkSession, root: str) -> DataFrame:
    """Months to recalculate: never calculated, or not since the latest change to a row that feeds them.

    ``calculated_at`` is the month's last successful run in ``mart_runs``. Deleted rows leave no trace and don't count.
    """
    runs = (
        read_table(spark, root, "mart_runs")
        .filter(F.col("status") == "ok")
        .groupBy(F.to_date(F.concat("month", F.lit("-01"))).alias("month"))
        .agg(F.max("finished_at").alias("calculated_at"))
    )
    changes = (
        month_changes(CostingTables.read(spark, root))
        .filter(F.col("month").isNotNull())
        .groupBy("month")
        .agg(F.max("changed").alias("latest_change"))
    )
    return (
        changes.join(runs, "month", "left")
        .filter(F.col("calculated_at").isNull() | (F.col("calculated_at") < F.col("latest_change")))
        .select("month", "calculated_at", "latest_change")
    )
