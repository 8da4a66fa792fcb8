"""Where goods are, and how long they travel, from their movements."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from costweave.functions.months import month_start
from costweave.operators.ranking import number_rows, with_next
from costweave.plans.freight import DISPATCHED
from costweave.sources.tables import read_table

#: Goods status of a movement that brings goods into a warehouse.
ARRIVED = 1

_DAY = 24 * 60 * 60 * 1_000_000


def stock_at_month_ends(movements: DataFrame, goods: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Goods lying in each warehouse at the end of each month: ``warehouse_id, month, goods, value, oldest_arrival``.

    Goods are where their last movement before the month's end brought them, however old it is. Only the last movement of
    each item and month counts, so an item has at most one row per month before it is followed from one to the next.
    """
    latest = F.max(F.struct("date", "registrar_type", "registrar_id", "warehouse_id", "goods_status")).alias("last")
    end = F.add_months(F.lit(last), 1)
    month = F.greatest(month_start(F.col("date")), F.lit(first))
    moves = movements.where(F.col("date") < end.cast("timestamp_ntz")).groupBy("goods_id", month.alias("since")).agg(latest)
    until = F.coalesce(F.lead("since").over(Window.partitionBy("goods_id").orderBy("since")), end)
    lying = moves.withColumn("until", until).where((F.col("last.goods_status") == ARRIVED) & F.col("last.warehouse_id").isNotNull())
    values = goods.select(F.col("id").alias("goods_id"), "amount")
    months = F.sequence("since", F.add_months("until", -1), F.expr("INTERVAL 1 MONTH"))
    return (
        lying.join(values, "goods_id", "left")
        .select(F.col("last.warehouse_id").alias("warehouse_id"), F.col("last.date").alias("arrival"), "amount", F.explode(months).alias("month"))
        .groupBy("warehouse_id", "month")
        .agg(
            F.count(F.lit(1)).alias("goods"),
            F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(28,4)").alias("value"),
            F.min("arrival").alias("oldest_arrival"),
        )
    )


def month_end_stock(spark: SparkSession, root: str) -> DataFrame:
    """Stock of every warehouse at the month ends of 2022 to 2025."""
    movements, goods = read_table(spark, root, "reg_goods_location"), read_table(spark, root, "ref_goods")
    return stock_at_month_ends(movements, goods, dt.date(2022, 1, 1), dt.date(2025, 12, 1))


def transit_times_of(movements: DataFrame) -> DataFrame:
    """How long goods travel, by sending and receiving warehouse and the month of dispatch.

    Each dispatch is a leg; it ends with the item's next movement if that is an arrival. Columns: ``legs``, ``arrived``,
    ``under_way`` (nothing followed yet), and the exact ``median_days`` and ``p90_days`` of the legs that ended. Lengths
    are ranked by a global sort, so one busy route isn't gathered in a task.
    """
    known = movements.where(F.col("goods_status").isin(DISPATCHED, ARRIVED)).select(
        "goods_id", "date", "registrar_type", "registrar_id", "goods_status", "warehouse_id", "sender_warehouse_id"
    )
    order = [F.col(c).asc() for c in ("date", "registrar_type", "registrar_id")]
    after = F.struct("date", "goods_status", "warehouse_id")
    legs = with_next(known, ["goods_id"], order, after).where(F.col("goods_status") == DISPATCHED)
    ended = F.col("next.goods_status") == ARRIVED
    micros = F.unix_micros(F.col("next.date").cast("timestamp")) - F.unix_micros(F.col("date").cast("timestamp"))
    route = ["sender_warehouse_id", "to_warehouse_id", "month"]
    legs = legs.select(
        "sender_warehouse_id",
        F.when(ended, F.col("next.warehouse_id")).alias("to_warehouse_id"),
        month_start(F.col("date")).alias("month"),
        F.when(ended, micros).alias("length"),
        F.col("next").isNull().alias("last"),
    )
    # Legs without an end come last, so the ranks of the others start at 1.
    ranked = number_rows(legs, route, [F.col("length").asc_nulls_last()], "rank", {"arrived": F.col("length").isNotNull().cast("long")})
    n, rank = F.col("arrived"), F.col("rank")
    middle = F.when((rank == F.floor((n + 1) / 2)) | (rank == F.floor((n + 2) / 2)), F.col("length"))
    return ranked.groupBy(*route).agg(
        F.count(F.lit(1)).alias("legs"),
        F.max("arrived").alias("arrived"),
        F.count_if("last").alias("under_way"),
        (F.avg(middle) / _DAY).alias("median_days"),
        (F.max(F.when(rank == F.floor((9 * n + 9) / 10), F.col("length"))) / _DAY).alias("p90_days"),
    )


def transit_times(spark: SparkSession, root: str) -> DataFrame:
    return transit_times_of(read_table(spark, root, "reg_goods_location"))
