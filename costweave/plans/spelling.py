"""Transfers that general expenses miss, or wrongly include, because of how a name is spelled."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from costweave.plans.freight import CostingTables, export_loadings


def plain_spelling(text: Column) -> Column:
    """Text without white space of any Unicode kind at its ends and without regard to case."""
    return F.lower(F.upper(F.regexp_replace(text, r"(?U)^\s+|\s+\z", "")))


def misspelled_loadings(t: CostingTables) -> DataFrame:
    """Transfers that are export loadings only by exact or only by plain spelling, with the valued goods they carry.

    Columns: ``transfer_id, month, effect`` (``missed`` or ``wrongly_included``), the texts as stored, ``goods, value``.
    """
    exact = export_loadings(t).withColumn("effect", F.lit("wrongly_included"))
    plain = export_loadings(t, spelling=plain_spelling).withColumn("effect", F.lit("missed"))
    only = exact.join(plain, "transfer_id", "left_anti").unionByName(plain.join(exact, "transfer_id", "left_anti"))
    valued = t.goods.where(F.col("amount").isNotNull()).select(F.col("id").alias("goods_id"), "amount")
    carried = t.links.join(only.select("transfer_id"), "transfer_id", "left_semi").join(valued, "goods_id")
    sums = carried.groupBy("transfer_id").agg(
        F.count(F.lit(1)).alias("goods"), F.sum("amount").cast("decimal(28,4)").alias("value")
    )
    return only.drop("department_id").join(sums, "transfer_id").select(
        "transfer_id", "month", "effect", "type_transfer", "out_country", "in_country", "goods", "value"
    )


def general_pool_misspellings(spark: SparkSession, root: str) -> DataFrame:
    return misspelled_loadings(CostingTables.read(spark, root))
