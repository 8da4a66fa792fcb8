"""The extension points at work: a user allocation rule, a user entity, a changed spec, user cascades.

Each function reads the stored tables under ``root`` and shows how a data
team plugs its own definitions into the generic operators.
"""

from __future__ import annotations

import dataclasses
import functools
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costweave.functions.months import month_start
from costweave.operators.allocation import allocate
from costweave.operators.maintenance import delete_columns, delete_matching, tombstone_targets
from costweave.plans.freight import latest_headers
from costweave.plans.ingest import ingest, table_counts
from costweave.plans.registry import PRESET, CascadeRule, Field, TableSpec
from costweave.session import scratch_path
from costweave.sources.store import StoreChange, init_store, read_store
from costweave.sources.tables import read_table


def allocate_custom(spark: SparkSession, root: str) -> DataFrame:
    """Direct expense of each route and month spread over the goods it carried, by physical weight (kg).

    Lines: the direct register summed per route and month. Pool: goods linked
    to transfers of that route in that month (latest header), weighted by
    ``ref_goods.weight``; goods without a weight take no part. Denominator:
    the line; precision: whole cents.
    """
    direct = read_table(spark, root, "reg_direct_expenses")
    lines = (
        direct.filter(F.col("route_id").isNotNull())
        .groupBy("route_id", month_start(F.col("date")).alias("month"))
        .agg(F.sum("amount").cast("decimal(18,4)").alias("amount"))
    )
    headers = latest_headers(read_table(spark, root, "doc_transfers")).select(
        F.col("id").alias("transfer_id"), "route_id", month_start(F.col("date")).alias("month")
    )
    goods = read_table(spark, root, "ref_goods").select(
        F.col("id").alias("goods_id"), F.col("weight").cast("decimal(18,4)").alias("weight")
    )
    pool = (
        read_table(spark, root, "doc_link_goods_transfers")
        .select("transfer_id", "goods_id")
        .join(headers, "transfer_id")
        .join(goods, "goods_id")
    )
    out = allocate(
        lines,
        pool,
        on=["route_id", "month"],
        line_key=["route_id", "month"],
        weight="weight",
        precision=2,
    )
    return out.select("route_id", "month", "transfer_id", "goods_id", "weight", "amount", "total", "share", "rank", "allocated")


#: A document kind the preset does not know, declared by a user: id, name and load time.
NEW_DOCUMENT_KIND = TableSpec(
    "doc_new_kind",
    "Документ.тп_НовыйВидДокумента",
    (Field("id", "Ссылка", "uuid"), Field("name", "Наименование", "text", 100)),
    ("id",),
)


def ingest_custom_entity(spark: SparkSession, root: str) -> DataFrame:
    """Load the change files with a user-declared entity added to the preset; return that entity's table."""
    registry = PRESET.with_specs(NEW_DOCUMENT_KIND)
    requests = read_table(spark, root, "change_requests")
    loaded_at = requests.agg(F.max("received_at")).first()[0]
    out = ingest(requests, {}, loaded_at, registry, apply_tombstones=False)
    table = NEW_DOCUMENT_KIND.table
    if table not in out.tables:
        return spark.createDataFrame([], NEW_DOCUMENT_KIND.schema())
    return out.tables[table]


#: ``ref_goods`` after a spec change: weight becomes money-typed and a new column appears.
GOODS_V2 = TableSpec(
    "ref_goods",
    "Товары",
    tuple(
        Field(f.name, f.erp, "money") if f.name == "weight" else f for f in PRESET.by_table("ref_goods").fields
    )
    + (Field("volume_weight", "ОбъемныйВес", "double"),),
    ("id",),
)

#: ``doc_transfers`` after a spec change: a new column for the distance driven.
TRANSFERS_V2 = dataclasses.replace(
    PRESET.by_table("doc_transfers"),
    fields=PRESET.by_table("doc_transfers").fields + (Field("distance", "Расстояние", "double"),),
)


def conform(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Rewrite a stored table to a changed spec: new columns as typed nulls, changed types cast.

    A value that cannot be represented in its new type becomes null, or loses
    digits; both are counted in ``conform_failures`` (per row), so nothing is
    lost silently.
    """
    cols, failures = [], []
    for f in spec.fields:
        if f.name in df.columns:
            cast = F.col(f.name).try_cast(f.spark_type)
            same = cast.try_cast(df.schema[f.name].dataType).eqNullSafe(F.col(f.name))
            failures.append(F.when(same, 0).otherwise(1))
            cols.append(cast.alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.spark_type).alias(f.name))
    audit = [F.col("created_at")] if "created_at" in df.columns else []
    failed = functools.reduce(lambda a, b: a + b, failures, F.lit(0))
    return df.select(*cols, *audit, failed.alias("conform_failures"))


def conform_store(spark: SparkSession, store: str, specs: Iterable[TableSpec]) -> int:
    """Rewrite stored tables to their changed specs, all at once; returns the store's new version."""
    change, stored = StoreChange(spark, store), read_store(spark, store)
    for spec in specs:
        change.replace(spec, conform(stored[spec.table], spec))
    return change.publish()


def conform_schema(spark: SparkSession, root: str) -> DataFrame:
    """Goods and transfers rewritten to their changed specs in a new store, as read back from it.

    ``table_name`` tells the rows of the two tables apart; columns that a table doesn't have are null.
    """
    store, specs = scratch_path(spark, "conformed"), (GOODS_V2, TRANSFERS_V2)
    init_store(spark, store, {s.table: read_table(spark, root, s.table) for s in specs}, PRESET)
    conform_store(spark, store, specs)
    written = [rows.withColumn("table_name", F.lit(name)) for name, rows in read_store(spark, store).items()]
    return functools.reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), written)


#: User cascades: deleting goods also deletes their transfer links and movements.
GOODS_CASCADES = {
    "Товары": (CascadeRule("doc_link_goods_transfers", "goods_id"), CascadeRule("reg_goods_location", "goods_id")),
}


def custom_cascade_rules(spark: SparkSession, root: str) -> DataFrame:
    """Table sizes before and after the queued tombstones with user cascade rules added to the preset."""
    registry = PRESET.with_specs(cascades=GOODS_CASCADES)
    stones = read_table(spark, root, "deleted_object").select("object_id", "name_metadata").distinct()
    names = ("ref_goods", "doc_transfers", "doc_link_goods_transfers", "reg_goods_location", "reg_direct_expenses")
    deletions = tombstone_targets(stones, registry, names)
    parts = []
    for name in names:
        df = read_table(spark, root, name)
        after = delete_matching(df, deletions, name, delete_columns(registry, name))
        parts.append(table_counts({name: df}).withColumnRenamed("row_count", "rows_before").join(
            table_counts({name: after}).withColumnRenamed("row_count", "rows_after"), "table_name"
        ))
    return functools.reduce(DataFrame.unionByName, parts)
