"""Ingest queries over a store: each takes ``(spark, root)``.

``root`` holds the stored tables and ``change_requests`` (``file_name,
body, received_at``), the raw change files as the ERP sent them.
"""

from __future__ import annotations

import datetime as dt
import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costweave.operators.maintenance import latest_per_scope, replace_scope, unknown_tombstones
from costweave.plans.ingest import (
    PACKET_ORDER,
    QUEUE,
    Validation,
    affected_months_of,
    applied_rows,
    ingest,
    load_report_of,
    table_counts,
    table_map,
    with_epochs,
)
from costweave.plans.registry import PRESET
from costweave.plans.store_jobs import apply_to_store
from costweave.session import scratch_path
from costweave.sources.requests import text_rows_of
from costweave.sources.store import init_store, read_store
from costweave.sources.tables import read_table

#: Stored tables a batch of requests is applied to.
INGEST_TABLES = (
    "ref_goods",
    "doc_transfers",
    "doc_link_goods_transfers",
    "reg_goods_location",
    "reg_direct_expenses",
    "reg_warehouse_expenses",
    "reg_general_expenses",
    "ref_warehouses",
    "deleted_object",
)


def change_requests(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "change_requests")


def load_time(requests: DataFrame) -> dt.datetime:
    """Load time stamped on written rows: the latest arrival time of the batch (repeatable)."""
    value = requests.agg(F.max("received_at")).first()[0]
    return value or dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def _validation(spark: SparkSession, root: str) -> Validation:
    return Validation(change_requests(spark, root), PRESET)


def packets_unnest(spark: SparkSession, root: str) -> DataFrame:
    """Every row element of every packet whose rows are a list, with file, packet and row positions."""
    return text_rows_of(change_requests(spark, root))


def packets_rejected(spark: SparkSession, root: str) -> DataFrame:
    """Unparseable bodies and packets with an unknown entity or rows that are not a list."""
    return _validation(spark, root).rejected_packets()


def packets_route(spark: SparkSession, root: str) -> DataFrame:
    """Per entity table: envelope-valid packets routed to it and their row count."""
    v = _validation(spark, root)
    ok = v.packets.filter(F.col("error").isNull())
    return (
        ok.groupBy(F.element_at(table_map(), F.col("entity")).alias("table_name"))
        .agg(F.count(F.lit(1)).alias("packets"), F.sum(F.size("rows")).cast("bigint").alias("row_count"))
        .filter(F.col("row_count") > 0)
    )


def normalize_rows(spark: SparkSession, root: str) -> DataFrame:
    """Typed transfer headers from the change packets, with the columns failing validation."""
    rows = _validation(spark, root).normalized_table("doc_transfers")
    if rows is None:
        spec = PRESET.by_table("doc_transfers")
        return spark.createDataFrame([], "file_name string, packet_idx int, row_idx int").select(
            "*", *[F.lit(None).cast(f.spark_type).alias(f.name) for f in spec.fields],
            F.array().cast("array<string>").alias("errors"),
        )
    return rows


def rows_rejected(spark: SparkSession, root: str) -> DataFrame:
    """Packets voided by bad rows, with the number of bad rows and the first one."""
    return _validation(spark, root).packet_bad_rows()


def accept_prefix(spark: SparkSession, root: str) -> DataFrame:
    """Per request: packets, leading packets that apply, and whether the whole request is valid."""
    s = _validation(spark, root).summary()
    return s.select("file_name", F.col("items").alias("packets"), "applied_packets", "complete")


def lost_changes_of(v: Validation) -> DataFrame:
    """Objects whose last packet didn't apply: ``entity, object_id, file_name, packet_idx, reason, last_applied_file``.

    A row names the object in its entity's scope column (or first key column); rows without a valid id name none. The
    reason is ``invalid`` for the first invalid packet of a request and ``skipped`` for those after it.
    """
    schema = "entity string, object_id string, file_name string, packet_idx int"
    named = v.parsed.sparkSession.createDataFrame([], schema)
    for table, rows in v.normalized.items():
        spec = v.spec(table)
        ids = rows.select(F.lit(spec.entity).alias("entity"), F.col(spec.delete_column).alias("object_id"), *PACKET_ORDER)
        named = named.unionByName(ids.where(F.col("object_id").isNotNull()).distinct())
    gate = v.summary().select("file_name", "applied_packets", "failed_packet")
    applied = F.col("packet_idx") < F.col("applied_packets")
    reason = F.when(F.col("packet_idx") == F.col("failed_packet"), "invalid").otherwise("skipped")
    packet = F.struct(*PACKET_ORDER, F.when(~applied, reason).alias("reason"))
    last = named.join(gate, "file_name").groupBy("entity", "object_id").agg(
        F.max(packet).alias("last"), F.max(F.when(applied, F.col("file_name"))).alias("last_applied_file")
    )
    return last.where("last.reason is not null").select("entity", "object_id", "last.*", "last_applied_file")


def lost_changes(spark: SparkSession, root: str) -> DataFrame:
    """Objects whose newest change never reached the stored tables, with the packet that failed or was skipped."""
    return lost_changes_of(_validation(spark, root))


def load_report(spark: SparkSession, root: str) -> DataFrame:
    """Per request: ok or error, packet count, first failing packet and the kind of error."""
    return load_report_of(_validation(spark, root).summary())


def _applied(spark: SparkSession, root: str, table: str) -> DataFrame:
    v = _validation(spark, root)
    summary = with_epochs(v.summary())
    if table not in v.normalized:
        spec = PRESET.by_table(table)
        return spark.createDataFrame([], spec.schema(with_audit=False)).select(
            "*", F.lit(None).cast("string").alias("file_name"), F.lit(None).cast("int").alias("packet_idx")
        )
    return applied_rows(v, summary, table)


def apply_packets(spark: SparkSession, root: str) -> DataFrame:
    """Surviving transfer goods lists: all rows of the last applied packet naming each transfer."""
    rows = _applied(spark, root, "doc_link_goods_transfers")
    last = latest_per_scope(rows, ["transfer_id"], ["file_name", "packet_idx"])
    return last.select("transfer_id", "goods_id", "file_name", "packet_idx")


def upsert_by_key(spark: SparkSession, root: str) -> DataFrame:
    """Goods upserted by id from the change packets; a re-sent item replaces the whole stored row."""
    rows = _applied(spark, root, "ref_goods")
    batch = latest_per_scope(rows, ["id"], ["file_name", "packet_idx"])
    cols = ["id", "barcode", "receipt_id", "client_id", "goods_type_id", "weight", "amount", "by_weight", "total_places"]
    stored = read_table(spark, root, "ref_goods").select(*cols)
    return replace_scope(stored, batch.select(*cols), ["id"])


def resent_requests(spark: SparkSession, root: str) -> DataFrame:
    """Files whose body repeats an earlier file's body exactly, with the first file that had it."""
    req = change_requests(spark, root).select("file_name", F.xxhash64("body").alias("h"), "body")
    first = req.groupBy("h", "body").agg(F.min("file_name").alias("first_file_name"))
    return (
        req.join(first, ["h", "body"])
        .filter(F.col("file_name") != F.col("first_file_name"))
        .select("file_name", "first_file_name")
    )


def _stored(spark: SparkSession, root: str, names=INGEST_TABLES) -> dict[str, DataFrame]:
    return {n: read_table(spark, root, n) for n in names}


def ingest_outcome(
    spark: SparkSession, root: str, apply_tombstones: bool = True, stored: bool = True, names=INGEST_TABLES
):
    requests = change_requests(spark, root)
    tables = _stored(spark, root, names) if stored else {}
    return ingest(requests, tables, load_time(requests), PRESET, apply_tombstones)


def tombstone_drain(spark: SparkSession, root: str) -> DataFrame:
    """Tombstones still queued after the batch: those after the last complete request."""
    out = ingest_outcome(spark, root)
    return out.tables[QUEUE].select("object_id", "name_metadata")


def ingest_requests(spark: SparkSession, root: str) -> DataFrame:
    """Row count of every table in a store after applying the change requests in order.

    Only the partitions that change are rewritten; the load report is written beside the store.
    """
    work = scratch_path(spark, "ingest")
    store = f"{work}/store"
    init_store(spark, store, _stored(spark, root), PRESET)
    requests = change_requests(spark, root)
    outcome = apply_to_store(spark, requests, store, PRESET, load_time(requests))
    load_report_of(outcome.summary).write.parquet(f"{work}/load_report")
    return table_counts(read_store(spark, store))


def affected_months(spark: SparkSession, root: str) -> DataFrame:
    """Months of transfers and expense registers touched by the change requests (old and new dates)."""
    return affected_months_of(ingest_outcome(spark, root))


def _tombstones(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "deleted_object").select("object_id", "name_metadata").distinct()


def tombstone_delete(spark: SparkSession, root: str) -> DataFrame:
    """Per queued tombstone: applied or rejected, and the rows it removes from its own table.

    A tombstone may name the queue itself; it then removes the queued rows of its object.
    """
    stones = _tombstones(spark, root)
    counts = []
    for table in ("doc_transfers", "ref_goods", QUEUE):
        ids = F.col(PRESET.by_table(table).delete_column).alias("object_id")
        per_id = read_table(spark, root, table).groupBy(ids).agg(F.count(F.lit(1)).alias("n"))
        counts.append(per_id.withColumn("table_name", F.lit(table)))
    per = functools.reduce(DataFrame.unionByName, counts)
    known = stones.filter(F.col("name_metadata").isin(*PRESET.entities))
    known = known.withColumn("table_name", F.element_at(table_map(), F.col("name_metadata")))
    applied = known.join(per, ["table_name", "object_id"], "left").select(
        "object_id", "name_metadata", F.lit("applied").alias("status"),
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("deleted_rows"),
    )
    rejected = unknown_tombstones(stones, PRESET).select(
        "object_id", "name_metadata", F.lit("rejected").alias("status"), F.lit(None).cast("bigint").alias("deleted_rows")
    )
    return applied.unionByName(rejected)


__all__ = [
    "accept_prefix",
    "affected_months",
    "apply_packets",
    "ingest_requests",
    "load_report",
    "lost_changes",
    "normalize_rows",
    "packets_rejected",
    "packets_route",
    "packets_unnest",
    "resent_requests",
    "rows_rejected",
    "tombstone_delete",
    "tombstone_drain",
    "upsert_by_key",
]
