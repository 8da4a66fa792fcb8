"""Jobs that write the store: first load, scope replacement and draining the tombstone queue.

Every job works on a store folder laid out by :mod:`costweave.sources.store`
(month-dated tables by month, the others by scope bucket) and rewrites only
the partitions whose rows change.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costweave.operators.maintenance import (
    delete_columns,
    delete_matching,
    replace_scope,
    tombstone_targets,
    unknown_tombstones,
)
from costweave.plans.ingest import IngestOutcome, ingest, table_counts
from costweave.plans.registry import PRESET, Registry
from costweave.plans.store_jobs import TouchedPartitions
from costweave.session import ensure_checkpoint_dir, scratch_path
from costweave.sources.store import StoreChange, init_store, partition_column, read_store
from costweave.sources.requests import read_change_files
from costweave.sources.tables import read_table

QUEUE = "deleted_object"


def first_load(
    requests: DataFrame, store: str, loaded_at: dt.datetime, registry: Registry = PRESET
) -> IngestOutcome:
    """Load change requests into an empty store; tombstones are stored in the queue, not applied."""
    outcome = ingest(requests, {}, loaded_at, registry, apply_tombstones=False)
    init_store(requests.sparkSession, store, outcome.tables, registry)
    return outcome


def load_folder(spark: SparkSession, folder: str, store: str, log: str, registry: Registry = PRESET) -> IngestOutcome:
    """First load from a folder of ``*.json`` change files (file-name order).

    Files that cannot be read are skipped and listed in the table ``log`` with their ``reason``: ``not_utf8``, or
    ``malformed`` for a body that isn't a JSON list. The others load, whatever their packets hold.
    """
    ensure_checkpoint_dir(spark)
    # Many small files are slow to open, so each is opened once.
    requests = read_change_files(spark, folder).checkpoint(eager=True)
    stamp = requests.agg(F.max("received_at")).first()[0] or dt.datetime.now(dt.timezone.utc)
    outcome = first_load(requests.where(F.col("body").isNotNull()), store, stamp, registry)
    not_utf8 = requests.where(F.col("body").isNull()).select("file_name", F.lit("not_utf8").alias("reason"))
    malformed = outcome.report.where("error_kind = 'malformed'").select("file_name", F.col("error_kind").alias("reason"))
    not_utf8.unionByName(malformed).write.mode("overwrite").parquet(log)
    return outcome


def replace_scopes_in_store(
    spark: SparkSession, store: str, table: str, batch: DataFrame, registry: Registry = PRESET
) -> DataFrame:
    """Replace every scope named by ``batch`` in a stored table; repeating the call changes nothing."""
    spec, touched = registry.by_table(table), TouchedPartitions(registry)
    no_deletions = spark.createDataFrame([], "column_name string, object_id string")
    current = touched(table, read_store(spark, store, with_partitions=True)[table], batch, no_deletions)
    rows = replace_scope(current.drop(partition_column(spec)), batch, spec.scope_columns)
    change = StoreChange(spark, store)
    change.rewrite(spec, rows, touched.values[table])
    change.publish()
    return read_store(spark, store)[table]


def drain_queue(spark: SparkSession, store: str, registry: Registry = PRESET) -> DataFrame:
    """Apply every queued tombstone with its one-level cascades, then empty the queue.

    All tombstones apply against the tables as they are; tombstones of
    unknown entities are returned as rejected. Only partitions with deleted
    rows are written again, and all tables change at once.
    """
    tables, touched = read_store(spark, store, with_partitions=True), TouchedPartitions(registry)
    stones = tables[QUEUE].select("object_id", "name_metadata").distinct().checkpoint(eager=True)
    deletions = tombstone_targets(stones, registry, list(tables)).checkpoint(eager=True)
    change = StoreChange(spark, store)
    for name, stored in tables.items():
        cols, spec = delete_columns(registry, name), registry.by_table(name)
        if name == QUEUE or not cols:
            continue
        own = touched(name, stored, None, deletions.filter(F.col("table_name") == name)).drop(partition_column(spec))
        if touched.values[name]:
            change.rewrite(spec, delete_matching(own, deletions, name, cols), touched.values[name])
    queue = registry.by_table(QUEUE)
    change.replace(queue, tables[QUEUE].drop(partition_column(queue)).limit(0))
    change.publish()
    return unknown_tombstones(stones, registry)


# --- queries over a test folder ------------------------------------------------------------------


def bulk_load(spark: SparkSession, root: str) -> DataFrame:
    """First load of all change requests into a new store; row count of every table written."""
    store = scratch_path(spark, "first-load")
    requests = read_table(spark, root, "change_requests")
    stamp = requests.agg(F.max("received_at")).first()[0]
    first_load(requests, store, stamp)
    return table_counts(read_store(spark, store)).filter(F.col("row_count") > 0)


def replace_transfer_goods_lists(spark: SparkSession, root: str) -> DataFrame:
    """Transfer goods lists in a store after replacing the scopes of the applied packets (applied twice)."""
    from costweave.plans.ingest_jobs import apply_packets

    store = scratch_path(spark, "scopes")
    init_store(spark, store, {"doc_link_goods_transfers": read_table(spark, root, "doc_link_goods_transfers")}, PRESET)
    batch = apply_packets(spark, root).select("transfer_id", "goods_id").checkpoint(eager=True)
    replace_scopes_in_store(spark, store, "doc_link_goods_transfers", batch)
    return replace_scopes_in_store(spark, store, "doc_link_goods_transfers", batch).select("transfer_id", "goods_id")


CASCADE_TABLES = ("doc_transfers", "doc_link_goods_transfers", "reg_goods_location", "reg_direct_expenses", "ref_goods")


def cascade_delete(spark: SparkSession, root: str) -> DataFrame:
    """Sizes of the five tables before and after draining the queue with cascades (written to a store)."""
    store = scratch_path(spark, "cascade")
    init_store(spark, store, {n: read_table(spark, root, n) for n in (*CASCADE_TABLES, QUEUE)}, PRESET)
    before = table_counts(read_store(spark, store)).withColumnRenamed("row_count", "rows_before")
    before = before.checkpoint(eager=True)
    drain_queue(spark, store)
    after = table_counts(read_store(spark, store)).withColumnRenamed("row_count", "rows_after")
    return before.join(after, "table_name").filter(F.col("table_name").isin(*CASCADE_TABLES))


__all__ = ["bulk_load", "cascade_delete", "drain_queue", "first_load", "load_folder", "replace_transfer_goods_lists"]
