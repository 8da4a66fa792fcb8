"""The past of stored documents, rebuilt from the change requests that made it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costweave.operators.maintenance import latest_per_scope, tombstone_targets
from costweave.operators.versions import unchanged_periods
from costweave.plans.ingest import QUEUE, Validation, applied_rows, conform_rows, tombstones_by_epoch, with_epochs
from costweave.plans.registry import PRESET, Registry
from costweave.sources.tables import read_table


def document_versions(
    requests: DataFrame, stored: DataFrame, queue: DataFrame, table: str, registry: Registry = PRESET
) -> DataFrame:
    """Every version of each document of ``table`` over a batch of requests (``file_name, body, received_at``).

    A document is known by the first scope column of its table, and its header after a request is its row with the latest
    ``date``. ``stored`` and ``queue`` are the table and the tombstone queue before the batch. Returns the columns of the
    table, the request that brought the version (``from_file, valid_from``; null if it was stored before) and the one that
    replaced or deleted it (``to_file, valid_to``; null if it still stands). A document that is sent again unchanged stays
    in its version.
    """
    spec, queue_spec = registry.by_table(table), registry.by_table(QUEUE)
    key = spec.scope_columns[0]
    v = Validation(requests, registry)
    summary = with_epochs(v.summary())
    times = requests.select("file_name", "received_at")
    moment = F.struct("file_name", "received_at")
    header = F.max_by(F.struct(*spec.columns), F.col("date")).alias("header")

    # Within a request the last packet naming a document counts; tombstones run after all packets.
    states = stored.groupBy(key).agg(header).select(key, F.lit(None).cast("string").alias("file_name"), "header", F.lit(0).alias("step"))
    if table in v.normalized:
        sent = latest_per_scope(applied_rows(v, summary, table), ["file_name", key], ["packet_idx"])
        states = states.unionByName(sent.groupBy(key, "file_name").agg(header).withColumn("step", F.lit(0)))
    queued = applied_rows(v, summary, QUEUE).withColumn("created_at", F.lit(None)) if QUEUE in v.normalized else None
    stones = tombstones_by_epoch(conform_rows(queue, queue_spec), queued, queue_spec)
    deletions = tombstone_targets(stones, registry, [table]).where(F.col("column_name") == key)
    ran = deletions.join(summary.where("complete").select("epoch", "file_name"), "epoch")
    gone = ran.select(F.col("object_id").alias(key), "file_name", F.lit(None).cast(states.schema["header"].dataType).alias("header"), F.lit(1).alias("step"))

    last = states.unionByName(gone).groupBy(key, "file_name").agg(F.max_by("header", "step").alias("header"))
    events = last.join(times, "file_name", "left").withColumn("at", F.when(F.col("file_name").isNotNull(), moment))
    return unchanged_periods(events, key, "at", "header").select(
        "header.*",
        F.col("at.file_name").alias("from_file"),
        F.col("at.received_at").alias("valid_from"),
        F.col("until.file_name").alias("to_file"),
        F.col("until.received_at").alias("valid_to"),
    )


def transfer_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each transfer header, with the change file that brought it and the one that ended it."""
    requests, transfers, queue = (read_table(spark, root, n) for n in ("change_requests", "doc_transfers", QUEUE))
    return document_versions(requests, transfers, queue, "doc_transfers")
