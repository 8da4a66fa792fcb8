"""Applying batches of ERP change requests to the stored tables.

Requests apply in file-name order, as if one after another:

1. a packet is valid when its entity is registered, its rows are a list and
   every row meets its spec with no key repeated inside the packet;
2. a request applies its packets before its first invalid one; it is
   *complete* when all of them are valid and the body parses;
3. for every scope, all rows of the last applied packet naming it replace
   the stored rows of that scope;
4. after every complete request the whole tombstone queue is applied (each
   registered tombstone deletes its object and one level of children) and
   consumed; tombstones of unknown entities are rejected and consumed too.

The sequence is evaluated in one pass, with no loop over requests. Each
request gets an *epoch*: one plus the number of complete requests before
it. A tombstone queued by request ``r`` runs at the end of the first
complete request at or after ``r``, i.e. at epoch ``epoch(r)``, provided
that many complete requests exist. A row written by request ``r`` is deleted
exactly when a tombstone for it runs at an epoch ``>= epoch(r)``; stored rows
have epoch 0. Rows written after a deletion therefore come back, as they
would with request-by-request processing.
"""

from __future__ import annotations

import datetime as dt
import functools
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from costweave.functions.months import month_start
from costweave.operators.maintenance import (
    delete_columns,
    latest_per_scope,
    tombstone_targets,
    unknown_tombstones,
)
from costweave.operators.ranking import running_count
from costweave.operators.validation import normalize, repeated_keys
from costweave.plans.registry import PRESET, Registry, TableSpec
from costweave.session import ensure_checkpoint_dir, scratch_path
from costweave.sources.requests import packets_of, parse_requests, rows_of
from costweave.sources.store import subfolders

PACKET_ORDER = ("file_name", "packet_idx")
QUEUE = "deleted_object"


def envelope_errors(packets: DataFrame, registry: Registry = PRESET) -> DataFrame:
    """Add ``error``: 'unknown_entity' (missing, not text or unregistered), then 'rows_not_list'."""
    registered = F.col("entity").isin(*registry.entities)
    return packets.withColumn(
        "error",
        F.when(F.col("entity").isNull() | ~registered, F.lit("unknown_entity")).when(
            F.col("rows").isNull(), F.lit("rows_not_list")
        ),
    )


def table_map(registry: Registry = PRESET) -> Column:
    """Literal map from entity name to table name."""
    pairs = []
    for s in registry.specs:
        pairs += [F.lit(s.entity), F.lit(s.table)]
    return F.create_map(*pairs)


class Validation:
    """Envelope and row checks of a batch of requests (``file_name, body``); each check runs when it is first needed."""

    def __init__(self, requests: DataFrame, registry: Registry = PRESET):
        self.registry = registry
        ensure_checkpoint_dir(requests.sparkSession)
        # A few large input files are spread over many parse tasks. Later steps read the checkpoint, not the bodies.
        bodies = requests.select("file_name", "body").repartition("file_name")
        self.parsed = parse_requests(bodies).drop("body").checkpoint(eager=True)
        self.packets = envelope_errors(packets_of(self.parsed), registry)

    @functools.cached_property
    def routed(self) -> dict[str, DataFrame]:
        """The raw rows of every table that the requests name, written once and then read table by table."""
        spark = self.parsed.sparkSession
        folder = scratch_path(spark, "routed-rows")
        rows = rows_of(self.packets.filter(F.col("error").isNull()))
        rows.withColumn("table_name", F.element_at(table_map(self.registry), F.col("entity"))).write.partitionBy(
            "table_name"
        ).parquet(folder)
        present = {name.partition("=")[2] for name in subfolders(spark, folder)}
        # With the schema given, Spark needs no job per table to find it out.
        reader = spark.read.schema(rows.schema)
        return {s.table: reader.parquet(f"{folder}/table_name={s.table}") for s in self.registry.specs if s.table in present}

    def _normalized(self, table: str) -> DataFrame:
        rows = normalize(self.routed[table], self.spec(table), keep=("file_name", "packet_idx", "row_idx"))
        return rows.checkpoint(eager=True)

    @functools.cached_property
    def normalized(self) -> dict[str, DataFrame]:
        """Typed rows with their ``errors`` for every table that the requests name."""
        # One independent job per table: submit them together so they share the cluster.
        with ThreadPoolExecutor(max_workers=max(1, min(8, len(self.routed)))) as pool:
            return dict(zip(self.routed, pool.map(self._normalized, self.routed)))

    def normalized_table(self, table: str) -> DataFrame | None:
        """The typed rows of one table; None if the requests don't name it."""
        return self._normalized(table) if table in self.routed else None

    def spec(self, table: str) -> TableSpec:
        return self.registry.by_table(table)

    def bad_rows(self) -> DataFrame:
        """Rows failing their spec or repeating a key in their packet: ``file_name, packet_idx, row_idx, entity``."""
        parts = []
        for table, norm in self.normalized.items():
            spec = self.spec(table)
            failed = norm.filter(F.size("errors") > 0).select(*PACKET_ORDER, "row_idx")
            dups = repeated_keys(norm, spec, PACKET_ORDER)
            parts.append(failed.unionByName(dups).distinct().withColumn("entity", F.lit(spec.entity)))
        if not parts:
            return self.parsed.sparkSession.createDataFrame(
                [], "file_name string, packet_idx int, row_idx int, entity string"
            )
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def packet_bad_rows(self) -> DataFrame:
        """Packets voided by bad rows: ``file_name, packet_idx, entity, bad_rows, first_bad_row``."""
        return self.bad_rows().groupBy(*PACKET_ORDER, "entity").agg(
            F.count(F.lit(1)).cast("int").alias("bad_rows"), F.min("row_idx").cast("int").alias("first_bad_row")
        )

    def rejected_packets(self) -> DataFrame:
        """Invalid envelopes: unparseable bodies ('malformed') and packets failing the envelope check."""
        malformed = self.parsed.filter(~F.col("parse_ok")).select(
            "file_name",
            F.lit(None).cast("int").alias("packet_idx"),
            F.lit(None).cast("string").alias("entity"),
            F.lit("malformed").alias("error"),
        )
        bad = self.packets.filter(F.col("error").isNotNull()).select("file_name", "packet_idx", "entity", "error")
        return malformed.unionByName(bad)

    def summary(self) -> DataFrame:
        """Per request: ``file_name, parse_ok, items, failed_packet, error_kind, applied_packets, complete``."""
        fails = self.packets.filter(F.col("error").isNotNull()).select(
            *PACKET_ORDER, F.col("error").alias("kind")
        ).unionByName(self.packet_bad_rows().select(*PACKET_ORDER, F.lit("bad_row").alias("kind")))
        first = fails.groupBy("file_name").agg(
            F.min("packet_idx").alias("first_fail"), F.min_by("kind", "packet_idx").alias("first_kind")
        )
        s = self.parsed.select("file_name", "parse_ok", "items").join(first, "file_name", "left")
        return s.select(
            "file_name",
            "parse_ok",
            "items",
            F.when(F.col("parse_ok"), F.col("first_fail")).cast("int").alias("failed_packet"),
            F.when(~F.col("parse_ok"), F.lit("malformed")).otherwise(F.col("first_kind")).alias("error_kind"),
            F.when(F.col("parse_ok"), F.coalesce(F.col("first_fail"), F.col("items"))).otherwise(0)
            .cast("int").alias("applied_packets"),
            (F.col("parse_ok") & F.col("first_fail").isNull()).alias("complete"),
        )


def load_report_of(summary: DataFrame) -> DataFrame:
    """One row per request: ``file_name, status, items, failed_packet, error_kind``."""
    return summary.select(
        "file_name",
        F.when(F.col("complete"), F.lit("ok")).otherwise(F.lit("error")).alias("status"),
        "items",
        "failed_packet",
        "error_kind",
    )


def with_epochs(summary: DataFrame) -> DataFrame:
    """Add ``epoch`` = 1 + number of complete requests before this one (file-name order)."""
    counted = running_count(summary, [F.col("file_name").asc()], F.col("complete"), "complete_before")
    return counted.withColumn("epoch", F.col("complete_before") + 1).drop("complete_before").checkpoint(eager=True)


def applied_rows(v: Validation, summary: DataFrame, table: str) -> DataFrame:
    """Rows of the applied packets of one table, with their request's ``epoch``."""
    gate = summary.select("file_name", "applied_packets", "epoch")
    return (
        v.normalized[table]
        .join(gate, "file_name")
        .filter(F.col("packet_idx") < F.col("applied_packets"))
        .drop("applied_packets", "errors")
    )


#: Given a table's name, its stored rows, the batch's rows for it (or None) and the deletions that may hit it, with columns
#: ``column_name, object_id``: the stored rows to work on.
Narrow = Callable[[str, DataFrame, DataFrame | None, DataFrame], DataFrame]


@dataclass
class IngestOutcome:
    """The state after a batch and what changed on the way."""

    tables: dict[str, DataFrame]
    removed: dict[str, DataFrame]
    added: dict[str, DataFrame]
    report: DataFrame
    summary: DataFrame
    rejected_tombstones: DataFrame
    validation: Validation


def _empty(spark: SparkSession, spec: TableSpec) -> DataFrame:
    return spark.createDataFrame([], spec.schema())


def conform_rows(df: DataFrame, spec: TableSpec, extra: tuple[str, ...] = ()) -> DataFrame:
    """The spec's columns in order (missing ones null), ``created_at``, then any ``extra`` columns."""
    cols = [
        (F.col(f.name) if f.name in df.columns else F.lit(None)).cast(f.spark_type).alias(f.name)
        for f in spec.fields
    ]
    audit = F.col("created_at") if "created_at" in df.columns else F.lit(None)
    return df.select(*cols, audit.cast("timestamp").alias("created_at"), *extra)


def tombstones_by_epoch(stored: DataFrame, queued: DataFrame | None, spec: TableSpec) -> DataFrame:
    """All tombstones with the ``epoch`` at whose end they run: 1 for stored ones, their request's for ``queued`` ones."""
    instances = stored.withColumn("epoch", F.lit(1).cast("bigint"))
    return instances if queued is None else instances.unionByName(conform_rows(queued, spec, ("epoch",)))


def ingest(
    requests: DataFrame,
    stored: dict[str, DataFrame],
    loaded_at: dt.datetime,
    registry: Registry = PRESET,
    apply_tombstones: bool = True,
    narrow: Narrow | None = None,
) -> IngestOutcome:
    """Apply a batch of requests (``file_name, body``) to the ``stored`` tables.

    ``stored`` maps table names to their current content (missing tables
    start empty). With ``apply_tombstones=False`` (a first load) tombstones
    stay queued. ``loaded_at`` stamps ``created_at`` of every written row.
    ``narrow`` may leave out stored rows that the batch can't change; the
    resulting tables then lack them too.
    """
    spark = requests.sparkSession
    v = Validation(requests, registry)
    summary = with_epochs(v.summary())
    complete_total = summary.agg(F.sum(F.col("complete").cast("long"))).first()[0] or 0
    stamp = F.lit(loaded_at).cast("timestamp")

    def batch_rows(table: str) -> DataFrame:
        """The rows that the batch leaves in one table, worked out once since several steps read them."""
        rows = applied_rows(v, summary, table).withColumn("created_at", stamp)
        if table != QUEUE:  # every queued instance counts, see below
            rows = latest_per_scope(rows, v.spec(table).scope_columns, PACKET_ORDER)
        return rows.checkpoint(eager=True)

    with ThreadPoolExecutor(max_workers=max(1, min(8, len(v.normalized)))) as pool:
        batches = dict(zip(v.normalized, pool.map(batch_rows, v.normalized)))

    queue_spec = registry.by_table(QUEUE)
    stored_queue = conform_rows(stored[QUEUE], queue_spec) if QUEUE in stored else _empty(spark, queue_spec)
    instances = tombstones_by_epoch(stored_queue, batches.get(QUEUE), queue_spec)
    if apply_tombstones:
        consumed = instances.filter(F.col("epoch") <= F.lit(complete_total))
        remaining = instances.filter(F.col("epoch") > F.lit(complete_total))
    else:
        consumed = instances.limit(0)
        remaining = instances
    deletions = tombstone_targets(consumed.select("object_id", "name_metadata", "epoch"), registry).select(
        "table_name", "column_name", "object_id", "epoch"
    )
    rejected = unknown_tombstones(consumed.select("object_id", "name_metadata", "epoch"), registry)
    queue_final = remaining.groupBy("object_id", "name_metadata").agg(F.max("created_at").alias("created_at"))

    deletions = deletions.checkpoint(eager=True)
    names = [t for t in dict.fromkeys([*stored, *batches]) if t != QUEUE]

    def settle(table: str) -> DataFrame:
        """Every stored and new row of one table, flagged as replaced, deleted or kept."""
        spec = registry.by_table(table)
        if table not in stored:
            base = _empty(spark, spec)
        elif narrow is None:
            base = conform_rows(stored[table], spec)
        else:
            own = deletions.filter(F.col("table_name") == table)
            base = conform_rows(narrow(table, stored[table], batches.get(table), own), spec)
        base = base.withColumn("__epoch", F.lit(0).cast("bigint"))
        if table in batches:
            batch = conform_rows(batches[table], spec, ("epoch",)).withColumnRenamed("epoch", "__epoch")
            scopes = batch.select(*spec.scope_columns).distinct().withColumn("__named", F.lit(True))
            base = base.join(scopes, list(spec.scope_columns), "left").select(
                *base.columns, F.coalesce(F.col("__named"), F.lit(False)).alias("__replaced")
            )
            rows = base.unionByName(batch.withColumn("__replaced", F.lit(False)))
        else:
            rows = base.withColumn("__replaced", F.lit(False))
        cols = delete_columns(registry, table)
        if cols and apply_tombstones:
            rows = _flag_deleted(rows, deletions, table, cols)
        else:
            rows = rows.withColumn("__deleted", F.lit(False))
        return rows.checkpoint(eager=True)

    # One independent job per table, submitted together.
    with ThreadPoolExecutor(max_workers=max(1, min(8, len(names)))) as pool:
        settled = dict(zip(names, pool.map(settle, names)))

    tables, removed, added = {}, {}, {}
    for table, rows in settled.items():
        gone = F.col("__replaced") | F.col("__deleted")
        helper = ["__epoch", "__replaced", "__deleted"]
        tables[table] = rows.filter(~gone).drop(*helper)
        removed[table] = rows.filter(gone & (F.col("__epoch") == 0)).drop(*helper)
        added[table] = rows.filter(~gone & (F.col("__epoch") > 0)).drop(*helper)
    tables[QUEUE] = queue_final
    removed[QUEUE] = stored_queue.join(queue_final.select("object_id", "name_metadata"), ["object_id", "name_metadata"], "left_anti")
    added[QUEUE] = queue_final.join(stored_queue.select("object_id", "name_metadata"), ["object_id", "name_metadata"], "left_anti")

    return IngestOutcome(
        tables=tables,
        removed=removed,
        added=added,
        report=load_report_of(summary),
        summary=summary,
        rejected_tombstones=rejected.select("object_id", "name_metadata", "reason"),
        validation=v,
    )


def _flag_deleted(cand: DataFrame, deletions: DataFrame, table: str, columns: list[str]) -> DataFrame:
    """Add ``__deleted``: a tombstone for one of the row's delete columns ran at an epoch >= the row's."""
    mine = deletions.filter(F.col("table_name") == table)
    flags = []
    out = cand
    for i, column in enumerate(columns):
        latest = (
            mine.filter(F.col("column_name") == column)
            .groupBy(F.col("object_id").alias(column))
            .agg(F.max("epoch").alias(f"__d{i}"))
        )
        out = out.join(latest, column, "left")
        flags.append(F.coalesce(F.col(f"__d{i}") >= F.col("__epoch"), F.lit(False)))
    deleted = F.lit(False)
    for f in flags:
        deleted = deleted | f
    return out.withColumn("__deleted", deleted).drop(*[f"__d{i}" for i in range(len(columns))])


def table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """``table_name, row_count`` for every table (one small aggregate per table)."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name, df in sorted(tables.items())
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def affected_months_of(outcome: IngestOutcome, tables=("doc_transfers", "reg_direct_expenses",
                                                       "reg_warehouse_expenses", "reg_general_expenses")) -> DataFrame:
    """Months of the dated tables where a row was added, removed or replaced (old and new dates)."""
    parts = []
    for t in tables:
        if t not in outcome.tables:
            continue
        for df in (outcome.removed[t], outcome.added[t]):
            parts.append(df.select(F.lit(t).alias("table_name"), month_start(F.col("date")).alias("month")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.filter(F.col("month").isNotNull()).distinct()
