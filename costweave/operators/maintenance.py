"""Table maintenance as pure functions from DataFrames to a table's next state.

* :func:`latest_per_scope` keeps, for every scope, all rows of the last
  packet naming it (a scope keeps many rows, so this is not a
  de-duplication);
* :func:`replace_scope` drops every stored row whose scope appears in a
  batch and adds the batch; an empty batch changes nothing, and applying
  the same batch twice gives the same table;
* :func:`tombstone_targets` turns tombstones into ``(table, column, id)``
  deletions through each entity's own delete column and its cascade rules;
* :func:`delete_matching` removes the rows those deletions name.

Every step is a join (anti, semi or equi); nothing is collected.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costweave.specs import Registry


def latest_per_scope(batch: DataFrame, scope: Sequence[str], order: Sequence[str]) -> DataFrame:
    """All rows of the last packet (greatest ``order`` tuple) naming each scope.

    The last packet per scope comes from a partial aggregate, so a scope
    spread over many packets is never gathered in one task before the join.
    Neither side is broadcast, since both grow with the batch.
    """
    seq = F.struct(*[F.col(c) for c in order])
    last = batch.groupBy(*scope).agg(F.max(seq).alias("__last"))
    return (
        batch.withColumn("__seq", seq)
        .join(last.hint("merge"), list(scope))
        .filter(F.col("__seq") == F.col("__last"))
        .drop("__seq", "__last")
    )


def replace_scope(target: DataFrame, batch: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Remove every ``target`` row whose scope is in ``batch``, then add the batch rows."""
    names = batch.select(*scope).distinct()
    kept = target.join(names, list(scope), "left_anti")
    return kept.unionByName(batch, allowMissingColumns=True)



def tombstone_targets(tombstones: DataFrame, registry: Registry, tables: Sequence[str] | None = None) -> DataFrame:
    """Deletions named by tombstones: ``table_name, column_name, object_id`` plus any extra columns.

    A tombstone ``(object_id, name_metadata)`` of a registered entity deletes
    the rows of the entity's own table whose delete column equals the id, and
    the rows of each cascade child whose rule column equals it (one level).
    ``tables`` limits the result to tables that exist. Tombstones of unknown
    entities produce nothing here (see :func:`unknown_tombstones`).
    """
    pairs = []
    for spec in registry.specs:
        if spec.table == "deleted_object":
            continue
        pairs.append((spec.entity, spec.table, spec.delete_column))
        for rule in registry.cascades.get(spec.entity, ()):
            pairs.append((spec.entity, rule.table, rule.column))
    if tables is not None:
        allowed = set(tables)
        pairs = [p for p in pairs if p[1] in allowed]
    spark = tombstones.sparkSession
    rules = F.broadcast(
        spark.createDataFrame(pairs, "name_metadata string, table_name string, column_name string")
    )
    return tombstones.join(rules, "name_metadata")


def unknown_tombstones(tombstones: DataFrame, registry: Registry) -> DataFrame:
    """Tombstones whose entity is not registered, with ``reason`` = 'unknown_entity'."""
    known = F.col("name_metadata").isin(*registry.entities)
    return tombstones.filter(~known | F.col("name_metadata").isNull()).withColumn(
        "reason", F.lit("unknown_entity")
    )


def delete_columns(registry: Registry, table_name: str) -> list[str]:
    """Columns of ``table_name`` that tombstones can match, from the specs and cascade rules."""
    cols = []
    for spec in registry.specs:
        if spec.table == table_name and spec.table != "deleted_object":
            cols.append(spec.delete_column)
        for rule in registry.cascades.get(spec.entity, ()):
            if rule.table == table_name:
                cols.append(rule.column)
    return list(dict.fromkeys(cols))


def delete_matching(table: DataFrame, deletions: DataFrame, table_name: str, columns: Sequence[str]) -> DataFrame:
    """Rows of ``table`` not named by ``deletions`` (``table_name, column_name, object_id``).

    ``columns`` are the columns of this table that deletions can match (see
    :func:`delete_columns`).
    """
    mine = deletions.filter(F.col("table_name") == table_name)
    for column in columns:
        ids = mine.filter(F.col("column_name") == column).select(F.col("object_id").alias(column)).distinct()
        table = table.join(ids, column, "left_anti")
    return table
