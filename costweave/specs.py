"""Entity specs: how an entity's JSON rows map onto a stored table.

A :class:`TableSpec` names the table, the entity name, its columns with
their JSON keys and types, the primary key, the *scope* (the columns naming
the group of rows one packet replaces; the key when not declared) and
whether the table is laid out by month. A :class:`Registry` holds specs and
one-level cascade rules; the freight preset lives in
:mod:`costweave.plans.registry`.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

_TYPES = {
    "uuid": T.StringType(),
    "text": T.StringType(),
    "money": T.DecimalType(18, 4),
    "double": T.DoubleType(),
    "int": T.IntegerType(),
    "bool": T.BooleanType(),
    "ts": T.TimestampNTZType(),
    "tstz": T.TimestampType(),
}


@dataclass(frozen=True)
class Field:
    """One stored column: its name, the ERP key it comes from, its type and text limit."""

    name: str
    erp: str
    kind: str
    length: int | None = None

    @property
    def spark_type(self) -> T.DataType:
        return _TYPES[self.kind]


@dataclass(frozen=True)
class TableSpec:
    table: str
    entity: str
    fields: tuple[Field, ...]
    key: tuple[str, ...]
    scope: tuple[str, ...] | None = None
    by_month: bool = False
    audit: bool = True

    @property
    def scope_columns(self) -> tuple[str, ...]:
        return self.scope or self.key

    @property
    def delete_column(self) -> str:
        """Column a tombstone matches: the declared scope, else the first key column."""
        return (self.scope or self.key)[0]

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.fields]

    def schema(self, with_audit: bool = True) -> T.StructType:
        cols = [T.StructField(f.name, f.spark_type, True) for f in self.fields]
        if with_audit and self.audit:
            cols.append(T.StructField("created_at", T.TimestampType(), True))
        return T.StructType(cols)

    def __post_init__(self):
        names = self.columns
        for c in (*self.key, *(self.scope or ())):
            if c not in names:
                raise ValueError(f"{self.table}: key or scope column {c!r} is not a field")
        if self.scope and not set(self.scope) <= set(self.key):
            raise ValueError(f"{self.table}: the scope must be a subset of the key")


@dataclass(frozen=True)
class CascadeRule:
    """Rows of ``table`` whose ``column`` equals a deleted object's id go with it (one level)."""

    table: str
    column: str


@dataclass(eq=False)
class Registry:
    """A set of entity specs plus cascade rules; the unit the ingest operators work with."""

    specs: tuple[TableSpec, ...]
    cascades: dict[str, tuple[CascadeRule, ...]] = field(default_factory=dict)
    tombstone_entity: str = "ТП_ДанныеНаУдаление"

    def __post_init__(self):
        entities = [s.entity for s in self.specs]
        tables = [s.table for s in self.specs]
        if len(set(entities)) != len(entities) or len(set(tables)) != len(tables):
            raise ValueError("entity names and table names must be unique")

    def by_entity(self, entity: str) -> TableSpec:
        for s in self.specs:
            if s.entity == entity:
                return s
        raise KeyError(entity)

    def by_table(self, table: str) -> TableSpec:
        for s in self.specs:
            if s.table == table:
                return s
        raise KeyError(table)

    @property
    def entities(self) -> list[str]:
        return [s.entity for s in self.specs]

    def with_specs(self, *extra: TableSpec, cascades: dict[str, tuple[CascadeRule, ...]] | None = None) -> Registry:
        merged = dict(self.cascades)
        merged.update(cascades or {})
        return Registry(tuple(self.specs) + tuple(extra), merged, self.tombstone_entity)
