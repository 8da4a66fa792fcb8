"""A store of entity tables on shared storage whose changes become visible all at once.

Layout::

    <store>/data/<table>/run=<id>/<month or bucket>=<value>/*.parquet
    <store>/versions/version=<n>/*.parquet

Tables dated by month (transfers and the expense registers) are partitioned by ``month``, every other table by ``bucket``:
a hash of its scope column modulo a fixed number. A version lists, for each table, its schema and the folder of each
partition. Folders never change once they are written: a change writes the partitions it touches into new folders and then
one version that names them beside the untouched ones (see :class:`StoreChange`). A version counts from the moment that
Spark marks it as complete, so a write that is broken off leaves readers with all tables as they were, and a later attempt
starts from these. One writer at a time is assumed.

Readers of an older version are never disturbed. Folders that no recent version names can be removed by the storage's own
rules for old files; nothing here deletes them.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from costweave.functions.months import month_start
from costweave.specs import Registry, TableSpec

BUCKETS = 64
_VERSION = "table_name string, schema string, partition string, folders array<struct<name: string, run: string>>"
#: The file that Spark adds to a folder when all of it is written.
_COMPLETE = "_SUCCESS"
#: How Spark names the folder of a null partition value.
_NO_VALUE = "__HIVE_DEFAULT_PARTITION__"


def partition_column(spec: TableSpec) -> str:
    return "month" if spec.by_month else "bucket"


def partition_value(spec: TableSpec) -> Column:
    if spec.by_month:
        return month_start(F.col("date"))
    return F.pmod(F.xxhash64(F.col(spec.scope_columns[0])), F.lit(BUCKETS)).cast("int")


def _file_system(spark: SparkSession, path: str):
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _file_system(spark, path)
    return fs.exists(hadoop_path)


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Whether Spark has written all of a folder."""
    return exists(spark, f"{folder}/{_COMPLETE}")


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """The names of the folders in a folder; none if it doesn't exist."""
    fs, hadoop_path = _file_system(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path) if status.isDirectory()]


@dataclass
class StoredTable:
    """A table in one version: its schema, its partition column and the run that wrote each partition folder."""

    schema: StructType
    partition: str
    folders: dict[str, str] = field(default_factory=dict)

    def read(self, spark: SparkSession, store: str, name: str) -> DataFrame:
        """The table with its partition column, which lets filters on it skip whole folders."""
        kind = "date" if self.partition == "month" else "integer"
        schema = StructType(self.schema.fields).add(self.partition, kind)
        if not self.folders:
            return spark.createDataFrame([], schema)
        base = f"{store}/data/{name}"
        paths = [f"{base}/{run}/{folder}" for folder, run in sorted(self.folders.items())]
        return spark.read.schema(schema).option("basePath", base).parquet(*paths).drop("run")


def _version_path(store: str, version: int) -> str:
    return f"{store}/versions/version={version}"


def version_numbers(spark: SparkSession, store: str) -> list[int]:
    """All versions ever started, complete or not."""
    return sorted(int(name.partition("=")[2]) for name in subfolders(spark, f"{store}/versions"))


def latest_version(spark: SparkSession, store: str) -> int | None:
    """The version that readers see; None in a store without any."""
    for version in reversed(version_numbers(spark, store)):
        if is_complete(spark, _version_path(store, version)):
            return version
    return None


def stored_tables(spark: SparkSession, store: str, version: int | None = None) -> dict[str, StoredTable]:
    """The tables of a version, by default the latest."""
    version = latest_version(spark, store) if version is None else version
    if version is None:
        return {}
    # One row per table, with one entry per month or bucket.
    rows = spark.read.schema(_VERSION).parquet(_version_path(store, version)).collect()
    return {
        r.table_name: StoredTable(StructType.fromJson(json.loads(r.schema)), r.partition, dict(map(tuple, r.folders)))
        for r in rows
    }


def read_store(
    spark: SparkSession, store: str, version: int | None = None, with_partitions: bool = False
) -> dict[str, DataFrame]:
    """Every table of the store as it is in a version, by default the latest."""
    out = {}
    for name, table in stored_tables(spark, store, version).items():
        rows = table.read(spark, store, name)
        out[name] = rows if with_partitions else rows.drop(table.partition)
    return out


class StoreChange:
    """New contents for some tables of a store, which nobody sees before :meth:`publish`.

    The change builds on ``version`` (by default the latest), whatever has been published since.
    """

    def __init__(self, spark: SparkSession, store: str, version: int | None = None):
        self.spark, self.store = spark, store
        self.tables = stored_tables(spark, store, version)

    def _write(self, spec: TableSpec, rows: DataFrame) -> dict[str, str]:
        part, run = partition_column(spec), f"run={uuid.uuid4().hex}"
        folder = f"{self.store}/data/{spec.table}/{run}"
        placed = rows.withColumn(part, partition_value(spec)).hint("rebalance", part)
        placed.write.partitionBy(part).parquet(folder)
        return dict.fromkeys(subfolders(self.spark, folder), run)

    def replace(self, spec: TableSpec, rows: DataFrame) -> None:
        """Give a table new contents; it may be new."""
        self.tables[spec.table] = StoredTable(rows.schema, partition_column(spec), self._write(spec, rows))

    def rewrite(self, spec: TableSpec, rows: DataFrame, partitions: Iterable[object]) -> None:
        """Give some partitions of a stored table new contents: all of ``rows``. Those without a row go."""
        table = self.tables[spec.table]
        touched = {f"{table.partition}={_NO_VALUE if value is None else value}" for value in partitions}
        untouched = {name: run for name, run in table.folders.items() if name not in touched}
        new = [f for f in rows.schema.fields if f.name not in table.schema.fieldNames()]
        schema = StructType([*table.schema.fields, *new])
        self.tables[spec.table] = StoredTable(schema, table.partition, untouched | self._write(spec, rows))

    def publish(self) -> int:
        """Make all changes visible at once; returns the new version."""
        version = max(version_numbers(self.spark, self.store), default=0) + 1
        rows = [(name, t.schema.json(), t.partition, list(t.folders.items())) for name, t in sorted(self.tables.items())]
        self.spark.createDataFrame(rows, _VERSION).coalesce(1).write.parquet(_version_path(self.store, version))
        return version


def init_store(spark: SparkSession, store: str, frames: dict[str, DataFrame], registry: Registry) -> None:
    """Start a store from whole tables."""
    change = StoreChange(spark, store)
    for name, rows in frames.items():
        change.replace(registry.by_table(name), rows)
    change.publish()
