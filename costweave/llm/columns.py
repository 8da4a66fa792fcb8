"""Column expressions and joins that several text operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Tables of ids are broadcast up to this many rows; beyond, both sides of a join are shuffled.
BROADCAST_ROWS = 4_000_000
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z and leave every other character alone.

    ``lower`` does the same on pure ASCII and is much faster than ``translate``.
    """
    ascii_only = F.octet_length(text) == F.char_length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, _UPPER, _UPPER.lower()))


def unused(df: DataFrame, name: str) -> str:
    """``name``, with as many underscores in front as it takes to differ from all columns of ``df`` (in any case)."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def text_key(text: Column) -> Column:
    """A 64-bit hash of a text; with the document id it tells apart rows that share an id."""
    return F.xxhash64(text)


def broadcast_if_small(ids: DataFrame) -> DataFrame:
    """Mark a checkpointed table of ids for broadcast if its row count is within ``BROADCAST_ROWS``."""
    return F.broadcast(ids) if ids.count() <= BROADCAST_ROWS else ids


def _join_named(docs: DataFrame, named: DataFrame, how: str, doc_id: str, text: str) -> DataFrame:
    own_id, own_key = unused(docs, "_named"), unused(docs, "_named_key")
    ids = named.select(F.col("doc_id").alias(own_id), F.col("text_key").alias(own_key)).checkpoint()
    same = docs[doc_id].eqNullSafe(F.col(own_id)) & (text_key(docs[text]) == F.col(own_key))
    return docs.join(broadcast_if_small(ids), same, how)


def without(docs: DataFrame, removed: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without the rows that ``removed`` names by ``doc_id`` and ``text_key``."""
    return _join_named(docs, removed, "left_anti", doc_id, text)


def without_repeats(docs: DataFrame, ids: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one of the rows that have the same id and text; ``ids`` has ``doc_id, text_key`` of every row.

    Only texts of repeated rows are shuffled.
    """
    repeated = ids.groupBy("doc_id", "text_key").count().where("count > 1").checkpoint()
    if repeated.isEmpty():
        return docs
    key = unused(docs, "_key")
    again = _join_named(docs, repeated, "left_semi", doc_id, text).withColumn(key, text_key(F.col(text)))
    return without(docs, repeated, doc_id, text).unionByName(again.dropDuplicates([doc_id, key]).drop(key))
