"""Drop lines that an earlier document already has.

Line hashes are range-partitioned with document and position as secondary sort keys, so the first occurrence of a
line comes first in its run. Every later document's copy is dropped. What comes back is not text but one compressed
bitmap of kept lines per document; :func:`keep_lines` applies it.

A very common line forms a run that spans several partitions. Each partition streams its own part of the run; the
document that opened the run in an earlier partition is carried over in a table with one row per partition.

Defined cases: a null or empty text is one empty line; rows without an id count as one last document; rows that
repeat an id count as one document and keep each other's lines; extra columns pass through.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from costweave.llm.columns import lower_ascii, text_key, unused
from costweave.session import ensure_checkpoint_dir

_BLANKS = " \t\n\x0b\x0c\r"
_LAST = 2**63 - 1
_HASH = ["_h1", "_h2"]


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_positions(docs: DataFrame, doc_id: str, text: str, min_chars: int) -> DataFrame:
    """One row per line whose key has ``min_chars`` code points: ``_doc, _text, _pos`` and a 128-bit key hash."""
    rows = docs.select(
        F.coalesce(F.col(doc_id).cast("bigint"), F.lit(_LAST)).alias("_doc"),
        text_key(F.col(text)).alias("_text"),
        F.posexplode(_lines(F.col(text))).alias("_pos", "_line"),
    )
    rows = rows.withColumn("_line", lower_ascii(F.btrim("_line", F.lit(_BLANKS))))
    return rows.where(F.char_length("_line") >= min_chars).select(
        "_doc", "_text", "_pos", F.xxhash64("_line").alias("_h1"), F.xxhash64(F.lit(1), "_line").alias("_h2")
    )


def keep_bitmaps(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", min_chars: int = 10) -> DataFrame:
    """Bitmaps of the lines to keep, for documents that lose lines.

    Returns ``_doc, _text`` (id and text hash), ``keep`` (map from line number div 64 to 64 keep bits; words with
    all lines kept are left out) and ``n_dropped``.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    ordered = (
        line_positions(docs, doc_id, text, min_chars)
        .orderBy(*_HASH, "_doc", "_pos")
        .withColumn("_part", F.spark_partition_id())
        .checkpoint()
    )
    opened = F.struct(*_HASH, "_doc")
    edges = ordered.groupBy("_part").agg(F.min(opened).alias("_head"), F.max(F.struct(*_HASH)).alias("_tail"))
    runs = ordered.groupBy("_part", *_HASH).agg(F.min("_doc").alias("_run_doc"))
    tails = runs.join(F.broadcast(edges), "_part").where(F.struct(*_HASH) == F.col("_tail"))
    earlier = tails.select(F.col("_part").alias("_from"), *_HASH, "_run_doc")
    carried = (
        F.broadcast(edges.select("_part", "_head._h1", "_head._h2"))
        .join(earlier, _HASH)
        .where(F.col("_from") < F.col("_part"))
        .groupBy("_part", *_HASH)
        .agg(F.min("_run_doc").alias("_carried"))
    )
    stream = Window.partitionBy("_part", *_HASH).orderBy("_doc", "_pos")
    firsts = ordered.withColumn("_first", F.first("_doc").over(stream))
    late = firsts.join(F.broadcast(carried), ["_part", *_HASH], "left").where(
        F.col("_doc") > F.coalesce("_carried", "_first")
    )
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), (F.col("_pos") % 64).cast("int"))
    words = late.groupBy("_doc", "_text", (F.col("_pos") / 64).cast("int").alias("_word")).agg(
        F.bit_or(bit).alias("_bits")
    )
    return words.groupBy("_doc", "_text").agg(
        F.map_from_entries(F.collect_list(F.struct("_word", F.bitwise_not("_bits")))).alias("keep"),
        F.sum(F.bit_count("_bits")).cast("bigint").alias("n_dropped"),
    )


def keep_lines(
    docs: DataFrame,
    bitmaps: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    n_lines: str = "n_lines",
    n_dropped: str = "n_dropped",
) -> DataFrame:
    """``docs`` with only the kept lines in ``text``, plus the columns ``n_lines`` (before) and ``n_dropped``.

    A document that loses nothing keeps its text as it is, null included. Columns that have the names of the two new ones
    are replaced; other names can be given for these.
    """
    doc, key, keep, dropped = names = [unused(docs, f"_line_{name}") for name in ("doc", "text", "keep", "dropped")]
    marks = bitmaps.toDF(*names)
    own = F.coalesce(docs[doc_id].cast("bigint"), F.lit(_LAST))
    marked = docs.join(marks, (own == marks[doc]) & (text_key(docs[text]) == marks[key]), "left")
    lines = _lines(F.col(text))

    def kept(line: Column, i: Column) -> Column:
        word = F.coalesce(F.try_element_at(keep, (i / 64).cast("int")), F.lit(-1).cast("bigint"))
        return F.call_function("getbit", word, (i % 64).cast("int")) == 1

    return marked.withColumns(
        {
            n_lines: F.size(lines).cast("bigint"),
            n_dropped: F.coalesce(dropped, F.lit(0)).cast("bigint"),
            text: F.when(F.col(keep).isNull(), F.col(text)).otherwise(F.array_join(F.filter(lines, kept), "\n")),
        }
    ).drop(*names)
