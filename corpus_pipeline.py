"""Clean a text corpus and pack it for training.

The stages run in order; each works on what its predecessor kept, written as Parquet in between. A stage takes
``(spark, docs, sf_dir)``; all but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costweave.llm import decontamination, line_dedup, quality_vote, queries, set_similarity
from costweave.llm.columns import unused, without, without_repeats
from costweave.session import scratch_path
from costweave.sources.tables import read_table, table_path


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose quality score, learned from the labelled ones, is below the limit.

    A null text is scored like an empty one. Rows that repeat an id are scored each by its own text.
    """
    score = unused(docs, "_quality")
    scored = quality_vote.score_quality(docs, quality_vote.train(docs, queries.training_labels(spark, sf_dir)), out=score)
    return scored.where(F.col(score) >= queries.KEEP_SCORE).drop(score)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that an earlier document has; a document stays even if no line of it does.

    Null texts stay null. Rows that repeat an id keep each other's lines; rows without an id come last.
    """
    lines, dropped = unused(docs, "_lines"), unused(docs, "_dropped")
    kept = line_dedup.keep_lines(docs, line_dedup.keep_bitmaps(docs), n_lines=lines, n_dropped=dropped)
    length = F.when(F.col(dropped) > 0, F.char_length("text")).otherwise(F.col("n_chars"))
    return kept.withColumn("n_chars", length.cast("bigint")).select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents linked by 80 per cent common runs of five words, keep the one with the smallest id.

    A null id is larger than any other. Of linked documents that share the smallest id, one stays, and so does one of the
    rows that have the same id and text.
    """
    classes = set_similarity.similarity_classes(docs, size=5, percent=80).checkpoint()
    first = classes.where("doc_id <=> component_id")
    texts = first.groupBy("component").agg(F.min("text_key").alias("kept"), F.max("text_key").alias("last"))
    others = first.join(texts.where("kept < last"), "component").where("text_key != kept")
    names = ["doc_id", "text_key"]
    removed = classes.where("not (doc_id <=> component_id)").select(names).union(others.select(names))
    return without_repeats(without(docs, removed), classes)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which at least a twentieth are benchmark passages.

    Null and wordless texts stay, and so does everything if the benchmark is empty.
    """
    hits = decontamination.benchmark_hits(docs, read_table(spark, sf_dir, "benchmark"))
    return without(docs, hits.where(decontamination.is_contaminated()))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut the documents' tokens into pieces and place them in training sequences; a null or empty text is one end mark."""
    return queries.pack_texts(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("lines", drop_repeated_lines),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the packed pieces."""
    path = table_path(sf_dir, "documents")
    work = scratch_path(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, spark.read.parquet(path), sf_dir).write.parquet(f"{work}/{name}")
        path = f"{work}/{name}"
    return spark.read.parquet(path)
