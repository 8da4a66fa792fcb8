"""Jobs that apply the text operators to the tables of a folder.

Each function takes ``(spark, folder)``, reads whole tables, and returns one row per document or page with digests
(counts, hashes, checksums) instead of texts.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from costweave.llm import (
    article_text,
    decontamination,
    filter_audit,
    fuzzy_fingerprints,
    language_id,
    license_scan,
    line_dedup,
    packing,
    quality_vote,
    set_similarity,
    token_counts,
    token_files,
)
from costweave.session import scratch_path
from costweave.sources.tables import read_table

#: A document is of good quality from this score on.
KEEP_SCORE = 0.7


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The content of a tokenizer file in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def token_counts_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and byte-level BPE tokens of each document, and whether it exceeds 1024 tokens."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    counted = token_counts.count_tokens(docs, tokenizer_file("byte_bpe_50k.json"))
    return counted.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > 1024).alias("over_limit"),
    )


def stored_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token-id files, read them back, and give each document's place and checksum."""
    path = scratch_path(spark, "token-ids")
    docs = read_table(spark, folder, "documents")
    token_files.write_tokens(docs, path, tokenizer_file("word_bpe_49k.json"), end_id=1)
    return token_files.read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as token pieces packed into training sequences of at most 4096 tokens."""
    return pack_texts(read_table(spark, folder, "documents"))


def pack_texts(docs: DataFrame) -> DataFrame:
    """Token pieces of ``docs`` and their places in sequences of at most 4096 tokens."""
    return packing.pack(packing.token_pieces(docs, tokenizer_file("word_bpe_49k.json"), end_id=2))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document lie inside benchmark passages, and of which items."""
    hits = decontamination.benchmark_hits(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
    return hits.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        decontamination.is_contaminated().alias("contaminated"),
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's line count, dropped lines and a hash of the text that stays."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    kept = line_dedup.keep_lines(docs, line_dedup.keep_bitmaps(docs))
    return kept.select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256")
    )


def fingerprints_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fuzzy fingerprints of each document and its edited text, and how alike they and the next document are."""
    return fuzzy_fingerprints.compare_with_next(read_table(spark, folder, "documents"))


def id_remainder(parts: int) -> Column:
    """Deals documents into ``parts`` by a checksum of their id, to hold some out of training."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learned from four fifths of those that state one."""
    docs = read_table(spark, folder, "documents").withColumn("held_out", id_remainder(5) == 0)
    model = language_id.train(docs.where(~F.col("held_out")))
    return language_id.predict_language(docs.select("doc_id", "held_out", "text"), model).drop("text")


def training_labels(spark: SparkSession, folder: str) -> DataFrame:
    """The labels to learn from: those of three quarters of the documents."""
    return read_table(spark, folder, "labels").where(id_remainder(4) != 2)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for each document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", (id_remainder(4) == 2).alias("held_out"))
    scored = quality_vote.score_quality(docs, quality_vote.train(docs, training_labels(spark, folder)))
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= KEEP_SCORE).cast("int").alias("predicted"))


def article_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of each web page."""
    pages = article_text.extract_articles(read_table(spark, folder, "pages"), article_text.train())
    return pages.select("page_id", "url", "text", F.char_length("text").cast("bigint").alias("n_chars"))


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near duplicates of each document: 90 per cent of its runs of three words in common."""
    docs = read_table(spark, folder, "documents")
    return set_similarity.similarity_classes(docs, size=3, percent=90).drop("text_key", "component")


def text_failures() -> dict[str, Column]:
    """Simple signs of a poor text: few words, many repeated words, many capitals, or symbols of markup and code."""
    text = F.col("_text")
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    return {
        "A": F.size(words) < 50,
        "B": 100 * F.size(F.array_distinct(words)) < 65 * F.size(words),
        "C": 100 * F.regexp_count(text, F.lit("[A-Z]")).cast("bigint") > 5 * F.char_length(text).cast("bigint"),
        "D": text.rlike("[#$%&*|]"),
    }


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What four text filters and the removal of repeated texts take from each source, in each of their 120 orders."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    counts = filter_audit.failure_counts(docs, labels, text_failures())
    return filter_audit.filter_orders(counts, "ABCDE")


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """The licenses that each document names by a short phrase or by most of the words of a notice."""
    found = license_scan.scan_licenses(read_table(spark, folder, "documents"))
    return found.select(
        "doc_id",
        "n_words",
        F.col("n_phrases").alias("n_base"),
        "first_word",
        "last_word",
        F.array_join("phrase_labels", ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )
