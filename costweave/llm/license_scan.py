"""Find license notices in documents: every block of words that contains enough of a template's words.

A block is a run of as many words as the template has (or the whole text, if that is shorter). It matches if it contains at
least a given share of the template's distinct words. The join is exact and compares few blocks:

* *prefix*: a template's words are ordered from the rarest in all documents to the most frequent. With ``need`` of ``n``
  words in common, at least one of the first ``n - need + 1`` must be in the block, so only these are joined;
* *position*: a block is taken up by the first word of this order that it has, where that word first stands in it. It is
  thus compared once, and the words before that one can't count any more;
* *length*: a shorter text is compared only if it has ``need`` words at all.

Templates are given by the caller; all that is broadcast, or brought to the driver, are their words. Documents without any
prefix word are left out before their words become rows.

Defined cases: a null text has no words; rows that repeat an id and text give one result each; a null id is a value of its
own; templates without words match nothing; extra columns are ignored; an empty table gives an empty result.
"""

from __future__ import annotations

import json
import re
import string
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costweave.llm.columns import text_key
from costweave.llm.decontamination import words
from costweave.session import ensure_checkpoint_dir

_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_FOLD = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


@dataclass(frozen=True)
class Template:
    """A text to look for: ``percent`` of its words must be in a block; with ``in_order``, it must be the text itself."""

    label: str
    text: str
    percent: int = 80
    in_order: bool = False

    @property
    def words(self) -> list[str]:
        return _WORD.findall(self.text.translate(_FOLD))


#: Short phrases that name a license.
PHRASES = (
    Template("mit", "under the mit license", 100, in_order=True),
    Template("apache-2", "apache license version 2", 100, in_order=True),
    Template("cc-by-nc", "cc by nc", 100, in_order=True),
)

#: Notices of well-known licenses, as their authors ask to print them.
NOTICES = (
    Template("apache-2", "Licensed under the Apache License, Version 2.0; you may not use this file except in compliance with the License"),
    Template("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that"),
    Template("creative-commons", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    Template("gpl", "licensed under the GNU General Public License"),
    Template("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
)

_PREFIX = (
    "array<struct<_word string, _rarer array<string>, _template int, _need int, _words array<string>, _set array<string>>>"
)


def _tokens(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    return docs.select(F.col(doc_id).alias("_doc"), text_key(F.col(text)).alias("_text"), words(F.col(text)).alias("_all"))


def _strings(values: Iterable[str]):
    return F.from_json(F.lit(json.dumps(sorted(values))), "array<string>")


def prefixes(templates: Iterable[Template], frequency: dict[str, int]) -> list[dict]:
    """The words by which blocks are joined to each template, each with the rarer ones before it."""
    out = []
    for i, template in enumerate(templates):
        order = sorted(set(template.words), key=lambda word: (frequency.get(word, 0), word))
        need = -(-len(order) * template.percent // 100)
        first = order[: len(order) - need + 1] if order else []
        for word, rarer in zip(first, accumulate(([w] for w in first), initial=[])):
            out.append(
                {"_word": word, "_rarer": rarer, "_template": i, "_need": need, "_words": template.words, "_set": order}
            )
    return out


def matching_blocks(tokens: DataFrame, templates: tuple[Template, ...], frequency: dict[str, int]) -> DataFrame:
    """Every block of ``tokens`` that matches a template: ``_doc, _text, _template`` (its place), ``_start, _share``."""
    rows = prefixes(templates, frequency)
    rare = tokens.sparkSession.range(1).select(F.inline(F.from_json(F.lit(json.dumps(rows)), _PREFIX)))
    width, size = F.size("_words"), F.size("_all")
    starts = F.sequence(F.greatest(F.col("_at") - width + 1, F.lit(0)), F.least(F.col("_at"), F.greatest(size - width, F.lit(0))))
    placed = (
        tokens.where(F.arrays_overlap("_all", _strings({row["_word"] for row in rows})))
        .select("*", F.posexplode("_all").alias("_at", "_word"))
        .join(F.broadcast(rare), "_word")
        .where(size >= F.col("_need"))
        .select("*", F.explode(starts).alias("_start"))
        .withColumn("_block", F.slice("_all", F.col("_start") + 1, width))
        .drop("_all")
    )
    in_order = F.col("_template").isin([i for i, template in enumerate(templates) if template.in_order])
    common = F.size(F.array_intersect("_block", "_set"))
    return placed.where(
        (F.array_position("_block", F.col("_word")) == F.col("_at") - F.col("_start") + 1)
        & ~F.arrays_overlap("_block", "_rarer")
        & (common >= F.col("_need"))
        & (~in_order | (F.col("_block") == F.col("_words")))
    ).select("_doc", "_text", "_template", "_start", (common / F.size("_set")).alias("_share"))


def scan_licenses(
    docs: DataFrame,
    phrases: tuple[Template, ...] = PHRASES,
    notices: tuple[Template, ...] = NOTICES,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """The licenses that each document names.

    Columns: ``doc_id, text_key, n_words``; ``n_phrases`` (places of ``phrases``), ``first_word`` and ``last_word`` (where
    the first and last of them start, from 0), ``phrase_labels``; ``labels`` of phrases and notices, both sorted; ``score``:
    the highest share of a template's words in one block.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    templates = (*phrases, *notices)
    tokens = _tokens(docs, doc_id, text)
    vocabulary = _strings({word for template in templates for word in template.words})
    held = tokens.select("_doc", "_text", F.size("_all").alias("_n"), F.array_intersect("_all", vocabulary).alias("_held")).checkpoint()
    # As many rows as the templates have words.
    frequency = dict(held.select(F.explode("_held").alias("word")).groupBy("word").count().collect())

    blocks = matching_blocks(tokens, templates, frequency)
    label = F.element_at(F.array(*[F.lit(template.label) for template in templates]), F.col("_template") + 1)
    is_phrase = F.col("_template") < len(phrases)
    start = F.when(is_phrase, F.col("_start")).cast("bigint")
    copies = F.count_if(F.col("_n").isNotNull())
    found = (
        held.drop("_held")
        .unionByName(blocks, allowMissingColumns=True)
        .groupBy(F.col("_doc").alias("doc_id"), F.col("_text").alias("text_key"))
        .agg(
            F.max("_n").cast("bigint").alias("n_words"),
            (F.count_if(is_phrase) / copies).cast("bigint").alias("n_phrases"),
            F.min(start).alias("first_word"),
            F.max(start).alias("last_word"),
            F.sort_array(F.collect_set(F.when(is_phrase, label))).alias("phrase_labels"),
            F.sort_array(F.collect_set(F.when(F.col("_template").isNotNull(), label))).alias("labels"),
            F.coalesce(F.max("_share"), F.lit(0.0)).alias("score"),
            F.sequence(F.lit(1), copies.cast("int")).alias("_copies"),
        )
    )
    return found.withColumn("_copy", F.explode("_copies")).drop("_copy", "_copies")
