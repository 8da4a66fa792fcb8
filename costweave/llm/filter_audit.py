"""How a chain of corpus filters interacts: what each one removes, in every order in which they can run.

Each document gets one bit per filter that it fails. Its counters depend on these bits alone, so documents are first
counted by part and bits; these few counts add up to every figure of every order, without another look at a document.

One filter removes repeated texts: all but the one with the smallest id. Most texts are unique, and a counting Bloom
filter finds most of these from hashes: a text that is alone in any of its counters has no equal. The counters are rows of
a table as large as the used part of the filter, merged by aggregation, so neither a task nor a broadcast holds the whole
filter, whatever the number of documents. Only texts that may repeat are read again and grouped by their full text, after
each task has kept one id of each.

Defined cases: a null text is empty; a null part is the empty string; a null id is larger than any other; rows that repeat
an id and text don't repeat each other; labels without a document are ignored, and of repeated labels the highest counts;
extra columns are ignored; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costweave.llm.columns import broadcast_if_small, text_key
from costweave.session import ensure_checkpoint_dir

_LAST = 2**63 - 1
#: Counters of the Bloom filter for each document; each text has two.
_COUNTERS = 16


def repeated_texts(docs: DataFrame, facts: DataFrame) -> DataFrame:
    """``_doc, _key`` of every text of ``docs`` (``_doc, _text``) that a smaller id has as well; ``facts`` has all keys."""
    size = F.lit(max(1, facts.count()) * _COUNTERS)
    places = F.array_distinct(F.array(F.pmod("_key", size), F.pmod(F.xxhash64("_key", F.lit(1)), size)))
    counters = facts.select("_doc", "_key", F.explode(places).alias("_place")).groupBy("_place").agg(
        F.count(F.lit(1)).alias("_n"), F.min(F.struct("_doc", "_key")).alias("_one")
    )
    unique = counters.where("_n = 1").select("_one.*").distinct()
    possible = facts.select("_doc", "_key").join(unique, ["_doc", "_key"], "left_anti").distinct().checkpoint()
    texts = docs.withColumn("_key", text_key(F.col("_text"))).join(broadcast_if_small(possible), ["_doc", "_key"], "left_semi")
    first = texts.groupBy("_text").agg(F.min("_doc").alias("_doc")).select("_doc", text_key(F.col("_text")).alias("_key"))
    return possible.join(first, ["_doc", "_key"], "left_anti")


def failure_counts(
    docs: DataFrame,
    labels: DataFrame,
    failures: Mapping[str, Column],
    doc_id: str = "doc_id",
    text: str = "text",
    part: str = "source",
    good: str = "quality",
    toxic: str = "toxic",
) -> DataFrame:
    """Documents by part and failed filters: ``part, failed`` (one bit per filter), ``n, n_good, n_toxic``.

    ``failures`` maps filter names to conditions on the column ``_text``; the removal of repeated texts
    has the bit above theirs. ``labels`` has ``doc_id`` and the columns ``good`` and ``toxic``, 1 where they hold.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    named = docs.select(
        F.coalesce(F.col(doc_id).cast("bigint"), F.lit(_LAST)).alias("_doc"),
        F.coalesce(F.col(part).cast("string"), F.lit("")).alias("_part"),
        F.coalesce(F.col(text), F.lit("")).alias("_text"),
    )
    bits = [F.when(condition, 1 << i).otherwise(0) for i, condition in enumerate(failures.values())]
    facts = named.select(
        "_doc", "_part", text_key(F.col("_text")).alias("_key"), reduce(Column.bitwiseOR, bits, F.lit(0)).alias("_failed")
    ).checkpoint()
    repeated = repeated_texts(named.select("_doc", "_text"), facts).select("_doc", "_key", F.lit(1 << len(bits)).alias("_again"))
    marks = labels.groupBy(F.col("doc_id").cast("bigint").alias("_doc")).agg(
        F.coalesce(F.max(F.col(good) == 1), F.lit(False)).alias("_good"),
        F.coalesce(F.max(F.col(toxic) == 1), F.lit(False)).alias("_toxic"),
    )
    failed = F.col("_failed").bitwiseOR(F.coalesce("_again", F.lit(0)))
    return (
        facts.join(repeated, ["_doc", "_key"], "left")
        .join(marks, "_doc", "left")
        .groupBy(F.col("_part").alias("part"), failed.alias("failed"))
        .agg(F.count(F.lit(1)).alias("n"), F.count_if("_good").alias("n_good"), F.count_if("_toxic").alias("n_toxic"))
    )


def filter_orders(counts: DataFrame, names: str) -> DataFrame:
    """What each filter does at each step of every order, for each part of ``counts`` (see :func:`failure_counts`).

    ``names`` has one letter per filter, from the lowest bit. Columns: ``part, filter_order, step`` (from 1); ``kept`` after
    the step; ``removed`` by it; ``redundant``: failing it but removed before; ``unique_fails``: failing no other filter;
    ``good_lost`` and ``toxic_lost`` of those removed; ``shapley``: what the filter removes in all orders together.
    """
    orders = ["".join(order) for order in permutations(names)]
    each_order = F.explode(F.split(F.lit(" ".join(orders)), " ")).alias("filter_order")
    bit = F.create_map(*[F.lit(value) for i, name in enumerate(names) for value in (name, 1 << i)])
    bits = F.transform(F.split("filter_order", ""), lambda name: bit[name])
    # At most one entry for each set of failed filters.
    parts = counts.groupBy("part").agg(F.collect_list(F.struct("failed", "n", "n_good", "n_toxic")).alias("sets"))

    def total(field: str, condition) -> Column:
        return F.aggregate("sets", F.lit(0).cast("bigint"), lambda n, s: n + F.when(condition(s["failed"]), s[field]).otherwise(0))

    own, before = F.col("own"), F.col("before")

    def removed(failed: Column) -> Column:
        return (failed.bitwiseAND(own) != 0) & (failed.bitwiseAND(before) == 0)

    def share(n: Column, s: Column) -> Column:
        return n + F.when(s["failed"].bitwiseAND(own) != 0, s["n"] * len(orders) / F.bit_count(s["failed"])).otherwise(0)

    placed = parts.select("part", "sets", each_order).withColumn("bits", bits)
    steps = placed.select("*", F.posexplode("bits").alias("at", "own")).select(
        "part", "sets", "filter_order", (F.col("at") + 1).alias("step"), "own",
        F.aggregate(F.slice("bits", 1, F.col("at")), F.lit(0), Column.bitwiseOR).alias("before"),
    )
    return steps.select(
        "part",
        "filter_order",
        "step",
        total("n", lambda failed: failed.bitwiseAND(own.bitwiseOR(before)) == 0).alias("kept"),
        total("n", removed).alias("removed"),
        total("n", lambda failed: (failed.bitwiseAND(own) != 0) & (failed.bitwiseAND(before) != 0)).alias("redundant"),
        total("n", lambda failed: failed == own).alias("unique_fails"),
        total("n_good", removed).alias("good_lost"),
        total("n_toxic", removed).alias("toxic_lost"),
        F.round(F.aggregate("sets", F.lit(0.0), share)).cast("bigint").alias("shapley"),
    )
