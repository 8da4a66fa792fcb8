"""The audit of filters against running every order on every document."""

import itertools
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from costweave.llm import filter_audit, queries

COLUMNS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]


def _fails(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {
        "A": len(words) < 50,
        "B": 100 * len(set(words)) < 65 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
        "D": re.search(r"[#$%&*|]", text) is not None,
    }


def _run_orders(docs, labels):
    """Apply the filters one after another in each order: the plain way."""
    facts = []
    for doc, text, source in docs:
        last = float("inf")
        fails = _fails(text or "")
        fails["E"] = any((t or "") == (text or "") and (i if i is not None else last) < (doc if doc is not None else last) for i, t, _ in docs)
        facts.append((source or "", {name for name, failed in fails.items() if failed}, labels.get(doc, (0, 0))))
    out, shapley = {}, Counter()
    for order in itertools.permutations("ABCDE"):
        left = list(facts)
        for step, name in enumerate(order, 1):
            gone = [f for f in left if name in f[1]]
            left = [f for f in left if name not in f[1]]
            for part in {f[0] for f in facts}:
                own = [f for f in gone if f[0] == part]
                failing = [f for f in facts if f[0] == part and name in f[1]]
                shapley[part, name] += len(own)
                out[part, "".join(order), step] = [
                    sum(f[0] == part for f in left), len(own), len(failing) - len(own), sum(f[1] == {name} for f in failing),
                    sum(f[2][0] == 1 for f in own), sum(f[2][1] == 1 for f in own),
                ]
    return {key: (*row, shapley[key[0], key[1][key[2] - 1]]) for key, row in out.items()}


def test_counts_equal_running_every_order(spark):
    rng = random.Random(4)
    vocabulary = [f"word{i}" for i in range(200)] + ["NASA", "50%", "élan"]

    def text():
        return " ".join(rng.choices(vocabulary[: rng.choice([20, 203])], k=rng.choice([3, 49, 50, 80]))) + rng.choice(["", "\n", "|"])

    docs = [(i, text(), rng.choice(["web", "books", None, ""])) for i in range(60)]
    docs += [(100 + i, rng.choice(docs[:60])[1], "web") for i in range(25)]
    docs += [(200, None, "web"), (201, "", "books"), (None, "", "web"), (None, docs[3][1], "web"), docs[70], docs[70]]
    labels = {i: (rng.choice([0, 1, None]), rng.choice([0, 1])) for i in range(0, 90, 2)}
    table = spark.createDataFrame([(*d, "x", 1) for d in docs], "doc_id bigint, text string, source string, _key string, n int")
    marks = spark.createDataFrame([(i, *v) for i, v in labels.items()], "doc_id bigint, quality int, toxic int")
    marks = marks.union(marks.limit(5))
    counts = filter_audit.failure_counts(table.repartition(4), marks, queries.text_failures())
    got = {(r.part, r.filter_order, r.step): tuple(r[c] for c in COLUMNS) for r in filter_audit.filter_orders(counts, "ABCDE").collect()}
    assert got == _run_orders(docs, labels)


def test_empty_table_and_query(spark, tiny):
    docs = spark.createDataFrame([], "doc_id bigint, text string, source string")
    labels = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    counts = filter_audit.failure_counts(docs, labels, queries.text_failures())
    assert filter_audit.filter_orders(counts, "ABCDE").count() == 0
    sources = spark.read.parquet(f"{tiny}/documents.parquet").select("source").distinct().count()
    result = queries.filter_interactions(spark, tiny)
    assert result.count() == 600 * sources
    whole = result.where("step = 5").groupBy("part").agg(F.countDistinct("kept").alias("n"))
    assert whole.where("n > 1").isEmpty()
