"""Skew-safe numbering, running counts and chain following against brute force."""

import random

from pyspark.sql import functions as F

from costweave.operators.chains import follow_chains
from costweave.operators.ranking import number_rows, running_count


def test_number_rows_with_one_hot_group(spark):
    random.seed(7)
    # One group holds most rows, as a consolidation transfer would; values repeat, keys break ties.
    rows = [("hot" if random.random() < 0.6 else f"g{random.randint(0, 30)}", random.randint(0, 20), i) for i in range(3000)]
    rows.append((None, 5, -1))
    df = spark.createDataFrame(rows, "grp string, v int, k int").repartition(6)
    out = number_rows(df, ["grp"], [F.col("v").desc(), F.col("k").asc()], group_sums={"vsum": F.col("v")}, group_count="n")
    got = {(r.grp, r.k): (r.rank, r.vsum, r.n) for r in out.collect()}
    groups = {}
    for g, v, k in rows:
        groups.setdefault(g, []).append((v, k))
    for g, items in groups.items():
        ordered = sorted(items, key=lambda x: (-x[0], x[1]))
        total = sum(v for v, _ in items)
        for rank, (_, k) in enumerate(ordered, start=1):
            assert got[(g, k)] == (rank, total, len(items))


def test_running_count(spark):
    random.seed(3)
    rows = [(f"f{i:05d}", random.random() < 0.7) for i in range(500)]
    df = spark.createDataFrame(rows, "name string, flag boolean").repartition(5)
    got = {r.name: r.before for r in running_count(df, [F.col("name")], F.col("flag"), "before").collect()}
    seen = 0
    for name, flag in sorted(rows):
        assert got[name] == seen
        seen += flag


def _walk(parents):
    out = {}
    for start in parents:
        seen, cur, cyclic = [start], start, False
        while True:
            nxt = parents.get(cur)
            if nxt is None or nxt not in parents:
                break
            if nxt in seen:
                cyclic = True
                break
            seen.append(nxt)
            cur = nxt
        out[start] = (seen[-1], len(seen) - 1, cyclic)
    return out


def test_follow_chains_with_cycles(spark):
    random.seed(11)
    ids = [f"n{i:03d}" for i in range(80)]
    parents = {}
    for i in ids:
        r = random.random()
        parents[i] = None if r < 0.15 else (f"unknown{i}" if r < 0.2 else random.choice(ids))
    parents["n000"] = "n000"  # a transfer based on itself
    df = spark.createDataFrame(list(parents.items()), "id string, parent string")
    got = {r.id: (r.root_id, r.depth, r.cyclic) for r in follow_chains(df).collect()}
    assert got == _walk(parents)


def test_follow_chains_long_line(spark):
    parents = {f"n{i:04d}": (f"n{i - 1:04d}" if i else None) for i in range(300)}
    df = spark.createDataFrame(list(parents.items()), "id string, parent string")
    got = {r.id: (r.root_id, r.depth, r.cyclic) for r in follow_chains(df).collect()}
    assert got == _walk(parents)
