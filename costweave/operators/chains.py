"""Following parent pointers to the root of every chain, in O(log n) join rounds.

Input: ``id, parent`` with at most one parent per id (a functional graph);
a parent that is null or not an id ends the chain. Output per id: the last
node reached (``root_id``), the links followed (``depth``) and ``cyclic``.
When a walk comes back to a node it already visited it stops just before
repeating it: the root is then the cycle node preceding the point where the
walk entered the cycle, and the depth counts every distinct node but the
first.

Method (pointer doubling): each round replaces every node's jump target
``J`` by ``J(J)`` and adds the distances, so chains of length ``d`` finish
after ``log2 d`` rounds. After ``ceil(log2 n)`` rounds the jump targets of
unfinished nodes are exactly the nodes on cycles; the same doubling then
gives each cycle's smallest id (its label) and length, and a second pass
with cycle nodes as chain ends gives each node's distance to its cycle.
Every round is a join of the state with itself, checkpointed to keep plans
small.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costweave.session import ensure_checkpoint_dir


def _double(state: DataFrame, rounds: int, until_done: bool) -> DataFrame:
    """Run pointer-doubling rounds on ``id, J, D`` (terminal nodes: ``J = id, D = 0``)."""
    for _ in range(rounds):
        nxt = state.select(F.col("id").alias("J"), F.col("J").alias("J2"), F.col("D").alias("D2"))
        state = (
            state.join(nxt, "J", "left")
            .select(
                "id",
                F.coalesce(F.col("J2"), F.col("J")).alias("J"),
                (F.col("D") + F.coalesce(F.col("D2"), F.lit(0))).alias("D"),
                F.col("D2").alias("__step"),
            )
            .checkpoint(eager=True)
        )
        if until_done and state.filter(F.col("__step") > 0).limit(1).count() == 0:
            return state.drop("__step")
        state = state.drop("__step")
    return state


def _initial(nodes: DataFrame) -> DataFrame:
    """``id, J, D``: one step to the parent, or a terminal (``J = id, D = 0``)."""
    ids = nodes.select(F.col("id").alias("parent")).distinct()
    linked = nodes.join(ids.withColumn("__known", F.lit(True)), "parent", "left")
    has_parent = F.col("__known").isNotNull()
    return linked.select(
        "id",
        F.when(has_parent, F.col("parent")).otherwise(F.col("id")).alias("J"),
        F.when(has_parent, F.lit(1)).otherwise(F.lit(0)).cast("bigint").alias("D"),
    )


def follow_chains(nodes: DataFrame) -> DataFrame:
    """``id, root_id, depth, cyclic`` for every ``id`` of ``nodes`` (``id, parent``, ids unique)."""
    ensure_checkpoint_dir(nodes.sparkSession)
    nodes = nodes.select("id", "parent").checkpoint(eager=True)
    n = max(nodes.count(), 2)
    rounds = math.ceil(math.log2(n)) + 1
    start = _initial(nodes)

    # Acyclic chains: double until no jump moves (each round at least doubles every path).
    done_state = _double(start, rounds, until_done=True)
    terminal = start.filter(F.col("D") == 0).select(F.col("id").alias("J"))
    finished = done_state.join(terminal, "J", "left_semi")
    acyclic = finished.select("id", F.col("J").alias("root_id"), F.col("D").cast("int").alias("depth"), F.lit(False).alias("cyclic"))

    pending = start.join(finished.select("id"), "id", "left_anti").checkpoint(eager=True)
    if pending.limit(1).count() == 0:
        return acyclic

    # Nodes whose walk never ends: after enough doublings their jump targets are the cycle nodes.
    far = _double(pending, rounds, until_done=False)
    cycle_nodes = far.select(F.col("J").alias("id")).distinct()
    links = nodes.join(cycle_nodes, "id", "left_semi")  # parent of a cycle node is on its cycle
    label = links.select("id", F.col("parent").alias("J"), F.col("id").alias("M"))
    for _ in range(rounds):
        nxt = label.select(F.col("id").alias("J"), F.col("J").alias("J2"), F.col("M").alias("M2"))
        label = (
            label.join(nxt, "J")
            .select("id", F.col("J2").alias("J"), F.least("M", "M2").alias("M"))
            .checkpoint(eager=True)
        )
    sizes = label.groupBy("M").agg(F.count(F.lit(1)).alias("L"))
    cycles = label.select("id", "M").join(sizes, "M")
    # The predecessor of each cycle node inside its cycle.
    pred = links.select(F.col("parent").alias("entry"), F.col("id").alias("pred"))

    # Distance to the cycle: chains again, with cycle nodes as their ends.
    tails = pending.join(cycle_nodes, "id", "left_anti").select("id", "J", "D")
    ends = cycle_nodes.select("id", F.col("id").alias("J"), F.lit(0).cast("bigint").alias("D"))
    walked = _double(tails.unionByName(ends), rounds, until_done=True)
    entered = walked.select("id", F.col("J").alias("entry"), F.col("D").alias("t"))
    result = (
        entered.join(cycles.select(F.col("id").alias("entry"), "L"), "entry")
        .join(pred, "entry")
        .select(
            "id",
            F.col("pred").alias("root_id"),
            (F.col("t") + F.col("L") - 1).cast("int").alias("depth"),
            F.lit(True).alias("cyclic"),
        )
    )
    return acyclic.unionByName(result)
