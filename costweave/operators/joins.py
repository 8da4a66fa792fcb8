"""Join helpers that keep broadcasts bounded and match nullable keys.

Two size checks are used:

* ``maybe_broadcast`` counts a side against a row bound before hinting a
  broadcast. It is meant for base tables of fixed size (countries,
  warehouses, departments), where the count is a trivial job;
* every other join is a plain shuffle join. Adaptive query execution
  measures each side after its shuffle stage and turns the join into a
  broadcast only when the measured size is under
  ``spark.sql.adaptive.autoBroadcastJoinThreshold``; otherwise it stays a
  sort-merge join whose skewed partitions AQE splits. This costs no extra
  job and never re-computes an input just to count it.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Largest row count of a side that is broadcast to every executor.
BROADCAST_ROW_LIMIT = 2_000_000


def is_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> bool:
    """True when ``df`` has at most ``max_rows`` rows (stops counting early)."""
    return df.limit(max_rows + 1).count() <= max_rows


def maybe_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast hint for a side of checked size; unchanged when it is larger."""
    return F.broadcast(df) if is_small(df, max_rows) else df


def join_small(
    big: DataFrame,
    small: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    null_safe: bool = False,
) -> DataFrame:
    """Join ``big`` to a side expected to be smaller; AQE picks broadcast from measured sizes.

    With ``null_safe`` the key columns match null to null (``<=>``), and the
    result keeps ``big``'s key columns.
    """
    if not null_safe:
        return big.join(small, list(on), how)
    return null_safe_join(big, small, on, how)


def null_safe_join(left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi join on ``on`` where null keys match each other; keeps the left key columns."""
    renamed = right
    for c in on:
        renamed = renamed.withColumnRenamed(c, f"__r_{c}")
    cond: Column = reduce(
        lambda a, b: a & b, [left[c].eqNullSafe(renamed[f"__r_{c}"]) for c in on]
    )
    out = left.join(renamed, cond, how)
    if how in ("left_semi", "left_anti", "semi", "anti"):
        return out
    return out.drop(*[f"__r_{c}" for c in on])
