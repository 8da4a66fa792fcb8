"""Turning a sequence of states into periods of unchanged values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costweave.operators.ranking import with_next


def unchanged_periods(events: DataFrame, key: str, at: str, state: str) -> DataFrame:
    """One row per unbroken run of equal states of a key: ``key, at`` (its start), ``state, until`` (the next one's start).

    ``events`` has the state of a key from each of its moments ``at`` on, at most one per moment; a null moment is the
    beginning, a null state means that there is nothing. States are compared with nulls equal; runs of nothing aren't
    returned, and ``until`` is null for the last run.

    A key may have any number of events: neighbours are found in a global sort, not in a window over each key.
    """
    named = events.select(key, F.struct(at).alias("__at"), F.struct(state).alias("__state"))
    moment = f"__at.{at}"
    seen = with_next(named, [key], [F.col(moment).desc_nulls_last()], F.col("__state"), "__old")
    old = F.coalesce(F.col("__old"), F.struct(F.lit(None).cast(events.schema[state].dataType).alias(state)))
    starts = seen.where(~F.col("__state").eqNullSafe(old)).drop("__old")
    runs = with_next(starts, [key], [F.col(moment).asc_nulls_first()], F.col("__at"), "__until")
    return runs.where(F.col(f"__state.{state}").isNotNull()).select(
        key, moment, f"__state.{state}", F.col(f"__until.{at}").alias("until")
    )
