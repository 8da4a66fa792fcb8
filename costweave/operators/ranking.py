"""Exact row numbers within groups that never gather a whole group in one task.

``row_number().over(Window.partitionBy(group).orderBy(...))`` sends every row
of a group to one task. Expense lines are heavily skewed (one consolidation
transfer can carry a large share of all goods), so the allocator numbers rows
with a global range-partitioned sort instead:

1. sort all rows by ``(group, order)``; range partitioning splits a hot
   group over several tasks;
2. tag rows with ``monotonically_increasing_id`` (partition index in the
   upper bits, position inside the partition below) and checkpoint, which
   fixes the tags even if executors are lost later;
3. aggregate ``(group, partition)`` -> first tag, row count and any sums;
   this table has about one row per group;
4. a window over that small table gives the rows of the group in earlier
   partitions; joining it back on ``(group, partition)`` spreads a hot
   group over as many tasks as it spans.

The row number is then ``tag - first tag + 1 + rows before``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from costweave.operators.joins import null_safe_join
from costweave.session import ensure_checkpoint_dir

_TAG = "__tag"
_PART = "__part"


def number_rows(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    out: str = "rank",
    group_sums: Mapping[str, Column] | None = None,
    group_count: str | None = None,
) -> DataFrame:
    """Add ``out`` = 1-based row number of each row inside its group, in ``order``.

    ``order`` must make rows of a group distinct, otherwise ties are numbered
    in an arbitrary order. ``group_sums`` maps an output name to a numeric
    column summed over the whole group; ``group_count`` names an optional
    group row count. Both come out of the same small aggregate, so no second
    pass over the rows is needed. Group columns may be null.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    group = list(group)
    sums = dict(group_sums or {})

    staged = df
    for name, col in sums.items():
        staged = staged.withColumn(f"__v_{name}", col)

    tagged = (
        staged.orderBy(*[F.col(c).asc_nulls_first() for c in group], *order)
        .withColumn(_TAG, F.monotonically_increasing_id())
        .checkpoint(eager=True)
        .withColumn(_PART, F.shiftright(F.col(_TAG), 33))
    )

    aggs = [F.min(_TAG).alias("__first"), F.count(F.lit(1)).alias("__cnt")]
    aggs += [F.sum(f"__v_{name}").alias(f"__s_{name}") for name in sums]
    stats = tagged.groupBy(*group, _PART).agg(*aggs)

    whole = Window.partitionBy(*group)
    earlier = whole.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    stats = stats.withColumn("__before", F.coalesce(F.sum("__cnt").over(earlier), F.lit(0)))
    if group_count:
        stats = stats.withColumn(group_count, F.sum("__cnt").over(whole))
    for name in sums:
        stats = stats.withColumn(name, F.sum(f"__s_{name}").over(whole))
    stats = stats.drop("__cnt", *[f"__s_{name}" for name in sums])

    joined = null_safe_join(tagged, stats, [*group, _PART])
    return joined.withColumn(
        out, (F.col(_TAG) - F.col("__first") + 1 + F.col("__before")).cast("int")
    ).drop(_TAG, _PART, "__first", "__before", *[f"__v_{name}" for name in sums])


def running_count(df: DataFrame, order: Sequence[Column], flag: Column, out: str = "before") -> DataFrame:
    """Add ``out`` = number of earlier rows (in ``order``, a total order) where ``flag`` is true.

    Same technique as :func:`number_rows` with a single group: a global
    range-partitioned sort, per-partition totals (one row per partition) and
    a window inside each sorted partition, so no task sees all rows.
    """
    ensure_checkpoint_dir(df.sparkSession)
    tagged = (
        df.withColumn("__flag", F.when(flag, F.lit(1)).otherwise(F.lit(0)).cast("bigint"))
        .orderBy(*order)
        .withColumn(_TAG, F.monotonically_increasing_id())
        .checkpoint(eager=True)
        .withColumn(_PART, F.shiftright(F.col(_TAG), 33))
    )
    per_part = tagged.groupBy(_PART).agg(F.sum("__flag").alias("__part_sum"))
    offsets = per_part.withColumn(
        "__offset",
        F.coalesce(
            F.sum("__part_sum").over(Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).drop("__part_sum")
    inside = Window.partitionBy(_PART).orderBy(_TAG).rowsBetween(Window.unboundedPreceding, -1)
    local = tagged.withColumn("__local", F.coalesce(F.sum("__flag").over(inside), F.lit(0)))
    return (
        local.join(F.broadcast(offsets), _PART)
        .withColumn(out, (F.col("__local") + F.col("__offset")).cast("bigint"))
        .drop(_TAG, _PART, "__flag", "__local", "__offset")
    )



def with_next(df: DataFrame, group: Sequence[str], order: Sequence[Column], value: Column, out: str = "next") -> DataFrame:
    """Add ``out`` = ``value`` of the next row of the same group in ``order`` (a total order); null for its last row.

    ``value`` must not be null. Rows are sorted globally, so a hot group spans several tasks; only the first row of each
    sorted partition is handed to the partition before it, in a table with one row per partition. Group columns may be
    null.
    """
    ensure_checkpoint_dir(df.sparkSession)
    tagged = (
        df.withColumn("__value", value)
        .orderBy(*[F.col(c).asc_nulls_first() for c in group], *order)
        .withColumn(_TAG, F.monotonically_increasing_id())
        .checkpoint(eager=True)
        .withColumn(_PART, F.shiftright(F.col(_TAG), 33))
    )
    own = F.struct(*[F.col(c) for c in group])
    heads = tagged.groupBy(_PART).agg(F.min_by(F.struct(own.alias("group"), F.col("__value").alias("value")), _TAG).alias("__head"))
    follow = heads.select(_PART, F.lead("__head").over(Window.orderBy(_PART)).alias("__follow"))
    inside = F.lead("__value").over(Window.partitionBy(_PART, *group).orderBy(_TAG))
    across = F.when(F.col("__follow.group").eqNullSafe(own), F.col("__follow.value"))
    return (
        tagged.withColumn("__inside", inside)
        .join(F.broadcast(follow), _PART)
        .withColumn(out, F.coalesce("__inside", across))
        .drop(_TAG, _PART, "__value", "__inside", "__follow")
    )
