"""Pro-rata allocation with exact rounding and residual correction.

All money is ``decimal(18,4)``. Spark's decimal division rounds its
intermediate result to six places before ``round`` sees it, so
``round(1 * 49999 / 10000000, 2)`` would give 0.01 instead of 0.00. The
shares are therefore computed in whole units of 0.0001 with integer
division, which is exact:

    cents = sign(N) * sign(D) * ((2|N| + |D|) div (2|D|))

with ``N = amount_units * weight_units`` and ``D = total_units * 10^(4-p)``;
this rounds half away from zero.

The residual rule: inside one line, rank rows by a caller-given order;
``R`` = line amount minus the sum of rounded shares; ``k`` whole steps of
``10^-p`` and a leftover ``f`` make up ``|R|``; every row gets ``k div n``
steps, rows ranked ``<= k mod n`` one step more, rank 1 also ``f``; the
amounts are added when ``R >= 0`` and subtracted otherwise. The result of a
line always sums exactly to its amount.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costweave.operators.joins import join_small
from costweave.operators.ranking import number_rows
from costweave.session import ensure_checkpoint_dir

MONEY = "decimal(18,4)"
TOTAL = "decimal(28,4)"
UNITS = "decimal(38,0)"
_UNIT = Decimal("0.0001")


def to_units(c: Column) -> Column:
    """A money value in whole units of 0.0001, as ``decimal(38,0)`` (exact)."""
    return (c.cast("decimal(38,4)") * F.lit(10000)).cast(UNITS)


def from_units(c: Column) -> Column:
    """Whole units of 0.0001 back to money."""
    return (c.cast(UNITS) * F.lit(_UNIT)).cast(MONEY)


def rounded_share_units(amount: Column, weight: Column, total: Column, precision: int = 2) -> Column:
    """``round(amount * weight / total, precision)`` in 0.0001 units, exactly; null when total is 0."""
    if not 0 <= precision <= 4:
        raise ValueError("precision must be between 0 and 4 decimal places")
    n = to_units(amount) * to_units(weight)
    d = to_units(total) * F.lit(10 ** (4 - precision))
    abs_n, abs_d = F.abs(n), F.abs(d)
    whole = _int_div(F.lit(2) * abs_n + abs_d, F.lit(2) * abs_d)
    negative = (n < 0) != (d < 0)
    signed = F.when(negative, -whole).otherwise(whole)
    return F.when(d == 0, F.lit(None)).otherwise(
        (signed.cast(UNITS) * F.lit(10 ** (4 - precision))).cast(UNITS)
    )


def _int_div(a: Column, b: Column) -> Column:
    """Exact integer division of non-negative decimals (``div`` truncates and returns BIGINT).

    Null when ``b`` is 0.
    """
    return F.call_function("div", a, F.when(b == 0, F.lit(None)).otherwise(b))


def prorata_shares(
    pairs: DataFrame,
    amount: str = "amount",
    weight: str = "weight",
    total: str = "total",
    precision: int = 2,
    out: str = "share",
) -> DataFrame:
    """Add ``out``: the rounded pro-rata share of each recipient row.

    ``pairs`` holds one row per expense line and recipient with the line's
    ``amount``, the recipient's ``weight`` and the denominator ``total``. The
    share is null when the amount is null or the total is zero.
    """
    units = rounded_share_units(F.col(amount), F.col(weight), F.col(total), precision)
    return pairs.withColumn(out, from_units(units))


_UP = "__smallest_first"
_BLOCK = "__block"

#: Pool rows that meet a line in one block; the pairs of a large pool are shared out by these.
BLOCK_ROWS = 4096

#: Pairs that one task works out. Spark sizes tasks by the rows that come in, which are far fewer.
PAIRS_PER_TASK = 2_000_000


def _whole(c: Column) -> Column:
    """Units as ``bigint``; null from 10^18 on."""
    return F.when(F.abs(c) < F.lit(10**18).cast(UNITS), c).cast("bigint")


def _share_steps(amount: Column, weight: Column, total: Column, whole_weight: Column, precision: int) -> Column:
    """:func:`rounded_share_units` in whole steps of ``10^-precision``, as ``bigint``.

    ``__a``, ``__d`` and ``whole_weight`` hold amount, denominator and weight in units, or null if they are too large.
    Where the product fits into 64 bits, as it nearly always does, shares are worked out in these; else in decimals, with
    the same result.
    """
    a, w, d = F.col("__a"), whole_weight, F.col("__d")
    fits = F.abs(a.cast("double")) * F.abs(w.cast("double")) < 2e18
    size = F.call_function("div", F.lit(2) * F.abs(a * w) + F.abs(d), F.lit(2) * F.abs(d))
    exact = F.call_function(
        "div", rounded_share_units(amount, weight, total, precision), F.lit(10 ** (4 - precision)).cast(UNITS)
    )
    return F.when(fits & d.isNotNull(), F.when((a * w < 0) != (d < 0), -size).otherwise(size)).otherwise(exact)


def spread(
    lines: DataFrame,
    pool: DataFrame,
    on: Sequence[str],
    tie: Sequence[Column],
    weight: str = "weight",
    amount: str = "amount",
    total: str = "total",
    precision: int = 2,
    merge: Sequence[str] | None = None,
    total_by: Sequence[str] | None = None,
) -> DataFrame:
    """Spread each line's ``amount`` over the pool rows it meets on ``on``, pro rata to ``weight`` over ``total``.

    A line's rows rank by share, largest first, then by ``tie``, which must make the rows of a pool distinct. That
    order depends only on the weights and on whether amount and total differ in sign, so each pool is ranked once for
    each sign that its lines need, and the pairs of line and pool row are neither sorted nor shuffled. Lines with a
    null amount or a zero total and pool rows with a null weight take no part. ``lines`` must be distinct. Returns the
    pairs with ``share``, ``rank`` and the corrected ``allocated``.

    With ``merge``, pool rows of one pool that agree in these columns are put together before they meet the lines. Each
    line then gives one row for them: their common columns, the sum of ``allocated`` and their number, ``pool_rows``.
    Pairs come out sorted by ``on``.

    Lines, ranked pools and the correction of each line are worked out at once and kept, since several steps read them.

    With ``total_by``, columns of the lines and the pool, the pairs themselves aren't returned, only these columns with
    the sum of ``allocated`` over all pairs that agree in them and their number, ``pool_rows``. Each block adds up its
    pairs as it works them out, so that not pairs but sums are shuffled.
    """
    spark = lines.sparkSession
    ensure_checkpoint_dir(spark)
    step = 10 ** (4 - precision)
    keys = [*on, _UP]
    lines = (
        lines.filter(F.col(amount).isNotNull() & (F.col(total) != 0))
        .withColumn(_UP, (F.col(amount) < 0) != (F.col(total) < 0))
        .checkpoint(eager=True)
    )
    by_share = F.when(F.col(_UP), -F.col(weight)).otherwise(F.col(weight)).desc()
    ranked = number_rows(
        pool.filter(F.col(weight).isNotNull()).join(lines.select(*keys).distinct(), list(on)),
        group=keys,
        order=[by_share, *tie],
        out="rank",
        group_count="__n",
    ).withColumn("__w", _whole(to_units(F.col(weight)))).checkpoint(eager=True)

    def shares(of: Column = F.col(weight), whole: Column = F.col("__w")) -> Column:
        return _share_steps(F.col(amount), of, F.col(total), whole, precision)

    def blocks(rows: Column) -> Column:
        return F.explode(F.sequence(F.lit(0), F.floor((rows - 1) / BLOCK_ROWS).cast("int"))).alias(_BLOCK)

    block = F.floor((F.col("rank") - 1) / BLOCK_ROWS).cast("int")
    sized = (
        lines.withColumn("__a", _whole(to_units(F.col(amount))))
        .withColumn("__d", _whole(to_units(F.col(total)) * F.lit(step)))
        .join(ranked.filter(F.col("rank") == 1).select(*keys, "__n"), keys)
    )
    # Rows of equal weight get equal shares. The sums of the upper and the lower 32 bits can't overflow.
    weights = ranked.groupBy(*keys, block.alias(_BLOCK), weight, "__w").agg(F.count(F.lit(1)).alias("__times"))
    upper, lower = F.shiftright("__steps", 32), F.col("__steps").bitwiseAND(F.lit(2**32 - 1))
    shared = (
        weights.join(sized.select("*", blocks(F.col("__n"))).hint("merge"), [*keys, _BLOCK])
        .withColumn("__steps", shares())
        .groupBy(*sized.columns)
        .agg(F.sum(upper * F.col("__times")).alias("__upper"), F.sum(lower * F.col("__times")).alias("__lower"))
    )
    given = (F.col("__upper").cast(UNITS) * F.lit(2**32) + F.col("__lower").cast(UNITS)).cast(UNITS)
    rest = F.abs(F.col("__rest"))
    steps = F.col("__steps")
    sign = F.when(F.col("__rest") >= 0, F.lit(1)).otherwise(F.lit(-1))
    settled = (
        shared.withColumn("__rest", (to_units(F.col(amount)) - given * F.lit(step)).cast(UNITS))
        .withColumn("__steps", _int_div(rest, F.lit(step).cast(UNITS)))
        .withColumn("__each", sign * _int_div(F.col("__steps").cast(UNITS), F.col("__n").cast(UNITS)))
        .withColumn("__odd", F.pmod(steps, F.col("__n")))
        .withColumn("__left", (sign * (rest - steps.cast(UNITS) * F.lit(step))).cast("bigint"))
        .withColumn("__sign", sign)
        .drop("__steps", "__rest", "__upper", "__lower")
        .checkpoint(eager=True)
    )
    tasks = (settled.agg(F.sum("__n")).first()[0] or 0) // PAIRS_PER_TASK

    def meet(rows: DataFrame) -> DataFrame:
        """Pool rows with the lines of their block, in enough tasks for the pairs."""
        sides = [rows, settled.select("*", blocks(F.col("__n"))).drop("__n")]
        if tasks > spark.sparkContext.defaultParallelism:
            sides = [side.repartition(tasks, *keys, _BLOCK) for side in sides]
        return sides[0].join(sides[1].hint("merge"), [*keys, _BLOCK])

    def units(rank: Column, share: Column, kind: str = UNITS) -> Column:
        """The corrected amount of a pair in units."""
        more = F.col("__each") + F.when(rank <= F.col("__odd"), F.col("__sign")).otherwise(F.lit(0))
        first = F.when(rank == 1, F.col("__left")).otherwise(F.lit(0))
        return ((share.cast(kind) + more.cast(kind)) * F.lit(step) + first.cast(kind)).cast(kind)

    # Up to this size, 13 digits hold the corrected amount in units; larger ones take the slower way.
    small = (F.abs(F.col("__steps")) < 10**8) & (F.abs(F.col("__each")) < 10**8)
    quick = F.when(small, units(F.col("rank"), F.col("__steps"), "bigint"))
    from_quick = (F.col("__quick").cast("decimal(13,0)") * F.lit(_UNIT)).cast(MONEY)

    if total_by is not None:
        whole = F.col("__quick")
        sums = (
            meet(ranked.drop("__n").withColumn(_BLOCK, block))
            .withColumn("__steps", shares())
            .withColumn("__quick", quick)
            .groupBy(*dict.fromkeys([*keys, _BLOCK, *total_by]))
            .agg(
                F.sum(F.shiftright(whole, 32)).alias("__upper"),
                F.sum(whole.bitwiseAND(F.lit(2**32 - 1))).alias("__lower"),
                F.sum(F.when(whole.isNull(), units(F.col("rank"), F.col("__steps")))).alias("__large"),
                F.count(F.lit(1)).alias("pool_rows"),
            )
        )
        total_units = F.coalesce(F.col("__upper"), F.lit(0)).cast(UNITS) * F.lit(2**32) + F.coalesce("__lower", F.lit(0))
        in_units = (total_units + F.coalesce("__large", F.lit(0))).cast("decimal(28,0)")
        return (
            sums.withColumn("__sum", (in_units * F.lit(_UNIT)).cast(TOTAL))
            .groupBy(*total_by)
            .agg(F.sum("__sum").cast(TOTAL).alias("allocated"), F.sum("pool_rows").alias("pool_rows"))
        )

    helpers = [_UP, _BLOCK, "__a", "__w", "__d", "__each", "__odd", "__left", "__sign"]
    if merge is None:
        return (
            meet(ranked.drop("__n").withColumn(_BLOCK, block))
            .withColumn("__steps", shares())
            .withColumn("share", from_units(F.col("__steps").cast(UNITS) * F.lit(step)))
            .withColumn("__quick", quick)
            .withColumn(
                "allocated",
                F.when(F.col("__quick").isNotNull(), from_quick).otherwise(
                    from_units(units(F.col("rank"), F.col("__steps")))
                ),
            )
            .drop("__steps", "__quick", *helpers)
        )
    # Most merged rows have one part, which needs no loop.
    parts = F.col("__parts")
    merged = (
        ranked.groupBy(*keys, *merge)
        .agg(F.collect_list(F.struct("rank", F.col(weight).alias("weight"), F.col("__w").alias("whole"))).alias("__parts"))
        .select(
            *keys, *merge, parts[0]["rank"].alias("rank"), parts[0]["weight"].alias(weight), parts[0]["whole"].alias("__w"),
            F.when(F.size(parts) > 1, F.slice(parts, 2, F.size(parts) - 1)).alias("__more"),
            F.size(parts).alias("pool_rows"),
        )
        .withColumn(_BLOCK, block)
    )

    def add(so_far: Column, part: Column) -> Column:
        return (so_far + units(part["rank"], shares(part["weight"], part["whole"]))).cast(UNITS)

    all_parts = F.aggregate(
        F.coalesce("__more", F.array().cast(f"array<struct<rank:int,weight:{dict(merged.dtypes)[weight]},whole:bigint>>")),
        units(F.col("rank"), F.col("__steps")),
        add,
    )
    return (
        meet(merged)
        .withColumn("__steps", shares())
        .withColumn("__quick", F.when(F.col("__more").isNull(), quick))
        .withColumn("allocated", F.when(F.col("__quick").isNotNull(), from_quick).otherwise(from_units(all_parts)))
        .drop("__steps", "__quick", "__more", "rank", weight, *helpers)
    )


def allocate(
    lines: DataFrame,
    pool: DataFrame,
    on: Sequence[str],
    line_key: Sequence[str],
    weight: str = "weight",
    amount: str = "amount",
    denominator_key: Sequence[str] | None = None,
    tie: Sequence[Column] | None = None,
    precision: int = 2,
) -> DataFrame:
    """:func:`spread` with the totals worked out: the pool weight of all lines that share ``denominator_key``.

    ``line_key`` names the columns of ``lines`` that make its rows distinct, and is the default denominator key. ``tie``
    ranks rows of equal weight (default: every other pool column). Returns the pairs with ``total``, ``share``, ``rank``
    and the corrected ``allocated`` amount; lines with a null amount, no pool rows or a zero total give no rows.
    """
    den = list(denominator_key or line_key)
    weights = pool.groupBy(*on).agg(F.sum(weight).alias("__pool_weight"))
    weighed = join_small(lines, weights, list(on))
    totals = weighed.groupBy(*den).agg(F.sum("__pool_weight").alias("total"))
    weighed = join_small(weighed.drop("__pool_weight"), totals, den, null_safe=True)
    if tie is None:
        tie = [F.col(c).asc() for c in pool.columns if c not in set(on) and c != weight]
    return spread(weighed, pool, on, tie, weight, amount, "total", precision)
