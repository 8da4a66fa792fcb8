from decimal import Decimal

from pyspark.sql import functions as F

from costweave.operators import allocation
from costweave.operators.allocation import BLOCK_ROWS, spread


def test_merged_rows_are_the_sums_of_their_parts(spark):
    """Made-up lines and pool rows; the last line and the largest weight need more than 64 bits."""
    rows = 2 * BLOCK_ROWS + 5
    weight = F.when(F.col("id") == 7, F.lit(Decimal("90000000000.0001"))).otherwise(F.col("id") % 50 - 3)
    pool = spark.range(rows).select(
        F.lit("p").alias("key"), "id", (F.col("id") % (rows - 9)).alias("goods"), weight.cast("decimal(18,4)").alias("weight")
    )
    amounts = [("a", "100.0000"), ("b", "-73.4567"), ("c", "80000000000.1234")]
    total = pool.agg(F.sum("weight")).first()[0]
    lines = spark.createDataFrame(
        [("p", name, Decimal(amount), total) for name, amount in amounts],
        "key string, line string, amount decimal(18,4), total decimal(38,4)",
    )
    pairs = spread(lines, pool, ["key"], [F.col("id")]).cache()
    merged = spread(lines, pool, ["key"], [F.col("id")], merge=["goods"])
    want = pairs.groupBy("line", "goods").agg(F.sum("allocated"), F.count(F.lit(1)))
    assert sorted(map(tuple, merged.select("line", "goods", "allocated", "pool_rows").collect())) == sorted(
        map(tuple, want.collect())
    )
    sums = dict(pairs.groupBy("line").agg(F.sum("allocated")).collect())
    assert sums == {name: Decimal(amount) for name, amount in amounts}


def test_sums_equal_those_of_the_pairs_and_only_sums_are_shuffled(spark):
    """Amounts of ordinary size and ones beyond 64 bits, in a pool of several blocks."""
    lines = spark.createDataFrame(
        [("a", "x", Decimal("100.05")), ("b", "x", Decimal("-7.77")), ("c", "y", Decimal("99999999999999.9999"))],
        "line string, kind string, amount decimal(18,4)",
    ).select("*", F.lit(1).alias("pool"))
    pool = spark.range(9000).select(
        F.lit(1).alias("pool"), "id", (F.col("id") % 7).alias("item"), (F.col("id") % 11 + 1).cast("decimal(18,4)").alias("weight")
    )
    lines = lines.withColumn("total", F.lit(Decimal("53992.0000")).cast("decimal(38,4)"))
    pairs = spread(lines, pool, ["pool"], [F.col("id")])
    by = ["kind", "item"]
    wanted = pairs.groupBy(*by).agg(F.sum("allocated").cast("decimal(28,4)"), F.count(F.lit(1)))
    sums = spread(lines, pool, ["pool"], [F.col("id")], total_by=by).select(*by, "allocated", "pool_rows")
    assert sorted(sums.collect()) == sorted(wanted.collect())
    plan = sums._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert "Exchange" not in plan[: plan.index("SortMergeJoin")].split("partial_sum(__sum")[-1]


def test_many_pairs_are_shared_out_over_many_tasks(spark, monkeypatch):
    """One pool of ten blocks: few rows come in, yet their pairs don't end up in a few tasks."""
    monkeypatch.setattr(allocation, "PAIRS_PER_TASK", 2 * BLOCK_ROWS)
    pool = spark.range(10 * BLOCK_ROWS).select(F.lit(1).alias("pool"), "id", F.lit(Decimal(1)).cast("decimal(18,4)").alias("weight"))
    lines = spark.range(20).select(
        F.lit(1).alias("pool"), F.col("id").alias("line"), F.lit(Decimal("99.99")).cast("decimal(18,4)").alias("amount"),
        F.lit(Decimal(10 * BLOCK_ROWS)).cast("decimal(38,4)").alias("total"),
    )
    pairs = spread(lines, pool, ["pool"], [F.col("id")])
    per_task = pairs.groupBy(F.spark_partition_id()).count().collect()
    assert sum(n for _, n in per_task) == 200 * BLOCK_ROWS
    assert len(per_task) >= 5
    sums = dict(pairs.groupBy("line").agg(F.sum("allocated")).collect())
    assert sums == {line: Decimal("99.9900") for line in range(20)}
