"""Hand-worked allocation cases, run through the generic allocator and the freight rules."""

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from costweave.operators.allocation import allocate, prorata_shares
from costweave.plans.costing import allocate_rules, roll_up, rule_outcomes
from costweave.plans.freight import DIRECT, GENERAL, WAREHOUSE, CostingTables

CASES = {
    "exact": ("100.00", ["1", "1", "2"], ["25.00", "25.00", "50.00"]),
    "short": ("100.00", ["1", "1", "1"], ["33.34", "33.33", "33.33"]),
    "over": ("200.00", ["1", "1", "1"], ["66.66", "66.67", "66.67"]),
    "rank_by_share": ("1.00", ["503", "294", "203"], ["0.51", "0.29", "0.20"]),
    "negative": ("-1.00", ["503", "294", "203"], ["-0.50", "-0.29", "-0.21"]),
    "part_of_cent": ("10.005", ["3", "1"], ["7.505", "2.50"]),
    "near_half": ("1.00", ["49999", "9950001"], ["0.00", "1.00"]),
}


def test_hand_cases(spark):
    lines = spark.createDataFrame([(k, D(a)) for k, (a, _, _) in CASES.items()], "line string, amount decimal(18,4)")
    pool = spark.createDataFrame(
        [(k, f"g{i}", D(w)) for k, (_, ws, _) in CASES.items() for i, w in enumerate(ws)],
        "line string, goods_id string, weight decimal(18,4)",
    )
    got = {(r.line, r.goods_id): r.allocated for r in allocate(lines, pool, ["line"], ["line"]).collect()}
    for k, (_, _, expected) in CASES.items():
        for i, e in enumerate(expected):
            assert got[(k, f"g{i}")] == D(e), (k, i)
    sums = {}
    for (k, _), v in got.items():
        sums[k] = sums.get(k, 0) + v
    assert all(sums[k] == D(a) for k, (a, _, _) in CASES.items())


def test_exact_division_beats_decimal_division(spark):
    df = spark.createDataFrame([(D("1"), D("49999"), D("10000000"))], "amount decimal(18,4), weight decimal(18,4), total decimal(38,4)")
    assert prorata_shares(df).first().share == D("0.00")


def test_zero_total_gives_null_share(spark):
    df = spark.createDataFrame([(D("10"), D("0"), D("0"))], "amount decimal(18,4), weight decimal(18,4), total decimal(38,4)")
    assert prorata_shares(df).first().share is None


def _ids(prefix, n):
    return [f"{prefix}{i:07d}-0000-0000-0000-000000000000" for i in range(n)]


def _tables(spark, direct=(), warehouse=(), general=(), transfers=(), links=(), locations=(), goods=(), warehouses=(),
            departments=(), countries=()):
    t = "timestamp_ntz"
    frames = {
        "reg_direct_expenses": spark.createDataFrame(list(direct), f"registrar_id string, goods_doc_id string, date {t}, registrar_type string, cost_category_id string, amount decimal(18,4), created_at timestamp"),
        "reg_warehouse_expenses": spark.createDataFrame(list(warehouse), f"registrar_id string, date {t}, cost_category_id string, department_id string, amount decimal(18,4), storno boolean, created_at timestamp"),
        "reg_general_expenses": spark.createDataFrame(list(general), f"registrar_id string, date {t}, cost_category_id string, amount decimal(18,4), created_at timestamp"),
        "doc_transfers": spark.createDataFrame(list(transfers), f"id string, date {t}, type_transfer string, out_warehouse_id string, in_warehouse_id string, document_id string"),
        "doc_link_goods_transfers": spark.createDataFrame(list(links), "transfer_id string, goods_id string"),
        "reg_goods_location": spark.createDataFrame(list(locations), f"registrar_id string, date {t}, goods_id string, registrar_type string, sender_warehouse_id string, warehouse_id string, goods_status int"),
        "ref_goods": spark.createDataFrame(list(goods), "id string, amount decimal(18,4), client_id string"),
        "ref_warehouses": spark.createDataFrame(list(warehouses), "id string, department_id string, country_id string"),
        "ref_departments": spark.createDataFrame(list(departments), "id string"),
        "ref_countries": spark.createDataFrame(list(countries), "id string, name string"),
    }
    return CostingTables.from_frames(frames)


D1 = dt.datetime(2024, 3, 5)


def test_registrar_basis_two_lines_one_pool(spark):
    # Two warehouse lines of one registrar share a pool of weights 30 and 10.
    dep, wh, tr, g1, g2 = "dep", "wh", "tr", "g1", "g2"
    t = _tables(
        spark,
        warehouse=[("r1", D1, "c1", dep, D("100.00"), False, None), ("r1", D1, "c2", dep, D("50.00"), True, None)],
        transfers=[(tr, D1, "x", wh, None, None)],
        locations=[(tr, D1, g1, "T", wh, wh, 2), (tr, D1, g2, "T", wh, wh, 2)],
        goods=[(g1, D("30"), None), (g2, D("10"), None)],
        warehouses=[(wh, dep, None)],
        departments=[(dep,)],
    )
    for basis, expected in (
        ("registrar", {("c1", g1): "62.50", ("c1", g2): "37.50", ("c2", g1): "31.25", ("c2", g2): "18.75"}),
        ("line", {("c1", g1): "75.00", ("c1", g2): "25.00", ("c2", g1): "37.50", ("c2", g2): "12.50"}),
    ):
        allocated, _ = allocate_rules(t, (WAREHOUSE,), basis)
        got = {(r.cost_category_id, r.goods_id): r.amount for r in roll_up(allocated).collect()}
        assert got == {k: D(v) for k, v in expected.items()}, basis


def test_direct_cases_null_weight_repeats_two_days_and_rejects(spark):
    wh, dep = "wh", "dep"
    t = _tables(
        spark,
        direct=[
            ("r1", "t1", D1, "A", "c", D("10.00"), None),  # null weight goods drop out
            ("r2", "t2", D1, "A", "c", D("100.00"), None),  # two days, one key
            ("r2", "t2", D1 + dt.timedelta(days=1), "A", "c", D("100.00"), None),
            ("r3", "t3", D1, "A", "c", D("10.00"), None),  # zero total weight
            ("r4", "t4", D1, "A", "c", D("10.00"), None),  # no pool
            ("r5", "t5", D1, "A", "c", None, None),  # null amount
            ("r6", "t6", D1, "A", "c", D("5.00"), None),  # sender without department
        ],
        transfers=[("t1", D1, "x", wh, None, None), ("t2", D1, "x", wh, None, None), ("t3", D1, "x", wh, None, None),
                   ("t5", D1, "x", wh, None, None), ("t6", D1, "x", "wh2", None, None)],
        links=[("t1", "a"), ("t1", "b"), ("t2", "a"), ("t3", "z1"), ("t3", "z2"), ("t5", "a"), ("t6", "a")],
        goods=[("a", D("1"), None), ("b", None, None), ("z1", D("0"), None), ("z2", D("0"), None)],
        warehouses=[(wh, dep, None), ("wh2", None, None)],
        departments=[(dep,)],
    )
    allocated, status = allocate_rules(t, (DIRECT,))
    got = {(r.registrar_id, r.goods_id, r.date): r.amount for r in roll_up(allocated).collect()}
    assert got == {
        ("r1", "a", D1): D("10.00"),
        ("r2", "a", D1): D("100.00"),
        ("r2", "a", D1 + dt.timedelta(days=1)): D("100.00"),
    }
    reasons = {r.registrar_id: r.reason for r in status.collect()}
    assert reasons == {"r1": None, "r2": None, "r3": "zero_weight", "r4": "no_recipients", "r5": "null_amount",
                       "r6": "null_department"}


def test_repeated_goods_in_warehouse_pool_merge(spark):
    dep, wh = "dep", "wh"
    t = _tables(
        spark,
        warehouse=[("r1", D1, "c1", dep, D("100.00"), False, None)],
        transfers=[("t1", D1, "x", wh, None, None), ("t2", D1, "x", wh, None, None)],
        locations=[("t1", D1, "A", "T", wh, wh, 2), ("t2", D1, "A", "T", wh, wh, 2), ("t1", D1, "B", "T", wh, wh, 2),
                   ("t1", D1, "C", "T", wh, wh, 1)],
        goods=[("A", D("1"), None), ("B", D("1"), None), ("C", D("1"), None)],
        warehouses=[(wh, dep, None)],
        departments=[(dep,)],
    )
    allocated, _ = allocate_rules(t, (WAREHOUSE,))
    got = {r.goods_id: r.amount for r in roll_up(allocated).collect()}
    assert got == {"A": D("66.67"), "B": D("33.33")}


def test_general_pool_export_rules_and_month_boundary(spark):
    cn, kz = "cn", "kz"
    t = _tables(
        spark,
        general=[("g1", dt.datetime(2024, 3, 14), "c", D("90.00"), None),
                 ("g2", dt.datetime(2024, 4, 1), "c", D("10.00"), None)],  # midnight of the next month
        transfers=[
            ("ok", D1, "Погрузка в машину", "w_cn", "w_kz", None),
            ("home", D1, "Погрузка в машину", "w_cn", "w_cn2", None),  # stays in the origin country
            ("lower", D1, "погрузка в машину", "w_cn", "w_kz", None),  # case matters
            ("noname", D1, "Погрузка в машину", "w_cn", "w_x", None),  # destination country has no name
        ],
        links=[("ok", "a"), ("ok", "b"), ("home", "c"), ("lower", "d"), ("noname", "e")],
        goods=[(g, D("1"), None) for g in "abcde"],
        warehouses=[("w_cn", "dep", cn), ("w_cn2", "dep", cn), ("w_kz", "dep2", kz), ("w_x", "dep2", "x")],
        departments=[("dep",), ("dep2",)],
        countries=[(cn, "КИТАЙ"), (kz, "КАЗАХСТАН"), ("x", None)],
    )
    allocated, status = allocate_rules(t, (GENERAL,))
    got = {(r.registrar_id, r.goods_id): r.amount for r in roll_up(allocated).collect()}
    assert got == {("g1", "a"): D("45.00"), ("g1", "b"): D("45.00")}
    assert {r.registrar_id: r.reason for r in status.collect()} == {"g1": None, "g2": "no_recipients"}


def test_allocated_plus_rejected_covers_all_lines(spark, tiny):
    t = CostingTables.read(spark, tiny)
    status, _ = rule_outcomes(t)
    allocated, _ = allocate_rules(t)
    per_line = allocated.groupBy("type_expense", "registrar_id", "cost_category_id", "goods_doc_id", "date").agg(
        F.sum("allocated").alias("s"), F.first("amount").alias("a")
    )
    assert per_line.filter(F.col("s") != F.col("a")).count() == 0
    assert status.filter(F.col("reason").isNull()).count() == per_line.count()


@pytest.mark.parametrize("partitions", [1, 7])
def test_result_ignores_partitioning(spark, tiny, partitions):
    t = CostingTables.read(spark, tiny)
    base = sorted(roll_up(allocate_rules(t)[0]).collect())
    t2 = CostingTables.from_frames({
        "reg_direct_expenses": t.direct.repartition(partitions), "reg_warehouse_expenses": t.warehouse,
        "reg_general_expenses": t.general, "doc_transfers": t.transfers, "doc_link_goods_transfers": t.links.repartition(partitions),
        "reg_goods_location": t.locations.repartition(partitions), "ref_goods": t.goods, "ref_warehouses": t.warehouses,
        "ref_departments": t.departments, "ref_countries": t.countries,
    })
    assert sorted(roll_up(allocate_rules(t2)[0]).collect()) == base
