"""The extension-point jobs against brute-force versions."""

import tempfile
from collections import Counter
from decimal import Decimal

import pyarrow.parquet as pq
from pyspark.sql import functions as F

import ingest_model
from costweave.plans import custom_jobs as C
from costweave.plans.registry import PRESET
from costweave.sources.store import read_store


def test_custom_allocation_adds_up_and_follows_weights(spark, tiny):
    out = C.allocate_custom(spark, tiny).collect()
    lines = {}
    for r in out:
        lines.setdefault((r.route_id, r.month), []).append(r)
    assert lines
    for rows in lines.values():
        amount, total = rows[0].amount, rows[0].total
        assert sum(r.allocated for r in rows) == amount
        for r in rows:
            exact = amount * r.weight / total
            assert abs(r.allocated - exact) <= Decimal("0.01") * len(rows) + Decimal("0.01")
        assert sorted(r.rank for r in rows) == list(range(1, len(rows) + 1))


def test_user_entity_matches_sequential_model(spark, tiny):
    registry = PRESET.with_specs(C.NEW_DOCUMENT_KIND)
    got = Counter((r.id, r.name) for r in C.ingest_custom_entity(spark, tiny).collect())
    requests = pq.read_table(f"{tiny}/change_requests.parquet").to_pylist()
    tables, _ = ingest_model.run([(r["file_name"], r["body"]) for r in requests], {}, registry, apply_tombstones=False)
    assert got == Counter((r["id"], r["name"]) for r in tables.get("doc_new_kind", []))


def test_conform_keeps_values_and_adds_typed_nulls(spark, tiny):
    out = C.conform_schema(spark, tiny)
    assert dict(out.dtypes)["weight"] == "decimal(18,4)" and dict(out.dtypes)["volume_weight"] == "double"
    goods = pq.read_table(f"{tiny}/ref_goods.parquet").to_pylist()
    got = {r.id: r for r in out.collect()}
    for g in goods:
        r = got[g["id"]]
        assert r.volume_weight is None and r.conform_failures == 0
        assert (r.weight is None) == (g["weight"] is None)
        if g["weight"] is not None:
            assert abs(float(r.weight) - g["weight"]) < 1e-4


def test_conform_writes_both_tables_to_a_store(spark, tiny, monkeypatch):
    work = tempfile.mkdtemp(prefix="conformed-")
    monkeypatch.setattr(C, "scratch_path", lambda *_: work)
    out = C.conform_schema(spark, tiny)
    got = Counter(r.table_name for r in out.select("table_name").collect())
    stored = pq.read_table(f"{tiny}/doc_transfers.parquet").to_pylist()
    assert got == {"ref_goods": pq.read_metadata(f"{tiny}/ref_goods.parquet").num_rows, "doc_transfers": len(stored)}
    written = read_store(spark, work)["doc_transfers"]
    assert dict(written.dtypes)["distance"] == "double"
    assert Counter((r.id, r.number) for r in written.collect()) == Counter((r["id"], r["number"]) for r in stored)


def test_user_cascades_match_brute_force(spark, tiny):
    got = {r.table_name: (r.rows_before, r.rows_after) for r in C.custom_cascade_rules(spark, tiny).collect()}
    stones = {(r["object_id"], r["name_metadata"]) for r in pq.read_table(f"{tiny}/deleted_object.parquet").to_pylist()}
    registry = PRESET.with_specs(cascades=C.GOODS_CASCADES)
    for table, (before, after) in got.items():
        rows = pq.read_table(f"{tiny}/{table}.parquet").to_pylist()
        targets = set()
        for obj, entity in stones:
            if entity not in registry.entities:
                continue
            spec = registry.by_entity(entity)
            if spec.table == table:
                targets.add((spec.delete_column, obj))
            for rule in registry.cascades.get(entity, ()):
                if rule.table == table:
                    targets.add((rule.column, obj))
        kept = [r for r in rows if not any(r.get(c) == o for c, o in targets)]
        assert (before, after) == (len(rows), len(kept)), table
    assert set(got) == {"ref_goods", "doc_transfers", "doc_link_goods_transfers", "reg_goods_location", "reg_direct_expenses"}


def test_lost_digits_are_counted(spark):
    goods = spark.createDataFrame([("a", 1.23456789), ("b", 1.5), ("c", 1e20), ("d", None)], "id string, weight double")
    got = {r.id: (r.weight, r.conform_failures) for r in C.conform(goods, C.GOODS_V2).collect()}
    assert got == {"a": (Decimal("1.2346"), 1), "b": (Decimal("1.5"), 0), "c": (None, 1), "d": (None, 0)}
