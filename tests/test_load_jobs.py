"""Jobs that write a store: first load from a folder, scope replacement, queue drain."""

import datetime as dt
import json
import os
import tempfile

from pyspark.sql import functions as F

from costweave.operators.maintenance import latest_per_scope
from costweave.plans import ingest_jobs, load_jobs
from costweave.plans.ingest import ingest, table_counts
from costweave.plans.ingest_jobs import tombstone_delete
from costweave.plans.load_jobs import drain_queue, load_folder, replace_scopes_in_store
from costweave.plans.registry import PRESET, TOMBSTONE_ENTITY
from costweave.sources.store import init_store, read_store, stored_tables
from costweave.sources.tables import read_table

T = "Документ.тп_ПеремещениеТовара"
LINKS = "Документ.тп_ПеремещениеТовара.Товары"
TR = "00000005-0000-0000-0000-000000000001"
G = ["00000004-0000-0000-0000-00000000000%d" % i for i in range(4)]


def _packet(entity, rows):
    return {"НаименованиеМетаданных": entity, "Данные": rows}


def test_load_folder_skips_bad_files_and_keeps_tombstones(spark):
    # Change files made up for the test; one is not JSON, one has another encoding.
    folder = tempfile.mkdtemp(prefix="landing-")
    files = {
        "01.json": [_packet(T, [{"Ссылка": TR, "Дата": "2024-03-05T10:00:00"}]), _packet(LINKS, [{"СсылкаДокумента": TR, "Товар": g} for g in G[:2]])],
        "02.json": [_packet(LINKS, [{"СсылкаДокумента": TR, "Товар": G[2]}])],
        "03.json": [_packet("ТП_ДанныеНаУдаление", [{"НаименованиеМетаданных": T, "Данные": TR}])],
    }
    for name, body in files.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
            json.dump(body, fh, ensure_ascii=False)
    with open(os.path.join(folder, "04.json"), "w", encoding="utf-8") as fh:
        fh.write("[{not json")
    os.makedirs(os.path.join(folder, "sub"))
    with open(os.path.join(folder, "sub", "05.json"), "w", encoding="utf-8") as fh:
        fh.write("[]")
    with open(os.path.join(folder, "05.json"), "w", encoding="cp1251") as fh:
        json.dump(files["01.json"], fh, ensure_ascii=False)
    store, log = tempfile.mkdtemp(prefix="store-"), tempfile.mkdtemp(prefix="log-")
    outcome = load_folder(spark, folder, store, log)
    skipped = {(r.file_name, r.reason) for r in spark.read.parquet(log).collect()}
    assert skipped == {("04.json", "malformed"), ("05.json", "not_utf8")}
    report = {r.file_name: r.status for r in outcome.report.collect()}
    assert report == {"01.json": "ok", "02.json": "ok", "03.json": "ok", "04.json": "error"}
    tables = read_store(spark, store)
    assert {(r.transfer_id, r.goods_id) for r in tables["doc_link_goods_transfers"].collect()} == {(TR, G[2])}
    assert tables["doc_transfers"].count() == 1
    assert [(r.object_id, r.name_metadata) for r in tables["deleted_object"].collect()] == [(TR, T)]
    assert list(stored_tables(spark, store)["doc_transfers"].folders) == ["month=2024-03-01"]

    drain_queue(spark, store)
    after = read_store(spark, store)
    assert after["doc_transfers"].count() == 0 and after["doc_link_goods_transfers"].count() == 0
    assert after["deleted_object"].count() == 0
    assert stored_tables(spark, store)["doc_transfers"].folders == {}


def test_scope_replacement_is_repeatable(spark, tiny):
    store = tempfile.mkdtemp(prefix="store-")
    links = read_table(spark, tiny, "doc_link_goods_transfers")
    init_store(spark, store, {"doc_link_goods_transfers": links}, PRESET)
    some = links.select("transfer_id").distinct().orderBy("transfer_id").limit(3)
    batch = some.select("transfer_id", F.lit(G[3]).alias("goods_id"))
    once = sorted(replace_scopes_in_store(spark, store, "doc_link_goods_transfers", batch).collect())
    twice = sorted(replace_scopes_in_store(spark, store, "doc_link_goods_transfers", batch).collect())
    assert once == twice
    named = {r.transfer_id for r in some.collect()}
    assert {(r.transfer_id, r.goods_id) for r in once if r.transfer_id in named} == {(t, G[3]) for t in named}
    others = sorted((r.transfer_id, r.goods_id) for r in links.collect() if r.transfer_id not in named)
    assert sorted((r.transfer_id, r.goods_id) for r in once if r.transfer_id not in named) == others


def test_every_tombstone_is_reported_once(spark, tiny, tmp_path):
    """The queue is made up for the test; one tombstone names the queue itself."""
    for name in ("doc_transfers", "ref_goods"):
        os.symlink(f"{tiny}/{name}.parquet", tmp_path / f"{name}.parquet")
    goods = spark.read.parquet(f"{tiny}/ref_goods.parquet").first().id
    queue = [(goods, "Товары"), ("a", TOMBSTONE_ENTITY), ("b", "Товары"), ("b", "nothing known"), ("c", "")]
    spark.createDataFrame(queue, "object_id string, name_metadata string").write.parquet(f"{tmp_path}/deleted_object.parquet")
    got = {(r.object_id, r.name_metadata): (r.status, r.deleted_rows) for r in tombstone_delete(spark, str(tmp_path)).collect()}
    assert got == dict(zip(queue, [("applied", 1), ("applied", 1), ("applied", 0), ("rejected", None), ("rejected", None)]))


def test_ingest_writes_the_tables_it_counts(spark, tiny, monkeypatch):
    work = tempfile.mkdtemp(prefix="ingest-")
    monkeypatch.setattr(ingest_jobs, "scratch_path", lambda *_: work)
    got = {r.table_name: r.row_count for r in ingest_jobs.ingest_requests(spark, tiny).collect()}
    outcome = ingest_jobs.ingest_outcome(spark, tiny)
    assert got == {r.table_name: r.row_count for r in table_counts(outcome.tables).collect()}
    assert got == {name: df.count() for name, df in read_store(spark, f"{work}/store").items()}
    assert spark.read.parquet(f"{work}/load_report").count() == ingest_jobs.change_requests(spark, tiny).count()


def test_rows_of_a_batch_are_worked_out_once_and_never_broadcast(spark):
    """The change file is made up for the test."""
    links = [_packet(LINKS, [{"СсылкаДокумента": TR, "Товар": g} for g in G])]
    requests = spark.createDataFrame([("1.json", json.dumps(links))], "file_name string, body string")
    stored = spark.createDataFrame([(TR, G[0])], "transfer_id string, goods_id string")
    plans = []

    def look(table, rows, batch, deletions):
        plans.append(batch._jdf.queryExecution().executedPlan().toString())
        return rows

    name = "doc_link_goods_transfers"
    outcome = ingest(requests, {name: stored}, dt.datetime(2024, 1, 1), narrow=look)
    assert outcome.tables[name].count() == len(G)
    assert len(plans) == 1 and "Join" not in plans[0]

    rows = spark.range(100).selectExpr("id % 7 AS scope", "id AS packet")
    last = latest_per_scope(rows, ["scope"], ["packet"])
    assert sorted(r.packet for r in last.collect()) == list(range(93, 100))
    assert "Broadcast" not in last._jdf.queryExecution().executedPlan().toString()


def test_change_files_are_read_once(spark, tmp_path, monkeypatch):
    """A made-up file that isn't valid UTF-8 is skipped and listed, even if it is put right during the load."""
    bad = tmp_path / "landing" / "1.json"
    bad.parent.mkdir()
    bad.write_bytes(b"\xff\xfe")
    (bad.parent / "2.json").write_text("[]")
    first_load = load_jobs.first_load

    def load(*args):
        outcome = first_load(*args)
        bad.write_bytes(b"[]")
        return outcome

    monkeypatch.setattr(load_jobs, "first_load", load)
    load_folder(spark, str(bad.parent), str(tmp_path / "store"), str(tmp_path / "log"))
    assert [tuple(r) for r in spark.read.parquet(str(tmp_path / "log")).collect()] == [("1.json", "not_utf8")]
