"""Document versions and lost changes against request-by-request models."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import ingest_model
from costweave.operators.versions import unchanged_periods
from costweave.plans import history
from costweave.plans.ingest_jobs import lost_changes
from costweave.plans.registry import PRESET

COLUMNS = PRESET.by_table("doc_transfers").columns


def _headers(tables):
    latest = {}
    for row in tables.get("doc_transfers", []):
        if row["id"] not in latest or row["date"] > latest[row["id"]]["date"]:
            latest[row["id"]] = row
    return {i: tuple(row.get(c) for c in COLUMNS) for i, row in latest.items()}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_versions_equal_the_state_after_each_request(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    requests = sorted(pq.read_table(f"{root}/change_requests.parquet").to_pylist(), key=lambda r: r["file_name"].encode())
    tables = {n: pq.read_table(f"{root}/{n}.parquet").to_pylist() for n in ("doc_transfers", "deleted_object")}
    open_since = {i: (header, None) for i, header in _headers(tables).items()}
    want = []
    for request in requests:
        tables, _ = ingest_model.run([(request["file_name"], request["body"])], tables)
        now = _headers(tables)
        for i in set(open_since) | set(now):
            old, since = open_since.get(i, (None, None))
            if now.get(i) != old:
                if old:
                    want.append((*old, since, request["file_name"]))
                open_since[i] = (now.get(i), request["file_name"])
    want += [(*header, since, None) for header, since in open_since.values() if header]
    rows = history.transfer_history(spark, root).collect()
    assert sorted(map(str, ((*(r[c] for c in COLUMNS), r.from_file, r.to_file) for r in rows))) == sorted(map(str, want))
    times = {r["file_name"]: r["received_at"].timestamp() for r in requests} | {None: None}
    assert all((r.valid_from and r.valid_from.timestamp()) == times[r.from_file] for r in rows)
    assert all((r.valid_to and r.valid_to.timestamp()) == times[r.to_file] for r in rows)


def test_periods_of_nothing_and_of_equal_states(spark):
    rows = [("a", None, 1, None), ("a", 2, 1, None), ("a", 3, None, None), ("a", 5, 1, 7), ("b", 1, None, None), ("b", 4, 2, 2)]
    events = spark.createDataFrame(rows, "k string, t int, x int, y int")
    events = events.select("k", "t", F.when(F.coalesce("x", "y").isNotNull(), F.struct("x", "y")).alias("state"))
    got = sorted((r.k, r.t or 0, tuple(r.state), r.until) for r in unchanged_periods(events, "k", "t", "state").collect())
    assert got == [("a", 0, (1, None), 3), ("a", 5, (1, 7), None), ("b", 4, (2, 2), None)]


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_lost_changes_equal_a_walk_over_all_packets(spark, data_dir, folder):
    last, applied = {}, {}
    requests = pq.read_table(f"{data_dir}/{folder}/change_requests.parquet").to_pylist()
    for request in sorted(requests, key=lambda r: r["file_name"].encode()):
        state = None
        for i, packet in enumerate(ingest_model.parse(request["body"]) or []):
            error, spec, rows = ingest_model.check_packet(packet, PRESET)
            state = "skipped" if state else "invalid" if error else None
            for row in rows or []:
                name = (spec.entity, row[spec.delete_column]) if spec else None
                if name and name[1] is not None:
                    last[name] = (request["file_name"], i, state)
                    if not state:
                        applied[name] = request["file_name"]
    want = {(*name, *packet, applied.get(name)) for name, packet in last.items() if packet[2]}
    assert {tuple(r) for r in lost_changes(spark, f"{data_dir}/{folder}").collect()} == want
