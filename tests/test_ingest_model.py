"""The one-pass ingest plan against a request-by-request Python model."""

import datetime as dt
from collections import Counter
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

import ingest_model
from costweave.plans.ingest import ingest, load_report_of
from costweave.plans.ingest_jobs import INGEST_TABLES
from costweave.plans.registry import PRESET
from costweave.sources.tables import read_table

LOADED = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def _norm(v):
    if isinstance(v, Decimal):
        return v.normalize()
    if isinstance(v, float):
        return round(v, 9)
    return v


def _rows(table, rows):
    cols = PRESET.by_table(table).columns
    return Counter(tuple(_norm(r.get(c)) for c in cols) for r in rows)


def _stored(root):
    out = {}
    for name in INGEST_TABLES:
        out[name] = pq.read_table(f"{root}/{name}.parquet").to_pylist()
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd", "sf0.01"])
@pytest.mark.parametrize("with_stored", [True, False])
def test_ingest_matches_sequential_model(spark, data_dir, folder, with_stored):
    root = f"{data_dir}/{folder}"
    requests = read_table(spark, root, "change_requests")
    stored_rows = _stored(root) if with_stored else {}
    stored = {n: read_table(spark, root, n) for n in INGEST_TABLES} if with_stored else {}
    outcome = ingest(requests, stored, LOADED, PRESET, apply_tombstones=with_stored)
    pairs = [(r.file_name, r.body) for r in requests.select("file_name", "body").collect()]
    tables, report = ingest_model.run(pairs, stored_rows, PRESET, apply_tombstones=with_stored)

    got_report = {r.file_name: (r.status, r.items, r.failed_packet, r.error_kind) for r in load_report_of(outcome.summary).collect()}
    assert got_report == report

    for name in set(tables) | set(outcome.tables):
        want = _rows(name, tables.get(name, []))
        got = _rows(name, [r.asDict() for r in outcome.tables[name].collect()]) if name in outcome.tables else Counter()
        assert got == want, (name, list((got - want).elements())[:3], list((want - got).elements())[:3])
