"""Rows of change files as text, against a plain reading of the bodies."""

import json

import pytest

import ingest_model
from costweave.plans.ingest_jobs import packets_unnest
from costweave.sources.requests import text_rows_of


class _Number(str):
    """A number as written."""


def _text(value):
    return str(value).lower() if isinstance(value, bool) else value if value is None else str(value)


def _plain_rows(requests):
    out = {}
    for name, body in requests:
        if body is None or ingest_model.parse(body) is None:
            continue
        for p, packet in enumerate(json.loads(body, parse_int=_Number, parse_float=_Number)):
            rows = packet.get("Данные") if isinstance(packet, dict) else None
            if not isinstance(rows, list):
                continue
            entity = packet.get("НаименованиеМетаданных")
            entity = entity if isinstance(entity, str) and not isinstance(entity, _Number) else None
            for r, row in enumerate(rows):
                fields = {k: _text(v) for k, v in row.items()} if isinstance(row, dict) else None
                out[(name, p, r)] = (entity, fields)
    return out


def _got(df):
    return {(r.file_name, r.packet_idx, r.row_idx): (r.entity, r.row) for r in df.collect()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rows_of_change_files(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    requests = spark.read.parquet(f"{root}/change_requests.parquet").select("file_name", "body").collect()
    want = _plain_rows(requests)
    assert want and _got(packets_unnest(spark, root)) == want


def test_number_text_is_kept(spark):
    # Bodies made up for the test.
    row = r'{"a": 95.0, "b": -1.10e+2, "c": "7 \" 8", "d": true, "e": null, "f-1": "x\\", "g": 12345678901234567890.10}'
    bodies = [
        ("rows", '[{"НаименованиеМетаданных": "x", "Данные": [' + row + ', 5, "6"]}]'),
        ("number as entity", '[{"НаименованиеМетаданных": 7, "Данные": [{"a": 0}]}, 3]'),
        ("two lists", '[{"Данные": [{"a": 1}]}][1]'),
        ("cut off", '[{"Данные": [{"a": 1'),
        ("empty", ""),
        ("null", None),
    ]
    got = _got(text_rows_of(spark.createDataFrame(bodies, "file_name string, body string")))
    assert got == _plain_rows(bodies)
    assert got[("rows", 0, 0)][1]["a"] == "95.0" and got[("rows", 0, 0)][1]["b"] == "-1.10e+2"
