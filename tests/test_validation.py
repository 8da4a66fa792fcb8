"""Envelope and row validation on hand-written change files (made up for the test)."""

import datetime as dt
from decimal import Decimal as D

from costweave.plans.ingest import Validation, load_report_of
from costweave.plans.registry import PRESET

T = "Документ.тп_ПеремещениеТовара"
GOODS = "Товары"
ID = "0A1B2C3D-0000-4000-8000-00000000000A"
CANON = "0a1b2c3d-0000-4000-8000-00000000000a"


def _transfer(**kw):
    row = {"Ссылка": ID, "Дата": "2024-03-05T10:00:00"}
    row.update(kw)
    return row


def _body(*packets):
    import json

    return json.dumps([{"НаименованиеМетаданных": e, "Данные": rows} for e, rows in packets], ensure_ascii=False)


def test_transfer_rows_are_typed_and_checked(spark):
    rows = [
        _transfer(Номер="  ", ВидПеремещения="\t", Представление=" a "),  # blanks become null, other text untrimmed
        {"id": "{" + ID + "}", "date": "2024-03-05T10:00:00", "Ссылка": ID.replace("-", "")},  # ERP key wins
        _transfer(Номер="x" * 51),  # longer than 50
        _transfer(Дата="2024-03-05"),  # wrong timestamp form
        _transfer(Ссылка="not-an-id"),
        _transfer(СкладОтправитель=ID, СкладПолучатель=" "),
    ]
    req = spark.createDataFrame([("a.json", _body((T, rows)))], "file_name string, body string")
    v = Validation(req, PRESET)
    got = {r.row_idx: r for r in v.normalized["doc_transfers"].collect()}
    assert got[0].id == CANON and got[0].number is None and got[0].type_transfer is None and got[0].view_name == " a "
    assert got[0].errors == []
    assert got[1].id == CANON and got[1].date == dt.datetime(2024, 3, 5, 10) and got[1].errors == []
    assert got[2].errors == ["number"] and got[2].number is None
    assert got[3].errors == ["date"]
    assert got[4].errors == ["id"]
    assert got[5].out_warehouse_id == CANON and got[5].in_warehouse_id is None and got[5].errors == []


def test_goods_types(spark):
    # JSON text written by hand so that numbers keep every digit as sent.
    rows = [
        '{"Товар": "%s", "Сумма": 12345678901234.5678, "ВсегоМест": "3", "ПоВесу": true, "Вес": "1.5"}' % ID,
        '{"Товар": "%s", "Сумма": 1.23456}' % ID.lower(),  # a lost decimal digit
        '{"Товар": "{%s}", "ВсегоМест": "2.0"}' % ID,  # not a whole number
        '{"Товар": "%s", "ПоВесу": "true"}' % ID.replace("-", ""),  # booleans must be JSON booleans
        '{"Товар": "%s", "Сумма": 123456789012345.1}' % ID,  # too many integer digits
    ]
    body = '[{"НаименованиеМетаданных": "%s", "Данные": [%s]}]' % (GOODS, ", ".join(rows))
    req = spark.createDataFrame([("g.json", body)], "file_name string, body string")
    v = Validation(req, PRESET)
    got = {r.row_idx: r for r in v.normalized["ref_goods"].collect()}
    assert got[0].amount == D("12345678901234.5678") and got[0].total_places == 3 and got[0].by_weight is True
    assert got[0].weight == 1.5 and got[0].errors == []
    assert got[1].errors == ["amount"]
    assert got[2].errors == ["total_places"]
    assert got[3].errors == ["by_weight"]
    assert got[4].errors == ["amount"]


def test_envelopes_prefix_and_report(spark):
    ok = _body((T, [_transfer()]))
    requests = [
        ("01.json", ok),
        ("02.json", '[{"НаименованиеМетаданных": "X", "Данные": []}]'),  # unknown entity
        ("03.json", '[{"НаименованиеМетаданных": "' + T + '", "Данные": {"a": 1}}]'),  # rows not a list
        ("04.json", '[{"НаименованиеМетаданных": "' + T + '", "Данные": []}, {"a": 1, "a": 2}]'),  # repeated key
        ("05.json", ok[:-5]),  # cut off
        ("06.json", _body((T, []), (T, [_transfer(), _transfer()]), (T, [_transfer()]))),  # key twice in packet 1
        ("07.json", "[]"),
        ("08.json", '{"НаименованиеМетаданных": "' + T + '"}'),  # not an array
        ("09.json", '[{"Данные": []}]'),  # entity missing
    ]
    req = spark.createDataFrame(requests, "file_name string, body string")
    v = Validation(req, PRESET)
    report = {r.file_name: (r.status, r.items, r.failed_packet, r.error_kind) for r in load_report_of(v.summary()).collect()}
    assert report == {
        "01.json": ("ok", 1, None, None),
        "02.json": ("error", 1, 0, "unknown_entity"),
        "03.json": ("error", 1, 0, "rows_not_list"),
        "04.json": ("error", 0, None, "malformed"),
        "05.json": ("error", 0, None, "malformed"),
        "06.json": ("error", 3, 1, "bad_row"),
        "07.json": ("ok", 0, None, None),
        "08.json": ("error", 0, None, "malformed"),
        "09.json": ("error", 1, 0, "unknown_entity"),
    }
    applied = {r.file_name: (r.applied_packets, r.complete) for r in v.summary().collect()}
    assert applied["06.json"] == (1, False) and applied["07.json"] == (0, True)
    bad = {(r.file_name, r.packet_idx): (r.bad_rows, r.first_bad_row) for r in v.packet_bad_rows().collect()}
    assert bad == {("06.json", 1): (2, 0)}


def _goods_errors(spark, rows):
    body = '[{"НаименованиеМетаданных": "%s", "Данные": [%s]}]' % (GOODS, ", ".join(rows))
    v = Validation(spark.createDataFrame([("n.json", body)], "file_name string, body string"), PRESET)
    return v, {r.row_idx: (r.amount, r.total_places, r.errors) for r in v.normalized["ref_goods"].collect()}


def test_number_forms(spark):
    def row(n, rest):
        return '{"Товар": "%s%012d", %s}' % (CANON[:24], n, rest)

    _, got = _goods_errors(
        spark,
        [
            row(0, '"Сумма": ".5"'),
            row(1, '"Сумма": "00.5"'),
            row(2, '"Сумма": 1e7'),
            row(3, '"Сумма": "1.00001"'),
            row(4, '"ВсегоМест": 2.0'),
            row(5, '"ВсегоМест": "2\\n"'),
            row(6, '"ВсегоМест": 2'),
        ],
    )
    assert [got[i][0] for i in range(4)] == [D("0.5"), D("0.5"), D(10**7), None]
    assert [bool(got[i][2]) for i in range(7)] == [False, False, False, True, True, True, False]
    assert got[6][1] == 2


def test_copies_of_a_key_are_bad_whatever_else_is_wrong(spark):
    v, _ = _goods_errors(spark, ['{"Товар": "%s"}' % CANON, '{"Товар": "%s", "Сумма": "x"}' % CANON])
    assert [(r.bad_rows, r.first_bad_row) for r in v.packet_bad_rows().collect()] == [(2, 0)]


def test_text_after_the_array_is_malformed(spark):
    good = _body((T, [_transfer()]))
    rows = [("a", good), ("b", good + good), ("c", good + " x"), ("d", f" {good}\n"), ("e", good + ", 1")]
    v = Validation(spark.createDataFrame(rows, "file_name string, body string"), PRESET)
    assert {r.file_name: r.status == "ok" for r in load_report_of(v.summary()).collect()} == {
        "a": True, "b": False, "c": False, "d": True, "e": False,
    }


def test_rows_of_many_tables_are_routed_in_as_many_jobs_as_those_of_one(spark):
    """The bodies are made up: one packet with one row for each table."""

    def jobs(count: int) -> int:
        body = _body(*[(spec.entity, [{"id": "1"}]) for spec in PRESET.specs[:count]])
        requests = spark.createDataFrame([("a.json", body)], "file_name string, body string")
        checks = Validation(requests)
        group = f"routing-{count}"
        spark.sparkContext.setJobGroup(group, "routing")
        assert len(checks.routed) == count
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))

    assert jobs(4) == jobs(1) > 0
