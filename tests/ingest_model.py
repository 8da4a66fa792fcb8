"""A plain-Python model of change-request processing, one request after another.

It follows the rules literally (parse, validate each packet, apply the
valid prefix, replace scopes, drain the tombstone queue after each complete
request) and serves as the brute-force check of the one-pass Spark
plan in ``costweave.plans.ingest``.
"""

from __future__ import annotations

import datetime as dt
import json
import re
from decimal import Decimal

from costweave.plans.registry import PRESET, Registry, TableSpec

ENTITY_KEY = "НаименованиеМетаданных"
ROWS_KEY = "Данные"

_DOUBLE = re.compile(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?")
_WHOLE = re.compile(r"[+-]?\d+")
_TS = re.compile(r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}")


class _Repeated(Exception):
    pass


def _object(pairs):
    out = {}
    for k, v in pairs:
        if k in out:
            raise _Repeated(k)
        out[k] = v
    return out


def _constant(name):
    raise ValueError(name)


def parse(body: str):
    """The packet list, or None when the body is not a JSON array (or repeats a key)."""
    try:
        value = json.loads(body, object_pairs_hook=_object, parse_float=Decimal, parse_constant=_constant)
    except (ValueError, _Repeated, RecursionError):
        return None
    return value if isinstance(value, list) else None


def _text(v) -> str:
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, Decimal):
        return format(v.normalize(), "f")
    return str(v)


def _uuid(s: str):
    inner = re.sub(r"^[{]+|[}]+$", "", s.lower()).replace("-", "")
    if re.fullmatch(r"[0-9a-f]{32}", inner):
        return f"{inner[:8]}-{inner[8:12]}-{inner[12:16]}-{inner[16:20]}-{inner[20:]}"
    return None


def coerce(v, kind: str, length):
    """(value, failed) for one raw JSON value."""
    if v is None or (isinstance(v, str) and re.fullmatch(r"\s*", v)):
        return None, False
    is_str = isinstance(v, str)
    is_num = isinstance(v, (int, Decimal)) and not isinstance(v, bool)
    t = _text(v)
    if kind == "uuid":
        value = _uuid(v) if is_str else None
    elif kind == "text":
        value = t if (is_str or is_num) and (length is None or len(t) <= length) else None
    elif kind == "money":
        value = Decimal(t) if (is_str or is_num) and _DOUBLE.fullmatch(t) else None
        if value is not None and (abs(value) >= 10**14 or value != round(value, 4)):
            value = None
    elif kind == "double":
        value = float(t) if (is_str or is_num) and _DOUBLE.fullmatch(t) else None
    elif kind == "int":
        value = int(t) if (is_str or isinstance(v, int)) and _WHOLE.fullmatch(t) and -(2**31) <= int(t) < 2**31 else None
    elif kind == "bool":
        value = v if isinstance(v, bool) else None
    elif kind == "ts":
        value = None
        if is_str and _TS.fullmatch(v):
            try:
                value = dt.datetime.strptime(v, "%Y-%m-%dT%H:%M:%S")
            except ValueError:
                value = None
    else:
        raise ValueError(kind)
    return value, value is None


def normalize_row(element, spec: TableSpec):
    """(typed row dict, list of failing columns)."""
    fields = element if isinstance(element, dict) else {}
    row, errors = {}, []
    for f in spec.fields:
        raw = fields[f.erp] if f.erp in fields else fields.get(f.name)
        value, failed = coerce(raw, f.kind, f.length)
        row[f.name] = value
        if failed or (f.name in spec.key and value is None):
            errors.append(f.name)
    return row, errors


def check_packet(packet, registry: Registry):
    """(error kind or None, spec, typed rows)."""
    entity = packet.get(ENTITY_KEY) if isinstance(packet, dict) else None
    if not isinstance(entity, str) or entity not in registry.entities:
        return "unknown_entity", None, None
    rows = packet.get(ROWS_KEY)
    if not isinstance(rows, list):
        return "rows_not_list", None, None
    spec = registry.by_entity(entity)
    typed, bad = [], False
    for element in rows:
        row, errors = normalize_row(element, spec)
        bad = bad or bool(errors)
        typed.append(row)
    keys = [tuple(r[k] for k in spec.key) for r in typed]
    if bad or len(set(keys)) != len(keys):
        return "bad_row", spec, typed
    return None, spec, typed


def run(requests, stored: dict[str, list[dict]], registry: Registry = PRESET, apply_tombstones: bool = True):
    """Apply ``requests`` (pairs of file name and body) in file-name order.

    Returns (tables, report) with tables as lists of row dicts and report as
    ``file_name -> (status, items, failed_packet, error_kind)``.
    """
    tables = {k: [dict(r) for r in v] for k, v in stored.items()}
    report = {}
    for name, body in sorted(requests):
        packets = parse(body)
        if packets is None:
            report[name] = ("error", 0, None, "malformed")
            continue
        failed = None
        for i, packet in enumerate(packets):
            kind, spec, rows = check_packet(packet, registry)
            if kind is not None:
                failed = (i, kind)
                break
            if not rows:
                continue
            table = tables.setdefault(spec.table, [])
            scope = spec.scope_columns
            named = {tuple(r[c] for c in scope) for r in rows}
            table[:] = [r for r in table if tuple(r.get(c) for c in scope) not in named]
            table.extend(dict(r) for r in rows)
        if failed is None:
            report[name] = ("ok", len(packets), None, None)
            if apply_tombstones:
                _drain(tables, registry)
        else:
            report[name] = ("error", len(packets), failed[0], failed[1])
    return tables, report


def _drain(tables, registry: Registry) -> None:
    queue = tables.get("deleted_object", [])
    for stone in list(queue):
        entity, obj = stone["name_metadata"], stone["object_id"]
        if entity in registry.entities:
            spec = registry.by_entity(entity)
            targets = [(spec.table, spec.delete_column)] + [
                (r.table, r.column) for r in registry.cascades.get(entity, ())
            ]
            for table, column in targets:
                if table in tables and table != "deleted_object":
                    tables[table][:] = [r for r in tables[table] if r.get(column) != obj]
    tables["deleted_object"] = []
