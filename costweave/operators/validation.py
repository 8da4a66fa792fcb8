"""Row validation against an entity spec, entirely as column expressions.

For every spec column the value is taken from its ERP key, else from its
stored name (the ERP key wins; unknown keys are ignored). Strings that are
empty or white space only (tabs and no-break spaces included) become null;
other text is kept untrimmed. Each value is then checked against its type:

* ids: hex digits in any case, optional braces and hyphens; written in the
  canonical lower-case ``8-4-4-4-12`` form;
* timestamps: exactly ``YYYY-MM-DDTHH:MM:SS``;
* money: ``decimal(18,4)`` with no lost digit (at most 14 integer and 4
  non-zero fraction digits), from a JSON number or numeric text;
* integers: JSON integers or whole-number text within 32 bits;
* doubles: JSON numbers or numeric text; booleans: JSON ``true``/``false``;
* text: within its declared length, never cut.

A value that fails is null and its column is listed in ``errors``; so is a
missing key column. ``errors`` follows the spec's column order and is empty
for a valid row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costweave.specs import Field, TableSpec
from costweave.sources.requests import element_fields

_BLANK = r"(?U)^\s*\z"
_TIMESTAMP = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\z"
_DOUBLE = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"
_WHOLE = r"^[+-]?\d+\z"
_WHOLE_KINDS = ("BIGINT", "INT", "SMALLINT", "TINYINT")
_NUMERIC_KINDS = (*_WHOLE_KINDS, "DOUBLE", "FLOAT")


def _lit(text: str) -> str:
    """A SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def uuid_sql(text: str) -> str:
    """SQL of the canonical lower-case ``8-4-4-4-12`` id from hex text with any case, braces or hyphens; else null."""
    inner = f"regexp_replace(regexp_replace(lower({text}), {_lit(r'^[{]+|[}]+\z')}, ''), '-', '')"
    parts = ", ".join(f"substring({inner}, {a}, {b})" for a, b in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12)))
    return f"CASE WHEN {inner} RLIKE {_lit(r'^[0-9a-f]{32}\z')} THEN concat_ws('-', {parts}) END"


def _digits_sql(number: str) -> str:
    """The digits of a number from its first to its last one that isn't 0, whatever its exponent; rounding changes them."""
    return f"regexp_replace(regexp_replace({number}, {_lit(r'[eE].*|[^0-9]')}, ''), {_lit(r'^0+|0+$')}, '')"


def field_value_sql(fields: str, f: Field) -> str:
    """SQL of one column's raw variant: its ERP key, else its stored name."""
    return (
        f"CASE WHEN map_contains_key({fields}, {_lit(f.erp)}) THEN try_element_at({fields}, {_lit(f.erp)}) "
        f"ELSE try_element_at({fields}, {_lit(f.name)}) END"
    )


def coerce_sql(kind: str, raw: str, f: Field) -> tuple[str, str]:
    """SQL of ``(typed value, failed)`` for one value given its variant type name and its text."""
    is_str = f"({kind} = 'STRING')"
    numeric = ", ".join(_lit(k) for k in _NUMERIC_KINDS)
    is_num = f"(startswith({kind}, 'DECIMAL') OR {kind} IN ({numeric}))"
    present = f"({kind} IS NOT NULL AND {kind} <> 'VOID' AND NOT ({is_str} AND {raw} RLIKE {_lit(_BLANK)}))"
    if f.kind == "uuid":
        value = f"CASE WHEN {is_str} THEN {uuid_sql(raw)} END"
        ok = f"({value}) IS NOT NULL"
    elif f.kind == "text":
        value = raw
        ok = f"({is_str} OR {is_num})"
        if f.length is not None:
            ok = f"({ok} AND char_length({raw}) <= {f.length})"
    elif f.kind == "money":
        shape = f"({is_str} OR {is_num}) AND {raw} RLIKE {_lit(_DOUBLE)}"
        stored = f"try_cast({raw} AS DECIMAL(18,4))"
        exact = f"{_digits_sql(raw)} = {_digits_sql(f'CAST({stored} AS STRING)')}"
        value = f"CASE WHEN {shape} AND {exact} THEN {stored} END"
        ok = f"({value}) IS NOT NULL"
    elif f.kind == "double":
        value = f"CASE WHEN ({is_str} OR {is_num}) AND {raw} RLIKE {_lit(_DOUBLE)} THEN try_cast({raw} AS DOUBLE) END"
        ok = f"({value}) IS NOT NULL"
    elif f.kind == "int":
        whole = f"({is_str} OR {kind} IN ({', '.join(map(_lit, _WHOLE_KINDS))}))"
        value = f"CASE WHEN {whole} AND {raw} RLIKE {_lit(_WHOLE)} THEN try_cast({raw} AS INT) END"
        ok = f"({value}) IS NOT NULL"
    elif f.kind == "bool":
        value = f"CASE WHEN {kind} = 'BOOLEAN' THEN try_cast({raw} AS BOOLEAN) END"
        ok = f"({value}) IS NOT NULL"
    elif f.kind == "ts":
        value = f"CASE WHEN {is_str} AND {raw} RLIKE {_lit(_TIMESTAMP)} THEN try_cast({raw} AS TIMESTAMP_NTZ) END"
        ok = f"({value}) IS NOT NULL"
    else:
        raise ValueError(f"unsupported column kind {f.kind!r}")
    typed = f"CAST(CASE WHEN {present} AND {ok} THEN {value} END AS {f.spark_type.simpleString()})"
    return typed, f"({present} AND NOT ({ok}))"


def normalize(rows: DataFrame, spec: TableSpec, element: str = "element", keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed spec columns and an ``errors`` array for each raw row element.

    ``keep`` names input columns carried through (positions, order keys).
    The work is staged (raw value, then its type and text, then the checks)
    so that each value's type is computed once per row. Expressions are
    written as SQL text, one call per column.
    """
    kept = [f"`{c}`" for c in keep]
    staged = rows.select(*keep, element_fields(F.col(element)).alias("__fields"))
    raw = staged.selectExpr(
        *kept, *[f"{field_value_sql('__fields', f)} AS __v{i}" for i, f in enumerate(spec.fields)]
    )
    described = raw.selectExpr(
        *kept,
        *[
            expr
            for i in range(len(spec.fields))
            for expr in (f"schema_of_variant(__v{i}) AS __k{i}", f"CAST(__v{i} AS STRING) AS __t{i}")
        ],
    )
    checked, keyset = [], set(spec.key)
    for i, f in enumerate(spec.fields):
        value, failed = coerce_sql(f"__k{i}", f"__t{i}", f)
        missing = f"({value}) IS NULL" if f.name in keyset else "false"
        checked += [f"{value} AS `{f.name}`", f"({failed} OR {missing}) AS __bad{i}"]
    typed = described.selectExpr(*kept, *checked)
    errors = ", ".join(f"CASE WHEN __bad{i} THEN {_lit(f.name)} END" for i, f in enumerate(spec.fields))
    return typed.selectExpr(*kept, *[f"`{c}`" for c in spec.columns], f"array_compact(array({errors})) AS errors")


def repeated_keys(rows: DataFrame, spec: TableSpec, packet: tuple[str, ...]) -> DataFrame:
    """Rows whose full key occurs more than once in the same packet (all copies), as ``packet + row_idx``.

    Copies count whatever other errors they have.

    Uses an aggregate rather than a window, so one huge packet is still
    counted by partial aggregation.
    """
    keyed = rows.dropna(subset=list(spec.key))
    key_cols = [*packet, *spec.key]
    dup = keyed.groupBy(*key_cols).agg(F.count(F.lit(1)).alias("__n")).filter(F.col("__n") > 1).drop("__n")
    return keyed.join(dup, key_cols, "left_semi").select(*packet, "row_idx")
