"""Repair damaged conversations with the cheapest edits.

A sound conversation is empty, or an optional system turn followed by pairs of a user's and an assistant's turn; only the
first letter of a role counts. Blank turns (nothing but white space) and repeated ones (role and text seen earlier) must
go; a truncated turn (its last character ends no sentence) may stay at a price.

The turns and the states of this order form an acyclic graph whose edges are the edits. A path's weight is one integer:
its high digits are the cost, its low digits are the letters of its edits, first letter on top and zeros after the last.
The smallest integer is therefore the cheapest path and, among equals, the one whose letters come first in ASCII order.
Long conversations are solved in blocks of turns from the end, so integers stay short: two different edits of the same
turn have different letters, so what follows a block never decides a tie inside it.

Every turn is read twice in its conversation's order, first as a few bytes about it, then as text. A conversation of any
length therefore needs memory for one letter a turn and the keys that tell repeated turns, but never for its texts.

Defined cases: a null role or text is empty; null turn numbers come first and don't count as gaps; rows with the same turn
number are ordered by role and text; rows without a conversation id form one conversation; extra columns are ignored; an
empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from costweave.llm.batches import SLICE_BYTES, bound_batches

#: Edits in the order that ties prefer, with their costs; a letter's digit is its place, from 1.
COSTS = {"D": 2, "I": 5, "K": 0, "R": 1}
#: What an undeleted truncated turn costs beside its edit.
TRUNCATED_COST = 5

_LETTERS = " " + "".join(COSTS)
_DIGIT = {letter: i for i, letter in enumerate(_LETTERS)}
_BITS = 3
_BLOCK = 64
_NEVER = 1 << 50
_SOUND, _TRUNCATED, _BLANK, _REPEATED = range(4)

# States: nothing yet, after the system turn, after a user's turn, after an assistant's turn.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_KEEP = {(_START, "s"): _SYSTEM} | {(q, "u"): _USER for q in (_START, _SYSTEM, _ASSISTANT)} | {(_USER, "a"): _ASSISTANT}
#: The state after the only turn that may be inserted, or made of another, in each state.
_MADE = (_USER, _USER, _ASSISTANT, _USER)
_ROLE = {_USER: "user", _ASSISTANT: "assistant"}
_END = (0, _NEVER, _NEVER, 0)

_BLANKS = " \t\n\x0b\x0c\r"


@lru_cache(maxsize=1 << 14)
def _weigh(turns: tuple[tuple[str, int], ...], after: tuple[int, ...]) -> tuple[tuple[int, ...], tuple[str, ...]]:
    """Least cost and letters from each state through a block of turns; ``after`` has the costs of what follows it."""
    width = _BITS * (3 * len(turns) + 2)
    low = (1 << width) - 1

    def put(letter: str, weight: int, extra: int = 0) -> int:
        cost = (weight >> width) + COSTS[letter] + extra
        return cost << width | _DIGIT[letter] << (width - _BITS) | (weight & low) >> _BITS

    def with_inserts(best: list[int]) -> list[int]:
        for _ in range(2):
            best = [min(weight, put("I", best[_MADE[q]])) for q, weight in enumerate(best)]
        return best

    best = with_inserts([cost << width for cost in after])
    for initial, fault in reversed(turns):
        ways = [[put("D", weight)] for weight in best]
        if fault in (_SOUND, _TRUNCATED):
            extra = TRUNCATED_COST if fault == _TRUNCATED else 0
            for q, way in enumerate(ways):
                way.append(put("R", best[_MADE[q]], extra))
                if (q, initial) in _KEEP:
                    way.append(put("K", best[_KEEP[q, initial]], extra))
        best = with_inserts([min(way) for way in ways])

    def letters(weight: int) -> str:
        digits = ((weight >> shift) & 7 for shift in range(width - _BITS, -1, -_BITS))
        return "".join(_LETTERS[d] for d in digits if d)

    return tuple(weight >> width for weight in best), tuple(letters(weight) for weight in best)


def cheapest_edits(turns: list[tuple[str, int]]) -> tuple[int, str]:
    """Cost and letters of the cheapest edits of a conversation, given each turn's role initial and fault."""
    costs, blocks = _END, []
    for start in reversed(range(0, len(turns) or 1, _BLOCK)):
        block = tuple(turns[start : start + _BLOCK])
        costs, letters = _weigh(block, costs)
        blocks.append((block, letters))
    state, audit = _START, []
    for block, letters in reversed(blocks):
        audit.append(letters[state])
        state = _follow(block, letters[state], state)
    return costs[_START], "".join(audit)


def _follow(turns: Iterable[tuple[str, int]], letters: str, state: int) -> int:
    rest = iter(turns)
    for letter in letters:
        initial = "" if letter == "I" else next(rest)[0]
        state = _next_state(state, letter, initial)
    return state


def _next_state(state: int, letter: str, initial: str) -> int:
    return state if letter == "D" else _KEEP[state, initial] if letter == "K" else _MADE[state]


class _Conversation:
    """What is known of a conversation before its texts are read again."""

    def __init__(self, rows: Iterable[tuple]) -> None:
        codes, seen, numbers = [], set(), []
        distinct = self.illegal = 0
        for _, _, turn, initial, last, key, _, _ in rows:
            if turn is not None:
                distinct += not numbers or numbers[1] != turn
                numbers = [numbers[0] if numbers else turn, turn]
            fault = _BLANK if not last else _REPEATED if key in seen else _SOUND if last in ".!?" else _TRUNCATED
            seen.add(key)
            self.illegal += bool(codes) and codes[-1][0] + initial not in ("su", "ua", "au")
            codes.append((initial, fault))
        self.gaps = numbers[1] - numbers[0] + 1 - distinct if numbers else 0
        faults = [fault for _, fault in codes]
        self.blank, self.repeated, self.truncated = map(faults.count, (_BLANK, _REPEATED, _TRUNCATED))
        self.cost, self.audit = cheapest_edits(codes)

    def repaired(self, rows: Iterable[tuple]) -> Iterator[tuple[str, str, str]]:
        """Letter, role and text of every turn that the repaired conversation has."""
        state, rest = _START, iter(rows)
        for letter in self.audit:
            role, text = ("", "") if letter == "I" else next(rest)[-2:]
            state = _next_state(state, letter, role[:1])
            if letter != "D":
                yield letter, role if letter == "K" else _ROLE[state], text


def _in_order(turns: DataFrame, conv_id: str, turn: str, role: str, text: str) -> DataFrame:
    """Every turn twice, the conversations one after another: first all turns as codes, then all as texts."""
    named = turns.select(
        F.col(conv_id).alias("conv_id"), F.col(turn).cast("bigint").alias("turn"),
        F.coalesce(F.col(role), F.lit("")).alias("role"), F.coalesce(F.col(text), F.lit("")).alias("text"),
    )
    key = F.unhex(F.md5(F.concat(F.char_length("role").cast("string"), F.lit(":"), "role", "text").cast("binary")))
    known = named.select(
        "*", F.left("role", F.lit(1)).alias("initial"), F.right(F.rtrim("text", F.lit(_BLANKS)), F.lit(1)).alias("last"),
        key.alias("key"), F.left("text", F.lit(32)).alias("head"), F.explode(F.array(F.lit(0), F.lit(1))).alias("reading"),
    )
    return (
        known.withColumn("text", F.when(F.col("reading") == 1, F.col("text")))
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "reading", F.asc_nulls_first("turn"), "role", "head", "key")
        .select("conv_id", "reading", "turn", "initial", "last", "key", "role", "text")
    )


def _map_conversations(
    ordered: DataFrame, rows_of: Callable[[_Conversation, Iterable[tuple]], Iterable[tuple]], columns: dict[str, str]
) -> DataFrame:
    """Apply ``rows_of`` to every conversation; it yields the values of ``columns``, which follow the conversation's id."""
    kinds = {"bigint": pa.int64(), "string": pa.string()}
    id_field = ordered.schema["conv_id"]
    fields = [StructField(name, LongType() if kind == "bigint" else StringType()) for name, kind in columns.items()]

    def results(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        for conv, both in groupby(rows, itemgetter(0)):
            for reading, members in groupby(both, itemgetter(1)):
                if reading == 0:
                    known = _Conversation(members)
                else:
                    yield from ((conv, *row) for row in rows_of(known, members))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = iter(batches)
        first = next(batches, None)
        if first is None:
            return
        schema = pa.schema([("conv_id", first.schema.types[0]), *((n, kinds[kind]) for n, kind in columns.items())])
        held, size = [], 0
        for row in results(chain([first], batches)):
            held.append(row)
            size += 100 + sum(len(value) for value in row if isinstance(value, str))
            if size > SLICE_BYTES:
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema)
                held, size = [], 0
        if held:
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema)

    bound_batches(ordered.sparkSession)
    return ordered.mapInArrow(run, StructType([id_field, *fields]))


def repaired_turns(
    turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """The turns of the repaired conversations: ``conv_id, place`` (from 0), ``edit`` (K, R or I), ``role, text``."""

    def rows(known: _Conversation, members: Iterable[tuple]) -> Iterator[tuple]:
        for place, (letter, new_role, body) in enumerate(known.repaired(members)):
            yield place, letter, new_role, body

    columns = {"place": "bigint", "edit": "string", "role": "string", "text": "string"}
    return _map_conversations(_in_order(turns, conv_id, turn, role, text), rows, columns)


def repair_report(
    turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """One row per conversation: its faults, the cheapest edits and a digest of what they give.

    Columns: ``conv_id``; ``gaps`` (missing turn numbers); ``blank``, ``duplicate`` and ``truncated`` turns, each counted by
    its first fault; ``illegal`` neighbours; ``cost``; ``audit`` (the letters of the edits: D delete, I insert, K keep,
    R change the role); ``repaired_sha256`` of the lines ``role:text``.
    """

    def row(known: _Conversation, members: Iterable[tuple]) -> Iterator[tuple]:
        digest = hashlib.sha256()
        for place, (_, new_role, body) in enumerate(known.repaired(members)):
            digest.update(f"{chr(10) if place else ''}{new_role}:{body}".encode())
        counts = known.gaps, known.blank, known.repeated, known.truncated, known.illegal, known.cost
        yield *counts, known.audit, digest.hexdigest()

    names = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    columns = dict.fromkeys(names, "bigint") | {"audit": "string", "repaired_sha256": "string"}
    return _map_conversations(_in_order(turns, conv_id, turn, role, text), row, columns)
