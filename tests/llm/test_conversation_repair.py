"""Conversation repair against a search over all edits. All turns are made up for the test."""

import hashlib
import itertools
import random
import re

from costweave.llm import conversation_repair as repair

SOUND = re.compile(r"(s?(ua)+)?\Z")
BLANKS = " \t\n\x0b\x0c\r"


def _faults(rows):
    seen, out = set(), []
    for role, text in rows:
        body = text.strip(BLANKS)
        out.append("blank" if not body else "duplicate" if (role, text) in seen else "truncated" if body[-1] not in ".!?" else "")
        seen.add((role, text))
    return out


def _initials(edits):
    return "".join(new[0][:1] or " " for _, _, new in edits if new)


def _search(rows, inserts=2):
    """The cheapest edits by trying every one: each turn kept, changed or deleted, with up to ``inserts`` new ones before it."""
    faults, best = _faults(rows), None
    made = [("I", 5, (role, "")) for role in ("user", "assistant")]
    gaps = [g for n in range(inserts + 1) for g in itertools.product(made, repeat=n)]

    def extend(i, edits, cost):
        nonlocal best
        roles = _initials(edits)
        if best and cost > best[0] or not re.match(r"s?(ua)*u?\Z", roles):
            return
        for gap in gaps:
            own = [*edits, *gap]
            total = cost + 5 * len(gap)
            if i == len(rows):
                if SOUND.match(_initials(own)):
                    found = (total, "".join(e[0] for e in own), [new for _, _, new in own if new])
                    best = min(best or found, found, key=lambda x: x[:2])
                continue
            role, text = rows[i]
            extend(i + 1, [*own, ("D", 2, None)], total + 2)
            if faults[i] in ("", "truncated"):
                extra = 5 if faults[i] else 0
                extend(i + 1, [*own, ("K", 0, (role, text))], total + extra)
                for other in ("user", "assistant"):
                    extend(i + 1, [*own, ("R", 1, (other, text))], total + extra + 1)

    extend(0, [], 0)
    return best


def test_report_equals_a_search_over_all_edits(spark):
    rng = random.Random(11)
    texts = ["Hello.", "Is it? ", "cut off", "", " \n", "Yes!", "Fine."]
    roles = ["user", "user", "assistant", "assistant", "system", "tool", ""]
    talks = {c: [(rng.choice(roles), rng.choice(texts)) for _ in range(rng.randint(1, 4))] for c in range(60)}
    rows = [(c, t * (1 + c % 2), *turn, "x") for c, talk in talks.items() for t, turn in enumerate(talk)]
    rng.shuffle(rows)
    table = spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string, key string").repartition(5)
    got = {r.conv_id: r for r in repair.repair_report(table).collect()}
    assert len(got) == len(talks)
    for c, talk in talks.items():
        cost, audit, kept = _search(talk)
        faults, initials = _faults(talk), [role[:1] for role, _ in talk]
        illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        row = got[c]
        assert (row.cost, row.audit) == (cost, audit), talk
        assert row.repaired_sha256 == hashlib.sha256("\n".join(f"{r}:{t}" for r, t in kept).encode()).hexdigest()
        assert (row.blank, row.duplicate, row.truncated) == tuple(map(faults.count, ("blank", "duplicate", "truncated")))
        assert (row.illegal, row.gaps) == (illegal, (len(talk) - 1) * (c % 2))
    turns = repair.repaired_turns(table).orderBy("conv_id", "place").collect()
    assert [(r.conv_id, r.role, r.text) for r in turns] == [(c, *t) for c, talk in talks.items() for t in _search(talk)[2]]


def _plain_best(turns):
    """Cost and letters by comparing whole strings from the end, without blocks or integers."""
    after = {"": "u", "s": "u", "u": "a", "a": "u"}
    best = {"": (0, ""), "a": (0, "")}
    inf = (10**9, "")

    def inserts(found):
        for _ in range(2):
            found = {q: min(found.get(q, inf), (found.get(after[q], inf)[0] + 5, "I" + found.get(after[q], inf)[1])) for q in after}
        return found

    best = inserts(best)
    for initial, fault in reversed(turns):
        new = {}
        for q in after:
            ways = [(best[q][0] + 2, "D" + best[q][1])]
            if fault < 2:
                ways.append((best[after[q]][0] + 1 + 5 * fault, "R" + best[after[q]][1]))
                if initial == after[q] or (q, initial) == ("", "s"):
                    ways.append((best[initial][0] + 5 * fault, "K" + best[initial][1]))
            new[q] = min(ways)
        best = inserts(new)
    return best[""]


def test_long_conversations_are_solved_in_blocks():
    rng = random.Random(2)
    for n in (63, 64, 65, 200, 1000):
        for weights in ((8, 8, 1, 1), (1, 1, 1, 1), (9, 1, 0, 0)):
            turns = [(rng.choices("uast", weights)[0], rng.choices(range(4), (9, 1, 1, 1))[0]) for _ in range(n)]
            assert repair.cheapest_edits(turns) == _plain_best(turns)


def test_nulls_repeated_numbers_and_empty_tables(spark):
    schema = "conv_id bigint, turn int, role string, text string"
    rows = [(1, None, "user", "First."), (1, 4, "assistant", "Second."), (1, 4, None, None), (None, None, "user", None)]
    got = {r.conv_id: r for r in repair.repair_report(spark.createDataFrame(rows, schema)).collect()}
    assert (got[1].audit, got[1].cost, got[1].gaps, got[1].blank) == ("KDK", 2, 0, 1)
    assert (got[None].audit, got[None].cost, got[None].gaps) == ("D", 2, 0)
    none = spark.createDataFrame([], schema)
    assert repair.repair_report(none).count() == repair.repaired_turns(none).count() == 0
