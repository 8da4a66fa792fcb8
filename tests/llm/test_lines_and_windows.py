"""Line deduplication and benchmark search against plain-Python versions."""

import random
import re
import string
from collections import defaultdict

from costweave.llm import decontamination, line_dedup

FOLD = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def test_lines_stay_in_the_smallest_document_only(make_docs):
    rng = random.Random(3)
    lines = ["A common line, long", " a COMMON line, LONG\t", "short", "", "Élan vital été", "élan vital été", "only one here"]
    texts = ["\n".join(rng.choices(lines, k=rng.randint(1, 9))) for _ in range(60)]
    docs = [(3 * i, t) for i, t in enumerate(texts)] + [(400, None), (401, ""), (402, "a common line, long\n" * 300)]
    table = make_docs(docs)
    got = {r.doc_id: r for r in line_dedup.keep_lines(table, line_dedup.keep_bitmaps(table)).collect()}

    holders = defaultdict(set)
    keys = {i: [ln.strip(" \t\n\x0b\x0c\r").translate(FOLD) for ln in (t or "").split("\n")] for i, t in docs}
    for i, own in keys.items():
        for key in own:
            holders[key].add(i)
    for i, t in docs:
        all_lines = (t or "").split("\n")
        kept = [ln for ln, key in zip(all_lines, keys[i]) if len(key) < 10 or min(holders[key]) == i]
        assert (got[i].n_lines, got[i].n_dropped) == (len(all_lines), len(all_lines) - len(kept))
        assert (got[i].text or "") == "\n".join(kept)
        assert (got[i].words, got[i]._text) == (7, "x")


def test_documents_without_id_come_last(make_docs):
    docs = make_docs([(None, "the same long line"), (5, "the same long line"), (5, "the same long line")])
    kept = line_dedup.keep_lines(docs, line_dedup.keep_bitmaps(docs)).collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == [(0, ""), (5, "the same long line"), (5, "the same long line")]


def test_hits_equal_a_search_at_every_place(spark, make_docs):
    rng = random.Random(5)
    vocabulary = ["the", "of", "ÉTÉ", "x1", "Rare", "word", "été"]

    def text(n):
        return "".join(rng.choice(vocabulary) + rng.choice([" ", ", ", "\n"]) for _ in range(n))

    items = [(i, text(rng.choice([2, 4, 6, 9]))) for i in range(12)] + [(50, None), (51, "..."), (None, "of the of the"), (3, "word")]
    docs = [(i, text(rng.randint(0, 60))) for i in range(40)] + [(90, None), (91, "!"), (92, items[4][1] + " " + items[5][1])]
    docs += [docs[3]]
    table = spark.createDataFrame(items, "item_id bigint, text string")
    for block in (100_000, 3):
        hits = decontamination.benchmark_hits(make_docs(docs), table, window=4, block_windows=block).collect()
        got = sorted((r.doc_id, r.n_words, r.n_hit, tuple(r.item_ids)) for r in hits)
        want = []
        for i, body in docs:
            words, covered, found = WORD.findall((body or "").translate(FOLD)), set(), set()
            for item, item_text in items:
                own = WORD.findall((item_text or "").translate(FOLD))
                for start in range(max(1, len(own) - 3) if own else 0):
                    window = own[start : start + 4]
                    for at in range(len(words) - len(window) + 1):
                        if words[at : at + len(window)] == window:
                            covered.update(range(at, at + len(window)))
                            found |= {str(item)} if item is not None else set()
            want.append((i, len(words), len(covered), tuple(sorted(found))))
        assert got == sorted(want)


def test_empty_tables(spark, make_docs):
    none = make_docs([])
    assert line_dedup.keep_lines(none, line_dedup.keep_bitmaps(none)).count() == 0
    items = spark.createDataFrame([], "item_id bigint, text string")
    assert decontamination.benchmark_hits(none, items).count() == 0
    assert [r.n_hit for r in decontamination.benchmark_hits(make_docs(["some text"]), items).collect()] == [0]
