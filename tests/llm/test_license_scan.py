"""License search against a comparison of every block of every document with every template."""

import random
import re
import string

from costweave.llm import license_scan, queries
from costweave.llm.license_scan import Template

FOLD = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
PHRASES = (Template("mit", "under the MIT license", 100, in_order=True), Template("two", "the the", 100, in_order=True))
NOTICES = (Template("free", "free to use, copy and share the work with the author's name"), Template("mit", "MIT style", 50), Template("none", ""))


def _all_blocks(words, template):
    """Start and share of every block that matches, by trying each one."""
    wanted, width = set(template.words), len(template.words)
    for start in range(max(len(words) - width, 0) + 1 if words and wanted else 0):
        block = words[start : start + width]
        share = len(wanted & set(block)) / len(wanted)
        if 100 * share >= template.percent - 1e-9 and (not template.in_order or block == template.words):
            yield start, share


def test_every_block_equals_a_search_at_every_place(make_docs):
    rng = random.Random(8)
    vocabulary = "under the MIT license free to use copy and share work with author s name style Élan other".split()
    texts = [" ".join(rng.choices(vocabulary, k=rng.choice([0, 1, 3, 12, 40]))) for _ in range(80)]
    texts += [None, "", "...", "Released UNDER\n the MIT-License!", "the the the", "free to use copy and share the work", "the " * 3000]
    docs = list(enumerate(texts)) + [(3, texts[3]), (None, texts[4]), (None, None)]
    got = sorted(
        (str(r.doc_id), r.n_words, r.n_phrases, r.first_word, r.last_word, r.phrase_labels, r.labels, round(r.score, 9))
        for r in license_scan.scan_licenses(make_docs(docs), PHRASES, NOTICES).collect()
    )
    want = []
    for i, text in docs:
        words = WORD.findall((text or "").translate(FOLD))
        base = [(start, t.label) for t in PHRASES for start, _ in _all_blocks(words, t)]
        found = [(share, t.label) for t in PHRASES + NOTICES for _, share in _all_blocks(words, t)]
        starts = [start for start, _ in base]
        want.append((
            str(i), len(words), len(base), min(starts, default=None), max(starts, default=None),
            sorted({label for _, label in base}), sorted({label for _, label in found}), round(max([s for s, _ in found], default=0.0), 9),
        ))
    assert got == sorted(want)


def test_notices_of_the_built_in_templates(make_docs, spark, tiny):
    texts = [
        "Released under the MIT License.", "This work is licensed under the GNU General Public License, version 3.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance.",
        "A license to thrill, under general terms.",
    ]
    got = {r.doc_id: r.labels for r in license_scan.scan_licenses(make_docs(texts)).collect()}
    assert got == {0: ["mit"], 1: ["gpl"], 2: ["apache-2"], 3: []}
    assert license_scan.scan_licenses(make_docs([])).count() == 0
    table = spark.read.parquet(f"{tiny}/documents.parquet")
    assert queries.license_notices(spark, tiny).count() == table.count()
