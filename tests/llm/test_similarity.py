"""The similarity join and fingerprints against plain-Python versions."""

import random
from itertools import combinations

import numpy as np
import pytest

from costweave.llm import fuzzy_fingerprints, set_similarity


def near_copies(seed):
    """Texts made up for the test: copies with few or many edits, chains of small edits, and unrelated ones."""
    rng = random.Random(seed)

    def word():
        return "".join(rng.choices("abcdefgh", k=5))

    found = []
    for _ in range(8):
        base = [word() for _ in range(rng.choice([3, 20, 60, 150]))]
        for _ in range(rng.randint(1, 25)):
            copy = list(base)
            for _ in range(rng.choice([0, 0, 1, 2, 3, 8])):
                copy[rng.randrange(len(copy))] = word()
            found.append(" ".join(copy))
            if rng.random() < 0.3:
                base = copy
    return found + [None, "", " \n", "one", "One", "one two", "one two"]


def classes(docs, size, percent):
    sets, links = {}, {i: i for i in range(len(docs))}
    for i, text in enumerate(docs):
        words = (text or "").lower().split()
        sets[i] = {tuple(words[j : j + size]) for j in range(max(1, len(words) - size + 1))} if words else set()

    def top(i):
        while links[i] != i:
            i = links[i]
        return i

    for i, j in combinations(sets, 2):
        if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
            a, b = top(i), top(j)
            links[max(a, b)] = min(a, b)
    return {i: (len(sets[i]), top(i)) for i in sets}


@pytest.mark.parametrize(("size", "percent", "block"), [(3, 90, 256), (5, 80, 4)])
def test_classes_equal_all_pairs(make_docs, monkeypatch, size, percent, block):
    monkeypatch.setattr(set_similarity, "BLOCK_MEMBERS", block)
    docs = near_copies(size)
    got = set_similarity.similarity_classes(make_docs(docs), size=size, percent=percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == classes(docs, size, percent)


def test_parity_bits_never_hide_an_overlap():
    rng = np.random.default_rng(3)
    for n, m, common in [(1, 1, 1), (40, 50, 40), (300, 310, 280), (300, 1200, 10), (5000, 4100, 4000)]:
        tokens = rng.integers(0, 2**63, n + m - common, dtype=np.uint64)
        a, b = set_similarity.parity_bits(tokens[:n]), set_similarity.parity_bits(tokens[n - common :])
        assert common <= set_similarity.most_overlap(a, n, b, m) <= min(n, m)
        assert set_similarity.most_overlap(a, n, np.stack([b, b]), np.array([m, m])).tolist() == [
            set_similarity.most_overlap(b, m, a, n)
        ] * 2


def test_spanning_links_connect_the_same_nodes():
    assert set_similarity.spanning([(1, 2), (2, 3), (1, 3), (4, 5), (5, 4), (3, 4), (1, 5)]) == [(1, 2), (2, 3), (4, 5), (3, 4)]


def test_no_documents(make_docs):
    assert set_similarity.similarity_classes(make_docs([])).count() == 0
    assert fuzzy_fingerprints.compare_with_next(make_docs([])).count() == 0


def test_edited_texts_are_nearer_than_others(make_docs):
    rng = random.Random(8)
    docs = [" ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(200)) for _ in range(40)]
    docs += [None, "", "a" * 5000, docs[0]]
    fingerprint = fuzzy_fingerprints.Fingerprinter()
    got = {r.doc_id: r for r in fuzzy_fingerprints.compare_with_next(make_docs(docs)).collect()}
    assert len(got) == len(docs)
    for i, text in enumerate(docs):
        following = docs[i - 1] or ""
        assert got[i].fingerprint == fingerprint(text or "")
        assert got[i].edited_fingerprint == fingerprint(fuzzy_fingerprints.edited_text(text or "", following))
        if 1 <= i < 40:
            assert got[i].near_edited > 0.35 > got[i].near_next


def test_texts_repeating_a_passage_stay_alike_when_edited():
    rng = random.Random(5)
    fingerprint, prints = fuzzy_fingerprints.Fingerprinter(), set()
    for length in (1, 3, 40, 300):
        passage, other = "".join(rng.choices("abcdefgh", k=length)), "".join(rng.choices("klmnopqr", k=length * 500))
        text = passage * 1000
        own, half = fingerprint(text), fingerprint(text[: len(text) // 2] + other)
        small = fingerprint(passage * 300 + "edited" + passage * 699)
        assert fuzzy_fingerprints.likeness(own, half) > 0.3
        assert fuzzy_fingerprints.likeness(own, small) > 0.6
        prints.add(own)
    assert len(prints) == 4


def test_edit_distance_of_known_pairs():
    pairs = {("", ""): 0, ("", "abc"): 3, ("kitten", "sitting"): 3, ("flaw", "lawn"): 2, ("abc", "abc"): 0}
    assert {p: fuzzy_fingerprints.edit_distance(*p) for p in pairs} == pairs


def test_edit_distance_equals_the_full_table():
    rng = random.Random(2)
    for _ in range(200):
        a, b = ("".join(rng.choices("abc", k=rng.randint(0, 90))) for _ in range(2))
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            last, row = row, [i]
            for j, y in enumerate(b, 1):
                row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
        assert fuzzy_fingerprints.edit_distance(a, b) == row[-1]
