"""Token counts, token files and packing against the tokenizers library."""

import random
from itertools import product
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from costweave.llm import packing, token_counts, token_files
from costweave.llm.word_tokens import WordEncoder

PARTS = [
    "a", "b", "The", "'s", "'RE", " ", "  ", "\n", "\t", "É", "ß", "1", "22", "!", "...", "中文", "İ", "\x1c", "\x85", "\xa0",
    "<|endoftext|>", "😀", "ing", "'", "''ll", "²", "_", "aaaaaaa", "tion", "\r\n", "Σ", "µ",
]


def texts(seed, n=1500):
    rng = random.Random(seed)
    return ["".join(rng.choices(PARTS[: rng.choice([12, 20, 32])], k=rng.randint(0, 40))) for _ in range(n)]


@pytest.mark.parametrize("chunk", [1, 7, 1 << 16])
def test_counts_do_not_depend_on_chunks(tokenizer_dir, chunk):
    source = Path(tokenizer_dir, "byte_bpe_50k.json").read_text(encoding="utf-8")
    library, counter = Tokenizer.from_str(source), token_counts.TokenCounter(source, chunk)
    for text in texts(chunk):
        assert counter.tokens(text) == len(library.encode(text, add_special_tokens=False).ids), text


def test_word_ids_equal_the_library(tokenizer_dir):
    source = Path(tokenizer_dir, "word_bpe_49k.json").read_text(encoding="utf-8")
    library, encoder = Tokenizer.from_str(source), WordEncoder(source)
    for text in texts(9):
        assert encoder.encode(text).tolist() == library.encode(text, add_special_tokens=False).ids, text


def test_planes_round_trip():
    ids = np.random.default_rng(1).integers(0, 1 << 32, 1001, dtype=np.uint64).astype("<u4")
    for block in (ids, ids[:1], ids[:0]):
        assert token_files.from_planes(token_files.to_planes(block)).tolist() == block.tolist()


def test_files_hold_every_document_in_order(spark, make_docs, tokenizer_dir, tmp_path):
    source = Path(tokenizer_dir, "word_bpe_49k.json").read_text(encoding="utf-8")
    docs = [(i * 7 % 101, t) for i, t in enumerate(texts(2, 80))] + [(200, None), (201, "long words " * 5000)]
    token_files.write_tokens(make_docs(docs), str(tmp_path / "ids"), source, end_id=1, block_ids=64)
    library, at = Tokenizer.from_str(source), 0
    for row, (doc, text) in zip(token_files.read_tokens(spark, str(tmp_path / "ids")).orderBy("doc_id").collect(), sorted(docs)):
        ids = library.encode(text or "", add_special_tokens=False).ids + [1]
        assert (row.doc_id, row.start, np.frombuffer(row.ids, "<u4").tolist()) == (doc, at, ids)
        at += len(ids)


def test_plan_uses_every_piece_once():
    rng = random.Random(4)
    for _ in range(30):
        counts = {rng.randint(1, 64): rng.randint(1, 40) for _ in range(rng.randint(0, 20))}
        left = dict(counts)
        for used, windows in packing.plan_windows(counts, 64):
            assert sum(length * n for length, n in used.items()) <= 64
            for length, n in used.items():
                left[length] -= n * windows
        assert not any(left.values())


def test_windows_are_filled_as_well_as_any_choice_of_pieces():
    rng = random.Random(9)
    for _ in range(200):
        capacity = rng.choice([16, 20, 32])
        counts = {rng.randint(1, capacity): rng.randint(1, 3) for _ in range(rng.randint(1, 5))}
        longest = max(counts)
        totals = {sum(n * length for n, length in zip(used, counts)) for used in product(*(
            range(length == longest, n + 1) for length, n in counts.items()
        ))}
        used = packing.fill_window(counts, capacity)
        assert used[longest] >= 1 and all(n <= counts[length] for length, n in used.items())
        got = sum(length * n for length, n in used.items())
        assert got <= capacity
        assert packing.padding(got, capacity) == min(packing.padding(t, capacity) for t in totals if t <= capacity)


def test_pieces_lie_side_by_side(spark, make_docs, tokenizer_dir):
    source = Path(tokenizer_dir, "word_bpe_49k.json").read_text(encoding="utf-8")
    docs = make_docs([None, "", "some words " * 300, *["same length"] * 50, *texts(6, 60)])
    rows = packing.pack(packing.token_pieces(docs, source, end_id=2, capacity=128), capacity=128).collect()
    ends, whole = {}, {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
        whole.setdefault(r.doc_id, []).append((r.start, r.length, r.doc_tokens))
    assert max(ends.values()) <= 128
    assert len(whole) == 113
    for pieces in whole.values():
        assert sum(length for _, length, _ in pieces) == pieces[0][2]
    assert packing.pack(packing.token_pieces(make_docs([]), source, end_id=2)).count() == 0
