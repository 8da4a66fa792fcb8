"""Every column of the corpus jobs against plain-Python versions over a whole small table."""

import hashlib
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from costweave.llm import queries

UPPER_TO_LOWER = {i: i + 32 for i in range(ord("A"), ord("Z") + 1)}
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
BLANKS = " \t\n\v\f\r"


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="module")
def texts(spark, folder):
    rows = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
    return {r.doc_id: r.text or "" for r in rows}


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def by_document(found, *columns):
    return {r.doc_id: tuple(r[c] for c in columns) for r in found.collect()}


def token_ids(tokenizer_dir, name, texts):
    tokenizer = Tokenizer.from_file(f"{tokenizer_dir}/{name}")
    return {i: tokenizer.encode(t, add_special_tokens=False).ids for i, t in texts.items()}


def checksum(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_token_counts(spark, folder, texts, tokenizer_dir):
    ids = token_ids(tokenizer_dir, "byte_bpe_50k.json", texts)
    expected = {i: (len(t.encode()), len(ids[i]), len(ids[i]) > 1024) for i, t in texts.items()}
    found = queries.token_counts_of_documents(spark, folder)
    assert by_document(found, "n_bytes", "n_tokens", "over_limit") == expected


def test_stored_token_ids(spark, folder, texts, tokenizer_dir):
    ids, expected, start = token_ids(tokenizer_dir, "word_bpe_49k.json", texts), {}, 0
    for i in sorted(texts):
        own = [*ids[i], 1]
        expected[i] = (start, len(own), checksum(own))
        start += len(own)
    assert by_document(queries.stored_token_ids(spark, folder), "start", "n_tokens", "ids_crc32") == expected


def test_packed_pieces_hold_every_id_once(spark, folder, texts, tokenizer_dir):
    ids = token_ids(tokenizer_dir, "word_bpe_49k.json", texts)
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in queries.packed_documents(spark, folder).collect():
        own = [*ids[r.doc_id], 2]
        assert (r.ids_crc32, r.doc_tokens) == (checksum(own[r.start : r.start + r.length]), len(own))
        pieces[r.doc_id].append((r.start, r.length))
        sequences[r.sequence_id].append((r.offset, r.length))
    assert pieces.keys() == texts.keys()
    for parts, total in [(p, len(ids[i]) + 1) for i, p in pieces.items()] + [(p, None) for p in sequences.values()]:
        end = 0
        for start, length in sorted(parts):
            assert start == end and length > 0
            end += length
        assert end == total if total else end <= 4096


def test_edited_texts(spark, folder, texts):
    order, expected = sorted(texts, reverse=True), {}
    for i, following in zip(order, order[1:] + order[:1]):
        text, half = texts[i], len(texts[i]) // 2
        expected[i] = (len(text), sha256(text[: len(text) - half] + texts[following][:half]))
    assert by_document(queries.fingerprints_of_documents(spark, folder), "n_chars", "edited_sha256") == expected


def test_benchmark_contamination(spark, folder, texts):
    windows = defaultdict(set)
    for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect():
        words = WORD.findall((r.text or "").translate(UPPER_TO_LOWER))
        size = min(13, len(words))
        for start in range(len(words) - size + 1 if size else 0):
            windows[tuple(words[start : start + size])].add(str(r.item_id))
    expected = {}
    for i, text in texts.items():
        words, hit, items = WORD.findall(text.translate(UPPER_TO_LOWER)), set(), set()
        for size in {len(w) for w in windows}:
            for start in range(len(words) - size + 1):
                if found := windows.get(tuple(words[start : start + size])):
                    hit.update(range(start, start + size))
                    items |= found
        bad = len(hit) > 0 and 20 * len(hit) >= len(words)
        expected[i] = (len(words), len(hit), len(items), sha256(",".join(sorted(items))), bad)
    found = queries.benchmark_contamination(spark, folder)
    assert by_document(found, "n_words", "n_hit", "n_items", "items_sha256", "contaminated") == expected


def test_deduplicated_lines(spark, folder, texts):
    def key(line):
        return line.strip(BLANKS).translate(UPPER_TO_LOWER)

    holders = defaultdict(set)
    for i, text in texts.items():
        for line in text.split("\n"):
            holders[key(line)].add(i)
    expected = {}
    for i, text in texts.items():
        lines = text.split("\n")
        kept = [line for line in lines if len(key(line)) < 10 or i == min(holders[key(line)])]
        expected[i] = (len(lines), len(lines) - len(kept), sha256("\n".join(kept)))
    assert by_document(queries.deduplicated_lines(spark, folder), "n_lines", "n_dropped", "kept_sha256") == expected
