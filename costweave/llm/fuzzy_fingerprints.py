"""Fingerprints of texts that stay similar when the texts do.

Context-triggered piecewise hashing: a rolling hash over seven bytes decides where pieces end, so an edit moves only the
boundaries near it. Each piece is hashed to one character. The block size is a power of two; a fingerprint holds the
signature at the smallest block size that gives at most 128 boundaries, and at the next two. Two fingerprints are
compared at the smallest block size that both have, by edit distance.

In a text that repeats a passage very often, equal bytes would all be boundaries or none. So from the 17th time on that
seven bytes occur, how often they came before counts too, and a larger block size thins out the boundaries evenly.

Defined cases: null and empty texts have the same empty fingerprint, and it is like itself only; documents without id
come last; rows that repeat an id follow each other.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costweave.llm.batches import map_texts
from costweave.llm.hashing import PieceHasher, mix

MAX_BOUNDARIES = 128
SIGNATURES = 3
#: So many times the same seven bytes are or aren't a boundary together.
ALIKE = 16
_ALPHABET = np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", np.uint8)
_ROLLS = [np.uint32(pow(0x01000193, i, 1 << 32)) for i in range(7)]
_PAIRS = """doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string,
near_edited double, near_next double"""


class Fingerprinter:
    """Makes fingerprints."""

    def __init__(self) -> None:
        self._hasher = PieceHasher()

    def _boundary_strength(self, data: np.ndarray) -> np.ndarray:
        """For each byte, a mixed hash of it and the six before it."""
        padded = np.concatenate([np.zeros(6, np.uint32), data.astype(np.uint32) + np.uint32(1)])
        two = padded[1:] + padded[:-1] * _ROLLS[1]
        four = two[2:] + two[:-2] * _ROLLS[2]
        far = two[1 : 1 + len(data)] * _ROLLS[4] + padded[: len(data)] * _ROLLS[6]
        mixed = (four[3:] + far) * np.uint32(0x85EBCA6B)
        mixed ^= mixed >> np.uint32(15)
        return self._tell_repeats_apart(mixed * np.uint32(0xC2B2AE35) >> np.uint32(1))

    def _tell_repeats_apart(self, strength: np.ndarray) -> np.ndarray:
        """Mix into each hash that occurred ``ALIKE`` times before how often it did."""
        bits = min(len(strength).bit_length() + 2, 31)
        bucket = strength >> np.uint32(31 - bits)
        often = np.flatnonzero(np.bincount(bucket)[bucket] > ALIKE)
        if len(often):
            often = often[np.argsort(strength[often], kind="stable")]
            hashes, places = strength[often], np.arange(len(often))
            first = np.concatenate([[True], hashes[1:] != hashes[:-1]])
            before = places - np.maximum.accumulate(np.where(first, places, 0))
            late = before >= ALIKE
            mixed = mix(hashes[late].astype(np.uint64) << np.uint64(32) | before[late].astype(np.uint64))
            strength[often[late]] = mixed >> np.uint64(33)
        return strength

    def __call__(self, text: str) -> str:
        data = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
        if not len(data):
            return ""
        strength, sums = self._boundary_strength(data), self._hasher.sums(data)
        level, ends = 0, np.arange(1, len(data) + 1)
        while len(ends) > MAX_BOUNDARIES:
            level += 1
            ends = ends[strength[ends - 1] & np.uint32((1 << level) - 1) == 0]
        signatures = []
        for size in range(level, level + SIGNATURES):
            ends = ends[strength[ends - 1] & np.uint32((1 << size) - 1) == 0]
            cuts = np.unique(np.concatenate([[0], ends, [len(data)]]))
            pieces = self._hasher.pieces(sums, cuts[:-1], cuts[1:])
            signatures.append(_ALPHABET[pieces >> np.uint64(58)].tobytes().decode())
        return f"{level}:{':'.join(signatures)}"


def edit_distance(a: str, b: str) -> int:
    """Insertions, deletions and replacements between two strings, a column of the table per step as bits."""
    if not a or not b:
        return len(a) + len(b)
    places: dict[str, int] = {}
    for i, c in enumerate(a):
        places[c] = places.get(c, 0) | 1 << i
    full, last, distance = (1 << len(a)) - 1, 1 << (len(a) - 1), len(a)
    up, down = full, 0
    for c in b:
        same = places.get(c, 0)
        diagonal = (((same & up) + up) ^ up) | same | down
        right, left = down | ~(diagonal | up) & full, up & diagonal
        distance += bool(right & last) - bool(left & last)
        right, left = (right << 1 | 1) & full, left << 1 & full
        up, down = left | ~(diagonal | right) & full, right & diagonal
    return distance


def likeness(a: str, b: str) -> float:
    """From 0 (nothing in common, or no common block size) to 1 (equal)."""
    if a == b:
        return 1.0
    if not a or not b:
        return 0.0
    (level_a, *sig_a), (level_b, *sig_b) = a.split(":"), b.split(":")
    level = max(int(level_a), int(level_b))
    at_a, at_b = level - int(level_a), level - int(level_b)
    if max(at_a, at_b) >= SIGNATURES:
        return 0.0
    x, y = sig_a[at_a], sig_b[at_b]
    return 1.0 - edit_distance(x, y) / max(len(x), len(y))


def beside_next(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """Lay documents out so that each is followed by the next one in descending ``doc_id``.

    Rows go to ranges of ids, sorted within; the first row of a range also comes, marked ``guest``, at the end of the
    range before it, and the very first one at the end of the last. Each text is shuffled once.
    """
    rows = docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).alias("text")).withColumn(
        "_order", F.coalesce("doc_id", F.lit(-(2**63)))
    )
    ranges = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = [i / ranges for i in range(1, ranges)] or [0.5]
    cuts, top = rows.agg(F.percentile_approx("_order", shares, 20 * ranges), F.max("_order")).first()
    tops = np.unique(np.array([*(cuts or []), *([] if top is None else [top])], dtype=np.int64))

    @F.pandas_udf("array<int>")
    def places(ids):
        own = np.searchsorted(tops, ids)
        first = tops[own] == ids
        return type(ids)([[r, (r + 1) % len(tops)] if f else [r] for r, f in zip(own.tolist(), first)])

    return (
        rows.select("*", F.posexplode(places("_order")).alias("guest", "range"))
        .repartition("range")
        .sortWithinPartitions("range", "guest", F.desc("_order"), "text")
        .select("range", "guest", "doc_id", "text")
    )


def edited_text(text: str, following: str) -> str:
    """``text`` with its last half replaced by as many characters (or all) of the following text."""
    half = len(text) // 2
    return text[: len(text) - half] + following[:half]


def compare_with_next(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprint each text and an edited version of it; compare it with that and with the next document.

    Returns ``doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited, near_next``.
    """

    def make():
        fingerprint, held = Fingerprinter(), None

        def apply(batch: pa.RecordBatch) -> pa.RecordBatch | None:
            nonlocal held
            out = []
            for place, guest, doc, body in zip(*(c.to_pylist() for c in batch.columns)):
                body = body or ""
                now = (place, guest, doc, body, fingerprint(body))
                if held is not None and held[0] == place and not held[1]:
                    _, _, own_id, own, own_print = held
                    edited = edited_text(own, body)
                    edited_print = fingerprint(edited)
                    digest = hashlib.sha256(edited.encode("utf-8", "surrogatepass")).hexdigest()
                    near = likeness(own_print, edited_print), likeness(own_print, now[4])
                    out.append((own_id, len(own), digest, own_print, edited_print, *near))
                held = now
            if not out:
                return None
            kinds = [pa.int64(), pa.int64(), *[pa.string()] * 3, pa.float64(), pa.float64()]
            names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)], names=names)

        return apply

    return map_texts(beside_next(docs, doc_id, text), "text", make, _PAIRS)
