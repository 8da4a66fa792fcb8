"""Score the quality of texts by a vote of their nearest labelled neighbours.

A text becomes a vector of terms: hashed runs of three bytes, and a few terms for its shape (repetition, capitals, digits,
punctuation, word and line lengths). A truncated singular value decomposition of the labelled texts turns term vectors
into short latent-semantic ones. The labelled latent vectors are broadcast, at most ``max_labelled`` of them; every
document is compared with all of them by exact cosine products in blocks, and its nearest neighbours vote for their
labels, weighted by similarity.

Defined cases: null counts as an empty text, which is scored like any other; without labelled texts every score is 0.5;
rows labelled null aren't learned; extra columns stay.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from costweave.llm.batches import map_texts

HASHED = 1 << 12
STEPS = 10
SHAPES = 7
TERMS = HASHED + SHAPES * (STEPS + 1)
#: Weight of each shape term beside the hashed terms, whose vector has length 1.
SHAPE_WEIGHT = 0.35
_PIECE = 1 << 20
_KINDS = np.zeros(256, np.uint8)
_KINDS[ord("A") : ord("Z") + 1] = 1
_KINDS[ord("0") : ord("9") + 1] = 2
_KINDS[[b for b in range(0x21, 0x7F) if not chr(b).isalnum()]] = 3
_KINDS[[0x20, *range(0x09, 0x0E)]] = 4


class VoteModel(NamedTuple):
    """``weights`` and ``axes`` turn terms into latent vectors; ``vectors`` and ``labels`` are the voters."""

    weights: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray


def term_vector(text: str | None) -> np.ndarray:
    """The terms of one whole text."""
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)
    runs = np.zeros(HASHED, np.int64)
    for start in range(0, max(len(data) - 2, 0), _PIECE):
        part = data[start : start + _PIECE + 2].astype(np.uint32)
        code = (part[:-2] * np.uint32(961) + part[1:-1] * np.uint32(31) + part[2:]) * np.uint32(2654435761)
        runs += np.bincount(code >> np.uint32(20), minlength=HASHED)
    terms = np.zeros(TERMS, np.float32)
    terms[:HASHED] = np.sqrt(runs)
    terms /= max(float(np.linalg.norm(terms)), 1.0)
    kinds = np.bincount(_KINDS[data], minlength=5) / max(len(data), 1)
    words = (text or "").split()
    lines = (text or "").split("\n")
    shares = (
        len(set(words)) / max(len(words), 1) ** 0.8 / 2,
        kinds[1],
        kinds[2] * 3,
        kinds[3] * 3,
        kinds[4] * 3,
        len(set(lines)) / len(lines),
        np.log2(1 + len(data)) / 20,
    )
    for i, share in enumerate(shares):
        step, rest = divmod(min(float(share), 1.0) * STEPS, 1)
        at = HASHED + i * (STEPS + 1) + int(step)
        terms[at] = SHAPE_WEIGHT * (1 - rest)
        if rest:
            terms[at + 1] = SHAPE_WEIGHT * rest
    return terms


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def fit(terms: np.ndarray, labels: np.ndarray, axes: int = 64, seed: int = 7) -> VoteModel:
    """Latent axes of labelled term vectors, by subspace iteration."""
    if not len(labels):
        return VoteModel(np.ones(TERMS, np.float32), np.zeros((TERMS, 0), np.float32), np.zeros((0, 0)), labels)
    spread = (terms > 0).mean(axis=0)
    weights = np.where(spread > 0, 1 + np.log(1 / np.maximum(spread, 1e-9)), 0).astype(np.float32)
    weighted = terms * weights
    base = np.random.default_rng(seed).standard_normal((terms.shape[1], min(axes, len(terms))), np.float32)
    for _ in range(6):
        base, _ = np.linalg.qr(weighted.T @ (weighted @ base))
    return VoteModel(weights, base, _unit(weighted @ base), labels.astype(np.float32))


def vote(model: VoteModel, terms: np.ndarray, neighbours: int = 15) -> np.ndarray:
    """Scores from 0 to 1 of a block of term vectors."""
    if not len(model.labels):
        return np.full(len(terms), 0.5)
    near = _unit(terms * model.weights @ model.axes) @ model.vectors.T
    k = min(neighbours, near.shape[1])
    best = np.argpartition(-near, k - 1, axis=1)[:, :k]
    weight = np.maximum(np.take_along_axis(near, best, 1), 1e-6) ** 8
    return (weight * model.labels[best]).sum(axis=1) / weight.sum(axis=1)


def train(
    docs: DataFrame,
    labels: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    label: str = "quality",
    max_labelled: int = 4000,
) -> VoteModel:
    """Learn from at most ``max_labelled`` of the labelled documents, chosen by a hash of their id."""
    chosen = (
        labels.select(F.col(doc_id).alias("_id"), F.col(label).cast("int").alias("_label"))
        .dropna()
        .orderBy(F.xxhash64("_id"), "_id")
        .limit(max_labelled)
    )
    rows = docs.select(F.col(doc_id).alias("_id"), F.col(text).alias("_body")).join(F.broadcast(chosen), "_id")

    def make():
        def apply(batch: pa.RecordBatch) -> pa.RecordBatch:
            vectors = [term_vector(t).tobytes() for t in batch.column("_body").to_pylist()]
            return pa.RecordBatch.from_arrays(
                [batch.column("_id"), batch.column("_label"), pa.array(vectors, pa.binary())], names=["id", "label", "terms"]
            )

        return apply

    found = map_texts(rows.select("_id", "_label", "_body"), "_body", make, "id bigint, label int, terms binary")
    known = sorted((r.id, r.label, bytes(r.terms)) for r in found.toLocalIterator())
    terms = np.frombuffer(b"".join(r[2] for r in known), np.float32).reshape(-1, TERMS)
    return fit(terms, np.array([r[1] for r in known], np.float32))


def score_quality(
    docs: DataFrame, model: VoteModel, text: str = "text", out: str = "score", block: int = 256
) -> DataFrame:
    """``docs`` with ``out``, in place of any column of that name: the weighted share of neighbours labelled 1."""
    docs = docs.drop(out)
    shared = docs.sparkSession.sparkContext.broadcast(tuple(model))
    names = docs.columns

    def make():
        frozen = VoteModel(*shared.value)

        def apply(batch: pa.RecordBatch) -> pa.RecordBatch:
            texts, scores = batch.column(text).to_pylist(), []
            for start in range(0, len(texts), block):
                scores.append(vote(frozen, np.stack([term_vector(t) for t in texts[start : start + block]])))
            found = pa.array(np.concatenate(scores).clip(0, 1), pa.float64())
            return pa.RecordBatch.from_arrays([*batch.columns, found], names=[*names, out])

        return apply

    return map_texts(docs, text, make, StructType([*docs.schema.fields, StructField(out, DoubleType())]))
