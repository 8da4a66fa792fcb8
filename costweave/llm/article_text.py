"""Extract the article from web pages with a linear-chain conditional random field.

A page is cut into leaf blocks (:mod:`costweave.llm.page_blocks`). Each block is article or furniture. Its features are
the tags and naming attributes of the elements around it and a few properties of its text; a chain ties neighbouring
blocks together. Weights maximise the likelihood of labelled pages, and Viterbi decoding finds the best labelling of a
whole page.

Defined cases: a null or empty page, or one without article blocks, has an empty text; unclosed and misnested tags are
read as browsers do; blocks are never cut or dropped by length; extra columns stay.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType

from costweave.llm.batches import map_texts
from costweave.llm.labelled_pages import labelled_pages
from costweave.llm.page_blocks import Block, page_blocks


class ChainModel(NamedTuple):
    """Weights for the label *article*: one per feature, and ``links[a, b]`` from one label to the next."""

    weights: dict[str, float]
    links: np.ndarray


def text_features(block: Block) -> list[str]:
    """Coarse properties of a block's own text."""
    words = block.text.count(" ") + 1
    found = ["any", f"words{min(words.bit_length(), 6)}"]
    if block.linked > 0.5:
        found.append("linked")
    if "©" in block.text:
        found.append("copyright")
    return found


def _log_sum(scores: np.ndarray, axis: int) -> np.ndarray:
    top = scores.max(axis=axis, keepdims=True)
    return top.squeeze(axis) + np.log(np.exp(scores - top).sum(axis=axis))


def _marginals(own: np.ndarray, there: np.ndarray, links: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each block's probability to be article, and summed ones of each pair of labels, by forward and backward sums.

    ``own`` has a row of scores per page; ``there`` is false where a page has ended.
    """
    scores = np.stack([np.zeros_like(own), own], axis=2)
    ahead, back = scores.copy(), np.zeros_like(scores)
    for i in range(1, own.shape[1]):
        on = scores[:, i] + _log_sum(ahead[:, i - 1, :, None] + links, 1)
        ahead[:, i] = np.where(there[:, i, None], on, ahead[:, i - 1])
    for i in range(own.shape[1] - 2, -1, -1):
        on = _log_sum(links + (scores[:, i + 1] + back[:, i + 1])[:, None, :], 2)
        back[:, i] = np.where(there[:, i + 1, None], on, 0)
    whole = _log_sum(ahead[:, -1], 1)[:, None, None]
    pairs = np.exp(ahead[:, :-1, :, None] + links + (scores + back)[:, 1:, None, :] - whole[..., None])
    return np.exp(ahead + back - whole)[..., 1], (pairs * there[:, 1:, None, None]).sum(axis=(0, 1))


def train(pages: list[str] | None = None, rounds: int = 300, penalty: float = 0.01) -> ChainModel:
    """Fit the weights to labelled pages by gradient ascent with a step size per weight."""
    parsed = [blocks for p in (pages or labelled_pages()) if (blocks := page_blocks(p))]
    names = sorted({f for blocks in parsed for b in blocks for f in (*b.around, *text_features(b))})
    place = {name: i for i, name in enumerate(names)}
    shape = len(parsed), max(map(len, parsed))
    seen, labels, there = np.zeros((*shape, len(names))), np.zeros(shape, int), np.zeros(shape, bool)
    for i, blocks in enumerate(parsed):
        for j, block in enumerate(blocks):
            seen[i, j, [place[f] for f in (*block.around, *text_features(block))]] = 1
            labels[i, j], there[i, j] = block.marked, True
    followed = np.zeros((2, 2))
    np.add.at(followed, (labels[:, :-1][there[:, 1:]], labels[:, 1:][there[:, 1:]]), 1)
    flat = seen.reshape(-1, len(names))
    weights, links = np.zeros(len(names)), np.zeros((2, 2))
    weight_sizes, link_sizes = np.full(len(names), 1e-6), np.full((2, 2), 1e-6)
    for _ in range(rounds):
        single, pairs = _marginals(seen @ weights, there, links)
        up = flat.T @ ((labels - single) * there).ravel() - penalty * weights
        link_up = followed - pairs - penalty * links
        weight_sizes += up**2
        link_sizes += link_up**2
        weights += 0.5 * up / np.sqrt(weight_sizes)
        links += 0.5 * link_up / np.sqrt(link_sizes)
    return ChainModel(dict(zip(names, weights.tolist())), links)


def article_blocks(blocks: list[Block], model: ChainModel, known: dict[frozenset[str], float]) -> list[Block]:
    """The blocks that Viterbi decoding labels as article; ``known`` keeps sums for the elements around."""
    (stay, leave), (enter, go_on) = model.links[0].tolist(), model.links[1].tolist()
    out = into = 0.0
    steps = []
    for block in blocks:
        if block.around not in known:
            known[block.around] = sum(model.weights.get(f, 0.0) for f in block.around)
        own = known[block.around] + sum(model.weights.get(f, 0.0) for f in text_features(block))
        if steps:
            from_out, from_in = into + enter > out + stay, into + go_on > out + leave
            out, into = max(out + stay, into + enter), max(out + leave, into + go_on) + own
        else:
            from_out, from_in, into = False, False, own
        steps.append((from_out, from_in))
    label, kept = into > out, []
    for block, step in zip(reversed(blocks), reversed(steps)):
        if label:
            kept.append(block)
        label = step[label]
    return kept[::-1]


def extract_articles(pages: DataFrame, model: ChainModel, html: str = "html", out: str = "text") -> DataFrame:
    """``pages`` with ``out``: the article's blocks in page order, one per line."""
    names = [c for c in pages.columns if c != out]
    rows = pages.select(*names)

    def make():
        known: dict[frozenset[str], float] = {}

        def apply(batch: pa.RecordBatch) -> pa.RecordBatch:
            if len(known) > 100_000:
                known.clear()
            texts = [
                "\n".join(b.text for b in article_blocks(page_blocks(page), model, known))
                for page in batch.column(html).to_pylist()
            ]
            return pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], names=[*names, out])

        return apply

    return map_texts(rows, html, make, StructType([*rows.schema.fields, StructField(out, StringType())]))
