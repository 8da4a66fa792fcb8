"""Tell the language of texts by how well each language's model compresses them.

Prediction by partial matching over bytes: for each language, a tree of contexts of up to three symbols counts what
follows. A symbol unseen in a context costs an escape and is looked up in the next shorter one, down to a uniform guess.
The counts are frozen after training, so a context's code lengths are fixed: the trees are compiled to one table from
the last three symbols to a context, and one from context and symbol to the code length in every language. A text's
language is the one with the shortest total code.

Bytes are folded to 128 symbols first: letters to lower case, digits, punctuation and control characters to one symbol
each, and rare lead bytes to one.

Defined cases: a text that is null or has no letter is ``und`` with score 0; training ignores rows without language or
text; equal code lengths go to the first language in order; extra columns stay.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from costweave.llm.batches import map_texts, slices
from costweave.llm.columns import unused

UNKNOWN = "und"
SYMBOL_BITS = 7
SYMBOLS = 1 << SYMBOL_BITS
ORDER = 3
_PIECE = 1 << 20


def fold_bytes() -> np.ndarray:
    """The symbol of each byte value."""
    fold = np.zeros(256, np.uint32)
    for b in range(0x21, 0x7F):
        c = chr(b).lower()
        fold[b] = 1 + ord(c) - ord("a") if c.isalpha() else 27 if c.isdigit() else 28
    fold[0x80:0xC0] = np.arange(32, 96)
    fold[0xC0:0x100] = 96
    fold[0xC2:0xE0] = np.arange(97, 127)
    return fold


def histories(symbols: np.ndarray) -> np.ndarray:
    """Each symbol with the three before it, as one integer; blanks stand before the first."""
    padded = np.concatenate([np.zeros(ORDER, np.uint32), symbols])
    code = padded[: len(symbols)]
    for i in range(1, ORDER + 1):
        code = code << np.uint32(SYMBOL_BITS) | padded[i : i + len(symbols)]
    return code


class LanguageModel(NamedTuple):
    """``context`` maps three symbols to a row; ``cost[row * SYMBOLS + symbol]`` has the bits in each language."""

    languages: list[str]
    context: np.ndarray
    cost: np.ndarray

    def bits(self, symbols: np.ndarray) -> np.ndarray:
        """The exact code length of a text in each language."""
        total = np.zeros(len(self.languages))
        for start in range(0, len(symbols), _PIECE):
            lead = min(start, ORDER)
            code = histories(symbols[start - lead : start + _PIECE])[lead:]
            row = self.context[code >> np.uint32(SYMBOL_BITS)]
            total += self.cost[row * SYMBOLS + (code & np.uint32(SYMBOLS - 1))].sum(axis=0, dtype=np.float64)
        return total


def count_contexts(docs: DataFrame, lang: str, text: str) -> DataFrame:
    """How often each run of four symbols occurs in each language: ``lang, code, n``."""
    fold = fold_bytes()

    def count(batches):
        seen: dict[str, list[tuple[np.ndarray, np.ndarray]]] = {}
        for batch in batches:
            for part in slices(batch, "text"):
                by_lang: dict[str, list[np.ndarray]] = {}
                for name, body in zip(part.column("lang").to_pylist(), part.column("text").to_pylist()):
                    data = np.frombuffer(body.encode("utf-8", "surrogatepass"), np.uint8)
                    by_lang.setdefault(name, []).append(histories(fold[data]))
                for name, codes in by_lang.items():
                    held = seen.setdefault(name, [])
                    held.append(np.unique(np.concatenate(codes), return_counts=True))
                    if len(held) > 8:
                        seen[name] = [merged(held)]
        for name, held in seen.items():
            codes, n = merged(held)
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(codes)), pa.array(codes.astype(np.int64)), pa.array(n.astype(np.int64))],
                names=["lang", "code", "n"],
            )

    def merged(held):
        codes, place = np.unique(np.concatenate([c for c, _ in held]), return_inverse=True)
        return codes, np.bincount(place, np.concatenate([n for _, n in held]), len(codes)).astype(np.int64)

    rows = docs.select(F.col(lang).alias("lang"), F.col(text).alias("text")).dropna()
    return rows.mapInArrow(count, "lang string, code bigint, n bigint").groupBy("lang", "code").agg(F.sum("n").alias("n"))


def train(docs: DataFrame, lang: str = "lang", text: str = "text") -> LanguageModel:
    """Count contexts over all of ``docs`` and freeze them.

    Every run of four symbols counts, however rare, so that a language with a single short text is learned too. What
    reaches the driver is one row for each different run of a language: 230,000 for 860 MB of text in four languages, and
    about twice as many for five times the text.
    """
    counts = count_contexts(docs, lang, text).toPandas()
    languages = sorted(counts["lang"].unique())
    per_lang = [(g["code"].to_numpy(), g["n"].to_numpy()) for _, g in counts.groupby("lang", sort=True)]
    context = np.zeros(1, np.int32)
    cost = np.full((1, SYMBOLS, max(1, len(languages))), float(SYMBOL_BITS), np.float32)
    for order in range(ORDER + 1):
        width = SYMBOL_BITS * (order + 1)
        tables = []
        for codes, n in per_lang:
            own, place = np.unique(codes & ((1 << width) - 1), return_inverse=True)
            tables.append((own, np.bincount(place, n)))
        used = np.unique(np.concatenate([own >> SYMBOL_BITS for own, _ in tables] or [np.zeros(0, np.int64)]))
        shorter = context[np.arange(1 << (SYMBOL_BITS * order)) & (len(context) - 1)]
        fresh = cost[shorter[used]].copy()
        for i, (own, n) in enumerate(tables):
            row = np.searchsorted(used, own >> SYMBOL_BITS)
            total, kinds = np.bincount(row, n, len(used)), np.bincount(row, minlength=len(used))
            known = total > 0
            fresh[known, :, i] += np.log2((total + kinds)[known] / kinds[known])[:, None]
            fresh[row, own & (SYMBOLS - 1), i] = np.log2((total + kinds)[row] / n)
        context = shorter.copy()
        context[used] = len(cost) + np.arange(len(used))
        cost = np.concatenate([cost, fresh])
    return LanguageModel(languages, context.astype(np.int32), cost.reshape(-1, cost.shape[2]))


def predict_language(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, in place of any columns of these names.

    The score is the language's share of the likelihood over all languages.
    """
    docs = docs.drop("lang_pred", "score")
    shared, fold = docs.sparkSession.sparkContext.broadcast(tuple(model)), fold_bytes()
    names = docs.columns
    letters = unused(docs, "_lettered")
    lettered = docs.withColumn(letters, F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False)))
    added = [StructField("lang_pred", StringType()), StructField("score", DoubleType())]

    def make():
        frozen = LanguageModel(*shared.value)

        def apply(batch: pa.RecordBatch) -> pa.RecordBatch:
            found = []
            for body, has_letter in zip(batch.column(text).to_pylist(), batch.column(letters).to_pylist()):
                if not has_letter or not frozen.languages:
                    found.append((UNKNOWN, 0.0))
                    continue
                bits = frozen.bits(fold[np.frombuffer(body.encode("utf-8", "surrogatepass"), np.uint8)])
                best = int(bits.argmin())
                found.append((frozen.languages[best], float(1 / np.exp2(np.maximum(bits[best] - bits, -1000)).sum())))
            lang, score = zip(*found)
            kept = [batch.column(c) for c in names]
            return pa.RecordBatch.from_arrays(
                [*kept, pa.array(lang, pa.string()), pa.array(score, pa.float64())], names=[*names, "lang_pred", "score"]
            )

        return apply

    return map_texts(lettered, text, make, StructType([*docs.schema.fields, *added]))
