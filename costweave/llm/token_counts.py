"""Count the tokens of texts under a byte-level BPE vocabulary, without building the tokens.

The vocabulary is compiled to a deterministic transducer over bytes. Its state holds what the encoding can still
change: every suffix read so far that some token starts with, and the last token before that suffix. Each transition
is annotated with the change in the number of tokens, so a piece's count is the sum along its path. The transducer
rests on a property of BPE: a sequence of tokens is the encoding of its bytes exactly if each pair of neighbours is the
encoding of the pair's bytes. States are compiled when they are first reached and kept in a bounded table.

A text is read in chunks. A chunk's effect is a map: text that belongs to the state it is entered with, a count that
holds for any entry, and text left open as the state it ends in. Maps compose associatively, pair by pair as in a
parallel prefix scan, so chunks of any length give the same count.

Defined cases: null counts as an empty text, 0 tokens; special tokens inside a text count as one token each, as the
``tokenizers`` library has it; a text of any length is counted whole; extra columns stay.
"""

from __future__ import annotations

import json
import re
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from costweave.llm.batches import kept_in_worker, map_texts, with_longs
from costweave.llm.byte_alphabet import BYTE_LETTERS
from costweave.llm.pretokens import Splitter

BYTE_LEVEL_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
CHUNK_CHARS = 1 << 16
MAX_ENTRIES = 400_000
#: Between a character that isn't white space and one that is, there is always a token boundary.
_BOUNDARY = re.compile(r"(?<=\S)(?=[ \t\n\r])")


class Transducer:
    """Byte by byte, how many more (or fewer) tokens the text read so far has."""

    def __init__(self, merges: list[tuple[bytes, bytes]]) -> None:
        self._ranks = {pair: rank for rank, pair in enumerate(merges)}
        tokens = {a + b for a, b in merges} | {bytes([b]) for b in range(256)}
        self._tokens = tokens
        self._starts = {t[:i] for t in tokens for i in range(1, len(t))}
        self._pairs: dict[tuple[bytes, bytes], bool] = {}
        self._reset()

    def _reset(self) -> None:
        start = ((b"", b"", 0),)
        self._states, self._ids, self._steps = [start], {start: 0}, [{}]

    def _stay_apart(self, left: bytes, right: bytes) -> bool:
        """Whether the encoding of ``left + right`` is just these two tokens."""
        known = self._pairs.get((left, right))
        if known is None:
            if len(self._pairs) > MAX_ENTRIES:
                self._pairs.clear()
            parts = [bytes([b]) for b in left + right]
            while len(parts) > 1:
                ranked = [(self._ranks.get(pair), i) for i, pair in enumerate(zip(parts, parts[1:]))]
                best = min(((r, i) for r, i in ranked if r is not None), default=None)
                if best is None:
                    break
                a, b = parts[best[1]], parts[best[1] + 1]
                merged, i = [], 0
                while i < len(parts):
                    if i + 1 < len(parts) and parts[i] == a and parts[i + 1] == b:
                        merged.append(a + b)
                        i += 2
                    else:
                        merged.append(parts[i])
                        i += 1
                parts = merged
            known = self._pairs[left, right] = parts == [left, right]
        return known

    def _compile(self, state: int, byte: int) -> tuple[int, int]:
        grown = [(suffix + bytes([byte]), last, count) for suffix, last, count in self._states[state]]
        token, total = next(
            (piece, count + 1)
            for piece, last, count in grown
            if piece in self._tokens and (not last or self._stay_apart(last, piece))
        )
        alive = [(piece, last, count - total) for piece, last, count in grown if piece in self._starts]
        target = (*alive, (b"", token, 0))
        if target not in self._ids:
            self._ids[target] = len(self._states)
            self._states.append(target)
            self._steps.append({})
        step = self._steps[state][byte] = (self._ids[target], total)
        return step

    def count(self, piece: bytes) -> int:
        """The number of tokens of one piece."""
        if len(self._states) > MAX_ENTRIES:
            self._reset()
        state = total = 0
        steps = self._steps
        for byte in piece:
            state, change = steps[state].get(byte) or self._compile(state, byte)
            total += change
        return total


class ChunkMap(NamedTuple):
    """What a chunk adds: ``count`` is None if it has no boundary, and then all of it is ``head``."""

    head: str
    count: int | None
    tail: str


class TokenCounter(dict):
    """Token counts of texts; as a dict it remembers the counts of pieces, within a bound."""

    def __init__(self, tokenizer_json: str, chunk_chars: int = CHUNK_CHARS) -> None:
        super().__init__()
        spec = json.loads(tokenizer_json)
        code = {chr(letter): byte for byte, letter in BYTE_LETTERS.items()}
        pairs = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        self._machine = Transducer([tuple(bytes(code[c] for c in side) for side in pair) for pair in pairs])
        special = [re.escape(t["content"]) for t in spec["added_tokens"]]
        self._special = re.compile("|".join(special) or r"(?!)")
        self._split = Splitter(BYTE_LEVEL_PATTERN)
        self._chunk = chunk_chars

    def __missing__(self, piece: str) -> int:
        if len(self) > MAX_ENTRIES:
            self.clear()
        count = self[piece] = self._machine.count(piece.encode("utf-8", "surrogatepass"))
        return count

    def _closed(self, text: str) -> int:
        return sum(map(self.__getitem__, self._split(text)))

    def _map(self, chunk: str) -> ChunkMap:
        first = _BOUNDARY.search(chunk)
        if first is None:
            return ChunkMap(chunk, None, "")
        last = first.start()
        for at in range(len(chunk) - 1, last, -1):
            if chunk[at] in " \t\n\r" and not chunk[at - 1].isspace():
                last = at
                break
        return ChunkMap(chunk[: first.start()], self._closed(chunk[first.start() : last]), chunk[last:])

    def _compose(self, a: ChunkMap, b: ChunkMap) -> ChunkMap:
        if a.count is None or b.count is None:
            if a.count is not None:
                joined = self._map(a.tail + b.head)
                if joined.count is None:
                    return ChunkMap(a.head, a.count, joined.head)
                return ChunkMap(a.head, a.count + self._closed(joined.head) + joined.count, joined.tail)
            joined = self._map(a.head + b.head)
            if b.count is None:
                return joined
            if joined.count is None:
                return ChunkMap(joined.head, b.count, b.tail)
            return ChunkMap(joined.head, joined.count + self._closed(joined.tail) + b.count, b.tail)
        return ChunkMap(a.head, a.count + self._closed(a.tail + b.head) + b.count, b.tail)

    def _section(self, text: str) -> int:
        if len(text) <= self._chunk:
            return self._closed(text)
        maps = [self._map(text[i : i + self._chunk]) for i in range(0, len(text), self._chunk)]
        while len(maps) > 1:
            pairs = [self._compose(a, b) for a, b in zip(maps[::2], maps[1::2])]
            maps = pairs + maps[len(pairs) * 2 :]
        whole = maps[0]
        return self._closed(whole.head) + (whole.count or 0) + self._closed(whole.tail)

    def tokens(self, text: str | None) -> int:
        """The number of tokens of a text, special tokens included."""
        if not text:
            return 0
        sections = self._special.split(text)
        return sum(map(self._section, sections)) + len(sections) - 1


def shared_counter(tokenizer_json: str) -> TokenCounter:
    """One counter for all tasks that a Python worker runs, so that its states are compiled once per worker."""
    return kept_in_worker("states", tokenizer_json, TokenCounter)


def count_tokens(docs: DataFrame, tokenizer_json: str, text: str = "text", out: str = "n_tokens") -> DataFrame:
    """``docs`` with ``out``, the number of tokens of each whole text.

    ``tokenizer_json`` is the content of a ``tokenizers`` file with a byte-level BPE model.
    """
    source = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    names = [c for c in docs.columns if c != out]
    rows = docs.select(*names)

    def make():
        counter = shared_counter(source.value)

        def apply(batch: pa.RecordBatch) -> pa.RecordBatch:
            counts = [counter.tokens(t) for t in batch.column(text).to_pylist()]
            return pa.RecordBatch.from_arrays([*batch.columns, pa.array(counts, pa.int64())], names=[*names, out])

        return apply

    return map_texts(rows, text, make, with_longs(rows, out))
