"""Token ids of whole texts, encoding each distinct word once.

For tokenizers that drop white space and encode words on their own, the ids of a text are its words' ids in a row.
Words are normalised and split here, looked up in a bounded table, and only unknown ones go through the library's BPE
model. Texts outside the Latin blocks, or with special tokens inside, go to the library whole, so the ids are always
the library's.
"""

from __future__ import annotations

import json

import numpy as np
from tokenizers import Tokenizer

from costweave.llm.batches import kept_in_worker
from costweave.llm.byte_alphabet import BYTE_LETTERS
from costweave.llm.pretokens import Splitter, is_latin

MAX_WORDS = 500_000
#: Slots that remember which words have been met; most words never come again and aren't worth keeping.
_SLOTS = 1 << 22
#: The one Latin letter whose lower case is two characters.
_DOTTED_I = "İ"


class WordEncoder(dict):
    """Encodes texts as the library does with ``add_special_tokens=False``; as a dict it remembers the ids of words that came twice."""

    def __init__(self, tokenizer_json: str) -> None:
        super().__init__()
        self._met = bytearray(_SLOTS)
        spec = json.loads(tokenizer_json)
        self._library = Tokenizer.from_str(tokenizer_json)
        self._model = self._library.model
        split, level = spec["pre_tokenizer"]["pretokenizers"]
        kinds = [n["type"] for n in spec["normalizer"]["normalizers"]]
        if kinds != ["NFC", "Replace", "Lowercase"] or not split["invert"] or level["use_regex"]:
            raise ValueError("the tokenizer must lower-case texts, drop white space and encode words on their own")
        self._split = Splitter(split["pattern"]["Regex"])
        self._special = [t["content"] for t in spec["added_tokens"]]

    def __missing__(self, word: str) -> bytes:
        letters = word.encode().decode("latin-1").translate(BYTE_LETTERS)
        ids = np.array([t.id for t in self._model.tokenize(letters)], dtype="<u4").tobytes()
        slot = hash(word) % _SLOTS
        if self._met[slot]:
            self[word] = ids
            if len(self) > MAX_WORDS:
                self.clear()
                self._met = bytearray(_SLOTS)
        self._met[slot] = 1
        return ids

    def encode(self, text: str | None) -> np.ndarray:
        """The ids of one text as little-endian unsigned 32-bit integers; none for null."""
        if not text:
            return np.zeros(0, dtype="<u4")
        if not is_latin(text) or _DOTTED_I in text or any(s in text for s in self._special):
            return np.array(self._library.encode(text, add_special_tokens=False).ids, dtype="<u4")
        return np.frombuffer(b"".join(map(self.__getitem__, self._split(text.lower()))), dtype="<u4")


def shared_encoder(tokenizer_json: str) -> WordEncoder:
    """One encoder for all tasks that a Python worker runs, so that words are encoded once per worker."""
    return kept_in_worker("words", tokenizer_json, WordEncoder)
