"""Splitting texts into the pieces that a tokenizer encodes independently of each other.

Most text is Latin. For it, the standard ``re`` module with explicit character classes is about twice as fast as a
full Unicode pattern; any character from U+0250 on switches a text to the Unicode pattern.
"""

from __future__ import annotations

import re
import unicodedata

import regex

_LATIN_END = 0x250
_CLASSES = {
    r"\p{L}": "".join(re.escape(chr(c)) for c in range(_LATIN_END) if unicodedata.category(chr(c))[0] == "L"),
    r"\p{N}": "".join(re.escape(chr(c)) for c in range(_LATIN_END) if unicodedata.category(chr(c))[0] == "N"),
    r"\s": r"\t-\r \x85\xa0",
}
_BEYOND_LATIN = re.compile(f"[^\\x00-{chr(_LATIN_END - 1)}]")


class Splitter:
    """``findall`` for a pattern made of literals, ``\\p{L}``, ``\\p{N}``, ``\\s`` and ``\\S``."""

    def __init__(self, pattern: str) -> None:
        self._unicode = regex.compile(pattern.replace(r"\s", r"\p{White_Space}").replace(r"\S", r"\P{White_Space}"))
        latin = pattern.replace(r"\S", rf"[^{_CLASSES[r'\s']}]")
        for name, members in _CLASSES.items():
            latin = re.sub(
                r"(\[[^\]]*\])|" + re.escape(name),
                lambda m, name=name, members=members: (m[1].replace(name, members) if m[1] else f"[{members}]"),
                latin,
            )
        self._latin = re.compile(latin)

    def __call__(self, text: str) -> list[str]:
        return (self._latin if is_latin(text) else self._unicode).findall(text)


def is_latin(text: str) -> bool:
    return text.isascii() or _BEYOND_LATIN.search(text) is None
